"""Allowing and blocking pages by URL: rules first, then a character language model.

A rule names a host and a path. It fits URLs of that host and its subdomains whose path
starts with the rule's path; of several that fit, the longest decides. URLs that no rule
fits are judged by how much likelier their characters are among allowed than among
blocked URLs:

1. The URLs that rules decide are the examples; a fifth of them, by a hash of the URL,
   is kept for calibration. From the others, tasks count all runs of up to ``ORDER`` + 1
   bytes for either verdict.
2. A run is kept where it makes up at least ``LEAST_SHARE`` of all bytes. So frequent
   contexts are long and rare ones short, and the model has at most
   (``ORDER`` + 1) / ``LEAST_SHARE`` runs, however many URLs there are. Each context's
   shares are smoothed with those of the next shorter one (Witten and Bell's weights).
3. A URL's score is the difference of its two log-likelihoods per byte, less the
   threshold that best separates the examples kept for calibration.

Null URLs, and URLs without ``://``, have an empty host and path; the model judges them by
their text, null as empty. Repeated URLs count as often as they occur and get equal
verdicts. Without examples of both verdicts every score is 0, which allows. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of context before a byte.
ORDER = 5
#: Share of all bytes from which a run of bytes is kept.
LEAST_SHARE = 1e-5
#: One in so many examples is kept for calibration.
CALIBRATION = 5
#: Width of a step between possible thresholds, and the furthest one.
STEP, FURTHEST = 0.01, 10.0
#: Marks before and after a URL; neither byte occurs in UTF-8.
BEFORE, AFTER = 0xFF, 0xFE
SYMBOLS = 256

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    pattern, upper = "://([^/?#]*)([^?#]*)", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()), F.regexp_extract(url, pattern, 2)


def deciding_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The name of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(rule.name)).otherwise(found)
    return found


def _runs(urls: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The bytes of all URLs in a row: where each URL starts, the length of each with its
    end mark, and by length 1, 2, ... the run that ends at each byte, as a number."""
    encoded = [(u or "").encode("utf-8", "replace") for u in urls]
    sizes = np.array([len(u) + 1 for u in encoded], np.int64)
    text = b"".join(bytes([BEFORE]) * ORDER + u + bytes([AFTER]) for u in encoded)
    codes = np.frombuffer(text, np.uint8).astype(np.int64)
    inside = np.repeat(np.cumsum(sizes + ORDER) - sizes, sizes)
    starts = np.cumsum(sizes) - sizes
    inside += np.arange(len(inside)) - np.repeat(starts, sizes)
    runs = [codes[inside]]
    for back in range(1, ORDER + 1):
        runs.append(runs[-1] + (codes[inside - back] << (8 * back)))
    return starts, sizes, runs


def count_runs(examples: DataFrame) -> DataFrame:
    """``examples`` (url, allowed) to (length, run, allowed_n, blocked_n)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            _, sizes, runs = _runs(batch.column(0).to_pylist())
            allowed = np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(float), sizes)
            for length, keys in enumerate(runs, 1):
                found, place, n = np.unique(keys, return_inverse=True, return_counts=True)
                good = np.bincount(place, allowed, len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), length), pa.int32()), pa.array(found), pa.array(good), pa.array(n - good)],
                    ["length", "run", "allowed_n", "blocked_n"])

    return (examples.select("url", "allowed").mapInArrow(run, "length int, run long, allowed_n long, blocked_n long")
            .groupBy("length", "run").agg(F.sum("allowed_n").alias("allowed_n"), F.sum("blocked_n").alias("blocked_n")))


@dataclass
class RunModel:
    """Kept runs by length, in order, with their counts for both verdicts; for each
    context its count and its number of different next bytes."""

    runs: list[np.ndarray] = field(default_factory=list)
    counts: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    totals: list[np.ndarray] = field(default_factory=list)
    kinds: list[np.ndarray] = field(default_factory=list)
    threshold: float = 0.0

    def add(self, runs: np.ndarray, counts: np.ndarray) -> None:
        """Adds the runs of the next length; ``counts`` has a row for each verdict."""
        order = np.argsort(runs)
        runs, counts = runs[order], counts[:, order].astype(float)
        contexts, starts = np.unique(runs >> 8, return_index=True)
        self.runs.append(runs)
        self.counts.append(counts)
        self.contexts.append(contexts)
        self.totals.append(np.add.reduceat(counts, starts, axis=1) if len(runs) else counts)
        self.kinds.append(np.add.reduceat((counts > 0).astype(float), starts, axis=1) if len(runs) else counts)

    def shares(self, runs: list[np.ndarray]) -> np.ndarray:
        """The share of each byte after its context, by verdict; ``runs`` as in ``_runs``."""
        share = np.full((2, len(runs[0])), 1 / SYMBOLS)
        for known, counts, contexts, totals, kinds, keys in zip(
                self.runs, self.counts, self.contexts, self.totals, self.kinds, runs, strict=True):
            if not len(known):
                break
            at = np.minimum(np.searchsorted(contexts, keys >> 8), len(contexts) - 1)
            here = np.flatnonzero(contexts[at] == keys >> 8)
            at, keys = at[here], keys[here]
            run = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            n = np.where(known[run] == keys, counts[:, run], 0)
            whole = totals[:, at] + kinds[:, at]
            share[:, here] = np.where(whole > 0, (n + kinds[:, at] * share[:, here]) / np.maximum(whole, 1), share[:, here])
        return share

    def difference(self, urls: list[str | None]) -> np.ndarray:
        """Log-likelihood per byte as an allowed URL less that as a blocked one."""
        starts, sizes, runs = _runs(urls)
        logs = np.subtract(*np.log(self.shares(runs)))
        return np.add.reduceat(logs, starts) / sizes if len(sizes) else np.zeros(0)


def best_threshold(steps: np.ndarray, allowed: np.ndarray, blocked: np.ndarray) -> float:
    """The threshold with the smallest sum of the two verdicts' error rates. ``steps`` are
    the distinct scores in rising order, with the examples of either verdict at each."""
    if not allowed.sum() or not blocked.sum():
        return 0.0
    # Errors if everything before place i is blocked and the rest allowed.
    errors = np.append(0, np.cumsum(allowed)) / allowed.sum() + 1 - np.append(0, np.cumsum(blocked)) / blocked.sum()
    edges = np.concatenate([[steps[0] - 1], (steps[:-1] + steps[1:]) / 2, [steps[-1] + 1]])
    return float(edges[errors.argmin()] * STEP)


def fit_urls(examples: DataFrame) -> RunModel:
    """Learns from ``examples`` (url, allowed)."""
    held = F.crc32(F.coalesce("url", F.lit(""))) % CALIBRATION == 0
    counts = count_runs(examples.where(~held)).withColumn("n", F.col("allowed_n") + F.col("blocked_n"))
    # The runs of one byte are few and add up to all bytes.
    counts = counts.persist()
    symbols = counts.where("length = 1").agg(F.sum("n"), F.sum("allowed_n"), F.sum("blocked_n")).first()
    model = RunModel()
    if not symbols[1] or not symbols[2]:
        counts.unpersist()
        return model
    kept = counts.where(F.col("n") >= symbols[0] * LEAST_SHARE).toArrow()
    counts.unpersist()
    lengths = kept["length"].to_numpy()
    table = np.stack([kept["allowed_n"].to_numpy(), kept["blocked_n"].to_numpy()])
    for length in range(1, ORDER + 2):
        model.add(kept["run"].to_numpy()[lengths == length], table[:, lengths == length])
    step = F.round(F.greatest(F.least("difference", F.lit(FURTHEST)), F.lit(-FURTHEST)) / STEP)
    scores = (_differences(examples.where(held), model, "allowed boolean").groupBy(step.alias("step"))
              .agg(F.count_if("allowed").alias("allowed"), F.count_if(~F.col("allowed")).alias("blocked"))
              .orderBy("step").toArrow())
    if scores.num_rows:
        model.threshold = best_threshold(*(c.to_numpy() for c in scores.columns))
    return model


def _differences(rows: DataFrame, model: RunModel, *others: str) -> DataFrame:
    """``rows`` (url and the columns that ``others`` declares) with ``difference``."""
    names = [o.split()[0] for o in others]
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            urls = batch.column(0).to_pylist()
            found = model.difference(urls) if model.runs else np.zeros(len(urls))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.float64())], [*names, "difference"])

    return rows.select("url", *names).mapInArrow(run, ", ".join([*others, "difference double"]))


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``pages`` (page_id, url) to (page_id, host, path, rule, verdict, score); ``score``
    is the model's, above 0 for URLs like allowed ones."""
    url = F.col("url").cast("string")
    host, path = url_parts(url)
    parts = pages.select("page_id", url.alias("url"), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", deciding_rule(F.col("host"), F.col("path"), rules))
    ruling = F.lit(None).cast("string")
    for rule in rules:
        ruling = F.when(F.col("rule") == rule.name, F.lit(rule.verdict)).otherwise(ruling)
    model = fit_urls(ruled.where(F.col("rule").isNotNull()).select("url", (ruling == ALLOW).alias("allowed")))
    scored = _differences(ruled, model, "page_id long", "host string", "path string", "rule string")
    score = F.col("difference") - F.lit(model.threshold)
    return scored.select("page_id", "host", "path", "rule",
                         F.coalesce(ruling, F.when(score >= 0, ALLOW).otherwise(BLOCK)).alias("verdict"), score.alias("score"))
