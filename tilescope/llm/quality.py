"""Text quality by a generalised additive model with pairwise interactions.

``text_features`` measures every whole text. The model is a sum of lookup
tables: one per feature and one per chosen feature pair. They are learned by
cyclic boosting: in each round, each feature in turn gets a shallow tree fitted
to the current gradients over its bins, and the tree's leaves are added to its
table; the pairs that reduce the remaining error most then get tables over
their bin grid in the same way. A text's score is the logistic of the sum of
its bins' entries, looked up for a whole batch at once.

Fitting uses at most ``FIT_ROWS`` labelled texts, the ones with the smallest
hash of their id, so the sample is the same wherever it is drawn. Every text is
scored.

Null and empty texts count as texts without words and get a score like any
other. Labels without a text, or null labels, teach nothing. With no usable
labels every text scores 0.5. Repeated rows get equal scores; an empty table
gives an empty result.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled texts that a model is fitted on.
FIT_ROWS = 20_000
BINS = 32
ROUNDS = 120
PAIRS = 6
PAIR_BINS = 8
PAIR_ROUNDS = 40
RATE = 0.15
#: Second-order weight that a leaf's step is divided by in addition to its own.
SHRINK = 2.0
FEATURES = ["log_bytes", "log_words", "word_length", "distinct_words", "commonest_word", "capitals", "digits",
            "white_space", "marks", "symbols", "words_ending_in_symbols", "lone_symbols", "packed_size",
            "distinct_lines", "line_words", "capitalised_words"]

_LETTERS_UP = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MARKS = b".,;:!?'\"()-"
_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~!"


def features(text: str | None) -> list[float]:
    """The measures named in ``FEATURES`` for one whole text."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n, size = max(1, len(words)), max(1, len(data))
    counts = Counter(words)
    lines = data.split(b"\n")
    without = [size - len(data.translate(None, kind)) for kind in (_LETTERS_UP, _DIGITS, _MARKS, _SYMBOLS)]
    if not data:
        without = [0] * 4
    ends = b"".join([w[-1:] for w in words])
    starts = b"".join([w[:1] for w in words])
    # Repetition inside stretches of one size, so that long texts compare with short ones.
    packed = sum(len(zlib.compress(data[i:i + 4096], 1)) for i in range(0, len(data), 4096))
    return [np.log1p(len(data)), np.log1p(len(words)), sum(map(len, words)) / n, len(counts) / n ** 0.9,
            max(counts.values(), default=0) / n, without[0] / size, without[1] / size,
            (size - sum(map(len, words))) / size, without[2] / size, without[3] / size,
            (len(ends) - len(ends.translate(None, _SYMBOLS))) / n, sum(counts[bytes([s])] for s in _SYMBOLS) / n,
            packed / size, len(set(lines)) / len(lines), np.log1p(n / len(lines)),
            (len(starts) - len(starts.translate(None, _LETTERS_UP))) / n]


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; small and of fixed size."""

    edges: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(x)
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        coarse = bins * PAIR_BINS // BINS
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-total))


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """Steps per bin of a shallow tree over ordered bins, grown best split first."""
    g, h = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])

    def value(a, b):
        return (g[b] - g[a]) ** 2 / (h[b] - h[a] + SHRINK)

    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gain = value(a, at) + value(at, b) - value(a, b)
                best = max(best, (gain.max(), int(at[gain.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    steps = np.empty(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        steps[a:b] = (g[b] - g[a]) / (h[b] - h[a] + SHRINK)
    return steps


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learns the tables from features ``x`` and labels ``y`` (0 or 1)."""
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.quantile(x[:, i], quantiles) if len(x) else np.zeros(BINS - 1) for i in range(len(FEATURES))]
    model = AdditiveModel(edges, 0.0, np.zeros((len(FEATURES), BINS)))
    if not len(x):
        return model
    share = (y.sum() + 1) / (len(y) + 2)
    model.base = float(np.log(share / (1 - share)))
    bins, total = model.bins(x), np.full(len(y), model.base)

    def slopes(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, y - p, size), np.bincount(cells, p * (1 - p), size)

    for _ in range(ROUNDS):
        for i in range(len(FEATURES)):
            steps = RATE * _tree(*slopes(bins[:, i], BINS), leaves=4)
            model.tables[i] += steps
            total += steps[bins[:, i]]

    coarse = bins * PAIR_BINS // BINS
    cells = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j]
             for i in range(len(FEATURES)) for j in range(i + 1, len(FEATURES))}
    gains = {}
    for pair, cell in cells.items():
        g, h = slopes(cell, PAIR_BINS ** 2)
        gains[pair] = (g ** 2 / (h + SHRINK)).sum()
    model.pairs = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
    model.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(PAIR_ROUNDS):
        for pair, table in zip(model.pairs, model.pair_tables, strict=True):
            g, h = (s.reshape(PAIR_BINS, PAIR_BINS) for s in slopes(cells[pair], PAIR_BINS ** 2))
            # One tree over the first feature, then one over the second within each half.
            half = _tree(g.sum(axis=1), h.sum(axis=1), leaves=2)
            steps = np.empty_like(g)
            for leaf in np.unique(half):
                rows = half == leaf
                steps[rows] = RATE * _tree(g[rows].sum(axis=0), h[rows].sum(axis=0), leaves=2)
            table += steps
            total += steps.ravel()[cells[pair]]
    return model


def text_features(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) to (doc_id, x array<double>)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([features(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), x], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, x array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = FIT_ROWS) -> AdditiveModel:
    """Fits on the texts of ``docs`` that ``labels`` (doc_id, quality) marks 0 or 1."""
    chosen = (labels.where("quality in (0, 1)").select(F.col("doc_id"), F.col("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = (text_features(texts).join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.first("x").alias("x"), F.max("label").alias("label")).toPandas()
            .sort_values("doc_id"))
    x = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), len(FEATURES))
    return fit(x, rows["label"].to_numpy(dtype=float))


def score_documents(docs: DataFrame, model: AdditiveModel, column: str = "score") -> DataFrame:
    """``docs`` with a ``column`` holding every text's score, from 0 to 1. All
    columns of ``docs`` stay; one of that name is replaced."""
    kept = [c for c in docs.columns if c != column]
    schema = docs.select(kept).schema.add(column, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([features(t.as_py()) for t in batch.column(kept.index("text"))], dtype=float)
            scores = model.score(x.reshape(batch.num_rows, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, column])

    return docs.select(kept).mapInArrow(run, schema)
