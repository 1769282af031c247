"""Auditing how far the vocabularies of sources diverge within a language.

Every (language, source) group and every language gives each of its terms a share in
whole billionths, smoothed by one occurrence: ``share_of``. A group's divergence from
another is the sum over all terms of (p - q)^2 / q, each rounded down.

1. Terms are counted where texts are read, one row per group and term. Terms in fewer
   than ``LEAST_DOCS`` documents of the language are set aside.
2. Pairs of groups are compared in a cube. Its cells are (group block, group block,
   term block); each gets copies of two groups blocks' counts for one block of terms
   and sums the divergence of all their pairs. Sums are then added along the terms.
   A cell holds at most some ``GROUP_BLOCK`` by two groups and ``TERM_BLOCK`` terms,
   however large the collection or any one source is.
3. The terms that set a group apart from its language come from a join with the
   language's totals.

All arithmetic is on whole numbers. Terms are runs of letters A-Z, in lower case, and
of characters beyond ASCII. Null texts, languages and sources count as empty. Groups
without terms are compared like any other. Repeated rows count as often as they occur.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilescope.operators.sizes import measured
from tilescope.session import ensure_checkpoint_dir

SHARES = 1_000_000_000
#: Documents of a language that a term must occur in.
LEAST_DOCS = 3
#: Leading terms reported for each group.
TOP_TERMS = 200
GROUP_BLOCK = 64
TERM_BLOCK = 4096
#: Different terms that a task counts before it hands them on.
COUNTER_TERMS = 300_000

GROUP = ["lang", "source"]
#: Lower-cases A-Z and turns every other ASCII character into a space.
FOLD = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """``docs`` (lang, source, text) to (lang, source, term, n, docs), with a row for a
    null term in every group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter[bytes], Counter[bytes]]] = {}
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (times, documents) in groups.items():
                rows = len(times) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * rows), pa.array([source] * rows),
                     pa.array([None, *times], pa.binary()).cast(pa.string()), pa.array([0, *times.values()], pa.int64()),
                     pa.array([0, *(documents[t] for t in times)], pa.int64())], [*GROUP, "term", "n", "docs"])
            groups.clear()

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                times, documents = groups.setdefault((lang, source), (Counter(), Counter()))
                terms = text.encode().translate(FOLD).split()
                before = len(times)
                times.update(terms)
                documents.update(set(terms))
                size += len(times) - before + 1
                if size > COUNTER_TERMS:
                    yield from flush()
                    size = 0
        yield from flush()

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in [*GROUP, "text"]])
    counted = texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return counted.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share_of(count: Column, total: Column, terms: Column) -> Column:
    """1 + the smoothed share in billionths, rounded down. Decimal, as the product can exceed a long."""
    smoothed = (count + 1).cast("decimal(20,0)") * F.lit(SHARES)
    return F.lit(1) + F.call_function("div", smoothed, F.greatest(total + terms, F.lit(1)).cast("decimal(20,0)"))


def _block(column: str, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(column), blocks).cast("int")


def compare_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Both divergences of every pair of groups of one cell, over its terms. ``rows``
    holds the share of each term that a group has, and for a null term the share of
    every term it lacks and the number of all terms."""
    lacking = rows[rows["term"].isna()]
    held = rows[rows["term"].notna()]
    sources, blocks = lacking["source"].to_numpy(), lacking["block"].to_numpy()
    codes, terms = pd.factorize(held["term"])
    absent = lacking["share"].to_numpy(np.int64)
    shares = np.tile(absent, (len(terms) + 1, 1))  # the last row stands for terms that none of these groups has
    shares[codes, pd.Index(sources).get_indexer(held["source"])] = held["share"]
    weights = np.ones(len(shares), np.int64)
    weights[-1] = lacking["terms"].iloc[0] - len(terms)
    first, second = rows["first"].iloc[0], rows["second"].iloc[0]
    found = []
    for i, source in enumerate(sources):
        others = np.flatnonzero(blocks == (second if blocks[i] == first else first))
        others = others[others != i]
        other = shares[:, others]
        away = shares[:, i:i + 1] - other
        found.append(pd.DataFrame({"source": source, "item": sources[others],
                                   "value": (away * away // other * weights[:, None]).sum(axis=0)}))
    out = pd.concat(found, ignore_index=True)
    out.insert(0, "lang", rows["lang"].iloc[0])
    return out


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def audit_sources(docs: DataFrame) -> DataFrame:
    """``docs`` (lang, source, text) to (lang, source, part, item, value, rank). In part
    ``pair`` each item is another source of the language and the value the group's
    divergence from it; in part ``term`` an item is a term that the group uses more than
    its language does, with its part of the divergence from the language."""
    ensure_checkpoint_dir(docs.sparkSession)
    counts = count_terms(docs).checkpoint()
    common = (counts.where(F.col("term").isNotNull()).groupBy("lang", "term")
              .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= LEAST_DOCS).drop("docs"))
    kept = counts.drop("docs").join(common, ["lang", "term"]).checkpoint()

    totals = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = counts.where(F.col("term").isNull()).select(*GROUP).join(totals, GROUP, "left").fillna(0, ["total"])
    terms = kept.select("lang", "term").distinct()
    langs = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("groups"), F.sum("total").alias("lang_total")).join(
        terms.groupBy("lang").agg(F.count(F.lit(1)).alias("lang_terms")), "lang", "left").fillna(0, ["lang_terms"])
    langs = measured(langs.withColumn("group_blocks", F.ceil(F.col("groups") / GROUP_BLOCK))
                     .withColumn("term_blocks", F.ceil(F.greatest("lang_terms", F.lit(1)) / TERM_BLOCK)))
    groups = measured(groups.join(langs, "lang").withColumn("block", _block("source", F.col("group_blocks"))))

    # Shares of the terms a group has, and one row per group and term block for all others.
    shared = kept.join(groups, GROUP).withColumn("term_block", _block("term", F.col("term_blocks")))
    have = shared.select(*GROUP, "block", "group_blocks", "term_block", "term", F.lit(0).cast("long").alias("terms"),
                         share_of(F.col("n"), F.col("total"), F.col("lang_terms")).alias("share"))
    sizes = (terms.join(langs, "lang").groupBy("lang", _block("term", F.col("term_blocks")).alias("term_block"))
             .agg(F.count(F.lit(1)).alias("terms")))
    lack = (groups.withColumn("term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks").cast("int") - 1)))
            .join(sizes, ["lang", "term_block"], "left")
            .select(*GROUP, "block", "group_blocks", "term_block", F.lit(None).cast("string").alias("term"),
                    F.coalesce("terms", F.lit(0)).cast("long").alias("terms"),
                    share_of(F.lit(0), F.col("total"), F.col("lang_terms")).alias("share")))
    cells = (have.unionByName(lack)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("group_blocks").cast("int") - 1)))
             .select(*GROUP, "block", "term", "terms", "share", "term_block",
                     F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))
    pairs = (cells.groupBy("lang", "first", "second", "term_block")
             .applyInPandas(compare_cell, "lang string, source string, item string, value long")
             .groupBy(*GROUP, "item").agg(F.sum("value").alias("value")))

    p = share_of(F.col("n"), F.col("total"), F.col("lang_terms"))
    q = share_of(F.col("lang_n"), F.col("lang_total"), F.col("lang_terms"))
    leading = (kept.where(F.col("n") > 0).join(groups, GROUP).select(*GROUP, F.col("term").alias("item"), p.alias("p"), q.alias("q"))
               .where(F.col("p") > F.col("q"))
               .select(*GROUP, "item", F.expr("(p - q) * (p - q) div q").alias("value")))
    columns = [*GROUP, "part", "item", "value", "rank"]
    return (_ranked(pairs).withColumn("part", F.lit("pair")).select(columns)
            .unionByName(_ranked(leading).where(F.col("rank") <= TOP_TERMS).withColumn("part", F.lit("term")).select(columns)))
