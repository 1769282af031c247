"""Approximate answers in bounded memory: heavy hitters and samples.

Distinct counts and quantiles use Spark's own sketches
(``approx_count_distinct`` is HyperLogLog++, ``percentile_approx`` a
mergeable quantile summary). Heavy hitters use a Misra-Gries summary per
partition, computed on Arrow batches with pandas, and merged by summing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilescope.operators.quantiles import nearest_rank, uniform_bucket
from tilescope.session import ensure_checkpoint_dir


def misra_gries(keys: DataFrame, column: str, k: int) -> DataFrame:
    """Per-partition Misra-Gries summaries of ``column``, summed per key; the
    row with a null key holds the number of rows read, nulls included.

    Each partition keeps at most ``k`` counters; a counter undercounts its
    key by at most n_p / (k + 1) and never overcounts, so after summing, every
    key's estimate lies within N / (k + 1) below its true count, N being all
    non-null rows. A key that is frequent everywhere costs one counter per
    partition, not one row per occurrence.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            seen += len(batch)
            vc = batch[column].dropna().value_counts()
            counts = counts.add(vc, fill_value=0).astype("int64")
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts - cut
                counts = counts[counts > 0]
        # The task's row count, nulls included, rides along under a null key.
        yield pd.DataFrame({column: list(counts.index.astype(str)) + [None],
                            "_est": list(counts.values.astype("int64")) + [seen]})

    partial = keys.select(column).mapInPandas(summarise, f"{column} string, _est long")
    return partial.groupBy(column).agg(F.sum("_est").alias("estimate"))


def heavy_hitters(rows: DataFrame, column: str, min_share: float = 0.01,
                  max_share_error: float = 0.0005) -> DataFrame:
    """Keys of ``column`` holding at least ``min_share`` of all rows, with an
    estimated share. The counters are sized so that the estimate is at most
    ``max_share_error`` below the true share; keys are reported when the
    estimate reaches ``min_share - max_share_error``, so no key at or above
    ``min_share`` is missed and none below it by more than twice the error is
    reported."""
    k = int(1.0 / max_share_error)
    # Written once: a few thousand counters, read for the total and for the shares.
    ensure_checkpoint_dir(rows.sparkSession)
    est = misra_gries(rows, column, k).checkpoint()
    total = est.where(F.col(column).isNull()).agg(F.max("estimate")).scalar()
    share = F.try_divide(F.col("estimate").cast("double"), total.cast("double"))
    return (est.where(F.col(column).isNotNull()).withColumn("share_est", share)
            .where(F.col("share_est") >= min_share - max_share_error)
            .select(column, "share_est"))


def row_hash(cols: list[str], seed: int) -> Column:
    """A pseudo-random position in [0, 2^53) fixed by the row's values and
    the seed, independent of partitioning."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), 11)


def stratified_sample(rows: DataFrame, by: list[str], fraction: float, seed: int) -> DataFrame:
    """Exactly ceil(fraction * n) rows of every group of ``by`` with n rows.

    Rows are ordered by a seeded hash of their values (a random permutation
    that does not depend on partitioning); the threshold at position
    ceil(fraction * n) is found with the distributed nearest-rank search,
    rows below it are taken, and ties at the threshold (equal hashes) are
    broken by the row values so the count stays exact.
    """
    cols = [c for c in rows.columns if c not in by]
    hashed = rows.withColumn("_h", row_hash(rows.columns, seed))
    thr = nearest_rank(hashed, by, ["_h"], [fraction], bucket=uniform_bucket) \
        .select(*by, F.col("_h").alias("_thr"))
    sizes = hashed.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    want = F.ceil(F.lit(fraction).cast("decimal(12,9)") * F.col("_n").cast("decimal(20,0)")).cast("long")
    # One row per group: small, bounded by the number of groups.
    limits = thr.join(sizes, by).withColumn("_want", want)
    marked = hashed.join(F.broadcast(limits), by).where(F.col("_h") <= F.col("_thr"))
    below = marked.where(F.col("_h") < F.col("_thr"))
    at = marked.where(F.col("_h") == F.col("_thr"))
    taken_below = below.groupBy(*by).agg(F.count(F.lit(1)).alias("_below"))
    # Rows sharing the threshold hash: almost always one row per group.
    tie_order = Window.partitionBy(*by).orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    ties = (at.join(F.broadcast(taken_below), by, "left")
            .withColumn("_pos", F.row_number().over(tie_order))
            .where(F.col("_pos") <= F.col("_want") - F.coalesce(F.col("_below"), F.lit(0))))
    return below.select(*rows.columns).unionByName(ties.select(*rows.columns))
