"""Exact nearest-rank percentiles without sorting a group in one task.

The value at 1-based position ceil(p * n) of a group's ascending values is
found in two passes:

1. an order-preserving histogram: each value falls in a log-linear bucket
   (about 2% wide, at most a few thousand buckets over the whole 64-bit
   range), counted per group with a map-side combine;
2. from the small histogram, the bucket holding the wanted rank; then only
   the rows of that bucket are counted per distinct value and ranked.

Memory per task is bounded by the bucket count and by the distinct values of
one bucket, never by the size of a group, so a slice that holds a third of
all rows is split across every task like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_OCTAVE = 32


def order_bucket(v: Column) -> Column:
    """A bucket id that never decreases as ``v`` grows."""
    mag = F.floor(F.log2(F.abs(v).cast("double") + 1.0) * BUCKETS_PER_OCTAVE).cast("long")
    return F.when(v >= 0, mag).otherwise(-mag - 1)


def uniform_bucket(v: Column) -> Column:
    """Bucket for values spread evenly over [0, 2^53): the top 16 bits."""
    return F.shiftright(v, 37)


def nearest_rank(rows: DataFrame, by: list[str], values: list[str], ps: list[float],
                 bucket: Callable[[Column], Column] = order_bucket) -> DataFrame:
    """One row per group of ``by`` and ``p`` in ``ps``, with the nearest-rank
    value of each column of ``values`` (nulls ignored; null when a group has
    no value in that column). ``bucket`` must never decrease as the value
    grows; the default suits skewed measures, ``uniform_bucket`` suits
    hashes."""
    m, v, b = "_measure", "_value", "_bucket"
    stacked = rows.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias(m), F.col(c).cast("long").alias(v)) for c in values])).alias("_s"))
    vals = stacked.select(*by, "_s.*").where(F.col(v).isNotNull()).withColumn(b, bucket(F.col(v)))
    keys = by + [m]
    hist = vals.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    hist = (hist.withColumn("_cum", F.sum("_n").over(upto))
            .withColumn("_total", F.sum("_n").over(whole)))
    # Rank ceil(p * n) in exact decimal arithmetic, at least 1.
    p_dec = "decimal(12,9)"
    targets = (hist.withColumn("p", F.explode(F.array(*[F.lit(p) for p in ps])))
               .withColumn("_k", F.greatest(F.lit(1).cast("long"), F.ceil(
                   F.col("p").cast(p_dec) * F.col("_total").cast("decimal(20,0)")).cast("long")))
               .where((F.col("_cum") - F.col("_n") < F.col("_k")) & (F.col("_k") <= F.col("_cum")))
               .select(*keys, b, "p", (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_k_in")))
    # Only rows of the target buckets take part from here on. There is one
    # target per group, measure and p.
    inside = vals.join(F.broadcast(targets), keys + [b])
    counts = inside.groupBy(*keys, "p", "_k_in", v).agg(F.count(F.lit(1)).alias("_n"))
    rank = Window.partitionBy(*keys, "p").orderBy(v).rowsBetween(Window.unboundedPreceding, 0)
    picked = (counts.withColumn("_cum", F.sum("_n").over(rank))
              .where((F.col("_cum") - F.col("_n") < F.col("_k_in")) & (F.col("_k_in") <= F.col("_cum")))
              .select(*keys, "p", v))
    wide = picked.groupBy(*by, "p").pivot(m, values).agg(F.first(v))
    return wide.select(*by, "p", *[F.col(c).cast("long").alias(c) for c in values])
