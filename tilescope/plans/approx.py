"""Cheap estimates: distinct keys, quantiles, heavy keys and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilescope.operators.sketches import heavy_hitters, stratified_sample
from tilescope.plans.sql import CURRENT_ROWS_CTE
from tilescope.plans.trusted import trusted_rows
from tilescope.schema import DATA_COLUMNS, SLICE
from tilescope.sources.tables import read_current_data

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_distinct_tiles(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Per slice: exact current rows and a HyperLogLog++ estimate of distinct
    keys, relative standard deviation ``rsd``."""
    return read_current_data(spark, base).groupBy(*SLICE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("quadkey", rsd).cast("double").alias("distinct_quadkeys_est"))


# Exact counts the estimate is checked against.
APPROX_DISTINCT_TILES_SQL = f"""WITH {CURRENT_ROWS_CTE}
SELECT type, year, quarter, count(*) AS rows, count(DISTINCT quadkey)::DOUBLE AS distinct_quadkeys_est
FROM current_rows GROUP BY ALL"""


def approx_speed_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per slice of trusted rows and p: download and upload quantiles with
    rank error at most n / accuracy, and the slice's row count."""
    t = trusted_rows(spark, base, texts=False)
    agg = t.groupBy(*SLICE).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("avg_d_kbps", QUANTILES, accuracy).alias("_d"),
        F.percentile_approx("avg_u_kbps", QUANTILES, accuracy).alias("_u"))
    zipped = agg.select(*SLICE, "n", F.posexplode(F.arrays_zip("_d", "_u")).alias("_i", "_z"))
    ps = F.array(*[F.lit(p) for p in QUANTILES])
    return zipped.select(*SLICE, F.element_at(ps, F.col("_i") + 1).alias("p"), "n",
                         F.col("_z._d").cast("long").alias("download_kbps"),
                         F.col("_z._u").cast("long").alias("upload_kbps"))


def approx_heavy_tiles(spark: SparkSession, base: str) -> DataFrame:
    """Tile keys holding at least 1% of all current rows, with estimated
    shares, from per-partition Misra-Gries summaries."""
    return heavy_hitters(read_current_data(spark, base), "quadkey", 0.01, 0.0005) \
        .select("quadkey", "share_est")


def sample_tiles_by_slice(spark: SparkSession, base: str, fraction: float = 0.01,
                          seed: int = 7) -> DataFrame:
    """Exactly ceil(fraction * n) trusted rows from every slice of n rows."""
    return stratified_sample(trusted_rows(spark, base), SLICE, fraction, seed).select(*DATA_COLUMNS)
