"""Stored summaries per map area and quarter that answer any span of quarters.

Each summary holds exact totals, a quantile sketch of download speeds and a sketch of the
distinct tile keys. Both sketches merge, so percentiles and location counts of a span come
from a few small rows instead of the measurements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilescope.config import DEFAULT_PERIOD
from tilescope.operators.areas import match_areas
from tilescope.plans.delivery import clipped_rows
from tilescope.session import work_dir
from tilescope.sources.tables import read_table

#: Accuracy of the quantile sketch: ranks lie within some 0.2 % of the rows, and so
#: ten times closer than the 2 % that reports of spans promise.
QUANTILE_K = 2000
#: Log2 of the distinct sketch's registers: a relative error of some 0.6 %.
DISTINCT_K = 14
PERCENTILES = [("download_p10", 0.1), ("download_p50", 0.5), ("download_p90", 0.9)]


def area_summaries(clipped: DataFrame, areas: DataFrame) -> DataFrame:
    """One mergeable summary per area, network type and quarter. Overlapping areas each
    count a row."""
    matched = match_areas(clipped, areas, area_cols=["area_id"])
    return matched.groupBy("area_id", "id_Tipo", "id_Periodo").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("testes").alias("tests"),
        F.kll_sketch_agg_bigint("media_download", F.lit(QUANTILE_K)).alias("downloads"),
        F.hll_sketch_agg("quadrante", F.lit(DISTINCT_K)).alias("keys"))


def span_summaries(summaries: DataFrame, quarters: int = len(DEFAULT_PERIOD.quarters())) -> DataFrame:
    """Every span of quarters that holds rows, answered from ``summaries`` alone."""
    first, last = F.col("first_periodo"), F.col("last_periodo")
    spans = (summaries.withColumn("first_periodo", F.explode(F.sequence(F.lit(1), F.col("id_Periodo"))))
             .withColumn("last_periodo", F.explode(F.sequence(F.col("id_Periodo"), F.lit(quarters)))))
    merged = spans.groupBy("area_id", "id_Tipo", first.cast("int").alias("first_periodo"), last.cast("int").alias("last_periodo")).agg(
        F.sum("rows").alias("rows"), F.sum("tests").alias("tests"), F.hll_union_agg("keys").alias("keys"),
        F.kll_merge_agg_bigint("downloads", F.lit(QUANTILE_K)).alias("downloads"))
    return merged.select(
        "area_id", "id_Tipo", "first_periodo", "last_periodo", "rows", "tests",
        F.hll_sketch_estimate("keys").cast("double").alias("locations_est"),
        *[F.kll_sketch_get_quantile_bigint("downloads", F.lit(p)).alias(name) for name, p in PERCENTILES])


def area_span_summary(spark: SparkSession, base: str) -> DataFrame:
    """Writes one summary per area, network type and quarter, and answers every span of
    quarters from what was written."""
    path = f"{work_dir(spark, 'area_summaries')}/summaries"
    area_summaries(clipped_rows(spark, base, texts=False), read_table(spark, base, "map_areas")).write.parquet(path)
    return span_summaries(spark.read.parquet(path))
