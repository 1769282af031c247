"""How far slow locations are from adequate service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilescope.functions.stats import weighted_mean
from tilescope.operators.nearest import nearest_points
from tilescope.plans.delivery import clipped_rows
from tilescope.plans.reports import LOCATION, SLICE_KEYS
from tilescope.session import ensure_checkpoint_dir


def distances_to_fast(clipped: DataFrame, min_down_kbps: int = 25000) -> DataFrame:
    """Each location of ``clipped`` rows below ``min_down_kbps`` with the nearest one that
    isn't, in the same network type and quarter; null if there is none. Locations without
    tests are left out."""
    ensure_checkpoint_dir(clipped.sparkSession)
    places = clipped.groupBy(*SLICE_KEYS, *LOCATION).agg(
        F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude"),
        weighted_mean("media_download", "testes").alias("download_kbps")).where(F.col("download_kbps").isNotNull()).checkpoint()
    is_slow = F.col("download_kbps") < min_down_kbps
    slow = places.where(is_slow)
    nearest = nearest_points(slow, places.where(~is_slow), SLICE_KEYS, "quadrante")
    return slow.join(nearest, [*SLICE_KEYS, "latitude", "longitude"], "left").select(
        *SLICE_KEYS, *LOCATION, "download_kbps", "distance_km", F.col("nearest").alias("nearest_quadrante"))


def distance_to_fast_tile(spark: SparkSession, base: str) -> DataFrame:
    """For each delivered location with slow download, how far the nearest adequately
    served location is."""
    return distances_to_fast(clipped_rows(spark, base))
