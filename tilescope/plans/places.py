"""One row per place, however its outline or tile key is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilescope.functions.geo import ring_corners, tile_digest
from tilescope.operators.star import LOCATION_KEYS
from tilescope.plans.delivery import clipped_rows
from tilescope.session import work_dir
from tilescope.sources.lake import write_table


def location_places(clipped: DataFrame) -> DataFrame:
    """Every delivered (quadrante, tile) with its rows, its tests and its ``place``, a
    digest that all ways of writing one outline share.

    Outlines are compared by their corners, so letter case, spaces, the first vertex, the
    direction, points added on an edge and the key don't matter. A text that isn't a single
    ring is a place of its own. Each location is read once, however many rows it has.
    """
    corners = F.transform(ring_corners(), lambda c: F.concat_ws(" ", c["x"], c["y"]))
    place = F.coalesce(F.sha2(F.array_join(corners, ","), 256), F.concat(F.lit("text:"), tile_digest()))
    return (clipped.groupBy(*LOCATION_KEYS).agg(F.count(F.lit(1)).alias("rows"), F.sum("testes").alias("tests"))
            .withColumn("place", place))


def places(locations: DataFrame) -> DataFrame:
    """One row per place of ``location_places``: its shortest text and longest key, the
    locations it unites, and their rows and tests."""
    def preferred(column: str, length: F.Column) -> F.Column:
        return F.min(F.struct(length.alias("length"), F.col(column)))[column].alias(column)

    return locations.groupBy("place").agg(
        preferred("tile", F.length("tile")), preferred("quadrante", -F.length("quadrante")),
        F.count(F.lit(1)).alias("locations"), F.sum("rows").alias("rows"), F.sum("tests").alias("tests")).drop("place")


def run_places_job(clipped: DataFrame, root: str) -> DataFrame:
    """Writes ``location_places`` under ``root``, the table that maps each delivered
    location to its place, and the places themselves; returns these as read back."""
    spark = clipped.sparkSession
    write_table(location_places(clipped), f"{root}/location_places")
    write_table(places(spark.read.parquet(f"{root}/location_places")), f"{root}/places")
    return spark.read.parquet(f"{root}/places")


def unify_locations(spark: SparkSession, base: str) -> DataFrame:
    """The places of the delivered tiles, each once, with the locations it unites."""
    return run_places_job(clipped_rows(spark, base), work_dir(spark, "places"))
