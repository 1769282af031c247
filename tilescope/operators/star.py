"""Trusted rows to the delivery star schema: one fact, three dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilescope.config import DEFAULT_BOX, DEFAULT_PERIOD, INTENDED, NETWORK_TYPES, Box, Period
from tilescope.functions.geo import in_box, tile_digest, tile_latitude, tile_longitude
from tilescope.functions.periods import period_id, type_id
from tilescope.schema import DELIVERY_NAMES, FACT_COLUMNS

LOCATION_KEYS = ["quadrante", "tile"]

# Length of the key prefix that buckets locations for numbering. Prefixes
# preserve code-point order, and a zoom-16 key has at most 4^8 prefixes of
# this length, which bounds both the per-bucket sort and the offsets table.
ID_BUCKET_PREFIX = 8


def with_coordinates(rows: DataFrame, profile: str = INTENDED) -> DataFrame:
    """Adds ``longitude`` and ``latitude`` of the tile's first vertex."""
    return (rows.withColumn("longitude", tile_longitude("tile", profile))
            .withColumn("latitude", tile_latitude("tile", profile)))


def clip_to_box(trusted: DataFrame, box: Box = DEFAULT_BOX, period: Period = DEFAULT_PERIOD,
                profile: str = INTENDED) -> DataFrame:
    """Trusted rows whose first vertex lies in ``box``, with delivery names and
    the type and period keys. Repeats are kept."""
    located = with_coordinates(trusted, profile)
    return to_delivery_columns(located.where(in_box(box=box)), period)


def to_delivery_columns(located: DataFrame, period: Period = DEFAULT_PERIOD, *details: str) -> DataFrame:
    """Located trusted rows with delivery names, the type and period keys and any ``details``."""
    renamed = [F.col(old).alias(new) for old, new in DELIVERY_NAMES]
    return located.select(F.col("quadkey").alias("quadrante"), "tile", "latitude", "longitude",
                          *renamed, type_id().alias("id_Tipo"), period_id(period).alias("id_Periodo"), *details)


def dense_ids(pairs: DataFrame, keys: list[str], name: str,
              prefix_len: int = ID_BUCKET_PREFIX) -> DataFrame:
    """Numbers distinct rows of ``pairs`` 1..n in ascending order of ``keys``
    (code-point order), independent of partitioning.

    Instead of one global sort in one task, rows are bucketed by a prefix of
    the first key, which keeps the order between buckets; each bucket is
    numbered by its own window and shifted by the running total of the
    buckets before it. The bucket-count table has one row per prefix.
    """
    bucket = "_id_bucket"
    b = pairs.withColumn(bucket, F.substring(F.col(keys[0]), 1, prefix_len))
    counts = b.groupBy(bucket).agg(F.count(F.lit(1)).alias("_bucket_n"))
    before = Window.orderBy(F.col(bucket).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(bucket, F.coalesce(F.sum("_bucket_n").over(before), F.lit(0))
                            .alias("_offset"))
    within = Window.partitionBy(bucket).orderBy(*[F.col(c).asc_nulls_first() for c in keys])
    return (b.join(F.broadcast(offsets), bucket, "left")
            .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("long"))
            .drop(bucket, "_offset"))


def location_pairs(clipped: DataFrame) -> DataFrame:
    """Distinct (quadrante, tile) with their coordinates."""
    return clipped.groupBy(*LOCATION_KEYS).agg(
        F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude"))


def keyed_locations(clipped: DataFrame) -> DataFrame:
    """(quadrante, tile, latitude, longitude, id_Localizacao): the numbering
    that both the fact and the location dimension take their ids from."""
    return dense_ids(location_pairs(clipped), LOCATION_KEYS, "id_Localizacao")


def dim_location(keyed: DataFrame) -> DataFrame:
    return keyed.select("quadrante", "latitude", "longitude", "id_Localizacao")


def fact_table(clipped: DataFrame, keyed: DataFrame) -> DataFrame:
    """One fact row per clipped row, with its location id.

    A many-to-one left join on the tile key and a digest of the tile text,
    so the fact side shuffles a fixed 64-character digest instead of the
    polygon text, which can run to tens of kilobytes. A hot key on the fact
    side is split by adaptive skew handling.
    """
    return with_location_ids(clipped, keyed.select("quadrante", tile_digest().alias("tile_digest"), "id_Localizacao"))


def with_location_ids(clipped: DataFrame, ids: DataFrame, details: Sequence[str] = ()) -> DataFrame:
    """Fact rows of ``clipped`` given ``ids`` (quadrante, tile_digest, id_Localizacao), with any ``details``."""
    return (clipped.withColumn("tile_digest", tile_digest())
            .join(ids, ["quadrante", "tile_digest"], "left").select(*FACT_COLUMNS, *details))


def dim_type(spark: SparkSession) -> DataFrame:
    rows = ", ".join(f"({k}, '{name}')" for k, name in NETWORK_TYPES)
    return spark.sql(f"SELECT CAST(id AS INT) AS id_Tipo, CAST(t AS STRING) AS tipo "
                     f"FROM VALUES {rows} AS v(id, t)")


def dim_period(spark: SparkSession, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """One row per quarter of ``period``, whether or not it has data."""
    q = spark.range(period.first_index, period.last_index + 1).select(
        (F.col("id") / 4).cast("int").alias("y"), (F.col("id") % 4 + 1).cast("int").alias("q"))
    return q.select(period_id(period, "y", "q").alias("id_Periodo"),
                    F.col("y").cast("string").alias("ano"),
                    F.col("q").alias("quadrimestre"))


@dataclass(frozen=True)
class Star:
    fact: DataFrame
    locations: DataFrame      # with tile, before the dimension drops it
    dim_location: DataFrame
    dim_period: DataFrame
    dim_type: DataFrame


def build_star(spark: SparkSession, clipped: DataFrame, period: Period = DEFAULT_PERIOD) -> Star:
    keyed = keyed_locations(clipped)
    return Star(fact=fact_table(clipped, keyed), locations=keyed,
                dim_location=dim_location(keyed), dim_period=dim_period(spark, period),
                dim_type=dim_type(spark))


def star_join(fact: DataFrame, dim_loc: DataFrame, dim_per: DataFrame,
              dim_typ: DataFrame) -> DataFrame:
    """The fact with its three keys resolved. Type and period have a handful
    of rows and are broadcast; locations grow with the data and are joined by
    key, leaving the strategy to adaptive execution."""
    return (fact.join(F.broadcast(dim_typ), "id_Tipo")
            .join(F.broadcast(dim_per), "id_Periodo")
            .join(dim_loc, "id_Localizacao")
            .select("tipo", "ano", "quadrimestre", "quadrante", "latitude", "longitude",
                    "media_download", "media_upload", "media_latencia", "testes",
                    "dispositivos_testes"))
