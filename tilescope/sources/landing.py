"""The source bucket listing and the landings of its files.

The listing (``source_files``) holds tile data files among folders, zipped
shapefiles, markers and stray uploads. A tile data file has the key
``performance/type=T/year=Y/quarter=Q/NAME.parquet``; landing copies it to
``raw_prefix`` + key, keeping the partition folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilescope.schema import DATA_COLUMNS

# A tile data file key: network type, four-digit year, quarter 1-4 and a
# Parquet file name, with nothing before or after.
TILE_FILE_KEY = r"^performance/type=(fixed|mobile)/year=([0-9]{4})/quarter=([1-4])/[^/]+[.]parquet\z"


def tile_file_manifest(listing: DataFrame, raw_prefix: str = "raw/") -> DataFrame:
    """Tile data files of the listing, each with its raw-layer key and the
    slice its key names."""
    key = F.col("object_key")
    return (listing.where(key.rlike(TILE_FILE_KEY))
            .select("object_key", F.concat(F.lit(raw_prefix), key).alias("raw_key"),
                    F.regexp_extract(key, TILE_FILE_KEY, 1).alias("type"),
                    F.regexp_extract(key, TILE_FILE_KEY, 2).cast("int").alias("year"),
                    F.regexp_extract(key, TILE_FILE_KEY, 3).cast("int").alias("quarter"),
                    "size_bytes", "last_modified"))


def landings(landed: DataFrame) -> DataFrame:
    """One row per landing (source_file, landed_at) with its row count. Built
    with a map-side combine: rows per landing are counted before the shuffle."""
    return landed.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("rows"))


def file_landings(landed: DataFrame) -> DataFrame:
    """Per landed file: landings, first and last landing, rows of the latest
    landing and rows of all earlier ones, and the file's slice."""
    per = landed.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("rows"), F.first("type").alias("type"),
        F.first("year").alias("year"), F.first("quarter").alias("quarter"))
    return per.groupBy("source_file").agg(
        F.first("type").alias("type"), F.first("year").alias("year"),
        F.first("quarter").alias("quarter"),
        F.count(F.lit(1)).alias("landings"), F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.max_by("rows", "landed_at").alias("current_rows"), F.sum("rows").alias("_all"))


def landing_audit(landed: DataFrame, listing: DataFrame) -> DataFrame:
    """Per landed file: landing history, current and earlier rows, and
    whether the listing still holds it."""
    listed = listing.select(F.col("object_key").alias("source_file")).distinct() \
        .withColumn("listed", F.lit(True))
    return (file_landings(landed).join(listed, "source_file", "left")
            .select("source_file", "type", "year", "quarter", "landings", "first_landed_at",
                    "last_landed_at", "current_rows",
                    (F.col("_all") - F.col("current_rows")).alias("earlier_rows"),
                    F.coalesce(F.col("listed"), F.lit(False)).alias("listed")))


def pending_files(listing: DataFrame, landed: DataFrame, raw_prefix: str = "raw/") -> DataFrame:
    """Listed tile files never landed ('new') or modified after their latest
    landing ('changed')."""
    latest = landed.groupBy("source_file").agg(F.max("landed_at").alias("last_landed_at"))
    m = tile_file_manifest(listing, raw_prefix)
    joined = m.join(latest, m.object_key == latest.source_file, "left")
    status = (F.when(F.col("source_file").isNull(), F.lit("new"))
              .when(F.col("last_modified") > F.col("last_landed_at"), F.lit("changed")))
    return (joined.withColumn("status", status).where(F.col("status").isNotNull())
            .select("object_key", "status", "last_modified", "last_landed_at"))


def reconcile(listing: DataFrame, landed: DataFrame) -> DataFrame:
    """Landed files no longer listed ('unlisted') and listed tile files never
    landed ('never_landed'); both are anti-joins on the exact key."""
    landed_keys = landed.select("source_file").distinct()
    listed_keys = listing.select("object_key")
    unlisted = (landed_keys.join(listed_keys, landed_keys.source_file == listed_keys.object_key, "left_anti")
                .select(F.col("source_file").alias("object_key"), F.lit("unlisted").alias("status")))
    manifest = tile_file_manifest(listing).select("object_key")
    never = (manifest.join(landed_keys, manifest.object_key == landed_keys.source_file, "left_anti")
             .select("object_key", F.lit("never_landed").alias("status")))
    return unlisted.unionByName(never)


def relanding_changes(landed: DataFrame) -> DataFrame:
    """For files landed twice or more: data rows whose count differs between
    the latest landing and the one before it, as 'added' or 'removed' with
    the number of copies."""
    per_landing = landings(landed).select("source_file", "landed_at")
    order = Window.partitionBy("source_file").orderBy(F.col("landed_at").desc())
    # One row per landing; the window runs over a file's landings, not its rows.
    last_two = (per_landing.withColumn("_pos", F.row_number().over(order))
                .where(F.col("_pos") <= 2))
    files = last_two.groupBy("source_file").agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") == 2).select("source_file")
    tagged = (landed.join(last_two.join(files, "source_file"), ["source_file", "landed_at"]))
    counts = tagged.groupBy("source_file", *DATA_COLUMNS).agg(
        F.count_if(F.col("_pos") == 1).alias("_latest"), F.count_if(F.col("_pos") == 2).alias("_previous"))
    diff = F.col("_latest") - F.col("_previous")
    return (counts.where(diff != 0)
            .select("source_file", F.when(diff > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
                    F.abs(diff).alias("copies"), *DATA_COLUMNS))
