"""Tile files that did not land in time, followed as they are listed and landed.

The bucket listing and the landings are read as two streams and joined by key and
time. Spark keeps a listed file only until its limit has passed and a landing only
while a file it may belong to can still be listed, so the state does not grow with
the length of the streams. Rows may come up to ``LATENESS`` after newer ones of the
same stream; which of the two streams comes first makes no difference.

Time is read from the rows. If nothing more arrives, files would wait for ever, so
the caller may state the time up to which both folders are complete.

Progress and outcomes are kept under one folder. A later run continues from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilescope.schema import SOURCE_FILES_SCHEMA
from tilescope.sources.landing import tile_file_manifest
from tilescope.streaming.landing import landing_stream

LATENESS = "30 days"
LIMIT_HOURS = 7 * 24
OUTCOME = "object_key string, last_modified timestamp, landed_at timestamp"


def _note_time(spark: SparkSession, root: str, time: str) -> None:
    """Adds a row of a file without a name. The name is stored, since Spark would apply a
    constant one as a filter to the other stream in batches that hold nothing else."""
    (spark.range(1).select(F.lit("").alias("name"), F.lit(time).cast("timestamp").alias("time"))
     .write.mode("append").parquet(f"{root}/clock"))


def _follow(spark: SparkSession, listing_dir: str, drop_dir: str, root: str, limit_hours: int) -> None:
    """Reads what is new in both folders and adds to ``root``/outcomes."""
    def with_clock(rows: DataFrame, key: str, time: str) -> DataFrame:
        clock = spark.readStream.schema("name string, time timestamp").parquet(f"{root}/clock")
        return rows.select(key, time).union(clock).withWatermark(time, LATENESS)

    listing = spark.readStream.schema(SOURCE_FILES_SCHEMA).parquet(listing_dir)
    listed = with_clock(tile_file_manifest(listing), "object_key", "last_modified")
    # The many rows of one landing count once.
    landed = with_clock(landing_stream(spark, drop_dir), "source_file", "landed_at").dropDuplicates(["source_file", "landed_at"])
    in_time = F.expr(f"source_file = object_key AND landed_at >= last_modified "
                     f"AND landed_at <= last_modified + INTERVAL '{limit_hours}' HOUR")
    (listed.join(landed, in_time, "left").select("object_key", "last_modified", "landed_at")
     .writeStream.format("parquet").option("path", f"{root}/outcomes")
     .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start().awaitTermination())


def landing_delays(spark: SparkSession, listing_dir: str, drop_dir: str, root: str,
                   limit_hours: int = LIMIT_HOURS, complete_until: str | None = None) -> DataFrame:
    """Per listed tile file: its first landing from ``last_modified`` until
    ``limit_hours`` later, and whether there was none (``overdue``).

    Files without a landing appear once their limit and ``LATENESS`` have passed, by the
    times in the rows or by ``complete_until``.
    """
    _note_time(spark, root, "1970-01-01")  # the folder has to exist
    _follow(spark, listing_dir, drop_dir, root, limit_hours)
    if complete_until:
        _note_time(spark, root, complete_until)
        _follow(spark, listing_dir, drop_dir, root, limit_hours)
    first = (spark.read.schema(OUTCOME).parquet(f"{root}/outcomes").where("object_key <> ''")
             .groupBy("object_key", "last_modified").agg(F.min("landed_at").alias("landed_at")))
    hours = (F.unix_micros("landed_at") - F.unix_micros("last_modified")) / 3_600_000_000
    return first.select("*", hours.alias("delay_hours"), F.col("landed_at").isNull().alias("overdue"))
