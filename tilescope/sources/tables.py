"""Reading the landed tables.

``perf_tiles`` holds every landing of every source file. A later landing of a
file replaces its earlier ones whole, so most jobs start from the *current*
rows: those whose ``landed_at`` equals the latest landing of their file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilescope.schema import DATA_COLUMNS, TABLE_SCHEMAS

#: Source files whose latest landings may go to every task.
BROADCAST_FILES = 100_000


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One of the project's tables under ``base``, read with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))


def latest_landings(landed: DataFrame) -> DataFrame:
    """(source_file, landed_at) of the latest landing of every file.

    One row per file, built with a partial (map-side) aggregate, so a file
    that holds a large share of all rows never lands in one task.
    """
    return landed.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))


def first_landings(landed: DataFrame) -> DataFrame:
    """(source_file, landed_at) of the first landing of every file."""
    return landed.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))


def current_rows(landed: DataFrame) -> DataFrame:
    """Rows of the latest landing of their file, copies inside it kept."""
    return rows_of_landings(landed, latest_landings(landed))


def rows_of_landings(landed: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of the ``chosen`` landings (source_file, landed_at), one for each file.

    A left-semi join against one row per file. That list is made first and its
    size checked: up to ``BROADCAST_FILES`` files it is broadcast, so the rows
    and their polygon texts are never shuffled for this step. Spark's own
    estimate starts from the size of all rows and would shuffle them. A longer
    list is joined by a shuffle.
    """
    # Microseconds, since timestamps on the driver depend on its time zone.
    files = chosen.select("source_file", F.unix_micros("landed_at")).limit(BROADCAST_FILES + 1).collect()
    if len(files) <= BROADCAST_FILES:
        listed = landed.sparkSession.createDataFrame([tuple(f) for f in files], "source_file string, micros long")
        chosen = F.broadcast(listed.select("source_file", F.timestamp_micros("micros").alias("landed_at")))
    return landed.join(chosen, ["source_file", "landed_at"], "left_semi")


def current_data_rows(landed: DataFrame) -> DataFrame:
    """Current rows with the twelve data columns only."""
    return current_rows(landed).select(*DATA_COLUMNS)


def read_current(spark: SparkSession, base: str) -> DataFrame:
    """Current rows of ``perf_tiles`` under ``base``, all fourteen columns."""
    return current_rows(read_table(spark, base, "perf_tiles"))


def read_current_data(spark: SparkSession, base: str) -> DataFrame:
    return current_data_rows(read_table(spark, base, "perf_tiles"))


def scan_paths(spark: SparkSession, paths: list[str], schema=None, recurse: bool = True) -> DataFrame:
    """Reads an explicit list of Parquet files or folders. With ``recurse``
    every file below a folder is read and folder names are not turned into
    columns; pass a schema to read them with declared types."""
    reader = spark.read.option("recursiveFileLookup", recurse)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)


def union_frames(frames: list[DataFrame]) -> DataFrame:
    """Stacks separately loaded frames (e.g. one per network type or quarter)
    by column name; a column missing from some frames reads as null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
