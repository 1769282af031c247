"""Every version of the raw layer, with unchanged rows stored once.

Each source file's landings replace one another. A data row is stored with the time
from which a landing held it and the time of the first later landing that no longer did,
so the raw layer can be read as of any moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from tilescope.functions.geo import tile_digest
from tilescope.operators.sizes import measured
from tilescope.plans.sql import DATA_COLUMNS_SQL
from tilescope.schema import DATA_COLUMNS, LANDED_TILE_SCHEMA, SLICE
from tilescope.session import work_dir
from tilescope.sources.lake import read_layer
from tilescope.sources.tables import read_table

ROW = [*DATA_COLUMNS, "source_file"]
HISTORY_SCHEMA = StructType([*LANDED_TILE_SCHEMA.fields[:-1], StructField("copies", LongType()),
                             StructField("valid_from", TimestampType()), StructField("valid_to", TimestampType())])


def row_versions(landed: DataFrame) -> DataFrame:
    """``landed`` rows of all landings as (data columns, source_file, copies, valid_from,
    valid_to): one row per unbroken run of landings with the same number of copies.

    Copies inside a landing are counted first. What remains per row is at most one entry
    per landing of its file, which array functions turn into runs.
    """
    by_file = Window.partitionBy("source_file").orderBy("landed_at")
    landings = measured(landed.select("source_file", "landed_at").distinct().select(
        "source_file", "landed_at", F.row_number().over(by_file).alias("landing"),
        F.lead("landed_at").over(by_file).alias("replaced_at")))
    # Rows are told apart by a digest of the polygon text; the text comes along as a value.
    keys = [c for c in ROW if c != "tile"]
    counted = (landed.groupBy(*keys, tile_digest().alias("digest"), "landed_at")
               .agg(F.first("tile").alias("tile"), F.count(F.lit(1)).alias("copies")).join(landings, ["source_file", "landed_at"]))
    held = F.sort_array(F.collect_list(F.struct("landing", "copies", "landed_at", "replaced_at")))
    rows = counted.groupBy(*keys, "digest").agg(F.first("tile").alias("tile"), held.alias("held"))

    def follows(later: F.Column, earlier: F.Column) -> F.Column:
        return (later["landing"] == earlier["landing"] + 1) & (later["copies"] == earlier["copies"])

    def at(i: F.Column) -> F.Column:
        return F.get("held", i)

    first = F.filter("held", lambda v, i: (i == 0) | ~follows(v, at(i - 1)))
    last = F.filter("held", lambda v, i: (i == F.size("held") - 1) | ~follows(at(i + 1), v))
    runs = F.arrays_zip(first.alias("first"), last.alias("last"))
    return (rows.select(*ROW, F.explode(runs).alias("run"))
            .select(*ROW, F.col("run.first.copies").alias("copies"), F.col("run.first.landed_at").alias("valid_from"),
                    F.col("run.last.replaced_at").alias("valid_to")))


def write_history(landed: DataFrame, root: str) -> DataFrame:
    """Writes the history of ``landed`` under ``root``, partitioned by slice; returns it
    as read back."""
    row_versions(landed).write.mode("overwrite").partitionBy(*SLICE).parquet(root)
    return read_layer(landed.sparkSession, root, HISTORY_SCHEMA)


def raw_layer_as_of(history: DataFrame, when: dt.datetime) -> DataFrame:
    """The raw layer's data rows as they were at ``when``, copies included."""
    at = F.lit(when)
    valid = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return valid.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*DATA_COLUMNS)


def raw_layer_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every landed row, with the time it was valid."""
    return write_history(read_table(spark, base, "perf_tiles"), work_dir(spark, "raw_history"))


RAW_LAYER_HISTORY_SQL = f"""WITH l AS (SELECT source_file, landed_at, row_number() OVER w AS landing, lead(landed_at) OVER w AS replaced_at
      FROM (SELECT DISTINCT source_file, landed_at FROM perf_tiles) WINDOW w AS (PARTITION BY source_file ORDER BY landed_at)),
c AS (SELECT source_file, landed_at, {DATA_COLUMNS_SQL}, count(*) AS copies FROM perf_tiles GROUP BY ALL),
n AS (SELECT c.*, l.landing, l.replaced_at,
        l.landing - row_number() OVER (PARTITION BY source_file, {DATA_COLUMNS_SQL}, copies ORDER BY l.landing) AS island
      FROM c JOIN l USING (source_file, landed_at))
SELECT {DATA_COLUMNS_SQL}, source_file, copies, min(landed_at) AS valid_from, arg_max(struct_pack(t := replaced_at), landing).t AS valid_to
FROM n GROUP BY {DATA_COLUMNS_SQL}, source_file, copies, island"""
