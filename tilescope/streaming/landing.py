"""Landing as a stream, and the layers kept current from it.

Landings arrive as Parquet files in a drop folder, each landing in one file. Every
streaming query here reads that folder with a declared schema, records its
progress in a checkpoint folder, and applies each micro-batch with
``foreachBatch``:

- the raw layer is upserted per source file: it is partitioned by slice and
  source file, so a newer landing of a file overwrites exactly that file's
  partition, and an older landing arriving late changes nothing.
- derived tables (slice counts, the trusted layer, rule outcomes) are then
  recomputed for the slices the batch touched, from the maintained raw layer,
  and swapped in per slice.

Every batch step overwrites by key, so a batch replayed after a restart
writes the same result again: no row is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilescope.config import DEFAULT_PERIOD
from tilescope.operators.cleaning import clean
from tilescope.operators.sizes import measured
from tilescope.operators.quality import evaluate_layer, load_rules, slice_predicate, with_outcome
from tilescope.schema import DATA_COLUMNS, LANDED_TILE_SCHEMA, SLICE, TILE_SCHEMA
from tilescope.session import ensure_checkpoint_dir
from tilescope.sources.lake import read_layer, write_slices
from tilescope.sources.tables import current_rows

RAW_PARTITIONS = [*SLICE, "source_file"]
PERIOD_SLICES = [(t, y, q) for t in ("fixed", "mobile") for y, q in DEFAULT_PERIOD.quarters()]


def landing_stream(spark: SparkSession, drop_dir: str, files_per_trigger: int = 1000) -> DataFrame:
    """Landed tile rows read as a stream from ``drop_dir``, oldest file first."""
    return (spark.readStream.schema(LANDED_TILE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", False)
            .parquet(drop_dir))


def run_to_end(stream: DataFrame, checkpoint: str,
               handle: Callable[[DataFrame, int], None]) -> None:
    """Processes everything available now in micro-batches, then stops.
    Progress is kept in ``checkpoint``; a later run continues from there."""
    q = (stream.writeStream.foreachBatch(handle)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def upsert_landings(batch: DataFrame, root: str) -> list[tuple]:
    """Applies one micro-batch of landed rows to the raw layer under
    ``root``/raw; returns the slices that received rows.

    Only files whose newest landing in the batch is at least as new as the one
    the layer holds win; the layer itself tells which that is. Their partitions
    are overwritten whole; other files are untouched. A batch replayed after a
    stop finds its own landings there, wins again and returns the same slices,
    so tables derived from them are brought up to date.
    """
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    newest = current_rows(batch).checkpoint(eager=True)
    incoming = newest.groupBy("source_file", *SLICE).agg(F.max("landed_at").alias("landed_at"))
    try:
        held = (raw_layer(spark, root).join(measured(incoming.select("source_file").distinct()), "source_file")
                .groupBy("source_file").agg(F.max("landed_at").alias("_held")))
        incoming = (incoming.join(held, "source_file", "left")
                    .where(F.col("_held").isNull() | (F.col("landed_at") >= F.col("_held"))))
    except AnalysisException:  # the first batch: there is no layer yet
        pass
    winners = measured(incoming.select("source_file", *SLICE, "landed_at"))
    touched = sorted(tuple(r) for r in winners.select(*SLICE).distinct().collect())
    if touched:
        rows = newest.join(winners.select("source_file", "landed_at"), ["source_file", "landed_at"], "left_semi")
        (rows.select(*LANDED_TILE_SCHEMA.fieldNames()).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*RAW_PARTITIONS).parquet(f"{root}/raw"))
    return touched


def raw_layer(spark: SparkSession, root: str) -> DataFrame:
    """The maintained raw layer: fourteen columns, current rows only."""
    return read_layer(spark, f"{root}/raw", LANDED_TILE_SCHEMA).select(*LANDED_TILE_SCHEMA.fieldNames())


def stream_raw_layer(spark: SparkSession, drop_dir: str, root: str) -> DataFrame:
    """Keeps ``root``/raw current from the landing stream; returns it."""
    def handle(batch: DataFrame, epoch: int) -> None:
        upsert_landings(batch, root)
    run_to_end(landing_stream(spark, drop_dir), f"{root}/_checkpoint", handle)
    return raw_layer(spark, root)


def per_slice_counts(raw: DataFrame) -> DataFrame:
    return raw.groupBy(*SLICE).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("quadkey").alias("distinct_quadkeys"),
        F.count_if(F.col("avg_u_kbps").isNull()).alias("null_upload"),
        F.count_distinct("source_file").alias("files"))


def stream_slice_counts(spark: SparkSession, drop_dir: str, root: str) -> DataFrame:
    """Per-slice counts of the raw layer, recomputed for the slices each
    batch touched. Rows of a replaced landing drop out of the counts because
    the counts are taken from the upserted layer."""
    counts_root = f"{root}/slice_counts"

    def handle(batch: DataFrame, epoch: int) -> None:
        touched = upsert_landings(batch, root)
        if touched:
            fresh = per_slice_counts(raw_layer(spark, root).where(slice_predicate(touched)))
            write_slices(fresh, counts_root, replace=touched)
    run_to_end(landing_stream(spark, drop_dir), f"{root}/_checkpoint", handle)
    return spark.read.parquet(counts_root).select(*SLICE, "rows", "distinct_quadkeys",
                                                  "null_upload", "files")


def stream_trusted_layer(spark: SparkSession, drop_dir: str, root: str) -> DataFrame:
    """The trusted layer kept current: after each batch, every slice of the
    period that received rows is cleaned again over all its current rows and
    replaced whole. Slices outside the period are never written."""
    trusted_root = f"{root}/trusted"

    def handle(batch: DataFrame, epoch: int) -> None:
        touched = [s for s in upsert_landings(batch, root) if s in PERIOD_SLICES]
        if touched:
            raw = raw_layer(spark, root).where(slice_predicate(touched)).select(*DATA_COLUMNS)
            write_slices(clean(raw), trusted_root, replace=touched)
    run_to_end(landing_stream(spark, drop_dir), f"{root}/_checkpoint", handle)
    try:
        return read_layer(spark, trusted_root, TILE_SCHEMA).select(*DATA_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], TILE_SCHEMA)


def stream_rule_outcomes(spark: SparkSession, drop_dir: str, rules_df: DataFrame, root: str) -> DataFrame:
    """Outcomes of the enabled rules on every slice of the period of the raw
    layer, kept current as landings stream in. The table starts with the
    outcome of an empty slice everywhere; each batch re-evaluates the slices
    it touched in one aggregate and replaces their rows."""
    outcomes_root = f"{root}/rule_outcomes"
    rules = load_rules(rules_df)
    enabled = rules_df.where(F.col("enabled"))
    columns = LANDED_TILE_SCHEMA.fieldNames()

    def outcome(raw: DataFrame, slices: list[tuple]) -> DataFrame:
        m = evaluate_layer(raw, rules, slices)
        return with_outcome(m, enabled.select("rule_id", "ruleset", "rule_type", "column_name", "comparator",
                                              "threshold", "threshold_high")) \
            .select(*SLICE, "rule_id", "ruleset", "rule_type", "column_name", "metric", "passed")

    if _read_or_none(spark, outcomes_root) is None:
        empty = spark.createDataFrame([], LANDED_TILE_SCHEMA).select(*columns)
        write_slices(outcome(empty, PERIOD_SLICES), outcomes_root, replace=PERIOD_SLICES)

    def handle(batch: DataFrame, epoch: int) -> None:
        touched = [s for s in upsert_landings(batch, root) if s in PERIOD_SLICES]
        if touched:
            write_slices(outcome(raw_layer(spark, root), touched), outcomes_root, replace=touched)
    run_to_end(landing_stream(spark, drop_dir), f"{root}/_checkpoint", handle)
    return spark.read.parquet(outcomes_root).select(
        *SLICE, "rule_id", "ruleset", "rule_type", "column_name", "metric", "passed")


def stream_hourly_landings(spark: SparkSession, drop_dir: str, root: str) -> DataFrame:
    """Rows, files and slices landed per UTC hour of ``landed_at``.

    A stateful streaming aggregate counts rows per hour, file and slice (its
    state lives in the checkpoint, so a restart resumes it); each trigger
    hands the complete table to the sink, which keeps the latest. Files and
    slices per hour are then distinct counts over that small table. Every
    row counts, re-landings and late rows included: the complete mode keeps
    all windows open.
    """
    table = f"{root}/hourly_by_file"
    per_file = (landing_stream(spark, drop_dir)
                .groupBy(F.window("landed_at", "1 hour").alias("w"), "source_file", *SLICE)
                .agg(F.count(F.lit(1)).alias("rows")))

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.select(F.col("w.start").alias("window_start"), "source_file", *SLICE, "rows") \
            .write.mode("overwrite").parquet(table)
    q = (per_file.writeStream.outputMode("complete").foreachBatch(handle)
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return (spark.read.parquet(table).groupBy("window_start").agg(
        F.sum("rows").alias("rows"), F.count_distinct("source_file").alias("files"),
        F.count_distinct(*SLICE).alias("slices")))
