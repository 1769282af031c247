"""Restartable jobs over the layers: refreshing stale slices, resuming an
interrupted trusted run, registering the delivery tables, the end-to-end refresh and the iterated outlier filter."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilescope.config import DEFAULT_PERIOD, SIGMA_K, Period
from tilescope.functions.periods import in_period
from tilescope.operators.cleaning import (
    clean,
    plan_cleaning,
    within_limits,
)
from tilescope.operators.quality import slice_predicate
from tilescope.plans.delivery import clipped_rows, current_delivery, publish_star, read_star, run_delivery_job
from tilescope.plans.landing import run_landing_job
from tilescope.plans.quality import RESULT_COLUMNS, evaluate_rules, publish_results, published_results
from tilescope.plans.trusted import PROFILE_MEASURES
from tilescope.plans.sql import (
    CLIPPED_CTES,
    DATA_COLUMNS_SQL,
    IN_PERIOD_SQL,
    TRUSTED_CTES,
)
from tilescope.schema import DATA_COLUMNS, LANDED_TILE_SCHEMA, MEASURES, SLICE, TILE_SCHEMA
from tilescope.session import ensure_checkpoint_dir, work_dir
from tilescope.sources.lake import incomplete_slices, input_marks, read_layer, write_slices
from tilescope.sources.tables import current_data_rows, latest_landings, read_table

PERIOD_SLICES = [(t, y, q) for t in ("fixed", "mobile") for y, q in DEFAULT_PERIOD.quarters()]

DEFAULT_SINCE = dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc)


def clean_slices(raw: DataFrame, slices: list[tuple], profile: str = "intended",
                 period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Trusted rows of the listed slices only, each cleaned over all its rows."""
    return clean(raw.where(slice_predicate(slices)), PROFILE_MEASURES[profile], period=period)


def stale_slices(landed: DataFrame, since: dt.datetime, period: Period = DEFAULT_PERIOD) -> list[tuple]:
    """Slices of the period with any landing after ``since``. A handful of
    slice tuples reach the driver."""
    rows = (landed.where(in_period(period) & (F.col("landed_at") > F.lit(since)))
            .select(*SLICE).distinct().collect())
    return sorted(tuple(r) for r in rows)


def refresh_trusted(spark: SparkSession, landed: DataFrame, trusted_root: str,
                    since: dt.datetime) -> DataFrame:
    """Re-cleans the slices that received landings after ``since`` over all
    their current rows and replaces just those slices under ``trusted_root``;
    a stale slice that cleans to nothing is emptied. Returns the new rows of
    the stale slices."""
    stale = stale_slices(landed, since)
    if not stale:
        return spark.createDataFrame([], TILE_SCHEMA).select(*DATA_COLUMNS)
    kept = clean_slices(current_data_rows(landed), stale)
    write_slices(kept, trusted_root, replace=stale)
    return read_layer(spark, trusted_root, TILE_SCHEMA).where(slice_predicate(stale)).select(*DATA_COLUMNS)


def refresh_trusted_slices(spark: SparkSession, base: str,
                           since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Builds the trusted layer, then refreshes the slices landed after
    ``since``; returns the refreshed slices' rows."""
    root = work_dir(spark, "trusted_refresh")
    landed = read_table(spark, base, "perf_tiles")
    write_slices(clean_slices(current_data_rows(landed), PERIOD_SLICES), root, replace=PERIOD_SLICES)
    return refresh_trusted(spark, landed, root, since)


def resume_trusted(spark: SparkSession, raw: DataFrame, trusted_root: str,
                   slices: list[tuple] = PERIOD_SLICES, marks: dict[tuple, int] | None = None) -> DataFrame:
    """Finishes an interrupted trusted run: slices whose rows do not match
    their commit entry (missing, half written), or whose raw rows changed since,
    are cleaned again and swapped in whole; other committed slices are left as they are. Returns the trusted
    layer as read back. The outcome does not depend on where the earlier run
    stopped, and running it again changes nothing. ``marks`` are the input_marks of the
    slices' raw rows, if the caller has them."""
    if marks is None:
        marks = input_marks(raw.where(slice_predicate(slices)))
    todo = incomplete_slices(spark, trusted_root, TILE_SCHEMA, slices, marks)
    if todo:
        write_slices(clean_slices(raw, todo), trusted_root, replace=todo, marks=marks)
    return read_layer(spark, trusted_root, TILE_SCHEMA).where(slice_predicate(slices)).select(*DATA_COLUMNS)


def register_tables(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Registers the four tables of the delivery in folder ``root`` in ``database``
    (replacing earlier entries) and returns each table's row count as read
    through the catalog."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    tables = {"fato": f"{root}/fato", "dim_Localizacao": f"{root}/dim/dim_Localizacao",
              "dim_Periodo": f"{root}/dim/dim_Periodo", "dim_Tipo": f"{root}/dim/dim_Tipo"}
    counts = None
    for name, path in tables.items():
        qualified = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
        c = spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name.lower()).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def register_delivery_tables(spark: SparkSession, base: str,
                             database: str = "tilescope_delivery") -> DataFrame:
    """Delivers the star schema and registers its four tables by name."""
    root = work_dir(spark, "delivery_registered")
    publish_star(spark, clipped_rows(spark, base), root)
    return register_tables(spark, current_delivery(spark, root), database)


STAGES = ["raw", "trusted", "quality", "fato", "dim_Localizacao", "dim_Periodo", "dim_Tipo"]


def input_state(landed: DataFrame, rules: DataFrame) -> str:
    """Identifies what a refresh reads: every file's latest landing and the rules."""
    files = latest_landings(landed).agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("source_file", "landed_at"))).first()
    declared = rules.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*rules.columns))).first()
    return ":".join(map(str, [*files, *declared]))


def done_stages(spark: SparkSession, root: str, run: str) -> set[str]:
    """Stages of the refresh under ``root`` already marked done for ``run``."""
    try:
        marks = spark.read.schema("stage string, run string, done_at timestamp").parquet(f"{root}/_stages")
        return {r[0] for r in marks.where(F.col("run") == run).select("stage").collect()}
    except AnalysisException:
        return set()


def mark_stage_done(spark: SparkSession, root: str, stage: str, run: str) -> None:
    """Records that ``stage`` of the refresh under ``root`` finished for ``run``."""
    (spark.createDataFrame([(stage, run)], "stage string, run string").withColumn("done_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(f"{root}/_stages"))


def run_refresh(spark: SparkSession, base: str, root: str, run_id: str = "refresh") -> DataFrame:
    """Landing, cleaning, validation and delivery in order under ``root``.

    Each stage writes its output with overwrite semantics and is then marked
    done for this run id and this state of the input. A rerun on the same input
    skips stages already done and repeats the interrupted one, so a run stopped
    at any stage ends with the same tables as an uninterrupted one; new landings
    or another run id make every stage run again. Quality failures are reported
    and never stop the run. Returns one row per stage with its row count.
    """
    landed, rules = read_table(spark, base, "perf_tiles"), read_table(spark, base, "quality_rules")
    run = f"{run_id}:{input_state(landed, rules)}"
    done = done_stages(spark, root, run)
    raw_root, trusted_root = f"{root}/raw", f"{root}/trusted"
    results_root, star_root = f"{root}/quality_results", f"{root}/delivery"
    if "raw" not in done:
        run_landing_job(spark, landed, raw_root)
        mark_stage_done(spark, root, "raw", run)
    raw = read_layer(spark, raw_root, LANDED_TILE_SCHEMA)
    if "trusted" not in done:
        resume_trusted(spark, raw.select(*DATA_COLUMNS), trusted_root)
        mark_stage_done(spark, root, "trusted", run)
    trusted = read_layer(spark, trusted_root, TILE_SCHEMA).where(in_period()).select(*DATA_COLUMNS)
    if "quality" not in done:
        results = evaluate_rules(rules, {"raw": raw, "trusted": trusted}).select(*RESULT_COLUMNS)
        publish_results(results, results_root, run_id)
        mark_stage_done(spark, root, "quality", run)
    if "delivery" not in done:
        run_delivery_job(spark, trusted, star_root)
        mark_stage_done(spark, root, "delivery", run)
    star = read_star(spark, star_root)
    parts = {
        "raw": raw, "trusted": trusted, "quality": published_results(spark, results_root, run_id), "fato": star.fact,
        "dim_Localizacao": star.dim_location, "dim_Periodo": star.dim_period, "dim_Tipo": star.dim_type,
    }
    out = None
    for stage in STAGES:
        c = parts[stage].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(stage).alias("stage"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def end_to_end_refresh(spark: SparkSession, base: str) -> DataFrame:
    """One scheduled run of landing, cleaning, validation and delivery."""
    return run_refresh(spark, base, work_dir(spark, "end_to_end"))


def iterate_outlier_filter(distinct_rows: DataFrame, measures: list[str] = MEASURES,
                           k: float = SIGMA_K) -> DataFrame:
    """Drops rows above mean + k * sigma, slice by slice, until a pass removes nothing.

    Unlike the limit of a single cleaning, this one includes the mean. Without it,
    repeating the step would empty every slice. ``distinct_rows`` are rows after the
    repeated-row and null steps. Each pass is one aggregate (limits per slice, broadcast back) and one filter;
    the surviving rows are checkpointed to the shared checkpoint folder so
    the plan does not grow with the passes. Only per-slice removal counts
    reach the driver. Adds ``passes``: passes that removed rows in the slice.
    """
    spark = distinct_rows.sparkSession
    ensure_checkpoint_dir(spark)
    cur = distinct_rows.select(*DATA_COLUMNS).checkpoint(eager=True)
    passes: dict[tuple, int] = {}
    while True:
        spread = cur.groupBy(*SLICE).agg(*[(F.avg(m) + k * F.stddev_pop(m)).alias(f"limit_{m}") for m in measures])
        flagged = cur.join(F.broadcast(spread), SLICE) \
            .withColumn("_keep", within_limits(measures)).checkpoint(eager=True)
        removed = {tuple(r[:3]): r[3] for r in flagged.groupBy(*SLICE)
                   .agg(F.count_if(~F.col("_keep"))).collect()}
        hit = [s for s, n in removed.items() if n > 0]
        for s in hit:
            passes[s] = passes.get(s, 0) + 1
        # ``flagged`` is materialised, so the next pass starts from a short plan.
        cur = flagged.where(F.col("_keep")).select(*DATA_COLUMNS)
        if not hit:
            break
    counts = spark.createDataFrame([(*s, n) for s, n in passes.items()] or [("", 0, 0, 0)],
                                   "type string, year int, quarter int, passes int")
    return (cur.select(*DATA_COLUMNS).join(F.broadcast(counts), SLICE, "left")
            .select(*DATA_COLUMNS, F.coalesce(F.col("passes"), F.lit(0)).cast("int").alias("passes")))


def iterated_outlier_filter(spark: SparkSession, base: str) -> DataFrame:
    """Rows that remain when outliers are taken out again and again until none is left."""
    rows = current_data_rows(read_table(spark, base, "perf_tiles"))
    return iterate_outlier_filter(plan_cleaning(rows).complete.select(*DATA_COLUMNS).distinct())


REFRESH_TRUSTED_SLICES_SQL = f"""WITH {TRUSTED_CTES}
SELECT {DATA_COLUMNS_SQL} FROM trusted
WHERE (type, year, quarter) IN (SELECT DISTINCT type, year, quarter FROM perf_tiles
                                WHERE landed_at > TIMESTAMPTZ '2023-06-01 00:00:00+00' AND {IN_PERIOD_SQL})"""

REGISTER_DELIVERY_TABLES_SQL = f"""WITH {CLIPPED_CTES}
SELECT 'fato' AS table_name, count(*) AS row_count FROM clipped
UNION ALL SELECT 'dim_localizacao', count(*) FROM (SELECT DISTINCT quadrante, tile FROM clipped)
UNION ALL SELECT 'dim_periodo', 5
UNION ALL SELECT 'dim_tipo', 2"""

END_TO_END_REFRESH_SQL = f"""WITH {CLIPPED_CTES}
SELECT 'raw' AS stage, count(*) AS row_count FROM current_rows
UNION ALL SELECT 'trusted', count(*) FROM trusted
UNION ALL SELECT 'quality', count(*) FROM quality_rules WHERE enabled
UNION ALL SELECT 'fato', count(*) FROM clipped
UNION ALL SELECT 'dim_Localizacao', count(*) FROM (SELECT DISTINCT quadrante, tile FROM clipped)
UNION ALL SELECT 'dim_Periodo', 5
UNION ALL SELECT 'dim_Tipo', 2"""
