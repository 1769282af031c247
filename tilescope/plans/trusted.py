"""Raw to trusted: the cleaning job and the reports that account for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilescope.config import DEFAULT_PERIOD, INTENDED, LITERAL, Period
from tilescope.operators.cleaning import clean, plan_cleaning, slice_accounts
from tilescope.plans.sql import DATA_COLUMNS_SQL, IN_PERIOD_SQL, TRUSTED_CTES, TRUSTED_LITERAL_CTES
from tilescope.schema import DATA_COLUMNS, MEASURES, TILE_SCHEMA
from tilescope.session import work_dir
from tilescope.sources.lake import read_layer, write_slices
from tilescope.sources.tables import read_current_data

PROFILE_MEASURES = {INTENDED: MEASURES, LITERAL: ["devices"]}


def trusted_rows(spark: SparkSession, base: str, profile: str = INTENDED,
                 period: Period = DEFAULT_PERIOD, texts: bool = True) -> DataFrame:
    """Lazy trusted rows from the current rows of ``perf_tiles`` under ``base``. Without
    ``texts`` a digest stands for each polygon text, and rows are collapsed only once."""
    plan = plan_cleaning(read_current_data(spark, base), PROFILE_MEASURES[profile], period=period)
    return plan.kept if texts else plan.kept_where()


def run_trusted_job(spark: SparkSession, raw: DataFrame, trusted_root: str,
                    profile: str = INTENDED, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Cleans ``raw`` (current rows) and replaces the period's slices under
    ``trusted_root``; processed slices that clean to nothing are emptied.
    Returns the trusted layer as read back, restricted to the period."""
    kept = clean(raw, PROFILE_MEASURES[profile], period=period)
    processed = [(t, y, q) for t in ("fixed", "mobile") for y, q in period.quarters()]
    write_slices(kept, trusted_root, replace=processed)
    return read_layer(spark, trusted_root, TILE_SCHEMA).select(*DATA_COLUMNS)


def clean_to_trusted(spark: SparkSession, base: str) -> DataFrame:
    """Cleans every slice of the period and writes the trusted layer; returns
    it as read back."""
    root = work_dir(spark, "trusted")
    return run_trusted_job(spark, read_current_data(spark, base), root, INTENDED)


def clean_to_trusted_literal(spark: SparkSession, base: str) -> DataFrame:
    """As clean_to_trusted, testing only ``devices`` for outliers."""
    root = work_dir(spark, "trusted_literal")
    return run_trusted_job(spark, read_current_data(spark, base), root, LITERAL)


CLEAN_TO_TRUSTED_SQL = f"WITH {TRUSTED_CTES}\nSELECT {DATA_COLUMNS_SQL} FROM trusted"

CLEAN_TO_TRUSTED_LITERAL_SQL = f"WITH {TRUSTED_LITERAL_CTES}\nSELECT {DATA_COLUMNS_SQL} FROM trusted"


def cleaning_stage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per slice of the period: raw rows, surplus copies, rows the null step
    removes, rows the outlier step removes and rows kept. The four parts add
    up to the raw rows."""
    plan = plan_cleaning(read_current_data(spark, base))
    kept = plan.flagged.groupBy("type", "year", "quarter").agg(
        F.count_if(F.col("_kept")).alias("trusted_rows"))
    accounts = (slice_accounts(plan)
                .join(plan.limits.select("type", "year", "quarter", "after_null_rows"),
                      ["type", "year", "quarter"], "left")
                .withColumn("after_null_rows", F.coalesce(F.col("after_null_rows"), F.lit(0))))
    return (accounts.join(kept, ["type", "year", "quarter"], "left")
            .select("type", "year", "quarter",
                    F.col("raw_rows").cast("long").alias("raw_rows"),
                    (F.col("raw_rows") - F.col("distinct_rows")).cast("long").alias("duplicate_surplus"),
                    (F.col("distinct_rows") - F.col("after_null_rows")).cast("long").alias("null_rows"),
                    (F.col("after_null_rows") - F.coalesce(F.col("trusted_rows"), F.lit(0)))
                    .cast("long").alias("outlier_rows"),
                    F.coalesce(F.col("trusted_rows"), F.lit(0)).cast("long").alias("trusted_rows")))


CLEANING_STAGE_COUNTS_SQL = f"""WITH {TRUSTED_CTES},
raw AS (SELECT type, year, quarter, count(*) AS raw_rows FROM current_rows WHERE {IN_PERIOD_SQL} GROUP BY ALL),
d AS (SELECT type, year, quarter, count(*) AS distinct_rows FROM distinct_rows GROUP BY ALL),
n AS (SELECT type, year, quarter, count(*) AS after_null FROM after_null GROUP BY ALL),
t AS (SELECT type, year, quarter, count(*) AS trusted_rows FROM trusted GROUP BY ALL)
SELECT raw.type, raw.year, raw.quarter, raw.raw_rows,
       raw.raw_rows - d.distinct_rows AS duplicate_surplus,
       d.distinct_rows - coalesce(n.after_null, 0) AS null_rows,
       coalesce(n.after_null, 0) - coalesce(t.trusted_rows, 0) AS outlier_rows,
       coalesce(t.trusted_rows, 0) AS trusted_rows
FROM raw JOIN d USING (type, year, quarter)
LEFT JOIN n USING (type, year, quarter) LEFT JOIN t USING (type, year, quarter)"""
