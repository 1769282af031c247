"""Profiles, cleaning accounts and per-slice summaries of the raw and trusted
layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilescope.config import DEFAULT_PERIOD
from tilescope.functions.periods import in_period, quarter_start_date
from tilescope.functions.stats import ratio, weighted_mean
from tilescope.operators import profiling as prof
from tilescope.operators.cleaning import collapse_copies, plan_cleaning, slice_accounts, within_limits
from tilescope.plans.sql import (
    CURRENT_ROWS_CTE,
    DATA_COLUMNS_SQL,
    IN_PERIOD_SQL,
    TRUSTED_CTES,
)
from tilescope.plans.trusted import trusted_rows
from tilescope.schema import DATA_COLUMNS, MEASURES, NUMERIC, OPTIONAL, SLICE
from tilescope.sources.tables import latest_landings, read_current_data, read_table


def duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """Per slice, all slices: current rows, distinct rows, surplus copies and
    rows that occur more than once."""
    return prof.duplicate_report(collapse_copies(read_current_data(spark, base)))


DUPLICATE_REPORT_SQL = f"""WITH {CURRENT_ROWS_CTE},
g AS (SELECT {DATA_COLUMNS_SQL}, count(*) AS c FROM current_rows GROUP BY ALL)
SELECT type, year, quarter, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS surplus, count(*) FILTER (WHERE c > 1) AS duplicated_groups
FROM g GROUP BY type, year, quarter"""


def null_row_report(spark: SparkSession, base: str) -> DataFrame:
    """Per slice of the period and data column, over distinct rows: rows,
    nulls in the column, rows the null step removes, and whether the column
    counts in the null step."""
    plan = plan_cleaning(read_current_data(spark, base))
    nulls = prof.null_counts(plan.distinct_rows, DATA_COLUMNS)
    # Small per-slice tables: accounts, optional-column flags, rows after the null step.
    limits = (slice_accounts(plan).join(plan.flags.drop("raw_rows"), SLICE)
              .join(plan.limits.select(*SLICE, "after_null_rows"), SLICE, "left")
              .select(*SLICE, (F.col("distinct_rows") - F.coalesce(F.col("after_null_rows"), F.lit(0)))
                      .alias("null_rows"), *[F.col(f"has_{c}") for c in OPTIONAL]))
    counted = F.lit(True)
    for c in OPTIONAL:
        counted = F.when(F.col("column_name") == c, F.col(f"has_{c}")).otherwise(counted)
    return (nulls.join(F.broadcast(limits), SLICE)
            .select(*SLICE, "column_name", "rows", "null_values",
                    F.col("null_rows").cast("long").alias("null_rows"),
                    counted.alias("counted")))


NULL_ROW_REPORT_SQL = f"""WITH {TRUSTED_CTES},
cols AS (SELECT unnest(['quadkey','tile','avg_d_kbps','avg_u_kbps','avg_lat_ms','avg_lat_down_ms',
                        'avg_lat_up_ms','tests','devices','type','year','quarter']) AS column_name),
base AS (SELECT type, year, quarter, count(*) AS rows,
    count(*) FILTER (WHERE quadkey IS NULL) AS n_quadkey, count(*) FILTER (WHERE tile IS NULL) AS n_tile,
    count(*) FILTER (WHERE avg_d_kbps IS NULL) AS n_avg_d_kbps, count(*) FILTER (WHERE avg_u_kbps IS NULL) AS n_avg_u_kbps,
    count(*) FILTER (WHERE avg_lat_ms IS NULL) AS n_avg_lat_ms, count(*) FILTER (WHERE avg_lat_down_ms IS NULL) AS n_avg_lat_down_ms,
    count(*) FILTER (WHERE avg_lat_up_ms IS NULL) AS n_avg_lat_up_ms, count(*) FILTER (WHERE tests IS NULL) AS n_tests,
    count(*) FILTER (WHERE devices IS NULL) AS n_devices
  FROM distinct_rows GROUP BY ALL),
kept AS (SELECT type, year, quarter, count(*) AS after_null FROM after_null GROUP BY ALL)
SELECT b.type, b.year, b.quarter, c.column_name, b.rows,
  CASE c.column_name WHEN 'quadkey' THEN n_quadkey WHEN 'tile' THEN n_tile WHEN 'avg_d_kbps' THEN n_avg_d_kbps
    WHEN 'avg_u_kbps' THEN n_avg_u_kbps WHEN 'avg_lat_ms' THEN n_avg_lat_ms WHEN 'avg_lat_down_ms' THEN n_avg_lat_down_ms
    WHEN 'avg_lat_up_ms' THEN n_avg_lat_up_ms WHEN 'tests' THEN n_tests WHEN 'devices' THEN n_devices ELSE 0 END AS null_values,
  b.rows - coalesce(k.after_null, 0) AS null_rows,
  CASE c.column_name WHEN 'avg_lat_down_ms' THEN f.has_down WHEN 'avg_lat_up_ms' THEN f.has_up ELSE true END AS counted
FROM base b CROSS JOIN cols c
JOIN optional_flags f ON b.type = f.type AND b.year = f.year AND b.quarter = f.quarter
LEFT JOIN kept k ON b.type = k.type AND b.year = k.year AND b.quarter = k.quarter"""


def sigma_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """Per slice of the period and measure: rows after the null step,
    population sigma, the 3-sigma limit and the rows above it."""
    plan = plan_cleaning(read_current_data(spark, base))
    above = plan.limited.groupBy(*SLICE).agg(
        *[F.count_if(F.col(m).cast("double") > F.col(f"limit_{m}")).alias(f"{m}__above")
          for m in MEASURES])
    lim = plan.limits.where(F.col("after_null_rows") > 0).select(
        *SLICE, "after_null_rows",
        *[F.col(f"sigma_{m}").alias(f"{m}__sigma") for m in MEASURES],
        *[F.col(f"limit_{m}").alias(f"{m}__sigma_limit") for m in MEASURES])
    parts = []
    for m in MEASURES:
        parts += [f"'{m}'", f"`{m}__sigma`", f"`{m}__sigma_limit`", f"`{m}__above`"]
    return (lim.join(above, SLICE)
            .selectExpr(*SLICE, "CAST(after_null_rows AS BIGINT) AS rows",
                        f"stack({len(MEASURES)}, {', '.join(parts)}) AS (measure, sigma, sigma_limit, above)")
            .select(*SLICE, "measure", "rows", "sigma", "sigma_limit", "above"))


SIGMA_THRESHOLDS_SQL = f"""WITH {TRUSTED_CTES},
m AS (SELECT unnest(['avg_d_kbps','avg_u_kbps','avg_lat_ms','tests','devices']) AS measure),
v AS (SELECT a.type, a.year, a.quarter, m.measure,
        CASE m.measure WHEN 'avg_d_kbps' THEN avg_d_kbps WHEN 'avg_u_kbps' THEN avg_u_kbps
          WHEN 'avg_lat_ms' THEN avg_lat_ms WHEN 'tests' THEN tests ELSE devices END AS x
      FROM after_null a CROSS JOIN m),
s AS (SELECT type, year, quarter, measure, count(*) AS rows, stddev_pop(x) AS sigma FROM v GROUP BY ALL)
SELECT s.type, s.year, s.quarter, s.measure, s.rows, s.sigma, 3 * s.sigma AS sigma_limit,
       (SELECT count(*) FROM v WHERE v.type = s.type AND v.year = s.year AND v.quarter = s.quarter
          AND v.measure = s.measure AND v.x > 3 * s.sigma) AS above
FROM s"""


def profile_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Per slice and numeric column of the current rows: count, mean, sample
    sigma, min and max."""
    return prof.profile_numeric(read_current_data(spark, base), NUMERIC)


def _profile_numeric_sql() -> str:
    parts = []
    for c in NUMERIC:
        parts.append(f"SELECT type, year, quarter, '{c}' AS measure, count({c}) AS count, avg({c}) AS mean, "
                     f"stddev_samp({c}) AS stddev, min({c}) AS min_value, max({c}) AS max_value "
                     f"FROM current_rows GROUP BY ALL")
    return f"WITH {CURRENT_ROWS_CTE}\n" + "\nUNION ALL ".join(parts)


PROFILE_NUMERIC_SQL = _profile_numeric_sql()


def profile_text(spark: SparkSession, base: str) -> DataFrame:
    """Per slice, for ``quadkey`` and ``tile`` of the current rows: count,
    empty strings, extremes, lengths and numeric reading."""
    return prof.profile_text(read_current_data(spark, base), ["quadkey", "tile"])


def _profile_text_sql() -> str:
    parts = []
    for c in ["quadkey", "tile"]:
        num = (f"CASE WHEN regexp_matches({c}, '{prof.DECIMAL_TEXT}') "
               f"THEN TRY_CAST(trim({c}) AS DOUBLE) END")
        parts.append(
            f"SELECT type, year, quarter, '{c}' AS column_name, count({c}) AS count, "
            f"count(*) FILTER (WHERE {c} = '') AS empty, min({c}) AS min_value, max({c}) AS max_value, "
            f"CAST(min(length({c})) AS INT) AS min_length, CAST(max(length({c})) AS INT) AS max_length, "
            f"avg({num}) AS numeric_mean, stddev_samp({num}) AS numeric_stddev "
            f"FROM current_rows GROUP BY ALL")
    return f"WITH {CURRENT_ROWS_CTE}\n" + "\nUNION ALL ".join(parts)


PROFILE_TEXT_SQL = _profile_text_sql()

PREVIEW_ORDER = ["type", "year", "quarter", "quadkey", "tile", "avg_d_kbps", "avg_u_kbps",
                 "avg_lat_ms", "tests", "devices", "avg_lat_down_ms", "avg_lat_up_ms"]


def preview(rows: DataFrame, n: int = 5, order: list[str] = PREVIEW_ORDER) -> DataFrame:
    """The first ``n`` rows in a total order, nulls first. A per-partition
    top-n merged once, never a full sort."""
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n).select(*order)


def preview_rows(spark: SparkSession, base: str) -> DataFrame:
    """The first five trusted rows in a total order."""
    return preview(trusted_rows(spark, base))


PREVIEW_ROWS_SQL = f"""WITH {TRUSTED_CTES}
SELECT {', '.join(PREVIEW_ORDER)} FROM trusted
ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in PREVIEW_ORDER)} LIMIT 5"""


def slice_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Every slice present in ``perf_tiles``: first day, whether it is in the
    period, all and current rows, files and the latest landing."""
    landed = read_table(spark, base, "perf_tiles").select(*SLICE, "source_file", "landed_at")
    latest = latest_landings(landed).withColumnRenamed("landed_at", "_file_last")
    flagged = landed.join(latest, "source_file")
    return (flagged.groupBy(*SLICE).agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(F.col("landed_at") == F.col("_file_last")).alias("current_rows"),
        F.count_distinct("source_file").alias("files"),
        F.max("landed_at").alias("last_landed_at"))
        .select(*SLICE, quarter_start_date().alias("start_date"),
                in_period(DEFAULT_PERIOD).alias("in_period"),
                "all_rows", "current_rows", "files", "last_landed_at"))


SLICE_INVENTORY_SQL = f"""WITH l AS (SELECT source_file, max(landed_at) AS m FROM perf_tiles GROUP BY 1)
SELECT type, year, quarter, make_date(year, quarter * 3 - 2, 1) AS start_date,
       {IN_PERIOD_SQL} AS in_period, count(*) AS all_rows,
       count(*) FILTER (WHERE p.landed_at = l.m) AS current_rows,
       count(DISTINCT p.source_file) AS files, max(p.landed_at) AS last_landed_at
FROM perf_tiles p JOIN l ON p.source_file = l.source_file GROUP BY type, year, quarter"""


def hot_keys(rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` keys with most rows: rows, slices, largest rows in one slice
    and share of all rows. Counts are pre-aggregated per (key, slice) with a
    map-side combine, so a hot key costs one partial row per task."""
    # Null keys stay in the per-slice counts so the total of all rows comes
    # from the same aggregate instead of a second pass over the rows.
    per_slice = rows.groupBy("quadkey", *SLICE).agg(F.count(F.lit(1)).alias("n"))
    # The condition reads the count, so it stays above the shared aggregate.
    named = per_slice.where(F.when(F.col("n") > 0, F.col("quadkey").isNotNull()))
    per_key = named.groupBy("quadkey").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("slices"),
        F.max("n").alias("max_per_slice"))
    top = per_key.orderBy(F.col("rows").desc(), F.col("quadkey").asc()).limit(k)
    total = per_slice.agg(F.sum("n")).scalar()
    # The window runs over the k rows left after the limit.
    rank = Window.orderBy(F.col("rows").desc(), F.col("quadkey").asc())
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), "quadkey",
                      "rows", "slices", "max_per_slice", ratio(F.col("rows"), total).alias("share"))


def hot_key_report(spark: SparkSession, base: str) -> DataFrame:
    """The 20 tile keys with most current rows, across all slices."""
    return hot_keys(read_current_data(spark, base))


HOT_KEY_REPORT_SQL = f"""WITH {CURRENT_ROWS_CTE},
ps AS (SELECT quadkey, type, year, quarter, count(*) AS n FROM current_rows WHERE quadkey IS NOT NULL GROUP BY ALL),
pk AS (SELECT quadkey, sum(n) AS rows, count(*) AS slices, max(n) AS max_per_slice FROM ps GROUP BY quadkey)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, quadkey) AS INT) AS rank, quadkey,
       CAST(rows AS BIGINT) AS rows, slices, max_per_slice,
       rows / (SELECT count(*) FROM current_rows) AS share
FROM pk ORDER BY rows DESC, quadkey LIMIT 20"""


def device_test_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per slice of trusted rows: tiles, tests, devices, tests per device and
    the share of single-device tiles."""
    return (trusted_rows(spark, base, texts=False).groupBy(*SLICE).agg(
        F.count(F.lit(1)).alias("tiles"), F.sum("tests").alias("tests"),
        F.sum("devices").alias("devices"), F.count_if(F.col("devices") == 1).alias("_single"))
        .select(*SLICE, "tiles", "tests", "devices",
                ratio(F.col("tests"), F.col("devices")).alias("tests_per_device"),
                ratio(F.col("_single"), F.col("tiles")).alias("single_device_share")))


DEVICE_TEST_SUMMARY_SQL = f"""WITH {TRUSTED_CTES}
SELECT type, year, quarter, count(*) AS tiles, CAST(sum(tests) AS BIGINT) AS tests,
       CAST(sum(devices) AS BIGINT) AS devices, sum(tests)::DOUBLE / nullif(sum(devices), 0) AS tests_per_device,
       (count(*) FILTER (WHERE devices = 1))::DOUBLE / count(*) AS single_device_share
FROM trusted GROUP BY ALL"""


def latency_under_load_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per slice, over trusted rows with both load latencies: idle, download
    and upload latency weighted by tests."""
    plan = plan_cleaning(read_current_data(spark, base))
    # One condition with the outlier test, so the filter stays above the
    # limits join and the de-duplicating shuffle is shared with the sigmas.
    loaded = F.col("avg_lat_down_ms").isNotNull() & F.col("avg_lat_up_ms").isNotNull()
    rows = plan.limited.where(F.when(within_limits(list(plan.measures)), loaded).otherwise(F.lit(False)))
    return rows.groupBy(*SLICE).agg(
        F.count(F.lit(1)).alias("tiles"), F.sum("tests").alias("tests"),
        weighted_mean("avg_lat_ms", "tests").alias("idle_ms"),
        weighted_mean("avg_lat_down_ms", "tests").alias("down_ms"),
        weighted_mean("avg_lat_up_ms", "tests").alias("up_ms"))


LATENCY_UNDER_LOAD_SUMMARY_SQL = f"""WITH {TRUSTED_CTES}
SELECT type, year, quarter, count(*) AS tiles, CAST(sum(tests) AS BIGINT) AS tests,
       sum(avg_lat_ms::DOUBLE * tests) / nullif(sum(tests), 0) AS idle_ms,
       sum(avg_lat_down_ms::DOUBLE * tests) / nullif(sum(tests), 0) AS down_ms,
       sum(avg_lat_up_ms::DOUBLE * tests) / nullif(sum(tests), 0) AS up_ms
FROM trusted WHERE avg_lat_down_ms IS NOT NULL AND avg_lat_up_ms IS NOT NULL GROUP BY ALL"""


def resolve_duplicate_keys(trusted: DataFrame) -> DataFrame:
    """One row per (slice, quadkey, tile): rows merged, summed tests and
    devices, and speeds and latency weighted by tests, rounded half away
    from zero."""
    def wround(c: str):
        return F.round(weighted_mean(c, "tests"), 0).cast("long")
    return trusted.groupBy(*SLICE, "quadkey", "tile").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("tests").alias("tests"),
        F.sum("devices").alias("devices"), wround("avg_d_kbps").alias("avg_d_kbps"),
        wround("avg_u_kbps").alias("avg_u_kbps"), wround("avg_lat_ms").alias("avg_lat_ms"))


def duplicate_key_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Trusted rows merged to one test-weighted row per key and tile per slice."""
    return resolve_duplicate_keys(trusted_rows(spark, base))


DUPLICATE_KEY_RESOLUTION_SQL = f"""WITH {TRUSTED_CTES}
SELECT type, year, quarter, quadkey, tile, count(*) AS rows, CAST(sum(tests) AS BIGINT) AS tests,
       CAST(sum(devices) AS BIGINT) AS devices,
       CAST(round(sum(avg_d_kbps::DOUBLE * tests) / nullif(sum(tests), 0)) AS BIGINT) AS avg_d_kbps,
       CAST(round(sum(avg_u_kbps::DOUBLE * tests) / nullif(sum(tests), 0)) AS BIGINT) AS avg_u_kbps,
       CAST(round(sum(avg_lat_ms::DOUBLE * tests) / nullif(sum(tests), 0)) AS BIGINT) AS avg_lat_ms
FROM trusted GROUP BY ALL"""
