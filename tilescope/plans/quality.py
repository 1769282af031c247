"""Data-quality jobs: the declared rule suite, the same rules on every slice,
publishing outcomes, monitoring summaries, quarantine and key checks."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilescope.config import DEFAULT_PERIOD
from tilescope.functions.geo import (
    is_zoom16_key,
    quadkey_x,
    quadkey_y,
    tile_latitude,
    tile_longitude,
    tile_north_lat,
    tile_west_lon,
)
from tilescope.functions.periods import in_period
from tilescope.operators.cleaning import plan_cleaning
from tilescope.operators.quality import evaluate_layer, load_rules, slice_predicate, with_outcome
from tilescope.plans.sql import CURRENT_ROWS_CTE, IN_PERIOD_SQL, TRUSTED_CTES, first_vertex_sql
from tilescope.schema import DATA_COLUMNS, SLICE
from tilescope.session import work_dir
from tilescope.sources.tables import read_current, read_table

PUBLISHED = ("rule_id long, rule_type string, column_name string, metric double, passed boolean, run_id string, "
             "ruleset string")
RESULT_COLUMNS = ["rule_id", "ruleset", "rule_type", "column_name", "metric", "passed"]

PERIOD_SLICES = [(t, y, q) for t in ("fixed", "mobile") for y, q in DEFAULT_PERIOD.quarters()]


def target_slices(rules_df: DataFrame) -> list[tuple]:
    """The slices that enabled rules are declared for."""
    return sorted(tuple(r) for r in rules_df.where("enabled").select(
        "target_type", "target_year", "target_quarter").distinct().collect())


def layer_rows(spark: SparkSession, base: str, rules_df: DataFrame, slices: list[tuple]) -> dict[str, DataFrame]:
    """The rows of ``slices`` that each layer name refers to: raw = current rows, all
    columns; trusted = the cleaned rows. A digest stands for the polygon texts unless
    a rule reads values from them."""
    raw = read_current(spark, base).where(slice_predicate(slices))
    plan = plan_cleaning(raw.select(*DATA_COLUMNS))
    reads_texts = any(r.column_name == "tile" and r.rule_type == "ColumnValues" for r in load_rules(rules_df))
    return {"raw": raw, "trusted": plan.kept if reads_texts else plan.kept_where()}


def evaluate_rules(rules_df: DataFrame, layers: dict[str, DataFrame], all_period_slices: bool = False) -> DataFrame:
    """Metrics and outcomes of the enabled rules of ``rules_df`` on ``layers``:
    on each rule's own target slice, or on every slice of the period. One
    aggregate per layer; without enabled rules the result is empty."""
    rules = load_rules(rules_df)
    parts = [evaluate_layer(layers["raw"], [], [])]
    for layer in sorted({r.layer for r in rules}):
        mine = [r for r in rules if r.layer == layer]
        if all_period_slices:
            slices = PERIOD_SLICES
        else:
            slices = target_slices(rules_df.where(F.col("layer") == layer))
        parts.append(evaluate_layer(layers[layer], mine, slices))
    metrics = parts[0]
    for p in parts[1:]:
        metrics = metrics.unionByName(p)
    out = with_outcome(metrics, rules_df.where(F.col("enabled")).select(
        "rule_id", "ruleset", "rule_type", "column_name", "comparator", "threshold", "threshold_high",
        "target_type", "target_year", "target_quarter"))
    if not all_period_slices:
        out = out.where((F.col("type") == F.col("target_type")) & (F.col("year") == F.col("target_year"))
                        & (F.col("quarter") == F.col("target_quarter")))
    return out


def validate_quality_suite(spark: SparkSession, base: str) -> DataFrame:
    """Each enabled rule on its target slice of its layer: metric and outcome."""
    rules = read_table(spark, base, "quality_rules")
    return evaluate_rules(rules, layer_rows(spark, base, rules, target_slices(rules))).select(*RESULT_COLUMNS)


def validate_all_slices(spark: SparkSession, base: str) -> DataFrame:
    """Each enabled rule on every slice of the period, empty slices included."""
    rules = read_table(spark, base, "quality_rules")
    return evaluate_rules(rules, layer_rows(spark, base, rules, PERIOD_SLICES), all_period_slices=True).select(*SLICE, *RESULT_COLUMNS)


def publish_results(results: DataFrame, root: str, run_id: str) -> DataFrame:
    """Stores a run's outcomes under ``root``, partitioned by run and rule set.
    Publishing the same run again replaces it whole, rule sets that are gone
    included; other runs stay."""
    (results.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("ruleset").parquet(f"{root}/run_id={quote(run_id, safe='')}"))
    return published_results(results.sparkSession, root, run_id)


def published_results(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """The stored outcomes of one run. Run ids stay text, whatever they look like."""
    return spark.read.schema(PUBLISHED).parquet(root).where(F.col("run_id") == run_id).select(
        "run_id", "ruleset", "rule_id", "rule_type", "column_name", "metric", "passed")


def publish_quality_results(spark: SparkSession, base: str, run_id: str = "run-0001") -> DataFrame:
    """The suite's outcomes published under ``run_id``, as read back."""
    return publish_results(validate_quality_suite(spark, base), work_dir(spark, "quality_results"), run_id)


def ruleset_summary(results: DataFrame) -> DataFrame:
    return (results.groupBy("ruleset").agg(
        F.count(F.lit(1)).alias("rules"), F.count_if(F.col("passed")).alias("passed"),
        F.count_if(~F.col("passed")).alias("failed"))
        .withColumn("all_passed", F.col("failed") == 0))


def quality_metrics_by_ruleset(spark: SparkSession, base: str) -> DataFrame:
    """Passed and failed rules per rule set, for monitoring."""
    return ruleset_summary(validate_quality_suite(spark, base))


def _quality_sql(all_slices: bool) -> str:
    raw_cols = "'quadkey','tile','avg_d_kbps','avg_u_kbps','avg_lat_ms','avg_lat_down_ms','avg_lat_up_ms','tests','devices','type','year','quarter','source_file','landed_at'"
    trusted_cols = "'quadkey','tile','avg_d_kbps','avg_u_kbps','avg_lat_ms','avg_lat_down_ms','avg_lat_up_ms','tests','devices','type','year','quarter'"
    text = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in DATA_COLUMNS)
    if all_slices:
        targets = ("SELECT r.*, s.type, s.year, s.quarter FROM rules r, "
                   "(SELECT t AS type, y AS year, q AS quarter FROM (VALUES ('fixed'), ('mobile')) a(t), "
                   "(VALUES (2022, 1), (2022, 2), (2022, 3), (2022, 4), (2023, 1)) b(y, q)) s")
    else:
        targets = "SELECT r.*, target_type AS type, target_year AS year, target_quarter AS quarter FROM rules r"
    return f"""WITH {TRUSTED_CTES},
layer_rows AS (
  SELECT 'raw' AS layer, {text}, CAST(source_file AS VARCHAR) AS source_file, CAST(landed_at AS VARCHAR) AS landed_at FROM current_rows
  UNION ALL
  SELECT 'trusted' AS layer, {text}, NULL AS source_file, NULL AS landed_at FROM trusted
),
rules AS (SELECT * FROM quality_rules WHERE enabled),
targets AS ({targets}),
n AS (SELECT layer, type AS t, year AS y, quarter AS q, count(*) AS n FROM layer_rows GROUP BY ALL),
long AS (UNPIVOT (SELECT layer, type AS t, year AS y, quarter AS q, * EXCLUDE (layer) FROM layer_rows)
         ON quadkey, tile, avg_d_kbps, avg_u_kbps, avg_lat_ms, avg_lat_down_ms, avg_lat_up_ms, tests, devices,
            type, year, quarter, source_file, landed_at
         INTO NAME column_name VALUE v),
m AS (
  SELECT g.*, n.n AS rows_,
    (CASE g.layer WHEN 'raw' THEN g.column_name IN ({raw_cols}) ELSE g.column_name IN ({trusted_cols}) END) AS has_col,
    (SELECT count(*) FROM long l WHERE l.layer = g.layer AND l.t = g.type AND l.y = CAST(g.year AS VARCHAR)
        AND l.q = CAST(g.quarter AS VARCHAR) AND l.column_name = g.column_name) AS nn,
    (SELECT count(DISTINCT v) FROM long l WHERE l.layer = g.layer AND l.t = g.type AND l.y = CAST(g.year AS VARCHAR)
        AND l.q = CAST(g.quarter AS VARCHAR) AND l.column_name = g.column_name) AS nd,
    (SELECT count(*) FROM long l WHERE l.layer = g.layer AND l.t = g.type AND l.y = CAST(g.year AS VARCHAR)
        AND l.q = CAST(g.quarter AS VARCHAR) AND l.column_name = g.column_name
        AND CASE g.comparator WHEN '>' THEN TRY_CAST(v AS DOUBLE) > g.threshold
                              WHEN '<' THEN TRY_CAST(v AS DOUBLE) < g.threshold
                              WHEN 'between' THEN TRY_CAST(v AS DOUBLE) BETWEEN g.threshold AND g.threshold_high END) AS ok
  FROM targets g LEFT JOIN n ON n.layer = g.layer AND n.t = g.type AND n.y = CAST(g.year AS VARCHAR)
    AND n.q = CAST(g.quarter AS VARCHAR)
),
metric AS (
  SELECT *, CASE rule_type
      WHEN 'ColumnExists' THEN CASE WHEN has_col THEN 1.0 ELSE 0.0 END
      WHEN 'RowCount' THEN coalesce(rows_, 0)::DOUBLE
      WHEN 'Completeness' THEN CASE WHEN has_col THEN nn::DOUBLE / nullif(rows_, 0) END
      WHEN 'ColumnValues' THEN CASE WHEN has_col THEN ok::DOUBLE / nullif(nn, 0) END
      WHEN 'IsUnique' THEN CASE WHEN has_col THEN nd::DOUBLE / nullif(nn, 0) END
      WHEN 'IsPrimaryKey' THEN CASE WHEN has_col THEN nd::DOUBLE / nullif(rows_, 0) END END AS metric
  FROM m
)
SELECT type, year, quarter, rule_id, ruleset, rule_type, column_name, metric,
  coalesce(CASE WHEN rule_type IN ('Completeness', 'RowCount') THEN
      CASE comparator WHEN '>' THEN metric > threshold WHEN '<' THEN metric < threshold
                      WHEN 'between' THEN metric BETWEEN threshold AND threshold_high END
    ELSE metric = 1.0 END, false) AS passed
FROM metric"""


VALIDATE_QUALITY_SUITE_SQL = _quality_sql(False)
VALIDATE_ALL_SLICES_SQL = _quality_sql(True)

QUALITY_METRICS_BY_RULESET_SQL = f"""WITH res AS ({VALIDATE_QUALITY_SUITE_SQL})
SELECT ruleset, count(*) AS rules, count(*) FILTER (WHERE passed) AS passed,
       count(*) FILTER (WHERE NOT passed) AS failed, count(*) FILTER (WHERE NOT passed) = 0 AS all_passed
FROM res GROUP BY ruleset"""

PUBLISH_QUALITY_RESULTS_SQL = f"""WITH res AS ({VALIDATE_QUALITY_SUITE_SQL})
SELECT 'run-0001' AS run_id, ruleset, rule_id, rule_type, column_name, metric, passed FROM res"""


def bad_row_reasons() -> F.Column:
    """Sorted, distinct reasons a raw row breaks the validity rules."""
    required = ["quadkey", "tile", "avg_d_kbps", "avg_u_kbps", "avg_lat_ms", "tests", "devices"]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()

    def out_of_range(c: str) -> F.Column:
        return F.col(c).isNotNull() & ~((F.col(c) > 0) & (F.col(c) < 10_000_000))

    no_coords = F.col("tile").isNotNull() & (tile_longitude().isNull() | tile_latitude().isNull())
    bad_key = F.col("quadkey").isNotNull() & ~is_zoom16_key("quadkey")
    reasons = [(any_null, "null_value"), (out_of_range("avg_d_kbps"), "download_range"),
               (out_of_range("avg_u_kbps"), "upload_range"), (no_coords, "no_coordinates"),
               (bad_key, "bad_quadkey")]
    return F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(label)) for c, label in reasons])))


QUARANTINE_COLUMNS = ["quadkey", "tile", "avg_d_kbps", "avg_u_kbps", "avg_lat_ms", "tests", "devices",
                      "type", "year", "quarter", "source_file", "reasons"]


def quarantine(current: DataFrame) -> DataFrame:
    """Current rows of the period that break a validity rule, with reasons."""
    flagged = current.where(in_period()).withColumn("reasons", bad_row_reasons())
    return flagged.where(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS)


def quarantine_bad_rows(spark: SparkSession, base: str) -> DataFrame:
    """Writes the quarantine table of bad raw rows and returns it as read back."""
    root = work_dir(spark, "quarantine")
    bad = quarantine(read_current(spark, base))
    bad.write.mode("overwrite").partitionBy(*SLICE).parquet(root)
    # With the schema given, a table without bad rows reads as empty.
    return spark.read.schema(bad.schema).parquet(root).select(*QUARANTINE_COLUMNS)


QUARANTINE_BAD_ROWS_SQL = f"""WITH {CURRENT_ROWS_CTE},
r AS (SELECT *, list_sort(list_filter([
    CASE WHEN quadkey IS NULL OR tile IS NULL OR avg_d_kbps IS NULL OR avg_u_kbps IS NULL OR avg_lat_ms IS NULL
              OR tests IS NULL OR devices IS NULL THEN 'null_value' END,
    CASE WHEN avg_d_kbps IS NOT NULL AND NOT (avg_d_kbps > 0 AND avg_d_kbps < 10000000) THEN 'download_range' END,
    CASE WHEN avg_u_kbps IS NOT NULL AND NOT (avg_u_kbps > 0 AND avg_u_kbps < 10000000) THEN 'upload_range' END,
    CASE WHEN tile IS NOT NULL AND ({first_vertex_sql(1)} IS NULL OR {first_vertex_sql(2)} IS NULL) THEN 'no_coordinates' END,
    CASE WHEN quadkey IS NOT NULL AND NOT regexp_matches(quadkey, '^[0-3]{{16}}$') THEN 'bad_quadkey' END
  ], lambda x: x IS NOT NULL)) AS reasons FROM current_rows WHERE {IN_PERIOD_SQL})
SELECT quadkey, tile, avg_d_kbps, avg_u_kbps, avg_lat_ms, tests, devices, type, year, quarter, source_file, reasons
FROM r WHERE len(reasons) > 0"""


def key_consistency(current: DataFrame) -> DataFrame:
    """Distinct (quadkey, tile) pairs with a zoom-16 key and both
    coordinates: the corner the key encodes against the polygon's first
    vertex, consistent within 1e-7 degrees."""
    pairs = (current.select("quadkey", "tile").where(is_zoom16_key("quadkey")).distinct()
             .withColumn("longitude", tile_longitude().cast("double"))
             .withColumn("latitude", tile_latitude().cast("double"))
             .where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()))
    out = (pairs.withColumn("expected_lon", tile_west_lon(quadkey_x()))
           .withColumn("expected_lat", tile_north_lat(quadkey_y())))
    ok = ((F.abs(F.col("longitude") - F.col("expected_lon")) <= 1e-7)
          & (F.abs(F.col("latitude") - F.col("expected_lat")) <= 1e-7))
    return out.select("quadkey", "tile", "expected_lon", "expected_lat", "longitude", "latitude",
                      ok.alias("consistent"))


def quadkey_tile_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Whether each tile key matches the north-west corner of its polygon."""
    return key_consistency(read_current(spark, base))


def _decode_sql(axis: str) -> str:
    bit = "d % 2" if axis == "x" else "d // 2"
    terms = " + ".join(f"({bit.replace('d', f'CAST(substr(quadkey, {i + 1}, 1) AS INT)')}) * {1 << (15 - i)}"
                       for i in range(16))
    return f"({terms})"


QUADKEY_TILE_CONSISTENCY_SQL = f"""WITH {CURRENT_ROWS_CTE},
p AS (SELECT DISTINCT quadkey, tile FROM current_rows WHERE regexp_matches(quadkey, '^[0-3]{{16}}$')),
c AS (SELECT quadkey, tile, {first_vertex_sql(1)}::DOUBLE AS longitude, {first_vertex_sql(2)}::DOUBLE AS latitude,
        {_decode_sql('x')} AS x, {_decode_sql('y')} AS y FROM p),
e AS (SELECT *, x * 360.0 / 65536 - 180 AS expected_lon,
        degrees(atan(sinh(pi() * (1 - 2.0 * y / 65536)))) AS expected_lat
      FROM c WHERE longitude IS NOT NULL AND latitude IS NOT NULL)
SELECT quadkey, tile, expected_lon, expected_lat, longitude, latitude,
       abs(longitude - expected_lon) <= 1e-7 AND abs(latitude - expected_lat) <= 1e-7 AS consistent
FROM e"""
