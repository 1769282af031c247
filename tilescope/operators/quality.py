"""Declarative data-quality rules evaluated as Spark aggregates.

A rule set is a small table of rule rows (``quality_rules``). Every rule that
reads one layer becomes one or two aggregate expressions, and all of them run
in a single grouped aggregate per layer: one pass over the layer's rows,
grouped by slice, however many rules there are. The per-slice results are
stacked to one row per rule and slice and joined back to the rules, so a
requested slice with no rows still gets a row for every rule.

Metrics (nulls ignored unless stated):

- ``ColumnExists``: 1.0 if the layer has the column, else 0.0; passes at 1.
- ``Completeness``: non-null values / rows; passes by its comparator.
- ``ColumnValues``: non-null values satisfying ``value comparator threshold``
  / non-null values; passes at 1.
- ``IsUnique``: distinct non-null values / non-null values; passes at 1.
- ``IsPrimaryKey``: distinct non-null values / rows; passes at 1.
- ``RowCount``: rows; passes by its comparator.

A zero denominator, or a missing column for any rule but ``ColumnExists``,
gives a null metric and a failure. ``passed`` is never null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilescope.schema import SLICE


@dataclass(frozen=True)
class Rule:
    rule_id: int
    ruleset: str
    layer: str
    rule_type: str
    column_name: str | None
    comparator: str | None
    threshold: float | None
    threshold_high: float | None


def load_rules(rules: DataFrame) -> list[Rule]:
    """Enabled rules as values. The rule table is configuration of a fixed,
    small size, so it is read to the driver to build the aggregates."""
    rows = (rules.where(F.col("enabled"))
            .select("rule_id", "ruleset", "layer", "rule_type", "column_name", "comparator",
                    "threshold", "threshold_high").collect())
    return [Rule(**r.asDict()) for r in rows]


def compare(x: Column, comparator: str | None, low: float | None, high: float | None) -> Column:
    """``x comparator low`` (or ``low <= x <= high`` for between)."""
    if comparator == "between":
        return (x >= F.lit(low)) & (x <= F.lit(high))
    ops = {">": x.__gt__, "<": x.__lt__, ">=": x.__ge__, "<=": x.__le__, "=": x.__eq__}
    if comparator not in ops or low is None:
        return F.lit(None).cast("boolean")
    return ops[comparator](F.lit(low))


def _metric_expr(rule: Rule, columns: list[str]) -> Column:
    """Aggregate expression giving the rule's metric over a group of rows."""
    rows = F.count(F.lit(1))
    has = rule.column_name in columns
    c = F.col(rule.column_name) if has else None
    t = rule.rule_type
    if t == "ColumnExists":
        return F.lit(1.0 if has else 0.0)
    if t == "RowCount":
        return rows.cast("double")
    if not has:
        return F.lit(None).cast("double")
    if t == "Completeness":
        return F.try_divide(F.count(c).cast("double"), rows.cast("double"))
    if t == "ColumnValues":
        # A text that is no number fails the rule instead of stopping the suite.
        ok = F.count_if(F.coalesce(compare(c.try_cast("double"), rule.comparator, rule.threshold, rule.threshold_high),
                                   F.lit(False)))
        return F.try_divide(ok.cast("double"), F.count(c).cast("double"))
    if t == "IsUnique":
        return F.try_divide(F.count_distinct(c).cast("double"), F.count(c).cast("double"))
    if t == "IsPrimaryKey":
        return F.try_divide(F.count_distinct(c).cast("double"), rows.cast("double"))
    return F.lit(None).cast("double")


def _empty_metric(rule: Rule, columns: list[str]) -> Column:
    """The metric of a rule over a slice with no rows."""
    if rule.rule_type == "ColumnExists":
        return F.lit(1.0 if rule.column_name in columns else 0.0)
    if rule.rule_type == "RowCount":
        return F.lit(0.0)
    return F.lit(None).cast("double")


def passed(rule_type: Column, comparator: Column, threshold: Column, high: Column,
           metric: Column) -> Column:
    """Outcome of a rule from its metric; false whenever the metric is null."""
    by_comparator = (F.when(comparator == "between", (metric >= threshold) & (metric <= high))
                     .when(comparator == ">", metric > threshold)
                     .when(comparator == "<", metric < threshold)
                     .when(comparator == ">=", metric >= threshold)
                     .when(comparator == "<=", metric <= threshold)
                     .when(comparator == "=", metric == threshold))
    cond = (F.when(rule_type.isin("Completeness", "RowCount"), by_comparator)
            .otherwise(metric == 1.0))
    return F.coalesce(cond, F.lit(False))


def evaluate_layer(rows: DataFrame, rules: list[Rule], slices: list[tuple[str, int, int]]) -> DataFrame:
    """Metrics of ``rules`` on every slice of ``slices`` (type, year, quarter)
    over ``rows`` of one layer, in one grouped aggregate.

    Returns: type, year, quarter, rule_id, metric — one row per rule and
    requested slice, slices without rows included.
    """
    cols = rows.columns
    spark = rows.sparkSession
    slice_df = spark.createDataFrame(slices, "type string, year int, quarter int")
    if not rules:
        return slice_df.select(*SLICE, F.lit(None).cast("long").alias("rule_id"),
                               F.lit(None).cast("double").alias("metric")).limit(0)
    # Plain comparisons, so the scan skips everything outside the slices.
    wanted = rows.where(slice_predicate(slices))
    aggs = [_metric_expr(r, cols).alias(f"m{r.rule_id}") for r in rules]
    per_slice = wanted.groupBy(*SLICE).agg(*aggs)
    stacked = per_slice.selectExpr(
        *SLICE, "stack({}, {}) AS (rule_id, metric)".format(
            len(rules), ", ".join(f"CAST({r.rule_id} AS BIGINT), CAST(`m{r.rule_id}` AS DOUBLE)"
                                  for r in rules)))
    # Every requested (slice, rule) pair, also for slices without rows.
    pairs = slice_df.select(*SLICE, F.explode(F.array(*[
        F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"),
                 _empty_metric(r, cols).alias("empty_metric")) for r in rules])).alias("_r")) \
        .select(*SLICE, "_r.*")
    # A slice with rows never leaves ColumnExists or RowCount null, and for
    # the other rules an empty slice's metric is null too, so coalesce only
    # ever fills in slices without rows.
    return (pairs.join(stacked, [*SLICE, "rule_id"], "left")
            .select(*SLICE, "rule_id", F.coalesce(F.col("metric"), F.col("empty_metric")).alias("metric")))


def slice_predicate(slices: list[tuple[str, int, int]]) -> Column:
    cond = F.lit(False)
    for t, y, q in slices:
        cond = cond | ((F.col("type") == t) & (F.col("year") == y) & (F.col("quarter") == q))
    return cond


def with_outcome(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Joins metrics to their rule rows (a small configuration table) and
    adds ``passed``."""
    j = metrics.join(F.broadcast(rules), "rule_id")
    return j.withColumn("passed", passed(F.col("rule_type"), F.col("comparator"), F.col("threshold"),
                                         F.col("threshold_high"), F.col("metric")))
