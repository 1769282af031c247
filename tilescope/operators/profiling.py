"""Profiles and counts of a layer, returned as tables instead of printed.

Each profile is one grouped aggregate with all statistics side by side,
turned into one row per column with ``stack``, so every column costs one pass
in total, not one pass each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilescope.schema import SLICE

# A text that reads wholly as a decimal number, surrounding spaces ignored.
DECIMAL_TEXT = r"^ *[-+]?([0-9]+([.][0-9]*)?|[.][0-9]+) *\z"


def _stack(cols: list[str], fields: list[str], label: str) -> str:
    """A ``stack`` expression turning per-column aggregates ``{col}__{field}``
    into one row per column."""
    parts = []
    for c in cols:
        parts.append(f"'{c}'")
        parts += [f"`{c}__{f}`" for f in fields]
    return f"stack({len(cols)}, {', '.join(parts)}) AS ({label}, {', '.join(fields)})"


def profile_numeric(rows: DataFrame, cols: list[str], by: list[str] = SLICE) -> DataFrame:
    """Per group and column: non-null count, mean, sample sigma, min, max."""
    aggs = []
    for c in cols:
        x = F.col(c)
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min_value"),
                 F.max(x).alias(f"{c}__max_value")]
    wide = rows.groupBy(*by).agg(*aggs)
    fields = ["count", "mean", "stddev", "min_value", "max_value"]
    return wide.selectExpr(*by, _stack(cols, fields, "measure"))


def numeric_reading(text: Column) -> Column:
    """The text as a double when it reads wholly as a decimal number."""
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))


def profile_text(rows: DataFrame, cols: list[str], by: list[str] = SLICE) -> DataFrame:
    """Per group and text column: count, empty strings, code-point extremes,
    lengths in characters and the mean and sample sigma of numeric values."""
    aggs = []
    for c in cols:
        x = F.col(c)
        num = numeric_reading(x)
        aggs += [F.count(x).alias(f"{c}__count"),
                 F.count_if(x == "").alias(f"{c}__empty"),
                 F.min(x).alias(f"{c}__min_value"), F.max(x).alias(f"{c}__max_value"),
                 F.min(F.length(x)).alias(f"{c}__min_length"),
                 F.max(F.length(x)).alias(f"{c}__max_length"),
                 F.avg(num).alias(f"{c}__numeric_mean"),
                 F.stddev_samp(num).alias(f"{c}__numeric_stddev")]
    wide = rows.groupBy(*by).agg(*aggs)
    fields = ["count", "empty", "min_value", "max_value", "min_length", "max_length",
              "numeric_mean", "numeric_stddev"]
    return wide.selectExpr(*by, _stack(cols, fields, "column_name"))


def duplicate_report(distinct_rows: DataFrame, by: list[str] = SLICE) -> DataFrame:
    """From distinct rows with ``_copies``: rows, distinct rows, surplus copies
    and rows that occur more than once, per group."""
    return (distinct_rows.groupBy(*by).agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_copies") > 1).alias("duplicated_groups"))
        .withColumn("surplus", F.col("rows") - F.col("distinct_rows"))
        .select(*by, "rows", "distinct_rows", "surplus", "duplicated_groups"))


def null_counts(rows: DataFrame, cols: list[str], by: list[str] = SLICE) -> DataFrame:
    """Per group and column: rows and nulls in that column."""
    wide = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__null_values") for c in cols])
    parts = []
    for c in cols:
        parts += [f"'{c}'", f"`{c}__null_values`"]
    return wide.selectExpr(*by, "_rows AS rows",
                           f"stack({len(cols)}, {', '.join(parts)}) AS (column_name, null_values)")
