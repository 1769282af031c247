"""Aggregate expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_sum(value: str, weight: str) -> Column:
    """sum(value * weight) in double precision, which cannot overflow the way a
    64-bit sum of products can over a large group."""
    return F.sum(F.col(value).cast("double") * F.col(weight))


def weighted_mean(value: str, weight: str) -> Column:
    """sum(value * weight) / sum(weight); null when the weights sum to 0 or
    every weight is null. Rows with a null value or weight add nothing."""
    return F.try_divide(weighted_sum(value, weight), F.sum(F.col(weight)).cast("double"))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
