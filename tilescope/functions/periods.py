"""Column expressions for slices and calendar quarters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilescope.config import DEFAULT_PERIOD, NETWORK_TYPES, Period


def in_period(period: Period = DEFAULT_PERIOD, year: str = "year",
              quarter: str = "quarter") -> Column:
    """True for rows of a quarter inside ``period``.

    Written as plain comparisons of the stored columns, not as arithmetic on
    them, so that Parquet can skip row groups and a partitioned layer can
    prune folders.
    """
    y, q = F.col(year), F.col(quarter)
    after_first = (y > period.first_year) | (
        (y == period.first_year) & (q >= period.first_quarter))
    before_last = (y < period.last_year) | (
        (y == period.last_year) & (q <= period.last_quarter))
    return after_first & before_last & q.between(1, 4)


def period_id(period: Period = DEFAULT_PERIOD, year: str = "year",
              quarter: str = "quarter") -> Column:
    """1 for the first quarter of ``period``, counting up in time order."""
    first = period.first_year * 4 + period.first_quarter
    return (F.col(year) * 4 + F.col(quarter) - F.lit(first) + 1).cast("int")


def type_id(type_col: str = "type") -> Column:
    """Surrogate key of a network type: fixed 1, mobile 2, otherwise null."""
    expr = None
    for key, name in NETWORK_TYPES:
        cond = F.col(type_col) == name
        expr = F.when(cond, F.lit(key)) if expr is None else expr.when(cond, F.lit(key))
    return expr.cast("int")


def quarter_start_date(year: str = "year", quarter: str = "quarter") -> Column:
    """First day of the quarter: month 1, 4, 7 or 10."""
    return F.make_date(F.col(year), F.col(quarter) * 3 - 2, F.lit(1))
