"""Raw to trusted cleaning, per slice.

The steps, in order, for every slice at once:

1. keep the configured period;
2. collapse rows equal in all twelve data columns (nulls equal) to one;
3. drop rows with a null in any data column; the two optional latency
   columns count only in slices where they hold at least one value;
4. keep a row only if each tested measure is <= k * population sigma of that
   measure over the slice's rows after step 3 (no mean added, inclusive).

Everything is one lazy plan. Whether a row passes steps 3 and 4 depends only on the
row itself and on a few numbers of its slice. Those come from a first pass over
distinct rows in which a digest stands for the polygon text, so that texts of up to
tens of KB are not shuffled for them, and are broadcast (one row per slice).

Results without polygon texts (``kept_where``) are filtered from those same distinct
rows, which are shuffled once. Results with texts (``kept``) apply the numbers to the
rows as they are read; only rows that pass are then collapsed, with a map-side partial
step. Later filters reach below that last shuffle, too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilescope.config import DEFAULT_PERIOD, SIGMA_K, Period
from tilescope.functions.geo import tile_digest
from tilescope.functions.periods import in_period
from tilescope.schema import DATA_COLUMNS, MEASURES, OPTIONAL, SLICE

REQUIRED = [c for c in DATA_COLUMNS if c not in OPTIONAL]

COPIES = "_copies"


def collapse_copies(rows: DataFrame) -> DataFrame:
    """One row per distinct row, with ``_copies``: how often it occurred."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(COPIES))


def _all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def optional_flags(rows: DataFrame) -> DataFrame:
    """Per slice: rows (copies included) and whether each optional column
    holds any value. Presence does not depend on copies, so this is a tiny
    aggregate over a few columns of the rows as they are, with a map-side
    combine."""
    return rows.groupBy(*SLICE).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[F.max(F.col(c).isNotNull()).alias(f"has_{c}") for c in OPTIONAL])


def null_step_condition() -> Column:
    """Row passes the null step, given ``has_<optional>`` flags of its slice."""
    cond = _all_present(REQUIRED)
    for c in OPTIONAL:
        cond = cond & (~F.col(f"has_{c}") | F.col(c).isNotNull())
    return cond


def sigma_limits(after_null: DataFrame, measures: list[str] = MEASURES,
                 k: float = SIGMA_K) -> DataFrame:
    """Per slice: rows after the null step, and per measure the population
    sigma and the limit ``k * sigma``. One row per slice."""
    aggs = [F.count(F.lit(1)).alias("after_null_rows")]
    for m in measures:
        aggs.append(F.stddev_pop(m).alias(f"sigma_{m}"))
    out = after_null.groupBy(*SLICE).agg(*aggs)
    for m in measures:
        out = out.withColumn(f"limit_{m}", F.lit(k) * F.col(f"sigma_{m}"))
    return out


def within_limits(measures: list[str]) -> Column:
    cond = F.lit(True)
    for m in measures:
        cond = cond & (F.col(m).cast("double") <= F.col(f"limit_{m}"))
    return F.coalesce(cond, F.lit(False))


def slice_accounts(plan: "Cleaning") -> DataFrame:
    """Per slice: rows (copies included) and distinct rows. The distinct
    count reads the same de-duplicated rows as the cleaning itself."""
    distinct = plan.distinct_rows.select(*DATA_COLUMNS).groupBy(*SLICE).agg(
        F.count(F.lit(1)).alias("distinct_rows"))
    return plan.flags.select(*SLICE, "raw_rows").join(distinct, SLICE)


@dataclass(frozen=True)
class Cleaning:
    """The lazy frames of one cleaning plan."""

    rows: DataFrame            # data columns, period applied, copies included
    distinct_rows: DataFrame   # distinct rows + _copies, with a digest for the tile text
    flags: DataFrame           # optional_flags per slice
    after_null: DataFrame      # distinct_rows passing the null step
    limits: DataFrame          # sigma_limits(after_null)
    measures: tuple[str, ...]

    def kept_where(self, also: Column | None = None) -> DataFrame:
        """The trusted rows with a digest for the tile text, and the plan's details.

        ``also`` is tested in one condition with the limits. A filter of its own would
        be moved below the shuffle that collapses copies, which could then no longer be
        shared with the limits.
        """
        passes = within_limits(list(self.measures))
        if also is not None:
            passes = F.when(passes, also).otherwise(F.lit(False))
        return self.limited.where(passes).select(*self.after_null.columns)

    @property
    def complete(self) -> DataFrame:
        """Rows passing the null step, with tile texts; copies included."""
        # One row per slice: broadcasting flags and limits is bounded by the
        # number of slices, not by the data.
        return self.rows.join(F.broadcast(self.flags), SLICE).where(null_step_condition())

    @property
    def passing(self) -> DataFrame:
        """Rows passing every step, with tile texts; copies included."""
        limited = self.complete.join(F.broadcast(self.limits), SLICE)
        return limited.where(within_limits(list(self.measures))).select(*DATA_COLUMNS)

    @property
    def kept(self) -> DataFrame:
        """The trusted rows: twelve data columns."""
        return self.passing.distinct()

    @property
    def limited(self) -> DataFrame:
        """``after_null`` beside the limits of its slice."""
        return self.after_null.join(F.broadcast(self.limits), SLICE)

    @property
    def flagged(self) -> DataFrame:
        """Rows after the null step with ``_kept`` telling the outlier outcome."""
        return self.limited.withColumn("_kept", within_limits(list(self.measures)))


def plan_cleaning(rows: DataFrame, measures: list[str] = MEASURES, k: float = SIGMA_K,
                  period: Period | None = DEFAULT_PERIOD, details: dict[str, Column] | None = None) -> Cleaning:
    """Build the cleaning plan over ``rows`` (data columns; landing columns are
    ignored). ``period=None`` keeps every slice. ``details`` are columns read from the
    tile text before a digest takes its place, for ``kept_where``."""
    if period is not None:
        rows = rows.where(in_period(period))
    rows = rows.select(*DATA_COLUMNS)
    details = details or {}
    digested = [tile_digest().alias(c) if c == "tile" else F.col(c) for c in DATA_COLUMNS]
    distinct_rows = collapse_copies(rows.select(*digested, *[c.alias(name) for name, c in details.items()]))
    flags = optional_flags(rows)
    # One condition that reads the slice's flags, so the optimizer keeps it
    # above the flags join: the accounts and the sigmas then read the same
    # de-duplicated rows.
    passes = F.when(F.col(f"has_{OPTIONAL[0]}").isNotNull(), null_step_condition()).otherwise(F.lit(False))
    after_null = (distinct_rows.join(F.broadcast(flags), SLICE)
                  .where(passes).select(*DATA_COLUMNS, *details))
    limits = sigma_limits(after_null, measures, k)
    return Cleaning(rows, distinct_rows, flags, after_null, limits, tuple(measures))


def clean(rows: DataFrame, measures: list[str] = MEASURES, k: float = SIGMA_K,
          period: Period | None = DEFAULT_PERIOD) -> DataFrame:
    """Trusted rows of ``rows``; one row per kept distinct row."""
    return plan_cleaning(rows, measures, k, period).kept


def clean_literal(rows: DataFrame, k: float = SIGMA_K,
                  period: Period | None = DEFAULT_PERIOD) -> DataFrame:
    """Trusted rows when only ``devices`` is tested."""
    return clean(rows, ["devices"], k, period)
