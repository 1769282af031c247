"""How the measures are distributed over tiles and over the map: drift between
quarters, and places that are slow together with their surroundings."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilescope.config import DEFAULT_PERIOD, Period
from tilescope.functions.geo import quadkey_x, quadkey_y
from tilescope.functions.periods import period_id, type_id
from tilescope.operators.quantiles import order_bucket
from tilescope.plans.reports import PARENT_TILE_ROLLUP_SQL, parent_tile_rollup
from tilescope.plans.sql import TRUSTED_CTES
from tilescope.plans.trusted import trusted_rows
from tilescope.schema import MEASURES

SLICE_KEYS = ["id_Tipo", "id_Periodo"]


def distribution_distances(rows: DataFrame, measures: list[str] = MEASURES, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Per network type, measure and pair of quarters of trusted ``rows``: the largest
    difference between the shares of rows up to any value.

    Rows are counted per distinct value and quarter. Running totals come from windows
    over one value range each, shifted by the totals of the ranges below, so no task
    sorts a whole measure.
    """
    quarters = range(1, len(period.quarters()) + 1)
    stacked = rows.select(type_id().alias("id_Tipo"), period_id(period).alias("quarter"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])).alias("m")).select("id_Tipo", "quarter", "m.*")
    keys, counts = ["id_Tipo", "measure"], [f"n{q}" for q in quarters]
    values = (stacked.groupBy(*keys, "value").agg(*[F.count_if(F.col("quarter") == q).alias(f"n{q}") for q in quarters])
              .withColumn("bucket", order_bucket(F.col("value"))))
    below = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    ranges = values.groupBy(*keys, "bucket").agg(*[F.sum(n).alias(n) for n in counts]).select(
        *keys, "bucket", *[F.coalesce(F.sum(n).over(below), F.lit(0)).alias(f"below_{n}") for n in counts],
        *[F.sum(n).over(whole).alias(f"all_{n}") for n in counts])
    upto = Window.partitionBy(*keys, "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    # One row per type, measure and value range of some 2 %.
    shares = values.join(F.broadcast(ranges), [*keys, "bucket"]).select(*keys, *[f"all_{n}" for n in counts], *[
        F.try_divide(F.col(f"below_{n}") + F.sum(n).over(upto), F.col(f"all_{n}")).alias(f"share_{n}") for n in counts])
    pairs = list(combinations(quarters, 2))
    widest = shares.groupBy(*keys, *[f"all_{n}" for n in counts]).agg(*[
        F.max(F.abs(F.col(f"share_n{a}") - F.col(f"share_n{b}"))).alias(f"d{a}_{b}") for a, b in pairs])
    found = widest.select(*keys, F.explode(F.array(*[F.struct(
        F.lit(a).alias("earlier_periodo"), F.lit(b).alias("later_periodo"), F.col(f"all_n{a}").alias("earlier_rows"),
        F.col(f"all_n{b}").alias("later_rows"), F.col(f"d{a}_{b}").alias("distance")) for a, b in pairs])).alias("pair"))
    return found.select(*keys, "pair.*").where((F.col("earlier_rows") > 0) & (F.col("later_rows") > 0))


def distribution_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each measure's distribution moved between any two quarters, from 0 for
    equal ones to 1 for ones that do not overlap."""
    return distribution_distances(trusted_rows(spark, base, texts=False))


DISTRIBUTION_DRIFT_SQL = f"""WITH {TRUSTED_CTES},
u AS (SELECT CASE type WHEN 'fixed' THEN 1 WHEN 'mobile' THEN 2 END AS id_Tipo, (year - 2022) * 4 + quarter AS p, measure, v
      FROM (UNPIVOT (SELECT type, year, quarter, avg_d_kbps, avg_u_kbps, avg_lat_ms, tests, devices FROM trusted)
            ON avg_d_kbps, avg_u_kbps, avg_lat_ms, tests, devices INTO NAME measure VALUE v)),
n AS (SELECT id_Tipo, measure, p, count(*) AS n FROM u GROUP BY ALL),
c AS (SELECT id_Tipo, measure, p, v, count(*) AS c FROM u GROUP BY ALL),
g AS (SELECT x.id_Tipo, x.measure, x.v, n.p, n.n FROM (SELECT DISTINCT id_Tipo, measure, v FROM u) x JOIN n USING (id_Tipo, measure)),
f AS (SELECT g.*, sum(coalesce(c.c, 0)) OVER (PARTITION BY g.id_Tipo, g.measure, g.p ORDER BY g.v) / g.n::DOUBLE AS share
      FROM g LEFT JOIN c ON c.id_Tipo = g.id_Tipo AND c.measure = g.measure AND c.p = g.p AND c.v = g.v)
SELECT CAST(a.id_Tipo AS INT) AS id_Tipo, a.measure, CAST(a.p AS INT) AS earlier_periodo, CAST(b.p AS INT) AS later_periodo,
       a.n AS earlier_rows, b.n AS later_rows, max(abs(a.share - b.share)) AS distance
FROM f a JOIN f b ON a.id_Tipo = b.id_Tipo AND a.measure = b.measure AND a.v = b.v AND a.p < b.p GROUP BY ALL"""


#: A score this low has a chance of about 1 in 40 where speeds are spread at random.
SLOW_SCORE = -1.96


def hot_spots(cells: DataFrame) -> DataFrame:
    """Scores each cell (id_Tipo, id_Periodo, parent, download_kbps) by how much slower it
    and the cells around it are than all cells of its network type and quarter (the local
    Getis-Ord statistic on log speeds).

    Each cell adds its value to itself and its eight neighbours, so the surroundings come
    from one aggregate instead of a range join.
    """
    cells = cells.where(F.col("download_kbps").isNotNull() & F.col("parent").rlike(r"^[0-3]+\z")).select(
        *SLICE_KEYS, "parent", "download_kbps", quadkey_x("parent").alias("x"), quadkey_y("parent").alias("y"),
        F.log1p(F.greatest("download_kbps", F.lit(0.0))).alias("v"))
    # One row per network type and quarter.
    overall = cells.groupBy(*SLICE_KEYS).agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("a"), F.stddev_pop("v").alias("s"))
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = (cells.withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps))
              .groupBy(*SLICE_KEYS, (F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y"))
              .agg(F.count(F.lit(1)).alias("m"), F.sum("v").alias("b")))
    n, m = F.col("n"), F.col("m")
    chance = F.col("s") * F.sqrt(F.try_divide((n * m - m * m).cast("double"), n - 1))
    score = F.when((F.col("s") > 0) & (m < n), (F.col("b") - m * F.col("a")) / chance)
    return (cells.join(around, [*SLICE_KEYS, "x", "y"]).join(F.broadcast(overall), SLICE_KEYS)
            .select(*SLICE_KEYS, "parent", "download_kbps", m.cast("int").alias("block_cells"), score.alias("score"),
                    F.coalesce(score <= SLOW_SCORE, F.lit(False)).alias("slow_spot")))


def slow_hot_spots(spark: SparkSession, base: str) -> DataFrame:
    """Places where download is slow together with the surroundings, beyond chance."""
    return hot_spots(parent_tile_rollup(spark, base))


SLOW_HOT_SPOTS_SQL = f"""WITH r AS ({PARENT_TILE_ROLLUP_SQL}),
c AS (SELECT id_Tipo, id_Periodo, parent, download_kbps, ln(1 + greatest(download_kbps, 0)) AS v,
        list_sum(list_transform(range(1, 11), lambda i: (CAST(parent[i] AS INT) % 2) * (1 << (10 - i)))) AS x,
        list_sum(list_transform(range(1, 11), lambda i: (CAST(parent[i] AS INT) // 2) * (1 << (10 - i)))) AS y
      FROM r WHERE download_kbps IS NOT NULL AND regexp_full_match(parent, '[0-3]+')),
g AS (SELECT id_Tipo, id_Periodo, count(*) AS n, avg(v) AS a, stddev_pop(v) AS s FROM c GROUP BY ALL),
k AS (SELECT c.id_Tipo, c.id_Periodo, c.parent, any_value(c.download_kbps) AS download_kbps, count(*) AS m, sum(o.v) AS b
      FROM c JOIN c o ON c.id_Tipo = o.id_Tipo AND c.id_Periodo = o.id_Periodo AND abs(c.x - o.x) <= 1 AND abs(c.y - o.y) <= 1
      GROUP BY ALL),
z AS (SELECT k.*, CASE WHEN s > 0 AND m < n THEN (b - m * a) / (s * sqrt((n * m - m * m) / (n - 1)::DOUBLE)) END AS score
      FROM k JOIN g USING (id_Tipo, id_Periodo))
SELECT id_Tipo, id_Periodo, parent, download_kbps, CAST(m AS INT) AS block_cells, score, coalesce(score <= -1.96, false) AS slow_spot
FROM z"""
