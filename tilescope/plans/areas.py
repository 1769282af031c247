"""Delivered rows summarised by map area and by state.

Rows are first pre-aggregated per point (coordinates), network type and
quarter, so a location that recurs in a large share of all rows becomes a
single row before it meets the areas; the area match then runs on points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilescope.config import DEFAULT_PERIOD, NETWORK_TYPES
from tilescope.functions.geo import outline_box
from tilescope.functions.stats import ratio
from tilescope.operators.areas import match_areas, share_among_areas
from tilescope.plans.delivery import clipped_rows, resolved_rows
from tilescope.plans.sql import CLIPPED_CTES
from tilescope.sources.tables import read_table

SLICE_KEYS = ["id_Tipo", "id_Periodo"]
POINT = ["latitude", "longitude"]


def point_totals(clipped: DataFrame) -> DataFrame:
    """Per point, network type and quarter: rows, tests and test-weighted
    sums of the three measures."""
    def wsum(c: str):
        return F.sum(F.col(c).cast("double") * F.col("testes"))
    return clipped.groupBy(*POINT, *SLICE_KEYS).agg(
        F.count(F.lit(1)).alias("tiles"), F.sum("testes").alias("tests"),
        wsum("media_download").alias("_wd"), wsum("media_upload").alias("_wu"),
        wsum("media_latencia").alias("_wl"))


def _weighted(total: str) -> F.Column:
    return F.try_divide(F.sum(total), F.sum("tests").cast("double"))


def area_summary(clipped: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area, network type and quarter with rows: tiles, tests and
    test-weighted download, upload and latency. Overlapping areas each count
    a row."""
    matched = match_areas(point_totals(clipped), areas,
                          area_cols=["area_id", "area_name", "state_code"])
    return matched.groupBy("area_id", "area_name", "state_code", *SLICE_KEYS).agg(
        F.sum("tiles").alias("tiles"), F.sum("tests").alias("tests"),
        _weighted("_wd").alias("download_kbps"), _weighted("_wu").alias("upload_kbps"),
        _weighted("_wl").alias("latency_ms"))


def area_performance_summary(spark: SparkSession, base: str) -> DataFrame:
    """Delivered rows summarised per map area holding the tile's first
    vertex, network type and quarter."""
    return area_summary(clipped_rows(spark, base, texts=False), read_table(spark, base, "map_areas"))


_MATCHED_SQL = """areas_ok AS (
  SELECT * FROM map_areas WHERE min_lon IS NOT NULL AND max_lon IS NOT NULL AND min_lat IS NOT NULL
    AND max_lat IS NOT NULL AND min_lon <= max_lon AND min_lat <= max_lat
),
matched AS (
  SELECT c.*, a.area_id, a.area_name, a.state_code FROM clipped c JOIN areas_ok a
    ON c.longitude::DOUBLE BETWEEN a.min_lon AND a.max_lon AND c.latitude::DOUBLE BETWEEN a.min_lat AND a.max_lat
)"""

AREA_PERFORMANCE_SUMMARY_SQL = f"""WITH {CLIPPED_CTES}, {_MATCHED_SQL}
SELECT area_id, area_name, state_code, id_Tipo, id_Periodo, count(*) AS tiles, CAST(sum(testes) AS BIGINT) AS tests,
       sum(media_download::DOUBLE * testes) / nullif(sum(testes), 0) AS download_kbps,
       sum(media_upload::DOUBLE * testes) / nullif(sum(testes), 0) AS upload_kbps,
       sum(media_latencia::DOUBLE * testes) / nullif(sum(testes), 0) AS latency_ms
FROM matched GROUP BY ALL"""


def state_quarter_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per state, network type and quarter: rows in at least one of the
    state's areas, counted once per state, with tests and weighted download."""
    points = point_totals(clipped_rows(spark, base, texts=False))
    matched = match_areas(points, read_table(spark, base, "map_areas"), area_cols=["state_code"])
    # A point in two areas of one state counts once for that state.
    once = matched.dropDuplicates([*POINT, *SLICE_KEYS, "state_code"])
    return once.groupBy("state_code", *SLICE_KEYS).agg(
        F.sum("tiles").alias("tiles"), F.sum("tests").alias("tests"),
        _weighted("_wd").alias("download_kbps"))


STATE_QUARTER_ROLLUP_SQL = f"""WITH {CLIPPED_CTES},
numbered AS (SELECT *, row_number() OVER () AS rid FROM clipped),
areas_ok AS (
  SELECT * FROM map_areas WHERE min_lon IS NOT NULL AND max_lon IS NOT NULL AND min_lat IS NOT NULL
    AND max_lat IS NOT NULL AND min_lon <= max_lon AND min_lat <= max_lat
),
per_state AS (
  SELECT DISTINCT n.rid, n.id_Tipo, n.id_Periodo, n.testes, n.media_download, a.state_code
  FROM numbered n JOIN areas_ok a
    ON n.longitude::DOUBLE BETWEEN a.min_lon AND a.max_lon AND n.latitude::DOUBLE BETWEEN a.min_lat AND a.max_lat
)
SELECT state_code, id_Tipo, id_Periodo, count(*) AS tiles, CAST(sum(testes) AS BIGINT) AS tests,
       sum(media_download::DOUBLE * testes) / nullif(sum(testes), 0) AS download_kbps
FROM per_state GROUP BY ALL"""


def top_areas(summary: DataFrame, k: int = 3) -> DataFrame:
    """Per state, network type and quarter, the ``k`` areas with the fastest
    download, ties by area id."""
    w = Window.partitionBy("state_code", *SLICE_KEYS).orderBy(
        F.col("download_kbps").desc(), F.col("area_id").asc())
    return (summary.where(F.col("download_kbps").isNotNull())
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("state_code", *SLICE_KEYS, F.col("rank").cast("int").alias("rank"),
                    "area_id", "area_name", "download_kbps", "tests"))


def top_areas_by_download(spark: SparkSession, base: str) -> DataFrame:
    """The three fastest areas per state, network type and quarter."""
    return top_areas(area_performance_summary(spark, base))


TOP_AREAS_BY_DOWNLOAD_SQL = f"""WITH {CLIPPED_CTES}, {_MATCHED_SQL},
s AS (SELECT area_id, area_name, state_code, id_Tipo, id_Periodo, CAST(sum(testes) AS BIGINT) AS tests,
        sum(media_download::DOUBLE * testes) / nullif(sum(testes), 0) AS download_kbps
      FROM matched GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY state_code, id_Tipo, id_Periodo
        ORDER BY download_kbps DESC, area_id) AS rank FROM s WHERE download_kbps IS NOT NULL)
SELECT state_code, id_Tipo, id_Periodo, CAST(rank AS INT) AS rank, area_id, area_name, download_kbps, tests
FROM r WHERE rank <= 3"""


def approx_area_median_download(spark: SparkSession, base: str,
                                accuracy: int = 10000) -> DataFrame:
    """Per area, network type and quarter: exact row count and an estimated
    median download (rank error at most 1/accuracy of the rows). The sketch
    behind ``percentile_approx`` merges partial states, so memory per group
    stays bounded however many rows a group has."""
    matched = match_areas(clipped_rows(spark, base, texts=False), read_table(spark, base, "map_areas"),
                          area_cols=["area_id"])
    return matched.groupBy("area_id", *SLICE_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("media_download", 0.5, accuracy).alias("median_download_est"))


def fixed_mobile_gap(summary: DataFrame) -> DataFrame:
    """Per area and quarter measured on both networks: fixed and mobile
    test-weighted download, their difference and ratio. One pass over the
    area summary, pivoting the two network types side by side."""
    wide = summary.groupBy("area_id", "area_name", "state_code", "id_Periodo").agg(
        F.max(F.when(F.col("id_Tipo") == 1, F.col("download_kbps"))).alias("fixed_download"),
        F.max(F.when(F.col("id_Tipo") == 2, F.col("download_kbps"))).alias("mobile_download"),
        F.sum(F.when(F.col("id_Tipo") == 1, F.col("tests"))).alias("fixed_tests"),
        F.sum(F.when(F.col("id_Tipo") == 2, F.col("tests"))).alias("mobile_tests"))
    return (wide.where(F.col("fixed_download").isNotNull() & F.col("mobile_download").isNotNull())
            .select("area_id", "area_name", "state_code", "id_Periodo", "fixed_download",
                    "mobile_download", (F.col("fixed_download") - F.col("mobile_download")).alias("gap"),
                    F.try_divide(F.col("fixed_download"), F.col("mobile_download")).alias("ratio"),
                    "fixed_tests", "mobile_tests"))


def area_fixed_mobile_gap(spark: SparkSession, base: str) -> DataFrame:
    """How much faster fixed download is than mobile, per map area and
    quarter, where both networks were measured."""
    return fixed_mobile_gap(area_performance_summary(spark, base))


AREA_FIXED_MOBILE_GAP_SQL = f"""WITH {CLIPPED_CTES}, {_MATCHED_SQL},
s AS (SELECT area_id, area_name, state_code, id_Tipo, id_Periodo, CAST(sum(testes) AS BIGINT) AS tests,
        sum(media_download::DOUBLE * testes) / nullif(sum(testes), 0) AS download_kbps
      FROM matched GROUP BY ALL)
SELECT f.area_id, f.area_name, f.state_code, f.id_Periodo, f.download_kbps AS fixed_download,
       m.download_kbps AS mobile_download, f.download_kbps - m.download_kbps AS gap,
       f.download_kbps / nullif(m.download_kbps, 0) AS ratio, f.tests AS fixed_tests, m.tests AS mobile_tests
FROM s f JOIN s m ON f.area_id = m.area_id AND f.id_Periodo = m.id_Periodo
WHERE f.id_Tipo = 1 AND m.id_Tipo = 2 AND f.download_kbps IS NOT NULL AND m.download_kbps IS NOT NULL"""


def residents_by_speed(summary: DataFrame, areas: DataFrame, min_down_kbps: int = 25000) -> DataFrame:
    """Per state, network type and quarter: areas and residents in all, with a
    download below ``min_down_kbps``, and without any measured download."""
    slices = [(t, p) for t, _ in NETWORK_TYPES for p in range(1, len(DEFAULT_PERIOD.quarters()) + 1)]
    grid = areas.select("area_id", "state_code", F.coalesce("population", F.lit(0)).alias("residents"), F.explode(F.array(
        *[F.struct(F.lit(t).alias("id_Tipo"), F.lit(p).alias("id_Periodo")) for t, p in slices])).alias("slice"))
    rows = grid.select("area_id", "state_code", "residents", "slice.*").join(
        summary.select("area_id", *SLICE_KEYS, "download_kbps"), ["area_id", *SLICE_KEYS], "left")
    slow = F.coalesce(F.col("download_kbps") < min_down_kbps, F.lit(False))
    unmeasured = F.col("download_kbps").isNull()

    def residents(which: F.Column) -> F.Column:
        return F.sum(F.when(which, F.col("residents")).otherwise(0))

    counted = rows.groupBy("state_code", *SLICE_KEYS).agg(
        F.count(F.lit(1)).alias("areas"), F.sum("residents").alias("population"),
        F.count_if(slow).alias("slow_areas"), residents(slow).alias("slow_population"),
        F.count_if(unmeasured).alias("unmeasured_areas"), residents(unmeasured).alias("unmeasured_population"))
    return counted.withColumn("slow_share", ratio(
        F.col("slow_population"), F.col("population") - F.col("unmeasured_population")))


def population_below_speed(spark: SparkSession, base: str) -> DataFrame:
    """Residents of areas with a slow typical download, or without a measurement,
    per state, network type and quarter."""
    return residents_by_speed(area_performance_summary(spark, base), read_table(spark, base, "map_areas"))


POPULATION_BELOW_SPEED_SQL = f"""WITH {CLIPPED_CTES}, {_MATCHED_SQL},
s AS (SELECT area_id, id_Tipo, id_Periodo, sum(media_download::DOUBLE * testes) / nullif(sum(testes), 0) AS d
      FROM matched GROUP BY ALL),
g AS (SELECT a.state_code, t.t AS id_Tipo, p.p AS id_Periodo, coalesce(a.population, 0) AS n, s.d
      FROM map_areas a CROSS JOIN (VALUES (1), (2)) t(t) CROSS JOIN (VALUES (1), (2), (3), (4), (5)) p(p)
      LEFT JOIN s ON s.area_id = a.area_id AND s.id_Tipo = t.t AND s.id_Periodo = p.p),
c AS (SELECT state_code, id_Tipo, id_Periodo, count(*) AS areas, CAST(sum(n) AS BIGINT) AS population,
        count(*) FILTER (d < 25000) AS slow_areas,
        CAST(coalesce(sum(n) FILTER (d < 25000), 0) AS BIGINT) AS slow_population,
        count(*) FILTER (d IS NULL) AS unmeasured_areas,
        CAST(coalesce(sum(n) FILTER (d IS NULL), 0) AS BIGINT) AS unmeasured_population
      FROM g GROUP BY ALL)
SELECT *, slow_population::DOUBLE / nullif(population - unmeasured_population, 0) AS slow_share FROM c"""


def shared_tests(clipped: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area, network type and quarter: tiles, tests and test-weighted measures, each
    tile (column ``box``) counted by the share of it that the area covers. Rows are
    summed per tile box first, so a recurring tile meets the areas once."""
    box = ["west", "south", "east", "north"]
    totals = (clipped.where("box.complete").select("box.*", *SLICE_KEYS, "testes", "media_download", "media_upload", "media_latencia")
              .groupBy(*box, *SLICE_KEYS).agg(
                  F.count(F.lit(1)).alias("rows"), F.sum("testes").alias("testes"),
                  *[F.sum(F.col(c).cast("double") * F.col("testes")).alias(c)
                    for c in ("media_download", "media_upload", "media_latencia")]))

    def shared(column: str) -> F.Column:
        return F.sum(F.col("share") * F.col(column))

    return share_among_areas(totals, areas).groupBy("area_id", *SLICE_KEYS).agg(
        shared("rows").alias("tiles"), shared("testes").alias("tests"),
        *[F.try_divide(shared(c), shared("testes")).alias(name)
          for c, name in (("media_download", "download_kbps"), ("media_upload", "upload_kbps"), ("media_latencia", "latency_ms"))])


def area_test_shares(spark: SparkSession, base: str) -> DataFrame:
    """Delivered tiles shared among map areas by how much of each tile an area covers,
    so that tiles on a border are cut instead of counted whole on one side."""
    clipped = clipped_rows(spark, base, texts=False, details={"box": outline_box()})
    return shared_tests(clipped, read_table(spark, base, "map_areas"))


AREA_TEST_SHARES_SQL = f"""WITH {CLIPPED_CTES},
v AS (SELECT *, list_transform(string_split(regexp_replace(substr(tile, instr(tile, '((')), '[()]', '', 'g'), ','),
        lambda p: list_transform(regexp_split_to_array(trim(p), ' +'), lambda w: TRY_CAST(w AS DOUBLE))) AS points FROM clipped),
b AS (SELECT *, list_min(list_transform(points, lambda p: p[1])) AS w, list_max(list_transform(points, lambda p: p[1])) AS e,
        list_min(list_transform(points, lambda p: p[2])) AS s, list_max(list_transform(points, lambda p: p[2])) AS n
      FROM v WHERE len(list_filter(points, lambda p: len(p) <> 2 OR p[1] IS NULL OR p[2] IS NULL)) = 0),
o AS (SELECT b.*, a.area_id, greatest(0, least(e, max_lon) - greatest(w, min_lon)) * greatest(0, least(n, max_lat) - greatest(s, min_lat))
        / ((e - w) * (n - s)) AS share
      FROM b JOIN map_areas a ON w < e AND s < n AND min_lon <= max_lon AND min_lat <= max_lat
        AND w < max_lon AND e > min_lon AND s < max_lat AND n > min_lat)
SELECT area_id, id_Tipo, id_Periodo, sum(share) AS tiles, sum(share * testes) AS tests,
       sum(share * testes * media_download) / nullif(sum(share * testes), 0) AS download_kbps,
       sum(share * testes * media_upload) / nullif(sum(share * testes), 0) AS upload_kbps,
       sum(share * testes * media_latencia) / nullif(sum(share * testes), 0) AS latency_ms
FROM o WHERE share >= 1e-9 GROUP BY ALL"""


def point_states(points: DataFrame, areas: DataFrame) -> DataFrame:
    """(latitude, longitude, states) of the distinct ``points`` in at least one area."""
    matched = match_areas(points.select(*POINT).distinct(), areas, area_cols=["state_code"])
    return matched.groupBy(*POINT).agg(F.collect_set("state_code").alias("states"))


def with_all_totals(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """``rows`` (clipped rows with tipo, ano and quadrimestre) summarised for every
    combination of network type or all, quarter, year or the whole period, and state or
    all. A row takes part once in totals over states and once in each of its states, or in
    the null state if it has none; ``all_states`` tells the two kinds of null apart.

    Rows are first summed per location, so the combinations multiply far fewer rows.
    """
    dims = ["tipo", "ano", "quadrimestre"]
    per_location = rows.groupBy(*dims, "quadrante", *POINT).agg(
        F.count(F.lit(1)).alias("tiles"), F.sum("testes").alias("tests"),
        *[F.sum(F.col(c).cast("double") * F.col("testes")).alias(c)
          for c in ("media_download", "media_upload", "media_latencia")])
    place = F.struct(F.lit(True).alias("all_states"), F.lit(None).cast("string").alias("state_code"))
    none = F.array(F.lit(None).cast("string"))
    within = F.transform(F.coalesce("states", none), lambda s: F.struct(F.lit(False).alias("all_states"), s.alias("state_code")))
    placed = (per_location.join(point_states(per_location, areas), POINT, "left")
              .withColumn("place", F.explode(F.concat(F.array(place), within)))
              .select(*dims, "quadrante", "place.*", "tiles", "tests", "media_download", "media_upload", "media_latencia"))
    fixed = ["all_states", "state_code"]
    sets = [[*network, *time, *fixed] for network in (["tipo"], []) for time in (["ano", "quadrimestre"], ["ano"], [])]
    grouped = placed.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in [*dims, *fixed]])
    return grouped.agg(
        F.sum("tiles").alias("tiles"), F.count_distinct("quadrante").alias("locations"), F.sum("tests").alias("tests"),
        _weighted("media_download").alias("download_kbps"), _weighted("media_upload").alias("upload_kbps"),
        _weighted("media_latencia").alias("latency_ms")).select(
            *dims, "state_code", "all_states", "tiles", "locations", "tests", "download_kbps", "upload_kbps", "latency_ms")


def dashboard_totals(spark: SparkSession, base: str) -> DataFrame:
    """All figures of the dashboard in one table: by network type, quarter, year and
    state, with every subtotal and the grand total."""
    rows = resolved_rows(spark, clipped_rows(spark, base, texts=False))
    return with_all_totals(rows, read_table(spark, base, "map_areas"))


DASHBOARD_TOTALS_SQL = f"""WITH {CLIPPED_CTES},
r AS (SELECT *, row_number() OVER () AS rid, CASE id_Tipo WHEN 1 THEN 'fixed' ELSE 'mobile' END AS tipo,
        CAST(2022 + (id_Periodo - 1) // 4 AS VARCHAR) AS ano, CAST((id_Periodo - 1) % 4 + 1 AS INT) AS quadrimestre FROM clipped),
a AS (SELECT DISTINCT rid, state_code FROM r JOIN map_areas ON longitude::DOUBLE BETWEEN min_lon AND max_lon
        AND latitude::DOUBLE BETWEEN min_lat AND max_lat),
p AS (SELECT r.*, false AS all_states, a.state_code FROM r LEFT JOIN a USING (rid)
      UNION ALL SELECT r.*, true, NULL FROM r)
SELECT tipo, ano, quadrimestre, state_code, all_states, count(*) AS tiles, count(DISTINCT quadrante) AS locations,
       CAST(sum(testes) AS BIGINT) AS tests, sum(media_download::DOUBLE * testes) / nullif(sum(testes), 0) AS download_kbps,
       sum(media_upload::DOUBLE * testes) / nullif(sum(testes), 0) AS upload_kbps,
       sum(media_latencia::DOUBLE * testes) / nullif(sum(testes), 0) AS latency_ms
FROM p GROUP BY GROUPING SETS ((tipo, ano, quadrimestre, all_states, state_code), (tipo, ano, all_states, state_code),
  (tipo, all_states, state_code), (ano, quadrimestre, all_states, state_code), (ano, all_states, state_code),
  (all_states, state_code))"""
