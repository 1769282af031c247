"""Reports over delivered (clipped) rows: distributions, per-location trends
and changes, rollups and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilescope.config import DEFAULT_PERIOD, NETWORK_TYPES
from tilescope.functions.stats import ratio, weighted_mean
from tilescope.functions.geo import is_zoom16_key, quadkey_x, quadkey_y
from tilescope.operators.components import component_labels
from tilescope.operators.quantiles import nearest_rank
from tilescope.plans.delivery import clipped_rows
from tilescope.plans.sql import CLIPPED_CTES

SLICE_KEYS = ["id_Tipo", "id_Periodo"]
LOCATION = ["quadrante", "tile"]


def location_downloads(clipped: DataFrame) -> DataFrame:
    """One row per (id_Tipo, id_Periodo, quadrante, tile): summed tests and
    the test-weighted download (null when the tests sum to 0)."""
    return clipped.groupBy(*SLICE_KEYS, *LOCATION).agg(
        F.sum("testes").alias("tests"), weighted_mean("media_download", "testes").alias("download"))


_LOCATION_DOWNLOADS_SQL = """loc AS (
  SELECT id_Tipo, id_Periodo, quadrante, tile, sum(testes) AS tests,
         sum(media_download::DOUBLE * testes) / nullif(sum(testes), 0) AS download
  FROM clipped GROUP BY ALL
)"""


def download_percentiles_exact(spark: SparkSession, base: str) -> DataFrame:
    """Nearest-rank 10th, 50th and 90th percentiles of download, upload and
    latency per network type and quarter, over delivered rows."""
    out = nearest_rank(clipped_rows(spark, base, texts=False), SLICE_KEYS,
                       ["media_download", "media_upload", "media_latencia"], [0.1, 0.5, 0.9])
    return out.select(*SLICE_KEYS, "p", F.col("media_download").alias("download_kbps"),
                      F.col("media_upload").alias("upload_kbps"),
                      F.col("media_latencia").alias("latency_ms"))


def _percentile_sql() -> str:
    def pick(col: str) -> str:
        return (f"(SELECT {col} FROM (SELECT {col}, row_number() OVER (ORDER BY {col}) AS r FROM clipped c "
                f"WHERE c.id_Tipo = g.id_Tipo AND c.id_Periodo = g.id_Periodo) "
                f"WHERE r = greatest(1, CAST(ceil(CAST(g.p AS DECIMAL(12,9)) * g.n) AS BIGINT)))")
    return f"""WITH {CLIPPED_CTES},
g AS (SELECT id_Tipo, id_Periodo, n, p FROM (SELECT id_Tipo, id_Periodo, count(*) AS n FROM clipped GROUP BY ALL),
      (VALUES (0.1), (0.5), (0.9)) v(p))
SELECT id_Tipo, id_Periodo, p::DOUBLE AS p, {pick('media_download')} AS download_kbps,
       {pick('media_upload')} AS upload_kbps, {pick('media_latencia')} AS latency_ms
FROM g"""


DOWNLOAD_PERCENTILES_EXACT_SQL = _percentile_sql()

# Latency bands in ms: lower bound and label, the last band unbounded.
LATENCY_BANDS = [(0, "0-10"), (10, "10-20"), (20, "20-50"), (50, "50-100"),
                 (100, "100-200"), (200, "200+")]


def latency_band(col: str = "media_latencia") -> F.Column:
    expr = None
    for lo, label in reversed(LATENCY_BANDS):
        cond = F.col(col) >= lo
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    # Reversed order: the highest matching lower bound wins.
    return expr


def latency_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Tiles and tests per latency band, per network type and quarter, with
    each band's share of the slice's tests."""
    per_band = (clipped_rows(spark, base, texts=False).withColumn("band", latency_band())
                .where(F.col("band").isNotNull())
                .groupBy(*SLICE_KEYS, "band")
                .agg(F.count(F.lit(1)).alias("tiles"), F.sum("testes").alias("tests")))
    # The slice total is taken over the handful of band rows per slice.
    slice_tests = F.sum("tests").over(Window.partitionBy(*SLICE_KEYS))
    return per_band.select(*SLICE_KEYS, "band", "tiles", "tests",
                           ratio(F.col("tests"), slice_tests).alias("share_of_tests"))


LATENCY_HISTOGRAM_SQL = f"""WITH {CLIPPED_CTES},
b AS (SELECT *, CASE WHEN media_latencia >= 200 THEN '200+' WHEN media_latencia >= 100 THEN '100-200'
        WHEN media_latencia >= 50 THEN '50-100' WHEN media_latencia >= 20 THEN '20-50'
        WHEN media_latencia >= 10 THEN '10-20' WHEN media_latencia >= 0 THEN '0-10' END AS band FROM clipped),
g AS (SELECT id_Tipo, id_Periodo, band, count(*) AS tiles, CAST(sum(testes) AS BIGINT) AS tests
      FROM b WHERE band IS NOT NULL GROUP BY ALL)
SELECT *, tests::DOUBLE / nullif(sum(tests) OVER (PARTITION BY id_Tipo, id_Periodo), 0) AS share_of_tests FROM g"""


def slow_tile_share(spark: SparkSession, base: str, min_down_kbps: int = 25000,
                    min_up_kbps: int = 3000) -> DataFrame:
    """Per network type and quarter: rows and tests below the download or
    upload floor, and the slow share of tests."""
    slow = (F.col("media_download") < min_down_kbps) | (F.col("media_upload") < min_up_kbps)
    return (clipped_rows(spark, base, texts=False).groupBy(*SLICE_KEYS).agg(
        F.count(F.lit(1)).alias("tiles"), F.count_if(slow).alias("slow_tiles"),
        F.sum("testes").alias("tests"),
        F.coalesce(F.sum(F.when(slow, F.col("testes"))), F.lit(0).cast("long")).alias("slow_tests"))
        .withColumn("slow_test_share", ratio(F.col("slow_tests"), F.col("tests"))))


SLOW_TILE_SHARE_SQL = f"""WITH {CLIPPED_CTES}
SELECT id_Tipo, id_Periodo, count(*) AS tiles,
       count(*) FILTER (WHERE media_download < 25000 OR media_upload < 3000) AS slow_tiles,
       CAST(sum(testes) AS BIGINT) AS tests,
       CAST(coalesce(sum(testes) FILTER (WHERE media_download < 25000 OR media_upload < 3000), 0) AS BIGINT) AS slow_tests,
       coalesce(sum(testes) FILTER (WHERE media_download < 25000 OR media_upload < 3000), 0)::DOUBLE
         / nullif(sum(testes), 0) AS slow_test_share
FROM clipped GROUP BY ALL"""


def parent_tile_rollup(spark: SparkSession, base: str, level: int = 10) -> DataFrame:
    """Delivered zoom-16 tiles rolled up to their parent tile at ``level``:
    distinct tiles, rows, tests and test-weighted measures."""
    rows = clipped_rows(spark, base, texts=False).where(F.length("quadrante") == 16)
    return (rows.withColumn("parent", F.substring("quadrante", 1, level))
            .groupBy(*SLICE_KEYS, "parent").agg(
                F.count_distinct("quadrante").alias("tiles"), F.count(F.lit(1)).alias("rows"),
                F.sum("testes").alias("tests"),
                weighted_mean("media_download", "testes").alias("download_kbps"),
                weighted_mean("media_upload", "testes").alias("upload_kbps"),
                weighted_mean("media_latencia", "testes").alias("latency_ms")))


PARENT_TILE_ROLLUP_SQL = f"""WITH {CLIPPED_CTES}
SELECT id_Tipo, id_Periodo, substr(quadrante, 1, 10) AS parent, count(DISTINCT quadrante) AS tiles,
       count(*) AS rows, CAST(sum(testes) AS BIGINT) AS tests,
       sum(media_download::DOUBLE * testes) / nullif(sum(testes), 0) AS download_kbps,
       sum(media_upload::DOUBLE * testes) / nullif(sum(testes), 0) AS upload_kbps,
       sum(media_latencia::DOUBLE * testes) / nullif(sum(testes), 0) AS latency_ms
FROM clipped WHERE length(quadrante) = 16 GROUP BY ALL"""


def tile_quarter_change(spark: SparkSession, base: str) -> DataFrame:
    """Per location and network type, the change in test-weighted download
    from each quarter to the next one present."""
    loc = location_downloads(clipped_rows(spark, base))
    w = Window.partitionBy("id_Tipo", *LOCATION).orderBy("id_Periodo")
    return (loc.withColumn("_prev_period", F.lag("id_Periodo").over(w))
            .withColumn("prev_download", F.lag("download").over(w))
            .where(F.col("_prev_period") == F.col("id_Periodo") - 1)
            .select("id_Tipo", *LOCATION, "id_Periodo", "prev_download", "download",
                    (F.col("download") - F.col("prev_download")).alias("delta"),
                    F.try_divide(F.col("download"), F.col("prev_download")).alias("ratio")))


TILE_QUARTER_CHANGE_SQL = f"""WITH {CLIPPED_CTES}, {_LOCATION_DOWNLOADS_SQL}
SELECT c.id_Tipo, c.quadrante, c.tile, c.id_Periodo, p.download AS prev_download, c.download,
       c.download - p.download AS delta, c.download / nullif(p.download, 0) AS ratio
FROM loc c JOIN loc p ON c.id_Tipo = p.id_Tipo AND c.quadrante = p.quadrante AND c.tile = p.tile
  AND p.id_Periodo = c.id_Periodo - 1"""


def tiles_present_all_quarters(spark: SparkSession, base: str) -> DataFrame:
    """Locations with rows in every quarter of the period, per network type."""
    n_periods = len(DEFAULT_PERIOD.quarters())
    return (clipped_rows(spark, base).groupBy("id_Tipo", *LOCATION).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("testes").alias("total_tests"),
        F.count_distinct("id_Periodo").alias("_periods"))
        .where(F.col("_periods") == n_periods).drop("_periods"))


TILES_PRESENT_ALL_QUARTERS_SQL = f"""WITH {CLIPPED_CTES}
SELECT id_Tipo, quadrante, tile, count(*) AS rows, CAST(sum(testes) AS BIGINT) AS total_tests
FROM clipped GROUP BY ALL HAVING count(DISTINCT id_Periodo) = 5"""


def tile_churn(spark: SparkSession, base: str) -> DataFrame:
    """Per network type and quarter after the first: locations kept, new and
    lost since the previous quarter; zero counts included."""
    present = (clipped_rows(spark, base, texts=False).groupBy("id_Tipo", *LOCATION)
               .agg(F.bit_or(F.expr("shiftleft(1, id_Periodo - 1)")).alias("_mask")))
    n = len(DEFAULT_PERIOD.quarters())
    per = present.select("id_Tipo", "_mask", F.explode(F.sequence(F.lit(2), F.lit(n))).alias("id_Periodo"))
    now = F.expr("shiftright(_mask, id_Periodo - 1) % 2 = 1")
    before = F.expr("shiftright(_mask, id_Periodo - 2) % 2 = 1")
    counts = per.groupBy("id_Tipo", "id_Periodo").agg(
        F.count_if(now & before).alias("kept"), F.count_if(now & ~before).alias("new"),
        F.count_if(~now & before).alias("lost"))
    grid = spark.createDataFrame([(t, p) for t, _ in NETWORK_TYPES for p in range(2, n + 1)],
                                 "id_Tipo int, id_Periodo int")
    return (grid.join(counts, ["id_Tipo", "id_Periodo"], "left")
            .select("id_Tipo", "id_Periodo",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["kept", "new", "lost"]]))


TILE_CHURN_SQL = f"""WITH {CLIPPED_CTES},
s AS (SELECT DISTINCT id_Tipo, id_Periodo, quadrante, tile FROM clipped),
grid AS (SELECT t AS id_Tipo, p AS id_Periodo FROM (VALUES (1), (2)) a(t), (VALUES (2), (3), (4), (5)) b(p))
SELECT g.id_Tipo, g.id_Periodo,
  (SELECT count(*) FROM s a JOIN s b ON a.quadrante = b.quadrante AND a.tile = b.tile
     WHERE a.id_Tipo = g.id_Tipo AND b.id_Tipo = g.id_Tipo AND a.id_Periodo = g.id_Periodo AND b.id_Periodo = g.id_Periodo - 1) AS kept,
  (SELECT count(*) FROM s a WHERE a.id_Tipo = g.id_Tipo AND a.id_Periodo = g.id_Periodo AND NOT EXISTS
     (SELECT 1 FROM s b WHERE b.id_Tipo = g.id_Tipo AND b.id_Periodo = g.id_Periodo - 1 AND b.quadrante = a.quadrante AND b.tile = a.tile)) AS new,
  (SELECT count(*) FROM s b WHERE b.id_Tipo = g.id_Tipo AND b.id_Periodo = g.id_Periodo - 1 AND NOT EXISTS
     (SELECT 1 FROM s a WHERE a.id_Tipo = g.id_Tipo AND a.id_Periodo = g.id_Periodo AND b.quadrante = a.quadrante AND b.tile = a.tile)) AS lost
FROM grid g"""


def fixed_mobile_gap_by_tile(spark: SparkSession, base: str) -> DataFrame:
    """Per location and quarter measured on both networks: fixed and mobile
    test-weighted download, their difference and ratio."""
    loc = location_downloads(clipped_rows(spark, base))
    wide = loc.groupBy(*LOCATION, "id_Periodo").agg(
        F.max(F.when(F.col("id_Tipo") == 1, F.col("download"))).alias("fixed_download"),
        F.max(F.when(F.col("id_Tipo") == 2, F.col("download"))).alias("mobile_download"))
    return (wide.where(F.col("fixed_download").isNotNull() & F.col("mobile_download").isNotNull())
            .select(*LOCATION, "id_Periodo", "fixed_download", "mobile_download",
                    (F.col("fixed_download") - F.col("mobile_download")).alias("gap"),
                    F.try_divide(F.col("fixed_download"), F.col("mobile_download")).alias("ratio")))


FIXED_MOBILE_GAP_BY_TILE_SQL = f"""WITH {CLIPPED_CTES}, {_LOCATION_DOWNLOADS_SQL}
SELECT f.quadrante, f.tile, f.id_Periodo, f.download AS fixed_download, m.download AS mobile_download,
       f.download - m.download AS gap, f.download / nullif(m.download, 0) AS ratio
FROM loc f JOIN loc m ON f.quadrante = m.quadrante AND f.tile = m.tile AND f.id_Periodo = m.id_Periodo
WHERE f.id_Tipo = 1 AND m.id_Tipo = 2 AND f.download IS NOT NULL AND m.download IS NOT NULL"""


def tile_download_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per location and network type with values in at least three quarters:
    the least-squares slope of download per quarter, first and last value."""
    loc = location_downloads(clipped_rows(spark, base)).where(F.col("download").isNotNull())
    return (loc.groupBy("id_Tipo", *LOCATION).agg(
        F.count(F.lit(1)).cast("int").alias("periods"),
        F.regr_slope(F.col("download"), F.col("id_Periodo").cast("double")).alias("slope"),
        F.min_by("download", "id_Periodo").alias("first_download"),
        F.max_by("download", "id_Periodo").alias("last_download"))
        .where(F.col("periods") >= 3))


TILE_DOWNLOAD_TREND_SQL = f"""WITH {CLIPPED_CTES}, {_LOCATION_DOWNLOADS_SQL}
SELECT id_Tipo, quadrante, tile, CAST(count(*) AS INT) AS periods,
       regr_slope(download, id_Periodo::DOUBLE) AS slope,
       arg_min(download, id_Periodo) AS first_download, arg_max(download, id_Periodo) AS last_download
FROM loc WHERE download IS NOT NULL GROUP BY ALL HAVING count(*) >= 3"""


def top_tiles_by_tests(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per network type and quarter, the ``k`` most-tested delivered rows.

    A row-number filter over a window: the optimizer turns it into a
    partial per-task top-k before the shuffle, so only k rows per task and
    slice are exchanged however large a slice is.
    """
    w = Window.partitionBy(*SLICE_KEYS).orderBy(
        F.col("testes").desc(), F.col("quadrante").asc(), F.col("tile").asc(),
        F.col("media_download").desc())
    return (clipped_rows(spark, base).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*SLICE_KEYS, F.col("rank").cast("int").alias("rank"), "quadrante", "testes",
                    "media_download", "media_upload", "media_latencia"))


TOP_TILES_BY_TESTS_SQL = f"""WITH {CLIPPED_CTES},
r AS (SELECT *, row_number() OVER (PARTITION BY id_Tipo, id_Periodo
        ORDER BY testes DESC, quadrante, tile, media_download DESC) AS rank FROM clipped)
SELECT id_Tipo, id_Periodo, CAST(rank AS INT) AS rank, quadrante, testes, media_download, media_upload,
       media_latencia
FROM r WHERE rank <= 10"""


def slow_tiles(clipped: DataFrame, min_down_kbps: int = 25000) -> DataFrame:
    """Per network type and quarter, zoom-16 tiles whose test-weighted
    download is below ``min_down_kbps``, with their grid column and row."""
    per_tile = (clipped.where(F.length("quadrante") == 16)
                .groupBy(*SLICE_KEYS, "quadrante")
                .agg(weighted_mean("media_download", "testes").alias("download")))
    return (per_tile.where(F.col("download") < min_down_kbps)
            .select(*SLICE_KEYS, "quadrante", quadkey_x("quadrante").alias("x"),
                    quadkey_y("quadrante").alias("y")))


def slow_regions(slow: DataFrame) -> DataFrame:
    """Connected regions of edge-adjacent slow tiles: each tile with the
    smallest key of its region and the region's size. Neighbours are found
    with equi-joins on the shifted grid position, so no pairs are compared
    beyond actual neighbours."""
    nodes = slow.select(*SLICE_KEYS, F.conv("quadrante", 4, 10).cast("long").alias("node"), "x", "y")
    right = nodes.select(*SLICE_KEYS, F.col("node").alias("b"), (F.col("x") - 1).alias("x"), "y")
    below = nodes.select(*SLICE_KEYS, F.col("node").alias("b"), "x", (F.col("y") - 1).alias("y"))
    left = nodes.select(*SLICE_KEYS, F.col("node").alias("a"), "x", "y")
    edges = (left.join(right, [*SLICE_KEYS, "x", "y"]).select(*SLICE_KEYS, "a", "b")
             .unionByName(left.join(below, [*SLICE_KEYS, "x", "y"]).select(*SLICE_KEYS, "a", "b")))
    labels = component_labels(nodes, edges, SLICE_KEYS)
    sizes = labels.groupBy(*SLICE_KEYS, "label").agg(F.count(F.lit(1)).alias("region_tiles"))
    # A base-4 key of 16 digits orders like its value, so the smallest node
    # is the smallest key; converting back restores the leading zeros.
    return (labels.join(sizes, [*SLICE_KEYS, "label"])
            .select(*SLICE_KEYS, F.lpad(F.conv(F.col("node").cast("string"), 10, 4), 16, "0").alias("quadrante"),
                    F.lpad(F.conv(F.col("label").cast("string"), 10, 4), 16, "0").alias("region"),
                    "region_tiles"))


def slow_tile_regions(spark: SparkSession, base: str, min_down_kbps: int = 25000) -> DataFrame:
    """Connected regions of slow delivered tiles per network type and quarter."""
    slow = slow_tiles(clipped_rows(spark, base, texts=False), min_down_kbps).where(is_zoom16_key("quadrante"))
    return slow_regions(slow)


SLOW_TILE_REGIONS_SQL = f"""WITH RECURSIVE {CLIPPED_CTES},
t AS (SELECT id_Tipo, id_Periodo, quadrante FROM clipped WHERE length(quadrante) = 16
        AND regexp_matches(quadrante, '^[0-3]{{16}}$')
      GROUP BY ALL HAVING sum(media_download::DOUBLE * testes) / nullif(sum(testes), 0) < 25000),
g AS (SELECT *, {'+'.join(f"(CAST(substr(quadrante, {i + 1}, 1) AS INT) % 2) * {1 << (15 - i)}" for i in range(16))} AS x,
              {'+'.join(f"(CAST(substr(quadrante, {i + 1}, 1) AS INT) // 2) * {1 << (15 - i)}" for i in range(16))} AS y
      FROM t),
e AS (SELECT a.id_Tipo, a.id_Periodo, a.quadrante AS u, b.quadrante AS v FROM g a JOIN g b
        ON a.id_Tipo = b.id_Tipo AND a.id_Periodo = b.id_Periodo
       AND ((abs(a.x - b.x) = 1 AND a.y = b.y) OR (abs(a.y - b.y) = 1 AND a.x = b.x))),
reach(id_Tipo, id_Periodo, u, v) AS (
  SELECT id_Tipo, id_Periodo, quadrante, quadrante FROM t
  UNION
  SELECT r.id_Tipo, r.id_Periodo, r.u, e.v FROM reach r JOIN e
    ON r.id_Tipo = e.id_Tipo AND r.id_Periodo = e.id_Periodo AND r.v = e.u
),
lab AS (SELECT id_Tipo, id_Periodo, u AS quadrante, min(v) AS region FROM reach GROUP BY ALL)
SELECT id_Tipo, id_Periodo, quadrante, region,
       count(*) OVER (PARTITION BY id_Tipo, id_Periodo, region) AS region_tiles
FROM lab"""
