"""What changed: figures restated by files that landed again, and the sources of
each quarter's change in average download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilescope.functions.periods import in_period, period_id, type_id
from tilescope.functions.stats import weighted_mean
from tilescope.plans.delivery import clean_and_clip, clipped_rows
from tilescope.plans.reports import LOCATION, SLICE_KEYS, location_downloads
from tilescope.plans.sql import CLIPPED_CTES
from tilescope.schema import DATA_COLUMNS
from tilescope.sources.tables import current_data_rows, first_landings, read_table, rows_of_landings

_FIGURES = ["tiles", "tests", "download_kbps", "upload_kbps", "latency_ms"]


def quarterly_figures(clipped: DataFrame, version: str) -> DataFrame:
    """Rows, tests and test-weighted measures per network type and quarter, named
    after ``version``."""
    return clipped.groupBy(*SLICE_KEYS).agg(
        F.count(F.lit(1)).alias(f"{version}_tiles"), F.sum("testes").alias(f"{version}_tests"),
        weighted_mean("media_download", "testes").alias(f"{version}_download_kbps"),
        weighted_mean("media_upload", "testes").alias(f"{version}_upload_kbps"),
        weighted_mean("media_latencia", "testes").alias(f"{version}_latency_ms"))


def relanded_files(landed: DataFrame) -> DataFrame:
    """Per network type and quarter, the files with rows there that landed more than once."""
    landings = landed.where(in_period()).select("source_file", type_id().alias("id_Tipo"), period_id().alias("id_Periodo"))
    again = (landed.groupBy("source_file").agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
             .where("first < last").select("source_file"))
    return (landings.distinct().join(again, "source_file").groupBy(*SLICE_KEYS)
            .agg(F.count(F.lit(1)).alias("relanded_files")))


def restated_quarter_figures(spark: SparkSession, base: str) -> DataFrame:
    """Delivered figures per network type and quarter from each file's first landing
    beside those from its latest. Each version is cleaned on its own."""
    landed = read_table(spark, base, "perf_tiles")
    first = clean_and_clip(rows_of_landings(landed, first_landings(landed)).select(*DATA_COLUMNS), texts=False)
    current = clean_and_clip(current_data_rows(landed), texts=False)
    both = quarterly_figures(first, "first").join(quarterly_figures(current, "current"), SLICE_KEYS, "full")
    counts = {f"{v}_{c}": F.coalesce(f"{v}_{c}", F.lit(0)) for v in ("first", "current") for c in ("tiles", "tests")}
    return (both.withColumns(counts).join(F.broadcast(relanded_files(landed)), SLICE_KEYS, "left")
            .select(*SLICE_KEYS, F.coalesce("relanded_files", F.lit(0)).alias("relanded_files"),
                    *[f"{v}_{c}" for c in _FIGURES for v in ("first", "current")]))


def _restated_sql() -> str:
    figures = """SELECT id_Tipo, id_Periodo, count(*) AS tiles, CAST(sum(testes) AS BIGINT) AS tests,
  sum(media_download::DOUBLE * testes) / nullif(sum(testes), 0) AS download_kbps,
  sum(media_upload::DOUBLE * testes) / nullif(sum(testes), 0) AS upload_kbps,
  sum(media_latencia::DOUBLE * testes) / nullif(sum(testes), 0) AS latency_ms FROM clipped GROUP BY ALL"""
    first = CLIPPED_CTES.replace("max(landed_at)", "min(landed_at)")
    return f"""WITH f AS (WITH {first} {figures}), c AS (WITH {CLIPPED_CTES} {figures}),
r AS (SELECT CASE type WHEN 'fixed' THEN 1 ELSE 2 END AS t, (year - 2022) * 4 + quarter AS p,
        count(DISTINCT source_file) AS n FROM perf_tiles
      WHERE source_file IN (SELECT source_file FROM perf_tiles GROUP BY ALL HAVING count(DISTINCT landed_at) > 1)
      GROUP BY ALL)
SELECT id_Tipo, id_Periodo, coalesce(r.n, 0) AS relanded_files,
  coalesce(f.tiles, 0) AS first_tiles, coalesce(c.tiles, 0) AS current_tiles,
  coalesce(f.tests, 0) AS first_tests, coalesce(c.tests, 0) AS current_tests,
  f.download_kbps AS first_download_kbps, c.download_kbps AS current_download_kbps,
  f.upload_kbps AS first_upload_kbps, c.upload_kbps AS current_upload_kbps,
  f.latency_ms AS first_latency_ms, c.latency_ms AS current_latency_ms
FROM f FULL JOIN c USING (id_Tipo, id_Periodo) LEFT JOIN r ON r.t = id_Tipo AND r.p = id_Periodo"""


RESTATED_QUARTER_FIGURES_SQL = _restated_sql()


def change_parts(clipped: DataFrame) -> DataFrame:
    """Splits the change of average download from one quarter to the next into
    locations that became faster or slower, tests that shifted between locations,
    and new and lost locations; the four parts add up to the change.

    Each location stands under its own quarter and, as that quarter's past, under
    the next one, so a group holds at most two rows.
    """
    located = location_downloads(clipped).where("tests > 0")
    means = located.groupBy(*SLICE_KEYS).agg(F.sum("tests").alias("all_tests"), weighted_mean("download", "tests").alias("mean"))
    shares = located.join(F.broadcast(means), SLICE_KEYS).select(
        *SLICE_KEYS, *LOCATION, (F.col("tests") / F.col("all_tests")).alias("s"), F.col("download").alias("d"))
    past = shares.withColumn("id_Periodo", F.col("id_Periodo") + 1)
    pairs = (shares.withColumnsRenamed({"s": "s1", "d": "d1"})
             .unionByName(past.withColumnsRenamed({"s": "s0", "d": "d0"}), allowMissingColumns=True)
             .groupBy(*SLICE_KEYS, *LOCATION).agg(*[F.max(c).alias(c) for c in ("s0", "d0", "s1", "d1")]))
    changes = means.select(*SLICE_KEYS, F.col("mean").alias("download")).join(
        means.select("id_Tipo", (F.col("id_Periodo") + 1).alias("id_Periodo"), F.col("mean").alias("prev_download")),
        SLICE_KEYS)

    s0, d0, s1, d1 = map(F.col, ("s0", "d0", "s1", "d1"))
    middle = (F.col("prev_download") + F.col("download")) / 2

    def total(value: F.Column) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0.0))

    return pairs.join(F.broadcast(changes), SLICE_KEYS).groupBy(*SLICE_KEYS, "prev_download", "download").agg(
        total((s0 + s1) / 2 * (d1 - d0)).alias("same_tiles"),
        total((s1 - s0) * ((d0 + d1) / 2 - middle)).alias("test_shift"),
        total(F.when(s0.isNull(), s1 * (d1 - middle))).alias("new_tiles"),
        total(F.when(s1.isNull(), -s0 * (d0 - middle))).alias("lost_tiles"))


def speed_change_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Where each quarter's change in average download comes from, per network type."""
    return change_parts(clipped_rows(spark, base, texts=False))


SPEED_CHANGE_BREAKDOWN_SQL = f"""WITH {CLIPPED_CTES},
l AS (SELECT id_Tipo, id_Periodo, quadrante, tile, sum(testes) AS t,
        sum(media_download::DOUBLE * testes) / nullif(sum(testes), 0) AS d
      FROM clipped GROUP BY ALL HAVING sum(testes) > 0),
s AS (SELECT *, t::DOUBLE / sum(t) OVER (PARTITION BY id_Tipo, id_Periodo) AS s FROM l),
m AS (SELECT id_Tipo, id_Periodo, sum(s * d) AS mean FROM s GROUP BY ALL),
c AS (SELECT b.id_Tipo, b.id_Periodo, a.mean AS before, b.mean AS now, (a.mean + b.mean) / 2 AS r
      FROM m a JOIN m b ON a.id_Tipo = b.id_Tipo AND a.id_Periodo + 1 = b.id_Periodo),
p AS (SELECT coalesce(b.id_Tipo, a.id_Tipo) AS id_Tipo, coalesce(b.id_Periodo, a.id_Periodo + 1) AS id_Periodo,
        a.s AS s0, a.d AS d0, b.s AS s1, b.d AS d1
      FROM s a FULL JOIN s b ON a.id_Tipo = b.id_Tipo AND a.quadrante = b.quadrante AND a.tile = b.tile
        AND a.id_Periodo + 1 = b.id_Periodo)
SELECT id_Tipo, id_Periodo, c.before AS prev_download, c.now AS download,
       coalesce(sum((s0 + s1) / 2 * (d1 - d0)), 0) AS same_tiles,
       coalesce(sum((s1 - s0) * ((d0 + d1) / 2 - r)), 0) AS test_shift,
       coalesce(sum(s1 * (d1 - r)) FILTER (s0 IS NULL), 0) AS new_tiles,
       coalesce(-sum(s0 * (d0 - r)) FILTER (s1 IS NULL), 0) AS lost_tiles
FROM c JOIN p USING (id_Tipo, id_Periodo) GROUP BY ALL"""
