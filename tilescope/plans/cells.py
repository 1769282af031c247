"""Tile speeds backed by enough tests.

A map cell is a key prefix; each digit less makes it four times as large. A tile
with few tests takes the figures of the smallest cell around it that has enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilescope.functions.geo import ZOOM, is_zoom16_key
from tilescope.functions.stats import weighted_sum
from tilescope.plans.delivery import clipped_rows
from tilescope.plans.reports import SLICE_KEYS
from tilescope.plans.sql import CLIPPED_CTES

#: Digits of a block. It holds at most 4^8 tiles, and a slice at most 4^8 blocks,
#: which bounds every window below whatever the number of rows.
BLOCK = 8
_TOTALS = ["tests", "tiles", "down", "up", "latency"]


def _smallest_cells(rows: DataFrame, key: str, within: list[str], lengths: range, min_tests: int) -> DataFrame:
    """Adds ``found``, the totals of the longest prefix of ``key`` whose rows have
    ``min_tests``; null where no length of ``lengths`` (falling) has them. All
    windows lie inside the groups of ``within``, so one shuffle serves them."""
    rows = rows.repartition(*within)
    found = F.lit(None)
    for length in lengths:
        prefix = F.substring(key, 1, length)
        cell = Window.partitionBy(*within, prefix)
        totals = F.struct(prefix.alias("cell"), *[F.sum(c).over(cell).alias(c) for c in _TOTALS])
        enough = F.sum("tests").over(cell) >= min_tests
        rows = rows.withColumn("found", F.coalesce(found, F.when(enough, totals)))
        found = F.col("found")
    return rows


def reliable_speeds(clipped: DataFrame, min_tests: int = 100) -> DataFrame:
    """Per network type, quarter and zoom-16 tile of ``clipped``: the smallest cell
    around it with at least ``min_tests`` tests (the empty prefix, which holds the
    whole slice, if none has) and that cell's figures."""
    tiles = (clipped.where(is_zoom16_key("quadrante")).groupBy(*SLICE_KEYS, "quadrante").agg(
        F.sum("testes").alias("tests"), F.lit(1).cast("long").alias("tiles"),
        weighted_sum("media_download", "testes").alias("down"), weighted_sum("media_upload", "testes").alias("up"),
        weighted_sum("media_latencia", "testes").alias("latency"))
        .withColumn("block", F.substring("quadrante", 1, BLOCK)))
    near = _smallest_cells(tiles, "quadrante", [*SLICE_KEYS, "block"], range(ZOOM, BLOCK, -1), min_tests)

    blocks = tiles.groupBy(*SLICE_KEYS, "block").agg(*[F.sum(c).alias(c) for c in _TOTALS])
    wide = _smallest_cells(blocks, "block", SLICE_KEYS, range(BLOCK, 0, -1), min_tests)
    whole = Window.partitionBy(*SLICE_KEYS)
    everything = F.struct(F.lit("").alias("cell"), *[F.sum(c).over(whole).alias(c) for c in _TOTALS])
    wide = wide.select(*SLICE_KEYS, "block", F.coalesce("found", everything).alias("wider"))

    chosen = near.join(wide, [*SLICE_KEYS, "block"]).select(
        *SLICE_KEYS, "quadrante", F.coalesce("found", "wider").alias("c"))
    return chosen.select(*SLICE_KEYS, "quadrante", "c.cell", "c.tests", "c.tiles",
                         *[F.try_divide(F.col(f"c.{total}"), F.col("c.tests").cast("double")).alias(name) for total, name in
                           (("down", "download_kbps"), ("up", "upload_kbps"), ("latency", "latency_ms"))])


def reliable_tile_speeds(spark: SparkSession, base: str) -> DataFrame:
    """Each delivered tile with the speeds of the smallest cell that has 100 tests."""
    return reliable_speeds(clipped_rows(spark, base, texts=False))


RELIABLE_TILE_SPEEDS_SQL = f"""WITH {CLIPPED_CTES},
k AS (SELECT * FROM clipped WHERE regexp_full_match(quadrante, '[0-3]{{16}}')),
cells AS (SELECT id_Tipo, id_Periodo, substr(quadrante, 1, n) AS cell, n, CAST(sum(testes) AS BIGINT) AS tests,
            count(DISTINCT quadrante) AS tiles,
            sum(media_download::DOUBLE * testes) / nullif(sum(testes), 0) AS download_kbps,
            sum(media_upload::DOUBLE * testes) / nullif(sum(testes), 0) AS upload_kbps,
            sum(media_latencia::DOUBLE * testes) / nullif(sum(testes), 0) AS latency_ms
          FROM k, (SELECT unnest(range(17)) AS n) GROUP BY ALL),
t AS (SELECT DISTINCT id_Tipo, id_Periodo, quadrante, unnest(range(17)) AS n FROM k),
r AS (SELECT t.quadrante, c.*, row_number() OVER (PARTITION BY t.id_Tipo, t.id_Periodo, t.quadrante ORDER BY t.n DESC) AS place
      FROM t JOIN cells c ON c.id_Tipo = t.id_Tipo AND c.id_Periodo = t.id_Periodo AND c.n = t.n
        AND c.cell = substr(t.quadrante, 1, t.n) WHERE c.tests >= 100 OR c.n = 0)
SELECT id_Tipo, id_Periodo, quadrante, cell, tests, tiles, download_kbps, upload_kbps, latency_ms FROM r WHERE place = 1"""
