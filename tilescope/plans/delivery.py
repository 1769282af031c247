"""Trusted to delivery: coordinates, region clip, location keys and the star
schema, plus the checks and reports over it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilescope.config import DEFAULT_BOX, DEFAULT_PERIOD, INTENDED, LITERAL, Box, Period
from tilescope.functions.geo import in_box, tile_latitude, tile_longitude
from tilescope.functions.stats import weighted_mean
from tilescope.operators.star import (
    Star,
    build_star,
    clip_to_box,
    dim_location,
    dim_period,
    dim_type,
    fact_table,
    keyed_locations,
    star_join,
    to_delivery_columns,
    with_coordinates,
)
from tilescope.plans.sql import (
    CLIPPED_CTES,
    TRUSTED_CTES,
    TRUSTED_LITERAL_CTES,
    clipped_cte,
    first_vertex_sql,
    literal_coordinate_sql,
)
from tilescope.operators.cleaning import plan_cleaning
from tilescope.plans.trusted import PROFILE_MEASURES
from tilescope.sources.tables import read_current_data
from tilescope.schema import FACT_COLUMNS
from tilescope.session import ensure_checkpoint_dir, work_dir
from tilescope.sources.lake import write_table
from tilescope.sources.tables import read_table

def _tile_coordinates(spark: SparkSession, base: str, profile: str) -> DataFrame:
    tiles = (read_table(spark, base, "perf_tiles").select("tile")
             .where(F.col("tile").isNotNull()).distinct())
    return tiles.select("tile", tile_longitude("tile", profile).alias("longitude"),
                        tile_latitude("tile", profile).alias("latitude"))


def tile_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Longitude and latitude of the first vertex of every distinct tile text."""
    return _tile_coordinates(spark, base, INTENDED)


def tile_coordinates_literal(spark: SparkSession, base: str) -> DataFrame:
    """Tile coordinates read with the literal-profile patterns."""
    return _tile_coordinates(spark, base, LITERAL)


TILE_COORDINATES_SQL = f"""SELECT tile, {first_vertex_sql(1)} AS longitude, {first_vertex_sql(2)} AS latitude
FROM (SELECT DISTINCT tile FROM perf_tiles WHERE tile IS NOT NULL)"""

TILE_COORDINATES_LITERAL_SQL = f"""SELECT tile, {literal_coordinate_sql('lon')} AS longitude,
       {literal_coordinate_sql('lat')} AS latitude
FROM (SELECT DISTINCT tile FROM perf_tiles WHERE tile IS NOT NULL)"""


def located_rows(current: DataFrame, profile: str = INTENDED, period: Period = DEFAULT_PERIOD,
                 texts: bool = True, within: F.Column | None = None, details: dict[str, F.Column] | None = None) -> DataFrame:
    """Trusted rows of ``current`` (current data rows) with their coordinates, those
    for which ``within`` holds.

    Without ``texts`` the column ``tile`` holds a digest, which tells tiles apart
    just as well, so reports that do not return polygon texts do not shuffle them.
    They can take further columns read from the text, ``details``.
    """
    if texts:
        located = with_coordinates(plan_cleaning(current, PROFILE_MEASURES[profile], period=period).passing, profile).distinct()
        return located if within is None else located.where(within)
    coordinates = {"longitude": tile_longitude("tile", profile), "latitude": tile_latitude("tile", profile)}
    plan = plan_cleaning(current, PROFILE_MEASURES[profile], period=period, details=coordinates | (details or {}))
    return plan.kept_where(within)


def clean_and_clip(current: DataFrame, profile: str = INTENDED, period: Period = DEFAULT_PERIOD,
                   box: Box = DEFAULT_BOX, texts: bool = True, details: dict[str, F.Column] | None = None) -> DataFrame:
    """Trusted rows of ``current`` inside the region box, with delivery names; see
    located_rows for ``texts`` and ``details``."""
    located = located_rows(current, profile, period, texts, in_box(box=box), details)
    return to_delivery_columns(located, period, *(details or {}))


def clipped_rows(spark: SparkSession, base: str, profile: str = INTENDED,
                 period: Period = DEFAULT_PERIOD, box: Box = DEFAULT_BOX, texts: bool = True,
                 details: dict[str, F.Column] | None = None) -> DataFrame:
    """Lazy trusted rows of ``perf_tiles`` under ``base`` inside the region
    box, with delivery names."""
    return clean_and_clip(read_current_data(spark, base), profile, period, box, texts, details)


def clip_to_region_box(spark: SparkSession, base: str) -> DataFrame:
    """Trusted rows whose tile lies in the region box, renamed for delivery."""
    return clipped_rows(spark, base)


CLIP_TO_REGION_BOX_SQL = f"WITH {CLIPPED_CTES}\nSELECT * FROM clipped"


def dim_location_query(spark: SparkSession, base: str) -> DataFrame:
    """The location dimension: dense ids in (quadrante, tile) order."""
    return dim_location(keyed_locations(clipped_rows(spark, base)))


DIM_LOCATION_SQL = f"""WITH {CLIPPED_CTES},
pairs AS (SELECT quadrante, tile, any_value(latitude) AS latitude, any_value(longitude) AS longitude
          FROM clipped GROUP BY quadrante, tile)
SELECT quadrante, latitude, longitude,
       CAST(row_number() OVER (ORDER BY quadrante, tile) AS BIGINT) AS id_Localizacao
FROM pairs"""


def run_delivery_job(spark: SparkSession, trusted: DataFrame, root: str,
                     profile: str = INTENDED, period: Period = DEFAULT_PERIOD,
                     box: Box = DEFAULT_BOX) -> Star:
    """Writes ``fato`` and the three dimensions under ``root`` as its current
    delivery and returns the four tables as read back.

    The clipped rows, far fewer than the raw rows, are materialised once
    with a reliable checkpoint, so the cleaning runs once for both the
    numbering and the fact. Locations are numbered once and materialised
    too, so the fact and the location dimension take their ids from the same
    numbering even if an executor is lost between the writes.
    """
    return publish_star(spark, clip_to_box(trusted, box, period, profile), root, period)


def publish_star(spark: SparkSession, clipped: DataFrame, root: str,
                 period: Period = DEFAULT_PERIOD) -> Star:
    """Writes the star schema of ``clipped`` rows under ``root``; see
    run_delivery_job.

    Every delivery has a folder of its own and becomes current with one log entry
    once its four tables are complete, so readers never see the ids of one delivery
    beside the locations of another. Earlier deliveries stay until they are cleared away.
    """
    ensure_checkpoint_dir(spark)
    clipped = clipped.checkpoint(eager=True)
    keyed = keyed_locations(clipped).checkpoint(eager=True)
    delivery = uuid.uuid4().hex
    folder = f"{root}/{delivery}"
    write_table(fact_table(clipped, keyed), f"{folder}/fato")
    write_table(dim_location(keyed), f"{folder}/dim/dim_Localizacao")
    write_table(dim_period(spark, period), f"{folder}/dim/dim_Periodo")
    write_table(dim_type(spark), f"{folder}/dim/dim_Tipo")
    (spark.createDataFrame([(delivery,)], "delivery string").withColumn("published_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(f"{root}/_deliveries"))
    return read_star(spark, root, keyed)


def current_delivery(spark: SparkSession, root: str) -> str:
    """The folder of the latest complete delivery under ``root``."""
    log = spark.read.schema("delivery string, published_at timestamp").parquet(f"{root}/_deliveries")
    return f"{root}/{log.agg(F.max_by('delivery', 'published_at')).first()[0]}"


def read_star(spark: SparkSession, root: str, locations: DataFrame | None = None) -> Star:
    """The four tables of the latest complete delivery under ``root``."""
    folder, read = current_delivery(spark, root), spark.read.parquet
    return Star(fact=read(f"{folder}/fato"), locations=locations,
                dim_location=read(f"{folder}/dim/dim_Localizacao"),
                dim_period=read(f"{folder}/dim/dim_Periodo"),
                dim_type=read(f"{folder}/dim/dim_Tipo"))


def deliver_star_schema(spark: SparkSession, base: str) -> DataFrame:
    """Cleans, clips, keys and writes the star schema; returns the fact table
    as read back."""
    star = publish_star(spark, clipped_rows(spark, base), work_dir(spark, "delivery"))
    return star.fact.select(*FACT_COLUMNS)


def deliver_star_schema_literal(spark: SparkSession, base: str) -> DataFrame:
    """The star schema from literal cleaning and literal coordinates."""
    star = publish_star(spark, clipped_rows(spark, base, LITERAL), work_dir(spark, "delivery_literal"))
    return star.fact.select(*FACT_COLUMNS)


def _fact_sql(clipped_ctes: str) -> str:
    return f"""WITH {clipped_ctes},
pairs AS (SELECT quadrante, tile, row_number() OVER (ORDER BY quadrante, tile) AS id
          FROM (SELECT DISTINCT quadrante, tile FROM clipped))
SELECT media_download, media_upload, media_latencia, testes, dispositivos_testes,
       id_Tipo, id_Periodo, CAST(p.id AS BIGINT) AS id_Localizacao
FROM clipped c JOIN pairs p ON c.quadrante = p.quadrante AND c.tile = p.tile"""


DELIVER_STAR_SCHEMA_SQL = _fact_sql(CLIPPED_CTES)

DELIVER_STAR_SCHEMA_LITERAL_SQL = _fact_sql(
    f"{TRUSTED_LITERAL_CTES},\n{clipped_cte(literal=True)}")


def lazy_star(spark: SparkSession, base: str) -> Star:
    return build_star(spark, clipped_rows(spark, base, texts=False))


def star_join_query(spark: SparkSession, base: str) -> DataFrame:
    """The fact table with type, period and location resolved."""
    s = lazy_star(spark, base)
    return star_join(s.fact, s.dim_location, s.dim_period, s.dim_type)


STAR_JOIN_SQL = f"""WITH {CLIPPED_CTES}
SELECT CASE id_Tipo WHEN 1 THEN 'fixed' ELSE 'mobile' END AS tipo,
       CAST(2022 + (id_Periodo - 1) // 4 AS VARCHAR) AS ano,
       CAST((id_Periodo - 1) % 4 + 1 AS INT) AS quadrimestre,
       quadrante, latitude, longitude, media_download, media_upload, media_latencia,
       testes, dispositivos_testes
FROM clipped"""


def resolved_rows(spark: SparkSession, clipped: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The rows star_join returns, straight from clipped rows.

    Every fact key resolves and a location's coordinates are those of its
    own rows, so the flat table needs no location numbering and no join on
    the location key; only the two tiny dimensions are broadcast.
    """
    return (clipped.join(F.broadcast(dim_type(spark)), "id_Tipo")
            .join(F.broadcast(dim_period(spark, period)), "id_Periodo"))


def compare_fixed_mobile_by_quarter(spark: SparkSession, base: str) -> DataFrame:
    """Fixed against mobile in the region, quarter by quarter: tiles,
    locations, tests, devices and test-weighted speeds and latency."""
    rows = resolved_rows(spark, clipped_rows(spark, base, texts=False))
    return performance_summary(rows, ["tipo", "ano", "quadrimestre"])


def performance_summary(rows: DataFrame, by: list[str]) -> DataFrame:
    """Measures of star_join rows summarised by dimension attributes. Each
    fact row is already a mean over its tests, so means are weighted by
    tests."""
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("tiles"),
        F.count_distinct("quadrante").alias("locations"),
        F.sum("testes").alias("tests"),
        F.sum("dispositivos_testes").alias("devices"),
        weighted_mean("media_download", "testes").alias("download_kbps"),
        weighted_mean("media_upload", "testes").alias("upload_kbps"),
        weighted_mean("media_latencia", "testes").alias("latency_ms"))


COMPARE_FIXED_MOBILE_BY_QUARTER_SQL = f"""WITH {CLIPPED_CTES},
j AS (
  SELECT CASE id_Tipo WHEN 1 THEN 'fixed' ELSE 'mobile' END AS tipo,
         CAST(2022 + (id_Periodo - 1) // 4 AS VARCHAR) AS ano,
         CAST((id_Periodo - 1) % 4 + 1 AS INT) AS quadrimestre, * FROM clipped
)
SELECT tipo, ano, quadrimestre, count(*) AS tiles, count(DISTINCT quadrante) AS locations,
       CAST(sum(testes) AS BIGINT) AS tests, CAST(sum(dispositivos_testes) AS BIGINT) AS devices,
       sum(media_download::DOUBLE * testes) / nullif(sum(testes), 0) AS download_kbps,
       sum(media_upload::DOUBLE * testes) / nullif(sum(testes), 0) AS upload_kbps,
       sum(media_latencia::DOUBLE * testes) / nullif(sum(testes), 0) AS latency_ms
FROM j GROUP BY tipo, ano, quadrimestre"""


def count_by_type_period(spark: SparkSession, base: str) -> DataFrame:
    """Clean tile rows per network type and quarter, before the region clip."""
    from tilescope.functions.periods import period_id, type_id

    t = located_rows(read_current_data(spark, base), texts=False)
    return (t.groupBy(type_id().alias("id_Tipo"), period_id().alias("id_Periodo"))
            .agg(F.count(F.lit(1)).alias("tile_rows")))


COUNT_BY_TYPE_PERIOD_SQL = f"""WITH {TRUSTED_CTES}
SELECT CAST(CASE type WHEN 'fixed' THEN 1 WHEN 'mobile' THEN 2 END AS INT) AS id_Tipo,
       CAST((year - 2022) * 4 + quarter AS INT) AS id_Periodo, count(*) AS tile_rows
FROM trusted GROUP BY ALL"""


def distinct_quarters(spark: SparkSession, base: str) -> DataFrame:
    """Quarters that have fact rows, with their period ids and fact rows."""
    clipped = clipped_rows(spark, base, texts=False)
    per = clipped.groupBy("id_Periodo").agg(F.count(F.lit(1)).alias("fact_rows"))
    return (per.join(F.broadcast(dim_period(spark)), "id_Periodo")
            .select("id_Periodo", "ano", "quadrimestre", "fact_rows"))


DISTINCT_QUARTERS_SQL = f"""WITH {CLIPPED_CTES}
SELECT id_Periodo, CAST(2022 + (id_Periodo - 1) // 4 AS VARCHAR) AS ano,
       CAST((id_Periodo - 1) % 4 + 1 AS INT) AS quadrimestre, count(*) AS fact_rows
FROM clipped GROUP BY id_Periodo"""


def delivery_stage_counts(spark: SparkSession, base: str) -> DataFrame:
    """One row of counts through delivery: trusted rows, rows without a
    coordinate, rows in the box, fact rows, locations, distinct tiles and the
    largest location id."""
    trusted = located_rows(read_current_data(spark, base), texts=False)
    clipped = to_delivery_columns(trusted.where(in_box()))
    keyed = keyed_locations(clipped)
    fact = fact_table(clipped, keyed)
    count_all = F.count(F.lit(1))
    parts = [
        trusted.agg(count_all.alias("trusted_rows"),
                    F.count_if(F.col("longitude").isNull()).alias("null_longitude"),
                    F.count_if(F.col("latitude").isNull()).alias("null_latitude")),
        clipped.agg(count_all.alias("in_box"), F.count_distinct("tile").alias("distinct_tiles")),
        fact.agg(count_all.alias("fact_rows"), F.max("id_Localizacao").alias("max_location_id")),
        keyed.agg(count_all.alias("locations")),
    ]
    # One plan: the four one-row aggregates share the cleaning's exchanges,
    # and a union of null-padded rows folded with max sets them side by side.
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.agg(*[F.max(c).alias(c) for c in [
        "trusted_rows", "null_longitude", "null_latitude", "in_box", "fact_rows",
        "locations", "distinct_tiles", "max_location_id"]])


DELIVERY_STAGE_COUNTS_SQL = f"""WITH {CLIPPED_CTES}
SELECT (SELECT count(*) FROM trusted) AS trusted_rows,
       (SELECT count(*) FROM located WHERE longitude IS NULL) AS null_longitude,
       (SELECT count(*) FROM located WHERE latitude IS NULL) AS null_latitude,
       (SELECT count(*) FROM clipped) AS in_box,
       (SELECT count(*) FROM clipped) AS fact_rows,
       (SELECT count(*) FROM (SELECT DISTINCT quadrante, tile FROM clipped)) AS locations,
       (SELECT count(DISTINCT tile) FROM clipped) AS distinct_tiles,
       (SELECT CAST(nullif(count(*), 0) AS BIGINT) FROM (SELECT DISTINCT quadrante, tile FROM clipped)) AS max_location_id"""
