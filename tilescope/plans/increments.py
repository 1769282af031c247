"""Delivering into a stored star schema bit by bit.

The stored location dimension only ever grows: locations keep the ids they once
got, and new ones get the next free ids. A delivery first writes its new locations
to a folder of their own and then logs that folder; only then are fact rows written
that refer to them. A folder that is not logged comes from a delivery that stopped
halfway. It is never read, and the next delivery writes over it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilescope.config import DEFAULT_PERIOD, Period
from tilescope.functions.geo import tile_digest
from tilescope.operators.star import (
    LOCATION_KEYS,
    dense_ids,
    dim_period,
    dim_type,
    location_pairs,
    with_location_ids,
)
from tilescope.plans.delivery import clean_and_clip, clipped_rows
from tilescope.plans.sql import CLIPPED_CTES, cleaning_ctes, clipped_cte
from tilescope.schema import FACT_COLUMNS, MEASURES
from tilescope.session import ensure_checkpoint_dir, work_dir
from tilescope.sources.lake import write_table
from tilescope.sources.tables import current_data_rows, read_table, scan_paths

DEFAULT_CUTOFF = dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc)
LOCATION_SCHEMA = ("quadrante string, tile string, tile_digest string, latitude decimal(13,10), "
                   "longitude decimal(13,10), id_Localizacao long")


def _logged(spark: SparkSession, root: str) -> dict[int, int]:
    """For each delivery that brought locations, the last id before it and its own last id."""
    try:
        return dict(spark.read.schema("after long, held long").parquet(f"{root}/_location_log").collect())
    except AnalysisException:  # nothing was delivered yet
        return {}


def _part(root: str, after: int) -> str:
    return f"{root}/dim/dim_Localizacao/after={after}"


def stored_locations(spark: SparkSession, root: str) -> DataFrame:
    """The location dimension under ``root`` with tile texts and their digests."""
    parts = [_part(root, after) for after in _logged(spark, root)]
    return scan_paths(spark, parts, LOCATION_SCHEMA) if parts else spark.createDataFrame([], LOCATION_SCHEMA)


def store_locations(rows: DataFrame, root: str) -> DataFrame:
    """Adds the locations of clipped ``rows`` that the dimension under ``root``
    lacks, numbered on in (quadrante, tile) order; returns the whole dimension."""
    spark = rows.sparkSession
    held = max(_logged(spark, root).values(), default=0)
    known = stored_locations(spark, root).select("quadrante", "tile_digest")
    ensure_checkpoint_dir(spark)
    # Made in full first, since numbering reads them twice: to count them and to number them.
    new = (location_pairs(rows).withColumn("tile_digest", tile_digest())
           .join(known, ["quadrante", "tile_digest"], "left_anti").checkpoint())
    numbered = dense_ids(new, LOCATION_KEYS, "_place").withColumn("id_Localizacao", F.col("_place") + held)
    write_table(numbered.select("quadrante", "tile", "tile_digest", "latitude", "longitude", "id_Localizacao"),
                _part(root, held))
    added = scan_paths(spark, [_part(root, held)], LOCATION_SCHEMA).count()
    if added:
        (spark.createDataFrame([(held, held + added)], "after long, held long").coalesce(1)
         .write.mode("append").parquet(f"{root}/_location_log"))
    return stored_locations(spark, root)


def deliver_quarter(rows: DataFrame, root: str, quarter: int, period: Period = DEFAULT_PERIOD) -> None:
    """Delivers the clipped ``rows`` of one quarter (its id_Periodo) into the star
    schema under ``root``. Fact rows of that quarter are replaced, those of other
    quarters stay untouched. After a stop, delivering the quarter again completes it."""
    spark = rows.sparkSession
    ids = store_locations(rows, root).select("quadrante", "tile_digest", "id_Localizacao")
    write_table(with_location_ids(rows, ids).drop("id_Periodo"), f"{root}/fato/id_Periodo={quarter}")
    write_table(dim_period(spark, period), f"{root}/dim/dim_Periodo")
    write_table(dim_type(spark), f"{root}/dim/dim_Tipo")


def deliver_new_quarters(spark: SparkSession, base: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Delivers the quarters of ``period`` one after another into one stored star
    schema; returns its fact table as read back."""
    root = work_dir(spark, "delivery_by_quarter")
    clipped = clipped_rows(spark, base, period=period)
    # Cleaned once and stored by quarter, so each delivery reads its own part.
    clipped.write.partitionBy("id_Periodo").parquet(f"{root}/clipped")
    stored = spark.read.schema(clipped.schema).parquet(f"{root}/clipped")
    for quarter in range(1, len(period.quarters()) + 1):
        deliver_quarter(stored.where(F.col("id_Periodo") == quarter), f"{root}/star", quarter, period)
    return spark.read.parquet(f"{root}/star/fato").select(*FACT_COLUMNS)


def incremental_location_ids(spark: SparkSession, base: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Stores the location dimension of the landings up to ``cutoff``, then extends
    it with the locations of all landings, without renumbering. ``is_current`` tells
    whether a location still occurs."""
    root = work_dir(spark, "locations")
    landed = read_table(spark, base, "perf_tiles")
    store_locations(clean_and_clip(current_data_rows(landed.where(F.col("landed_at") <= F.lit(cutoff)))), root)
    location_pairs(clean_and_clip(current_data_rows(landed))).write.parquet(f"{root}/now")
    now = spark.read.parquet(f"{root}/now")
    present = now.select("quadrante", tile_digest().alias("tile_digest"), F.lit(True).alias("_now"))
    return (store_locations(now, root).join(present, ["quadrante", "tile_digest"], "left")
            .select(*LOCATION_KEYS, "latitude", "longitude", "id_Localizacao",
                    F.coalesce("_now", F.lit(False)).alias("is_current")))


DELIVER_NEW_QUARTERS_SQL = f"""WITH {CLIPPED_CTES},
pairs AS (SELECT quadrante, tile, row_number() OVER (ORDER BY min(id_Periodo), quadrante, tile) AS id
          FROM clipped GROUP BY quadrante, tile)
SELECT media_download, media_upload, media_latencia, testes, dispositivos_testes,
       id_Tipo, id_Periodo, CAST(p.id AS BIGINT) AS id_Localizacao
FROM clipped c JOIN pairs p ON c.quadrante = p.quadrante AND c.tile = p.tile"""


def clipped_part_sql(landed: str) -> str:
    """CTEs of the clipped rows of all landings, ``clipped``, and of those for which ``landed`` holds, ``clipped_early``."""
    early = cleaning_ctes(MEASURES, "trusted_early").replace("FROM perf_tiles", "FROM early_tiles")
    early = early.replace("current_rows", "early_current").replace("distinct_rows", "early_distinct") \
        .replace("optional_flags", "early_flags").replace("after_null", "early_after_null") \
        .replace("sigma_limits", "early_limits")
    return f"""early_tiles AS (SELECT * FROM perf_tiles WHERE {landed}),
{early},
{clipped_cte("trusted_early", name="clipped_early").replace("located AS", "located_early AS").replace("FROM located", "FROM located_early")},
{CLIPPED_CTES}"""


INCREMENTAL_LOCATION_IDS_SQL = f"""WITH {clipped_part_sql("landed_at <= TIMESTAMPTZ '2023-05-01 00:00:00+00'")},
old AS (SELECT quadrante, tile, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
          row_number() OVER (ORDER BY quadrante, tile) AS id FROM clipped_early GROUP BY quadrante, tile),
cur AS (SELECT quadrante, tile, any_value(latitude) AS latitude, any_value(longitude) AS longitude
        FROM clipped GROUP BY quadrante, tile),
new AS (SELECT c.*, (SELECT coalesce(max(id), 0) FROM old) + row_number() OVER (ORDER BY c.quadrante, c.tile) AS id
        FROM cur c WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.quadrante = c.quadrante AND o.tile = c.tile))
SELECT o.quadrante, o.tile, o.latitude, o.longitude, CAST(o.id AS BIGINT) AS id_Localizacao,
       EXISTS (SELECT 1 FROM cur c WHERE c.quadrante = o.quadrante AND c.tile = o.tile) AS is_current
FROM old o
UNION ALL
SELECT quadrante, tile, latitude, longitude, CAST(id AS BIGINT), true FROM new"""
