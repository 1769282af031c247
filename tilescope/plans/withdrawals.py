"""Taking source files that left the bucket out of every layer.

The trusted and delivery layers keep, per slice, a mark of the raw rows it was made
from. Once the raw layer has lost the files, only slices whose marks no longer fit are
cleaned and delivered again. A run that stops halfway leaves them unfitting, so the next run
completes it, and a run without withdrawn files changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tilescope.config import DEFAULT_PERIOD
from tilescope.functions.geo import in_box
from tilescope.operators.quality import slice_predicate
from tilescope.operators.sizes import measured
from tilescope.operators.star import to_delivery_columns, with_coordinates, with_location_ids
from tilescope.plans.increments import clipped_part_sql, store_locations
from tilescope.plans.jobs import PERIOD_SLICES, resume_trusted
from tilescope.plans.landing import run_landing_job
from tilescope.schema import DATA_COLUMNS, FACT_COLUMNS, LANDED_TILE_SCHEMA, SLICE, TILE_SCHEMA
from tilescope.session import ensure_checkpoint_dir, work_dir
from tilescope.sources.lake import incomplete_slices, input_marks, read_layer, write_slices
from tilescope.sources.tables import read_table

FACT_SCHEMA = StructType(
    [StructField(c, IntegerType() if c in ("id_Tipo", "id_Periodo") else LongType()) for c in FACT_COLUMNS]
    + [TILE_SCHEMA[c] for c in SLICE])


def remove_withdrawn(spark: SparkSession, listing: DataFrame, raw_root: str) -> list[tuple]:
    """Removes the rows of files that ``listing`` lacks from the raw layer; returns the
    slices that lost rows. A slice without any other file is emptied."""
    raw = read_layer(spark, raw_root, LANDED_TILE_SCHEMA)
    listed = listing.select(F.col("object_key").alias("source_file"))
    gone = measured(raw.select("source_file", *SLICE).distinct().join(listed, "source_file", "left_anti"))
    touched = sorted(tuple(r) for r in gone.select(*SLICE).distinct().collect())
    if touched:
        ensure_checkpoint_dir(spark)
        # Made in full first, since the slices that are read here are then replaced.
        kept = (raw.where(slice_predicate(touched)).join(gone.select("source_file"), "source_file", "left_anti")
                .select(*LANDED_TILE_SCHEMA.fieldNames()).checkpoint())
        write_slices(kept, raw_root, replace=touched)
    return touched


def deliver_changed_slices(spark: SparkSession, trusted: DataFrame, root: str, marks: dict[tuple, int],
                           slices: list[tuple] = PERIOD_SLICES) -> DataFrame:
    """Replaces the fact rows of those ``slices`` that were last delivered from other raw
    rows than those of ``marks``; returns the whole fact table under ``root``. Stored
    locations keep their ids."""
    changed = incomplete_slices(spark, f"{root}/fato", FACT_SCHEMA, slices, marks)
    if changed:
        ensure_checkpoint_dir(spark)
        located = with_coordinates(trusted.where(slice_predicate(changed))).where(in_box())
        rows = to_delivery_columns(located, DEFAULT_PERIOD, *SLICE).checkpoint()
        ids = store_locations(rows, root).select("quadrante", "tile_digest", "id_Localizacao")
        write_slices(with_location_ids(rows, ids, SLICE), f"{root}/fato", replace=changed, marks=marks)
    return read_layer(spark, f"{root}/fato", FACT_SCHEMA).where(slice_predicate(PERIOD_SLICES)).select(*FACT_COLUMNS)


def update_layers(spark: SparkSession, root: str, slices: list[tuple] = PERIOD_SLICES) -> DataFrame:
    """Brings ``slices`` of the trusted and delivery layers under ``root`` in line with its
    raw layer, slice by slice; returns the whole fact table."""
    raw = read_layer(spark, f"{root}/raw", LANDED_TILE_SCHEMA).select(*DATA_COLUMNS)
    # The raw rows of a slice settle its trusted and its fact rows, so their mark serves both.
    marks = input_marks(raw.where(slice_predicate(slices)))
    trusted = resume_trusted(spark, raw, f"{root}/trusted", slices, marks)
    return deliver_changed_slices(spark, trusted, f"{root}/delivery", marks, slices)


def withdraw_removed_files(spark: SparkSession, base: str) -> DataFrame:
    """Builds the three layers from all landings, then takes out the files that are no
    longer in the bucket; returns the fact table."""
    root = work_dir(spark, "withdrawals")
    run_landing_job(spark, read_table(spark, base, "perf_tiles"), f"{root}/raw")
    update_layers(spark, root)
    touched = remove_withdrawn(spark, read_table(spark, base, "source_files"), f"{root}/raw")
    # All other slices are in line already.
    return update_layers(spark, root, [s for s in PERIOD_SLICES if s in touched])


WITHDRAW_REMOVED_FILES_SQL = f"""WITH {clipped_part_sql("source_file IN (SELECT object_key FROM source_files)")},
old AS (SELECT quadrante, tile, row_number() OVER (ORDER BY quadrante, tile) AS id FROM clipped GROUP BY quadrante, tile),
new AS (SELECT quadrante, tile, (SELECT count(*) FROM old) + row_number() OVER (ORDER BY quadrante, tile) AS id
        FROM (SELECT quadrante, tile FROM clipped_early EXCEPT SELECT quadrante, tile FROM old))
SELECT media_download, media_upload, media_latencia, testes, dispositivos_testes,
       id_Tipo, id_Periodo, CAST(p.id AS BIGINT) AS id_Localizacao
FROM clipped_early c JOIN (SELECT * FROM old UNION ALL SELECT * FROM new) p ON c.quadrante = p.quadrante AND c.tile = p.tile"""
