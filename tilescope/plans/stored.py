"""Trusted slices stored one by one, and stacked again for the delivery.

Each slice lies under a path of its own that alone tells its network type and
quarter; an optional latency column without any value is left out of the files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilescope.config import DEFAULT_PERIOD, NETWORK_TYPES
from tilescope.operators.quality import slice_predicate
from tilescope.plans.jobs import PERIOD_SLICES
from tilescope.plans.sql import TRUSTED_CTES
from tilescope.plans.trusted import clean_to_trusted
from tilescope.schema import DATA_COLUMNS, OPTIONAL, SLICE, TILE_SCHEMA
from tilescope.session import work_dir
from tilescope.sources.lake import slice_path
from tilescope.sources.tables import scan_paths, union_frames

STORED_COLUMNS = [c for c in DATA_COLUMNS if c not in SLICE]
_SLICE_OF_PATH = re.compile(r"type=([^/]+)/year=(\d+)/quarter=(\d+)/?\Z")


def store_slices(trusted: DataFrame, root: str, slices: list[tuple] = PERIOD_SLICES) -> list[str]:
    """Writes each slice of ``trusted``, a stored layer, under its own path;
    returns the paths. One small write for each of a handful of slices, each
    reading its own part of the layer."""
    held = {tuple(r[:3]): r for r in trusted.groupBy(*SLICE).agg(*[F.count(c).alias(c) for c in OPTIONAL]).collect()}
    paths = []
    for one in slices:
        empty = [c for c in OPTIONAL if one not in held or not held[one][c]]
        path = slice_path(root, *one)
        trusted.where(slice_predicate([one])).drop(*SLICE, *empty).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def stack_slices(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The rows under ``paths`` with id_Tipo and id_Periodo taken from each path.
    Columns are matched by name; one that a slice lacks reads null."""
    types = {name: number for number, name in NETWORK_TYPES}

    def tagged(path: str) -> DataFrame:
        kind, year, quarter = _SLICE_OF_PATH.search(path).groups()
        period = DEFAULT_PERIOD.quarters().index((int(year), int(quarter))) + 1
        return scan_paths(spark, [path]).withColumns({"id_Tipo": F.lit(types[kind]), "id_Periodo": F.lit(period)})

    none = spark.createDataFrame([], TILE_SCHEMA).select(*STORED_COLUMNS, F.lit(0).alias("id_Tipo"),
                                                         F.lit(0).alias("id_Periodo"))
    return union_frames([none, *map(tagged, paths)]).select(*STORED_COLUMNS, "id_Tipo", "id_Periodo")


def stack_stored_slices(spark: SparkSession, base: str) -> DataFrame:
    """Stores the trusted slices one by one and stacks them into one tagged table."""
    return stack_slices(spark, store_slices(clean_to_trusted(spark, base), work_dir(spark, "stored_slices")))


STACK_STORED_SLICES_SQL = f"""WITH {TRUSTED_CTES}
SELECT {', '.join(STORED_COLUMNS)}, CASE type WHEN 'fixed' THEN 1 ELSE 2 END AS id_Tipo,
       (year - 2022) * 4 + quarter AS id_Periodo
FROM trusted"""
