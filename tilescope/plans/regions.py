"""A trusted layer in map order, so that a region is read without the rest of the world.

Each row carries the number of its map cell, a quarter of a degree wide and high. Cells
are numbered by quadrants within quadrants, which keeps neighbours close, and the layer
is sorted by that number. A box then covers a few ranges of numbers, and Parquet's
statistics let Spark skip the files and row groups outside them.

The cell comes from the polygon, as the box test does, and not from the tile key. Rows
whose key names another place are therefore found where their polygon lies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tilescope.config import DEFAULT_BOX, Box
from tilescope.functions.geo import in_box
from tilescope.operators.star import to_delivery_columns
from tilescope.plans.delivery import CLIP_TO_REGION_BOX_SQL, located_rows
from tilescope.plans.jobs import PERIOD_SLICES
from tilescope.schema import COORD, MEASURES, SLICE, TILE_SCHEMA
from tilescope.session import work_dir
from tilescope.sources.lake import read_layer, write_slices
from tilescope.sources.tables import read_current_data

CELLS_PER_DEGREE = 4
#: Cells along each side of the map, a power of two that spans 360 degrees.
MAP_CELLS = 2048
#: Ranges of cell numbers that a scan is filtered by.
MAX_RANGES = 16
REGION_SCHEMA = StructType([*TILE_SCHEMA.fields, StructField("longitude", COORD), StructField("latitude", COORD),
                            StructField("cell", LongType())])


def map_cell(longitude: str = "longitude", latitude: str = "latitude") -> Column:
    """The cell number of a place; null without coordinates. Places off the map count to its edge."""
    def spread(degrees: Column) -> Column:
        """The binary digits of a cell's place on one axis, read in base four."""
        place = F.floor(degrees * CELLS_PER_DEGREE)
        inside = F.when(place < 0, 0).when(place >= MAP_CELLS, MAP_CELLS - 1).otherwise(place)
        return F.conv(F.bin(inside.cast("long")), 4, 10).cast("long")

    return spread(F.col(longitude) + 180) + 2 * spread(F.col(latitude) + 90)


def cell_ranges(box: Box = DEFAULT_BOX, most: int = MAX_RANGES) -> list[tuple[int, int]]:
    """At most ``most`` ranges of cell numbers that together hold every place in ``box``."""
    west, east, south, north = [
        min(max(math.floor((Decimal(str(degrees)) + shift) * CELLS_PER_DEGREE), 0), MAP_CELLS - 1)
        for degrees, shift in ((box.min_lon, 180), (box.max_lon, 180), (box.min_lat, 90), (box.max_lat, 90))]

    def squares(x: int, y: int, size: int, first: int) -> Iterator[tuple[int, int]]:
        """Squares inside the box, in the order of their cell numbers."""
        if x > east or y > north or x + size <= west or y + size <= south:
            return
        if x >= west and y >= south and x + size - 1 <= east and y + size - 1 <= north:
            yield first, first + size * size - 1
            return
        half = size // 2
        for i in range(4):
            yield from squares(x + half * (i % 2), y + half * (i // 2), half, first + i * half * half)

    found = list(squares(0, 0, MAP_CELLS, 0))
    # Only the widest gaps between the squares stay open.
    gaps = {i: found[i][0] - found[i - 1][1] for i in range(1, len(found)) if found[i][0] > found[i - 1][1] + 1}
    starts = sorted([0, *sorted(gaps, key=gaps.get, reverse=True)[:most - 1]])
    return [(found[a][0], found[b - 1][1]) for a, b in zip(starts, [*starts[1:], len(found)], strict=True)]


def write_by_region(located: DataFrame, root: str, files: int | None = None) -> None:
    """Writes trusted rows with their coordinates under ``root``, by slice and in map order.
    A cell that holds very many rows is dealt to several tasks."""
    order = [*SLICE, "cell", F.xxhash64("quadkey", *MEASURES)]
    rows = located.withColumn("cell", map_cell()).select(*REGION_SCHEMA.fieldNames())
    dealt = rows.repartitionByRange(files, *order) if files else rows.repartitionByRange(*order)
    write_slices(dealt.sortWithinPartitions(*SLICE, "cell"), root, replace=PERIOD_SLICES)


def read_region(spark: SparkSession, root: str, box: Box = DEFAULT_BOX) -> DataFrame:
    """The rows under ``root`` whose tile lies in ``box``."""
    cells = reduce(or_, [F.col("cell").between(low, high) for low, high in cell_ranges(box)])
    return read_layer(spark, root, REGION_SCHEMA).where(cells).where(in_box(box=box))


def region_from_map_order(spark: SparkSession, base: str) -> DataFrame:
    """Writes the trusted layer in map order and reads the region box from it, with delivery names."""
    root = work_dir(spark, "trusted_by_region")
    write_by_region(located_rows(read_current_data(spark, base)), root)
    return to_delivery_columns(read_region(spark, root))


REGION_FROM_MAP_ORDER_SQL = CLIP_TO_REGION_BOX_SQL
