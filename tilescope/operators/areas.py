"""Matching points, or boxes, to map areas given as boxes.

Spark has no range join, and comparing every row with every area would be a
nested-loop join. Instead each area is expanded to the grid cells (1 degree
by default) its box overlaps; a point looks up its own cell with an equi-join
and the exact inclusive box test runs only against the few areas of that
cell. The expanded area table is small and is broadcast only after its row
count has been checked; beyond the limit the same join runs as a shuffle
join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_DEGREES = 1.0

# Largest expanded area table that is broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows; a
    count of a small table is the check."""
    return F.broadcast(df) if df.count() <= max_rows else df


def usable_areas(areas: DataFrame) -> DataFrame:
    """Areas whose box can hold a point: no null bound and min <= max."""
    return areas.where(
        F.col("min_lon").isNotNull() & F.col("max_lon").isNotNull()
        & F.col("min_lat").isNotNull() & F.col("max_lat").isNotNull()
        & (F.col("min_lon") <= F.col("max_lon")) & (F.col("min_lat") <= F.col("max_lat")))


def _cell(x: Column, cell: float) -> Column:
    return F.floor(x.cast("double") / F.lit(cell)).cast("long")


def area_cells(areas: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """One row per usable area and grid cell its box overlaps."""
    a = usable_areas(areas)
    return (a.withColumn("_cx", F.explode(F.sequence(_cell(F.col("min_lon"), cell),
                                                     _cell(F.col("max_lon"), cell))))
            .withColumn("_cy", F.explode(F.sequence(_cell(F.col("min_lat"), cell),
                                                    _cell(F.col("max_lat"), cell)))))


def match_areas(points: DataFrame, areas: DataFrame, lat: str = "latitude", lon: str = "longitude",
                cell: float = CELL_DEGREES, area_cols: list[str] | None = None) -> DataFrame:
    """Each row of ``points`` once per area whose box holds it (inclusive);
    rows in no area drop out. Adds ``area_cols`` (default: all area columns
    except the bounds)."""
    cells = area_cells(areas, cell)
    keep = area_cols or [c for c in areas.columns
                         if c not in ("min_lon", "min_lat", "max_lon", "max_lat")]
    cells = cells.select("_cx", "_cy", "min_lon", "min_lat", "max_lon", "max_lat", *keep)
    x, y = F.col(lon).cast("double"), F.col(lat).cast("double")
    located = points.withColumn("_cx", _cell(F.col(lon), cell)).withColumn("_cy", _cell(F.col(lat), cell))
    inside = ((x >= F.col("min_lon")) & (x <= F.col("max_lon"))
              & (y >= F.col("min_lat")) & (y <= F.col("max_lat")))
    joined = located.join(checked_broadcast(cells), ["_cx", "_cy"]).where(inside)
    return joined.drop("_cx", "_cy", "min_lon", "min_lat", "max_lon", "max_lat")


#: Overlaps below this share of a box are rounding, not area.
LEAST_SHARE = 1e-9


def share_among_areas(boxes: DataFrame, areas: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """Each row of ``boxes`` (west, south, east, north, in degrees) once per area that
    covers part of it, with ``area_id`` and the ``share`` of the box that is covered.
    Overlapping areas each get their full share; boxes without extent have none.

    A box looks up the grid cells it touches. A pair that meets in several cells is
    kept only in the cell with the south-west corner of the overlap.
    """
    usable = usable_areas(areas)
    # Cells beyond all areas need no look-up, however large a box is.
    reach = usable.agg(F.min("min_lon"), F.min("min_lat"), F.max("max_lon"), F.max("max_lat")).first()
    west, south, east, north = [F.lit(v).cast("double") for v in reach]
    near = boxes.where((F.col("west") < F.col("east")) & (F.col("south") < F.col("north"))
                       & (F.col("west") < east) & (F.col("east") > west) & (F.col("south") < north) & (F.col("north") > south))
    near = (near.withColumn("_cx", F.explode(F.sequence(_cell(F.greatest("west", west), cell), _cell(F.least("east", east), cell))))
            .withColumn("_cy", F.explode(F.sequence(_cell(F.greatest("south", south), cell), _cell(F.least("north", north), cell)))))
    cells = area_cells(areas, cell).select("_cx", "_cy", "area_id", "min_lon", "min_lat", "max_lon", "max_lat")
    left, bottom = F.greatest("west", "min_lon"), F.greatest("south", "min_lat")
    width, height = F.least("east", "max_lon") - left, F.least("north", "max_lat") - bottom
    share = F.when((width > 0) & (height > 0), width * height / ((F.col("east") - F.col("west")) * (F.col("north") - F.col("south"))))
    return (near.join(checked_broadcast(cells), ["_cx", "_cy"])
            .where((F.col("_cx") == _cell(left, cell)) & (F.col("_cy") == _cell(bottom, cell)))
            .withColumn("share", share).where(F.col("share") >= LEAST_SHARE)
            .select(*boxes.columns, "area_id", "share"))
