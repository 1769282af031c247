"""Coordinates from tile text and tile keys, as JVM-side column expressions.

Tiles arrive as WKT text, ``POLYGON((lon lat, lon lat, ...))``. Only the
first vertex, the north-west corner, is read; the rest of a densified ring
(tens of KB) is never parsed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tilescope.config import DEFAULT_BOX, INTENDED, LITERAL, Box
from tilescope.schema import COORD

# After the first "((": optional spaces, the longitude run, one or more
# spaces, the latitude run. A run is any text without space, comma or
# parenthesis; the decimal cast decides whether it is a number.
FIRST_VERTEX_PATTERN = r"^[(][(] *([^ ,()]+) +([^ ,()]+)"

# Patterns of the literal profile, as earlier deliveries read coordinates: they need a
# decimal point and the latitude group carries no sign.
LITERAL_LONGITUDE_PATTERN = r"[(,] ?(-?[0-9]+[.][0-9]+) "
LITERAL_LATITUDE_PATTERN = r"[0-9] ([0-9]+[.][0-9]+)"

ZOOM = 16
TILES_PER_AXIS = 1 << ZOOM


def _from_first_parens(tile: Column) -> Column:
    """The text from the first "((" on; empty when there is none."""
    pos = F.instr(tile, "((")
    return F.when(pos > 0, F.substring(tile, pos, 1 << 30)).otherwise(F.lit(""))


def to_coordinate(text: Column) -> Column:
    """Text to DECIMAL(13,10), rounding half away from zero; null when the
    text is empty, not a number or too large."""
    return F.nullif(text, F.lit("")).try_cast(COORD)


def tile_longitude(tile: str | Column = "tile", profile: str = INTENDED) -> Column:
    tile = F.col(tile) if isinstance(tile, str) else tile
    if profile == LITERAL:
        return to_coordinate(F.regexp_extract(tile, LITERAL_LONGITUDE_PATTERN, 1))
    if profile != INTENDED:
        raise ValueError(f"unknown profile {profile!r}")
    return to_coordinate(F.regexp_extract(_from_first_parens(tile), FIRST_VERTEX_PATTERN, 1))


def tile_latitude(tile: str | Column = "tile", profile: str = INTENDED) -> Column:
    tile = F.col(tile) if isinstance(tile, str) else tile
    if profile == LITERAL:
        return to_coordinate(F.regexp_extract(tile, LITERAL_LATITUDE_PATTERN, 1))
    if profile != INTENDED:
        raise ValueError(f"unknown profile {profile!r}")
    return to_coordinate(F.regexp_extract(_from_first_parens(tile), FIRST_VERTEX_PATTERN, 2))


def tile_digest(tile: str = "tile") -> Column:
    """SHA-256 of the length-prefixed tile text: 32 bytes however long the
    polygon, and no two texts share a prefix form."""
    t = F.col(tile)
    return F.sha2(F.concat(F.length(t).cast("string"), F.lit(":"), t), 256)


def in_box(lat: str = "latitude", lon: str = "longitude", box: Box = DEFAULT_BOX) -> Column:
    """Inclusive box test; a null coordinate is outside.

    Coordinates are compared by their distance from the middle of the box. That
    names each of them once, so where this filter is pushed down to the polygon
    texts, each text is parsed once for each coordinate and not for every bound.
    """
    def within(coordinate: str, low: float, high: float) -> Column:
        low, high = Decimal(str(low)), Decimal(str(high))
        return F.abs(F.col(coordinate) - F.lit((low + high) / 2)) <= F.lit((high - low) / 2)

    return F.coalesce(within(lat, box.min_lat, box.max_lat) & within(lon, box.min_lon, box.max_lon), F.lit(False))


def _vertices(points: Column, number: str | DataType) -> Column:
    """An array of (x, y) from ``x y, x y, ...``; null numbers where a vertex isn't two."""
    def vertex(text: Column) -> Column:
        words = F.split(F.trim(text), r"\s+")
        two = F.size(words) == 2
        return F.struct(*[F.when(two, F.nullif(F.get(words, F.lit(i)), F.lit("")).try_cast(number)).alias(axis)
                          for i, axis in enumerate("xy")])

    return F.transform(F.split(F.regexp_replace(points, r"\s+", " "), ","), vertex)


def outline_box(tile: str = "tile") -> Column:
    """The box around all vertices of a tile's outline, in degrees: (west, south, east,
    north, complete); ``complete`` is false if a vertex isn't two numbers."""
    vertices = _vertices(F.translate(_from_first_parens(F.col(tile)), "()", ""), "double")
    start = F.struct(*[F.lit(None).cast("double").alias(c) for c in ("west", "south", "east", "north")],
                     F.lit(True).alias("complete"))
    return F.aggregate(vertices, start, lambda box, v: F.struct(
        F.least(box["west"], v["x"]).alias("west"), F.least(box["south"], v["y"]).alias("south"),
        F.greatest(box["east"], v["x"]).alias("east"), F.greatest(box["north"], v["y"]).alias("north"),
        (box["complete"] & v["x"].isNotNull() & v["y"].isNotNull()).alias("complete")))


# A polygon with a single ring, however it is spaced or capitalised.
SINGLE_RING = r"(?i)^\s*POLYGON\s*\(\s*\(([^()]*)\)\s*\)\s*\z"


def ring_corners(tile: str = "tile") -> Column:
    """The corners of a polygon with one closed ring, in an order that doesn't depend on
    how the ring is written; null for any other text and for fewer than three corners.

    Coordinates are rounded to ten decimals. Repeated vertices count once, and those on
    the straight line between their neighbours not at all. The corners are then listed
    from the smallest one, in the direction that gives the smaller list.
    """
    vertices = _vertices(F.regexp_extract(tile, SINGLE_RING, 1), COORD)

    def round_the_ring(ring: Column, keep: Callable[[Column, Column, Column], Column]) -> Column:
        """The vertices that ``keep`` accepts, given the ones before and after them."""
        size = F.size(ring)
        return F.filter(ring, lambda v, i: keep(F.get(ring, (i + size - 1) % size), v, F.get(ring, (i + 1) % size)))

    def turns(before: Column, v: Column, after: Column) -> Column:
        # Whole units of the last decimal; their products need more than a long.
        ax, ay, bx, by = [((p[c] - q[c]) * 10 ** COORD.scale).cast("decimal(15,0)")
                          for p, q in ((v, before), (after, v)) for c in "xy"]
        return (ax * by != ay * bx) | (ax * bx + ay * by < 0)

    def in_order(corners: Column) -> Column:
        size, first = F.size(corners), F.array_min(corners)
        starts = F.filter(F.sequence(F.lit(0), size - 1), lambda i: F.get(corners, i) == first)
        return F.array_min(F.transform(starts, lambda i: F.concat(F.slice(corners, i + 1, size), F.slice(corners, F.lit(1), i))))

    # Each step is named by a one-element array, so that no part is computed twice.
    def then(value: Column, step: Callable[[Column], Column]) -> Column:
        return F.get(F.transform(F.array(value), step), F.lit(0))

    def canonical(corners: Column) -> Column:
        return F.when(F.size(corners) >= 3, F.least(in_order(corners), in_order(F.reverse(corners))))

    def corners_of(ring: Column) -> Column:
        closed = (F.size(ring) > 3) & (F.get(ring, F.lit(0)) == F.element_at(ring, -1))
        complete = F.forall(ring, lambda v: v["x"].isNotNull() & v["y"].isNotNull())
        once = then(ring, lambda r: round_the_ring(r, lambda before, v, _: v != before))
        return F.when(closed & complete, then(then(once, lambda r: round_the_ring(r, turns)), canonical))

    return then(vertices, corners_of)


def is_zoom16_key(quadkey: str | Column = "quadkey") -> Column:
    """True for a key of exactly 16 digits 0 to 3."""
    q = F.col(quadkey) if isinstance(quadkey, str) else quadkey
    return F.coalesce(q.rlike(r"^[0-3]{16}\z"), F.lit(False))


def quadkey_x(quadkey: str | Column = "quadkey") -> Column:
    """Tile column of a zoom-16 key: the low bit of every base-4 digit."""
    q = F.col(quadkey) if isinstance(quadkey, str) else quadkey
    return F.conv(F.translate(q, "0123", "0101"), 2, 10).cast("long")


def quadkey_y(quadkey: str | Column = "quadkey") -> Column:
    """Tile row of a zoom-16 key: the high bit of every base-4 digit."""
    q = F.col(quadkey) if isinstance(quadkey, str) else quadkey
    return F.conv(F.translate(q, "0123", "0011"), 2, 10).cast("long")


def tile_west_lon(x: Column) -> Column:
    """Longitude of the west edge of tile column ``x`` at zoom 16."""
    return x.cast("double") * 360.0 / TILES_PER_AXIS - 180.0


def tile_north_lat(y: Column) -> Column:
    """Latitude of the north edge of tile row ``y`` (Web Mercator) at zoom 16."""
    return F.degrees(F.atan(F.sinh(F.lit(math.pi) * (1.0 - 2.0 * y.cast("double") / TILES_PER_AXIS))))
