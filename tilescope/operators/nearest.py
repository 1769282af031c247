"""The nearest of many points on the globe, however far away.

Points lie in cubes of a grid through the globe, which knows no date line and no
poles. Most points share a small cube with some target. It bounds how far the nearest
one can be, so only the few cubes within that distance are searched.

For points without a target in the same cube of level ``NEAR`` the search starts from
pairs of large cubes and replaces them by the smaller ones inside, and only keeps pairs
that can still hold a nearest point. So neither all pairs of points nor a search radius
is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilescope.session import ensure_checkpoint_dir

EARTH_KM = 6371.0
#: Cubes of level n have edges of 2 / 2^n globe radii: 1,600 km at first, 1.6 km at last.
FIRST, LAST, STEP = 3, 13, 2
#: The largest cubes, of 100 km, that are searched target by target.
NEAR = 7


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """The great-circle distance between two points given in degrees; exactly 0 for equal ones."""
    a, b, c, d = [F.radians(v.cast("double")) for v in (lat, lon, other_lat, other_lon)]
    h = F.pow(F.sin((c - a) / 2), 2) + F.cos(a) * F.cos(c) * F.pow(F.sin((d - b) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _axes() -> dict[str, Column]:
    """Where a point lies in the globe, from 0 to 2 radii along each axis."""
    lat, lon = [F.radians(F.col(c).cast("double")) for c in ("latitude", "longitude")]
    return {"x": F.cos(lat) * F.cos(lon) + 1, "y": F.cos(lat) * F.sin(lon) + 1, "z": F.sin(lat) + 1}


def _cube() -> Column:
    return F.struct(*[F.floor(v * 2 ** (LAST - 1)).cast("int").alias(c) for c, v in _axes().items()])


def _around(cube: str, level: int) -> Column:
    """The cube of ``level`` that holds a cube of the last level."""
    return F.struct(*[F.shiftright(F.col(cube)[c], LAST - level).alias(c) for c in "xyz"])


def _closest(pairs: DataFrame, by: list[str]) -> DataFrame:
    """Pairs of cubes (a, b) but for those whose b is farther from all of a than
    another b is at most."""
    apart = [F.abs(F.col("a")[c] - F.col("b")[c]) for c in "xyz"]
    least = sum((F.greatest(d - 1, F.lit(0)) * F.greatest(d - 1, F.lit(0)) for d in apart), F.lit(0))
    most = sum(((d + 1) * (d + 1) for d in apart), F.lit(0))
    bound = F.min(most).over(Window.partitionBy(*by, "a"))
    return pairs.withColumn("_bound", bound).where(least <= F.col("_bound")).drop("_bound")


def _number(level: Column, x: Column, y: Column, z: Column) -> Column:
    """One number for each cube of any level."""
    return ((level.cast("long") * 2 ** 14 + x) * 2 ** 14 + y) * 2 ** 14 + z


def _in_cubes(side: DataFrame, cube: str) -> DataFrame:
    """``side`` once for each level from ``NEAR`` on, with the number of its cube there."""
    def at(level: int) -> Column:
        around = _around(cube, level)
        return F.struct(F.lit(level).alias("level"), _number(F.lit(level), *[around[c] for c in "xyz"]).alias("cube"))

    return side.select("*", F.inline(F.array(*[at(level) for level in range(NEAR, LAST + 1, STEP)]))).drop(cube)


def _within_reach(bounded: DataFrame) -> DataFrame:
    """Each point once for every cube of its ``level`` that is at most ``reach`` km away."""
    # In edges of a cube; the straight way through the globe, and a little more for rounding.
    edges = F.pow(F.lit(2.0), F.col("level") - 1)
    out = bounded.select("*", (2 * F.sin(F.col("reach") / (2 * EARTH_KM)) * edges + 1e-6).alias("_r"),
                         *[(v * edges).alias(f"_{c}") for c, v in _axes().items()])
    for c in "xyz":
        out = out.withColumn(f"_{c}_in", F.explode(F.sequence(F.floor(F.col(f"_{c}") - F.col("_r")),
                                                              F.floor(F.col(f"_{c}") + F.col("_r")))))
    gaps = [F.greatest(F.col(f"_{c}_in") - F.col(f"_{c}"), F.col(f"_{c}") - F.col(f"_{c}_in") - 1, F.lit(0.0)) for c in "xyz"]
    return (out.where(sum((g * g for g in gaps), F.lit(0.0)) <= F.col("_r") * F.col("_r"))
            .select(*bounded.columns, _number(F.col("level"), *[F.col(f"_{c}_in") for c in "xyz"]).alias("cube")))


def nearest_points(points: DataFrame, targets: DataFrame, by: list[str], name: str) -> DataFrame:
    """For each distinct point (latitude, longitude) of ``points`` the nearest of ``targets``
    within the same group ``by``: its distance_km and its ``name`` as nearest. Points of
    groups without targets are missing. Both tables are read several times, so they should
    be stored ones; coordinates must not be null."""
    ensure_checkpoint_dir(points.sparkSession)
    place = [*by, "latitude", "longitude"]
    start = points.select(*place).distinct().withColumn("a", _cube())
    # Said here once, or Spark adds it to some uses of the targets only, which then share no shuffle.
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    goal = (targets.where(known).groupBy(*place).agg(F.min(name).alias("nearest")).withColumn("b", _cube())
            .withColumnsRenamed({"latitude": "_lat", "longitude": "_lon"}))
    distance = distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))

    def closest(pairs: DataFrame) -> DataFrame:
        return (pairs.groupBy(*place).agg(F.min(F.struct(distance.alias("distance_km"), "nearest")).alias("found"))
                .select(*place, "found.*"))

    held = _in_cubes(goal.drop("nearest"), "b")
    # Any target of each cube will do for a bound: here, one of the southernmost.
    some = held.groupBy(*by, "cube").agg(F.min_by("_lon", "_lat").alias("_lon"), F.min("_lat").alias("_lat"))
    bounded = (_in_cubes(start, "a").join(some, [*by, "cube"])
               .groupBy(*place).agg(F.max("level").alias("level"), F.min(distance).alias("reach")).checkpoint())
    held = held.drop("level")
    # The distance alone comes first: its least value needs no sorting of all pairs, that of a text does.
    # Names are then looked up for the nearest targets only, so both steps share one shuffle of the targets.
    exact = (_within_reach(bounded).join(held, [*by, "cube"])
             .groupBy(*place, "level").agg(F.min(distance).alias("reach")))
    nearest = _within_reach(exact).join(held, [*by, "cube"]).where(distance <= F.col("reach") + 1e-9)
    near = closest(nearest.select(*place, "_lat", "_lon").join(goal.drop("b"), [*by, "_lat", "_lon"]))
    far = start.join(bounded, place, "left_anti").checkpoint()
    return near.unionByName(closest(_candidates(far, goal, by)))


def _candidates(start: DataFrame, goal: DataFrame, by: list[str]) -> DataFrame:
    """Pairs of a point of ``start`` (in cube a) and a target of ``goal`` (in cube b), the
    nearest ones among them."""
    # At most some 400 cubes of the first level touch the surface, whatever the number of points.
    pairs = start.select(*by, _around("a", FIRST).alias("a")).distinct().join(
        goal.select(*by, _around("b", FIRST).alias("b")).distinct(), by)
    for level in range(FIRST + STEP, LAST + 1, STEP):
        inside = [side.select(*by, _around(c, level - STEP).alias(c), _around(c, level).alias(f"{c}_in")).distinct()
                  for side, c in ((start, "a"), (goal, "b"))]
        pairs = (_closest(pairs, by).join(inside[0], [*by, "a"]).join(inside[1], [*by, "b"])
                 .select(*by, F.col("a_in").alias("a"), F.col("b_in").alias("b")))
    return _closest(pairs, by).join(start, [*by, "a"]).join(goal, [*by, "b"])
