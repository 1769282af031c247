"""Row history, unified places, span summaries and the repeated outlier filter against
brute force. Every built row is made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tilescope.functions.geo import ring_corners
from tilescope.operators.areas import match_areas, share_among_areas
from tilescope.plans import history, jobs, places, spans
from tilescope.plans.delivery import clipped_rows
from tilescope.schema import MAP_AREAS_SCHEMA, MEASURES, SLICE, TILE_SCHEMA
from tilescope.session import work_dir
from tilescope.sources.tables import current_data_rows, read_table

SQUARE = [
    "POLYGON((-50 0, -49 0, -49 -1, -50 -1, -50 0))", "polygon (( -50.0 0.00,-49 0 , -49 -1, -50 -1, -50 0 ))",
    "POLYGON((-49 -1, -50 -1, -50 0, -49 0, -49 -1))", "POLYGON((-50 0, -50 -1, -49 -1, -49 0, -50 0))",
    "POLYGON((-50 0, -49.5 0, -49.25 0, -49 0, -49 -0.5, -49 -1, -50 -1, -50 -1, -50 0))",
    "POLYGON((-49.5 0, -49 0, -49 -1, -50 -1, -50 0, -49.5 0))", "POLYGON((-50 0.00000000004, -49 0, -49 -1, -50 -1, -50 0))"]
OTHER = ["POLYGON((-50 0, -49 0, -49 -1, -50 0))", "POLYGON((-50 0, -49 0, -50 -1, -49 -1, -50 0))",
         "POLYGON((-50 0, -48 0, -49 0, -49 -1, -50 -1, -50 0))"]
NOT_RINGS = ["POLYGON((-50 0, -49 0, -49 -1, -50 -1))", "POLYGON((-50 0, -49 0, -50 0))", "POLYGON((-50 0, -49 0, x -1, -50 0))",
             "POLYGON((-50 0, -49 0, -49 -1, -50 0), (-49 0, -48 0, -48 1, -49 0))", "POLYGON EMPTY", "", "POLYGON((-50 0, -49 0 1, -49 -1, -50 0))"]


def test_corners_do_not_depend_on_how_a_ring_is_written(spark):
    texts = spark.createDataFrame([(t,) for t in [*SQUARE, *OTHER, *NOT_RINGS]], "tile string")
    found = {r.tile: r.corners for r in texts.select("tile", ring_corners().alias("corners")).collect()}
    square = found[SQUARE[0]]
    assert len(square) == 4
    assert all(found[t] == square for t in SQUARE)
    assert all(found[t] is not None and found[t] != square for t in OTHER)
    assert len({str(found[t]) for t in OTHER}) == len(OTHER)
    assert all(found[t] is None for t in NOT_RINGS)


def test_one_place_for_all_its_locations(spark):
    rows = [(f"0{i}" if i else "0", t, 10) for i, t in enumerate(SQUARE)] + [("9", SQUARE[0], 1), ("9", SQUARE[0], 1)]
    rows += [("7", t, 5) for t in (*NOT_RINGS, NOT_RINGS[0])]
    clipped = spark.createDataFrame(rows, "quadrante string, tile string, testes long")
    root = work_dir(spark, "test_places")
    out = {r.tile: r for r in places.run_places_job(clipped, root).collect()}
    assert set(out) == {min(SQUARE, key=lambda t: (len(t), t)), *NOT_RINGS}
    square = out[min(SQUARE, key=lambda t: (len(t), t))]
    assert (square.quadrante, square.locations, square.rows, square.tests) == ("01", 8, 9, 72)
    assert out[NOT_RINGS[0]].rows == 2 and out[NOT_RINGS[0]].locations == 1
    assert spark.read.parquet(f"{root}/location_places").count() == 8 + len(NOT_RINGS)


def test_places_add_up_to_the_delivered_locations(spark, data_dir):
    base = f"{data_dir}/odd"
    clipped = clipped_rows(spark, base)
    out = places.unify_locations(spark, base)
    assert out.agg(F.sum("locations")).first()[0] == clipped.select("quadrante", "tile").distinct().count()
    assert out.agg(F.sum("rows")).first()[0] == clipped.count()
    assert out.count() < out.agg(F.sum("locations")).first()[0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_gives_the_raw_layer_of_any_time(spark, data_dir, folder):
    landed = read_table(spark, f"{data_dir}/{folder}", "perf_tiles")
    stored = history.write_history(landed, work_dir(spark, "test_history")).cache()
    assert stored.count() < landed.count()
    times = [r[0] for r in landed.select("landed_at").distinct().orderBy("landed_at").collect()]
    for when in (times[0] - dt.timedelta(days=1), times[len(times) // 2], times[-2], times[-1] + dt.timedelta(days=1)):
        want = current_data_rows(landed.where(F.col("landed_at") <= F.lit(when)))
        got = history.raw_layer_as_of(stored, when)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_spans_are_answered_within_their_bounds(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    areas = read_table(spark, base, "map_areas")
    rows = match_areas(clipped_rows(spark, base, texts=False), areas, area_cols=["area_id"]).select(
        "area_id", "id_Tipo", "id_Periodo", "quadrante", "testes", "media_download").toPandas()
    groups = defaultdict(list)
    for r in rows.itertuples(index=False):
        for first in range(1, r.id_Periodo + 1):
            for last in range(r.id_Periodo, 6):
                groups[r.area_id, r.id_Tipo, first, last].append(r)
    out = spans.area_span_summary(spark, base).collect()
    assert {(r.area_id, r.id_Tipo, r.first_periodo, r.last_periodo) for r in out} == set(groups) and len(out) == len(groups)
    for r in out:
        held = groups[r.area_id, r.id_Tipo, r.first_periodo, r.last_periodo]
        speeds = np.array([h.media_download for h in held])
        assert r.rows == len(held) and r.tests == sum(h.testes for h in held)
        assert abs(r.locations_est - len({h.quadrante for h in held})) <= 0.05 * len({h.quadrante for h in held})
        for p, value in ((0.1, r.download_p10), (0.5, r.download_p50), (0.9, r.download_p90)):
            assert value in speeds
            assert (speeds <= value).sum() >= (p - 0.02) * len(held) and (speeds >= value).sum() >= (1 - p - 0.02) * len(held)


def test_repeated_outlier_filter_keeps_rows_and_settles(spark):
    rng = np.random.default_rng(2)
    rows = []
    for quarter, spread in ((1, 2.0), (2, 0.1), (3, 0.0)):
        for i in range(200):
            values = [int(v) for v in np.exp(rng.standard_normal(5) * spread) * 100]
            rows.append((f"{i:016d}", f"T{quarter}-{i}", *values[:3], None, None, *values[3:], "fixed", 2022, quarter))
    table = spark.createDataFrame(rows, TILE_SCHEMA)
    out = jobs.iterate_outlier_filter(table).toPandas()
    frame = table.toPandas()
    for key, part in frame.groupby(SLICE):
        passes = 0
        while True:
            keep = (part[MEASURES] <= part[MEASURES].mean() + 3 * part[MEASURES].std(ddof=0)).all(axis=1)
            if keep.all():
                break
            part, passes = part[keep], passes + 1
        mine = out[(out[SLICE] == list(key)).all(axis=1)]
        assert sorted(mine["tile"]) == sorted(part["tile"]) and len(part) and set(mine["passes"]) == {passes}
    assert Counter(out["quarter"])[3] == 200


def test_tiles_on_a_border_are_shared(spark):
    areas = spark.createDataFrame(
        [(1, "West", "A", 0.0, 0.0, 1.0, 2.0, None), (2, "East", "A", 1.0, 0.0, 3.0, 2.0, None), (3, "Over", "B", 0.5, 0.5, 1.5, 1.5, None),
         (4, "Swapped", "B", 3.0, 0.0, 0.0, 2.0, None), (5, "Open", "B", None, 0.0, 9.0, 9.0, None)], MAP_AREAS_SCHEMA)
    boxes = spark.createDataFrame(
        [("half", 0.5, 1.6, 1.5, 1.8), ("inside", 0.1, 0.1, 0.2, 0.2), ("corner", 0.25, 0.25, 0.75, 0.75), ("far", 50.0, 50.0, 51.0, 51.0),
         ("touches", 3.0, 0.0, 4.0, 1.0), ("point", 0.5, 0.5, 0.5, 0.5), ("huge", -1e9, -1e9, 1e9, 1e9), ("wide", 0.0, 0.0, 3.0, 2.0)],
        "name string, west double, south double, east double, north double")
    got = {(r.name, r.area_id): r.share for r in share_among_areas(boxes, areas).collect()}
    want = {("half", 1): 0.5, ("half", 2): 0.5, ("inside", 1): 1.0, ("corner", 1): 1.0, ("corner", 3): 0.25,
            ("wide", 1): 1 / 3, ("wide", 2): 2 / 3, ("wide", 3): 1 / 6}
    assert got == pytest.approx(want)
