"""Delivering quarter by quarter, and figures checked by hand. All rows are made up
for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tilescope.plans import delivery, increments
from tilescope.plans.cells import reliable_speeds
from tilescope.plans.changes import change_parts
from tilescope.plans.increments import deliver_quarter, store_locations, stored_locations
from tilescope.session import work_dir

CLIPPED = ("quadrante string, tile string, latitude decimal(13,10), longitude decimal(13,10), media_download long, "
           "media_upload long, media_latencia long, testes long, dispositivos_testes long, id_Tipo int, id_Periodo int")


def _clipped(spark, rows):
    """Rows of (key, tile, download, tests, type, period)."""
    here = Decimal("-10")
    return spark.createDataFrame([(q, t, here, here, d, 1, 1, n, 1, kind, p) for q, t, d, n, kind, p in rows], CLIPPED)


def _ids(spark, root):
    return {(r.quadrante, r.tile): r.id_Localizacao for r in stored_locations(spark, root).collect()}


def _fact(spark, root):
    return sorted(tuple(r) for r in spark.read.parquet(f"{root}/fato").select(
        "id_Periodo", "id_Localizacao", "media_download").collect())


def test_later_deliveries_extend_and_replace_only_their_quarter(spark):
    root = work_dir(spark, "quarters")
    deliver_quarter(_clipped(spark, [("2", "b", 10, 1, 1, 1), ("3", "a", 20, 1, 1, 1), ("3", "a", 20, 1, 1, 1)]), root, 1)
    deliver_quarter(_clipped(spark, [("1", "z", 30, 1, 1, 2), ("3", "a", 40, 1, 1, 2)]), root, 2)
    assert _ids(spark, root) == {("2", "b"): 1, ("3", "a"): 2, ("1", "z"): 3}
    assert _fact(spark, root) == [(1, 1, 10), (1, 2, 20), (1, 2, 20), (2, 2, 40), (2, 3, 30)]

    deliver_quarter(_clipped(spark, [("3", "a", 50, 1, 1, 1), ("0", "n", 60, 1, 1, 1)]), root, 1)
    assert _ids(spark, root) == {("2", "b"): 1, ("3", "a"): 2, ("1", "z"): 3, ("0", "n"): 4}
    assert _fact(spark, root) == [(1, 2, 50), (1, 4, 60), (2, 2, 40), (2, 3, 30)]

    deliver_quarter(_clipped(spark, []), root, 2)
    assert _fact(spark, root) == [(1, 2, 50), (1, 4, 60)] and len(_ids(spark, root)) == 4


@pytest.mark.parametrize("step", ["scan_paths", "with_location_ids"])
def test_a_stopped_delivery_leaves_no_trace_in_the_ids(spark, monkeypatch, step):
    """Stopped before its locations are logged, or before its fact rows are written."""
    root = work_dir(spark, "quarters_stopped")
    first, second = _clipped(spark, [("2", "b", 10, 1, 1, 1)]), _clipped(spark, [("1", "a", 20, 1, 1, 2)])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(increments, step, None)
        deliver_quarter(first, root, 1)
    if step == "scan_paths":  # another quarter may come first and take the free ids
        deliver_quarter(second, root, 2)
        deliver_quarter(first, root, 1)
        assert _ids(spark, root) == {("1", "a"): 1, ("2", "b"): 2}
        assert _fact(spark, root) == [(1, 2, 10), (2, 1, 20)]
    else:
        deliver_quarter(first, root, 1)
        assert _ids(spark, root) == {("2", "b"): 1} and _fact(spark, root) == [(1, 1, 10)]


def test_locations_are_made_once_before_they_are_numbered(spark, monkeypatch):
    root, plans, number = work_dir(spark, "numbered"), [], increments.dense_ids

    def noted(pairs, *args):
        plans.append(pairs._jdf.queryExecution().executedPlan().toString())
        return number(pairs, *args)

    monkeypatch.setattr(increments, "dense_ids", noted)
    store_locations(_clipped(spark, [("2", "b", 10, 1, 1, 1), ("2", "b", 20, 1, 1, 1)]), root)
    # A location without a key is stored without an id.
    store_locations(_clipped(spark, [("2", "b", 10, 1, 1, 1), ("2", "", 10, 1, 1, 1), (None, "a", 10, 1, 1, 1)]), root)
    store_locations(_clipped(spark, []), root)
    assert len(plans) == 3 and not any("Exchange" in p or "Aggregate" in p for p in plans)
    assert _ids(spark, root) == {("2", "b"): 1, (None, "a"): None, ("2", ""): 3}


def test_a_tile_takes_the_smallest_cell_with_enough_tests(spark):
    base = "0123012301230"
    rows = [(base + "000", "t", 10, 100, 1, 1),   # enough by itself
            (base + "001", "t", 40, 50, 1, 1),    # its parent cell holds 150 tests
            (base + "111", "t", 90, 10, 1, 1),    # three digits up: 160 tests
            ("3" * 16, "t", 70, 5, 1, 1),         # nothing near: the whole slice
            ("3" * 16, "t", 70, 5, 2, 1),         # a slice with too few tests
            ("33", "t", 1, 500, 1, 1)]            # no zoom-16 key
    got = {(r.id_Tipo, r.quadrante): (r.cell, r.tests, r.tiles, r.download_kbps)
           for r in reliable_speeds(_clipped(spark, rows)).collect()}
    assert got == {
        (1, base + "000"): (base + "000", 100, 1, 10.0),
        (1, base + "001"): (base + "00", 150, 2, 20.0),
        (1, base + "111"): (base, 160, 3, 3900 / 160),
        (1, "3" * 16): ("", 165, 4, 4250 / 165),
        (2, "3" * 16): ("", 5, 1, 70.0)}


def test_the_parts_of_a_change_add_up(spark):
    rows = [("a", "t", 10, 1, 1, 1), ("b", "t", 30, 1, 1, 1),   # mean 20
            ("a", "t", 20, 3, 1, 2), ("c", "t", 60, 1, 1, 2),   # mean 30
            ("c", "t", 60, 1, 1, 4)]                            # no third quarter to compare with
    only = change_parts(_clipped(spark, rows)).collect()
    assert len(only) == 1
    r = only[0]
    assert (r.id_Periodo, r.prev_download, r.download) == (2, 20.0, 30.0)
    assert (r.same_tiles, r.test_shift, r.new_tiles, r.lost_tiles) == pytest.approx((6.25, -2.5, 8.75, -2.5))


def test_a_stopped_delivery_leaves_the_earlier_one_current(spark, monkeypatch):
    root = work_dir(spark, "star_stopped")
    delivery.publish_star(spark, _clipped(spark, [("2", "b", 10, 1, 1, 1)]), root)
    later = _clipped(spark, [("1", "a", 20, 1, 1, 1), ("2", "b", 10, 1, 1, 1)])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(delivery, "dim_location", None)  # the fact is written, its locations are not
        delivery.publish_star(spark, later, root)
    star = delivery.read_star(spark, root)
    assert [r.id_Localizacao for r in star.fact.collect()] == [1] and star.dim_location.first().quadrante == "2"
    assert delivery.publish_star(spark, later, root).fact.count() == 2
