"""Withdrawn source files against reference SQL, and nearest points against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tilescope.operators.nearest import nearest_points
from tilescope.plans import distances, jobs, withdrawals
from tilescope.sources import lake
from tilescope.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_withdrawn_files_leave_the_fact_table(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    assert_same(withdrawals.withdraw_removed_files(spark, base), base, withdrawals.WITHDRAW_REMOVED_FILES_SQL)


def test_only_touched_slices_are_read_again(spark, data_dir, monkeypatch):
    marked, mark = [], lake.input_marks

    def noted(rows):
        marked.append(mark(rows))
        return marked[-1]

    for module in (jobs, withdrawals):
        monkeypatch.setattr(module, "input_marks", noted)
    base = f"{data_dir}/sf0.001"
    withdrawals.withdraw_removed_files(spark, base)
    listed = read_table(spark, base, "source_files").select(F.col("object_key").alias("source_file"))
    gone = read_table(spark, base, "perf_tiles").join(listed, "source_file", "left_anti")
    touched = {tuple(r) for r in gone.select("type", "year", "quarter").distinct().collect()} & set(jobs.PERIOD_SLICES)
    # Once when the layers are built, and once more for the slices that lost rows.
    assert len(marked) == 2 and set(marked[1]) <= touched < set(marked[0])


def _distances(lat, lon, lats, lons):
    a, b, c, d = map(np.radians, (lat, lon, lats, lons))
    h = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.minimum(1, np.sqrt(h)))


def test_nearest_points_equal_brute_force_all_over_the_globe(spark):
    rng = np.random.default_rng(5)
    town = rng.normal([-23.5, -46.6], 0.05, (150, 2))
    globe = np.column_stack([np.degrees(np.arcsin(rng.uniform(-1, 1, 60))), rng.uniform(-180, 180, 60)])
    odd = np.array([[90.0, 0.0], [-90.0, 12.0], [0.0, 180.0], [0.001, -179.999], [-23.5, -46.6]])
    points = np.concatenate([town[:100], globe[:30], odd])
    targets = np.concatenate([town[100:], globe[30:], odd[3:]])
    groups = {1: targets, 2: targets[:1]}
    start = spark.createDataFrame([(g, *map(float, p)) for g in (1, 2, 3) for p in points], "g int, latitude double, longitude double")
    goal = spark.createDataFrame([(g, *map(float, t), f"t{i}") for g, held in groups.items() for i, t in enumerate(held)],
                                 "g int, latitude double, longitude double, name string")
    out = nearest_points(start, goal, ["g"], "name").collect()
    assert len(out) == 2 * len(points)
    for r in out:
        away = _distances(r.latitude, r.longitude, groups[r.g][:, 0], groups[r.g][:, 1])
        assert r.distance_km == pytest.approx(away.min(), abs=1e-6)
        assert away[int(r.nearest[1:])] == pytest.approx(away.min(), abs=1e-6)


def _rows_shuffled(plan) -> int:
    """Rows that an executed plan, not an adaptive one, wrote to shuffles."""
    written, children = plan.metrics().get("shuffleRecordsWritten"), plan.children()
    return (written.get().value() if written.isDefined() else 0) + sum(
        _rows_shuffled(children.apply(i)) for i in range(children.size()))


@pytest.fixture
def fixed_plans(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_nearest_points_shuffle_a_few_rows_for_each_point(spark, fixed_plans):
    spread = F.struct((F.rand(1) * 20 - 20).alias("latitude"), (F.rand(2) * 20 - 60).alias("longitude"))
    places = spark.range(6000).select(F.lit(1).alias("g"), F.col("id").cast("string").alias("name"), spread.alias("at")) \
        .select("g", "name", "at.*").checkpoint()
    out = nearest_points(places.where("name < '5'"), places.where("name >= '5'"), ["g"], "name")
    assert len(out.collect()) == places.where("name < '5'").count()
    assert 0 < _rows_shuffled(out._jdf.queryExecution().executedPlan()) < 30 * places.count()


def test_both_searches_of_the_cubes_share_one_shuffle_of_the_targets(spark, fixed_plans):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before, rows = spark.conf.get(setting), "g int, latitude double, longitude double, name string"
    spark.conf.set(setting, "-1")
    try:
        # Two targets in one place, and two equally near ones: the first name counts.
        goal = spark.createDataFrame([(1, 0.0, 0.01, "d"), (1, 0.0, 0.01, "c"), (1, 0.0, -0.01, "b"), (1, 9.0, 9.0, "a")], rows).checkpoint()
        start = spark.createDataFrame([(1, 0.0, 0.0, None), (1, 0.0, 0.0, None), (1, 0.0, 0.02, None)], rows).checkpoint()
        out = nearest_points(start, goal, ["g"], "name")
        assert sorted((r.longitude, r.nearest) for r in out.collect()) == [(0.0, "b"), (0.02, "c")]
        plan = out._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set(setting, before)
    by_cube = [line for line in plan if re.search(r"Exchange hashpartitioning\(g#\d+, cube#", line)]
    # The points of either search, and the targets of the first, which the second uses again.
    assert ["ReusedExchange" in line for line in by_cube].count(False) == 3


def test_slow_locations_find_the_nearest_fast_one(spark, data_dir):
    base = f"{data_dir}/odd"
    clipped = distances.clipped_rows(spark, base).toPandas()
    clipped = clipped.assign(speed=clipped["media_download"].astype(float) * clipped["testes"])
    held = clipped.groupby(["id_Tipo", "id_Periodo", "quadrante", "tile"], as_index=False).agg(
        {"latitude": "first", "longitude": "first", "speed": "sum", "testes": "sum"})
    held = held[held["testes"] > 0].assign(speed=lambda t: t["speed"] / t["testes"]).astype({"latitude": float, "longitude": float})
    fast = {k: t for k, t in held[held["speed"] >= 25000].groupby(["id_Tipo", "id_Periodo"])}
    slow = held[held["speed"] < 25000].set_index(["id_Tipo", "id_Periodo", "quadrante", "tile"])
    out = distances.distance_to_fast_tile(spark, base).collect()
    assert len(out) == len(slow) > 0
    for r in out:
        place, others = slow.loc[tuple(r[:4])], fast.get(tuple(r[:2]))
        if others is None:
            assert r.distance_km is None and r.nearest_quadrante is None
        else:
            away = _distances(place["latitude"], place["longitude"], others["latitude"].to_numpy(), others["longitude"].to_numpy())
            assert r.distance_km == pytest.approx(away.min(), abs=1e-6)
            assert away[(others["quadrante"] == r.nearest_quadrante).to_numpy()].min() == pytest.approx(away.min(), abs=1e-6)
