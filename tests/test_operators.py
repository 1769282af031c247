"""Hand-built edge cases for the operators, on small rows the tests build.
Every row here is made up for the test."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tilescope.config import INTENDED, LITERAL
from tilescope.functions.geo import tile_latitude, tile_longitude
from tilescope.operators.areas import match_areas
from tilescope.operators.cleaning import clean, plan_cleaning, slice_accounts
from tilescope.operators.quality import Rule, evaluate_layer, passed
from tilescope.operators.quantiles import nearest_rank
from tilescope.operators.sketches import heavy_hitters, stratified_sample
from tilescope.operators.star import dense_ids
from tilescope.schema import MAP_AREAS_SCHEMA, TILE_SCHEMA
from tilescope.sources.lake import incomplete_slices, read_layer, write_slices

D = Decimal

GEOMETRY = [
    # tile, literal (lon, lat), intended (lon, lat)
    ("POLYGON((-60.5 2.5, -60.4 2.5, -60.4 2.4))", (D("-60.5"), D("2.5")), (D("-60.5"), D("2.5"))),
    ("POLYGON((-46.6 -23.5, -46.5 -23.5, -46.5 -23.6))", (D("-46.6"), None), (D("-46.6"), D("-23.5"))),
    ("POLYGON((-45 1.5, -44.9 1.5, -44.9 1.4))", (D("-44.9"), D("1.5")), (D("-45"), D("1.5"))),
    ("POLYGON((-50.5 3, -50.4 3, -50.4 2.9))", (D("-50.5"), D("2.9")), (D("-50.5"), D("3"))),
    ("POLYGON((-50.5 0, -50.4 0, -50.4 -0.1))", (D("-50.5"), None), (D("-50.5"), D("0"))),
    ("POLYGON((-46.12345678905 5.00000000004, -46.1 4.9))",
     (D("-46.1234567891"), D("5")), (D("-46.1234567891"), D("5"))),
    ("POLYGON((1234.5 1.5, 1234.6 1.5))", (None, D("1.5")), (None, D("1.5"))),
    ("POLYGON EMPTY", (None, None), (None, None)),
    ("POLYGON ((-60.5 2.5, -60.4 2.5))", (D("-60.5"), D("2.5")), (D("-60.5"), D("2.5"))),
    ("", (None, None), (None, None)),
]


def _num(v):
    return None if v is None else D(v).normalize()


@pytest.mark.parametrize("profile,idx", [(LITERAL, 1), (INTENDED, 2)])
def test_first_vertex_coordinates(spark, profile, idx):
    df = spark.createDataFrame([(g[0],) for g in GEOMETRY], "tile string")
    got = {r.tile: (r.lon, r.lat) for r in df.select(
        "tile", tile_longitude("tile", profile).alias("lon"),
        tile_latitude("tile", profile).alias("lat")).collect()}
    for case in GEOMETRY:
        lon, lat = got[case[0]]
        assert (_num(lon), _num(lat)) == tuple(_num(v) for v in case[idx]), case[0]


def _tiles(spark, rows):
    """Rows of (type, year, quarter, devices, other measures default 1)."""
    full = []
    for i, r in enumerate(rows):
        t, y, q, dev = r[:4]
        d = r[4] if len(r) > 4 else 1
        full.append((f"k{i:04d}", "POLYGON((-50 1, -49 1))", d, 1, 1, None, None, 1, dev, t, y, q))
    return spark.createDataFrame(full, TILE_SCHEMA)


OUTLIER_CASES = [
    ("fixed", 2022, 1, [1, 3], [1, 3]),
    ("fixed", 2022, 2, [1] * 9 + [101], [1] * 9),
    ("fixed", 2022, 3, [2, 4], [2]),
    ("fixed", 2022, 4, [100, 102], []),
    ("fixed", 2023, 1, [7], []),
]


def test_devices_limit_is_per_slice_inclusive_and_without_mean(spark):
    rows = [(t, y, q, d) for t, y, q, devs, _ in OUTLIER_CASES for d in devs]
    df = _tiles(spark, rows)
    # Rows differ in quadkey, so none is a copy of another.
    kept = clean(df, ["devices"]).groupBy("type", "year", "quarter").agg(
        F.sort_array(F.collect_list("devices")).alias("d")).collect()
    got = {(r.type, r.year, r.quarter): list(r.d) for r in kept}
    for t, y, q, _, want in OUTLIER_CASES:
        assert got.get((t, y, q), []) == want


def test_literal_tests_devices_only_intended_tests_all(spark):
    df = _tiles(spark, [("mobile", 2022, 1, 1, 2), ("mobile", 2022, 1, 3, 4)])
    df = df.withColumn("avg_u_kbps", F.when(F.col("devices") == 1, 1).otherwise(3).cast("long")) \
        .withColumn("avg_lat_ms", F.col("avg_u_kbps")).withColumn("tests", F.col("avg_u_kbps"))
    assert clean(df, ["devices"]).count() == 2
    assert [r.devices for r in clean(df).collect()] == [1]


def test_copies_collapse_nulls_drop_and_optional_columns(spark):
    base = ("k1", "POLYGON((-50 1, -49 1))", 5, 5, 5, None, None, 5, 1, "fixed", 2022, 1)
    rows = [base, base, base,                                   # three copies: one stays
            base[:9] + ("fixed", 2022, 2),                      # same data in another slice
            ("k2",) + base[1:3] + (None,) + base[4:],           # null upload: dropped
            ("k3",) + base[1:5] + (7, None) + base[7:],         # null up-latency, filled elsewhere: dropped
            ("k4",) + base[1:5] + (7, 8) + base[7:],
            ("k5", "") + base[2:5] + (7, 8, 5, 3) + base[9:]]  # empty tile survives the null step
    df = spark.createDataFrame(rows, TILE_SCHEMA)
    plan = plan_cleaning(df, ["devices"])
    passed_null = {(r.quadkey, r.quarter) for r in plan.after_null.collect()}
    # k1 in quarter 1 has null load latencies while other rows of its slice
    # fill them; in quarter 2 nobody fills them, so they do not count there.
    assert passed_null == {("k4", 1), ("k5", 1), ("k1", 2)}
    acc = {r.quarter: r for r in slice_accounts(plan).collect()}
    lim = {r.quarter: r for r in plan.limits.collect()}
    flags = {r.quarter: r for r in plan.flags.collect()}
    assert acc[1].raw_rows == 7 and acc[1].distinct_rows == 5 and lim[1].after_null_rows == 2
    assert flags[2].has_avg_lat_down_ms is False and lim[2].after_null_rows == 1
    # devices 1 and 3 give a limit of 3 in quarter 1; sigma of one row is 0,
    # so the one-row slice loses its row.
    assert {(r.quadkey, r.quarter) for r in plan.kept.collect()} == {("k4", 1), ("k5", 1)}


def test_dense_ids_do_not_depend_on_partitioning(spark):
    keys = [(f"{i % 7}{i:05d}"[::-1], f"t{i % 3}") for i in range(500)]
    df = spark.createDataFrame(keys, "quadrante string, tile string").distinct()
    want = {k: i + 1 for i, k in enumerate(sorted(set(keys)))}
    for parts in (1, 13):
        got = {(r.quadrante, r.tile): r.id for r in
               dense_ids(df.repartition(parts), ["quadrante", "tile"], "id").collect()}
        assert got == want


def test_nearest_rank_matches_sorting(spark):
    import random
    rnd = random.Random(3)
    rows = [("a" if i % 3 else "b", rnd.choice([rnd.randint(-50, 50), rnd.randint(0, 10**9)]))
            for i in range(3000)] + [("c", 5)]
    df = spark.createDataFrame(rows, "g string, v long")
    ps = [0.01, 0.1, 0.5, 0.9, 1.0]
    got = {(r.g, r.p): r.v for r in nearest_rank(df, ["g"], ["v"], ps).collect()}
    for g in "abc":
        vals = sorted(v for gg, v in rows if gg == g)
        for p in ps:
            assert got[(g, p)] == vals[max(1, math.ceil(p * len(vals))) - 1]


def test_heavy_hitters_bounds(spark):
    rows = [("hot",)] * 300 + [("warm",)] * 12 + [(f"k{i}",) for i in range(900)] + [(None,)] * 10
    df = spark.createDataFrame(rows, "quadkey string").repartition(7)
    n = len(rows)
    got = {r.quadkey: r.share_est for r in heavy_hitters(df, "quadkey", 0.01, 0.0005).collect()}
    assert set(got) == {"hot"} | ({"warm"} if 12 / n >= 0.0095 else set())
    assert abs(got["hot"] - 300 / n) <= 0.001


def test_stratified_sample_is_exact_and_repeatable(spark):
    rows = [("s1" if i % 4 else "s2", i) for i in range(2001)]
    df = spark.createDataFrame(rows, "g string, v long")
    a = stratified_sample(df, ["g"], 0.01, 11)
    counts = {r.g: r["count"] for r in a.groupBy("g").count().collect()}
    sizes = {"s1": sum(1 for g, _ in rows if g == "s1"), "s2": sum(1 for g, _ in rows if g == "s2")}
    assert counts == {g: math.ceil(0.01 * n) for g, n in sizes.items()}
    b = stratified_sample(df.repartition(5), ["g"], 0.01, 11)
    assert sorted(a.collect()) == sorted(b.collect())


def test_area_match_is_inclusive_and_skips_bad_boxes(spark):
    areas = spark.createDataFrame([
        (1, "a", "S", -73.0, -33.0, -72.0, -32.0, 1),
        (2, "b", "S", -40.0, 1.0, -41.0, 2.0, 1),      # min above max: matches nothing
        (3, "c", "S", None, 1.0, -39.0, 2.0, 1),        # null bound: matches nothing
        (4, "d", "T", -72.5, -32.5, -70.0, -30.0, None),
    ], MAP_AREAS_SCHEMA)
    pts = spark.createDataFrame([(D("-33"), D("-73")), (D("-32"), D("-72")), (D("-32.25"), D("-72.25")),
                                 (D("1.5"), D("-40.5"))],
                                "latitude decimal(13,10), longitude decimal(13,10)")
    got = sorted((float(r.latitude), r.area_id) for r in match_areas(pts, areas).collect())
    assert got == [(-33.0, 1), (-32.25, 1), (-32.25, 4), (-32.0, 1), (-32.0, 4)]


def _rule(rid, rtype, col=None, comp=None, thr=None, hi=None):
    return Rule(rid, "r", "raw", rtype, col, comp, thr, hi)


def _outcomes(spark, rows, schema, rules, slices=(("fixed", 2023, 1),)):
    df = spark.createDataFrame(rows, schema)
    m = evaluate_layer(df, rules, list(slices))
    out = m.withColumn("ok", passed(F.lit(None).cast("string"), F.lit(None).cast("string"),
                                    F.lit(None).cast("double"), F.lit(None).cast("double"), F.col("metric")))
    return {(r.type, r.rule_id): r.metric for r in out.collect()}


def test_quality_rules_edges(spark):
    schema = "type string, year int, quarter int, v long, k string"
    rows = [("fixed", 2023, 1, v, k) for v, k in [(1, "a"), (9999999, "b"), (None, None)]]
    rules = [_rule(1, "ColumnValues", "v", "<", 10_000_000), _rule(2, "ColumnValues", "v", ">", 0),
             _rule(3, "IsUnique", "k"), _rule(4, "IsPrimaryKey", "k"), _rule(5, "Completeness", "v", ">", 0.95),
             _rule(6, "ColumnExists", "missing"), _rule(7, "Completeness", "missing", ">", 0.5),
             _rule(8, "RowCount", None, ">", 2)]
    got = _outcomes(spark, rows, schema, rules, [("fixed", 2023, 1), ("mobile", 2023, 1)])
    f = {rid: got[("fixed", rid)] for rid in range(1, 9)}
    assert f[1] == 1.0 and f[2] == 1.0 and f[3] == 1.0
    assert f[4] == pytest.approx(2 / 3) and f[5] == pytest.approx(2 / 3)
    assert f[6] == 0.0 and f[7] is None and f[8] == 3.0
    # An absent slice: ColumnExists on a present column passes, rows are 0, the rest null.
    m = {rid: got[("mobile", rid)] for rid in range(1, 9)}
    assert m[8] == 0.0 and m[1] is None and m[6] == 0.0


def test_emptied_slice_reads_empty_and_others_stay(spark, tmp_path):
    root = str(tmp_path / "layer")
    rows = _tiles(spark, [("fixed", 2022, 1, 1), ("fixed", 2022, 2, 1)])
    write_slices(rows, root, replace=[("fixed", 2022, 1), ("fixed", 2022, 2)])
    write_slices(rows.where("quarter = 3"), root, replace=[("fixed", 2022, 1)])
    back = read_layer(spark, root, TILE_SCHEMA)
    assert sorted(r.quarter for r in back.collect()) == [2]
    assert incomplete_slices(spark, root, TILE_SCHEMA, [("fixed", 2022, 1), ("fixed", 2022, 2)]) == []
    # A slice rewritten outside the job no longer matches its commit entry.
    rows.where("quarter = 2").union(rows.where("quarter = 2")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("type", "year", "quarter").parquet(root)
    assert incomplete_slices(spark, root, TILE_SCHEMA, [("fixed", 2022, 2)]) == [("fixed", 2022, 2)]


def test_checkpoint_folder_comes_from_the_session(spark):
    from tilescope.session import checkpoint_root
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert os.path.isdir(checkpoint_root(spark))


def test_components_follow_long_snakes_and_keep_groups_apart(spark):
    from tilescope.operators.components import component_labels

    # A 40-node path numbered out of order, a separate pair, a lone node, and
    # the same ids in a second group with no edges.
    order = [(i * 17) % 41 + 100 for i in range(40)]
    edges = [(1, a, b) for a, b in zip(order, order[1:])] + [(1, 7, 9)]
    nodes = [(1, n) for n in order] + [(1, 7), (1, 9), (1, 3)] + [(2, n) for n in order[:5]]
    lab = component_labels(spark.createDataFrame(nodes, "g int, node long"),
                           spark.createDataFrame(edges, "g int, a long, b long"), ["g"])
    got = {(r.g, r.node): r.label for r in lab.collect()}
    assert all(got[(1, n)] == min(order) for n in order)
    assert got[(1, 7)] == 7 and got[(1, 9)] == 7 and got[(1, 3)] == 3
    assert all(got[(2, n)] == n for n in order[:5])


def test_scan_paths_and_union_round_trip(spark, tmp_path):
    from tilescope.schema import TILE_SCHEMA as S
    from tilescope.sources.tables import scan_paths, union_frames

    a = _tiles(spark, [("fixed", 2022, 1, 1)])
    b = _tiles(spark, [("mobile", 2022, 2, 2)]).drop("avg_lat_up_ms")
    a.write.parquet(str(tmp_path / "a" / "nested"))
    b.write.parquet(str(tmp_path / "b"))
    both = union_frames([scan_paths(spark, [str(tmp_path / "a")], S),
                         scan_paths(spark, [str(tmp_path / "b")]).select(*b.columns)])
    rows = sorted((r.type, r.devices, r.avg_lat_up_ms) for r in both.collect())
    assert rows == [("fixed", 1, None), ("mobile", 2, None)]


def test_a_stop_before_emptied_slices_are_cleared_is_noticed(spark, tmp_path, monkeypatch):
    from tilescope.sources import lake

    root, slices = str(tmp_path / "layer"), [("fixed", 2022, 1), ("fixed", 2022, 2)]
    rows = _tiles(spark, [("fixed", 2022, 1, 1), ("fixed", 2022, 2, 1)])
    write_slices(rows, root, replace=slices)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(lake, "write_empty_slices", None)
        write_slices(rows.where("quarter = 1"), root, replace=slices)
    assert incomplete_slices(spark, root, TILE_SCHEMA, slices) == slices


def test_changed_input_with_as_many_rows_is_cleaned_again(spark, tmp_path):
    from tilescope.plans.jobs import resume_trusted

    root, slices = str(tmp_path / "layer"), [("fixed", 2022, 1)]
    first = _tiles(spark, [("fixed", 2022, 1, 2), ("fixed", 2022, 1, 3)])
    kept = resume_trusted(spark, first, root, slices).count()
    changed = first.withColumn("quadkey", F.concat(F.lit("3"), F.substring("quadkey", 2, 15)))
    again = resume_trusted(spark, changed, root, slices).collect()
    assert len(again) == kept and all(r.quadkey.startswith("3") for r in again)


def test_rules_on_text_columns_and_without_enabled_rules(spark, data_dir):
    from tilescope.plans.quality import evaluate_rules
    from tilescope.sources.tables import read_table

    rows = _tiles(spark, [("fixed", 2022, 1, 1)]).withColumn("tile", F.lit("no number"))
    rules = read_table(spark, f"{data_dir}/sf0.001", "quality_rules").where("rule_type = 'ColumnValues' and enabled").limit(1)
    text = rules.withColumns({"column_name": F.lit("tile"), "target_type": F.lit("fixed"), "target_year": F.lit(2022),
                              "target_quarter": F.lit(1)})
    found = evaluate_rules(text, {"raw": rows, "trusted": rows}).collect()
    assert [(r["metric"], r["passed"]) for r in found] == [(0.0, False)]
    assert evaluate_rules(text.withColumn("enabled", F.lit(False)), {"raw": rows, "trusted": rows}).count() == 0


def test_republished_run_is_replaced_whole_and_run_ids_stay_text(spark, tmp_path):
    from tilescope.plans.quality import publish_results

    results = spark.createDataFrame([(1, "key", "RowCount", None, 5.0, True), (2, "upload", "RowCount", None, 5.0, True)],
                                    "rule_id long, ruleset string, rule_type string, column_name string, "
                                    "metric double, passed boolean")
    root = str(tmp_path / "results")
    for run in ("0001", "2023-04-01", "a/b c"):
        assert {r["run_id"] for r in publish_results(results, root, run).collect()} == {run}
    assert [r["ruleset"] for r in publish_results(results.where("rule_id = 1"), root, "0001").collect()] == ["key"]
    assert publish_results(results, root, "2023-04-01").count() == 2


def test_quarantine_without_bad_rows_is_empty(spark, tmp_path):
    from tilescope.plans import quality

    tiles = _tiles(spark, [("fixed", 2022, 1, 1)]).where("false").withColumn("source_file", F.lit("f"))
    bad = quality.quarantine(tiles)
    bad.write.partitionBy("type", "year", "quarter").parquet(str(tmp_path / "bad"))
    assert spark.read.schema(bad.schema).parquet(str(tmp_path / "bad")).count() == 0


def test_a_key_with_a_trailing_line_break_is_no_key(spark):
    from tilescope.functions.geo import is_zoom16_key

    keys = spark.createDataFrame([("0123" * 4,), ("0123" * 4 + "\n",)], "quadkey string")
    assert [r[0] for r in keys.select(is_zoom16_key()).collect()] == [True, False]
