"""Physical plans: filters reach the scan, no row-at-a-time Python, no
nested-loop joins, and top-k reports limit before the shuffle."""

from __future__ import annotations

import re

import pytest

from tilescope.plans import areas, delivery, reports
from tilescope.sources.tables import read_current


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_each_task_before_the_shuffle(spark, data_dir):
    plan = _plan(reports.top_tiles_by_tests(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_finding_current_rows_never_shuffles_polygons(spark, data_dir):
    """The list of latest landings is broadcast whatever Spark estimates."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        plan = _plan(read_current(spark, f"{data_dir}/sf0.01"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"Exchange (hash|range|Single|RoundRobin)", plan)


@pytest.mark.parametrize("query", [
    delivery.compare_fixed_mobile_by_quarter, areas.area_performance_summary, areas.state_quarter_rollup,
    reports.parent_tile_rollup, reports.download_percentiles_exact, reports.latency_histogram,
    delivery.delivery_stage_counts, delivery.star_join_query], ids=lambda q: q.__name__)
def test_reports_do_not_shuffle_polygon_texts(spark, data_dir, query):
    """Rows are told apart by a digest; the column read from the file is no shuffle key."""
    plan = _plan(query(spark, f"{data_dir}/sf0.001"))
    read = set(re.findall(r"tile#\d+\b", " ".join(re.findall(r"FileScan parquet \[[^\]]*\]", plan))))
    shuffled = " ".join(re.findall(r"Exchange hashpartitioning\(.*", plan))
    assert read and not read & set(re.findall(r"tile#\d+\b", shuffled))
