"""The trusted layer in map order: no place is lost, and other regions are not read."""

from __future__ import annotations

import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import assert_same
from tilescope.config import Box
from tilescope.plans import regions
from tilescope.plans.delivery import located_rows
from tilescope.session import work_dir
from tilescope.sources.tables import read_current_data


def test_ranges_hold_every_place_in_a_box(spark):
    rng = random.Random(3)
    places = [(Decimal(rng.randrange(-1900, 1900)) / 10, Decimal(rng.randrange(-950, 950)) / 10) for _ in range(2000)]
    places += [(Decimal(-73), Decimal(-33)), (Decimal(-34), Decimal(5)), (Decimal(999), Decimal(-999)), (None, Decimal(0))]
    rows = (spark.createDataFrame(places, "longitude decimal(13,10), latitude decimal(13,10)")
            .select("*", regions.map_cell().alias("cell")).collect())
    assert [r["cell"] for r in rows if r["longitude"] is None] == [None]
    for box in (Box(), Box(-90, 90, -180, 180), Box(10, 10, 20, 20), Box(-0.1, 0.1, -0.1, 0.1), Box(-200, 200, 100, 400)):
        ranges = regions.cell_ranges(box)
        assert len(ranges) <= regions.MAX_RANGES
        assert ranges == sorted(ranges)
        inside = [r["cell"] for r in rows if r["longitude"] is not None
                  and box.min_lon <= r["longitude"] <= box.max_lon and box.min_lat <= r["latitude"] <= box.max_lat]
        assert all(any(low <= cell <= high for low, high in ranges) for cell in inside)


def test_region_equals_the_clipped_rows(spark, data_dir):
    for name in ("sf0.001", "odd"):
        base = f"{data_dir}/{name}"
        assert_same(regions.region_from_map_order(spark, base), base, regions.REGION_FROM_MAP_ORDER_SQL)


def test_other_regions_are_skipped(spark, data_dir):
    root = work_dir(spark, "test_regions")
    regions.write_by_region(located_rows(read_current_data(spark, f"{data_dir}/sf0.001"), texts=False), root, files=80)
    box = Box(-24.5, -22.5, -47.5, -45.5)
    read, total = 0, 0
    for file in Path(root).glob("type=*/**/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        at = meta.schema.names.index("cell")
        for group in map(meta.row_group, range(meta.num_row_groups)):
            stats = group.column(at).statistics
            total += 1
            read += stats.has_min_max and any(stats.min <= high and stats.max >= low for low, high in regions.cell_ranges(box))
    assert 0 < read <= total / 2
    scan = regions.read_region(spark, root, box)
    assert scan.count() == (spark.read.parquet(root).where(F.col("latitude").between(-24.5, -22.5))
                            .where(F.col("longitude").between(-47.5, -45.5)).count()) > 0
