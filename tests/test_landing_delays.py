"""Landing delays of a few made-up files, with the streams arriving in either order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tilescope.schema import LANDED_TILE_SCHEMA, SOURCE_FILES_SCHEMA
from tilescope.session import work_dir
from tilescope.streaming.delays import landing_delays

WRITTEN = "2023-05-01 00:00:00"
# Landings of each file, and the hours until the one that counts.
FILES = {
    "at-once": ([WRITTEN], 0.0),
    "last-moment": (["2023-05-08 00:00:00"], 168.0),
    "too-late": (["2023-05-08 00:00:00.000001"], None),
    "older-version": (["2023-04-30 23:00:00"], None),
    "twice": (["2023-05-03 00:00:00", "2023-05-02 12:00:00", "2023-04-20 00:00:00"], 36.0),
    "never": ([], None),
}


def _key(name: str) -> str:
    return f"performance/type=fixed/year=2023/quarter=1/{name}.parquet"


def _rows(spark, rows, schema, times):
    """``rows`` of some columns, the others null, with ``times`` read from text."""
    table = spark.createDataFrame(rows, "key string, time string")
    values = {times[0]: F.col("key"), times[1]: F.col("time").cast("timestamp")}
    return table.select([values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


@pytest.mark.parametrize("landings_first", [True, False])
def test_delays_do_not_depend_on_the_order_of_the_streams(spark, landings_first):
    folder = work_dir(spark, "test_delays")
    listed = _rows(spark, [(_key(n), WRITTEN) for n in FILES] + [("notes.txt", WRITTEN)],
                   SOURCE_FILES_SCHEMA, ("object_key", "last_modified"))
    landed = _rows(spark, [(_key(n), t) for n, (times, _) in FILES.items() for t in times] * 3,
                   LANDED_TILE_SCHEMA, ("source_file", "landed_at"))
    steps = [(landed, "landed"), (listed, "listed")]
    for rows, name in steps:
        rows.limit(0).write.parquet(f"{folder}/{name}")
    first, second = steps if landings_first else steps[::-1]
    first[0].write.mode("append").parquet(f"{folder}/{first[1]}")
    streams = f"{folder}/listed", f"{folder}/landed", f"{folder}/state"
    assert landing_delays(spark, *streams).count() == 0
    second[0].write.mode("append").parquet(f"{folder}/{second[1]}")
    rows = landing_delays(spark, *streams, complete_until="2024-01-01").collect()
    assert {r["object_key"]: r["delay_hours"] for r in rows} == {_key(n): hours for n, (_, hours) in FILES.items()}
    assert len(rows) == len(FILES)
    assert all(r["overdue"] == (r["landed_at"] is None) for r in rows)
