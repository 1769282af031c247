"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["perf_tiles", "source_files", "quality_rules", "map_areas"]


def duckdb_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con.execute(sql).df()


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if hasattr(v, "as_tuple"):
        return float(f"{float(v):.9g}")
    if hasattr(v, "tz_convert") and getattr(v, "tzinfo", None) is not None:
        v = v.tz_convert(None)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (dt.datetime, dt.date)) or hasattr(v, "isoformat"):
        return str(v)[:26].replace("T", " ").replace(" 00:00:00", "")
    if hasattr(v, "tolist"):
        return str(v.tolist())
    if isinstance(v, (list, tuple)):
        return str(list(v))
    if hasattr(v, "item"):
        return v.item()
    return v


def normalised(pdf, columns):
    frame = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    rows = [tuple(_value(v) for v in r) for r in frame.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(spark_df, sf_dir: str, sql: str) -> None:
    cols = list(spark_df.columns)
    got = normalised(spark_df.toPandas(), cols)
    want = normalised(duckdb_rows(sf_dir, sql), cols)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    if got != want:
        extra = sorted(set(got) - set(want), key=str)[:3]
        missing = sorted(set(want) - set(got), key=str)[:3]
        raise AssertionError(f"rows differ; only in Spark: {extra}; only in SQL: {missing}")
