"""Models checked by brute force or on held-out locations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from tilescope.plans.delivery import clipped_rows


def test_distinct_key_estimates_within_five_percent(spark, data_dir):
    from tests.compare import duckdb_rows
    from tilescope.plans.approx import APPROX_DISTINCT_TILES_SQL, approx_distinct_tiles

    base = f"{data_dir}/sf0.01"
    got = approx_distinct_tiles(spark, base).toPandas()
    exact = duckdb_rows(base, APPROX_DISTINCT_TILES_SQL)
    m = got.merge(exact, on=["type", "year", "quarter"], suffixes=("", "_exact"))
    assert len(m) == len(exact) == len(got)
    assert (m.rows == m.rows_exact).all()
    assert ((m.distinct_quadkeys_est - m.distinct_quadkeys_est_exact).abs()
            <= 0.05 * m.distinct_quadkeys_est_exact).all()
