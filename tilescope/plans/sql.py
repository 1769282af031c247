"""Reference SQL fragments shared by the DuckDB texts that state what several
queries return. Each query's full text sits beside its code; these are the
common table expressions they start from. Tables are referred to by name
(``perf_tiles``, ``source_files``, ``quality_rules``, ``map_areas``)."""

from __future__ import annotations

# Current rows: the latest landing of every source file, copies kept.
CURRENT_ROWS_CTE = """
current_rows AS (
  SELECT p.* FROM perf_tiles p
  JOIN (SELECT source_file, max(landed_at) AS last_landed FROM perf_tiles GROUP BY source_file) l
    ON p.source_file = l.source_file AND p.landed_at = l.last_landed
)"""

IN_PERIOD_SQL = "(year * 4 + quarter BETWEEN 2022 * 4 + 1 AND 2023 * 4 + 1 AND quarter BETWEEN 1 AND 4)"

DATA_COLUMNS_SQL = ("quadkey, tile, avg_d_kbps, avg_u_kbps, avg_lat_ms, avg_lat_down_ms, "
                    "avg_lat_up_ms, tests, devices, type, year, quarter")

_REQUIRED_PRESENT = " AND ".join(
    f"d.{c} IS NOT NULL" for c in ["quadkey", "tile", "avg_d_kbps", "avg_u_kbps", "avg_lat_ms",
                                   "tests", "devices", "type", "year", "quarter"])


def cleaning_ctes(measures: list[str], name: str = "trusted") -> str:
    """CTEs up to ``name``: the cleaned rows for the given tested measures.
    Also defines ``distinct_rows`` and ``after_null``."""
    limits = ", ".join(f"3 * stddev_pop({m}) AS lim_{m}" for m in measures)
    keep = " AND ".join(f"a.{m} <= l.lim_{m}" for m in measures)
    return f"""{CURRENT_ROWS_CTE},
distinct_rows AS (
  SELECT DISTINCT {DATA_COLUMNS_SQL} FROM current_rows WHERE {IN_PERIOD_SQL}
),
optional_flags AS (
  SELECT type, year, quarter,
         count(avg_lat_down_ms) > 0 AS has_down, count(avg_lat_up_ms) > 0 AS has_up
  FROM distinct_rows GROUP BY type, year, quarter
),
after_null AS (
  SELECT d.* FROM distinct_rows d
  JOIN optional_flags f ON d.type = f.type AND d.year = f.year AND d.quarter = f.quarter
  WHERE {_REQUIRED_PRESENT}
    AND (NOT f.has_down OR d.avg_lat_down_ms IS NOT NULL)
    AND (NOT f.has_up OR d.avg_lat_up_ms IS NOT NULL)
),
sigma_limits AS (
  SELECT type, year, quarter, {limits} FROM after_null GROUP BY type, year, quarter
),
{name} AS (
  SELECT a.* FROM after_null a
  JOIN sigma_limits l ON a.type = l.type AND a.year = l.year AND a.quarter = l.quarter
  WHERE {keep}
)"""


ALL_MEASURES = ["avg_d_kbps", "avg_u_kbps", "avg_lat_ms", "tests", "devices"]

# Trusted rows, all five measures tested.
TRUSTED_CTES = cleaning_ctes(ALL_MEASURES)

# Trusted rows when only devices is tested.
TRUSTED_LITERAL_CTES = cleaning_ctes(["devices"])


def first_vertex_sql(group: int, tile: str = "tile") -> str:
    """DuckDB text for the first-vertex longitude (1) or latitude (2)."""
    return (f"TRY_CAST(NULLIF(regexp_extract(CASE WHEN instr({tile}, '((') > 0 "
            f"THEN substr({tile}, instr({tile}, '((')) ELSE '' END, "
            f"'^[(][(] *([^ ,()]+) +([^ ,()]+)', {group}), '') AS DECIMAL(13,10))")


def literal_coordinate_sql(which: str, tile: str = "tile") -> str:
    pattern = "[(,] ?(-?[0-9]+[.][0-9]+) " if which == "lon" else "[0-9] ([0-9]+[.][0-9]+)"
    return f"TRY_CAST(NULLIF(regexp_extract({tile}, '{pattern}', 1), '') AS DECIMAL(13,10))"


def clipped_cte(source: str = "trusted", literal: bool = False, name: str = "clipped") -> str:
    """Rows of ``source`` inside the region box, with delivery names."""
    lon = literal_coordinate_sql("lon") if literal else first_vertex_sql(1)
    lat = literal_coordinate_sql("lat") if literal else first_vertex_sql(2)
    return f"""located AS (
  SELECT *, {lon} AS longitude, {lat} AS latitude FROM {source}
),
{name} AS (
  SELECT quadkey AS quadrante, tile, latitude, longitude,
         avg_d_kbps AS media_download, avg_u_kbps AS media_upload, avg_lat_ms AS media_latencia,
         tests AS testes, devices AS dispositivos_testes,
         CAST(CASE type WHEN 'fixed' THEN 1 WHEN 'mobile' THEN 2 END AS INT) AS id_Tipo,
         CAST((year - 2022) * 4 + quarter AS INT) AS id_Periodo
  FROM located
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    AND latitude BETWEEN -33 AND 5 AND longitude BETWEEN -73 AND -34
)"""


# Clipped rows of the intended profile.
CLIPPED_CTES = f"{TRUSTED_CTES},\n{clipped_cte()}"
