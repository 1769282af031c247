"""Declared schemas and column lists of every layer.

Reads always pass a schema: inference can miss optional columns, and a
declared schema lets the Parquet reader prune and push down without
listing footers first.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A slice is one network type in one calendar quarter.
SLICE = ["type", "year", "quarter"]

# The five measures the cleaning step tests, in the order it reports them.
MEASURES = ["avg_d_kbps", "avg_u_kbps", "avg_lat_ms", "tests", "devices"]

# Latency under load; absent from older slices, so the null step treats them
# as optional.
OPTIONAL = ["avg_lat_down_ms", "avg_lat_up_ms"]

# Every numeric column, as profiled before cleaning.
NUMERIC = ["avg_d_kbps", "avg_u_kbps", "avg_lat_ms", "avg_lat_down_ms",
           "avg_lat_up_ms", "tests", "devices"]

# The twelve data columns: everything but the landing bookkeeping.
DATA_COLUMNS = ["quadkey", "tile", "avg_d_kbps", "avg_u_kbps", "avg_lat_ms",
                "avg_lat_down_ms", "avg_lat_up_ms", "tests", "devices",
                "type", "year", "quarter"]

COORD = DecimalType(13, 10)

TILE_SCHEMA = StructType([
    StructField("quadkey", StringType()),
    StructField("tile", StringType()),
    StructField("avg_d_kbps", LongType()),
    StructField("avg_u_kbps", LongType()),
    StructField("avg_lat_ms", LongType()),
    StructField("avg_lat_down_ms", LongType()),
    StructField("avg_lat_up_ms", LongType()),
    StructField("tests", LongType()),
    StructField("devices", LongType()),
    StructField("type", StringType()),
    StructField("year", IntegerType()),
    StructField("quarter", IntegerType()),
])

LANDED_TILE_SCHEMA = StructType(TILE_SCHEMA.fields + [
    StructField("source_file", StringType()),
    StructField("landed_at", TimestampType()),
])

SOURCE_FILES_SCHEMA = StructType([
    StructField("object_key", StringType()),
    StructField("size_bytes", LongType()),
    StructField("last_modified", TimestampType()),
    StructField("etag", StringType()),
    StructField("storage_class", StringType()),
])

QUALITY_RULES_SCHEMA = StructType([
    StructField("rule_id", LongType()),
    StructField("ruleset", StringType()),
    StructField("layer", StringType()),
    StructField("rule_type", StringType()),
    StructField("column_name", StringType()),
    StructField("comparator", StringType()),
    StructField("threshold", DoubleType()),
    StructField("threshold_high", DoubleType()),
    StructField("rule_text", StringType()),
    StructField("target_type", StringType()),
    StructField("target_year", IntegerType()),
    StructField("target_quarter", IntegerType()),
    StructField("enabled", BooleanType()),
])

MAP_AREAS_SCHEMA = StructType([
    StructField("area_id", LongType()),
    StructField("area_name", StringType()),
    StructField("state_code", StringType()),
    StructField("min_lon", DoubleType()),
    StructField("min_lat", DoubleType()),
    StructField("max_lon", DoubleType()),
    StructField("max_lat", DoubleType()),
    StructField("population", LongType()),
])

TABLE_SCHEMAS = {
    "perf_tiles": LANDED_TILE_SCHEMA,
    "source_files": SOURCE_FILES_SCHEMA,
    "quality_rules": QUALITY_RULES_SCHEMA,
    "map_areas": MAP_AREAS_SCHEMA,
}

# Delivery star schema, with the delivery layer's column names.
FACT_COLUMNS = ["media_download", "media_upload", "media_latencia", "testes",
                "dispositivos_testes", "id_Tipo", "id_Periodo", "id_Localizacao"]

# Measure renames from the trusted layer to the delivery layer.
DELIVERY_NAMES = [
    ("avg_d_kbps", "media_download"),
    ("avg_u_kbps", "media_upload"),
    ("avg_lat_ms", "media_latencia"),
    ("tests", "testes"),
    ("devices", "dispositivos_testes"),
]
