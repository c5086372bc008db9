"""Declared schemas of the raw input tables and a reader that applies them.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading with a declared
schema avoids inference, keeps the types stable and lets Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schema of every raw table, as DDL strings.
SCHEMAS = {
    "ratings": "user_id BIGINT, item_id BIGINT, rating DOUBLE, rated_at TIMESTAMP_NTZ",
    "titles": "item_id BIGINT, title STRING, release_date STRING, genres ARRAY<STRING>",
    "people": "id BIGINT, name STRING, age INT, num_friends INT",
    "readings": (
        "station_id STRING, obs_date STRING, obs_type STRING, value DOUBLE, "
        "m_flag STRING, q_flag STRING, s_flag STRING, obs_time STRING"
    ),
    "purchases": "customer_id BIGINT, item_id BIGINT, amount DECIMAL(12,2)",
    "book_lines": "book_id BIGINT, line_no INT, text STRING",
    "adjacency_lines": "line_id BIGINT, line STRING",
    "hero_names": "hero_id BIGINT, name STRING",
    "points": "point_id BIGINT, label DOUBLE, x DOUBLE",
    "access_lines": "line_id BIGINT, file_name STRING, arrived_at TIMESTAMP_NTZ, line STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
