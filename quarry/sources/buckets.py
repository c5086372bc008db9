"""Parquet tables bucketed by their join key, so that a join moves only the other side."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def _name(location: str) -> str:
    return "bucketed_" + hashlib.sha1(location.encode()).hexdigest()[:16]


def write_bucketed(df: DataFrame, location: str, keys: list[str], buckets: int) -> None:
    """Write ``df`` to ``location`` as one file for each bucket, sorted by ``keys``."""
    name = _name(location)
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")
    rows = df.repartition(buckets, *keys)
    rows.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", location).saveAsTable(name)
    df.sparkSession.range(1).selectExpr(f"{buckets} AS buckets").coalesce(1).write.parquet(f"{location}_buckets")


def read_bucketed(spark: SparkSession, location: str, keys: list[str]) -> DataFrame:
    """The table at ``location``; a session that did not write it registers it first."""
    name = _name(location)
    if not spark.catalog.tableExists(name):
        buckets = spark.read.parquet(f"{location}_buckets").first().buckets
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(location).schema)
        by = ", ".join(f"`{k}`" for k in keys)
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
    return spark.table(name)
