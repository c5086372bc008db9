"""Validation with quarantine, de-duplication and latest-wins merging.

A classified frame carries the raw columns, helper columns starting with ``_`` and a
``reason`` column that is NULL for valid rows. ``write_checked`` stores valid and rejected
rows as two plain tables of one version (see ``quarry.sources.versions``)::

    clean/        the typed, cleaned rows
    quarantine/   every rejected row as it came, with its ``reason``

A run that fails leaves the tables of the run before it in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.sources import versions


def write_checked(classified: DataFrame, clean_cols: list[Column], path: str, dedupe: bool = False) -> DataFrame:
    """Write valid and rejected rows below ``path``; return the clean rows read back.

    ``dedupe`` stores equal clean rows once. Rejected rows are all kept.
    """
    spark = classified.sparkSession
    raw_cols = [c for c in classified.columns if not c.startswith("_") and c != "reason"]
    valid = F.col("reason").isNull()

    def write(folder: str) -> None:
        counts = Observation()
        rows = classified.observe(counts, F.count_if(valid).alias("clean"), F.count_if(~valid).alias("quarantine"))
        clean = rows.filter(valid).select(*clean_cols)
        (clean.distinct() if dedupe else clean).write.parquet(f"{folder}/clean")
        classified.filter(~valid).select(*raw_cols, "reason").write.parquet(f"{folder}/quarantine")
        found = spark.createDataFrame(list(counts.get.items()), "status STRING, rows BIGINT")
        found.coalesce(1).write.parquet(f"{folder}/rows")

    versions.publish(spark, path, write)
    return read_clean(spark, path)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The valid rows stored by ``write_checked``."""
    return spark.read.parquet(f"{versions.current(spark, path)}/clean")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected rows stored by ``write_checked``, with ``reason``."""
    return spark.read.parquet(f"{versions.current(spark, path)}/quarantine")


def accounted_rows(spark: SparkSession, path: str) -> DataFrame:
    """Input rows that were valid and that were rejected: ``(status, rows)``."""
    return spark.read.parquet(f"{versions.current(spark, path)}/rows")


def latest_by_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` columns, compared left to right.

    ``max`` over a struct is an ordinary aggregate, combined map-side; it is associative,
    commutative and idempotent, so merging batches in any order, or one batch twice,
    gives the same result.
    """
    value_cols = [c for c in rows.columns if c not in keys]
    ordered = order + [c for c in value_cols if c not in order]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*ordered)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols])


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring more than once, with their counts."""
    return df.groupBy(*keys).count().filter(F.col("count") > 1)
