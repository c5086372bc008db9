"""File formats with explicit schemas and lossless settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Microsecond timestamps in text formats, so times survive a round trip exactly.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and ``path`` as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a finished dataset is at ``path``; a write that stopped half-way does not count."""
    fs, marker = file_system(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def write_json(df: DataFrame, path: str, compression: str | None = None) -> None:
    """One JSON object per line; NULL fields are omitted and read back as NULL."""
    writer = df.write.mode("overwrite").option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON lines with a declared schema; malformed lines fail the read."""
    return (
        spark.read.schema(schema)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .option("mode", "FAILFAST")
        .json(path)
    )


def write_csv(df: DataFrame, path: str, sep: str = ",", compression: str | None = None) -> None:
    """Headerless delimited text; NULL is an empty field. The codec sets the file suffix."""
    writer = (
        df.write.mode("overwrite")
        .option("header", "false")
        .option("sep", sep)
        .option("nullValue", "")
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Headerless delimited text with a declared schema; compressed files are detected by suffix."""
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("sep", sep)
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .csv(path)
    )
