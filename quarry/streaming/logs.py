"""Structured Streaming jobs over web-log files landing in a folder.

New files in the landing folder are picked up as they arrive. Each landed file holds log
lines with their ``line_id``; the parsing is the batch parser of
``quarry.functions.logs``, so a stream and a batch over the same lines agree.

Both jobs keep their progress in a checkpoint folder: a stopped query restarted with the
same checkpoint continues after the last committed micro-batch, so no line is lost or
counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.logs import event_time, log_fields, status
from quarry.sources import versions

# Partitions of the status-count state: a few hundred status codes at most.
STATE_PARTITIONS = 4
# Micro-batches after which the folders of the hourly counts are merged into one table.
MERGE_EVERY = 50

# Schema of landed log files: one row per delivered line.
LANDING_SCHEMA = "line_id BIGINT, file_name STRING, arrived_at TIMESTAMP_NTZ, line STRING"


def read_log_stream(
    spark: SparkSession, landing_dir: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming frame of the lines in files arriving in ``landing_dir``.

    ``fmt`` is ``parquet`` or ``json`` for landed files with ``LANDING_SCHEMA``, or
    ``text`` for raw log files (one column ``line``, no line ids).
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "text":
        return reader.text(landing_dir).withColumnRenamed("value", "line")
    return reader.schema(LANDING_SCHEMA).format(fmt).load(landing_dir)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Seven parsed fields per line, keeping ``line_id`` when present (batch or stream)."""
    keep = ["line_id"] if "line_id" in lines.columns else []
    return lines.select(*keep, *log_fields(F.col("line")))


def status_counts(lines: DataFrame) -> DataFrame:
    """Lines per HTTP status (NULL for lines without one): ``(status, n)``, batch or stream."""
    return lines.groupBy(status(F.col("line")).alias("status")).agg(F.count(F.lit(1)).alias("n"))


def hourly_traffic(lines: DataFrame) -> DataFrame:
    """Requests and server errors per UTC hour and path (the endpoint without its query): ``(hour, path, n, errors)``.

    Lines without a real time are left out.
    """
    fields = parse_lines(lines).select(
        F.date_trunc("hour", event_time(F.col("timestamp"))).cast("timestamp_ntz").alias("hour"),
        F.substring_index("endpoint", "?", 1).alias("path"),
        F.col("status").between(500, 599).alias("failed"),
    )
    counts = fields.filter(F.col("hour").isNotNull()).groupBy("hour", "path")
    return counts.agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("errors"))


def start_hourly_traffic(lines: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = False) -> StreamingQuery:
    """Add the hourly counts of every micro-batch to the table at ``sink_path``.

    Each micro-batch has its own folder there, which a replay after a restart replaces, so no line is lost or
    counted twice. No state is kept between batches: a line counts however late it comes. After every
    ``MERGE_EVERY`` batches the table is merged into one version, and readers add only the folders since then.
    """
    made: list[tuple[int, str]] = []

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{sink_path}/batches/batch={batch_id}"
        hourly_traffic(batch).write.mode("overwrite").parquet(folder)
        made.append((batch_id, folder))
        if (batch_id + 1) % MERGE_EVERY == 0:
            before, _ = _merged_traffic(spark, sink_path)
            table = read_hourly_traffic(spark, sink_path)
            versions.publish(spark, f"{sink_path}/merged", table.write.mode("overwrite").parquet, number=batch_id)
            # Folders that the version before already held are of no use to any reader but a very slow one.
            while made and made[0][0] <= before:
                versions.remove(spark, made.pop(0)[1])

    writer = lines.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(add)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _merged_traffic(spark: SparkSession, sink_path: str) -> tuple[int, str | None]:
    """The last micro-batch that is part of the merged table, or -1, and the table's folder."""
    folder = versions.current(spark, f"{sink_path}/merged")
    return (int(folder.rsplit("=", 1)[1]), folder) if folder else (-1, None)


def read_hourly_traffic(spark: SparkSession, sink_path: str) -> DataFrame:
    """The counts added up over all micro-batches so far."""
    schema = "hour TIMESTAMP_NTZ, path STRING, n BIGINT, errors BIGINT"
    last, merged = _merged_traffic(spark, sink_path)
    parts = spark.read.schema(f"{schema}, batch BIGINT").parquet(f"{sink_path}/batches").filter(F.col("batch") > last).drop("batch")
    if merged:
        parts = parts.unionByName(spark.read.schema(schema).parquet(merged))
    return parts.groupBy("hour", "path").agg(F.sum("n").alias("n"), F.sum("errors").alias("errors"))


def _replace(path: str) -> Callable[[DataFrame, int], None]:
    """Make each micro-batch the current version at ``path``; of those made here, the last two stay for their readers."""
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = versions.publish(spark, path, batch.write.mode("overwrite").parquet, number=batch_id)
        if folder not in made:
            made.append(folder)
        while len(made) > 2:
            versions.remove(spark, made.pop(0))

    return write


def read_status_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """The whole count table as the last finished micro-batch left it; empty before the first."""
    folder = versions.current(spark, sink_path)
    return spark.read.parquet(folder) if folder else spark.createDataFrame([], "status INT, n BIGINT")


@contextmanager
def _shuffle_partitions(spark: SparkSession, n: int | None):
    """Temporarily set the shuffle partition count; a starting query copies the session's settings."""
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_status_counts(
    lines: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    name: str | None = None,
    state_partitions: int | None = STATE_PARTITIONS,
) -> StreamingQuery:
    """Running count per status, emitting the whole count table after every micro-batch.

    The count state lives in the checkpoint's state store: one row per status, so it
    needs only ``state_partitions`` partitions however large the stream is (the count is
    fixed at the first start and kept in the checkpoint). Parsing and partial counting
    run in parallel before the shuffle. Each micro-batch writes the complete counts as a new
    version below ``sink_path``, then switches to it: ``read_status_counts`` always finds a whole
    table, also while a batch is written and after one that failed.
    """
    writer = (
        status_counts(lines)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_replace(sink_path))
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _shuffle_partitions(lines.sparkSession, state_partitions):
        return writer.start()


def start_status_counts_console(
    lines: DataFrame, checkpoint_path: str, trigger_seconds: int = 10, available_now: bool = False
) -> StreamingQuery:
    """Running count per status printed to the console after every micro-batch (complete mode)."""
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
    with _shuffle_partitions(lines.sparkSession, STATE_PARTITIONS):
        return (
            status_counts(lines)
            .writeStream.outputMode("complete")
            .format("console")
            .option("truncate", "false")
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def start_parsed_log_append(
    lines: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = False, name: str | None = None
) -> StreamingQuery:
    """Parse each micro-batch and append it to a Parquet table at ``sink_path``.

    The file sink records committed files in its own log, so a restart neither loses nor
    repeats lines, and readers see only committed files.
    """
    writer = (
        parse_lines(lines)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything landed so far, raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_status_counts(spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count statuses over every file landed so far, resuming from ``out_dir``'s checkpoint.

    Returns the count table as last emitted.
    """
    lines = read_log_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    sink = f"{out_dir}/counts"
    run_until_caught_up(start_status_counts(lines, sink, f"{out_dir}/checkpoint", available_now=True))
    return read_status_counts(spark, sink)


def stream_access_log_to_table(
    spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parse every file landed so far into the table at ``out_dir``, resuming from its checkpoint."""
    lines = read_log_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    sink = f"{out_dir}/table"
    run_until_caught_up(start_parsed_log_append(lines, sink, f"{out_dir}/checkpoint", available_now=True))
    return spark.read.schema(parse_lines(lines).schema).parquet(sink)


def stream_hourly_traffic(spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count requests per hour and path over every file landed so far, resuming from ``out_dir``'s checkpoint."""
    lines = read_log_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    sink = f"{out_dir}/counts"
    run_until_caught_up(start_hourly_traffic(lines, sink, f"{out_dir}/checkpoint", available_now=True))
    return read_hourly_traffic(spark, sink)
