"""A keyed table that batches are merged into; a merge rewrites only the key ranges that its batch touches.

Layout under ``path``::

    v=<folder>/_range=<r>/   rows of one range of the first key, bucketed by all keys, as one merge left them
    _log/                    one row per committed merge (Parquet, appended): its folder, the ranges in it, their bounds

The table is made of the newest committed folder of every range. It is registered in the session catalog
as a bucketed table whose partitions lie in those folders, so Spark reads only the ranges that a merge needs
and knows that their rows are hash-partitioned by the key. A merge reduces the batch to its latest row per
key (a shuffle of the batch only), full-outer-joins it to the touched ranges, whose side needs no
shuffle, keeps the greater row of each key and writes those ranges to a new folder. Only then is the
log row appended: a merge interrupted before its log row is redone on restart, and a batch whose id is in the log
is skipped, so batches are neither lost nor applied twice.

Bounds follow the keys stored when they were drawn. Once the table has doubled since then, the next merge draws them anew
and rewrites everything, so ranges keep their size and a row is rewritten for that reason a few times at most.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.operators.quality import latest_by_key

LOG_SCHEMA = "version INT, batch_id STRING, buckets INT, folder STRING, ranges ARRAY<INT>, split INT, bounds ARRAY<DOUBLE>, columns STRING, rows BIGINT"
RANGE = "_range"
# Bounds are chosen among so many quantiles of the first key, which limits the number of ranges.
QUANTILES = 1000
GROWTH = 2


class LatestTable:
    """Table holding one current row per ``keys``, the greatest by ``order``. The first key is a number.

    ``buckets`` fixes the bucket count when the table is created (default: the cluster's
    parallelism, one bucket per core); an existing table keeps the count recorded in its
    log. A range of the first key gets about ``rows_per_range`` rows (default: two million for each bucket).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        order: list[str],
        buckets: int | None = None,
        rows_per_range: int | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.order = order
        self.requested_buckets = buckets or spark.sparkContext.defaultParallelism
        self.rows_per_range = rows_per_range
        self._prefix = "latest_" + hashlib.sha1(self.path.encode()).hexdigest()[:12]

    def _log(self) -> list[Row]:
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/_log").collect()
        except Exception as exc:  # the log does not exist before the first merge
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted(rows, key=lambda r: r.version)

    def version(self) -> int:
        """Number of the latest committed version, 0 when nothing was merged."""
        return max((r.version for r in self._log()), default=0)

    def applied(self) -> set[str]:
        """Ids of the batches already merged."""
        return {r.batch_id for r in self._log()}

    def _table_name(self, folder: str) -> str:
        return f"{self._prefix}_{folder.replace('-', '_')}"

    def _stored(self, log: list[Row]) -> DataFrame:
        """The table after the last merge of ``log``, with the range of each row (registered again after a restart)."""
        last = log[-1]
        name = self._table_name(last.folder)
        if not self.spark.catalog.tableExists(name):
            keys = ", ".join(f"`{k}`" for k in self.keys)
            self.spark.sql(
                f"CREATE TABLE {name} ({last.columns}, {RANGE} INT) USING parquet PARTITIONED BY ({RANGE}) "
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {last.buckets} BUCKETS LOCATION '{self.path}/v={last.folder}'"
            )
            newest = {number: row.folder for row in log[last.split - 1 :] for number in row.ranges}
            places = [f"PARTITION ({RANGE}={n}) LOCATION '{self.path}/v={folder}/{RANGE}={n}'" for n, folder in newest.items()]
            if places:
                self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(places)}")
        return self.spark.table(name)

    def current(self) -> DataFrame | None:
        log = self._log()
        return self._stored(log).drop(RANGE) if log else None

    def _bounds(self, frames: list[DataFrame], buckets: int) -> list[float]:
        """Bounds that cut the first key of all ``frames`` into ranges of about equal numbers of rows."""
        keys = reduce(DataFrame.union, [df.select(F.col(self.keys[0]).cast("double").alias("key")) for df in frames])
        ranges = min(QUANTILES, -(-keys.count() // (self.rows_per_range or 2_000_000 * buckets)))
        if ranges < 2:
            return []
        shares = [i / QUANTILES for i in range(1, QUANTILES)]
        quantiles = keys.agg(F.percentile_approx("key", shares, 10 * QUANTILES)).first()[0]
        return sorted({quantiles[i * QUANTILES // ranges - 1] for i in range(1, ranges)})

    def _ranged(self, df: DataFrame, bounds: list[float]) -> DataFrame:
        """``df`` with the number of the range in which its first key lies; rows without one are in the first."""
        if not bounds:
            return df.withColumn(RANGE, F.lit(0))
        ranges = Bucketizer(splits=[float("-inf"), *bounds, float("inf")], inputCol="_key", outputCol=RANGE, handleInvalid="keep")
        placed = ranges.transform(df.withColumn("_key", F.col(self.keys[0]).cast("double"))).drop("_key")
        return placed.withColumn(RANGE, F.coalesce(F.col(RANGE).cast("int"), F.lit(0)))

    def _combine(self, current: DataFrame | None, batch: DataFrame, buckets: int) -> DataFrame:
        # The batch is reduced to one row per key first (combined map-side, so repeated keys
        # never gather in one task), then hash-partitioned into exactly the bucket layout,
        # which lets the join use the stored version's buckets as they are.
        latest = latest_by_key(batch, self.keys, self.order).repartition(buckets, *self.keys)
        if current is None:
            return latest
        values = [c for c in current.columns if c not in self.keys]
        ordered = self.order + [c for c in values if c not in self.order]
        stored = current.select(*self.keys, F.struct(*ordered).alias("_old"))
        incoming = latest.select(*self.keys, F.struct(*ordered).cast(stored.schema["_old"].dataType).alias("_new"))
        best = stored.join(incoming, self.keys, "full_outer").select(*self.keys, F.greatest("_old", "_new").alias("_b"))
        return best.select(*self.keys, *[F.col(f"_b.{c}").alias(c) for c in values])

    def merge(self, batch_id: str, batch: DataFrame) -> bool:
        """Merge ``batch`` unless it was merged before; returns whether it was applied."""
        log = self._log()
        if batch_id in {r.batch_id for r in log}:
            return False
        version, buckets = len(log) + 1, log[-1].buckets if log else self.requested_buckets
        stored = self._stored(log) if log else None
        split = log[-1].split if log else version
        if not log or log[-1].rows > GROWTH * log[split - 1].rows:
            split, bounds = version, self._bounds([batch] if stored is None else [batch, stored], buckets)
        else:
            bounds = log[split - 1].bounds
            touched = [r[0] for r in self._ranged(batch.select(self.keys[0]), bounds).select(RANGE).distinct().collect()]
            stored = stored.filter(F.col(RANGE).isin(touched))
        merged = self._ranged(self._combine(stored and stored.drop(RANGE), batch, buckets), bounds)

        folder = f"{version:06d}-{uuid.uuid4().hex[:8]}"
        written = f"{self._table_name(folder)}_written"
        layout = merged.write.partitionBy(RANGE).bucketBy(buckets, *self.keys).sortBy(*self.keys)
        layout.option("path", f"{self.path}/v={folder}").saveAsTable(written)
        ranges = [r[0] for r in self.spark.table(written).select(RANGE).distinct().collect()]
        self.spark.sql(f"DROP TABLE {written}")  # only the name; the files stay
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in merged.drop(RANGE).schema.fields)
        row = Row(
            version=version, batch_id=batch_id, buckets=buckets, folder=folder, ranges=ranges, split=split, bounds=bounds, columns=columns
        )
        rows = self._stored([*log, row]).count()
        self.spark.createDataFrame([(*row, rows)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/_log")
        return True
