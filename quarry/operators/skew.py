"""Skew handling for joins keyed by a column where one key may hold a large share of rows.

A hash-partitioned join sends every row of one key to one task. When a key is hot (one
user who rated a third of all films, say), that task does a third of the work. The
operators here find such keys and spread them:

* ``hot_keys`` counts rows per key (map-side combined, so the shuffle carries one row per
  key and task) and keeps keys above a row threshold, with the number of slices each
  needs. Its size is bounded by ``total_rows / rows_per_slice``; the count is checked
  before it is broadcast, and a plain shuffle join is used beyond the limit.
* ``split_rows`` gives each row of a hot key one slice, drawn at random so that even
  exact copies of one row spread evenly.
* ``replicate_rows`` copies each row of a hot key to every slice.

Joining a split side to a replicated side on (key, slice) produces exactly the pairs of
the plain join, with a hot key's work spread over ``slices`` tasks. Cold keys keep
slice 0 and are neither split nor copied.

In a self-join a key's work grows with the square of its rows, and copying one side whole to
that many slices would cost the cube. ``grid`` deals both sides over a square of cells instead: a row
lies in one band of its side and is copied along it only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

SLICE = "_slice"
SLICES = "_slices"
GRID_ROW, GRID_COLUMN = "_row", "_column"

# Largest hot-key table that is broadcast; above it the slice counts are shuffle-joined.
MAX_BROADCAST_HOT_KEYS = 200_000
MAX_BROADCAST_BYTES = 256_000_000


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key, ``(key, count)``; combined map-side, so the shuffle carries one row per key and task."""
    return df.groupBy(key).count()


def hot_keys(df: DataFrame, key: str, rows_per_slice: int, counts: DataFrame | None = None) -> DataFrame | None:
    """Keys of ``df`` with more than ``rows_per_slice`` rows, with their slice counts.

    A key of ``n`` rows gets ``ceil(n / rows_per_slice)`` slices. ``counts`` may pass
    precomputed ``key_counts``.

    Returns None when no key is hot, so callers can keep the plain join plan.
    """
    slices = F.ceil(F.col("count") / F.lit(rows_per_slice))
    source = counts if counts is not None else key_counts(df, key)
    checkpoint_dir(df.sparkSession)
    hot = source.filter(F.col("count") > rows_per_slice).select(key, slices.cast("int").alias(SLICES)).checkpoint()
    n_hot = hot.count()
    if n_hot == 0:
        return None
    if n_hot <= MAX_BROADCAST_HOT_KEYS:
        return F.broadcast(hot)
    return hot


def _with_slices(df: DataFrame, hot: DataFrame, key: str) -> DataFrame:
    return df.join(hot, key, "left").withColumn(SLICES, F.coalesce(F.col(SLICES), F.lit(1)))


def split_rows(
    df: DataFrame, hot: DataFrame, key: str, spread: list[str | Column] | None = None, seed: int = 17
) -> DataFrame:
    """Assign each row a slice in [0, slices).

    By default the slice is a seeded random draw per row, so even exact copies of one row
    are spread evenly. The draw depends only on the row's input partition and position,
    so a retried task over the same input repeats it; Spark reruns the downstream stages
    of a nondeterministic stage whose input changed. With ``spread`` columns the slice is
    a hash of their values instead (content-stable, but copies share a slice).
    """
    with_n = _with_slices(df, hot, key)
    if spread:
        slice_of = F.pmod(F.xxhash64(*spread), F.col(SLICES))
    else:
        slice_of = F.floor(F.rand(seed) * F.col(SLICES))
    return with_n.withColumn(SLICE, slice_of.cast("int")).drop(SLICES)


def replicate_rows(df: DataFrame, hot: DataFrame, key: str) -> DataFrame:
    """Copy each row to every slice of its key (once for cold keys)."""
    with_n = _with_slices(df, hot, key)
    return with_n.withColumn(SLICE, F.explode(F.sequence(F.lit(0), F.col(SLICES) - 1))).drop(SLICES)


def grid(df: DataFrame, hot: DataFrame, key: str, spread: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both sides of a self-join of the ``hot`` keys of ``df``, to be joined on (key, GRID_ROW, GRID_COLUMN).

    A key with ``s`` slices has ``s * s`` cells. A row of the left side lies in one grid row, drawn by a hash of its
    ``spread`` columns, and is copied to each of its cells; a row of the right side lies in one grid column. So any two rows meet in one
    cell, every cell pairs about ``rows_per_slice`` rows with as many, and a row has ``s`` copies on each side.
    """
    held = df.join(hot, key)
    band = F.pmod(F.xxhash64(*spread), F.col(SLICES)).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.col(SLICES) - 1))
    return (
        held.select(*df.columns, band.alias(GRID_ROW), each.alias(GRID_COLUMN)),
        held.select(*df.columns, each.alias(GRID_ROW), band.alias(GRID_COLUMN)),
    )


def bounded_broadcast(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Broadcast ``df`` when it has at most ``max_rows`` rows and MAX_BROADCAST_BYTES of text and numbers.

    Returns the (possibly hinted) frame and whether it was broadcast. Nothing is cached: a
    cache is found again by later jobs on the same path, whose files may have changed.
    """
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    row_bytes = sum(texts, F.lit(8 * len(df.columns)))
    n, size = df.agg(F.count(F.lit(1)), F.sum(row_bytes)).first()
    if n <= max_rows and (size or 0) <= MAX_BROADCAST_BYTES:
        return F.broadcast(df), True
    return df, False


def spread_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least the cluster's parallelism when it has fewer partitions.

    A large input already has many splits and is returned as is; a scan of one unsplittable
    file (a single row group) would otherwise run CPU-heavy per-row work, such as regular
    expressions or Python batches, in one task.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
