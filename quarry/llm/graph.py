"""Frames cut from their lineage, joins with small sides, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

# A side of a join is broadcast only after its size was measured, in values of eight bytes or so.
BROADCAST_VALUES = 2_000_000
# With fewer edges left, one task joins them at once; each further round would write many tiny files.
LAST_EDGES = 1_000_000


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, more: Column | None = None) -> DataFrame:
    """Hint a broadcast of a settled frame if it is small; else leave the join to Spark.

    A row counts as one value for each column; ``more`` adds what its lists or strings hold.
    """
    values = F.lit(len(df.columns)) if more is None else F.lit(len(df.columns)) + more
    return F.broadcast(df) if (df.agg(F.sum(values)).first()[0] or 0) <= BROADCAST_VALUES else df


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from each node of all these edges to the smallest node of its component."""
    edges = np.concatenate([np.zeros((2, 0), np.int64), *[np.stack([column.to_numpy() for column in batch.columns]) for batch in batches]], axis=1)
    nodes, at = np.unique(edges, return_inverse=True)
    root, (one, other) = np.arange(len(nodes)), at.reshape(edges.shape)
    while len(one):
        np.minimum.at(root, np.maximum(root[one], root[other]), np.minimum(root[one], root[other]))
        while (root[root] != root).any():
            root = root[root]
        apart = root[one] != root[other]
        one, other = one[apart], other[apart]
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], ["src", "dst"])


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (src, dst); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours to the
    smallest one it knows, then its smaller ones. Path lengths shrink by a factor in each round, and a
    node with very many neighbours is only ever an aggregate with partial sums and a splittable join.
    Once fewer than ``LAST_EDGES`` edges are left, one task finishes them.
    """
    edges = settled(
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .filter("src != dst")
        .distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        if state[0] < LAST_EDGES:
            edges = settled(edges.coalesce(1).mapInArrow(_stars, "src long, dst long"))
            break
        before = state
        both = edges.union(edges.select("dst", "src"))
        least = both.groupBy("src").agg(F.min("dst").alias("other")).select("src", F.least("src", "other").alias("root"))
        large = both.filter("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("root").alias("dst"))
        large = large.filter("src != dst").distinct()
        low = large.groupBy("src").agg(F.min("dst").alias("root"))
        small = large.join(low, "src").filter("dst != root").select(F.col("dst").alias("src"), F.col("root").alias("dst"))
        edges = settled(small.union(low).distinct())
    roots = edges.groupBy("src").agg(F.min("dst").alias("component")).withColumnRenamed("src", "node")
    return roots.union(edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())
