"""Approximate nearest neighbours from forests of sorted hash strings.

Each tree hashes a vector to a string of 64 bits: on which side of 64 random hyperplanes it lies. The
strings of a tree lie in one sorted array, which serves as its prefix tree: the strings around a
query's place share the longest prefixes with it. A query descends to its place in every tree
and then ascends in all trees at once, taking shorter and shorter common prefixes until it has
enough candidates, whose distances are computed exactly.

Vectors are dealt into shards, each with a forest of its own, and queries go to every shard in
blocks. A shard's best are merged with those of the others, so recall does not fall as shards are added.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.graph import settled
from quarry.sources.tables import table_path

SHARD_VECTORS = 20_000
BLOCK_QUERIES = 5_000
TREES = 48
BITS = 64
# Share of a shard's vectors that a query compares, and the least number. Vectors that fill their space almost
# evenly need so many for a recall above 0.9; clustered ones do with a tenth.
CANDIDATE_SHARE, CANDIDATES = 0.5, 2_000
SEED = 7


def hash_strings(vectors: np.ndarray, centre: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """One 64-bit string for each tree (row) and vector (column); the first plane gives the highest bit."""
    sides = ((vectors - centre) @ planes.reshape(-1, vectors.shape[1]).T > 0).reshape(len(vectors), len(planes), BITS)
    return np.packbits(sides, axis=2).view(">u8")[..., 0].astype(np.uint64).T


def prefix_lengths(a: np.ndarray, b: np.uint64) -> np.ndarray:
    """How many leading bits each string shares with ``b``."""
    differ = (a ^ b).astype(np.float64)  # rounding up at a power of two costs one bit of a long prefix at most
    return np.where(differ > 0, BITS - np.frexp(differ)[1], BITS)


def search(vectors: np.ndarray, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
    """The rows of ``vectors`` to compare with each query, ``wanted`` at least if there are so many."""
    if len(vectors) <= wanted:
        return [np.arange(len(vectors))] * len(queries)
    planes = np.random.default_rng(SEED).standard_normal((TREES, BITS, vectors.shape[1]))
    centre = vectors.mean(0)
    strings, asked = hash_strings(vectors, centre, planes), hash_strings(queries, centre, planes)
    order = np.argsort(strings, axis=1, kind="stable")
    strings = np.take_along_axis(strings, order, 1)
    places = np.stack([np.searchsorted(s, a) for s, a in zip(strings, asked, strict=True)])
    found = []
    for q in range(len(queries)):
        reach = max(1, wanted // 8)
        while True:
            low, high = np.maximum(places[:, q] - reach, 0), np.minimum(places[:, q] + reach, len(vectors))
            near = [order[t, a:b] for t, (a, b) in enumerate(zip(low, high, strict=True))]
            shared = [prefix_lengths(strings[t, a:b], asked[t, q]) for t, (a, b) in enumerate(zip(low, high, strict=True))]
            rows, depth = np.concatenate(near), np.concatenate(shared)
            by_depth = np.argsort(-depth, kind="stable")
            rows = rows[by_depth]
            distinct, first = np.unique(rows, return_index=True)
            if len(distinct) >= wanted or reach >= len(vectors):
                found.append(rows[np.sort(first)[:wanted]])
                break
            reach *= 2
    return found


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _nearest(indexed: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    out: list[tuple] = []
    if indexed.num_rows and asked.num_rows:
        vectors, queries = _matrix(indexed), _matrix(asked)
        ids, query_ids = indexed["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        wanted = max(CANDIDATES, int(CANDIDATE_SHARE * len(vectors)))
        for query, vector, rows in zip(query_ids, queries, search(vectors, queries, wanted), strict=True):
            rows = rows[ids[rows] != query]
            distance = np.sqrt(((vectors[rows] - vector) ** 2).sum(1))
            out += [(int(query), int(ids[rows[i]]), float(distance[i])) for i in np.lexsort((ids[rows], distance))[:k]]
    columns = list(zip(*out, strict=True)) or [[], [], []]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` nearest rows of ``vectors`` found, by Euclidean distance.

    Both frames have vec_id and embedding; other columns are ignored. A query's own vec_id is no result; ties
    go to the smaller vec_id. Rows without an id, and vectors that are null, zero, of another length than most or
    hold nulls or non-finite numbers, take no part. Of equal vectors the k + 1 smallest ids are searched: no others can be results.
    """
    number = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    clean = lambda df: df.select(F.col("vec_id").cast("bigint").alias("vec_id"), number.alias("vector")).filter("vec_id is not null").filter(sound)
    usual = clean(vectors).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = F.size("vector") == (usual.n if usual else 0)
    indexed, asked = clean(vectors).filter(length), clean(queries).filter(length)
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    indexed = settled(indexed.withColumn("copy", copy).filter(F.col("copy") <= k + 1).drop("copy"))
    asked = settled(asked)
    shards, blocks = indexed.count() // SHARD_VECTORS + 1, asked.count() // BLOCK_QUERIES + 1
    part = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    indexed = indexed.withColumn("shard", part(shards, "shard")).withColumn("block", every(blocks))
    asked = asked.withColumn("block", part(blocks, "block")).withColumn("shard", every(shards))
    found = (
        indexed.groupBy("shard", "block")
        .cogroup(asked.groupBy("shard", "block"))
        .applyInArrow(lambda a, b: _nearest(a, b, k), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
