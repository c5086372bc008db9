"""Exact deduplication of an incoming batch against the documents already stored.

The stored documents are an immutable snapshot: the distinct digests of their texts lie in
shards, and each shard has a static binary-fuse filter of about nine bits a digest. An
incoming batch is grouped by digest on its own first. Its digests then pass the filters; those
a filter rejects are new for certain and touch nothing else. The rest join the snapshot's exact digests, and
the texts of every group found are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.graph import settled, small_side
from quarry.llm.words import LOWER, mix, slices, text_bytes
from quarry.operators.skew import spread_input
from quarry.sources.tables import table_path

# Texts in a shard, stored and incoming ones together; one task builds its filter and probes it.
SHARD_DIGESTS = 500_000
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> np.ndarray:
    """Three slots for each key, in three consecutive segments."""
    h = mix(keys + np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    low = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ (h & low)
    third = (first + np.uint64(2 * segment)) ^ ((h >> np.uint64(18)) & low)
    return np.stack((first, second, third), 1).astype(np.int64)


def _marks(keys: np.ndarray, seed: int) -> np.ndarray:
    return (mix(keys ^ np.uint64(seed + 1)) >> np.uint64(56)).astype(np.uint8)


def fuse_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """(seed, segment length, segments, table) of a filter that holds all ``keys``, distinct 64-bit numbers."""
    n = max(2, len(keys))
    segment = 1 << max(2, int(np.log(n) / np.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
    segments = max(1, int(np.ceil(room / segment)) - 2)
    for seed in range(1, 1000):
        slots = _slots(keys, seed, segment, segments)
        size = segment * (segments + 2)
        count = np.bincount(slots.ravel(), minlength=size)
        held = np.zeros(size, np.int64)  # exclusive or of the keys' numbers in each slot
        np.bitwise_xor.at(held, slots.ravel(), np.repeat(np.arange(len(keys)), 3))
        rounds, alone, placed = [], np.flatnonzero(count == 1), 0
        while len(alone):
            key, at = np.unique(held[alone], return_index=True)
            rounds.append((key, alone[at]))
            placed += len(key)
            freed = slots[key].ravel()
            np.subtract.at(count, freed, 1)
            np.bitwise_xor.at(held, freed, np.repeat(key, 3))
            freed = np.unique(freed)
            alone = freed[count[freed] == 1]
        if placed == len(keys):
            table, marks = np.zeros(size, np.uint8), _marks(keys, seed)
            for key, slot in reversed(rounds):
                table[slot] = marks[key] ^ np.bitwise_xor.reduce(table[slots[key]], axis=1)
            return seed, segment, segments, table.tobytes()
    raise ValueError("no seed places these keys; are they distinct?")


def may_hold(filter_: tuple[int, int, int, bytes], keys: np.ndarray) -> np.ndarray:
    """False for keys that the filter does not hold; true for those it does and one in 256 others."""
    seed, segment, segments, table = filter_
    found = np.frombuffer(table, np.uint8)[_slots(keys, seed, segment, segments)]
    return np.bitwise_xor.reduce(found, axis=1) == _marks(keys, seed)


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    return np.array([int(d[:16], 16) for d in digests.to_pylist()], np.uint64)


def _build(table: pa.Table) -> pa.Table:
    seed, segment, segments, cells = fuse_filter(np.unique(_keys(table["digest"])))
    columns = [table["shard"][:1], pa.array([seed]), pa.array([segment]), pa.array([segments]), pa.array([cells], pa.binary())]
    return pa.table(columns, ["shard", "seed", "segment", "segments", "cells"])


def _screen(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    """The incoming groups whose digest the shard's filter cannot rule out."""
    incoming = incoming.select(["digest", "last", "copies"])
    if not filters.num_rows or not incoming.num_rows:
        return incoming.slice(0, 0)
    row = filters.to_pylist()[0]
    held = may_hold((row["seed"], row["segment"], row["segments"], row["cells"]), _keys(incoming["digest"]))
    return incoming.filter(pa.array(held))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        data = memoryview(LOWER[data])
        found = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "tag", "stored")), pa.array(found, pa.string())], ["doc_id", "tag", "stored", "digest"])


def digest_groups(rows: DataFrame) -> DataFrame:
    """(stored, digest, last, copies, shard): the distinct digests of stored and of incoming ``rows``, in shards of bounded size."""
    shards = rows.count() // SHARD_DIGESTS + 1
    groups = rows.groupBy("stored", "digest").agg(F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("copies"))
    return groups.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int"))


def duplicate_groups(incoming: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of both frames (doc_id, text).

    Texts are equal when they are identical after lower-casing A to Z; null counts as empty. Of equal texts
    the one with the largest doc_id stays. Other columns are ignored. Rows with a null doc_id are
    counted in their group and stay only if it has no other. Two texts of one SHA-256 digest stop the job.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    columns = [F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("tag"), text.alias("text")]
    texts = incoming.select(*columns, F.lit(False).alias("stored"))
    if stored is not None:
        texts = texts.union(stored.select(*columns, F.lit(True).alias("stored")))
    rows = settled(spread_input(texts).mapInArrow(_digests, "doc_id long, tag long, stored boolean, digest string"))
    groups = settled(digest_groups(rows))
    snapshot, batch = groups.filter("stored"), groups.filter("not stored")
    filters = snapshot.groupBy("shard").applyInArrow(_build, "shard int, seed long, segment long, segments long, cells binary")
    suspects = batch.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(_screen, "digest string, last long, copies long")
    both = suspects.alias("new").join(snapshot.alias("old"), "digest")
    both = settled(both.select("digest", F.greatest("new.last", "old.last").alias("keep_id"), F.expr("new.copies + old.copies").alias("group_size")))
    within = groups.filter("copies > 1").join(both, "digest", "left_anti").select("digest", "last", "copies")
    repeated = both.union(within)
    repeated = small_side(settled(repeated), F.lit(8))

    # Equal texts are combined before they are shuffled, so a large group of copies stays cheap.
    members = small_side(settled(rows.join(repeated, "digest").select("doc_id", "tag", "digest")), F.lit(8))
    same_row = texts["doc_id"].eqNullSafe(members["doc_id"]) & (texts["tag"] == members["tag"])
    bytes_of = (
        texts.join(members, same_row)
        .groupBy("digest", F.translate("text", LETTERS, LETTERS.lower()).alias("text"))
        .agg(F.lit(1).alias("one"))
        .groupBy("digest")
        .agg(F.count("one").alias("texts"))
    )
    clash = F.raise_error(F.lit("different texts have one SHA-256 digest"))
    checked = repeated.join(bytes_of, "digest").select(
        "digest", "keep_id", F.when(F.col("texts") > 1, clash.cast("bigint")).otherwise(F.col("group_size")).alias("group_size")
    )
    # Settled, the groups are shuffled apart from their aggregate, so that Spark can split a digest with very many rows.
    return rows.join(small_side(settled(checked), F.lit(8)), "digest", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies among all documents, the lower half of the doc_id range being the stored ones and the rest a new batch."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    middle = docs.agg(((F.min("doc_id") + F.max("doc_id")) / 2).cast("bigint")).first()[0]
    old = F.coalesce(F.col("doc_id") <= F.lit(middle).cast("bigint"), F.lit(False))
    return duplicate_groups(docs.filter(~old), docs.filter(old))
