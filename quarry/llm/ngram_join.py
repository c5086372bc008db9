"""Similarity join of documents on their word shingles, exact at any threshold.

Two documents link when the Jaccard similarity of their shingle sets reaches the threshold. A
pair of such sets differs in few shingles, so when both sets are dealt into a few more buckets than that,
one bucket at least is equal in both. Its content is the pair's meeting point. Sizes are cut
into bands, each with its own number of buckets, and a set joins the band below when a smaller
partner may lie there.

Passages that many documents share would let unrelated documents meet. Their shingles are left out of
the buckets, which is safe: leaving out the same shingles on both sides never adds a difference. Sets
that have too little left then meet by their whole content as well.

Most points belong to one document only, and there are about as many as words. So they are never stored: they travel once,
packed by range, and only the links found there are kept. Near copies share most of their points and would be linked again in
every range. So documents first meet at their few smallest points, and go on to the ranges under the name of the group found there.

Documents that meet form clusters. A cluster is compared in tiles of bounded size: hashed
bitmaps bound the overlap of two sets from above, and the pairs left are settled by
intersecting the sorted shingle arrays. Once a document is known to belong to a component
it is not compared again, so a large group of near copies costs one pass and not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.graph import connected_components, settled, small_side
from quarry.llm.words import NOISE, hash_words, mix, packed, ragged, shingle_sets, slices, unpacked
from quarry.operators.skew import spread_input
from quarry.sources.tables import table_path

# Shingles of one block of a cluster; a tile holds two blocks at most.
BLOCK_SHINGLES = 1_000_000
BITMAP_WORDS = 32
# Shingles left out of the buckets at most, and in how many documents of one slice they occur at least.
COMMON_SHINGLES, COMMON_DOCUMENTS = 500_000, 3
# Shingles for each range of meeting points, which bounds what a Python worker holds; a shingle has about 0.7 points.
RANGE_SHINGLES = 3_000_000
# Bits of a meeting point that are compared. Documents that meet by accident are compared in vain, no more.
POINT_BITS = 56
# Smallest points of each document that are compared first. Near copies nearly always share one of them.
FIRST_POINTS = 4


@cache
def _bands(percent: int) -> np.ndarray:
    """Lower bounds of the size bands, each 100 / percent times the one before."""
    edges = [1]
    while edges[-1] < 2**40:
        edges.append(max(edges[-1] + 1, edges[-1] * 100 // percent + 1))
    return np.array(edges)


def _points(held: np.ndarray, band: int, buckets: int, most: int) -> tuple[np.ndarray, bool]:
    """Content hashes of the buckets of ``held``, and whether equal sets might have no bucket in common but empty ones."""
    at = ((held >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))[: len(at)]
    number, content = at[first], np.add.reduceat(held, first) if len(first) else held
    return mix(content + mix(number + np.uint64((band + 1) << 40))), buckets - len(first) >= buckets - most


def _meeting_points(found: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Where the set meets others, in its own band and in the one below if a partner may lie there."""
    edges, size, out = _bands(percent), len(found), []
    own = int(np.searchsorted(edges, size, "right")) - 1
    rare = found[common[np.minimum(np.searchsorted(common, found), len(common) - 1)] != found] if len(common) else found
    for band in (own, own - 1):
        if band < 0 or (band < own and size * percent > (edges[own] - 1) * 100):
            continue
        most = (int(edges[band + 1]) - 1) * (100 - percent) // percent  # shingles in which a pair may differ
        buckets = most + 2 + most // 8 if most else 1  # more than needed, as some are empty
        points, unsure = _points(rare, band, buckets, most)
        out.append(points)
        if unsure:
            points, unsure = _points(found, band, buckets, most)
            out.append(mix(points))
        if unsure:  # small sets in few buckets; the empty ones are points too
            at = ((found >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            out.append(mix(mix(np.setdiff1d(np.arange(buckets, dtype=np.uint64), at) + np.uint64((band + 1) << 40))))
    return np.concatenate(out)


def _often(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Shingles that several different documents of a slice hold."""
    for batch in slices(batches):
        sets = {(len(s), int(s.sum(dtype=np.uint64))): s for s in shingle_sets(hash_words(batch.column("text"), lower=True), n)}
        shingles, documents = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets.values()]), return_counts=True)
        kept = documents >= COMMON_DOCUMENTS
        yield pa.RecordBatch.from_arrays([pa.array(shingles[kept].view(np.int64)), pa.array(documents[kept])], ["shingle", "n"])


def _common_shingles(docs: DataFrame, n: int) -> np.ndarray:
    """The most common shingles, in order; a bounded number, and any choice gives the same links."""
    often = docs.mapInArrow(lambda batches: _often(batches, n), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    chosen = often.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).select("shingle").toArrow()
    return np.sort(chosen.column("shingle").to_numpy().view(np.uint64))


def _sizes(batches: Iterator[pa.RecordBatch], n: int, percent: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and smallest meeting points of each document's shingle set."""
    for batch in slices(batches):
        sets = shingle_sets(hash_words(batch.column("text"), lower=True), n)
        prints = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
        first = [np.unique(_meeting_points(s, common, percent))[:FIRST_POINTS].view(np.int64) if len(s) else [] for s in sets]
        columns = [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(mix(prints).view(np.int64))]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(first, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "fingerprint", "first"])


def _first_groups(sizes: DataFrame) -> DataFrame:
    """(doc_id, lead) for documents that their smallest points join to a smaller doc_id, the smallest of their group."""
    points = sizes.filter("doc_id is not null").select("doc_id", F.explode("first").alias("point"))
    shared = points.groupBy("point").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")).filter("lead < last")
    links = points.join(small_side(settled(shared.select("point", "lead"))), "point").select(F.col("doc_id").alias("src"), F.col("lead").alias("dst"))
    return settled(connected_components(links).filter("node != component").toDF("doc_id", "lead"))


def _sent_points(batches: Iterator[pa.RecordBatch], n: int, percent: int, common: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """The meeting points of each slice's documents, packed in one row for each range of points."""
    for batch in slices(batches):
        batch = batch.filter(batch.column("doc_id").is_valid())  # rows without an id link with nothing
        ids = batch.column("doc_id").to_numpy()
        sets = shingle_sets(hash_words(batch.column("text"), lower=True), n)
        first: dict[tuple[int, int], int] = {}
        copy_of = np.array([first.setdefault((len(s), int(s.sum(dtype=np.uint64))), i) for i, s in enumerate(sets)], np.int64)
        points = [_meeting_points(s, common, percent) if len(s) and copy_of[i] == i else s[:0] for i, s in enumerate(sets)]
        row = np.repeat(np.arange(len(sets)), [len(p) for p in points])
        point = np.concatenate([np.zeros(0, np.uint64), *points])
        # A point that several rows of this slice share is sent once; the other rows meet its sender at a point of their own.
        order = np.lexsort((row, point))
        row, point = row[order], point[order]
        new = np.concatenate(([True], point[1:] != point[:-1]))[: len(point)]
        sender = row[np.flatnonzero(new)][np.cumsum(new) - 1] if len(row) else row
        copies = np.flatnonzero([len(s) > 0 and copy_of[i] != i for i, s in enumerate(sets)])
        links = np.unique(np.concatenate((np.stack((row[~new], sender[~new]), 1), np.stack((copies, copy_of[copies]), 1))), axis=0)
        links = links[ids[links[:, 0]] != ids[links[:, 1]]]
        linked = ids[links].view(np.uint64)
        between = mix(mix(linked[:, 0]) + linked[:, 1])
        point = np.concatenate((point[new], between, between)) >> np.uint64(64 - POINT_BITS)
        doc = np.concatenate((ids[row[new]], ids[links[:, 0]], ids[links[:, 1]]))
        order = np.argsort(point)
        point, doc = point[order], doc[order]
        there, start = np.unique(((point >> np.uint64(POINT_BITS - 32)) * np.uint64(parts)) >> np.uint64(32), return_index=True)
        cuts = list(zip(start.tolist(), [*start[1:].tolist(), len(point)], strict=False))[: len(there)]
        steps = [packed(np.diff(point[a:b], prepend=np.uint64(0)), NOISE) for a, b in cuts]
        columns = [pa.array(there, pa.int32()), pa.array(steps, pa.binary()), pa.array([packed(doc[a:b]) for a, b in cuts], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["part", "points", "docs"])


def _met(table: pa.Table) -> pa.Table:
    """Links from the documents at each point of one range to the smallest doc_id there."""
    points = np.concatenate([np.cumsum(unpacked(p.as_py(), NOISE).view(np.uint64)) for p in table.column("points")])
    docs = np.concatenate([unpacked(d.as_py()) for d in table.column("docs")])
    order = np.lexsort((docs, points))
    points, docs = points[order], docs[order]
    new = np.concatenate(([True], points[1:] != points[:-1]))
    hub = docs[np.flatnonzero(new)][np.cumsum(new) - 1]
    links = np.unique(np.stack((docs, hub), 1)[docs != hub], axis=0)
    return pa.table({"src": links[:, 0], "dst": links[:, 1]})


def overlaps(one: np.ndarray, flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How many values of each sorted array ``flat[start:start + size]`` the sorted array ``one`` holds."""
    values = flat[ragged(start, size)]
    at = np.minimum(np.searchsorted(one, values), len(one) - 1)
    return np.add.reduceat(one[at] == values, np.cumsum(size) - size, dtype=np.int64)


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (i, j) of non-empty sorted sets that join each component of similar sets into a tree."""
    size = np.array([len(s) for s in sets])
    flat, start = np.concatenate(sets), np.cumsum(size) - size
    maps = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
    bit = (flat >> np.uint64(8)) % np.uint64(64 * BITMAP_WORDS)
    np.bitwise_or.at(maps, (np.repeat(np.arange(len(sets)), size), (bit >> np.uint64(6)).astype(int)), np.uint64(1) << (bit & np.uint64(63)))
    links, left, queue = [], np.arange(len(sets)), []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        at = queue.pop()
        near = left[(size[left] * 100 >= size[at] * percent) & (size[at] * 100 >= size[left] * percent)]
        # A bit set in only one of two maps stands for a shingle, at least, that the other set lacks.
        most = np.minimum(
            size[at] - np.bitwise_count(maps[at] & ~maps[near]).sum(1, dtype=np.int64),
            size[near] - np.bitwise_count(maps[near] & ~maps[at]).sum(1, dtype=np.int64),
        )
        enough = lambda shared, these: (100 + percent) * shared >= percent * (size[at] + size[these])
        near = near[enough(most, near)]
        if len(near):
            near = near[enough(overlaps(sets[at], flat, start[near], size[near]), near)]
            links += [(int(at), int(x)) for x in near]
            queue += near.tolist()
            left = np.setdiff1d(left, near, assume_unique=True)
    return links


def _tile_links(table: pa.Table, n: int, percent: int) -> pa.Table:
    table = table.combine_chunks()
    ids = table.column("doc_id").to_numpy()
    sets = []
    for batch in slices(iter(table.to_batches())):
        sets += shingle_sets(hash_words(batch.column("text"), lower=True), n)
    links = np.array(linked_pairs(sets, percent), np.int64).reshape(-1, 2)
    return pa.table({"src": ids[links[:, 0]], "dst": ids[links[:, 1]]}, pa.schema([("src", pa.int64()), ("dst", pa.int64())]))


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text; other columns are ignored).

    Texts are compared with A to Z lower-cased. ``component_id`` is the smallest doc_id that links
    of similarity ``percent`` / 100 or more reach, the document's own included. Null, empty and
    blank texts have no shingles and stay alone. Rows with a null doc_id have a null component;
    rows that repeat a doc_id count as one document. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spread = spread_input(docs)
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(spread, shingle_words))
    measured = settled(
        spread.mapInArrow(
            lambda batches: _sizes(batches, shingle_words, percent, common.value),
            "doc_id long, n_shingles long, fingerprint long, first array<long>",
        )
    )
    sizes, groups = measured.drop("first"), _first_groups(measured)
    parts = 1 + (sizes.agg(F.sum("n_shingles")).first()[0] or 0) // RANGE_SHINGLES
    named = spread.join(small_side(groups), "doc_id", "left").select(F.coalesce("lead", "doc_id").alias("doc_id"), "text")
    sent = named.mapInArrow(
        lambda batches: _sent_points(batches, shingle_words, percent, common.value, parts), "part int, points binary, docs binary"
    )
    edges = sent.groupBy("part").applyInArrow(_met, "src long, dst long")
    clusters = connected_components(edges.union(groups))

    # Of equal sets in a cluster, the smallest doc_id stands for all.
    members = settled(sizes.join(clusters.withColumnRenamed("node", "doc_id"), "doc_id"))
    same = ["component", "fingerprint", "n_shingles"]
    chosen = settled(members.groupBy(*same).agg(F.min("doc_id").alias("rep")))
    blocks = chosen.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count(F.lit(1)).alias("sets")
    )
    own = F.pmod(F.xxhash64("rep"), F.col("blocks"))
    tiles = F.expr(
        "if(blocks = 1, array(0L), transform(filter(sequence(0, blocks - 1), x -> x != own),"
        " x -> least(x, own) * cast(blocks as long) + greatest(x, own)))"
    )
    placed = (
        chosen.join(blocks.filter("sets > 1"), "component")
        .withColumn("own", own)
        .select(F.col("rep").alias("doc_id"), "component", F.explode(tiles).alias("tile"))
    )
    links = (
        docs.join(small_side(settled(placed)), "doc_id")
        .groupBy("component", "tile")
        .applyInArrow(lambda table: _tile_links(table.select(["doc_id", "text"]), shingle_words, percent), "src long, dst long")
    )
    roots = connected_components(links).withColumnRenamed("node", "rep").withColumnRenamed("component", "root")
    found = (
        members.join(chosen, same)
        .join(roots, "rep", "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("root", "rep")).alias("root"))
    )
    return sizes.join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return similar_documents(spark.read.parquet(table_path(data_dir, "documents")), shingle_words=3, percent=90)
