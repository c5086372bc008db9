"""Removal of long passages that an earlier document already holds.

Every document is cut into blocks of half a window, side by side. A block is a useful anchor if its
words occur a second time anywhere, at any offset, so every rolling window of that length is
probed against the blocks. A repeated passage covers a whole block in each document that holds it;
from there the exact windows around anchors are compared, which extends each hit to the whole repeat.

Hashes travel in packed arrays, one row for each slice of the input and each range of hashes, and
not as a row for each word. Documents are told apart by doc_id and a hash of their text, so rows may share a doc_id;
rows that agree in both are alike and lose the same words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.graph import settled, small_side
from quarry.llm.words import Words, hash_words, ngrams, ragged, slices
from quarry.operators.skew import spread_input
from quarry.sources.tables import table_path

# Ranges into which hashes are dealt for each partition of the input, so a range stays small at any size.
RANGES_PER_PARTITION = 8


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def _packed(keys: np.ndarray, ranges: int, held: np.ndarray, columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    """Columns in the ascending order of their ``keys``, cut into one byte string for each of the ranges ``held``."""
    of = _range_of(keys, ranges)
    cuts = list(zip(np.searchsorted(of, held).tolist(), np.searchsorted(of, held, "right").tolist(), strict=True))
    return {name: pa.array([values[a:b].tobytes() for a, b in cuts], pa.binary()) for name, values in columns.items()}


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _starts(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and first word of every run of ``length`` words that lies in one document."""
    counts = np.maximum(words.counts - length + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), ragged(words.first[:-1], counts)


def _anchors(batches: Iterator[pa.RecordBatch], block: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """Hashes of all rolling windows of ``block`` words, and those of the blocks with their documents."""
    for batch in slices(batches):
        words = hash_words(batch.column("text"))
        doc, start = _starts(words, block)
        grams = ngrams(words.hashes, block)[start] if len(start) else np.zeros(0, np.uint64)
        probes, times = np.unique(grams, return_counts=True)
        probes = np.repeat(probes, np.minimum(times, 2))  # two tell as much as many
        number, over = np.divmod(start - words.first[doc], block)
        own = np.flatnonzero(over == 0)
        own = own[np.argsort(grams[own], kind="stable")]
        ids, tags = batch.column("doc_id").to_numpy(), batch.column("tag").to_numpy()
        blocks = {"blocks": grams[own].astype(np.uint32), "docs": ids[doc[own]], "tags": tags[doc[own]], "numbers": number[own].astype(np.int32)}
        held = np.unique(_range_of(probes, ranges))  # only these get a row, so rows grow with the words and not with the ranges
        rows = _packed(probes, ranges, held, {"probes": probes.astype(np.uint32)}) | _packed(grams[own], ranges, held, blocks)
        yield pa.RecordBatch.from_pydict({"range": pa.array(held.astype(np.int32))} | rows)


def _repeated_blocks(table: pa.Table) -> pa.Table:
    """The blocks whose words occur more than once; a false alarm costs a comparison and no more."""
    probes = np.sort(_joined(table, "probes", np.uint32))
    again = np.unique(probes[1:][probes[1:] == probes[:-1]])
    hit = np.isin(_joined(table, "blocks", np.uint32), again)
    columns = {"doc_id": ("docs", np.int64), "tag": ("tags", np.int64), "number": ("numbers", np.int32)}
    return pa.table({name: _joined(table, *of)[hit] for name, of in columns.items()})


def _windows(batches: Iterator[pa.RecordBatch], window: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows all of whose whole blocks are repeated, with their places."""
    block = window // 2
    for batch in slices(batches):
        words = hash_words(batch.column("text"))
        hit = np.zeros(len(words.hashes) // block + 2 * batch.num_rows + 2, bool)
        base = np.concatenate(([0], np.cumsum(words.counts // block + 2)))
        for i, numbers in enumerate(batch.column("numbers")):
            hit[base[i] + np.array(numbers.as_py())] = True
        doc, start = _starts(words, window)
        at = start - words.first[doc]
        first = base[doc] - (-at // block)  # the first block that begins inside the window
        kept = np.flatnonzero(hit[first] & (hit[first + 1] | (-at % block > window - 2 * block)))
        doc, start, at = doc[kept], start[kept], at[kept]
        grams = ngrams(words.hashes, window)[start] if len(start) else np.zeros(0, np.uint64)
        order = np.argsort(grams, kind="stable")
        ids, tags = batch.column("doc_id").to_numpy(), batch.column("tag").to_numpy()
        columns = {"hashes": grams[order], "docs": ids[doc[order]], "tags": tags[doc[order]], "places": at[order].astype(np.int32)}
        held = np.unique(_range_of(grams, ranges))
        yield pa.RecordBatch.from_pydict({"range": pa.array(held.astype(np.int32))} | _packed(grams[order], ranges, held, columns))


def _later_windows(table: pa.Table) -> pa.Table:
    """The windows that also start in a document with a smaller doc_id."""
    hashes, docs = _joined(table, "hashes", np.uint64), _joined(table, "docs", np.int64)
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    new = np.concatenate(([True], hashes[1:] != hashes[:-1]))[: len(hashes)]
    least = docs[np.flatnonzero(new)][np.cumsum(new) - 1] if len(docs) else docs
    later = docs > least
    tags, places = _joined(table, "tags", np.int64)[order], _joined(table, "places", np.int32)[order]
    return pa.table({"doc_id": docs[later], "tag": tags[later], "place": places[later]})


def _spans(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Merge the windows of each document into spans of words, as alternating starts and ends."""
    for batch in batches:
        spans = []
        for places in batch.column("places"):
            at = np.sort(np.array(places.as_py(), np.int64))
            gap = np.flatnonzero(np.diff(at) > window)
            spans.append(np.stack((at[np.append(0, gap + 1)], at[np.append(gap, len(at) - 1)] + window), 1).ravel())
        columns = [batch.column("doc_id"), batch.column("tag"), pa.array(spans, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tag", "spans"])


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, tag, spans): the words of each document covered by windows that also start in one with a smaller doc_id.

    ``docs`` has doc_id, which is not null, text and its hash ``tag``. Spans alternate between a first word and the word after the last.
    """
    ranges, document = RANGES_PER_PARTITION * max(1, docs.rdd.getNumPartitions()), ["doc_id", "tag"]
    kinds = "range int, probes binary, blocks binary, docs binary, tags binary, numbers binary"
    anchors = docs.mapInArrow(lambda b: _anchors(b, window // 2, ranges), kinds)
    blocks = anchors.groupBy("range").applyInArrow(_repeated_blocks, "doc_id long, tag long, number int")
    blocks = settled(blocks.groupBy(*document).agg(F.collect_list("number").alias("numbers")))
    around = docs.join(small_side(blocks, F.size("numbers")), document).select(*document, "text", "numbers")
    windows = around.mapInArrow(
        lambda b: _windows(b, window, ranges), "range int, hashes binary, docs binary, tags binary, places binary"
    )
    later = windows.groupBy("range").applyInArrow(_later_windows, "doc_id long, tag long, place int")
    places = later.groupBy(*document).agg(F.collect_list("place").alias("places"))
    return places.mapInArrow(lambda b: _spans(b, window), "doc_id long, tag long, spans array<long>")


def _trimmed(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            words = (text or "").encode().split()
            kept, at = [], 0
            for a, b in zip((spans or [])[::2], (spans or [])[1::2], strict=True):
                kept += words[at:a]
                at = b
            kept = b" ".join(kept + words[at:] if at else words)
            removed = sum((spans or [])[1::2]) - sum((spans or [])[::2])
            rows.append((len(words), removed, hashlib.sha256(kept).hexdigest(), kept.decode() if with_text else None))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256", "text"])


def remove_repeats(docs: DataFrame, window: int = 50, with_text: bool = True) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256, text) for each row of ``docs`` (doc_id, text; other columns are ignored).

    Words are runs of characters other than ASCII white space; the words kept are joined by one blank. A word goes
    if a window of ``window`` words that covers it also starts in a document with a smaller doc_id. Null
    texts have no words. Rows with a null doc_id are neither trimmed nor searched. Rows that share a doc_id are trimmed each by
    itself, and never for each other's sake.
    """
    text = F.col("text").cast("string")
    docs = spread_input(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("tag"), text.alias("text")))
    spans = small_side(settled(repeated_spans(docs.filter("doc_id is not null"), window)), F.size("spans"))
    trimmed = docs.join(spans, ["doc_id", "tag"], "left").select("doc_id", "text", "spans").mapInArrow(
        lambda b: _trimmed(b, with_text), "doc_id long, n_words long, n_removed long, kept_sha256 string, text string"
    )
    return trimmed if with_text else trimmed.drop("text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats 50 words or more of an earlier one, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(table_path(data_dir, "documents")), with_text=False)
