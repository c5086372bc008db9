"""Packing tokenised documents, in their order, into training sequences of one length.

Documents form one stream of tokens, each ended by a separator id. The stream is cut into
windows where it hurts least: dynamic programming weighs the padding a cut causes against
the harm of cutting inside a document, at the end of a sentence or within one. The best
predecessor of a cut is the least value in a window that slides along, kept in a monotone queue, so the
search is linear in the number of places.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.pieces import UnitEncoder
from quarry.llm.words import slices
from quarry.sources.tables import table_path

# Harm of a cut after a sentence and within one, as the share of a sequence that one would pad to avoid it.
SENTENCE_CUT, INNER_CUT = 1 / 1024, 1 / 128
SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
)


@cache
def _may_part() -> np.ndarray:
    """Byte pairs between which the tokenizer always parts: ASCII letters, digits and marks meet there."""
    letter, digit, mark, quote, other = range(5)
    kind = np.full(256, other)
    kind[33:127] = mark
    for a, b, of in ((48, 57, digit), (65, 90, letter), (97, 122, letter), (39, 39, quote)):
        kind[a : b + 1] = of
    parts = np.zeros((5, 5), bool)
    parts[letter, [digit, mark, quote]] = True
    parts[digit, [letter, digit, mark, quote]] = True
    parts[mark, [letter, digit]] = True
    parts[quote, digit] = True
    return parts[kind[:, None], kind]


def _word_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs without white space, cut again where letters, digits and marks meet."""
    solid = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    cut[1:-1] |= _may_part()[data[:-1], data[1:]]
    before = np.concatenate(([False], solid[:-1]))[: len(data)]
    after = np.concatenate((solid[1:], [False]))[: len(data)]
    start = np.flatnonzero(solid & (~before | cut[:-1]))
    return start, np.flatnonzero(solid & (~after | cut[1:])) + 1, np.searchsorted(start, offsets)


@cache
def _encoder(model: bytes) -> tuple[UnitEncoder, np.ndarray]:
    """The tokenizer, and its ids that end a sentence."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(model)
    encode = lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    ends = [x[-1] for x in encode([".", "!", "?", "...", '."', ".)"]) if len(x) == 1]
    special = tuple(t.content.encode() for t in tokenizer.get_added_tokens_decoder().values())
    return UnitEncoder(encode, _word_units, special, lower=True), np.array(ends)


def best_cuts(places: np.ndarray, harm: np.ndarray, size: int) -> list[int]:
    """Places, ascending from 0, at which to cut so that padding and harm are least; no window exceeds ``size``.

    Neighbouring places are at most ``size`` apart. The last place is always a cut.
    """
    at, hurt = places.tolist(), harm.tolist()
    back, queue = [0] * len(at), deque([(0, 0)])  # (cost so far + place, index), both ascending
    for j in range(1, len(at)):
        place = at[j]
        while at[queue[0][1]] < place - size:
            queue.popleft()
        value, back[j] = queue[0]
        value += hurt[j] + size  # cost + place: the window's padding is size - (place - its start)
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [at[-1]], len(at) - 1
    while j:
        j = back[j]
        cuts.append(at[j])
    return cuts[::-1]


def _places(ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, at least eight times in a sequence, and the harm of each cut."""
    stride = max(1, size // 8)
    sentence = np.flatnonzero(np.isin(ids, sentence_ends)) + 1
    sure = np.union1d(np.concatenate(([0, len(ids)], doc_ends)), sentence)
    gaps = np.diff(sure)
    steps = (gaps - 1) // stride
    inner = np.repeat(sure[:-1], steps) + stride * (np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps) + 1)
    places = np.union1d(sure, inner)
    harm = np.where(np.isin(places, sentence), SENTENCE_CUT * size, INNER_CUT * size)
    harm[np.isin(places, doc_ends)] = 0
    return places, harm


def _packed(batches: Iterator[pa.RecordBatch], model: bytes, size: int, separator: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder, sentence_ends = _encoder(model)
    sequence = TaskContext.get().partitionId() << 40
    # The stream not yet cut, and for each of its documents: id, tokens in all, tokens that went before.
    ids, names = np.zeros(0, np.int32), pa.array([], pa.int64())
    total = gone = np.zeros(0, np.int64)

    def cut(cuts: np.ndarray) -> pa.RecordBatch:
        nonlocal sequence
        first = np.cumsum(total - gone) - (total - gone)
        start = np.union1d(cuts[:-1], first[first < cuts[-1]])
        length = np.diff(np.append(start, cuts[-1]))
        doc = np.searchsorted(first, start, "right") - 1
        window = np.searchsorted(cuts, start, "right") - 1
        bounds = np.append(start, cuts[-1])
        stream = ids[: cuts[-1]]
        columns = [
            names.take(pa.array(doc)),
            start - first[doc] + gone[doc],
            length,
            np.array([zlib.crc32(stream[a:b].astype("<u4").tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], np.int64),
            total[doc],
            sequence + window,
            start - cuts[window],
            pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(stream)) if with_ids else pa.nulls(len(start), pa.list_(pa.int32())),
        ]
        sequence += len(cuts) - 1
        return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], [c.split()[0] for c in SCHEMA.split(", ")])

    for batch in slices(batches):
        new, first = encoder(batch.column("text"))
        ids = np.concatenate((ids, np.insert(new, first[1:], separator)))
        names = pa.concat_arrays([names, batch.column("doc_id")])
        total, gone = np.concatenate((total, np.diff(first) + 1)), np.concatenate((gone, np.zeros(batch.num_rows, np.int64)))
        ends = np.cumsum(total - gone)
        cuts = np.array(best_cuts(*_places(ids, ends, sentence_ends, size), size))[:-1]  # the last window waits for more
        if len(cuts) < 2:
            continue
        yield cut(cuts)
        ids, left = ids[cuts[-1] :], int(np.searchsorted(ends, cuts[-1], "right"))
        names, total, gone = names.slice(left), total[left:], gone[left:].copy()
        if len(total):
            gone[0] = total[0] - (ends[left] - cuts[-1])
    if len(ids):
        # The rest goes into windows whose lengths are powers of two, which need no padding.
        parts = [size] * (len(ids) // size) + [1 << b for b in range(size.bit_length(), -1, -1) if (len(ids) % size) >> b & 1]
        yield cut(np.cumsum([0, *parts]))


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 4096, separator: int = 2, with_ids: bool = True, order: str = "doc_id") -> DataFrame:
    """Pack ``docs`` (doc_id, text and the column ``order``; others are ignored) in ascending ``order``, nulls first.

    Each task packs one range of that column, and ``sequence_id`` ascends over all of them.
    One row for each piece of a document: its first token's number in the document (``start``), its ``length``,
    the CRC-32 of its ids as unsigned little-endian 32-bit numbers, the document's token count with the
    separator, and its place: ``sequence_id`` and ``offset``. With ``with_ids`` the ids themselves follow.
    Null and empty texts are a separator alone. Sequences are padded to ``size`` by the reader,
    except those whose length is a power of two.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col(order).alias("_order"))
    ranges = max(texts.rdd.getNumPartitions(), docs.sparkSession.sparkContext.defaultParallelism)
    texts = texts.repartitionByRange(ranges, "_order").sortWithinPartitions("_order").select("doc_id", "text")
    packed = texts.mapInArrow(lambda b: _packed(b, model.value, size, separator, with_ids), SCHEMA)
    return packed if with_ids else packed.drop("ids")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each part of each document lies in sequences of 4,096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pack_documents(docs, os.path.join(folder, "word_bpe_49k.json"), with_ids=False)
