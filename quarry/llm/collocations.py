"""Collocations: phrases of two to four words that occur together far more often than their parts do apart.

All phrases are counted, one length after the other. Words are ranked by frequency, and two neighbours are a cell of
a matrix over the ranks, cut into square tiles. Frequent words meet in few tiles, which a task counts in dense
arrays; the cells of the other tiles are sorted and counted as coordinates. Spark adds up what the tasks found.
Frequent pairs are then ranked and take the place of the words: two that overlap make a triple, and so on. A phrase
can only be frequent if both of its overlapping parts are, so the rest is left out early.

The ranks that go to every task are limited in number. Less frequent units keep their 64-bit hash instead, and a bit filter
of fixed size tells them from rare ones; one passed by mistake costs a row, never a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.graph import settled
from quarry.llm.words import LOWER, hash_ranges, mix, ragged, runs, slices, text_bytes
from quarry.operators.skew import spread_input
from quarry.sources.tables import table_path

LEAST_COUNT = 30
LONGEST = 4
TOP = 2_000
# A phrase gives way to a longer one that holds it and has this share of its occurrences.
ABSORBED_PERCENT = 80
NO_LANG = "und"

# Units of one length that have a rank, and with it 16 bytes in every task.
RANK_BITS = 20
RANKED = 1 << RANK_BITS
# Bits of the filter for the frequent units beyond those.
FILTER_BITS = 27
# Side of a tile in bits, and tiles on a side of the square that may be counted densely.
TILE_BITS, DENSE_TILES = 10, 8
# Bytes of text whose neighbours are counted together.
COUNTED_BYTES = 6_000_000

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_BREAK
_WORD[[0x20, 0x09]] = False


def joint_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The key of two overlapping units as one."""
    return mix(mix(left) + right)


@dataclass
class Level:
    """The frequent units of one length: keys in order with their ranks, keys by rank, and a filter for those without a rank."""

    keys: np.ndarray
    ranks: np.ndarray
    by_rank: np.ndarray
    others: np.ndarray | None

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each key, or -1, and whether it may be frequent."""
        if not len(self.keys):
            return np.full(len(keys), -1), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        ranks = np.where(self.keys[at] == keys, self.ranks[at], -1)
        frequent = ranks >= 0
        if self.others is not None:
            bit = keys >> np.uint64(64 - FILTER_BITS)
            frequent |= (self.others[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return ranks, frequent


@dataclass
class Pieces:
    """Words of a batch: their bytes, keys that differ by language, and whether the next word follows in the same piece."""

    data: np.ndarray
    start: np.ndarray
    size: np.ndarray
    row: np.ndarray
    lang_keys: np.ndarray
    keys: np.ndarray
    goes_on: np.ndarray


def pieces(batch: pa.RecordBatch) -> Pieces:
    data, offsets = text_bytes(batch.column("text"))
    data = LOWER[data]
    start, end, first = runs(_WORD[data], offsets)
    row = np.repeat(np.arange(batch.num_rows), np.diff(first))
    lang, ends = text_bytes(batch.column("lang"))
    lang_keys = hash_ranges(lang, ends[:-1], ends[1:])
    breaks = np.cumsum(_BREAK[data], dtype=np.int32)[start]
    goes_on = np.zeros(len(start), bool)
    goes_on[:-1] = (breaks[1:] == breaks[:-1]) & (row[1:] == row[:-1])
    return Pieces(data, start, end - start, row, lang_keys, joint_keys(lang_keys[row], hash_ranges(data, start, end)), goes_on)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each word, and of all words of a language under a null word."""
    for batch in slices(batches, size=COUNTED_BYTES):
        found = pieces(batch)
        keys, at, counts = np.unique(found.keys, return_index=True, return_counts=True)
        size = found.size[at]
        ends = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
        text = np.ascontiguousarray(found.data[ragged(found.start[at], size)])
        words = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(text))
        langs = batch.column("lang")
        names = ["key", "lang", "phrase", "n"]
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), langs.take(pa.array(found.row[at])), words, pa.array(counts)], names)
        _, where, back = np.unique(found.lang_keys, return_index=True, return_inverse=True)
        totals = np.bincount(back[found.row], minlength=len(where)).astype(np.int64)
        zeros, none = pa.array(np.zeros(len(where), np.int64)), pa.nulls(len(where), pa.string())
        yield pa.RecordBatch.from_arrays([zeros, langs.take(pa.array(where)), none, pa.array(totals)], names)


def cell_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of ranks, as one number each, with counts: tiles that are full enough in dense arrays, all other cells sorted."""
    side = 1 << TILE_BITS
    tile = np.where(np.maximum(left, right) < DENSE_TILES * side, (left >> TILE_BITS) * DENSE_TILES + (right >> TILE_BITS), DENSE_TILES**2)
    dense = np.bincount(tile, minlength=DENSE_TILES**2 + 1) >= side * side // 8
    dense[-1] = False
    cells, counts = [], []
    for t in np.flatnonzero(dense):
        inside = tile == t
        table = np.bincount((left[inside] & (side - 1)) << TILE_BITS | (right[inside] & (side - 1)), minlength=side * side)
        found = np.flatnonzero(table)
        row, column = (t // DENSE_TILES << TILE_BITS) + (found >> TILE_BITS), (t % DENSE_TILES << TILE_BITS) + (found & (side - 1))
        cells.append(row << RANK_BITS | column)
        counts.append(table[found])
    sparse = ~dense[tile]
    found, n = np.unique(left[sparse] << RANK_BITS | right[sparse], return_counts=True)
    return np.concatenate((*cells, found)), np.concatenate((*counts, n))


def neighbours(found: Pieces, levels: list[Level]) -> pa.RecordBatch:
    """All overlapping neighbours (left, right, n) among the frequent units of the last level.

    ``left`` holds both ranks, and ``right`` is null, if both units have one; else they are the units' keys.
    """
    keys, follows = found.keys, found.goes_on
    for i, level in enumerate(levels):
        ranks, frequent = level.find(keys)
        at = np.flatnonzero(follows[:-1] & frequent[:-1] & frequent[1:])
        if i < len(levels) - 1:
            # A longer unit stands where its first word does; only one that begins a word later overlaps it.
            place = at if i == 0 else place[at]
            keys = joint_keys(keys[at], keys[at + 1])
            follows = np.zeros(len(at), bool)
            follows[:-1] = np.diff(place) == 1
    left, right = ranks[at], ranks[at + 1]
    ranked = (left >= 0) & (right >= 0)
    cells, n = cell_counts(left[ranked], right[ranked])
    x, y = keys[at[~ranked]], keys[at[~ranked] + 1]
    order = np.lexsort((y, x))
    x, y = x[order], y[order]
    new = np.flatnonzero(np.concatenate((np.ones(min(1, len(x)), bool), (x[1:] != x[:-1]) | (y[1:] != y[:-1]))))
    left, right = np.concatenate((cells, x[new].view(np.int64))), np.concatenate((np.zeros(len(cells), np.int64), y[new].view(np.int64)))
    n = np.concatenate((n, np.diff(np.append(new, len(x)))))
    return pa.RecordBatch.from_arrays([pa.array(left), pa.array(right, mask=np.arange(len(right)) < len(cells)), pa.array(n)], ["left", "right", "n"])


def ranked(units: DataFrame) -> Level:
    """Rank the most frequent of ``units`` (key, n); put the others into a filter."""
    top = units.select("key", "n").orderBy(F.col("n").desc(), "key").limit(RANKED).toArrow()
    signed = top.column("key").to_numpy()
    by_rank = signed.view(np.uint64)
    order = np.argsort(by_rank)
    others = None
    if len(by_rank) == RANKED:
        last, key = int(top.column("n")[-1].as_py()), int(signed[-1])
        others = _filter(units.filter((F.col("n") < last) | ((F.col("n") == last) & (F.col("key") > key))))
    return Level(by_rank[order], order, by_rank, others)


def _filter(units: DataFrame) -> np.ndarray:
    """One bit for the first bits of each key; the driver gets 2 ** FILTER_BITS bits, whatever the number of units."""
    low = min(16, FILTER_BITS)
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    groups = units.select(F.shiftright(bit, low).alias("part"), bit.bitwiseAND(F.lit((1 << low) - 1)).alias("bit")).distinct()
    groups = groups.groupBy("part").agg(F.collect_list("bit").alias("bits"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for bits in batch.column("bits"):
                held = np.zeros(1 << low, np.uint8)
                held[bits.values.to_numpy()] = 1
                rows.append(np.packbits(held, bitorder="little").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(rows, pa.binary())], ["part", "packed"])

    out = np.zeros((1 << (FILTER_BITS - low), (1 << low) // 8), np.uint8)
    for row in groups.mapInArrow(packed, "part long, packed binary").toLocalIterator():
        out[row.part] = np.frombuffer(row.packed, np.uint8)
    return out.ravel()


def _longer(docs: DataFrame, levels: list[Level], units: DataFrame) -> DataFrame:
    """Frequent phrases one word longer than ``units``, the frequent units of the last level."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=COUNTED_BYTES):
            yield neighbours(pieces(batch), shared.value)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_rank = shared.value[-1].by_rank
        for batch in batches:
            left, right = (batch.column(i).fill_null(0).to_numpy().view(np.uint64).copy() for i in range(2))
            cells = batch.column(1).is_null().to_numpy(zero_copy_only=False)
            both = left[cells].astype(np.int64)
            left[cells], right[cells] = by_rank[both >> RANK_BITS], by_rank[both & ((1 << RANK_BITS) - 1)]
            keys = [pa.array(k.view(np.int64)) for k in (joint_keys(left, right), left, right)]
            yield pa.RecordBatch.from_arrays([*keys, batch.column(2)], ["key", *batch.schema.names])

    counts = docs.mapInArrow(counted, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))
    frequent = settled(counts.filter(F.col("n") >= LEAST_COUNT).mapInArrow(keyed, "key long, left long, right long, n long"))
    first = units.select(F.col("key").alias("left"), "lang", F.col("phrase").alias("begin"))
    last = units.select(F.col("key").alias("right"), F.substring_index("phrase", " ", -1).alias("end"))
    named = frequent.join(first, "left").join(last, "right")
    return settled(named.select("key", "lang", F.concat_ws(" ", "begin", "end").alias("phrase"), "n"))


def frequent_phrases(docs: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Words by language (lang, n), and the frequent phrases (key, lang, phrase, n) of each length from 1 to LONGEST."""
    text, lang = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANG))
    docs = spread_input(docs.select(text.alias("text"), lang.alias("lang")))
    words = docs.mapInArrow(_word_counts, "key long, lang string, phrase string, n long").groupBy("key", "lang", "phrase").agg(F.sum("n").alias("n"))
    words = settled(words.filter((F.col("n") >= LEAST_COUNT) | F.col("phrase").isNull()))
    units, levels = [words.filter("phrase is not null")], []
    while len(units) < LONGEST:
        levels.append(ranked(units[-1]))
        units.append(_longer(docs, levels, units[-1]))
    return words.filter("phrase is null").select("lang", "n"), units


def collocations(docs: DataFrame) -> DataFrame:
    """The TOP phrases of each language of ``docs`` (text, lang): (lang, rank, phrase, a, l, r, n, score).

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of the cut that joins it least, ``n`` all words of the
    language. ``score`` is 2,000,000 a / (l + r), rounded down: a million if neither part occurs without the other.
    Ties go to the more frequent phrase, then to the first in byte order. A to Z are lower-cased; a null language
    counts as NO_LANG, a null text as empty. Without frequent phrases there are no rows.
    """
    totals, units = frequent_phrases(docs)
    known = units[0].select("lang", "phrase", "n")
    for longer in units[1:]:
        known = known.unionByName(longer.select("lang", "phrase", "n"))
    words = F.size(F.split("phrase", " "))
    phrases = known.filter(words > 1).withColumnRenamed("n", "a")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), words - 1)))
    cuts = cuts.withColumn("begin", F.expr("substring_index(phrase, ' ', k)")).withColumn("end", F.expr("substring(phrase, length(begin) + 2)"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("begin"), F.col("n").alias("l")), ["lang", "begin"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("end"), F.col("n").alias("r")), ["lang", "end"])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)").alias("score")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    part = "transform(sequence(1, size(w) - {0} + 1), i -> array_join(slice(w, i, {0}), ' '))"
    parts = F.concat(*[F.when(F.size("w") > m, F.expr(part.format(m))).otherwise(F.array().cast("array<string>")) for m in range(2, LONGEST)])
    longer = phrases.select("lang", "a", F.split("phrase", " ").alias("w")).select("lang", "a", F.explode(parts).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    absorbed = F.coalesce(F.col("within") * 100 >= F.col("a") * ABSORBED_PERCENT, F.lit(False))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(~absorbed).select("lang", "phrase", "a", "cut.*")

    # A language may hold most phrases: parts of it are cut to their best first.
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    spread = F.pmod(F.xxhash64("phrase"), F.lit(256))
    best = kept.withColumn("part", spread).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    best = best.filter(F.col("rank") <= TOP).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return best.filter(F.col("rank") <= TOP).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of all documents, by language."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")))
