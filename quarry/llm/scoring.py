"""Language-model scores of documents by stupid backoff over the word triples of a whole corpus.

A word after two others scores log(count of the triple / count of the pair before it). If the corpus lacks the triple, the
word scores 0.4 times its value after one word, and in the same way 0.4 times its own share. A document is never
measured by itself: when it belongs to the corpus, its own occurrences are taken off every count.

Documents are dealt to groups. A group asks for the counts of its distinct n-grams of all lengths at once, in one packed row for
each range of hashes. A range adds up what all groups hold and sends the totals back in the order of the question, so an n-gram
travels once for each group, and neither its hash nor its document has to travel back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import NOISE, Words, hash_words, ngrams, slices
from quarry.llm.words import packed as _packed
from quarry.llm.words import unpacked as _unpacked
from quarry.operators.skew import spread_input
from quarry.sources.tables import table_path

ORDER = 3
BACKOFF = 0.4
UNSEEN = 0.5  # the count of a word that the corpus lacks
# Words of a group of documents, and n-grams of a range of hashes, on average. They bound what a Python worker holds.
GROUP_WORDS = 700_000
RANGE_GRAMS = 3_000_000
# With ten billion n-grams, one that the corpus lacks is taken for another once in seven million times.
HASH_BITS = 56
# ``grams`` and ``counts`` are packed; a row without a group adds to the counts and gets no answer.
ASKED_DDL = "part int, docs int, grams binary, counts binary"
ANSWERS_DDL = "docs int, part int, counts binary"
SUMS_DDL = "doc_id long, n_words long, total double, alone long"


def _packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text compressed, with its length in bytes, as it moves to its group."""
    for batch in slices(batches):
        texts = [t.as_py().encode() if t.is_valid else b"" for t in batch.column("text")]
        packed = pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("docs"), batch.column("doc_id"), pa.array(map(len, texts), pa.int32()), packed], ["docs", "doc_id", "size", "text"])


def _texts(table: pa.Table) -> pa.Array:
    """The texts that ``_packed_texts`` compressed."""
    pairs = zip(table.column("text"), table.column("size").to_pylist(), strict=True)
    return pa.array([pa.decompress(t.as_py(), n, "zstd", asbytes=True) for t, n in pairs], pa.binary()).cast(pa.string())


def _grams(words: Words) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hashes of all single words, then all pairs, then all triples; and for each length the numbers of their last words."""
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)
    ends = [np.flatnonzero(place >= n) for n in range(ORDER)]
    return np.concatenate([ngrams(words.hashes, n + 1)[at - n] for n, at in enumerate(ends)]) >> np.uint64(64 - HASH_BITS), ends


def _asked(texts: pa.Array, group: int | None, parts: int, adds: bool) -> pa.RecordBatch:
    """The distinct n-grams of ``texts``, a row for each range; their counts are zero unless the texts belong to the corpus."""
    grams, counts = np.unique(_grams(hash_words(texts))[0], return_counts=True)
    counts = counts.astype(np.int64) * adds
    part = ((grams >> np.uint64(HASH_BITS - 32)) * np.uint64(parts)) >> np.uint64(32)
    there, first = np.unique(part, return_index=True)
    cuts = list(zip(first.tolist(), [*first[1:].tolist(), len(grams)], strict=True)) if len(there) else []
    # Sorted hashes are kept as steps, whose highest bytes are zero.
    steps = [_packed(np.diff(grams[a:b], prepend=np.uint64(0)), NOISE) for a, b in cuts]
    columns = [pa.array(there, pa.int32()), pa.array([group] * len(there), pa.int32()), pa.array(steps, pa.binary()), pa.array([_packed(counts[a:b]) for a, b in cuts], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["part", "docs", "grams", "counts"])


def _answers(table: pa.Table) -> pa.Table:
    """The totals of one range's n-grams, for each group in the order in which it asked."""
    groups = table.column("docs").to_pylist()
    grams = [np.cumsum(_unpacked(g.as_py(), NOISE).view(np.uint64)) for g in table.column("grams")]
    ends = np.cumsum([len(g) for g in grams])
    grams, counts = np.concatenate(grams), np.concatenate([_unpacked(c.as_py()) for c in table.column("counts")])
    order = np.argsort(grams)
    grams = grams[order]
    new = np.concatenate(([True], grams[1:] != grams[:-1]))
    sums = np.add.reduceat(counts[order], np.flatnonzero(new))
    counts[order] = sums[np.cumsum(new) - 1]
    rows = [(group, _packed(part)) for group, part in zip(groups, np.split(counts, ends[:-1]), strict=True) if group is not None]
    columns = [pa.array([r[0] for r in rows], pa.int32()), pa.array([table.column("part")[0].as_py()] * len(rows), pa.int32()), pa.array([r[1] for r in rows], pa.binary())]
    return pa.table(columns, ["docs", "part", "counts"])


def _sums(docs: pa.Table, answers: pa.Table, within: bool) -> pa.Table:
    """Each document's words, the sum of their logarithms, and how many were scored by themselves (``alone``), without the corpus size."""
    ids, row = np.unique(docs.column("doc_id").to_numpy(), return_inverse=True)
    words = hash_words(_texts(docs))
    doc = np.repeat(row, words.counts)
    grams, ends = _grams(words)
    _, gram = np.unique(grams, return_inverse=True)
    parts = answers.sort_by("part").column("counts")
    rest = np.concatenate([np.zeros(0, np.int64), *(_unpacked(c.as_py()) for c in parts)])[gram]
    if within:
        _, held, own = np.unique(gram * len(ids) + doc[np.concatenate(ends)], return_inverse=True, return_counts=True)
        rest -= own[held]
    shorter = np.zeros(0, np.int64)
    value, alone = np.zeros(len(doc)), np.ones(len(doc), bool)
    for n, at in enumerate(ends):
        counts = np.zeros(len(doc), np.int64)
        counts[at], rest = rest[: len(at)], rest[len(at) :]
        if n == 0:
            value = np.log(np.maximum(counts, UNSEEN))
        else:
            found, lost = at[counts[at] > 0], at[counts[at] == 0]
            value[found] = np.log(counts[found]) - np.log(shorter[found - 1])
            alone[found] = False
            value[lost] += np.log(BACKOFF)
        shorter = counts
    sums = [np.bincount(doc, weights, len(ids)) for weights in (None, value, alone)]
    return pa.table([pa.array(ids), *(pa.array(s.astype(k)) for s, k in zip(sums, (np.int64, float, np.int64), strict=True))], ["doc_id", "n_words", "total", "alone"])


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words in each batch."""
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays([pa.array([len(hash_words(batch.column("text")).hashes)])], ["n"])


def score_documents(docs: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """(doc_id, n_words, score) for each non-null doc_id of ``docs`` (doc_id, text; other columns are ignored).

    The score is the mean natural logarithm of a word's stupid-backoff value under the counts of ``corpus`` (text). If it is not
    given, each document is scored under the counts of all other ones. Words are runs of characters other than ASCII white
    space, taken as they are. Null and blank texts have no words and a null score. Rows that repeat a doc_id count as one document.
    """
    text = F.col("text").cast("string").alias("text")
    scored = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text).filter("doc_id is not null")
    counted = None if corpus is None else spread_input(corpus.select(text))
    n_scored, size = ((df.select("text").mapInArrow(_sizes, "n long").agg(F.sum("n")).first()[0] or 0) if df is not None else None for df in (scored, counted))
    size, within = (n_scored, True) if size is None else (size, False)
    groups = 1 + n_scored // GROUP_WORDS
    parts = 1 + ORDER * (n_scored + size * (not within)) // RANGE_GRAMS

    # All rows of a doc_id are in one group.
    group = F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int").alias("docs")
    dealt = scored.select(group, "doc_id", "text").mapInArrow(_packed_texts, "docs int, doc_id long, size int, text binary").groupBy("docs")

    def ask(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_asked(_texts(table), table.column("docs")[0].as_py(), parts, within)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield _asked(batch.column("text"), None, parts, True)

    asked = dealt.applyInArrow(ask, ASKED_DDL)
    if counted is not None:
        asked = asked.union(counted.mapInArrow(add, ASKED_DDL))
    answers = asked.groupBy("part").applyInArrow(_answers, ANSWERS_DDL).groupBy("docs")
    sums = dealt.cogroup(answers).applyInArrow(lambda left, right: _sums(left, right, within), SUMS_DDL)
    others = F.greatest(F.lit(size) - (F.col("n_words") if within else F.lit(0)), F.lit(1))
    score = (F.col("total") - F.col("alone") * F.log(others)) / F.col("n_words")
    return sums.select("doc_id", "n_words", F.when(F.col("n_words") > 0, score).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How expected the words of each document are, given the word triples of all other documents."""
    return score_documents(spark.read.parquet(table_path(data_dir, "documents")))
