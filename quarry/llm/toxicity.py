"""Toxic texts, told by a factorization machine over hashed terms.

A linear model adds up what single words say. A factorization machine also learns what two words
say together, such as an insult beside the mention of a group, through a short vector for each term whose inner
products are the weights of all pairs. Terms are words and their beginnings, so that the inflected forms of
an insult share what is learnt.

Spark counts on a bounded sample of labelled texts which hashed terms go with toxicity and fits
the machine on those. The result has a fixed size, whatever the corpus, and goes to every
task; scoring takes one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.graph import settled
from quarry.llm.words import LOWER, hash_ranges, list_array, mix, runs, slices, text_bytes
from quarry.operators.skew import spread_input
from quarry.sources.tables import table_path

# Labelled texts that a model is fitted on at most, drawn by a hash of their doc_id.
LABELLED_TEXTS = 20_000
# Hashed terms have so many slots; those most telling of toxicity become features.
SLOT_BITS = 20
FEATURES = 2_000
# A slot is a feature only if this many texts hold it and chance explains the difference badly (chi-squared, one degree).
LEAST_TEXTS = 5
LEAST_CHI_SQUARED = 15.0
# Bytes of a word's beginning that count as a term of their own.
STEM_BYTES = 5
FACTORS = 4
STEPS = 60

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and slot of every word, and of the beginning of every longer word; repeats included."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    start, end, first = runs(_LETTER[data], offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    long = end - start > STEM_BYTES
    stems = mix(hash_ranges(data, start[long], start[long] + STEM_BYTES) + np.uint64(1))
    codes = np.concatenate((hash_ranges(data, start, end), stems))
    return np.concatenate((row, row[long])), (codes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _slot_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        row, slot = hashed_terms(batch.column("text"))
        found = np.unique((row << SLOT_BITS) | slot)
        sets = list_array((found & ((1 << SLOT_BITS) - 1)).astype(np.int32), found >> SLOT_BITS, batch.num_rows, pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), sets], ["toxic", "slots"])


@dataclass
class ToxicityModel:
    """``feature`` maps a slot to its place in ``linear`` and ``factors``, or to -1."""

    feature: np.ndarray
    intercept: float
    linear: np.ndarray
    factors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        row, slot = hashed_terms(texts)
        known = self.feature[slot]
        held = known >= 0
        size = max(1, len(self.linear))
        row, term = np.divmod(np.unique(row[held] * size + known[held]), size)
        total = np.full(len(texts), self.intercept)
        total += np.bincount(row, self.linear[term], len(texts))
        for v in self.factors.T:
            total += (np.bincount(row, v[term], len(texts)) ** 2 - np.bincount(row, v[term] ** 2, len(texts))) / 2
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def telling_slots(examples: DataFrame, texts: int, toxic: int) -> list[int]:
    """The slots of ``examples`` (toxic, slots) whose texts are toxic more or less often than chance explains."""
    counts = examples.select("toxic", F.explode("slots").alias("slot")).groupBy("slot").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("a"))
    n, a = F.col("n").cast("double"), F.col("a").cast("double")
    difference = texts * a - n * toxic
    chi_squared = texts * difference * difference / (n * (texts - n) * toxic * (texts - toxic))
    told = counts.filter((n >= LEAST_TEXTS) & (n < texts)).withColumn("chi", chi_squared).filter(F.col("chi") >= LEAST_CHI_SQUARED)
    return sorted(r.slot for r in told.orderBy(F.col("chi").desc(), "slot").limit(FEATURES).collect())


def fit(examples: DataFrame, seed: int = 7) -> ToxicityModel:
    """Fit on ``examples`` (doc_id, text, toxic 0 or 1), at most LABELLED_TEXTS of them; rows without a label are left out.

    Where all examples agree, or no term tells them apart, every text gets the share of toxic examples.
    """
    chosen = examples.filter("toxic in (0, 1)").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    chosen = spread_input(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS))
    rows = settled(chosen.select("text", "toxic").mapInArrow(_slot_sets, "toxic int, slots array<int>"))
    texts, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    slots = telling_slots(rows, texts, toxic) if 0 < toxic < texts else []
    feature = np.full(1 << SLOT_BITS, -1, np.int32)
    if not slots:
        odds = (toxic + 0.5) / (texts - toxic + 0.5) if texts else 1e-9
        return ToxicityModel(feature, float(np.log(odds)), np.zeros(0), np.zeros((0, 0)))
    feature[slots] = np.arange(len(slots))
    place = {slot: i for i, slot in enumerate(slots)}

    @F.udf(VectorUDT())
    def vector(found):
        held = [place[x] for x in found if x in place]
        return Vectors.sparse(len(place), held, [1.0] * len(held))

    vectors = settled(rows.select(F.col("toxic").cast("double").alias("label"), vector("slots").alias("features")))
    machine = FMClassifier(factorSize=FACTORS, maxIter=STEPS, stepSize=0.1, regParam=0.001, initStd=0.01, seed=seed).fit(vectors)
    return ToxicityModel(feature, machine.intercept, machine.linear.toArray(), machine.factors.toArray())


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted) for each row of ``docs`` (doc_id, text; other columns are ignored).

    ``predicted`` is 1 from a score of 0.5. Null and empty texts hold no terms and get the score of such a text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = shared.value.scores(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    columns = [F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")]
    return spread_input(docs.select(*columns)).mapInArrow(scored, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents. A fifth of the ids, drawn by checksum, is held out of the fit to measure accuracy on."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = labels.filter(~held_out & F.col("toxic").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS)
    model = fit(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    return toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
