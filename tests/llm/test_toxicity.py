"""Toxicity scores: accuracy on texts held out of the fit, pairs of terms, and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import toxicity


def test_held_out_accuracy(spark, data_root):
    found = toxicity.document_toxicity(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = found.filter("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted")).collect()
    share = dict(map(tuple, held))
    assert share[1] > 0.8
    assert share[0] < 0.02


def test_a_pair_counts_more_than_its_terms():
    model = toxicity.ToxicityModel(np.full(1 << toxicity.SLOT_BITS, -1, np.int32), -1.0, np.array([0.1, 0.2]), np.array([[1.0, 2.0], [3.0, -0.5]]))
    _, slots = toxicity.hashed_terms(pa.array(["one two"]))
    model.feature[slots] = [0, 1]
    scores = model.scores(pa.array(["one", "TWO two", "two, one", None, "other"]))
    logits = np.log(scores / (1 - scores))
    assert np.allclose(logits, [-0.9, -0.8, -0.7 + (1 * 3 - 2 * 0.5), -1, -1])


def test_odd_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert toxicity.toxicity(none, toxicity.fit(none)).collect() == []
    rows = [(1, None), (2, ""), (None, "x " * 100_000), (2, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    for examples in (none, spark.createDataFrame([(1, "fine", 0), (2, None, 0), (3, "no label", None)], none.schema)):
        found = toxicity.toxicity(docs, toxicity.fit(examples)).collect()
        assert len(found) == 4 and all(0 <= r.score < 0.5 and r.predicted == 0 for r in found)
