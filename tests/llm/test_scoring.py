"""Stupid-backoff scores against counts in Python, on texts made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import scoring


def counts_of(texts):
    return Counter(tuple(x[i : i + n]) for x in texts for n in (1, 2, 3) for i in range(len(x) - n + 1))


def brute_force(rows, corpus=None):
    """Scores under ``corpus``, or of each document under the others."""
    texts = defaultdict(list)
    for i, text in rows:
        texts[i].append((text or "").encode().split())
    every = counts_of([(t or "").encode().split() for t in corpus] if corpus is not None else [x for own in texts.values() for x in own])
    out = {}
    for i, own in texts.items():
        counts = every - counts_of(own) if corpus is None else every
        size = max(1, sum(n for gram, n in counts.items() if len(gram) == 1))

        def value(gram, counts=counts, size=size):
            if len(gram) == 1:
                return (counts[gram] or 0.5) / size
            return counts[gram] / counts[gram[:-1]] if counts[gram] else 0.4 * value(gram[1:])

        n = sum(map(len, own))
        total = sum(math.log(value(tuple(x[max(0, k - 2) : k + 1]))) for x in own for k in range(len(x)))
        out[i] = (n, total / n if n else None)
    return out


def test_scores_equal_counts(spark):
    draw = random.Random(6)
    text = lambda: draw.choice([" ", "\n"]).join(draw.choice(["the", "of", f"w{draw.randrange(200)}", "É"]) for _ in range(draw.randrange(120)))
    rows = [(1, None), (2, ""), (3, " "), (4, "alone"), (5, "never seen here"), (6, "the " * 500), *((i, text()) for i in range(7, 80))]
    again = [*rows, (8, text()), (8, rows[8][1]), (3, "of the")]
    corpus = [None, *(text() for _ in range(50))]
    frame = lambda chosen: spark.createDataFrame([(*r, 1) for r in chosen], "doc_id long, text string, missed int").repartition(3)
    other = spark.createDataFrame([(t,) for t in corpus], "text string")
    for found, right in (
        (scoring.score_documents(frame(rows)), brute_force(rows)),
        (scoring.score_documents(frame(again)), brute_force(again)),
        (scoring.score_documents(frame(rows), other), brute_force(rows, corpus)),
    ):
        found = {r.doc_id: (r.n_words, r.score) for r in found.collect()}
        assert found.keys() == right.keys()
        for i, (n, score) in right.items():
            assert found[i] == (n, None if score is None else pytest.approx(score, abs=1e-9))


def test_unique_nonsense_scores_below_prose(spark):
    rows = [(i, f"the cat sat on the mat and the dog lay by door {i}") for i in range(5)]
    rows.append((9, " ".join(f"qx{i}" for i in range(200))))  # made-up words that no other text has
    scores = {r.doc_id: r.score for r in scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert scores[9] < min(scores[i] for i in range(5)) - 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert scoring.score_documents(none).collect() == []
    assert scoring.score_documents(spark.createDataFrame([(1, "a")], none.schema), none).count() == 1


def test_many_groups_and_ranges(spark, monkeypatch):
    monkeypatch.setattr(scoring, "GROUP_WORDS", 50)
    monkeypatch.setattr(scoring, "RANGE_GRAMS", 100)
    test_scores_equal_counts(spark)


def test_each_ngram_travels_once_for_a_group():
    texts = pa.array(["a b c d"] * 1000 + [None, ""])
    asked = scoring._asked(texts, 5, 3, True)
    assert asked.column("docs").to_pylist() == [5] * asked.num_rows
    counts = np.concatenate([scoring._unpacked(c.as_py()) for c in asked.column("counts")])
    assert counts.tolist() == [1000] * 9
