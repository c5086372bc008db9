"""Removal of repeated passages against a direct comparison of all windows, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from quarry.llm import repeats


def brute_force(rows, window):
    words = sorted((i, (t or "").encode().split()) for i, t in rows)
    first = {}
    for i, w in words:
        for s in range(len(w) - window + 1):
            first.setdefault(tuple(w[s : s + window]), i)
    out = []
    for i, w in words:
        gone = set()
        for s in range(len(w) - window + 1):
            if first[tuple(w[s : s + window])] < i:
                gone.update(range(s, s + window))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode()))
    return sorted(out)


@pytest.mark.parametrize(("window", "seed"), [(50, 1), (50, 2), (7, 3), (6, 4)])
def test_equals_all_windows(spark, window, seed):
    draw = random.Random(seed)
    word = lambda: draw.choice(["a", "b", "é", "The", "the"]) + str(draw.randrange(400))
    passages = [[word() for _ in range(draw.choice([window - 1, window, window + 1, 3 * window]))] for _ in range(6)]
    texts = [None, "", "  ", "x " * 5 * window, "x " * 5 * window]
    for _ in range(60):
        parts = [[word() for _ in range(draw.randrange(2 * window))] for _ in range(3)]
        for _ in range(draw.randrange(3)):
            parts.insert(draw.randrange(3), draw.choice(passages))
        texts.append(draw.choice([" ", "\n\n"]).join(w for p in parts for w in p))
    texts += texts[10:14]
    ids = draw.sample(range(1000), len(texts))
    rows = list(zip(ids, texts, strict=True))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, spans int").repartition(3)
    assert sorted(map(tuple, repeats.remove_repeats(docs, window).collect())) == brute_force(rows, window)


def test_rows_that_share_a_doc_id(spark):
    draw = random.Random(5)
    passages = [" ".join(f"p{draw.randrange(900)}" for _ in range(80)) for _ in range(4)]
    rows = [(i % 7, " ".join(draw.choices([*passages, "x", "y z", f"w{i}"], k=draw.randrange(5)))) for i in range(40)]
    rows += rows[:9] + [(2**60 + 1, passages[0]), (2**60, passages[0] + " end"), (2**60, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, repeats.remove_repeats(docs).collect())) == brute_force(rows, 50)


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(docs).collect() == []
    docs = spark.createDataFrame([(None, "a " * 60), (2, "a " * 60)], "doc_id long, text string")
    assert [(r.n_words, r.n_removed) for r in repeats.remove_repeats(docs).collect()] == [(60, 0), (60, 0)]
