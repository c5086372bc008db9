"""The shingle join against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from quarry.llm import ngram_join
from quarry.session import checkpoint_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, n, percent):
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {(i, len(s), find(i)) for i, s in sets.items()}


def made_up_rows(seed):
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["Été", "STRASSE"]
    texts = [None, "", " \t\n", "one", "One", "one two", "ONE two", "a b c", "c b a", "a b c d"]
    for _ in range(40):
        words = draw.choices(vocabulary, k=draw.choice([4, 9, 12, 30, 31, 90, 200, 700]))
        for _ in range(draw.choice([1, 1, 2, 6])):
            texts.append(draw.choice([" ", "\n", "  "]).join(words))
            words = list(words)
            for _ in range(draw.choice([0, 1, 2, len(words) // 60])):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            if draw.random() < 0.3:
                words = words[draw.randrange(3) :]
    ids = draw.sample(range(10_000), len(texts))
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize(("n", "percent", "seed"), [(3, 90, 1), (5, 80, 2), (3, 90, 3), (1, 60, 4)])
def test_equals_all_pairs(spark, n, percent, seed):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string").repartition(3)
    found = ngram_join.similar_documents(docs, n, percent).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == brute_force(rows, n, percent)


def test_large_clusters_are_cut_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 300)
    rows = made_up_rows(5)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in ngram_join.similar_documents(docs, 3, 90).collect()} == brute_force(rows, 3, 90)


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.similar_documents(docs).collect() == []
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c")], "doc_id long, text string")
    assert {tuple(r) for r in ngram_join.similar_documents(docs).collect()} == {(None, 1, None), (4, 1, 4)}


def test_similar_texts_without_an_id_and_ids_of_all_sizes(spark):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(None, long), (2**60 + 1, long + " more"), (None, long + " more"), (2**60 + 3, long), (2**60 + 3, long), (None, "a b c"), (5, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, 3, 90).collect()), key=str)
    low = 2**60 + 1
    assert found == sorted([(0, 98, None), (low, 99, low), (0, 99, None), (low + 2, 98, low), (low + 2, 98, low), (0, 1, None), (5, 1, 5)], key=str)


def test_points_of_unrelated_texts_are_not_stored(spark):
    draw = random.Random(6)
    rows = [(i, " ".join(str(draw.random()) for _ in range(2000))) for i in range(100)]
    folder = Path(urlparse(checkpoint_dir(spark)).path)
    stored = lambda: sum(f.stat().st_size for f in folder.rglob("part-*"))
    before = stored()
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert all(r.component_id == r.doc_id for r in found)
    assert stored() - before < 200_000  # less than a byte for each word


def test_links_of_near_copies_do_not_multiply_with_the_ranges(spark, monkeypatch):
    draw, counts = random.Random(7), []
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join([*words[: (at := draw.randrange(400))], f"new{i}", *words[at + 1 :]])) for i in range(24)]
    components = ngram_join.connected_components
    monkeypatch.setattr(ngram_join, "connected_components", lambda edges: counts.append(edges.count()) or components(edges))
    monkeypatch.setattr(ngram_join, "RANGE_SHINGLES", 400)  # 24 ranges
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(24)
    assert {r.component_id for r in ngram_join.similar_documents(docs, 3, 90).collect()} == {0}
    assert max(counts) <= len(rows) * (ngram_join.FIRST_POINTS + 1)
