"""Collocations equal a plain count of all phrases, with and without units beyond the ranked ones."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import collocations


def by_counting(rows, top=collocations.TOP):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= 30}
        absorbed = {
            p[i : i + size]
            for p, a in frequent.items()
            for size in range(2, len(p))
            for i in range(len(p) - size + 1)
            if 100 * a >= 80 * frequent[p[i : i + size]]
        }
        best = []
        for phrase, a in frequent.items():
            if phrase not in absorbed:
                score, k = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
                best.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        best.sort()
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(best[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    words = ["new", "york", "City", "of", "the", "é", "ice", "cream", "es", "en"]
    rows = []
    for i in range(400):
        text = " ".join(rng.choice(words, 30))
        rows.append((text.replace("of the", "of the,") + " New York City. ice\tcream  parlour\nno no no no no", ("en", "es", None)[i % 3]))
    return [*rows, (None, "en"), ("", None), ("...", "xx"), ("a b " * 20_000, "long"), ("", "")]


@pytest.mark.parametrize("ranks", [collocations.RANKED, 5])
def test_equal_to_counting_all_phrases(spark, rows, ranks, monkeypatch):
    monkeypatch.setattr(collocations, "RANKED", ranks)
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "'clash' AS phrase", "1 AS n").repartition(5)
    found = collocations.collocations(docs)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == by_counting(rows)


def test_only_the_best_of_each_language(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "TOP", 7)
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == by_counting(rows, 7)


def test_dense_and_sorted_cells_agree():
    rng = np.random.default_rng(1)
    left, right = (np.minimum(rng.geometric(0.002, 600_000), 9_000) for _ in range(2))
    want = Counter(zip(left.tolist(), right.tolist(), strict=True))
    cells, n = collocations.cell_counts(left, right)
    ranks = [divmod(cell, 1 << collocations.RANK_BITS) for cell in cells.tolist()]
    assert dict(zip(ranks, n.tolist(), strict=True)) == want


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
