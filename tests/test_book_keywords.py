"""Keywords of books against a plain computation in Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest
import regex

from quarry.plans import books


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_keywords_equal_plain_computation(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    counts: dict[int, Counter] = {}
    for row in spark.read.parquet(f"{data_dir}/book_lines.parquet").collect():
        words = regex.findall(r"[\p{L}\p{N}_]+", row.text.lower())
        if words:
            counts.setdefault(row.book_id, Counter()).update(words)
    holders = Counter(word for found in counts.values() for word in found)
    want = {}
    for book, found in counts.items():
        scores = {w: n * math.log((len(counts) + 1) / (holders[w] + 1)) for w, n in found.items()}
        for rank, word in enumerate(sorted(found, key=lambda w: (-round(scores[w], 9), w))[:10], 1):
            want[book, word] = (found[word], round(scores[word], 6), rank)
    got = {(r.book_id, r.word): (r.n, round(r.score, 6), r["rank"]) for r in books.book_keywords(spark, data_dir).collect()}
    assert got == want
