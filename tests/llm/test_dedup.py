"""Exact deduplication against a grouping in Python, and the filter's guarantees, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from quarry.llm import dedup

SCHEMA = "doc_id long, text string, digest string"


def expected(rows):
    norm = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t in rows}
    groups = defaultdict(list)
    for i, t in norm.items():
        groups[t].append(i)
    return {(i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in norm.items()}


@pytest.mark.parametrize("shard", [500_000, 7])
def test_groups_across_batch_and_store(spark, monkeypatch, shard):
    monkeypatch.setattr(dedup, "SHARD_DIGESTS", shard)
    draw = random.Random(1)
    pool = [None, "", "Été", "été", "ABC", "abc", "a" * 200_000, *(f"Text {i}" for i in range(60))]
    rows = [(i, draw.choice(pool) if i % 3 else "copied") for i in range(240)]
    old, new = rows[:100], rows[100:]
    frame = lambda part: spark.createDataFrame([(*r, "x") for r in part], SCHEMA)
    assert {tuple(r) for r in dedup.duplicate_groups(frame(new), frame(old)).collect()} == expected(rows)
    assert {tuple(r) for r in dedup.duplicate_groups(frame(new)).collect()} == expected(new)


def test_empty_tables_null_and_repeated_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert dedup.duplicate_groups(none, none).collect() == []
    rows = [(None, "a", ""), (3, "a", ""), (5, "b", ""), (5, "b", ""), (5, "c", ""), (None, "d", "")]
    found = dedup.duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    expected_rows = [(3, 3, 2, True), (5, 5, 1, True), (5, 5, 2, True), (5, 5, 2, True), (None, 3, 2, False), (None, None, 1, True)]
    assert sorted(str((r.doc_id, r.keep_id, r.group_size, r.kept)) for r in found) == list(map(str, expected_rows))


def test_a_large_batch_on_a_small_store_is_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(dedup, "SHARD_DIGESTS", 100)
    rows = spark.range(5000).selectExpr("id AS doc_id", "id = 0 AS stored", "sha2(string(id), 256) AS digest")
    sizes = [r["count"] for r in dedup.digest_groups(rows).groupBy("shard").count().collect()]
    assert sum(sizes) == 5000 and max(sizes) < 200


@pytest.mark.parametrize("n", [0, 1, 2, 50, 3000, 60_000])
def test_filter_holds_every_key_and_few_others(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64))
    built = dedup.fuse_filter(keys)
    assert dedup.may_hold(built, keys).all()
    others = np.setdiff1d(np.arange(1, 100_001, dtype=np.uint64) * np.uint64(77_777_777_777), keys)
    assert dedup.may_hold(built, others).mean() < 0.01
    assert len(built[3]) < 1.4 * n + 200
