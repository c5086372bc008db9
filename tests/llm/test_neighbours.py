"""Neighbour search against brute force: exact scores and order, and recall."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import neighbours


def brute_force(vectors, queries, k):
    ids = np.array(list(vectors))
    matrix = np.array([vectors[i] for i in ids], float)
    out = {}
    for q in queries:
        distance = np.sqrt(((matrix - np.array(vectors[q], float)) ** 2).sum(1))
        out[q] = [(int(ids[i]), float(distance[i])) for i in np.lexsort((ids, distance)) if ids[i] != q][:k]
    return out


@pytest.mark.parametrize("shard", [20_000, 700])
def test_recall(spark, data_root, monkeypatch, shard):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", shard)
    monkeypatch.setattr(neighbours, "CANDIDATES", 100)
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    vectors = {r.vec_id: r.embedding for r in table.collect()}
    queries = [i for i in vectors if i % 20 == 0]
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 20 = 0")).collect()
    right = brute_force(vectors, queries, 10)
    hits = sum(any(r.vec_id == i for i, _ in right[r.query_id]) for r in found)
    assert len(found) == 10 * len(queries)
    assert hits >= 0.9 * len(found)


def test_ties_and_odd_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(30)] + [(40, [1.0, 3.0]), (41, None), (42, [0.0, 0.0]), (43, [1.0, None]), (44, [float("nan"), 1.0])]
    rows += [(45, [float("inf"), 1.0]), (46, [1.0]), (47, []), (None, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id in (5, 40, 41, 43)"), 3).collect()
    assert sorted(map(tuple, found)) == [(5, 1, 0, 0.0), (5, 2, 1, 0.0), (5, 3, 2, 0.0), (40, 1, 0, 1.0), (40, 2, 1, 1.0), (40, 3, 2, 1.0)]
    assert neighbours.nearest_neighbours(table.limit(0), table).collect() == []
