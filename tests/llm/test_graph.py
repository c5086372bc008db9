"""Connected components against a search that follows the edges one by one."""

from __future__ import annotations

import random

import pytest

from quarry.llm import graph


def followed(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        queue = [start]
        while queue:
            if (node := queue.pop()) not in found:
                found[node] = start
                queue += near[node]
    return found


def made_up_edges():
    draw = random.Random(8)
    ids = [2**60 + i for i in draw.sample(range(10**6), 900)]
    chain, rest = ids[:300], ids[300:]
    star = [(chain[0], i) for i in rest[:100]]
    return [*zip(chain, chain[1:]), *star, *[tuple(draw.choices(rest[100:], k=2)) for _ in range(250)]]


@pytest.mark.parametrize("last", [1, 400, graph.LAST_EDGES])
def test_components_equal_a_search(spark, monkeypatch, last):
    monkeypatch.setattr(graph, "LAST_EDGES", last)
    edges = made_up_edges()
    found = graph.connected_components(spark.createDataFrame(edges + edges[:9], "src long, dst long").repartition(5)).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == followed([(a, b) for a, b in edges if a != b])


def test_a_small_graph_is_stored_twice_at_most(spark, monkeypatch):
    stored, settled = [], graph.settled
    monkeypatch.setattr(graph, "settled", lambda df: stored.append(df) or settled(df))
    chain = spark.range(1, 500).selectExpr("id as src", "id - 1 as dst")
    assert {r.component for r in graph.connected_components(chain).collect()} == {0}
    assert len(stored) <= 2
