"""Adjacency parsing, degrees and breadth-first search on a small hand-built graph."""

from __future__ import annotations

import random

import pytest

from quarry.operators import graph
from quarry.plans import graph as jobs
from quarry.sources.graph_store import GraphStore

# Vertex 4 spans two lines, vertex 6 has only its id; blanks are doubled or trailing.
LINES = ["1 2 3", "2 1 4 ", "3  1 4", "4 2 3", "4 5", "5 4", "6", "", "   "]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(list(enumerate(LINES)), "line_id BIGINT, line STRING")


def sides(lines, edges_per_part=graph.EDGES_PER_PART):
    copies = graph.edge_multiplicity(graph.edges(lines))
    return graph.edge_side(copies, "src", "dst", edges_per_part), graph.edge_side(copies, "dst", "src", edges_per_part)


def test_degrees_count_entries_over_all_lines(lines):
    got = {r.id: r.degree for r in graph.vertex_degree(lines).collect()}
    assert got == {1: 2, 2: 2, 3: 2, 4: 3, 5: 1, 6: 0}


def test_vertex_table_merges_lines_sorted(lines):
    got = {r.id: (list(r.neighbors), r.degree) for r in graph.vertex_table(lines).collect()}
    assert got[4] == ([2, 3, 5], 3)
    assert got[6] == ([], 0)


def test_argmax_ties_go_to_largest_id(spark):
    df = spark.createDataFrame([(1, 5), (7, 5), (3, 2)], "id BIGINT, degree BIGINT")
    assert graph.global_argmax(df, "degree", "id").collect()[0].id == 7


@pytest.mark.parametrize(
    "source,target,expected",
    [(1, 4, (2, 2)), (1, 5, (3, 1)), (1, 6, (None, 0)), (1, 1, (0, 0))],
)
def test_degrees_of_separation(lines, source, target, expected):
    assert graph.degrees_of_separation(*sides(lines), source, target) == expected


def test_depth_limit_stops_search(lines):
    assert graph.degrees_of_separation(*sides(lines), 1, 5, max_depth=2) == (None, 0)


def test_parallel_edges_count_as_directions(spark):
    df = spark.createDataFrame([(1, "1 2 2"), (2, "2 3")], "line_id BIGINT, line STRING")
    assert graph.degrees_of_separation(*sides(df), 1, 2) == (1, 2)


def test_bfs_distances_and_edge_law(lines):
    got = {r.id: r.distance for r in graph.bfs_distances(sides(lines)[0], 1).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3}
    for r in graph.edges(lines).collect():
        if r.src in got and r.dst in got:
            assert got[r.dst] <= got[r.src] + 1


def test_bad_tokens_are_flagged(spark):
    df = spark.createDataFrame([(1, "1 2 x"), (2, "3 99999999999999999999"), (3, "4 5")], "line_id BIGINT, line STRING")
    flagged = {r.line_id: r.bad for r in graph.parse_lines(df).collect()}
    assert flagged == {1: True, 2: True, 3: False}
    assert {r.id for r in graph.vertex_table(df).collect()} == {4}


def power_iteration(edges, ids, damping=0.85):
    """PageRank of a small graph by plain repetition."""
    out = {v: [b for a, b in edges if a == v] for v in ids}
    rank = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(300):
        idle = sum(rank[v] for v in ids if not out[v])
        new = dict.fromkeys(ids, (1 - damping + damping * idle) / len(ids))
        for v in ids:
            for b in out[v]:
                new[b] += damping * rank[v] / len(out[v])
        rank = new
    return rank


@pytest.mark.parametrize(
    "edges,most",
    [
        ([(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (4, 3), (5, 6)], 0),  # parallel edges, an unlinked vertex, a dead end
        ([(i, i % 2 + 10) for i in range(5)] + [(10, 11), (11, 10)], 1_000),  # steps that swing between two hubs
        ([(1, 1)], 1_000),
    ],
)
def test_influence_equals_power_iteration(spark, edges, most, monkeypatch):
    monkeypatch.setattr(graph, "MAX_BROADCAST_FRONTIER", most)
    ids = sorted({v for e in edges for v in e})
    vertices = spark.createDataFrame([(v,) for v in ids], "id long")
    copies = graph.edge_multiplicity(spark.createDataFrame(edges, "src long, dst long"))
    got = dict(graph.influence(vertices, graph.edge_side(copies, "src", "dst")).collect())
    want = power_iteration(edges, ids)
    assert got.keys() == want.keys()
    assert all(abs(got[v] - want[v]) <= 1e-3 * want[v] for v in ids)


def test_influence_of_no_vertices(spark):
    none = spark.createDataFrame([], "id long")
    copies = spark.createDataFrame([], "src long, dst long, copies long")
    assert graph.influence(none, graph.edge_side(copies, "src", "dst")).count() == 0


def levels(edges, source):
    found, level, depth = {source: 0}, {source}, 0
    while level:
        depth += 1
        level = {b for a, b in edges if a in level} - found.keys()
        found |= dict.fromkeys(level, depth)
    return found


@pytest.fixture(scope="module")
def hub_graph():
    """Made-up edges: two hubs, chains that leave them, and parallel edges."""
    rng = random.Random(2)
    edges = [(1, v) for v in range(10, 60)] + [(v, 2) for v in range(40, 90)]
    edges += [(rng.randrange(10, 120), rng.randrange(10, 120)) for _ in range(150)]
    return edges + [(2, 200), (200, 201), (201, 202), (202, 203)] + edges[40:70]


# Few vertices are looked up, more are broadcast, and still more are shuffled to the parts of hubs.
@pytest.mark.parametrize("few,most", [(10, 1_000_000), (0, 1_000_000), (0, 0)])
def test_searches_equal_plain_search(spark, hub_graph, few, most, monkeypatch):
    monkeypatch.setattr(graph, "FEW_VERTICES", few)
    monkeypatch.setattr(graph, "MAX_BROADCAST_FRONTIER", most)
    lines = spark.createDataFrame([(i, f"{a} {b}") for i, (a, b) in enumerate(hub_graph)], "line_id BIGINT, line STRING")
    out, into = sides(lines, edges_per_part=20)
    assert {r.near for r in out.hubs.collect()} == {1} and out.edges.filter("near = 1").select("part").distinct().count() == 3
    far = levels(hub_graph, 1)
    assert {r.id: r.distance for r in graph.bfs_distances(out, 1).collect()} == far
    for target in (203, 2, 45, 999):
        last = far.get(target)
        directions = sum(far.get(a) == last - 1 for a, b in hub_graph if b == target) if last else 0
        assert graph.degrees_of_separation(out, into, 1, target) == (last, directions), target


def test_search_from_both_ends_follows_fewer_edges(spark, hub_graph):
    fan = hub_graph + [(v, 1000 + 30 * v + i) for v in range(10, 60) for i in range(30)]
    lines = spark.createDataFrame([(i, f"{a} {b}") for i, (a, b) in enumerate(fan)], "line_id BIGINT, line STRING")
    out, into = sides(lines)
    followed = []
    beyond = graph.EdgeSide.beyond

    class Counted(graph.EdgeSide):
        def beyond(self, frontier, size):
            edges = beyond(self, frontier, size)
            followed.append(edges.count())
            return edges

    out, into = Counted(out.edges, out.hubs), Counted(into.edges, into.hubs)
    found = graph.degrees_of_separation(out, into, 1, 203)
    both_ends, followed[:] = sum(followed), []
    assert {r.id: r.distance for r in graph.bfs_distances(out, 1).collect()}[203] == found[0]
    assert both_ends < sum(followed) / 2


def scanned(df):
    """Rows that the scans of a collected plan gave out."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_stored_graph(spark, scratch, monkeypatch):
    rows = [(i, f"{i} {(i * 7) % 5000} {(i + 1) % 5000}") for i in range(5000)] + [(9999, "3 x")]
    spark.createDataFrame(rows, "line_id BIGINT, line STRING").write.parquet(f"{scratch}/adjacency_lines.parquet")
    store = GraphStore(spark, spark.read.parquet(f"{scratch}/adjacency_lines.parquet"), f"{scratch}/adjacency_lines.parquet", f"{scratch}/store")
    folder = store.build()
    assert store.folder() == folder
    assert [r.line_id for r in spark.read.parquet(f"{folder}/rejected").collect()] == [9999]

    one = store.vertices().filter("id = 4321")
    assert one.first().neighbors == [(4321 * 7) % 5000, 4322]
    assert scanned(one) < 5000 / 2

    # A large frontier is shuffled into the buckets; the edges stay where they are.
    monkeypatch.setattr(graph, "FEW_VERTICES", 0)
    monkeypatch.setattr(graph, "MAX_BROADCAST_FRONTIER", 0)
    frontier = spark.range(100, 200).repartition(3).checkpoint()
    step = store.side("out").beyond(frontier, 100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = step._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1
    assert step.count() == 200


def test_changed_lines_are_parsed_again(spark, scratch):
    path = f"{scratch}/adjacency_lines.parquet"
    spark.createDataFrame([(1, "1 2")], "line_id BIGINT, line STRING").write.parquet(path)
    assert jobs.vertex_neighbors_lookup(spark, scratch, 1).first().neighbors == [2]
    spark.createDataFrame([(1, "1 2 3 4")], "line_id BIGINT, line STRING").write.mode("overwrite").parquet(path)
    assert jobs.vertex_neighbors_lookup(spark, scratch, 1).first().neighbors == [2, 3, 4]
