"""Character-graph jobs over raw adjacency lines and vertex names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.operators.similarity import rank_top_k
from quarry.session import output_dir
from quarry.sources.graph_store import GraphStore
from quarry.sources.tables import read_table, table_path

# Vertices used when no other is given: a hub of the graph and another vertex.
DEFAULT_SOURCE = 1
DEFAULT_TARGET = 3
MAX_DEPTH = 10


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "adjacency_lines")


def _store(spark: SparkSession, data_dir: str, path: str | None = None) -> GraphStore:
    path = path or output_dir(spark, "graph", data_dir)
    return GraphStore(spark, _lines(spark, data_dir), table_path(data_dir, "adjacency_lines"), path)


def parse_adjacency_lines(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One sorted neighbour list per vertex, merged over its lines; stored for the graph jobs.

    Lines holding a token that is not a 64-bit integer are stored apart and left out.
    """
    store = _store(spark, data_dir, out_path)
    return spark.read.parquet(f"{store.build()}/vertices")


def vertex_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour entries of every vertex starting a line."""
    return graph.vertex_degree(_lines(spark, data_dir))


def vertex_neighbors_lookup(spark: SparkSession, data_dir: str, vertex: int = DEFAULT_SOURCE) -> DataFrame:
    """The merged, sorted neighbour list of one vertex (no row when it starts no line).

    Read from the stored vertices, which are sorted by id: files and pages without the vertex are skipped.
    """
    return _store(spark, data_dir).vertices().filter(F.col("id") == F.lit(vertex))


def most_connected_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertex with the most adjacency entries (ties to the largest id), with a name.

    Only the winning id is joined to the names; a vertex with several names gets the
    smallest, one with none gets NULL.
    """
    best = graph.global_argmax(graph.vertex_degree(_lines(spark, data_dir)), "degree", "id")
    names = read_table(spark, data_dir, "hero_names").select(F.col("hero_id").alias("id"), "name")
    named = names.join(F.broadcast(best.select("id")), "id").groupBy("id").agg(F.min("name").alias("name"))
    return best.join(named, "id", "left").select("id", "name", "degree")


def most_connected_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` vertices with the most adjacency entries (ties to the larger id), with a name and a rank."""
    top = rank_top_k(graph.vertex_degree(_lines(spark, data_dir)), [F.col("degree").desc(), F.col("id").desc()], k)
    names = read_table(spark, data_dir, "hero_names").select(F.col("hero_id").alias("id"), "name")
    named = names.join(F.broadcast(top.select("id")), "id").groupBy("id").agg(F.min("name").alias("name"))
    return top.join(F.broadcast(named), "id", "left").select("id", "name", "degree", "rank")


def all_hero_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id in the name list or anywhere in the graph, flagged by where it was found."""
    tokens = graph.parse_lines(_lines(spark, data_dir)).select(F.explode("ids").alias("id"))
    in_graph = tokens.filter(F.col("id").isNotNull()).select(
        "id", F.lit(False).alias("named"), F.lit(True).alias("in_graph")
    )
    named = read_table(spark, data_dir, "hero_names").select(
        F.col("hero_id").alias("id"), F.lit(True).alias("named"), F.lit(False).alias("in_graph")
    )
    both = in_graph.unionByName(named)
    return both.groupBy("id").agg(F.max("named").alias("named"), F.max("in_graph").alias("in_graph"))


def bfs_distances(
    spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Least hop count from ``source`` to every vertex reachable within ``max_depth`` edges."""
    return graph.bfs_distances(_store(spark, data_dir).side("out"), source, max_depth)


def degrees_of_separation(
    spark: SparkSession,
    data_dir: str,
    source: int = DEFAULT_SOURCE,
    target: int = DEFAULT_TARGET,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """One row: hops from ``source`` to ``target`` and the edges that reach it at that hop."""
    store = _store(spark, data_dir)
    distance, directions = graph.degrees_of_separation(store.side("out"), store.side("into"), source, target, max_depth)
    return spark.createDataFrame([(distance, directions)], "distance INT, directions BIGINT")


def character_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every character of the graph: a link from an influential character counts for more."""
    lines = _lines(spark, data_dir)
    vertices = graph.parse_lines(lines).filter(~F.col("bad")).select(F.explode("ids").alias("id")).distinct()
    return graph.influence(vertices, _store(spark, data_dir).side("out"))


def character_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely knit each character's circle is: how many pairs of its companions are linked to each other."""
    lines = _lines(spark, data_dir)
    vertices = graph.parse_lines(lines).filter(~F.col("bad")).select(F.explode("ids").alias("id")).distinct()
    return graph.clustering(vertices, graph.edges(lines))


# Reference SQL (DuckDB dialect) over the raw adjacency lines and names.
_TOKENS_SQL = r"""
tok AS (SELECT list_filter(regexp_split_to_array(line, '\s+'), lambda x: x <> '') AS tk FROM adjacency_lines),
vl AS (SELECT CAST(tk[1] AS BIGINT) AS id, list_transform(tk[2:], lambda x: CAST(x AS BIGINT)) AS nb
       FROM tok WHERE len(tk) > 0),
e AS (SELECT id AS src, unnest(nb) AS dst FROM vl)"""

PARSE_ADJACENCY_LINES_SQL = f"""
WITH {_TOKENS_SQL}
SELECT id, list_sort(flatten(list(nb))) AS neighbors, CAST(len(flatten(list(nb))) AS INTEGER) AS degree
FROM vl GROUP BY id
"""

VERTEX_DEGREE_SQL = f"WITH {_TOKENS_SQL} SELECT id, CAST(sum(len(nb)) AS BIGINT) AS degree FROM vl GROUP BY id"

VERTEX_NEIGHBORS_LOOKUP_SQL = f"""
WITH {_TOKENS_SQL}
SELECT id, list_sort(flatten(list(nb))) AS neighbors, CAST(len(flatten(list(nb))) AS INTEGER) AS degree
FROM vl WHERE id = {DEFAULT_SOURCE} GROUP BY id
"""

MOST_CONNECTED_VERTEX_SQL = f"""
WITH {_TOKENS_SQL},
d AS (SELECT id, CAST(sum(len(nb)) AS BIGINT) AS degree FROM vl GROUP BY id),
best AS (SELECT id, degree FROM d ORDER BY degree DESC, id DESC LIMIT 1)
SELECT best.id, (SELECT min(name) FROM hero_names h WHERE h.hero_id = best.id) AS name, best.degree FROM best
"""

ALL_HERO_IDS_SQL = f"""
WITH {_TOKENS_SQL},
g AS (SELECT DISTINCT CAST(unnest(tk) AS BIGINT) AS id FROM tok),
n AS (SELECT DISTINCT hero_id AS id FROM hero_names)
SELECT coalesce(g.id, n.id) AS id, n.id IS NOT NULL AS named, g.id IS NOT NULL AS in_graph
FROM g FULL OUTER JOIN n ON g.id = n.id
"""

_BFS_SQL = f"""
bfs(id, d) AS (
  SELECT CAST({DEFAULT_SOURCE} AS BIGINT), 0
  UNION SELECT e.dst, bfs.d + 1 FROM bfs JOIN e ON e.src = bfs.id WHERE bfs.d < {MAX_DEPTH}
),
dist AS (SELECT id, min(d) AS d FROM bfs GROUP BY id)"""

BFS_DISTANCES_SQL = f"WITH RECURSIVE {_TOKENS_SQL}, {_BFS_SQL} SELECT id, CAST(d AS INTEGER) AS distance FROM dist"

DEGREES_OF_SEPARATION_SQL = f"""
WITH RECURSIVE {_TOKENS_SQL}, {_BFS_SQL},
t AS (SELECT (SELECT d FROM dist WHERE id = {DEFAULT_TARGET}) AS d)
SELECT CAST(t.d AS INTEGER) AS distance,
       CAST((SELECT count(*) FROM e JOIN dist ON e.src = dist.id
             WHERE e.dst = {DEFAULT_TARGET} AND dist.d = t.d - 1) AS BIGINT) AS directions
FROM t
"""

MOST_CONNECTED_TOP_K_SQL = f"""
WITH {_TOKENS_SQL},
d AS (SELECT id, CAST(sum(len(nb)) AS BIGINT) AS degree FROM vl GROUP BY id),
r AS (SELECT *, row_number() OVER (ORDER BY degree DESC, id DESC) AS rank FROM d)
SELECT r.id, (SELECT min(name) FROM hero_names h WHERE h.hero_id = r.id) AS name, r.degree, CAST(r.rank AS INT) AS rank
FROM r WHERE rank <= 10
"""

CHARACTER_CLUSTERING_SQL = f"""
WITH {_TOKENS_SQL},
v AS (SELECT DISTINCT CAST(unnest(tk) AS BIGINT) AS id FROM tok),
l AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst),
t AS (SELECT x.a, x.b, y.b AS c FROM l x JOIN l y ON y.a = x.b JOIN l z ON z.a = x.a AND z.b = y.b),
n AS (SELECT id, count(*) AS companions FROM (SELECT a AS id FROM l UNION ALL SELECT b FROM l) GROUP BY id),
m AS (SELECT id, count(*) AS triangles FROM (SELECT unnest([a, b, c]) AS id FROM t) GROUP BY id)
SELECT v.id, coalesce(companions, 0) AS companions, coalesce(triangles, 0) AS triangles,
       CASE WHEN companions > 1 THEN coalesce(triangles, 0) / (companions * (companions - 1) / 2) END AS clustering
FROM v LEFT JOIN n USING (id) LEFT JOIN m USING (id)
"""
