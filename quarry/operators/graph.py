"""Graph operators over adjacency lines: parsing, degrees and breadth-first search.

An adjacency line holds a vertex id followed by the ids of its neighbours, separated by
runs of blanks; a vertex may span several lines. Edges go from a line's vertex to each
neighbour entry in the listed direction, and a neighbour listed twice is two parallel
edges.

Searches work on the distinct edges with their multiplicity, kept by the end they are followed from
(``EdgeSide``). A level of a breadth-first search moves its frontier to the edges, never the edges: a
frontier whose counted size is within ``MAX_BROADCAST_FRONTIER`` is broadcast, a larger one is shuffled into the
buckets of the stored edges. A hub's edges are dealt over several parts, and the hub is copied to each.
Every level's newly reached vertices are checkpointed to the session's checkpoint folder, which cuts the lineage and
lets a lost executor be recovered from files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import sorted_values_with_repeats
from quarry.session import checkpoint_dir

BLANK_RUN = r"\s+"
# Largest frontier (vertices) broadcast to the edge join.
MAX_BROADCAST_FRONTIER = 1_000_000
# A frontier of so few vertices is looked up in the edges by a filter, which skips the files and row groups without them.
FEW_VERTICES = 10
# Edges of one vertex kept together; a hub with more has its edges dealt over several parts.
EDGES_PER_PART = 1_000_000


def line_tokens(line: Column) -> Column:
    """Non-empty blank-separated tokens of an adjacency line."""
    return F.filter(F.split(line, BLANK_RUN), lambda t: t != F.lit(""))


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adjacency lines with ``tokens`` (text) and ``ids`` (64-bit) arrays and a ``bad`` flag.

    A line is bad when one of its tokens is not a decimal integer within 64 bits. Lines
    without tokens are dropped.
    """
    tokens = line_tokens(F.col(line))
    ids = F.transform(
        F.col("tokens"), lambda t: F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
    )
    parsed = lines.select("*", tokens.alias("tokens")).filter(F.size("tokens") > 0)
    parsed = parsed.withColumn("ids", ids)
    return parsed.withColumn("bad", F.exists("ids", lambda x: x.isNull()))


def vertex_lines(lines: DataFrame) -> DataFrame:
    """One row per valid line: ``id`` (first token) and ``neighbors`` (the other tokens)."""
    return parsed_vertex_lines(parse_lines(lines))


def parsed_vertex_lines(parsed: DataFrame) -> DataFrame:
    """``vertex_lines`` of lines already run through ``parse_lines``."""
    valid = parsed.filter(~F.col("bad"))
    return valid.select(F.col("ids")[0].alias("id"), F.slice("ids", 2, F.size("ids")).alias("neighbors"))


def vertex_table(lines: DataFrame) -> DataFrame:
    """One row per vertex starting a line: sorted ``neighbors`` of all its lines, and ``degree``.

    Neighbour entries are counted per (vertex, neighbour) before grouping, so a hub vertex
    sends its distinct neighbours, not every entry, through the shuffle.
    """
    return parsed_vertex_table(parse_lines(lines))


def parsed_vertex_table(parsed: DataFrame) -> DataFrame:
    """``vertex_table`` of lines already run through ``parse_lines``."""
    entries = parsed_vertex_lines(parsed).select("id", F.explode_outer("neighbors").alias("neighbor"))
    merged = sorted_values_with_repeats(entries, "id", "neighbor", "neighbors")
    return merged.select("id", "neighbors", F.size("neighbors").alias("degree"))


def vertex_degree(lines: DataFrame) -> DataFrame:
    """Neighbour entries per vertex starting a line, repeats counted: ``(id, degree)``."""
    return vertex_lines(lines).groupBy("id").agg(F.sum(F.size("neighbors")).cast("bigint").alias("degree"))


def global_argmax(df: DataFrame, measure: str, key: str) -> DataFrame:
    """The one row with the largest ``measure``, ties to the largest ``key``.

    A single global ``max`` over a (measure, key) struct: every task keeps one candidate.
    """
    best = df.agg(F.max(F.struct(measure, key)).alias("_best"))
    return best.select(F.col(f"_best.{key}").alias(key), F.col(f"_best.{measure}").alias(measure)).filter(
        F.col(key).isNotNull()
    )


def edges(lines: DataFrame) -> DataFrame:
    """Directed edges ``(src, dst)``, one row per neighbour entry (parallel edges repeated)."""
    return vertex_lines(lines).select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))


def edge_multiplicity(edge_rows: DataFrame) -> DataFrame:
    """Distinct edges with the number of parallel copies: ``(src, dst, copies)``."""
    return edge_rows.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))


@dataclass
class EdgeSide:
    """Edges as they are followed from one end: ``edges`` (near, part, far, copies) and ``hubs`` (near, parts).

    The edges of a vertex that is no hub are all in part 0.
    """

    edges: DataFrame
    hubs: DataFrame

    def beyond(self, frontier: DataFrame, size: int) -> DataFrame:
        """The edges whose near end is one of the ``size`` vertices of ``frontier`` (id)."""
        if size <= FEW_VERTICES:
            return self.edges.filter(F.col("near").isin([r.id for r in frontier.collect()]))
        return self.joined(frontier.withColumnRenamed("id", "near"), size)

    def joined(self, rows: DataFrame, size: int) -> DataFrame:
        """The edges of the ``size`` vertices of ``rows``, with the other columns of ``rows`` (near, ...)."""
        if size <= MAX_BROADCAST_FRONTIER:
            return self.edges.join(F.broadcast(rows), "near")
        parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
        copies = rows.join(F.broadcast(self.hubs), "near", "left").withColumn("part", F.explode(parts)).drop("parts")
        return self.edges.join(copies, ["near", "part"])


def edge_side(copies: DataFrame, near: str, far: str, edges_per_part: int = EDGES_PER_PART) -> EdgeSide:
    """The distinct edges ``copies`` (src, dst, copies), to be followed from ``near`` to ``far``.

    There are at most as many hubs as ``edges_per_part`` goes into the number of edges, so they fit a broadcast.
    """
    checkpoint_dir(copies.sparkSession)
    counts = copies.groupBy(F.col(near).alias("near")).count().filter(F.col("count") > edges_per_part)
    hubs = counts.select("near", F.ceil(F.col("count") / edges_per_part).cast("int").alias("parts")).checkpoint()
    dealt = copies.select(F.col(near).alias("near"), F.col(far).alias("far"), "copies").join(F.broadcast(hubs), "near", "left")
    part = F.coalesce(F.pmod(F.xxhash64("far"), F.col("parts")), F.lit(0)).cast("int")
    return EdgeSide(dealt.select("near", part.alias("part"), "far", "copies"), hubs)


class FrontierSearch:
    """Level-by-level breadth-first search from one vertex.

    ``levels`` holds one checkpointed frame of ``(id)`` per distance; ``visited`` is their
    union. The driver only decides whether to continue; all vertex sets stay in Spark.
    """

    def __init__(self, side: EdgeSide, start: int):
        spark = side.edges.sparkSession
        checkpoint_dir(spark)
        self.side = side
        self.levels: list[DataFrame] = [spark.range(1).select(F.lit(start).cast("bigint").alias("id"))]
        self.sizes: list[int] = [1]

    def visited(self) -> DataFrame:
        out = None
        for distance, level in enumerate(self.levels):
            rows = level.select("id", F.lit(distance).cast("int").alias("distance"))
            out = rows if out is None else out.unionByName(rows)
        return out

    def expand(self) -> bool:
        """Add the next level; returns False when no new vertex is reached."""
        reached = self.side.beyond(self.levels[-1], self.sizes[-1]).select(F.col("far").alias("id")).distinct()
        new = reached.join(self.visited().select("id"), "id", "left_anti").checkpoint()
        size = new.count()
        if size:
            self.levels.append(new)
            self.sizes.append(size)
        return size > 0


def bfs_distances(out: EdgeSide, source: int, max_depth: int = 10) -> DataFrame:
    """Least hop count from ``source`` to every vertex reachable within ``max_depth`` edges."""
    search = FrontierSearch(out, source)
    for _ in range(max_depth):
        if not search.expand():
            break
    return search.visited()


def degrees_of_separation(out: EdgeSide, into: EdgeSide, source: int, target: int, max_depth: int = 10) -> tuple[int | None, int]:
    """``(distance, directions)`` from ``source`` to ``target``.

    ``directions`` counts the edges, parallel ones included, from vertices at distance
    ``distance - 1`` into the target. ``(0, 0)`` when source is target; ``(None, 0)`` when
    the target is not reached within ``max_depth``.

    The search goes forward from the source and backward from the target, always from the smaller frontier, so
    neither gets far into the graph. Where the two first meet, the vertices on shortest paths are
    marked, and the marks follow the backward levels to the target; the last hop is counted from them.
    """
    if source == target:
        return 0, 0
    there, back = FrontierSearch(out, source), FrontierSearch(into, target)
    while len(there.levels) + len(back.levels) - 2 < max_depth:
        # The target's own edges are needed in any case, for the last hop.
        search = back if len(back.levels) == 1 else min(there, back, key=lambda search: search.sizes[-1])
        if not search.expand():
            return None, 0
        marked = there.levels[-1].join(back.levels[-1], "id", "left_semi").checkpoint()
        size = marked.count()
        if size:
            return len(there.levels) + len(back.levels) - 2, _last_hops(out, back, marked, size, target)
    return None, 0


def _last_hops(out: EdgeSide, back: FrontierSearch, marked: DataFrame, size: int, target: int) -> int:
    """Edges into ``target`` from the ``marked`` vertices of the last backward level, along shortest paths."""
    for level in reversed(back.levels[1:-1]):
        onward = out.beyond(marked, size).select(F.col("far").alias("id")).distinct()
        marked = level.join(onward, "id", "left_semi").checkpoint()
        size = marked.count()
    into = back.side.edges.filter(F.col("near") == F.lit(target)).withColumnRenamed("far", "id")
    return into.join(marked, "id", "left_semi").agg(F.sum("copies")).first()[0]


def clustering(vertices: DataFrame, edge_rows: DataFrame) -> DataFrame:
    """How closely linked the neighbours of each vertex are: ``(id, companions, triangles, clustering)``.

    Direction, repeated edges and loops do not matter. Each link points to its end with more links, so that even a hub points to
    few others; two links that leave one vertex make a triangle if their far ends are linked. ``clustering`` is the share
    of linked pairs among all pairs of companions, NULL with fewer than two of them.
    """
    checkpoint_dir(vertices.sparkSession)
    links = edge_rows.filter("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct().checkpoint()
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("companions")).checkpoint()
    end = lambda name: degrees.select(F.col("id").alias(name), F.struct("companions", "id").alias(f"{name}_end"))
    ranked = links.join(end("a"), "a").join(end("b"), "b")
    up = ranked.select(F.least("a_end", "b_end").alias("low"), F.greatest("a_end", "b_end").alias("high"))
    up = up.select(F.col("low.id").alias("low"), F.col("high.id").alias("high")).checkpoint()
    pairs = up.join(up.withColumnRenamed("high", "other"), "low").filter("high < other")
    closed = pairs.join(links, (F.col("high") == F.col("a")) & (F.col("other") == F.col("b")))
    triangles = closed.select(F.explode(F.array("low", "high", "other")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    found = vertices.join(degrees, "id", "left").join(triangles, "id", "left").na.fill(0, ["companions", "triangles"])
    every = F.col("companions") * (F.col("companions") - 1) / 2
    return found.select("id", "companions", "triangles", F.when(every > 0, F.col("triangles") / every).alias("clustering"))


def influence(vertices: DataFrame, out: EdgeSide, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """PageRank of ``vertices`` (``id``, distinct) over the edges ``out``: ``(id, influence)``, adding up to 1.

    Parallel edges count each; a vertex that no edge leaves gives its influence to all. The result is a sum of steps:
    what every vertex gets at first, what it gets through one edge, through two, and so on. Once every
    vertex's step shrinks by a factor between ``low`` and ``high``, all later steps do too, which bounds what is
    still missing from both sides. The search ends when the bounds are within ``tolerance`` of each value.
    """
    checkpoint_dir(vertices.sparkSession)
    degrees = out.edges.groupBy(F.col("near").alias("id")).agg(F.sum("copies").alias("out"))
    vertices = vertices.join(degrees, "id", "left").checkpoint()
    count, ends = vertices.agg(F.count(F.lit(1)), F.count_if(F.col("out").isNull())).first()
    if not count:
        return vertices.select("id", F.lit(None).cast("double").alias("influence"))
    start = (1 - damping) / count
    idle = start * ends  # what the vertices that no edge leaves have to give
    state = vertices.select("id", "out", F.lit(start).alias("step"), F.lit(start).alias("total"))
    while True:
        giving = state.filter(F.col("out").isNotNull()).select(F.col("id").alias("near"), (F.col("step") / F.col("out")).alias("share"))
        got = out.joined(giving, count).groupBy(F.col("far").alias("id")).agg(F.sum(F.col("copies") * F.col("share")).alias("got"))
        step = damping * (F.coalesce("got", F.lit(0.0)) + idle / count)
        state = state.withColumnRenamed("step", "before").join(got, "id", "left").withColumn("step", step)
        state = state.select("id", "out", "before", "step", (F.col("total") + F.col("step")).alias("total")).checkpoint()
        factor = F.when(F.col("before") > 0, F.col("step") / F.col("before"))
        kept = F.coalesce(F.sum(F.when(F.col("out").isNull(), F.col("step"))), F.lit(0.0))
        low, high, share, left, idle = state.agg(
            F.min(factor), F.max(factor), F.max(F.col("step") / F.col("total")), F.sum("step"), kept
        ).first()
        state = state.drop("before")
        if high < 1:
            least, most = low / (1 - low), high / (1 - high)
            if share * (most - least) <= tolerance:
                return state.select("id", (F.col("total") + F.col("step") * (least + most) / 2).alias("influence"))
        # Where steps swing to and fro, their sum still shrinks by the damping.
        if left * damping / (1 - damping) <= tolerance * start:
            return state.select("id", F.col("total").alias("influence"))
