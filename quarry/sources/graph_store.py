"""A graph parsed once from adjacency lines and stored in the layouts that the graph jobs read.

One version holds::

    rejected/            lines with a token that is not a 64-bit integer
    vertices/            (id, neighbors, degree), sorted by id over all files
    out/, into/          edges bucketed by their source and by their target, with hubs dealt over several buckets
    out_hubs/, into_hubs/

A lookup of one vertex reads only the pages whose range of ids holds it, and a search step reads the edges where
they lie. A version is used as long as the adjacency lines have not changed since it was made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.session import checkpoint_dir, path_fingerprint
from quarry.sources import versions
from quarry.sources.buckets import read_bucketed, write_bucketed

KEYS = ["near", "part"]
# Edges in a bucket on average, once there are enough of them to keep all cores busy.
EDGES_PER_BUCKET = 5_000_000
# Vertices that a lookup has to read at least.
VERTICES_PER_PAGE = 1_000


class GraphStore:
    """The graph of the adjacency lines (line_id, line) at ``lines_path``, stored below ``path``."""

    def __init__(self, spark: SparkSession, lines: DataFrame, lines_path: str, path: str):
        self.spark, self.lines, self.path = spark, lines, path.rstrip("/")
        self.fingerprint = path_fingerprint(spark, lines_path)

    def folder(self) -> str:
        """The version made from the lines as they are now; made first if there is none."""
        return versions.current(self.spark, self.path, self.fingerprint) or self.build()

    def build(self) -> str:
        """Parse the lines and store a new version."""
        return versions.publish(self.spark, self.path, self._write, self.fingerprint)

    def _write(self, folder: str) -> None:
        checkpoint_dir(self.spark)
        # Tokenising is the expensive step; all outputs start from the parsed lines.
        parsed = graph.parse_lines(self.lines).persist()
        try:
            parsed.filter("bad").select("line_id", "line").write.parquet(f"{folder}/rejected")
            ends = graph.parsed_vertex_lines(parsed)
            copies = graph.edge_multiplicity(ends.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))).checkpoint()
            vertices = graph.parsed_vertex_table(parsed)
            vertices = vertices.repartitionByRange("id").sortWithinPartitions("id")
            vertices.write.option("parquet.page.row.count.limit", VERTICES_PER_PAGE).parquet(f"{folder}/vertices")
        finally:
            parsed.unpersist()
        buckets = max(self.spark.sparkContext.defaultParallelism, copies.count() // EDGES_PER_BUCKET)
        for name, near, far in (("out", "src", "dst"), ("into", "dst", "src")):
            side = graph.edge_side(copies, near, far)
            side.hubs.write.parquet(f"{folder}/{name}_hubs")
            write_bucketed(side.edges, f"{folder}/{name}", KEYS, buckets)

    def vertices(self) -> DataFrame:
        """One row per vertex starting a line: (id, neighbors, degree)."""
        return self.spark.read.parquet(f"{self.folder()}/vertices")

    def side(self, name: str) -> graph.EdgeSide:
        """The edges from their source on (``out``), or from their target back (``into``)."""
        folder = self.folder()
        return graph.EdgeSide(read_bucketed(self.spark, f"{folder}/{name}", KEYS), self.spark.read.parquet(f"{folder}/{name}_hubs"))
