"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import word_tokens
from quarry.operators import graph
from quarry.operators import similarity as sim
from quarry.plans import books, shop


def as_rounded(rows, digits=9):
    return sorted(tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("parts", [1, 7])
def test_similarity_is_partition_independent(spark, sf0001, parts):
    ratings = spark.read.parquet(f"{sf0001}/ratings.parquet")
    base = as_rounded(sim.item_similarity(ratings).collect())
    spread = as_rounded(sim.item_similarity(ratings.repartition(parts), partitions=parts + 2).collect())
    assert spread == base


def test_exact_decimal_totals_do_not_depend_on_order(spark, sf001, scratch):
    purchases = spark.read.parquet(f"{sf001}/purchases.parquet")
    shuffled = purchases.orderBy(F.rand(3)).repartition(5)
    shuffled.write.mode("overwrite").parquet(os.path.join(scratch, "purchases.parquet"))
    a = sorted(map(tuple, shop.customer_spend(spark, sf001).collect()), key=str)
    b = sorted(map(tuple, shop.customer_spend(spark, scratch).collect()), key=str)
    assert a == b


def test_word_counts_and_bfs_do_not_depend_on_partitioning(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/book_lines.parquet")
    one = sorted(map(tuple, books.count_tokens(lines.coalesce(1), word_tokens(F.col("text"))).collect()))
    many = sorted(map(tuple, books.count_tokens(lines.repartition(9), word_tokens(F.col("text"))).collect()))
    assert one == many
    adjacency = spark.read.parquet(f"{sf0001}/adjacency_lines.parquet")
    sides = [graph.edge_side(graph.edge_multiplicity(graph.edges(part)), "src", "dst") for part in (adjacency.coalesce(1), adjacency.repartition(6))]
    d1, d2 = (sorted(map(tuple, graph.bfs_distances(side, 1).collect())) for side in sides)
    assert d1 == d2
