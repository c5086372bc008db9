"""Cosine similarity, thresholds, ranking and skew handling on small hand-built ratings."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from quarry.operators import similarity as sim
from quarry.operators import skew

SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE"
# (user, item, rating): user 3 rates 10 and 30 only, users 4 has a zero rating.
SMALL = [(1, 10, 5.0), (1, 20, 5.0), (1, 30, 1.0), (2, 10, 3.0), (2, 20, 4.0), (3, 10, 4.0), (3, 30, 2.0),
         (4, 40, 0.0), (4, 50, 3.0)]


def brute_force_pairs(rows):
    by_user = defaultdict(list)
    for u, i, r in rows:
        if i is not None and r is not None:
            by_user[u].append((i, r))
    acc = defaultdict(lambda: [0.0, 0.0, 0.0, 0])
    for entries in by_user.values():
        for (ia, ra), (ib, rb) in itertools.product(entries, entries):
            if ia < ib:
                s = acc[(ia, ib)]
                s[0] += ra * rb
                s[1] += ra * ra
                s[2] += rb * rb
                s[3] += 1
    out = {}
    for key, (sxy, sxx, syy, n) in acc.items():
        den = math.sqrt(sxx) * math.sqrt(syy)
        out[key] = (0.0 if den == 0 else sxy / den, n)
    return out


def as_dict(df):
    return {(r.item_a, r.item_b): (r.score, r.strength) for r in df.collect()}


def test_small_case_scores(spark):
    pairs = as_dict(sim.item_similarity(spark.createDataFrame(SMALL, SCHEMA)))
    assert set(pairs) == {(10, 20), (10, 30), (20, 30), (40, 50)}
    assert pairs[(10, 20)][0] == pytest.approx(0.990992, abs=1e-6) and pairs[(10, 20)][1] == 2
    assert pairs[(10, 30)][0] == pytest.approx(0.907959, abs=1e-6) and pairs[(10, 30)][1] == 2
    assert pairs[(20, 30)] == (pytest.approx(1.0), 1)
    assert pairs[(40, 50)] == (0.0, 1)


def test_neighbours_of_one_item_use_strict_thresholds(spark):
    ratings = spark.createDataFrame(SMALL, SCHEMA)
    near = sim.filter_similar_pairs(sim.item_neighbors(ratings, 20), 0.97, 1)
    assert [r.item_id for r in near.collect()] == [10]
    assert sim.filter_similar_pairs(sim.item_neighbors(ratings, 20), 0.97, 2).count() == 0


def random_ratings(seed, users=40, items=15, heavy_user_rows=120):
    rnd = random.Random(seed)
    rows = []
    for u in range(users):
        for _ in range(rnd.randint(1, 8)):
            rows.append((u, rnd.randint(1, items), float(rnd.randint(1, 5))))
    # One heavy user with repeated (user, item) rows, and odd rows with NULLs.
    rows += [(999, rnd.randint(1, items), float(rnd.randint(0, 5))) for _ in range(heavy_user_rows)]
    rows += [(5, None, 3.0), (6, 3, None)]
    return rows


@pytest.mark.parametrize("rows_per_slice", [20_000, 7])
def test_all_pairs_match_brute_force_with_and_without_slicing(spark, rows_per_slice):
    rows = random_ratings(1)
    got = as_dict(sim.item_similarity(spark.createDataFrame(rows, SCHEMA), rows_per_slice=rows_per_slice))
    want = brute_force_pairs(rows)
    assert set(got) == set(want)
    for key, (score, strength) in want.items():
        assert got[key][1] == strength
        assert got[key][0] == pytest.approx(score, abs=1e-9)


def test_a_hot_user_is_copied_along_grid_bands_only(spark):
    ratings = spark.createDataFrame([(1, i, 3.0) for i in range(100)] + [(2, 1, 1.0), (2, 2, 5.0)], SCHEMA)
    hot = skew.hot_keys(ratings, "user_id", 10)
    left, right = skew.grid(ratings, hot, "user_id", ["item_id", "rating"])
    assert left.count() == right.count() == 100 * 10
    cells = [skew.GRID_ROW, skew.GRID_COLUMN]
    met = left.withColumnRenamed("item_id", "a").join(right.withColumnRenamed("item_id", "b"), cells)
    assert met.count() == met.select("a", "b").distinct().count() == 100 * 100
    assert met.groupBy(*cells).count().agg({"count": "max"}).first()[0] <= 4 * 10 * 10


@pytest.mark.parametrize("min_strength", [0, 3, 12, 1_000])
def test_items_that_cannot_be_strong_leave_before_pairing(spark, min_strength):
    rows = random_ratings(4) + [(u, 100 + u, 4.0) for u in range(40)] + [(77, 200, 1.0)] * 30
    ratings = spark.createDataFrame(rows, SCHEMA)
    kept = sim.pairable_ratings(ratings, min_strength)
    strong = {k: v for k, v in brute_force_pairs(rows).items() if v[1] > min_strength}
    got = {k: v for k, v in as_dict(sim.item_similarity(kept)).items() if v[1] > min_strength}
    assert got.keys() == strong.keys()
    assert all(got[k] == (pytest.approx(strong[k][0], abs=1e-9), strong[k][1]) for k in got)
    assert sim.co_ratings(kept).count() <= sim.co_ratings(sim.valid_ratings(ratings)).count()
    if min_strength == 12:
        assert kept.select("item_id").distinct().count() <= 15


@pytest.mark.parametrize("max_broadcast_rows,rows_per_slice", [(2_000_000, 20_000), (0, 20_000), (0, 5)])
def test_one_item_equals_filtered_all_pairs(spark, max_broadcast_rows, rows_per_slice):
    rows = random_ratings(2)
    ratings = spark.createDataFrame(rows, SCHEMA)
    want = {}
    for (a, b), v in brute_force_pairs(rows).items():
        if a == 3:
            want[b] = v
        elif b == 3:
            want[a] = v
    got = sim.item_neighbors(ratings, 3, rows_per_slice=rows_per_slice, max_broadcast_rows=max_broadcast_rows)
    got = {r.item_id: (r.score, r.strength) for r in got.collect()}
    assert set(got) == set(want)
    for item, (score, strength) in want.items():
        assert got[item][1] == strength and got[item][0] == pytest.approx(score, abs=1e-9)


def test_rank_ties_break_on_rounded_score_then_strength_then_id(spark):
    rows = [(1, 0.9999999999999999, 3), (2, 1.0, 3), (3, 1.0, 5), (4, 0.5, 9)]
    df = spark.createDataFrame(rows, "item_id BIGINT, score DOUBLE, strength BIGINT")
    ranked = sim.rank_top_k(df, sim.neighbor_order("item_id"), 3).collect()
    assert [(r.item_id, r.rank) for r in ranked] == [(3, 1), (1, 2), (2, 3)]


def test_neighbors_top_k_keeps_k_per_item_both_directions(spark):
    pairs = spark.createDataFrame(
        [(1, 2, 0.99, 10), (1, 3, 0.98, 10), (2, 3, 0.995, 20), (1, 4, 0.5, 99)],
        "item_a BIGINT, item_b BIGINT, score DOUBLE, strength BIGINT",
    )
    got = {(r.item_id, r.neighbor_id): r.rank for r in sim.neighbors_top_k(pairs, 0.97, 5, 1).collect()}
    assert got == {(1, 2): 1, (2, 3): 1, (3, 2): 1}


def test_plans_have_no_cartesian_product_or_python(spark):
    ratings = spark.createDataFrame(random_ratings(3), SCHEMA)
    for df in [sim.item_similarity(ratings), sim.item_neighbors(ratings, 3)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_flagship_reads_only_needed_columns(spark, sf0001):
    from quarry.plans import films

    plan = films.similar_items(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "rated_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_groups_of_copies_join_as_weighted_rows(spark):
    # Made-up ratings: one user repeats the same two rows hundreds of times.
    rows = [(1, 3, 4.0)] * 300 + [(1, 7, 2.0)] * 200 + [(1, 9, 5.0), (2, 3, 1.0), (2, 7, 5.0)]
    ratings = spark.createDataFrame(rows, SCHEMA)
    want = brute_force_pairs(rows)
    got = as_dict(sim.item_similarity(ratings))
    assert set(got) == set(want) and got[(3, 7)][1] == 300 * 200 + 1
    for key, (score, strength) in want.items():
        assert got[key] == (pytest.approx(score, abs=1e-9), strength)
    near = {r.item_id: (r.score, r.strength) for r in sim.item_neighbors(ratings, 3).collect()}
    assert near == {7: (pytest.approx(want[(3, 7)][0], abs=1e-9), want[(3, 7)][1]),
                    9: (pytest.approx(want[(3, 9)][0], abs=1e-9), want[(3, 9)][1])}
    joined = sim.co_ratings(sim.valid_ratings(ratings)).count()
    assert joined == 4


def test_neighbour_table_from_a_written_pair_table(spark, sf0001, scratch):
    from quarry.plans import films

    pairs = films.item_similarity(spark, sf0001, out_path=f"{scratch}/pairs")
    assert pairs.count() > 0
    direct = films.item_neighbors_top_k(spark, sf0001, min_strength=1, out_path=f"{scratch}/n1")
    reused = films.item_neighbors_top_k(spark, sf0001, min_strength=1, out_path=f"{scratch}/n2", pairs_path=f"{scratch}/pairs")
    assert as_rounded_rows(direct) == as_rounded_rows(reused)


def as_rounded_rows(df):
    return sorted(tuple(round(v, 12) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_pairs_are_summed_where_they_arise(spark):
    plan = sim.item_similarity(spark.createDataFrame(random_ratings(5), SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and ("item_a" in line or "_sxy" in line)]
    assert "SortMergeJoin" not in plan


def test_no_task_holds_the_pairs_of_two_blocks(spark):
    rows = random_ratings(7, items=200) + [(None, 1, 2.0), (None, 2, 2.0)]
    ratings = spark.createDataFrame(rows, SCHEMA)
    held = sim.co_ratings(sim.valid_ratings(ratings), partitions=12).select(F.spark_partition_id().alias("task"), sim.BLOCK).distinct().collect()
    assert len({r.task for r in held}) == len({r[sim.BLOCK] for r in held}) == len(held) == 13
    want = brute_force_pairs([r for r in rows if r[0] is not None])
    got = as_dict(sim.item_similarity(ratings, partitions=12))
    assert got == {k: (pytest.approx(score, abs=1e-9), n) for k, (score, n) in want.items()}


def test_a_block_holds_four_million_pairs(spark):
    # Made-up ratings: one user with 4,000 films has 7,998,000 pairs.
    ratings = spark.range(4_000).select(F.lit(1).cast("bigint").alias("user_id"), F.col("id").alias("item_id"), F.lit(3.0).alias("rating"))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        plan = sim.co_ratings(ratings)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert re.search(r"RepartitionByExpression .*_block.*, 3\b", plan)


def test_all_pairs_of_ids_of_all_sizes(spark):
    ids = [1, 2**31 - 1, 2**31, 2**32 + 1, 2**62 + 5, -1, -(2**40), 0]
    rows = [(u, i, float(1 + (u + k) % 5)) for u in range(4) for k, i in enumerate(ids) for _ in range(1 + (k == u))]
    want = brute_force_pairs(rows)
    for rows_per_slice in (20_000, 3):
        got = as_dict(sim.item_similarity(spark.createDataFrame(rows + [(None, 1, 2.0), (None, 2, 2.0)], SCHEMA), rows_per_slice, 2))
        assert got == {k: (pytest.approx(score, abs=1e-9), n) for k, (score, n) in want.items()}


def test_neighbours_build_the_pairs_once(spark):
    pairs = sim.item_similarity(spark.createDataFrame(random_ratings(6), SCHEMA))
    count = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [_block")
    assert count(pairs) == count(sim.neighbors_top_k(pairs, 0.5, 1, 3)) == 1
