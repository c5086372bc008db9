"""Laws of the queries without SQL, on the table set with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from quarry.plans import films, shop


def test_distinct_raters_bound_on_odd_rows(spark, odd_dir):
    est = {r.item_id: r.raters for r in films.approx_distinct_raters(spark, odd_dir).collect()}
    exact = {
        r.item_id: r.n
        for r in spark.read.parquet(f"{odd_dir}/ratings.parquet").filter("item_id IS NOT NULL")
        .groupBy("item_id").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    assert all(abs(est[i] - exact[i]) <= 0.1 * exact[i] + 1 for i in exact)


def test_sample_is_a_sub_multiset(spark, odd_dir):
    sample = Counter(map(tuple, films.sample_ratings(spark, odd_dir, fraction=0.3, seed=5).collect()))
    original = Counter(map(tuple, spark.read.parquet(f"{odd_dir}/ratings.parquet").collect()))
    assert not (sample - original)
    n = sum(original.values())
    assert abs(sum(sample.values()) - 0.3 * n) <= 5 * math.sqrt(n * 0.3 * 0.7)


def test_quantiles_come_from_the_amounts(spark, odd_dir):
    amounts = {r.amount for r in spark.read.parquet(f"{odd_dir}/purchases.parquet").collect() if r.amount is not None}
    got = shop.approx_spend_quantiles(spark, odd_dir).collect()
    assert [r.q for r in got] == [0.5, 0.9, 0.99] and all(r.amount in amounts for r in got)
