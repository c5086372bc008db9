"""Error bounds of approximate and random queries, and where Python runs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quarry.plans import custom, films


def test_approx_distinct_raters_error(spark, sf001):
    est = {r.item_id: r.raters for r in films.approx_distinct_raters(spark, sf001).collect()}
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet").filter("item_id IS NOT NULL")
    exact = {r.item_id: r.n for r in ratings.groupBy("item_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[i] - exact[i]) <= 0.1 * exact[i] + 1 for i in exact)
    within = sum(abs(est[i] - exact[i]) <= 0.05 * exact[i] + 1 for i in exact)
    assert within >= 0.99 * len(exact)


def test_sample_size_and_repeatability(spark, sf001):
    f = 0.05
    sample = films.sample_ratings(spark, sf001, fraction=f, seed=3)
    n = spark.read.parquet(f"{sf001}/ratings.parquet").count()
    k = sample.count()
    assert abs(k - n * f) <= 5 * math.sqrt(n * f * (1 - f))
    again = films.sample_ratings(spark, sf001, fraction=f, seed=3)
    assert sorted(map(str, sample.collect())) == sorted(map(str, again.collect()))
    original = spark.read.parquet(f"{sf001}/ratings.parquet")
    assert sample.exceptAll(original).count() == 0


def test_preview_rows_are_copies(spark, sf0001):
    rows = films.preview_rows(spark, sf0001, n=7)
    assert rows.count() == 7
    assert rows.exceptAll(spark.read.parquet(f"{sf0001}/ratings.parquet")).count() == 0


def test_python_only_in_the_user_function_query(spark, sf0001):
    assert "MapInArrow" in custom.apply_user_function(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for query in [films.item_popularity, films.item_rating_stats, films.items_rated_by_user, films.item_cogroup]:
        plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Pandas" not in plan


def test_user_filter_reaches_the_scan(spark, sf0001):
    plan = films.user_history(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(user_id,1)" in plan
