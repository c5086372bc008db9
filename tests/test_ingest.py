"""Rating ingestion with quarantine, latest-wins merging, catalog loading."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators.quality import latest_by_key
from quarry.sources.merge_store import LatestTable
from quarry.sources.tables import SCHEMAS

T = datetime.datetime


def write_table(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


RATINGS = [
    (1, 10, 4.0, T(2020, 1, 1)), (1, 10, 4.0, T(2020, 1, 1)), (1, 10, 2.0, T(2021, 1, 1)),
    (1, 10, 5.0, T(2021, 1, 1)), (2, 10, 3.5, T(2020, 1, 1)), (2, None, 3.0, T(2020, 1, 1)),
    (3, 11, None, T(2020, 1, 1)), (3, 11, 6.0, None), (3, 11, 1.0, T(2019, 5, 5)), (2**40, 2**35, 5.0, T(2022, 2, 2)),
]


def test_merge_store_skips_applied_batches_and_orders_do_not_matter(spark, scratch):
    rows = spark.createDataFrame([(1, 1, 1.0, T(2020, 1, 1)), (1, 1, 2.0, T(2019, 1, 1))], SCHEMAS["ratings"])
    newer, older = rows.filter(F.col("rating") == 1.0), rows.filter(F.col("rating") == 2.0)
    a = LatestTable(spark, os.path.join(scratch, "a"), ["user_id", "item_id"], ["rated_at", "rating"])
    b = LatestTable(spark, os.path.join(scratch, "b"), ["user_id", "item_id"], ["rated_at", "rating"])
    assert a.merge("new", newer) and a.merge("old", older)
    assert b.merge("old", older) and b.merge("new", newer)
    assert not b.merge("new", newer)
    assert a.current().collect() == b.current().collect() == [tuple(newer.first())]
    assert b.version() == 2


def test_latest_by_key_prefers_higher_rating_on_time_tie(spark):
    rows = spark.createDataFrame([(1, 1, 2.0, T(2020, 1, 1)), (1, 1, 5.0, T(2020, 1, 1))], SCHEMAS["ratings"])
    assert latest_by_key(rows, ["user_id", "item_id"], ["rated_at", "rating"]).first().rating == 5.0


def test_merge_reads_the_stored_version_without_a_shuffle_and_survives_a_new_catalog(spark, scratch):
    rows = spark.createDataFrame(
        [(u, i, float(1 + (u + i) % 5), T(2020, 1, 1)) for u in range(30) for i in range(20)], SCHEMAS["ratings"]
    )
    store = LatestTable(spark, os.path.join(scratch, "s"), ["user_id", "item_id"], ["rated_at", "rating"], buckets=4)
    assert store.merge("first", rows)
    newer = rows.filter(F.col("user_id") < 3).withColumn("rated_at", F.lit(T(2022, 1, 1)))
    plan = store._combine(store.current(), newer, 4)._jdf.queryExecution().executedPlan().toString()
    # The stored side is read bucket by bucket; only the batch is shuffled (to reduce it,
    # then into the bucket layout).
    assert "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert store.merge("second", newer)
    before = sorted(map(tuple, store.current().collect()))
    spark.sql(f"DROP TABLE {store._table_name(store._log()[-1].folder)}")
    reopened = LatestTable(spark, os.path.join(scratch, "s"), ["user_id", "item_id"], ["rated_at", "rating"])
    assert sorted(map(tuple, reopened.current().collect())) == before
    assert sum(1 for r in before if r[3] == T(2022, 1, 1)) == 60


def test_a_small_batch_rewrites_only_the_ranges_it_touches(spark, scratch):
    """Merges of small, wide and growing batches against a dictionary that keeps the latest row of each key."""
    store = LatestTable(spark, os.path.join(scratch, "r"), ["user_id", "item_id"], ["rated_at", "rating"], buckets=2, rows_per_range=100)
    kept = {}

    def merge(name, rows):
        for user, item, rating, at in rows:
            kept[user, item] = max(kept.get((user, item), (T(1, 1, 1), 0.0)), (at, rating))
        assert store.merge(name, spark.createDataFrame(rows, SCHEMAS["ratings"]))
        assert sorted(map(tuple, store.current().collect())) == sorted((u, i, r, at) for (u, i), (at, r) in kept.items())
        return store._log()[-1]

    first = merge("first", [(u, i, 3.0, T(2020, 1, 1)) for u in [*range(99), 2**50] for i in range(10)])
    assert len(first.ranges) == 10 and first.rows == 1000
    small = merge("small", [(98, 3, 5.0, T(2021, 1, 1)), (2**60, 1, 1.0, T(2020, 1, 1)), (97, 2, 1.0, T(2019, 1, 1))])
    assert len(small.ranges) == 1 and small.rows == 1001
    files = {os.path.relpath(f, store.path).split("/")[0] for f in (x.removeprefix("file:") for x in store.current().inputFiles())}
    assert files == {f"v={first.folder}", f"v={small.folder}"}
    assert spark.read.parquet(f"{store.path}/v={small.folder}").count() < 150
    grown = merge("grown", [(u, i, 2.0, T(2020, 1, 1)) for u in range(200, 320) for i in range(10)])
    assert grown.split == 1 and len(grown.ranges) == 1
    again = merge("again", [(-5, 1, 2.0, T(2020, 1, 1))])
    assert again.split == 4 and len(again.ranges) > 20
    reopened = LatestTable(spark, store.path, ["user_id", "item_id"], ["rated_at", "rating"])
    assert merge("last", [(-5, 1, 4.0, T(2022, 1, 1))]).ranges == [0]
    assert reopened.current().count() == len(kept)


def test_an_empty_first_batch(spark, scratch):
    store = LatestTable(spark, os.path.join(scratch, "e"), ["user_id", "item_id"], ["rated_at", "rating"])
    assert store.merge("none", spark.createDataFrame([], SCHEMAS["ratings"]))
    assert store.current().collect() == []
    assert store.merge("one", spark.createDataFrame([(1, 1, 2.0, T(2020, 1, 1))], SCHEMAS["ratings"]))
    assert store.current().count() == 1
