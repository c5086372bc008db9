"""Set operations, cogroups, per-key lists and user functions on small made-up tables."""

from __future__ import annotations

import pandas as pd
from quarry.operators.udf import flat_map_rows, map_batches


def test_user_functions_see_none_for_missing_values(spark):
    df = spark.createDataFrame([(1, None), (2, 2.5)], "id BIGINT, x DOUBLE")

    def fn(row):
        yield {"id": row["id"], "missing": row["x"] is None}
        if row["x"] is not None:
            yield {"id": row["id"] * 10, "missing": False}

    got = sorted(map(tuple, flat_map_rows(df, fn, "id BIGINT, missing BOOLEAN").collect()))
    assert got == [(1, True), (2, False), (20, False)]
    doubled = map_batches(df, lambda pdf: pd.DataFrame({"id": pdf["id"], "y": pdf["x"] * 2}), "id BIGINT, y DOUBLE")
    assert sorted(map(tuple, doubled.collect()), key=str) == [(1, None), (2, 5.0)]


def test_user_function_may_yield_nothing_for_a_whole_batch(spark):
    df = spark.range(50).selectExpr("id", "CAST(id AS DOUBLE) AS x").repartition(4)

    def only_large(row):
        if row["id"] >= 45:
            yield {"id": row["id"], "half": row["x"] / 2}

    got = sorted(r.id for r in flat_map_rows(df, only_large, "id BIGINT, half DOUBLE").collect())
    assert got == [45, 46, 47, 48, 49]
