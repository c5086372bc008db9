"""Comparing a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "ratings", "titles", "people", "readings", "purchases", "book_lines",
    "adjacency_lines", "hero_names", "points", "access_lines",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normalise(value, digits: int = 6):
    """A hashable, tolerance-free form of a value: floats rounded, lists as tuples."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value == value.to_integral() else str(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v, digits)) for k, v in value.items()))
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(normalise(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 6) -> None:
    """Spark rows equal DuckDB rows as multisets, column names equal, floats rounded."""
    names, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = multiset([tuple(r) for r in spark_df.collect()], digits)
    want = multiset(expected, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
