"""Applying a user's own row function to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.skew import spread_input
from quarry.operators.udf import flat_map_rows
from quarry.sources.tables import read_table

LIKES_SCHEMA = "user_id BIGINT, item_id BIGINT, liked BOOLEAN, stars STRING"


def rating_to_likes(row: dict):
    """An example user function: a 1-5 star rating becomes a like flag and a star bar.

    Rows without an item or with a rating outside 1 to 5 produce nothing.
    """
    rating = row["rating"]
    if row["item_id"] is None or rating is None or rating not in (1.0, 2.0, 3.0, 4.0, 5.0):
        return
    yield {"user_id": row["user_id"], "item_id": row["item_id"], "liked": rating >= 4, "stars": "*" * int(rating)}


def apply_user_function(spark: SparkSession, data_dir: str, fn=rating_to_likes, schema: str = LIKES_SCHEMA) -> DataFrame:
    """Run ``fn`` over every ratings row, in parallel Arrow batches, returning what it yields."""
    return flat_map_rows(spread_input(read_table(spark, data_dir, "ratings")), fn, schema)


# Reference SQL (DuckDB dialect) for the example row function.
APPLY_USER_FUNCTION_SQL = """
SELECT user_id, item_id, rating >= 4 AS liked, repeat('*', CAST(rating AS INTEGER)) AS stars
FROM ratings WHERE item_id IS NOT NULL AND rating IN (1, 2, 3, 4, 5)
"""
