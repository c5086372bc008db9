"""Shop purchase jobs: exact spend per customer and spend quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

SPEND_QUANTILES = [0.5, 0.9, 0.99]


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact decimal total per customer (refunds subtract), smallest total first.

    Decimal sums are exact, so totals do not depend on partitioning or order.
    """
    purchases = read_table(spark, data_dir, "purchases")
    totals = purchases.groupBy("customer_id").agg(F.sum("amount").cast("decimal(38,2)").alias("total"))
    return totals.orderBy("total", "customer_id")


def approx_spend_quantiles(
    spark: SparkSession, data_dir: str, quantiles: list[float] = SPEND_QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of purchase amounts, one row per quantile.

    ``percentile_approx`` keeps a mergeable summary per task; the rank error is at most
    N / ``accuracy``, and every answer is an amount that occurs in the data.
    """
    purchases = read_table(spark, data_dir, "purchases").filter(F.col("amount").isNotNull())
    qs = F.array(*[F.lit(q) for q in quantiles])
    row = purchases.agg(F.percentile_approx("amount", qs, accuracy).alias("amounts"))
    pairs = F.arrays_zip(qs.alias("q"), F.col("amounts").alias("amount"))
    return row.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.amount").cast("decimal(12,2)").alias("amount")
    )


# Reference SQL (DuckDB dialect) over the raw purchases table.
CUSTOMER_SPEND_SQL = "SELECT customer_id, CAST(sum(amount) AS DECIMAL(38,2)) AS total FROM purchases GROUP BY customer_id"
