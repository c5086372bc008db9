"""Social-site member jobs: per-age statistics, SQL over a shared view, loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.quality import write_checked
from quarry.session import output_dir
from quarry.sources.tables import read_table

# Name of the global (cross-session) view of the member table.
PEOPLE_VIEW = "people"

# Members aged 13 to 19, asked in SQL of the global view.
TEENAGERS_SQL = f"SELECT id, name, age, num_friends FROM global_temp.{PEOPLE_VIEW} WHERE age BETWEEN 13 AND 19"


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")


def average_friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean friend count per non-NULL age; NULL friend counts are skipped."""
    people = _people(spark, data_dir).filter(F.col("age").isNotNull())
    return people.groupBy("age").agg(F.avg("num_friends").alias("avg_friends"))


def register_people_view(spark: SparkSession, data_dir: str) -> None:
    """Register the member table as a global view, visible to every session of the application."""
    _people(spark, data_dir).createOrReplaceGlobalTempView(PEOPLE_VIEW)


def teenagers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All member records aged 13 to 19, asked in SQL of the shared view from a new session."""
    register_people_view(spark, data_dir)
    return spark.newSession().sql(TEENAGERS_SQL)


def people_report(spark: SparkSession, data_dir: str, show_teenagers: int = 20) -> DataFrame:
    """Head count per age (NULL its own group), in age order.

    Registers the shared view first and answers the teenager query in SQL over it from
    another session. The whole answer is written to a table; its first ``show_teenagers``
    rows are printed as a preview (0 prints nothing).
    """
    register_people_view(spark, data_dir)
    path = output_dir(spark, "teenagers", data_dir)
    spark.newSession().sql(TEENAGERS_SQL).write.mode("overwrite").parquet(path)
    if show_teenagers:
        spark.read.parquet(path).show(show_teenagers, truncate=False)
    people = spark.table(f"global_temp.{PEOPLE_VIEW}")
    return people.groupBy("age").agg(F.count(F.lit(1)).alias("n")).orderBy("age")


def classify_people(people: DataFrame) -> DataFrame:
    """Members with a ``reason`` column: NULL when complete and plausible, else why not."""
    reason = (
        F.when(
            F.col("id").isNull() | F.col("name").isNull() | F.col("age").isNull() | F.col("num_friends").isNull(),
            F.lit("incomplete"),
        )
        .when(F.trim(F.col("name")) == F.lit(""), F.lit("blank name"))
        .when((F.col("age") < 0) | (F.col("age") > 120), F.lit("impossible age"))
        .when(F.col("num_friends") < 0, F.lit("negative friend count"))
    )
    return people.select("*", reason.alias("reason"))


def load_people(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Distinct valid member records with trimmed names; invalid ones go to quarantine."""
    classified = classify_people(_people(spark, data_dir))
    clean_cols = [F.col("id"), F.trim(F.col("name")).alias("name"), F.col("age"), F.col("num_friends")]
    path = out_path or output_dir(spark, "people", data_dir)
    return write_checked(classified, clean_cols, path, dedupe=True)


# Reference SQL (DuckDB dialect) over the raw people table.
AVERAGE_FRIENDS_BY_AGE_SQL = "SELECT age, avg(num_friends) AS avg_friends FROM people WHERE age IS NOT NULL GROUP BY age"

PEOPLE_REPORT_SQL = "SELECT age, count(*) AS n FROM people GROUP BY age"

TEENAGERS_REFERENCE_SQL = "SELECT id, name, age, num_friends FROM people WHERE age BETWEEN 13 AND 19"

LOAD_PEOPLE_SQL = """
SELECT DISTINCT id, trim(name) AS name, age, num_friends FROM people
WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND num_friends IS NOT NULL
  AND trim(name) <> '' AND age BETWEEN 0 AND 120 AND num_friends >= 0
"""
