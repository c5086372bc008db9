"""Write-and-read-back jobs for the file formats: JSON lines, Parquet, gzip CSV, text lines.

Each writes a table to a new folder below the work folder and returns what an explicit-
schema read of that folder gives, so the result shows exactly what survives the format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import attach_titles
from quarry.session import fresh_dir
from quarry.sources import files, text
from quarry.sources.tables import SCHEMAS, read_table


def export_ratings_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings written as JSON lines and read back with the declared schema."""
    path = fresh_dir(spark, "export", "ratings_json")
    files.write_json(read_table(spark, data_dir, "ratings"), path)
    return files.read_json(spark, path, SCHEMAS["ratings"])


def export_ratings_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings written as Parquet files and read back."""
    path = fresh_dir(spark, "export", "ratings_parquet")
    read_table(spark, data_dir, "ratings").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_purchases_csv_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases written as headerless gzip CSV and read back with the declared schema."""
    path = fresh_dir(spark, "export", "purchases_csv")
    files.write_csv(read_table(spark, data_dir, "purchases"), path, compression="gzip")
    return files.read_csv(spark, path, SCHEMAS["purchases"])


def hero_names_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character names written as lines ``id "name"`` and loaded from them; lines without an id or a name go to a table of rejects."""
    path = fresh_dir(spark, "export", "hero_names_text")
    quoted = F.concat(F.lit('"'), "name", F.lit('"'))
    text.write_lines(read_table(spark, data_dir, "hero_names"), [F.col("hero_id"), quoted], f"{path}/lines", sep=" ")
    names = text.read_vertex_names(spark, f"{path}/lines")
    fits = F.col("hero_id").isNotNull() & F.col("name").isNotNull()
    text.read_lines(spark, f"{path}/lines").filter(~F.col("value").rlike(r'(?s)^\s*-?\d+\s*".*"[^"]*$')).write.parquet(f"{path}/rejected")
    return names.filter(fits)


def rated_films_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and catalogue written as ``::`` lines and loaded from them: every rating with its film's title."""
    path = fresh_dir(spark, "export", "rated_films_text")
    ratings = read_table(spark, data_dir, "ratings")
    text.write_lines(ratings, [F.col(c) for c in ratings.columns], f"{path}/ratings")
    text.write_lines(read_table(spark, data_dir, "titles"), [F.col("item_id"), F.col("title")], f"{path}/titles")
    loaded = text.read_ratings_text(spark, f"{path}/ratings", sep="::")
    rated = attach_titles(loaded, text.read_title_lines(spark, f"{path}/titles"))
    return rated.select("user_id", "item_id", "title", "rating", "rated_at")


def people_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member records written as comma-separated lines and loaded from them; lines that do not fit go to a table of rejects."""
    path = fresh_dir(spark, "export", "people_text")
    people = read_table(spark, data_dir, "people")
    text.write_lines(people, [F.col(c) for c in people.columns], f"{path}/lines", sep=",")
    return text.read_people_csv(spark, f"{path}/lines", rejected=f"{path}/rejected")


def readings_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather observations written as comma-separated lines and loaded from them; lines that do not fit go to a table of rejects."""
    path = fresh_dir(spark, "export", "readings_text")
    readings = read_table(spark, data_dir, "readings")
    fields = [F.translate(c, ",", " ") if kind == "string" else F.col(c) for c, kind in readings.dtypes]
    text.write_lines(readings, fields, f"{path}/lines", sep=",")
    return text.read_readings_csv(spark, f"{path}/lines", rejected=f"{path}/rejected")


def points_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled points written as lines ``label,x`` and loaded from them; lines that do not fit go to a table of rejects."""
    path = fresh_dir(spark, "export", "points_text")
    text.write_lines(read_table(spark, data_dir, "points"), [F.col("label"), F.col("x")], f"{path}/lines", sep=",")
    return text.read_points_csv(spark, f"{path}/lines", rejected=f"{path}/rejected").select("label", "x")


def catalog_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film catalogue written as pipe-separated lines and loaded from them; lines that do not fit go to a table of rejects."""
    path = fresh_dir(spark, "export", "catalog_text")
    fields = [F.col("item_id"), F.col("title"), F.translate("release_date", "|", " ")]
    text.write_lines(read_table(spark, data_dir, "titles"), fields, f"{path}/lines", sep="|")
    films = text.read_titles_text(spark, f"{path}/lines", encoding="UTF-8", open_title=True, rejected=f"{path}/rejected")
    return films.select("item_id", "title", "release_date")


# Reference SQL (DuckDB dialect): a lossless round trip returns the table unchanged.
EXPORT_RATINGS_SQL = "SELECT user_id, item_id, rating, rated_at FROM ratings"
EXPORT_PURCHASES_SQL = "SELECT customer_id, item_id, amount FROM purchases"
HERO_NAMES_FROM_TEXT_SQL = "SELECT hero_id, translate(name, chr(10) || chr(13), '  ') AS name FROM hero_names"
RATED_FILMS_FROM_TEXT_SQL = """
SELECT user_id, r.item_id, nullif(translate(title, chr(10) || chr(13), '  '), '') AS title, rating, rated_at
FROM ratings r LEFT JOIN titles t ON r.item_id = t.item_id
"""
PEOPLE_FROM_TEXT_SQL = "SELECT id, nullif(translate(name, chr(10) || chr(13), '  '), '') AS name, age, num_friends FROM people"
POINTS_FROM_TEXT_SQL = "SELECT label, x FROM points"
_IN_LINE = "translate({}, ',' || chr(10) || chr(13), '   ')"
READINGS_FROM_TEXT_SQL = f"""
SELECT {_IN_LINE.format("station_id")} AS station_id, {_IN_LINE.format("obs_date")} AS obs_date,
       {_IN_LINE.format("obs_type")} AS obs_type, value, {_IN_LINE.format("m_flag")} AS m_flag,
       {_IN_LINE.format("q_flag")} AS q_flag, {_IN_LINE.format("s_flag")} AS s_flag,
       nullif({_IN_LINE.format("obs_time")}, '') AS obs_time
FROM readings
"""
CATALOG_FROM_TEXT_SQL = """
SELECT item_id, nullif(translate(title, chr(10) || chr(13), '  '), '') AS title,
       nullif(translate(release_date, '|' || chr(10) || chr(13), '   '), '') AS release_date
FROM titles
"""
