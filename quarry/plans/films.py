"""Film-rating jobs: popularity, rating statistics, similarity and per-user views.

Every job takes a session and the folder holding the raw tables, and returns a DataFrame.
Jobs that keep a result (the pair table, the neighbour table) write it below the
session's work folder and return the rows read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import similarity as sim
from quarry.operators.quality import latest_by_key
from quarry.operators.relational import attach_titles, catalog_ids, cogroup_sorted, sorted_values_with_repeats
from quarry.plans.catalog import UPSERT_LATEST_RATINGS_SQL, valid_rating_events
from quarry.session import output_dir
from quarry.sources.tables import read_table

# The film looked up when no item is given.
DEFAULT_ITEM = 50
# Default thresholds of the neighbour search: strict score and co-rating count.
MIN_SCORE = 0.97
MIN_STRENGTH = 50
TOP_K = 10


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "titles")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored rating value (NULL is its own group), in value order, NULL first."""
    return _ratings(spark, data_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.col("rating").asc_nulls_first()
    )


def ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating events and their mean stars per calendar year; events without a time form a year NULL."""
    return _ratings(spark, data_dir).groupBy(F.year("rated_at").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_stars")
    )


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users who began rating in a month, how many are active in each month from then on.

    A user is first reduced to the set of active months, which the period bounds however often the user rates.
    """
    months = F.collect_set(F.trunc("rated_at", "month")).alias("months")
    users = _ratings(spark, data_dir).filter(F.col("rated_at").isNotNull()).groupBy("user_id").agg(months)
    active = users.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    counts = active.groupBy("cohort", since).agg(F.count(F.lit(1)).alias("users"))
    began = F.max(F.when(F.col("months_since") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("users") / began)


def best_films_by_genre(spark: SparkSession, data_dir: str, min_ratings: int = 50, k: int = TOP_K) -> DataFrame:
    """The ``k`` films of each genre with the best mean of current ratings, among those with more than ``min_ratings``."""
    current = latest_by_key(valid_rating_events(_ratings(spark, data_dir)), ["user_id", "item_id"], ["rated_at", "rating"])
    stars = current.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_stars"))
    genres = _titles(spark, data_dir).select("item_id", "title", F.explode(F.array_distinct("genres")).alias("genre"))
    rated = genres.filter(F.col("genre").isNotNull()).join(stars.filter(F.col("n") > min_ratings), "item_id")
    order = [F.col("mean_stars").desc(), F.col("n").desc(), F.col("item_id")]
    return sim.top_k_per_group(rated, "genre", order, k).select("genre", "item_id", "title", "n", "mean_stars", "rank")


def popularity(ratings: DataFrame) -> DataFrame:
    """Ratings rows per non-NULL item id, every row counted: ``(item_id, n)``."""
    return ratings.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and title per film, least rated first (ties by id)."""
    counts = popularity(_ratings(spark, data_dir))
    return attach_titles(counts, _titles(spark, data_dir)).select("item_id", "title", "n").orderBy("n", "item_id")


def top_items(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most rated films with titles and a 1-based rank (ties by id).

    The top-k runs before the title join, so only k rows are joined.
    """
    counts = popularity(_ratings(spark, data_dir))
    top = sim.rank_top_k(counts, [F.col("n").desc(), F.col("item_id").asc()], k)
    return attach_titles(top, _titles(spark, data_dir), bounded=True).select("item_id", "title", "n", "rank").orderBy(
        "rank"
    )


def title_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog film with its rating count, 0 when never rated."""
    counts = popularity(_ratings(spark, data_dir))
    titles = _titles(spark, data_dir).select("item_id", "title")
    return titles.join(counts, "item_id", "left").select(
        "item_id", "title", F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings rows whose item is not in the catalog; NULL item ids are included.

    A NOT IN over the catalog written as a left anti join against the catalog keys,
    broadcast within a counted bound (an anti join never matches NULL, so NULL item ids
    stay).
    """
    ids = catalog_ids(_titles(spark, data_dir))
    return _ratings(spark, data_dir).join(ids, "item_id", "left_anti").select(
        "user_id", "item_id", "rating", "rated_at"
    )


def item_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film id in ratings or catalog: its sorted rating values and its sorted titles."""
    return cogroup_sorted(
        _ratings(spark, data_dir), _titles(spark, data_dir), "item_id", "rating", "title", "ratings", "titles"
    )


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, rated count, sum, mean, minimum and maximum rating per film, in one aggregation."""
    return (
        _ratings(spark, data_dir)
        .filter(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("rating").alias("n_rated"),
            F.sum("rating").alias("total"),
            F.avg("rating").alias("mean"),
            F.min("rating").alias("low"),
            F.max("rating").alias("high"),
        )
    )


def ratings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row summarising the ratings table: counts, sum and range of ratings, time span, users.

    The distinct-user count is a global distinct; Spark plans it as a partial aggregation
    by user followed by a count, so no single task sees all rows.
    """
    return _ratings(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("rating").alias("n_rated"),
        F.sum("rating").alias("total"),
        F.min("rating").alias("low"),
        F.max("rating").alias("high"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
        F.countDistinct("user_id").alias("users"),
    )


def approx_distinct_raters(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct raters per film (HyperLogLog++, relative standard deviation ``rsd``).

    Sketches merge map-side, so the shuffle carries one small sketch per film and task.
    """
    return (
        _ratings(spark, data_dir)
        .filter(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("raters"))
    )


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings table with exact repeated rows removed (NULLs compare equal)."""
    return _ratings(spark, data_dir).distinct()


def sample_ratings(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``."""
    return _ratings(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` rating rows, for a look at the data; reads only as many files as needed."""
    return _ratings(spark, data_dir).limit(n)


def user_history(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """Every rating row of one user with a non-NULL item, with titles, repeats kept.

    The user filter is pushed into the Parquet scan.
    """
    rows = _ratings(spark, data_dir).filter((F.col("user_id") == F.lit(user_id)) & F.col("item_id").isNotNull())
    return attach_titles(rows, _titles(spark, data_dir)).select("item_id", "title", "rating", "rated_at")


def items_rated_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: the sorted list of item ids rated (repeats kept) and its length."""
    rated = _ratings(spark, data_dir).filter(F.col("item_id").isNotNull())
    lists = sorted_values_with_repeats(rated, "user_id", "item_id", "items")
    return lists.select("user_id", "items", F.size("items").alias("n"))


def item_similarity_pairs(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    """All co-rated pairs with cosine score and strength, not yet written."""
    return sim.item_similarity(_ratings(spark, data_dir), **kwargs)


def item_similarity(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Score and strength of every co-rated film pair; the pair table is written as Parquet.

    Returns the table read back from ``out_path`` (default: ``item_similarity`` in the
    work folder), so the result is what was saved and its lineage starts at the files.
    """
    path = out_path or output_dir(spark, "item_similarity", data_dir)
    item_similarity_pairs(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def similar_items(
    spark: SparkSession,
    data_dir: str,
    item_id: int = DEFAULT_ITEM,
    min_score: float = MIN_SCORE,
    min_strength: int = MIN_STRENGTH,
    k: int = TOP_K,
) -> DataFrame:
    """The best ``k`` films similar to ``item_id`` above both strict thresholds, with titles.

    Only the query film's co-ratings are built; the result equals the all-pairs table
    filtered to pairs holding the film and ranked by rounded score, strength and id.
    """
    neighbours = sim.item_neighbors(_ratings(spark, data_dir), item_id)
    kept = sim.filter_similar_pairs(neighbours, min_score, min_strength)
    top = sim.rank_top_k(kept, sim.neighbor_order("item_id"), k)
    titled = attach_titles(top, _titles(spark, data_dir), bounded=True)
    return titled.select("item_id", "title", "score", "strength", "rank").orderBy("rank")


def item_neighbors_top_k(
    spark: SparkSession,
    data_dir: str,
    min_score: float = MIN_SCORE,
    min_strength: int = MIN_STRENGTH,
    k: int = TOP_K,
    out_path: str | None = None,
    pairs_path: str | None = None,
) -> DataFrame:
    """For every film its best ``k`` neighbours above the thresholds; written for lookups.

    With ``pairs_path`` the neighbours come from a pair table already written by
    ``item_similarity`` (skipping the pair aggregation); otherwise the pairs are computed,
    without the films that cannot reach ``min_strength`` with any other.

    The neighbour table keeps the window's partitioning by ``item_id`` and is sorted by
    item within each file, so Parquet statistics let a lookup of one film skip most row
    groups. (A range repartition would sample its input in an extra pass, recomputing
    the whole pair aggregation.) Returns the rows read back.
    """
    if pairs_path:
        pairs = spark.read.parquet(pairs_path)
    else:
        pairs = sim.item_similarity(sim.pairable_ratings(_ratings(spark, data_dir), min_strength))
    table = sim.neighbors_top_k(pairs, min_score, min_strength, k).select(
        "item_id", "neighbor_id", "score", "strength", "rank"
    )
    path = out_path or output_dir(spark, "item_neighbors", data_dir)
    table.sortWithinPartitions("item_id", "rank").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect) over the raw tables as views, used by the tests.

RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating"

ITEM_POPULARITY_SQL = """
SELECT r.item_id, t.title, count(*) AS n
FROM ratings r LEFT JOIN titles t ON t.item_id = r.item_id
WHERE r.item_id IS NOT NULL
GROUP BY r.item_id, t.title
"""

TOP_ITEMS_SQL = """
WITH c AS (SELECT item_id, count(*) AS n FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id),
ranked AS (SELECT item_id, n, CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank FROM c)
SELECT ranked.item_id, t.title, ranked.n, ranked.rank
FROM ranked LEFT JOIN titles t ON t.item_id = ranked.item_id
WHERE ranked.rank <= 10
"""

TITLE_RATING_COUNTS_SQL = """
SELECT t.item_id, t.title, coalesce(c.n, 0) AS n
FROM titles t LEFT JOIN (SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id) c ON c.item_id = t.item_id
"""

ORPHAN_RATINGS_SQL = """
SELECT r.user_id, r.item_id, r.rating, r.rated_at FROM ratings r
WHERE r.item_id IS NULL OR NOT EXISTS (SELECT 1 FROM titles t WHERE t.item_id = r.item_id)
"""

ITEM_COGROUP_SQL = """
WITH ids AS (
  SELECT item_id FROM ratings WHERE item_id IS NOT NULL
  UNION SELECT item_id FROM titles WHERE item_id IS NOT NULL
),
r AS (SELECT item_id, list_sort(list(rating) FILTER (WHERE rating IS NOT NULL)) AS ratings
      FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id),
t AS (SELECT item_id, list_sort(list(title) FILTER (WHERE title IS NOT NULL)) AS titles FROM titles GROUP BY item_id)
SELECT ids.item_id, coalesce(r.ratings, []::DOUBLE[]) AS ratings, coalesce(t.titles, []::VARCHAR[]) AS titles
FROM ids LEFT JOIN r ON r.item_id = ids.item_id LEFT JOIN t ON t.item_id = ids.item_id
"""

ITEM_RATING_STATS_SQL = """
SELECT item_id, count(*) AS n, count(rating) AS n_rated, sum(rating) AS total, avg(rating) AS mean,
       min(rating) AS low, max(rating) AS high
FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id
"""

RATINGS_SUMMARY_SQL = """
SELECT count(*) AS n, count(rating) AS n_rated, sum(rating) AS total, min(rating) AS low, max(rating) AS high,
       min(rated_at) AS first_at, max(rated_at) AS last_at, count(DISTINCT user_id) AS users
FROM ratings
"""

DISTINCT_RATINGS_SQL = "SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings"

USER_HISTORY_SQL = """
SELECT r.item_id, t.title, r.rating, r.rated_at
FROM ratings r LEFT JOIN titles t ON t.item_id = r.item_id
WHERE r.user_id = 1 AND r.item_id IS NOT NULL
"""

ITEMS_RATED_BY_USER_SQL = """
SELECT user_id, list_sort(list(item_id)) AS items, CAST(count(*) AS INTEGER) AS n
FROM ratings WHERE item_id IS NOT NULL GROUP BY user_id
"""

_PAIRS_SQL = """
r AS (SELECT user_id, item_id, rating FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL),
co AS (SELECT a.item_id AS item_a, b.item_id AS item_b, a.rating AS x, b.rating AS y
       FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id < b.item_id),
pairs AS (
  SELECT item_a, item_b,
         CASE WHEN sqrt(sum(x * x)) * sqrt(sum(y * y)) = 0 THEN 0.0
              ELSE sum(x * y) / (sqrt(sum(x * x)) * sqrt(sum(y * y))) END AS score,
         count(*) AS strength
  FROM co GROUP BY item_a, item_b
)"""

ITEM_SIMILARITY_SQL = f"WITH {_PAIRS_SQL} SELECT item_a, item_b, score, strength FROM pairs"

SIMILAR_ITEMS_SQL = f"""
WITH {_PAIRS_SQL},
kept AS (
  SELECT CASE WHEN item_a = {DEFAULT_ITEM} THEN item_b ELSE item_a END AS item_id, score, strength
  FROM pairs WHERE (item_a = {DEFAULT_ITEM} OR item_b = {DEFAULT_ITEM}) AND score > {MIN_SCORE} AND strength > {MIN_STRENGTH}
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY round(score, 9) DESC, strength DESC, item_id) AS INTEGER) AS rank FROM kept
)
SELECT ranked.item_id, t.title, ranked.score, ranked.strength, ranked.rank
FROM ranked LEFT JOIN titles t ON t.item_id = ranked.item_id
WHERE ranked.rank <= {TOP_K}
"""

ITEM_NEIGHBORS_TOP_K_SQL = f"""
WITH {_PAIRS_SQL},
kept AS (SELECT * FROM pairs WHERE score > {MIN_SCORE} AND strength > {MIN_STRENGTH}),
both_ways AS (
  SELECT item_a AS item_id, item_b AS neighbor_id, score, strength FROM kept
  UNION ALL SELECT item_b, item_a, score, strength FROM kept
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, strength DESC, neighbor_id)
              AS INTEGER) AS rank
  FROM both_ways
)
SELECT item_id, neighbor_id, score, strength, rank FROM ranked WHERE rank <= {TOP_K}
"""

RATINGS_BY_YEAR_SQL = """
SELECT CAST(year(rated_at) AS INT) AS year, count(*) AS n, avg(rating) AS mean_stars FROM ratings GROUP BY 1
"""

RATER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at) AS DATE) AS month FROM ratings WHERE rated_at IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY user_id),
n AS (SELECT cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_since, count(*) AS users
      FROM a JOIN c USING (user_id) GROUP BY ALL)
SELECT n.cohort, n.months_since, n.users, n.users / b.users AS share FROM n JOIN n b ON b.cohort = n.cohort AND b.months_since = 0
"""

BEST_FILMS_BY_GENRE_SQL = f"""
WITH s AS (SELECT item_id, count(*) AS n, avg(rating) AS mean_stars FROM ({UPSERT_LATEST_RATINGS_SQL}) GROUP BY item_id),
g AS (SELECT DISTINCT item_id, title, unnest(genres) AS genre FROM titles),
r AS (SELECT genre, item_id, title, n, mean_stars,
             CAST(row_number() OVER (PARTITION BY genre ORDER BY mean_stars DESC, n DESC, item_id) AS INT) AS rank
      FROM g JOIN s USING (item_id) WHERE n > 50 AND genre IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""
