"""Item-to-item cosine similarity from co-ratings, and nearest-neighbour lists.

A co-rating is a pair of rows of one user for two different items ``item_a < item_b``;
``x`` is the rating of ``item_a``'s row and ``y`` that of ``item_b``'s row. Repeated
(user, item) rows are all kept, so one user can add several co-ratings to a pair. Per
pair::

    score    = sum(x*y) / (sqrt(sum(x*x)) * sqrt(sum(y*y)))   (0 when the denominator is 0)
    strength = number of co-ratings

The norms cover co-raters only and nothing is mean-centred. The three sums and the count
are ordinary aggregates. Pairs are far more than ratings, so ratings are sent to where their
pairs are summed, and the pairs themselves are never shuffled (``co_ratings``).

Exact repeats of a (user, item, rating) row are first collapsed into one row with a
weight ``w`` (map-side combined); a co-rating of two weighted rows stands for
``w_a * w_b`` co-ratings, so the sums become ``sum(x*y*w)`` and so on and the strength
``sum(w)``. The results are the same, and a group of copies, however large, joins as one
row.

The number of pairs is quadratic in each user's number of distinct rows; they are spread over the blocks
of the user's items, and the lists of users above ``rows_per_slice`` rows are cut into slices.
Neighbours of one item never build all pairs: that item's rows are joined to the same
users' other rows only. And where only strong pairs are wanted, items too rarely rated to have
one leave before any pair is built (``pairable_ratings``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators import skew
from quarry.session import checkpoint_dir

# A user with more ratings than this is spread over several join tasks, or paired in several lists of about this length.
DEFAULT_ROWS_PER_SLICE = 20_000
# Co-ratings per block of items; their sums are held by one task (about a GB if all pairs differ, as
# a pair takes some 120 bytes in each of the two steps of the aggregation).
DEFAULT_PAIRS_PER_PARTITION = 4_000_000
BLOCK = "_block"
# Largest set of items, kept for their possible strength, that is broadcast to the ratings.
MAX_BROADCAST_ITEMS = 5_000_000
# Largest set of one item's ratings that is broadcast to the join with all ratings.
MAX_BROADCAST_ITEM_ROWS = 2_000_000
# Scores are ranked after rounding to this many decimals, so that float noise in the last
# bits (several "1.0" scores that differ by 1e-16) does not decide the order.
RANK_DECIMALS = 9


def valid_ratings(ratings: DataFrame, user: str = "user_id", item: str = "item_id", rating: str = "rating") -> DataFrame:
    """Rows usable for similarity: non-NULL item and rating, values as stored."""
    return ratings.filter(F.col(item).isNotNull() & F.col(rating).isNotNull()).select(
        F.col(user).alias("user_id"), F.col(item).alias("item_id"), F.col(rating).alias("rating")
    )


def weighted_ratings(ratings: DataFrame) -> DataFrame:
    """``(user_id, item_id, rating, w)``: each distinct row once, with ``w`` its number of copies."""
    return ratings.groupBy("user_id", "item_id", "rating").agg(F.count(F.lit(1)).alias("w"))


def shuffle_partitions(spark) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def co_rating_plan(counts: DataFrame, rows_per_slice: int) -> tuple[int, int]:
    """Exact number of joined rows, sum of n(n-1)/2 over users' distinct rows, and number
    of hot users, from the per-user counts in one small job."""
    row = counts.agg(
        F.sum(F.col("count") * (F.col("count") - 1) / 2).alias("pairs"),
        F.count_if(F.col("count") > rows_per_slice).alias("hot"),
    ).first()
    return int(row["pairs"] or 0), int(row["hot"] or 0)


def co_ratings(
    ratings: DataFrame,
    rows_per_slice: int = DEFAULT_ROWS_PER_SLICE,
    partitions: int | None = None,
    pairs_per_partition: int = DEFAULT_PAIRS_PER_PARTITION,
) -> DataFrame:
    """Weighted co-ratings ``(BLOCK, user_id, item_a, item_b, x, y, w)`` of ``(user_id, item_id, rating)`` rows.

    Repeated rows are collapsed first (``weighted_ratings``); ``w`` is the number of
    co-ratings a joined row stands for. Items are dealt to blocks, which lie in a ring. A pair of items
    belongs to the block from which the other one is at most half the ring ahead. A user's list travels to each
    block of its items, cut to that half, and pairs are built there: all co-ratings of two items arise in one
    task, and an aggregate by BLOCK and both items needs no shuffle. The number of blocks follows
    the exact joined-row count (unless ``partitions`` is given). The list of a user with more than
    ``rows_per_slice`` rows is cut into slices, and each slice meets each other one.
    """
    rows = weighted_ratings(ratings.filter(F.col("user_id").isNotNull()))
    counts = skew.key_counts(rows, "user_id").persist()
    try:
        total, n_hot = co_rating_plan(counts, rows_per_slice)
        n = partitions or max(shuffle_partitions(ratings.sparkSession), math.ceil(total / pairs_per_partition))
        hot = skew.hot_keys(rows, "user_id", rows_per_slice, counts=counts) if n_hot else None
    finally:
        counts.unpersist()
    blocks = n | 1  # with an odd number, no two blocks lie exactly opposite
    # Sorted by rating, the ratings of a list compress to almost nothing.
    entries = F.sort_array(F.collect_list(F.struct("rating", "w", "item_id")))
    if hot is None:
        lists = rows.groupBy("user_id").agg(entries.alias("mine")).filter(F.size("mine") > 1).withColumn("others", F.col("mine"))
    else:
        cold = rows.join(hot, "user_id", "left_anti").groupBy("user_id").agg(entries.alias("mine"))
        cut = skew.split_rows(rows.join(hot.select("user_id"), "user_id"), hot, "user_id", ["item_id", "rating"])
        cut = cut.groupBy("user_id", skew.SLICE).agg(entries.alias("mine")).drop(skew.SLICE)
        met = cut.join(cut.withColumnRenamed("mine", "others"), "user_id")
        lists = cold.withColumn("others", F.col("mine")).unionByName(met)
    return _pairs(_dealt(lists, blocks), blocks)


def _block(item: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(item), F.lit(blocks)).cast("int")


def _dealt(lists: DataFrame, blocks: int) -> DataFrame:
    """Each user's lists once for each block of ``mine``: its ``own`` entries there, then those of ``others`` up to half the ring ahead.

    Ids travel as halves: ``high`` and the weights are arrays only where they differ within a list.
    Each block gets a partition of its own. A hash of so few numbers would put several blocks into one task, which
    would hold the sums of all their pairs.
    """
    placed = lambda name: F.transform(name, lambda e: e.withField(BLOCK, _block(e["item_id"], blocks))).alias(name)
    each = lists.select("user_id", placed("mine"), placed("others")).withColumn(BLOCK, F.explode(F.array_distinct(F.col(f"mine.{BLOCK}"))))
    own = F.filter("mine", lambda e: e[BLOCK] == F.col(BLOCK))
    ahead = F.filter("others", lambda e: F.pmod(e[BLOCK] - F.col(BLOCK), F.lit(blocks)) <= blocks // 2)
    cut = each.select("user_id", BLOCK, own.alias("a"), ahead.alias("b")).select("user_id", BLOCK, F.size("a").alias("own"), F.concat("a", "b").alias("both"))
    items = F.col("both.item_id")
    high = F.transform(items, lambda i: F.shiftright(i, 32).cast("int"))
    low = F.transform(items, lambda i: (i.bitwiseAND(F.lit(2**32 - 1)) - F.lit(2**31)).cast("int"))
    return cut.filter((F.size("both") > F.col("own")) & (F.array_min(items) < F.array_max(items))).select(
        "user_id",
        BLOCK,
        "own",
        F.col("both.rating").alias("rating"),
        low.alias("low"),
        F.get(high, F.lit(0)).alias("top"),
        F.when(F.array_min(high) < F.array_max(high), high).alias("high"),
        F.when(F.array_max("both.w") > 1, F.col("both.w")).alias("w"),
    ).repartitionById(blocks, BLOCK)


def _pairs(dealt: DataFrame, blocks: int) -> DataFrame:
    """Weighted co-ratings of each list's own entries with its other ones, the smaller item first."""
    at = lambda name, place: F.get(F.col(name), F.col(place))
    weight = lambda place: F.coalesce(at("w", place), F.lit(1).cast("bigint"))
    item = lambda place: F.shiftleft(F.coalesce(at("high", place), F.col("top")).cast("bigint"), 32) + at("low", place) + F.lit(2**31)
    own = dealt.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("own") - 1)))
    own = own.select("*", item("i").alias("one"), at("rating", "i").alias("r"), weight("i").alias("n"))
    pairs = own.withColumn("j", F.explode(F.sequence(F.col("own"), F.size("low") - 1))).withColumn("two", item("j"))
    # Two items of one block meet from both sides.
    inside = _block(F.col("two"), blocks) == F.col(BLOCK)
    pairs = pairs.filter((F.col("one") < F.col("two")) | ~inside)
    first = F.col("one") < F.col("two")
    return pairs.select(
        BLOCK,
        "user_id",
        F.least("one", "two").alias("item_a"),
        F.greatest("one", "two").alias("item_b"),
        F.when(first, F.col("r")).otherwise(at("rating", "j")).alias("x"),
        F.when(first, at("rating", "j")).otherwise(F.col("r")).alias("y"),
        (F.col("n") * weight("j")).alias("w"),
    )


def pairable_ratings(ratings: DataFrame, min_strength: int) -> DataFrame:
    """The ``valid_ratings`` of items that may have more than ``min_strength`` co-ratings with one other item.

    A user with ``n`` rows for an item adds at most ``n`` times the user's most rows for any item to
    the strength of each of its pairs. An item whose users add up to no more than the threshold has
    no pair above it, so leaving it out changes no other pair. Users who rated one item only add nothing.
    """
    rows = valid_ratings(ratings)
    counts = rows.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    users = counts.groupBy("user_id").agg(F.max("n").alias("most"), F.count(F.lit(1)).alias("items")).filter("items > 1")
    bounds = counts.join(users, "user_id").groupBy("item_id").agg(F.sum(F.col("n") * F.col("most")).alias("bound"))
    checkpoint_dir(ratings.sparkSession)
    items = bounds.filter(F.col("bound") > min_strength).select("item_id").checkpoint()
    items, _ = skew.bounded_broadcast(items, MAX_BROADCAST_ITEMS)
    return rows.join(items, "item_id", "left_semi").select("user_id", "item_id", "rating")


def cosine_by_key(pairs: DataFrame, keys: list[str], x: str = "x", y: str = "y", w: str | None = "w") -> DataFrame:
    """Per group of ``keys``: cosine ``score`` of the x and y columns and ``strength``.

    Each row counts ``w`` times (once when ``w`` is None); strength is the weighted row count.
    """
    weight = F.col(w).cast("double") if w else F.lit(1.0)
    agg = pairs.groupBy(*keys).agg(
        F.sum(F.col(x) * F.col(y) * weight).alias("_sxy"),
        F.sum(F.col(x) * F.col(x) * weight).alias("_sxx"),
        F.sum(F.col(y) * F.col(y) * weight).alias("_syy"),
        (F.sum(F.col(w)) if w else F.count(F.lit(1))).cast("bigint").alias("strength"),
    )
    denom = F.sqrt("_sxx") * F.sqrt("_syy")
    score = F.when(denom == 0, F.lit(0.0)).otherwise(F.col("_sxy") / denom)
    return agg.select(*keys, score.alias("score"), F.col("strength"))


def item_similarity(
    ratings: DataFrame, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE, partitions: int | None = None
) -> DataFrame:
    """Every co-rated pair: ``(item_a, item_b, score, strength)`` with ``item_a < item_b``."""
    pairs = co_ratings(valid_ratings(ratings), rows_per_slice, partitions)
    return cosine_by_key(pairs, [BLOCK, "item_a", "item_b"]).drop(BLOCK)


def filter_similar_pairs(pairs: DataFrame, min_score: float, min_strength: int) -> DataFrame:
    """Pairs above both thresholds; both tests are strict and use the unrounded score."""
    return pairs.filter((F.col("score") > F.lit(min_score)) & (F.col("strength") > F.lit(min_strength)))


def neighbor_order(neighbor: str = "neighbor_id") -> list:
    """Ranking order of neighbours: rounded score, then strength, both descending, then id."""
    return [F.round("score", RANK_DECIMALS).desc(), F.col("strength").desc(), F.col(neighbor).asc()]


def item_neighbors(
    ratings: DataFrame,
    item_id: int,
    rows_per_slice: int = DEFAULT_ROWS_PER_SLICE,
    max_broadcast_rows: int = MAX_BROADCAST_ITEM_ROWS,
) -> DataFrame:
    """Score and strength of every item co-rated with ``item_id``: ``(item_id, score, strength)``.

    Equal to the pairs of ``item_similarity`` that contain ``item_id``, with the other
    member as ``item_id``, without building any other pair. The query item's (weighted)
    rows are broadcast when a count bounds them, so the other rows are never shuffled
    before the final aggregation; a very popular item is joined by a shuffle on the user
    instead, with hot users split.
    """
    r = valid_ratings(ratings)
    # Only the film's own rows are collapsed into weighted rows: the join is linear in the
    # other rows, but copies of the film's rows would multiply them.
    query_rows = weighted_ratings(r.filter(F.col("item_id") == F.lit(item_id))).select(
        "user_id", F.col("rating").alias("q"), F.col("w").alias("wq")
    )
    others = r.filter(F.col("item_id") != F.lit(item_id)).withColumn("w", F.lit(1).cast("bigint"))
    query_rows, small = skew.bounded_broadcast(query_rows, max_broadcast_rows)
    if small:
        joined = others.join(query_rows, "user_id")
    else:
        hot = skew.hot_keys(others, "user_id", rows_per_slice)
        if hot is None:
            joined = others.join(query_rows, "user_id")
        else:
            split = skew.split_rows(others, hot, "user_id")
            copies = skew.replicate_rows(query_rows, hot, "user_id")
            joined = split.join(copies, ["user_id", skew.SLICE])
    before = F.lit(item_id) < F.col("item_id")
    oriented = joined.select(
        "item_id",
        F.when(before, F.col("q")).otherwise(F.col("rating")).alias("x"),
        F.when(before, F.col("rating")).otherwise(F.col("q")).alias("y"),
        (F.col("w") * F.col("wq")).alias("w"),
    )
    return cosine_by_key(oriented, ["item_id"])


def rank_top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a single top-k (each task keeps its best k), so only
    k rows per task reach the final step.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each ``group`` in ``order``, with a 1-based ``rank``.

    The rank filter lets Spark cut each task's rows to k per group before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def neighbors_top_k(pairs: DataFrame, min_score: float, min_strength: int, k: int) -> DataFrame:
    """For every item, its best ``k`` neighbours among the kept pairs, in both directions."""
    kept = filter_similar_pairs(pairs, min_score, min_strength)
    a, b = F.col("item_a"), F.col("item_b")
    ways = F.array(*(F.struct(x.alias("item_id"), y.alias("neighbor_id")) for x, y in ((a, b), (b, a))))
    both = kept.select(F.inline(ways), "score", "strength")  # a union would build all pairs twice
    return top_k_per_group(both, "item_id", neighbor_order("neighbor_id"), k)
