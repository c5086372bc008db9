"""Word-frequency jobs over the lines of books.

Tokens are exploded from each line and counted with a map-side combined aggregation, so
frequent words never gather their occurrences in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import strip_non_ascii, whitespace_tokens, word_tokens
from quarry.operators.skew import spread_input
from quarry.session import checkpoint_dir
from quarry.sources.tables import read_table


def count_tokens(lines: DataFrame, tokens) -> DataFrame:
    """Occurrences of every token produced by the array expression ``tokens``: ``(word, n)``.

    Lines are spread over the cluster first when the input has few partitions, since
    tokenising is the expensive step.
    """
    return spread_input(lines).select(F.explode(tokens).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every raw whitespace-separated token, case, punctuation and accents kept."""
    lines = read_table(spark, data_dir, "book_lines")
    return count_tokens(lines, whitespace_tokens(F.col("text")))


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of lower-cased words (letters, digits, underscore), rarest first, ties by word."""
    lines = read_table(spark, data_dir, "book_lines")
    return count_tokens(lines, word_tokens(F.col("text"))).orderBy("n", "word")


def word_count_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised word counts with non-ASCII characters deleted after counting.

    Words that become equal are not merged, and words left empty are hidden, as the
    plain-ASCII report prints them.
    """
    counts = word_count_normalized(spark, data_dir)
    stripped = counts.select(strip_non_ascii(F.col("word")).alias("word"), "n")
    return stripped.filter(F.col("word") != F.lit(""))


def book_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each book apart: frequent in it, and found in few other books.

    A word scores its occurrences times ln((books + 1) / (books with it + 1)). Words are counted for each book
    first, so later steps handle a book's vocabulary and not its text.
    """
    checkpoint_dir(spark)
    words = spread_input(read_table(spark, data_dir, "book_lines")).select("book_id", F.explode(word_tokens(F.col("text"))).alias("word"))
    counts = words.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    books = counts.select("book_id").distinct().count()
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    score = F.col("n") * F.log(F.lit(books + 1) / (F.col("holders") + 1))
    order = Window.partitionBy("book_id").orderBy(F.round("score", 9).desc(), "word")
    ranked = counts.join(holders, "word").withColumn("score", score).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("book_id", "word", "n", "score", "rank")


# Reference SQL (DuckDB dialect): raw whitespace tokens, same character class as above.
WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM book_lines)
WHERE word <> ''
GROUP BY word
"""
