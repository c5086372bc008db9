"""Tokenisers and word counts on small made-up lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions.text import strip_non_ascii, whitespace_tokens, word_tokens
from quarry.plans.books import count_tokens

LINES = ["Don't stop, don't!", "Café caf a_b"]


def counts(spark, lines, tokens):
    df = spark.createDataFrame([(t,) for t in lines], "text STRING")
    return {r.word: r.n for r in count_tokens(df, tokens(F.col("text"))).collect()}


def test_raw_tokens_keep_case_and_punctuation(spark):
    got = counts(spark, LINES, whitespace_tokens)
    assert got == {"Don't": 1, "stop,": 1, "don't!": 1, "Café": 1, "caf": 1, "a_b": 1}


def test_unicode_separators_split_raw_tokens(spark):
    got = counts(spark, ["a b　c\td  e\u0085f", "", "   "], whitespace_tokens)
    assert got == {"a": 1, "b": 1, "c": 1, "d": 1, "e": 1, "f": 1}


def test_normalised_words(spark):
    got = counts(spark, LINES, word_tokens)
    assert got == {"don": 2, "t": 2, "stop": 1, "café": 1, "caf": 1, "a_b": 1}


def test_final_sigma_curly_apostrophe_and_combining_marks(spark):
    got = counts(spark, ["ΟΔΟΣ it’s éx 12-b"], word_tokens)
    assert got == {"οδος": 1, "it": 1, "s": 1, "e": 1, "x": 1, "12": 1, "b": 1}


def test_strip_non_ascii_keeps_rows_apart(spark):
    df = spark.createDataFrame([("café", 1), ("caf", 2), ("ή", 3)], "word STRING, n BIGINT")
    rows = df.select(strip_non_ascii(F.col("word")).alias("w"), "n").filter(F.col("w") != "").collect()
    assert sorted((r.w, r.n) for r in rows) == [("caf", 1), ("caf", 2)]


def test_tokenisers_agree_with_an_independent_implementation(spark):
    import random

    import regex

    # Made-up strings over letters, accents, combining marks, Greek capitals (final sigma),
    # digits, punctuation and several kinds of spaces.
    alphabet = list("abcXYZéÉçΣΑΒσςΩ0129_'’-.,!?") + ["́", " ", "  ", "\t", " ", "　", " ", "\u0085"]
    rnd = random.Random(11)
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 40))) for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, text STRING")
    got = {
        r.i: (list(r.raw), list(r.words))
        for r in df.select("i", whitespace_tokens(F.col("text")).alias("raw"), word_tokens(F.col("text")).alias("words")).collect()
    }
    for i, t in enumerate(texts):
        raw = [x for x in regex.split(r"[\t-\r\x1c-\x1f\x85\p{Z}]+", t) if x]
        words = [x for x in regex.split(r"[^\p{L}\p{N}_]+", t.lower()) if x]
        assert got[i] == (raw, words), t
