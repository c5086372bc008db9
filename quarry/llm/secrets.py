"""Secrets in texts, told apart by who holds them: copied examples and credentials of one owner.

Patterns find the candidates. Their values are then counted over the whole corpus by distinct
owners and documents. A value that many owners or very many documents hold comes from a manual or a template; one
that a single owner holds in a few documents looks live. Long bare strings have no key word beside them to vouch for them, so
they are reported only when they look live. Everything runs on Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.graph import settled, small_side
from quarry.sources.tables import table_path

# A value held by so many owners is an example.
EXAMPLE_OWNERS = 3
# So is one in so many documents, even if all of them have one owner.
EXAMPLE_DOCUMENTS = 20
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds in the order in which spans with the same start are listed; each with its pattern and the group that is the value.
KINDS = {
    "assign": (ASSIGNED, 1),
    "access": (r"AKIA[A-Z0-9]{14,}", 0),
    "hex": (r"[0-9a-f]{16,}", 0),
    "bare": (r"[A-Za-z0-9+/_-]{24,}", 0),
}
ASSIGNED_LENGTH = 12
SPAN = "struct<start: bigint, kind: int, end: bigint, value: string>"


def _spans(text: Column, number: int, pattern: str, group: int) -> Column:
    """Every match of ``pattern`` with its place in code points, an empty list for most texts."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    value = (lambda m: F.regexp_extract(m, pattern, group)) if group else (lambda m: m)

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), value(x["match"]).alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("gap"), matches.alias("match"))
    empty = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("found"))
    return F.when(F.rlike(text, F.lit(pattern)), F.aggregate(pairs, start, add)["found"]).otherwise(empty)


def find_candidates(docs: DataFrame, owner: str) -> DataFrame:
    """(row, doc_id, owner, spans): one row for each document, with a number of its own, and its candidates in order."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(owner).cast("string").alias("owner"), text.alias("text"))
    for number, (kind, (pattern, group)) in enumerate(KINDS.items()):
        found = found.withColumn(kind, _spans(F.col("text"), number, pattern, group))
    base = F.concat(F.filter("assign", lambda s: F.length(s["value"]) >= ASSIGNED_LENGTH), "access", "hex")
    found = found.select("doc_id", "owner", base.alias("base"), "bare")
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    mixed = lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Z]") & s["value"].rlike("[a-z]")
    spans = F.array_sort(F.concat("base", F.filter("bare", lambda s: mixed(s) & apart(s))))
    return settled(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "owner", spans.alias("spans")))


def _judged(candidates: DataFrame) -> DataFrame:
    """(row, spans) of the rows with candidates, each span with ``live``: too few owners and documents hold its value for an example."""
    spans = candidates.select("row", "doc_id", "owner", F.explode("spans").alias("span"))
    # Rows that repeat a doc_id are one document; each row without one is a document of its own.
    document = F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.col("row")))
    holders = (
        spans.select(F.xxhash64("span.value").alias("hash"), "span.value", F.coalesce("owner", F.lit("")).alias("owner"), document.alias("document"))
        .groupBy("hash", "value")
        .agg(F.count_distinct("owner").alias("owners"), F.count_distinct("document").alias("documents"))
    )
    fields = [F.col(f"span.{f}") for f in ("start", "kind", "end", "value")]
    live = ((F.col("owners") < EXAMPLE_OWNERS) & (F.col("documents") < EXAMPLE_DOCUMENTS)).alias("live")
    return (
        spans.withColumn("hash", F.xxhash64("span.value"))
        .withColumn("value", F.col("span.value"))
        .join(holders, ["hash", "value"])
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct(*fields, live))).alias("spans"))
    )


def scan_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """(doc_id, spans) for each row of ``docs`` (doc_id, text and the column ``owner``).

    A span holds start and end in code points, its kind's number in KINDS, the secret value and ``live``.
    Null and empty texts have none. Rows without an owner count as one owner. Other columns are ignored.
    """
    found = find_candidates(docs, owner)
    reported = F.filter("spans", lambda s: (s["kind"] < len(KINDS) - 1) | s["live"])
    judged = _judged(found).select("row", reported.alias("spans"))
    none = F.array().cast("array<struct<start: bigint, kind: int, end: bigint, value: string, live: boolean>>")
    return found.drop("spans", "owner").join(judged, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def redact(docs: DataFrame, owner: str = "source", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every value that looks live replaced in its text; examples, other texts and columns stay.

    Rows that repeat a doc_id lose each other's values too; those without one are left as they are.
    """
    spans = scan_secrets(docs, owner)
    live = F.transform(F.filter("spans", lambda s: s["live"]), lambda s: s["value"])
    # Longer values first, so that one value inside another leaves no rest.
    values = spans.select("doc_id", F.explode(F.array_distinct(live)).alias("value")).filter("doc_id is not null").groupBy("doc_id")
    ordered = F.expr("array_sort(collect_set(value), (a, b) -> length(b) - length(a))")
    found = small_side(settled(values.agg(ordered.alias("_live"))), F.length(F.array_join("_live", "")) / 8)
    text = F.when(F.col("_live").isNull(), F.col("text")).otherwise(
        F.aggregate("_live", F.col("text"), lambda t, v: F.replace(t, v, F.lit(mark)))
    )
    return docs.join(found, "doc_id", "left").withColumn("text", text).select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with counts by kind and a digest of the spans of the fixed patterns."""
    spans = scan_secrets(spark.read.parquet(table_path(data_dir, "documents")))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda kept: F.array_join(F.transform(kept, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda test: F.size(F.filter("spans", test)).cast("bigint")
    # A test of one argument only: Spark passes an element's index to a second one.
    of_kind = lambda n: lambda s: s["kind"] == n
    return spans.select(
        "doc_id",
        *[count(of_kind(n)).alias(f"n_{kind}") for n, kind in enumerate(KINDS)],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < len(KINDS) - 1)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
    )
