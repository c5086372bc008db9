"""Readers for the raw text layouts of the workload, producing the declared table schemas.

Each reader returns the same columns and types as the corresponding Parquet table
(``quarry.sources.tables.SCHEMAS``), so every job can run on data delivered as text.
Fields that do not parse become NULL instead of failing the read; lines are never
dropped, except blank lines where noted. ``import_text_tables`` writes the tables in the
folder layout the jobs read.

Layouts:

=============  ===============================================================
ratings        ``user item rating time``, separated by blanks/tabs or ``::``
titles         ``item|title|release-date|...`` or ``item::title::Genre|Genre``
people         ``id,name,age,friends``
readings       ``station,yyyyMMdd,element,value,m-flag,q-flag,s-flag,HHmm``
purchases      ``customer,item,amount``
points         ``label,x`` (label first)
book_lines     free text, one file per book
adjacency      ``vertex neighbour neighbour ...``
hero_names     ``id "name"``
access_lines   raw log lines, one file per delivery
=============  ===============================================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.skew import bounded_broadcast
from quarry.session import checkpoint_dir
from quarry.sources.tables import SCHEMAS, table_path

EPOCH = "1970-01-01 00:00:00"
BLANKS = r"[ \t]+"
# Fits every whole number, but no date or time: those have a hyphen or colon after a digit.
MAYBE_NUMBER = r"^\D*\d[^:-]*$"
# Largest table of file splits (one row each) that is broadcast when numbering lines.
MAX_BROADCAST_SPLITS = 1_000_000
# Quote character that never occurs, so quotes in fields are ordinary characters.
NO_QUOTE = "\u0000"


def hadoop_path(path: str) -> str:
    """``path`` with the retired ``s3n://`` scheme replaced by ``s3a://``."""
    return "s3a://" + path[len("s3n://"):] if path.startswith("s3n://") else path


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Lines of text files (local, HDFS or object-store paths): one column ``value``."""
    lines = spark.read.text(hadoop_path(path))
    return lines if encoding == "UTF-8" else lines.select(F.decode(F.col("value").cast("binary"), encoding).alias("value"))


def _literal(sep: str) -> str:
    """A pattern that matches ``sep`` as it is written."""
    return rf"\Q{sep}\E"


def _fields(line: Column, sep: str) -> Column:
    pattern = BLANKS if sep == "whitespace" else _literal(sep)
    return F.split(F.trim(line), pattern)


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Seconds since 1970-01-01 (text) as a time without time zone; NULL when not a number.

    A cast that fails raises and catches an error inside Spark, which costs far more than the test before it.
    """
    number = F.when(seconds.rlike(MAYBE_NUMBER), seconds.try_cast("bigint"))
    return F.timestamp_add("SECOND", number, F.lit(EPOCH).cast("timestamp_ntz"))


def read_ratings_text(spark: SparkSession, path: str, sep: str = "whitespace", strict: bool = False) -> DataFrame:
    """Rating lines ``user item rating time``, separated by blanks/tabs (default) or e.g. ``::``.

    A field that does not convert is NULL; with ``strict`` a line without a valid user,
    item and rating fails the job instead. The time field is optional: seconds since 1970, or a date and time.
    """
    fields = _fields(F.col("value"), sep)
    lines = read_lines(spark, path).filter(F.trim(F.col("value")) != "")
    user = _field(fields, 0).try_cast("bigint")
    item = _field(fields, 1).try_cast("bigint")
    rating = _field(fields, 2).try_cast("double")
    if strict:
        lines = _fail_on(lines, [user.isNull(), item.isNull(), rating.isNull()])
    return lines.select(
        user.alias("user_id"),
        item.alias("item_id"),
        rating.alias("rating"),
        F.coalesce(epoch_seconds_to_timestamp(_field(fields, 3)), _field(fields, 3).try_cast("timestamp_ntz")).alias("rated_at"),
    )


def read_titles_text(
    spark: SparkSession,
    path: str,
    sep: str = "|",
    encoding: str = "ISO-8859-1",
    genres_field: bool | None = None,
    genre_names: list[str] | None = None,
    first_flag: int = 5,
    open_title: bool = False,
    rejected: str | None = None,
) -> DataFrame:
    """Film catalog lines ``item<sep>title<sep>third...``, decoded with ``encoding``.

    With ``sep='|'`` the third field is the release date; with ``sep='::'`` it is a
    ``|``-separated genre list (``genres_field`` overrides the choice). A pipe layout that
    ends in one 0/1 flag field per genre gets its ``genres`` from ``genre_names``, the
    genre of each flag field in order, starting at field ``first_flag`` (0-based).
    With ``open_title`` the lines have three fields and the title may hold ``sep`` itself; empty texts are
    NULL, and lines that do not fit go to ``rejected`` (see ``read_delimited``).
    """
    if open_title:
        layout = [("item_id", "bigint"), ("title", "string"), ("release_date", "string")]
        films = read_delimited(spark, path, layout, sep, open_field="title", rejected=rejected, encoding=encoding)
        texts = {c: F.nullif(F.col(c), F.lit("")) for c in ("title", "release_date")}
        return films.withColumns(texts).withColumn("genres", F.array().cast("array<string>"))
    with_genres = (sep != "|") if genre_names is None and genres_field is None else bool(genres_field)
    n_fields = first_flag + len(genre_names) if genre_names else 3
    raw = (
        spark.read.option("sep", sep)
        .option("quote", NO_QUOTE)
        .option("encoding", encoding)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .schema(", ".join(f"f{i} STRING" for i in range(n_fields)))
        .csv(hadoop_path(path))
    )
    if genre_names:
        flagged = [F.when(F.trim(F.col(f"f{first_flag + i}")) == "1", F.lit(g)) for i, g in enumerate(genre_names)]
        genres = F.filter(F.array(*flagged), lambda g: g.isNotNull())
    elif with_genres:
        genres = F.when(F.col("f2").isNull() | (F.col("f2") == ""), F.array().cast("array<string>")).otherwise(
            F.split(F.col("f2"), r"\|")
        )
    else:
        genres = F.array().cast("array<string>")
    return raw.select(
        F.trim(F.col("f0")).try_cast("bigint").alias("item_id"),
        F.col("f1").alias("title"),
        (F.lit(None).cast("string") if with_genres else F.col("f2")).alias("release_date"),
        genres.alias("genres"),
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    names_and_types: list[tuple[str, str]],
    sep: str = ",",
    strict: bool = False,
    required: int | None = None,
    open_field: str | None = None,
    rejected: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Headerless delimited lines; quotes are ordinary characters, extra fields are ignored.

    Every field is read as text and converted with ``try_cast``, so a bad value is NULL
    and a short line has NULLs at its end. With ``strict``, a line with fewer than
    ``required`` fields (default: all) or a non-empty field that does not convert fails
    the job instead, naming the line. With ``rejected`` such lines are written to that
    folder (column ``value``) and left out. The text field ``open_field`` may hold ``sep`` itself:
    it takes all that the fields before and after it leave.
    """
    lines = read_lines(spark, path, encoding).filter(F.trim(F.col("value")) != "")
    fields = F.split(F.regexp_replace(F.col("value"), r"\r$", ""), _literal(sep))
    if open_field:
        at = [name for name, _ in names_and_types].index(open_field)
        more = F.greatest(F.size(fields) - len(names_and_types), F.lit(0))
        middle = F.array_join(F.slice(fields, at + 1, more + 1), sep)
        rest = F.slice(fields, more + at + 2, F.lit(len(names_and_types)))
        fields = F.concat(F.slice(fields, 1, at), F.array(middle), rest)
    needed = len(names_and_types) if required is None else required
    cols, problems = [], [F.size(fields) < F.lit(needed)]
    for i, (name, dtype) in enumerate(names_and_types):
        value = _field(fields, i)
        if dtype == "string":
            cols.append(value.alias(name))
            continue
        typed = F.trim(value).try_cast(dtype)
        problems.append(typed.isNull() & (F.trim(value) != F.lit("")))
        cols.append(typed.alias(name))
    if strict:
        lines = _fail_on(lines, problems)
    if rejected:
        misfit = F.coalesce(F.greatest(*[F.coalesce(p, F.lit(False)) for p in [*problems, F.lit(False)]]), F.lit(False))
        lines.filter(misfit).write.parquet(rejected)
        lines = lines.filter(~misfit)
    return lines.select(*cols)


def _fail_on(lines: DataFrame, problems: list[Column]) -> DataFrame:
    """Fail the job at the first line (column ``value``) for which any problem holds."""
    bad = F.coalesce(problems[0], F.lit(False))
    for p in problems[1:]:
        bad = bad | F.coalesce(p, F.lit(False))
    failure = F.raise_error(F.concat(F.lit("malformed line: "), F.col("value")))
    return lines.filter(F.when(bad, failure.cast("boolean")).otherwise(F.lit(True)))


def read_people_csv(spark: SparkSession, path: str, strict: bool = False, rejected: str | None = None) -> DataFrame:
    """Lines ``id,name,age,num_friends``; the name may hold commas, an empty one is NULL."""
    layout = [("id", "bigint"), ("name", "string"), ("age", "int"), ("num_friends", "int")]
    people = read_delimited(spark, path, layout, strict=strict, open_field="name", rejected=rejected)
    return people.withColumn("name", F.nullif(F.col("name"), F.lit("")))


def read_readings_csv(spark: SparkSession, path: str, strict: bool = False, rejected: str | None = None) -> DataFrame:
    names = ["station_id", "obs_date", "obs_type", "value", "m_flag", "q_flag", "s_flag", "obs_time"]
    types = ["string", "string", "string", "double", "string", "string", "string", "string"]
    df = read_delimited(spark, path, list(zip(names, types)), strict=strict, required=4, rejected=rejected)
    # Flags are '' when unset, never NULL; a missing time stays NULL.
    fixed = {c: F.coalesce(F.col(c), F.lit("")) for c in ("m_flag", "q_flag", "s_flag")}
    fixed["obs_time"] = F.when(F.col("obs_time") != "", F.col("obs_time"))
    return df.withColumns(fixed).select(*names)


def read_purchases_csv(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    return read_delimited(
        spark, path, [("customer_id", "bigint"), ("item_id", "bigint"), ("amount", "decimal(12,2)")], strict=strict
    )


def read_points_csv(spark: SparkSession, path: str, strict: bool = False, rejected: str | None = None) -> DataFrame:
    """``label,x`` lines; ``point_id`` numbers the lines (stable for the same files and splits)."""
    df = read_delimited(spark, path, [("label", "double"), ("x", "double")], strict=strict, rejected=rejected)
    return df.select((F.monotonically_increasing_id() + 1).alias("point_id"), "label", "x")


def read_book_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of each book file: ``book_id`` from the file path, 1-based ``line_no``.

    Files are read in ordinary splits, so a very large book is spread over many tasks.
    Lines are numbered within each split, and each split is offset by the line counts of
    the earlier splits of the same file (a table of one row per split). The numbered
    lines are checkpointed so the numbering cannot change when a task is retried.
    """
    checkpoint_dir(spark)
    lines = spark.read.text(hadoop_path(path)).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("text"),
    ).checkpoint(eager=True)
    splits = lines.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    offsets, _ = bounded_broadcast(offsets, MAX_BROADCAST_SPLITS)
    numbered = lines.join(offsets, ["_file", "_block"])
    return numbered.select(
        F.xxhash64("_file").alias("book_id"),
        (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("int").alias("line_no"),
        "text",
    )


def read_adjacency_text(spark: SparkSession, path: str) -> DataFrame:
    """Adjacency lines with a unique ``line_id`` (stable for the same files and splits)."""
    return read_lines(spark, path).select(
        (F.monotonically_increasing_id() + 1).alias("line_id"), F.col("value").alias("line")
    )


def read_vertex_names(spark: SparkSession, path: str) -> DataFrame:
    """Lines ``id "name"``; the name is the text between the first and last double quote.

    Every line gives a row. Where a line has no such quotes, what follows its id is the name, and a
    line without an id has a NULL one.
    """
    line = F.col("value")
    quoted = r'(?s)^[^"]*"(.*)"[^"]*$'
    rest = F.trim(F.regexp_replace(line, r"^\s*-?\d+(\s|$)", ""))
    return read_lines(spark, path).select(
        F.regexp_extract(line, r'^\s*(-?\d+)(?=[\s"]|$)', 1).try_cast("bigint").alias("hero_id"),
        F.when(line.rlike(quoted), F.regexp_extract(line, quoted, 1)).otherwise(rest).alias("name"),
    )


def one_line(text: Column) -> Column:
    """``text`` with each line feed and carriage return replaced by a blank, so that it fits a text line."""
    return F.translate(text, "\n\r", "  ")


def write_lines(df: DataFrame, fields: list[Column], path: str, sep: str = "::") -> None:
    """Write one line per row of ``df``: its ``fields`` as text, separated by ``sep``; NULL is an empty field."""
    texts = [F.coalesce(one_line(f.cast("string")), F.lit("")) for f in fields]
    df.select(F.array_join(F.array(*texts), sep).alias("value")).write.text(path)


def read_title_lines(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """Catalogue lines ``item<sep>title`` as ``(item_id, title)``; the title may hold ``sep`` itself, an empty one is NULL."""
    line = F.col("value")
    title = F.when(F.contains(line, F.lit(sep)), F.substring(line, F.instr(line, sep) + len(sep), F.length(line)))
    return read_lines(spark, path).select(
        F.substring_index(line, sep, 1).try_cast("bigint").alias("item_id"), F.nullif(title, F.lit("")).alias("title")
    )


def read_access_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw log lines with their file and the file's modification time as arrival time."""
    lines = spark.read.text(hadoop_path(path))
    return lines.select(
        (F.monotonically_increasing_id() + 1).alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.col("value").alias("line"),
    )


READERS = {
    "ratings": read_ratings_text,
    "titles": read_titles_text,
    "people": read_people_csv,
    "readings": read_readings_csv,
    "purchases": read_purchases_csv,
    "points": read_points_csv,
    "book_lines": read_book_lines,
    "adjacency_lines": read_adjacency_text,
    "hero_names": read_vertex_names,
    "access_lines": read_access_log_files,
}


def import_text_tables(spark: SparkSession, sources: dict[str, str], out_dir: str, **options) -> dict[str, str]:
    """Read each ``table name -> text path`` with its reader and write ``<out_dir>/<name>.parquet``.

    ``options`` may hold per-table reader keyword arguments, e.g.
    ``ratings={'sep': '::'}``. Returns the written paths.
    """
    written = {}
    for name, path in sources.items():
        df = READERS[name](spark, path, **options.get(name, {}))
        target = table_path(out_dir, name)
        schema = StructType.fromDDL(SCHEMAS[name])
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("overwrite").parquet(target)
        written[name] = target
    return written
