"""Raw text layouts read into the declared table schemas. All file contents are made up."""

from __future__ import annotations

import datetime
import decimal
import os
import re

from pyspark.sql.types import StructType

from quarry.plans import films, graph
from quarry.sources import text
from quarry.sources.tables import SCHEMAS


def write(folder, name, content, encoding="utf-8"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(content)
    return path


def schema_of(name):
    return StructType.fromDDL(SCHEMAS[name])


def test_ratings_whitespace_and_double_colon(spark, scratch):
    a = text.read_ratings_text(spark, write(scratch, "a.data", "196\t242\t3\t881250949\n186 302  3.5 891717742\n\nx 1 2 3\n"))
    rows = a.collect()
    assert rows[0] == (196, 242, 3.0, datetime.datetime(1997, 12, 4, 15, 55, 49))
    assert rows[1].rating == 3.5 and rows[2].user_id is None and len(rows) == 3
    b = text.read_ratings_text(spark, write(scratch, "b.dat", "1::1193::5::978300760\n"), sep="::")
    assert b.first() == (1, 1193, 5.0, datetime.datetime(2000, 12, 31, 22, 12, 40))


def test_rating_times_as_seconds_or_dates(spark, scratch):
    at = datetime.datetime
    times = {
        "881250949": at(1997, 12, 4, 15, 55, 49), " +60 ": at(1970, 1, 1, 0, 1), "-5": at(1969, 12, 31, 23, 59, 55),
        "2019": at(1970, 1, 1, 0, 33, 39), "2019-10-11": at(2019, 10, 11), "2019-10-11 11:20:29.000001": at(2019, 10, 11, 11, 20, 29, 1),
        "": None, "soon": None, "5-": None, "--5": None, "12.5": None,
    }
    path = write(scratch, "times.dat", "".join(f"{i}::1::3.0::{t}\n" for i, t in enumerate(times)))
    loaded = text.read_ratings_text(spark, path, sep="::")
    assert [r.rated_at for r in loaded.orderBy("user_id").collect()] == list(times.values())
    # A date is not tried as a number first: a cast that fails is slow.
    plan = loaded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as bigint)") == 3 and re.search(r"CASE WHEN RLIKE.* THEN try_cast", plan)


def test_titles_pipe_latin1_and_double_colon(spark, scratch):
    pipe = write(scratch, "t.item", "1|Toy Story (1995)|01-Jan-1995||http://x|0|1\n2|Café, \"Le\" (1990)||\n",
                 encoding="latin-1")
    rows = {r.item_id: r for r in text.read_titles_text(spark, pipe).collect()}
    assert rows[1].title == "Toy Story (1995)" and rows[1].release_date == "01-Jan-1995" and rows[1].genres == []
    assert rows[2].title == 'Café, "Le" (1990)'
    colon = write(scratch, "m.dat", "1::Toy Story (1995)::Animation|Comedy\n2::Heat (1995)::\n")
    rows = {r.item_id: r for r in text.read_titles_text(spark, colon, sep="::", encoding="UTF-8").collect()}
    assert rows[1].genres == ["Animation", "Comedy"] and rows[2].genres == [] and rows[1].release_date is None


def test_delimited_tables(spark, scratch):
    people = text.read_people_csv(spark, write(scratch, "p.csv", "0,Will,33,385\r\n1,Jean-Luc,26,2\r\n2,Bad,x,3\r\n"))
    assert people.collect() == [(0, "Will", 33, 385), (1, "Jean-Luc", 26, 2), (2, "Bad", None, 3)]
    readings = text.read_readings_csv(spark, write(scratch, "r.csv", "ITE00100554,18000101,TMAX,-75,,,E,\n"))
    assert readings.first() == ("ITE00100554", "18000101", "TMAX", -75.0, "", "", "E", None)
    purchases = text.read_purchases_csv(spark, write(scratch, "o.csv", "44,8602,37.19\n35,5368,65.89\n"))
    assert purchases.first() == (44, 8602, decimal.Decimal("37.19"))
    points = text.read_points_csv(spark, write(scratch, "x.txt", "-1.74,1.66\n1.24,-1.18\n"))
    assert sorted((r.label, r.x) for r in points.collect()) == [(-1.74, 1.66), (1.24, -1.18)]
    assert points.select("point_id").distinct().count() == 2


def test_books_graph_names_and_logs(spark, scratch):
    books = text.read_book_lines(spark, write(scratch, "books/b1.txt", "First line.\n\nThird  line\n"))
    assert [(r.line_no, r.text) for r in books.orderBy("line_no").collect()] == [
        (1, "First line."), (2, ""), (3, "Third  line")]
    adj = text.read_adjacency_text(spark, write(scratch, "g.txt", "1 2 3 \n2 1\n"))
    assert {r.line for r in adj.collect()} == {"1 2 3 ", "2 1"}
    names = text.read_vertex_names(spark, write(scratch, "n.txt", '1 "24-HOUR MAN/EMMANUEL"\n2 "A "B" C"\nbad\n'))
    assert names.collect() == [(1, "24-HOUR MAN/EMMANUEL"), (2, 'A "B" C'), (None, "bad")]
    logs = text.read_access_log_files(spark, write(scratch, "logs/a.log", "h - - [x] \"GET / HTTP/1.1\" 200 1\n"))
    row = logs.first()
    assert row.line.startswith("h - -") and row.file_name.endswith("a.log") and row.arrived_at is not None


def test_imported_tables_feed_the_jobs(spark, scratch):
    ratings = write(scratch, "in/u.data", "1\t10\t5\t0\n1\t20\t5\t0\n2\t10\t3\t0\n2\t20\t4\t0\n")
    titles = write(scratch, "in/u.item", "10|Ten (1990)|01-Jan-1990\n20|Twenty (1991)|01-Jan-1991\n", encoding="latin-1")
    lines = write(scratch, "in/graph.txt", "1 2\n2 3\n")
    out = os.path.join(scratch, "tables")
    text.import_text_tables(spark, {"ratings": ratings, "titles": titles, "adjacency_lines": lines}, out)
    for name in ("ratings", "titles", "adjacency_lines"):
        assert spark.read.parquet(f"{out}/{name}.parquet").schema == schema_of(name)
    top = films.similar_items(spark, out, item_id=10, min_score=0.9, min_strength=0).collect()
    assert [(r.item_id, r.title, r.strength) for r in top] == [(20, "Twenty (1991)", 2)]
    assert graph.degrees_of_separation(spark, out, source=1, target=3).first() == (2, 1)


def test_strict_mode_fails_on_a_malformed_line(spark, scratch):
    import pytest

    good = write(scratch, "ok.csv", "0,Will,33,385\n1,Jean-Luc,26,2\n")
    assert text.read_people_csv(spark, good, strict=True).count() == 2
    bad = write(scratch, "bad.csv", "0,Will,33,385\n2,Bad,x,3\n")
    with pytest.raises(Exception, match="malformed line: 2,Bad,x,3"):
        text.read_people_csv(spark, bad, strict=True).collect()
    short = write(scratch, "short.csv", "ITE00100554,18000101,TMAX\n")
    with pytest.raises(Exception, match="malformed line"):
        text.read_readings_csv(spark, short, strict=True).collect()
    four = write(scratch, "four.csv", "ITE00100554,18000101,TMAX,-75\n")
    assert text.read_readings_csv(spark, four, strict=True).first().value == -75.0


def test_fields_that_hold_the_separator_and_rejected_lines(spark, scratch):
    path = write(scratch, "people.csv", '1,Ann,20,3\n2,"Lee, B.",,\n3,,x,4\nno record\n4,Cy,5,6\r\n')
    people = text.read_people_csv(spark, path, rejected=os.path.join(scratch, "rejected"))
    assert sorted(map(tuple, people.collect())) == [(1, "Ann", 20, 3), (2, '"Lee, B."', None, None), (4, "Cy", 5, 6)]
    assert sorted(r.value for r in spark.read.parquet(os.path.join(scratch, "rejected")).collect()) == ["3,,x,4", "no record"]
    path = write(scratch, "films", "7|Caf\xe9 | Bar|01-Jan-1999\n8||\n", encoding="latin-1")
    films = text.read_titles_text(spark, path, open_title=True)
    assert sorted(map(tuple, films.collect())) == [(7, "Caf\xe9 | Bar", "01-Jan-1999", []), (8, None, None, [])]


def test_retired_s3n_scheme_is_mapped():
    assert text.hadoop_path("s3n://bucket/x") == "s3a://bucket/x"
    assert text.hadoop_path("/local/x") == "/local/x"


def test_strict_ratings(spark, scratch):
    import pytest

    assert text.read_ratings_text(spark, write(scratch, "r1", "1 2 3\n"), strict=True).first().rated_at is None
    with pytest.raises(Exception, match="malformed line"):
        text.read_ratings_text(spark, write(scratch, "r2", "1 2 x 0\n"), strict=True).collect()


def test_pipe_titles_with_genre_flags(spark, scratch):
    # Made-up catalog lines: id|title|date|video date|url|flag per genre.
    path = write(scratch, "g.item", "1|A (1995)|01-Jan-1995||http://x|0|1|1\n2|B (1996)|02-Feb-1996||http://y|0|0|0\n",
                 encoding="latin-1")
    rows = {r.item_id: r for r in text.read_titles_text(spark, path, genre_names=["unknown", "Action", "Drama"]).collect()}
    assert rows[1].genres == ["Action", "Drama"] and rows[2].genres == []
    assert rows[1].release_date == "01-Jan-1995"


def test_book_line_numbers_span_many_splits(spark, scratch):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    lines = [f"line {i} " + "x" * (i % 7) for i in range(1, 301)] + ["", "last"]
    write(scratch, "books/long.txt", "\n".join(lines) + "\n")
    write(scratch, "books/short.txt", "one\ntwo\n")
    spark.conf.set(key, "256")
    try:
        got = text.read_book_lines(spark, os.path.join(scratch, "books")).collect()
    finally:
        spark.conf.set(key, before)
    by_book = {}
    for r in got:
        by_book.setdefault(r.book_id, {})[r.line_no] = r.text
    long_book = max(by_book.values(), key=len)
    assert long_book == {i + 1: t for i, t in enumerate(lines)}
    assert sorted(map(len, by_book.values())) == [2, len(lines)]
