"""Jobs see rows that arrive between two calls in one session, and return exact and whole values."""

from __future__ import annotations

import os

from quarry.operators import udf
from quarry.plans import films
from quarry.session import output_dir
from quarry.sources import text
from quarry.sources.tables import SCHEMAS


def append(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_new_ratings_and_titles_are_seen(spark, scratch):
    append(spark, scratch, "ratings", [(u, i, float(1 + u % 5), None) for u in range(15) for i in (50, 7)])
    append(spark, scratch, "titles", [(50, "First", None, ["Drama"])])
    read = lambda job, **more: {r.item_id: r.asDict() for r in job(spark, scratch, **more).collect()}
    similar = {"min_score": -1.0, "min_strength": 1}
    assert read(films.item_popularity)[7]["title"] is None
    assert read(films.similar_items, **similar)[7]["strength"] == 15
    append(spark, scratch, "titles", [(7, "Second", None, ["Drama"])])
    append(spark, scratch, "ratings", [(u, i, 3.0, None) for u in range(20, 30) for i in (50, 7)])
    assert read(films.item_popularity)[7]["title"] == "Second"
    assert read(films.top_items)[7]["title"] == "Second"
    assert read(films.user_history, user_id=1)[7]["title"] == "Second"
    assert read(films.similar_items, **similar)[7]["strength"] == 25


def test_user_functions_get_exact_integers(spark):
    big = 2**53 + 1
    df = spark.createDataFrame([(big,), (None,)], "id long").coalesce(1)
    assert {r.id for r in udf.flat_map_rows(df, lambda row: [row], "id long").collect()} == {big, None}


def test_no_name_line_is_lost_and_separators_are_literal(spark, scratch):
    path = os.path.join(scratch, "names.txt")
    with open(path, "w") as out:
        out.write('1 "A "B" C"\n2 bare name\n"no id"\n\n3 ""\n')
    rows = {(r.hero_id, r.name) for r in text.read_vertex_names(spark, path).collect()}
    assert rows == {(1, 'A "B" C'), (2, "bare name"), (None, "no id"), (None, ""), (3, "")}
    path = os.path.join(scratch, "ratings.txt")
    with open(path, "w") as out:
        out.write("12|34|5|0\n")
    assert text.read_ratings_text(spark, path, sep="|").first()[:3] == (12, 34, 5.0)
