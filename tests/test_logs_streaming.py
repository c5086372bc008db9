"""Log parsing, and streams that equal the batch result across micro-batches and restarts."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.logs import event_time
from quarry.plans.logs import web_visits
from quarry.streaming import logs

# Made-up log lines: a dotted IPv4 host with a negative offset, a dotless host without
# protocol or size, a combined-format line, and junk.
LINES = [
    '192.0.2.1 - - [02/Jan/2024:03:04:05 -0500] "GET /a HTTP/1.1" 200 512',
    'localhost - - [02/Jan/2024:03:04:06 +0000] "GET /b" 404 -',
    'h.example.org - - [02/Jan/2024:03:04:07 +0100] "POST /c HTTP/1.0" 500 10 "http://r/" "agent"',
    "garbage",
]


def landed(spark, rows, first_id=1):
    when = datetime.datetime(2024, 1, 2, 3, 4, 5)
    data = [(first_id + i, "f.log", when, line) for i, line in enumerate(rows)]
    return spark.createDataFrame(data, logs.LANDING_SCHEMA)


def test_parse_fields(spark):
    got = {r.line_id: r for r in logs.parse_lines(landed(spark, LINES)).collect()}
    a, b, c, d = got[1], got[2], got[3], got[4]
    assert (a.host, a.timestamp, a.method, a.endpoint, a.protocol, a.status, a.content_size) == (
        "192.0.2.1", "02/Jan/2024:03:04:05 -0500", "GET", "/a", "HTTP/1.1", 200, 512)
    assert (b.host, b.timestamp, b.protocol, b.status, b.content_size) == (
        "localhost", "02/Jan/2024:03:04:06 +0000", "", 404, None)
    assert (c.status, c.content_size) == (500, None)
    assert (d.host, d.method, d.status, d.content_size) == ("", "", None, None)


def test_status_counts_stream_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    landed(spark, LINES[:2]).write.mode("append").parquet(landing)
    first = {r.status: r.n for r in logs.stream_status_counts(spark, landing, out).collect()}
    assert first == {200: 1, 404: 1}
    landed(spark, [LINES[0], LINES[3]], first_id=10).write.mode("append").parquet(landing)
    second = {r.status: r.n for r in logs.stream_status_counts(spark, landing, out).collect()}
    assert second == {200: 2, 404: 1, None: 1}
    again = {r.status: r.n for r in logs.stream_status_counts(spark, landing, out).collect()}
    assert again == second


def test_parsed_log_stream_restart_keeps_every_line_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    landed(spark, LINES[:3]).write.mode("append").parquet(landing)
    assert logs.stream_access_log_to_table(spark, landing, out).count() == 3
    landed(spark, LINES, first_id=10).write.mode("append").parquet(landing)
    table = logs.stream_access_log_to_table(spark, landing, out)
    ids = sorted(r.line_id for r in table.select("line_id").collect())
    assert ids == [1, 2, 3, 10, 11, 12, 13]
    batch = logs.parse_lines(spark.read.parquet(landing))
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, batch.collect()))


def test_raw_text_stream(spark, scratch):
    landing = os.path.join(scratch, "text")
    os.makedirs(landing)
    with open(os.path.join(landing, "a.log"), "w") as fh:
        fh.write("\n".join(LINES) + "\n")
    stream = logs.read_log_stream(spark, landing, fmt="text")
    q = (
        logs.status_counts(stream).writeStream.outputMode("complete").format("memory")
        .queryName("text_status_counts").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    got = {r.status: r.n for r in spark.table("text_status_counts").collect()}
    assert got == {200: 1, 404: 1, 500: 1, None: 1}


def test_every_micro_batch_emits_the_whole_table(spark, scratch):
    landing = os.path.join(scratch, "landing")
    for i, line in enumerate(LINES):
        landed(spark, [line], first_id=100 + i).coalesce(1).write.mode("append").parquet(landing)
    stream = logs.read_log_stream(spark, landing, max_files_per_trigger=1)
    sink = os.path.join(scratch, "counts")
    query = logs.start_status_counts(stream, sink, os.path.join(scratch, "ckpt"), available_now=True)
    logs.run_until_caught_up(query)
    batches = [p for p in query.recentProgress if p["numInputRows"] > 0]
    assert len(batches) == len(LINES)
    assert sum(r.n for r in logs.read_status_counts(spark, sink).collect()) == len(LINES)
    assert len([name for name in os.listdir(sink) if name.startswith("v=")]) == 2


def test_readers_see_whole_counts_while_a_batch_fails(spark, scratch, monkeypatch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    counts = lambda: {r.status: r.n for r in logs.read_status_counts(spark, f"{out}/counts").collect()}
    assert counts() == {}
    landed(spark, LINES[:2]).write.parquet(landing)
    logs.stream_status_counts(spark, landing, out)
    landed(spark, LINES[:1], first_id=10).write.mode("append").parquet(landing)
    publish = logs.versions.publish

    def stops(spark, path, write, **kwargs):
        def half(folder):
            write(folder)
            raise RuntimeError("stopped before the switch")

        return publish(spark, path, half, **kwargs)

    monkeypatch.setattr(logs.versions, "publish", stops)
    with pytest.raises(Exception, match="stopped before the switch"):
        logs.stream_status_counts(spark, landing, out)
    assert counts() == {200: 1, 404: 1}
    monkeypatch.undo()
    logs.stream_status_counts(spark, landing, out)
    assert counts() == {200: 2, 404: 1}


def test_log_fields_agree_with_python_patterns_on_generated_lines(spark):
    import random
    import re

    from pyspark.sql import functions as F

    from quarry.functions import logs as patterns
    from quarry.functions.logs import log_fields

    rnd = random.Random(5)
    hosts = ["192.0.2.7", "localhost", "2001:db8::1", "a.example.org", ""]
    zones = ["-0500", "+0100", "+0000", "0100"]
    requests = ['"GET /x HTTP/1.1"', '"POST /y?q=1"', '"-"', '"GET  /z  HTTP/1.0"', ""]
    tails = [" 200 512", " 404 -", " 302 10 \"http://r/\" \"agent\"", " 2000 5", " 500 7\n", ""]
    # Made-up log-like lines, many of them deliberately malformed.
    lines = []
    for _ in range(300):
        line = f"{rnd.choice(hosts)} - - [0{rnd.randint(1, 9)}/Jan/2024:03:04:0{rnd.randint(0, 9)} {rnd.choice(zones)}] "
        line += rnd.choice(requests) + rnd.choice(tails)
        lines.append(line if rnd.random() > 0.1 else line[: rnd.randint(0, len(line))])
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i INT, line STRING")
    got = {r.i: tuple(r)[1:] for r in df.select("i", *log_fields(F.col("line"))).collect()}

    def first(pattern, text, group=1):
        m = re.search(pattern, text)
        return m.group(group) if m else ""

    for i, t in enumerate(lines):
        status = first(patterns.STATUS, t)
        size = first(patterns.CONTENT_SIZE, t)
        want = (
            first(patterns.HOST, t), first(patterns.TIMESTAMP, t),
            first(patterns.REQUEST, t, 1), first(patterns.REQUEST, t, 2), first(patterns.REQUEST, t, 3),
            int(status) if status else None, int(size) if size else None,
        )
        assert got[i] == want, t


def test_event_times(spark):
    times = {
        "02/Jan/2024:03:04:05 -0500": datetime.datetime(2024, 1, 2, 8, 4, 5),
        "02/jAN/2024:03:04:05 +0130": datetime.datetime(2024, 1, 2, 1, 34, 5),
        "30/Feb/2024:03:04:05 +0000": None,
        "02/Foo/2024:03:04:05 +0000": None,
        "02/Jan/2024:25:04:05 +0000": None,
        "02/Jan/2024:03:04:05 +9900": None,
        "02/Jan/2024:03:04:05 +0060": None,
        "": None,
    }
    rows = spark.createDataFrame([(t,) for t in times], "t string").select("t", event_time(F.col("t")))
    assert dict(map(tuple, rows.collect())) == times


@pytest.mark.parametrize("merge_every", [50, 2])
def test_hourly_traffic_restart(spark, scratch, merge_every, monkeypatch):
    monkeypatch.setattr(logs, "MERGE_EVERY", merge_every)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    landed(spark, LINES).write.parquet(landing)
    run = lambda: sorted(map(tuple, logs.stream_hourly_traffic(spark, landing, out, max_files_per_trigger=1).collect()))
    hour = lambda h: datetime.datetime(2024, 1, 2, h)
    assert run() == [(hour(2), "/c", 1, 1), (hour(3), "/b", 1, 0), (hour(8), "/a", 1, 0)]
    late = [LINES[0], '192.0.2.1 - - [02/Jan/2024:03:59:59 -0500] "GET /a?q=1 HTTP/1.1" 503 512']
    landed(spark, late, first_id=10).write.mode("append").parquet(landing)
    for _ in range(2):
        assert run() == [(hour(2), "/c", 1, 1), (hour(3), "/b", 1, 0), (hour(8), "/a", 3, 1)]
    for i in range(4):
        landed(spark, LINES[:1], first_id=20 + i).coalesce(1).write.mode("append").parquet(landing)
    assert run()[-1] == (hour(8), "/a", 7, 1)
    assert len(os.listdir(os.path.join(out, "counts", "batches"))) < (20 if merge_every > 2 else 8)


def test_visits_end_after_half_an_hour(spark, scratch):
    times = ["00:00:00", "00:30:00", "01:00:01", "01:00:01"]
    lines = [f'h - - [02/Jan/2024:{t} +0000] "GET / HTTP/1.1" 200 1' for t in times]
    landed(spark, lines).write.parquet(f"{scratch}/access_lines.parquet")
    at = lambda *t: datetime.datetime(2024, 1, 2, *t)
    assert sorted(map(tuple, web_visits(spark, scratch).collect())) == [
        ("h", at(0), at(0, 30), 2), ("h", at(1, 0, 1), at(1, 0, 1), 2)]
