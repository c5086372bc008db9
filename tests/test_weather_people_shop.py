"""Weather, member and purchase jobs on small made-up tables."""

from __future__ import annotations

import decimal
import os

from quarry.operators.quality import accounted_rows, read_quarantine
from quarry.plans import people, shop, weather
from quarry.sources.tables import SCHEMAS


def write_table(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def reading(station, date, kind, value, q=""):
    return (station, date, kind, value, "", q, "", "0700")


def test_temperatures_and_report(spark, scratch):
    write_table(spark, scratch, "readings", [
        reading("A", "20200101", "TMIN", -100.0), reading("A", "20200102", "TMIN ", 25.0),
        reading("A", "20200101", "TMAX", 300.0), reading("B", "20200101", "PRCP", 0.0),
        reading("B", "20200101", "MNPN", -500.0), reading("A", "20200103", "TMIN", None),
    ])
    mins = {r.station_id: r.temp_f for r in weather.min_temperature(spark, scratch).collect()}
    maxs = {r.station_id: r.temp_f for r in weather.max_temperature(spark, scratch).collect()}
    assert mins == {"A": 14.0} and maxs == {"A": 86.0}
    lines = {r.station_id: r.line for r in weather.temperature_report_lines(spark, scratch).collect()}
    assert lines == {"A": "A\t14.00F"}
    cover = {(r.station_id, r.obs_type): r.n for r in weather.station_type_coverage(spark, scratch).collect()}
    assert len(cover) == 10 and cover[("A", "TMIN")] == 2 and cover[("B", "TMIN")] == 0


def test_report_line_rounds_and_signs(spark):
    from pyspark.sql import functions as F

    from quarry.functions.report import station_line

    df = spark.createDataFrame([("S", 18.5), ("T", -1.005), ("U", 1234.5678)], "s STRING, t DOUBLE")
    got = [r.line for r in df.select(station_line(F.col("s"), F.col("t")).alias("line")).collect()]
    assert got == ["S\t18.50F", "T\t-1.01F", "U\t1234.57F"]


def test_load_readings_quarantines_and_accounts(spark, scratch):
    write_table(spark, scratch, "readings", [
        reading("A", "20200101", "TMIN ", 1.0), reading("A", "20200101", "TMIN ", 1.0),
        reading("A", "20200230", "TMIN", 1.0), reading("A", "2020011", "TMIN", 1.0),
        reading("A", "20200101", "TMAX", None), reading("A", "20200101", "TMAX", 999.0, q="X"),
    ])
    out = os.path.join(scratch, "out")
    clean = weather.load_readings(spark, scratch, out_path=out).collect()
    assert [(r.obs_type, str(r.obs_date)) for r in clean] == [("TMIN", "2020-01-01")] * 2
    reasons = sorted(r.reason for r in read_quarantine(spark, out).collect())
    assert reasons == ["failed quality check", "invalid date", "invalid date", "missing value"]
    assert sum(r.rows for r in accounted_rows(spark, out).collect()) == 6


def test_people_jobs(spark, scratch):
    write_table(spark, scratch, "people", [
        (1, "Ann", 12, 1), (2, " Bob ", 13, 1), (2, "Bob", 13, 1), (3, "Cy", 19, 2), (4, "Di", 20, None),
        (5, "  ", 30, 3), (6, "Ed", 999, 3), (7, None, 40, 3), (8, "Flo", None, 4), (3, "Cy", 19, 2),
    ])
    teens = sorted((r.id, r.name) for r in people.teenagers(spark, scratch).collect())
    assert teens == [(2, " Bob "), (2, "Bob"), (3, "Cy"), (3, "Cy")]
    avg = {r.age: r.avg_friends for r in people.average_friends_by_age(spark, scratch).collect()}
    assert avg[13] == 1.0 and avg[20] is None and None not in avg
    counts = {r.age: r.n for r in people.people_report(spark, scratch).collect()}
    assert counts[None] == 1 and sum(counts.values()) == 10
    loaded = sorted(tuple(r) for r in people.load_people(spark, scratch, out_path=os.path.join(scratch, "o")).collect())
    assert loaded == [(1, "Ann", 12, 1), (2, "Bob", 13, 1), (3, "Cy", 19, 2)]


def test_customer_spend_is_exact(spark, scratch):
    d = decimal.Decimal
    write_table(spark, scratch, "purchases", [(1, 1, d("0.10")), (1, 2, d("0.20")), (2, 1, d("-5.00")),
                                             (2, 1, d("1.25")), (3, None, None)])
    got = [(r.customer_id, r.total) for r in shop.customer_spend(spark, scratch).collect()]
    assert got == [(3, None), (2, d("-3.75")), (1, d("0.30"))]


def test_spend_quantiles_rank_bound(spark, sf001):
    amounts = sorted(
        r.amount for r in spark.read.parquet(f"{sf001}/purchases.parquet").collect() if r.amount is not None
    )
    n = len(amounts)
    for r in shop.approx_spend_quantiles(spark, sf001).collect():
        positions = [i + 1 for i, a in enumerate(amounts) if a == r.amount]
        assert positions, r
        assert min(abs(p - r.q * n) for p in positions) <= 0.001 * n + 1
