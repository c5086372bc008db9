"""Weather-station jobs: temperature extremes, conversions, coverage and loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.report import station_line
from quarry.functions.weather import element_contains, tenths_celsius_to_fahrenheit
from quarry.operators.quality import write_checked
from quarry.session import output_dir
from quarry.sources.tables import read_table

# Elements reported per station by station_type_coverage.
CORE_ELEMENTS = ["TMAX", "TMIN", "PRCP", "SNOW", "SNWD"]
DECADE_DAYS = 3652.5


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def _extreme(readings: DataFrame, element: str, agg) -> DataFrame:
    rows = readings.filter(element_contains(F.col("obs_type"), element) & F.col("value").isNotNull())
    return rows.groupBy("station_id").agg(agg(tenths_celsius_to_fahrenheit(F.col("value"))).alias("temp_f"))


def min_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest TMIN reading per station in °F; stations without one are absent."""
    return _extreme(_readings(spark, data_dir), "TMIN", F.min)


def max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest TMAX reading per station in °F; stations without one are absent."""
    return _extreme(_readings(spark, data_dir), "TMAX", F.max)


def temperature_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable line per station: id, tab, lowest minimum in °F to two decimals, ``F``."""
    mins = min_temperature(spark, data_dir)
    return mins.select("station_id", station_line(F.col("station_id"), F.col("temp_f")).alias("line"))


def readings_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation with its value converted from tenths of °C to °F (NULL stays NULL)."""
    return _readings(spark, data_dir).select(
        "station_id", "obs_date", "obs_type", tenths_celsius_to_fahrenheit(F.col("value")).alias("temp_f")
    )


def _station_days(readings: DataFrame, element: str) -> DataFrame:
    return readings.filter(element_contains(F.col("obs_type"), element)).select("station_id", "obs_date")


def days_with_min_and_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct station days that have both a TMIN and a TMAX reading.

    The intersection of the two sets of station days, computed in one scan: each day's
    rows are reduced (map-side first) to whether it has either element.
    """
    readings = _readings(spark, data_dir)
    is_min = element_contains(F.col("obs_type"), "TMIN")
    is_max = element_contains(F.col("obs_type"), "TMAX")
    flagged = readings.filter(is_min | is_max).select("station_id", "obs_date", is_min.alias("m"), is_max.alias("x"))
    days = flagged.groupBy("station_id", "obs_date").agg(F.bool_or("m").alias("m"), F.bool_or("x").alias("x"))
    return days.filter(F.col("m") & F.col("x")).select("station_id", "obs_date")


def min_days_without_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """TMIN rows whose station day has no TMAX row, repeats kept.

    A left anti join against the distinct TMAX days; a station day with very many TMIN
    rows is split by adaptive skew-join handling rather than expanded from a count.
    """
    readings = _readings(spark, data_dir)
    maxima = _station_days(readings, "TMAX").distinct()
    return _station_days(readings, "TMIN").join(maxima, ["station_id", "obs_date"], "left_anti")


def station_type_coverage(spark: SparkSession, data_dir: str, elements: list[str] = CORE_ELEMENTS) -> DataFrame:
    """Rows per station for each core element (exact code match), 0 where never reported.

    One aggregation per station counts all elements side by side; unpivoting turns the
    counts into one row per (station, element) without a join.
    """
    counts = _readings(spark, data_dir).groupBy("station_id").agg(
        *[F.count_if(F.col("obs_type") == F.lit(e)).alias(e) for e in elements]
    )
    return counts.unpivot("station_id", elements, "obs_type", "n")


def classify_readings(readings: DataFrame) -> DataFrame:
    """Typed readings with a ``reason`` column: NULL for valid rows, else why the row is rejected."""
    obs_date = F.when(F.col("obs_date").rlike(r"^[0-9]{8}$"), F.try_to_date(F.col("obs_date"), "yyyyMMdd"))
    reason = (
        F.when(F.col("value").isNull(), F.lit("missing value"))
        .when(F.col("q_flag") != F.lit(""), F.lit("failed quality check"))
        .when(obs_date.isNull(), F.lit("invalid date"))
    )
    return readings.select("*", obs_date.alias("_date"), reason.alias("reason"))


def load_readings(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed valid readings (date parsed, element code trimmed), quarantining the rest.

    Valid and rejected rows are written to two tables; the valid rows are returned as read back.
    """
    classified = classify_readings(_readings(spark, data_dir))
    clean_cols = [
        F.col("station_id"),
        F.col("_date").alias("obs_date"),
        F.trim(F.col("obs_type")).alias("obs_type"),
        F.col("value"),
        F.col("m_flag"),
        F.col("s_flag"),
        F.col("obs_time"),
    ]
    path = out_path or output_dir(spark, "readings", data_dir)
    clean = write_checked(classified, clean_cols, path)
    return clean.select("station_id", "obs_date", "obs_type", "value", "m_flag", "s_flag", "obs_time")


def climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical low, high (in °F) and precipitation (in mm) of each station for each month of the year.

    Each element is averaged over its day first, so a day that was reported repeatedly counts once.
    """
    element = F.trim("obs_type")
    valid = classify_readings(_readings(spark, data_dir)).filter(F.col("reason").isNull() & element.isin("TMIN", "TMAX", "PRCP"))
    days = valid.groupBy("station_id", "_date", element.alias("element")).agg(F.avg("value").alias("value"))
    mean = lambda name: F.avg(F.when(F.col("element") == name, F.col("value")))
    return days.groupBy("station_id", F.month("_date").alias("month")).agg(
        tenths_celsius_to_fahrenheit(mean("TMIN")).alias("mean_low_f"),
        tenths_celsius_to_fahrenheit(mean("TMAX")).alias("mean_high_f"),
        (mean("PRCP") / 10).alias("mean_precip_mm"),
    )


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much warmer (in °F for each decade) the daily highs of each station get, the season removed.

    A day counts by how far its high is from the station's mean high in that month of the year; the trend is the
    least-squares slope of these differences over the date, and NULL for a single day.
    """
    highs = classify_readings(_readings(spark, data_dir)).filter(F.col("reason").isNull() & (F.trim("obs_type") == "TMAX"))
    days = highs.groupBy("station_id", F.col("_date").alias("day")).agg(F.avg("value").alias("value"))
    season = days.groupBy("station_id", F.month("day").alias("month")).agg(F.avg("value").alias("usual"))
    days = days.withColumn("month", F.month("day")).join(season, ["station_id", "month"])
    at = F.datediff("day", F.lit("2000-01-01").cast("date"))
    slope = F.regr_slope(F.col("value") - F.col("usual"), at)
    return days.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        (slope * F.lit(0.1 * (9 / 5) * DECADE_DAYS)).alias("trend_f"),
    )


# Reference SQL (DuckDB dialect) over the raw readings table.
_F = "value * CAST(0.1 AS DOUBLE) * (CAST(9 AS DOUBLE) / 5) + 32"

MIN_TEMPERATURE_SQL = f"""
SELECT station_id, min({_F}) AS temp_f FROM readings
WHERE contains(obs_type, 'TMIN') AND value IS NOT NULL GROUP BY station_id
"""

MAX_TEMPERATURE_SQL = f"""
SELECT station_id, max({_F}) AS temp_f FROM readings
WHERE contains(obs_type, 'TMAX') AND value IS NOT NULL GROUP BY station_id
"""

TEMPERATURE_REPORT_LINES_SQL = f"""
SELECT station_id, station_id || chr(9) || printf('%.2f', temp_f) || 'F' AS line
FROM ({MIN_TEMPERATURE_SQL})
"""

READINGS_FAHRENHEIT_SQL = f"SELECT station_id, obs_date, obs_type, {_F} AS temp_f FROM readings"

DAYS_WITH_MIN_AND_MAX_SQL = """
SELECT station_id, obs_date FROM readings WHERE contains(obs_type, 'TMIN')
INTERSECT
SELECT station_id, obs_date FROM readings WHERE contains(obs_type, 'TMAX')
"""

MIN_DAYS_WITHOUT_MAX_SQL = """
SELECT r.station_id, r.obs_date FROM readings r
WHERE contains(r.obs_type, 'TMIN') AND NOT EXISTS (
  SELECT 1 FROM readings m
  WHERE contains(m.obs_type, 'TMAX') AND m.station_id = r.station_id AND m.obs_date = r.obs_date
)
"""

STATION_TYPE_COVERAGE_SQL = """
SELECT s.station_id, e.obs_type, count(r.station_id) AS n
FROM (SELECT DISTINCT station_id FROM readings) s
CROSS JOIN (VALUES ('TMAX'), ('TMIN'), ('PRCP'), ('SNOW'), ('SNWD')) e(obs_type)
LEFT JOIN readings r ON r.station_id = s.station_id AND r.obs_type = e.obs_type
GROUP BY s.station_id, e.obs_type
"""

LOAD_READINGS_SQL = """
SELECT station_id, CAST(strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, trim(obs_type) AS obs_type, value,
       m_flag, s_flag, obs_time
FROM readings
WHERE value IS NOT NULL AND q_flag = '' AND regexp_full_match(obs_date, '[0-9]{8}')
  AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
"""

CLIMATE_NORMALS_SQL = f"""
WITH days AS (
  SELECT station_id, obs_date, obs_type, avg(value) AS value FROM ({LOAD_READINGS_SQL})
  WHERE obs_type IN ('TMIN', 'TMAX', 'PRCP') GROUP BY ALL)
SELECT station_id, CAST(month(obs_date) AS INTEGER) AS month,
       {_F.replace("value", "avg(value) FILTER (obs_type = 'TMIN')")} AS mean_low_f,
       {_F.replace("value", "avg(value) FILTER (obs_type = 'TMAX')")} AS mean_high_f,
       avg(value) FILTER (obs_type = 'PRCP') / 10 AS mean_precip_mm
FROM days GROUP BY station_id, month(obs_date)
"""

TEMPERATURE_TREND_SQL = f"""
WITH days AS (
  SELECT station_id, obs_date AS day, avg(value) AS value FROM ({LOAD_READINGS_SQL}) WHERE obs_type = 'TMAX' GROUP BY ALL),
d AS (SELECT *, value - avg(value) OVER (PARTITION BY station_id, month(day)) AS off, day - DATE '2000-01-01' AS since FROM days)
SELECT station_id, count(*) AS days, min(day) AS first_day, max(day) AS last_day,
       CASE WHEN count(*) > 1 THEN regr_slope(off, since) * (0.1::DOUBLE * 1.8::DOUBLE * {DECADE_DAYS}) END AS trend_f
FROM d GROUP BY station_id
"""
