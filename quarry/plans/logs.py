"""Batch web-log jobs over the table of delivered log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.logs import event_time
from quarry.sources.tables import read_table
from quarry.streaming import logs


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven typed fields per log line, junk lines included (empty text, NULL numbers)."""
    return logs.parse_lines(read_table(spark, data_dir, "access_lines"))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per HTTP status over the whole table, in one batch."""
    return logs.status_counts(read_table(spark, data_dir, "access_lines"))


def web_visits(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """Visits of each host: requests with at most ``minutes`` between one and the next.

    Requests of one host in one second are counted first, so what a busy crawler sends to its task is
    bounded by the seconds of the period and not by its requests.
    """
    requests = parse_access_log(spark, data_dir).select("host", event_time(F.col("timestamp")).alias("at"))
    seconds = requests.filter((F.col("host") != "") & F.col("at").isNotNull()).groupBy("host", "at").agg(F.count(F.lit(1)).alias("n"))
    visit = F.session_window("at", f"{minutes} minutes")  # a request at the very end of the gap still belongs to it
    visits = seconds.groupBy("host", visit).agg(F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.sum("n").alias("requests"))
    return visits.select("host", "started_at", "ended_at", "requests")


# Reference SQL (DuckDB dialect): the same first-match patterns over the raw lines.
_STATUS_SQL = r"TRY_CAST(NULLIF(regexp_extract(line, '\s(\d{3})\s', 1), '') AS INTEGER)"

PARSE_ACCESS_LOG_SQL = rf"""
SELECT line_id,
       regexp_extract(line, '^(\S+)\s', 1) AS host,
       regexp_extract(line, '\[(\d{{2}}/\w{{3}}/\d{{4}}:\d{{2}}:\d{{2}}:\d{{2}} [+-]\d{{4}})]', 1) AS timestamp,
       regexp_extract(line, '"(\S+)\s(\S+)\s*(\S*)"', 1) AS method,
       regexp_extract(line, '"(\S+)\s(\S+)\s*(\S*)"', 2) AS endpoint,
       regexp_extract(line, '"(\S+)\s(\S+)\s*(\S*)"', 3) AS protocol,
       {_STATUS_SQL} AS status,
       TRY_CAST(NULLIF(regexp_extract(line, '\s(\d+)$', 1), '') AS BIGINT) AS content_size
FROM access_lines
"""

STATUS_COUNTS_SQL = f"SELECT {_STATUS_SQL} AS status, count(*) AS n FROM access_lines GROUP BY 1"

# Lines with their time in UTC: the local time less the offset, which is at most 18 hours.
_TIMED_SQL = rf"""
parsed AS ({PARSE_ACCESS_LOG_SQL}),
timed AS (
  SELECT *, try_strptime(timestamp[:20], '%d/%b/%Y:%H:%M:%S')
         - to_minutes(CAST(timestamp[22] || '1' AS INT) * (60 * CAST(timestamp[23:24] AS INT) + CAST(timestamp[25:26] AS INT))) AS event
  FROM parsed WHERE timestamp <> '' AND timestamp[23:26] <= '1800' AND timestamp[25:26] < '60')"""

HOURLY_TRAFFIC_SQL = f"""
WITH {_TIMED_SQL}
SELECT date_trunc('hour', event) AS hour, split_part(endpoint, '?', 1) AS path, count(*) AS n,
       count(*) FILTER (status BETWEEN 500 AND 599) AS errors
FROM timed WHERE event IS NOT NULL GROUP BY ALL
"""

WEB_VISITS_SQL = f"""
WITH {_TIMED_SQL},
marked AS (
  SELECT host, event, coalesce(event - lag(event) OVER w > INTERVAL 30 MINUTE, true) AS opens
  FROM timed WHERE event IS NOT NULL AND host <> '' WINDOW w AS (PARTITION BY host ORDER BY event)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY host ORDER BY event) AS visit FROM marked)
SELECT host, min(event) AS started_at, max(event) AS ended_at, count(*) AS requests FROM numbered GROUP BY host, visit
"""
