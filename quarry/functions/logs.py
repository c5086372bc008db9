"""Fields of web-server log lines (Common Log Format and its variants) as column expressions.

Each field is the first match of a pattern in the line; a text field with no match is
``''`` and a numeric field with no match is NULL. The patterns accept dotless and IPv6
hosts, either sign of time-zone offset and a request without protocol.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field patterns; the capture group used is noted per field.
HOST = r"^(\S+)\s"
TIMESTAMP = r"\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})]"
REQUEST = r"\"(\S+)\s(\S+)\s*(\S*)\""  # groups 1, 2, 3: method, endpoint, protocol
STATUS = r"\s(\d{3})\s"
CONTENT_SIZE = r"\s(\d+)$"


def status(line: Column) -> Column:
    """HTTP status: the first three-digit number standing between two blanks, else NULL."""
    return F.regexp_extract(line, STATUS, 1).try_cast("int")


def event_time(timestamp: Column) -> Column:
    """A log time such as ``02/Jan/2024:03:04:05 -0500`` in UTC, without zone; NULL if it is no real time."""
    seconds = F.unix_seconds(F.try_to_timestamp(timestamp, F.lit("dd/MMM/yyyy:HH:mm:ss Z")))
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def log_fields(line: Column) -> list[Column]:
    """The seven parsed fields, named host, timestamp, method, endpoint, protocol, status, content_size."""
    return [
        F.regexp_extract(line, HOST, 1).alias("host"),
        F.regexp_extract(line, TIMESTAMP, 1).alias("timestamp"),
        F.regexp_extract(line, REQUEST, 1).alias("method"),
        F.regexp_extract(line, REQUEST, 2).alias("endpoint"),
        F.regexp_extract(line, REQUEST, 3).alias("protocol"),
        status(line).alias("status"),
        F.regexp_extract(line, CONTENT_SIZE, 1).try_cast("bigint").alias("content_size"),
    ]
