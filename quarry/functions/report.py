"""Fixed-format report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(x: Column) -> Column:
    """``x`` written with exactly two decimals, half away from zero, no grouping separators."""
    return F.format_string("%.2f", F.round(x, 2))


def station_line(station: Column, temp_f: Column) -> Column:
    """``<station>\\t<temp>F`` with the temperature to two decimals."""
    return F.concat(station, F.lit("\t"), two_decimals(temp_f), F.lit("F"))
