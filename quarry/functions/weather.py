"""Unit conversions for weather observations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tenths_celsius_to_fahrenheit(value: Column) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit: ``value * 0.1 * (9 / 5) + 32``.

    Evaluated in that order, so results are the same to the last bit wherever it runs.
    """
    return value * F.lit(0.1) * (F.lit(9.0) / F.lit(5.0)) + F.lit(32.0)


def element_contains(obs_type: Column, element: str) -> Column:
    """Case-sensitive substring test on the element code (``'TMIN '`` matches ``TMIN``)."""
    return obs_type.contains(element)
