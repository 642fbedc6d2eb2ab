"""Rounding and rate helpers for KPI measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` decimals.

    Spark rounds a double through its shortest decimal text, so 0.145 becomes
    0.15 as a reader of the printed mean expects. NaN and infinities pass
    through unchanged.
    """
    return F.round(col, scale)


def mean2(col: str | Column) -> Column:
    """Mean of the non-null values, rounded half-up to two decimals."""
    return round_half_up(F.avg(col))


def percent2(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` rounded to two decimals; null when ``whole`` is 0."""
    return round_half_up(F.try_divide(part, whole) * F.lit(100))
