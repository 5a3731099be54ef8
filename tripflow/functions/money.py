"""Fare arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tip_ratio(tip: Column, fare: Column) -> Column:
    """Tip over fare as a fraction: not scaled, not clipped, may be negative.

    NULL when either value is NULL or the fare is zero, never an error.
    """
    return F.try_divide(tip, fare)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, NULL when the denominator is NULL or zero."""
    return F.try_divide(numerator, denominator)
