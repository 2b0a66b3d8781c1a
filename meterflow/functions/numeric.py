"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(x: Column, scale: int = 2) -> Column:
    """Round half up to ``scale`` decimals; NaN stays NaN."""
    return F.round(x, scale)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, NULL instead of an error when the denominator is 0."""
    return F.try_divide(numerator, denominator)
