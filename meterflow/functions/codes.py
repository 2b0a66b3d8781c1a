"""Decoding of integer codes into labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(code: Column, labels: Mapping[int, str], default: str) -> Column:
    """Map each code to its label; any other code, and NULL, gets ``default``."""
    expr = None
    for value, label in labels.items():
        expr = F.when(code == value, label) if expr is None else expr.when(code == value, label)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default)
