"""Deterministic deduplication by a business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    allow_missing: bool = False,
) -> DataFrame:
    """Keep one row per ``key``: the first by ``order``.

    NULL equals NULL and NaN equals NaN in the key (Spark normalises both in
    partitioning keys). The filter on ``row_number() = 1`` lets the planner
    insert a per-partition group limit before the shuffle, so copies are
    dropped map-side. ``order`` must break every tie for the result to be
    deterministic.
    """
    present = [c for c in key if c in df.columns]
    if len(present) != len(key) and not allow_missing:
        missing = sorted(set(key) - set(present))
        raise ValueError(f"dedup key columns missing: {missing}")
    if not present:
        raise ValueError("an empty dedup key would collapse the table to one row")
    rank = F.row_number().over(Window.partitionBy(*present).orderBy(*order))
    return df.withColumn("__rank", rank).where(F.col("__rank") == 1).drop("__rank")

