"""Grouped measures, rankings and top-k selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``. Sort and limit stay adjacent so the
    planner runs a per-partition top-k before a single small merge."""
    return df.orderBy(*order).limit(k)


def top_per_group(
    df: DataFrame, group: Sequence[str | Column], order: Sequence[Column], n: int = 1
) -> DataFrame:
    """The first ``n`` rows of each group by ``order``.

    A ``row_number() <= n`` filter lets the planner cut each group to ``n``
    rows on the map side before the shuffle, so a hot group costs no more
    shuffle than a cold one.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("__rank", rank).where(F.col("__rank") <= n).drop("__rank")
