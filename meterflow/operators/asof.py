"""Latest event at or before each moment, for keys of any size.

A key's timeline is cut into chunks. Tasks look back inside a chunk only; what
held when a chunk began follows from one summary row per earlier chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.timeparts import hour_start


def largest_so_far(
    events: DataFrame, key: str, ts: str, value: Column, name: str, chunk: Column | None = None
) -> DataFrame:
    """``events`` with ``name``: the largest ``value`` of the key up to and including the same instant.

    A struct that starts with the time gives the latest event, and its other
    fields decide ties. Events without a value look back only; events without a
    key or time are left out. ``chunk`` must grow with time; by default it is the
    clock hour.
    """
    piece = chunk if chunk is not None else hour_start(F.col(ts))
    timed = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn("_chunk", piece)
    so_far = Window.partitionBy(key, "_chunk").orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_key").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    tops = timed.groupBy(F.col(key).alias("_key"), F.col("_chunk").alias("_piece")).agg(F.max(value).alias("_top"))
    carried = tops.select("_key", "_piece", F.max("_top").over(earlier).alias("_carried"))
    return (
        timed.withColumn(name, F.max(value).over(so_far))
        .join(carried, (F.col(key) == F.col("_key")) & (F.col("_chunk") == F.col("_piece")))
        .withColumn(name, F.greatest(name, "_carried"))
        .drop("_chunk", "_key", "_piece", "_carried")
    )
