"""Gap-based sessions per key that stay parallel for hot keys.

A session starts at a key's first event and whenever an event comes more
than ``gap`` after the previous one. Sorting a whole key in one task would
put a hot key (a third of all rows) on one executor, so the timeline is
first cut into chunks (key, hour): sessions are found inside each chunk in
parallel and summarised, then the summaries -- far fewer rows than events --
are sessionised again per key, merging pieces whose gap is within ``gap``.
The result equals sessionising each key's full timeline for any cut: a
piece never spans a real gap, and two pieces merge exactly when no gap
larger than ``gap`` separates them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.timeparts import hour_start, micros_between


def _sessionise(
    df: DataFrame,
    partition: Sequence[str | Column],
    start: str,
    end: str,
    gap_seconds: int,
) -> DataFrame:
    """Number the sessions of ``df`` within ``partition``: rows ordered by
    ``start``; a new session begins when ``start`` is more than the gap after
    the largest ``end`` seen so far."""
    ordered = Window.partitionBy(*partition).orderBy(start, end)
    running_end = F.max(end).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(
        running_end.isNull()
        | (micros_between(running_end, F.col(start)) > gap_seconds * 1_000_000),
        1,
    ).otherwise(0)
    flagged = df.withColumn("_new", new)
    return flagged.withColumn(
        "_session", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    ).drop("_new")


def gap_sessions(
    df: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int,
    measures: dict[str, Column],
    chunk: Column | None = None,
) -> DataFrame:
    """Sessions per ``key`` over event time ``ts``.

    ``measures`` maps output names to additive aggregate expressions built
    from ``F.count``/``F.sum`` (they are re-added when pieces merge).
    Returns key, ``first`` (first event), ``last`` (last event) and the measures.
    ``chunk`` defaults to the event's clock hour, so a key with a third of
    all events still splits into one task-sized piece per hour.
    """
    piece_col = chunk if chunk is not None else hour_start(F.col(ts))
    events = df.where(F.col(ts).isNotNull() & F.col(key).isNotNull()).withColumn(
        "_chunk", piece_col
    )
    local = _sessionise(
        events.withColumn("_end", F.col(ts)), [key, "_chunk"], ts, "_end", gap_seconds
    )
    pieces = local.groupBy(key, "_chunk", "_session").agg(
        F.min(ts).alias("first"), F.max(ts).alias("last"), *[m.alias(n) for n, m in measures.items()]
    )
    merged = _sessionise(pieces, [key], "first", "last", gap_seconds)
    return merged.groupBy(key, "_session").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *[F.sum(n).alias(n) for n in measures],
    ).drop("_session")
