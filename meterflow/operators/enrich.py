"""Dimension lookups: role views, size-checked broadcast joins, key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def role_view(dim: DataFrame, role: str, columns: dict[str, str]) -> DataFrame:
    """Project a dimension for one role of a role-playing join.

    ``columns`` maps dimension column -> suffix; each becomes ``{role}_{suffix}``,
    e.g. ``{"LocationID": "id", "Zone": "zone"}`` gives ``pickup_id``, ``pickup_zone``.
    """
    return dim.select(*[F.col(c).alias(f"{role}_{suffix}") for c, suffix in columns.items()])


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger dimension is
    returned unmarked and the planner falls back to a shuffle join.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left join: every fact row stays once per matching dimension row,
    with NULL dimension columns when none matches. The dimension key column
    is dropped from the output."""
    small = bounded_broadcast(dim, max_rows)
    joined = fact.join(small, F.col(fact_key) == small[dim_key], "left")
    return joined.drop(small[dim_key])


def one_per_key(dim: DataFrame, key: str) -> DataFrame:
    """At most one row per ``key`` value: the first by the other columns
    (ascending, NULLs last), so a lookup with a repeated id still enriches
    each fact row exactly once, and always with the same attributes."""
    from pyspark.sql import Window

    others = [F.col(c).asc_nulls_last() for c in dim.columns if c != key]
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*others))
    return dim.withColumn("__first", rank).where(F.col("__first") == 1).drop("__first")


def repeated_keys(dim: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or occur in more than one row, with their row counts."""
    return (
        dim.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col(key).isNull() | (F.col("row_count") > 1))
    )


def require_unique_key(dim: DataFrame, key: str) -> None:
    """Raise when the dimension has a NULL or repeated ``key``: a join on it
    would drop or multiply fact rows."""
    bad = repeated_keys(dim, key).limit(5).collect()
    if bad:
        shown = ", ".join(f"{r[key]} x{r['row_count']}" for r in bad)
        raise ValueError(f"lookup key {key} is not unique: {shown}")

