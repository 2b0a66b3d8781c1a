"""Lineage expressions: file names, delivery periods and row fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A NULL value enters the fingerprint as this text.
NULL_TOKEN = "__NULL__"
# Fingerprint fields are joined with this separator.
HASH_SEPARATOR = "||"


def period_from_name(name: Column, pattern: str) -> Column:
    """First capture group of ``pattern`` in ``name``, NULL when it does not match."""
    return F.nullif(F.regexp_extract(name, pattern, 1), F.lit(""))


def business_columns(df: DataFrame) -> list[str]:
    """Columns that describe the record itself: names not starting with ``_``."""
    return [c for c in df.columns if not c.startswith("_")]


def record_hash(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """SHA-256 hex fingerprint of a row.

    Takes ``columns`` (default: every column not starting with ``_``, in
    schema order), casts each to its string form with NULL as ``__NULL__``
    and joins them with ``||``. Technical columns stay out, so the same trip
    delivered in two files has one fingerprint. Exact copies share it, so it
    is never a unique id.
    """
    cols = list(columns) if columns is not None else business_columns(df)
    if not cols:
        raise ValueError("a fingerprint needs at least one column")
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *parts), 256)


def key_hash(columns: Sequence[str]) -> Column:
    """64-bit hash of a composite key where NULL equals NULL and NaN equals NaN.

    Used to feed a composite key into one-column sketches such as HyperLogLog.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in columns]
    return F.xxhash64(F.concat_ws("\u001f", *parts))
