"""Helpers shared by the tests: DuckDB over the same Parquet tables, result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["trip_records", "taxi_zones", "landed_files", "load_history"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the shared test tables (``TEST_DATA_DIR`` must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalised(rows) -> list[tuple]:
    """Rows as plain tuples, doubles rounded to 6 places, NaN as text, instants in UTC."""
    return [tuple(_coarse6(_norm(v)) for v in row) for row in rows]


def _coarse6(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, tuple):
        return tuple(_coarse6(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False) -> None:
    """The Spark result equals the SQL result: same columns, same multiset of rows
    (same sequence when ``ordered``), doubles equal up to summation-order noise."""
    cols, expected = duck_rows(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    want = [tuple(_norm(v) for v in row) for row in expected]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got = sorted(got, key=lambda r: repr(_coarse(r)))
        want = sorted(want, key=lambda r: repr(_coarse(r)))
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:5]
