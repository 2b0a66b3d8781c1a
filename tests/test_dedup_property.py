"""Dedup and rule tagging against brute force on random rows (generated, not real trips)."""

import hashlib
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterflow.plans import silver as silver_layer
from meterflow.plans.bronze import bronze_trips
from meterflow.plans.catalog import RUN_ID, RUN_TIME

SCHEMA = (
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "PULocationID int, DOLocationID int, trip_distance double, total_amount double, payment_type bigint, "
    "tip_amount double, _source_file string"
)
BASE = datetime(2026, 2, 1, 12, 0, 0)

row = st.tuples(
    st.sampled_from([1, 2, None]),
    st.sampled_from([BASE, BASE + timedelta(minutes=5), None]),
    st.sampled_from([BASE + timedelta(minutes=5), BASE + timedelta(minutes=20), None]),
    st.sampled_from([1, 2, None]),
    st.sampled_from([3, None]),
    st.sampled_from([0.0, 1.5, -1.0, None, float("nan")]),
    st.sampled_from([10.0, 0.0, None, float("nan")]),
    st.sampled_from([1, 2, None]),
    st.sampled_from([0.0, 2.5, None]),
    st.sampled_from(["green_tripdata_2026-02.parquet", "green_tripdata_2026-01.parquet", "x.parquet"]),
)


def text(v):
    if v is None:
        return "__NULL__"
    if isinstance(v, float):
        return "NaN" if v != v else repr(v)
    if isinstance(v, datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    return str(v)


def norm(v):
    return ("nan",) if isinstance(v, float) and v != v else v


def brute_survivors(rows):
    def valid(r):
        _, p, d, pu, do, dist, tot, *_ = r
        if p is None or d is None or pu is None or do is None or dist is None or tot is None:
            return False
        if p >= d:
            return False
        if dist == dist and dist < 0:
            return False
        if tot == tot and tot <= 0:
            return False
        return True

    best = {}
    for r in rows:
        if not valid(r):
            continue
        key = tuple(norm(v) for v in r[:8])
        h = hashlib.sha256("||".join(text(v) for v in r[:9]).encode()).hexdigest()
        cand = (r[9], h)
        if key not in best or cand < best[key]:
            best[key] = cand
    return sorted(best.values())


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=30))
def test_survivors_match_brute_force(spark, rows):
    df = bronze_trips(spark.createDataFrame(rows, SCHEMA), RUN_ID, RUN_TIME)
    got = sorted(
        (r["_source_file"], r["_record_hash"])
        for r in silver_layer.silver_trips(df, RUN_ID, RUN_TIME).select("_source_file", "_record_hash").collect()
    )
    assert got == brute_survivors(rows)
