"""Chunked gap sessions against a direct sessionisation of each key's timeline."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from meterflow.operators.sessions import gap_sessions


def brute(events, gap):
    out = []
    for key in sorted({k for k, _, _ in events}):
        times = sorted((t, v) for k, t, v in events if k == key)
        start, last, n, s = times[0][0], times[0][0], 1, times[0][1]
        for t, v in times[1:]:
            if (t - last).total_seconds() > gap:
                out.append((key, start, last, n, s))
                start, n, s = t, 0, 0.0
            last, n, s = t, n + 1, s + v
        out.append((key, start, last, n, s))
    return sorted(out)


def test_sessions_match_direct_sessionisation(spark):
    rng = random.Random(3)
    base = datetime(2026, 1, 1)
    events = []
    # made-up pickups: one dense key spanning many hours and days, several sparse keys
    for i in range(3000):
        events.append((1, base + timedelta(seconds=i * 700 + rng.randint(0, 600)), 1.0))
    for key in range(2, 8):
        for _ in range(60):
            events.append((key, base + timedelta(minutes=rng.randint(0, 60 * 24 * 10)), 2.0))
    df = spark.createDataFrame(events, "k int, t timestamp_ntz, v double")
    got = gap_sessions(df, "k", "t", 1800, {"n": F.count(F.lit(1)), "s": F.sum("v")})
    rows = sorted((r["k"], r["first"], r["last"], r["n"], r["s"]) for r in got.collect())
    assert rows == brute(events, 1800)
