"""Stored day summaries: estimates stay within their bounds for any set of days."""

import math
import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from meterflow.plans import summaries
from tests.test_demand import KEY_TYPES


def made_up_trips(spark):
    rng, rows = random.Random(5), []
    for k in range(30_000):
        at = datetime(2026, 3, 1) + timedelta(days=min(rng.randrange(12), rng.randrange(12)), minutes=rng.randrange(1440))
        total = float("nan") if k % 50 == 0 else round(rng.lognormvariate(3, 1), 2) if k % 3 else 12.5
        rows.append((1, at, at, rng.randrange(90), rng.randrange(90), 1.0, total, 1))
    return rows, spark.createDataFrame(rows, KEY_TYPES)


def test_any_set_of_days_is_within_the_bounds(spark, scratch):
    rows, trips = made_up_trips(spark)
    summaries.store_days(trips, f"{scratch}/days")
    days = summaries.read_days(spark, f"{scratch}/days")
    assert days.count() == 12
    for step in (1, 2, 5, 12):
        found = summaries.period_figures(days, F.floor((F.day("pickup_date") - 1) / step).alias("period")).collect()
        for figures in found:
            chosen = [r for r in rows if (r[1].day - 1) // step == figures.period]
            routes = len({(r[3], r[4]) for r in chosen})
            totals = [r[6] for r in chosen if not math.isnan(r[6])]
            assert figures.trips == len(chosen)
            assert abs(figures.routes - routes) <= math.ceil(0.05 * routes)
            for q, value in ((0.5, figures.median_total), (0.9, figures.p90_total)):
                assert value in totals
                assert sum(t < value for t in totals) <= (q + 0.02) * len(totals)
                assert sum(t <= value for t in totals) >= (q - 0.02) * len(totals)


def test_a_rebuilt_day_replaces_its_summary(spark, scratch):
    day = datetime(2026, 3, 1)
    rows = [(1, day + timedelta(days=k), day, 1, 2, 1.0, float("nan"), 1) for k in (0, 0, 1)]
    summaries.store_days(spark.createDataFrame(rows, KEY_TYPES), f"{scratch}/days")
    left = spark.createDataFrame(rows[:1], KEY_TYPES)
    summaries.rebuild_day(left, date(2026, 3, 1), f"{scratch}/days")
    summaries.rebuild_day(left, date(2026, 3, 2), f"{scratch}/days")
    found = summaries.period_figures(summaries.read_days(spark, f"{scratch}/days"), F.col("pickup_date")).collect()
    assert [tuple(r) for r in found] == [(date(2026, 3, 1), 1, 1, None, None)]
