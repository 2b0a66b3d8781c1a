"""Stored trips are shuffled once, and a trip with very many copies still merges before that."""

from datetime import datetime, timedelta

import pytest

from meterflow.plans import catalog
from meterflow.plans import silver as silver_layer
from meterflow.plans.trips import BRONZE_TRIP_SCHEMA

START = datetime(2026, 3, 1)


def delivered(spark, minutes):
    """Made-up valid trips, one for each number of minutes after the start of March."""
    values = {"VendorID": 1, "PULocationID": 1, "DOLocationID": 2, "trip_distance": 1.5, "total_amount": 9.0}
    values |= {"payment_type": 1, "_source_file": "march", "_source_year_month": "2026-03"}
    rows = []
    for at in minutes:
        picked_up = START + timedelta(minutes=at)
        times = {"lpep_pickup_datetime": picked_up, "lpep_dropoff_datetime": picked_up + timedelta(minutes=9)}
        rows.append(tuple((values | times).get(name) for name in BRONZE_TRIP_SCHEMA.names))
    return spark.createDataFrame(rows, BRONZE_TRIP_SCHEMA)


def test_finding_copies_needs_no_shuffle_after_gathering(spark):
    bronze = delivered(spark, [*range(50), *range(50)])
    kept = silver_layer.deduplicate(silver_layer.valid_candidates(silver_layer.gather_trips(bronze)))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Exchange rangepartitioning" in plan
    assert kept.count() == 50


@pytest.mark.parametrize("most", [10, 1000])
def test_stored_silver_is_the_same_with_and_without_very_many_copies(spark, scratch, monkeypatch, most):
    monkeypatch.setattr(silver_layer, "MANY_COPIES", most)
    bronze = delivered(spark, [*range(50), *([7] * 40)])
    assert (silver_layer.gather_trips(bronze) is bronze) == (most < 41)
    folders = f"{scratch}/v", f"{scratch}/q", f"{scratch}/a"
    run = silver_layer.build_silver(spark, bronze, *folders, catalog.RUN_ID, catalog.RUN_TIME)
    minutes = silver_layer.read_valid(spark, run.valid_dir).selectExpr("minute(lpep_pickup_datetime)")
    assert sorted(row[0] for row in minutes.collect()) == list(range(50))
