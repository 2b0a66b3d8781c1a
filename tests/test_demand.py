"""Demand reports on small trip tables, against brute force and their SQL."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from meterflow.operators.asof import largest_so_far
from meterflow.operators.graph import strongly_connected_components
from meterflow.plans import catalog, demand
from meterflow.plans import plain_sql as ref
from meterflow.plans.trips import BUSINESS_KEY
from tests.support import assert_same_rows, data_dir

KEY_TYPES = (
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, PULocationID int, "
    "DOLocationID int, trip_distance double, total_amount double, payment_type bigint"
)


def trips(spark, rows):
    """Trips from (pickup, drop-off, from zone, to zone); each gets an amount of its own."""
    return spark.createDataFrame([(1, *row, 1.0, float(k), 1) for k, row in enumerate(rows)], KEY_TYPES)


def test_last_dropoff_equals_looking_at_all_trips(spark):
    rng, start, rows = random.Random(4), datetime(2026, 3, 8, 0, 0), []
    for _ in range(300):
        pickup = start + timedelta(minutes=rng.randrange(600))
        rows.append((pickup, pickup + timedelta(minutes=rng.randrange(90)), rng.choice([1, 1, 1, 2, 3]), rng.randrange(1, 5)))
    found = demand.last_dropoff_before_pickup(trips(spark, rows)).collect()
    assert len(found) == len(rows) and found[0].asDict().keys() >= set(BUSINESS_KEY)
    for row in found:
        before = [(-(row.lpep_pickup_datetime - end), origin) for _, end, origin, zone in rows
                  if zone == row.PULocationID and end <= row.lpep_pickup_datetime]
        want = (None, None)
        if before:
            least = max(before, key=lambda b: (b[0], -b[1]))
            want = least[1], -least[0].total_seconds() / 60
        assert (row.came_from, row.minutes_since) == want


def test_dropoff_at_the_same_instant_counts(spark):
    day = datetime(2026, 3, 1)
    at = lambda hour, minute: day + timedelta(hours=hour, minutes=minute)
    rows = [(at(7, 50), at(8, 0), 5, 9), (at(7, 55), at(8, 10), 6, 9), (at(8, 10), at(8, 20), 9, 1)]
    found = {r.PULocationID: r for r in demand.last_dropoff_before_pickup(trips(spark, rows)).collect()}
    assert (found[9].previous_dropoff, found[9].came_from, found[9].minutes_since) == (at(8, 10), 6, 0)
    assert found[5].previous_dropoff is None and found[5].minutes_since is None


def test_looking_back_does_not_depend_on_the_chunks(spark):
    rng = random.Random(8)
    rows = [(rng.randrange(2), rng.randrange(60), rng.choice([None, 1])) for _ in range(200)]
    events = spark.createDataFrame(rows, "zone int, at int, seen int").withColumn("value", F.when(F.col("seen") == 1, F.col("at")))
    results = [
        sorted(map(str, largest_so_far(events, "zone", "at", F.col("value"), "last", F.floor(F.col("at") / width)).collect()))
        for width in (1, 7, 1000)
    ]
    assert results[0] == results[1] == results[2] and len(results[0]) == len(rows)


def groups_by_walking(edges):
    ids = {v for edge in edges for v in edge if v is not None}
    reach = {v: {v} for v in ids}
    grown = True
    while grown:
        grown = False
        for a, b in edges:
            for seen in reach.values():
                if a in seen and b is not None and b not in seen:
                    seen.add(b)
                    grown = True
    return {v: min(w for w in reach[v] if v in reach[w]) for v in ids}


def test_groups_on_random_graphs(spark):
    rng = random.Random(11)
    # Separate graphs in one table: sparse and dense ones, a chain, a ring, and vertices without links.
    edges = [(100 * g + rng.randrange(12), 100 * g + rng.randrange(12)) for g in range(8) for _ in range(4 + 4 * g)]
    edges += [(1000 + k, 1001 + k) for k in range(12)] + [(2000 + k, 2000 + (k + 1) % 9) for k in range(9)]
    edges += [(3000, None), (3001, 3001)]
    table = spark.createDataFrame(edges, "src int, dst int")
    assert {r.id: r.component for r in strongly_connected_components(table).collect()} == groups_by_walking(edges)
    back = table.where("dst is not null").select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    turned = {r.id: r.component for r in strongly_connected_components(back).collect()}
    assert turned == groups_by_walking([e for e in edges if e[1] is not None])


def test_no_links_give_no_groups(spark):
    assert strongly_connected_components(spark.createDataFrame([], "src int, dst int")).collect() == []


def test_usual_routes_start_at_one_percent(spark):
    day = datetime(2026, 3, 1)
    # Exactly 1% of the trips from zone 1 go to zone 2, less than 1% of those from zone 4 go to zone 3.
    routes = [(1, 1)] * 99 + [(1, 2), (2, 1)] + [(4, 4)] * 100 + [(4, 3), (3, 4)]
    rows = [(day, day, a, b) for a, b in routes]
    found = {tuple(r) for r in demand.zone_return_groups(trips(spark, rows)).collect()}
    assert found == {(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1)}


def daily_amounts(spark, zones):
    """One trip a day from 2026-03-01 on with each amount that is not None, by zone."""
    rows = []
    for zone, amounts in zones.items():
        for k, amount in enumerate(amounts):
            at = datetime(2026, 3, 1) + timedelta(days=k, hours=23)
            rows += [] if amount is None else [(1, at, at, zone, 1, 1.0, amount, 1)]
    return spark.createDataFrame(rows, KEY_TYPES)


def test_planted_shift_is_found_and_flat_series_give_none(spark):
    rng = random.Random(1)
    zones = {
        1: [100.0] * 31 + [200.0] * 29,
        2: [70.1] * 60,
        3: [rng.gauss(50, 10) for _ in range(60)],
        4: [None] * 40 + [30.0] * 20,
        5: [float("nan")] * 60,
        # The best split lies closer to the end than a level has to last.
        6: [10.0] * 55 + [90.0] * 5,
    }
    found = demand.revenue_level_shifts(daily_amounts(spark, zones), date(2026, 3, 1), date(2026, 4, 29)).collect()
    by_zone = {r.PULocationID: tuple(round(v, 9) if isinstance(v, float) else v for v in r[1:]) for r in found}
    assert by_zone[1] == (date(2026, 4, 1), 1.0, 100.0, 200.0, True)
    assert by_zone[2] == by_zone[5] == (None, 0.0, None, None, False)
    assert by_zone[3][-1] is False and by_zone[3][1] < 0.5
    assert by_zone[4] == (date(2026, 4, 10), 1.0, 0.0, 30.0, True)
    assert by_zone[6][0] == date(2026, 4, 16)


def test_period_too_short_for_two_levels(spark):
    trips = daily_amounts(spark, {1: [1.0] * 10 + [5.0] * 10})
    assert tuple(demand.revenue_level_shifts(trips, date(2026, 3, 1), date(2026, 3, 20)).first()) == (1, None, 0.0, None, None, False)


def test_surging_sets_equal_counting_them_all(spark):
    rng, rows = random.Random(7), []
    for day in range(60):
        event = day % 10 == 0
        for zone in (2, 10, 30, 31):
            busy = 9 if event and zone != 31 else rng.randrange(1, 4)
            at = datetime(2026, 3, 1, 8) + timedelta(days=day)
            rows += [(at, at, zone, 1)] * busy
    found = {r.zones: r for r in demand.zones_surging_together(trips(spark, rows), max_percent=10).collect()}
    assert set(found) == {"2", "10", "30", "2,10", "2,30", "10,30", "2,10,30"}
    assert {r.surge_hours for r in found.values()} == {6}
    # Each zone surges in 6 of 60 hours, so chance would give a pair 0.6 shared hours and three zones 0.06.
    assert [round(found[z].lift, 9) for z in ("2", "2,10", "2,10,30")] == [1, 10, 100]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize(
    "report, sql",
    [
        (catalog.last_dropoff_before_pickup, ref.LAST_DROPOFF_BEFORE_PICKUP_SQL),
        (catalog.zone_return_groups, ref.ZONE_RETURN_GROUPS_SQL),
        (catalog.revenue_level_shifts, ref.REVENUE_LEVEL_SHIFTS_SQL),
        (catalog.zones_surging_together, ref.ZONES_SURGING_TOGETHER_SQL),
    ],
)
def test_reports_match_sql(spark, report, sql, scale):
    assert_same_rows(report(spark, data_dir(scale)), data_dir(scale), sql)
