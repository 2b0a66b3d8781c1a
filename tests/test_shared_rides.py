"""Shared rides against the largest matching found by trying all pairs."""

import random
from datetime import datetime, timedelta
from functools import cache

from meterflow.plans.reports import shared_ride_potential


def most_pairs(times, limit):
    """Largest number of disjoint pairs at most ``limit`` apart, by trying every partner."""

    @cache
    def best(left):
        if len(left) < 2:
            return 0
        first, rest = left[0], left[1:]
        options = [best(rest)]
        for i, other in enumerate(rest):
            if other - first <= limit:
                options.append(1 + best(rest[:i] + rest[i + 1 :]))
        return max(options)

    return best(tuple(sorted(times)))


def test_pairs_are_the_most_possible(spark):
    rng, start, rows, want = random.Random(2), datetime(2026, 3, 8, 0, 30), [], {}
    for zone in range(1, 30):
        pairs = trips = 0
        for to in range(2):
            minutes = [rng.randrange(60) for _ in range(rng.randrange(1, 9))]
            rows += [(zone, to, start + timedelta(minutes=m)) for m in minutes]
            pairs, trips = pairs + most_pairs(minutes, 5), trips + len(minutes)
        want[zone] = trips, pairs, pairs / trips
    # One route with pickups at 8:00, 8:04, 8:08 and 8:30 gives one pair, a further one at 8:12 gives two.
    for zone, minutes in [(100, [0, 4, 8, 30]), (101, [0, 4, 8, 12, 30])]:
        rows += [(zone, zone, datetime(2026, 3, 1, 8, m)) for m in minutes]
    want |= {100: (4, 1, 0.25), 101: (5, 2, 0.4)}
    trips = spark.createDataFrame(rows, "PULocationID int, DOLocationID int, lpep_pickup_datetime timestamp_ntz")
    got = {row[0]: tuple(row)[1:] for row in shared_ride_potential(trips).collect()}
    assert got == want
