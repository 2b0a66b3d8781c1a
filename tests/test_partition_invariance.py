"""Results do not depend on how many shuffle partitions the session uses."""

import pytest

from meterflow.plans import catalog
from tests.support import data_dir, normalised

QUERIES = [
    "gold_top_expensive_trips",
    "daily_top_trip",
    "duplicate_trip_groups",
    "zone_activity_sessions",
    "trips_in_progress_by_hour",
]


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_for_any_partition_count(spark, name):
    folder = data_dir("sf0.001")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(normalised(getattr(catalog, name)(spark, folder).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
