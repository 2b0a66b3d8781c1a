"""Trip versions: any past state can be read back, and spans of a trip follow each other."""

import random
from datetime import datetime, timedelta, timezone

from meterflow.plans import catalog, history
from meterflow.plans import plain_sql as ref
from meterflow.plans.silver import latest_delivery
from meterflow.plans.trips import BUSINESS_KEY
from tests.support import assert_same_rows, data_dir
from tests.test_demand import KEY_TYPES

ROW_TYPES = f"{KEY_TYPES}, _source_file string, _record_hash string, fare_amount double, tip_amount double"
START = datetime(2026, 4, 1, tzinfo=timezone.utc)


def delivered(key, file, tip):
    day = datetime(2026, 3, 1)
    return (key, day, day, 1, 2, float("nan"), 9.0, None, file, f"{tip}", 5.0, tip)


def stored(spark, rows, landings, scratch):
    candidates = spark.createDataFrame(rows, ROW_TYPES)
    landed = spark.createDataFrame(landings, "file_name string, landed_at timestamp")
    history.store_versions(candidates, landed, f"{scratch}/versions")
    return candidates, landed, history.read_versions(spark, f"{scratch}/versions")


def test_correction_closes_the_first_version(spark, scratch):
    rows = [delivered(1, "april", 2.0), delivered(1, "may", 3.5), delivered(1, "may", 3.5)]
    april, may = START, START + timedelta(days=30)
    _, _, versions = stored(spark, rows, [("april", april), ("may", may)], scratch)
    spans = [(r.tip_amount, r.start, r.end) for r in versions.selectExpr(
        "tip_amount", "unix_seconds(valid_from) AS start", "unix_seconds(valid_to) AS end").orderBy("start").collect()]
    assert spans == [(2.0, april.timestamp(), may.timestamp()), (3.5, may.timestamp(), None)]
    assert history.trips_as_of(versions, april - timedelta(seconds=1)).count() == 0
    assert history.trips_as_of(versions, may).first().tip_amount == 3.5


def test_every_past_state_is_what_the_landings_so_far_give(spark, scratch):
    rng = random.Random(3)
    files = ["a", "b", "c", "d", None]
    rows = [delivered(rng.choice([1, 2, 3, None]), rng.choice(files), float(rng.randrange(4))) for _ in range(40)]
    # File d never lands; others land again, some at the same moment.
    landings = [(rng.choice("abc"), START + timedelta(days=rng.randrange(5))) for _ in range(8)] + [("c", None)]
    candidates, landed, versions = stored(spark, rows, landings, scratch)
    listed = {file for file, at in landings if at is not None}
    columns = [*BUSINESS_KEY, "_source_file", "tip_amount"]
    for day in range(-1, 6):
        now = START + timedelta(days=day)
        so_far = [(file, at) for file, at in landings if at is not None and at <= now]
        there = {file for file, _ in so_far} | (set(files) - listed)
        known = spark.createDataFrame([row for row in rows if row[8] in there], ROW_TYPES)
        want = latest_delivery(known, spark.createDataFrame(so_far, landed.schema)).select(*columns)
        got = history.trips_as_of(versions, now).select(*columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_versions_match_sql(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(catalog.trip_version_history(spark, folder), folder, ref.TRIP_VERSION_HISTORY_SQL)
