"""Hand-built rows for boundaries, ties, NULL and NaN (all rows are made up for the tests)."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from meterflow.functions.codes import decode
from meterflow.operators.enrich import require_unique_key
from meterflow.plans import gold
from meterflow.plans import silver as silver_layer
from meterflow.plans.bronze import bronze_trips
from meterflow.plans.trips import PAYMENT_LABELS, UNKNOWN_PAYMENT

T = datetime(2026, 7, 1, tzinfo=timezone.utc)
SCHEMA = (
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "PULocationID int, DOLocationID int, trip_distance double, fare_amount double, tip_amount double, "
    "total_amount double, payment_type bigint, _source_file string"
)
P = datetime(2026, 1, 10, 8, 0, 0)
D = datetime(2026, 1, 10, 8, 30, 0)
F1 = "green_tripdata_2026-01.parquet"
F2 = "green_tripdata_2026-02.parquet"


def trip(**kw):
    row = dict(
        VendorID=1, lpep_pickup_datetime=P, lpep_dropoff_datetime=D, PULocationID=1, DOLocationID=2,
        trip_distance=1.0, fare_amount=10.0, tip_amount=1.0, total_amount=12.0, payment_type=1, _source_file=F1,
    )
    row.update(kw)
    return tuple(row.values())


def errors_of(spark, **kw):
    df = bronze_trips(spark.createDataFrame([trip(**kw)], SCHEMA), "r", T)
    return silver_layer.tag_trips(df).first()["_dq_errors"]


@pytest.mark.parametrize(
    "change,expected",
    [
        ({"lpep_dropoff_datetime": P}, ["INVALID_TRIP_DURATION"]),
        ({"lpep_pickup_datetime": None}, ["NULL_PICKUP_DATETIME"]),
        ({"trip_distance": 0.0}, []),
        ({"trip_distance": -1.0, "total_amount": 0.0}, ["NEGATIVE_TRIP_DISTANCE", "INVALID_TOTAL_AMOUNT"]),
        ({"total_amount": float("nan")}, []),
        ({"PULocationID": None, "DOLocationID": None}, ["NULL_PICKUP_LOCATION_ID", "NULL_DROPOFF_LOCATION_ID"]),
        ({"lpep_pickup_datetime": D, "lpep_dropoff_datetime": P}, ["INVALID_TRIP_DURATION"]),
    ],
)
def test_rules(spark, change, expected):
    assert errors_of(spark, **change) == expected


def test_identical_invalid_rows_each_quarantined(spark):
    rows = [trip(trip_distance=-1.0, total_amount=0.0)] * 2
    bronze = bronze_trips(spark.createDataFrame(rows, SCHEMA), "r", T)
    q = silver_layer.quarantine(bronze, "q", T)
    assert q.count() == 4
    assert silver_layer.silver_trips(bronze, "q", T).count() == 0


def test_dedup_null_payment_and_earliest_file(spark):
    rows = [
        trip(payment_type=None, tip_amount=1.0, _source_file=F2),
        trip(payment_type=None, tip_amount=2.0, _source_file=F1),
        trip(payment_type=None, tip_amount=2.0, _source_file=F1),
    ]
    bronze = bronze_trips(spark.createDataFrame(rows, SCHEMA), "r", T)
    kept = silver_layer.silver_trips(bronze, "q", T).collect()
    assert len(kept) == 1
    assert kept[0]["_source_file"] == F1 and kept[0]["tip_amount"] == 2.0


def test_dedup_nan_equals_nan(spark):
    rows = [trip(total_amount=float("nan")), trip(total_amount=float("nan"), _source_file=F2)]
    bronze = bronze_trips(spark.createDataFrame(rows, SCHEMA), "r", T)
    assert silver_layer.silver_trips(bronze, "q", T).count() == 1


def test_fingerprint_ignores_technical_columns(spark):
    rows = [trip(_source_file=F1), trip(_source_file=F2), trip(tip_amount=5.0)]
    bronze = bronze_trips(spark.createDataFrame(rows, SCHEMA), "r", T)
    hashes = [r[0] for r in silver_layer.tag_trips(bronze).select("_record_hash").collect()]
    assert hashes[0] == hashes[1] != hashes[2]


def _zones(spark):
    return spark.createDataFrame(
        [(1, "North", "Alpha", "Core"), (2, "South", "Beta", "Core"), (3, "South", "Gamma", "Airports")],
        "LocationID int, Borough string, Zone string, service_zone string",
    )


def _silver(spark, rows):
    bronze = bronze_trips(spark.createDataFrame(rows, SCHEMA), "r", T)
    return silver_layer.silver_trips(bronze, "q", T)


def test_tip_report_mean_of_ratios(spark):
    rows = [
        trip(tip_amount=1.0, fare_amount=10.0, total_amount=11.0),
        trip(tip_amount=10.0, fare_amount=20.0, total_amount=31.0),
        trip(tip_amount=None, fare_amount=10.0, total_amount=12.5),
        trip(tip_amount=5.0, fare_amount=0.0, total_amount=5.5),
    ]
    out = gold.tip_by_dropoff_borough(_silver(spark, rows), _zones(spark)).collect()
    assert len(out) == 1
    assert (out[0]["trip_count"], out[0]["avg_tip_amount"], out[0]["avg_tip_rate_pct"]) == (3, 5.5, 30.0)


def test_top_trips_one_per_day_and_earlier_pickup_wins(spark):
    rows = [
        trip(total_amount=100.0, lpep_pickup_datetime=datetime(2026, 1, 10, 9), lpep_dropoff_datetime=datetime(2026, 1, 10, 10)),
        trip(total_amount=90.0, lpep_pickup_datetime=datetime(2026, 1, 10, 7), lpep_dropoff_datetime=datetime(2026, 1, 10, 10)),
        trip(total_amount=50.0, lpep_pickup_datetime=datetime(2026, 1, 11, 9), lpep_dropoff_datetime=datetime(2026, 1, 11, 10)),
        trip(total_amount=50.0, lpep_pickup_datetime=datetime(2026, 1, 11, 8), lpep_dropoff_datetime=datetime(2026, 1, 11, 10), VendorID=2),
    ]
    out = gold.top_expensive_trips(_silver(spark, rows), _zones(spark)).collect()
    assert [(str(r["trip_date"]), r["pickup_time"], r["total_amount"]) for r in out] == [
        ("2026-01-10", "09:00:00", 100.0),
        ("2026-01-11", "08:00:00", 50.0),
    ]


def test_revenue_ties_go_to_earlier_zone_and_nan_ranks_first(spark):
    rows = [
        trip(PULocationID=2, total_amount=10.0),
        trip(PULocationID=1, total_amount=10.0, VendorID=2),
        trip(PULocationID=3, total_amount=float("nan")),
    ]
    out = gold.revenue_by_pickup_zone(_silver(spark, rows), _zones(spark), k=2).collect()
    assert out[0]["zone"] == "Gamma" and out[0]["total_revenue"] != out[0]["total_revenue"]
    assert out[1]["zone"] == "Alpha"


def test_unknown_payment_codes(spark):
    df = spark.createDataFrame([(0,), (5,), (7,), (None,), (6,)], "p bigint")
    labels = [r[0] for r in df.select(decode(F.col("p"), PAYMENT_LABELS, UNKNOWN_PAYMENT)).collect()]
    assert labels == ["Unknown", "Unknown", "Unknown", "Unknown", "Voided trip"]


def test_repeated_lookup_id_stops_gold(spark):
    zones = _zones(spark).unionByName(_zones(spark).limit(1))
    with pytest.raises(ValueError):
        require_unique_key(zones, "LocationID")


def test_wall_clock_ignores_session_zone(spark):
    from meterflow.functions.timeparts import wall_clock

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:15' AS t")
        assert df.select(wall_clock(F.col("t"))).first()[0] == "02:30:15"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
