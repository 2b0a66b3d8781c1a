"""Trips that arrive in batches: the first arriving row of a trip stays."""

from meterflow.plans.trips import BUSINESS_KEY
from meterflow.streaming.trips import first_arrivals


def test_a_batch_is_shuffled_once_to_find_copies_and_earlier_trips(spark, scratch):
    row = (
        "SELECT CAST(id % 3 AS INT) AS VendorID, TIMESTAMP_NTZ'2026-01-05 10:00:00' AS lpep_pickup_datetime, "
        "TIMESTAMP_NTZ'2026-01-05 10:09:00' AS lpep_dropoff_datetime, 7 AS PULocationID, 8 AS DOLocationID, "
        "CAST(1.5 AS DOUBLE) AS trip_distance, CAST(9 AS DOUBLE) AS total_amount, "
        "CAST(NULL AS BIGINT) AS payment_type, 'green_tripdata_2026-01.parquet' AS _source_file FROM range(6)"
    )
    spark.sql(row).write.parquet(f"{scratch}/trips")
    batch = spark.read.parquet(f"{scratch}/trips")
    earlier = batch.where("VendorID = 1")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = first_arrivals(batch, earlier).select(*BUSINESS_KEY)
        plan = fresh._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["VendorID"] for r in fresh.collect()) == [0, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 2, plan
