"""Layer jobs over stored tables: round trips, reruns and rebuild semantics."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from meterflow.functions.lineage import record_hash
from meterflow.plans import bronze as bronze_layer
from meterflow.plans import catalog, pipeline
from meterflow.plans import silver as silver_layer
from meterflow.plans.trips import BRONZE_TRIP_SCHEMA
from meterflow.sources.sinks import read_layer, replace_partitions
from tests.support import data_dir, normalised

T0 = datetime(2026, 7, 1, 2, 0, tzinfo=timezone.utc)
T1 = datetime(2026, 7, 2, 2, 0, tzinfo=timezone.utc)


def test_landing_to_gold_equals_in_memory_reports(spark, scratch):
    folder = data_dir("sf0.001")
    layout = pipeline.Layout(scratch)
    counts = pipeline.landing_to_gold(
        spark, catalog.trips(spark, folder), catalog.zones(spark, folder), layout, "r1", catalog.RUN_ID, T0
    )
    by_table = {r["table_name"]: r["rows"] for r in counts.collect()}
    assert by_table["green_taxi_trips"] == catalog.trips(spark, folder).count()
    stored = spark.read.parquet(f"{layout.gold}/revenue_by_pickup_zone").collect()
    direct = catalog.gold_revenue_by_pickup_zone(spark, folder).collect()
    assert normalised(stored) == normalised(direct)
    stored = spark.read.parquet(f"{layout.gold}/avg_tip_by_dropoff_borough").collect()
    direct = catalog.gold_tip_by_dropoff_borough(spark, folder).collect()
    assert normalised(stored) == normalised(direct)


def test_ingest_rerun_keeps_bronze_and_appends_one_audit_batch(spark, scratch):
    folder = data_dir("sf0.001")
    trips, zones = catalog.trips(spark, folder), catalog.zones(spark, folder)
    args = (f"{scratch}/t", f"{scratch}/z", f"{scratch}/a")
    first = bronze_layer.ingest_run(spark, trips, zones, *args, "run-a", T0).collect()

    def lineage_free():
        rows = read_layer(spark, args[0], BRONZE_TRIP_SCHEMA).drop("_ingestion_run_id", "_ingested_at_utc")
        return sorted(normalised(rows.collect()), key=str)

    before = lineage_free()
    bronze_layer.ingest_run(spark, trips, zones, *args, "run-b", T1).collect()
    assert lineage_free() == before
    audit = spark.read.parquet(args[2])
    assert audit.count() == 2 * len(first)
    assert {r[0] for r in audit.select("ingestion_run_id").distinct().collect()} == {"run-a", "run-b"}
    assert sum(r["records_read"] for r in first if r["dataset"] == "green_taxi_trips") == trips.count()


def test_silver_rebuild_drops_stale_quarantine_partition(spark, scratch):
    # made-up rows for the test: one valid trip and one with a negative distance
    rows = spark.createDataFrame(
        [
            (1, datetime(2026, 1, 5, 8), datetime(2026, 1, 5, 9), 1, 2, 1.0, 10.0, 1, "green_tripdata_2026-01.parquet"),
            (1, datetime(2026, 1, 5, 8), datetime(2026, 1, 5, 9), 1, 2, -1.0, 10.0, 1, "green_tripdata_2026-01.parquet"),
        ],
        "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
        "PULocationID int, DOLocationID int, trip_distance double, total_amount double, payment_type bigint, "
        "_source_file string",
    )
    bronze = bronze_layer.bronze_trips(rows, "r", T0)
    dirs = (f"{scratch}/v", f"{scratch}/q", f"{scratch}/a")
    silver_layer.build_silver(spark, bronze, *dirs, "q1", T0)
    fixed = bronze_layer.bronze_trips(rows.where("trip_distance >= 0"), "r", T0)
    run = silver_layer.build_silver(spark, fixed, *dirs, "q2", T1)
    assert silver_layer.read_quarantine(spark, dirs[1]).count() == 0
    assert run.counts == {"TOTAL_RECORDS": 1, "VALID_RECORDS": 1, "INVALID_RECORDS": 0, "DUPLICATES_REMOVED": 0}
    audit = spark.read.parquet(dirs[2])
    assert audit.where(F.col("quality_run_id") == "q2").count() == 4


def test_every_row_invalid_still_writes_audit(spark, scratch):
    rows = spark.createDataFrame(
        [(None, None, None, None, None, None, None, None, "green_tripdata_2026-01.parquet")],
        "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
        "PULocationID int, DOLocationID int, trip_distance double, total_amount double, payment_type bigint, "
        "_source_file string",
    )
    bronze = bronze_layer.bronze_trips(rows, "r", T0)
    run = silver_layer.build_silver(spark, bronze, f"{scratch}/v", f"{scratch}/q", f"{scratch}/a", "q", T0)
    assert run.counts["VALID_RECORDS"] == 0 and run.counts["INVALID_RECORDS"] == 1
    assert silver_layer.read_valid(spark, f"{scratch}/v").count() == 0
    # six NULL rules fire; the duration, distance-sign and total-sign rules stay silent on NULL
    assert silver_layer.read_quarantine(spark, f"{scratch}/q").count() == 6
    assert spark.read.parquet(f"{scratch}/a").count() == 4 + 6


def test_reprocess_month_leaves_other_months_untouched(spark, scratch):
    folder = data_dir("sf0.001")
    trips = catalog.trips(spark, folder)
    bronze_dir = f"{scratch}/bronze"
    bronze_layer.ingest_trips(spark, trips, bronze_dir, "run-a", T0)
    others = read_layer(spark, bronze_dir, BRONZE_TRIP_SCHEMA).where(
        F.col("_source_year_month").isNull() | (F.col("_source_year_month") != "2026-03")
    )
    before = sorted(normalised(others.collect()), key=str)
    from meterflow.plans import operations as ops

    month = ops.reprocess_month(spark, trips, "2026-03", bronze_dir, f"{scratch}/audit", "run-b", T1)
    assert {r[0] for r in month.select("_ingestion_run_id").distinct().collect()} == {"run-b"}
    after = read_layer(spark, bronze_dir, BRONZE_TRIP_SCHEMA).where(
        F.col("_source_year_month").isNull() | (F.col("_source_year_month") != "2026-03")
    )
    assert sorted(normalised(after.collect()), key=str) == before


def test_reprocessing_drops_files_that_are_no_longer_delivered(spark, scratch):
    from meterflow.plans import operations as ops

    trips = catalog.trips(spark, data_dir("sf0.001"))
    bronze_dir, march = f"{scratch}/bronze", F.col("_source_file") == "green_tripdata_2026-03.parquet"
    bronze_layer.ingest_trips(spark, trips, bronze_dir, "run-a", T0)
    month = ops.reprocess_month(spark, trips.where(~march), "2026-03", bronze_dir, f"{scratch}/audit", "run-b", T1)
    assert month.count() == 0
    stored = read_layer(spark, bronze_dir, BRONZE_TRIP_SCHEMA)
    assert stored.where(march).count() == 0 and stored.count() == trips.where(~march).count()


def test_columns_of_a_layer_are_found_without_opening_its_files(spark, scratch):
    path = f"{scratch}/layer"
    first = spark.createDataFrame([(1, "a")], "v int, p string")
    replace_partitions(first, path, ["p"])
    replace_partitions(first.selectExpr("2 AS v", "'x' AS extra", "'b' AS p"), path, ["p"])
    replace_partitions(first, path, ["p"])
    assert spark.read.text(f"{path}/_schemas").count() == 2
    rows = read_layer(spark, path, first.schema)
    assert sorted(map(tuple, rows.select("v", "extra", "p").collect())) == [(1, None, "a"), (2, "x", "b")]


def test_reloading_a_file_keeps_each_row_once(spark, scratch):
    from meterflow.plans import operations as ops

    folder = data_dir("sf0.001")
    trips = catalog.trips(spark, folder)
    bronze_dir = f"{scratch}/bronze"
    bronze_layer.ingest_trips(spark, trips, bronze_dir, "run-a", T0)
    files = spark.createDataFrame([("green_tripdata_2026-04.parquet",)], "file_name string")
    ops.load_files(spark, files, trips, bronze_dir, f"{scratch}/history", "run-b", T1)
    stored = read_layer(spark, bronze_dir, BRONZE_TRIP_SCHEMA)
    assert stored.count() == trips.count()
    runs = {
        r[0]: r[1]
        for r in stored.groupBy("_source_year_month").agg(F.collect_set("_ingestion_run_id")).collect()
    }
    assert runs["2026-04"] == ["run-b"]
    assert all(v == ["run-a"] for k, v in runs.items() if k != "2026-04")
    assert spark.read.parquet(f"{scratch}/history").count() == 1


def test_redeliveries_survive_each_other(spark, scratch):
    trips = catalog.trips(spark, data_dir("sf0.001"))
    first = trips.limit(40).withColumn("_source_file", F.lit("green_tripdata_2026-03_rev1.parquet"))
    second = trips.limit(5).withColumn("_source_file", F.lit("green_tripdata_2026-04_rev1.parquet"))
    for rows in (first, second, second):
        bronze_layer.ingest_trips(spark, rows, f"{scratch}/bronze", "run", catalog.RUN_TIME)
    stored = read_layer(spark, f"{scratch}/bronze", BRONZE_TRIP_SCHEMA)
    counts = {r["_source_file"]: r["count"] for r in stored.groupBy("_source_file").count().collect()}
    assert sorted(counts.values()) == [5, 40]


def test_unknown_columns_reach_silver(spark, scratch):
    trips = catalog.trips(spark, data_dir("sf0.001")).withColumn("meter_version", F.lit("v7"))
    bronze_layer.ingest_trips(spark, trips, f"{scratch}/bronze", "run", catalog.RUN_TIME)
    stored = read_layer(spark, f"{scratch}/bronze", BRONZE_TRIP_SCHEMA)
    run = silver_layer.build_silver(
        spark, stored, f"{scratch}/valid", f"{scratch}/quarantine", f"{scratch}/audit", "run", catalog.RUN_TIME
    )
    valid = silver_layer.read_valid(spark, run.valid_dir)
    assert valid.where("meter_version = 'v7'").count() == valid.count() > 0
    assert "meter_version" in silver_layer.read_quarantine(spark, run.quarantine_dir).columns
    landed = trips.select(record_hash(trips).alias("_record_hash")).distinct()
    assert valid.join(landed, "_record_hash", "left_anti").count() == 0


def test_rebuilt_quarantine_month_drops_errors_that_ended(spark, scratch):
    bronze = catalog.bronze(spark, data_dir("sf0.001"))
    path, month = f"{scratch}/quarantine", F.col("_source_year_month") == "2026-03"
    silver_layer.store_quarantine(bronze, path, "first", T0)
    before = silver_layer.read_quarantine(spark, path)
    assert before.where(month).count() > 0
    others = before.where(~F.coalesce(month, F.lit(False))).count()
    for fixed in (bronze.where("trip_distance >= 0"), bronze.where(~month)):
        silver_layer.rebuild_quarantine_month(spark, fixed, "2026-03", path, "second", T1)
        stored = silver_layer.read_quarantine(spark, path)
        expected = silver_layer.quarantine(fixed.where(month), "second", T1)
        assert stored.where(month).count() == expected.count()
        assert stored.where("_quality_run_id = 'first'").count() == others
