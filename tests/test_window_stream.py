"""The window stream counts every valid trip, also of months that are delivered again much later."""

import os

import duckdb
from pyspark.sql import functions as F

from meterflow.operators.quality import any_broken
from meterflow.plans import catalog
from meterflow.plans.trips import TRIP_RULES
from meterflow.streaming import trips as streams
from tests.support import data_dir


def test_windows_and_rows_set_aside_hold_every_valid_trip(spark, scratch):
    folder = data_dir("sf0.001")
    names = ["green_tripdata_2026-01", "green_tripdata_2026-06", "green_tripdata_2026-03_rev1", "green_tripdata_2026-04"]
    os.makedirs(f"{scratch}/landing")
    for minute, name in enumerate(names):
        # The last file lands under a name that declares no month.
        path = f"{scratch}/landing/{'stray' if name == names[-1] else name}.parquet"
        duckdb.sql(
            f"COPY (SELECT * EXCLUDE (_source_file) FROM '{folder}/trip_records.parquet' "
            f"WHERE _source_file = '{name}.parquet') TO '{path}' (FORMAT parquet)"
        )
        os.utime(path, (60 * minute, 60 * minute))
    streams.windowed_zone_stream(
        spark, f"{scratch}/landing", f"{scratch}/windows", f"{scratch}/aside", f"{scratch}/checkpoints", "1 hour"
    )
    landed = F.col("_source_file").isin([f"{name}.parquet" for name in names])
    valid = catalog.trips(spark, folder).where(landed & ~any_broken(TRIP_RULES)).count()
    counted = streams.latest_windows(spark, f"{scratch}/windows").agg(F.sum("trips")).first()[0]
    aside = spark.read.parquet(f"{scratch}/aside").count()
    assert counted > aside > 0
    assert counted + aside == valid


def test_bronze_stream_gives_rows_and_audit_one_run_id(spark, scratch):
    folder = data_dir("sf0.001")
    os.makedirs(f"{scratch}/landing")
    for run in ("2026-01", "2026-03_rev1"):
        name = f"green_tripdata_{run}.parquet"
        duckdb.sql(
            f"COPY (SELECT * EXCLUDE (_source_file) FROM '{folder}/trip_records.parquet' "
            f"WHERE _source_file = '{name}') TO '{scratch}/landing/{name}' (FORMAT parquet)"
        )
        # The second run starts from the checkpoint of the first.
        tables = f"{scratch}/bronze", f"{scratch}/audit", f"{scratch}/checkpoints"
        streams.bronze_stream(spark, f"{scratch}/landing", *tables)
    stored = spark.read.parquet(f"{scratch}/bronze").groupBy("_source_file", "_ingestion_run_id").count()
    audit = spark.read.parquet(f"{scratch}/audit").select("_source_file", "ingestion_run_id", "records_read")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, audit.collect()))
    assert stored.select("_ingestion_run_id").distinct().count() == 2
