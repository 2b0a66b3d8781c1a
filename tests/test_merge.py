"""Silver merged month by month equals a full build, also when a month changes afterwards."""

import glob
from datetime import datetime, timezone

from pyspark.sql import functions as F

from meterflow.plans import catalog, merge
from meterflow.plans import silver as silver_layer
from meterflow.session import shared_dir
from tests.support import data_dir, normalised

RUN_TIME = datetime(2026, 7, 1, tzinfo=timezone.utc)
COLUMNS = ["_record_hash", "_source_file", "_source_year_month"]


def rows(df):
    return sorted(normalised(df.select(*COLUMNS).collect()), key=str)


def test_changed_month_gives_its_trips_back_to_other_months(spark, scratch):
    month = F.col("_source_year_month")
    given = catalog.trips(spark, data_dir("sf0.001"))
    march = given.where("_source_file = 'green_tripdata_2026-03.parquet'")
    # Made-up copies: some trips of March are delivered in April and in a file without a month too.
    april = march.where("PULocationID % 2 = 0").withColumn("_source_file", F.lit("green_tripdata_2026-04.parquet"))
    stray = march.where("PULocationID % 3 = 0").withColumn("_source_file", F.lit("green_tripdata_2026-09_x.parquet"))
    may = given.where("_source_file = 'green_tripdata_2026-05.parquet'")
    landed = march.union(april).union(stray).union(may)
    landed.write.parquet(f"{scratch}/landed")
    bronze = catalog.bronze_layer.bronze_trips(spark.read.parquet(f"{scratch}/landed"), "load", RUN_TIME)
    paths = f"{scratch}/valid", f"{scratch}/quarantine"
    merge.create_silver(bronze, *paths, "start", RUN_TIME)

    def intermediate():
        return set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/merge-*"))

    before = intermediate()

    def merged(arrived, name, run):
        merge.merge_month(spark, arrived, name, *paths, f"{scratch}/audit", run, RUN_TIME)
        stored = silver_layer.read_valid(spark, paths[0])
        assert rows(stored) == rows(silver_layer.silver_trips(arrived, run, RUN_TIME))
        assert intermediate() == before
        invalid = silver_layer.read_quarantine(spark, paths[1])
        assert rows(invalid) == rows(silver_layer.quarantine(arrived, run, RUN_TIME))
        return stored

    merged(bronze.where(month == "2026-05"), "2026-05", "may")
    merged(bronze.where(month.isNull() | (month == "2026-05")), None, "stray")
    merged(bronze.where(month.isNull() | month.isin("2026-04", "2026-05")), "2026-04", "april")
    merged(bronze, "2026-03", "march")
    fewer = bronze.where((month != "2026-03") | month.isNull() | (F.col("PULocationID") % 5 == 0))
    merged(fewer, "2026-03", "march again")
    stored = merged(bronze.where((month != "2026-03") | month.isNull()), "2026-03", "march withdrawn")
    assert stored.where(month == "2026-05").select("_quality_run_id").distinct().collect() == [("may",)]
    audited = spark.read.parquet(f"{scratch}/audit").select("quality_run_id").distinct().count()
    assert audited == 6
