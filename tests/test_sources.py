"""Readers and writers: delivered files, CSV lookups, write modes (files are built by the tests)."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from meterflow.plans import bronze, catalog
from meterflow.sources.landing import read_csv_lookup, read_delivered_files
from meterflow.sources.sinks import append_rows, replace_partitions, replace_single_file, replace_table
from tests.support import data_dir


def test_each_file_read_with_its_own_schema(spark, scratch):
    a = spark.createDataFrame([(1, 2.0)], "VendorID int, fare double")
    b = spark.createDataFrame([(2, 3.0, "Y")], "VendorID int, fare double, flag string")
    a.coalesce(1).write.parquet(f"{scratch}/green_tripdata_2026-01.parquet")
    b.coalesce(1).write.parquet(f"{scratch}/green_tripdata_2026-02.parquet")
    df = read_delivered_files(
        spark, [f"{scratch}/green_tripdata_2026-01.parquet", f"{scratch}/green_tripdata_2026-02.parquet"]
    )
    rows = sorted(df.select("VendorID", "flag").collect())
    assert rows == [(1, None), (2, "Y")]
    names = {r[0] for r in df.select("_source_file").collect()}
    assert all(n.startswith("part-") and n.endswith(".parquet") for n in names)


def test_missing_file_is_an_error(spark, scratch):
    with pytest.raises(Exception):
        read_delivered_files(spark, [f"{scratch}/green_tripdata_2030-01.parquet"]).count()


def test_csv_lookup_types_inferred(spark, scratch):
    path = os.path.join(scratch, "taxi_zone_lookup.csv")
    with open(path, "w") as f:
        # made-up lookup rows for the test
        f.write('LocationID,Borough,Zone,service_zone\n1,North ,"Alpha, East",Core Zone\n2,,Beta,\n')
    df = read_csv_lookup(spark, path)
    assert dict(df.dtypes)["LocationID"] == "int"
    rows = df.orderBy("LocationID").collect()
    assert rows[0]["Borough"] == "North " and rows[0]["Zone"] == "Alpha, East"
    assert rows[1]["Borough"] is None


def test_write_modes(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string")
    replace_partitions(df, f"{scratch}/t", ["p"])
    replace_partitions(spark.createDataFrame([(3, "b")], "v int, p string"), f"{scratch}/t", ["p"])
    assert sorted(r[0] for r in spark.read.parquet(f"{scratch}/t").collect()) == [1, 3]
    replace_table(spark.createDataFrame([(4, "c")], "v int, p string"), f"{scratch}/t", ["p"])
    assert [r[0] for r in spark.read.parquet(f"{scratch}/t").collect()] == [4]
    append_rows(df, f"{scratch}/a")
    append_rows(df, f"{scratch}/a")
    assert spark.read.parquet(f"{scratch}/a").count() == 4
    replace_single_file(spark.range(100).repartition(4).orderBy(F.col("id").desc()), f"{scratch}/r")
    files = [n for n in os.listdir(f"{scratch}/r") if n.endswith(".parquet")]
    assert len(files) == 1
    assert [r[0] for r in spark.read.parquet(f"{scratch}/r").collect()][:3] == [99, 98, 97]


def test_ingest_job_reads_landed_files_and_stops_for_a_missing_one(spark, scratch):
    names = ["green_tripdata_2026-01.parquet", "green_tripdata_2026-03_rev1.parquet"]
    source = data_dir("sf0.001")
    for name in names:
        duckdb.sql(
            f"COPY (SELECT * EXCLUDE (_source_file) FROM '{source}/trip_records.parquet' "
            f"WHERE _source_file = '{name}') TO '{scratch}/{name}' (FORMAT parquet)"
        )
    duckdb.sql(f"COPY (SELECT * FROM '{source}/taxi_zones.parquet') TO '{scratch}/zones.csv' (HEADER)")
    tables = f"{scratch}/trips", f"{scratch}/lookup", f"{scratch}/audit"

    def ingest(files):
        paths = [f"{scratch}/{name}" for name in files]
        return bronze.ingest_files(spark, paths, f"{scratch}/zones.csv", *tables, "run", catalog.RUN_TIME)

    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ingest([*names, "green_tripdata_2026-02.parquet"])
    read = {row["_source_file"]: row["records_read"] for row in ingest(names).collect()}
    given = catalog.trips(spark, source).groupBy("_source_file").count().collect()
    expected = {row[0]: row[1] for row in given if row[0] in names}
    assert read == expected | {"taxi_zone_lookup.csv": catalog.zones(spark, source).count()}


def test_csv_values_with_quotes_commas_and_line_breaks(spark, scratch):
    path = os.path.join(scratch, "taxi_zone_lookup.csv")
    with open(path, "w", newline="") as f:
        # made-up lookup rows for the test
        f.write('LocationID,Borough,Zone\n1,Queens,"JFK ""Main"" Gate, East"\n2,"Two\nlines","back\\slash"\n3,, x \n')
    df = read_csv_lookup(spark, path)
    assert dict(df.dtypes)["LocationID"] == "int"
    assert sorted(map(tuple, df.collect())) == [
        (1, "Queens", 'JFK "Main" Gate, East'),
        (2, "Two\nlines", "back\\slash"),
        (3, None, " x "),
    ]
