"""Deliveries whose schemas have drifted (all files are made up for the tests)."""

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from meterflow.sources.drift import load_drifted_files

SCHEMA = StructType().add("id", IntegerType()).add("code", LongType()).add("fare", DoubleType()).add("flag", StringType())


def delivered(spark, scratch, name, rows, ddl):
    """Write ``rows`` as one file called ``name``."""
    con = duckdb.connect()
    con.register("rows", spark.createDataFrame(rows, ddl).toArrow())
    con.sql(f"COPY rows TO '{scratch}/{name}' (FORMAT parquet)")
    return f"{scratch}/{name}"


def test_every_deviation_is_converted_and_reported(spark, scratch):
    files = [
        delivered(spark, scratch, "a.parquet", [(1, 5, 1.5, "Y"), (1, 5, 1.5, "Y")], "id int, code bigint, fare double, flag string"),
        delivered(spark, scratch, "b.parquet", [("x1", 2.0, "012", "1.50")], "extra string, CODE double, id string, fare string"),
        delivered(spark, scratch, "c.parquet", [(3, None, 7, 9)], "id bigint, code double, flag int, extra int"),
        delivered(spark, scratch, "d.parquet", [], "id int, fare double, flag string"),
    ]
    report = load_drifted_files(spark, files, SCHEMA, f"{scratch}/table")
    assert sorted(map(tuple, report.collect()), key=str) == sorted(
        [
            ("b.parquet", "id", "TYPE_CHANGED", "string", "int", 1),
            ("b.parquet", "code", "TYPE_CHANGED", "double", "bigint", 1),
            ("b.parquet", "fare", "TYPE_CHANGED", "string", "double", 1),
            ("b.parquet", "flag", "MISSING", None, "string", 0),
            ("b.parquet", "extra", "ADDED", "string", "string", 1),
            ("c.parquet", "id", "TYPE_CHANGED", "bigint", "int", 1),
            ("c.parquet", "code", "TYPE_CHANGED", "double", "bigint", 0),
            ("c.parquet", "fare", "MISSING", None, "double", 0),
            ("c.parquet", "flag", "TYPE_CHANGED", "int", "string", 1),
            ("c.parquet", "extra", "ADDED", "int", "string", 1),
            ("d.parquet", "code", "MISSING", None, "bigint", 0),
        ],
        key=str,
    )
    table = spark.read.parquet(f"{scratch}/table")
    assert table.schema.simpleString() == (
        "struct<id:int,code:bigint,fare:double,flag:string,extra:string,_source_file:string>"
    )
    rows = [(1, 5, 1.5, "Y", None, "a.parquet")] * 2
    rows += [(12, 2, 1.5, None, "x1", "b.parquet"), (3, None, None, "7", "9", "c.parquet")]
    assert sorted(map(tuple, table.collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize(
    "value, kind",
    [("x", "string"), ("1.5", "string"), (1.5, "double"), (float("nan"), "double"), (2**40, "bigint"), ("", "string")],
)
def test_a_value_that_does_not_fit_stops_the_load(spark, scratch, value, kind):
    good = delivered(spark, scratch, "good.parquet", [(1,)], "id int")
    bad = delivered(spark, scratch, "bad.parquet", [("1" if kind == "string" else None,), (value,)], f"id {kind}")
    with pytest.raises(Exception, match=r"bad\.parquet: column id"):
        load_drifted_files(spark, [good, bad], SCHEMA, f"{scratch}/table")
    with pytest.raises(Exception):
        spark.read.parquet(f"{scratch}/table").count()


def test_files_without_drift_report_nothing(spark, scratch):
    rows = spark.range(3).select(F.col("id").cast("int"), F.lit(1).cast("bigint"), F.lit(1.0), F.lit("Y")).collect()
    file = delivered(spark, scratch, "a.parquet", rows, "id int, code bigint, fare double, flag string")
    assert load_drifted_files(spark, [file], SCHEMA, f"{scratch}/table").collect() == []
    with pytest.raises(ValueError):
        load_drifted_files(spark, [], SCHEMA, f"{scratch}/none")
