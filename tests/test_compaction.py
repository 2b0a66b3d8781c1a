"""Compaction keeps every row and reaches the file-size target."""

from pyspark.sql import functions as F

from meterflow.plans import catalog
from meterflow.plans import operations as ops
from meterflow.plans import silver as silver_layer
from tests.support import data_dir, normalised


def test_compaction_same_rows_and_file_sizes(spark, scratch):
    folder = data_dir("sf0.01")
    bronze = catalog.bronze(spark, folder)
    run = silver_layer.build_silver(
        spark, bronze, f"{scratch}/v", f"{scratch}/q", f"{scratch}/a", catalog.RUN_ID, catalog.RUN_TIME
    )
    target = 500
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    location = ops.compact(
        spark, run.valid_dir, silver_layer.SILVER_TRIP_SCHEMA, "_source_year_month", target, f"{scratch}/c"
    )
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert ops.current_location(spark, f"{scratch}/c") == location
    before = silver_layer.read_valid(spark, run.valid_dir)
    after = silver_layer.read_valid(spark, location)
    cols = ["_record_hash", "_source_file", "_source_year_month", "total_amount"]
    assert sorted(normalised(before.select(*cols).collect()), key=str) == sorted(
        normalised(after.select(*cols).collect()), key=str
    )
    sizes = (
        after.withColumn("f", F.col("_metadata.file_path"))
        .groupBy("_source_year_month", "f")
        .count()
        .collect()
    )
    small = {}
    for r in sizes:
        if r["count"] < target / 2:
            small[r["_source_year_month"]] = small.get(r["_source_year_month"], 0) + 1
    assert all(n <= 1 for n in small.values())
    assert max(r["count"] for r in sizes) < 2 * target


def test_compaction_shuffles_only_what_is_left_of_large_files(spark, scratch):
    """Files with 10,300 and 40 rows of month a and one with 2,100 rows without a month."""
    rows = spark.range(12_440).select(
        F.col("id").alias("n"), F.when(F.col("id") < 10_340, "a").alias("month"), F.lit("x").alias("text")
    )
    for low, high in ((0, 10_300), (10_300, 10_340), (10_340, 12_440)):
        part = rows.where((F.col("n") >= low) & (F.col("n") < high))
        part.coalesce(1).write.mode("append").partitionBy("month").parquet(f"{scratch}/layer")
    location = ops.compact(spark, f"{scratch}/layer", rows.schema, "month", 1000, f"{scratch}/c")
    after = spark.read.schema(rows.schema).parquet(location)
    assert sorted(after.select(*rows.columns).collect(), key=lambda r: r["n"]) == rows.orderBy("n").collect()
    files = after.groupBy("month", F.col("_metadata.file_path")).agg(
        F.count("n").alias("rows"), (F.max("n") - F.min("n") + 1).alias("span")
    ).collect()
    whole = [r["month"] for r in files if r["rows"] == r["span"] == 1000]
    assert (whole.count("a"), whole.count(None)) == (10, 2)
    assert sorted(r["rows"] for r in files if r["rows"] != 1000) == [100, 340]
