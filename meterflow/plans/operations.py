"""Operational jobs: incremental and resumed loads, month reprocessing,
reconciliation of the landing listing, date-partitioned silver and compaction."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.lineage import period_from_name
from meterflow.functions.timeparts import wall_date
from meterflow.operators.measures import top_per_group
from meterflow.plans import bronze as bronze_layer
from meterflow.plans.trips import BRONZE_MONTH_PATTERN, BRONZE_TRIP_SCHEMA, TRIP_DATASET
from meterflow.sources.sinks import (
    COMPRESSION,
    append_rows,
    clear_partition,
    open_writers,
    read_layer,
    replace_partitions,
    written_copy,
)

SUCCEEDED = "SUCCEEDED"
LOADABLE_SUFFIXES = (".parquet", ".csv")


def succeeded_files(history: DataFrame) -> DataFrame:
    return history.where(F.col("status") == SUCCEEDED).select("file_name").distinct()


def unseen_files(landed: DataFrame, history: DataFrame) -> DataFrame:
    """Landed data files that no earlier run loaded successfully, once per name
    with the attributes of their latest landing. Partial uploads are skipped."""
    loadable = F.col("file_name").endswith(LOADABLE_SUFFIXES[0])
    for suffix in LOADABLE_SUFFIXES[1:]:
        loadable = loadable | F.col("file_name").endswith(suffix)
    candidates = landed.where(loadable)
    fresh = candidates.join(succeeded_files(history), "file_name", "left_anti")
    latest = top_per_group(fresh, ["file_name"], [F.col("landed_at").desc()], 1)
    return latest.select("file_name", "dataset", "declared_month", "landed_at")


def interrupted_files(history: DataFrame) -> DataFrame:
    """Files whose latest load attempt (latest start, then largest run id) did not succeed."""
    latest = top_per_group(
        history, ["file_name"], [F.col("started_at").desc(), F.col("run_id").desc()], 1
    )
    return latest.where(F.col("status") != SUCCEEDED).select(
        "file_name",
        F.col("run_id").alias("last_run_id"),
        F.col("status").alias("last_status"),
        F.col("started_at").alias("last_started_at"),
    )


def history_rows(files: DataFrame, run_id: str, started: datetime, finished: datetime) -> DataFrame:
    """Load-history rows recording ``files`` as loaded by one run."""
    return files.select(
        F.lit(run_id).alias("run_id"),
        "file_name",
        F.lit(started).cast("timestamp").alias("started_at"),
        F.lit(finished).cast("timestamp").alias("finished_at"),
        F.lit(SUCCEEDED).alias("status"),
    )


def load_files(
    spark: SparkSession,
    files: DataFrame,
    trips: DataFrame,
    bronze_dir: str,
    history_dir: str,
    run_id: str,
    run_time: datetime,
) -> DataFrame:
    """Load the trip rows of ``files`` into bronze and record each file as loaded.
    Returns the audit of this run.

    Bronze is replaced file by file, so the rows of other files stay. Files
    without a trip row, the lookup among them, are not recorded.
    """
    names = files.select(F.col("file_name").alias("_source_file")).distinct()
    rows = trips.join(names, "_source_file", "left_semi")
    audit = bronze_layer.ingest_trips(spark, rows, bronze_dir, run_id, run_time)
    loaded = audit.select(F.col("_source_file").alias("file_name"))
    append_rows(history_rows(loaded, run_id, run_time, run_time), history_dir)
    return audit


def reprocess_month(
    spark: SparkSession,
    trips: DataFrame,
    month: str,
    bronze_dir: str,
    audit_dir: str,
    run_id: str,
    run_time: datetime,
) -> DataFrame:
    """Rebuild one bronze month from its landed files; other months are untouched.

    The file-name prefix is pushed to the scan, then the exact month
    pattern selects the month's files. Files that are no longer delivered leave bronze.
    """
    prefix = f"green_tripdata_{month}"
    rows = trips.where(F.col("_source_file").startswith(prefix)).where(
        period_from_name(F.col("_source_file"), BRONZE_MONTH_PATTERN) == month
    )
    fresh = bronze_layer.bronze_trips(rows, run_id, run_time)
    replace_partitions(fresh, bronze_dir, bronze_layer.BRONZE_PARTITIONS)
    in_month = F.col("_source_year_month") == month
    stored = read_layer(spark, bronze_dir, BRONZE_TRIP_SCHEMA).where(in_month).select("_source_file").distinct()
    gone = stored.join(rows.select("_source_file").distinct(), "_source_file", "left_anti")
    for row in gone.collect():  # the files of one month
        clear_partition(fresh, bronze_dir, {"_source_year_month": month, "_source_file": row["_source_file"]})
    # Read again, since files were replaced.
    month_rows = read_layer(spark, bronze_dir, BRONZE_TRIP_SCHEMA).where(in_month)
    append_rows(bronze_layer.trip_file_audit(month_rows, run_id, run_time), audit_dir)
    return month_rows


def reconcile_landed_files(landed: DataFrame, trips: DataFrame, history: DataFrame) -> DataFrame:
    """Landing listing against trip rows and load history, one row per file name."""
    listed = (
        landed.where(F.col("dataset") == TRIP_DATASET)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("landings"))
    )
    rows = trips.groupBy(F.col("_source_file").alias("file_name")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trip_rows")
    )
    ok = succeeded_files(history).withColumn("_ok", F.lit(True))
    both = listed.join(rows, "file_name", "full").join(ok, "file_name", "left")
    return both.select(
        "file_name",
        F.col("landings").isNotNull().alias("listed"),
        F.coalesce(F.col("landings"), F.lit(0)).cast("bigint").alias("landings"),
        F.coalesce(F.col("trip_rows"), F.lit(0)).cast("bigint").alias("trip_rows"),
        F.coalesce(F.col("_ok"), F.lit(False)).alias("loaded_ok"),
    )


def store_by_pickup_date(silver: DataFrame, out_dir: str, in_order: bool = False) -> None:
    """Write silver trips partitioned by pickup date, replacing only the dates present.

    A rebalance by date lets adaptive execution split a large day into
    several tasks and merge small days, so each task writes about one
    advisory-size file and no task holds a whole day. Trips that are ``in_order``
    of pickup from task to task, as ``silver.gather_trips`` leaves them, are
    written where they are.
    """
    dated = silver.withColumn("pickup_date", wall_date(F.col("lpep_pickup_datetime")))
    if not in_order:
        dated = dated.hint("rebalance", "pickup_date")
    replace_partitions(dated, out_dir, ["pickup_date"])


def compact(
    spark: SparkSession,
    source_dir: str,
    schema,
    partition_column: str,
    target_rows: int,
    root: str,
) -> str:
    """Rewrite a partitioned layer into files of about ``target_rows`` rows.

    Rows of a large file are cut into files of exactly ``target_rows`` where they
    are read. Only what is left of each file, and small files, are shuffled: in each
    partition they are spread by hash over max(1, rows // target) buckets. Every
    bucket is a task and a file of its own, so file sizes do not depend on the
    session's shuffle partitions and no task holds a whole partition. The copy
    goes to a new folder below ``root`` and a one-row pointer table then switches
    readers to it.
    """
    layer = read_layer(spark, source_dir, schema)
    target = f"{root}/v-{uuid.uuid4().hex[:12]}"
    # A task reads a stretch of a file; its rows have consecutive numbers.
    stretch = {"_file": F.col("_metadata.file_path"), "_start": F.col("_metadata.file_block_start")}
    placed = layer.select("*", *[c.alias(n) for n, c in stretch.items()], F.col("_metadata.row_index").alias("_row"))
    whole_files = (F.floor(F.count(F.lit(1)) / F.lit(target_rows)) * target_rows).alias("_whole")
    # At most one row for every ``target_rows`` rows of the layer.
    large = placed.groupBy(*stretch).agg(F.min("_row").alias("_first_row"), whole_files).where("_whole > 0")
    large = written_copy(large, "large-files")
    cut = placed.join(F.broadcast(large), list(stretch), "left")
    in_place = F.coalesce(F.col("_row") < F.col("_first_row") + F.col("_whole"), F.lit(False))
    with open_writers(spark, bronze_layer.OPEN_FILES):
        (
            cut.where(in_place)
            .select(*layer.columns)
            .write.mode("errorifexists")
            .option("maxRecordsPerFile", target_rows)
            .partitionBy(partition_column)
            .parquet(target, compression=COMPRESSION)
        )

    rest = cut.where(~in_place).select(*layer.columns)
    buckets = F.greatest(F.lit(1), F.floor(F.count(F.lit(1)) / F.lit(target_rows))).cast("int")
    # One row per partition of the layer.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        rest.groupBy(F.col(partition_column).alias("_part"))
        .agg(buckets.alias("_buckets"))
        .withColumn("_first", F.coalesce(F.sum("_buckets").over(before), F.lit(0)).cast("int"))
    )
    files = sizes.agg(F.sum("_buckets")).first()[0] or 1
    hashed = F.pmod(F.xxhash64(*[c for c in layer.columns if c != partition_column]), F.col("_buckets"))
    sized = rest.join(F.broadcast(sizes), F.col(partition_column).eqNullSafe(F.col("_part")))
    spread = sized.repartitionById(files, (F.col("_first") + hashed).cast("int"))
    append_files = spread.select(*layer.columns).write.mode("append").partitionBy(partition_column)
    append_files.parquet(target, compression=COMPRESSION)
    pointer = spark.range(1).select(F.lit(target).alias("location"))
    pointer.coalesce(1).write.mode("overwrite").parquet(f"{root}/_current")
    return target


def current_location(spark: SparkSession, root: str) -> str:
    """Where readers of a compacted layer should read (the pointer's one value)."""
    return spark.read.parquet(f"{root}/_current").first()["location"]

