"""Watch landed files and load runs, and report files that were not loaded in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sources.sinks import replace_partitions

LANDING_SCHEMA = "file_name string, dataset string, declared_month string, landed_at timestamp"
RUN_SCHEMA = "run_id string, file_name string, started_at timestamp, finished_at timestamp, status string"
OVERDUE_SCHEMA = "file_name string, dataset string, landed_at timestamp, deadline timestamp"


def landings_without_load(landings: DataFrame, runs: DataFrame, max_delay: str) -> DataFrame:
    """Landings without a successful load up to ``max_delay`` later, once both streams are past that time.

    Nothing is filtered by name here: the optimizer would drop such rows before they tell the time.
    """
    loaded = runs.select(F.col("file_name").alias("loaded_file"), "finished_at", "status")
    deadline = F.col("landed_at") + F.expr(f"INTERVAL {max_delay}")
    in_time = (
        (F.col("file_name") == F.col("loaded_file"))
        & (F.col("status") == "SUCCEEDED")
        & (F.col("finished_at") >= F.col("landed_at"))
        & (F.col("finished_at") <= deadline)
    )
    joined = landings.withWatermark("landed_at", "0 seconds").join(
        loaded.withWatermark("finished_at", "0 seconds"), in_time, "leftOuter"
    )
    return joined.select("file_name", "dataset", "landed_at", deadline.alias("deadline"), "loaded_file")


def overdue_load_stream(
    spark: SparkSession, landings_dir: str, runs_dir: str, out_dir: str, checkpoint_dir: str, max_delay: str = "7 days"
) -> None:
    """Read what arrived in both folders since the last run and store landings that were not loaded in time.

    Rows must arrive in the order of ``landed_at`` and ``started_at``. Time passes with
    landings and successful runs; where a feed is silent, a row with a file name that
    never lands moves it on. Only Parquet and CSV files are reported. A repeated batch
    replaces its own rows.
    """
    landings = spark.readStream.schema(LANDING_SCHEMA).parquet(landings_dir)
    runs = spark.readStream.schema(RUN_SCHEMA).parquet(runs_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        overdue = batch.where(F.col("loaded_file").isNull() & F.col("file_name").rlike(r"\.(parquet|csv)$"))
        replace_partitions(overdue.drop("loaded_file").withColumn("batch", F.lit(batch_id)), out_dir, ["batch"])

    query = (
        landings_without_load(landings, runs, max_delay)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .foreachBatch(publish)
        .start()
    )
    query.awaitTermination()


def read_overdue(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(OVERDUE_SCHEMA).parquet(out_dir).drop("batch")
