"""Versions of trips over time, so that a past day's report can be repeated after corrections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.timeparts import wall_month
from meterflow.operators.enrich import bounded_broadcast
from meterflow.plans.bronze import OPEN_FILES
from meterflow.plans.trips import BUSINESS_KEY, PICKUP
from meterflow.sources.sinks import open_writers, replace_table

VERSION_COLUMNS = [*BUSINESS_KEY, "_source_file", "fare_amount", "tip_amount", "valid_from", "valid_to"]


def trip_versions(candidates: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per business key and unbroken time span in which the same row held.

    At any time the row of the file that landed last holds, as in
    ``silver.latest_delivery``; a file that lands again counts as the latest again.
    ``valid_from`` is NULL for rows of files without a landing, known from the
    start, and ``valid_to`` for what still holds. A span includes its start only.
    """
    landings = landed.where("landed_at is not null").groupBy(F.col("file_name").alias("_source_file")).agg(
        F.collect_set("landed_at").alias("landings")
    )
    row = F.struct(
        F.col("_source_file").isNull().alias("unnamed"), "_source_file", "_record_hash", "fare_amount", "tip_amount"
    )
    # The latest landing decides, so only rows of files that landed at the same moment compete.
    states = (
        candidates.join(bounded_broadcast(landings), "_source_file", "left")
        .select(*BUSINESS_KEY, row.alias("row"), F.explode_outer("landings").alias("valid_from"))
        .groupBy(*BUSINESS_KEY, "valid_from")
        .agg(F.min("row").alias("row"))
    )
    in_time = Window.partitionBy(*BUSINESS_KEY).orderBy(F.col("valid_from").asc_nulls_first())
    same = F.struct("row._source_file", "row._record_hash")
    # Every state has a row, so a missing predecessor marks the first state of its key.
    changes = states.withColumn("before", F.lag(same).over(in_time)).where(~same.eqNullSafe(F.col("before")))
    return changes.withColumn("valid_to", F.lead("valid_from").over(in_time)).select("*", "row.*").select(*VERSION_COLUMNS)


def store_versions(candidates: DataFrame, landed: DataFrame, path: str) -> None:
    """Write the version table, by pickup month.

    Nothing is shuffled if ``candidates`` come from ``silver.gather_trips``.
    """
    versions = trip_versions(candidates, landed).withColumn("pickup_month", wall_month(F.col(PICKUP)))
    with open_writers(versions.sparkSession, OPEN_FILES):
        replace_table(versions, path, ["pickup_month"])


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*VERSION_COLUMNS)


def trips_as_of(versions: DataFrame, moment: datetime) -> DataFrame:
    """The trips, and their values, as they were known at ``moment``."""
    at = F.lit(moment).cast("timestamp")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
