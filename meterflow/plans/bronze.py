"""Bronze layer: landed trips and the zone lookup with lineage, plus the ingestion audit."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.lineage import period_from_name
from meterflow.operators.audit import INGESTION_AUDIT_SCHEMA, file_counts
from meterflow.plans.trips import (
    BRONZE_MONTH_PATTERN,
    BRONZE_TRIP_SCHEMA,
    REQUIRED_TRIP_COLUMNS,
    TRIP_DATASET,
    ZONE_DATASET,
    ZONE_FILE,
)
from meterflow.sources.landing import read_csv_lookup, read_delivered_files, require_columns
from meterflow.sources.sinks import append_rows, open_writers, read_layer, replace_partitions, replace_table

BRONZE_PARTITIONS = ["_source_year_month", "_source_file"]
# Delivered files whose rows one task writes side by side; it sorts its rows if there are more.
OPEN_FILES = 8


def stamp_lineage(
    df: DataFrame, dataset: str, run_id: str, run_time: datetime
) -> DataFrame:
    """Add ``_dataset``, ``_ingestion_run_id`` and ``_ingested_at_utc``.

    The run time is one literal for the whole run, so every row and the
    audit carry the same instant.
    """
    return df.withColumns(
        {
            "_dataset": F.lit(dataset),
            "_ingestion_run_id": F.lit(run_id),
            "_ingested_at_utc": F.lit(run_time).cast("timestamp"),
        }
    )


def bronze_trips(landed: DataFrame, run_id: str, run_time: datetime) -> DataFrame:
    """Landed trip rows, unchanged and with copies, plus lineage and the source month.

    ``landed`` must carry ``_source_file`` (the base name of each row's file)
    and the columns the rules, the dedup key and the reports use; any other
    column passes through unchanged.
    """
    require_columns(landed, REQUIRED_TRIP_COLUMNS)
    stamped = stamp_lineage(landed, TRIP_DATASET, run_id, run_time)
    return stamped.withColumn(
        "_source_year_month", period_from_name(F.col("_source_file"), BRONZE_MONTH_PATTERN)
    )


def bronze_zones(
    zones: DataFrame, run_id: str, run_time: datetime, source_file: str = ZONE_FILE
) -> DataFrame:
    """The lookup rows, text unchanged, plus lineage."""
    return stamp_lineage(
        zones.withColumn("_source_file", F.lit(source_file)), ZONE_DATASET, run_id, run_time
    )


def trip_file_audit(bronze: DataFrame, run_id: str, run_time: datetime) -> DataFrame:
    """Rows read per trip file, one audit row per file with at least one row."""
    return file_counts(
        bronze,
        TRIP_DATASET,
        F.col("_source_file"),
        period_from_name(F.col("_source_file"), BRONZE_MONTH_PATTERN),
        run_id,
        run_time,
    )


def zone_file_audit(bronze_zone_rows: DataFrame, run_id: str, run_time: datetime) -> DataFrame:
    """Exactly one audit row for the lookup, also when it is empty."""
    count = bronze_zone_rows.groupBy().agg(F.count(F.lit(1)).alias("records_read"))
    return count.select(
        F.lit(ZONE_DATASET).alias("dataset"),
        F.lit(ZONE_FILE).alias("_source_file"),
        F.lit(None).cast("string").alias("source_year_month"),
        F.col("records_read").cast("bigint"),
        F.lit("bronze").alias("layer"),
        F.lit(run_id).alias("ingestion_run_id"),
        F.lit(run_time).cast("timestamp").alias("audited_at_utc"),
    )


def ingest_trips(
    spark: SparkSession, landed: DataFrame, bronze_dir: str, run_id: str, run_time: datetime
) -> DataFrame:
    """Write bronze trips partitioned by source month and file, replacing only the
    files present, and return the audit rows of this run. Re-deliveries share
    the month NULL, so a month alone would let one erase another.

    The audit is counted from the written table (two columns, filtered on
    this run id), so it reports what bronze holds rather than a second pass
    over the landing files.
    """
    with open_writers(spark, OPEN_FILES):
        replace_partitions(bronze_trips(landed, run_id, run_time), bronze_dir, BRONZE_PARTITIONS)
    written = read_layer(spark, bronze_dir, BRONZE_TRIP_SCHEMA).where(
        F.col("_ingestion_run_id") == run_id
    )
    return trip_file_audit(written, run_id, run_time)


def ingest_zones(
    spark: SparkSession, zones: DataFrame, bronze_dir: str, run_id: str, run_time: datetime
) -> DataFrame:
    """Replace the bronze zone table as a whole and return its single audit row."""
    replace_table(bronze_zones(zones, run_id, run_time), bronze_dir)
    return zone_file_audit(spark.read.parquet(bronze_dir), run_id, run_time)


def ingest_run(
    spark: SparkSession,
    landed_trips: DataFrame,
    zones: DataFrame,
    trips_dir: str,
    zones_dir: str,
    audit_dir: str,
    run_id: str,
    run_time: datetime,
) -> DataFrame:
    """Load trips and zones into bronze and append one audit batch.

    The batch is materialised once into the audit table; the returned rows
    are read back from it, filtered on this run, so they match what was
    appended exactly.
    """
    trips_audit = ingest_trips(spark, landed_trips, trips_dir, run_id, run_time)
    zones_audit = ingest_zones(spark, zones, zones_dir, run_id, run_time)
    batch = trips_audit.unionByName(zones_audit)
    append_rows(batch, audit_dir)
    return (
        read_layer(spark, audit_dir, INGESTION_AUDIT_SCHEMA)
        .where(F.col("ingestion_run_id") == run_id)
        .orderBy("dataset", "_source_file")
    )


def ingest_files(
    spark: SparkSession,
    trip_files: Sequence[str],
    zone_file: str,
    trips_dir: str,
    zones_dir: str,
    audit_dir: str,
    run_id: str,
    run_time: datetime,
) -> DataFrame:
    """The ingest job over landed files: monthly Parquet deliveries and the lookup's CSV.

    Every trip file is read with its own schema. A listed file that is missing
    raises an error before anything is written.
    """
    trips = read_delivered_files(spark, trip_files)
    zones = read_csv_lookup(spark, zone_file)
    return ingest_run(spark, trips, zones, trips_dir, zones_dir, audit_dir, run_id, run_time)
