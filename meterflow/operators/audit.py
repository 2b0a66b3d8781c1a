"""Audit tables: row counts per delivered file and quality metrics per run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INGESTION_AUDIT_SCHEMA = StructType(
    [
        StructField("dataset", StringType()),
        StructField("_source_file", StringType()),
        StructField("source_year_month", StringType()),
        StructField("records_read", LongType()),
        StructField("layer", StringType()),
        StructField("ingestion_run_id", StringType()),
        StructField("audited_at_utc", TimestampType()),
    ]
)

QUALITY_AUDIT_SCHEMA = StructType(
    [
        StructField("dataset", StringType()),
        StructField("layer", StringType()),
        StructField("metric_name", StringType()),
        StructField("error_type", StringType()),
        StructField("metric_value", LongType()),
        StructField("quality_run_id", StringType()),
        StructField("audited_at_utc", TimestampType()),
    ]
)

# Names of the four summary metrics of a quality run.
TOTAL_RECORDS = "TOTAL_RECORDS"
VALID_RECORDS = "VALID_RECORDS"
INVALID_RECORDS = "INVALID_RECORDS"
DUPLICATES_REMOVED = "DUPLICATES_REMOVED"
ERROR_RECORDS_BY_TYPE = "ERROR_RECORDS_BY_TYPE"


def file_counts(
    df: DataFrame,
    dataset: str,
    file_column: Column,
    period: Column,
    run_id: str,
    run_time: datetime,
    layer: str = "bronze",
) -> DataFrame:
    """One audit row per delivered file with at least one row: its row count.

    ``period`` is evaluated per row and must be a function of the file name,
    so it is constant within a group.
    """
    return (
        df.groupBy(
            file_column.alias("_source_file"), period.alias("source_year_month")
        )
        .agg(F.count(F.lit(1)).alias("records_read"))
        .select(
            F.lit(dataset).alias("dataset"),
            F.col("_source_file").cast("string"),
            F.col("source_year_month").cast("string"),
            F.col("records_read").cast("bigint"),
            F.lit(layer).alias("layer"),
            F.lit(run_id).alias("ingestion_run_id"),
            F.lit(run_time).cast("timestamp").alias("audited_at_utc"),
        )
    )


def summary_metrics(
    spark: SparkSession,
    counts: dict[str, int],
    dataset: str,
    layer: str,
    run_id: str,
    run_time: datetime,
) -> DataFrame:
    """Metric rows for already computed summary counts; ``error_type`` is a typed NULL."""
    rows = [
        (dataset, layer, name, None, int(value), run_id, run_time)
        for name, value in counts.items()
    ]
    return spark.createDataFrame(rows, QUALITY_AUDIT_SCHEMA)


def errors_by_type(
    quarantine: DataFrame,
    dataset: str,
    layer: str,
    run_id: str,
    run_time: datetime,
    error_column: str = "error_type",
) -> DataFrame:
    """One metric row per error code that occurs: its quarantine row count."""
    return (
        quarantine.groupBy(error_column)
        .agg(F.count(F.lit(1)).alias("metric_value"))
        .select(
            F.lit(dataset).alias("dataset"),
            F.lit(layer).alias("layer"),
            F.lit(ERROR_RECORDS_BY_TYPE).alias("metric_name"),
            F.col(error_column).cast("string").alias("error_type"),
            F.col("metric_value").cast("bigint"),
            F.lit(run_id).alias("quality_run_id"),
            F.lit(run_time).cast("timestamp").alias("audited_at_utc"),
        )
    )
