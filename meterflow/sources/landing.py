"""Readers for files as they land: monthly Parquet deliveries and CSV lookups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_delivered_files(
    spark: SparkSession,
    paths: Sequence[str],
    file_column: str = "_source_file",
    schema: StructType | None = None,
) -> DataFrame:
    """Read each delivered Parquet file with its own schema and union them by name.

    Every file is read on its own, so a column added in a later delivery is
    kept (NULL in older files) and a type that changed between deliveries
    fails loudly in the union rather than silently in a merged scan. The
    base name of each row's file is captured at the scan in ``file_column``.
    A listed path that does not exist raises an error.
    """
    if not paths:
        raise ValueError("no files to read")
    frames = []
    for path in paths:
        frame = spark.read.parquet(path)
        frames.append(frame.withColumn(file_column, F.col("_metadata.file_name")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_csv_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header row and inferred column types, keeping
    every value's text as written (no trimming of leading or trailing spaces).

    Quoted values may hold commas, line breaks and quotes; a quote in them is doubled.
    """
    return spark.read.csv(
        path,
        header=True,
        inferSchema=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        multiLine=True,
        escape='"',
    )


def require_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Fail when a column of ``schema`` is missing; extra columns pass through."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df
