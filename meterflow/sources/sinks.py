"""Write modes used by the layers.

Each write states its own overwrite mode instead of relying on a session
default, so a job behaves the same under any session configuration. Columns
are noted beside each table when they first appear, so that reading a layer does
not open the footer of every file to find them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from meterflow.session import run_folder

# Folder inside a table that holds one line per set of columns written to it.
NOTES = "_schemas"
# Much of a stored trip is its fingerprint in hex digits, which zstd halves and snappy keeps as it is.
COMPRESSION = "zstd"


def _noted_schemas(spark: SparkSession, path: str) -> list[StructType]:
    try:
        rows = spark.read.text(f"{path}/{NOTES}").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [StructType.fromJson(json.loads(row.value)) for row in rows]


def _note_schema(df: DataFrame, path: str) -> None:
    """Note the columns of ``df``, if any of them is new to the table."""
    known = {field.name for schema in _noted_schemas(df.sparkSession, path) for field in schema}
    if not known.issuperset(df.columns):
        line = df.sparkSession.range(1, numPartitions=1).select(F.lit(df.schema.json()))
        line.write.mode("append").text(f"{path}/{NOTES}")


def written_copy(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table of its own, for jobs that overwrite what they read."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def written_copies(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Give a function like :func:`written_copy` whose tables are deleted when the block ends."""
    made = []

    def write(df: DataFrame, name: str) -> DataFrame:
        path = run_folder(spark, name)
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        made.append(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield write
    finally:
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def open_writers(spark: SparkSession, files: int) -> Iterator[None]:
    """Let a task of a partitioned write keep up to ``files`` files open.

    A task sorts its rows by partition only if it meets more partitions than that,
    so its memory does not grow with the rows it writes.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(max(files, 1)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are."""
    _note_schema(df, path)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path, compression=COMPRESSION)
    )


def clear_partition(rows: DataFrame, path: str, values: dict[str, str | None]) -> None:
    """Overwrite one partition with no rows; ``rows`` gives the columns of the table."""
    folders = [f"{name}={value or '__HIVE_DEFAULT_PARTITION__'}" for name, value in values.items()]
    replace_table(rows.where("false").drop(*values), "/".join([path, *folders]))


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table; partitions absent from ``df`` disappear."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression=COMPRESSION)
    _note_schema(df, path)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to the table, partitioned as it is; earlier rows are kept."""
    _note_schema(df, path)
    df.write.mode("append").partitionBy(*partition_by).parquet(path, compression=COMPRESSION)


def replace_single_file(df: DataFrame, path: str) -> None:
    """Replace a small report with one data file, keeping the row order of ``df``.

    Only for bounded results such as top-k reports or one row per borough.
    """
    df.coalesce(1).write.mode("overwrite").parquet(path)


def _stored_columns(spark: SparkSession, path: str, schema: StructType) -> list[StructField]:
    """Columns of a stored table: as noted by its writers, else from the footers of its files."""
    noted = _noted_schemas(spark, path)
    if noted:
        return [field for columns in noted for field in columns]
    try:
        return list(spark.read.option("mergeSchema", "true").parquet(path).schema)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return list(schema)


def read_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored layer: known columns with their declared types, others as stored.

    An empty layer reads as empty. Columns that ``schema`` does not know keep
    their place after the column they were stored behind.
    """
    fields, before = list(schema), -1
    for field in _stored_columns(spark, path, schema):
        names = [known.name for known in fields]
        if field.name not in names:
            fields.insert(before + 1, field)
            before += 1
        else:
            before = names.index(field.name)
    return spark.read.schema(StructType(fields)).parquet(path).select(*(field.name for field in fields))
