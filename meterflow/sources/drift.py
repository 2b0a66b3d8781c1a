"""Load delivered files whose schemas have drifted into one table, losslessly.

Deliveries change over the months: a column goes missing, a new one appears, a
number arrives as text. Each file is compared with the schema the table should
have, every value is converted only if the table's type holds it unchanged, and
every deviation is reported with the number of values it brought.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructField, StructType

MISSING, ADDED, TYPE_CHANGED = "MISSING", "ADDED", "TYPE_CHANGED"
EXACT = "decimal(38,18)"
REPORT_SCHEMA = "_source_file string, column_name string, issue string, delivered_type string, table_type string"


@dataclass(frozen=True)
class Delivery:
    """A delivered file and the schema found in its footer."""

    path: str
    schema: StructType

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rsplit("/", 1)[-1]

    def field(self, name: str) -> StructField | None:
        """The column called ``name``; upper and lower case are the same, as in queries."""
        return next((f for f in self.schema if f.name.lower() == name.lower()), None)


def converted(value: Column, source: DataType, target: DataType, file: Column, name: str) -> Column:
    """``value`` as ``target``, or an error that names file and column if it would change.

    Text becomes a number if both are the same number (``012`` is 12, ``1.50`` is
    1.5). All other values must come back unchanged from the new type.
    """
    if source == target:
        return value
    new = value.try_cast(target)
    same = new.try_cast(source) == value
    if isinstance(source, StringType) and isinstance(target, NumericType):
        exact = value.try_cast(EXACT)
        new = F.coalesce(new, exact.try_cast(target))
        same = (new.try_cast(EXACT) == exact) | (new.cast("string") == value)
    reason = F.concat(
        F.coalesce(file, F.lit("a file")),
        F.lit(f": column {name} holds a value that {target.simpleString()} cannot hold unchanged: "),
        value.cast("string"),
    )
    return F.when(value.isNull() | same, new).otherwise(F.raise_error(reason).cast(target))


def table_schema(deliveries: Sequence[Delivery], schema: StructType) -> StructType:
    """``schema`` and all columns that deliveries add; one added with several types becomes text."""
    fields = {field.name.lower(): field for field in schema}
    added: dict[str, StructField] = {}
    for delivery in deliveries:
        for field in delivery.schema:
            key = field.name.lower()
            if key not in fields:
                known = added.setdefault(key, field)
                if known.dataType != field.dataType:
                    added[key] = StructField(known.name, StringType())
    return StructType([*schema, *added.values()])


def deviations(deliveries: Sequence[Delivery], schema: StructType) -> list[tuple]:
    """(file, column, issue, delivered type, table type) wherever a file differs from ``schema``."""
    found = []
    for delivery in deliveries:
        for field in table_schema(deliveries, schema):
            delivered, expected = delivery.field(field.name), field.name in schema.names
            kind = delivered.dataType.simpleString() if delivered else None
            if expected and not delivered:
                issue = MISSING
            elif delivered and not expected:
                issue = ADDED
            elif delivered and delivered.dataType != field.dataType:
                issue = TYPE_CHANGED
            else:
                continue
            found.append((delivery.name, field.name, issue, kind, field.dataType.simpleString()))
    return found


def load_drifted_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType, table_dir: str, file_column: str = "_source_file"
) -> DataFrame:
    """Load Parquet files into a new table at ``table_dir``; return one row per file and deviating column.

    Columns are matched by name. A missing one becomes NULL, an added one is kept
    for all files, and one of another type is converted. A value that does not fit
    stops the load with an error naming file and column, and nothing is stored.
    Files with equal schemas are read in one scan. ``values_loaded`` counts a
    file's non-NULL values of the column in the stored table.
    """
    if not paths:
        raise ValueError("no files to load")
    deliveries = [Delivery(path, spark.read.parquet(path).schema) for path in paths]
    target = table_schema(deliveries, schema)
    alike: dict[str, list[Delivery]] = {}
    for delivery in deliveries:
        alike.setdefault(delivery.schema.json(), []).append(delivery)
    file = F.col("_metadata.file_name")
    frames = []
    for group in alike.values():
        columns = []
        for field in target:
            delivered = group[0].field(field.name)
            if delivered is None:
                value = F.lit(None).cast(field.dataType)
            else:
                value = converted(F.col(f"`{delivered.name}`"), delivered.dataType, field.dataType, file, field.name)
            columns.append(value.alias(field.name))
        rows = spark.read.schema(group[0].schema).parquet(*(delivery.path for delivery in group))
        frames.append(rows.select(*columns, file.alias(file_column)))
    reduce(DataFrame.unionByName, frames).write.mode("errorifexists").parquet(table_dir)

    found = spark.createDataFrame(deviations(deliveries, schema), REPORT_SCHEMA)
    names = sorted({row[1] for row in deviations(deliveries, schema)})
    if not names:
        return found.withColumn("values_loaded", F.lit(0).cast("bigint"))
    stored = spark.read.schema(StructType([*target, StructField(file_column, StringType())])).parquet(table_dir)
    counts = stored.groupBy(F.col(file_column).alias("_source_file")).agg(*(F.count(f"`{n}`").alias(n) for n in names))
    values = counts.unpivot("_source_file", [f"`{n}`" for n in names], "column_name", "values_loaded")
    joined = found.join(values, ["_source_file", "column_name"], "left")
    return joined.withColumn("values_loaded", F.coalesce("values_loaded", F.lit(0)).cast("bigint"))
