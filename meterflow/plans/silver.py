"""Silver layer: validate bronze trips, quarantine failures, deduplicate, audit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampType

from meterflow.functions.lineage import record_hash
from meterflow.operators.audit import (
    DUPLICATES_REMOVED,
    INVALID_RECORDS,
    QUALITY_AUDIT_SCHEMA,
    TOTAL_RECORDS,
    VALID_RECORDS,
    errors_by_type,
    summary_metrics,
)
from meterflow.operators.dedup import keep_first
from meterflow.operators.quality import (
    ERRORS,
    Rule,
    any_broken,
    quarantine_rows,
    tag_rules,
)
from meterflow.plans.bronze import OPEN_FILES
from meterflow.plans.trips import (
    BRONZE_TRIP_SCHEMA,
    BUSINESS_KEY,
    PICKUP,
    TRIP_DATASET,
    TRIP_RULES,
    dedup_order,
)
from meterflow.sources.sinks import (
    append_rows,
    clear_partition,
    open_writers,
    read_layer,
    replace_partitions,
    replace_table,
)

SILVER_TRIP_SCHEMA = StructType(
    BRONZE_TRIP_SCHEMA.fields
    + [
        StructField("_record_hash", StringType()),
        StructField(ERRORS, ArrayType(StringType())),
        StructField("_quality_run_id", StringType()),
        StructField("_processed_at_utc", TimestampType()),
    ]
)
QUARANTINE_SCHEMA = StructType(
    SILVER_TRIP_SCHEMA.fields + [StructField("error_type", StringType())]
)

# Rows of one trip that a single task can take.
MANY_COPIES = 100_000
# Columns of the business key by which trips are dealt to tasks; many trips may start at the same second.
PLACE_IN_TIME = [PICKUP, "lpep_dropoff_datetime", "PULocationID", "DOLocationID"]

QUARANTINE_PARTITIONS = ["error_type", "_source_year_month"]


def tag_trips(bronze: DataFrame) -> DataFrame:
    """Add the row fingerprint and the list of broken rules to every bronze row."""
    hashed = bronze.withColumn("_record_hash", record_hash(bronze))
    return tag_rules(hashed, TRIP_RULES)


def valid_candidates(bronze: DataFrame) -> DataFrame:
    """Bronze rows that break no rule, fingerprinted, with an empty error list.

    The rules are evaluated as one boolean per row rather than as the list
    the quarantine needs, which is cheaper for the large valid side.
    """
    valid = bronze.where(~any_broken(TRIP_RULES))
    hashed = valid.withColumn("_record_hash", record_hash(bronze))
    return hashed.withColumn(ERRORS, F.array().cast(ArrayType(StringType())))


def gather_trips(bronze: DataFrame) -> DataFrame:
    """Valid bronze rows, with all rows of a trip in one task and tasks in order of pickup.

    Copies can then be found and rows written by month or day without another
    shuffle, and rows move before they get their fingerprint. If any trip has
    more than ``MANY_COPIES`` rows, ``bronze`` is returned as it is: such copies
    have to merge before they are shuffled, see :func:`silver_trips`.
    """
    valid = bronze.where(~any_broken(TRIP_RULES))
    trip = F.xxhash64(*BUSINESS_KEY)
    most = valid.agg(F.call_function("approx_top_k", trip, F.lit(1), F.lit(10_000)).alias("trips")).first()["trips"]
    if most and most[0]["count"] > MANY_COPIES:
        return bronze
    return valid.repartitionByRange(*PLACE_IN_TIME)


def stamp_run(df: DataFrame, run_id: str, run_time: datetime) -> DataFrame:
    return df.withColumns(
        {
            "_quality_run_id": F.lit(run_id),
            "_processed_at_utc": F.lit(run_time).cast("timestamp"),
        }
    )


def deduplicate(valid: DataFrame) -> DataFrame:
    """One row per business key across all files: smallest file name, then fingerprint."""
    return keep_first(valid, BUSINESS_KEY, dedup_order())


def silver_trips(bronze: DataFrame, run_id: str, run_time: datetime) -> DataFrame:
    """Valid, deduplicated trips (lazy): what the silver job stores.

    Every row is fingerprinted before the dedup. The fingerprint orders rows
    of one key within a file, and because the order is total, exact copies
    -- however many, even a third of all rows -- collapse to one row per
    task before the shuffle.
    """
    return stamp_run(deduplicate(valid_candidates(bronze)), run_id, run_time)


def broken_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows that break at least one rule, fingerprinted and tagged with
    the list of rules they break. Only these rows pay for building the list."""
    return tag_trips(bronze.where(any_broken(TRIP_RULES)))


def quarantine(bronze: DataFrame, run_id: str, run_time: datetime) -> DataFrame:
    """One row per invalid bronze row and broken rule (lazy)."""
    return quarantine_rows(stamp_run(broken_rows(bronze), run_id, run_time))


def latest_delivery(candidates: DataFrame, landed: DataFrame) -> DataFrame:
    """Valid trips, of each business key the row whose file landed last.

    Files that ``landed`` does not list count as landed before all others; ties
    go to the smallest file name, then fingerprint. ``corrected`` tells whether
    the row differs from the one that the ordinary dedup keeps.
    """
    last = landed.groupBy(F.col("file_name").alias("_source_file")).agg(F.max("landed_at").alias("landed_at"))
    age = F.coalesce(-F.unix_micros("landed_at"), F.lit(2**63 - 1))
    name = F.struct(F.col("_source_file").isNull(), F.col("_source_file"), F.col("_record_hash").alias("hash"))
    row = F.struct(*candidates.columns)
    kept = (
        candidates.join(last, "_source_file", "left")
        .groupBy(*[F.col(c).alias(f"_key_{c}") for c in BUSINESS_KEY])
        .agg(F.min_by(row, F.struct(age, name)).alias("row"), F.min(name).alias("first"))
    )
    return kept.select("row.*", (F.col("row._record_hash") != F.col("first.hash")).alias("corrected"))


def store_quarantine(bronze: DataFrame, path: str, run_id: str, run_time: datetime) -> None:
    """Write the whole quarantine by error type and source month."""
    replace_table(quarantine(bronze, run_id, run_time), path, QUARANTINE_PARTITIONS)


def rebuild_quarantine_month(
    spark: SparkSession, bronze: DataFrame, month: str | None, path: str, run_id: str, run_time: datetime
) -> None:
    """Rebuild one source month of a quarantine written by :func:`store_quarantine`.

    ``None`` stands for the rows without a month. Other months are not touched.
    Where an error no longer occurs in the month, its partition is overwritten
    with no rows.
    """
    in_month = F.col("_source_year_month").eqNullSafe(month)
    fresh = quarantine(bronze.where(in_month), run_id, run_time)
    replace_partitions(fresh, path, QUARANTINE_PARTITIONS)
    stored = read_quarantine(spark, path).where(in_month).select("error_type").distinct()
    ended = stored.join(fresh.select("error_type").distinct(), "error_type", "left_anti")
    for code in [r["error_type"] for r in ended.collect()]:  # nine codes at most
        clear_partition(fresh, path, {"error_type": code, "_source_year_month": month})


@dataclass
class SilverRun:
    valid_dir: str
    quarantine_dir: str
    audit_dir: str
    run_id: str
    counts: dict[str, int]


def append_audit(
    spark: SparkSession,
    bronze: DataFrame,
    valid: DataFrame,
    invalid: DataFrame,
    audit_dir: str,
    run_id: str,
    run_time: datetime,
    rules: Sequence[Rule] = TRIP_RULES,
) -> dict[str, int]:
    """Append the quality audit of stored silver and quarantine rows and the bronze rows behind them."""
    row = bronze.agg(F.count(F.lit(1)).alias("total"), F.count_if(any_broken(rules)).alias("invalid")).first()
    kept = valid.count()
    counts = {
        TOTAL_RECORDS: row["total"],
        VALID_RECORDS: kept,
        INVALID_RECORDS: row["invalid"],
        DUPLICATES_REMOVED: row["total"] - row["invalid"] - kept,
    }
    summary = summary_metrics(spark, counts, TRIP_DATASET, "silver", run_id, run_time)
    by_type = errors_by_type(invalid.select("error_type"), TRIP_DATASET, "silver", run_id, run_time)
    append_rows(summary.unionByName(by_type), audit_dir)
    return counts


def build_silver(
    spark: SparkSession,
    bronze: DataFrame,
    valid_dir: str,
    quarantine_dir: str,
    audit_dir: str,
    run_id: str,
    run_time: datetime,
) -> SilverRun:
    """Run the silver job: write valid trips and the quarantine, append the audit.

    Both tables are rebuilt whole, so a rule that stops firing leaves no old
    quarantine partition behind. The counts come from what was written (row
    counts of the stored valid table and of bronze, and invalid rows from a
    scan of the rule columns only) rather than from accumulators, which a
    re-run stage after a lost executor could count twice; the per-code
    counts are read from the quarantine's partition column. Trips are written
    in order of pickup, or else rebalanced by partition as the quarantine is, so
    that file sizes follow the data rather than the number of tasks.
    """
    gathered = gather_trips(bronze)
    valid = stamp_run(deduplicate(valid_candidates(gathered)), run_id, run_time)
    if gathered is bronze:
        valid = valid.hint("rebalance", "_source_year_month")
    with open_writers(spark, OPEN_FILES):
        replace_table(valid, valid_dir, ["_source_year_month"])
    by_error = quarantine(bronze, run_id, run_time).hint("rebalance", "error_type")
    replace_table(by_error, quarantine_dir, ["error_type"])

    counts = append_audit(
        spark,
        bronze,
        read_valid(spark, valid_dir),
        read_quarantine(spark, quarantine_dir),
        audit_dir,
        run_id,
        run_time,
    )
    return SilverRun(valid_dir, quarantine_dir, audit_dir, run_id, counts)


def read_valid(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, SILVER_TRIP_SCHEMA)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, QUARANTINE_SCHEMA)


def read_quality_audit(spark: SparkSession, path: str, run_id: str | None = None) -> DataFrame:
    audit = read_layer(spark, path, QUALITY_AUDIT_SCHEMA)
    if run_id is not None:
        audit = audit.where(F.col("quality_run_id") == run_id)
    return audit
