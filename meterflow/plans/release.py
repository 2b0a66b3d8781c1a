"""Retire a quality rule: quarantined trips that broke no other rule move into silver.

Silver and the quarantine are two tables, so the move is made of steps that can
be repeated. Trips are added to silver first, except those already there; the
retired rule's partition of the quarantine, from which they come, goes last. A
run that stops in between is completed by the next one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.quality import ERRORS
from meterflow.plans import silver as silver_layer
from meterflow.plans.trips import BUSINESS_KEY, TRIP_RULES
from meterflow.sources.sinks import append_rows, clear_partition, replace_partitions, written_copy


def release_rule(
    spark: SparkSession,
    bronze: DataFrame,
    retired_rule: str,
    valid_dir: str,
    quarantine_dir: str,
    audit_dir: str,
    run_id: str,
    run_time: datetime,
) -> DataFrame:
    """Release the trips that only ``retired_rule`` kept out; return them as stored in silver.

    Both tables must have been written by :func:`build_silver`. Afterwards they equal,
    apart from run columns, those built with the other rules. Rules read only columns
    of the business key, so no trip in silver competes with a released one. ``bronze``
    is only counted, for the audit of the new state. A second run releases nothing.
    """
    remaining = [rule for rule in TRIP_RULES if rule.code != retired_rule]
    if len(remaining) == len(TRIP_RULES):
        raise ValueError(f"no such rule: {retired_rule}")
    _add_released(spark, retired_rule, valid_dir, quarantine_dir, run_id, run_time)
    _forget_rule(spark, retired_rule, quarantine_dir)
    valid = silver_layer.read_valid(spark, valid_dir)
    invalid = silver_layer.read_quarantine(spark, quarantine_dir)
    silver_layer.append_audit(spark, bronze, valid, invalid, audit_dir, run_id, run_time, remaining)
    return valid.where(F.col("_quality_run_id") == run_id)


def _add_released(
    spark: SparkSession, retired_rule: str, valid_dir: str, quarantine_dir: str, run_id: str, run_time: datetime
) -> None:
    """Add trips whose only fault was the retired rule to silver, one per business key."""
    held = silver_layer.read_quarantine(spark, quarantine_dir).where(F.col("error_type") == retired_rule)
    freed = held.where(F.size(ERRORS) == 1).drop("error_type")
    trips = silver_layer.deduplicate(freed.withColumn(ERRORS, F.array().cast("array<string>")))
    # Structs compare NULL fields as equal, as the business key needs.
    key = F.struct(*BUSINESS_KEY).alias("_key")
    stored = silver_layer.read_valid(spark, valid_dir).select(key)
    new = trips.select("*", key).join(stored, "_key", "left_anti").drop("_key")
    stamped = written_copy(silver_layer.stamp_run(new, run_id, run_time), "released")
    append_rows(stamped.hint("rebalance", "_source_year_month"), valid_dir, ["_source_year_month"])


def _forget_rule(spark: SparkSession, retired_rule: str, quarantine_dir: str) -> None:
    """Take the rule off the lists of rows that stay, then drop its own partition."""
    rows = silver_layer.read_quarantine(spark, quarantine_dir)
    others = rows.where(F.col("error_type") != retired_rule)
    touched = others.where(F.array_contains(ERRORS, retired_rule)).select("error_type").distinct()
    codes = [row["error_type"] for row in touched.collect()]  # one per rule at most
    if codes:
        kept = others.where(F.col("error_type").isin(codes))
        kept = written_copy(kept.withColumn(ERRORS, F.array_remove(ERRORS, retired_rule)), "kept-in-quarantine")
        replace_partitions(kept.hint("rebalance", "error_type"), quarantine_dir, ["error_type"])
    clear_partition(rows, quarantine_dir, {"error_type": retired_rule})
