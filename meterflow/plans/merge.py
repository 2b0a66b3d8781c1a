"""Merge one source month into stored silver without rebuilding the other months.

Only trips that the month holds, or held before, are deduplicated again. A
month's files are rewritten only if the merge changes one of its rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.enrich import bounded_broadcast
from meterflow.plans import silver as silver_layer
from meterflow.plans.trips import BUSINESS_KEY
from meterflow.sources.sinks import clear_partition, replace_partitions, written_copies

MONTH = "_source_year_month"


def _keyed(df: DataFrame) -> DataFrame:
    """Structs compare NULL fields as equal, as the business key needs."""
    return df.withColumn("_key", F.struct(*BUSINESS_KEY))


def _in_months(months: list[str | None]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(MONTH).eqNullSafe(month) for month in months])


def _merge_valid(
    spark: SparkSession,
    bronze: DataFrame,
    month: str | None,
    valid_dir: str,
    run_id: str,
    run_time: datetime,
    written: Callable[[DataFrame, str], DataFrame],
) -> None:
    """Merge the month's valid trips into silver; ``written`` stores intermediate tables."""
    in_month = F.col(MONTH).eqNullSafe(month)
    stored = _keyed(silver_layer.read_valid(spark, valid_dir))
    fresh = _keyed(
        written(silver_layer.silver_trips(bronze.where(in_month), run_id, run_time), "merge-month")
    )
    # Stored rows that the month no longer delivers; none when it arrives for the first time.
    gone = stored.where(in_month).join(fresh, ["_key", "_source_file", "_record_hash"], "left_anti")
    arriving = fresh
    if not gone.isEmpty():
        others = _keyed(silver_layer.valid_candidates(bronze.where(~in_month)))
        next_best = others.join(gone.select("_key"), "_key", "left_semi")
        arriving = fresh.unionByName(silver_layer.stamp_run(next_best, run_id, run_time), allowMissingColumns=True)
    # Only keys are compared with the whole of silver; few trips are in several months.
    elsewhere = stored.where(~in_month)
    shared = written(elsewhere.select("_key").join(arriving.select("_key"), "_key", "left_semi"), "merge-keys")
    rivals = written(elsewhere.join(bounded_broadcast(shared), "_key", "left_semi"), "merge-rivals")
    contested = rivals.withColumn("_stored", F.lit(True)).unionByName(
        arriving.withColumn("_stored", F.lit(False)), allowMissingColumns=True
    )
    winners = _keyed(written(silver_layer.deduplicate(contested.drop("_key")), "merge-winners"))
    lost = rivals.join(winners, ["_key", "_source_file", "_record_hash"], "left_anti")
    changed = lost.select(MONTH).union(winners.where(~F.col("_stored")).select(MONTH)).distinct()
    months = list({month, *(row[0] for row in changed.collect())})  # one value per month of deliveries

    untouched = stored.where(_in_months(months) & ~in_month).join(winners.select("_key"), "_key", "left_anti")
    merged = written(
        untouched.unionByName(winners.where(_in_months(months)).drop("_stored"), allowMissingColumns=True).drop("_key"),
        "merge-result",
    )
    replace_partitions(merged.hint("rebalance", MONTH), valid_dir, [MONTH])
    filled = {row[0] for row in merged.select(MONTH).distinct().collect()}
    for emptied in set(months) - filled:
        clear_partition(merged, valid_dir, {MONTH: emptied})


def merge_month(
    spark: SparkSession,
    bronze: DataFrame,
    month: str | None,
    valid_dir: str,
    quarantine_dir: str,
    audit_dir: str,
    run_id: str,
    run_time: datetime,
) -> None:
    """Merge the rows that ``bronze`` holds for ``month`` into silver and its quarantine.

    ``None`` stands for re-deliveries, which have no month. Afterwards silver
    equals a full build from ``bronze``, apart from run columns, whatever the
    order in which months arrive. A month merged again replaces its earlier
    version: a trip whose stored row is gone gets its next best row from any
    month. Trips that the month never held keep their rows and run columns.
    ``valid_dir`` must exist; it may be empty.
    """
    in_month = F.col(MONTH).eqNullSafe(month)
    with written_copies(spark) as written:
        _merge_valid(spark, bronze, month, valid_dir, run_id, run_time, written)

    silver_layer.rebuild_quarantine_month(spark, bronze, month, quarantine_dir, run_id, run_time)
    silver_layer.append_audit(
        spark,
        bronze.where(in_month),
        silver_layer.read_valid(spark, valid_dir).where(in_month),
        silver_layer.read_quarantine(spark, quarantine_dir).where(in_month),
        audit_dir,
        run_id,
        run_time,
    )


def create_silver(bronze: DataFrame, valid_dir: str, quarantine_dir: str, run_id: str, run_time: datetime) -> None:
    """Create silver and its quarantine without rows, for :func:`merge_month` to fill."""
    none = bronze.where("false")
    replace_partitions(silver_layer.silver_trips(none, run_id, run_time), valid_dir, [MONTH])
    silver_layer.store_quarantine(none, quarantine_dir, run_id, run_time)
