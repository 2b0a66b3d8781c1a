"""Small stored summaries of each day's trips, merged for any period without reading trips again."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.timeparts import wall_date
from meterflow.plans.trips import PICKUP
from meterflow.sources.sinks import clear_partition, replace_partitions

# Sketch sizes: about 1% error for the number of routes, 0.5% of ranks for quantiles.
ROUTE_BITS = 14
TOTALS_SIZE = 800


def day_summaries(silver: DataFrame) -> DataFrame:
    """One row per pickup date: trips, a sketch of the routes and one of the totals (NaN left out).

    A summary stays below about 40 KB, however many trips the day has.
    """
    route = F.xxhash64("PULocationID", "DOLocationID")
    total = F.when(~F.isnan("total_amount"), F.col("total_amount"))
    return silver.groupBy(wall_date(F.col(PICKUP)).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_agg(route, ROUTE_BITS).alias("routes"),
        F.kll_sketch_agg_double(total, TOTALS_SIZE).alias("totals"),
    )


def store_days(silver: DataFrame, path: str) -> None:
    """Store the summary of every date in ``silver``; each replaces the one stored for its date."""
    replace_partitions(day_summaries(silver), path, ["pickup_date"])


def rebuild_day(silver: DataFrame, day: date, path: str) -> None:
    """Replace the summary of one date, also if no trip is left on it."""
    found = day_summaries(silver.where(wall_date(F.col(PICKUP)) == F.lit(day)))
    clear_partition(found, path, {"pickup_date": day.isoformat()})
    replace_partitions(found, path, ["pickup_date"])


def read_days(spark: SparkSession, path: str) -> DataFrame:
    columns = "trips long, routes binary, totals binary, pickup_date date"
    return spark.read.schema(columns).parquet(path)


def period_figures(days: DataFrame, period: Column) -> DataFrame:
    """Trips, routes and typical totals of each ``period`` from stored summaries alone.

    ``trips`` is exact, ``routes`` an estimate; the quantiles are totals of the period
    whose rank is estimated, and NULL if it has none.
    """
    merged = days.groupBy(period).agg(
        F.sum("trips").alias("trips"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes"),
        F.kll_merge_agg_double("totals").alias("totals"),
    )

    def quantile(q: float) -> Column:
        return F.when(
            F.kll_sketch_get_n_double("totals") > 0, F.kll_sketch_get_quantile_double("totals", F.lit(q))
        )

    return merged.withColumns({"median_total": quantile(0.5), "p90_total": quantile(0.9)}).drop("totals")
