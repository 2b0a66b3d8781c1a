"""Gold layer: revenue, most-expensive-trip and tip reports over silver trips."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.codes import decode
from meterflow.functions.numeric import round_half_up, safe_ratio
from meterflow.functions.timeparts import wall_clock, wall_date
from meterflow.operators.enrich import bounded_broadcast, require_unique_key, role_view
from meterflow.operators.measures import top_k, top_per_group
from meterflow.plans.trips import CARD, PAYMENT_LABELS, PICKUP, UNKNOWN_PAYMENT
from meterflow.sources.sinks import replace_single_file

REVENUE_TOP = 10
EXPENSIVE_TOP = 5


def _zone_names(zones: DataFrame, columns: list[str]) -> DataFrame:
    return bounded_broadcast(zones.select("LocationID", *columns))


def revenue_by_pickup_zone(silver: DataFrame, zones: DataFrame, k: int = REVENUE_TOP) -> DataFrame:
    """Top ``k`` pickup zones by revenue: trip count, rounded revenue and mean ticket.

    Trips are first reduced to one row per pickup id (partial aggregation,
    so the hot zone costs no shuffle skew), then named through the lookup and
    merged by (zone, borough) text: ids sharing a name merge and unmatched
    ids form one NULL group. Ties on rounded revenue go to the zone, then the
    borough, ascending with NULLs last; NaN revenue ranks first.
    """
    per_id = silver.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s")
    )
    names = _zone_names(zones, ["Zone", "Borough"])
    named = per_id.join(names, per_id.PULocationID == names.LocationID, "left")
    grouped = named.groupBy(F.col("Zone").alias("zone"), F.col("Borough").alias("borough")).agg(
        F.sum("n").cast("bigint").alias("trip_count"), F.sum("s").alias("revenue")
    )
    report = grouped.select(
        "zone",
        "borough",
        "trip_count",
        round_half_up(F.col("revenue")).alias("total_revenue"),
        round_half_up(F.col("revenue") / F.col("trip_count")).alias("avg_ticket"),
    )
    return top_k(
        report,
        k,
        [
            F.col("total_revenue").desc(),
            F.col("zone").asc_nulls_last(),
            F.col("borough").asc_nulls_last(),
        ],
    )


def _daily_winner_order():
    return [
        F.col("total_amount").desc(),
        F.col(PICKUP).asc(),
        F.col("_record_hash").asc(),
    ]


def daily_winners(silver: DataFrame) -> DataFrame:
    """Each pickup day's most expensive trip (NaN highest), then earliest pickup,
    then smallest fingerprint. Only the columns the reports need are carried."""
    slim = silver.where(F.col(PICKUP).isNotNull()).select(
        wall_date(F.col(PICKUP)).alias("trip_date"),
        PICKUP,
        "PULocationID",
        "DOLocationID",
        "trip_distance",
        "total_amount",
        "payment_type",
        "_record_hash",
    )
    return top_per_group(slim, ["trip_date"], _daily_winner_order(), 1)


def _with_role_names(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup and drop-off zone names from the lookup, one left join per role."""
    out = df
    for role, column in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        names = bounded_broadcast(role_view(zones, role, {"LocationID": "id", "Zone": "zone"}))
        out = out.join(names, out[column] == names[f"{role}_id"], "left").drop(f"{role}_id")
    return out


def daily_top_trip(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Every day's winning trip with its zone names and unrounded total."""
    winners = _with_role_names(daily_winners(silver), zones)
    return winners.select(
        "trip_date",
        wall_clock(F.col(PICKUP)).alias("pickup_time"),
        "pickup_zone",
        "dropoff_zone",
        "total_amount",
        "_record_hash",
    )


def top_expensive_trips(silver: DataFrame, zones: DataFrame, k: int = EXPENSIVE_TOP) -> DataFrame:
    """The ``k`` most expensive daily winners, so at most one trip per day.

    Ranking happens before the lookup joins, so only ``k`` rows are enriched;
    this equals joining first because the gold job checks the lookup key is
    unique.
    """
    top = top_k(daily_winners(silver), k, [F.col("total_amount").desc(), F.col("trip_date").asc()])
    named = _with_role_names(top, zones)
    return named.select(
        "trip_date",
        wall_clock(F.col(PICKUP)).alias("pickup_time"),
        "pickup_zone",
        "dropoff_zone",
        round_half_up(F.col("trip_distance")).alias("trip_distance"),
        round_half_up(F.col("total_amount")).alias("total_amount"),
        decode(F.col("payment_type"), PAYMENT_LABELS, UNKNOWN_PAYMENT).alias("payment_type"),
        F.col("total_amount").alias("_order_total"),
    ).orderBy(F.col("_order_total").desc(), F.col("trip_date").asc()).drop("_order_total")


def tip_by_dropoff_borough(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Card trips with a positive fare: count, mean tip and mean tip rate (percent)
    by drop-off borough. The rate is a mean of per-trip ratios; a NULL tip
    counts as a trip but stays out of both means."""
    card = silver.where((F.col("payment_type") == CARD) & (F.col("fare_amount") > 0))
    ratio = safe_ratio(F.col("tip_amount"), F.col("fare_amount"))
    per_id = card.groupBy("DOLocationID").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("tip_amount").alias("tip_sum"),
        F.count("tip_amount").alias("tip_n"),
        F.sum(ratio).alias("ratio_sum"),
        F.count(ratio).alias("ratio_n"),
    )
    names = _zone_names(zones, ["Borough"])
    named = per_id.join(names, per_id.DOLocationID == names.LocationID, "left")
    grouped = named.groupBy(F.col("Borough").alias("borough")).agg(
        F.sum("n").cast("bigint").alias("trip_count"),
        F.sum("tip_sum").alias("tip_sum"),
        F.sum("tip_n").alias("tip_n"),
        F.sum("ratio_sum").alias("ratio_sum"),
        F.sum("ratio_n").alias("ratio_n"),
    )
    report = grouped.select(
        "borough",
        "trip_count",
        round_half_up(safe_ratio(F.col("tip_sum"), F.col("tip_n").cast("double"))).alias(
            "avg_tip_amount"
        ),
        round_half_up(
            safe_ratio(F.col("ratio_sum"), F.col("ratio_n").cast("double")) * 100
        ).alias("avg_tip_rate_pct"),
    )
    return report.orderBy(
        F.col("avg_tip_rate_pct").desc_nulls_last(), F.col("borough").asc_nulls_last()
    )


@dataclass
class GoldRun:
    revenue_dir: str
    expensive_dir: str
    tips_dir: str


def build_gold(spark: SparkSession, silver: DataFrame, zones: DataFrame, out_dir: str) -> GoldRun:
    """Rebuild the three reports, each as one file that replaces the previous one.

    Stops before writing anything when the lookup has a NULL or repeated
    LocationID, since such a key would drop or multiply trips.
    """
    require_unique_key(zones, "LocationID")
    run = GoldRun(
        f"{out_dir}/revenue_by_pickup_zone",
        f"{out_dir}/top_expensive_trips",
        f"{out_dir}/avg_tip_by_dropoff_borough",
    )
    replace_single_file(revenue_by_pickup_zone(silver, zones), run.revenue_dir)
    replace_single_file(top_expensive_trips(silver, zones), run.expensive_dir)
    replace_single_file(tip_by_dropoff_borough(silver, zones), run.tips_dir)
    return run
