"""Analytic reports over silver trips (and the zone lookup).

Reports that group by a zone attribute first reduce trips to one row per
zone id (and whatever else they group by) with partial aggregation, and
only then join the small lookup. The join therefore touches a few thousand
rows instead of every trip, and the hot pickup zone is one pre-aggregated
row rather than a skewed shuffle partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.codes import decode
from meterflow.functions.lineage import key_hash, period_from_name
from meterflow.functions.numeric import safe_ratio
from meterflow.functions.timeparts import (
    hour_start,
    micros_between,
    minutes_between,
    wall_clock,
    wall_date,
    wall_month,
)
from meterflow.operators.distribution import (
    approx_quantiles,
    lower_median,
    nearest_rank_percentiles,
    value_histogram,
)
from meterflow.operators.enrich import bounded_broadcast, lookup_join, one_per_key, role_view
from meterflow.operators.measures import top_k
from meterflow.operators.sessions import gap_sessions
from meterflow.plans.trips import (
    BUSINESS_KEY,
    CARD,
    DROPOFF,
    FILE_MONTH_PATTERN,
    PAYMENT_LABELS,
    PICKUP,
    UNKNOWN_PAYMENT,
)

# Output column of each payment label in the payment mix report.
PAYMENT_MIX_COLUMNS = {
    "Credit card": "credit_card",
    "Cash": "cash",
    "No charge": "no_charge",
    "Dispute": "dispute",
    "Unknown": "unknown",
    "Voided trip": "voided_trip",
}


def _names(zones: DataFrame, *columns) -> DataFrame:
    named = one_per_key(zones.select(F.col("LocationID").alias("_zid"), *columns), "_zid")
    return bounded_broadcast(named)


def _name_ids(per_id: DataFrame, id_column: str, zones: DataFrame, *columns) -> DataFrame:
    """Left-join lookup attributes onto rows keyed by a zone id (NULL when unmatched)."""
    names = one_per_key(zones.select("LocationID", *columns), "LocationID")
    return lookup_join(per_id, names, id_column, "LocationID")


def file_month(file_name_col: str = "_source_file"):
    return period_from_name(F.col(file_name_col), FILE_MONTH_PATTERN)


def duration_minutes():
    return minutes_between(F.col(PICKUP), F.col(DROPOFF))


# ------------------------------------------------------------ rollups and pivots


def revenue_rollup_borough_month(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Revenue by pickup borough and month with borough subtotals and a grand total.
    ``level`` 2 = (borough, month), 1 = borough total, 0 = grand total."""
    per_id = silver.groupBy("PULocationID", wall_month(F.col(PICKUP)).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s")
    )
    named = _name_ids(per_id, "PULocationID", zones, F.col("Borough").alias("borough"))
    rolled = named.rollup("borough", "pickup_month").agg(
        F.grouping_id().alias("_gid"),
        F.sum("n").cast("bigint").alias("trips"),
        F.sum("s").alias("revenue"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(
        level.cast("int").alias("level"), "borough", "pickup_month", "trips", "revenue"
    )


def revenue_cube_vendor_payment(silver: DataFrame) -> DataFrame:
    """Trips, revenue and fare for all grouping sets of (VendorID, payment_type);
    ``grouping_id`` has bit 2 for a rolled-up vendor and bit 1 for payment."""
    per_pair = silver.groupBy("VendorID", "payment_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("s"),
        F.sum("fare_amount").alias("f"),
    )
    cubed = per_pair.cube("VendorID", "payment_type").agg(
        F.grouping_id().alias("grouping_id"),
        F.sum("n").cast("bigint").alias("trips"),
        F.sum("s").alias("revenue"),
        F.sum("f").alias("fare"),
    )
    return cubed.select(
        F.col("grouping_id").cast("int"), "VendorID", "payment_type", "trips", "revenue", "fare"
    )


def payment_mix_by_borough(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per payment label and pickup borough, one column per label."""
    per_id = silver.groupBy("PULocationID", "payment_type").agg(F.count(F.lit(1)).alias("n"))
    named = _name_ids(per_id, "PULocationID", zones, F.col("Borough").alias("borough"))
    labelled = named.withColumn(
        "label", decode(F.col("payment_type"), PAYMENT_LABELS, UNKNOWN_PAYMENT)
    )
    wide = labelled.groupBy("borough").pivot("label", list(PAYMENT_MIX_COLUMNS)).agg(F.sum("n"))
    counts = [
        F.coalesce(F.col(f"`{label}`"), F.lit(0)).cast("bigint").alias(name)
        for label, name in PAYMENT_MIX_COLUMNS.items()
    ]
    total = sum((F.coalesce(F.col(f"`{label}`"), F.lit(0)) for label in PAYMENT_MIX_COLUMNS), F.lit(0))
    return wide.select("borough", total.cast("bigint").alias("trips"), *counts)


# ------------------------------------------------------------ distributions


def speed_by_hour_of_day(silver: DataFrame) -> DataFrame:
    """Mean speed (total miles / total hours) and lower-median minutes by ISO
    weekday and pickup hour, over trips with distance > 0 and at most 6 hours."""
    micros = micros_between(F.col(PICKUP), F.col(DROPOFF))
    trips = silver.where((F.col("trip_distance") > 0) & (micros <= 6 * 3600 * 1_000_000)).select(
        (F.weekday(F.col(PICKUP)) + 1).alias("weekday"),
        F.hour(F.col(PICKUP)).alias("hour"),
        "trip_distance",
        micros.alias("micros"),
    )
    sums = trips.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("miles"),
        F.sum("micros").alias("micros"),
    )
    median = lower_median(value_histogram(trips, ["weekday", "hour"], "micros"), ["weekday", "hour"])
    out = sums.join(median.select("weekday", "hour", "median"), ["weekday", "hour"])
    return out.select(
        F.col("weekday").cast("int"),
        F.col("hour").cast("int"),
        F.col("trips").cast("bigint"),
        (F.col("miles") / (F.col("micros") / F.lit(3600 * 1_000_000.0))).alias("mph"),
        (F.col("median") / F.lit(60_000_000.0)).alias("median_minutes"),
    )


def fare_percentiles_by_borough(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Exact nearest-rank p50, p90, p99 of total per pickup borough (NaN totals left out)."""
    finite = silver.where(~F.isnan("total_amount"))
    per_id = value_histogram(finite, ["PULocationID"], "total_amount")
    named = _name_ids(per_id, "PULocationID", zones, F.col("Borough").alias("borough"))
    hist = value_histogram(named, ["borough"], F.col("value"), weight=F.col("n"))
    pct = nearest_rank_percentiles(hist, ["borough"], {"p50": 50, "p90": 90, "p99": 99})
    return pct.select("borough", F.col("rows").alias("trips"), "p50", "p90", "p99")


def approx_total_quantiles(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Median, p90 and p99 of totals per pickup borough from mergeable sketches (one pass)."""
    finite = silver.where(~F.isnan("total_amount")).select("PULocationID", "total_amount")
    named = _name_ids(finite, "PULocationID", zones, F.col("Borough").alias("borough"))
    out = approx_quantiles(
        named, ["borough"], "total_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, 10_000
    )
    return out.select("borough", F.col("trips").cast("bigint"), "p50", "p90", "p99")


def approx_distinct_destinations(silver: DataFrame) -> DataFrame:
    """Trips and a HyperLogLog estimate of distinct drop-off zones per pickup zone."""
    return silver.groupBy("PULocationID").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.approx_count_distinct("DOLocationID", 0.005).cast("bigint").alias("destinations"),
    )


def approx_heavy_routes(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all silver trips.

    Routes are bounded by the zone count squared, so counts are exact
    (partially aggregated map-side) and meet any heavy-hitter error bound;
    the grand total is a window over the small per-route table.
    """
    routes = silver.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("est_trips")
    )
    with_total = routes.withColumn("_n", F.sum("est_trips").over(Window.partitionBy()))
    return with_total.where(F.col("est_trips") >= F.col("_n") * share).select(
        "PULocationID", "DOLocationID", F.col("est_trips").cast("bigint")
    )


def approx_unique_trips_by_month(candidates: DataFrame) -> DataFrame:
    """Valid raw rows per file month and a HyperLogLog estimate of distinct business keys."""
    return candidates.groupBy(file_month().alias("file_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct(key_hash(BUSINESS_KEY), 0.005).cast("bigint").alias("est_unique"),
    )


def sample_rows(df: DataFrame, fraction: float, seed: int, identity: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a
    seeded hash of its ``identity`` columns, so the same seed and input give
    the same sample however the input is partitioned."""
    draw = F.xxhash64(F.lit(seed), *identity).bitwiseAND(F.lit(0xFFFFFFFF)) / F.lit(float(1 << 32))
    return df.where(draw < fraction)


def sampled_revenue_by_borough(
    silver: DataFrame, zones: DataFrame, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Revenue and trips per pickup borough estimated from a seeded sample."""
    finite = silver.where(~F.isnan("total_amount") & ~F.col("total_amount").isin(
        float("inf"), float("-inf")))
    sample = sample_rows(finite, fraction, seed, ["_source_file", *BUSINESS_KEY])
    per_id = sample.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s")
    )
    named = _name_ids(per_id, "PULocationID", zones, F.col("Borough").alias("borough"))
    grouped = named.groupBy("borough").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    return grouped.select(
        "borough",
        F.col("n").cast("bigint").alias("sampled_trips"),
        (F.col("n") / F.lit(fraction)).alias("est_trips"),
        (F.col("s") / F.lit(fraction)).alias("est_revenue"),
    )


# ------------------------------------------------------------ daily and hourly


def airport_trips_summary(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips from, to and between airport zones per pickup month."""
    per_pair = silver.groupBy(
        "PULocationID", "DOLocationID", wall_month(F.col(PICKUP)).alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("s"),
        F.sum("tolls_amount").alias("tolls"),
        F.sum("fare_amount").alias("fare_sum"),
        F.count("fare_amount").alias("fare_n"),
    )
    airports = bounded_broadcast(
        zones.where(F.col("service_zone") == "Airports")
        .select(F.col("LocationID").alias("_aid"))
        .distinct()
    )
    pu = airports.select(F.col("_aid").alias("_pu_air"))
    do = airports.select(F.col("_aid").alias("_do_air"))
    flagged = per_pair.join(pu, per_pair.PULocationID == pu._pu_air, "left")
    flagged = flagged.join(do, flagged.DOLocationID == do._do_air, "left")
    from_air = F.col("_pu_air").isNotNull()
    to_air = F.col("_do_air").isNotNull()
    direction = (
        F.when(from_air & to_air, "both").when(from_air, "from").when(to_air, "to")
    )
    grouped = (
        flagged.withColumn("direction", direction)
        .where(F.col("direction").isNotNull())
        .groupBy("pickup_month", "direction")
        .agg(
            F.sum("n").cast("bigint").alias("trips"),
            F.sum("s").alias("revenue"),
            F.sum("tolls").alias("tolls"),
            (F.sum("fare_sum") / F.sum("fare_n")).alias("avg_fare"),
        )
    )
    return grouped


def daily_kpis(silver: DataFrame) -> DataFrame:
    """Per pickup date: trips, revenue, mean distance, card share, mean card tip rate."""
    card = F.col("payment_type") == CARD
    rate = F.when(
        card & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull(),
        safe_ratio(F.col("tip_amount"), F.col("fare_amount")),
    )
    return silver.groupBy(wall_date(F.col(PICKUP)).alias("trip_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
        (F.count_if(card) / F.count(F.lit(1))).alias("card_share"),
        F.avg(rate).alias("card_tip_rate"),
    )


def zone_rank_within_borough(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Dense rank of pickup zones by revenue inside each borough (NaN first)."""
    per_id = silver.groupBy("PULocationID").agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("trips")
    )
    names = _names(zones, F.col("Borough").alias("borough"), F.col("Zone").alias("zone"))
    named = per_id.join(names, per_id.PULocationID == names._zid, "inner")
    rank = F.dense_rank().over(Window.partitionBy("borough").orderBy(F.col("revenue").desc()))
    return named.select(
        "borough",
        F.col("_zid").alias("LocationID"),
        "zone",
        "revenue",
        "trips",
        rank.cast("int").alias("rank"),
    )


def daily_revenue(silver: DataFrame) -> DataFrame:
    return silver.groupBy(wall_date(F.col(PICKUP)).alias("trip_date")).agg(
        F.sum("total_amount").alias("revenue")
    )


def running_daily_revenue(silver: DataFrame) -> DataFrame:
    """Per pickup date: revenue, month-to-date revenue and the 7-day rolling sum."""
    days = daily_revenue(silver)
    month = Window.partitionBy(F.trunc("trip_date", "month")).orderBy("trip_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    week = Window.orderBy(F.unix_date("trip_date")).rangeBetween(-6, 0)
    return days.select(
        "trip_date",
        "revenue",
        F.sum("revenue").over(month).alias("month_to_date"),
        F.sum("revenue").over(week).alias("rolling_7d"),
    )


def day_over_day_change(silver: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone and day, with the change from the zone's
    previous active day."""
    days = silver.groupBy("PULocationID", wall_date(F.col(PICKUP)).alias("trip_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    w = Window.partitionBy("PULocationID").orderBy("trip_date")
    return days.select(
        "PULocationID",
        "trip_date",
        "trips",
        "revenue",
        F.lag("trip_date").over(w).alias("prev_date"),
        (F.col("trips") - F.lag("trips").over(w)).cast("bigint").alias("trips_change"),
        (F.col("revenue") - F.lag("revenue").over(w)).alias("revenue_change"),
    )


def hourly_zone_demand(silver: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per pickup zone and clock hour."""
    return silver.groupBy("PULocationID", hour_start(F.col(PICKUP)).alias("pickup_hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def od_matrix(silver: DataFrame) -> DataFrame:
    """Trips, revenue, mean minutes and mean distance per (pickup, drop-off) zone pair."""
    return silver.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg(duration_minutes()).alias("avg_minutes"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def top_routes(silver: DataFrame, zones: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest routes between different zones, with zone names and rank."""
    routes = (
        silver.where(F.col("PULocationID") != F.col("DOLocationID"))
        .groupBy("PULocationID", "DOLocationID")
        .agg(F.count(F.lit(1)).cast("bigint").alias("trips"))
    )
    order = [F.col("trips").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()]
    best = top_k(routes, k, order)
    named = _name_ids(best, "PULocationID", zones, F.col("Zone").alias("pickup_zone"))
    named = _name_ids(named, "DOLocationID", zones, F.col("Zone").alias("dropoff_zone"))
    rank = F.row_number().over(Window.orderBy(*order))
    return named.select(
        rank.cast("int").alias("rank"),
        "PULocationID",
        "DOLocationID",
        "pickup_zone",
        "dropoff_zone",
        "trips",
    )


def _zone_ends(silver: DataFrame) -> DataFrame:
    """Each trip's two ends as rows (role, location_id, total_amount), from one pass."""
    ends = F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")),
    )
    return silver.select(F.inline(ends), "total_amount")


def unmatched_zone_trips(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup or drop-off id that the lookup does not hold."""
    known = bounded_broadcast(zones.select(F.col("LocationID").alias("_zid")).distinct())
    per_id = _zone_ends(silver).groupBy("role", "location_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("trip_count"),
        F.sum("total_amount").alias("revenue"),
    )
    missing = per_id.join(known, per_id.location_id == known._zid, "left_anti")
    return missing.select("role", "location_id", "trip_count", "revenue")


def _end_usage(silver: DataFrame) -> DataFrame:
    """Per zone id: whether it is used as pickup and as drop-off (one pass, bounded by zones)."""
    return (
        _zone_ends(silver)
        .where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(
            F.max(F.col("role") == "pickup").alias("as_pickup"),
            F.max(F.col("role") == "dropoff").alias("as_dropoff"),
        )
    )


def inactive_zones(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Lookup zones never used as pickup or drop-off by a silver trip."""
    used = _end_usage(silver).select("location_id")
    listed = zones.where(F.col("LocationID").isNotNull())
    return listed.join(used, listed.LocationID == used.location_id, "left_anti").select(
        "LocationID", "Borough", "Zone"
    )


def pickup_only_zones(silver: DataFrame) -> DataFrame:
    """Zone ids seen only as pickup, or only as drop-off."""
    usage = _end_usage(silver)
    side = F.when(~F.col("as_dropoff"), "pickup_only").when(~F.col("as_pickup"), "dropoff_only")
    return usage.select(F.col("location_id").cast("int"), side.alias("side")).where(
        F.col("side").isNotNull()
    )


def surcharge_revenue_by_month(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Congestion, district-entry and improvement surcharges per pickup month and borough."""
    per_id = silver.groupBy("PULocationID", wall_month(F.col(PICKUP)).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("congestion_surcharge").alias("c"),
        F.sum("cbd_congestion_fee").alias("b"),
        F.sum("improvement_surcharge").alias("i"),
    )
    named = _name_ids(per_id, "PULocationID", zones, F.col("Borough").alias("borough"))
    return named.groupBy("pickup_month", "borough").agg(
        F.sum("n").cast("bigint").alias("trips"),
        F.coalesce(F.sum("c"), F.lit(0.0)).alias("congestion"),
        F.coalesce(F.sum("b"), F.lit(0.0)).alias("cbd_fee"),
        F.coalesce(F.sum("i"), F.lit(0.0)).alias("improvement"),
    )


def _wall_literal(value: datetime) -> Column:
    """A wall-clock ``timestamp_ntz`` literal, built from text so that neither the
    Python process's nor the session's time zone can shift it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def trips_in_progress_by_hour(
    silver: DataFrame,
    zones: DataFrame,
    first_hour: datetime,
    last_hour: datetime,
) -> DataFrame:
    """Trips under way (pickup <= h < drop-off) at each hour start h, per pickup borough.

    Each trip adds +1 at the first hour start it covers and -1 at the first
    hour start after it, so the work is two events per trip plus a running
    sum over a grid of hours per borough -- no per-hour expansion of trips.
    """
    micros = micros_between(F.col(PICKUP), F.col(DROPOFF))
    short = silver.where(micros <= 6 * 3600 * 1_000_000)
    hour = F.expr("INTERVAL 1 HOUR")
    pickup_hour = hour_start(F.col(PICKUP))
    first = F.when(F.col(PICKUP) == pickup_hour, pickup_hour).otherwise(pickup_hour + hour)
    drop_hour = hour_start(F.col(DROPOFF))
    after = F.when(F.col(DROPOFF) == drop_hour, drop_hour).otherwise(drop_hour + hour)
    # One pass over the trips: a trip's +1/-1 events, plus a marker row (no
    # hour) so that a pickup zone counts as seen even when its trips cover no
    # hour start.
    seen = F.struct(F.lit(None).cast("timestamp_ntz").alias("h"), F.lit(0).alias("d"))
    spans = F.array(
        F.struct(first.alias("h"), F.lit(1).alias("d")),
        F.struct(after.alias("h"), F.lit(-1).alias("d")),
        seen,
    )
    marks = F.when(first < after, spans).otherwise(F.array(seen))
    events = short.select("PULocationID", F.inline(marks))
    per_id = events.groupBy("PULocationID", "h").agg(F.sum("d").alias("d"))
    named = _name_ids(per_id, "PULocationID", zones, F.col("Borough").alias("borough"))
    per_borough = named.where(F.col("h").isNotNull()).groupBy("borough", "h").agg(F.sum("d").alias("d"))
    boroughs_seen = named.select("borough").distinct()
    grid = boroughs_seen.select(
        "borough",
        F.explode(
            F.sequence(
                _wall_literal(first_hour),
                _wall_literal(last_hour),
                hour,
            )
        ).alias("h"),
        F.lit(0).alias("d"),
    )
    combined = grid.unionByName(per_borough).groupBy("borough", "h").agg(F.sum("d").alias("d"))
    running = Window.partitionBy("borough").orderBy("h").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counted = combined.withColumn("in_progress", F.sum("d").over(running))
    in_range = (F.col("h") >= _wall_literal(first_hour)) & (
        F.col("h") <= _wall_literal(last_hour)
    )
    return counted.where(in_range).select(
        F.col("h").alias("hour_start"), "borough", F.col("in_progress").cast("bigint")
    )


def zone_activity_sessions(silver: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Busy spells per pickup zone: pickups with no gap above ``gap_minutes``."""
    sessions = gap_sessions(
        silver.select("PULocationID", PICKUP, "total_amount"),
        "PULocationID",
        PICKUP,
        gap_minutes * 60,
        {"trips": F.count(F.lit(1)), "revenue": F.sum("total_amount")},
    )
    return sessions.select(
        "PULocationID",
        F.col("first").alias("session_start"),
        (F.col("last") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))).alias(
            "session_end"
        ),
        F.col("trips").cast("bigint"),
        "revenue",
    )


def shared_ride_potential(silver: DataFrame, max_wait_minutes: int = 5) -> DataFrame:
    """Most pairs of trips per pickup zone that could have shared a ride.

    Two trips can share if they have the same route and start at most
    ``max_wait_minutes`` apart; a trip shares once. On a route, pickups that follow
    each other within the limit form a run. Neighbours in a run can share, and no
    trip can share outside its run, so a run of n trips gives n // 2 pairs.
    """
    route = F.struct("PULocationID", "DOLocationID").alias("route")
    runs = gap_sessions(
        silver.select(route, PICKUP), "route", PICKUP, max_wait_minutes * 60, {"trips": F.count(F.lit(1))}
    )
    totals = runs.groupBy("route.PULocationID").agg(
        F.sum("trips").alias("trips"), F.sum(F.expr("trips DIV 2")).alias("shared_pairs")
    )
    return totals.withColumn("saved_share", F.col("shared_pairs") / F.col("trips"))


def enriched_trips(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Every silver trip with zone names per role, trip date, time of day and payment label.

    A lookup id that occurs more than once contributes one row (see
    ``one_per_key``), so no trip is multiplied.
    """
    attrs = {"LocationID": "id", "Borough": "borough", "Zone": "zone", "service_zone": "service_zone"}
    zones = one_per_key(zones.select(*attrs), "LocationID")
    out = silver
    for role, column in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        names = bounded_broadcast(role_view(zones, role, attrs))
        out = out.join(names, out[column] == names[f"{role}_id"], "left").drop(f"{role}_id")
    return out.select(
        "_record_hash",
        "_source_file",
        "PULocationID",
        "DOLocationID",
        "pickup_borough",
        "pickup_zone",
        "pickup_service_zone",
        "dropoff_borough",
        "dropoff_zone",
        "dropoff_service_zone",
        wall_date(F.col(PICKUP)).alias("trip_date"),
        wall_clock(F.col(PICKUP)).alias("pickup_time"),
        decode(F.col("payment_type"), PAYMENT_LABELS, UNKNOWN_PAYMENT).alias("payment_label"),
        "total_amount",
    )


# ------------------------------------------------------------ trip network


def zone_edges(silver: DataFrame) -> DataFrame:
    """Trip counts per directed zone pair (bounded by the zone count squared)."""
    return silver.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def zone_connected_components(silver: DataFrame) -> DataFrame:
    """Each zone with the smallest zone id of its trip-linked component."""
    from meterflow.operators.graph import connected_components

    comps = connected_components(zone_edges(silver))
    return comps.select(F.col("id").cast("int").alias("location_id"), F.col("component").cast("int"))


def zone_flow_pagerank(silver: DataFrame) -> DataFrame:
    """Weighted PageRank of zones over trip counts between different zones."""
    from meterflow.operators.graph import pagerank

    edges = zone_edges(silver)
    links = edges.select(
        "src",
        F.when(F.col("src") != F.col("dst"), F.col("dst")).alias("dst"),
        F.when(F.col("src") != F.col("dst"), F.col("weight")).otherwise(0).alias("weight"),
    )
    also_targets = edges.select(F.col("dst").alias("src"), F.lit(None).cast("int").alias("dst"), F.lit(0).alias("weight"))
    ranks = pagerank(links.unionByName(also_targets))
    return ranks.select(F.col("id").cast("int").alias("location_id"), "rank")


def zone_travel_time_paths(silver: DataFrame) -> DataFrame:
    """Least typical travel time (sum of mean edge minutes) from the busiest
    pickup zone to every zone it reaches, with the fewest hops among ties."""
    from meterflow.operators.graph import shortest_paths

    minutes = duration_minutes()
    timed = silver.where((minutes >= 1) & (minutes <= 180) & (F.col("PULocationID") != F.col("DOLocationID")))
    edges = timed.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.avg(minutes).alias("weight")
    )
    busiest = top_k(
        silver.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n")),
        1,
        [F.col("n").desc(), F.col("PULocationID").asc()],
    ).select(F.col("PULocationID").alias("id"))
    paths = shortest_paths(edges, busiest)
    return paths.select(
        F.col("id").cast("int").alias("location_id"),
        F.col("dist").alias("minutes"),
        F.col("hops").cast("int"),
    )
