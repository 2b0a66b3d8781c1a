"""Where and when riders find a taxi: waits, one-way zones, surges and lasting changes.

All reports take silver trips and read their business key only.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.timeparts import minutes_between, wall_date
from meterflow.operators.asof import largest_so_far
from meterflow.operators.graph import strongly_connected_components
from meterflow.plans.reports import zone_edges
from meterflow.plans.trips import BUSINESS_KEY, DROPOFF, PICKUP
from meterflow.sources.sinks import written_copy


def last_dropoff_before_pickup(silver: DataFrame) -> DataFrame:
    """Every trip with the latest drop-off in its pickup zone at or before its pickup.

    ``came_from`` is where that trip had started (the smallest zone id if several
    ended at that instant), ``minutes_since`` the time that the zone had been without
    a further arrival. All are NULL for pickups before a zone's first drop-off.
    """
    trip = F.struct(*BUSINESS_KEY)
    # The largest arrival is the latest one and, of those, the one with the smallest origin.
    arrival = F.struct(F.col(DROPOFF).alias("at"), (-F.col("PULocationID").cast("long")).alias("origin"))
    pickup = F.struct(
        F.col("PULocationID").alias("zone"), F.col(PICKUP).alias("at"), trip.alias("trip"), F.lit(None).alias("arrival")
    )
    dropoff = F.struct(
        F.col("DOLocationID").alias("zone"), F.col(DROPOFF).alias("at"), F.lit(None).alias("trip"), arrival.alias("arrival")
    )
    events = silver.select(F.inline(F.array(pickup, dropoff)))
    found = largest_so_far(events, "zone", "at", F.col("arrival"), "latest").where("trip is not null")
    return found.select(
        "trip.*",
        F.col("latest.at").alias("previous_dropoff"),
        (-F.col("latest.origin")).cast("int").alias("came_from"),
        minutes_between(F.col("latest.at"), F.col("at")).alias("minutes_since"),
    )


def zone_return_groups(silver: DataFrame, min_percent: int = 1) -> DataFrame:
    """Zones that usual routes connect in both directions, directly or through other zones.

    A route is usual if it carries at least ``min_percent`` percent of the trips that
    start in its first zone. ``group_id`` is the smallest zone id of the group. A taxi
    sent to a group of one zone has no usual way back.
    """
    leaving = F.sum("weight").over(Window.partitionBy("src"))
    usual = F.col("weight") * 100 >= min_percent * F.col("leaving")
    # One row for the route, one that declares its target even if no route is usual.
    route = F.struct("src", F.when(usual, F.col("dst")).alias("dst"))
    target = F.struct(F.col("dst").alias("src"), F.lit(None).cast("int").alias("dst"))
    edges = zone_edges(silver).withColumn("leaving", leaving).select(F.inline(F.array(route, target)))
    groups = strongly_connected_components(edges)
    size = F.count(F.lit(1)).over(Window.partitionBy("component"))
    return groups.select(F.col("id").alias("location_id"), F.col("component").alias("group_id"), size.alias("group_size"))


def revenue_level_shifts(
    silver: DataFrame,
    first: date = date(2026, 1, 1),
    last: date = date(2026, 6, 30),
    min_days: int = 14,
    min_share: float = 0.5,
) -> DataFrame:
    """The date that best parts each pickup zone's daily revenue into two levels.

    Days without trips count as 0, NaN totals are left out. ``explained_share`` is the
    part of the series' variance that the two means explain; from ``min_share`` on it
    is a shift. Each level lasts ``min_days`` at least. A series that never varies, or
    is too short to part, has share 0 and neither date nor means.
    """
    day = wall_date(F.col(PICKUP))
    amount = F.when(~F.isnan("total_amount"), F.col("total_amount"))
    daily = (
        silver.where(day.between(F.lit(first), F.lit(last)))
        .groupBy("PULocationID", day.alias("day"))
        .agg(F.coalesce(F.sum(amount), F.lit(0.0)).alias("revenue"))
    )
    # At most one entry for each day of the period.
    known = daily.groupBy("PULocationID").agg(F.map_from_entries(F.collect_list(F.struct("day", "revenue"))).alias("known"))
    series = known.select("PULocationID", "known", F.posexplode(F.sequence(F.lit(first), F.lit(last))).alias("before", "day"))
    series = series.select("PULocationID", "before", "day", F.coalesce(F.col("known")[F.col("day")], F.lit(0.0)).alias("revenue"))

    zone = Window.partitionBy("PULocationID")
    earlier = zone.orderBy("before").rowsBetween(Window.unboundedPreceding, -1)
    days = (last - first).days + 1
    after = days - F.col("before")
    centred = series.withColumns(
        {
            "mean": F.avg("revenue").over(zone),
            # Sums of equal amounts may differ in their last digits.
            "varies": F.max("revenue").over(zone) - F.min("revenue").over(zone) > 1e-9 * F.max(F.abs("revenue")).over(zone),
        }
    ).withColumn("off", F.col("revenue") - F.col("mean"))
    sums = centred.withColumns({"sum": F.sum("off").over(earlier), "spread": F.sum(F.col("off") ** 2).over(zone)})
    split = F.col("varies") & (F.col("before") >= min_days) & (after >= min_days)
    share = F.when(split, F.col("sum") ** 2 * days / (F.col("before") * after) / F.col("spread"))
    shares = sums.withColumn("share", share).withColumn("best", F.max("share").over(zone))
    found = F.struct(
        F.col("day").alias("shift_date"),
        F.col("share"),
        (F.col("mean") + F.col("sum") / F.col("before")).alias("mean_before"),
        (F.col("mean") - F.col("sum") / after).alias("mean_after"),
    )
    shifts = shares.groupBy("PULocationID").agg(F.min(F.when(F.col("share") >= F.col("best") - 1e-9, found)).alias("at"))
    explained = F.least(F.coalesce("at.share", F.lit(0.0)), F.lit(1.0))
    return shifts.select(
        "PULocationID",
        "at.shift_date",
        explained.alias("explained_share"),
        "at.mean_before",
        "at.mean_after",
        (explained >= min_share).alias("is_shift"),
    )


def zones_surging_together(
    silver: DataFrame, max_percent: int = 5, max_zones: int = 3, min_hours: int = 5
) -> DataFrame:
    """Sets of up to ``max_zones`` zones whose pickups surge in the same ``min_hours`` hours or more.

    A zone surges in an hour if, at that hour of day, it has as many pickups on at most
    ``max_percent`` percent of all days. ``lift`` compares the hours shared with what
    independent zones would share. Sets grow zone by zone, and only from sets that are
    frequent themselves.
    """
    counts = written_copy(
        silver.groupBy(
            F.col("PULocationID").alias("zone"), wall_date(F.col(PICKUP)).alias("day"), F.hour(PICKUP).alias("hour")
        ).agg(F.count(F.lit(1)).alias("trips")),
        "hourly-pickups",
    )
    days, hours = counts.agg(F.count_distinct("day"), F.count_distinct("day", "hour")).first()
    as_busy = F.count(F.lit(1)).over(
        Window.partitionBy("zone", "hour").orderBy(F.desc("trips")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    surges = counts.withColumn("as_busy", as_busy).where(F.col("as_busy") * 100 <= max_percent * days)

    def frequent(sets: DataFrame) -> DataFrame:
        return sets.groupBy("zones").agg(F.count(F.lit(1)).alias("surge_hours")).where(F.col("surge_hours") >= min_hours)

    single = surges.select("day", "hour", F.array("zone").alias("zones"))
    single = written_copy(
        single.join(frequent(single), "zones").select(
            "day", "hour", "zones", "surge_hours", (F.col("surge_hours") / hours).alias("alone")
        ),
        "zone-surges",
    )
    level, found = single, single.select("zones", "surge_hours", "alone").distinct()
    for _ in range(max_zones - 1):
        more = single.select("day", "hour", F.col("zones")[0].alias("zone"), F.col("alone").alias("share"))
        wider = level.join(more, ["day", "hour"]).where(F.col("zone") > F.element_at("zones", -1))
        wider = wider.select(
            "day", "hour", F.array_append("zones", F.col("zone")).alias("zones"), (F.col("alone") * F.col("share")).alias("alone")
        )
        level = written_copy(wider.join(frequent(wider), "zones"), "zone-surges")
        found = found.unionByName(level.select("zones", "surge_hours", "alone").distinct())
    return found.select(
        F.array_join(F.col("zones").cast("array<string>"), ",").alias("zones"),
        "surge_hours",
        (F.col("surge_hours") / hours / F.col("alone")).alias("lift"),
    )
