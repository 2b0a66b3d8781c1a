"""Query entry points: each takes a session and a folder of input tables.

The folder holds ``trip_records`` (the union of landed monthly trip files,
each row naming its file in ``_source_file``), ``taxi_zones`` (the lookup as
read from its landed CSV), ``landed_files`` and ``load_history``. Jobs that
write put their tables in a fresh run folder below ``spark.checkpoint.dir``
and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.lineage import record_hash
from meterflow.functions.timeparts import wall_month
from meterflow.operators.enrich import one_per_key, repeated_keys, require_unique_key
from meterflow.operators.quality import any_broken, violations
from meterflow.plans import bronze as bronze_layer
from meterflow.plans import demand
from meterflow.plans import feed as feed_reports
from meterflow.plans import gold as gold_layer
from meterflow.plans import history
from meterflow.plans import merge
from meterflow.plans import models
from meterflow.plans import operations as ops
from meterflow.plans import pipeline
from meterflow.plans import release
from meterflow.plans import reports
from meterflow.plans import silver as silver_layer
from meterflow.plans import summaries
from meterflow.plans.trips import BRONZE_TRIP_SCHEMA, BUSINESS_KEY, TRIP_RULES, ZONE_FILE
from meterflow.session import run_folder
from meterflow.sources.sinks import append_rows, read_layer, replace_single_file, replace_table
from meterflow.sources.tables import read_table

# Run id and time used when a job is started without explicit ones.
RUN_ID = "20260701T020000Z"
RUN_TIME = datetime(2026, 7, 1, 2, 0, 0, tzinfo=timezone.utc)


def trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_records")


def zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_zones")


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze trips as the ingest job stamps them (lazy)."""
    return bronze_layer.bronze_trips(trips(spark, folder), RUN_ID, RUN_TIME)


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver trips as the silver job stores them (lazy)."""
    return silver_layer.silver_trips(bronze(spark, folder), RUN_ID, RUN_TIME)


def silver_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The business keys of silver trips (lazy), for reports that use no other column.

    Any copy of a trip has the same key, so no fingerprint has to choose one.
    """
    return trips(spark, folder).where(~any_broken(TRIP_RULES)).select(*BUSINESS_KEY).distinct()


# ---------------------------------------------------------------- silver


def _silver_job(spark: SparkSession, folder: str) -> silver_layer.SilverRun:
    out = run_folder(spark, "silver")
    return silver_layer.build_silver(
        spark,
        bronze(spark, folder),
        f"{out}/valid",
        f"{out}/quarantine",
        f"{out}/audit",
        RUN_ID,
        RUN_TIME,
    )


QUARANTINE_COLUMNS = [
    "VendorID",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "total_amount",
    "payment_type",
    "tip_amount",
    "_source_file",
    "_source_year_month",
    "_record_hash",
    "_dq_errors",
    "_quality_run_id",
    "_processed_at_utc",
    "error_type",
]


def silver_valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The silver job; returns the stored valid trips."""
    run = _silver_job(spark, folder)
    return silver_layer.read_valid(spark, run.valid_dir)


def silver_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The silver job; returns the stored quarantine."""
    run = _silver_job(spark, folder)
    return silver_layer.read_quarantine(spark, run.quarantine_dir).select(*QUARANTINE_COLUMNS)


MONTH_RUN_ID = "20260702T020000Z"
MONTH_RUN_TIME = datetime(2026, 7, 2, 2, 0, 0, tzinfo=timezone.utc)


def quarantine_by_month(spark: SparkSession, folder: str, month: str = "2026-03") -> DataFrame:
    """Store the quarantine by error type and month, rebuild one month of it; returns all stored rows."""
    path = f"{run_folder(spark, 'quarantine')}/trips"
    rows = bronze(spark, folder)
    silver_layer.store_quarantine(rows, path, RUN_ID, RUN_TIME)
    silver_layer.rebuild_quarantine_month(spark, rows, month, path, MONTH_RUN_ID, MONTH_RUN_TIME)
    left_out = ["_record_hash", "_processed_at_utc"]
    return silver_layer.read_quarantine(spark, path).select(*[c for c in QUARANTINE_COLUMNS if c not in left_out])


def quarantine_release(spark: SparkSession, folder: str, retired_rule: str = "INVALID_TOTAL_AMOUNT") -> DataFrame:
    """Run the silver job, then retire a rule; returns the trips that moved from the quarantine into silver."""
    run = _silver_job(spark, folder)
    tables = run.valid_dir, run.quarantine_dir, run.audit_dir
    released = release.release_rule(
        spark, bronze(spark, folder), retired_rule, *tables, MONTH_RUN_ID, MONTH_RUN_TIME
    )
    return released.select(*BUSINESS_KEY, "_source_file", "fare_amount", "tip_amount")


def silver_latest_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Silver trips with the values of their latest delivery, stored by source month."""
    path = f"{run_folder(spark, 'corrected')}/trips"
    latest = silver_layer.latest_delivery(candidates(spark, folder), landed_files(spark, folder))
    replace_table(silver_layer.stamp_run(latest, RUN_ID, RUN_TIME), path, ["_source_year_month"])
    return silver_layer.read_valid(spark, path).select(
        *BUSINESS_KEY, "_source_file", "fare_amount", "tip_amount", "corrected"
    )


def trip_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store every version of every trip with the time span in which it held; returns the stored rows."""
    path = f"{run_folder(spark, 'history')}/trips"
    rows = silver_layer.valid_candidates(silver_layer.gather_trips(bronze(spark, folder)))
    history.store_versions(rows, landed_files(spark, folder), path)
    return history.read_versions(spark, path)


def silver_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge silver month by month, re-deliveries first; returns the stored trips."""
    out = run_folder(spark, "merged")
    valid_dir, quarantine_dir = f"{out}/valid", f"{out}/quarantine"
    bronze_layer.ingest_trips(spark, trips(spark, folder), f"{out}/bronze", RUN_ID, RUN_TIME)
    stored = read_layer(spark, f"{out}/bronze", BRONZE_TRIP_SCHEMA)
    merge.create_silver(stored, valid_dir, quarantine_dir, RUN_ID, RUN_TIME)
    month = F.col("_source_year_month")
    for latest in [row[0] for row in stored.select(month).distinct().orderBy(month.asc_nulls_first()).collect()]:
        arrived = stored.where(month.isNull() | (month <= F.lit(latest).cast("string")))
        merge.merge_month(
            spark, arrived, latest, valid_dir, quarantine_dir, f"{out}/audit", latest or "re-deliveries", RUN_TIME
        )
    return silver_layer.read_valid(spark, valid_dir).select(
        *BUSINESS_KEY, "_source_file", "_source_year_month", "fare_amount", "tip_amount"
    )


def silver_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The silver job; returns this run's rows of the quality-audit history."""
    run = _silver_job(spark, folder)
    return silver_layer.read_quality_audit(spark, run.audit_dir, run.run_id).orderBy(
        "metric_name", "error_type"
    )


def trip_record_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every raw trip row, copies included."""
    raw = trips(spark, folder)
    return raw.select("_source_file", record_hash(raw).alias("_record_hash"))


def delivery_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and range of every column of every delivered trip file."""
    return feed_reports.delivery_column_profile(trips(spark, folder))


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each numeric column's values moved between monthly deliveries."""
    return feed_reports.delivery_drift(trips(spark, folder))


def trip_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw trip with the list of rules it breaks."""
    return trips(spark, folder).select(
        "_source_file",
        "lpep_pickup_datetime",
        "total_amount",
        violations(TRIP_RULES).alias("_dq_errors"),
    )


def zone_lookup_check(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup ids that are NULL or repeated; empty means safe to join."""
    found = repeated_keys(zones(spark, folder), "LocationID")
    return found.select("LocationID", F.col("row_count").cast("bigint"))


# ---------------------------------------------------------------- gold


def _checked_zones(spark: SparkSession, folder: str) -> DataFrame:
    z = zones(spark, folder)
    require_unique_key(z, "LocationID")
    return z


def _single_file_report(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    path = f"{run_folder(spark, 'gold')}/{name}"
    replace_single_file(report, path)
    return spark.read.parquet(path)


def gold_revenue_by_pickup_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 pickup zones by revenue, written as one file."""
    z = _checked_zones(spark, folder)
    report = gold_layer.revenue_by_pickup_zone(silver_keys(spark, folder), z)
    return _single_file_report(spark, report, "revenue_by_pickup_zone")


def gold_top_expensive_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The five most expensive daily winners, written as one file."""
    z = _checked_zones(spark, folder)
    report = gold_layer.top_expensive_trips(silver(spark, folder), z)
    return _single_file_report(spark, report, "top_expensive_trips")


def gold_tip_by_dropoff_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Card tips by drop-off borough, written as one file."""
    z = _checked_zones(spark, folder)
    report = gold_layer.tip_by_dropoff_borough(silver(spark, folder), z)
    return _single_file_report(spark, report, "avg_tip_by_dropoff_borough")


def daily_top_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every pickup day's most expensive silver trip with zone names."""
    return gold_layer.daily_top_trip(silver(spark, folder), one_per_key(zones(spark, folder), "LocationID"))


# ---------------------------------------------------------------- reports over silver

TRIP_SPAN_FIRST_HOUR = datetime(2026, 1, 1, 0, 0, 0)
TRIP_SPAN_LAST_HOUR = datetime(2026, 6, 30, 23, 0, 0)


def candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that break no rule, with their fingerprints (before dedup)."""
    return silver_layer.valid_candidates(bronze(spark, folder))


def revenue_rollup_borough_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by pickup borough and month, with borough subtotals and a grand total."""
    return reports.revenue_rollup_borough_month(silver_keys(spark, folder), zones(spark, folder))


def revenue_cube_vendor_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue for every grouping set of vendor and payment code."""
    return reports.revenue_cube_vendor_payment(silver(spark, folder))


def payment_mix_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per payment label and pickup borough, one column per label."""
    return reports.payment_mix_by_borough(silver_keys(spark, folder), zones(spark, folder))


def speed_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Mean speed and median minutes by weekday and hour."""
    return reports.speed_by_hour_of_day(silver_keys(spark, folder))


def fare_percentiles_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Exact percentiles of totals per pickup borough."""
    return reports.fare_percentiles_by_borough(silver_keys(spark, folder), zones(spark, folder))


def approx_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based percentiles of totals per pickup borough."""
    return reports.approx_total_quantiles(silver_keys(spark, folder), zones(spark, folder))


def approx_distinct_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct drop-off zones per pickup zone."""
    return reports.approx_distinct_destinations(silver_keys(spark, folder))


def approx_heavy_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Routes carrying at least 1% of silver trips."""
    return reports.approx_heavy_routes(silver_keys(spark, folder))


def approx_unique_trips_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Valid raw rows and estimated distinct trips per file month."""
    return reports.approx_unique_trips_by_month(candidates(spark, folder))


def sampled_revenue_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per pickup borough estimated from a seeded 1% sample."""
    return reports.sampled_revenue_by_borough(silver(spark, folder), zones(spark, folder))


def airport_trips_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trips from, to and between airports per month."""
    return reports.airport_trips_summary(silver(spark, folder), zones(spark, folder))


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trips, revenue, distance, card share and card tip rate."""
    return reports.daily_kpis(silver(spark, folder))


def zone_rank_within_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup zones ranked by revenue within their borough."""
    return reports.zone_rank_within_borough(silver_keys(spark, folder), zones(spark, folder))


def running_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue with month-to-date and 7-day rolling sums."""
    return reports.running_daily_revenue(silver_keys(spark, folder))


def day_over_day_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup zone, change in trips and revenue from its previous active day."""
    return reports.day_over_day_change(silver_keys(spark, folder))


def hourly_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per pickup zone and clock hour."""
    return reports.hourly_zone_demand(silver_keys(spark, folder))


def od_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Origin-destination matrix of silver trips."""
    return reports.od_matrix(silver_keys(spark, folder))


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 busiest routes between different zones."""
    return reports.top_routes(silver_keys(spark, folder), zones(spark, folder))


def unmatched_zone_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Silver trips per zone id that the lookup lacks."""
    return reports.unmatched_zone_trips(silver_keys(spark, folder), zones(spark, folder))


def inactive_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup zones with no silver trip at either end."""
    return reports.inactive_zones(silver_keys(spark, folder), zones(spark, folder))


def pickup_only_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Zones seen only as pickup, or only as drop-off."""
    return reports.pickup_only_zones(silver_keys(spark, folder))


def surcharge_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Surcharges collected per pickup month and borough."""
    return reports.surcharge_revenue_by_month(silver(spark, folder), zones(spark, folder))


def trips_in_progress_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Trips under way at each hour start of the first half of 2026, per borough."""
    return reports.trips_in_progress_by_hour(
        silver_keys(spark, folder), zones(spark, folder), TRIP_SPAN_FIRST_HOUR, TRIP_SPAN_LAST_HOUR
    )


def zone_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Busy spells per pickup zone (no gap above 30 minutes)."""
    return reports.zone_activity_sessions(silver_keys(spark, folder))


def shared_ride_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of trips per pickup zone that could have shared a ride."""
    return reports.shared_ride_potential(silver_keys(spark, folder))


def last_dropoff_before_pickup(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver trip with the drop-off that last freed a taxi in its pickup zone."""
    return demand.last_dropoff_before_pickup(silver_keys(spark, folder))


def revenue_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup zones whose daily revenue moved to a new level in the first half of 2026, and when."""
    return demand.revenue_level_shifts(silver_keys(spark, folder))


def zones_surging_together(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of up to three zones whose demand surges in the same hours."""
    return demand.zones_surging_together(silver_keys(spark, folder))


def daily_trip_summaries(spark: SparkSession, folder: str, rebuilt: date = date(2026, 3, 1)) -> DataFrame:
    """Store a summary of each day and rebuild one; returns monthly figures read from the summaries."""
    path = f"{run_folder(spark, 'summaries')}/days"
    summaries.store_days(silver_keys(spark, folder), path)
    summaries.rebuild_day(silver_keys(spark, folder), rebuilt, path)
    return summaries.period_figures(
        summaries.read_days(spark, path), wall_month(F.col("pickup_date")).alias("pickup_month")
    )


def enriched_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver trip with zone names, date, time of day and payment label."""
    return reports.enriched_trips(silver(spark, folder), zones(spark, folder))


# ---------------------------------------------------------------- feed health


def source_month_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, rows picked up outside the month its name declares."""
    return feed_reports.source_month_mismatch(trips(spark, folder))


def refund_dispute_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds, disputes and no-charge rows per vendor and file month."""
    return feed_reports.refund_dispute_summary(trips(spark, folder))


def store_and_forward_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of store-and-forward rows per vendor and file."""
    return feed_reports.store_and_forward_share(trips(spark, folder))


def file_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, invalid and kept rows per landed file."""
    return feed_reports.file_quality_counts(trips(spark, folder), silver(spark, folder))


def vendor_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and silver figures per vendor and file month."""
    return feed_reports.vendor_monthly_kpis(trips(spark, folder), silver(spark, folder))


def duplicate_trip_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys held by several valid rows."""
    return feed_reports.duplicate_trip_groups(candidates(spark, folder))


def corrected_tip_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Tip changes between original files and their re-deliveries."""
    return feed_reports.corrected_tip_deltas(candidates(spark, folder))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each pickup month as it stood after every delivery."""
    return feed_reports.revenue_restatement(silver(spark, folder), landed_files(spark, folder))


# ---------------------------------------------------------------- operations


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_history")


def _load_chosen(spark: SparkSession, folder: str, files: DataFrame, out: str) -> None:
    """Load the trips and the lookup named in ``files``; record each once it is in bronze."""
    history_dir = f"{out}/load_history"
    ops.load_files(spark, files, trips(spark, folder), f"{out}/bronze", history_dir, RUN_ID, RUN_TIME)
    lookup = files.where(F.col("file_name") == ZONE_FILE).select("file_name").distinct()
    if not lookup.isEmpty():
        bronze_layer.ingest_zones(spark, zones(spark, folder), f"{out}/bronze_zones", RUN_ID, RUN_TIME)
        append_rows(ops.history_rows(lookup, RUN_ID, RUN_TIME, RUN_TIME), history_dir)


def ingest_unseen_files(spark: SparkSession, folder: str) -> DataFrame:
    """Choose landed files no run loaded successfully, load them into bronze and
    record them in a copy of the load history; returns the choice."""
    chosen = ops.unseen_files(landed_files(spark, folder), load_history(spark, folder))
    out = run_folder(spark, "incremental")
    append_rows(load_history(spark, folder), f"{out}/load_history")
    _load_chosen(spark, folder, chosen, out)
    return chosen


def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose latest load attempt did not finish; they are reloaded into
    bronze so each of their rows is held once."""
    pending = ops.interrupted_files(load_history(spark, folder))
    _load_chosen(spark, folder, pending, run_folder(spark, "resume"))
    return pending


REPROCESS_MONTH = "2026-03"
REPROCESS_RUN_ID = "20260702T020000Z"
REPROCESS_RUN_TIME = datetime(2026, 7, 2, 2, 0, 0, tzinfo=timezone.utc)


def reprocess_month(spark: SparkSession, folder: str) -> DataFrame:
    """Load bronze, then rebuild one month under a later run; returns that month."""
    out = run_folder(spark, "reprocess")
    raw = trips(spark, folder)
    bronze_layer.ingest_trips(spark, raw, f"{out}/bronze", RUN_ID, RUN_TIME)
    month = ops.reprocess_month(
        spark, raw, REPROCESS_MONTH, f"{out}/bronze", f"{out}/audit", REPROCESS_RUN_ID, REPROCESS_RUN_TIME
    )
    return month.select(
        "VendorID",
        "lpep_pickup_datetime",
        "total_amount",
        "tip_amount",
        "_source_file",
        "_ingestion_run_id",
        "_source_year_month",
    )


def reconcile_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing listing against trip rows and load history."""
    return ops.reconcile_landed_files(
        landed_files(spark, folder), trips(spark, folder), load_history(spark, folder)
    )


def silver_by_pickup_date(spark: SparkSession, folder: str) -> DataFrame:
    """Silver trips stored by pickup date; returns the stored rows."""
    out = f"{run_folder(spark, 'silver_by_date')}/trips"
    rows = bronze(spark, folder)
    gathered = silver_layer.gather_trips(rows)
    trips_once = silver_layer.silver_trips(gathered, RUN_ID, RUN_TIME)
    ops.store_by_pickup_date(trips_once, out, in_order=gathered is not rows)
    stored = spark.read.parquet(out)
    return stored.select(
        "_record_hash",
        "_source_file",
        "lpep_pickup_datetime",
        "total_amount",
        F.col("pickup_date").cast("date"),
    )


COMPACT_TARGET_ROWS = 5000


def compact_silver_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the silver job, compact its valid table and read through the switched pointer."""
    run = _silver_job(spark, folder)
    root = f"{run_folder(spark, 'compacted')}"
    ops.compact(
        spark, run.valid_dir, silver_layer.SILVER_TRIP_SCHEMA, "_source_year_month", COMPACT_TARGET_ROWS, root
    )
    location = ops.current_location(spark, root)
    layer = silver_layer.read_valid(spark, location)
    return layer.select("_record_hash", "_source_file", "_source_year_month", "total_amount")


# ---------------------------------------------------------------- trip network


def zone_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Zones grouped by trip links in either direction."""
    return reports.zone_connected_components(silver_keys(spark, folder))


def zone_return_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Zones grouped by usual routes that lead there and back."""
    return demand.zone_return_groups(silver_keys(spark, folder))


def zone_flow_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted PageRank of zones over trip flows."""
    return reports.zone_flow_pagerank(silver_keys(spark, folder))


def zone_travel_time_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Fastest typical travel time from the busiest pickup zone."""
    return reports.zone_travel_time_paths(silver_keys(spark, folder))


# ---------------------------------------------------------------- models


def tip_rate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Tip-rate model of card trips scored on the last month."""
    return models.tip_rate_model(silver(spark, folder), zones(spark, folder))


def trip_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-duration model scored on the last month."""
    return models.trip_duration_model(silver(spark, folder), zones(spark, folder))


def fare_amount_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fare model scored on the last month."""
    return models.fare_amount_model(silver(spark, folder))


def payment_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Card-versus-cash classifier scored on the last month."""
    return models.payment_type_classifier(silver(spark, folder), zones(spark, folder))


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly pickup forecast per zone for the last month."""
    return models.zone_demand_forecast(silver_keys(spark, folder))


def zone_demand_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup zones clustered by weekly demand shape."""
    return models.zone_demand_clusters(silver_keys(spark, folder))


def fare_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with a positive fare scored for how unusual its fare is."""
    return models.fare_anomaly_scores(silver(spark, folder))


# ---------------------------------------------------------------- layer jobs


def gold_layer_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The gold job over silver trips and bronze zones; row counts of the three reports."""
    z = bronze_layer.bronze_zones(zones(spark, folder), RUN_ID, RUN_TIME)
    return pipeline.refresh_gold(spark, silver(spark, folder), z, f"{run_folder(spark, 'gold')}")


def landing_to_gold_run(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files through bronze, silver and gold; row counts of every table written."""
    layout = pipeline.Layout(run_folder(spark, "pipeline"))
    return pipeline.landing_to_gold(
        spark, trips(spark, folder), zones(spark, folder), layout, RUN_ID, RUN_ID, RUN_TIME
    )
