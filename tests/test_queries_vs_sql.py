"""Each query against its plain-SQL statement over the same tables."""

import pytest

from meterflow.plans import catalog
from meterflow.plans import plain_sql as ref
from tests.support import assert_same_rows, data_dir

CASES = [
    ("gold_revenue_by_pickup_zone", ref.GOLD_REVENUE_BY_PICKUP_ZONE_SQL, True),
    ("gold_top_expensive_trips", ref.GOLD_TOP_EXPENSIVE_TRIPS_SQL, True),
    ("gold_tip_by_dropoff_borough", ref.GOLD_TIP_BY_DROPOFF_BOROUGH_SQL, True),
    ("daily_top_trip", ref.DAILY_TOP_TRIP_SQL, False),
    ("trip_record_fingerprint", ref.TRIP_RECORD_FINGERPRINT_SQL, False),
    ("trip_rule_violations", ref.TRIP_RULE_VIOLATIONS_SQL, False),
    ("zone_lookup_check", ref.ZONE_LOOKUP_CHECK_SQL, False),
    ("silver_valid_trips", ref.SILVER_VALID_TRIPS_SQL, False),
    ("silver_quarantine", ref.SILVER_QUARANTINE_SQL, False),
    ("silver_quality_audit", ref.SILVER_QUALITY_AUDIT_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, name, sql, ordered):
    folder = data_dir("sf0.01")
    assert_same_rows(getattr(catalog, name)(spark, folder), folder, sql, ordered)

REPORT_CASES = [
    ("revenue_rollup_borough_month", ref.REVENUE_ROLLUP_BOROUGH_MONTH_SQL),
    ("revenue_cube_vendor_payment", ref.REVENUE_CUBE_VENDOR_PAYMENT_SQL),
    ("payment_mix_by_borough", ref.PAYMENT_MIX_BY_BOROUGH_SQL),
    ("speed_by_hour_of_day", ref.SPEED_BY_HOUR_OF_DAY_SQL),
    ("fare_percentiles_by_borough", ref.FARE_PERCENTILES_BY_BOROUGH_SQL),
    ("airport_trips_summary", ref.AIRPORT_TRIPS_SUMMARY_SQL),
    ("daily_kpis", ref.DAILY_KPIS_SQL),
    ("zone_rank_within_borough", ref.ZONE_RANK_WITHIN_BOROUGH_SQL),
    ("running_daily_revenue", ref.RUNNING_DAILY_REVENUE_SQL),
    ("day_over_day_change", ref.DAY_OVER_DAY_CHANGE_SQL),
    ("hourly_zone_demand", ref.HOURLY_ZONE_DEMAND_SQL),
    ("od_matrix", ref.OD_MATRIX_SQL),
    ("top_routes", ref.TOP_ROUTES_SQL),
    ("unmatched_zone_trips", ref.UNMATCHED_ZONE_TRIPS_SQL),
    ("inactive_zones", ref.INACTIVE_ZONES_SQL),
    ("pickup_only_zones", ref.PICKUP_ONLY_ZONES_SQL),
    ("surcharge_revenue_by_month", ref.SURCHARGE_REVENUE_BY_MONTH_SQL),
    ("trips_in_progress_by_hour", ref.TRIPS_IN_PROGRESS_BY_HOUR_SQL),
    ("zone_activity_sessions", ref.ZONE_ACTIVITY_SESSIONS_SQL),
    ("shared_ride_potential", ref.SHARED_RIDE_POTENTIAL_SQL),
    ("enriched_trips", ref.ENRICHED_TRIPS_SQL),
    ("source_month_mismatch", ref.SOURCE_MONTH_MISMATCH_SQL),
    ("refund_dispute_summary", ref.REFUND_DISPUTE_SUMMARY_SQL),
    ("store_and_forward_share", ref.STORE_AND_FORWARD_SHARE_SQL),
    ("file_quality_counts", ref.FILE_QUALITY_COUNTS_SQL),
    ("vendor_monthly_kpis", ref.VENDOR_MONTHLY_KPIS_SQL),
    ("duplicate_trip_groups", ref.DUPLICATE_TRIP_GROUPS_SQL),
    ("corrected_tip_deltas", ref.CORRECTED_TIP_DELTAS_SQL),
    ("revenue_restatement", ref.REVENUE_RESTATEMENT_SQL),
    ("silver_latest_delivery", ref.SILVER_LATEST_DELIVERY_SQL),
    ("quarantine_by_month", ref.QUARANTINE_BY_MONTH_SQL),
]


@pytest.mark.parametrize("name,sql", REPORT_CASES, ids=[c[0] for c in REPORT_CASES])
def test_report_matches_sql(spark, name, sql):
    folder = data_dir("sf0.01")
    assert_same_rows(getattr(catalog, name)(spark, folder), folder, sql)

JOB_CASES = [
    ("ingest_unseen_files", ref.INGEST_UNSEEN_FILES_SQL),
    ("resume_interrupted_load", ref.RESUME_INTERRUPTED_LOAD_SQL),
    ("quarantine_release", ref.QUARANTINE_RELEASE_SQL),
    ("reconcile_landed_files", ref.RECONCILE_LANDED_FILES_SQL),
    ("reprocess_month", ref.REPROCESS_MONTH_SQL),
    ("silver_by_pickup_date", ref.SILVER_BY_PICKUP_DATE_SQL),
    ("compact_silver_files", ref.COMPACT_SILVER_FILES_SQL),
    ("silver_incremental_merge", ref.SILVER_INCREMENTAL_MERGE_SQL),
]


@pytest.mark.parametrize("name,sql", JOB_CASES, ids=[c[0] for c in JOB_CASES])
def test_job_matches_sql(spark, name, sql):
    folder = data_dir("sf0.01")
    assert_same_rows(getattr(catalog, name)(spark, folder), folder, sql)
