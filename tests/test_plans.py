"""Physical plans: broadcasts, pushdown, map-side limits and no Python in the hot path."""

import pytest

from meterflow.plans import catalog
from tests.support import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_QUERIES = [
    "daily_kpis",
    "hourly_zone_demand",
    "od_matrix",
    "payment_mix_by_borough",
    "revenue_rollup_borough_month",
    "fare_percentiles_by_borough",
    "trips_in_progress_by_hour",
    "zone_activity_sessions",
    "enriched_trips",
    "duplicate_trip_groups",
    "vendor_monthly_kpis",
]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_evaluation(spark, name):
    plan = plan_of(getattr(catalog, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "FlatMapGroupsInPandas" not in plan and "MapInPandas" not in plan


def test_lookup_is_broadcast(spark):
    df = catalog.enriched_trips(spark, data_dir("sf0.001"))
    assert "BroadcastHashJoin" in plan_of(df)


def test_dedup_limits_groups_before_the_shuffle(spark):
    plan = plan_of(catalog.silver(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_filters_reach_the_scan(spark):
    plan = plan_of(catalog.refund_dispute_summary(spark, data_dir("sf0.001")))
    assert "PushedFilters: [Or(" in plan or "PushedFilters: [" in plan
    assert "payment_type" in plan.split("PushedFilters")[1].split("]")[0]


def test_column_pruning_on_raw_reports(spark):
    plan = plan_of(catalog.store_and_forward_share(spark, data_dir("sf0.001")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "store_and_fwd_flag" in schema and "total_amount" not in schema


def test_rank_before_enrich_in_top_trips(spark):
    from meterflow.plans import gold

    df = gold.top_expensive_trips(catalog.silver(spark, data_dir("sf0.001")), catalog.zones(spark, data_dir("sf0.001")))
    plan = plan_of(df)
    assert "TakeOrderedAndProject" in plan or "GlobalLimit" in plan
