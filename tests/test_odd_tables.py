"""The small copy of the tables with NULLs, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from meterflow.plans import catalog

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_silver_counts_add_up(spark):
    raw = catalog.trips(spark, ODD)
    total = raw.count()
    cand = catalog.candidates(spark, ODD).count()
    valid = catalog.silver(spark, ODD).count()
    groups = catalog.duplicate_trip_groups(spark, ODD)
    dups = groups.agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert valid + dups == cand <= total


def test_lookup_check_and_gold_guard(spark):
    bad = catalog.zone_lookup_check(spark, ODD).count()
    if bad:
        with pytest.raises(ValueError):
            catalog.gold_revenue_by_pickup_zone(spark, ODD)
    else:
        assert catalog.gold_revenue_by_pickup_zone(spark, ODD).count() <= 10


@pytest.mark.parametrize(
    "name",
    ["file_quality_counts", "source_month_mismatch", "daily_kpis", "od_matrix", "trips_in_progress_by_hour"],
)
def test_reports_run(spark, name):
    assert getattr(catalog, name)(spark, ODD).count() >= 0


def test_file_quality_law(spark):
    rows = catalog.file_quality_counts(spark, ODD).collect()
    for r in rows:
        assert r["records_read"] == r["invalid_records"] + r["valid_candidates"]
        assert r["valid_kept"] <= r["valid_candidates"]
    assert sum(r["valid_kept"] for r in rows) == catalog.silver(spark, ODD).count()


def test_enrichment_never_multiplies_trips(spark):
    n = catalog.silver(spark, ODD).count()
    assert catalog.enriched_trips(spark, ODD).count() == n
    rollup = catalog.revenue_rollup_borough_month(spark, ODD)
    assert rollup.where("level = 0").first()["trips"] == n
