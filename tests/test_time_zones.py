"""Wall-clock results do not depend on the session time zone."""

import pytest

from meterflow.plans import catalog
from meterflow.plans import plain_sql as ref
from tests.support import assert_same_rows, data_dir

CASES = [
    ("trips_in_progress_by_hour", ref.TRIPS_IN_PROGRESS_BY_HOUR_SQL),
    ("hourly_zone_demand", ref.HOURLY_ZONE_DEMAND_SQL),
    ("speed_by_hour_of_day", ref.SPEED_BY_HOUR_OF_DAY_SQL),
    ("gold_top_expensive_trips", ref.GOLD_TOP_EXPENSIVE_TRIPS_SQL),
    ("source_month_mismatch", ref.SOURCE_MONTH_MISMATCH_SQL),
    ("od_matrix", ref.OD_MATRIX_SQL),
    ("zone_activity_sessions", ref.ZONE_ACTIVITY_SESSIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_under_a_daylight_saving_zone(spark, name, sql):
    folder = data_dir("sf0.01")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert_same_rows(getattr(catalog, name)(spark, folder), folder, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
