"""Refunds and drift between deliveries on small tables."""

import random
from datetime import datetime

from meterflow.plans import catalog
from meterflow.plans import plain_sql as ref
from tests.support import assert_same_rows, data_dir


def test_drift_matches_sql(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(catalog.delivery_drift(spark, folder), folder, ref.DELIVERY_DRIFT_SQL)
