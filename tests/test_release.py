"""Retiring a rule moves trips from the quarantine into silver, also after a stop half-way."""

from datetime import datetime, timezone

import pytest

from meterflow.plans import catalog, release
from meterflow.plans import silver as silver_layer
from meterflow.plans.trips import TRIP_RULES
from tests.support import data_dir, normalised

RUN_TIME = datetime(2026, 7, 1, tzinfo=timezone.utc)
RULE = "INVALID_TOTAL_AMOUNT"


def rows(df):
    return sorted(normalised(df.drop("_quality_run_id", "_processed_at_utc").collect()), key=str)


@pytest.mark.parametrize("stopped", [False, True])
def test_tables_equal_those_built_without_the_rule(spark, scratch, monkeypatch, stopped):
    bronze = catalog.bronze(spark, data_dir("odd"))
    tables = f"{scratch}/valid", f"{scratch}/quarantine", f"{scratch}/audit"
    silver_layer.build_silver(spark, bronze, *tables, "start", RUN_TIME)
    if stopped:
        release._add_released(spark, RULE, *tables[:2], "stopped", RUN_TIME)
    released = release.release_rule(spark, bronze, RULE, *tables, "release", RUN_TIME)
    assert released.isEmpty() == stopped
    again = release.release_rule(spark, bronze, RULE, *tables, "again", RUN_TIME)
    assert again.count() == 0

    remaining = [rule for rule in TRIP_RULES if rule.code != RULE]
    monkeypatch.setattr(silver_layer, "TRIP_RULES", remaining)
    assert rows(silver_layer.read_valid(spark, tables[0])) == rows(silver_layer.silver_trips(bronze, "", RUN_TIME))
    kept = silver_layer.read_quarantine(spark, tables[1])
    assert rows(kept) == rows(silver_layer.quarantine(bronze, "", RUN_TIME))
    silver_layer.append_audit(
        spark, bronze, silver_layer.read_valid(spark, tables[0]), kept, tables[2], "rebuilt", RUN_TIME, remaining
    )

    def audited(run):
        audit = silver_layer.read_quality_audit(spark, tables[2], run)
        return sorted(map(str, audit.drop("quality_run_id", "audited_at_utc").collect()))

    assert audited("release") == audited("rebuilt")


def test_unknown_rule(spark, scratch):
    with pytest.raises(ValueError, match="no such rule"):
        release.release_rule(spark, None, "NO_RULE", scratch, scratch, scratch, "run", RUN_TIME)
