"""Overdue landings are reported once, after their deadline, also across restarts."""

from datetime import datetime, timedelta, timezone

from meterflow.streaming import loads

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def day(number, seconds=0):
    return START + timedelta(days=number, seconds=seconds)


def test_landings_not_loaded_in_time(spark, scratch):
    waves = [
        # Loaded at the very deadline, loaded a second late, loaded only before it landed, failed, no data file.
        (
            [("exact.csv", day(1)), ("late.csv", day(1)), ("early.csv", day(2)), ("failed.csv", day(2)), ("notes.tmp", day(2))],
            [("early.csv", day(1), "SUCCEEDED"), ("failed.csv", day(3), "FAILED")],
        ),
        (
            [("exact.csv", day(9)), ("same.csv", day(10))],
            [("exact.csv", day(8), "SUCCEEDED"), ("late.csv", day(8, 1), "SUCCEEDED"), ("same.csv", day(10), "SUCCEEDED")],
        ),
        ([("clock", day(30))], [("clock", day(30), "SUCCEEDED")]),
    ]
    reported = []
    for landed, ran in waves:
        landings = [(name, "trips", None, at) for name, at in landed]
        runs = [("run", name, at, at, status) for name, at, status in ran]
        for rows, schema, folder in ((landings, loads.LANDING_SCHEMA, "landings"), (runs, loads.RUN_SCHEMA, "runs")):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{folder}")
        # Each run starts from the checkpoint of the one before it; the second one of a wave finds nothing new.
        for _ in range(2):
            loads.overdue_load_stream(spark, f"{scratch}/landings", f"{scratch}/runs", f"{scratch}/out", f"{scratch}/checkpoint")
        found = loads.read_overdue(spark, f"{scratch}/out").selectExpr("file_name", "unix_seconds(deadline) AS deadline")
        reported.append(sorted((r.file_name, r.deadline) for r in found.collect()))
    in_days = lambda *rows: sorted((name, int(day(number).timestamp())) for name, number in rows)
    assert reported[0] == []
    assert reported[2] == in_days(("late.csv", 8), ("early.csv", 9), ("failed.csv", 9), ("exact.csv", 16))
    assert set(reported[1]) <= set(reported[2])
