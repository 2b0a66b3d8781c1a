"""Calendar parts of wall-clock timestamps.

Trip times are zone-less (``timestamp_ntz``). Functions that format or
truncate through a session time zone would shift times that fall in a
daylight-saving gap, so these helpers work on the value's own fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_date(ts: Column) -> Column:
    """Calendar date of the wall-clock time."""
    return F.to_date(ts)


def wall_clock(ts: Column) -> Column:
    """Time of day as ``HH:mm:ss`` (24-hour), without any zone shift."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 12, 8)


def wall_month(ts: Column) -> Column:
    """``YYYY-MM`` of the wall-clock time."""
    return F.date_format(F.to_date(ts), "yyyy-MM")


def hour_start(ts: Column) -> Column:
    """The wall-clock time truncated to its hour, as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def wall_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to the wall-clock time, on the wall clock.

    Built from the value's own fields with an explicit UTC zone, because
    difference functions on zone-less timestamps consult the session zone and
    shift times that fall in a daylight-saving gap.
    """
    return F.unix_micros(
        F.make_timestamp(
            F.year(ts),
            F.month(ts),
            F.dayofmonth(ts),
            F.hour(ts),
            F.minute(ts),
            F.date_part(F.lit("SECOND"), ts),
            F.lit("UTC"),
        )
    )


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` on the wall clock."""
    return wall_micros(end) - wall_micros(start)


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end`` as a double, counted on the wall clock."""
    return micros_between(start, end) / F.lit(60_000_000.0)
