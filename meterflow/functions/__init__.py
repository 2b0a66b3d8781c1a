"""Column expressions built only from Spark's built-in functions."""

from meterflow.functions.lineage import period_from_name, record_hash
from meterflow.functions.codes import decode
from meterflow.functions.timeparts import (
    hour_start,
    micros_between,
    minutes_between,
    wall_clock,
    wall_date,
    wall_month,
)
from meterflow.functions.numeric import round_half_up, safe_ratio

__all__ = [
    "decode",
    "hour_start",
    "micros_between",
    "minutes_between",
    "period_from_name",
    "record_hash",
    "round_half_up",
    "safe_ratio",
    "wall_clock",
    "wall_date",
    "wall_month",
]
