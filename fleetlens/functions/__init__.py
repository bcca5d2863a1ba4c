"""Column-level functions: time buckets, cutoffs, rounding, percentages, clamps and labels."""

from fleetlens.functions.labels import device_label
from fleetlens.functions.numeric import clamp, is_error, round_numeric, safe_percent
from fleetlens.functions.time import (
    ceil_hour,
    floor_hour,
    instant,
    lookback_cutoff,
    refresh_window,
    seconds_between,
    time_bucket,
    to_micros,
    utc_day,
)

__all__ = [
    "ceil_hour",
    "clamp",
    "device_label",
    "floor_hour",
    "instant",
    "is_error",
    "lookback_cutoff",
    "refresh_window",
    "round_numeric",
    "safe_percent",
    "seconds_between",
    "time_bucket",
    "to_micros",
    "utc_day",
]
