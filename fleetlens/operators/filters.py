"""Trailing-window filters every report applies.

Each compares a bare column with a constant instant, so the predicate is pushed
into the Parquet scan (``PushedFilters``). When the input is the day-partitioned
table (it carries the ``day`` partition column), the matching ``day`` bound is
added as well: a filter on ``time`` alone would list every day folder, while
the ``day`` bound becomes a ``PartitionFilters`` entry and skips them.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.time import ceil_hour, days_overlapping, instant, lookback_cutoff


def _prune_days(df: DataFrame, start: datetime, end: datetime | None = None) -> DataFrame:
    """Add the ``day`` bounds matching ``start <= time < end`` when ``df`` has a ``day`` column."""
    if "day" not in df.columns:
        return df
    first, last = days_overlapping(start, end)
    pred = F.col("day") >= F.lit(first)
    if last is not None:
        pred = pred & (F.col("day") <= F.lit(last))
    return df.where(pred)


def trailing_readings(readings: DataFrame, as_of: datetime, lookback: timedelta) -> DataFrame:
    """Readings with ``time >= as_of - lookback``.

    Inclusive, and with no upper bound: readings stamped after ``as_of`` (clocks
    running ahead) are kept, as a ``NOW() - INTERVAL`` filter would keep them.
    """
    cutoff = lookback_cutoff(as_of, lookback)
    return _prune_days(readings, cutoff).where(F.col("time") >= instant(cutoff))


def trailing_buckets(rollup: DataFrame, as_of: datetime, lookback: timedelta) -> DataFrame:
    """Rollup rows whose hour *starts* at or after ``as_of - lookback``.

    The hour that straddles the cutoff is dropped whole; there is no upper bound.
    """
    cutoff = lookback_cutoff(as_of, lookback)
    return _prune_days(rollup, cutoff).where(F.col("bucket") >= instant(cutoff))


def readings_for_buckets_since(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Raw readings whose hour bucket starts at or after ``cutoff``.

    ``floor_hour(time) >= cutoff`` holds exactly when ``time >= ceil_hour(cutoff)``;
    written that way the test is a plain bound on ``time`` that reaches the scan,
    so a rollup of recent hours reads only recent rows.
    """
    start = ceil_hour(cutoff)
    return _prune_days(readings, start).where(F.col("time") >= instant(start))


def time_between(readings: DataFrame, start: datetime, end: datetime | None) -> DataFrame:
    """Readings with ``start <= time < end``; no upper bound when ``end`` is None."""
    pred = F.col("time") >= instant(start)
    if end is not None:
        pred = pred & (F.col("time") < instant(end))
    return _prune_days(readings, start, end).where(pred)
