"""Aggregations over readings: the hourly rollup and per-device window totals.

Both group by ``device_id``-bearing keys with partial (map-side) aggregation, so
a device that sends a third of all readings is collapsed inside each input task
before anything is shuffled.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numeric import is_error
from fleetlens.functions.time import time_bucket, utc_day
from fleetlens.schemas import ROLLUP_COLUMNS


def rollup_measures() -> list[Column]:
    """The seven measures of one rollup row, from raw readings.

    Means are plain per-reading means (not time-weighted); Spark orders NaN above
    every number, so a NaN reading makes the maximum NaN and the mean NaN.
    """
    return [
        F.avg("cpu_usage").alias("avg_cpu_usage"),
        F.max("cpu_usage").alias("max_cpu_usage"),
        F.avg("memory_usage").alias("avg_memory_usage"),
        F.avg("temperature").alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.count(F.lit(1)).alias("sample_count"),
        F.count_if(is_error("error_code")).alias("error_count"),
    ]


def hourly_rollup(readings: DataFrame, width: timedelta = timedelta(hours=1)) -> DataFrame:
    """One row per UTC hour bucket and device with readings; empty hours give no row."""
    return (
        readings.groupBy(time_bucket("time", width).alias("bucket"), "device_id")
        .agg(*rollup_measures())
        .select(*ROLLUP_COLUMNS)
    )


def weighted_merge(cols_avg: list[str], cols_max: list[str]) -> list[Column]:
    """Aggregates that combine rollup rows of one key into one.

    Counts add, maxima take the greatest and each mean becomes the
    ``sample_count``-weighted mean of the parts, which equals the per-reading
    mean of all rows the parts were built from.
    """
    n = F.col("sample_count")
    out = [(F.sum(F.col(c) * n) / F.sum(n)).alias(c) for c in cols_avg]
    out += [F.max(c).alias(c) for c in cols_max]
    out += [F.sum("sample_count").alias("sample_count"), F.sum("error_count").alias("error_count")]
    return out


AVG_COLUMNS = ["avg_cpu_usage", "avg_memory_usage", "avg_temperature"]
MAX_COLUMNS = ["max_cpu_usage", "max_temperature"]


def merge_rollup_rows(rollup: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Combine rollup rows that share ``keys`` into one row per key (see :func:`weighted_merge`)."""
    return rollup.groupBy(*keys).agg(*weighted_merge(AVG_COLUMNS, MAX_COLUMNS))


def daily_rollup(hourly: DataFrame) -> DataFrame:
    """Roll an hourly per-device rollup up to UTC days, weighting hourly means by sample counts."""
    merged = merge_rollup_rows(hourly, [utc_day("bucket").alias("day"), F.col("device_id")])
    return merged.select("day", *[c for c in ROLLUP_COLUMNS if c != "bucket"])


def device_totals(readings: DataFrame) -> DataFrame:
    """Per-device partial totals of a set of readings.

    Sums and counts rather than means, so the rows can be regrouped by name,
    site or type after a cheap join to the registry without losing exactness.
    """
    return readings.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(is_error("error_code")).alias("errors"),
        F.sum("cpu_usage").alias("cpu_sum"),
        F.count("cpu_usage").alias("cpu_n"),
        F.sum("temperature").alias("temp_sum"),
        F.count("temperature").alias("temp_n"),
        F.max("temperature").alias("max_temp"),
        F.max("time").alias("last_time"),
    )


def regroup_totals(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Regroup per-device totals by registry attributes (name, site, type)."""
    return totals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum("readings").alias("readings"),
        F.sum("errors").alias("errors"),
        (F.sum("cpu_sum") / F.sum("cpu_n")).alias("avg_cpu"),
        (F.sum("temp_sum") / F.sum("temp_n")).alias("avg_temp"),
        F.max("max_temp").alias("max_temp"),
        F.max("last_time").alias("last_time"),
    )
