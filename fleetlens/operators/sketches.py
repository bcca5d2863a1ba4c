"""Approximate aggregates for fleets too large to count or sort exactly.

Both sketches are mergeable, so Spark aggregates them partially in each task and
a device sending a third of all readings costs no more than any other.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.time import utc_day
from fleetlens.operators.filters import trailing_readings

# HLL sketch size: 2^14 registers give about 0.8% standard error, and the
# sketch counts exactly while the distinct count is small.
HLL_LG_K = 14

# Relative rank error 1/1000 for the quantile summaries; exact below a few hundred values.
QUANTILE_ACCURACY = 1000


def approx_reporting_devices(readings: DataFrame) -> DataFrame:
    """Per UTC day: the exact reading count and an HLL estimate of distinct reporting devices."""
    return (
        readings.groupBy(utc_day("time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.hll_sketch_estimate(F.hll_sketch_agg("device_id", HLL_LG_K)).cast("double").alias("devices"),
        )
        .orderBy("day")
    )


def approx_temperature_quantiles(
    readings: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(days=1),
    percentiles: tuple[float, float, float] = (0.5, 0.95, 0.99),
) -> DataFrame:
    """Approximate median, 95th and 99th percentile temperature per device over the look-back.

    NaN temperatures are ignored; values are always observed readings, never interpolated.
    """
    t = F.col("temperature")
    rows = trailing_readings(readings, as_of, lookback).where(t.isNotNull() & ~F.isnan(t))
    q = F.percentile_approx("temperature", list(percentiles), QUANTILE_ACCURACY)
    return (
        rows.groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select(
            "device_id",
            "readings",
            F.col("q")[0].alias("p50_temperature"),
            F.col("q")[1].alias("p95_temperature"),
            F.col("q")[2].alias("p99_temperature"),
        )
    )
