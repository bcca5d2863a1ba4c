"""Forecast each device's hourly CPU usage for the coming day.

A device's level is its mean over all past readings. The fleet's daily pattern, how far each hour
of the day lies from the devices' levels, is added, and then the device's own departure from that
pattern, which counts in full only with many readings: a device with few leans on the fleet.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.time import MICROS_PER_HOUR, instant, time_bucket
from fleetlens.operators.filters import time_between
from fleetlens.sources.inputs import TableSet
from fleetlens.workspace import cut_lineage, new_work_dir

# Readings at an hour of the day that weigh as much as the fleet's pattern does.
FLEET_WEIGHT = 30.0

# The day the catalog's job forecasts.
FORECAST_AS_OF = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _finite_cpu(readings: DataFrame) -> DataFrame:
    cpu = F.col("cpu_usage")
    return readings.where(cpu.isNotNull() & ~F.isnan(cpu) & (F.abs(cpu) < float("inf")))


def _hour_of_day(ts: str) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def forecast_device_cpu(readings: DataFrame, as_of: datetime, fleet_weight: float = FLEET_WEIGHT) -> DataFrame:
    """``device_id, bucket, forecast_cpu`` for the 24 hours from ``as_of``, learned from earlier readings only.

    Past readings are held within 0..100 before anything is learned, so single faulty values
    weigh little. They are summed per device and hour of the day first; all that follows works on at
    most 24 rows per device.
    """
    past = _finite_cpu(readings.where(F.col("time") < instant(as_of)))
    cpu = F.least(F.greatest("cpu_usage", F.lit(0.0)), F.lit(100.0))
    sums = cut_lineage(past.groupBy("device_id", _hour_of_day("time").alias("hour")).agg(F.count("*").alias("n"), F.sum(cpu).alias("cpu")))
    levels = sums.groupBy("device_id").agg((F.sum("cpu") / F.sum("n")).alias("level"))
    apart = sums.join(levels, "device_id").withColumn("apart", F.col("cpu") - F.col("n") * F.col("level"))
    pattern = F.broadcast(apart.groupBy("hour").agg((F.sum("apart") / F.sum("n")).alias("usual")))  # 24 rows
    own = apart.join(pattern, "hour").select(
        "device_id", "hour", ((F.col("apart") - F.col("n") * F.col("usual")) / (F.col("n") + fleet_weight)).alias("own")
    )
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("ahead")
    start = time_bucket(instant(as_of))
    bucket = F.timestamp_micros(F.unix_micros(start) + F.col("ahead").cast("long") * MICROS_PER_HOUR)
    ahead = levels.select("device_id", "level", hours).withColumn("bucket", bucket).withColumn("hour", _hour_of_day("bucket"))
    forecast = F.col("level") + F.coalesce("usual", F.lit(0.0)) + F.coalesce("own", F.lit(0.0))
    return ahead.join(pattern, "hour", "left").join(own, ["device_id", "hour"], "left").select(
        "device_id", "bucket", F.least(F.greatest(forecast, F.lit(0.0)), F.lit(100.0)).alias("forecast_cpu")
    )


def forecast_errors(forecast: DataFrame, readings: DataFrame, as_of: datetime) -> DataFrame:
    """One row: mean absolute error of ``forecast`` over the day from ``as_of``, and that of each device's plain mean.

    Only device-hours with a forecast and a reading count, as ``device_hours``.
    """
    usable = _finite_cpu(readings)
    actual = time_between(usable, as_of, as_of + timedelta(days=1)).groupBy("device_id", time_bucket("time").alias("bucket")).agg(F.avg("cpu_usage").alias("actual"))
    plain = usable.where(F.col("time") < instant(as_of)).groupBy("device_id").agg(F.avg("cpu_usage").alias("plain"))
    return actual.join(forecast, ["device_id", "bucket"]).join(plain, "device_id").agg(
        F.count("*").alias("device_hours"),
        F.avg(F.abs(F.col("forecast_cpu") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("plain") - F.col("actual"))).alias("plain_mean_error"),
    )


def forecast_device_cpu_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the day, and store beside the work tables how far it was from what the devices then reported."""
    readings = TableSet(spark, tables_dir).readings()
    forecast = cut_lineage(forecast_device_cpu(readings, FORECAST_AS_OF))
    forecast_errors(forecast, readings, FORECAST_AS_OF).write.parquet(f"{new_work_dir(spark, 'forecast')}/errors")
    return forecast
