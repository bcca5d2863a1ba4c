"""Early signs of failing hardware: leaking memory, heat that load does not explain, devices that fail together."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import is_error
from fleetlens.functions.time import MICROS_PER_HOUR, duration_micros, instant, lookback_cutoff, to_micros, utc_day
from fleetlens.operators.filters import time_between

BLOCK_DEVICES = 2048  # a task compares two blocks of so many devices


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def memory_leaks(readings: DataFrame, least_days: int = 5) -> DataFrame:
    """Longest runs of consecutive UTC days on which a device's lowest memory use rose every day.

    Only finite values count. Readings are reduced to one floor per device and day
    first, so the window over a device sees days, not readings.
    """
    floors = readings.where(_finite("memory_usage")).groupBy("device_id", utc_day("time").alias("day")).agg(F.min("memory_usage").alias("floor"))
    days = Window.partitionBy("device_id").orderBy("day")
    rose = (F.date_add(F.lag("day").over(days), 1) == F.col("day")) & (F.col("floor") > F.lag("floor").over(days))
    begins = floors.withColumn("_begins", (~F.coalesce(rose, F.lit(False))).cast("long"))
    return (
        begins.withColumn("_run", F.sum("_begins").over(days))
        .groupBy("device_id", "_run")
        .agg(
            F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("days"),
            F.min("floor").alias("first_floor"), F.max("floor").alias("last_floor"),
        )
        .where(F.col("days") >= least_days)
        .drop("_run")
    )


def heat_beyond_load(readings: DataFrame, as_of: datetime, recent: timedelta = timedelta(hours=24), least_past: int = 10) -> DataFrame:
    """How much hotter each device ran lately than its own earlier readings predict for the same CPU load.

    The prediction is the least-squares line of temperature over CPU load, fitted to readings before
    ``as_of`` minus ``recent``. Readings with an impossible load or a temperature below 10 degrees are
    left out. As a mean of differences to a line is the difference of the means, one aggregation suffices.
    """
    usable = readings.where(F.col("cpu_usage").between(0, 100) & _finite("temperature") & (F.col("temperature") >= 10))
    late = F.col("time") >= instant(lookback_cutoff(as_of, recent))

    def of(c: str, which: Column) -> Column:
        return F.when(which, F.col(c))

    heat, load = of("temperature", ~late), of("cpu_usage", ~late)
    fitted = usable.groupBy("device_id").agg(
        F.count(load).alias("past_readings"), F.count(of("cpu_usage", late)).alias("recent_readings"),
        F.regr_slope(heat, load).alias("degrees_per_cpu"), F.avg(heat).alias("heat"), F.avg(load).alias("load"),
        F.avg(of("temperature", late)).alias("late_heat"), F.avg(of("cpu_usage", late)).alias("late_load"),
        (F.min(load) < F.max(load)).alias("varied"),
    )
    excess = F.col("late_heat") - F.col("heat") - F.col("degrees_per_cpu") * (F.col("late_load") - F.col("load"))
    return fitted.where((F.col("past_readings") >= least_past) & (F.col("recent_readings") > 0) & F.col("varied")).select(
        "device_id", "past_readings", "recent_readings", "degrees_per_cpu", excess.alias("excess_temperature")
    )


def devices_failing_together(readings: DataFrame, devices: DataFrame, start: datetime, end: datetime, least_shared: int = 2) -> DataFrame:
    """Pairs of devices at one site whose hours with errors coincide more often than chance.

    Chance expects ``hours_a * hours_b / all hours`` shared hours; ``lift`` is the multiple of it. Every
    device becomes one row with its error hours. The devices of a site are dealt into blocks, and a task
    multiplies the hour matrices of two blocks, so only pairs of the result are ever written as rows.
    """
    hours = duration_micros(end - start) // MICROS_PER_HOUR
    hour = F.floor((F.unix_micros("time") - F.lit(to_micros(start))) / F.lit(MICROS_PER_HOUR)).cast("int")
    failing = time_between(readings, start, end).where(is_error("error_code")).groupBy("device_id").agg(F.collect_set(hour).alias("hours"))
    sited = devices.where("location is not null").select("device_id", "location").join(failing.where(F.size("hours") >= least_shared), "device_id")
    blocks = sited.groupBy("location").agg(F.ceil(F.count("*") / F.lit(BLOCK_DEVICES)).alias("blocks"))
    dealt = sited.join(blocks, "location").withColumn("block", F.pmod(F.xxhash64("device_id"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    met = dealt.select("location", "device_id", "hours", "block", other).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        size = rows["hours"].str.len().to_numpy()
        grid = np.zeros((len(rows), hours), dtype=np.float32)
        grid[np.repeat(np.arange(len(rows)), size), np.concatenate(rows["hours"].to_numpy())] = 1
        ids, block, low, high = (rows[c].to_numpy() for c in ("device_id", "block", "low", "high"))
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        shared = (grid[left] @ grid[right].T).astype(np.int64)
        found = (shared >= least_shared) & (shared * hours > size[left][:, None] * size[right][None, :])
        if low[0] == high[0]:
            found &= ids[left][:, None] < ids[right][None, :]
        i, j = np.nonzero(found)
        a, b, both = left[i], right[j], shared[i, j]
        a, b = np.where(ids[a] < ids[b], a, b), np.where(ids[a] < ids[b], b, a)
        return pd.DataFrame({
            "location": rows["location"].iloc[0], "device_a": ids[a], "device_b": ids[b], "hours_a": size[a], "hours_b": size[b],
            "shared_hours": both, "lift": both * hours / (size[a] * size[b]),
        })

    columns = "location string, device_a long, device_b long, hours_a long, hours_b long, shared_hours long, lift double"
    return met.groupBy("location", "low", "high").applyInPandas(compare, columns)
