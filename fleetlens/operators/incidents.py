"""Spells and outliers in each device's readings: error incidents and temperature spikes.

Both look at readings in time order, yet no task receives a device's whole history. Incidents are
found inside range partitions of ``(device, time)`` and joined across their borders by one small
row per device and partition. Spikes are judged per device and hour, from partial sums.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import is_error
from fleetlens.functions.time import MICROS_PER_HOUR, duration_micros
from fleetlens.workspace import cut_lineage


def error_incidents(readings: DataFrame) -> DataFrame:
    """One row per longest run of consecutive error times of a device.

    A device's distinct times count, and one is an error time if any reading at it has an error
    code. Every run gets the number of good times before it, so an incident that spans several
    partitions has one number, and one aggregation collects it; the good time that ends it joins
    the same group. Good times that follow a good time in their partition are dropped before that.
    """
    bad = is_error("error_code")
    times = readings.groupBy("device_id", "time").agg(F.count_if(bad).alias("errors"), F.collect_set(F.when(bad, F.col("error_code"))).alias("codes"))
    ranged = cut_lineage(times.repartitionByRange("device_id", "time").withColumn("_seg", F.spark_partition_id()))
    good = F.col("errors") == 0

    per_part = ranged.groupBy("device_id", "_seg").agg(F.count_if(good).alias("good"))
    earlier = Window.partitionBy("device_id").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("device_id", "_seg", F.coalesce(F.sum("good").over(earlier), F.lit(0)).alias("_before"))

    inside = Window.partitionBy("device_id", "_seg").orderBy("time")
    numbered = ranged.withColumns({
        "_good": F.count_if(good).over(inside.rowsBetween(Window.unboundedPreceding, 0)),
        "_after_good": F.coalesce(F.lag("errors").over(inside) == 0, F.lit(False)),
    }).where(~(good & F.col("_after_good")))
    run = F.col("_before") + F.col("_good") - good.cast("long")
    return (
        numbered.join(before, ["device_id", "_seg"])
        .groupBy("device_id", run.alias("_run"))
        .agg(
            F.min(F.when(~good, F.col("time"))).alias("started_at"),
            F.max(F.when(~good, F.col("time"))).alias("last_error_at"),
            F.min(F.when(good, F.col("time"))).alias("recovered_at"),
            F.sum("errors").alias("error_readings"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("codes")))).alias("error_codes"),
        )
        .where("started_at is not null")
        .drop("_run")
    )


def temperature_spikes(readings: DataFrame, lookback_hours: int = 24, least_readings: int = 10, deviations: float = 3.0) -> DataFrame:
    """Readings hotter than the mean of the device's preceding day by more than ``deviations`` standard deviations.

    The baseline of a reading at ``t`` holds the finite temperatures from ``t`` minus the look-back
    to just before ``t``. It consists of whole hours, summed up once per device and hour, the part
    of the reading's own hour before ``t``, and the end of the hour one look-back earlier. Readings
    of that hour are copied forward by the look-back, so both parts come from windows over one device
    and hour. Sums are only ever added, never subtracted, which keeps them exact next to large outliers.
    """
    hour = F.floor(F.col("_t") / F.lit(MICROS_PER_HOUR)).cast("long")
    finite = F.col("temperature").isNotNull() & ~F.isnan("temperature") & (F.abs("temperature") < float("inf"))
    rows = readings.where(finite).select("time", "device_id", "temperature", F.unix_micros("time").alias("_t")).withColumn("_hour", hour)

    def partial(v: Column) -> dict[str, Column]:
        return {"n": F.count(v), "s": F.sum(v), "q": F.sum(v * v), "lo": F.min(v), "hi": F.max(v)}

    hours = rows.groupBy("device_id", "_hour").agg(*[c.alias(f"h_{k}") for k, c in partial(F.col("temperature")).items()])
    whole = Window.partitionBy("device_id").orderBy("_hour").rangeBetween(1 - lookback_hours, -1)  # one row per device and hour
    totals = {"n": F.sum, "s": F.sum, "q": F.sum, "lo": F.min, "hi": F.max}
    day = hours.select("device_id", "_hour", *[f(f"h_{k}").over(whole).alias(f"whole_{k}") for k, f in totals.items()])

    copies = rows.select(
        "time", "device_id", "temperature", (F.col("_t") + duration_micros(timedelta(hours=lookback_hours))).alias("_t"),
        (F.col("_hour") + lookback_hours).alias("_hour"), F.lit(True).alias("_copy"),
    )
    both = rows.withColumn("_copy", F.lit(False)).unionByName(copies).join(day, ["device_id", "_hour"])
    group = Window.partitionBy("device_id", "_hour")
    ahead = group.orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    since = group.orderBy(F.col("_t").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own, copied = F.when(~F.col("_copy"), F.col("temperature")), F.when(F.col("_copy"), F.col("temperature"))
    judged = both.select(
        "time", "device_id", "temperature", "_copy", *[f"whole_{k}" for k in totals],
        *[c.over(ahead).alias(f"ahead_{k}") for k, c in partial(own).items()],
        *[c.over(since).alias(f"since_{k}") for k, c in partial(copied).items()],
    ).where("not _copy")

    def total(k: str) -> Column:
        parts = [F.col(f"{part}_{k}") for part in ("whole", "ahead", "since")]
        if k in ("lo", "hi"):
            return (F.least if k == "lo" else F.greatest)(*parts)
        return sum((F.coalesce(p, F.lit(0)) for p in parts[1:]), F.coalesce(parts[0], F.lit(0)))

    n = total("n")
    mean = total("s") / n
    found = judged.where((n >= least_readings) & (total("lo") < total("hi"))).select(
        "time", "device_id", "temperature", n.cast("long").alias("baseline_readings"), mean.alias("baseline_mean"),
        F.sqrt(F.greatest(total("q") - total("s") * mean, F.lit(0.0)) / (n - 1)).alias("baseline_stddev"),
    )
    return found.where(F.col("temperature") > F.col("baseline_mean") + deviations * F.col("baseline_stddev"))
