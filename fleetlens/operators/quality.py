"""Data-quality findings on readings, arrivals, the registry and signups.

Each finding is a grouped aggregation or a filter over whole tables; none needs
a per-row lookup or a window over a device's history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.labels import device_label
from fleetlens.functions.numeric import clamp
from fleetlens.functions.time import instant, seconds_between, time_bucket, to_micros
from fleetlens.schemas import READING_COLUMNS, REQUIRED_DEVICE_COLUMNS

# Physical bounds the readings source keeps: CPU percent 0..100, memory at least
# 64 MB, temperature at least 10 degrees Celsius.
CPU_RANGE = (0.0, 100.0)
MEMORY_FLOOR = 64.0
TEMPERATURE_FLOOR = 10.0

# Arrivals later than this are beyond the lateness the rollup policy accepts.
LATENESS_LIMIT_SECONDS = 3 * 24 * 3600


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Groups of readings identical in all seven columns that occur more than once.

    Grouping treats NULL as equal to NULL and normalises NaN, so NaN equals NaN;
    text is compared exactly.
    """
    return (
        readings.groupBy(*READING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def replayed_arrivals(arrivals: DataFrame) -> DataFrame:
    """Reading contents delivered more than once, with copies, batches and receipt span."""
    return (
        arrivals.groupBy(*READING_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("batch_id").alias("batches"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") > 1)
    )


def arrival_lag_summary(arrivals: DataFrame, limit_seconds: int = LATENESS_LIMIT_SECONDS) -> DataFrame:
    """Per batch: rows, timed rows, greatest lag and how many rows are too late or ahead of receipt."""
    lag = seconds_between("received_at", "time")
    return (
        arrivals.withColumn("_lag", lag)
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("time").alias("timed_rows"),
            F.max("_lag").alias("max_lag_seconds"),
            F.count_if(F.col("_lag") > F.lit(float(limit_seconds))).alias("late_rows"),
            F.count_if(F.col("_lag") < F.lit(0.0)).alias("ahead_rows"),
        )
    )


def out_of_range_readings(readings: DataFrame) -> DataFrame:
    """Readings that break a physical bound, with ``problems`` naming the broken columns.

    Bounds are inclusive; NaN in any of the three measures counts as out of range.
    """
    lo, hi = CPU_RANGE
    cpu, mem, temp = F.col("cpu_usage"), F.col("memory_usage"), F.col("temperature")
    problems = F.array_compact(
        F.array(
            F.when(F.isnan(cpu) | (cpu < lo) | (cpu > hi), F.lit("cpu_usage")),
            F.when(F.isnan(mem) | (mem < MEMORY_FLOOR), F.lit("memory_usage")),
            F.when(F.isnan(temp) | (temp < TEMPERATURE_FLOOR), F.lit("temperature")),
        )
    )
    return readings.withColumn("problems", problems).where(F.size("problems") > 0)


def clamp_readings(readings: DataFrame) -> DataFrame:
    """Readings with each measure held within its physical bounds; NaN and NULL unchanged."""
    lo, hi = CPU_RANGE
    return readings.select(
        "time",
        "device_id",
        clamp("cpu_usage", lo, hi).alias("cpu_usage"),
        clamp("memory_usage", MEMORY_FLOOR).alias("memory_usage"),
        clamp("temperature", TEMPERATURE_FLOOR).alias("temperature"),
        "error_code",
        "status",
    )


def readings_after(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Readings stamped after ``as_of`` (clocks running ahead), with how far ahead in seconds."""
    return readings.where(F.col("time") > instant(as_of)).withColumn(
        "ahead_seconds",
        (F.unix_micros("time") - F.lit(to_micros(as_of))).cast("double") / F.lit(1e6),
    )


def late_rows_before(rows: DataFrame, window_start: datetime) -> DataFrame:
    """Rows whose hour bucket starts before ``window_start``, with that bucket."""
    return rows.withColumn("bucket", time_bucket("time")).where(F.col("bucket") < instant(window_start))


def shared_device_names(devices: DataFrame) -> DataFrame:
    """Names carried by more than one registered device, with the ids in ascending order.

    Holders are counted first, a partial aggregate; only the registry rows of
    names with at least two holders are then collected, so the many unique
    names build no lists. The id list is the report itself and is as long as
    the number of devices sharing the name.
    """
    shared = devices.groupBy("device_name").agg(F.count(F.lit(1)).alias("devices")).where(F.col("devices") > 1)
    holders = devices.join(shared.select("device_name"), "device_name", "left_semi")
    ids = holders.groupBy("device_name").agg(F.sort_array(F.collect_list("device_id")).alias("device_ids"))
    return shared.join(ids, "device_name", "inner").select("device_name", "devices", "device_ids")


def readings_before_install(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices that reported before their recorded install time.

    Each device's first reading time, a grouped minimum, finds these devices; only
    their early readings are then joined and counted.
    """
    first = readings.groupBy("device_id").agg(F.min("time").alias("first_time"))
    found = (
        devices.select("device_id", "device_name", "installed_at")
        .join(first, "device_id")
        .where(F.col("first_time") < F.col("installed_at"))
    )
    early = readings.select("device_id", "time").join(found, "device_id").where(F.col("time") < F.col("installed_at"))
    return early.groupBy("device_id", "device_name", "installed_at").agg(
        F.count(F.lit(1)).alias("early_readings"), F.min("time").alias("first_time")
    )


def repeated_signups(signups: DataFrame) -> DataFrame:
    """Registration contents sent more than once, with the first and last request ids."""
    return (
        signups.groupBy(*REQUIRED_DEVICE_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("request_id").alias("first_request_id"),
            F.max("request_id").alias("last_request_id"),
        )
        .where(F.col("requests") > 1)
    )


def device_labels(devices: DataFrame) -> DataFrame:
    """Each device's standard label and whether its stored name equals it exactly."""
    label = device_label("device_id")
    return devices.select(
        "device_id", label.alias("label"), (F.col("device_name") == label).alias("name_matches")
    )
