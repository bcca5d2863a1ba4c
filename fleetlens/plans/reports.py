"""Fleet-health reports over readings, the registry and the hourly rollup.

Every report takes its report instant ``as_of`` explicitly; nothing reads the
wall clock. Reports that group readings by device name, site or type first
aggregate per ``device_id`` (partial aggregation collapses a hot device inside
each scan task), then join that one-row-per-device table to the registry and
regroup, so the join never sees raw readings.

Each ``*_from_tables`` function runs a report over a folder of source tables.
The ``*_SQL`` constants state the same results in plain SQL over those tables
(with the default parameters), as an independent statement of what the
report returns. They test for NaN by its text form, which an engine cannot
fold away using file statistics that leave NaN out.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numeric import is_error, round_numeric, safe_percent
from fleetlens.functions.time import lookback_cutoff, time_bucket, to_micros, utc_date, utc_day
from fleetlens.operators.aggregates import device_totals, hourly_rollup, regroup_totals
from fleetlens.operators.filters import (
    readings_for_buckets_since,
    time_between,
    trailing_buckets,
    trailing_readings,
)
from fleetlens.operators.joins import devices_named, join_devices
from fleetlens.plans.defaults import DAY, DEFAULT_WATCHLIST, HOUR, REPORT_AS_OF, WEEK
from fleetlens.schemas import READING_COLUMNS, ROLLUP_COLUMNS
from fleetlens.sources.inputs import TableSet

# ---------------------------------------------------------------------------
# Newest readings of one device
# ---------------------------------------------------------------------------


def recent_readings(
    readings: DataFrame,
    devices: DataFrame,
    as_of: datetime,
    name: str = "device-001",
    lookback: timedelta = HOUR,
    k: int = 10,
) -> DataFrame:
    """The ``k`` newest readings of the devices called ``name`` within the look-back.

    Ties on time are broken by the measures and status, so repeated readings
    may fill several places.
    """
    named = devices_named(devices, name).select("device_id", "device_name")
    rows = trailing_readings(readings, as_of, lookback).join(named, "device_id", "inner")
    return rows.orderBy(
        F.col("time").desc(), "cpu_usage", "memory_usage", "temperature", "status"
    ).limit(k).select("time", "device_name", "cpu_usage", "memory_usage", "temperature", "status")


def recent_readings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return recent_readings(t.readings(), t.devices(), REPORT_AS_OF)


RECENT_READINGS_SQL = """
SELECT r.time, d.device_name, r.cpu_usage, r.memory_usage, r.temperature, r.status
FROM telemetry_readings r JOIN device_registry d ON r.device_id = d.device_id
WHERE d.device_name = 'device-001' AND r.time >= TIMESTAMPTZ '2026-03-02 11:30:00+00'
ORDER BY r.time DESC, r.cpu_usage, r.memory_usage, r.temperature, r.status
LIMIT 10
"""

# ---------------------------------------------------------------------------
# Hottest devices
# ---------------------------------------------------------------------------


def named_totals(
    readings: DataFrame, devices: DataFrame, as_of: datetime, lookback: timedelta, *attrs: str
) -> DataFrame:
    """Per-device totals of the look-back (see ``device_totals``) with registry attributes added."""
    totals = device_totals(trailing_readings(readings, as_of, lookback))
    return join_devices(totals, devices, *attrs)


def hottest_devices(
    readings: DataFrame, devices: DataFrame, as_of: datetime, lookback: timedelta = DAY, k: int = 5
) -> DataFrame:
    """The ``k`` device names with the highest peak temperature, unrounded.

    Devices sharing a name form one group; NaN ranks above every number.
    """
    named = named_totals(readings, devices, as_of, lookback, "device_name")
    return (
        named.groupBy("device_name")
        .agg(F.max("max_temp").alias("max_temp"))
        .orderBy(F.col("max_temp").desc(), "device_name")
        .limit(k)
    )


def hottest_devices_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return hottest_devices(t.readings(), t.devices(), REPORT_AS_OF)


HOTTEST_DEVICES_SQL = """
SELECT d.device_name, max(r.temperature) AS max_temp
FROM telemetry_readings r JOIN device_registry d ON r.device_id = d.device_id
WHERE r.time >= TIMESTAMPTZ '2026-03-01 12:30:00+00'
GROUP BY d.device_name
ORDER BY max_temp DESC, d.device_name
LIMIT 5
"""


def hottest_devices_with_location(
    readings: DataFrame, devices: DataFrame, as_of: datetime, lookback: timedelta = DAY, k: int = 5
) -> DataFrame:
    """The ``k`` hottest (name, site) groups, ranked on the peak rounded to 2 places."""
    named = named_totals(readings, devices, as_of, lookback, "device_name", "location")
    return hottest_from_totals(named, k)


def hottest_from_totals(named: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` (name, site) groups by rounded peak, from per-device totals joined to the registry."""
    return (
        named.groupBy("device_name", "location")
        .agg(round_numeric(F.max("max_temp")).alias("max_temp"))
        .orderBy(F.col("max_temp").desc(), "device_name", "location")
        .limit(k)
    )


def hottest_devices_with_location_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return hottest_devices_with_location(t.readings(), t.devices(), REPORT_AS_OF)


HOTTEST_DEVICES_WITH_LOCATION_SQL = """
WITH g AS (
  SELECT d.device_name, d.location, max(r.temperature) AS peak
  FROM telemetry_readings r JOIN device_registry d ON r.device_id = d.device_id
  WHERE r.time >= TIMESTAMPTZ '2026-03-01 12:30:00+00'
  GROUP BY d.device_name, d.location)
SELECT device_name, location,
       CASE WHEN (lower(CAST(peak AS VARCHAR)) = 'nan') THEN peak
            ELSE CAST(round(TRY_CAST(printf('%.15g', peak) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS max_temp
FROM g
ORDER BY max_temp DESC, device_name, location
LIMIT 5
"""

# ---------------------------------------------------------------------------
# Error rates
# ---------------------------------------------------------------------------


def error_rates(
    readings: DataFrame, devices: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Errors, readings and error percentage per device name, worst first.

    Names without errors are listed with 0.00; the percentage is exact to two
    places and NULL only for an empty group.
    """
    return error_rates_from_totals(named_totals(readings, devices, as_of, lookback, "device_name"))


def error_rates_from_totals(named: DataFrame) -> DataFrame:
    """Error rates per name, worst first, from per-device totals joined to the registry."""
    per_name = named.groupBy("device_name").agg(
        F.sum("errors").alias("errors"), F.sum("readings").alias("total")
    )
    return per_name.select(
        "device_name", "errors", "total", safe_percent("errors", "total").alias("error_rate_pct")
    ).orderBy(F.col("error_rate_pct").desc_nulls_last(), "device_name")


def error_rates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return error_rates(t.readings(), t.devices(), REPORT_AS_OF)


def top_error_rates(
    readings: DataFrame, devices: DataFrame, as_of: datetime, lookback: timedelta = DAY, k: int = 10
) -> DataFrame:
    """The first ``k`` rows of :func:`error_rates`."""
    return error_rates(readings, devices, as_of, lookback).limit(k)


def top_error_rates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return top_error_rates(t.readings(), t.devices(), REPORT_AS_OF)


ERROR_RATES_SQL = """
WITH g AS (
  SELECT d.device_name,
         count(*) FILTER (WHERE r.error_code IS NOT NULL AND r.error_code <> 0) AS errors,
         count(*) AS total
  FROM telemetry_readings r JOIN device_registry d ON r.device_id = d.device_id
  WHERE r.time >= TIMESTAMPTZ '2026-03-01 12:30:00+00'
  GROUP BY d.device_name)
SELECT device_name, CAST(errors AS BIGINT) AS errors, CAST(total AS BIGINT) AS total,
       ((20000 * errors + total) // (2 * nullif(total, 0))) / 100 AS error_rate_pct
FROM g
ORDER BY error_rate_pct DESC NULLS LAST, device_name
"""

TOP_ERROR_RATES_SQL = ERROR_RATES_SQL.rstrip() + "\nLIMIT 10\n"

# ---------------------------------------------------------------------------
# Rollup-based reports
# ---------------------------------------------------------------------------


def recent_rollup(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """The hourly rollup of the hours starting at or after ``cutoff``, built from raw readings.

    Only readings of those hours are scanned; the result equals filtering a full
    rollup on ``bucket >= cutoff``.
    """
    return hourly_rollup(readings_for_buckets_since(readings, cutoff))


def hourly_stats(
    rollup: DataFrame, devices: DataFrame, as_of: datetime, lookback: timedelta = DAY, k: int = 10
) -> DataFrame:
    """The newest ``k`` rollup rows with device names: newest hour first, then name."""
    rows = join_devices(trailing_buckets(rollup, as_of, lookback), devices, "device_name")
    cols = [
        "bucket",
        "device_name",
        "avg_cpu_usage",
        "max_cpu_usage",
        "avg_memory_usage",
        "avg_temperature",
        "error_count",
        "sample_count",
    ]
    return rows.select(*cols).orderBy(F.col("bucket").desc(), *cols[1:]).limit(k)


def hourly_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    h = recent_rollup(t.readings(), lookback_cutoff(REPORT_AS_OF, DAY))
    return hourly_stats(h, t.devices(), REPORT_AS_OF)


# The hourly rollup of all readings, as a CTE shared by the rollup-based statements.
_ROLLUP_CTE = """
h AS (
  SELECT to_timestamp(floor(epoch_us(time) / 3600000000) * 3600) AS bucket, device_id,
         avg(cpu_usage) AS avg_cpu_usage, max(cpu_usage) AS max_cpu_usage,
         avg(memory_usage) AS avg_memory_usage, avg(temperature) AS avg_temperature,
         max(temperature) AS max_temperature, CAST(count(*) AS BIGINT) AS sample_count,
         CAST(count(*) FILTER (WHERE error_code IS NOT NULL AND error_code <> 0) AS BIGINT) AS error_count
  FROM telemetry_readings
  GROUP BY 1, 2)
"""

HOURLY_STATS_SQL = (
    "WITH"
    + _ROLLUP_CTE
    + """
SELECT h.bucket, d.device_name, h.avg_cpu_usage, h.max_cpu_usage, h.avg_memory_usage,
       h.avg_temperature, h.error_count, h.sample_count
FROM h JOIN device_registry d ON h.device_id = d.device_id
WHERE h.bucket >= TIMESTAMPTZ '2026-03-01 12:30:00+00'
ORDER BY h.bucket DESC, d.device_name, h.avg_cpu_usage, h.max_cpu_usage, h.avg_memory_usage,
         h.avg_temperature, h.error_count, h.sample_count
LIMIT 10
"""
)


def fleet_cpu_raw(readings: DataFrame, as_of: datetime, lookback: timedelta = WEEK) -> DataFrame:
    """Mean CPU per UTC hour over every reading of the look-back, oldest hour first.

    Every reading weighs equally; the first hour holds only readings from the cutoff on.
    """
    return (
        trailing_readings(readings, as_of, lookback)
        .groupBy(time_bucket("time").alias("bucket"))
        .agg(F.avg("cpu_usage").alias("avg_cpu"))
        .orderBy("bucket")
    )


def fleet_cpu_raw_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet_cpu_raw(TableSet(spark, tables_dir).readings(), REPORT_AS_OF)


FLEET_CPU_RAW_SQL = """
SELECT to_timestamp(floor(epoch_us(time) / 3600000000) * 3600) AS bucket, avg(cpu_usage) AS avg_cpu
FROM telemetry_readings
WHERE time >= TIMESTAMPTZ '2026-02-23 12:30:00+00'
GROUP BY 1
ORDER BY 1
"""


def fleet_cpu_rollup(rollup: DataFrame, as_of: datetime, lookback: timedelta = WEEK) -> DataFrame:
    """Mean of the per-device hourly CPU means per hour, each device weighing equally."""
    return (
        trailing_buckets(rollup, as_of, lookback)
        .groupBy("bucket")
        .agg(F.avg("avg_cpu_usage").alias("avg_cpu"))
        .orderBy("bucket")
    )


def fleet_cpu_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = recent_rollup(TableSet(spark, tables_dir).readings(), lookback_cutoff(REPORT_AS_OF, WEEK))
    return fleet_cpu_rollup(h, REPORT_AS_OF)


FLEET_CPU_ROLLUP_SQL = (
    "WITH"
    + _ROLLUP_CTE
    + """
SELECT bucket, avg(avg_cpu_usage) AS avg_cpu
FROM h
WHERE bucket >= TIMESTAMPTZ '2026-02-23 12:30:00+00'
GROUP BY bucket
ORDER BY bucket
"""
)


def fleet_temperature_rollup(rollup: DataFrame, as_of: datetime, lookback: timedelta = WEEK) -> DataFrame:
    """Per hour: mean of device mean temperatures, the fleet peak and the number of devices."""
    return (
        trailing_buckets(rollup, as_of, lookback)
        .groupBy("bucket")
        .agg(
            F.avg("avg_temperature").alias("avg_temp"),
            F.max("max_temperature").alias("max_temp"),
            F.count(F.lit(1)).alias("devices"),
        )
        .orderBy("bucket")
    )


def fleet_temperature_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = recent_rollup(TableSet(spark, tables_dir).readings(), lookback_cutoff(REPORT_AS_OF, WEEK))
    return fleet_temperature_rollup(h, REPORT_AS_OF)


FLEET_TEMPERATURE_ROLLUP_SQL = (
    "WITH"
    + _ROLLUP_CTE
    + """
SELECT bucket, avg(avg_temperature) AS avg_temp, max(max_temperature) AS max_temp,
       CAST(count(*) AS BIGINT) AS devices
FROM h
WHERE bucket >= TIMESTAMPTZ '2026-02-23 12:30:00+00'
GROUP BY bucket
ORDER BY bucket
"""
)


def hourly_error_rate_trend(rollup: DataFrame, as_of: datetime, lookback: timedelta = WEEK) -> DataFrame:
    """Fleet error percentage per hour from the rollup, oldest first."""
    per_hour = (
        trailing_buckets(rollup, as_of, lookback)
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("devices"),
            F.sum("sample_count").alias("samples"),
            F.sum("error_count").alias("errors"),
        )
    )
    return per_hour.select(
        "bucket", "devices", "samples", "errors", safe_percent("errors", "samples").alias("error_rate_pct")
    ).orderBy("bucket")


def hourly_error_rate_trend_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = recent_rollup(TableSet(spark, tables_dir).readings(), lookback_cutoff(REPORT_AS_OF, WEEK))
    return hourly_error_rate_trend(h, REPORT_AS_OF)


HOURLY_ERROR_RATE_TREND_SQL = (
    "WITH"
    + _ROLLUP_CTE
    + """
, g AS (
  SELECT bucket, count(*) AS devices, sum(sample_count) AS samples, sum(error_count) AS errors
  FROM h WHERE bucket >= TIMESTAMPTZ '2026-02-23 12:30:00+00' GROUP BY bucket)
SELECT bucket, CAST(devices AS BIGINT) AS devices, CAST(samples AS BIGINT) AS samples,
       CAST(errors AS BIGINT) AS errors,
       ((20000 * errors + samples) // (2 * nullif(samples, 0))) / 100 AS error_rate_pct
FROM g
ORDER BY bucket
"""
)


def watchlist_names(watchlists: DataFrame, list_name: str = DEFAULT_WATCHLIST) -> DataFrame:
    """Distinct device names on one watchlist, as typed."""
    return watchlists.where(F.col("list_name") == F.lit(list_name)).select("device_name").distinct()


def watchlist_hourly_cpu(
    rollup: DataFrame,
    devices: DataFrame,
    names: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Rounded hourly CPU and error counts of the listed devices, newest hour first, no limit.

    ``names`` is a one-column DataFrame of device names, matched exactly.
    """
    watched = devices.join(names, "device_name", "left_semi").select("device_id", "device_name")
    rows = trailing_buckets(rollup, as_of, lookback).join(watched, "device_id", "inner")
    return rows.select(
        "bucket",
        "device_name",
        round_numeric("avg_cpu_usage").alias("avg_cpu"),
        round_numeric("max_cpu_usage").alias("max_cpu"),
        "error_count",
    ).orderBy(F.col("bucket").desc(), "device_name")


def watchlist_hourly_cpu_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    lookback = timedelta(hours=3)
    h = recent_rollup(t.readings(), lookback_cutoff(REPORT_AS_OF, lookback))
    return watchlist_hourly_cpu(h, t.devices(), watchlist_names(t.watchlists()), REPORT_AS_OF, lookback)


WATCHLIST_HOURLY_CPU_SQL = (
    "WITH"
    + _ROLLUP_CTE
    + """
, w AS (SELECT DISTINCT device_name FROM watchlists WHERE list_name = 'default')
SELECT h.bucket, d.device_name,
       CASE WHEN (lower(CAST(h.avg_cpu_usage AS VARCHAR)) = 'nan') THEN h.avg_cpu_usage
            ELSE CAST(round(TRY_CAST(printf('%.15g', h.avg_cpu_usage) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS avg_cpu,
       CASE WHEN (lower(CAST(h.max_cpu_usage AS VARCHAR)) = 'nan') THEN h.max_cpu_usage
            ELSE CAST(round(TRY_CAST(printf('%.15g', h.max_cpu_usage) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS max_cpu,
       h.error_count
FROM h JOIN device_registry d ON h.device_id = d.device_id
       JOIN w ON d.device_name = w.device_name
WHERE h.bucket >= TIMESTAMPTZ '2026-03-02 09:30:00+00'
ORDER BY h.bucket DESC, d.device_name
"""
)


def device_hourly_trend(
    rollup: DataFrame, devices: DataFrame, name: str, as_of: datetime, lookback: timedelta = WEEK
) -> DataFrame:
    """All nine rollup columns of the devices called ``name``, oldest hour first."""
    ids = devices_named(devices, name).select("device_id")
    return (
        trailing_buckets(rollup, as_of, lookback)
        .join(ids, "device_id", "left_semi")
        .select(*ROLLUP_COLUMNS)
        .orderBy("bucket", "device_id")
    )


def device_hourly_trend_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    ids = devices_named(t.devices(), "device-001").select("device_id")
    # Only the named devices' readings feed the rollup.
    readings = t.readings().join(ids, "device_id", "left_semi")
    h = recent_rollup(readings, lookback_cutoff(REPORT_AS_OF, WEEK))
    return device_hourly_trend(h, t.devices(), "device-001", REPORT_AS_OF)


DEVICE_HOURLY_TREND_SQL = (
    "WITH"
    + _ROLLUP_CTE
    + """
SELECT h.*
FROM h
WHERE h.device_id IN (SELECT device_id FROM device_registry WHERE device_name = 'device-001')
  AND h.bucket >= TIMESTAMPTZ '2026-02-23 12:30:00+00'
ORDER BY h.bucket, h.device_id
"""
)

# ---------------------------------------------------------------------------
# Fleet summary and per-group health
# ---------------------------------------------------------------------------


def fleet_summary(
    readings: DataFrame, devices: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Exactly one row: reporting devices, readings, rounded mean CPU and temperature, errors.

    Silent devices do not count. With no readings the row is ``(0, 0, NULL, NULL, NULL)``.
    """
    return summary_from_totals(named_totals(readings, devices, as_of, lookback))


def summary_from_totals(named: DataFrame) -> DataFrame:
    """The one-row fleet summary from per-device totals joined to the registry."""
    return named.agg(
        F.count(F.lit(1)).alias("total_devices"),
        F.coalesce(F.sum("readings"), F.lit(0).cast("long")).alias("total_readings"),
        round_numeric(F.sum("cpu_sum") / F.sum("cpu_n")).alias("avg_cpu"),
        round_numeric(F.sum("temp_sum") / F.sum("temp_n")).alias("avg_temp"),
        F.sum("errors").alias("total_errors"),
    )


def fleet_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return fleet_summary(t.readings(), t.devices(), REPORT_AS_OF)


FLEET_SUMMARY_SQL = """
WITH r AS (
  SELECT r.* FROM telemetry_readings r JOIN device_registry d ON r.device_id = d.device_id
  WHERE r.time >= TIMESTAMPTZ '2026-03-01 12:30:00+00'),
a AS (
  SELECT count(DISTINCT device_id) AS total_devices, count(*) AS total_readings,
         avg(cpu_usage) AS c, avg(temperature) AS t,
         sum(CASE WHEN error_code IS NOT NULL AND error_code <> 0 THEN 1 ELSE 0 END) AS total_errors
  FROM r)
SELECT CAST(total_devices AS BIGINT) AS total_devices, CAST(total_readings AS BIGINT) AS total_readings,
       CASE WHEN (lower(CAST(c AS VARCHAR)) = 'nan') THEN c ELSE CAST(round(TRY_CAST(printf('%.15g', c) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS avg_cpu,
       CASE WHEN (lower(CAST(t AS VARCHAR)) = 'nan') THEN t ELSE CAST(round(TRY_CAST(printf('%.15g', t) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS avg_temp,
       CAST(total_errors AS BIGINT) AS total_errors
FROM a
"""


def _health_by(readings: DataFrame, devices: DataFrame, as_of: datetime, lookback: timedelta, key: str) -> DataFrame:
    named = named_totals(readings, devices, as_of, lookback, key)
    return regroup_totals(named, [key])


def location_health_summary(
    readings: DataFrame, devices: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Per site: reporting devices, readings, rounded mean CPU and temperature, errors, error rate."""
    g = _health_by(readings, devices, as_of, lookback, "location")
    return g.select(
        "location",
        "devices",
        "readings",
        round_numeric("avg_cpu").alias("avg_cpu"),
        round_numeric("avg_temp").alias("avg_temp"),
        "errors",
        safe_percent("errors", "readings").alias("error_rate_pct"),
    ).orderBy("location")


def location_health_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return location_health_summary(t.readings(), t.devices(), REPORT_AS_OF)


LOCATION_HEALTH_SUMMARY_SQL = """
WITH g AS (
  SELECT d.location, count(DISTINCT r.device_id) AS devices, count(*) AS readings,
         avg(r.cpu_usage) AS c, avg(r.temperature) AS t,
         count(*) FILTER (WHERE r.error_code IS NOT NULL AND r.error_code <> 0) AS errors
  FROM telemetry_readings r JOIN device_registry d ON r.device_id = d.device_id
  WHERE r.time >= TIMESTAMPTZ '2026-03-01 12:30:00+00'
  GROUP BY d.location)
SELECT location, CAST(devices AS BIGINT) AS devices, CAST(readings AS BIGINT) AS readings,
       CASE WHEN (lower(CAST(c AS VARCHAR)) = 'nan') THEN c ELSE CAST(round(TRY_CAST(printf('%.15g', c) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS avg_cpu,
       CASE WHEN (lower(CAST(t AS VARCHAR)) = 'nan') THEN t ELSE CAST(round(TRY_CAST(printf('%.15g', t) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS avg_temp,
       CAST(errors AS BIGINT) AS errors,
       ((20000 * errors + readings) // (2 * nullif(readings, 0))) / 100 AS error_rate_pct
FROM g
ORDER BY location
"""


def device_type_error_rates(
    readings: DataFrame, devices: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Per device type as stored: reporting devices, readings, errors and error percentage."""
    g = _health_by(readings, devices, as_of, lookback, "device_type")
    return g.select(
        "device_type", "devices", "readings", "errors", safe_percent("errors", "readings").alias("error_rate_pct")
    ).orderBy("device_type")


def device_type_error_rates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return device_type_error_rates(t.readings(), t.devices(), REPORT_AS_OF)


DEVICE_TYPE_ERROR_RATES_SQL = """
WITH g AS (
  SELECT d.device_type, count(DISTINCT r.device_id) AS devices, count(*) AS readings,
         count(*) FILTER (WHERE r.error_code IS NOT NULL AND r.error_code <> 0) AS errors
  FROM telemetry_readings r JOIN device_registry d ON r.device_id = d.device_id
  WHERE r.time >= TIMESTAMPTZ '2026-03-01 12:30:00+00'
  GROUP BY d.device_type)
SELECT device_type, CAST(devices AS BIGINT) AS devices, CAST(readings AS BIGINT) AS readings,
       CAST(errors AS BIGINT) AS errors,
       ((20000 * errors + readings) // (2 * nullif(readings, 0))) / 100 AS error_rate_pct
FROM g
ORDER BY device_type
"""


def device_health_scorecard(
    readings: DataFrame, devices: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Per reporting device (shared names stay apart): readings, errors, rate, mean CPU, peak, last time."""
    named = named_totals(readings, devices, as_of, lookback, "device_name", "location")
    return named.select(
        "device_id",
        "device_name",
        "location",
        "readings",
        "errors",
        safe_percent("errors", "readings").alias("error_rate_pct"),
        (F.col("cpu_sum") / F.col("cpu_n")).alias("avg_cpu"),
        "max_temp",
        F.col("last_time"),
    ).orderBy("device_id")


def device_health_scorecard_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return device_health_scorecard(t.readings(), t.devices(), REPORT_AS_OF)


DEVICE_HEALTH_SCORECARD_SQL = """
WITH g AS (
  SELECT r.device_id, count(*) AS readings,
         count(*) FILTER (WHERE r.error_code IS NOT NULL AND r.error_code <> 0) AS errors,
         avg(r.cpu_usage) AS avg_cpu, max(r.temperature) AS max_temp, max(r.time) AS last_time
  FROM telemetry_readings r
  WHERE r.time >= TIMESTAMPTZ '2026-03-01 12:30:00+00'
  GROUP BY r.device_id)
SELECT g.device_id, d.device_name, d.location, CAST(g.readings AS BIGINT) AS readings,
       CAST(g.errors AS BIGINT) AS errors,
       ((20000 * g.errors + g.readings) // (2 * nullif(g.readings, 0))) / 100 AS error_rate_pct,
       g.avg_cpu, g.max_temp, g.last_time
FROM g JOIN device_registry d ON g.device_id = d.device_id
ORDER BY g.device_id
"""


def multi_window_error_rates(
    readings: DataFrame,
    devices: DataFrame,
    as_of: datetime,
    windows: tuple[tuple[str, timedelta], ...] = (("1h", HOUR), ("24h", DAY), ("7d", WEEK)),
) -> DataFrame:
    """Error percentages per device name over several trailing windows in one pass.

    The widest window is scanned once; each reading is counted into every window
    it falls in by conditional counts, so the table is read and shuffled once
    whatever the number of windows.
    """
    widest = max(w for _, w in windows)
    recent = trailing_readings(readings, as_of, widest)
    aggs = []
    for label, span in windows:
        inside = F.col("time") >= F.timestamp_micros(
            F.lit(to_micros(lookback_cutoff(as_of, span)))
        )
        aggs.append(F.count_if(inside).alias(f"total_{label}"))
        aggs.append(F.count_if(inside & is_error("error_code")).alias(f"errors_{label}"))
    per_device = recent.groupBy("device_id").agg(*aggs)
    named = join_devices(per_device, devices, "device_name")
    per_name = named.groupBy("device_name").agg(
        *[F.sum(c).alias(c) for c in per_device.columns if c != "device_id"]
    )
    parts = [
        F.struct(
            F.lit(label).alias("window"),
            F.col(f"errors_{label}").alias("errors"),
            F.col(f"total_{label}").alias("total"),
        )
        for label, _ in windows
    ]
    long = per_name.select("device_name", F.explode(F.array(*parts)).alias("w")).select(
        F.col("w.window").alias("window"),
        "device_name",
        F.col("w.errors").alias("errors"),
        F.col("w.total").alias("total"),
    )
    return long.where(F.col("total") > 0).select(
        "window", "device_name", "errors", "total", safe_percent("errors", "total").alias("error_rate_pct")
    ).orderBy("window", "device_name")


def multi_window_error_rates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return multi_window_error_rates(t.readings(), t.devices(), REPORT_AS_OF)


MULTI_WINDOW_ERROR_RATES_SQL = """
WITH w("window", cutoff) AS (VALUES ('1h', TIMESTAMPTZ '2026-03-02 11:30:00+00'),
                                  ('24h', TIMESTAMPTZ '2026-03-01 12:30:00+00'),
                                  ('7d', TIMESTAMPTZ '2026-02-23 12:30:00+00')),
g AS (
  SELECT w."window", d.device_name,
         count(*) FILTER (WHERE r.error_code IS NOT NULL AND r.error_code <> 0) AS errors,
         count(*) AS total
  FROM w JOIN telemetry_readings r ON r.time >= w.cutoff
         JOIN device_registry d ON r.device_id = d.device_id
  GROUP BY w."window", d.device_name)
SELECT "window", device_name, CAST(errors AS BIGINT) AS errors, CAST(total AS BIGINT) AS total,
       ((20000 * errors + total) // (2 * nullif(total, 0))) / 100 AS error_rate_pct
FROM g
ORDER BY "window", device_name
"""

# ---------------------------------------------------------------------------
# Breakdowns of the last day's readings
# ---------------------------------------------------------------------------


def status_breakdown(readings: DataFrame, as_of: datetime, lookback: timedelta = DAY) -> DataFrame:
    """Readings and distinct devices per status text exactly as sent."""
    return (
        trailing_readings(readings, as_of, lookback)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("device_id").alias("devices"))
        .orderBy("status")
    )


def status_breakdown_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_breakdown(TableSet(spark, tables_dir).readings(), REPORT_AS_OF)


STATUS_BREAKDOWN_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS readings, CAST(count(DISTINCT device_id) AS BIGINT) AS devices
FROM telemetry_readings
WHERE time >= TIMESTAMPTZ '2026-03-01 12:30:00+00'
GROUP BY status
ORDER BY status
"""


def error_code_breakdown(readings: DataFrame, as_of: datetime, lookback: timedelta = DAY) -> DataFrame:
    """Readings and distinct devices per error code (NULL its own group), with whether it is an error."""
    return (
        trailing_readings(readings, as_of, lookback)
        .groupBy("error_code")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("device_id").alias("devices"))
        .select("error_code", "readings", "devices", is_error("error_code").alias("is_error"))
        .orderBy("error_code")
    )


def error_code_breakdown_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_code_breakdown(TableSet(spark, tables_dir).readings(), REPORT_AS_OF)


ERROR_CODE_BREAKDOWN_SQL = """
SELECT error_code, CAST(count(*) AS BIGINT) AS readings, CAST(count(DISTINCT device_id) AS BIGINT) AS devices,
       (error_code IS NOT NULL AND error_code <> 0) AS is_error
FROM telemetry_readings
WHERE time >= TIMESTAMPTZ '2026-03-01 12:30:00+00'
GROUP BY error_code
ORDER BY error_code NULLS FIRST
"""

# ---------------------------------------------------------------------------
# Device lookups
# ---------------------------------------------------------------------------


def find_device(devices: DataFrame, name: str) -> DataFrame:
    """All registry rows whose name equals ``name`` exactly, columns unchanged."""
    return devices_named(devices, name).orderBy("device_id")


def find_device_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_device(TableSet(spark, tables_dir).devices(), "device-002")


FIND_DEVICE_SQL = """
SELECT device_id, device_name, device_type, location, installed_at
FROM device_registry WHERE device_name = 'device-002' ORDER BY device_id
"""


def device_latest_reading(readings: DataFrame, devices: DataFrame, as_of: datetime) -> DataFrame:
    """Each device's distinct readings at its latest time at or before ``as_of``, with name and site.

    The latest time per device is a grouped maximum (partial aggregation, so a
    hot device costs nothing extra); the readings at that time are then found by
    an equi-join on ``(device_id, time)``, which spreads even a hot device's rows
    across tasks, instead of a window over each device's whole history. On the
    day-partitioned table only the days holding some device's latest reading
    (a handful of dates) are read for the second pass.
    """
    upto = readings.where(F.col("time") <= F.timestamp_micros(F.lit(to_micros(as_of))))
    latest = upto.groupBy("device_id").agg(F.max("time").alias("time"))
    if "day" in readings.columns:
        days = [r[0] for r in latest.select(utc_day("time").alias("d")).distinct().collect()]
        upto = upto.where(F.col("day").isin(days))
    rows = upto.join(latest, ["device_id", "time"], "left_semi").select(*READING_COLUMNS).distinct()
    return join_devices(rows, devices, "device_name", "location").select(
        *READING_COLUMNS, "device_name", "location"
    )


def device_latest_reading_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return device_latest_reading(t.readings(), t.devices(), REPORT_AS_OF)


DEVICE_LATEST_READING_SQL = """
WITH upto AS (SELECT * FROM telemetry_readings WHERE time <= TIMESTAMPTZ '2026-03-02 12:30:00+00'),
latest AS (SELECT device_id, max(time) AS time FROM upto GROUP BY device_id)
SELECT DISTINCT u.time, u.device_id, u.cpu_usage, u.memory_usage, u.temperature, u.error_code, u.status,
       d.device_name, d.location
FROM upto u JOIN latest l ON u.device_id = l.device_id AND u.time = l.time
            JOIN device_registry d ON u.device_id = d.device_id
"""


def silent_devices(readings: DataFrame, devices: DataFrame, as_of: datetime, lookback: timedelta = DAY) -> DataFrame:
    """Registered devices with no reading since ``as_of - lookback``, with their last reading time.

    A device has a reading in the window exactly when its latest reading is at or
    after the cutoff (the window has no upper bound), so one grouped maximum per
    device answers both questions.
    """
    cutoff = F.timestamp_micros(F.lit(to_micros(lookback_cutoff(as_of, lookback))))
    last = readings.groupBy("device_id").agg(F.max("time").alias("last_seen"))
    return (
        devices.select("device_id", "device_name", "location")
        .join(last, "device_id", "left")
        .where(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff))
        .orderBy("device_id")
    )


def silent_devices_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return silent_devices(t.readings(), t.devices(), REPORT_AS_OF)


SILENT_DEVICES_SQL = """
SELECT d.device_id, d.device_name, d.location,
       (SELECT max(r.time) FROM telemetry_readings r WHERE r.device_id = d.device_id) AS last_seen
FROM device_registry d
WHERE NOT EXISTS (SELECT 1 FROM telemetry_readings r
                  WHERE r.device_id = d.device_id AND r.time >= TIMESTAMPTZ '2026-03-01 12:30:00+00')
ORDER BY d.device_id
"""


def recent_problem_readings(
    readings: DataFrame,
    devices: DataFrame,
    as_of: datetime,
    lookback: timedelta = DAY,
    statuses: tuple[str, ...] = ("DEGRADED", "DOWN"),
) -> DataFrame:
    """Readings of the look-back whose status is exactly one of ``statuses``, newest first, with names.

    ``isin`` on the bare column is pushed into the scan; on a table written with
    :func:`fleetlens.sources.cluster_by_status_time` it skips row groups by status.
    """
    rows = trailing_readings(readings, as_of, lookback).where(F.col("status").isin(list(statuses)))
    return join_devices(rows, devices, "device_name").select(*READING_COLUMNS, "device_name").orderBy(
        F.col("time").desc(), "device_id"
    )


def recent_problem_readings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return recent_problem_readings(t.readings(), t.devices(), REPORT_AS_OF)


RECENT_PROBLEM_READINGS_SQL = """
SELECT r.time, r.device_id, r.cpu_usage, r.memory_usage, r.temperature, r.error_code, r.status, d.device_name
FROM telemetry_readings r JOIN device_registry d ON r.device_id = d.device_id
WHERE r.time >= TIMESTAMPTZ '2026-03-01 12:30:00+00' AND r.status IN ('DEGRADED', 'DOWN')
ORDER BY r.time DESC, r.device_id
"""


def trailing_readings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_readings(TableSet(spark, tables_dir).readings(), REPORT_AS_OF, DAY)


TRAILING_READINGS_SQL = """
SELECT * FROM telemetry_readings WHERE time >= TIMESTAMPTZ '2026-03-01 12:30:00+00'
"""


def trailing_rollup_buckets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_buckets(TableSet(spark, tables_dir).rollup_snapshot(), REPORT_AS_OF, WEEK)


TRAILING_ROLLUP_BUCKETS_SQL = """
SELECT * FROM rollup_snapshot WHERE bucket >= TIMESTAMPTZ '2026-02-23 12:30:00+00'
"""


# ---------------------------------------------------------------------------
# Uptime and per-site temperature
# ---------------------------------------------------------------------------

SLOT = timedelta(minutes=5)


def device_uptime(
    readings: DataFrame, devices: DataFrame, as_of: datetime, days: int = 7, slot: timedelta = SLOT
) -> DataFrame:
    """Per registered device and UTC day, the share of time slots holding at least one reading.

    The days are the ``days`` whole UTC days before the day of ``as_of``. Slots
    are counted per ``(device_id, day)`` as distinct slot starts; Spark removes
    repeated slots inside each scan task first, so a hot device sends at most
    one row per slot and task to the shuffle. Every registered device gets a row
    for every day, with 0 slots when it sent nothing (a generated day list per
    device, not a cross join). ``uptime_pct`` is rounded half up to 2 places.
    """
    end_day = datetime.combine(utc_date(as_of), datetime.min.time(), tzinfo=timezone.utc)
    start_day = end_day - timedelta(days=days)
    per_day = int(timedelta(days=1) / slot)
    window = time_between(readings, start_day, end_day)
    counted = window.groupBy("device_id", utc_day("time").alias("day")).agg(
        F.count_distinct(time_bucket("time", slot)).alias("reporting_slots")
    )
    grid = devices.select(
        "device_id",
        "device_name",
        F.explode(
            F.sequence(F.lit(start_day.date()), F.lit((end_day - timedelta(days=1)).date()))
        ).alias("day"),
    )
    slots = F.coalesce(F.col("reporting_slots"), F.lit(0)).cast("long")
    return (
        grid.join(counted, ["device_id", "day"], "left")
        .select(
            "day",
            "device_id",
            "device_name",
            slots.alias("reporting_slots"),
            safe_percent(slots, F.lit(per_day)).alias("uptime_pct"),
        )
        .orderBy("day", "device_id")
    )


def device_uptime_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return device_uptime(t.readings(), t.devices(), REPORT_AS_OF)


DEVICE_UPTIME_SQL = """
WITH s AS (
  SELECT device_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day,
         count(DISTINCT floor(epoch_us(time) / 300000000)) AS slots
  FROM telemetry_readings
  WHERE time >= TIMESTAMPTZ '2026-02-23 00:00:00+00' AND time < TIMESTAMPTZ '2026-03-02 00:00:00+00'
  GROUP BY 1, 2),
days AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2026-02-23', TIMESTAMP '2026-03-01', INTERVAL 1 DAY)) AS DATE) AS day),
g AS (SELECT d.device_id, d.device_name, days.day FROM device_registry d CROSS JOIN days)
SELECT g.day, g.device_id, g.device_name, CAST(coalesce(s.slots, 0) AS BIGINT) AS reporting_slots,
       ((20000 * coalesce(s.slots, 0) + 288) // (2 * 288)) / 100 AS uptime_pct
FROM g LEFT JOIN s ON g.device_id = s.device_id AND g.day = s.day
ORDER BY g.day, g.device_id
"""


def location_hourly_temperature(
    rollup: DataFrame, devices: DataFrame, as_of: datetime, lookback: timedelta = WEEK
) -> DataFrame:
    """Per site and hour of the trailing window: mean of device mean temperatures, site peak, devices.

    Each device weighs equally, as in the fleet-wide temperature rollup. The
    rollup rows meet the registry in a many-to-one join on ``device_id``.
    """
    sites = devices.select("device_id", "location")
    return (
        trailing_buckets(rollup, as_of, lookback)
        .join(sites, "device_id")
        .groupBy("location", "bucket")
        .agg(
            F.avg("avg_temperature").alias("avg_temp"),
            F.max("max_temperature").alias("max_temp"),
            F.count(F.lit(1)).alias("devices"),
        )
        .orderBy("location", "bucket")
    )


def location_hourly_temperature_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    h = recent_rollup(t.readings(), lookback_cutoff(REPORT_AS_OF, WEEK))
    return location_hourly_temperature(h, t.devices(), REPORT_AS_OF)


LOCATION_HOURLY_TEMPERATURE_SQL = (
    "WITH"
    + _ROLLUP_CTE
    + """
SELECT d.location, h.bucket, avg(h.avg_temperature) AS avg_temp, max(h.max_temperature) AS max_temp,
       CAST(count(*) AS BIGINT) AS devices
FROM h JOIN device_registry d ON h.device_id = d.device_id
WHERE h.bucket >= TIMESTAMPTZ '2026-02-23 12:30:00+00'
GROUP BY d.location, h.bucket
ORDER BY d.location, h.bucket
"""
)
