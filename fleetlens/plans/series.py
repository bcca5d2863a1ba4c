"""Series and sketch jobs over a folder of source tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import series as S
from fleetlens.operators import sketches as K
from fleetlens.plans.defaults import REPORT_AS_OF
from fleetlens.sources.inputs import TableSet

UTC = timezone.utc

# The span the catalog's gap report covers: the whole month of regular readings.
GAP_SPAN = (datetime(2026, 2, 1, tzinfo=UTC), datetime(2026, 3, 3, tzinfo=UTC))

# The day the catalog's grid job lays out, at five-minute steps.
GRID_DAY = (datetime(2026, 3, 1, tzinfo=UTC), datetime(2026, 3, 2, tzinfo=UTC))
GRID_STEP = timedelta(minutes=5)


def clamped_load_level_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.clamped_load_level(TableSet(spark, tables_dir).readings())


def floored_memory_level_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.floored_memory_level(TableSet(spark, tables_dir).readings())


def reporting_gaps_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.reporting_gaps(TableSet(spark, tables_dir).readings(), *GAP_SPAN)


REPORTING_GAPS_SQL = """
WITH t AS (
  SELECT DISTINCT device_id, time FROM telemetry_readings
  WHERE time >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND time < TIMESTAMPTZ '2026-03-03 00:00:00+00'),
p AS (SELECT device_id, lag(time) OVER (PARTITION BY device_id ORDER BY time) AS gap_start, time AS gap_end FROM t)
SELECT device_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 AS gap_minutes
FROM p
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 1800000000
"""


def time_grid_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.time_grid(TableSet(spark, tables_dir).devices(), *GRID_DAY, GRID_STEP)


TIME_GRID_SQL = """
SELECT d.device_id, g.time
FROM device_registry d,
     (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-01 00:00:00+00',
                                    TIMESTAMPTZ '2026-03-01 23:55:00+00', INTERVAL 5 MINUTE)) AS time) g
"""


def approx_reporting_devices_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_reporting_devices(TableSet(spark, tables_dir).readings())


def approx_temperature_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_temperature_quantiles(TableSet(spark, tables_dir).readings(), REPORT_AS_OF)


# The same levels stated as a recursive query, one step per reading in device order.
CLAMPED_LOAD_LEVEL_SQL = """
WITH RECURSIVE o AS (
  SELECT time, device_id, cpu_usage,
         CASE WHEN (lower(CAST(cpu_usage AS VARCHAR)) = 'nan') THEN 0.0 ELSE (cpu_usage - 50) / 10 END AS d,
         row_number() OVER (PARTITION BY device_id ORDER BY time, cpu_usage) AS rn
  FROM telemetry_readings),
s(time, device_id, cpu_usage, rn, level) AS (
  SELECT time, device_id, cpu_usage, rn, least(greatest(0.0 + d, 0.0), 100.0) FROM o WHERE rn = 1
  UNION ALL
  SELECT o.time, o.device_id, o.cpu_usage, o.rn, least(greatest(s.level + o.d, 0.0), 100.0)
  FROM s JOIN o ON o.device_id = s.device_id AND o.rn = s.rn + 1)
SELECT time, device_id, cpu_usage, level FROM s
"""

FLOORED_MEMORY_LEVEL_SQL = """
WITH RECURSIVE o AS (
  SELECT time, device_id, memory_usage,
         CASE WHEN (lower(CAST(memory_usage AS VARCHAR)) = 'nan') THEN 0.0 ELSE (memory_usage - 2048) / 100 END AS d,
         row_number() OVER (PARTITION BY device_id ORDER BY time, memory_usage) AS rn
  FROM telemetry_readings),
s(time, device_id, memory_usage, rn, level) AS (
  SELECT time, device_id, memory_usage, rn, greatest(64.0 + d, 64.0) FROM o WHERE rn = 1
  UNION ALL
  SELECT o.time, o.device_id, o.memory_usage, o.rn, greatest(s.level + o.d, 64.0)
  FROM s JOIN o ON o.device_id = s.device_id AND o.rn = s.rn + 1)
SELECT time, device_id, memory_usage, level FROM s
"""


def gap_filled_hourly_series_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return S.gap_filled_hourly_series(t.readings(), t.devices(), *GAP_SPAN)


GAP_FILLED_HOURLY_SERIES_SQL = """
WITH h AS (
  SELECT to_timestamp(floor(epoch_us(time) / 3600000000) * 3600) AS bucket, device_id, count(*) AS n,
         {'cpu': avg(cpu_usage), 'memory': avg(memory_usage), 'temperature': avg(temperature)} AS means
  FROM telemetry_readings
  WHERE time >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND time < TIMESTAMPTZ '2026-03-03 00:00:00+00'
  GROUP BY 1, 2),
g AS (
  SELECT device_id, unnest(generate_series(TIMESTAMPTZ '2026-02-01 00:00:00+00',
                                           TIMESTAMPTZ '2026-03-02 23:00:00+00', INTERVAL 1 HOUR)) AS bucket
  FROM device_registry),
f AS (
  SELECT g.device_id, g.bucket, coalesce(h.n, 0) AS sample_count,
         last_value(h.means IGNORE NULLS) OVER (PARTITION BY g.device_id ORDER BY g.bucket
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS means
  FROM g LEFT JOIN h ON g.device_id = h.device_id AND g.bucket = h.bucket)
SELECT device_id, bucket, sample_count, means.cpu AS avg_cpu_usage, means.memory AS avg_memory_usage,
       means.temperature AS avg_temperature
FROM f
"""
