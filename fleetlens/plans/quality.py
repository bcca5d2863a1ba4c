"""Data-quality jobs over a folder of source tables, with reference SQL for each finding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.time import refresh_window
from fleetlens.operators import quality as Q
from fleetlens.operators.validation import batch_audit, null_violations, orphan_readings, valid_readings
from fleetlens.plans.defaults import REPORT_AS_OF
from fleetlens.schemas import ARRIVAL_COLUMNS
from fleetlens.sources.inputs import TableSet


def duplicate_readings_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_readings(TableSet(spark, tables_dir).readings())


DUPLICATE_READINGS_REPORT_SQL = """
SELECT time, device_id, cpu_usage, memory_usage, temperature, error_code, status,
       CAST(count(*) AS BIGINT) AS copies
FROM telemetry_readings
GROUP BY ALL
HAVING count(*) > 1
"""


def readings_after_as_of_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.readings_after(TableSet(spark, tables_dir).readings(), REPORT_AS_OF)


READINGS_AFTER_AS_OF_SQL = """
SELECT *, (epoch_us(time) - epoch_us(TIMESTAMPTZ '2026-03-02 12:30:00+00')) / 1e6 AS ahead_seconds
FROM telemetry_readings
WHERE time > TIMESTAMPTZ '2026-03-02 12:30:00+00'
"""


def replayed_arrivals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.replayed_arrivals(TableSet(spark, tables_dir).arrivals())


REPLAYED_ARRIVALS_SQL = """
SELECT time, device_id, cpu_usage, memory_usage, temperature, error_code, status,
       CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT batch_id) AS BIGINT) AS batches,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM reading_arrivals
GROUP BY time, device_id, cpu_usage, memory_usage, temperature, error_code, status
HAVING count(*) > 1
"""


def arrival_lag_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.arrival_lag_summary(TableSet(spark, tables_dir).arrivals())


ARRIVAL_LAG_SUMMARY_SQL = """
WITH a AS (SELECT batch_id, time, (epoch_us(received_at) - epoch_us(time)) / 1e6 AS lag FROM reading_arrivals)
SELECT batch_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(time) AS BIGINT) AS timed_rows,
       max(lag) AS max_lag_seconds,
       CAST(count(*) FILTER (WHERE lag > 259200) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS ahead_rows
FROM a GROUP BY batch_id
"""


def out_of_range_readings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.out_of_range_readings(TableSet(spark, tables_dir).readings())


OUT_OF_RANGE_READINGS_SQL = """
WITH p AS (
  SELECT *, list_filter([
           CASE WHEN (lower(CAST(cpu_usage AS VARCHAR)) = 'nan') OR cpu_usage < 0 OR cpu_usage > 100 THEN 'cpu_usage' END,
           CASE WHEN (lower(CAST(memory_usage AS VARCHAR)) = 'nan') OR memory_usage < 64 THEN 'memory_usage' END,
           CASE WHEN (lower(CAST(temperature AS VARCHAR)) = 'nan') OR temperature < 10 THEN 'temperature' END], lambda x: x IS NOT NULL) AS problems
  FROM telemetry_readings)
SELECT * FROM p WHERE len(problems) > 0
"""


def clamp_readings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.clamp_readings(TableSet(spark, tables_dir).readings())


CLAMP_READINGS_SQL = """
SELECT time, device_id,
       CASE WHEN (lower(CAST(cpu_usage AS VARCHAR)) = 'nan') THEN cpu_usage WHEN cpu_usage < 0 THEN 0.0
            WHEN cpu_usage > 100 THEN 100.0 ELSE cpu_usage END AS cpu_usage,
       CASE WHEN (lower(CAST(memory_usage AS VARCHAR)) = 'nan') THEN memory_usage WHEN memory_usage < 64 THEN 64.0 ELSE memory_usage END AS memory_usage,
       CASE WHEN (lower(CAST(temperature AS VARCHAR)) = 'nan') THEN temperature WHEN temperature < 10 THEN 10.0 ELSE temperature END AS temperature,
       error_code, status
FROM telemetry_readings
"""


def shared_device_names_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.shared_device_names(TableSet(spark, tables_dir).devices())


SHARED_DEVICE_NAMES_SQL = """
SELECT device_name, CAST(count(*) AS BIGINT) AS devices, list_sort(list(device_id)) AS device_ids
FROM device_registry GROUP BY device_name HAVING count(*) > 1
"""


def readings_before_install_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return Q.readings_before_install(t.readings(), t.devices())


READINGS_BEFORE_INSTALL_SQL = """
SELECT d.device_id, d.device_name, d.installed_at,
       CAST(count(*) FILTER (WHERE r.time < d.installed_at) AS BIGINT) AS early_readings,
       min(r.time) AS first_time
FROM telemetry_readings r JOIN device_registry d ON r.device_id = d.device_id
GROUP BY d.device_id, d.device_name, d.installed_at
HAVING count(*) FILTER (WHERE r.time < d.installed_at) > 0
"""


def repeated_signups_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.repeated_signups(TableSet(spark, tables_dir).signups())


REPEATED_SIGNUPS_SQL = """
SELECT device_name, device_type, location, installed_at, CAST(count(*) AS BIGINT) AS requests,
       min(request_id) AS first_request_id, max(request_id) AS last_request_id
FROM device_signups
GROUP BY device_name, device_type, location, installed_at
HAVING count(*) > 1
"""


def device_labels_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.device_labels(TableSet(spark, tables_dir).devices())


DEVICE_LABELS_SQL = """
SELECT device_id, printf('device-%03d', device_id) AS label,
       device_name = printf('device-%03d', device_id) AS name_matches
FROM device_registry
"""


def null_violations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_violations(TableSet(spark, tables_dir).arrivals())


NULL_VIOLATIONS_SQL = """
WITH v AS (
  SELECT *, list_filter([
           CASE WHEN time IS NULL THEN 'time' END, CASE WHEN device_id IS NULL THEN 'device_id' END,
           CASE WHEN cpu_usage IS NULL THEN 'cpu_usage' END, CASE WHEN memory_usage IS NULL THEN 'memory_usage' END,
           CASE WHEN temperature IS NULL THEN 'temperature' END, CASE WHEN status IS NULL THEN 'status' END],
           lambda x: x IS NOT NULL) AS violations
  FROM reading_arrivals)
SELECT * FROM v WHERE len(violations) > 0
"""


def orphan_readings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return orphan_readings(t.arrivals(), t.devices())


ORPHAN_READINGS_SQL = """
SELECT a.* FROM reading_arrivals a
WHERE a.device_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM device_registry d WHERE d.device_id = a.device_id)
"""


def batch_load_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return batch_audit(t.arrivals(), t.devices())


BATCH_LOAD_AUDIT_SQL = """
WITH f AS (
  SELECT a.*,
         (a.time IS NULL OR a.device_id IS NULL OR a.cpu_usage IS NULL OR a.memory_usage IS NULL
          OR a.temperature IS NULL OR a.status IS NULL) AS has_null,
         (a.device_id IS NOT NULL AND a.device_id NOT IN (SELECT device_id FROM device_registry)) AS orphan
  FROM reading_arrivals a),
c AS (
  SELECT batch_id, count(*) AS n FROM reading_arrivals
  GROUP BY batch_id, time, device_id, cpu_usage, memory_usage, temperature, error_code, status)
SELECT f.batch_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT has_null AND NOT orphan) AS BIGINT) AS valid_rows,
       CAST(count(*) FILTER (WHERE has_null) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE orphan) AS BIGINT) AS orphan_rows,
       CAST(count(*) - (SELECT count(*) FROM c WHERE c.batch_id = f.batch_id) AS BIGINT) AS repeated_rows
FROM f GROUP BY f.batch_id
"""


def late_rows_outside_window_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    start, _ = refresh_window(REPORT_AS_OF)
    valid = valid_readings(t.arrivals(), t.devices())
    return Q.late_rows_before(valid, start).select(*ARRIVAL_COLUMNS, F.col("bucket"))


LATE_ROWS_OUTSIDE_WINDOW_SQL = """
SELECT a.*, to_timestamp(floor(epoch_us(a.time) / 3600000000) * 3600) AS bucket
FROM reading_arrivals a
WHERE a.time IS NOT NULL AND a.device_id IS NOT NULL AND a.cpu_usage IS NOT NULL
  AND a.memory_usage IS NOT NULL AND a.temperature IS NOT NULL AND a.status IS NOT NULL
  AND a.device_id IN (SELECT device_id FROM device_registry)
  AND to_timestamp(floor(epoch_us(a.time) / 3600000000) * 3600) < TIMESTAMPTZ '2026-02-27 13:00:00+00'
"""

KEY_VIOLATIONS_SQL = """
WITH v AS (
  SELECT DISTINCT to_timestamp(floor(epoch_us(a.time) / 3600000000) * 3600) AS bucket, a.device_id
  FROM reading_arrivals a
  WHERE a.time IS NOT NULL AND a.device_id IS NOT NULL AND a.cpu_usage IS NOT NULL
    AND a.memory_usage IS NOT NULL AND a.temperature IS NOT NULL AND a.status IS NOT NULL
    AND a.device_id IN (SELECT device_id FROM device_registry)),
u AS (SELECT bucket, device_id FROM rollup_snapshot UNION ALL SELECT bucket, device_id FROM v)
SELECT bucket, device_id, CAST(count(*) AS BIGINT) AS occurrences
FROM u GROUP BY bucket, device_id HAVING count(*) > 1
"""
