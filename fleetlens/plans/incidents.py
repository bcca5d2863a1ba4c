"""Incident jobs over a folder of source tables, with the same questions stated in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import incidents as I
from fleetlens.sources.inputs import TableSet


def error_incidents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.error_incidents(TableSet(spark, tables_dir).readings())


ERROR_INCIDENTS_SQL = """
WITH t AS (
  SELECT device_id, time, count(*) FILTER (WHERE error_code <> 0) AS errors, list(error_code) FILTER (WHERE error_code <> 0) AS codes
  FROM telemetry_readings GROUP BY 1, 2),
r AS (
  SELECT *, count(*) FILTER (WHERE errors = 0) OVER (PARTITION BY device_id ORDER BY time) AS run,
         lead(time) OVER (PARTITION BY device_id ORDER BY time) AS next
  FROM t)
SELECT device_id, min(time) AS started_at, max(time) AS last_error_at, arg_max(coalesce(next, 'infinity'), time) AS recovered_at,
       CAST(sum(errors) AS BIGINT) AS error_readings, list_sort(list_distinct(flatten(list(codes)))) AS error_codes
FROM r WHERE errors > 0
GROUP BY device_id, run
"""
ERROR_INCIDENTS_SQL = f"SELECT * REPLACE (nullif(recovered_at, 'infinity') AS recovered_at) FROM ({ERROR_INCIDENTS_SQL})"


def temperature_spikes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.temperature_spikes(TableSet(spark, tables_dir).readings())


TEMPERATURE_SPIKES_SQL = """
WITH b AS (
  SELECT time, device_id, temperature, count(*) OVER w AS baseline_readings, avg(temperature) OVER w AS baseline_mean,
         stddev_samp(temperature) OVER w AS baseline_stddev, min(temperature) OVER w AS lo, max(temperature) OVER w AS hi
  FROM telemetry_readings WHERE isfinite(temperature)
  WINDOW w AS (PARTITION BY device_id ORDER BY epoch_us(time) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING))
SELECT time, device_id, temperature, baseline_readings, baseline_mean, baseline_stddev
FROM b WHERE baseline_readings >= 10 AND lo < hi AND temperature > baseline_mean + 3 * baseline_stddev
"""
