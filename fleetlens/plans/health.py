"""Hardware-health jobs over a folder of source tables, with the same questions stated in SQL."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import health
from fleetlens.plans.defaults import REPORT_AS_OF
from fleetlens.sources.inputs import TableSet

# The 720 hours of regular readings that devices are compared over.
COMPARED = (datetime(2026, 2, 1, tzinfo=timezone.utc), datetime(2026, 3, 3, tzinfo=timezone.utc))


def memory_leaks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.memory_leaks(TableSet(spark, tables_dir).readings())


MEMORY_LEAKS_SQL = """
WITH f AS (
  SELECT device_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, min(memory_usage) AS floor
  FROM telemetry_readings WHERE isfinite(memory_usage) GROUP BY 1, 2),
b AS (SELECT *, coalesce(day - 1 = lag(day) OVER w AND floor > lag(floor) OVER w, false) AS rose FROM f WINDOW w AS (PARTITION BY device_id ORDER BY day)),
r AS (SELECT *, count(*) FILTER (WHERE NOT rose) OVER (PARTITION BY device_id ORDER BY day) AS run FROM b)
SELECT device_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days, arg_min(floor, day) AS first_floor, arg_max(floor, day) AS last_floor
FROM r GROUP BY device_id, run HAVING count(*) >= 5
"""


def heat_beyond_load_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.heat_beyond_load(TableSet(spark, tables_dir).readings(), REPORT_AS_OF)


HEAT_BEYOND_LOAD_SQL = """
WITH u AS (
  SELECT *, time >= TIMESTAMPTZ '2026-03-01 12:30:00+00' AS late FROM telemetry_readings
  WHERE cpu_usage BETWEEN 0 AND 100 AND isfinite(temperature) AND temperature >= 10),
l AS (
  SELECT device_id, count(*) AS past_readings, regr_slope(temperature, cpu_usage) AS slope, regr_intercept(temperature, cpu_usage) AS base
  FROM u WHERE NOT late GROUP BY 1 HAVING count(*) >= 10 AND min(cpu_usage) < max(cpu_usage))
SELECT device_id, past_readings, count(*) AS recent_readings, slope AS degrees_per_cpu, avg(temperature - base - slope * cpu_usage) AS excess_temperature
FROM u JOIN l USING (device_id) WHERE late GROUP BY ALL
"""


def devices_failing_together_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return health.devices_failing_together(t.readings(), t.devices(), *COMPARED)


DEVICES_FAILING_TOGETHER_SQL = """
WITH e AS (
  SELECT DISTINCT location, device_id, epoch_us(time) // 3600000000 AS hour
  FROM telemetry_readings JOIN device_registry USING (device_id)
  WHERE error_code <> 0 AND time >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND time < TIMESTAMPTZ '2026-03-03 00:00:00+00'),
n AS (SELECT device_id, count(*) AS hours FROM e GROUP BY 1),
p AS (
  SELECT a.location, a.device_id AS device_a, b.device_id AS device_b, count(*) AS shared_hours
  FROM e a JOIN e b ON a.location = b.location AND a.hour = b.hour AND a.device_id < b.device_id GROUP BY 1, 2, 3)
SELECT location, device_a, device_b, a.hours AS hours_a, b.hours AS hours_b, shared_hours, shared_hours * 720 / (a.hours * b.hours) AS lift
FROM p JOIN n a ON a.device_id = device_a JOIN n b ON b.device_id = device_b
WHERE shared_hours >= 2 AND shared_hours * 720 > a.hours * b.hours
"""
