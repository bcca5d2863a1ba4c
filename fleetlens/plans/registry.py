"""Registry jobs: registering requested devices and idempotent seeding.

The registry is written as Parquet; new devices are appended and invalid
requests are set aside in a quarantine table naming their missing fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens import schemas
from fleetlens.operators.registry import (
    DEVICE_COLUMNS,
    invalid_signups,
    register_devices,
    seed_if_absent,
)
from fleetlens.sources.inputs import TableSet
from fleetlens.sources.tables import WRITE_SETTINGS, read_devices
from fleetlens.workspace import new_work_dir, session_conf


def _write(df: DataFrame, path: str, mode: str) -> None:
    with session_conf(df.sparkSession, WRITE_SETTINGS):
        df.write.mode(mode).parquet(path)


def register_requests(devices_path: str, signups: DataFrame, quarantine_path: str) -> DataFrame:
    """Number the valid requests after the stored registry, append them, quarantine the rest.

    Returns the registered requests (``request_id, device_id`` and the request fields).
    """
    spark = signups.sparkSession
    devices = read_devices(spark, devices_path)
    registered = register_devices(devices, signups)
    staged = new_work_dir(spark, "registered")
    _write(registered, staged, "overwrite")
    result = spark.read.schema(
        "request_id bigint, device_id bigint, device_name string, device_type string, location string, "
        "installed_at timestamp"
    ).parquet(staged)
    _write(result.select(*DEVICE_COLUMNS), devices_path, "append")
    _write(invalid_signups(signups), quarantine_path, "append")
    return result


def seed_registry(devices_path: str, signups: DataFrame) -> DataFrame:
    """Append the requested devices whose name is not yet registered; return the registry after seeding."""
    spark = signups.sparkSession
    devices = read_devices(spark, devices_path)
    new = seed_if_absent(devices, signups)
    staged = new_work_dir(spark, "seeded")
    _write(new, staged, "overwrite")
    _write(spark.read.schema(schemas.DEVICES).parquet(staged), devices_path, "append")
    return read_devices(spark, devices_path)


def _import_registry(spark: SparkSession, t: TableSet, work: str) -> str:
    path = f"{work}/devices"
    _write(t.devices(), path, "overwrite")
    return path


def register_new_devices_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    work = new_work_dir(spark, "register")
    path = _import_registry(spark, t, work)
    return register_requests(path, t.signups(), f"{work}/rejected_signups")


def seed_devices_if_absent_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    work = new_work_dir(spark, "seed")
    path = _import_registry(spark, t, work)
    return seed_registry(path, t.signups())


REGISTER_NEW_DEVICES_SQL = """
SELECT request_id,
       (SELECT coalesce(max(device_id), 0) FROM device_registry)
         + row_number() OVER (ORDER BY requested_at, request_id) AS device_id,
       device_name, device_type, location, installed_at
FROM device_signups
WHERE device_name IS NOT NULL AND device_type IS NOT NULL AND location IS NOT NULL AND installed_at IS NOT NULL
"""

SEED_DEVICES_IF_ABSENT_SQL = """
WITH v AS (
  SELECT * FROM device_signups
  WHERE device_name IS NOT NULL AND device_type IS NOT NULL AND location IS NOT NULL AND installed_at IS NOT NULL
    AND device_name NOT IN (SELECT device_name FROM device_registry)),
e AS (
  SELECT *, row_number() OVER (PARTITION BY device_name ORDER BY requested_at, request_id) AS rn FROM v),
n AS (
  SELECT (SELECT coalesce(max(device_id), 0) FROM device_registry)
           + row_number() OVER (ORDER BY requested_at, request_id) AS device_id,
         device_name, device_type, location, installed_at
  FROM e WHERE rn = 1)
SELECT device_id, device_name, device_type, location, installed_at FROM device_registry
UNION ALL
SELECT * FROM n
"""
