"""Repair readings after they were loaded: retry rows set aside earlier, and correct sensors that measured wrong.

Both jobs write what they are about to do before they touch a table in use, so a run that stops at
any point is simply repeated and changes no row twice.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.time import instant, time_bucket, utc_day
from fleetlens.operators.filters import time_between
from fleetlens.operators.validation import classify_rows
from fleetlens.plans.loading import LoadPaths, import_readings
from fleetlens.plans.rollups import read_stored_rollup, refresh_loaded_hours, store_rollup
from fleetlens.schemas import ARRIVAL_COLUMNS, LOADED_COLUMNS
from fleetlens.sources.inputs import TableSet
from fleetlens.sources.tables import WRITE_SETTINGS, overwrite_loads, read_loads, read_stored_readings, read_table, table_exists, write_loads
from fleetlens.workspace import cut_lineage, new_work_dir, session_conf


def retry_quarantined(devices: DataFrame, paths: LoadPaths, remaining: str) -> tuple[DataFrame, LoadPaths]:
    """Check all quarantined rows against ``devices`` again and load those that are valid now.

    Rows that still fail are written to ``remaining``, a new folder that the returned paths name as the
    quarantine; the old one stays as it was. Loaded rows form one load named after that folder, so a
    repeat after a stop replaces them. The report has every row that was in quarantine, with ``problems``
    (its null columns, then ``unregistered``) and ``loaded``.
    """
    spark = devices.sparkSession
    checked = cut_lineage(classify_rows(read_table(spark, paths.quarantine, schemas.ARRIVALS), devices))
    load_id = F.lit(f"retry-{remaining.rstrip('/').rsplit('/', 1)[-1]}").alias("load_id")
    write_loads(checked.where("valid").select(*LOADED_COLUMNS, load_id), paths.readings)
    with session_conf(spark, WRITE_SETTINGS):
        checked.where("not valid").select(*ARRIVAL_COLUMNS, "failed_checks", load_id).write.mode("overwrite").partitionBy("load_id").parquet(remaining)
    problems = F.when(F.col("orphan"), F.array_append("violations", F.lit("unregistered"))).otherwise(F.col("violations"))
    return checked.select(*ARRIVAL_COLUMNS, problems.alias("problems"), F.col("valid").alias("loaded")), replace(paths, quarantine=remaining)


def correct_temperatures(
    devices: DataFrame, start: datetime, end: datetime, excess: float, readings_path: str, rollup_path: str, record: str, work_dir: str
) -> DataFrame:
    """Subtract ``excess`` from the stored temperatures of ``devices`` in ``[start, end)``, once, and update the rollup.

    ``record`` is this correction's own folder. The folders of readings to change are first written there
    in corrected form and then copied over the stored ones, so a repeated run copies the same rows instead of
    subtracting again. Once the record is complete, another run changes nothing. Only folders and hours
    with corrected readings are rewritten. Returns these hours' rollup rows as now stored.
    """
    spark = devices.sparkSession
    staged, done = f"{record.rstrip('/')}/readings", f"{record.rstrip('/')}/hours"
    stored, layout = read_loads(spark, readings_path)
    if not table_exists(spark, f"{staged}/_SUCCESS"):
        faulty = devices.select("device_id").distinct().withColumn("_faulty", F.lit(True))
        hit = time_between(stored, start, end).join(faulty, "device_id", "left_semi")
        folders = cut_lineage(hit.select(*layout).distinct())
        days = [r["day"] for r in folders.select("day").distinct().collect()]
        in_range = (F.col("time") >= instant(start)) & (F.col("time") < instant(end))
        rows = stored.where(F.col("day").isin(days)).join(folders, layout, "left_semi").join(faulty, "device_id", "left")
        rows = rows.withColumn("corrected", F.coalesce(F.col("_faulty") & in_range, F.lit(False)))
        rows = rows.withColumn("temperature", F.when(F.col("corrected"), F.col("temperature") - excess).otherwise(F.col("temperature")))
        with session_conf(spark, WRITE_SETTINGS):
            rows.select(*LOADED_COLUMNS, *layout, "corrected").write.mode("overwrite").parquet(staged)
    if not table_exists(spark, f"{done}/_SUCCESS"):
        changed = spark.read.parquet(staged)
        corrected = changed.where("corrected")
        overwrite_loads(changed.select(*LOADED_COLUMNS, *layout), readings_path, layout)
        refresh_loaded_hours(read_stored_readings(spark, readings_path), corrected, rollup_path, work_dir)
        with session_conf(spark, WRITE_SETTINGS):
            corrected.select(time_bucket("time").alias("bucket"), "device_id").distinct().write.mode("overwrite").parquet(done)
    hours = spark.read.parquet(done)
    days = [r["day"] for r in hours.select(utc_day("bucket").alias("day")).distinct().collect()]
    rollup = read_stored_rollup(spark, rollup_path, with_day=True).where(F.col("day").isin(days))
    return rollup.join(hours, ["bucket", "device_id"], "left_semi").select(*schemas.ROLLUP_COLUMNS)


# The correction of the catalog's job: sensors on the cooling watchlist measured two degrees too high for a week.
COOLING_FAULT = (datetime(2026, 2, 10, tzinfo=timezone.utc), datetime(2026, 2, 17, tzinfo=timezone.utc), 2.0)


def recalibrate_temperatures_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the readings and the rollup snapshot, then correct the devices on the cooling watchlist."""
    t = TableSet(spark, tables_dir)
    work = new_work_dir(spark, "recalibrate")
    import_readings(t.readings(), f"{work}/readings")
    store_rollup(t.rollup_snapshot(), f"{work}/rollup")
    devices = t.devices().join(t.watchlists().where("list_name = 'cooling'"), "device_name", "left_semi")
    return correct_temperatures(devices, *COOLING_FAULT, f"{work}/readings", f"{work}/rollup", f"{work}/cooling-fault", work)


RECALIBRATE_TEMPERATURES_SQL = """
SELECT to_timestamp(epoch_us(time) // 3600000000 * 3600) AS bucket, device_id, avg(cpu_usage) AS avg_cpu_usage, max(cpu_usage) AS max_cpu_usage,
       avg(memory_usage) AS avg_memory_usage, avg(temperature - 2) AS avg_temperature, max(temperature - 2) AS max_temperature,
       count(*) AS sample_count, count(*) FILTER (WHERE error_code <> 0) AS error_count
FROM telemetry_readings
WHERE time >= TIMESTAMPTZ '2026-02-10 00:00:00+00' AND time < TIMESTAMPTZ '2026-02-17 00:00:00+00' AND device_id IN (
  SELECT device_id FROM device_registry WHERE device_name IN (SELECT device_name FROM watchlists WHERE list_name = 'cooling'))
GROUP BY 1, 2
"""
