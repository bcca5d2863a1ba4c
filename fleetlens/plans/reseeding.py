"""Repair a registry that was seeded more than once.

Seeding again gives every device a second id under the same name. The merge keeps the smallest id of
each name and moves the readings and the stored rollup of the others to it. Only folders and days that
hold rows of a device that leaves are rewritten. The merged registry is written last and beside the old
one, so after a stop at any point the same merge can simply run again: rows moved before are found
under their new id and stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.plans.loading import import_readings
from fleetlens.plans.rollups import merge_into_days, read_stored_rollup, store_rollup
from fleetlens.schemas import ROLLUP_COLUMNS
from fleetlens.sources.inputs import TableSet
from fleetlens.sources.tables import WRITE_SETTINGS, overwrite_loads, read_devices, read_loads, read_table
from fleetlens.workspace import cut_lineage, new_work_dir, session_conf


def reseeded_ids(devices: DataFrame) -> DataFrame:
    """``device_id, kept_id`` of every device that shares its exact name with one of a smaller id."""
    kept = devices.where("device_name is not null").groupBy("device_name").agg(F.min("device_id").alias("kept_id"), F.count("*").alias("n"))
    return devices.join(kept.where("n > 1"), "device_name").where("device_id != kept_id").select("device_id", "kept_id")


def _moved(rows: DataFrame, moves: DataFrame) -> DataFrame:
    return rows.join(moves, "device_id", "left").withColumn("device_id", F.coalesce("kept_id", "device_id")).drop("kept_id")


def move_readings(readings_path: str, moves: DataFrame) -> None:
    """Give the stored readings of moved devices their new id, rewriting only the folders that hold some."""
    stored, layout = read_loads(moves.sparkSession, readings_path)
    folders = cut_lineage(stored.join(moves, "device_id", "left_semi").select(*layout).distinct())
    days = [r["day"] for r in folders.select("day").distinct().collect()]
    changed = _moved(stored.where(F.col("day").isin(days)).join(folders, layout, "left_semi"), moves)
    if days:
        overwrite_loads(cut_lineage(changed.select(*schemas.LOADED_COLUMNS, *layout)), readings_path, layout)


def move_rollup(rollup_path: str, moves: DataFrame, work_dir: str) -> None:
    """Give stored rollup rows of moved devices their new id; rows that then share hour and device become one."""
    stored = read_table(moves.sparkSession, rollup_path, schemas.STORED_ROLLUP)
    days = [r["day"] for r in stored.join(moves, "device_id", "left_semi").select("day").distinct().collect()]
    if days:
        merge_into_days(_moved(stored.where(F.col("day").isin(days)), moves), rollup_path, work_dir)


def merge_reseeded_devices(devices_path: str, merged_path: str, readings_path: str, rollup_path: str, work_dir: str) -> DataFrame:
    """Keep one device per name, write the merged registry to ``merged_path`` and report every device that stays.

    The report has the registry's columns, ``merged_devices`` (how many were merged into
    this one) and what the device owns afterwards: ``readings``, ``rollup_hours`` and ``rollup_samples``.
    """
    spark = SparkSession.active()
    devices = read_devices(spark, devices_path)
    moves = cut_lineage(reseeded_ids(devices))
    move_readings(readings_path, moves)
    move_rollup(rollup_path, moves, work_dir)
    with session_conf(spark, WRITE_SETTINGS):
        devices.join(moves, "device_id", "left_anti").select(*devices.columns).write.mode("overwrite").parquet(merged_path)

    merged = moves.groupBy(F.col("kept_id").alias("device_id")).agg(F.count("*").alias("merged_devices"))
    readings = read_loads(spark, readings_path)[0].groupBy("device_id").agg(F.count("*").alias("readings"))
    rollup = read_stored_rollup(spark, rollup_path).select(*ROLLUP_COLUMNS).groupBy("device_id").agg(
        F.count("*").alias("rollup_hours"), F.sum("sample_count").alias("rollup_samples")
    )
    report = read_devices(spark, merged_path)
    for part in (merged, readings, rollup):
        report = report.join(part, "device_id", "left")
    return report.fillna(0, ["merged_devices", "readings", "rollup_hours", "rollup_samples"])


def merge_reseeded_devices_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the readings and the rollup snapshot, merge the registry's repeated names, and report the devices that stay."""
    t = TableSet(spark, tables_dir)
    work = new_work_dir(spark, "merge-reseeded")
    import_readings(t.readings(), f"{work}/readings")
    store_rollup(t.rollup_snapshot(), f"{work}/rollup")
    return merge_reseeded_devices(t.path("device_registry"), f"{work}/devices", f"{work}/readings", f"{work}/rollup", work)


MERGE_RESEEDED_DEVICES_SQL = """
WITH k AS (SELECT device_id, min(device_id) OVER (PARTITION BY device_name) AS kept FROM device_registry),
d AS (SELECT kept AS device_id, count(*) - 1 AS merged FROM k GROUP BY 1),
r AS (SELECT coalesce(kept, r.device_id) AS device_id, count(*) AS n FROM telemetry_readings r LEFT JOIN k USING (device_id) GROUP BY 1),
h AS (
  SELECT coalesce(kept, s.device_id) AS device_id, count(DISTINCT bucket) AS hours, sum(sample_count) AS samples
  FROM rollup_snapshot s LEFT JOIN k USING (device_id) GROUP BY 1)
SELECT device_id, device_name, device_type, location, installed_at, merged AS merged_devices, coalesce(r.n, 0) AS readings,
       coalesce(hours, 0) AS rollup_hours, CAST(coalesce(samples, 0) AS BIGINT) AS rollup_samples
FROM device_registry JOIN d USING (device_id) LEFT JOIN r USING (device_id) LEFT JOIN h USING (device_id)
"""
