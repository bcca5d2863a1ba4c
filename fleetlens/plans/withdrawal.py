"""Withdraw batches that prove faulty after they were loaded.

Loads store with each reading the batch that brought it, so exactly a batch's own rows go and equal readings
of other origin stay. What a withdrawal will change is first written to a record of its own. A run that
stops at any point is repeated before other jobs write to the tables, and then removes nothing twice.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.time import instant, time_bucket, utc_day
from fleetlens.plans.loading import LoadPaths, import_readings, ingest_batches, loaded_batches
from fleetlens.plans.rollups import read_stored_rollup, refresh_loaded_hours, store_rollup
from fleetlens.schemas import ARRIVALS, LOADED_COLUMNS, ROLLUP_COLUMNS
from fleetlens.sources.inputs import TableSet
from fleetlens.sources.tables import WRITE_SETTINGS, empty_folders, overwrite_loads, read_loads, read_stored_readings, read_table, table_exists
from fleetlens.workspace import cut_lineage, new_work_dir, session_conf

QUARANTINE = T.StructType([*ARRIVALS.fields, T.StructField("failed_checks", T.ArrayType(T.StringType())), T.StructField("load_id", T.StringType())])


def batches_received(arrivals: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """``batch_id`` of the batches whose first row was received in ``[start, end)``."""
    first = arrivals.groupBy("batch_id").agg(F.min("received_at").alias("first"))
    return first.where((F.col("first") >= instant(start)) & (F.col("first") < instant(end))).select("batch_id")


def _record_withdrawal(batches: DataFrame, paths: LoadPaths, record: str) -> None:
    """Write the folders that hold rows of ``batches``, with these marked, the log entries to cancel and the remaining quarantine.

    Finding the folders reads one column, and the statistics of files without batches rule these out.
    """
    spark = batches.sparkSession
    batches = cut_lineage(batches.select("batch_id").distinct())
    stored, layout = read_loads(spark, paths.readings)
    found = stored.where("batch_id is not null").join(batches, "batch_id", "left_semi").select(*layout).distinct()
    folders = cut_lineage(found.select(*(F.col(c).alias(f"_{c}") for c in layout)))
    days = [r["_day"] for r in folders.where("_day is not null").select("_day").distinct().collect()]
    same_folder = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in layout]
    rows = stored.where(F.col("day").isin(days) | F.col("day").isNull()).join(folders, same_folder, "left_semi")
    rows = rows.join(batches.withColumn("_gone", F.lit(True)), "batch_id", "left")
    with session_conf(spark, WRITE_SETTINGS):
        loaded_batches(spark, paths.load_log).join(batches, "batch_id", "left_semi").write.mode("overwrite").parquet(f"{record}/loads")
        read_table(spark, paths.quarantine, QUARANTINE).join(batches, "batch_id", "left_anti").write.mode("overwrite").partitionBy(
            "load_id"
        ).parquet(f"{record}/quarantine")
        rows.select(*LOADED_COLUMNS, *layout, F.coalesce("_gone", F.lit(False)).alias("withdrawn")).write.mode("overwrite").parquet(f"{record}/readings")


def _remove_recorded(readings_path: str, staged: DataFrame, layout: list[str]) -> None:
    """Give the recorded folders their remaining rows; those without any keep an empty file."""
    spark = staged.sparkSession
    overwrite_loads(staged.where("not withdrawn").select(*LOADED_COLUMNS, *layout), readings_path, layout)
    emptied = staged.groupBy(*layout).agg(F.bool_and("withdrawn").alias("empty")).where("empty").collect()  # one row per folder
    names = {None: "__HIVE_DEFAULT_PARTITION__"}
    folders = ["/".join([readings_path.rstrip("/"), *(f"{c}={names.get(r[c], r[c])}" for c in layout)]) for r in emptied]
    missing = [f for f in folders if not table_exists(spark, f)]
    if missing:
        raise ValueError(f"load ids must be plain folder names; not found: {missing[:3]}")
    empty_folders(spark, folders)


def withdraw_batches(batches: DataFrame, paths: LoadPaths, rollup_path: str, record: str, work_dir: str) -> tuple[DataFrame, LoadPaths]:
    """Remove everything that ``batches`` (``batch_id``) brought, as if they had never been loaded.

    Their readings leave the table, the hours these touched are recomputed from what is left (an hour
    without readings loses its rollup row), and the load log forgets the batches, so they may be loaded anew.
    Their rejected rows are missing from the new quarantine, which the returned paths name. ``record`` is this
    withdrawal's own folder: running it again with the same one changes nothing, even if a batch has been loaded
    anew since. The report has one row per hour and device that lost readings: ``bucket, device_id,
    removed_readings`` and the rollup measures now stored, with counts of 0 and null measures if no reading is left.
    """
    spark = batches.sparkSession
    record = record.rstrip("/")
    staged, hours = f"{record}/readings", f"{record}/hours"
    if not table_exists(spark, f"{hours}/_SUCCESS"):
        if not table_exists(spark, f"{staged}/_SUCCESS"):
            _record_withdrawal(batches, paths, record)
        changed = spark.read.parquet(staged)
        removed = changed.where("withdrawn")
        _remove_recorded(paths.readings, changed, [c for c in ("day", "load_id") if c in changed.columns])
        refresh_loaded_hours(read_stored_readings(spark, paths.readings), removed, rollup_path, work_dir)
        spark.read.parquet(f"{record}/loads").withColumn("withdrawn", F.lit(True)).write.mode("append").parquet(paths.load_log)
        lost = removed.where("time is not null and device_id is not null").groupBy(time_bucket("time").alias("bucket"), "device_id")
        with session_conf(spark, WRITE_SETTINGS):
            lost.agg(F.count("*").alias("removed_readings")).write.mode("overwrite").parquet(hours)
    lost = spark.read.parquet(hours)
    days = [r["day"] for r in lost.select(utc_day("bucket").alias("day")).distinct().collect()]
    rollup = read_stored_rollup(spark, rollup_path, with_day=True).where(F.col("day").isin(days))
    report = lost.join(rollup, ["bucket", "device_id"], "left").fillna(0, ["sample_count", "error_count"])
    return report.select("bucket", "device_id", "removed_readings", *ROLLUP_COLUMNS[2:]), replace(paths, quarantine=f"{record}/quarantine")


# The catalog's job withdraws what was received in one hour in which deliveries were faulty.
FAULTY_HOUR = (datetime(2026, 3, 2, 10, tzinfo=timezone.utc), datetime(2026, 3, 2, 11, tzinfo=timezone.utc))


def undo_reading_batches_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the readings and the rollup snapshot, load every incoming batch, then withdraw those of the faulty hour."""
    t = TableSet(spark, tables_dir)
    work = new_work_dir(spark, "withdraw")
    paths = LoadPaths.under(work)
    import_readings(t.readings(), paths.readings)
    store_rollup(t.rollup_snapshot(), f"{work}/rollup")
    ingest_batches(t.arrivals(), t.devices(), paths)
    return withdraw_batches(batches_received(t.arrivals(), *FAULTY_HOUR), paths, f"{work}/rollup", f"{work}/withdrawal", work)[0]


UNDO_READING_BATCHES_SQL = """
WITH faulty AS (
  SELECT batch_id FROM reading_arrivals GROUP BY 1
  HAVING min(received_at) >= TIMESTAMPTZ '2026-03-02 10:00:00+00' AND min(received_at) < TIMESTAMPTZ '2026-03-02 11:00:00+00'),
r AS (
  SELECT time, device_id, cpu_usage, memory_usage, temperature, error_code, false AS gone FROM telemetry_readings
  UNION ALL
  SELECT time, device_id, cpu_usage, memory_usage, temperature, error_code, batch_id IN (SELECT batch_id FROM faulty)
  FROM reading_arrivals
  WHERE time IS NOT NULL AND cpu_usage IS NOT NULL AND memory_usage IS NOT NULL AND temperature IS NOT NULL AND status IS NOT NULL
    AND device_id IN (SELECT device_id FROM device_registry))
SELECT to_timestamp(floor(epoch_us(time) / 3600000000) * 3600) AS bucket, device_id, count(*) FILTER (WHERE gone) AS removed_readings,
       avg(cpu_usage) FILTER (WHERE NOT gone) AS avg_cpu_usage, max(cpu_usage) FILTER (WHERE NOT gone) AS max_cpu_usage,
       avg(memory_usage) FILTER (WHERE NOT gone) AS avg_memory_usage, avg(temperature) FILTER (WHERE NOT gone) AS avg_temperature,
       max(temperature) FILTER (WHERE NOT gone) AS max_temperature, count(*) FILTER (WHERE NOT gone) AS sample_count,
       count(*) FILTER (WHERE NOT gone AND error_code <> 0) AS error_count
FROM r GROUP BY 1, 2 HAVING bool_or(gone)
"""
