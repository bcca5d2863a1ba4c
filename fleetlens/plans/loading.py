"""Loading incoming readings into the day-partitioned readings table.

Incoming batches are validated as whole sets: every row is classified in one
pass (missing required columns, unknown device), valid rows are appended and
invalid rows are written to a quarantine table with their batch and failed
checks. All batches of one run share one ``load_id`` folder per day, so the
number of files follows days and data size, not the number of deliveries. A
run that is repeated after a crash has the same ``load_id`` and rewrites its own
folders; a load log of batch ids lets later runs skip batches already loaded.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.registry import DEVICE_COLUMNS, apply_defaults, install_time_default, status_default
from fleetlens.operators.validation import (
    accept_whole_batches,
    batch_acceptance,
    classify_rows,
    registered_ids,
    rows_per_device,
)
from fleetlens.schemas import ARRIVAL_COLUMNS, LOADED_COLUMNS, READING_COLUMNS
from fleetlens.sources.inputs import TableSet
from fleetlens.sources.tables import (
    WRITE_SETTINGS,
    append_readings,
    cluster_by_device_time,
    cluster_by_status_time,
    cluster_by_time,
    merge_loads,
    read_devices,
    read_readings,
    read_stored_readings,
    read_table,
    scan_time_range,
    write_loads,
    write_time_partitioned,
)
from fleetlens.workspace import cut_lineage, new_work_dir, session_conf


@dataclass(frozen=True)
class LoadPaths:
    """Where a loading pipeline keeps its tables."""

    readings: str
    quarantine: str
    load_log: str

    @classmethod
    def under(cls, root: str) -> "LoadPaths":
        root = root.rstrip("/")
        return cls(f"{root}/readings", f"{root}/quarantine", f"{root}/load_log")


def import_readings(readings: DataFrame, table_path: str, load_id: str = "base") -> None:
    """Write existing readings into the day-partitioned table under one named load."""
    write_loads(readings.select(*READING_COLUMNS).withColumn("load_id", F.lit(load_id)), table_path)


def ingest_batches(arrivals: DataFrame, devices: DataFrame, paths: LoadPaths) -> DataFrame:
    """Validate and load every batch not yet in the load log; return the per-row classification.

    Valid rows go to the readings table, invalid rows (with ``batch_id`` and the
    failed checks) to the quarantine table, and the batch ids to the load log,
    in that order. Runs are numbered by the log. A crash before the log is written
    leaves the batches unlogged; the next run, given at least the same arrivals,
    has the same number and overwrites the folders of the broken one.
    """
    spark = arrivals.sparkSession
    pending, run = _pending(arrivals, paths)
    checked = cut_lineage(classify_rows(pending, devices))

    load_id = F.lit(f"run-{run:08d}").alias("load_id")
    write_loads(checked.where("valid").select(*LOADED_COLUMNS, load_id), paths.readings)

    rejected = checked.where(~F.col("valid")).select(*ARRIVAL_COLUMNS, "failed_checks", load_id)
    with session_conf(spark, WRITE_SETTINGS):
        rejected.write.mode("overwrite").partitionBy("load_id").parquet(paths.quarantine)
    _log_run(checked, run, paths)
    return checked


# A withdrawn batch gets a second entry for the run that loaded it; entries of loads leave ``withdrawn`` empty.
LOAD_LOG = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("run", T.LongType()), T.StructField("withdrawn", T.BooleanType())]
)


def loaded_batches(spark: SparkSession, log_path: str) -> DataFrame:
    """``batch_id, run`` of every batch that the table holds: loaded by that run and not withdrawn since."""
    entries = read_table(spark, log_path, LOAD_LOG).groupBy("batch_id", "run")
    return entries.agg(F.max(F.coalesce("withdrawn", F.lit(False))).alias("withdrawn")).where("not withdrawn").drop("withdrawn")


def _pending(arrivals: DataFrame, paths: LoadPaths) -> tuple[DataFrame, int]:
    """The arrivals of batches not yet in the load log, and the number of the run that will load them."""
    log, run = _next_run(arrivals.sparkSession, paths.load_log)
    return arrivals.select(*ARRIVAL_COLUMNS).join(log, "batch_id", "left_anti"), run


def _next_run(spark: SparkSession, log_path: str) -> tuple[DataFrame, int]:
    log = read_table(spark, log_path, LOAD_LOG)
    return loaded_batches(spark, log_path), (log.agg(F.max("run").alias("run")).first()["run"] or 0) + 1


def _store_accepted(rows: DataFrame, report: DataFrame, table_path: str) -> None:
    """Append the rows of accepted batches that the table's load log does not list yet, and log them."""
    paths = LoadPaths(table_path, "", f"{table_path.rstrip('/')}-log")
    log, run = _next_run(rows.sparkSession, paths.load_log)
    new = cut_lineage(report.where("accepted").select("batch_id").join(log, "batch_id", "left_anti"))
    write_loads(rows.join(new, "batch_id", "left_semi").select(*LOADED_COLUMNS, F.lit(f"run-{run:08d}").alias("load_id")), table_path)
    _log_run(new, run, paths)


def _log_run(rows: DataFrame, run: int, paths: LoadPaths) -> None:
    batches = rows.select("batch_id").distinct().withColumn("run", F.lit(run).cast("long"))
    batches.write.mode("append").parquet(paths.load_log)


LOADS_PER_TASK = 50  # each has a file per day it holds readings of


def append_batches(arrivals: DataFrame, paths: LoadPaths) -> None:
    """Store every batch not yet in the load log, unvalidated and as a load of its own."""
    pending, run = _pending(arrivals, paths)
    pending = cut_lineage(pending)
    tasks = pending.select("batch_id").distinct().count() // LOADS_PER_TASK + 1
    write_loads(pending.select(*LOADED_COLUMNS, F.format_string("batch-%d", "batch_id").alias("load_id")), paths.readings, tasks)
    _log_run(pending, run, paths)


def compact_loads(paths: LoadPaths, compacted: str) -> LoadPaths:
    """Rewrite the readings table at ``compacted`` with one load folder per day; return the new paths.

    Every row is kept as often as it was stored. The table read stays as it was, so a
    run that stops midway loses nothing and is simply repeated; readers and loads switch
    to the new paths once it returns. The load log stays in use, so batches stored
    before the compaction are still skipped when they are sent again.
    """
    merge_loads(SparkSession.active(), paths.readings, compacted, "compacted")
    return replace(paths, readings=compacted)


def load_batches_all_or_nothing(arrivals: DataFrame, devices: DataFrame, table_path: str) -> DataFrame:
    """Load each batch whole or not at all; return per batch its counts and whether it was accepted.

    All batches are validated before anything is written; rows of accepted
    batches are then appended unchanged and rejected batches leave the table as
    it was. A log beside the table lists the batches it holds, so each is stored once,
    whichever others it comes with when it is sent again.
    """
    report = cut_lineage(batch_acceptance(arrivals, devices))
    _store_accepted(arrivals, report, table_path)
    return report


def clashing_ids(devices: DataFrame, stored: DataFrame) -> DataFrame:
    """The ids under which ``devices`` and the ``stored`` ones, taken together, hold different devices.

    Devices are the same if name, type and site agree; the install time may be a default.
    """
    what = F.struct("device_name", "device_type", "location").alias("what")
    both = devices.select("device_id", what).unionByName(stored.select("device_id", what))
    found = both.groupBy("device_id").agg(F.min("what").alias("low"), F.max("what").alias("high"))
    return found.where("device_id is not null and low != high").select("device_id")


def load_devices_and_readings(
    devices: DataFrame, readings: DataFrame, devices_path: str, readings_path: str, as_of: datetime
) -> DataFrame:
    """Load new devices together with their readings, or neither; return each load's counts and verdict.

    Both inputs carry ``batch_id``, the load a row belongs to. An omitted ``status``
    becomes ``OK`` and an omitted ``installed_at`` becomes ``as_of``. A load is accepted
    when each of its readings is complete and names a device of the same load or one
    stored before, and none of its devices has an id that stands for another device in the
    registry or in any of the loads; ``clashing_devices`` counts those that do. A load that has
    only devices is reported if it is rejected. Devices already stored are not added again.
    Devices are written first; a repeat after a crash finds them stored. Readings are
    stored once per batch, as in :func:`load_batches_all_or_nothing`.
    """
    spark = readings.sparkSession
    devices = apply_defaults(devices, install_time_default(as_of))
    readings = apply_defaults(readings, status_default())
    stored = read_devices(spark, devices_path)

    own = devices.select("batch_id", "device_id").distinct().withColumn("_own", F.lit(True))
    counts = rows_per_device(readings).join(own, ["batch_id", "device_id"], "left").join(registered_ids(stored), "device_id", "left")
    known = F.col("_own").isNotNull() | F.col("_registered").isNotNull()
    clashes = devices.join(clashing_ids(devices, stored), "device_id", "left_semi").groupBy("batch_id").agg(F.count("*").alias("clashing_devices"))
    report = accept_whole_batches(counts.withColumn("known", known)).join(clashes, "batch_id", "full")
    report = report.withColumn("accepted", F.col("accepted") & F.col("clashing_devices").isNull())
    report = cut_lineage(report.fillna(0, ["row_count", "null_rows", "orphan_rows", "clashing_devices"]).fillna(False, ["accepted"]))
    rejected = report.where(~F.col("accepted")).select("batch_id")

    fields = [c for c in DEVICE_COLUMNS if c != "device_id"]
    new = (
        devices.join(rejected, "batch_id", "left_anti")
        .where(F.col("device_id").isNotNull())
        .join(stored.select("device_id"), "device_id", "left_anti")
        .groupBy("device_id")
        .agg(F.min(F.struct(*fields)).alias("d"))
        .select("device_id", "d.*")
    )
    with session_conf(spark, WRITE_SETTINGS):
        cut_lineage(new).write.mode("append").parquet(devices_path)
    _store_accepted(readings, report, readings_path)
    return report


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables
# ---------------------------------------------------------------------------


def ingest_reading_batches_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the stored readings, load every incoming batch, and return the resulting table."""
    t = TableSet(spark, tables_dir)
    paths = LoadPaths.under(new_work_dir(spark, "ingest"))
    import_readings(t.readings(), paths.readings)
    ingest_batches(t.arrivals(), t.devices(), paths)
    return read_stored_readings(spark, paths.readings)


def load_batches_all_or_nothing_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    table = f"{new_work_dir(spark, 'all-or-nothing')}/readings"
    import_readings(t.readings(), table)
    return load_batches_all_or_nothing(t.arrivals(), t.devices(), table)


def compact_reading_loads_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the readings and every incoming batch as loads of their own, merge their files by day, read the result."""
    t = TableSet(spark, tables_dir)
    work = new_work_dir(spark, "compact")
    paths = LoadPaths.under(work)
    import_readings(t.readings(), paths.readings)
    append_batches(t.arrivals(), paths)
    return read_stored_readings(spark, compact_loads(paths, f"{work}/compacted").readings)


COMPACT_READING_LOADS_SQL = """
SELECT *, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day
FROM (SELECT time, device_id, cpu_usage, memory_usage, temperature, error_code, status FROM telemetry_readings
      UNION ALL
      SELECT time, device_id, cpu_usage, memory_usage, temperature, error_code, status FROM reading_arrivals)
"""


def append_readings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every arrival, unvalidated, to a copy of the readings table; return the rows written."""
    t = TableSet(spark, tables_dir)
    table = f"{new_work_dir(spark, 'append')}/readings"
    write_time_partitioned(t.readings(), table)
    n = append_readings(t.arrivals().select(*READING_COLUMNS), table)
    return spark.createDataFrame([(n,)], "appended_rows bigint")


def write_time_partitioned_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    table = f"{new_work_dir(spark, 'time-partitioned')}/readings"
    write_time_partitioned(t.readings(), table)
    return read_stored_readings(spark, table)


# The range the catalog's scan job reads: one whole day and six hours of the next.
SCAN_RANGE = (datetime(2026, 2, 20, tzinfo=timezone.utc), datetime(2026, 2, 21, 6, tzinfo=timezone.utc))


def scan_time_range_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay the readings out by day, then read only the days overlapping the range."""
    t = TableSet(spark, tables_dir)
    table = f"{new_work_dir(spark, 'scan-range')}/readings"
    write_time_partitioned(t.readings(), table)
    return scan_time_range(spark, table, *SCAN_RANGE)


def _layout_job(writer, name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        table = f"{new_work_dir(spark, name)}/readings"
        writer(TableSet(spark, tables_dir).readings(), table)
        return read_stored_readings(spark, table)

    job.__name__ = f"{name.replace('-', '_')}_from_tables"
    job.__doc__ = f"Rewrite the readings with :func:`{writer.__name__}` and read the new table back."
    return job


cluster_by_device_time_from_tables = _layout_job(cluster_by_device_time, "cluster-by-device-time")
cluster_by_time_from_tables = _layout_job(cluster_by_time, "cluster-by-time")
cluster_by_status_time_from_tables = _layout_job(cluster_by_status_time, "cluster-by-status-time")


def read_device_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored device files read with the declared registry schema."""
    return read_devices(spark, TableSet(spark, tables_dir).path("device_registry"))


def read_readings_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored reading files read with the declared readings schema."""
    return read_readings(spark, TableSet(spark, tables_dir).path("telemetry_readings"))
