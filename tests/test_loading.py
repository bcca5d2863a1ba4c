"""Loading, layouts and table reads: rows survive, reruns add nothing, scans prune."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators.validation import batch_acceptance, valid_readings
from fleetlens.plans import loading
from fleetlens.schemas import READING_COLUMNS
from fleetlens.sources import tables
from fleetlens.sources.inputs import TableSet
from fleetlens.workspace import new_work_dir, session_conf

UTC = timezone.utc


def same_multiset(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_loads_valid_rows_once_and_quarantines_the_rest(spark, small_dir):
    t = TableSet(spark, small_dir)
    paths = loading.LoadPaths.under(new_work_dir(spark, "test-ingest"))
    loading.import_readings(t.readings(), paths.readings)
    loading.ingest_batches(t.arrivals(), t.devices(), paths)
    loading.ingest_batches(t.arrivals(), t.devices(), paths)
    stored = tables.read_readings(spark, paths.readings)
    valid = valid_readings(t.arrivals(), t.devices()).select(*READING_COLUMNS)
    assert same_multiset(stored, t.readings().unionByName(valid))
    rejected = spark.read.parquet(paths.quarantine)
    assert rejected.count() == t.arrivals().count() - valid.count()
    assert rejected.where(F.size("failed_checks") == 0).count() == 0


def test_rerun_after_a_lost_load_log_rewrites_in_place(spark, small_dir):
    t = TableSet(spark, small_dir)
    root = new_work_dir(spark, "test-ingest-crash")
    paths = loading.LoadPaths.under(root)
    loading.ingest_batches(t.arrivals(), t.devices(), paths)
    # A second pipeline with the same table but no log replays every batch.
    replay = loading.LoadPaths(paths.readings, f"{root}/quarantine2", f"{root}/log2")
    loading.ingest_batches(t.arrivals(), t.devices(), replay)
    valid = valid_readings(t.arrivals(), t.devices()).select(*READING_COLUMNS)
    assert same_multiset(tables.read_readings(spark, paths.readings), valid)


def test_all_or_nothing_loads_only_clean_batches(spark, small_dir):
    t = TableSet(spark, small_dir)
    table = f"{new_work_dir(spark, 'test-aon')}/readings"
    report = loading.load_batches_all_or_nothing(t.arrivals(), t.devices(), table).cache()
    assert report.where("NOT accepted").count() > 0
    accepted = report.where("accepted").select("batch_id")
    expected = t.arrivals().join(accepted, "batch_id", "left_semi").select(*READING_COLUMNS)
    assert same_multiset(tables.read_readings(spark, table), expected)
    assert report.count() == t.arrivals().select("batch_id").distinct().count()
    assert same_multiset(report, batch_acceptance(t.arrivals(), t.devices()))


def test_append_counts_rows_and_keeps_null_times(spark, small_dir):
    t = TableSet(spark, small_dir)
    table = f"{new_work_dir(spark, 'test-append')}/readings"
    n = tables.append_readings(t.arrivals().select(*READING_COLUMNS), table)
    assert n == t.arrivals().count()
    stored = tables.read_stored_readings(spark, table)
    assert stored.count() == n
    assert stored.where("time IS NULL AND day IS NOT NULL").count() == 0
    assert stored.where("time IS NULL").count() == t.arrivals().where("time IS NULL").count()


def test_write_time_partitioned_leaves_an_existing_table_alone(spark, small_dir):
    t = TableSet(spark, small_dir)
    table = f"{new_work_dir(spark, 'test-ignore')}/readings"
    tables.write_time_partitioned(t.readings().limit(10), table)
    tables.write_time_partitioned(t.readings(), table)
    assert tables.read_stored_readings(spark, table).count() == 10


def test_scan_reads_only_overlapping_days(spark, small_dir):
    t = TableSet(spark, small_dir)
    table = f"{new_work_dir(spark, 'test-scan')}/readings"
    tables.write_time_partitioned(t.readings(), table)
    start, end = datetime(2026, 2, 20, tzinfo=UTC), datetime(2026, 2, 21, 6, tzinfo=UTC)
    df = tables.scan_time_range(spark, table, start, end)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in plan
    expected = t.readings().where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end)))
    assert same_multiset(df.select(*READING_COLUMNS), expected)


def test_layouts_keep_rows_and_sort_within_files(spark, small_dir):
    t = TableSet(spark, small_dir)
    for writer, keys in [
        (tables.cluster_by_device_time, ["device_id", "time"]),
        (tables.cluster_by_time, ["time"]),
        (tables.cluster_by_status_time, ["status", "time"]),
    ]:
        table = f"{new_work_dir(spark, 'test-layout')}/readings"
        writer(t.readings(), table)
        stored = tables.read_stored_readings(spark, table)
        assert same_multiset(stored.select(*READING_COLUMNS), t.readings())
        rows = stored.withColumn("f", F.input_file_name()).collect()
        by_file = {}
        for r in rows:
            by_file.setdefault(r["f"], []).append(r)
        for file_rows in by_file.values():
            prefix = [tuple(r[k] for k in keys[:-1]) for r in file_rows]
            assert prefix == sorted(prefix)
            for a, b in zip(file_rows, file_rows[1:]):
                if all(a[k] == b[k] for k in keys[:-1]):
                    assert a["time"] >= b["time"]


def test_layouts_hold_the_newest_rows_in_a_days_first_file(spark, medium_dir):
    t = TableSet(spark, medium_dir)
    table = f"{new_work_dir(spark, 'test-layout')}/readings"
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "80"}):
        tables.cluster_by_time(t.readings(), table)
    files = (
        tables.read_stored_readings(spark, table)
        .groupBy("day", F.input_file_name().alias("file"))
        .agg(F.min("time").alias("oldest"), F.max("time").alias("newest"))
        .orderBy("day", "file")
        .collect()
    )
    neighbours = [(a, b) for a, b in zip(files, files[1:]) if a["day"] == b["day"]]
    assert neighbours
    assert all(a["oldest"] >= b["newest"] for a, b in neighbours)


def test_missing_tables_read_as_empty_with_declared_columns(spark):
    path = f"{new_work_dir(spark, 'test-missing')}/nothing-here"
    devices = tables.read_devices(spark, path)
    readings = tables.read_readings(spark, path)
    assert devices.count() == 0 and readings.count() == 0
    assert devices.schema == schemas.DEVICES
    assert [f.name for f in readings.schema.fields] == READING_COLUMNS


def test_timestamps_are_written_with_statistics(spark, small_dir):
    import glob

    import pyarrow.parquet as pq

    t = TableSet(spark, small_dir)
    table = f"{new_work_dir(spark, 'test-stats')}/readings"
    tables.cluster_by_time(t.readings(), table)
    local = table.replace("file:", "")
    files = glob.glob(f"{local}/day=*/*.parquet")
    assert files
    meta = pq.ParquetFile(files[0]).metadata
    col = meta.row_group(0).column(0)
    assert col.path_in_schema == "time"
    assert col.statistics is not None and col.statistics.has_min_max


def test_a_run_writes_one_load_folder_per_day_and_compaction_keeps_every_row(spark, small_dir):
    t = TableSet(spark, small_dir)
    root = new_work_dir(spark, "test-compact")
    paths = loading.LoadPaths.under(root)
    loading.ingest_batches(t.arrivals(), t.devices(), paths)
    folders = F.regexp_extract(F.input_file_name(), "load_id=([^/]+)", 1)
    assert spark.read.parquet(paths.readings).select(folders).distinct().count() == 1

    separate = loading.LoadPaths.under(f"{root}/separate")
    loading.append_batches(t.arrivals(), separate)
    before = tables.read_stored_readings(spark, separate.readings)
    compacted = loading.compact_loads(separate, f"{root}/compacted")
    after = tables.read_stored_readings(spark, compacted.readings)
    assert same_multiset(before, after)
    assert len(after.inputFiles()) < len(before.inputFiles())
    loading.append_batches(t.arrivals(), compacted)
    assert tables.read_stored_readings(spark, compacted.readings).count() == after.count()


def test_one_reading_of_an_unknown_device_keeps_its_whole_load_out(spark):
    # Loads made up for the test: 1 brings a device with two readings, 2 also names a device nobody knows.
    devices = spark.createDataFrame(
        [(1, 7, "a", "sensor", "x"), (2, 8, "b", "sensor", "y")],
        "batch_id long, device_id long, device_name string, device_type string, location string",
    )
    at = datetime(2026, 3, 1, tzinfo=UTC)
    readings = spark.createDataFrame(
        [(1, at, 7, 1.0, 2.0, 3.0, None), (1, at, 7, 1.0, 2.0, 3.0, None), (2, at, 8, 1.0, 2.0, 3.0, None), (2, at, 99999, 1.0, 2.0, 3.0, None)],
        "batch_id long, time timestamp, device_id long, cpu_usage double, memory_usage double, temperature double, error_code int",
    )
    root = new_work_dir(spark, "test-joint")
    for _ in range(2):  # a repeated load adds nothing
        report = loading.load_devices_and_readings(devices, readings, f"{root}/devices", f"{root}/readings", at)
        assert {(r.batch_id, r.orphan_rows, r.accepted) for r in report.collect()} == {(1, 0, True), (2, 1, False)}
        assert [tuple(r) for r in tables.read_devices(spark, f"{root}/devices").select("device_id", "device_name").collect()] == [(7, "a")]
        stored = tables.read_readings(spark, f"{root}/readings")
        assert [(r.device_id, r.status) for r in stored.collect()] == [(7, "OK")] * 2


def test_overlapping_loads_store_each_batch_once(spark, small_dir):
    t = TableSet(spark, small_dir)
    table = f"{new_work_dir(spark, 'test-overlap')}/readings"
    whole = loading.batch_acceptance(t.arrivals(), t.devices()).where("accepted").orderBy("batch_id").limit(3)
    one, two, three = (r["batch_id"] for r in whole.collect())
    for batches in ([one, two], [two, three], [one, two, three]):
        loading.load_batches_all_or_nothing(t.arrivals().where(F.col("batch_id").isin(batches)), t.devices(), table)
    expected = t.arrivals().where(F.col("batch_id").isin(one, two, three)).select(*READING_COLUMNS)
    assert same_multiset(tables.read_readings(spark, table), expected)


def test_loads_that_give_one_id_to_two_devices_are_rejected(spark):
    at = datetime(2026, 3, 2, tzinfo=timezone.utc)
    # Made up: load 1 has two devices with id 7, load 2 is clean, load 3 takes an id of load 2 for another device.
    devices = spark.createDataFrame(
        [(1, 7, "a", "sensor", "x"), (1, 7, "b", "sensor", "x"), (2, 8, "c", "sensor", "x"), (2, 8, "c", "sensor", "x"), (4, 9, "d", "sensor", "x"), (3, 9, "e", "sensor", "x")],
        "batch_id long, device_id long, device_name string, device_type string, location string",
    )
    readings = spark.createDataFrame(
        [(1, at, 7, 1.0, 1.0, 1.0, None), (2, at, 8, 1.0, 1.0, 1.0, None), (3, at, 9, 1.0, 1.0, 1.0, None)],
        "batch_id long, time timestamp, device_id long, cpu_usage double, memory_usage double, temperature double, error_code int",
    )
    work = new_work_dir(spark, "test-clash")
    for _ in range(2):  # a repeat changes nothing
        report = loading.load_devices_and_readings(devices, readings, f"{work}/devices", f"{work}/readings", at)
        assert {r.batch_id: (r.accepted, r.clashing_devices) for r in report.collect()} == {1: (False, 2), 2: (True, 0), 3: (False, 1), 4: (False, 1)}
        assert [r.device_id for r in tables.read_devices(spark, f"{work}/devices").collect()] == [8]
        assert [r.device_id for r in tables.read_readings(spark, f"{work}/readings").collect()] == [8]


def test_several_tasks_share_the_files_of_many_small_loads(spark):
    at = datetime(2026, 3, 1, tzinfo=UTC)
    readings = spark.range(120).select(
        F.col("id").alias("batch_id"), F.lit(at).alias("received_at"), F.lit(at).alias("time"), F.col("id").alias("device_id"),
        *(F.lit(1.0).alias(c) for c in ("cpu_usage", "memory_usage", "temperature")), F.lit(0).alias("error_code"), F.lit("OK").alias("status"),
    )
    paths = loading.LoadPaths.under(new_work_dir(spark, "test-small-loads"))
    loading.append_batches(readings, paths)
    files = tables.read_stored_readings(spark, paths.readings).inputFiles()
    assert len(files) == 120
    assert len({f.rsplit("/part-", 1)[1][:5] for f in files}) > 1
    merged = tables.read_stored_readings(spark, loading.compact_loads(paths, f"{paths.readings}-merged").readings)
    assert len(merged.inputFiles()) == 1 and merged.count() == 120
