"""Refreshing, rebuilding and merging the stored rollup, checked against direct recomputation."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.time import instant, refresh_window, time_bucket
from fleetlens.operators.aggregates import hourly_rollup
from fleetlens.operators.filters import time_between
from fleetlens.operators.validation import valid_readings
from fleetlens.plans import rollups
from fleetlens.plans.defaults import REPORT_AS_OF
from fleetlens.schemas import ROLLUP_COLUMNS
from fleetlens.sources import tables
from fleetlens.sources.inputs import TableSet
from fleetlens.workspace import new_work_dir

UTC = timezone.utc


def same_rows(a, b) -> bool:
    cols = ROLLUP_COLUMNS
    a, b = a.select(*cols), b.select(*cols)
    rounded = [F.col(c) if c in ("bucket", "device_id", "sample_count", "error_count") else F.round(c, 9) for c in cols]
    a, b = a.select(*rounded), b.select(*rounded)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def stored_copy(spark, t):
    work = new_work_dir(spark, "test-rollup")
    path = f"{work}/rollup"
    rollups.store_rollup(t.rollup_snapshot(), path)
    return work, path


def test_refresh_rebuilds_window_keeps_the_rest_and_is_idempotent(spark, small_dir):
    t = TableSet(spark, small_dir)
    work, path = stored_copy(spark, t)
    start, end = rollups.refresh_rollup(t.readings(), path, REPORT_AS_OF, work)
    first = rollups.read_stored_rollup(spark, path).cache()
    first.count()
    in_window = (F.col("bucket") >= instant(start)) & (F.col("bucket") < instant(end))
    assert same_rows(first.where(~in_window), t.rollup_snapshot().where(~in_window))
    assert same_rows(first.where(in_window), hourly_rollup(time_between(t.readings(), start, end)))
    rollups.refresh_rollup(t.readings(), path, REPORT_AS_OF, work)
    assert same_rows(rollups.read_stored_rollup(spark, path), first)


def test_rebuild_clears_a_day_left_without_readings(spark, small_dir):
    t = TableSet(spark, small_dir)
    work, path = stored_copy(spark, t)
    day = datetime(2026, 2, 10, tzinfo=UTC)
    # Readings with that whole day taken out: its stored hours must disappear.
    readings = t.readings().where((F.col("time") < instant(day)) | (F.col("time") >= instant(day + timedelta(days=1))))
    rollups.rebuild_rollup_range(readings, path, day, day + timedelta(days=1), work)
    after = rollups.read_stored_rollup(spark, path)
    in_day = (F.col("bucket") >= instant(day)) & (F.col("bucket") < instant(day + timedelta(days=1)))
    assert t.rollup_snapshot().where(in_day).count() > 0
    assert after.where(in_day).count() == 0
    assert same_rows(after.where(~in_day), t.rollup_snapshot().where(~in_day))


def test_sample_counts_add_up_to_the_raw_count(spark, small_dir):
    readings = TableSet(spark, small_dir).readings()
    total = hourly_rollup(readings).agg(F.sum("sample_count")).first()[0]
    assert total == readings.count()


def test_merge_increment_combines_partials(spark, small_dir):
    t = TableSet(spark, small_dir)
    work, path = stored_copy(spark, t)
    valid = valid_readings(t.arrivals(), t.devices()).select(*schemas.READING_COLUMNS)
    increment = hourly_rollup(valid)
    rollups.upsert_increment(increment, path, work)
    merged = rollups.read_stored_rollup(spark, path)
    snap = t.rollup_snapshot()
    keys = ["bucket", "device_id"]
    only_snap = snap.join(increment.select(*keys), keys, "left_anti")
    only_inc = increment.join(snap.select(*keys), keys, "left_anti")
    assert same_rows(merged.join(only_snap.select(*keys), keys, "left_semi"), only_snap)
    assert same_rows(merged.join(only_inc.select(*keys), keys, "left_semi"), only_inc)
    both = snap.alias("s").join(increment.alias("i"), keys)
    expect = both.select(
        *keys,
        *[
            ((F.col(f"s.{c}") * F.col("s.sample_count") + F.col(f"i.{c}") * F.col("i.sample_count"))
             / (F.col("s.sample_count") + F.col("i.sample_count"))).alias(c)
            for c in ["avg_cpu_usage", "avg_memory_usage", "avg_temperature"]
        ],
        F.greatest("s.max_cpu_usage", "i.max_cpu_usage").alias("max_cpu_usage"),
        F.greatest("s.max_temperature", "i.max_temperature").alias("max_temperature"),
        (F.col("s.sample_count") + F.col("i.sample_count")).alias("sample_count"),
        (F.col("s.error_count") + F.col("i.error_count")).alias("error_count"),
    )
    assert same_rows(merged.join(expect.select(*keys), keys, "left_semi"), expect)
    assert merged.count() == snap.count() + only_inc.count()


def test_late_rows_refresh_only_touched_in_window_hours(spark, small_dir):
    t = TableSet(spark, small_dir)
    work, path = stored_copy(spark, t)
    valid = valid_readings(t.arrivals(), t.devices()).select(*schemas.READING_COLUMNS)
    readings = t.readings().unionByName(valid)
    keys = rollups.refresh_touched_hours(readings, valid, path, REPORT_AS_OF, work).cache()
    after = rollups.read_stored_rollup(spark, path)
    k = ["bucket", "device_id"]
    start, end = refresh_window(REPORT_AS_OF)
    fresh = hourly_rollup(readings.withColumn("b", time_bucket("time")).join(
        keys.withColumnRenamed("bucket", "b"), ["b", "device_id"], "left_semi").drop("b"))
    assert keys.count() > 0
    assert same_rows(after.join(keys, k, "left_semi"), fresh)
    untouched = t.rollup_snapshot().join(keys, k, "left_anti")
    assert same_rows(after.join(keys, k, "left_anti"), untouched)
    assert keys.where((F.col("bucket") < instant(start)) | (F.col("bucket") >= instant(end))).count() == 0


def test_stale_buckets_flag_every_kind_of_disagreement(spark, small_dir):
    t = TableSet(spark, small_dir)
    keys = ["bucket", "device_id"]
    fresh, stored = hourly_rollup(t.readings()), t.rollup_snapshot()
    found = rollups.stale_rollup_buckets(t.readings(), stored)
    assert found.where("issue = 'missing'").join(stored, keys, "left_semi").count() == 0
    assert found.where("issue = 'extra'").join(fresh, keys, "left_semi").count() == 0
    changed = found.where("issue = 'changed'")
    assert changed.join(stored, keys, "left_semi").join(fresh, keys, "left_semi").count() == changed.count()
    fresh = hourly_rollup(t.readings()).where(F.col("bucket") < instant(datetime(2026, 2, 28, tzinfo=UTC)))
    assert rollups.stale_rollup_buckets(t.readings(), fresh).count() == 0


def test_loaded_hours_are_recomputed_however_old(spark, small_dir):
    t = TableSet(spark, small_dir)
    work = new_work_dir(spark, "test-loaded-hours")
    tables.write_time_partitioned(t.readings(), f"{work}/readings")
    rollups.store_rollup(t.rollup_snapshot(), f"{work}/rollup")
    readings = tables.read_stored_readings(spark, f"{work}/readings")
    new_rows = t.readings().where("device_id = 1")
    rollups.refresh_loaded_hours(readings, new_rows, f"{work}/rollup", work)
    after = tables.read_table(spark, f"{work}/rollup", schemas.STORED_ROLLUP)
    recomputed = hourly_rollup(new_rows)
    assert recomputed.where(F.col("bucket") < instant(refresh_window(REPORT_AS_OF)[0])).count() > 0
    assert same_rows(after.join(recomputed, ["bucket", "device_id"], "left_semi"), recomputed)
