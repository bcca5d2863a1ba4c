"""Expiring readings and merging reseeded devices: repeats, stops in between, and untouched days. All rows are made up."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from fleetlens import schemas
from fleetlens.operators.aggregates import hourly_rollup
from fleetlens.plans import reseeding, retention
from fleetlens.plans.rollups import read_stored_rollup, store_rollup
from fleetlens.sources.tables import read_readings, write_loads
from fleetlens.workspace import new_work_dir

UTC = timezone.utc
T0 = datetime(2026, 2, 1, tzinfo=UTC)
AS_OF = T0 + timedelta(days=17, hours=5)  # the first three days have expired


def reading(day, device, cpu, minute=0):
    return (T0 + timedelta(days=day, hours=3, minutes=minute), device, cpu, 10.0, 30.0, None, "OK")


@pytest.fixture
def store(spark):
    """Two loads per day, a rollup of all but the last day, and the folder they are in."""
    work = new_work_dir(spark, "test-store")
    rows = [(*reading(day, device, 10.0 * device + load, load), f"load {load}%") for day in range(6) for device in (1, 2, 3) for load in (0, 1)]
    schema = schemas.T.StructType([*schemas.READINGS.fields, schemas.T.StructField("load_id", schemas.T.StringType())])
    readings = spark.createDataFrame(rows, schema)
    write_loads(readings, f"{work}/readings")
    store_rollup(hourly_rollup(readings.where("time < '2026-02-06'")), f"{work}/rollup")
    return work


def expire(spark, work):
    out = retention.expire_old_readings(spark, f"{work}/readings", f"{work}/rollup", f"{work}/log", AS_OF, new_work_dir(spark, "test-expire"))
    return sorted((r.day.day, r.removed_readings, r.rollup_rows, r.rollup_samples) for r in out.collect())


def contents(df):
    return sorted(map(str, df.collect()))


def files(spark, path, days):
    return {f for f in spark.read.parquet(path).inputFiles() if any(f"day=2026-02-0{d}" in f for d in days)}


def test_expired_days_leave_their_history_and_later_days_untouched(spark, store):
    later, rollup = files(spark, f"{store}/readings", (4, 5, 6)), contents(read_stored_rollup(spark, f"{store}/rollup"))
    assert expire(spark, store) == [(day, 6, 3, 6) for day in (1, 2, 3)]
    assert read_readings(spark, f"{store}/readings").count() == 18 and files(spark, f"{store}/readings", (4, 5, 6)) == later
    assert expire(spark, store) == []
    assert contents(read_stored_rollup(spark, f"{store}/rollup")) == rollup


def test_a_stopped_expiry_is_finished_without_losing_history(spark, store, monkeypatch):
    rollup = contents(read_stored_rollup(spark, f"{store}/rollup"))
    empty_days = retention.empty_days

    def stop_early(spark, path, days):  # one of a day's two loads is gone when the run stops
        load = f"{path}/day=2026-02-01/load_id=load 0%25"
        spark.createDataFrame([], schemas.READINGS).coalesce(1).write.mode("overwrite").parquet(load)
        raise KeyboardInterrupt

    monkeypatch.setattr(retention, "empty_days", stop_early)
    with pytest.raises(KeyboardInterrupt):
        expire(spark, store)
    assert read_readings(spark, f"{store}/readings").count() == 33
    monkeypatch.setattr(retention, "empty_days", empty_days)
    assert expire(spark, store) == [(day, 6, 3, 6) for day in (1, 2, 3)]
    assert contents(read_stored_rollup(spark, f"{store}/rollup")) == rollup


def test_readings_that_arrive_after_expiry_are_added_to_the_history(spark, store):
    expire(spark, store)
    late = spark.createDataFrame([(*reading(1, 2, 50.0), "late")], "time timestamp, device_id long, cpu_usage double, memory_usage double, temperature double, error_code int, status string, load_id string")
    write_loads(late, f"{store}/readings")
    assert expire(spark, store) == [(2, 1, 3, 7)]
    hour = read_stored_rollup(spark, f"{store}/rollup").where("device_id = 2 and sample_count = 3").first()
    assert hour.avg_cpu_usage == pytest.approx((20 + 21 + 50) / 3)


def test_merging_moves_rows_once_and_rewrites_only_their_days(spark, store):
    devices = [(1, "a", "s", "x", T0), (2, "b", "s", "x", T0), (3, "a", "g", "y", T0), (7, "A", "s", "x", T0), (8, None, "s", "x", T0), (9, None, "s", "x", T0)]
    spark.createDataFrame(devices, schemas.DEVICES).write.parquet(f"{store}/devices")
    extra = spark.createDataFrame([(*reading(8, 2, 5.0), "new")], "time timestamp, device_id long, cpu_usage double, memory_usage double, temperature double, error_code int, status string, load_id string")
    write_loads(extra, f"{store}/readings")  # a day without a device that leaves
    untouched = files(spark, f"{store}/readings", (9,))

    def merge(given, merged):
        out = reseeding.merge_reseeded_devices(f"{store}/{given}", f"{store}/{merged}", f"{store}/readings", f"{store}/rollup", new_work_dir(spark, "test-merge"))
        return {r.device_id: tuple(r)[5:] for r in out.collect()}

    want = {1: (1, 24, 5, 20), 2: (0, 13, 5, 10), 7: (0, 0, 0, 0), 8: (0, 0, 0, 0), 9: (0, 0, 0, 0)}
    assert merge("devices", "merged") == want and files(spark, f"{store}/readings", (9,)) == untouched
    hour = read_stored_rollup(spark, f"{store}/rollup").where("device_id = 1").first()
    assert (hour.avg_cpu_usage, hour.max_cpu_usage, hour.sample_count) == (pytest.approx(20.5), 31.0, 4)
    stored = files(spark, f"{store}/readings", range(1, 10))
    assert merge("devices", "merged") == want  # a run repeated after a stop
    assert merge("merged", "merged again") == {d: (0, *r[1:]) for d, r in want.items()}
    assert files(spark, f"{store}/readings", range(1, 10)) == stored
