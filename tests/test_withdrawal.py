"""Withdrawing loaded batches: stops, repeats and loading anew. All readings are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from fleetlens import schemas
from fleetlens.operators.aggregates import hourly_rollup
from fleetlens.plans import withdrawal
from fleetlens.plans.loading import LoadPaths, compact_loads, import_readings, ingest_batches
from fleetlens.plans.rollups import read_stored_rollup, refresh_loaded_hours, store_rollup
from fleetlens.sources.tables import read_readings, read_stored_readings, read_table
from fleetlens.workspace import new_work_dir

T0 = datetime(2026, 2, 1, tzinfo=timezone.utc)


def reading(hours, device, cpu=10.0):
    return (T0 + timedelta(hours=hours), device, cpu, 10.0, 30.0, None, "OK")


def contents(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def store(spark):
    """Stored readings and two batches that repeat one of them; batch 1 alone fills a day and has a reject."""
    work = new_work_dir(spark, "test-withdraw")
    paths = LoadPaths.under(work)
    devices = spark.createDataFrame([(d, "x", "s", "a", T0) for d in (1, 2)], schemas.DEVICES)
    import_readings(spark.createDataFrame([reading(0, 1), reading(0.5, 1, 20.0)], schemas.READINGS), paths.readings)
    first = [reading(0, 1), reading(0, 1), reading(1, 2), reading(30, 2), reading(2, 9)]
    second = [reading(0, 1), reading(3, 2)]
    arrivals = spark.createDataFrame([(1, T0, *r) for r in first] + [(2, T0 + timedelta(hours=1), *r) for r in second], schemas.ARRIVALS)
    ingest_batches(arrivals, devices, paths)
    store_rollup(hourly_rollup(read_readings(spark, paths.readings)), f"{work}/rollup")
    return work, paths, devices, arrivals


def test_only_the_rows_of_the_batch_go_and_it_can_be_loaded_anew(spark, store):
    work, paths, devices, arrivals = store
    before, rollup_before = contents(read_readings(spark, paths.readings)), contents(read_stored_rollup(spark, f"{work}/rollup"))
    faulty = withdrawal.batches_received(arrivals, T0, T0 + timedelta(minutes=1))
    report, after = withdrawal.withdraw_batches(faulty, paths, f"{work}/rollup", f"{work}/record", work)
    got = sorted((r.bucket.timestamp(), r.device_id, r.removed_readings, r.sample_count, r.avg_cpu_usage) for r in report.collect())
    hour = lambda h: (T0 + timedelta(hours=h)).timestamp()
    assert got == [(hour(0), 1, 2, 3, pytest.approx(40 / 3)), (hour(1), 2, 1, 0, None), (hour(30), 2, 1, 0, None)]

    left = spark.createDataFrame([reading(0, 1), reading(0, 1), reading(0.5, 1, 20.0), reading(3, 2)], schemas.READINGS)
    assert contents(read_readings(spark, paths.readings)) == contents(left)
    assert contents(read_stored_rollup(spark, f"{work}/rollup")) == contents(hourly_rollup(left))
    assert read_table(spark, after.quarantine, schemas.ARRIVALS).count() == 0

    ingest_batches(arrivals, devices, after)
    refresh_loaded_hours(read_stored_readings(spark, paths.readings), arrivals.where("device_id < 9"), f"{work}/rollup", work)
    for _ in range(2):  # the withdrawal is done, so repeating it leaves the new load alone
        assert contents(read_readings(spark, paths.readings)) == before
        assert contents(read_stored_rollup(spark, f"{work}/rollup")) == rollup_before
        assert read_table(spark, after.quarantine, schemas.ARRIVALS).count() == 1
        withdrawal.withdraw_batches(faulty, paths, f"{work}/rollup", f"{work}/record", work)


@pytest.mark.parametrize("step", ["_remove_recorded", "empty_folders", "refresh_loaded_hours"])
def test_a_stopped_withdrawal_is_finished_by_the_next_run(spark, store, step):
    work, paths, _, arrivals = store
    faulty = arrivals.where("batch_id = 1")

    def stop(*args):
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as m:
        m.setattr(withdrawal, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            withdrawal.withdraw_batches(faulty, paths, f"{work}/rollup", f"{work}/record", work)
    report, _ = withdrawal.withdraw_batches(faulty, paths, f"{work}/rollup", f"{work}/record", work)
    assert sorted(r.removed_readings for r in report.collect()) == [1, 1, 2]
    left = read_readings(spark, paths.readings)
    assert left.count() == 4
    assert contents(read_stored_rollup(spark, f"{work}/rollup")) == contents(hourly_rollup(left))


def test_batches_stay_known_after_compaction_and_unknown_ones_change_nothing(spark, store):
    work, paths, _, arrivals = store
    paths = compact_loads(paths, f"{work}/compacted")
    nothing, paths = withdrawal.withdraw_batches(arrivals.where("batch_id > 2"), paths, f"{work}/rollup", f"{work}/none", work)
    assert nothing.count() == 0 and read_readings(spark, paths.readings).count() == 8
    withdrawal.withdraw_batches(arrivals.where("batch_id = 2"), paths, f"{work}/rollup", f"{work}/record", work)
    assert read_readings(spark, paths.readings).count() == 6
