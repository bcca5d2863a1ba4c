"""Retrying quarantined rows and correcting temperatures: repeats and stops in between. All rows are made up."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from fleetlens import schemas
from fleetlens.operators.aggregates import hourly_rollup
from fleetlens.plans import corrections
from fleetlens.plans.loading import LoadPaths, import_readings, ingest_batches
from fleetlens.plans.rollups import read_stored_rollup, store_rollup
from fleetlens.sources.tables import read_readings, read_table
from fleetlens.workspace import new_work_dir

T0 = datetime(2026, 2, 1, tzinfo=timezone.utc)


def reading(hours, device, heat=30.0):
    return (T0 + timedelta(hours=hours), device, 10.0, 10.0, heat, None, "OK")


def contents(df):
    return sorted(map(str, df.collect()))


def test_rows_leave_the_quarantine_once_their_device_is_registered(spark):
    paths = LoadPaths.under(new_work_dir(spark, "test-retry"))
    devices = spark.createDataFrame([(d, "x", "s", "a", T0) for d in (1, 2)], schemas.DEVICES)
    rows = [(1, T0, *reading(h, d)) for h, d in ((0, 1), (1, 2), (1, 2), (30, 2), (2, 3), (3, None))]
    rows += [(2, T0, *reading(4, 2)[:6], None), (2, T0, *reading(4, 3)[:6], None)]
    arrivals = spark.createDataFrame(rows, schemas.ARRIVALS)
    ingest_batches(arrivals, devices.where("device_id = 1"), paths)
    for _ in range(2):  # the second time stands for a repeat after a stop
        report, after = corrections.retry_quarantined(devices, paths, f"{paths.quarantine}-2")
        got = sorted((r.device_id or 0, r.loaded, r.problems) for r in report.collect())
        assert got == [(0, False, ["device_id"]), (2, False, ["status"]), *[(2, True, [])] * 3, (3, False, ["status", "unregistered"]), (3, False, ["unregistered"])]
        assert read_readings(spark, paths.readings).count() == 4 and read_table(spark, after.quarantine, schemas.ARRIVALS).count() == 4
    report, _ = corrections.retry_quarantined(devices, after, f"{paths.quarantine}-3")
    assert report.where("loaded").count() == 0 and read_readings(spark, paths.readings).count() == 4


def test_a_stopped_correction_subtracts_once(spark, monkeypatch):
    work = new_work_dir(spark, "test-correct")
    rows = [reading(h, d, float(h)) for h in range(0, 72, 6) for d in (1, 2)] + [reading(30, 1, float("nan")), reading(24, 1, 24.0)]
    readings = spark.createDataFrame(rows, schemas.READINGS)
    import_readings(readings, f"{work}/readings")
    store_rollup(hourly_rollup(readings), f"{work}/rollup")
    faulty = spark.createDataFrame([(1, "x", "s", "a", T0)] * 2, schemas.DEVICES)

    def correct():
        span = (T0 + timedelta(hours=24), T0 + timedelta(hours=48))
        return corrections.correct_temperatures(faulty, *span, 2.0, f"{work}/readings", f"{work}/rollup", f"{work}/record", work)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(corrections, "refresh_loaded_hours", stop)
        with pytest.raises(KeyboardInterrupt):
            correct()
    right = spark.createDataFrame([(*r[:4], r[4] - 2 * (r[1] == 1 and 24 <= (r[0] - T0) / timedelta(hours=1) < 48), *r[5:]) for r in rows], schemas.READINGS)
    for _ in range(2):
        assert {(r.bucket.day, r.device_id) for r in correct().collect()} == {(2, 1)}
        assert contents(read_readings(spark, f"{work}/readings")) == contents(right)
        assert contents(read_stored_rollup(spark, f"{work}/rollup")) == contents(hourly_rollup(right))
