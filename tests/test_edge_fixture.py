"""The reports on the small edge-case fleet, in UTC and in a half-hour-offset session zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.time import lookback_cutoff
from fleetlens.operators.aggregates import hourly_rollup
from fleetlens.plans import reports as R
from fleetlens.plans.defaults import WEEK
from fleetlens.workspace import session_conf
from tests.fixtures import AS_OF, frames, ts

UTC = timezone.utc


@pytest.fixture(params=["UTC", "Asia/Kolkata"])
def fleet(spark, request):
    with session_conf(spark, {"spark.sql.session.timeZone": request.param}):
        yield frames(spark)


def utc(v):
    return v.astimezone(UTC) if isinstance(v, datetime) else v


def rows(df):
    return [tuple(utc(v) for v in r) for r in df.collect()]


def test_recent_readings_sees_only_the_later_reading(fleet):
    readings, devices = fleet
    out = rows(R.recent_readings(readings, devices, AS_OF))
    assert [r[0] for r in out] == [ts("2024-01-10 13:00:00")]


def test_hottest_devices_merges_shared_names(fleet):
    readings, devices = fleet
    assert rows(R.hottest_devices(readings, devices, AS_OF)) == [("device-002", 60.614), ("device-001", 40.005)]


def test_error_rates_count_code_zero_as_no_error(fleet):
    readings, devices = fleet
    assert rows(R.error_rates(readings, devices, AS_OF)) == [("device-002", 1, 2, 50.0), ("device-001", 2, 5, 40.0)]


def test_hottest_with_location_ranks_on_rounded_peak(fleet):
    readings, devices = fleet
    assert rows(R.hottest_devices_with_location(readings, devices, AS_OF)) == [
        ("device-002", "dc-1", 60.61),
        ("device-002", "dc-2", 60.61),
        ("device-001", "factory-1", 40.01),
    ]


def test_raw_and_rollup_cpu_differ_on_the_straddling_hour(fleet):
    readings, _ = fleet
    day = timedelta(hours=24)
    raw = rows(R.fleet_cpu_raw(readings, AS_OF, day))
    assert [r[1] for r in raw] == [10.0, 35.0, 50.0, 40.0]
    h = hourly_rollup(readings)
    assert [r[1] for r in rows(R.fleet_cpu_rollup(h, AS_OF, day))] == [50.0, 50.0, 40.0]


def test_fleet_cpu_buckets_with_a_week_look_back(fleet):
    readings, _ = fleet
    raw = rows(R.fleet_cpu_raw(readings, AS_OF, WEEK))
    assert [r[1] for r in raw] == [50.0, 35.0, 50.0, 40.0]
    h = hourly_rollup(readings)
    assert [r[1] for r in rows(R.fleet_cpu_rollup(h, AS_OF, WEEK))] == [50.0, 50.0, 50.0, 40.0]


def test_hourly_stats_drops_the_straddling_hour(fleet):
    readings, devices = fleet
    h = hourly_rollup(readings)
    out = rows(R.hourly_stats(h, devices, AS_OF))
    assert len(out) == 4
    assert min(r[0] for r in out) >= lookback_cutoff(AS_OF, timedelta(hours=24))


def test_watchlist_and_rollup_row_counts(spark, fleet):
    readings, devices = fleet
    h = hourly_rollup(readings)
    assert h.count() == 5
    names = spark.createDataFrame([("device-001",), ("device-002",), ("device-003",)], "device_name string")
    assert R.watchlist_hourly_cpu(h, devices, names, AS_OF, timedelta(hours=24)).count() == 4


def test_fleet_summary_and_its_empty_form(fleet):
    readings, devices = fleet
    assert rows(R.fleet_summary(readings, devices, AS_OF)) == [(3, 7, 34.29, 39.46, 3)]
    empty = readings.where(F.lit(False))
    assert rows(R.fleet_summary(empty, devices, AS_OF)) == [(0, 0, None, None, None)]
