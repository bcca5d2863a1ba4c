"""Physical plans: filters reach the scan, top-k stays a bounded sort, reports stay on the JVM."""

from __future__ import annotations

import pytest

from fleetlens.plans import fleet_report, reports
from fleetlens.sources.inputs import TableSet

REPORTS = [
    reports.recent_readings_from_tables,
    reports.hottest_devices_from_tables,
    reports.error_rates_from_tables,
    reports.hourly_stats_from_tables,
    reports.fleet_cpu_raw_from_tables,
    reports.fleet_cpu_rollup_from_tables,
    reports.find_device_from_tables,
    reports.hottest_devices_with_location_from_tables,
    reports.top_error_rates_from_tables,
    reports.watchlist_hourly_cpu_from_tables,
    reports.fleet_summary_from_tables,
    fleet_report.fleet_report_from_tables,
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_reports_evaluate_no_python(spark, small_dir, job):
    plan = physical(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_time_filter_and_columns_reach_the_scan(spark, small_dir):
    df = reports.hottest_devices_from_tables(spark, small_dir)
    df.collect()
    plan = physical(df)
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan
    assert "ReadSchema: struct<time:timestamp,device_id:bigint,temperature:double>" in plan


def test_top_k_is_a_bounded_sort(spark, small_dir):
    for job in (reports.hottest_devices_from_tables, reports.top_error_rates_from_tables):
        plan = physical(job(spark, small_dir))
        assert "TakeOrderedAndProject" in plan


def test_recent_rollup_reads_only_recent_rows(spark, small_dir):
    df = reports.hourly_stats_from_tables(spark, small_dir)
    plan = physical(df)
    assert "GreaterThanOrEqual(time,2026-03-01 13:00:00.0)" in plan


def test_fleet_report_shares_one_pass_over_the_readings(spark, small_dir):
    df = fleet_report.fleet_report_from_tables(spark, small_dir)
    plan = physical(df)
    # The per-device totals are read back from their checkpoint; only the
    # watchlist's recent hours still scan the readings.
    assert plan.count("telemetry_readings.parquet") == 1


def test_per_device_totals_are_aggregated_before_the_registry_join(spark, small_dir):
    t = TableSet(spark, small_dir)
    df = reports.error_rates(t.readings(), t.devices(), reports.REPORT_AS_OF)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    join_at = plan.find("Join")
    partial_at = plan.find("partial_count")
    assert join_at != -1 and partial_at > join_at
