"""Each report against the same question stated in SQL and answered by DuckDB."""

from __future__ import annotations

import pytest

from fleetlens.plans import reports as R
from tests.compare import assert_same_rows

CASES = [
    (R.recent_readings_from_tables, R.RECENT_READINGS_SQL, True),
    (R.hottest_devices_from_tables, R.HOTTEST_DEVICES_SQL, True),
    (R.hottest_devices_with_location_from_tables, R.HOTTEST_DEVICES_WITH_LOCATION_SQL, True),
    (R.error_rates_from_tables, R.ERROR_RATES_SQL, True),
    (R.top_error_rates_from_tables, R.TOP_ERROR_RATES_SQL, True),
    (R.hourly_stats_from_tables, R.HOURLY_STATS_SQL, True),
    (R.fleet_cpu_raw_from_tables, R.FLEET_CPU_RAW_SQL, True),
    (R.fleet_cpu_rollup_from_tables, R.FLEET_CPU_ROLLUP_SQL, True),
    (R.fleet_temperature_rollup_from_tables, R.FLEET_TEMPERATURE_ROLLUP_SQL, True),
    (R.hourly_error_rate_trend_from_tables, R.HOURLY_ERROR_RATE_TREND_SQL, True),
    (R.watchlist_hourly_cpu_from_tables, R.WATCHLIST_HOURLY_CPU_SQL, False),
    (R.device_hourly_trend_from_tables, R.DEVICE_HOURLY_TREND_SQL, True),
    (R.fleet_summary_from_tables, R.FLEET_SUMMARY_SQL, True),
    (R.location_health_summary_from_tables, R.LOCATION_HEALTH_SUMMARY_SQL, True),
    (R.device_type_error_rates_from_tables, R.DEVICE_TYPE_ERROR_RATES_SQL, True),
    (R.device_health_scorecard_from_tables, R.DEVICE_HEALTH_SCORECARD_SQL, True),
    (R.multi_window_error_rates_from_tables, R.MULTI_WINDOW_ERROR_RATES_SQL, True),
    (R.status_breakdown_from_tables, R.STATUS_BREAKDOWN_SQL, True),
    (R.error_code_breakdown_from_tables, R.ERROR_CODE_BREAKDOWN_SQL, False),
    (R.find_device_from_tables, R.FIND_DEVICE_SQL, True),
    (R.device_latest_reading_from_tables, R.DEVICE_LATEST_READING_SQL, False),
    (R.silent_devices_from_tables, R.SILENT_DEVICES_SQL, True),
    (R.recent_problem_readings_from_tables, R.RECENT_PROBLEM_READINGS_SQL, False),
    (R.trailing_readings_from_tables, R.TRAILING_READINGS_SQL, False),
    (R.trailing_rollup_buckets_from_tables, R.TRAILING_ROLLUP_BUCKETS_SQL, False),
    (R.device_uptime_from_tables, R.DEVICE_UPTIME_SQL, True),
    (R.location_hourly_temperature_from_tables, R.LOCATION_HOURLY_TEMPERATURE_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_report_matches_sql(spark, request, job, sql, ordered, which):
    tables_dir = request.getfixturevalue(which)
    n = assert_same_rows(job(spark, tables_dir), sql, tables_dir, ordered=ordered)
    assert n > 0
