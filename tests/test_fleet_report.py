"""The fleet report: sections equal their own reports, and loading first equals reporting on the union."""

from __future__ import annotations

from fleetlens.operators.validation import valid_readings
from fleetlens.plans import fleet_report, reports
from fleetlens.plans.defaults import REPORT_AS_OF
from fleetlens.schemas import READING_COLUMNS
from fleetlens.sources.inputs import TableSet


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sections_are_the_section_reports(spark, medium_dir):
    t = TableSet(spark, medium_dir)
    out = fleet_report.fleet_report_from_tables(spark, medium_dir)
    summary = out.where("section = 'summary'").select(
        "total_devices", "total_readings", "avg_cpu", "avg_temp", "total_errors"
    )
    assert same(summary, reports.fleet_summary(t.readings(), t.devices(), REPORT_AS_OF))
    hottest = out.where("section = 'hottest'").select("device_name", "location", "max_temp")
    assert same(hottest, reports.hottest_devices_with_location(t.readings(), t.devices(), REPORT_AS_OF))
    errors = out.where("section = 'error_rates'").select("device_name", "errors", "total", "error_rate_pct")
    assert same(errors, reports.top_error_rates(t.readings(), t.devices(), REPORT_AS_OF))
    assert out.where("section = 'watchlist'").count() == reports.watchlist_hourly_cpu_from_tables(
        spark, medium_dir
    ).count()


def test_report_after_load_equals_report_over_readings_and_valid_arrivals(spark, small_dir):
    t = TableSet(spark, small_dir)
    loaded = fleet_report.report_after_load_from_tables(spark, small_dir)
    union = t.readings().unionByName(valid_readings(t.arrivals(), t.devices()).select(*READING_COLUMNS))
    direct = fleet_report.fleet_report(union, t.devices(), t.watchlists(), REPORT_AS_OF)
    assert same(loaded, direct)
