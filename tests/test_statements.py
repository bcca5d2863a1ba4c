"""Quality, registry, rollup and series jobs against the same question stated in SQL and answered by DuckDB."""

from __future__ import annotations

import pytest

from fleetlens.plans import corrections
from fleetlens.plans import health as H
from fleetlens.plans import incidents as I
from fleetlens.plans import loading as L
from fleetlens.plans import quality as Q
from fleetlens.plans import registry as G
from fleetlens.plans import reseeding, retention
from fleetlens.plans import rollups as R
from fleetlens.plans import series as S
from fleetlens.plans import withdrawal
from tests.compare import assert_same_rows

CASES = [
    (Q.duplicate_readings_report_from_tables, Q.DUPLICATE_READINGS_REPORT_SQL),
    (Q.readings_after_as_of_from_tables, Q.READINGS_AFTER_AS_OF_SQL),
    (Q.replayed_arrivals_from_tables, Q.REPLAYED_ARRIVALS_SQL),
    (Q.arrival_lag_summary_from_tables, Q.ARRIVAL_LAG_SUMMARY_SQL),
    (Q.shared_device_names_from_tables, Q.SHARED_DEVICE_NAMES_SQL),
    (Q.device_labels_from_tables, Q.DEVICE_LABELS_SQL),
    (Q.clamp_readings_from_tables, Q.CLAMP_READINGS_SQL),
    (Q.null_violations_from_tables, Q.NULL_VIOLATIONS_SQL),
    (Q.orphan_readings_from_tables, Q.ORPHAN_READINGS_SQL),
    (Q.readings_before_install_from_tables, Q.READINGS_BEFORE_INSTALL_SQL),
    (Q.repeated_signups_from_tables, Q.REPEATED_SIGNUPS_SQL),
    (Q.out_of_range_readings_from_tables, Q.OUT_OF_RANGE_READINGS_SQL),
    (Q.batch_load_audit_from_tables, Q.BATCH_LOAD_AUDIT_SQL),
    (Q.late_rows_outside_window_from_tables, Q.LATE_ROWS_OUTSIDE_WINDOW_SQL),
    (R.key_violations_from_tables, Q.KEY_VIOLATIONS_SQL),
    (G.register_new_devices_from_tables, G.REGISTER_NEW_DEVICES_SQL),
    (G.seed_devices_if_absent_from_tables, G.SEED_DEVICES_IF_ABSENT_SQL),
    (R.backfill_hourly_rollup_from_tables, R.BACKFILL_HOURLY_ROLLUP_SQL),
    (R.reconcile_rollup_from_tables, R.RECONCILE_ROLLUP_SQL),
    (R.daily_device_rollup_from_tables, R.DAILY_DEVICE_ROLLUP_SQL),
    (R.rollup_freshness_from_tables, R.ROLLUP_FRESHNESS_SQL),
    (S.clamped_load_level_from_tables, S.CLAMPED_LOAD_LEVEL_SQL),
    (S.floored_memory_level_from_tables, S.FLOORED_MEMORY_LEVEL_SQL),
    (S.time_grid_from_tables, S.TIME_GRID_SQL),
    (S.reporting_gaps_from_tables, S.REPORTING_GAPS_SQL),
    (S.gap_filled_hourly_series_from_tables, S.GAP_FILLED_HOURLY_SERIES_SQL),
    (H.memory_leaks_from_tables, H.MEMORY_LEAKS_SQL),
    (H.heat_beyond_load_from_tables, H.HEAT_BEYOND_LOAD_SQL),
    (H.devices_failing_together_from_tables, H.DEVICES_FAILING_TOGETHER_SQL),
    (I.error_incidents_from_tables, I.ERROR_INCIDENTS_SQL),
    (I.temperature_spikes_from_tables, I.TEMPERATURE_SPIKES_SQL),
    (corrections.recalibrate_temperatures_from_tables, corrections.RECALIBRATE_TEMPERATURES_SQL),
    (reseeding.merge_reseeded_devices_from_tables, reseeding.MERGE_RESEEDED_DEVICES_SQL),
    (retention.expire_old_readings_from_tables, retention.EXPIRE_OLD_READINGS_SQL),
    (L.compact_reading_loads_from_tables, L.COMPACT_READING_LOADS_SQL),
    (withdrawal.undo_reading_batches_from_tables, withdrawal.UNDO_READING_BATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_job_matches_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)
