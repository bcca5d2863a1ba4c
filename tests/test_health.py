"""Signs of failing hardware on small made-up fleets: ends of rises, unusable readings, and blocks of devices."""

from __future__ import annotations

import itertools
import random
from datetime import date, datetime, timedelta, timezone

import pytest

from fleetlens import schemas
from fleetlens.operators import health

T0 = datetime(2026, 2, 1, tzinfo=timezone.utc)


def reading(hours, device, cpu=10.0, memory=10.0, heat=30.0, code=None):
    return (T0 + timedelta(hours=hours), device, cpu, memory, heat, code, "OK")


def test_a_rise_ends_at_a_gap_a_level_day_and_a_restart(spark):
    floors = {1: [1, 2, 3, 4, 5, 5, 6, 7, 8, 9, 2], 2: [1, 2, 3, 4, None, 5, 6], 3: [5, 6, 7, 8, 9, 10]}
    rows = [reading(24 * d + h, device, memory=float(v + h)) for device, days in floors.items() for d, v in enumerate(days) if v for h in (0, 5)]
    rows += [reading(24 * 3, 3, memory=float("nan")), reading(24 * 3 + 1, 3, memory=float("-inf"))]
    got = sorted(map(tuple, health.memory_leaks(spark.createDataFrame(rows, schemas.READINGS)).collect()))
    assert got == [
        (1, date(2026, 2, 1), date(2026, 2, 5), 5, 1.0, 5.0),
        (1, date(2026, 2, 6), date(2026, 2, 10), 5, 5.0, 9.0),
        (3, date(2026, 2, 1), date(2026, 2, 6), 6, 5.0, 10.0),
    ]


def test_excess_heat_is_measured_from_the_line_of_earlier_readings(spark):
    rows = [reading(h, 1, cpu=float(h), heat=20 + 0.5 * h) for h in range(20)] + [reading(60, 1, cpu=40.0, heat=47.0)]
    rows += [reading(h, 1, cpu=250.0, heat=90.0) for h in range(20)] + [reading(61, 1, heat=float("nan")), reading(61, 1, heat=-1.0)]
    rows += [reading(h, 2) for h in range(70)]  # never any other load
    rows += [reading(h, 3, cpu=float(h)) for h in range(9)] + [reading(60, 3)]  # too few to fit a line
    got = health.heat_beyond_load(spark.createDataFrame(rows, schemas.READINGS), T0 + timedelta(hours=72)).collect()
    assert [tuple(r) for r in got] == [(1, 20, 1, pytest.approx(0.5), pytest.approx(7.0))]


@pytest.mark.parametrize("block", [3, 2048])
def test_pairs_are_whole_over_any_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(health, "BLOCK_DEVICES", block)
    draw = random.Random(2)
    failed = {d: set(draw.sample(range(48), draw.choice([1, 5, 20]))) for d in range(24)} | {24: set(range(48))}
    site = {d: None if d == 5 else "ab"[d % 3 // 2] for d in failed}
    rows = [reading(h, d, code=7) for d, hours in failed.items() for h in hours for _ in range(2)] + [reading(h, 1, code=0) for h in range(48)]
    devices = spark.createDataFrame([(d, "x", "s", site[d], T0) for d in failed], schemas.DEVICES)
    got = health.devices_failing_together(spark.createDataFrame(rows, schemas.READINGS), devices, T0, T0 + timedelta(hours=48)).collect()
    want = {}
    for a, b in itertools.combinations(failed, 2):
        both, chance = len(failed[a] & failed[b]), len(failed[a]) * len(failed[b])
        if site[a] and site[a] == site[b] and both >= 2 and both * 48 > chance:
            want[a, b] = (site[a], len(failed[a]), len(failed[b]), both, pytest.approx(both * 48 / chance))
    assert len(got) == len(want) > 10
    assert {(r.device_a, r.device_b): (r.location, r.hours_a, r.hours_b, r.shared_hours, r.lift) for r in got} == want


def test_no_readings_give_no_signs(spark):
    readings, devices = spark.createDataFrame([], schemas.READINGS), spark.createDataFrame([], schemas.DEVICES)
    assert health.memory_leaks(readings).count() == 0 and health.heat_beyond_load(readings, T0).count() == 0
    assert health.devices_failing_together(readings, devices, T0, T0 + timedelta(hours=48)).count() == 0
