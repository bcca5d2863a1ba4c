"""Order-dependent operators against straightforward sequential versions.

The readings are made up for the test: one busy device spread over many range
partitions, a quiet one, a single-reading one, ties in time, NaN measures and
exact repeats.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from fleetlens import schemas
from fleetlens.operators import series as S
from fleetlens.workspace import session_conf

UTC = timezone.utc
T0 = datetime(2026, 2, 1, tzinfo=UTC)
MANY_PARTITIONS = {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.coalescePartitions.enabled": "false"}


def made_up_readings():
    rnd = random.Random(7)
    rows = []
    t = T0
    for i in range(600):
        t += timedelta(minutes=rnd.choice([0, 1, 5, 5, 5, 40]))
        cpu = rnd.choice([float("nan"), 150.0, -1.0]) if i % 97 == 0 else rnd.uniform(0, 100)
        rows.append((t, 1, cpu, rnd.uniform(0, 4096), 30.0, None, "OK"))
        if i % 50 == 0:
            rows.append(rows[-1])
    for k in range(20):
        rows.append((T0 + timedelta(hours=3 * k), 2, 90.0 - k, 100.0 + k, 30.0, None, "OK"))
    rows.append((T0, 3, 10.0, 10.0, 30.0, None, "OK"))
    return rows


def sequential_levels(rows, value_index, delta, start, lo, hi):
    def order(r):
        v = r[value_index]
        return (r[1], r[0], (1, 0.0) if math.isnan(v) else (0, v))

    out = []
    level = None
    current = None
    for r in sorted(rows, key=order):
        if r[1] != current:
            current, level = r[1], start
        d = delta(r[value_index])
        d = 0.0 if math.isnan(d) else d
        level = level + d
        if lo is not None:
            level = max(level, lo)
        if hi is not None:
            level = min(level, hi)
        out.append((r[0], r[1], r[value_index], level))
    return out


def utc(t):
    return t.astimezone(UTC)


def canon(rows):
    return sorted(
        ((utc(t), d, "nan" if isinstance(v, float) and math.isnan(v) else v, round(level, 9)) for t, d, v, level in rows),
        key=lambda x: (x[1], x[0], str(x[2]), x[3]),
    )


@pytest.mark.parametrize("settings", [{}, MANY_PARTITIONS])
def test_clamped_load_level_matches_sequential_clamping(spark, settings):
    rows = made_up_readings()
    with session_conf(spark, settings):
        df = spark.createDataFrame(rows, schemas.READINGS)
        got = [tuple(r) for r in S.clamped_load_level(df).collect()]
    want = sequential_levels(rows, 2, lambda c: (c - 50.0) / 10.0, 0.0, 0.0, 100.0)
    assert canon(got) == canon(want)


@pytest.mark.parametrize("settings", [{}, MANY_PARTITIONS])
def test_floored_memory_level_matches_sequential_flooring(spark, settings):
    rows = made_up_readings()
    with session_conf(spark, settings):
        df = spark.createDataFrame(rows, schemas.READINGS)
        got = [tuple(r) for r in S.floored_memory_level(df).collect()]
    want = sequential_levels(rows, 3, lambda m: (m - 2048.0) / 100.0, 64.0, 64.0, None)
    assert canon(got) == canon(want)


@pytest.mark.parametrize("settings", [{}, MANY_PARTITIONS])
def test_reporting_gaps_match_consecutive_distinct_times(spark, settings):
    rows = made_up_readings()
    start, end = T0, T0 + timedelta(days=60)
    with session_conf(spark, settings):
        df = spark.createDataFrame(rows, schemas.READINGS)
        got = sorted((r[0], utc(r[1]), utc(r[2]), r[3]) for r in S.reporting_gaps(df, start, end).collect())
    want = []
    by_device = {}
    for r in rows:
        by_device.setdefault(r[1], set()).add(r[0])
    for dev, times in by_device.items():
        ordered = sorted(times)
        for a, b in zip(ordered, ordered[1:]):
            if b - a > timedelta(minutes=30):
                want.append((dev, a, b, (b - a).total_seconds() / 60))
    assert got == sorted(want)


def test_time_grid_has_every_step_and_excludes_the_end(spark):
    devices = spark.createDataFrame(
        [(1, "a", "sensor", "x", T0), (7, "b", "sensor", "x", T0)], schemas.DEVICES
    )
    grid = S.time_grid(devices, T0, T0 + timedelta(days=1), timedelta(minutes=5))
    assert grid.count() == 2 * 288
    assert utc(grid.agg({"time": "max"}).first()[0]) == T0 + timedelta(hours=23, minutes=55)
