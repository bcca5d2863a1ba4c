"""Incidents and temperature spikes against plain walks over each device's readings.

The readings are made up for the test: one device sends most of them and is spread over many
partitions, some of its error runs cover several of them, and times tie and repeat.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from fleetlens import schemas
from fleetlens.operators.incidents import error_incidents, temperature_spikes
from fleetlens.workspace import session_conf

UTC = timezone.utc
T0 = datetime(2026, 2, 1, tzinfo=UTC)
MANY_PARTITIONS = {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.coalescePartitions.enabled": "false"}


def made_up_readings():
    draw = random.Random(3)
    rows = []
    for device, count in ((1, 900), (2, 60), (3, 1)):
        t, failing = T0, False
        for i in range(count):
            t += timedelta(minutes=draw.choice([0, 1, 5, 20, 90]))
            if draw.random() < 0.02:
                failing = not failing
            code = draw.choice([1001, 2002]) if failing else draw.choice([None, 0])
            heat = draw.choice([90.0, math.nan, math.inf]) if i % 70 == 69 else 30 + draw.random()
            rows.append((t, device, 10.0, 10.0, heat, code, "OK"))
            if i % 40 == 0:
                rows.append(rows[-1])
    rows += [(T0 + timedelta(hours=h), 4, 10.0, 10.0, 20.0 if h < 15 else 21.0, 5000, "OK") for h in range(16)]  # level, then one step up
    return rows


def walked_incidents(rows):
    out = []
    for device in {r[1] for r in rows}:
        at = {}
        for r in rows:
            if r[1] == device:
                at.setdefault(r[0], []).append(r[5])
        run = None
        for t in sorted(at):
            codes = [c for c in at[t] if c]
            if codes:
                run = run or [t, t, []]
                run[1] = t
                run[2] += codes
            elif run:
                out.append((device, run[0], run[1], t, len(run[2]), sorted(set(run[2]))))
                run = None
        if run:
            out.append((device, run[0], run[1], None, len(run[2]), sorted(set(run[2]))))
    return sorted(out, key=lambda r: r[:2])


def walked_spikes(rows):
    out = []
    rows = [r for r in rows if math.isfinite(r[4])]
    for t, device, *_, heat, _, _ in rows:
        base = [r[4] for r in rows if r[1] == device and t - timedelta(hours=24) <= r[0] < t]
        if len(base) < 10 or min(base) == max(base):
            continue
        mean = math.fsum(base) / len(base)
        spread = math.sqrt(math.fsum((x - mean) ** 2 for x in base) / (len(base) - 1))
        if heat > mean + 3 * spread:
            out.append((t, device, heat, len(base), pytest.approx(mean, rel=1e-9), pytest.approx(spread, rel=1e-9)))
    return sorted(out, key=lambda r: (r[1], r[0]))


@pytest.mark.parametrize("settings", [{}, MANY_PARTITIONS])
def test_incidents_are_whole_across_partitions(spark, settings):
    rows = made_up_readings()
    with session_conf(spark, settings):
        got = error_incidents(spark.createDataFrame(rows, schemas.READINGS)).collect()
    want = walked_incidents(rows)
    assert sorted(((r[0], *(t and t.astimezone(UTC) for t in r[1:4]), *r[4:]) for r in got), key=lambda r: r[:2]) == want
    assert max(r[4] for r in want) > 900 / 13  # the longest run is larger than a partition


@pytest.mark.parametrize("settings", [{}, MANY_PARTITIONS])
def test_spikes_match_the_readings_of_the_preceding_day(spark, settings):
    rows = made_up_readings()
    with session_conf(spark, settings):
        got = temperature_spikes(spark.createDataFrame(rows, schemas.READINGS)).collect()
    want = walked_spikes(rows)
    assert sorted(((r[0].astimezone(UTC), *r[1:]) for r in got), key=lambda r: (r[1], r[0])) == want and len(want) >= 5


def test_no_readings_have_no_incidents(spark):
    empty = spark.createDataFrame([], schemas.READINGS)
    assert error_incidents(empty).count() == 0 and temperature_spikes(empty).count() == 0
