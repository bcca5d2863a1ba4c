"""Alerts from the reading stream against a plain replay, whatever the size of the micro-batches. All readings are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from fleetlens import schemas
from fleetlens.streaming.alerts import AlertStore, start_alert_stream
from fleetlens.workspace import new_work_dir

T0 = datetime(2026, 2, 1, tzinfo=timezone.utc)
BATCHES = 12


def deliveries():
    """Batches with late, repeated, equal-time, incomplete, unknown and future readings; device 1 sends most of them."""
    draw = random.Random(5)
    rows = []
    for batch in range(BATCHES):
        received = T0 + timedelta(minutes=10 * batch + 10)
        for _ in range(12):
            time = received + timedelta(minutes=draw.randint(-25, 2))
            device = draw.choice([1, 1, 1, 2, 3, 9, None])
            rows.append((batch, received, time, device, draw.choice([5.0, 5.0, 5.0, None]), 1.0, 1.0, draw.choice([None, 0, 0, 7]), "OK"))
    return rows + rows[-2:]


def replay(rows):
    latest, state, alerts = {}, {}, []
    for batch in range(BATCHES):
        for b, received, time, device, cpu, _, _, code, _ in rows:
            if b == batch and device in (1, 2, 3) and cpu is not None and time <= received:
                latest[device] = max(latest.get(device, (time, False)), (time, bool(code)))
        for device, (time, error) in latest.items():
            if error != state.get(device, False):
                state[device] = error
                alerts.append((batch, device, "ERROR" if error else "OK", time.timestamp()))
    return sorted(alerts)


def raised(spark, store):
    return sorted((a.batch_id, a.device_id, a.state, a.time.timestamp()) for a in store.read_alerts(spark).collect())


@pytest.fixture
def devices(spark):
    return spark.createDataFrame([(d, "x", "s", "a", T0) for d in (1, 2, 3)], schemas.DEVICES)


@pytest.mark.parametrize("per_trigger", [1, 5, BATCHES])
def test_alerts_equal_a_replay_and_are_raised_once(spark, devices, per_trigger):
    rows = deliveries()
    store = AlertStore(new_work_dir(spark, "test-alerts"))
    process = store.process(devices)
    for epoch, start in enumerate(range(0, BATCHES, per_trigger)):
        part = spark.createDataFrame([r for r in rows if start <= r[0] < start + per_trigger], schemas.ARRIVALS)
        process(part, epoch)
        if epoch % 3 == 1:
            process(part, epoch)  # a replay after a failure
    assert len(replay(rows)) > 8 and raised(spark, store) == replay(rows)


def test_a_stopped_stream_goes_on_from_its_checkpoint(spark, devices):
    rows, work = deliveries(), new_work_dir(spark, "test-alert-stream")
    store = AlertStore(f"{work}/store")
    for half in (range(6), range(6, BATCHES)):
        spark.createDataFrame([r for r in rows if r[0] in half], schemas.ARRIVALS).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        stream = spark.readStream.schema(schemas.ARRIVALS).parquet(f"{work}/landing")
        start_alert_stream(stream, devices, store, f"{work}/checkpoint").awaitTermination()
    assert raised(spark, store) == replay(rows)
