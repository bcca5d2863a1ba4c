"""The error-risk model: labels equal a direct replay, and a learnable signal gives a high held-out AUC."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from fleetlens import schemas
from fleetlens.operators.aggregates import hourly_rollup
from fleetlens.plans.risk_model import error_risk_model, holdout_auc, labelled_hours

UTC = timezone.utc
START = datetime(2025, 6, 1, tzinfo=UTC)
HOURS = 24 * 8

# A made-up fleet: 24 devices, a few readings per hour over eight days. A hot
# hour (temperature above 80) is followed by an error in the next hour; other
# hours err rarely. Gateways never run hot.
TYPES = ["sensor", "gateway", "edge-node"]


def fleet(seed: int = 7):
    rnd = random.Random(seed)
    devices, readings = [], []
    for dev in range(1, 25):
        kind = TYPES[dev % 3]
        devices.append((dev, f"device-{dev:03d}", kind, "site-1", START))
        hot_next = False
        for h in range(HOURS):
            hot = kind != "gateway" and rnd.random() < 0.2
            for k in range(rnd.randint(1, 4)):
                t = START + timedelta(hours=h, minutes=10 * k + rnd.randint(0, 5))
                temp = rnd.uniform(82, 95) if hot else rnd.uniform(30, 70)
                err = 5000 if (hot_next and k == 0) or rnd.random() < 0.005 else None
                readings.append((t, dev, rnd.uniform(5, 95), 2048.0, temp, err, "OK"))
            hot_next = hot
    return devices, readings


def test_labels_equal_a_direct_replay(spark):
    devices, readings = fleet()
    df = spark.createDataFrame(readings, schemas.READINGS)
    rollup = hourly_rollup(df)
    last = START + timedelta(hours=HOURS - 1)
    # Collected timestamps are naive local times; astimezone reads them as such.
    got = {
        (r["device_id"], r["bucket"].astimezone(UTC)): r["next_hour_error"]
        for r in labelled_hours(rollup, last).collect()
    }
    erring = {(d, t.replace(minute=0, second=0, microsecond=0)) for t, d, *_, e, _s in readings if e}
    hours = {(d, t.replace(minute=0, second=0, microsecond=0)) for t, d, *_ in readings}
    want = {(d, b): float((d, b + timedelta(hours=1)) in erring) for d, b in hours if b < last}
    assert got == want


def after(readings) -> datetime:
    return max(r[0] for r in readings) + timedelta(hours=1)


def test_a_clock_running_ahead_adds_no_labels(spark):
    devices, readings = fleet()
    as_of = after(readings)
    ahead = (as_of + timedelta(days=365), *readings[0][1:])
    devices = spark.createDataFrame(devices, schemas.DEVICES)
    labels = [
        {(r["device_id"], r["bucket"]): r["next_hour_error"] for r in error_risk_model(spark.createDataFrame(rows, schemas.READINGS), as_of, devices).collect()}
        for rows in (readings, [*readings, ahead])
    ]
    assert labels[0] == labels[1]
    assert max(b for _, b in labels[0]).astimezone(UTC) + timedelta(hours=2) <= as_of


def test_held_out_hours_are_ranked_well(spark):
    devices, readings = fleet()
    scored = error_risk_model(
        spark.createDataFrame(readings, schemas.READINGS), after(readings), spark.createDataFrame(devices, schemas.DEVICES)
    ).cache()
    held = scored.where("holdout").count()
    total = scored.count()
    assert 0.15 * total < held < 0.35 * total
    assert holdout_auc(scored) > 0.85
    scored.unpersist()


def test_readings_without_registry_rows_still_score(spark):
    devices, readings = fleet()
    scored = error_risk_model(
        spark.createDataFrame(readings, schemas.READINGS), after(readings), spark.createDataFrame(devices[:3], schemas.DEVICES)
    )
    assert scored.where("error_score IS NULL").count() == 0


def test_scoring_runs_after_an_observed_job(spark):
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    devices, readings = fleet(seed=11)
    df = spark.createDataFrame(readings, schemas.READINGS)
    seen = Observation("rows_seen")
    df.observe(seen, F.count(F.lit(1)).alias("n")).count()
    assert seen.get["n"] == len(readings)
    scored = error_risk_model(df, after(readings), spark.createDataFrame(devices, schemas.DEVICES))
    scores = [r["error_score"] for r in scored.select("error_score").collect()]
    assert scores and all(0.0 <= s <= 1.0 for s in scores)
