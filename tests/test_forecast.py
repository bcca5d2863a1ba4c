"""The CPU forecast on a made-up fleet with a daily pattern."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.time import instant
from fleetlens.plans.forecast import forecast_device_cpu, forecast_errors

AS_OF = datetime(2026, 2, 11, tzinfo=timezone.utc)


def made_up_readings(days):
    draw = random.Random(5)
    for device in range(1, 13):
        for hour in range(24 * days):
            if device == 12 and hour != 30:  # this one has a single past reading
                continue
            t = AS_OF + timedelta(hours=hour - 240, minutes=draw.randint(0, 59))
            shift = 6 if device == 3 else 0  # this one peaks at another hour than the fleet
            cpu = 5 * device + 15 + 10 * math.sin((hour + shift) * math.pi / 12) + draw.gauss(0, 3)
            yield (t, device, math.nan if hour % 97 == 5 else cpu, 10.0, 30.0, None, "OK")


def test_forecast_beats_the_plain_mean_and_ignores_the_future(spark):
    whole = spark.createDataFrame(list(made_up_readings(11)), schemas.READINGS)
    forecast = forecast_device_cpu(whole, AS_OF)
    rows = {(r.device_id, r.bucket): r.forecast_cpu for r in forecast.collect()}
    assert len(rows) == 12 * 24 and all(0 <= v <= 100 for v in rows.values())
    past = forecast_device_cpu(whole.where(F.col("time") < instant(AS_OF)), AS_OF)
    assert {(r.device_id, r.bucket): r.forecast_cpu for r in past.collect()} == pytest.approx(rows)
    errors = forecast_errors(forecast, whole, AS_OF).first()
    assert errors["device_hours"] > 200 and errors["forecast_error"] < 0.6 * errors["plain_mean_error"]


def test_a_device_with_its_own_pattern_departs_from_the_fleets(spark):
    readings = spark.createDataFrame(list(made_up_readings(10)), schemas.READINGS)
    errors = {
        weight: forecast_errors(
            forecast_device_cpu(readings, AS_OF, weight).where("device_id = 3"), spark.createDataFrame(list(made_up_readings(11)), schemas.READINGS), AS_OF
        ).first()["forecast_error"]
        for weight in (1.0, 1e9)
    }
    assert errors[1.0] < errors[1e9]
