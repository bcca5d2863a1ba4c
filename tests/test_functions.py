"""Column functions: rounding, percentages, buckets, cutoffs, labels and clamps."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from fleetlens.functions import (
    clamp,
    device_label,
    is_error,
    lookback_cutoff,
    refresh_window,
    round_numeric,
    safe_percent,
    time_bucket,
    utc_day,
)
from fleetlens.workspace import session_conf

UTC = timezone.utc


def test_round_numeric_matches_decimal_rounding(spark):
    cases = [
        (65.2466018228746, 65.25),
        (62.549537203519506, 62.55),
        (60.613736961593844, 60.61),
        (60.610999789079344, 60.61),
        (60.366433417045286, 60.37),
        (40.005, 40.01),
        (1.005, 1.01),
        (-2.675, -2.68),
        (99999999999999983616.0, 1e20),
        (100000000000000016384.0, 1e20),
        (123456789012345678.0, 123456789012346000.0),
        (1.23456789012345678e25, 1.23456789012346e25),
        (-1e300, -1e300),
        (float("inf"), float("inf")),
    ]
    df = spark.createDataFrame([(x,) for x, _ in cases] + [(float("nan"),), (None,)], "x double")
    out = [r["r"] for r in df.select(round_numeric("x").alias("r")).collect()]
    assert out[: len(cases)] == [e for _, e in cases]
    assert math.isnan(out[len(cases)])
    assert out[-1] is None


def test_safe_percent_rounds_half_up_exactly(spark):
    cases = [(6, 259, 2.32), (5, 259, 1.93), (4, 259, 1.54), (3, 259, 1.16), (2, 259, 0.77), (1, 259, 0.39),
             (0, 259, 0.0), (6, 257, 2.33), (5, 257, 1.95), (4, 257, 1.56), (23, 160, 14.38), (1, 8, 12.5),
             (1, 2, 50.0), (2, 5, 40.0)]
    df = spark.createDataFrame([(p, t) for p, t, _ in cases] + [(0, 0)], "p long, t long")
    out = [r["r"] for r in df.select(safe_percent("p", "t").alias("r")).collect()]
    assert out[:-1] == [e for _, _, e in cases]
    assert out[-1] is None


def test_is_error_ignores_null_and_zero(spark):
    df = spark.createDataFrame([(None,), (0,), (1001,), (-1,)], "c int")
    assert [r[0] for r in df.select(is_error("c")).collect()] == [False, False, True, True]


def test_buckets_and_days_are_utc_in_any_session_zone(spark):
    ts = datetime(2024, 1, 10, 10, 59, 59, 999999, tzinfo=UTC)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    for zone in ["UTC", "Asia/Kolkata", "America/New_York"]:
        with session_conf(spark, {"spark.sql.session.timeZone": zone}):
            row = df.select(
                F.unix_micros(time_bucket("t")).alias("b"), utc_day("t").alias("d")
            ).first()
        assert row["b"] == int(datetime(2024, 1, 10, 10, tzinfo=UTC).timestamp()) * 1_000_000
        assert row["d"].isoformat() == "2024-01-10"


def test_cutoff_across_daylight_saving_is_24_hours():
    as_of = datetime(2024, 3, 10, 12, 0, tzinfo=UTC)
    assert as_of - lookback_cutoff(as_of, timedelta(hours=24)) == timedelta(hours=24)


def test_refresh_window_bounds():
    start, end = refresh_window(datetime(2026, 3, 2, 12, 30, tzinfo=UTC))
    assert start == datetime(2026, 2, 27, 13, tzinfo=UTC)
    assert end == datetime(2026, 3, 2, 11, tzinfo=UTC)
    start, end = refresh_window(datetime(2026, 3, 2, 12, 0, tzinfo=UTC))
    assert (end - start) == timedelta(hours=71)


def test_device_label_pads_but_never_cuts(spark):
    df = spark.createDataFrame([(1,), (42,), (1234,), (5_000_000_000,)], "id long")
    assert [r[0] for r in df.select(device_label("id")).collect()] == [
        "device-001",
        "device-042",
        "device-1234",
        "device-5000000000",
    ]


def test_clamp_keeps_nan_and_null(spark):
    df = spark.createDataFrame([(-1.0,), (100.5,), (50.0,), (float("nan"),), (None,)], "x double")
    out = [r[0] for r in df.select(clamp("x", 0.0, 100.0)).collect()]
    assert out[:3] == [0.0, 100.0, 50.0]
    assert math.isnan(out[3]) and out[4] is None


def test_scale_settings_keep_what_the_cluster_names(spark):
    from fleetlens.workspace import SCALE_SETTINGS, apply_scale_settings, session_conf

    keys = [*SCALE_SETTINGS, "spark.sql.shuffle.partitions"]
    with session_conf(spark, {k: spark.conf.get(k) for k in keys}):
        applied = apply_scale_settings(spark, shuffle_partitions=64)
        named = {k for k in keys if spark.sparkContext.getConf().contains(k)}
        assert set(applied) == set(keys) - named
        for key, value in applied.items():
            assert spark.conf.get(key) == value
        for key in named:
            assert key not in applied
