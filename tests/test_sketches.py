"""Approximate aggregates stay within their promised error."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import functions as F

from fleetlens.functions.time import utc_day
from fleetlens.operators.filters import trailing_readings
from fleetlens.operators.sketches import approx_reporting_devices, approx_temperature_quantiles
from fleetlens.plans.defaults import REPORT_AS_OF
from fleetlens.sources.inputs import TableSet


def test_reporting_device_estimates_within_five_percent(spark, medium_dir):
    readings = TableSet(spark, medium_dir).readings()
    approx = {r["day"]: (r["readings"], r["devices"]) for r in approx_reporting_devices(readings).collect()}
    exact = readings.groupBy(utc_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("device_id").alias("d")
    )
    for r in exact.collect():
        n, est = approx[r["day"]]
        assert n == r["n"]
        if r["d"] < 20:
            assert est == r["d"]
        assert abs(est - r["d"]) <= 0.05 * r["d"]


def test_large_distinct_counts_are_close(spark):
    df = spark.range(0, 200_000).select(
        (F.col("id") % 3).cast("long").alias("k"), (F.col("id") * 7 + 3).alias("device_id")
    )
    from fleetlens.operators.sketches import HLL_LG_K

    out = df.groupBy("k").agg(F.hll_sketch_estimate(F.hll_sketch_agg("device_id", HLL_LG_K)).alias("e")).collect()
    for r in out:
        assert abs(r["e"] - 200_000 / 3) <= 0.05 * 200_000 / 3


def test_quantiles_are_observed_values_within_rank_error(spark, medium_dir):
    readings = TableSet(spark, medium_dir).readings()
    got = {r["device_id"]: r for r in approx_temperature_quantiles(readings, REPORT_AS_OF).collect()}
    rows = (
        trailing_readings(readings, REPORT_AS_OF, timedelta(days=1))
        .where(~F.isnan("temperature"))
        .groupBy("device_id")
        .agg(F.sort_array(F.collect_list("temperature")).alias("t"))
        .collect()
    )
    assert rows
    for r in rows:
        temps = r["t"]
        n = len(temps)
        g = got[r["device_id"]]
        assert g["readings"] == n
        assert g["p50_temperature"] <= g["p95_temperature"] <= g["p99_temperature"]
        for q, col in [(0.5, "p50_temperature"), (0.95, "p95_temperature"), (0.99, "p99_temperature")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(temps) if v == g[col]]
            assert ranks, (col, g[col])
            allowed = 0 if n < 100 else 0.01 * n
            assert min(abs(rk - target) for rk in ranks) <= allowed
