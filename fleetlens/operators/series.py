"""Order-dependent computations over each device's readings.

A window ``partitionBy(device_id)`` would send each device's whole history to
one task, and a device may send a third of all readings. These operators
instead range-partition the rows on ``(device, order...)``: every partition
then holds a contiguous run of the global order and partitions are equal in
size however skewed the devices are. Work is done per partition, and only a
tiny per-(device, partition) summary crosses partition boundaries.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from fleetlens.functions.time import duration_micros, to_micros
from fleetlens.operators.aggregates import AVG_COLUMNS, hourly_rollup
from fleetlens.operators.filters import time_between
from fleetlens.workspace import cut_lineage

_INF = math.inf


def _compose(first, then):
    """The steps ``first`` and then ``then`` as one, each ``x -> min(max(x + a, b), c)`` given as ``(a, b, c)``."""
    a, b, c = then
    return first[0] + a, np.minimum(np.maximum(first[1] + a, b), c), np.minimum(np.maximum(first[2] + a, b), c)


def _running_compositions(keys: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """For each row, its device's steps since the device's first row here as one step (``steps`` has rows ``a, b, c``).

    A parallel prefix scan: every pass joins each row's composition with the one that
    ends where it begins, so the span covered doubles until it reaches the device's first row.
    """
    at = np.arange(len(keys))
    begins = np.maximum.accumulate(np.where(np.r_[True, keys[1:] != keys[:-1]], at, 0))
    shift = 1
    while len(at := at[at - shift >= begins[at]]):
        steps[:, at] = _compose(steps[:, at - shift], steps[:, at])
        shift *= 2
    return steps


def _prefix_compositions(key: str, lo: float, hi: float):
    """Per partition, the composition of the clamped steps from each device-run start to each row.

    For a run starting at level ``s``, the level after row ``i`` is
    ``min(max(s + a_i, b_i), c_i)``. A run that goes on in the next batch hands its last
    composition over to it.
    """
    from pyspark import TaskContext

    def scan(batches):
        part = TaskContext.get().partitionId()
        last_key, last_step = None, None
        pos = 0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            keys = pdf[key].to_numpy()
            steps = np.stack([pdf["_delta"].to_numpy(dtype=float), np.full(n, lo), np.full(n, hi)])
            if last_step is not None and keys[0] == last_key:
                steps[:, 0] = _compose(last_step, steps[:, 0])
            a, b, c = steps = _running_compositions(keys, steps)
            last_key, last_step = keys[-1], steps[:, -1]
            yield pdf.assign(
                _a=a,
                _b=b,
                _c=c,
                _seg=np.full(n, part, dtype=np.int32),
                _pos=np.arange(pos, pos + n, dtype=np.int64),
            )
            pos += n

    return scan


def _chain_segments(key: str, start: float, key_type: T.DataType):
    """Per device, the level entering each of its segments, in segment order."""

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_seg")
        level = start
        starts = []
        for a, b, c in zip(pdf["_a"].tolist(), pdf["_b"].tolist(), pdf["_c"].tolist()):
            starts.append(level)
            level = min(max(level + a, b), c)
        return pd.DataFrame({key: pdf[key].to_numpy(), "_seg": pdf["_seg"].to_numpy(), "_start": starts})

    schema = T.StructType(
        [
            T.StructField(key, key_type),
            T.StructField("_seg", T.IntegerType()),
            T.StructField("_start", T.DoubleType()),
        ]
    )
    return chain, schema


def bounded_running_sum(
    df: DataFrame,
    key: str,
    order: list[str],
    delta: Column,
    start: float,
    lo: float | None = None,
    hi: float | None = None,
    out_col: str = "level",
) -> DataFrame:
    """Per ``key``, add each row's ``delta`` to a level and clamp it to ``[lo, hi]`` after every step.

    Clamping at each step differs from clamping a running sum once, because each
    step starts from the clamped level before it. A NaN or NULL delta adds 0.
    Rows tied on ``order`` carry equal deltas only if they are equal on the
    delta's inputs, so ``order`` should include those columns as tie-breakers.

    Plan: range-partition and sort on ``(key, order)``; one pass per partition
    computes, for each row, the composition of the steps since its device's run
    in that partition began (see :func:`_prefix_compositions`); the last
    composition of each (device, partition) is chained per device to give the
    level entering each partition; a final equi-join on (device, partition) and
    one column expression yield every level.
    """
    lo_v = -_INF if lo is None else float(lo)
    hi_v = _INF if hi is None else float(hi)
    d = F.when(delta.isNull() | F.isnan(delta), F.lit(0.0)).otherwise(delta.cast("double"))
    work = df.withColumn("_delta", d)
    # Pandas takes NaN for a missing value, so NaN would come back from the
    # Python step as NULL; a flag per floating column restores it afterwards.
    floating = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    for c in floating:
        work = work.withColumn(f"_nan_{c}", F.isnan(c))
    ranged = work.repartitionByRange(*[F.col(c) for c in [key, *order]]).sortWithinPartitions(key, *order)

    scan_schema = T.StructType(
        work.schema.fields
        + [
            T.StructField("_a", T.DoubleType()),
            T.StructField("_b", T.DoubleType()),
            T.StructField("_c", T.DoubleType()),
            T.StructField("_seg", T.IntegerType()),
            T.StructField("_pos", T.LongType()),
        ]
    )
    scanned = cut_lineage(ranged.mapInPandas(_prefix_compositions(key, lo_v, hi_v), scan_schema))

    summary = scanned.groupBy(key, "_seg").agg(
        F.max_by(F.struct("_a", "_b", "_c"), F.col("_pos")).alias("s")
    ).select(key, "_seg", "s._a", "s._b", "s._c")
    chain, chain_schema = _chain_segments(key, float(start), work.schema[key].dataType)
    starts = summary.groupBy(key).applyInPandas(chain, chain_schema)

    joined = scanned.join(starts, [key, "_seg"], "inner")
    level = F.least(F.greatest(F.col("_start") + F.col("_a"), F.col("_b")), F.col("_c"))
    for c in floating:
        joined = joined.withColumn(c, F.when(F.col(f"_nan_{c}"), F.lit(float("nan"))).otherwise(F.col(c)))
    helpers = ["_delta", "_a", "_b", "_c", "_seg", "_pos", "_start"] + [f"_nan_{c}" for c in floating]
    return joined.withColumn(out_col, level).drop(*helpers)


def clamped_load_level(readings: DataFrame, threshold: float = 50.0, scale: float = 10.0) -> DataFrame:
    """CPU pressure per device: each reading adds ``(cpu - threshold) / scale``, held within 0..100.

    Readings go in time order, equal times in ascending CPU; the level starts at 0.
    """
    rows = readings.select("time", "device_id", "cpu_usage")
    delta = (F.col("cpu_usage") - F.lit(threshold)) / F.lit(scale)
    out = bounded_running_sum(rows, "device_id", ["time", "cpu_usage"], delta, 0.0, 0.0, 100.0)
    return out.select("time", "device_id", "cpu_usage", "level")


def floored_memory_level(
    readings: DataFrame, baseline: float = 2048.0, scale: float = 100.0, floor: float = 64.0
) -> DataFrame:
    """Running memory level per device that never falls below ``floor`` and has no upper bound.

    Each reading adds ``(memory - baseline) / scale``; the level starts at the floor.
    """
    rows = readings.select("time", "device_id", "memory_usage")
    delta = (F.col("memory_usage") - F.lit(baseline)) / F.lit(scale)
    out = bounded_running_sum(rows, "device_id", ["time", "memory_usage"], delta, floor, floor, None)
    return out.select("time", "device_id", "memory_usage", "level")


def reporting_gaps(
    readings: DataFrame,
    start: datetime,
    end: datetime,
    threshold: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Silences longer than ``threshold`` between two consecutive distinct reading times of a device.

    Distinct (device, time) pairs are range-partitioned; consecutive pairs inside
    a partition come from a ``lag`` over (device, partition), which is balanced
    because partitions are, and the pairs that straddle two partitions come from
    a ``lag`` over the one-row-per-(device, partition) bounds.
    """
    times = time_between(readings, start, end).select("device_id", "time").distinct()
    ranged = cut_lineage(
        times.repartitionByRange(F.col("device_id"), F.col("time")).withColumn("_seg", F.spark_partition_id())
    )

    inner = ranged.withColumn(
        "gap_start", F.lag("time").over(Window.partitionBy("device_id", "_seg").orderBy("time"))
    ).select("device_id", "gap_start", F.col("time").alias("gap_end"))

    bounds = ranged.groupBy("device_id", "_seg").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    across = bounds.withColumn(
        "gap_start", F.lag("last").over(Window.partitionBy("device_id").orderBy("_seg"))
    ).select("device_id", "gap_start", F.col("first").alias("gap_end"))

    limit_us = duration_micros(threshold)
    pairs = inner.unionByName(across).where(F.col("gap_start").isNotNull())
    span_us = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return pairs.where(span_us > F.lit(limit_us)).select(
        "device_id", "gap_start", "gap_end", (span_us.cast("double") / F.lit(60e6)).alias("gap_minutes")
    )


def time_grid(devices: DataFrame, start: datetime, end: datetime, step: timedelta) -> DataFrame:
    """One row per device and instant ``start + n * step`` in ``[start, end)``.

    Steps are generated inside each task with ``explode(sequence(...))`` over
    integers, so no join or shuffle is needed and ``end`` is excluded.
    """
    step_us = duration_micros(step)
    start_us = to_micros(start)
    n_steps = max(0, -(-(to_micros(end) - start_us) // step_us))
    n = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_steps - 1).cast("long")))
    grid = devices.select("device_id").where(F.lit(n_steps) > 0).select("device_id", n.alias("_n"))
    return grid.select(
        "device_id", F.timestamp_micros(F.lit(start_us) + F.col("_n") * F.lit(step_us)).alias("time")
    )


def gap_filled_hourly_series(readings: DataFrame, devices: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """One row per registered device and hour of ``[start, end)``; silent hours repeat the last known means.

    Readings are reduced to hours before anything else, so the window over one
    device holds at most one row per hour of the range, however much it reports.
    """
    hours = hourly_rollup(time_between(readings, start, end)).select("device_id", "bucket", "sample_count", F.struct(*AVG_COLUMNS).alias("_means"))
    grid = time_grid(devices, start, end, timedelta(hours=1)).withColumnRenamed("time", "bucket")
    so_far = Window.partitionBy("device_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(hours, ["device_id", "bucket"], "left").withColumn("_means", F.last("_means", ignorenulls=True).over(so_far))
    count = F.coalesce("sample_count", F.lit(0).cast("long")).alias("sample_count")
    return filled.select("device_id", "bucket", count, *[F.col(f"_means.{c}").alias(c) for c in AVG_COLUMNS])
