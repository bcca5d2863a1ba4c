"""Integrity checks on incoming readings, run over whole batches.

A database checks NOT NULL and foreign-key constraints one row at a time; here
a whole batch is checked at once with set operations, and the offending rows
are returned (or set aside) instead of aborting on the first one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.time import time_bucket
from fleetlens.schemas import READING_COLUMNS, REQUIRED_READING_COLUMNS


def missing_columns(required: list[str] = REQUIRED_READING_COLUMNS) -> Column:
    """The names of the NULL columns among ``required``, in that order (NaN is not NULL)."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))


def null_violations(rows: DataFrame, required: list[str] = REQUIRED_READING_COLUMNS) -> DataFrame:
    """Rows that leave a required column empty, with ``violations`` naming those columns."""
    return rows.withColumn("violations", missing_columns(required)).where(F.size("violations") > 0)


def registered_ids(devices: DataFrame) -> DataFrame:
    """Distinct registered device ids, flagged so that a left join marks known devices."""
    return devices.select("device_id").where(F.col("device_id").isNotNull()).distinct().withColumn(
        "_registered", F.lit(True)
    )


def orphan_readings(rows: DataFrame, devices: DataFrame) -> DataFrame:
    """Rows whose non-NULL ``device_id`` matches no registered device.

    A NULL id is a null violation, not an orphan; it is filtered out first
    because an anti-join would otherwise keep it.
    """
    return rows.where(F.col("device_id").isNotNull()).join(
        devices.select("device_id"), "device_id", "left_anti"
    ).select(*rows.columns)


def valid_readings(rows: DataFrame, devices: DataFrame) -> DataFrame:
    """Rows with every required column present and a registered device."""
    complete = rows.where(all_present(REQUIRED_READING_COLUMNS))
    return complete.join(devices.select("device_id"), "device_id", "left_semi").select(*rows.columns)


def all_present(cols: list[str]) -> Column:
    """True when none of ``cols`` is NULL."""
    pred = F.lit(True)
    for c in cols:
        pred = pred & F.col(c).isNotNull()
    return pred


def classify_rows(rows: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``violations`` (NULL required columns), ``orphan`` and ``valid`` to every row.

    One left join to the distinct registered ids marks known devices; no row is
    dropped or duplicated, so valid rows and rejects come from one pass.
    """
    marked = rows.join(registered_ids(devices), "device_id", "left")
    return (
        marked.withColumn("violations", missing_columns())
        .withColumn(
            "orphan", F.col("device_id").isNotNull() & F.col("_registered").isNull()
        )
        .withColumn("valid", (F.size("violations") == 0) & ~F.col("orphan"))
        .withColumn(
            "failed_checks",
            F.when(
                F.col("orphan"), F.array_append(F.col("violations"), F.lit("unknown_device"))
            ).otherwise(F.col("violations")),
        )
        .select(*rows.columns, "violations", "orphan", "valid", "failed_checks")
    )


def rollup_key_violations(rollup: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Hourly keys that an increment built from ``valid_rows`` would duplicate in ``rollup``.

    Stored keys and the distinct keys of the new rows are unioned and counted;
    a key seen more than once is a violation.
    """
    stored = rollup.select("bucket", "device_id")
    incoming = valid_rows.select(time_bucket("time").alias("bucket"), "device_id").distinct()
    return (
        stored.unionByName(incoming)
        .groupBy("bucket", "device_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def batch_audit(arrivals: DataFrame, devices: DataFrame) -> DataFrame:
    """Per batch: receipt span, rows, and how many would load, lack a column, name an unknown device or repeat.

    Rows are first grouped by batch and full content (NULL equal to NULL, NaN to
    NaN), which yields the repeat count directly and lets the null test and the
    registry lookup run once per distinct content rather than once per row.
    """
    contents = arrivals.groupBy("batch_id", *READING_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    flagged = contents.join(registered_ids(devices), "device_id", "left").select(
        "batch_id",
        "n",
        "first_received_at",
        "last_received_at",
        (F.size(missing_columns()) > 0).alias("has_null"),
        (F.col("device_id").isNotNull() & F.col("_registered").isNull()).alias("orphan"),
    )
    n = F.col("n")
    zero = F.lit(0).cast("long")
    return flagged.groupBy("batch_id").agg(
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.sum(n).alias("rows"),
        F.sum(F.when(~F.col("has_null") & ~F.col("orphan"), n).otherwise(zero)).alias("valid_rows"),
        F.sum(F.when(F.col("has_null"), n).otherwise(zero)).alias("null_rows"),
        F.sum(F.when(F.col("orphan"), n).otherwise(zero)).alias("orphan_rows"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
    )


def batch_acceptance(arrivals: DataFrame, devices: DataFrame) -> DataFrame:
    """Per batch: rows, null rows, orphan rows and whether the whole batch may be loaded."""
    counts = rows_per_device(arrivals).join(registered_ids(devices), "device_id", "left")
    return accept_whole_batches(counts.withColumn("known", F.col("_registered").isNotNull()))


def rows_per_device(arrivals: DataFrame) -> DataFrame:
    """Rows and incomplete rows per batch and device, so that device lookups join one row for each."""
    return arrivals.groupBy("batch_id", "device_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.size(missing_columns()) > 0).alias("incomplete")
    )


def accept_whole_batches(counts: DataFrame) -> DataFrame:
    """Sum counts per batch and device, marked ``known`` or not; one bad row rejects its batch."""
    orphan = F.col("device_id").isNotNull() & ~F.col("known")
    return (
        counts.groupBy("batch_id")
        .agg(
            F.sum("n").alias("row_count"),
            F.sum("incomplete").alias("null_rows"),
            F.sum(F.when(orphan, F.col("n")).otherwise(F.lit(0).cast("long"))).alias("orphan_rows"),
        )
        .withColumn("accepted", (F.col("null_rows") == 0) & (F.col("orphan_rows") == 0))
    )
