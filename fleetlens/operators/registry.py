"""Registering devices: defaults, validation, sequential ids and idempotent seeding."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.functions.time import instant
from fleetlens.operators.validation import all_present
from fleetlens.schemas import REQUIRED_DEVICE_COLUMNS
from fleetlens.workspace import cut_lineage

DEVICE_COLUMNS = ["device_id", "device_name", "device_type", "location", "installed_at"]


def apply_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add each defaulted column that ``df`` omits; a column that is present is never filled.

    This mirrors a column DEFAULT: it applies when the column is left out of an
    insert, while an explicit NULL stays NULL (and then fails validation).
    """
    out = df
    for name, value in defaults.items():
        if name not in df.columns:
            out = out.withColumn(name, value)
    return out


def install_time_default(as_of: datetime) -> dict[str, Column]:
    """Defaults for device requests: an omitted install time becomes the load instant."""
    return {"installed_at": instant(as_of)}


def status_default() -> dict[str, Column]:
    """Defaults for readings: an omitted status becomes ``OK``."""
    return {"status": F.lit("OK")}


def valid_signups(signups: DataFrame) -> DataFrame:
    """Requests carrying a name, type, site and install time."""
    return signups.where(all_present(REQUIRED_DEVICE_COLUMNS))


def invalid_signups(signups: DataFrame) -> DataFrame:
    """Requests lacking a required field, with ``missing`` naming the NULL fields."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_DEVICE_COLUMNS]))
    return signups.withColumn("missing", missing).where(F.size("missing") > 0)


def max_device_id(devices: DataFrame) -> int:
    """The greatest registered id, 0 for an empty registry (a single scalar)."""
    row = devices.agg(F.max("device_id").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def number_rows(df: DataFrame, order: list[str], first: int, id_col: str) -> DataFrame:
    """Give rows consecutive ids ``first, first + 1, ...`` in ``order``, without a global sort in one task.

    Rows are range-partitioned on ``order`` and sorted within partitions, so
    partition ``p`` holds a contiguous run of the order. Each row's position in
    its partition comes from ``monotonically_increasing_id``; the per-partition
    row counts (one small row per partition, a size bounded by the partition
    count) give each partition's offset. The partitioned rows are checkpointed
    so that the counting pass and the numbering pass see the same partitioning.
    """
    ranged = (
        df.repartitionByRange(*[F.col(c) for c in order])
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged)
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0).cast("long")).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_part", "inner")
    return numbered.withColumn(id_col, F.lit(first) + F.col("_offset") + local).drop("_part", "_mono", "_offset")


def register_devices(devices: DataFrame, signups: DataFrame) -> DataFrame:
    """Give every valid request the next id after the registry's greatest, in request order.

    Names already registered and repeated requests are registered again; each
    valid request gets its own id. Returns ``request_id, device_id`` and the four
    request fields exactly as sent.
    """
    start = max_device_id(devices) + 1
    valid = valid_signups(signups).select("request_id", "requested_at", *REQUIRED_DEVICE_COLUMNS)
    numbered = number_rows(valid, ["requested_at", "request_id"], start, "device_id")
    return numbered.select("request_id", "device_id", *REQUIRED_DEVICE_COLUMNS)


def seed_if_absent(devices: DataFrame, signups: DataFrame, key: str = "device_name") -> DataFrame:
    """New registry rows for requested devices whose ``key`` no registered device carries.

    Per new key the earliest valid request wins (by request time, then id); the
    keys get ids after the registry's greatest in that same order. Running again
    after these rows are stored adds nothing.
    """
    start = max_device_id(devices) + 1
    candidates = valid_signups(signups).join(devices.select(key).distinct(), key, "left_anti")
    order = F.struct("requested_at", "request_id")
    fields = [c for c in REQUIRED_DEVICE_COLUMNS if c != key]
    earliest = candidates.groupBy(key).agg(
        F.min_by(F.struct("requested_at", "request_id", *fields), order).alias("r")
    ).select(key, "r.*")
    numbered = number_rows(earliest, ["requested_at", "request_id"], start, "device_id")
    return numbered.select(*DEVICE_COLUMNS)


def device_key_violations(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Device ids that would stand for more than one device if ``incoming`` joined ``stored``.

    Returns ``device_id, stored_rows, incoming_rows``; only the id decides. Both sides are
    counted together in one aggregation, so a much repeated id is summed inside each task.
    """
    both = stored.select("device_id", F.lit(1).alias("stored")).unionByName(incoming.select("device_id", F.lit(0).alias("stored")))
    counted = both.groupBy("device_id").agg(F.sum("stored").alias("stored_rows"), F.sum(1 - F.col("stored")).alias("incoming_rows"))
    return counted.where("stored_rows + incoming_rows > 1")
