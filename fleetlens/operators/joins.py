"""Joining readings or their aggregates to the device registry.

No broadcast hint is forced: the registry grows with the fleet, so Spark picks
the strategy from file statistics and adaptive execution re-plans at run time
once the real sizes are known (broadcast when the registry side is small,
sort-merge otherwise, with skewed partitions split). Callers pre-aggregate
readings per device before joining wherever the result allows, so the large
side of the join is one row per device rather than one per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_devices(df: DataFrame, devices: DataFrame, *attributes: str) -> DataFrame:
    """Inner equi-join on ``device_id``, adding the named registry columns.

    Rows whose device is not registered drop out, as with a foreign-key join.
    """
    right = devices.select("device_id", *attributes)
    return df.join(right, "device_id", "inner")


def devices_named(devices: DataFrame, name: str) -> DataFrame:
    """Registry rows whose ``device_name`` equals ``name`` exactly (case and spaces count)."""
    return devices.where(F.col("device_name") == F.lit(name))
