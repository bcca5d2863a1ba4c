"""The folder of telemetry source tables, each read with its declared schema.

A folder holds ``device_registry``, ``telemetry_readings``, ``reading_arrivals``,
``device_signups``, ``rollup_snapshot`` and ``watchlists``, each as
``<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetlens import schemas
from fleetlens.sources.tables import read_table


@dataclass(frozen=True)
class TableSet:
    """Typed access to the source tables of one folder."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def devices(self) -> DataFrame:
        return read_table(self.spark, self.path("device_registry"), schemas.DEVICES)

    def readings(self) -> DataFrame:
        return read_table(self.spark, self.path("telemetry_readings"), schemas.READINGS)

    def arrivals(self) -> DataFrame:
        return read_table(self.spark, self.path("reading_arrivals"), schemas.ARRIVALS)

    def signups(self) -> DataFrame:
        return read_table(self.spark, self.path("device_signups"), schemas.SIGNUPS)

    def rollup_snapshot(self) -> DataFrame:
        return read_table(self.spark, self.path("rollup_snapshot"), schemas.ROLLUP)

    def watchlists(self) -> DataFrame:
        return read_table(self.spark, self.path("watchlists"), schemas.WATCHLISTS)
