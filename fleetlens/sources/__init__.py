"""Sources and sinks: the source-table folder and the day-partitioned stored tables."""

from fleetlens.sources.inputs import TableSet
from fleetlens.sources.tables import (
    append_readings,
    cluster_by_device_time,
    cluster_by_status_time,
    cluster_by_time,
    overwrite_days,
    read_devices,
    read_readings,
    read_rollup,
    read_stored_readings,
    read_table,
    scan_time_range,
    with_day,
    write_loads,
    write_partitioned,
    write_time_partitioned,
)

__all__ = [
    "TableSet",
    "append_readings",
    "cluster_by_device_time",
    "cluster_by_status_time",
    "cluster_by_time",
    "overwrite_days",
    "read_devices",
    "read_readings",
    "read_rollup",
    "read_stored_readings",
    "read_table",
    "scan_time_range",
    "with_day",
    "write_loads",
    "write_partitioned",
    "write_time_partitioned",
]
