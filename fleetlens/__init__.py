"""fleetlens: fleet-health analytics for device telemetry on Apache Spark.

Readings, the device registry and an hourly per-device rollup are plain Spark
DataFrames over day-partitioned Parquet; every report and maintenance job is a
function from DataFrames to DataFrames that Catalyst plans as a whole.
"""

__version__ = "0.1.0"
