"""Declared schemas of the telemetry tables.

Every read applies one of these schemas instead of inferring one from files, so
a table path that holds no files yet still reads as an empty, correctly typed
DataFrame, and stray extra columns in the files are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEVICES = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("installed_at", T.TimestampType()),
    ]
)

READINGS = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("cpu_usage", T.DoubleType()),
        T.StructField("memory_usage", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("error_code", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

READING_COLUMNS = [f.name for f in READINGS.fields]

# Loads keep with each reading the batch that brought it, so that a batch can be withdrawn; NULL for other readings.
LOADED_READINGS = T.StructType(READINGS.fields + [T.StructField("batch_id", T.LongType())])

LOADED_COLUMNS = [f.name for f in LOADED_READINGS.fields]

# Columns a reading must carry; error_code may be NULL (NULL and 0 both mean "no error").
REQUIRED_READING_COLUMNS = ["time", "device_id", "cpu_usage", "memory_usage", "temperature", "status"]

# Stored readings carry the UTC calendar date of `time` as their folder partition.
STORED_READINGS = T.StructType(READINGS.fields + [T.StructField("day", T.DateType())])

ARRIVALS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + READINGS.fields
)

ARRIVAL_COLUMNS = [f.name for f in ARRIVALS.fields]

SIGNUPS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("installed_at", T.TimestampType()),
    ]
)

# Fields a registration request must carry; a NULL counts as given and is not defaulted.
REQUIRED_DEVICE_COLUMNS = ["device_name", "device_type", "location", "installed_at"]

ROLLUP = T.StructType(
    [
        T.StructField("bucket", T.TimestampType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("avg_cpu_usage", T.DoubleType()),
        T.StructField("max_cpu_usage", T.DoubleType()),
        T.StructField("avg_memory_usage", T.DoubleType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("max_temperature", T.DoubleType()),
        T.StructField("sample_count", T.LongType()),
        T.StructField("error_count", T.LongType()),
    ]
)

ROLLUP_COLUMNS = [f.name for f in ROLLUP.fields]

STORED_ROLLUP = T.StructType(ROLLUP.fields + [T.StructField("day", T.DateType())])

WATCHLISTS = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)
