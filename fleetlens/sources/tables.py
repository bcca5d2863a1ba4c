"""Reading and writing the stored telemetry tables as Parquet.

The readings table is laid out in one-day slices of UTC time (``day=YYYY-MM-DD``
folders), the Spark counterpart of a hypertable's daily chunks. Within a day,
writes go to a ``load_id`` sub-folder so that a retried load overwrites exactly
the files it wrote before instead of adding a second copy. Timestamps are
written as ``TIMESTAMP_MICROS`` so that Parquet keeps min/max statistics for
``time``, which the sorted layouts rely on for row-group skipping.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from fleetlens import schemas
from fleetlens.functions.time import days_overlapping, instant, utc_day
from fleetlens.workspace import session_conf

WRITE_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Rows per output file when a layout is rewritten; keeps files large enough to
# scan efficiently and small enough that one task writes each.
MAX_RECORDS_PER_FILE = 5_000_000


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema.

    Columns come back in declared order; extra columns in the files are ignored.
    A path that does not exist yet reads as an empty table with the same schema.
    """
    names = [f.name for f in schema.fields]
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*names)


def read_devices(spark: SparkSession, path: str) -> DataFrame:
    """The device registry with its declared five columns."""
    return read_table(spark, path, schemas.DEVICES)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """The readings table with its declared seven columns."""
    return read_table(spark, path, schemas.READINGS)


def read_stored_readings(spark: SparkSession, path: str) -> DataFrame:
    """The day-partitioned readings table, with its ``day`` partition column."""
    return read_table(spark, path, schemas.STORED_READINGS)


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The stored hourly rollup with its declared nine columns."""
    return read_table(spark, path, schemas.ROLLUP)


def with_day(df: DataFrame, ts: str = "time") -> DataFrame:
    """Add ``day``, the UTC calendar date of ``ts``; a NULL time gives a NULL day."""
    return df.withColumn("day", utc_day(ts))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists in the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_time_partitioned(readings: DataFrame, path: str) -> None:
    """Create the readings table in one-day slices; an existing table is left untouched."""
    spark = readings.sparkSession
    out = with_day(readings.select(*schemas.READING_COLUMNS))
    with session_conf(spark, WRITE_SETTINGS):
        (
            out.repartitionByRange("day", "time")
            .write.mode("ignore")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy("day")
            .parquet(path)
        )


def day_range_filter(start: datetime, end: datetime | None, day_col: str = "day") -> Column:
    """Predicate on the ``day`` partition column selecting the days that overlap ``[start, end)``."""
    first, last = days_overlapping(start, end)
    pred = F.col(day_col) >= F.lit(first)
    if last is not None:
        pred = pred & (F.col(day_col) <= F.lit(last))
    return pred


def scan_time_range(spark: SparkSession, path: str, start: datetime, end: datetime | None = None) -> DataFrame:
    """Readings with ``start <= time < end`` (no upper bound when ``end`` is None).

    A filter on ``time`` alone prunes no ``day`` folder, so the matching ``day``
    predicate is added; Spark then lists only the overlapping folders
    (``PartitionFilters``) and pushes the ``time`` bounds into the Parquet reader
    (``PushedFilters``), which skips row groups by their min/max statistics.
    """
    df = read_stored_readings(spark, path)
    pred = day_range_filter(start, end) & (F.col("time") >= instant(start))
    if end is not None:
        pred = pred & (F.col("time") < instant(end))
    return df.where(pred)


def _rewrite_sorted(readings: DataFrame, path: str, order: list[Column]) -> None:
    spark = readings.sparkSession
    out = with_day(readings.select(*schemas.READING_COLUMNS))
    with session_conf(spark, WRITE_SETTINGS):
        (
            out.repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .write.mode("overwrite")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy("day")
            .parquet(path)
        )


def cluster_by_device_time(readings: DataFrame, path: str) -> None:
    """Rewrite readings so each day's files hold one device's rows together, newest first.

    Range partitioning on ``(day, device_id, time)`` gives balanced tasks even when
    one device sends a third of all rows, and the sort within each file keeps
    per-file ``device_id`` and ``time`` statistics narrow for skipping.
    """
    _rewrite_sorted(readings, path, [F.col("day"), F.col("device_id"), F.col("time").desc()])


def cluster_by_time(readings: DataFrame, path: str) -> None:
    """Rewrite readings for fleet-wide time-range reads: within each day, newest first."""
    _rewrite_sorted(readings, path, [F.col("day"), F.col("time").desc()])


def cluster_by_status_time(readings: DataFrame, path: str) -> None:
    """Rewrite readings for problem lookups: within each day, grouped by status, newest first."""
    _rewrite_sorted(readings, path, [F.col("day"), F.col("status"), F.col("time").desc()])


def append_readings(readings: DataFrame, path: str, load_id: str | None = None) -> int:
    """Append readings to the day-partitioned table, keeping duplicates; return the rows written.

    The count is gathered with ``observe`` during the write itself, so the input is
    scanned once. With a ``load_id`` the rows land in ``day=*/load_id=<id>`` folders
    and a retry of the same load replaces its own earlier files rather than
    duplicating them.
    """
    from pyspark.sql import Observation

    spark = readings.sparkSession
    obs = Observation("append_readings")
    out = with_day(readings.select(*schemas.READING_COLUMNS)).observe(obs, F.count(F.lit(1)).alias("rows"))
    with session_conf(spark, WRITE_SETTINGS):
        if load_id is None:
            out.write.mode("append").partitionBy("day").parquet(path)
        else:
            (
                out.withColumn("load_id", F.lit(str(load_id)))
                .write.mode("overwrite")
                .partitionBy("day", "load_id")
                .parquet(path)
            )
    return int(obs.get.get("rows", 0))


def write_loads(readings_with_load: DataFrame, path: str, tasks: int | None = None) -> None:
    """Write readings that carry a ``load_id`` column into ``day=*/load_id=*`` folders.

    Dynamic partition overwrite replaces only the (day, load) folders present in the
    data, so re-running the same loads is idempotent and other loads stay as they are.
    A ``batch_id`` column, if there is one, is stored with the readings. Where loads are many
    and small, creating their files takes longer than writing their rows; ``tasks`` then says
    how many tasks share this, as Spark would go by the rows and leave it to a few.
    """
    spark = readings_with_load.sparkSession
    columns = [c for c in schemas.LOADED_COLUMNS if c != "batch_id" or c in readings_with_load.columns]
    out = with_day(readings_with_load.select(*columns, "load_id"))
    with session_conf(spark, WRITE_SETTINGS):
        (
            out.repartitionByRange(*([] if tasks is None else [tasks]), "day", "load_id", "time")
            .write.mode("overwrite")
            .partitionBy("day", "load_id")
            .parquet(path)
        )


def merge_loads(spark: SparkSession, source: str, path: str, load_id: str) -> None:
    """Write all readings stored at ``source`` to ``path`` as one load, with few files per day.

    Rows are dealt by day without a look at them beforehand, so each small file is opened once;
    adaptive execution splits large days.
    """
    out = with_day(read_table(spark, source, schemas.LOADED_READINGS)).withColumn("load_id", F.lit(load_id)).hint("rebalance", "day")
    with session_conf(spark, WRITE_SETTINGS):
        out.sortWithinPartitions("day", "load_id", "time").write.mode("overwrite").partitionBy("day", "load_id").parquet(path)


def read_loads(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """The stored readings with ``batch_id`` and all their folder columns, and the names of these: ``day`` and, if loads have folders, ``load_id``."""
    layout = [c for c in ("day", "load_id") if c in spark.read.parquet(path).columns]
    schema = T.StructType([*schemas.LOADED_READINGS.fields, *(T.StructField(c, T.DateType() if c == "day" else T.StringType()) for c in layout)])
    return spark.read.schema(schema).parquet(path), layout


def overwrite_loads(rows: DataFrame, path: str, layout: list[str]) -> None:
    """Replace exactly the folders that ``rows`` have rows for; ``rows`` must not be read from them any more."""
    with session_conf(rows.sparkSession, WRITE_SETTINGS):
        rows.repartitionByRange(*layout, "time").write.mode("overwrite").partitionBy(*layout).parquet(path)


def empty_days(spark: SparkSession, path: str, days: list[date]) -> None:
    """Leave no rows in the folders of ``days``: each one's files are replaced by an empty one."""
    jvm = spark.sparkContext._jvm
    folders = []
    for day in days:
        folder = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/day={day.isoformat()}")
        found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        loads = [f.getPath().toString() for f in found if f.isDirectory() and f.getPath().getName().startswith("load_id=")]
        folders += loads or [folder.toString()]
    empty_folders(spark, folders)


def empty_folders(spark: SparkSession, folders: list[str]) -> None:
    """Replace the files of each of these folders of readings by an empty one."""
    nothing = spark.createDataFrame([], schemas.READINGS).coalesce(1)
    with session_conf(spark, WRITE_SETTINGS), ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda folder: nothing.write.mode("overwrite").parquet(folder), folders))


def overwrite_days(df: DataFrame, path: str, spread: tuple[str, ...] = ("device_id",)) -> None:
    """Replace exactly the ``day`` partitions present in ``df``; other days stay untouched.

    Rows are range-partitioned on ``day`` plus ``spread`` so that one large day is
    written by several balanced tasks rather than one.
    """
    spark = df.sparkSession
    with session_conf(spark, WRITE_SETTINGS):
        (
            df.repartitionByRange("day", *spread)
            .write.mode("overwrite")
            .partitionBy("day")
            .parquet(path)
        )


def write_partitioned(
    df: DataFrame, path: str, mode: str = "overwrite", spread: tuple[str, ...] = ("device_id",)
) -> None:
    """Write a whole table partitioned by its ``day`` column (replacing it in overwrite mode)."""
    spark = df.sparkSession
    settings = dict(WRITE_SETTINGS, **{"spark.sql.sources.partitionOverwriteMode": "static"})
    with session_conf(spark, settings):
        (
            df.repartitionByRange("day", *spread)
            .write.mode(mode)
            .partitionBy("day")
            .parquet(path)
        )
