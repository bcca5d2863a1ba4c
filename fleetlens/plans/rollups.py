"""Keeping the stored hourly rollup current, and checking it against raw readings.

The stored rollup is Parquet partitioned by the UTC day of ``bucket``. Every
maintenance job follows the same shape: compute replacement rows for a set of
hours, combine them with the stored rows of the days those hours touch, stage
that result in the shared work area (the job reads the very files it replaces),
then overwrite exactly those day partitions. Days outside the touched set are
never read or written, so the cost of a refresh follows the size of its window,
not of the table.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.numeric import is_error
from fleetlens.functions.time import (
    MICROS_PER_HOUR,
    ceil_hour,
    from_micros,
    instant,
    lookback_cutoff,
    refresh_window,
    time_bucket,
    to_micros,
    utc_day,
)
from fleetlens.operators.aggregates import AVG_COLUMNS, MAX_COLUMNS, hourly_rollup
from fleetlens.operators.filters import time_between, trailing_buckets, trailing_readings
from fleetlens.operators.validation import valid_readings
from fleetlens.plans.defaults import REPORT_AS_OF, WEEK
from fleetlens.schemas import ROLLUP_COLUMNS
from fleetlens.sources.inputs import TableSet
from fleetlens.sources.tables import (
    WRITE_SETTINGS,
    overwrite_days,
    read_table,
    table_exists,
    write_loads,
    write_partitioned,
)
from fleetlens.workspace import cut_lineage, new_work_dir, session_conf


def read_stored_rollup(spark: SparkSession, path: str, with_day: bool = False) -> DataFrame:
    """The stored rollup's nine columns; a table not yet written reads as empty.

    With ``with_day`` the ``day`` partition column is kept, so that bucket
    filters (see ``trailing_buckets``) also prune day folders.
    """
    df = read_table(spark, path, schemas.STORED_ROLLUP)
    return df if with_day else df.select(*ROLLUP_COLUMNS)


def _with_bucket_day(rollup: DataFrame) -> DataFrame:
    return rollup.select(*ROLLUP_COLUMNS).withColumn("day", utc_day("bucket"))


def materialize_rollup(readings: DataFrame, path: str, with_data: bool = True) -> None:
    """Store the hourly rollup of ``readings``, partitioned by day (empty unless ``with_data``)."""
    rollup = hourly_rollup(readings)
    if not with_data:
        rollup = rollup.limit(0)
    write_partitioned(_with_bucket_day(rollup), path)


def store_rollup(rollup: DataFrame, path: str) -> None:
    """Write an existing rollup (for instance an exported snapshot) as the stored, day-partitioned table."""
    write_partitioned(_with_bucket_day(rollup), path)


def _days_between(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def _replace_days(result: DataFrame, rollup_path: str, days: list[date], work_dir: str) -> None:
    """Stage ``result`` (rows of ``days`` only) and make it the content of those day partitions.

    Spark's dynamic overwrite replaces the partitions present in the data; a day
    that is left with no rows is overwritten with an empty file so stale rows
    cannot survive in it.
    """
    spark = result.sparkSession
    staged_path = f"{work_dir}/staged-rollup"
    write_partitioned(_with_bucket_day(result), staged_path)
    staged = read_table(spark, staged_path, schemas.STORED_ROLLUP)
    overwrite_days(staged, rollup_path)
    present = {r["day"] for r in staged.select("day").distinct().collect()}
    empty = spark.createDataFrame([], schemas.ROLLUP)
    for day in days:
        folder = f"{rollup_path.rstrip('/')}/day={day.isoformat()}"
        if day not in present and table_exists(spark, folder):
            with session_conf(spark, WRITE_SETTINGS):
                empty.coalesce(1).write.mode("overwrite").parquet(folder)


def rebuild_rollup_range(
    readings: DataFrame, rollup_path: str, start: datetime, end: datetime, work_dir: str
) -> None:
    """Recompute the stored hours with ``start <= bucket < end`` from raw readings; keep all others.

    In the range, every (hour, device) with readings gets a fresh row, and stored
    rows without readings disappear. Re-running gives the same table.
    """
    spark = readings.sparkSession
    lo, hi = ceil_hour(start), ceil_hour(end)
    if hi <= lo:
        return
    days = _days_between(utc_day_of(lo), utc_day_of(from_micros(to_micros(hi) - 1)))
    stored = read_table(spark, rollup_path, schemas.STORED_ROLLUP).where(
        (F.col("day") >= F.lit(days[0])) & (F.col("day") <= F.lit(days[-1]))
    )
    in_range = (F.col("bucket") >= instant(lo)) & (F.col("bucket") < instant(hi))
    kept = stored.where(~in_range).select(*ROLLUP_COLUMNS)
    fresh = hourly_rollup(time_between(readings, lo, hi))
    _replace_days(kept.unionByName(fresh), rollup_path, days, work_dir)


def utc_day_of(value: datetime) -> date:
    return from_micros(to_micros(value)).date()


def refresh_rollup(
    readings: DataFrame,
    rollup_path: str,
    as_of: datetime,
    work_dir: str,
    start_offset: timedelta = timedelta(days=3),
    end_offset: timedelta = timedelta(hours=1),
) -> tuple[datetime, datetime]:
    """The scheduled refresh: rebuild the hours wholly inside the policy window; return the window."""
    start, end = refresh_window(as_of, start_offset, end_offset)
    rebuild_rollup_range(readings, rollup_path, start, end, work_dir)
    return start, end


def refresh_touched_hours(
    readings: DataFrame,
    new_rows: DataFrame,
    rollup_path: str,
    as_of: datetime,
    work_dir: str,
) -> DataFrame:
    """Incremental maintenance: recompute only the in-window (hour, device) keys that ``new_rows`` touch.

    ``readings`` must already contain ``new_rows``. Keys outside the refresh
    window are left alone (those late rows stay in the raw table but miss the
    rollup until a rebuild of their range). Returns the touched keys.
    """
    spark = readings.sparkSession
    start, end = refresh_window(as_of)
    keys = (
        time_between(new_rows, start, end)
        .select(time_bucket("time").alias("bucket"), "device_id")
        .distinct()
    )
    days = _days_between(utc_day_of(start), utc_day_of(from_micros(to_micros(end) - 1)))
    raw = time_between(readings, start, end).withColumn("bucket", time_bucket("time"))
    fresh = hourly_rollup(raw.join(keys, ["bucket", "device_id"], "left_semi").drop("bucket"))
    touched_days = keys.select(utc_day("bucket").alias("day")).distinct()
    stored = (
        read_table(spark, rollup_path, schemas.STORED_ROLLUP)
        .where((F.col("day") >= F.lit(days[0])) & (F.col("day") <= F.lit(days[-1])))
        .join(touched_days, "day", "left_semi")
    )
    kept = stored.join(keys, ["bucket", "device_id"], "left_anti").select(*ROLLUP_COLUMNS)
    _replace_days(kept.unionByName(fresh), rollup_path, [], work_dir)
    return keys


def refresh_loaded_hours(readings: DataFrame, new_rows: DataFrame, rollup_path: str, work_dir: str) -> None:
    """Recompute every (hour, device) that ``new_rows`` touch, however old, from ``readings``.

    ``readings`` is the stored table with its ``day`` column as it is after ``new_rows`` were
    added or removed; only the touched days are read and rewritten. An hour without readings
    loses its row.
    """
    keys = cut_lineage(new_rows.where("time is not null").select(time_bucket("time").alias("bucket"), "device_id").distinct())
    days = [r["day"] for r in keys.select(utc_day("bucket").alias("day")).distinct().collect()]
    raw = readings.where(F.col("day").isin(days)).withColumn("bucket", time_bucket("time"))
    fresh = hourly_rollup(raw.join(keys, ["bucket", "device_id"], "left_semi").drop("bucket"))
    stored = read_table(readings.sparkSession, rollup_path, schemas.STORED_ROLLUP).where(F.col("day").isin(days))
    kept = stored.join(keys, ["bucket", "device_id"], "left_anti").select(*ROLLUP_COLUMNS)
    _replace_days(kept.unionByName(fresh), rollup_path, days, work_dir)


def _merged_measure(c: str, weighted: Column) -> Column:
    """A single contributing row keeps its value as stored; several are combined."""
    return F.when(F.count(F.lit(1)) == 1, F.first(c)).otherwise(weighted).alias(c)


def merge_increment(stored: DataFrame, increment: DataFrame) -> DataFrame:
    """Combine two rollups key by key as partial aggregates.

    A key on one side keeps that row. For a key on both sides counts add, maxima
    take the greater and each mean becomes the ``sample_count``-weighted mean.
    """
    n = F.col("sample_count")
    aggs = [_merged_measure(c, F.sum(F.col(c) * n) / F.sum(n)) for c in AVG_COLUMNS]
    aggs += [F.max(c).alias(c) for c in MAX_COLUMNS]
    aggs += [F.sum("sample_count").alias("sample_count"), F.sum("error_count").alias("error_count")]
    both = stored.select(*ROLLUP_COLUMNS).unionByName(increment.select(*ROLLUP_COLUMNS))
    return both.groupBy("bucket", "device_id").agg(*aggs).select(*ROLLUP_COLUMNS)


def merge_into_days(rows: DataFrame, rollup_path: str, work_dir: str) -> None:
    """Make ``rows`` the content of the days they have; rows that share hour and device become one, as in :func:`merge_increment`."""
    _replace_days(merge_increment(rows, rows.limit(0)), rollup_path, [], work_dir)


def _stored_days(rows: DataFrame, rollup_path: str) -> DataFrame:
    """The stored rollup of just the days that ``rows`` (with a ``day`` column) have; no other day is read."""
    days = [r["day"] for r in rows.select("day").distinct().collect()]
    return read_table(rows.sparkSession, rollup_path, schemas.STORED_ROLLUP).where(F.col("day").isin(days))


def upsert_increment(increment: DataFrame, rollup_path: str, work_dir: str) -> None:
    """Merge an increment into the stored rollup, rewriting only the days it touches."""
    inc = cut_lineage(_with_bucket_day(increment))
    _replace_days(merge_increment(_stored_days(inc, rollup_path), inc), rollup_path, [], work_dir)


def upsert_rows(rows: DataFrame, rollup_path: str, work_dir: str) -> None:
    """Replace stored rows by key with ``rows`` (already final aggregates), touching only their days."""
    new = cut_lineage(_with_bucket_day(rows))
    kept = _stored_days(new, rollup_path).join(new.select("bucket", "device_id"), ["bucket", "device_id"], "left_anti")
    _replace_days(kept.select(*ROLLUP_COLUMNS).unionByName(new.select(*ROLLUP_COLUMNS)), rollup_path, [], work_dir)


# ---------------------------------------------------------------------------
# Checking the rollup against raw readings
# ---------------------------------------------------------------------------


def reconcile_rollup(readings: DataFrame, rollup: DataFrame, as_of: datetime, lookback: timedelta = WEEK) -> DataFrame:
    """Per hour: raw mean CPU and count beside the rollup's unweighted and weighted means and count.

    ``stale`` flags hours whose counts differ or that only one side has.
    """
    raw = (
        trailing_readings(readings, as_of, lookback)
        .groupBy(time_bucket("time").alias("bucket"))
        .agg(F.avg("cpu_usage").alias("raw_avg_cpu"), F.count(F.lit(1)).alias("raw_count"))
    )
    n = F.col("sample_count")
    roll = (
        trailing_buckets(rollup, as_of, lookback)
        .groupBy("bucket")
        .agg(
            F.avg("avg_cpu_usage").alias("rollup_avg_cpu"),
            (F.sum(F.col("avg_cpu_usage") * n) / F.sum(n)).alias("rollup_weighted_avg_cpu"),
            F.sum(n).alias("rollup_count"),
        )
    )
    joined = raw.join(roll, "bucket", "full")
    stale = (
        F.col("raw_count").isNull()
        | F.col("rollup_count").isNull()
        | (F.col("raw_count") != F.col("rollup_count"))
    )
    return joined.select(
        "bucket",
        "raw_avg_cpu",
        "raw_count",
        "rollup_avg_cpu",
        "rollup_weighted_avg_cpu",
        "rollup_count",
        stale.alias("stale"),
    ).orderBy("bucket")


def _differs(a: Column, b: Column, rel: float = 1e-9) -> Column:
    both_nan = F.isnan(a) & F.isnan(b)
    one_nan = F.isnan(a) != F.isnan(b)
    far = F.abs(a - b) > F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return ~both_nan & (one_nan | far)


def stale_rollup_buckets(readings: DataFrame, rollup: DataFrame) -> DataFrame:
    """Device-hours where the stored rollup and a recomputation from raw readings disagree.

    The span is the stored rollup's first to last hour (two scalars). Issues are
    ``missing`` (only the recomputation has the key), ``extra`` (only the stored
    rollup has it) and ``changed`` (counts differ or a measure differs by more
    than 1e-9 relative; two NaNs agree).
    """
    span = rollup.agg(
        F.unix_micros(F.min("bucket")).alias("lo"), F.unix_micros(F.max("bucket")).alias("hi")
    ).first()
    if span is None or span["lo"] is None:
        return rollup.sparkSession.createDataFrame([], "bucket timestamp, device_id bigint, issue string")
    lo = from_micros(span["lo"])
    hi = from_micros(span["hi"] + MICROS_PER_HOUR)
    fresh = hourly_rollup(time_between(readings, lo, hi))
    s = rollup.select(*[F.col(c).alias(f"s_{c}") if c not in ("bucket", "device_id") else F.col(c) for c in ROLLUP_COLUMNS])
    r = fresh.select(*[F.col(c).alias(f"r_{c}") if c not in ("bucket", "device_id") else F.col(c) for c in ROLLUP_COLUMNS])
    joined = s.withColumn("_s", F.lit(True)).join(r.withColumn("_r", F.lit(True)), ["bucket", "device_id"], "full")
    measures = AVG_COLUMNS + MAX_COLUMNS
    changed = (F.col("s_sample_count") != F.col("r_sample_count")) | (
        F.col("s_error_count") != F.col("r_error_count")
    )
    for c in measures:
        changed = changed | _differs(F.col(f"s_{c}"), F.col(f"r_{c}"))
    issue = (
        F.when(F.col("_s").isNull(), F.lit("missing"))
        .when(F.col("_r").isNull(), F.lit("extra"))
        .when(changed, F.lit("changed"))
    )
    return joined.select("bucket", "device_id", issue.alias("issue")).where(F.col("issue").isNotNull())


def rollup_freshness(readings: DataFrame, rollup: DataFrame) -> DataFrame:
    """Per UTC day of the stored rollup: its newest hour, its device-hours and how many lag the raw readings.

    A device-hour lags when :func:`stale_rollup_buckets` reports it missing,
    extra or changed. Stored copies of one key count once. A day on which the
    rollup holds nothing but the readings do shows a NULL ``newest_bucket``
    and 0 stored device-hours. Both sides are grouped by day before the full
    join, so the join sees one row per day.
    """
    day = utc_day("bucket").alias("day")
    stored = rollup.groupBy(day).agg(
        F.max("bucket").alias("newest_bucket"),
        F.count_distinct("bucket", "device_id").alias("stored_device_hours"),
    )
    lagging = (
        stale_rollup_buckets(readings, rollup)
        .select("bucket", "device_id")
        .distinct()
        .groupBy(day)
        .agg(F.count(F.lit(1)).alias("lagging_device_hours"))
    )
    return (
        stored.join(lagging, "day", "full")
        .select(
            "day",
            "newest_bucket",
            F.coalesce("stored_device_hours", F.lit(0)).alias("stored_device_hours"),
            F.coalesce("lagging_device_hours", F.lit(0)).alias("lagging_device_hours"),
        )
        .orderBy("day")
    )


def rollup_key_violations(rollup: DataFrame, arrivals: DataFrame, devices: DataFrame) -> DataFrame:
    """Stored rollup keys that the valid arrivals' hourly keys would duplicate."""
    from fleetlens.operators.validation import rollup_key_violations as key_violations

    return key_violations(rollup, valid_readings(arrivals.select(*schemas.READING_COLUMNS), devices))


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables
# ---------------------------------------------------------------------------


def _import_rollup(spark: SparkSession, t: TableSet, work: str) -> str:
    path = f"{work}/rollup"
    store_rollup(t.rollup_snapshot(), path)
    return path


def backfill_hourly_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the full rollup of every reading, then read the stored table back."""
    t = TableSet(spark, tables_dir)
    path = f"{new_work_dir(spark, 'backfill-rollup')}/rollup"
    materialize_rollup(t.readings(), path, with_data=True)
    return read_stored_rollup(spark, path)


def refresh_hourly_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the stored snapshot at the report instant and read the result back."""
    t = TableSet(spark, tables_dir)
    work = new_work_dir(spark, "refresh-rollup")
    path = _import_rollup(spark, t, work)
    refresh_rollup(t.readings(), path, REPORT_AS_OF, work)
    return read_stored_rollup(spark, path)


REBUILD_RANGE = (datetime(2026, 2, 20, tzinfo=REPORT_AS_OF.tzinfo), datetime(2026, 2, 23, tzinfo=REPORT_AS_OF.tzinfo))


def rebuild_rollup_range_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild three days of the stored snapshot from raw readings and read the result back."""
    t = TableSet(spark, tables_dir)
    work = new_work_dir(spark, "rebuild-rollup")
    path = _import_rollup(spark, t, work)
    rebuild_rollup_range(t.readings(), path, *REBUILD_RANGE, work)
    return read_stored_rollup(spark, path)


def refresh_rollup_late_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the valid arrivals in the readings table, then refresh only the in-window hours they touch."""
    t = TableSet(spark, tables_dir)
    work = new_work_dir(spark, "refresh-late-rows")
    readings_path = f"{work}/readings"
    write_loads(t.readings().withColumn("load_id", F.lit("base")), readings_path)
    valid = valid_readings(t.arrivals(), t.devices())
    write_loads(
        valid.select(*schemas.READING_COLUMNS, F.lit("arrivals").alias("load_id")),
        readings_path,
    )
    from fleetlens.sources.tables import read_stored_readings

    readings = read_stored_readings(spark, readings_path)
    rollup_path = _import_rollup(spark, t, work)
    refresh_touched_hours(readings, valid.select(*schemas.READING_COLUMNS), rollup_path, REPORT_AS_OF, work)
    return read_stored_rollup(spark, rollup_path)


def merge_rollup_increment_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the hourly aggregates of the valid arrivals into the stored snapshot."""
    t = TableSet(spark, tables_dir)
    work = new_work_dir(spark, "merge-increment")
    path = _import_rollup(spark, t, work)
    increment = hourly_rollup(valid_readings(t.arrivals(), t.devices()).select(*schemas.READING_COLUMNS))
    upsert_increment(increment, path, work)
    return read_stored_rollup(spark, path)


def reconcile_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reconcile_rollup(t.readings(), t.rollup_snapshot(), REPORT_AS_OF)


def stale_rollup_buckets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return stale_rollup_buckets(t.readings(), t.rollup_snapshot())


def rollup_freshness_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return rollup_freshness(t.readings(), t.rollup_snapshot())


def key_violations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return rollup_key_violations(t.rollup_snapshot(), t.arrivals(), t.devices())


def daily_device_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fleetlens.operators.aggregates import daily_rollup

    return daily_rollup(hourly_rollup(TableSet(spark, tables_dir).readings()))


# Reference statements for the read-only checks above.
RECONCILE_ROLLUP_SQL = """
WITH raw AS (
  SELECT to_timestamp(floor(epoch_us(time) / 3600000000) * 3600) AS bucket,
         avg(cpu_usage) AS raw_avg_cpu, count(*) AS raw_count
  FROM telemetry_readings WHERE time >= TIMESTAMPTZ '2026-02-23 12:30:00+00' GROUP BY 1),
roll AS (
  SELECT bucket, avg(avg_cpu_usage) AS rollup_avg_cpu,
         sum(avg_cpu_usage * sample_count) / sum(sample_count) AS rollup_weighted_avg_cpu,
         sum(sample_count) AS rollup_count
  FROM rollup_snapshot WHERE bucket >= TIMESTAMPTZ '2026-02-23 12:30:00+00' GROUP BY bucket)
SELECT coalesce(raw.bucket, roll.bucket) AS bucket, raw.raw_avg_cpu, CAST(raw.raw_count AS BIGINT) AS raw_count,
       roll.rollup_avg_cpu, roll.rollup_weighted_avg_cpu, CAST(roll.rollup_count AS BIGINT) AS rollup_count,
       (raw.raw_count IS NULL OR roll.rollup_count IS NULL OR raw.raw_count <> roll.rollup_count) AS stale
FROM raw FULL OUTER JOIN roll ON raw.bucket = roll.bucket
ORDER BY 1
"""

DAILY_DEVICE_ROLLUP_SQL = """
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, device_id,
       avg(cpu_usage) AS avg_cpu_usage, max(cpu_usage) AS max_cpu_usage,
       avg(memory_usage) AS avg_memory_usage, avg(temperature) AS avg_temperature,
       max(temperature) AS max_temperature, CAST(count(*) AS BIGINT) AS sample_count,
       CAST(count(*) FILTER (WHERE error_code IS NOT NULL AND error_code <> 0) AS BIGINT) AS error_count
FROM telemetry_readings
GROUP BY 1, 2
"""

BACKFILL_HOURLY_ROLLUP_SQL = """
SELECT to_timestamp(floor(epoch_us(time) / 3600000000) * 3600) AS bucket, device_id,
       avg(cpu_usage) AS avg_cpu_usage, max(cpu_usage) AS max_cpu_usage,
       avg(memory_usage) AS avg_memory_usage, avg(temperature) AS avg_temperature,
       max(temperature) AS max_temperature, CAST(count(*) AS BIGINT) AS sample_count,
       CAST(count(*) FILTER (WHERE error_code IS NOT NULL AND error_code <> 0) AS BIGINT) AS error_count
FROM telemetry_readings
GROUP BY 1, 2
"""


def _sql_differs(c: str) -> str:
    a, b = f"s.{c}", f"f.{c}"
    return (
        f"(NOT (isnan({a}) AND isnan({b})) AND (isnan({a}) <> isnan({b}) "
        f"OR abs({a} - {b}) > 1e-9 * greatest(abs({a}), abs({b}))))"
    )


ROLLUP_FRESHNESS_SQL = (
    "WITH h AS ("
    + BACKFILL_HOURLY_ROLLUP_SQL
    + """),
span AS (SELECT min(bucket) AS lo, max(bucket) + INTERVAL 1 HOUR AS hi FROM rollup_snapshot),
f AS (SELECT h.* FROM h, span WHERE h.bucket >= span.lo AND h.bucket < span.hi),
j AS (
  SELECT coalesce(s.bucket, f.bucket) AS bucket, coalesce(s.device_id, f.device_id) AS device_id,
         (s.bucket IS NULL OR f.bucket IS NULL OR s.sample_count <> f.sample_count
          OR s.error_count <> f.error_count OR """
    + " OR ".join(
        _sql_differs(c) for c in ["avg_cpu_usage", "avg_memory_usage", "avg_temperature", "max_cpu_usage", "max_temperature"]
    )
    + """) AS lag
  FROM rollup_snapshot s FULL JOIN f ON s.bucket = f.bucket AND s.device_id = f.device_id),
lagging AS (
  SELECT CAST(bucket AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n
  FROM (SELECT DISTINCT bucket, device_id FROM j WHERE lag) GROUP BY 1),
stored AS (
  SELECT CAST(bucket AT TIME ZONE 'UTC' AS DATE) AS day, max(bucket) AS newest,
         count(DISTINCT (bucket, device_id)) AS n
  FROM rollup_snapshot GROUP BY 1)
SELECT coalesce(stored.day, lagging.day) AS day, stored.newest AS newest_bucket,
       CAST(coalesce(stored.n, 0) AS BIGINT) AS stored_device_hours,
       CAST(coalesce(lagging.n, 0) AS BIGINT) AS lagging_device_hours
FROM stored FULL JOIN lagging ON stored.day = lagging.day
ORDER BY 1
"""
)
