"""Remove raw readings past their retention period, keeping their history in the hourly rollup.

A day goes in three steps: its hours are stored in the rollup, the day is logged with its number of
readings, and its readings are removed. A run that stops in between is finished by the next one. For a
logged day, that one only removes what is left: recomputing hours from a half-removed day would lose
history. Readings that arrive for a day after it expired are added to its stored hours instead of
replacing them.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.time import lookback_cutoff, utc_date
from fleetlens.operators.aggregates import hourly_rollup
from fleetlens.plans.defaults import REPORT_AS_OF
from fleetlens.plans.loading import import_readings
from fleetlens.plans.rollups import read_stored_rollup, store_rollup, upsert_increment, upsert_rows
from fleetlens.sources.inputs import TableSet
from fleetlens.sources.tables import empty_days, read_stored_readings, read_table
from fleetlens.workspace import new_work_dir

RETENTION = timedelta(days=14)
EXPIRY_LOG = T.StructType([T.StructField("day", T.DateType()), T.StructField("readings", T.LongType()), T.StructField("removed", T.BooleanType())])


def _log(spark: SparkSession, days: dict, removed: bool, log_path: str) -> None:
    rows = [(day, n, removed) for day, n in days.items()]
    spark.createDataFrame(rows, EXPIRY_LOG).coalesce(1).write.mode("append").parquet(log_path)


def expire_old_readings(
    spark: SparkSession, readings_path: str, rollup_path: str, log_path: str, as_of: datetime, work_dir: str, retention: timedelta = RETENTION
) -> DataFrame:
    """Remove all readings of UTC days that ended at least ``retention`` before ``as_of``.

    Returns one row per day that held readings: ``day, removed_readings``, and the day's stored
    rollup afterwards as ``rollup_rows`` and ``rollup_samples``. Later days are neither read nor written.
    """
    first_kept = utc_date(lookback_cutoff(as_of, retention))
    log = read_table(spark, log_path, EXPIRY_LOG).groupBy("day").agg(
        F.count_if("removed").alias("gone"), F.count_if(~F.col("removed")).alias("kept"),
        F.sum(F.when(F.col("removed"), -F.col("readings")).otherwise(F.col("readings"))).alias("left"),
    )
    logged = {r["day"]: r for r in log.collect()}  # one row per expired day
    begun = {day: r["left"] for day, r in logged.items() if r["kept"] > r["gone"]}

    expired = read_stored_readings(spark, readings_path).where(F.col("day") < F.lit(first_kept))
    held = {r["day"]: r["count"] for r in expired.groupBy("day").count().collect()}
    new = {day: n for day, n in held.items() if day not in begun}
    for late, store in ((False, upsert_rows), (True, upsert_increment)):
        days = [day for day in new if (day in logged) == late]
        if days:
            store(hourly_rollup(expired.where(F.col("day").isin(days))), rollup_path, work_dir)
    if new:
        _log(spark, new, False, log_path)
    going = begun | new
    if going:
        empty_days(spark, readings_path, list(going))
        _log(spark, going, True, log_path)

    rollup = read_stored_rollup(spark, rollup_path, with_day=True).where(F.col("day").isin(list(going)))
    stored = rollup.groupBy("day").agg(F.count("*").alias("rollup_rows"), F.sum("sample_count").alias("rollup_samples"))
    removed = spark.createDataFrame(list(going.items()), "day date, removed_readings long")
    return removed.join(stored, "day", "left").select("day", "removed_readings", "rollup_rows", "rollup_samples")


def expire_old_readings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the readings and the rollup snapshot, then expire all days two weeks before the report instant."""
    t = TableSet(spark, tables_dir)
    work = new_work_dir(spark, "expire")
    import_readings(t.readings(), f"{work}/readings")
    store_rollup(t.rollup_snapshot(), f"{work}/rollup")
    return expire_old_readings(spark, f"{work}/readings", f"{work}/rollup", f"{work}/expiry_log", REPORT_AS_OF, work)


EXPIRE_OLD_READINGS_SQL = """
WITH r AS (
  SELECT to_timestamp(floor(epoch_us(time) / 3600000000) * 3600) AS bucket, device_id, count(*) AS n
  FROM telemetry_readings WHERE time < TIMESTAMPTZ '2026-02-16 00:00:00+00' GROUP BY 1, 2),
h AS (SELECT bucket, device_id, coalesce(r.n, s.sample_count) AS samples FROM rollup_snapshot s FULL JOIN r USING (bucket, device_id)),
d AS (SELECT CAST(bucket AT TIME ZONE 'UTC' AS DATE) AS day, sum(n) AS removed FROM r GROUP BY 1)
SELECT day, CAST(removed AS BIGINT) AS removed_readings, count(*) AS rollup_rows, CAST(sum(samples) AS BIGINT) AS rollup_samples
FROM d JOIN h ON CAST(h.bucket AT TIME ZONE 'UTC' AS DATE) = d.day
GROUP BY 1, 2
"""
