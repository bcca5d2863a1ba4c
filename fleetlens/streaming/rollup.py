"""Keeping the hourly rollup current from a stream of incoming readings.

Lateness is judged per *delivery batch*: before batch ``b`` the watermark is the
greatest event time among valid readings of all earlier batches, minus three
days, and a reading whose hour ends at or before it is dropped as too late.
(A watermark follows event time, not the clock, so one far-future reading makes
the following batches' late readings look later still.)

Spark's built-in watermark advances once per micro-batch, so its drop decisions
depend on how many delivery batches a trigger happens to pick up; after a
pause, a catch-up micro-batch would keep rows that the same data, arriving on
time, would have dropped. The stream here therefore applies the rule itself in
``foreachBatch``, which makes the result independent of micro-batch sizes:

* per delivery batch in the micro-batch, the greatest valid event time is
  found, and a running maximum over the batch order (one row per delivery
  batch, a table bounded by the trigger size) gives each batch's watermark,
  seeded with the greatest time recorded by earlier micro-batches;
* kept rows are reduced to partial aggregates per (hour, device) -- sums,
  counts and maxima -- written to ``increments/epoch=<id>/day=<date>``, and the
  micro-batch's greatest valid time to ``progress/epoch=<id>``;
* the hours it touched are recomputed from the increments of their days and
  upserted into the stored day-partitioned rollup.

Every output of a micro-batch lives in folders named by its epoch and every
input it reads comes from earlier epochs, so a micro-batch replayed after a
failure reproduces and overwrites exactly the same files: nothing is counted
twice. Progress through the input files is kept in the stream's checkpoint,
so a stopped stream resumes where it left off.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from fleetlens import schemas
from fleetlens.functions.numeric import is_error
from fleetlens.functions.time import MICROS_PER_HOUR, duration_micros, time_bucket, utc_day
from fleetlens.operators.aggregates import rollup_measures
from fleetlens.operators.validation import all_present, classify_rows
from fleetlens.plans.rollups import read_stored_rollup, upsert_rows
from fleetlens.schemas import ARRIVAL_COLUMNS, READING_COLUMNS, REQUIRED_READING_COLUMNS, ROLLUP_COLUMNS
from fleetlens.sources.tables import WRITE_SETTINGS, read_table
from fleetlens.workspace import scratch_dir, session_conf

LATENESS = timedelta(days=3)

PARTIALS = T.StructType(
    [
        T.StructField("bucket", T.TimestampType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("cpu_sum", T.DoubleType()),
        T.StructField("cpu_max", T.DoubleType()),
        T.StructField("mem_sum", T.DoubleType()),
        T.StructField("temp_sum", T.DoubleType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("errors", T.LongType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)

PROGRESS = T.StructType([T.StructField("max_time", T.TimestampType()), T.StructField("epoch", T.LongType())])


def read_arrival_files(spark: SparkSession, source_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """A stream over the arrival files landing in ``source_dir``, read with the declared schema.

    Files are taken oldest first, ``files_per_batch`` per micro-batch; the rest follow in
    the next ones, so a catch-up after a long pause stays in steps of a known size.
    """
    reader = spark.readStream.schema(schemas.ARRIVALS).option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir).select(*ARRIVAL_COLUMNS)


def valid_rows(arrivals: DataFrame, devices: DataFrame) -> DataFrame:
    """Arrivals with all required columns and a registered device (a semi-join to the registry)."""
    return arrivals.where(all_present(REQUIRED_READING_COLUMNS)).join(
        devices.select("device_id"), "device_id", "left_semi"
    )


def kept_by_lateness(valid: DataFrame, prior_max_time: Column, lateness: timedelta = LATENESS) -> DataFrame:
    """Valid rows that are not too late under the per-delivery-batch watermark.

    ``prior_max_time`` is the greatest valid event time seen before these
    batches (NULL when there is none). The watermark table has one row per
    delivery batch in the micro-batch, so the running maximum over it is bounded
    by the trigger size, not by the data. Spark picks the join by measured size.
    """
    per_batch = valid.groupBy("batch_id").agg(F.max("time").alias("_bmax"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("_bmax").over(earlier), prior_max_time)
    marks = per_batch.select(
        "batch_id", (F.unix_micros(seen) - F.lit(duration_micros(lateness))).alias("_wm_us")
    )
    bucket_end_us = F.unix_micros(time_bucket("time")) + F.lit(MICROS_PER_HOUR)
    joined = valid.join(marks, "batch_id", "inner")
    return joined.where(F.col("_wm_us").isNull() | (bucket_end_us > F.col("_wm_us"))).drop("_wm_us")


def partial_aggregates(rows: DataFrame) -> DataFrame:
    """Mergeable per-(hour, device) partials: sums, counts and maxima."""
    return rows.groupBy(time_bucket("time").alias("bucket"), "device_id").agg(
        F.sum("cpu_usage").alias("cpu_sum"),
        F.max("cpu_usage").alias("cpu_max"),
        F.sum("memory_usage").alias("mem_sum"),
        F.sum("temperature").alias("temp_sum"),
        F.max("temperature").alias("temp_max"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_error("error_code")).alias("errors"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Rollup rows from partials of any number of micro-batches."""
    n = F.sum("n")
    return (
        partials.groupBy("bucket", "device_id")
        .agg(
            (F.sum("cpu_sum") / n).alias("avg_cpu_usage"),
            F.max("cpu_max").alias("max_cpu_usage"),
            (F.sum("mem_sum") / n).alias("avg_memory_usage"),
            (F.sum("temp_sum") / n).alias("avg_temperature"),
            F.max("temp_max").alias("max_temperature"),
            n.alias("sample_count"),
            F.sum("errors").alias("error_count"),
        )
        .select(*ROLLUP_COLUMNS)
    )


class RollupStore:
    """The folders of one rollup stream: increments, progress, rejects and the stored rollup."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.increments = f"{root}/increments"
        self.progress = f"{root}/progress"
        self.quarantine = f"{root}/quarantine"
        self.rollup = f"{root}/rollup"

    def process(self, devices: DataFrame, lateness: timedelta = LATENESS):
        """The ``foreachBatch`` function that folds one micro-batch into the store."""

        def run(batch: DataFrame, epoch_id: int) -> None:
            spark = batch.sparkSession
            checked = classify_rows(batch.select(*ARRIVAL_COLUMNS), devices).persist()
            try:
                valid = checked.where("valid").select(*ARRIVAL_COLUMNS)
                earlier = read_table(spark, self.progress, PROGRESS).where(F.col("epoch") < epoch_id)
                prior_us = earlier.agg(F.unix_micros(F.max("max_time")).alias("m")).first()["m"]
                prior_col = F.timestamp_micros(F.lit(prior_us).cast("long"))
                kept = kept_by_lateness(valid, prior_col, lateness)
                parts = partial_aggregates(kept.select(*READING_COLUMNS))
                with session_conf(spark, WRITE_SETTINGS):
                    parts.withColumn("day", utc_day("bucket")).write.mode("overwrite").partitionBy("day").parquet(
                        f"{self.increments}/epoch={epoch_id}"
                    )
                    checked.where(~F.col("valid")).select(*ARRIVAL_COLUMNS, "failed_checks").write.mode(
                        "overwrite"
                    ).parquet(f"{self.quarantine}/epoch={epoch_id}")
                    valid.agg(F.max("time").alias("max_time")).write.mode("overwrite").parquet(
                        f"{self.progress}/epoch={epoch_id}"
                    )
                self._upsert(spark, epoch_id)
            finally:
                checked.unpersist()

        return run

    def _upsert(self, spark: SparkSession, epoch_id: int) -> None:
        partials = read_table(spark, self.increments, PARTIALS).where(F.col("epoch") <= epoch_id)
        new = partials.where(F.col("epoch") == epoch_id)
        days = [r["day"] for r in new.select("day").distinct().collect()]
        touched = new.select("bucket", "device_id").distinct()
        current = merge_partials(partials.where(F.col("day").isin(days)).join(touched, ["bucket", "device_id"], "left_semi"))
        with scratch_dir(spark, f"rollup-upsert-{epoch_id}") as work:
            upsert_rows(current, self.rollup, work)

    def read_rollup(self, spark: SparkSession) -> DataFrame:
        """The stored rollup as readers see it."""
        return read_stored_rollup(spark, self.rollup)


def start_hourly_rollup_stream(
    arrivals: DataFrame,
    devices: DataFrame,
    store: RollupStore,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    lateness: timedelta = LATENESS,
) -> StreamingQuery:
    """Start the rollup stream over ``arrivals``; it resumes from ``checkpoint_dir`` after a stop.

    With ``available_now`` it processes everything present and stops (a
    scheduled catch-up run); otherwise it triggers every ``processing_time``.
    """
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return (
        arrivals.writeStream.foreachBatch(store.process(devices, lateness))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def windowed_rollup_stream(valid: DataFrame, lateness: str = "3 days") -> DataFrame:
    """The same rollup with Spark's own event-time watermark, for an update-mode sink.

    Equivalent to :func:`start_hourly_rollup_stream` only when every micro-batch
    carries exactly one delivery batch (for example a one-minute trigger over
    one-minute deliveries); per-key state then lives in Spark's state store.
    """
    return (
        valid.withWatermark("time", lateness)
        .groupBy(F.window("time", "1 hour").alias("w"), "device_id")
        .agg(*rollup_measures())
        .select(F.col("w.start").alias("bucket"), *[c for c in ROLLUP_COLUMNS if c != "bucket"])
    )
