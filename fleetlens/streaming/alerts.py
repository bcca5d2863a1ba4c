"""Alerts when a device starts to report errors and when it recovers, from the stream of incoming readings.

A device is judged by its latest readings: it is in state ``ERROR`` while any reading at its greatest time
so far has an error code. The state is followed from one delivery batch to the next, so alerts do not depend
on how many batches one trigger picks up.

Each micro-batch is reduced to one row per delivery batch and device inside the tasks that read it, so a busy
device costs no more than others. What is carried on is one row per device. It is stored in one of two
folders in turn: a replayed micro-batch finds the state it started from, and storage does not grow
with the number of triggers. Alerts go to a folder named by the micro-batch, which a replay overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.numeric import is_error
from fleetlens.operators.validation import valid_readings
from fleetlens.sources.tables import WRITE_SETTINGS, read_table
from fleetlens.workspace import cut_lineage, session_conf

ALERTS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("time", T.TimestampType()),
    ]
)

LATEST = T.StructType([T.StructField("time", T.TimestampType()), T.StructField("error", T.BooleanType())])
DEVICE_STATE = T.StructType([T.StructField("device_id", T.LongType()), T.StructField("latest", LATEST), T.StructField("epoch", T.LongType())])


def latest_per_batch(arrivals: DataFrame, devices: DataFrame) -> DataFrame:
    """``batch_id, device_id, latest``: the greatest valid time and whether any reading at it is an error.

    Incomplete readings, unknown devices and readings stamped after they were received do not count.
    """
    valid = valid_readings(arrivals.where("time <= received_at"), devices)
    return valid.groupBy("batch_id", "device_id").agg(F.max(F.struct("time", is_error("error_code").alias("error"))).alias("latest"))


def follow_states(latest: DataFrame, before: DataFrame) -> DataFrame:
    """Per batch and device the ``latest`` after it and, as ``was_error``, the state before it.

    ``before`` has ``device_id, latest`` from earlier micro-batches; its rows come back with a null ``batch_id``.
    """
    rows = latest.unionByName(before.select(F.lit(None).cast("long").alias("batch_id"), "device_id", "latest"))
    in_order = Window.partitionBy("device_id").orderBy(F.col("batch_id").asc_nulls_first())
    followed = rows.withColumn("latest", F.max("latest").over(in_order))
    return followed.withColumn("was_error", F.lag("latest.error", 1, False).over(in_order))


class AlertStore:
    """The folders of one alert stream: the alerts raised and the devices' latest readings."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.alerts = f"{root}/alerts"
        self.states = f"{root}/states"

    def process(self, devices: DataFrame):
        """The ``foreachBatch`` function that raises the alerts of one micro-batch."""

        def run(batch: DataFrame, epoch_id: int) -> None:
            spark = batch.sparkSession
            before = read_table(spark, f"{self.states}/{(epoch_id - 1) % 2}", DEVICE_STATE).where(F.col("epoch") == epoch_id - 1)
            followed = cut_lineage(follow_states(latest_per_batch(batch, devices), before))
            changed = followed.where("batch_id is not null and latest.error != was_error")
            state = F.when(F.col("latest.error"), "ERROR").otherwise("OK").alias("state")
            after = followed.groupBy("device_id").agg(F.max("latest").alias("latest")).withColumn("epoch", F.lit(epoch_id).cast("long"))
            with session_conf(spark, WRITE_SETTINGS):
                changed.select("batch_id", "device_id", state, "latest.time").write.mode("overwrite").parquet(f"{self.alerts}/epoch={epoch_id}")
                after.write.mode("overwrite").parquet(f"{self.states}/{epoch_id % 2}")

        return run

    def read_alerts(self, spark: SparkSession) -> DataFrame:
        """All alerts raised so far."""
        return read_table(spark, self.alerts, ALERTS)


def start_alert_stream(
    arrivals: DataFrame, devices: DataFrame, store: AlertStore, checkpoint_dir: str, available_now: bool = True, processing_time: str = "1 minute"
) -> StreamingQuery:
    """Start raising alerts over ``arrivals``; after a stop it resumes from ``checkpoint_dir``.

    Batches must arrive in ascending order of ``batch_id``, each within one micro-batch.
    """
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return arrivals.writeStream.foreachBatch(store.process(devices)).option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()


DEVICE_ALERTS_SQL = """
WITH b AS (
  SELECT batch_id, device_id, max((epoch_us(time), coalesce(error_code, 0) <> 0)) AS latest
  FROM reading_arrivals
  WHERE time <= received_at AND cpu_usage IS NOT NULL AND memory_usage IS NOT NULL AND temperature IS NOT NULL AND status IS NOT NULL
    AND device_id IN (SELECT device_id FROM device_registry)
  GROUP BY 1, 2),
s AS (SELECT batch_id, device_id, max(latest) OVER (PARTITION BY device_id ORDER BY batch_id) AS latest FROM b),
c AS (SELECT *, lag(latest[2], 1, false) OVER (PARTITION BY device_id ORDER BY batch_id) AS was_error FROM s)
SELECT batch_id, device_id, CASE WHEN latest[2] THEN 'ERROR' ELSE 'OK' END AS state, make_timestamptz(latest[1]) AS time
FROM c WHERE latest[2] <> was_error
"""
