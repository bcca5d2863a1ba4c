"""Streaming ingest of incoming reading files into the day-partitioned readings table.

Each micro-batch is validated as a whole: valid rows are written into
``day=*/load_id=epoch-<id>`` folders and invalid rows into a quarantine table
partitioned by micro-batch id, both with dynamic partition overwrite. A
micro-batch that is replayed after a failure has the same id and the same
input files (the stream's offset log fixes both), so it rewrites exactly its
own folders and never adds a second copy. Repeated rows in the source stay
repeated, and late rows are kept however late they are: ingest applies no
watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.validation import classify_rows
from fleetlens.schemas import ARRIVAL_COLUMNS, READING_COLUMNS
from fleetlens.sources.tables import WRITE_SETTINGS, write_loads
from fleetlens.workspace import session_conf


def _load_micro_batch(table_path: str, quarantine_path: str, devices: DataFrame):
    def load(batch: DataFrame, epoch_id: int) -> None:
        checked = classify_rows(batch.select(*ARRIVAL_COLUMNS), devices).persist()
        try:
            load_id = F.lit(f"epoch-{epoch_id:012d}")
            write_loads(checked.where("valid").select(*READING_COLUMNS, load_id.alias("load_id")), table_path)
            rejected = checked.where(~F.col("valid")).select(*ARRIVAL_COLUMNS, "failed_checks")
            with session_conf(batch.sparkSession, WRITE_SETTINGS):
                rejected.withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode("overwrite").partitionBy(
                    "epoch"
                ).parquet(quarantine_path)
        finally:
            checked.unpersist()

    return load


def start_ingest_stream(
    arrivals: DataFrame,
    devices: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the validated, replay-safe append of an arrivals stream into the readings table."""
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return (
        arrivals.writeStream.foreachBatch(_load_micro_batch(table_path, quarantine_path, devices))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
