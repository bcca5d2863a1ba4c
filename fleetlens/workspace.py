"""Where jobs keep intermediate tables.

Multi-step jobs cut lineage by writing to the shared folder the cluster names in
``spark.checkpoint.dir``; a machine-local temporary folder would vanish with the
executor that wrote it. The setting is read from the session. Only a session that runs in
one local process, whose tasks all reach its own disk, gets a temporary folder if it names none.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlens-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/fleetlens-work/{name}-{uuid.uuid4().hex[:16]}"


@contextmanager
def scratch_dir(spark: SparkSession, name: str):
    """A fresh work folder that is removed again when the block ends."""
    path = new_work_dir(spark, name)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and continue from the stored copy.

    Used where two branches of a plan must see identical rows (for example a
    sampled range partitioning) or where a long lineage would be recomputed
    after an executor is lost.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Temporarily apply runtime SQL settings, restoring the previous values afterwards."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# Session settings for large fleets: adaptive execution re-plans each shuffle with
# real sizes, merges small shuffle partitions to the advisory size and splits
# skewed join partitions, such as one device holding a third of the readings.
# File splits and shuffle partitions are sized so that a task's input stays
# near the advisory size at any scale.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_scale_settings(spark: SparkSession, shuffle_partitions: int | None = None) -> dict[str, str]:
    """Apply :data:`SCALE_SETTINGS` where the cluster's own configuration leaves them unset.

    ``shuffle_partitions`` is the initial partition count adaptive execution
    coalesces from; pick it so the largest shuffle divided by it is near the
    advisory size (for example 8000 for a 2 TB shuffle). Settings the cluster
    already names are kept. Returns the settings this call applied.
    """
    wanted = dict(SCALE_SETTINGS)
    if shuffle_partitions is not None:
        wanted["spark.sql.shuffle.partitions"] = str(int(shuffle_partitions))
    cluster = spark.sparkContext.getConf()
    applied = {}
    for key, value in wanted.items():
        if not cluster.contains(key):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
