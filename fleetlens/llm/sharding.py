"""Shuffle a corpus into training shards in two passes, like an external shuffle.

The first pass scatters rows by seeded hashes into buckets small enough for a
task's memory; the second shuffles each bucket (Fisher-Yates) and gives every row its
place in its shard. A document's shard depends only on its id and the number of
shards, and one more shard takes rows from the others without moving any between them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.workspace import new_work_dir

BUCKET_BYTES = 16 << 20


def shard_of(key: str, shards: int, seed: int = 5) -> Column:
    """The shard whose seeded hash with the key is highest (rendezvous hashing)."""
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(i), F.col(key)), F.lit(i).alias("shard")) for i in range(shards)]
    return F.array_max(F.array(*draws))["shard"]


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 5, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Give every row of ``docs`` (``doc_id, text``, any others) a ``shard`` and a ``slot`` in it.

    Slots count from 0 in each shard without gaps. Input columns named ``shard`` or
    ``slot`` are replaced. Null ids share one shard; null texts count as empty;
    repeated rows each get a slot; an empty table gives an empty result. Reruns
    agree, as each bucket is put in a fixed order before it is shuffled.
    """
    docs = docs.drop("shard", "slot")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = -(-total // (bucket_bytes * shards)) or 1
    rows = docs.withColumns({
        "shard": shard_of("doc_id", shards, seed),
        "_mark": F.xxhash64(F.lit(seed + 1), "doc_id", "text"),
    }).withColumn("_bucket", F.pmod("_mark", F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "_bucket").agg(F.count("*").alias("n")).select(
        "shard", "_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start")
    )

    def shuffle(bucket: pa.Table) -> pa.Table:
        # Each bucket holds one row that carries only its start.
        start = pc.max(bucket["_start"]).as_py()
        bucket = bucket.filter(pc.is_null(bucket["_start"])).drop_columns("_start").sort_by([("_mark", "ascending"), ("doc_id", "ascending")])
        draw = np.random.default_rng([seed, bucket["shard"][0].as_py(), bucket["_bucket"][0].as_py()])
        order = draw.permutation(bucket.num_rows)  # numpy shuffles by Fisher-Yates
        return bucket.take(pa.array(order)).append_column("slot", pa.array(np.arange(start, start + bucket.num_rows)))

    # Ranges keep the buckets in order, so texts move once and are written where they are shuffled.
    placed = rows.unionByName(starts, allowMissingColumns=True).repartitionByRange("shard", "_bucket")
    schema = rows.withColumn("slot", F.lit(0).cast("long")).schema
    return placed.groupBy("shard", "_bucket").applyInArrow(shuffle, schema).select(*docs.columns, "shard", "slot")


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in slot order over the files' names."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shuffle_into_shards_from_tables(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Write all documents of a table folder as shards and report each stored one's size, checksum and place."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    shuffled = shuffle_into_shards(docs, shards)
    path = new_work_dir(spark, "shards")
    write_shards(shuffled, path)
    text = F.coalesce("text", F.lit(""))
    return spark.read.schema(shuffled.schema).parquet(path).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int"),
        F.col("slot").cast("long"),
        shard_of("doc_id", shards + 1).cast("int").alias("grown_shard"),
    )
