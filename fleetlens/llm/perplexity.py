"""Judge text quality by the perplexity of an n-gram model trained on trusted text.

The model is an interpolated modified Kneser-Ney model over UTF-8 bytes, so it needs no
vocabulary and covers every language. N-grams are packed into integers and counted per
batch before Spark adds them up; lower orders, discounts and back-off weights follow
from that one count table. Texts are then dealt into groups, in compressed blocks that are opened
one at a time. Each group looks up only the n-grams it holds, in one join with the model sharded
by n-gram, and adds up its texts' log-probabilities. A text is kept while its perplexity is below a high quantile of the
trusted texts in its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import pieces, text_buffer
from fleetlens.workspace import cut_lineage, session_conf

ORDER = 6
GROUP_BYTES = 144 << 20  # a larger group shares more of its n-grams, so fewer move per text
BLOCK = 4 << 20  # bytes of text compressed together
HELD_BYTES = 64 << 20  # of texts that a task deals into blocks at a time
PIECE = 1 << 20  # bytes packed at a time, also of one long text; each takes about 40 bytes of memory
HELD_GRAMS = 4 << 20  # different n-grams a task adds up before it passes them on
PRIOR_BYTES = 300  # a short text's perplexity leans towards its language's mean by so many bytes
BROADCAST_ROWS = 1 << 22  # of ids: about 100 MB
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}  # Spark and Python both hold a batch, and copies of it


def return_memory() -> None:
    """Give memory that Arrow has freed but still holds back to the system.

    Python workers live on between tasks, and each would keep some 200 MB beside the executor's heap.
    """
    pa.default_memory_pool().release_unused()


def packed_grams(texts: pa.Array) -> Iterator[np.ndarray]:
    """The n-gram that ends at each byte of the texts, piece by piece; zero bytes stand before a text."""
    data, offsets = text_buffer(texts)
    for start in range(0, len(data), PIECE):
        own = data[max(start - ORDER + 1, 0) : start + PIECE]
        size = min(PIECE, len(data) - start)
        padded = np.zeros(size + ORDER - 1, dtype=np.int64)
        padded[len(padded) - len(own) :] = own
        gram = padded[ORDER - 1 :].copy()
        for back in range(1, ORDER):
            gram |= padded[ORDER - 1 - back : len(padded) - back] << (8 * back)
        for into in range(ORDER - 1):  # bytes of the text before are no context
            at = offsets + into - start
            gram[at[(at >= 0) & (at < size)]] &= (1 << 8 * (into + 1)) - 1
        yield gram


def add_up_grams(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.RecordBatch]:
    """``gram, n`` with the sums of many small counts, so that a task passes on each n-gram about once.

    They come in ascending order, in which neighbours share bytes and compress better.
    """
    held, merged, size = [], 0, 0

    def summed() -> pa.Table:
        return pa.concat_tables(held).group_by("gram", use_threads=False).aggregate([("n", "sum")]).select(["gram", "n_sum"]).rename_columns(["gram", "n"])

    for grams, n in parts:
        held.append(pa.table({"gram": grams, "n": n}))
        size += len(grams)
        if size > 2 * merged + HELD_GRAMS // 4:
            held = [summed()]
            merged = size = held[0].num_rows
            if merged > HELD_GRAMS:
                yield from held.pop().sort_by("gram").to_batches()
                merged = size = 0
            return_memory()
    if held:
        held = [summed()]
        return_memory()
        yield from held.pop().sort_by("gram").to_batches()
    return_memory()


def count_grams(docs: DataFrame) -> DataFrame:
    """Every n-gram of all texts with its number of occurrences in ``trusted`` ones (0 if only others have it)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
        for batch in batches:
            for trusted in (True, False):
                for grams in packed_grams(batch.filter(pc.equal(batch["trusted"], trusted))["text"]):
                    found = pc.value_counts(pa.array(grams))
                    yield found.field("values"), found.field("counts") if trusted else pa.array(np.zeros(len(found), np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add_up_grams(counted(batches))

    return docs.select("text", "trusted").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def discounted(counts: DataFrame, order: int) -> DataFrame:
    """Per n-gram ``direct`` (discounted share of its context) and, per context, the ``rest`` left to lower orders.

    The three discounts come from how many n-grams occur once, twice, three and four times.
    """
    seen = counts.where("n > 0").groupBy(F.least("n", F.lit(5)).alias("n")).count()
    ones, twos, threes, fours = (float({r["n"]: r["count"] for r in seen.collect()}.get(i, 0)) + 0.5 for i in (1, 2, 3, 4))
    share = ones / (ones + 2 * twos)
    steps = [min(max(k - (k + 1) * share * more / less, 0.05), k - 0.05) for k, less, more in ((1, ones, twos), (2, twos, threes), (3, threes, fours))]
    less = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, steps[0]).when(F.col("n") == 2, steps[1]).otherwise(steps[2])
    rows = counts.withColumns({"context": F.shiftright("gram", 8), "less": less})
    contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum("less").alias("less"))
    contexts = contexts.select("context", "total", F.when(F.col("total") > 0, F.col("less") / F.col("total")).otherwise(1.0).alias("rest"))
    joined = rows.drop("less").withColumn("less", less).join(contexts, "context")
    direct = F.when(F.col("total") > 0, (F.col("n") - F.col("less")) / F.col("total")).otherwise(0.0)
    return joined.select("gram", direct.alias("direct"), "rest")


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``gram, log_p`` for every n-gram of ``counts``, interpolated over all orders.

    Below the highest order an n-gram counts as often as different bytes precede it.
    """
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1))
        levels.append(cut_lineage(levels[-1].groupBy(shorter.alias("gram")).agg(F.sum((F.col("n") > 0).cast("long")).alias("n"))))
    model = None
    for order, level in enumerate(reversed(levels), 1):
        level = discounted(level, order)
        if model is None:
            model = level.select("gram", (F.col("direct") + F.col("rest") / 256).alias("p"))
        else:
            below = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))
            model = level.withColumn("below", below).join(model.select(F.col("gram").alias("below"), "p"), "below").select(
                "gram", (F.col("direct") + F.col("rest") * F.col("p")).alias("p")
            )
        model = cut_lineage(model)
    return model.select("gram", F.log("p").alias("log_p"))


def packed_texts(docs: DataFrame, groups: int) -> DataFrame:
    """``part, texts``: the rows of ``docs`` dealt into groups by a hash, in compressed blocks of whole rows.

    Blocks take less room in a shuffle than single texts, and a task that holds a group opens one at a time.
    """

    def blocks(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=3)
        texts = pa.Table.from_batches(held)
        for own in texts["part"].unique().to_pylist():
            of_part = texts.filter(pc.equal(texts["part"], own)).select(["doc_id", "lang", "text"]).combine_chunks()
            for rows in (piece for batch in of_part.to_batches() for piece in pieces(batch, "text", BLOCK)):
                block = pa.BufferOutputStream()
                with pa.ipc.new_stream(block, rows.schema, options=pa.ipc.IpcWriteOptions(compression=codec)) as out:
                    out.write_batch(rows)
                yield pa.RecordBatch.from_arrays([pa.array([own], pa.int64()), pa.array([block.getvalue().to_pybytes()])], names=["part", "texts"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > HELD_BYTES:
                yield from blocks(held)
                held, size = [], 0
        if held:
            yield from blocks(held)

    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("part")
    return docs.select("doc_id", "lang", "text", part).mapInArrow(pack, "part long, texts binary")


def unpacked(block: pa.BinaryScalar) -> pa.RecordBatch:
    """The rows of one block of :func:`packed_texts`."""
    return pa.ipc.open_stream(block.as_buffer()).read_next_batch()


def summed_losses(blocks: pa.Table, known: pa.Table) -> pa.Table:
    """The losses of a group's texts, given its blocks and the ``gram, log_p`` of every n-gram in them."""
    grams, log_p = known["gram"].to_numpy(), known["log_p"].to_numpy()
    order = np.argsort(grams)
    grams, log_p = grams[order], log_p[order]
    del order
    out = []
    for block in blocks["texts"]:
        batch = unpacked(block)
        offsets = text_buffer(batch["text"])[1]
        sums, start, before = np.zeros(len(offsets)), 0, 0.0  # of log-probabilities up to each offset
        for found in packed_grams(batch["text"]):
            coded = pa.array(found).dictionary_encode()
            different = coded.dictionary.to_numpy()
            at = np.searchsorted(grams, different)
            if not len(grams) or (grams[np.minimum(at, len(grams) - 1)] != different).any():
                raise ValueError("the model lacks n-grams of its own corpus: the documents changed between two reads")
            upto = before + np.cumsum(log_p[at][coded.indices.to_numpy()])
            ends = (offsets > start) & (offsets <= start + len(found))
            sums[ends] = upto[offsets[ends] - start - 1]
            start, before = start + len(found), upto[-1]
        measures = [pa.array(np.diff(offsets)), pa.array(sums[:-1] - sums[1:])]
        out.append(pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], *measures], names=["doc_id", "lang", "n_bytes", "loss"]))
        return_memory()
    return pa.Table.from_batches(out)


def text_losses(docs: DataFrame, model: DataFrame, groups: int) -> DataFrame:
    """``doc_id, lang, n_bytes, loss`` (minus the summed log-probabilities) of each row of ``docs``.

    Each shuffle partition holds many groups, one after the other, so their number may grow with the data.
    """
    dealt = packed_texts(docs, groups).repartition("part").sortWithinPartitions("part")

    def distinct(grams: np.ndarray) -> tuple[pa.Array, pa.Array]:
        found = pc.unique(pa.array(grams))
        return found, pa.array(np.zeros(len(found), np.int64))

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parted = (
            (own, grams)
            for batch in batches
            for own, block in zip(batch["part"].to_pylist(), batch["texts"])
            for grams in packed_grams(unpacked(block)["text"])
        )
        for own, of_part in groupby(parted, itemgetter(0)):
            for found in add_up_grams(distinct(grams) for _, grams in of_part):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), own)), found["gram"]], names=["part", "gram"])

    wanted = dealt.mapInArrow(needed, "part long, gram long").join(model, "gram")
    return dealt.groupBy("part").cogroup(wanted.groupBy("part")).applyInArrow(summed_losses, "doc_id long, lang string, n_bytes long, loss double")


def judge_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, margin: float = 1.1) -> DataFrame:
    """Score every text of ``docs`` (``doc_id, text, lang``) with a model of the ``trusted`` ones.

    ``trusted`` lists the ``doc_id`` of texts known to be good. Returns ``doc_id, lang,
    n_bytes, perplexity`` (per byte), ``most`` (the language's limit) and ``kept``.
    A fifth of the trusted texts, drawn by a hash of the id, teaches the model nothing and sets
    the limits: ``margin`` times a quantile of their perplexity in the same language, a null
    language being one of its own. Languages without such a text use the quantile of all.
    Null and empty texts have no perplexity and are not kept. Without any trusted
    text there is no limit, and all other texts are kept. Other columns are ignored.
    Every row of ``docs`` gives one row, also if its id repeats or is null; no rows give none.
    """
    trusted = cut_lineage(trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("trusted", F.lit(True)))
    docs = docs.select("doc_id", "text", "lang")
    # A known number of ids may be broadcast, so that texts stay where they are; more of them are joined by a shuffle.
    ids = F.broadcast(trusted) if trusted.count() <= BROADCAST_ROWS else trusted
    measures = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(5)) == 0
    marked = docs.select("doc_id", "text").join(ids, "doc_id", "left").withColumn("trusted", F.coalesce(F.col("trusted") & ~measures, F.lit(False)))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-size // GROUP_BYTES) or 1
    # Small partitions share a task, as each task passes on most of the frequent n-grams once.
    tasks = max(groups, 2 * docs.sparkSession.sparkContext.defaultParallelism)
    with session_conf(docs.sparkSession, SMALL_BATCHES):
        model = kneser_ney(cut_lineage(count_grams(marked.coalesce(tasks))))
        losses = cut_lineage(text_losses(docs, model, groups))

    rows = losses.join(trusted, "doc_id", "left")
    good = F.col("trusted") & measures & (F.col("n_bytes") > 0)
    mean = F.sum(F.when(good, F.col("loss"))) / F.sum(F.when(good, F.col("n_bytes")))
    means = rows.groupBy("lang").agg(mean.alias("mean"))
    overall = rows.agg(mean.alias("all_mean"))
    same = F.col("lang").eqNullSafe(F.col("of"))
    rows = rows.join(F.broadcast(means.withColumnRenamed("lang", "of")), same).drop("of").crossJoin(F.broadcast(overall))
    lean = PRIOR_BYTES * F.coalesce("mean", "all_mean", F.lit(0.0))
    rows = rows.withColumn("perplexity", F.when(F.col("n_bytes") > 0, F.exp((F.col("loss") + lean) / (F.col("n_bytes") + PRIOR_BYTES))))
    rows = cut_lineage(rows.select("doc_id", "lang", "n_bytes", "perplexity", good.alias("good")))

    def limit(name: str) -> Column:
        return (F.percentile_approx(F.when(F.col("good"), F.col("perplexity")), quantile, 10_000) * margin).alias(name)

    limits = rows.groupBy(F.col("lang").alias("of")).agg(limit("own"))
    rows = rows.join(F.broadcast(limits), same).crossJoin(F.broadcast(rows.agg(limit("every"))))
    most = F.coalesce("own", "every", F.lit(float("inf")))
    return rows.select("doc_id", "lang", "n_bytes", "perplexity", most.alias("most"), F.coalesce(F.col("perplexity") <= most, F.lit(False)).alias("kept"))


def judge_quality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents of a table folder; those labelled as good are the trusted text."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels.where("quality = 1"))
