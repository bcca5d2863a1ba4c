"""Find near-duplicate texts with b-bit MinHash and exact confirmation.

Each text becomes a set of word shingles and 128 minima. Bands of minima propose
candidates; the two lowest bits of every minimum, packed into four longs, estimate
their similarity by bit counts, corrected for chance collisions; the candidates that
may reach the threshold are confirmed on their full sets.

Texts with equal sets are one class and compared once. Inside a band's bucket every
class is estimated against one leader only, which joins similar classes to groups at a
cost linear in their number. Within a group, tasks compare blocks of full sets and report
which of their members hang together, never single pairs. What remains are bucket mates
in different groups; those that may reach the threshold are confirmed pair by pair.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import minima, mix, pieces, words
from fleetlens.llm.components import connected_components
from fleetlens.workspace import cut_lineage

SLOTS = 128
CHANCE = 0.25  # two bits of different minima agree by chance
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 21
PROFILE = "id long, n_shingles long, set_a long, set_b long, s0 long, s1 long, s2 long, s3 long, bands array<long>"


def band_rows(threshold: float, slots: int = SLOTS, missed: float = 1e-6) -> int:
    """Most minima per band with which a pair at the threshold is missed by all bands at most so rarely."""
    return max(r for r in range(1, 17) if r == 1 or (1 - threshold**r) ** (slots // r) <= missed)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    hashes, offsets = words(texts)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    joined = np.zeros(max(len(hashes) - size + 1, 0), dtype=np.uint64)
    for i in range(size):
        joined += hashes[i : i + len(joined)] * factors[i]
    joined = mix(joined)
    for start, end in itertools.pairwise(offsets.tolist()):
        if end - start >= size:
            yield np.unique(joined[start : end - size + 1])
        else:
            short = hashes[start:end]
            yield mix((short * factors[: len(short)]).sum(keepdims=True) + np.uint64(len(short)))[: len(short)]


def profile(docs: DataFrame, size: int, rows: int) -> DataFrame:
    """Shingle count, set checksums, packed signature and band hashes of each whole text."""
    bands = SLOTS // rows
    factors = mix(np.arange(100, 100 + rows, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                n = piece.num_rows
                counts, sums = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
                slots = np.empty((n, SLOTS), np.uint32)
                for i, found in enumerate(shingle_sets(piece["text"], size)):
                    counts[i], slots[i] = len(found), minima(found, SLOTS)
                    sums[i] = found.sum(), mix(found ^ np.uint64(size)).sum()
                low = np.stack([slots >> 1 & 1, slots & 1], axis=2).astype(np.uint8)
                packed = np.packbits(low.reshape(n, -1), axis=1).view(np.int64)
                grouped = slots[:, : bands * rows].reshape(n, bands, rows).astype(np.uint64)
                keys = mix((grouped * factors).sum(axis=2) + np.arange(bands, dtype=np.uint64) * factors[0]).view(np.int64)
                keys = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bands), pa.array(keys.ravel()))
                columns = [pa.array(counts), *(pa.array(np.ascontiguousarray(x).view(np.int64)) for x in sums.T), *(pa.array(np.ascontiguousarray(x)) for x in packed.T), keys]
                yield pa.RecordBatch.from_arrays([piece["id"], *columns], names=["id", "n_shingles", "set_a", "set_b", "s0", "s1", "s2", "s3", "bands"])

    return docs.mapInArrow(run, PROFILE)


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """The whole shingle set of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                sets = list(shingle_sets(piece["text"], size))
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([piece["id"], pa.ListArray.from_arrays(pa.array(offsets), values)], names=["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


def estimate(a: str, b: str) -> Column:
    """Similarity of two packed signatures: slots whose bit pairs agree, corrected for chance."""
    odd = F.lit(0x5555555555555555)
    differing = None
    for i in range(4):
        x = F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))
        count = F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(odd))
        differing = count if differing is None else differing + count
    return 1 - differing / (SLOTS * (1 - CHANCE))


def reaches(shared: np.ndarray | Column, x: np.ndarray | Column, y: np.ndarray | Column, percent: int) -> np.ndarray | Column:
    """Whether sets of sizes ``x`` and ``y`` share at least ``percent`` % of their union."""
    return 100 * shared >= percent * (x + y - shared)


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` that reach the threshold on their full sets."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = cut_lineage(full_sets(docs.join(ids, "id", "left_semi"), size))
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"
    )
    return both.where(reaches(F.size(F.array_intersect("x", "y")), F.size("x"), F.size("y"), percent)).select("a", "b")


def linked_members(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it hangs together with over pairs reaching the threshold."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(times > 1) - 1  # a shingle of one set only is in no intersection
    row, column = np.repeat(np.arange(n), sizes)[times[at] > 1], common[at[times[at] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        span = slice(*np.searchsorted(column, [start, start + 4096]))
        holds = np.zeros((n, 4096), np.float32)
        holds[row[span], column[span] - start] = 1
        shared += holds @ holds.T
    near = reaches(shared.astype(np.int64), sizes[:, None], sizes[None, :], percent) | np.eye(n, dtype=bool)
    first = np.arange(n)
    while True:
        after = np.where(near, first[None, :], n).min(axis=1)
        after = after[after]
        if (after == first).all():
            return first
        first = after


def links_in_groups(groups: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare all members of each group (``id, group, n_shingles``) on full sets, block by block.

    Returns ``a, b`` pairs that hang together: at most one row per member and pair of blocks.
    """
    blocks = groups.groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = groups.select("id", "group").join(blocks, "group").withColumn("own", own)
    sets = full_sets(docs.join(groups.select("id"), "id", "left_semi"), size)
    dealt = placed.join(sets, "id").select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))

    def compare(block: pa.Table) -> pa.Table:
        ids, shingles = block["id"].to_numpy(), block["shingles"].combine_chunks()
        ends = shingles.offsets.to_numpy()
        values = shingles.values.to_numpy()
        first = linked_members([values[i:j] for i, j in itertools.pairwise(ends)], percent)
        moved = first != np.arange(len(ids))
        return pa.table({"a": ids[first[moved]], "b": ids[moved]})

    pair = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    return dealt.select("id", "shingles", "group", *pair).groupBy("group", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` %.

    ``docs`` has ``doc_id`` (unique, long) and ``text``; other columns are ignored.
    Words are separated by white space and A-Z count as a-z. Returns ``doc_id,
    n_shingles, component_id`` (smallest doc_id reachable over links, itself
    included) and ``kept`` (whether it is that one). A text with fewer words than a
    shingle is one shingle. Null and blank texts have no shingles and are linked
    with nothing. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").alias("id"), "text")
    rows = band_rows(percent / 100)
    least = percent / 100 - 5 * np.sqrt((1 - percent / 100) / SLOTS / (1 - CHANCE))  # five standard errors
    profiles = cut_lineage(profile(docs, shingle_words, rows))
    same = ["set_a", "set_b", "n_shingles"]
    firsts = profiles.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("class"))
    member = profiles.select("id", *same).join(firsts, same, "left").select("id", "n_shingles", F.coalesce("class", "id").alias("class"))
    classes = profiles.join(firsts.select(F.col("class").alias("id")), "id", "left_semi")
    signed = classes.select("id", F.struct("s0", "s1", "s2", "s3").alias("s"))
    buckets = classes.select("id", F.explode("bands").alias("bucket"))
    shared = cut_lineage(buckets.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n"))
    placed = cut_lineage(buckets.join(shared, "bucket"))

    led = placed.where("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    led = led.join(signed.select(F.col("id").alias("a"), F.col("s").alias("x")), "a").join(
        signed.select(F.col("id").alias("b"), F.col("s").alias("y")), "b"
    )
    groups = connected_components(led.where(estimate("x", "y") >= least).select("a", "b"))
    groups = cut_lineage(groups.select(F.col("node").alias("id"), F.col("component").alias("group")))
    links = cut_lineage(links_in_groups(groups.join(classes.select("id", "n_shingles"), "id"), docs, shingle_words, percent))

    at = placed.join(groups, "id", "left").select("bucket", "id", F.coalesce("group", "id").alias("group"))
    mixed = at.groupBy("bucket").agg(F.min("group").alias("one"), F.max("group").alias("other")).where("one != other").select("bucket")
    rest = cut_lineage(at.join(mixed, "bucket").join(signed, "id"))
    x = rest.select("bucket", F.col("id").alias("a"), F.col("group").alias("p"), F.col("s").alias("x"))
    y = rest.select("bucket", F.col("id").alias("b"), F.col("group").alias("q"), F.col("s").alias("y"))
    apart = x.join(y, (x.bucket == y.bucket) & F.expr("p < q") & (estimate("x", "y") >= least)).select("a", "b").distinct()
    more = confirmed(cut_lineage(apart), docs, shingle_words, percent)

    found = connected_components(links.unionByName(more)).withColumnRenamed("node", "class")
    grouped = member.join(found, "class", "left").withColumn("component_id", F.coalesce("component", "class"))
    return grouped.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def near_duplicates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents of a table folder whose three-word shingles overlap by 85 % or more."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=3, percent=85)
