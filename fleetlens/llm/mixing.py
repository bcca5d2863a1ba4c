"""Mix sources to target weights by fitting each source's word budget exactly.

Every source gets a budget of words. Whole passes over the source cover as much of
it as they can; what remains is a subset-sum problem over document lengths. It is
solved on counts per exact length, so the solver never sees documents: most of the
remainder is spread evenly over all lengths, and a bounded-knapsack table picks the
lengths that fill the last words. Seeded hashes then choose which documents of each
length are taken once more.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.workspace import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
TABLE_WORDS = 1 << 16
ADDED = ("size", "source_size", "target", "copies", "taken")


def word_count(text: str | Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each length to take so that their total is as near ``budget`` as any can be; the smaller of two as near.

    A bounded-knapsack table over all sums that are nearer than taking nothing. Counts are split into
    powers of two, the set of reachable sums is one big integer that each part
    shifts, and each sum remembers the part that reached it first.
    """
    taken = np.zeros(len(lengths), dtype=np.int64)
    most = 2 * budget
    reached, every = 1, (1 << (most + 1)) - 1
    first = np.full(most + 1, -1, dtype=np.int32)
    parts: list[tuple[int, int]] = []
    for i in np.flatnonzero((lengths > 0) & (lengths <= most) & (counts > 0)):
        left, step = min(int(counts[i]), most // int(lengths[i])), 1
        while left > 0:
            n = min(step, left)
            new = (reached << (n * int(lengths[i]))) & every & ~reached
            if new:
                bits = np.unpackbits(np.frombuffer(new.to_bytes(most // 8 + 1, "little"), np.uint8), bitorder="little")
                first[np.flatnonzero(bits)] = len(parts)
                reached |= new
            parts.append((int(i), n))
            left, step = left - n, step * 2
        if reached >> budget & 1:
            break
    at = (reached & ((1 << (budget + 1)) - 1)).bit_length() - 1
    above = reached >> (budget + 1)
    if above and (over := (above & -above).bit_length()) < budget - at:
        at = budget + over
    while at > 0:
        i, n = parts[first[at]]
        taken[i] += n
        at -= n * int(lengths[i])
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, table: int = TABLE_WORDS) -> np.ndarray:
    """Items of each length to take once so that their total comes as near ``budget`` as can be found.

    An even share of every length leaves a small remainder. The longest lengths
    that fit bring it below ``table`` words, and :func:`knapsack` fills the rest.
    """
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros(len(lengths), dtype=np.int64)
    if budget >= total:
        return counts.copy()
    share = max(0.0, budget - table / 2) / total
    taken = np.floor(counts * share).astype(np.int64)
    left = budget - int((taken * lengths).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if left <= table:
            break
        if 0 < lengths[i] <= left:
            n = min(int(counts[i] - taken[i]), -(-(left - table) // int(lengths[i])), left // int(lengths[i]))
            taken[i] += n
            left -= n * int(lengths[i])
    return taken + knapsack(lengths, counts - taken, min(left, table))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int, share: float = 1.0) -> DataFrame:
    """Add ``target`` words to one row per source (``source_key``, ``source_size``).

    Sources in order of their key take the weights in turn and share ``share`` of
    all words by weight. No target exceeds ``max_repeats`` times its source; the
    excess is shared again by weight. In order of cap over weight, the level at
    which the budget is used up is the highest one found after any number of
    capped sources, so one running sum replaces repeated sharing. There is one row
    per source here, which bounds the two windows.
    """
    order = Window.orderBy("source_key")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_repeats))
    before = Window.orderBy(F.col("cap") / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    rows = rows.withColumn("all_words", F.sum("source_size").over(everything) * share).withColumn("all_weight", F.sum("weight").over(everything))
    level = (F.col("all_words") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.col("all_weight") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return rows.withColumn("level", level).withColumn(
        "target", F.greatest(F.lit(0.0), F.least("cap", F.col("weight") * F.max("level").over(everything)))
    ).select("source_key", "source_size", "target")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = 3,
    share: float = 1.0,
    seed: int = 20,
    splits: int = 256,
) -> DataFrame:
    """Decide how often each document enters the mix.

    ``docs`` has ``doc_id, text, source``. Returns its rows with ``size`` (words),
    ``source_size``, ``target`` (words wanted from the source), ``copies`` (0 to
    ``max_repeats``) and ``taken`` (``copies * size``); input columns of these names
    are replaced. A null source is a source of its own and comes last. Null and
    empty texts have size 0 and join each whole pass of their source. Repeated rows
    are separate documents. An empty table gives an empty result.

    Documents of one source and length are ranked by seeded hash inside ``splits``
    parts, so that a length shared by very many documents is spread over tasks.
    """
    docs = docs.drop(*ADDED)
    key = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source")))
    rows = docs.withColumns({
        "_mix_key": key, "_mix_size": word_count("text"), "_mix_order": F.xxhash64(F.lit(seed), "doc_id", "text"),
    }).withColumn("_mix_part", F.pmod(F.shiftright("_mix_order", 20), F.lit(splits)))
    cells = cut_lineage(
        rows.groupBy(F.col("_mix_key").alias("source_key"), F.col("_mix_size").alias("length"), F.col("_mix_part").alias("part"))
        .agg(F.count("*").alias("n"))
    )
    lengths = cells.groupBy("source_key", "length").agg(F.sum("n").alias("n"))
    targets = source_targets(
        lengths.groupBy("source_key").agg(F.sum(F.col("n") * F.col("length")).alias("source_size")), weights, max_repeats, share
    )

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        # One row per distinct length: a source of S words has at most sqrt(2 S) of them.
        rows = rows.sort_values("length", ignore_index=True)
        size, target = int(rows.source_size[0]), int(round(rows.target[0]))
        passes = min(max_repeats, target // size) if size else 0
        extra = fit_budget(rows.length.to_numpy(), rows.n.to_numpy(), target - passes * size if passes < max_repeats else 0)
        return rows.assign(passes=passes, extra=extra)

    planned = lengths.join(targets, "source_key").groupBy("source_key").applyInPandas(
        plan, "source_key string, length long, n long, source_size long, target double, passes long, extra long"
    ).drop("n")
    earlier = Window.partitionBy("source_key", "length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    takes = (
        cells.withColumn("_mix_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(planned, ["source_key", "length"])
        .select(
            F.col("source_key").alias("_mix_key"), F.col("length").alias("_mix_size"), F.col("part").alias("_mix_part"),
            "source_size", "target", "passes", (F.col("extra") - F.col("_mix_before")).alias("_mix_extra"),
        )
    )
    place = F.row_number().over(Window.partitionBy("_mix_key", "_mix_size", "_mix_part").orderBy("_mix_order", "doc_id"))
    return (
        rows.withColumn("_mix_place", place)
        .join(takes, ["_mix_key", "_mix_size", "_mix_part"])
        .withColumn("copies", (F.col("passes") + (F.col("_mix_place") <= F.col("_mix_extra")).cast("long")).cast("int"))
        .select(
            *docs.columns, F.col("_mix_size").alias("size"), "source_size", "target", "copies",
            (F.col("copies") * F.col("_mix_size")).alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as :func:`mix_sources` takes it, in the input's columns."""
    kept = [c for c in docs.columns if c.lower() not in ADDED]
    mixed = mix_sources(docs.select(*kept), **options).where("copies > 0")
    repeated = mixed.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*kept)
    return repeated


def mix_sources_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents of a table folder; sources weigh 1, 2 and 3 in turn."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
