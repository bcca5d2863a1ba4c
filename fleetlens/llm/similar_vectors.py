"""Link embeddings by cosine similarity with a refined neighbour graph (NN-descent).

Seeded random hyperplanes give each vector a bit code. Vectors sorted by code have likely
neighbours next to them, which starts every neighbour list. Every link seen there joins
two components, also when the lists have no room for it. Each vector is then compared with
its neighbours' neighbours in other components, until no link leaves a component. So that
near copies cannot fill a list and hide what lies beyond them, each vector also lists its
nearest ones outside its component. An audit compares a drawn set of vectors with all
others: while it finds links that the graph misses, more hyperplanes and rounds follow.
The links inside a component are counted block by block and never written as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.workspace import cut_lineage

BITS = 48
WINDOW = 512
NEIGHBOURS = 8
TABLES = 12
MOST_TABLES = 24  # at a time: each sorts a copy of all vectors
AUDITED = 1000  # vectors of each of two draws
FEW = 10_000  # vectors for which TABLES codes find every link
FOLLOWED = 0.3  # how far below the threshold a neighbour may lie and still lead on


def tables_for(vectors: int) -> int:
    """How many bit codes the first round needs.

    A window covers a smaller share of a larger table, so one code finds fewer of its
    links: at a cosine of 0.91 about 34 % of them among 100,000 vectors and 21 % among a million.
    """
    return math.ceil(TABLES * max(1.0, vectors / FEW) ** 0.27)


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as double-precision rows of length 1."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def chained(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the smallest row that it reaches over links."""
    first = np.arange(len(linked))
    some = np.flatnonzero(linked.sum(axis=1) > linked.diagonal())
    linked, label = linked[np.ix_(some, some)], np.arange(len(some))
    while len(some):
        lower = np.minimum(label, np.where(linked, label, len(some)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    first[some] = some[label]
    return first


def nearest_in_windows(rows: DataFrame, first_table: int, least: float, threshold: float, tables: int) -> DataFrame:
    """``a, b, cosine, apart`` of the nearest vectors that stand close to each other in the order of a bit code.

    ``apart`` tells whether no chain of links seen so far joins the two. Rows without a
    cosine name two vectors that such a chain joins; they keep every link of a window
    with one row per vector.
    """
    dims = [r["dim"] for r in rows.select("dim").distinct().collect()]  # vector lengths: a few

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {(t, d): np.random.default_rng([t, d]).standard_normal((d, BITS)) for t in range(first_table, first_table + tables) for d in dims}
        for batch in batches:
            for dim in batch["dim"].unique().to_pylist():
                part = batch.filter(pc.equal(batch["dim"], dim))
                units = unit_rows(part["embedding"])
                for table in range(first_table, first_table + tables):
                    code = (units @ planes[table, dim] > 0) @ (1 << np.arange(BITS, dtype=np.int64))[::-1]
                    yield pa.RecordBatch.from_arrays(
                        [part["id"], part["dim"], part["embedding"], part["component"], pa.array(np.full(len(code), table)), pa.array(code)],
                        names=["id", "dim", "embedding", "component", "table", "code"],
                    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for start in range(0, batch.num_rows, WINDOW):
                block = pa.Table.from_batches([batch.slice(start, WINDOW)])
                both = block if before is None else pa.concat_tables([before.slice(max(0, len(before) - WINDOW // 2)), block])
                for dim in both["dim"].unique().to_pylist():
                    part = both.filter(pc.equal(both["dim"], dim))
                    ids, group, units = part["id"].to_numpy(), part["component"].to_numpy(), unit_rows(part["embedding"].combine_chunks())
                    cosine = units @ units.T
                    first = chained((cosine >= threshold) | (group[:, None] == group))
                    apart = first[:, None] != first
                    np.fill_diagonal(cosine, -1)
                    k = min(NEIGHBOURS, len(ids))
                    near = np.zeros(cosine.shape, bool)
                    np.put_along_axis(near, np.argpartition(-cosine, k - 1, axis=1)[:, :k], True, axis=1)
                    joined = np.flatnonzero(apart.sum(axis=1) < len(ids) - 1)
                    beyond = np.argpartition(np.where(apart[joined], -cosine[joined], 1), k - 1, axis=1)[:, :k]
                    near[joined[:, None], beyond] = True
                    row, column = np.nonzero(near & (cosine >= least))
                    chain = np.flatnonzero(first != np.arange(len(ids)))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.append(ids[row], ids[chain])),
                            pa.array(np.append(ids[column], ids[first[chain]])),
                            pa.concat_arrays([pa.array(cosine[row, column]), pa.nulls(len(chain), pa.float64())]),
                            pa.array(np.append(apart[row, column], np.zeros(len(chain), bool))),
                        ],
                        names=["a", "b", "cosine", "apart"],
                    )
                before = block

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    coded = rows.select("id", "dim", "embedding", "component").mapInArrow(
        codes, f"id long, dim int, embedding {kinds['embedding']}, component long, table long, code long"
    )
    order = ["table", "code", F.xxhash64("id")]
    return coded.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, "a long, b long, cosine double, apart boolean")


def nearest(edges: DataFrame) -> DataFrame:
    """Per vector its nearest neighbours so far, the nearest outside its component, and what chains join it to."""

    def best(which: Column) -> Column:
        return F.slice(F.sort_array(F.collect_set(F.when(which, F.struct("cosine", "b"))), asc=False), 1, NEIGHBOURS)

    seen = F.col("cosine").isNotNull()
    return edges.groupBy("a").agg(
        best(seen).alias("near"), best(seen & F.col("apart")).alias("beyond"), F.collect_set(F.when(~seen, F.col("b"))).alias("joined")
    )


def neighbours(lists: DataFrame) -> DataFrame:
    """The lists of :func:`nearest` as ``a, b, cosine, apart``."""
    listed = lists.select("a", "beyond", F.explode(F.array_union("near", "beyond")).alias("n"))
    return listed.select("a", "n.b", "n.cosine", F.array_contains("beyond", F.col("n")).alias("apart"))


def refine(edges: DataFrame, rows: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Compare every vector with its neighbours' neighbours in other components: all neighbours, and the new ones."""
    own = rows.select(F.col("id").alias("a"), F.col("component").alias("own"))
    other = rows.select(F.col("id").alias("b"), F.col("component").alias("other"))
    steps = cut_lineage(edges.select("a", "b", "cosine").join(own, "a").join(other, "b").withColumn("apart", F.col("own") != F.col("other")))
    onward = steps.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("other").alias("far"))
    pair = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    new = steps.select("a", "b", "own").join(onward, "b").where("own != far").select("a", F.col("c").alias("b")).select(*pair).distinct()
    new = new.join(steps.select(*pair), ["a", "b"], "left_anti")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in batch["dim"].unique().to_pylist():
                part = batch.filter(pc.equal(batch["dim"], dim))
                cosine = (unit_rows(part["x"]) * unit_rows(part["y"])).sum(axis=1)
                yield pa.RecordBatch.from_arrays([part["a"], part["b"], pa.array(cosine)], names=["a", "b", "cosine"])

    pairs = new.join(rows.select(F.col("id").alias("a"), F.col("embedding").alias("x"), "dim"), "a").join(
        rows.select(F.col("id").alias("b"), F.col("embedding").alias("y"), "dim"), ["b", "dim"]
    )
    found = pairs.select("a", "b", "dim", "x", "y").mapInArrow(measure, "a long, b long, cosine double").where(F.col("cosine") >= least)
    found = cut_lineage(found.withColumn("apart", F.lit(True)))
    back = found.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine", "apart")
    return steps.select("a", "b", "cosine", "apart").unionByName(found).unionByName(back), found


def with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """``rows`` with the component of each; a vector without links is its own."""
    found = components.select(F.col("node").alias("id"), "component")
    return cut_lineage(rows.join(found, "id", "left").withColumn("component", F.coalesce("component", "id")))


def audit(labelled: DataFrame, threshold: float, seed: int) -> tuple[DataFrame, float]:
    """Compare drawn vectors with all others: links that leave a component, and the share of components without any.

    One draw is from all vectors, one from different components, as a large component would
    fill the first; in the share each component counts once. Components whose drawn vectors have no links are left out of the share.
    """
    draw = F.xxhash64(F.lit(seed), "id")
    single = labelled.groupBy("component").agg(F.min(F.struct(draw.alias("draw"), "id")).alias("one")).select("one.*")
    ids = labelled.select(draw.alias("draw"), "id").orderBy("draw").limit(AUDITED).unionByName(single.orderBy("draw").limit(AUDITED))
    drawn = labelled.join(F.broadcast(ids.select("id").distinct()), "id").toPandas()
    queries = {
        dim: (part["id"].to_numpy(), part["component"].to_numpy(), unit_rows(pa.array(part["embedding"].tolist()))) for dim, part in drawn.groupby("dim")
    }

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in batch["dim"].unique().to_pylist():
                if dim not in queries:
                    continue
                part = batch.filter(pc.equal(batch["dim"], dim))
                ids, groups, units = queries[dim]
                near = (units @ unit_rows(part["embedding"]).T >= threshold) & (ids[:, None] != part["id"].to_numpy()[None, :])
                apart = near & (groups[:, None] != part["component"].to_numpy()[None, :])
                row, column = np.nonzero(apart)
                inside = np.flatnonzero((near & ~apart).any(axis=1))  # one row each, without the other end
                a, b = np.append(row, inside), pa.concat_arrays([part["id"].take(pa.array(column)), pa.nulls(len(inside), pa.int64())])
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), b, pa.array(groups[a])], names=["a", "b", "component"])

    found = cut_lineage(labelled.select("id", "dim", "embedding", "component").mapInArrow(compare, "a long, b long, component long"))
    linked, whole = found.groupBy("component").agg(F.count("b").alias("missed")).agg(F.count("*"), F.count(F.when(F.col("missed") == 0, 1))).first()
    return found.where("b is not null").select("a", "b"), whole / linked if linked else 1.0


def count_links(rows: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """``id, links`` to other vectors of the same component, copies counted, compared block by block."""
    members = components.select(F.col("node").alias("id"), "component")
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / WINDOW).cast("int").alias("blocks"))
    placed = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = placed.join(rows, "id").select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))

    def count(block: pa.Table) -> pa.Table:
        ids, own, copies = block["id"].to_numpy(), block["own"].to_numpy(), block["copies"].to_numpy()
        units = unit_rows(block["embedding"].combine_chunks())
        near = units @ units.T >= threshold
        if own.min() != own.max():
            near &= own[:, None] != own[None, :]  # pairs inside one block are counted on their own
        np.fill_diagonal(near, False)
        return pa.table({"id": ids, "links": near @ copies})

    pair = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    dealt = dealt.select("id", "own", "copies", "embedding", "component", *pair)
    counted = dealt.groupBy("component", "low", "high").applyInArrow(count, "id long, links long")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))


def link_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.999, most_rounds: int = 6) -> DataFrame:
    """Link all vectors whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id`` (unique, long) and ``embedding`` (an array of numbers);
    other columns are ignored. Returns ``vec_id, n_links, component_id`` (smallest vec_id
    reachable over links, itself included) and ``kept`` (whether it is that one). Null,
    empty and zero vectors and those with null or non-finite components link with
    nothing, nor do vectors of different length. Equal vectors are compared once. Rounds
    end when no link leaves at least ``recall`` of the audited components that have links;
    if ``most_rounds`` do not reach that, an error is raised.
    """
    vectors = vectors.select(F.col("vec_id").alias("id"), "embedding")
    # Null stands for a component that no cosine can use, infinity included.
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    same = vectors.where(usable).groupBy("embedding").agg(F.min("id").alias("class"), F.count("*").alias("copies"))
    same = cut_lineage(same)
    rows = cut_lineage(same.select(F.col("class").alias("id"), "embedding", "copies", F.size("embedding").alias("dim")))
    least = threshold - FOLLOWED
    labelled, edges, links = rows.withColumn("component", F.col("id")), None, None
    tables = tables_for(rows.count())
    passes = math.ceil(tables / MOST_TABLES)
    for step in range(most_rounds):
        for part in range(step * passes, (step + 1) * passes):
            each = math.ceil(tables / passes)
            found = nearest_in_windows(labelled, part * each, least, threshold, each)
            lists = cut_lineage(nearest(found if edges is None else found.unionByName(edges)))
            edges, joined = neighbours(lists), lists.select("a", F.explode("joined").alias("b"))
            links = joined if links is None else links.unionByName(joined)
        while True:
            components = connected_components(links)
            labelled = with_components(rows, components)
            links = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
            edges, found = refine(edges, labelled, least)
            new = found.where(F.col("cosine") >= threshold).select("a", "b")
            if new.isEmpty():
                break
            links, edges = links.unionByName(new), neighbours(cut_lineage(nearest(edges)))
        missed, share = audit(labelled, threshold, step)
        links = links.unionByName(missed)
        if share >= recall:
            break
    else:
        raise RuntimeError(f"after {most_rounds} rounds links still leave {1 - share:.2%} of the audited components")
    components = cut_lineage(connected_components(links))
    counted = cut_lineage(count_links(rows, components, threshold))
    labels = same.join(components.withColumnRenamed("node", "class"), "class", "left").join(counted.withColumnRenamed("id", "class"), "class", "left")
    labels = labels.select("embedding", F.coalesce("component", "class").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    component = F.coalesce("component", "id")
    return vectors.join(labels, "embedding", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def link_vectors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all embeddings of a table folder whose cosine is at least 0.9."""
    return link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
