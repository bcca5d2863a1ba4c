"""Find the vectors with the largest inner products, with a hierarchical k-means tree.

The tree is fitted on a bounded sample and indexes every vector by the leaf it falls into. A query
walks the tree best bin first: a priority queue always opens the branch whose centre has the largest
inner product with it. How many leaves a query visits is calibrated: drawn queries are compared with
all vectors, and visits widen until their leaves hold enough of the true neighbours. Leaves and the
queries that visit them meet in packs of neighbouring leaves, each small enough for a task.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.workspace import cut_lineage

SAMPLED = 50_000  # vectors that the tree is fitted on, at most
BRANCHES = 8
LEAF_ROWS = 1_000  # vectors per leaf of a table that fits the sample; leaves of larger ones grow
LEAF_SAMPLE = 16  # sampled vectors that a leaf holds at least
CALIBRATED = 400  # queries compared with all vectors
PACK_NUMBERS = 1 << 22  # of all vectors in one pack: 32 MB as doubles
PACK_QUERIES = 8_192
CHUNK = 512


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of numbers as rows of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def nearest_centres(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


@dataclass
class Tree:
    """Inner nodes with their children's centres; a child is another node, or a leaf if negative (``~leaf``)."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fit(cls, rows: np.ndarray, leaf_rows: int, seed: int = 11, steps: int = 10) -> Tree:
        tree, draw = cls(), np.random.default_rng(seed)

        def grow(rows: np.ndarray) -> int:
            if len(rows) > leaf_rows:
                centres = rows[draw.choice(len(rows), min(BRANCHES, len(rows)), replace=False)]
                for _ in range(steps):
                    own = nearest_centres(rows, centres)
                    centres = np.array([rows[own == i].mean(axis=0) for i in np.unique(own)])
                own = nearest_centres(rows, centres)
                used = np.unique(own)
                if len(used) > 1:  # equal vectors stay in one leaf
                    node = len(tree.centres)
                    tree.centres.append(centres[used])
                    tree.children.append([])
                    tree.children[node] = [grow(rows[own == i]) for i in used]
                    return node
            tree.leaves += 1
            return -tree.leaves

        if grow(rows) < 0:  # a single leaf still needs a root
            tree.centres, tree.children = [np.zeros((1, rows.shape[1]))], [[-1]]
        return tree

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row: from the root, always the nearest centre."""
        leaf, waiting = np.empty(len(rows), np.int32), [(0, np.arange(len(rows)))]
        while waiting:
            node, at = waiting.pop()
            own = nearest_centres(rows[at], self.centres[node])
            for i, child in enumerate(self.children[node]):
                if child < 0:
                    leaf[at[own == i]] = ~child
                elif (own == i).any():
                    waiting.append((child, at[own == i]))
        return leaf

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        order = itertools.count()
        queue = [(0.0, next(order), 0)]
        while queue:
            _, _, node = heapq.heappop(queue)
            if node < 0:
                yield ~node
                continue
            for score, child in zip((self.centres[node] @ query).tolist(), self.children[node], strict=True):
                heapq.heappush(queue, (-score, next(order), child))


def best_matches(ids: np.ndarray, queries: np.ndarray, others: np.ndarray, vectors: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Places of queries and vectors, with their inner product, of each query's ``count`` best matches but itself.

    The matrix product only selects; the final products are summed row by row, so that equal vectors tie exactly.
    """
    slack = 1e-12 * np.sqrt((vectors * vectors).sum(axis=1).max(initial=0))
    for start in range(0, len(queries), CHUNK):
        part = queries[start : start + CHUNK]
        scores = part @ vectors.T
        scores[ids[start : start + CHUNK, None] == others[None, :]] = -np.inf
        k = min(count, len(others))
        least = np.partition(scores, len(others) - k, axis=1)[:, len(others) - k]
        near = scores >= (least - slack * np.sqrt((part * part).sum(axis=1)))[:, None]
        row, column = np.nonzero(near & (scores > -np.inf))
        score = (part[row] * vectors[column]).sum(axis=1)
        order = np.lexsort((others[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        yield row[place < count] + start, column[place < count], score[place < count]


def ranked(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best rows of each query, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def needed_visits(index: DataFrame, queries: DataFrame, tree: Tree, count: int, recall: float) -> int:
    """How many leaves hold at least ``recall`` of the true neighbours of drawn queries."""
    drawn = queries.orderBy(F.xxhash64(F.lit(7), "vec_id"), "vec_id").limit(CALIBRATED).toArrow()
    if drawn.num_rows == 0:
        return 1
    ids, vectors = drawn["vec_id"].to_numpy(), matrix(drawn["embedding"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch["vec_id"].to_numpy()
            for row, column, score in best_matches(ids, vectors, others, matrix(batch["embedding"]), count):
                yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(others[column]), pa.array(score), batch["leaf"].take(pa.array(column))], names=["query_id", "vec_id", "score", "leaf"])

    true = ranked(index.mapInArrow(compare, "query_id long, vec_id long, score double, leaf int"), count).select("query_id", "leaf").toPandas()
    if true.empty:
        return 1
    ranks = {}
    for own, vector in zip(ids.tolist(), vectors, strict=True):
        order = np.empty(tree.leaves, np.int64)
        order[list(tree.visit(vector))] = np.arange(tree.leaves)
        ranks[own] = order
    needed = np.array([ranks[own][leaf] for own, leaf in zip(true["query_id"], true["leaf"], strict=True)])
    visits = 1
    while (needed < visits).mean() < recall:
        visits += 1
    return visits


def search_equal_lengths(vectors: DataFrame, queries: DataFrame, count: int, recall: float) -> DataFrame:
    """:func:`search_vectors` for usable vectors of one length."""
    spark = vectors.sparkSession
    # Of equal vectors, only the ones with the smallest ids can be among the nearest: the others tie behind them.
    copies = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    rows = cut_lineage(vectors.withColumn("copy", copies).where(F.col("copy") <= count + 1).drop("copy"))
    total = rows.count()
    drawn = F.pmod(F.xxhash64(F.lit(11), "vec_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLED / max(total, 1)))
    sample = matrix(rows.where(drawn).select("embedding").toArrow()["embedding"]) if total else np.zeros((0, 1))
    tree = Tree.fit(sample, max(LEAF_SAMPLE, LEAF_ROWS * len(sample) // max(total, 1)))
    shared = spark.sparkContext.broadcast(tree)  # at most SAMPLED / LEAF_SAMPLE leaves and their centres

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.place(matrix(batch["embedding"])))], names=[*batch.schema.names, "leaf"])

    kind = rows.schema["embedding"].dataType.simpleString()
    index = cut_lineage(rows.mapInArrow(place, f"vec_id long, embedding {kind}, leaf int"))
    sizes = np.zeros(tree.leaves, np.int64)
    for r in index.groupBy("leaf").count().collect():  # one row per leaf
        sizes[r["leaf"]] = r["count"]
    visits = needed_visits(index, queries, tree, count, recall)

    # Neighbouring leaves share a pack; a leaf that is larger than a pack is split into parts.
    most = max(1, PACK_NUMBERS // max(sample.shape[1], 1))
    packs, parts = (np.cumsum(sizes) - sizes) // most, -(-sizes // most)
    _, packs = np.unique(np.where(parts > 1, -np.arange(tree.leaves) - 1, packs), return_inverse=True)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                some, at, found = batch.slice(start, CHUNK), [], []
                for i, vector in enumerate(matrix(some["embedding"])):
                    seen, held, leaves = 0, 0, {}
                    for leaf in shared.value.visit(vector):
                        if seen >= visits and held > count:
                            break
                        seen, held = seen + 1, held + sizes[leaf]
                        leaves.setdefault(packs[leaf], []).append(leaf)
                    for pack, own in leaves.items():
                        for part in range(max(parts[own])):
                            at.append(i)
                            found.append((pack, part, own))
                columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int32(), pa.int32(), pa.list_(pa.int32())), strict=True)]
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(at)) for c in some.columns), *columns], names=["query_id", "query", "pack", "part", "leaves"])

    routed = cut_lineage(queries.mapInArrow(route, f"query_id long, query {kind}, pack int, part int, leaves array<int>"))
    places = spark.createDataFrame([(i, int(packs[i]), int(parts[i])) for i in range(tree.leaves)], "leaf int, pack int, parts int")
    placed = index.join(F.broadcast(places), "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.greatest("parts", F.lit(1))).cast("int"))
    # Where very many queries meet in a pack, they come in blocks, each with its own copy of the pack.
    blocks = F.broadcast(routed.groupBy("pack", "part").agg(F.ceil(F.count("*") / PACK_QUERIES).cast("int").alias("blocks")))  # one row per pack
    left = routed.join(blocks, ["pack", "part"]).withColumn("block", F.pmod(F.xxhash64("query_id"), F.col("blocks")).cast("int")).drop("blocks")
    right = placed.join(blocks, ["pack", "part"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")

    def compare(queries: pa.Table, others: pa.Table) -> pa.Table:
        own, ids, leaves = queries["query_id"].to_numpy(), others["vec_id"].to_numpy(), others["leaf"].to_numpy()
        wanted = queries["leaves"].combine_chunks()
        visitor, visited = np.repeat(np.arange(len(own)), np.diff(wanted.offsets.to_numpy())), wanted.flatten().to_numpy()
        asked, vectors = (matrix(t[c]) if t.num_rows else np.zeros((0, 1)) for t, c in ((queries, "query"), (others, "embedding")))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for leaf in np.unique(leaves):
            q, v = visitor[visited == leaf], np.flatnonzero(leaves == leaf)
            found += ((q[row], v[column], score) for row, column, score in best_matches(own[q], asked[q], ids[v], vectors[v], count))
        row, column, score = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.lexsort((ids[column], -score, row))
        row = row[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < count
        return pa.table({"query_id": own[row[best]], "vec_id": ids[column[order][best]], "score": score[order][best]})

    key = ["pack", "part", "block"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, "query_id long, vec_id long, score double")
    return ranked(found, count).select("query_id", "rank", "vec_id", "score")


def search_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20, recall: float = 0.95) -> DataFrame:
    """Each query's ``count`` vectors with the largest inner products.

    Both tables have ``vec_id`` (long) and ``embedding`` (an array of numbers); other columns
    are ignored. A query never finds a row with its own ``vec_id``. Returns ``query_id, rank``
    (from 1), ``vec_id`` and ``score``, the inner product in double precision; ties go to the smaller
    ``vec_id``. A query gets fewer rows only if there are no more. The search is approximate: on
    drawn queries it finds at least ``recall`` of the true neighbours.

    Null, empty and zero vectors and those with null or non-finite components take no part.
    Vectors of different length are searched apart. Rows with a null ``vec_id`` are ignored.
    An empty table gives an empty result.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable &= F.col("vec_id").isNotNull()
    vectors, queries = (rows.select("vec_id", "embedding").where(usable) for rows in (vectors, queries))
    length = F.size("embedding")
    lengths = sorted(r["n"] for r in queries.select(length.alias("n")).distinct().collect())  # a few
    out = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for n in lengths:
        out = out.unionByName(search_equal_lengths(vectors.where(length == n), queries.where(length == n), count, recall))
    return out


def search_vectors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search a folder's embeddings for the 20 nearest of every twentieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return search_vectors(vectors, vectors.where("vec_id % 20 = 0"))
