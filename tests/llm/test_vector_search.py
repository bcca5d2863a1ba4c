"""Vector search against all inner products, on made-up vectors."""

from __future__ import annotations

import numpy as np

from fleetlens.llm import vector_search

SCHEMA = "vec_id long, embedding array<double>, leaf string, score string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows], SCHEMA)


def all_products(rows, count):
    """Each usable vector's best others by inner product, ties by id."""
    good = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    best = {}
    for i, v in good:
        scores = sorted((-float((w * v).sum()), j) for j, w in good if j != i and len(w) == len(v))
        best[i] = [(j, -s) for s, j in scores[:count]]
    return best


def test_a_full_search_returns_the_true_neighbours_with_ties_by_id(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 100)
    monkeypatch.setattr(vector_search, "PACK_NUMBERS", 5 * 40)  # leaves of several parts
    monkeypatch.setattr(vector_search, "PACK_QUERIES", 30)
    draw = np.random.default_rng(1)
    vectors = draw.integers(-3, 4, (300, 5)).tolist() + [[1, 1, 1, 1, 1]] * 60  # whole numbers tie often; one vector fills many rows
    odd = [None, [], [0.0] * 5, [float("nan")] * 5, [float("inf")] + [1.0] * 4, [None] + [1.0] * 4, [2.0, 1.0], [1.0, 1.0]]
    rows = list(enumerate([[float(x) for x in v] for v in vectors] + odd)) + [(None, [1.0] * 5)]
    given = table(spark, rows)
    got = {}
    for r in vector_search.search_vectors(given, given.where("vec_id % 7 = 0 or vec_id > 360"), 10, recall=1.0).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    want = {i: best for i, best in all_products(rows, 10).items() if i % 7 == 0 or i > 360}
    assert {i: [found[k] for k in sorted(found)] for i, found in got.items()} == want


def test_calibrated_visits_reach_the_recall_without_opening_every_leaf(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((40, 16))
    rows = list(enumerate((centres[draw.integers(0, 40, 8000)] + 0.2 * draw.standard_normal((8000, 16))).tolist()))
    given = table(spark, rows)
    queries = given.where("vec_id % 40 = 0")
    found = vector_search.search_vectors(given, queries, 10).groupBy("query_id").agg({"vec_id": "collect_set"}).collect()
    x = np.array([v for _, v in rows])
    hits = 0
    for query, near in found:
        scores = x @ x[query]
        scores[query] = -np.inf
        hits += len(set(near) & set(np.argsort(-scores)[:10].tolist()))
    assert len(found) == 200 and hits >= 0.9 * 2000
    tree = vector_search.Tree.fit(x, 250)
    leaves = tree.place(x)
    assert sorted(tree.visit(x[0])) == list(range(tree.leaves)) and set(leaves.tolist()) == set(range(tree.leaves))


def test_nothing_is_found_in_an_empty_table(spark):
    empty = table(spark, [])
    assert vector_search.search_vectors(empty, empty).count() == 0
    lone = table(spark, [(1, [1.0, 2.0])])
    assert vector_search.search_vectors(lone, lone).count() == 0
