"""Exact search against all inner products."""

from __future__ import annotations

import numpy as np

from edi_spark.llm import vector_search
from edi_spark.llm.vector_search import cover_tree, search, top_k


def test_best_rows_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "DATA_BLOCK", 60)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 10)
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.3, (200, 5))
    vectors[50:120] = vectors[50]  # one vector has many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (320, [1.0, None, 0.0, 0.0, 0.0]), (340, [float("nan")] * 5), (360, [float("inf")] * 5), (None, [0.1] * 5)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in top_k(table, table.where("vec_id % 20 = 0"), 7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
        assert r["rank"] == len(found[r["query_id"]])
    whole = np.floor(64 * vectors).astype(int)
    assert found == {i: sorted((-int(whole[i] @ w), j) for j, w in enumerate(whole) if j != i)[:7] for i in range(0, 200, 20)}
    assert top_k(table.limit(0), table.limit(0)).count() == 0


def test_shorter_vectors_end_in_zeros(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0, 4.0]), (1, [3.0]), (2, [1.0, 1.0]), (3, [])], "vec_id long, embedding array<double>")
    found = top_k(table, table.where("vec_id = 0"), 3, scale=1).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 3), (2, 3), (3, 0)]


def test_pairs_of_nodes_are_pruned(monkeypatch):
    """On clustered vectors most inner products are never computed, and the results stay exact."""
    monkeypatch.setattr(vector_search, "LEAF", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 1000, (40, 8))
    points = np.floor(np.concatenate([c + rng.normal(0, 5, (50, 8)) for c in centres]))
    order, root = cover_tree(points)
    data = (order, points[order], root)
    computed = []
    partition = np.partition
    monkeypatch.setattr(np, "partition", lambda both, *a, **k: computed.append(both.shape[0] * (both.shape[1] - 5)) or partition(both, *a, **k))
    scores, ids = search(data, data, 5)
    exact = (points @ points.T).astype(np.int64)
    np.fill_diagonal(exact, -(1 << 60))
    for query, score, found in zip(order, scores, ids):
        best = np.lexsort((np.arange(len(points)), -exact[query]))[:5]
        assert found.tolist() == best.tolist() and score.tolist() == exact[query][best].tolist()
    assert sum(computed) < len(points) ** 2 / 4
