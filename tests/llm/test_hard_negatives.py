"""Hard negatives against a comparison of all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from edi_spark.llm import hard_negatives as h

SCHEMA = "vec_id long, label int, embedding array<float>, id string, cell int"


def _plain(rows, scale=256):
    sound = {i: (label, np.floor(scale * np.array(v, np.float32).astype(float)).astype(int)) for i, label, v in rows
             if i is not None and label is not None and v is not None and None not in v and np.isfinite(np.array(v, float)).all()}
    out = []
    for a, (label, vector) in sound.items():
        if a % 10:
            continue
        ranked = sorted((-int(vector @ v), i, other == label) for i, (other, v) in sound.items() if i != a)
        for loss, positive, _ in [x for x in ranked if x[2]][:5]:
            fits = [x for x in ranked if not x[2] and -80 * loss <= -100 * x[0] <= -100 * loss][:5]
            out += [(a, positive, n + 1, x[1], -loss, -x[0]) for n, x in enumerate(fits)]
    return sorted(out)


def _rows(n):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    vectors = (centres[rng.integers(0, 12, n)] + rng.normal(scale=0.2, size=(n, 8))).astype(np.float32)
    vectors[: n // 4] = vectors[0]  # copies, so many ties
    rows = [(i, int(rng.integers(0, 4)), [float(x) for x in v]) for i, v in enumerate(vectors)]
    return rows + [(n, None, rows[0][2]), (n + 10, 1, None), (n + 20, 1, [None] * 8), (n + 30, 1, [float("nan")] * 8), (None, 1, rows[0][2])]


@pytest.mark.parametrize("small", [False, True])
def test_equals_all_pairs(spark, monkeypatch, small):
    if small:  # many blocks, deep trees
        for name, value in (("DATA_BLOCK", 250), ("ASKED_BLOCK", 40), ("LEAF", 4), ("BRANCHES", 3)):
            monkeypatch.setattr(h, name, value)
    rows = _rows(600)
    data = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA).repartition(3)
    got = h.mine_hard_negatives(data, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == _plain(rows)


def test_odd_tables(spark):
    assert h.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    mixed = [(0, 1, [1.0, 0.0], None, None), (1, 1, [1.0, 0.1], None, None), (2, 2, [0.9, 0.0], None, None), (3, 2, [1.0], None, None)]
    got = h.mine_hard_negatives(spark.createDataFrame(mixed + mixed[:1], SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r.anchor_id, r.positive_id, r.negative_id) for r in got] == [(0, 1, 2)]


def test_the_tree_skips_most_scores_of_clustered_vectors():
    rng = np.random.default_rng(6)
    points = np.floor(256 * (rng.normal(size=(40, 16))[rng.integers(0, 40, 8000)] + rng.normal(scale=0.02, size=(8000, 16))))
    order, root = h.hyperplane_tree(points)
    some = order[:200]
    everything = np.full(200, 2**60)
    asked = h.Asked(some, some, np.zeros(200, int), points[some], -everything, everything, True)
    _, _, computed = h.search(asked, order, np.zeros(8000, int), points[order], root, 5)
    assert computed < 0.2 * 200 * 8000
