"""Exact mining of hard negatives with a multiway hyperplane tree.

A hard negative looks almost like an anchor's positive but bears another label: its score,
the inner product with the anchor, lies in a window below the positive's. Vectors go to
blocks of bounded size by their nearest of some sampled vectors, so a block covers a part of
the space. Every block holds a tree. A node deals its vectors to the nearest of a few split
points and stores, for every split point, the range of its distances to the vectors of every
branch. A score window around an anchor is an annulus of distances, from which the triangle
inequality gives the distances to each split point that a find can have. Branches whose
stored range misses these are skipped. Leaves are compared exactly.

All anchors, in blocks, meet all blocks twice: for their positives, then for the negatives.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edi_spark.llm.text_batches import freeing
from edi_spark.plans.materialize import materialize

#: Vectors in a block of data, and questions in a block of them, on average.
DATA_BLOCK, ASKED_BLOCK = 16_384, 2_048
#: Parts of the space that vectors are dealt to, at most; large parts make several blocks.
CELLS = 1_024
#: Vectors in a leaf, branches of a node, and vectors that its split points are chosen from, at most.
LEAF, BRANCHES, CHOICE = 256, 8, 64


@dataclass
class Node:
    """Vectors ``first`` to ``last`` of the tree's order; ``low`` and ``high`` are ranges [split, branch]."""

    first: int
    last: int
    splits: np.ndarray | None = None
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    norms: np.ndarray | None = None  # least and greatest squared length per branch
    branches: list[Node] = field(default_factory=list)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def hyperplane_tree(points: np.ndarray) -> tuple[np.ndarray, Node]:
    """The order of the points in the tree, and its root."""
    order: list[np.ndarray] = []
    squares = (points * points).sum(1)

    def build(rows: np.ndarray, first: int) -> Node:
        node = Node(first, first + len(rows))
        # Split points lie far from each other: each is the farthest of a few from those before it.
        few = rows[np.linspace(0, len(rows) - 1, CHOICE).astype(int)] if len(rows) > LEAF else rows[:1]
        chosen = few[:1]
        while len(chosen) < BRANCHES and (near := _distances(points[few], points[chosen]).min(1)).max() > 0:
            chosen = np.append(chosen, few[near.argmax()])
        distance = _distances(points[rows], points[chosen])
        nearest = distance.argmin(1)
        parts = [np.flatnonzero(nearest == i) for i in range(len(chosen))]
        if len(parts) < 2 or not all(map(len, parts)):  # few vectors, or copies of one
            order.append(rows)
            return node
        node.splits = points[chosen]
        node.low = np.stack([distance[p].min(0) for p in parts], axis=1)
        node.high = np.stack([distance[p].max(0) for p in parts], axis=1)
        node.norms = np.array([(squares[rows[p]].min(), squares[rows[p]].max()) for p in parts])
        for part in parts:
            node.branches.append(build(rows[part], first))
            first = node.branches[-1].last
        return node

    root = build(np.arange(len(points)), 0)
    return np.concatenate(order), root


@dataclass
class Asked:
    """Questions: the best ``k`` vectors whose score lies from ``low`` to ``high``, of the own label or of others."""

    ids: np.ndarray
    positives: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    own_label: bool


def search(asked: Asked, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, root: Node, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Scores and ids of the ``k`` best finds per question (missing ones: id -1), and the number of scores computed.

    ``ids``, ``labels`` and ``points`` (whole numbers) are in tree order. Ties go to the smaller id.
    """
    peak = float(np.abs(asked.vectors).max(initial=0)) * float(np.abs(points).max(initial=0)) * points.shape[1]
    # One number orders by score, then by smaller id; it must stay exact.
    kind = np.float64 if peak < 2**52 else object
    whole = np.int64 if peak < 2**40 else object
    by_id = np.append(np.sort(ids), -1)
    rank = np.argsort(np.argsort(ids)).astype(whole)
    step = 1 << max(len(ids), 1).bit_length()
    none = -(int(peak) + 2) * step
    best = np.full((len(asked.ids), k), none, dtype=whole)
    low, high = np.maximum(asked.low, -peak - 1), np.minimum(asked.high, peak + 1)
    lengths = (asked.vectors * asked.vectors).sum(1)
    slack = 1e-6 * (1 + np.sqrt(peak))
    computed = 0

    def visit(node: Node, some: np.ndarray) -> None:
        nonlocal computed
        if not node.branches:
            part = slice(node.first, node.last)
            computed += len(some) * (node.last - node.first)
            score = (asked.vectors[some].astype(kind) @ points[part].astype(kind).T).astype(whole)
            fits = (score >= low[some, None]) & (score <= high[some, None]) & (asked.ids[some, None] != ids[part])
            fits &= (asked.labels[some, None] == labels[part]) == asked.own_label
            both = np.concatenate((best[some], np.where(fits, score * step + (step - 1 - rank[part]), none)), axis=1)
            best[some] = np.sort(both, axis=1)[:, -k:] if whole is object else np.partition(both, -k, axis=1)[:, -k:]
            return
        distance = _distances(asked.vectors[some], node.splits)
        for j in np.argsort(distance.min(0)):
            # The window of scores that still count, as an annulus of distances around the question.
            floor = np.maximum(low[some], (best[some].min(1) // step).astype(float))
            outer = np.sqrt(np.maximum(lengths[some] + node.norms[j, 1] - 2 * floor, 0)) + slack
            inner = np.sqrt(np.maximum(lengths[some] + node.norms[j, 0] - 2 * high[some], 0)) - slack
            least = np.maximum(distance - outer[:, None], inner[:, None] - distance)
            open_ = ((node.high[:, j] >= least) & (node.low[:, j] <= distance + outer[:, None])).all(1)
            open_ &= lengths[some] + node.norms[j, 1] - 2 * floor >= -slack
            if open_.any():
                visit(node.branches[j], some[open_])

    if len(ids) and len(asked.ids):
        visit(root, np.arange(len(asked.ids)))
    best = np.sort(best, axis=1)[:, ::-1]
    found = best > none
    place = np.where(found, step - 1 - best % step, len(ids)).astype(np.int64)
    return np.where(found, best // step, 0).astype(np.int64), by_id[place], computed


def _in_blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows (with ``cell`` and ``id``) in blocks of about ``size``: neighbouring cells share one, large cells make several."""
    counts = dict(rows.groupBy("cell").count().collect())  # one row per cell, of which there are at most CELLS
    first, parts, block, filled = [], [], 0, 0
    for cell in range(CELLS):
        n = counts.get(cell, 0)
        if filled and filled + n > size:
            block, filled = block + 1, 0
        first.append(block)
        parts.append(max(1, -(-n // size)))
        filled += n
        if parts[-1] > 1:
            block, filled = block + parts[-1], 0
    table = F.array(*(F.struct(F.lit(a).alias("first"), F.lit(b).alias("parts")) for a, b in zip(first, parts)))
    place = F.get(table, F.col("cell"))
    return rows.withColumn(name, (place["first"] + F.pmod(F.xxhash64("id"), place["parts"])).cast("int")), block + 1


def _dealt(points: DataFrame) -> DataFrame:
    """``points`` with the cell of each: the nearest of some sampled vectors, ordered so that neighbours are close."""
    some = min(CELLS, points.count() // (DATA_BLOCK // 4) + 1)
    sample = points.orderBy(F.xxhash64("id")).limit(some).select("vector").toPandas()["vector"].tolist()  # CELLS vectors at most
    centres = np.array(sample, dtype=np.float64) if sample else np.zeros((1, 0))
    if len(centres) > 2:
        middle = centres - centres.mean(0)
        centres = centres[np.argsort(middle @ np.linalg.svd(middle, full_matrices=False)[2][0])]

    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            some = np.array(vectors.tolist(), dtype=np.float64).reshape(-1, centres.shape[1])
            yield pd.Series((some @ centres.T - (centres * centres).sum(1) / 2).argmax(1))

    return points.withColumn("cell", F.pandas_udf(nearest, "int")("vector"))


def _find(trees: DataFrame, n_trees: int, asked: DataFrame, own_label: bool, k: int) -> DataFrame:
    """The ``k`` best finds of each question over all trees: ``id``, ``positive``, ``rank``, ``found`` and ``score``.

    ``asked`` holds id and positive (its key), label, vector, cell, low and high.
    """
    asked, n_asked = _in_blocks(asked, ASKED_BLOCK, "asked_block")

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        ids, positives, labels, low, high = (rows[c].to_numpy() for c in ("id", "positive", "label", "low", "high"))
        some = Asked(ids, positives, labels, np.array(rows["vector"].tolist(), dtype=np.float64), low, high, own_label)
        return pd.DataFrame({"asked_block": [rows["asked_block"].iloc[0]], "asked": [pickle.dumps(some)]})

    @freeing
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some, tree in zip(batch["asked"], batch["tree"]):
                some = pickle.loads(some)
                scores, ids, _ = search(some, *pickle.loads(tree), k)
                at, place = np.nonzero(ids >= 0)
                yield pd.DataFrame({"id": some.ids[at], "positive": some.positives[at], "found": ids[at, place], "score": scores[at, place]})

    pairs = (
        asked.groupBy("asked_block").applyInPandas(pack, "asked_block int, asked binary")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))))
        .join(trees, "block").repartition(n_asked * n_trees, "asked_block", "block")
    )
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("loss"), "found"))), 1, k)
    return (
        pairs.mapInPandas(find, "id long, positive long, found long, score long")
        .groupBy("id", "positive").agg(best.alias("best"))  # at most k finds from each tree
        .select("id", "positive", F.posexplode("best").alias("place", "hit"))
        .select("id", "positive", (F.col("place") + 1).alias("rank"), "hit.found", (-F.col("hit.loss")).alias("score"))
    )


def _part_of(score: Column, percent: int, up: bool) -> Column:
    """``percent`` of a whole number, rounded up or down."""
    product = score * percent + (99 if up else 0)
    return ((product - F.pmod(product, F.lit(100))) / 100).cast("long")


def mine_hard_negatives(
    data: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100), scale: int = 256,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    An anchor's positives are its best rows of the same label; a positive's negatives are the best
    rows of other labels that score from ``window[0]`` to ``window[1]`` percent of it. Scores are
    inner products of the whole numbers ``floor(scale * x)``, so they are exact; ties go to the
    smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without an id or label, and vectors that are null or hold a null or non-finite component,
    take no part, nor do vectors of another length than most. Of rows that repeat an id, one with the
    greatest label and vector does.
    """
    whole = F.transform(vector_col, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    points = (
        data.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & sound)
        .groupBy(F.col(id_col).cast("long").alias("id"))
        .agg(F.max(F.struct(F.col(label_col).cast("int").alias("label"), whole.alias("vector"))).alias("p"), F.bool_or(is_anchor).alias("anchor"))
        .select("id", "p.*", "anchor")
    )
    usual = points.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").select("n").first()
    points = materialize(_dealt(points.where(F.size("vector") == (usual[0] if usual else 0))))
    blocks, n_trees = _in_blocks(points, DATA_BLOCK, "block")

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        vectors = np.array(rows["vector"].tolist(), dtype=np.float64)
        order, root = hyperplane_tree(vectors)
        vectors = vectors[order]
        small = vectors.astype(np.int16) if np.abs(vectors).max(initial=0) < 2**15 else vectors
        tree = pickle.dumps((rows["id"].to_numpy()[order], rows["label"].to_numpy()[order], small, root))
        return pd.DataFrame({"block": [rows["block"].iloc[0]], "tree": [tree]})

    trees = materialize(blocks.groupBy("block").applyInPandas(index, "block int, tree binary"))
    anchors = points.where("anchor")
    anything = anchors.select("id", F.lit(-1).cast("long").alias("positive"), "label", "vector", "cell", F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high"))
    best = materialize(_find(trees, n_trees, anything, True, positives).select("id", F.col("found").alias("positive"), F.col("score").alias("positive_score")))
    low, high = _part_of(F.col("positive_score"), window[0], True), _part_of(F.col("positive_score"), window[1], False)
    asked = anchors.join(best, "id").select("id", "positive", "label", "vector", "cell", low.alias("low"), high.alias("high"))
    return _find(trees, n_trees, asked, False, negatives).join(best, ["id", "positive"]).select(
        F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
