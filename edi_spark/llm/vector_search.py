"""Exact top-k search by inner product with a cover tree on both sides.

Queries and data are each cut into blocks of bounded size, and a cover tree is built once
for every block: the children of a node stand for a net of its points, which lie more than
half the node's radius apart. Every query block meets every data block. There both trees are
descended together, the wider node first, and a pair of nodes is skipped when no point in it can
reach the worst kth score of the query group, which the covering radii bound from above. The best of all blocks are then merged per query.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in a block of data, and of queries, on average.
DATA_BLOCK, QUERY_BLOCK = 16_384, 2_048
#: Vectors in a leaf, and children of an inner node, at most.
LEAF, FAN_OUT = 256, 16


@dataclass
class Node:
    """Points ``first`` to ``last`` of a tree's order, all within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    first: int
    last: int
    children: list[Node]


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, Node]:
    """The order of the points in the tree, and its root."""
    order: list[np.ndarray] = []
    placed = 0

    def build(rows: np.ndarray, centre: np.ndarray) -> Node:
        nonlocal placed
        distance = np.linalg.norm(points[rows] - centre, axis=1)
        radius, first = float(distance.max(initial=0)), placed
        if len(rows) <= LEAF or radius == 0:
            order.append(rows)
            placed += len(rows)
            return Node(centre, radius, first, placed, [])
        nearest, near = np.zeros(len(rows), np.int64), np.full(len(rows), np.inf)
        centres = [rows[distance.argmin()]]
        while True:  # the first point beyond half the radius of all centres joins the net
            far = np.linalg.norm(points[rows] - points[centres[-1]], axis=1)
            nearest[far < near] = len(centres) - 1
            near = np.minimum(near, far)
            if len(centres) == FAN_OUT or near.max() <= radius / 2:
                break
            centres.append(rows[(near > radius / 2).argmax()])
        count = np.bincount(nearest, minlength=len(centres))
        children = [build(rows[nearest == i], points[c]) for i, c in enumerate(centres) if count[i] >= LEAF // 4]
        few = rows[count[nearest] < LEAF // 4]  # stray points share leaves
        for some in np.array_split(few, -(-len(few) // LEAF)) if len(few) else ():
            middle = points[some].mean(axis=0)
            order.append(some)
            children.append(Node(middle, float(np.linalg.norm(points[some] - middle, axis=1).max()), placed, placed + len(some), []))
            placed += len(some)
        return Node(centre, radius, first, placed, children)

    root = build(np.arange(len(points)), points.mean(axis=0) if len(points) else np.zeros(points.shape[1]))
    return np.concatenate(order), root


def _bound(a: Node, b: Node) -> float:
    """No inner product of a point of ``a`` with one of ``b`` exceeds this."""
    na, nb = np.linalg.norm(a.centre), np.linalg.norm(b.centre)
    return float(a.centre @ b.centre + na * b.radius + nb * a.radius + a.radius * b.radius) * (1 + 1e-9 * np.sign(na)) + 1e-6 * (1 + na * nb)


def search(queries: tuple, data: tuple, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best data points of each query, best first; missing ones have id -1.

    Both sides are (ids, whole-number points, root) in tree order. A point never finds its own id.
    """
    (query_ids, query_points, query_root), (ids, points, root) = queries, data
    peak = float(np.abs(query_points).max(initial=0)) * float(np.abs(points).max(initial=0)) * points.shape[1]
    # One number orders by score, then by smaller id; it must stay exact.
    kind = np.float64 if peak < 2**52 else object
    whole = np.int64 if peak < 2**40 else object
    rank = np.argsort(np.argsort(ids)).astype(whole)
    step = 1 << max(len(ids), 1).bit_length()
    by_rank = np.append(np.sort(ids), -1)
    none = -(int(peak) + 2) * step
    best = np.full((len(query_ids), k), none, dtype=whole)
    worst = np.full(len(query_ids), none, dtype=whole)  # the kth score of each query so far

    def compare(group: Node, node: Node) -> None:
        rows, part = slice(group.first, group.last), slice(node.first, node.last)
        score = (query_points[rows].astype(kind) @ points[part].astype(kind).T).astype(whole)
        keys = score * step + (step - 1 - rank[part])
        keys[query_ids[rows][:, None] == ids[part][None, :]] = none
        both = np.concatenate((best[rows], keys), axis=1)
        best[rows] = np.sort(both, axis=1)[:, -k:] if whole is object else np.partition(both, -k, axis=1)[:, -k:]
        worst[rows] = best[rows].min(axis=1)

    waiting = [(_bound(query_root, root), query_root, root)] if len(query_ids) and len(ids) else []
    while waiting:
        bound, group, node = waiting.pop()
        if bound < worst[group.first : group.last].min() // step:
            continue  # no point of the node can enter the results of any query of the group
        if not group.children and not node.children:
            compare(group, node)
        elif group.children and (not node.children or group.radius >= node.radius):
            waiting += [(_bound(c, node), c, node) for c in group.children]
        else:
            # Depth first, the most promising child next: it raises the worst kth score soonest.
            waiting += sorted(((_bound(group, c), group, c) for c in node.children), key=lambda x: x[0])
    best = np.sort(best, axis=1)[:, ::-1]
    found = best > none
    place = np.where(found, step - 1 - best % step, len(ids)).astype(np.int64)
    return np.where(found, best // step, 0).astype(np.int64), by_rank[place]


def _blocks(vectors: DataFrame, count: int, width: int) -> DataFrame:
    """Rows (block, tree): the vectors in ``count`` blocks, each with its cover tree."""

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        points = np.zeros((len(rows), width))
        for point, vector in zip(points, rows["vector"]):
            point[: len(vector)] = vector
        order, root = cover_tree(points)
        whole = points[order]
        whole = whole.astype(np.int16) if np.abs(whole).max(initial=0) < 2**15 else whole
        tree = pickle.dumps((rows["id"].to_numpy()[order], whole, root))
        return pd.DataFrame({"block": [rows["block"].iloc[0]], "tree": [tree]})

    return vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")).groupBy("block").applyInPandas(index, "block int, tree binary")


def top_k(data: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """The ``k`` rows of ``data`` with the highest inner product for each row of ``queries``.

    Components become whole numbers, ``floor(scale * x)``, so scores are exact. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id, and a
    row never finds its own id. Rows without an id, and vectors that are null or hold a null
    or non-finite component, take no part; of rows that repeat an id, one with the greatest
    vector does. A shorter vector counts as ending in zeros.
    """

    def whole(rows: DataFrame) -> DataFrame:
        vector = F.transform(vector_col, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))
        sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (
            rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & sound)
            .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(vector).alias("vector"))
        )

    asked, held = whole(queries), whole(data)
    facts = [some.agg(F.count("*"), F.max(F.size("vector"))).first() for some in (asked, held)]
    n_left, n_right = (max(1, -(-n // size)) for (n, _), size in zip(facts, (QUERY_BLOCK, DATA_BLOCK)))
    width = max(length or 0 for _, length in facts)
    left, right = _blocks(asked, n_left, width), _blocks(held, n_right, width)
    pairs = (
        left.select("block", F.col("tree").alias("asked"), F.explode(F.sequence(F.lit(0), F.lit(n_right - 1))).alias("other"))
        .join(right.select(F.col("block").alias("other"), "tree"), "other")
        .repartition(n_left * n_right, "block", "other")
    )

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for asked, tree in zip(batch["asked"], batch["tree"]):
                asked = pickle.loads(asked)
                scores, ids = search(asked, pickle.loads(tree), k)
                yield pd.DataFrame({"query_id": asked[0], "scores": list(scores), "ids": list(ids)})

    best = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k)
    return (
        pairs.mapInPandas(find, "query_id long, scores array<long>, ids array<long>")
        .withColumn("found", F.filter(F.transform(F.arrays_zip("scores", "ids"), lambda x: F.struct((-x["scores"]).alias("loss"), x["ids"].alias("id"))), lambda x: x["id"] >= 0))
        .groupBy("query_id").agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("place", "row"))
        .select("query_id", (F.col("place") + 1).alias("rank"), F.col("row.id").alias("vec_id"), (-F.col("row.loss")).alias("score"))
    )
