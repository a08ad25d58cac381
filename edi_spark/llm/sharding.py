"""Shards of nearly equal size, cut from a key order at sampled splitters.

A size-weighted sample of the keys gives quantile boundaries, which cut the rows into
ranges small enough to sort in one task. Ranges that come out overfull are cut again from a
denser sample of their own keys. Exact totals of the ranges then place every row in the
whole order, and each shard takes one stretch of it. Rows too large to even out that way are
few, whatever the size of the data; they are dealt first, largest to the emptiest shard.
Everything runs in built-in column functions, and texts are never shuffled.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edi_spark.plans.materialize import materialize

#: Rows that a range holds, about, and sampled keys for each range.
RANGE_ROWS, SAMPLES = 500_000, 20
#: A row larger than this share of a shard is dealt on its own.
LARGE = 1 / 64


def place(bounds: list, value: Column) -> Column:
    """How many of the ascending ``bounds`` are at most ``value``, by binary search."""
    if not bounds:
        return F.lit(0)
    if isinstance(bounds[0], tuple):
        table = F.array(*(F.struct(*map(F.lit, b)) for b in bounds)).cast("array<struct<h: bigint, id: bigint>>")
    else:
        table = F.array(*map(F.lit, bounds))
    powers = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(
        F.array(*map(F.lit, powers)), F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= value, at + step).otherwise(at)
    )


def splitters(rows: DataFrame, ranges: int, rounds: int = 4) -> list[tuple[int, int]]:
    """Boundaries of about ``ranges`` ranges of equal size, for ``rows`` of (h, id, size).

    Rows are drawn with odds in proportion to their size, by a hash of their key, so the same
    rows always give the same boundaries.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    if not total or ranges < 2:
        return []
    chance = F.pmod(F.xxhash64("id", "h", F.lit(11)), F.lit(1 << 40)) / float(1 << 40)

    def drawn(some: DataFrame, size: int, count: int) -> list[tuple[int, int]]:
        got = some.where(chance < F.col("size") * (count * SAMPLES / size)).select("h", "id").distinct().collect()
        got = sorted(tuple(r) for r in got)
        return [got[i * len(got) // count] for i in range(1, count)] if len(got) >= count else got

    bounds, most = sorted(set(drawn(rows, total, ranges))), 2 * total / ranges
    for _ in range(rounds):
        ranged = rows.withColumn("range", place(bounds, F.struct("h", "id")))
        full = {r[0]: r[1] for r in ranged.groupBy("range").agg(F.sum("size").alias("n")).where(F.col("n") > most).collect()}
        more = {b for k, n in full.items() for b in drawn(ranged.where(F.col("range") == k), n, int(2 * n / most) + 1)} - set(bounds)
        if not more:
            break
        bounds = sorted({*bounds, *more})
    return bounds


def _deal(large: list[int], shards: int, total: int) -> tuple[list[int], list[float]]:
    """Shards of the large rows, given largest first, and the ends of each shard's stretch of the other rows."""
    loads = [(0, s) for s in range(shards)]
    heapify(loads)
    dealt = []
    for size in large:
        load, shard = loads[0]
        dealt.append(shard)
        heapreplace(loads, (load + size, shard))
    load = [n for n, _ in sorted(loads, key=lambda x: x[1])]
    # The level to which the other rows can fill all shards that stand below it.
    rest, level, low = total - sum(large), 0.0, sorted(load)
    for n in range(1, shards + 1):
        level = (rest + sum(low[:n])) / n
        if n == shards or level <= low[n]:
            break
    ends, reach = [], 0.0
    for n in load:
        reach += max(0.0, level - n)
        ends.append(reach)
    return dealt, ends


def assign_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of each row, with shards of nearly equal size.

    The size is the text's UTF-8 bytes (none if null) plus ``overhead``. Rows are ordered by a
    hash of their text, then by id, so equal texts lie together unless a shard ends among
    them. Slots count the rows of a shard from 0. Rows that repeat an id are placed each.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("id"), F.xxhash64(text).alias("h"),
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
    ))
    total, count = (x or 0 for x in rows.agg(F.sum("size"), F.count("*")).first())
    is_large = F.col("size") > total * LARGE / shards
    # At most ``shards / LARGE`` rows can be that large.
    large = rows.where(is_large).select("size", "h", "id").orderBy(F.desc("size"), "h", "id").collect()
    dealt, ends = _deal([r["size"] for r in large], shards, total)
    ranges = max(4 * shards, count // RANGE_ROWS)
    bounds = splitters(rows.where(~is_large), min(ranges, max(count // 50, 1)))
    ranged = rows.where(~is_large).withColumn("range", place(bounds, F.struct("h", "id")))
    key = ("h", "id", "size", "doc_id")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    offsets = ranged.groupBy("range").agg(F.sum("size").alias("bytes")).select("range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("range").orderBy(*key).rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("offset") + F.sum("size").over(inside) - F.col("size") / 2
    placed = ranged.join(F.broadcast(offsets), "range").withColumn("shard", F.least(place(ends[:-1], middle), F.lit(shards - 1)))
    if large:
        numbered = F.row_number().over(Window.orderBy(F.desc("size"), "h", "id")) - 1
        placed = placed.drop("offset").unionByName(
            rows.where(is_large).withColumn("range", F.lit(-1)).withColumn("shard", F.get(F.array(*map(F.lit, dealt)), numbered))
        )
    placed = materialize(placed.select("doc_id", "id", "h", "size", "text_crc32", "range", F.col("shard").cast("int").alias("shard")))
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy("shard", "range").agg(F.count("*").alias("n")).select("shard", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("range", "shard").orderBy(*key)) - 1
    return placed.join(F.broadcast(firsts), ["shard", "range"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + number).cast("long").alias("slot")
    )
