"""Benchmark passages in training texts, found by winnowing and checked word for word.

A window is ``span`` consecutive words of a benchmark item, or a whole shorter item. Of
every text, winnowing keeps the smallest hash of a few words in each run of positions as
long as the window allows, so a shared window always shares a kept hash. The kept hashes
of both sides are joined, and each hit is extended to the windows around it, which are
compared as text. Everything runs in built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Benchmark words up to which their side of a join is broadcast; beyond it Spark shuffles both.
BROADCAST_WORDS = 200_000
#: Bits that hold a position in a text; Spark's longest text, of 2 GB, has no more words.
POSITION_BITS = 30
#: Everything but ASCII letters, digits and characters beyond ASCII parts words.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text as written; null has none."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), NOT_WORD), "")


def _window(start: Column, span: int) -> Column:
    """The ``span`` words from ``start`` as one text, with A to Z in lower case."""
    return F.translate(F.array_join(F.slice("words", start + 1, span), " "), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _gram(span: int) -> int:
    """Words of a hashed gram: about half the window, so that windows keep few hashes."""
    return (span + 1) // 2


def _kept(table: DataFrame, span: int) -> DataFrame:
    """Adds ``kept``: the grams that winnowing keeps, none for texts of fewer than ``span`` words.

    Each is one number with the gram's hash above its position, so the least number of a run
    has the least hash. The windows are compared as text later, so a short hash will do, and
    so will Spark's fast lower case, which also joins words that differ beyond A to Z.
    """
    gram = _gram(span)
    run = span - gram + 1
    at = lambda name, i, n: [F.get(name, i + F.lit(j)) for j in range(n)]
    upto = lambda name, n: F.when(F.size(name) >= n, F.sequence(F.lit(0), F.greatest(F.size(name) - F.lit(n), F.lit(0)))).otherwise(F.array().cast("array<int>"))
    named = lambda i: F.shiftleft(F.xxhash64(*at("hashes", i, gram)), POSITION_BITS).bitwiseOR(i.cast("long"))
    least = (lambda i: F.least(*at("grams", i, run))) if run > 1 else (lambda i: F.get("grams", i))
    return (
        table.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(F.lower(w))))
        .withColumn("grams", F.transform(upto("hashes", gram), named))
        .withColumn("kept", F.array_distinct(F.transform(upto("grams", run), least)))
        .drop("hashes", "grams")
    )


def _windows_around(span: int) -> Column:
    """The windows of ``words`` that hold the gram ``kept``: start and text; none if it lies beyond the text."""
    back, at = span - _gram(span), F.col("kept").bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")
    first, last = F.greatest(at - F.lit(back), F.lit(0)), F.least(at, F.size("words") - F.lit(span))
    starts = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), _window(i, span).alias("window")))


def window_hits(docs: DataFrame, items: DataFrame, span: int) -> DataFrame:
    """``doc_id``, ``start``, ``stop`` and ``items`` of each place where a window of ``span`` words occurs.

    Both tables hold ``words``; ``items`` are the ids of the items with that window.
    """
    hashed = F.shiftright("kept", POSITION_BITS)
    # Outer explodes: for an inner one Spark would test each array beforehand and build it twice.
    grams = _kept(items, span).select(F.explode_outer("kept").alias("kept")).select(hashed.alias("hash")).distinct()
    windows = (
        items.select("item_id", F.explode(F.transform(F.sequence(F.lit(0), F.size("words") - F.lit(span)), lambda i: _window(i, span))).alias("window"))
        .groupBy("window").agg(F.collect_set("item_id").alias("items"))
    )
    kept = _kept(docs, span)
    around = ("doc_id", _windows_around(span).alias("around"))
    if (items.agg(F.sum(F.size("words"))).first()[0] or 0) <= BROADCAST_WORDS:
        found = kept.select("doc_id", "words", F.explode_outer("kept").alias("kept")).join(F.broadcast(grams), hashed == F.col("hash")).select(*around)
        windows = F.broadcast(windows)
    else:  # only numbers meet the benchmark; each text then meets its own hits, once
        places = (
            kept.select("doc_id", F.explode_outer("kept").alias("kept")).join(grams, hashed == F.col("hash"))
            .groupBy("doc_id").agg(F.collect_set("kept").alias("found"))
        )
        found = docs.join(places, "doc_id").select("doc_id", "words", F.explode_outer("found").alias("kept")).select(*around)
    found = found.select("doc_id", F.explode_outer("around").alias("place")).select("doc_id", "place.start", "place.window")
    return found.join(windows, "window").select("doc_id", "start", (F.col("start") + span).alias("stop"), "items")


def find_contamination(
    docs: DataFrame, items: DataFrame, span: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` (words inside windows) and ``item_ids`` of each document.

    ``item_ids`` are strings in ascending order. Null and empty texts have no words. Items
    without words or id match nothing. Rows of ``docs`` that repeat an id return once each,
    with the hits of all of them; a row without an id has no hits.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), words(F.col(text_col)).alias("words"))
    tests = items.select(F.col(item_col).cast("string").alias("item_id"), words(F.col(text_col)).alias("words")).where("item_id is not null and size(words) > 0")
    sizes = [r[0] for r in tests.select(F.least(F.size("words"), F.lit(span))).distinct().collect()]  # at most ``span`` numbers
    hits = None
    for size in sorted(sizes):
        own = tests.where(F.size("words") == size) if size < span else tests.where(F.size("words") >= span)
        some = window_hits(texts.where("doc_id is not null"), own, size)
        hits = some if hits is None else hits.union(some)
    counted = texts.select("doc_id", F.size("words").cast("long").alias("n_words"))
    if hits is None:
        return counted.select("*", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids"))
    # Spans in order of their start each add the words beyond what earlier ones reached.
    covered = F.aggregate(
        F.sort_array("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["stop"] - F.greatest(s["start"], a["reach"]), F.lit(0))).alias("n"), F.greatest(a["reach"], s["stop"]).alias("reach")
        ),
        lambda a: a["n"].cast("long"),
    )
    per_doc = (
        hits.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"), F.collect_set("items").alias("items"))
        .select("doc_id", covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("item_ids"))
    )
    return counted.join(per_doc, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )
