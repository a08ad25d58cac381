"""Ordering of landed event pages along each mailbox's cursor chain.

A page requested with cursor ``c`` reports ``LastEventId = d``; the next
page of the feed is the one requested with ``d``.  Chains grow with the feed, so
pages are placed by pointer doubling: after round ``k`` the jumps lead 2^k pages
ahead, and every cursor less than 2^k pages from its mailbox's stored one is
placed.  A chain of a thousand pages takes ten rounds of two joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edi_spark.functions.json import JSON_OPTIONS
from edi_spark.functions.text import id_key
from edi_spark.operators.ingest import good_pages, plan_event_polls
from edi_spark.plans.materialize import discard, materialize


def page_cursors(responses: DataFrame) -> DataFrame:
    """Good pages with the cursor they were requested with and the one they report."""
    after = F.regexp_extract(F.col("request_url"), r"[?&]after=([^&]*)", 1)
    has_after = F.col("request_url").rlike(r"[?&]after=")
    return good_pages(responses).select(
        id_key(F.col("box_id")).alias("box_key"),
        "response_id",
        F.when(has_after, after).alias("request_cursor"),
        F.from_json("body", "LastEventId string", JSON_OPTIONS)["LastEventId"].alias("last_event_id"),
    ).dropDuplicates(["response_id"])


def _place(cursor: str) -> Column:
    """A cursor as a join key; the absent cursor is a place of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(cursor)), F.lit(""))


def cursor_steps(starts: DataFrame, hops: DataFrame) -> DataFrame:
    """The least number of hops from a start to each place it reaches.

    ``starts`` holds box_key and place; ``hops`` leads from ``place`` to ``next`` in a mailbox.
    """
    reached = materialize(starts.distinct().withColumn("hops", F.lit(0).cast("long")))
    jumps, length, count = materialize(hops.distinct()), 1, reached.count()
    while True:
        ahead = reached.join(jumps, ["box_key", "place"]).select("box_key", F.col("next").alias("place"), F.col("hops") + length)
        further = materialize(reached.union(ahead).groupBy("box_key", "place").agg(F.min("hops").alias("hops")))
        discard(reached)
        reached, before, count = further, count, further.count()
        if count == before:  # nothing lies that far, so nothing lies beyond
            discard(jumps)
            return reached
        onward = jumps.select("box_key", F.col("place").alias("next"), F.col("next").alias("after"))
        doubled = materialize(jumps.join(onward, ["box_key", "next"]).select("box_key", "place", F.col("after").alias("next")).distinct())
        discard(jumps)
        jumps, length = doubled, 2 * length


def cursor_chains(boxes: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per good page with the step of the chain that first reaches it."""
    pages = materialize(page_cursors(responses)).withColumn("place", _place("request_cursor"))
    starts = plan_event_polls(boxes).select(id_key(F.col("box_id")).alias("box_key"), _place("cursor").alias("place"))
    hops = pages.filter(F.col("last_event_id") != "").select("box_key", "place", _place("last_event_id").alias("next"))
    return pages.join(cursor_steps(starts, hops), ["box_key", "place"], "left").select(
        F.col("box_key").alias("box_id"), "response_id", "request_cursor", "last_event_id", (F.col("hops") + 1).cast("int").alias("step"),
    )
