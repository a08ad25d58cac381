"""Reconciliation of order-response lines with purchase-order lines.

New values are computed in the order line's base units with decimal
arithmetic and explicit half-up rounding; ANSI mode stays on, so every
division is a ``try_divide`` guarded by a non-zero rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edi_spark import config
from edi_spark.functions.numbers import fmt2
from edi_spark.functions.text import code_key


def _status(c: str = "status") -> Column:
    return code_key(F.col(c))


def with_line_facts(enriched: DataFrame, lines: DataFrame) -> DataFrame:
    """Matched lines joined to their typed response line, with ``usable`` set.

    A changed line is usable when its product and unit exist, its numbers
    read, its unit rate is neither null nor zero and a confirmed quantity is given whose
    volume in base units fits the order line's column.
    """
    j = enriched.join(lines.drop("gtin"), ["event_id", "line_pos"], "inner")
    sound = F.col("product_found") & F.col("unit_found") & ~F.col("bad_number")
    rate_ok = F.col("rate").isNotNull() & (F.col("rate") != 0)
    has_volume = new_volume().isNotNull()
    usable = sound & rate_ok & has_volume
    is_changed = F.coalesce(_status() == "changed", F.lit(False))
    bad = ~sound | (is_changed & ~(rate_ok & has_volume))
    return j.withColumn("is_changed", is_changed).withColumn("usable", is_changed & usable).withColumn("bad_line", bad)


def new_volume() -> Column:
    """Confirmed quantity in base units, null when it does not fit."""
    return F.try_multiply(F.col("confirmed_quantity"), F.col("rate")).try_cast("decimal(18,6)")


def _new_price() -> Column:
    return F.try_divide(F.col("net_price"), F.col("rate")).try_cast("decimal(30,10)")


def reprice_lines(facts: DataFrame) -> DataFrame:
    """New volume, unit price, amount and VAT of each usable changed line."""
    return facts.filter(F.col("usable")).select(
        "event_id", "line_pos", "line_id", *reprice_columns()
    )


def reprice_columns() -> list[Column]:
    return [
        new_volume().alias("volume"),
        _new_price().alias("price"),
        F.col("net_amount").try_cast("decimal(18,4)").alias("amount"),
        F.try_divide(F.col("vat_rate"), F.lit(100)).try_cast("decimal(18,3)").alias("vat_rate"),
        F.col("vat_amount").try_cast("decimal(18,4)").alias("vat_amount"),
    ]


def change_comment() -> Column:
    """The change comment from the old values, in ordering units at two decimals."""
    rate = F.col("rate")
    qty_differs = F.col("old_volume") != F.try_multiply(F.col("confirmed_quantity"), rate)
    price_differs = F.col("old_price") != _new_price()
    old_qty = F.try_divide(F.col("old_volume"), rate)
    # Exact product at 16 places where the operands fit, else Spark's widest result.
    exact = F.try_multiply(F.col("old_price").try_cast("decimal(22,10)"), rate.try_cast("decimal(12,6)"))
    old_unit_price = F.coalesce(exact.try_cast("decimal(38,16)"), F.try_multiply(F.col("old_price"), rate).try_cast("decimal(38,16)"))
    qty = F.when(
        F.coalesce(qty_differs, F.lit(False)),
        F.concat(F.lit(" Qty ["), fmt2(old_qty), F.lit("->"), fmt2(F.col("confirmed_quantity")), F.lit("]")),
    ).otherwise(F.lit(""))
    price = F.when(
        F.coalesce(price_differs, F.lit(False)),
        F.concat(F.lit(" Price ["), fmt2(old_unit_price), F.lit("->"), fmt2(F.col("net_price")), F.lit("]")),
    ).otherwise(F.lit(""))
    return F.concat(F.lit(config.TEXT_CHANGED_LINE), qty, price)


def describe_changes(facts: DataFrame) -> DataFrame:
    """Change comment of each usable changed line."""
    return facts.filter(F.col("usable")).select("event_id", "line_pos", "line_id", change_comment().alias("comment"))


def apply_line_status(facts: DataFrame) -> DataFrame:
    """New values and comment of every matched line by line status, with ``bad_line``."""
    st = _status()
    changed = F.col("is_changed")
    usable = F.col("usable")
    rejected = F.coalesce(st == "rejected", F.lit(False))
    accepted = F.coalesce(st == "accepted", F.lit(False))
    vol, price, amount, vat_rate, vat_amount = reprice_columns()

    def null_of(dtype: str) -> Column:
        return F.lit(None).cast(dtype)

    def pick(new: Column, old: str, dtype: str, on_reject: Column | None = None) -> Column:
        r = F.col(old) if on_reject is None else on_reject
        return (
            F.when(changed & usable, new)
            .when(changed, null_of(dtype))
            .when(rejected, r)
            .otherwise(F.col(old))
            .cast(dtype)
        )

    comment = (
        F.when(changed & usable, change_comment())
        .when(changed, null_of("string"))
        .when(rejected, F.lit(config.TEXT_REJECTED_LINE))
        .when(accepted, F.lit(config.TEXT_ACCEPTED_LINE))
        .otherwise(F.col("old_comment"))
    )
    return facts.select(
        "event_id", "line_pos", "line_id", "status",
        pick(vol, "old_volume", "decimal(18,6)", F.lit(0)).alias("volume"),
        pick(price, "old_price", "decimal(30,10)").alias("price"),
        pick(amount, "old_amount", "decimal(18,4)").alias("amount"),
        pick(vat_rate, "old_vat_rate", "decimal(18,3)").alias("vat_rate"),
        pick(vat_amount, "old_vat_amount", "decimal(18,4)").alias("vat_amount"),
        comment.alias("comment"),
        "bad_line",
    )


def gate_messages(changed_events: DataFrame, lines: DataFrame, not_found: DataFrame, applied: DataFrame) -> DataFrame:
    """All-or-nothing check of each changed response.

    ``changed_events`` holds event_id and order_id of responses routed to
    'changed'; the counts are grouped aggregates, joined back per event.
    """
    n_lines = lines.groupBy("event_id").agg(F.count("*").cast("int").alias("n_lines"))
    n_nf = not_found.groupBy("event_id").agg(F.count("*").cast("int").alias("n_not_found"))
    n_bad = applied.filter("bad_line").groupBy("event_id").agg(F.count("*").cast("int").alias("n_bad"))
    g = (
        changed_events.join(n_lines, "event_id", "left")
        .join(n_nf, "event_id", "left")
        .join(n_bad, "event_id", "left")
        .fillna(0, ["n_lines", "n_not_found", "n_bad"])
    )
    code = (
        F.when(F.col("n_not_found") > 0, F.lit("LINE_NOT_FOUND"))
        .when(F.col("n_bad") > 0, F.lit("BAD_LINE"))
    )
    return g.select(
        "event_id", "order_id", "n_lines", "n_not_found", "n_bad",
        ((F.col("n_not_found") == 0) & (F.col("n_bad") == 0)).alias("passes"),
        code.alias("code"),
    )


def sequence_events(reached: DataFrame) -> DataFrame:
    """Whether an applied change on the same document comes earlier in the run.

    ``reached`` holds event_id, doc_id, event_ts and ``candidate`` (a change
    that passed its gate) and ``live``; an event that is not live sees no change.  Instead of a window over each document, the first
    candidate per document is found with a grouped ``min`` (partial, so a busy
    document is reduced map-side) and joined back.
    """
    key = F.struct(F.col("event_ts"), F.col("event_id"))
    firsts = (
        reached.filter(F.col("candidate"))
        .groupBy("doc_id")
        .agg(F.min(key).alias("first_change"))
    )
    j = reached.join(firsts, "doc_id", "left")
    earlier = F.col("live") & F.coalesce(F.col("first_change") < key, F.lit(False))
    return j.select("event_id", "doc_id", "event_ts", earlier.alias("earlier_change"))
