"""Table effects of a processing run, derived from its outcomes.

Mutable tables (order lines, orders, links, inbox) are produced whole as the
next state; logs (notes, receipts, status entries, delivery reports, errors)
are rows to append.  Row ids are hashes of natural keys, so a replayed run
produces the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edi_spark import config, schemas
from edi_spark.config import DEFAULT_CONFIG, EdiConfig
from edi_spark.functions.text import id_key, stable_id

_VALUE_COLUMNS = ("volume", "price", "amount", "vat_rate", "vat_amount")


def merge_lines(order_lines: DataFrame, applied: DataFrame) -> DataFrame:
    """Order lines after the run: matched lines of applied changes take five new values.

    ``applied`` holds the apply_line_status rows of events whose outcome is
    'changed'.  When several response lines hit one order line, the highest
    line_pos wins.  A left join, not ``coalesce``: null is a real new value.
    """
    winners = (
        applied.groupBy("line_id")
        .agg(F.max_by(F.struct(*_VALUE_COLUMNS), F.col("line_pos")).alias("n"))
        .withColumn("_hit", F.lit(True))
    )
    j = order_lines.join(winners, "line_id", "left")
    cols = []
    for f in schemas.ORDER_LINES:
        if f.name in _VALUE_COLUMNS:
            cols.append(F.when(F.col("_hit"), F.col(f"n.{f.name}")).otherwise(order_lines[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(order_lines[f.name] if f.name != "line_id" else F.col("line_id"))
    return j.select(*cols)


STATUS_OUTCOMES = ("changed", "rejected", "accepted", "despatched")


def transition_orders(purchase_orders: DataFrame, outcomes: DataFrame, cfg: EdiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each order's status after the run; the last (event_ts, event_id) event wins."""
    new_status = F.when(F.col("outcome").isin("changed", "rejected"), F.lit(cfg.status_changed_or_rejected)).otherwise(
        F.lit(cfg.status_confirmed)
    )
    last = (
        outcomes.filter(F.col("outcome").isin(*STATUS_OUTCOMES) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("order_id"))
        .agg(F.max_by(new_status, F.struct("event_ts", "event_id")).alias("new_status"))
    )
    return purchase_orders.join(last, "order_id", "left").select(
        "order_id", "order_name", "order_date", F.coalesce("new_status", "status_id").cast("int").alias("status_id")
    )


def unlink_changed_orders(sent_messages: DataFrame, outcomes: DataFrame, cfg: EdiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Links of orders whose change applied lose their document id, kept as the original."""
    changed = (
        outcomes.filter(F.col("outcome") == "changed")
        .select(F.col("doc_id").alias("_order"))
        .distinct()
        .withColumn("_cut", F.lit(True))
    )
    is_po = id_key(F.col("doc_type")) == cfg.purchase_order_type.lower()
    j = sent_messages.join(changed, (sent_messages["doc_id"] == changed["_order"]) & is_po, "left")
    cut = F.coalesce(F.col("_cut"), F.lit(False))
    return j.select(
        "msg_id",
        F.when(cut, F.lit(None).cast("string")).otherwise(F.col("doc_id")).alias("doc_id"),
        "doc_type", "doc_name", "doc_date",
        F.when(cut, F.col("doc_id")).otherwise(F.col("original_doc_id")).alias("original_doc_id"),
    )


def _receipt_id() -> Column:
    return stable_id(F.lit("receipt"), F.col("event_id"))


def despatched_orders(outcomes: DataFrame) -> DataFrame:
    """Events whose despatch advice applied, with their order and mailbox."""
    return outcomes.filter(F.col("outcome") == "despatched").select("event_id", F.col("doc_id").alias("order_id"), "box_id")


def create_receipts(outcomes: DataFrame, desadv: DataFrame) -> DataFrame:
    """One goods-receipt header per applied despatch advice."""
    return (
        despatched_orders(outcomes).join(desadv.select("event_id", "number", "date"), "event_id", "left")
        .select(
            _receipt_id().alias("receipt_id"),
            "event_id", "order_id", "box_id",
            F.col("number").alias("name"),
            F.col("date"),
        )
    )


def create_receipt_lines(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """One goods-receipt line per line of an applied despatch advice.

    ``lines`` carry their order; ``candidates`` are the order lines they match (see
    ``line_candidates``). A line without a match is kept.
    """
    return lines.join(candidates.select("event_id", "line_pos", "line_id"), ["event_id", "line_pos"], "left").select(
        _receipt_id().alias("receipt_id"), "event_id", "line_pos", "order_id", "gtin", "despatched_quantity", "quantity_unit", "line_id"
    )


def change_notes(applied: DataFrame, outcomes: DataFrame, settings: DataFrame, order_type: DataFrame) -> DataFrame:
    """One audit note per matched line of an applied change.

    ``order_type`` is the one-row frame of the purchase-order note object type;
    like ``settings`` it is a single row, so broadcasting both is bounded.
    """
    changed = outcomes.filter(F.col("outcome") == "changed").select("event_id", F.col("doc_id").alias("order_id"))
    s = F.broadcast(settings.select("log_note_type").limit(1))
    ot = F.broadcast(order_type)
    return (
        applied.join(changed, "event_id", "inner")
        .crossJoin(s)
        .crossJoin(ot)
        .select(
            stable_id(F.lit("note"), F.col("event_id"), F.col("line_pos")).alias("note_id"),
            "event_id", "line_pos",
            F.col("log_note_type").alias("note_type"),
            "order_id", "line_id",
            F.substring("comment", 1, config.NOTE_TEXT_LIMIT).alias("text"),
            F.col("object_type_id").cast("int").alias("object_type_id"),
        )
    )


def doc_status_log(outcomes: DataFrame, desadv: DataFrame, reports: DataFrame) -> DataFrame:
    """One status entry per changed, rejected, accepted, despatched or reported document.

    ``outcomes`` carries ``link_doc_type``, the doc_type of the matched order link.
    """
    o = outcomes.filter(F.col("outcome").isin("changed", "rejected", "accepted", "despatched", "status_applied"))
    receipt_text = F.concat(
        F.lit("Goods receipt N"), F.col("number"), F.lit(" created, dated "), F.date_format("date", "dd.MM.yyyy")
    )
    text = (
        F.when(F.col("outcome") == "changed", F.lit(config.TEXT_ORDER_CHANGED))
        .when(F.col("outcome") == "rejected", F.lit(config.TEXT_ORDER_REJECTED))
        .when(F.col("outcome") == "accepted", F.lit(config.TEXT_ORDER_ACCEPTED))
        .when(F.col("outcome") == "despatched", receipt_text)
        .otherwise(F.col("description"))
    )
    return (
        o.join(desadv.select("event_id", "number", "date"), "event_id", "left")
        .join(reports.select("event_id", "description", F.col("doc_type").alias("report_doc_type")), "event_id", "left")
        .select(
            "event_id", "event_ts", "doc_id",
            F.coalesce(F.col("link_doc_type"), F.col("report_doc_type")).alias("doc_type"),
            text.alias("text"),
        )
    )


def delivery_reports(outcomes: DataFrame) -> DataFrame:
    """An Ok delivery report per rejected, accepted or despatched document."""
    return outcomes.filter(F.col("outcome").isin("rejected", "accepted", "despatched")).select(
        "event_id", "box_id", F.lit(config.DELIVERY_STATE).alias("state"), F.lit(config.DELIVERY_TEXT).alias("text")
    )


def error_log(outcomes: DataFrame, not_found: DataFrame, applied: DataFrame, details: DataFrame) -> DataFrame:
    """One error row per failed event, or per failing line for line errors.

    ``details`` holds event_id and a free-text ``detail`` per failed event.
    """
    failed = outcomes.filter(~F.col("is_processed"))
    per_event = (
        failed.filter(~F.col("outcome").isin("LINE_NOT_FOUND", "BAD_LINE"))
        .select("event_id", F.col("outcome").alias("code"), F.lit(None).cast("int").alias("line_pos"))
    )
    nf = (
        failed.filter(F.col("outcome") == "LINE_NOT_FOUND").select("event_id")
        .join(not_found.select("event_id", "line_pos", "gtin"), "event_id")
        .select("event_id", F.lit("LINE_NOT_FOUND").alias("code"), "line_pos", "gtin")
    )
    bad = (
        failed.filter(F.col("outcome") == "BAD_LINE").select("event_id")
        .join(applied.filter("bad_line").select("event_id", "line_pos"), "event_id")
        .select("event_id", F.lit("BAD_LINE").alias("code"), "line_pos", F.lit(None).cast("string").alias("gtin"))
    )
    per_line = nf.unionByName(bad)
    line_detail = F.concat(
        F.col("code"), F.lit(" at line "), F.col("line_pos").cast("string"),
        F.when(F.col("gtin").isNotNull(), F.concat(F.lit(", GTIN "), F.col("gtin"))).otherwise(F.lit("")),
    )
    rows = (
        per_event.join(details, "event_id", "left")
        .select("event_id", "code", "line_pos", F.coalesce("detail", F.col("code")).alias("detail"))
        .unionByName(per_line.select("event_id", "code", "line_pos", line_detail.alias("detail")))
    )
    return rows.select(
        stable_id(F.lit("error"), F.col("event_id"), F.col("code"), F.col("line_pos")).alias("error_id"),
        "event_id", "code", "line_pos",
        F.lit(config.ERROR_NUMBER).alias("error_number"),
        "detail",
    )


def new_errors(errors: DataFrame, logged: DataFrame) -> DataFrame:
    """Error rows not logged before for the same (event_id, code, line_pos)."""
    key = logged.select("event_id", "code", "line_pos").distinct()
    cond = (
        errors["event_id"].eqNullSafe(key["event_id"])
        & errors["code"].eqNullSafe(key["code"])
        & errors["line_pos"].eqNullSafe(key["line_pos"])
    )
    return errors.join(key, cond, "left_anti")


def mark_processed(inbox: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The inbox with events that succeeded in this run marked processed."""
    done = outcomes.filter("is_processed").select("event_id", F.lit(True).alias("_done"))
    return inbox.join(done, "event_id", "left").select(
        *[c for c in ("event_id", "box_id", "party_id", "event_time", "event_type", "event_json", "document_xml")],
        (F.col("is_processed") | F.coalesce("_done", F.lit(False))).alias("is_processed"),
    )


__all__ = [
    "merge_lines", "transition_orders", "unlink_changed_orders", "create_receipts", "change_notes",
    "doc_status_log", "delivery_reports", "error_log", "new_errors", "mark_processed",
]
