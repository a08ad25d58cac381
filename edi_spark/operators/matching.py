"""Joins of documents with orders, order lines, links and lookups.

All matches are equi-joins on normalised keys.  Where several rows can
match, the choice is a grouped ``max_by``/``min_by`` rather than a window,
so the reduction is partial (map-side) and a popular key never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edi_spark.config import DEFAULT_CONFIG, EdiConfig
from edi_spark.functions.text import code_key, id_key, strip_ws
from edi_spark.functions.times import parse_local_date
from edi_spark.functions.xml import first


def live_order_links(sent_messages: DataFrame, cfg: EdiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Links of purchase orders that are still in force (document id set)."""
    return sent_messages.filter(
        F.col("doc_id").isNotNull() & (id_key(F.col("doc_type")) == cfg.purchase_order_type.lower())
    )


def all_order_links(sent_messages: DataFrame, cfg: EdiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Links of purchase orders, those that a change has cut included, with the order as ``doc_id``."""
    return live_order_links(sent_messages.withColumn("doc_id", F.coalesce("doc_id", "original_doc_id")), cfg)


def _link_keys(links: DataFrame) -> DataFrame:
    return links.select(
        code_key(F.col("doc_name")).alias("name_key"),
        F.to_date("doc_date").alias("date_key"),
        "doc_id",
        "doc_type",
    )


def document_orders(headers: DataFrame, links: DataFrame) -> DataFrame:
    """Per header event, how many links and distinct orders match it.

    ``headers`` holds event_id, document_type, origin_number and origin_date.
    One row per header; ``order_id`` is set only when exactly one order matches.
    """
    keyed = headers.select(
        "event_id", "document_type", "origin_number", "origin_date",
        code_key(F.col("origin_number")).alias("name_key"),
        parse_local_date(F.col("origin_date")).alias("date_key"),
    )
    counts = (
        keyed.join(_link_keys(links), ["name_key", "date_key"], "inner")
        .groupBy("event_id")
        .agg(
            F.count("*").cast("int").alias("n_links"),
            F.count_distinct("doc_id").cast("int").alias("n_orders"),
            F.min("doc_id").alias("any_doc_id"),
            F.min("doc_type").alias("link_doc_type"),
        )
    )
    return (
        keyed.drop("name_key", "date_key")
        .join(counts, "event_id", "left")
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)))
        .withColumn("n_orders", F.coalesce("n_orders", F.lit(0)))
        .withColumn("order_id", F.when(F.col("n_orders") == 1, F.col("any_doc_id")))
        .drop("any_doc_id")
    )


def match_orders(doc_orders: DataFrame) -> DataFrame:
    """Header events that answer exactly one purchase order."""
    return doc_orders.filter(F.col("n_orders") == 1).select("event_id", "document_type", "order_id", "n_links")


def unmatched_documents(doc_orders: DataFrame) -> DataFrame:
    """Header events with no order, or several, among the live links."""
    return doc_orders.filter(F.col("n_orders") != 1).select(
        "event_id", "document_type", "origin_number", "origin_date", "n_orders",
        F.when(F.col("n_orders") == 0, F.lit("ORDER_NOT_FOUND")).otherwise(F.lit("AMBIGUOUS_ORDER")).alias("code"),
    )


def route_responses(ordrsp_headers: DataFrame, matched: DataFrame) -> DataFrame:
    """Matched order responses dispatched by header status."""
    st = code_key(F.col("status"))
    branch = (
        F.when(st == "changed", F.lit("changed"))
        .when(st == "rejected", F.lit("rejected"))
        .when(st == "accepted", F.lit("accepted"))
        .otherwise(F.lit("error"))
    )
    return (
        ordrsp_headers.join(matched.select("event_id"), "event_id", "left_semi")
        .select(
            "event_id", "status", branch.alias("branch"),
            F.when(branch == "error", F.lit("UNKNOWN_RESPONSE_STATUS")).alias("code"),
        )
    )


def gtin_lines(order_lines: DataFrame, settings: DataFrame) -> DataFrame:
    """Order lines identified by a GTIN, with the comparison key of the code.

    ``settings`` is the fixed one-row settings table, so broadcasting it is
    bounded by construction.
    """
    s = F.broadcast(settings.select(code_key(F.col("gtin_identifier_type")).alias("gtin_type_key")))
    return (
        order_lines.join(s, code_key(order_lines["identifier_type"]) == s["gtin_type_key"], "left_semi")
        .withColumn("gtin_key", code_key(F.col("identifier_code")))
    )


def line_candidates(lines: DataFrame, order_lines: DataFrame, settings: DataFrame) -> DataFrame:
    """Response lines of changed events matched to their order line, one winner each.

    ``lines`` holds event_id, line_pos, gtin and the event's order_id.  The
    winner is the candidate with the highest (line_no, line_id), nulls lowest.
    Its current values are carried along, so no second join is needed.
    """
    ol = gtin_lines(order_lines, settings)
    keyed = lines.select("event_id", "line_pos", "gtin", "order_id", code_key(F.col("gtin")).alias("gtin_key"))
    rank = F.struct(F.col("line_no").isNotNull(), F.col("line_no"), F.col("line_id"))
    carried = F.struct("line_id", "product_id", "unit_id", "volume", "price", "amount", "vat_rate", "vat_amount", "comment")
    return (
        keyed.join(ol, ["order_id", "gtin_key"], "inner")
        .groupBy("event_id", "line_pos", "gtin", "order_id")
        .agg(F.max_by(carried, rank).alias("m"))
        .select("event_id", "line_pos", "gtin", "order_id", "m.*")
    )


def match_lines(candidates: DataFrame) -> DataFrame:
    """Each matched response line with its order line."""
    return candidates.select("event_id", "line_pos", "gtin", "order_id", "line_id")


def unmatched_lines(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each response line of a changed event that matches no order line."""
    return lines.join(candidates.select("event_id", "line_pos"), ["event_id", "line_pos"], "left_anti").select(
        "event_id", "line_pos", "gtin", F.lit("LINE_NOT_FOUND").alias("code")
    )


def enrich_units(candidates: DataFrame, products: DataFrame, units: DataFrame) -> DataFrame:
    """Matched lines with their current values, product check and unit rate.

    ``units`` is a fixed, small reference table and is broadcast; products
    grow with the catalogue, so that join is left to adaptive execution.
    """
    prods = products.select("product_id", F.lit(True).alias("product_found")).dropDuplicates(["product_id"])
    us = F.broadcast(units.select("unit_id", F.lit(True).alias("unit_found"), "rate").dropDuplicates(["unit_id"]))
    return (
        candidates.join(prods, "product_id", "left")
        .join(us, "unit_id", "left")
        .select(
            "event_id", "line_pos", "line_id",
            F.coalesce("product_found", F.lit(False)).alias("product_found"),
            F.coalesce("unit_found", F.lit(False)).alias("unit_found"),
            "rate",
            F.col("volume").alias("old_volume"),
            F.col("price").alias("old_price"),
            F.col("amount").alias("old_amount"),
            F.col("vat_rate").alias("old_vat_rate"),
            F.col("vat_amount").alias("old_vat_amount"),
            F.col("comment").alias("old_comment"),
        )
    )


def match_status_reports(items: DataFrame, sent_messages: DataFrame) -> DataFrame:
    """The document each status report names, of any type, by sent message id."""
    links = (
        sent_messages.select(id_key(F.col("msg_id")).alias("msg_key"), "doc_id", "doc_type")
        .groupBy("msg_key")
        .agg(F.max_by(F.struct("doc_id", "doc_type"), F.col("doc_id").isNotNull()).alias("l"))
    )
    j = items.withColumn("msg_key", id_key(F.col("message_id"))).join(links, "msg_key", "left")
    return j.select(
        "event_id", "message_id", "description",
        F.coalesce(F.col("l.doc_id").isNotNull(), F.lit(False)).alias("found"),
        F.col("l.doc_id").alias("doc_id"),
        F.col("l.doc_type").alias("doc_type"),
    )


def resolve_lookups(sent_messages: DataFrame, settings: DataFrame, object_types: DataFrame) -> DataFrame:
    """Per linked document type: GTIN identifier type, note type and note object type."""
    types = sent_messages.select("doc_type").filter(F.col("doc_type").isNotNull()).distinct()
    ot = (
        object_types.groupBy(id_key(F.col("doc_type")).alias("type_key"))
        .agg(F.min("object_type_id").alias("object_type_id"))
    )
    return (
        types.crossJoin(F.broadcast(settings.select("gtin_identifier_type", "log_note_type")))
        .join(F.broadcast(ot), id_key(F.col("doc_type")) == F.col("type_key"), "left")
        .select("doc_type", "gtin_identifier_type", "log_note_type", "object_type_id")
    )


def order_object_type(object_types: DataFrame, cfg: EdiConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: the note object type id of purchase orders (null when not configured)."""
    key = cfg.purchase_order_type.lower()
    return object_types.filter(id_key(F.col("doc_type")) == key).agg(F.min("object_type_id").alias("object_type_id"))


def partner_boxes(mapping: DataFrame, documents: DataFrame, default_box: str | None) -> DataFrame:
    """Each trading partner with its mailboxes, or the default mailbox when it has none.

    ``documents`` holds parsed inbox documents (see ``parse_documents``).
    """
    senders = (
        documents.filter(F.col("well_formed") & (F.col("root") == "eDIMessage"))
        .select(strip_ws(first(first(F.col("doc.interchangeHeader"))["sender"])).alias("partner_gln"))
        .filter(F.col("partner_gln").isNotNull() & (F.col("partner_gln") != ""))
    )
    partners = mapping.select("partner_gln").unionByName(senders).distinct()
    boxes = (
        mapping.select("partner_gln", id_key(F.col("box_id")).alias("box_id"))
        .filter(F.col("box_id").isNotNull())
        .distinct()
    )
    mapped = boxes.join(partners, "partner_gln", "left_semi").withColumn("defaulted", F.lit(False))
    defaulted = partners.join(boxes, "partner_gln", "left_anti").select(
        "partner_gln", F.lit(default_box).cast("string").alias("box_id"), F.lit(True).alias("defaulted")
    )
    return mapped.unionByName(defaulted)
