"""Event metadata and business-document shredding.

An inbox event carries JSON metadata; an inbox message also carries an XML
document (order response, despatch advice or status report).  Documents are
parsed once, with one schema that covers every handled root, and the typed
headers and lines are projections of that one parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edi_spark import config, schemas
from edi_spark.functions.json import JSON_OPTIONS, is_json_object
from edi_spark.functions.numbers import is_unreadable, read_decimal
from edi_spark.functions.text import code_key, strip_ws
from edi_spark.functions.times import parse_instant, parse_local_timestamp
from edi_spark.functions.xml import first, is_well_formed, parse_document, root_name


def add_event_meta(events: DataFrame) -> DataFrame:
    """Adds message id, circulation id, format, document type and parsed event time.

    Also adds ``has_meta`` (InboxMessageMeta is a JSON object) and
    ``bad_event`` (no usable time, or an inbox message without metadata).
    """
    parsed = F.from_json("event_json", schemas.EVENT, JSON_OPTIONS)
    meta_text = F.col("_ev.EventContent.InboxMessageMeta")
    has_meta = is_json_object(meta_text)
    meta = F.from_json(meta_text, schemas.INBOX_MESSAGE_META, JSON_OPTIONS)
    is_msg = F.coalesce(code_key(F.col("event_type")) == config.INBOX_MESSAGE_EVENT.lower(), F.lit(False))
    return (
        events.withColumn("_ev", parsed)
        .withColumn("has_meta", has_meta)
        .withColumn("_meta", F.when(F.col("has_meta"), meta))
        .withColumn("message_id", F.col("_meta.MessageId"))
        .withColumn("circulation_id", F.col("_meta.DocumentCirculationId"))
        .withColumn("message_format", F.col("_meta.MessageFormat"))
        .withColumn("document_type", F.upper(strip_ws(F.col("_meta.DocumentDetails.DocumentType"))))
        .withColumn("event_ts", parse_instant(F.col("_ev.EventDateTime")))
        .withColumn("bad_event", F.col("event_ts").isNull() | (is_msg & ~F.col("has_meta")))
        .drop("_ev", "_meta")
    )


EVENT_META_COLUMNS = (
    "event_id", "message_id", "circulation_id", "message_format", "document_type",
    "event_ts", "has_meta", "bad_event",
)


def event_meta(events: DataFrame) -> DataFrame:
    """Message id, circulation id, format, document type and parsed time of each event."""
    return add_event_meta(events).select(*EVENT_META_COLUMNS)


def parse_documents(events: DataFrame, doc_col: str = "document_xml") -> DataFrame:
    """Adds ``doc`` (the parsed document), ``root`` and ``well_formed``.

    The parse sits behind ``explode(array(...))``: a generator is never
    inlined into later filters and projections, so each document is parsed
    once however many fields are read from it.
    """
    text = F.col(doc_col)
    return (
        events.withColumn("doc", F.explode(F.array(F.when(text.isNotNull(), parse_document(text)))))
        .withColumn("root", root_name(text))
        .withColumn("well_formed", is_well_formed(text, F.col("doc")))
    )


def _header_fields(block: str) -> list[Column]:
    """The nine header fields of an eDIMessage document with the given body element."""
    hdr = first(F.col("doc.interchangeHeader"))
    body = first(F.col(f"doc.{block}"))
    origin = first(body["originOrder"])
    return [
        F.col("doc._id").alias("msg_id"),
        first(hdr["sender"]).alias("sender"),
        first(hdr["recipient"]).alias("recipient"),
        first(hdr["documentType"]).alias("document_type"),
        body["_number"].alias("number"),
        body["_date"].alias("date"),
        body["_status"].alias("status"),
        origin["_number"].alias("origin_number"),
        origin["_date"].alias("origin_date"),
    ]


def _of_type(docs: DataFrame, doc_type: str) -> DataFrame:
    """Parsed documents of one document type whose root is the one that type needs."""
    return docs.filter(
        (F.col("document_type") == doc_type)
        & F.col("well_formed")
        & (F.col("root") == config.DOCUMENT_ROOTS[doc_type])
    )


def ordrsp_headers(docs: DataFrame) -> DataFrame:
    """Header fields of each order response.  ``docs`` holds event_id, document_type and the parse."""
    return _of_type(docs, config.ORDRSP).select("event_id", *_header_fields("orderResponse"))


def desadv_headers(docs: DataFrame) -> DataFrame:
    """Header fields of each despatch advice, with its date as a local timestamp."""
    fields = _header_fields("despatchAdvice")
    out = _of_type(docs, config.DESADV).select("event_id", *fields)
    return out.withColumn("date", parse_local_timestamp(F.col("date"))).select(
        "event_id", "msg_id", "sender", "recipient", "document_type", "number", "date", "status",
        "origin_number", "origin_date",
    )


# Output names of the 15 string fields and 9 numbers of a line, in column order.
LINE_STRINGS = (
    ("status", None),
    ("gtin", "gtin"),
    ("internal_buyer_code", "internalBuyerCode"),
    ("internal_supplier_code", "internalSupplierCode"),
    ("serial_number", "serialNumber"),
    ("order_line_number", "orderLineNumber"),
    ("type_of_unit", "typeOfUnit"),
    ("description", "description"),
    ("comment", "comment"),
    ("one_place_quantity", "onePlaceQuantity"),
    ("expire_date", "expireDate"),
    ("manufacturing_date", "manufactoringDate"),
    ("ordered_quantity_unit", "orderedQuantity@"),
    ("confirmed_quantity_unit", "confirmedQuantity@"),
    ("one_place_quantity_unit", "onePlaceQuantity@"),
)
LINE_NUMBERS = (
    ("ordered_quantity", "orderedQuantity"),
    ("confirmed_quantity", "confirmedQuantity"),
    ("net_price", "netPrice"),
    ("net_price_with_vat", "netPriceWithVAT"),
    ("net_amount", "netAmount"),
    ("excise_duty", "exciseDuty"),
    ("vat_rate", "vATRate"),
    ("vat_amount", "vATAmount"),
    ("amount", "amount"),
)
_QUANTITIES = set(schemas.LINE_QUANTITY_FIELDS)


def _wire_text(li: Column, wire: str | None) -> Column:
    """Text of one line field as written: attribute, quantity text or element text."""
    if wire is None:
        return li["_status"]
    if wire.endswith("@"):
        return first(li[wire[:-1]])["_unitOfMeasure"]
    if wire in _QUANTITIES:
        return F.when(F.size(li[wire]) > 0, F.coalesce(first(li[wire])["_VALUE"], F.lit("")))
    return first(li[wire])


def ordrsp_line_items(docs: DataFrame) -> DataFrame:
    """Raw line items of order responses: event_id, line_pos and the item struct."""
    body = first(F.col("doc.orderResponse"))
    items = F.flatten(F.transform(F.coalesce(body["lineItems"], F.array()), lambda b: F.coalesce(b["lineItem"], F.array())))
    return _of_type(docs, config.ORDRSP).select(
        "event_id", F.posexplode(items).alias("pos0", "li")
    ).select("event_id", (F.col("pos0") + 1).cast("int").alias("line_pos"), "li")


def type_lines(items: DataFrame) -> DataFrame:
    """Typed 24-field rows from raw line items; ``bad_number`` marks unreadable numbers."""
    li = F.col("li")
    strings = [_wire_text(li, w).alias(name) for name, w in LINE_STRINGS]
    texts = {name: _wire_text(li, w) for name, w in LINE_NUMBERS}
    numbers = [read_decimal(t).alias(name) for name, t in texts.items()]
    vat_na = strip_ws(texts["vat_rate"]) == "NOT_APPLICABLE"
    bad = F.lit(False)
    for name, t in texts.items():
        unreadable = is_unreadable(t)
        if name == "vat_rate":
            unreadable = unreadable & ~F.coalesce(vat_na, F.lit(False))
        bad = bad | unreadable
    return items.select("event_id", "line_pos", *strings, *numbers, bad.alias("bad_number"))


def ordrsp_lines(docs: DataFrame) -> DataFrame:
    """One typed row of 24 fields per order-response line item."""
    return type_lines(ordrsp_line_items(docs))


def desadv_lines(docs: DataFrame) -> DataFrame:
    """One row per line item of each despatch advice: barcode, quantity and its unit."""
    body = first(F.col("doc.despatchAdvice"))
    items = F.flatten(F.transform(F.coalesce(body["lineItems"], F.array()), lambda b: F.coalesce(b["lineItem"], F.array())))
    quantity = first(F.col("li.despatchedQuantity"))
    return _of_type(docs, config.DESADV).select("event_id", F.posexplode(items).alias("pos0", "li")).select(
        "event_id", (F.col("pos0") + 1).cast("int").alias("line_pos"), first(F.col("li.gtin")).alias("gtin"),
        read_decimal(quantity["_VALUE"]).alias("despatched_quantity"), quantity["_unitOfMeasure"].alias("quantity_unit"),
    )


def status_items(docs: DataFrame) -> DataFrame:
    """One row per status item of each status report, with the message id of the report item that holds it."""
    reports = F.coalesce(F.col("doc.reportItem"), F.array())
    items = F.flatten(F.transform(reports, lambda r: F.transform(
        F.coalesce(r["statusItem"], F.array()), lambda s: F.struct(first(r["messageId"]).alias("message_id"), s.alias("s"))
    )))
    return _of_type(docs, config.STSMSG).select("event_id", F.posexplode(items).alias("pos0", "i")).select(
        "event_id", (F.col("pos0") + 1).cast("int").alias("item"), "i.message_id",
        first(F.col("i.s.dateTime")).alias("status_time"), first(F.col("i.s.description")).alias("description"),
    )


def first_status_items(docs: DataFrame) -> DataFrame:
    """First status item of each status report, with its own report item's message id."""
    with_items = F.filter(
        F.coalesce(F.col("doc.reportItem"), F.array()),
        lambda r: F.coalesce(F.size(r["statusItem"]) > 0, F.lit(False)),
    )
    ri = first(with_items)
    si = first(ri["statusItem"])
    return _of_type(docs, config.STSMSG).select(
        "event_id",
        ri.isNotNull().alias("has_item"),
        first(ri["messageId"]).alias("message_id"),
        first(si["dateTime"]).alias("status_time"),
        first(si["description"]).alias("description"),
    )
