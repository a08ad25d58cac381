"""Small hand-made mailbox scenarios.

All ids, numbers and texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import json
from decimal import Decimal

from pyspark.sql import SparkSession

from edi_spark import schemas
from edi_spark.sources.tables import Tables

GTIN = "0000000000123"
GTIN_TYPE = "gt"


def event(eid: str, doc_type: str | None = "ORDRSP", ts: str = "2024-01-02T09:30:00Z", etype: str | None = "NewInboxMessage",
          fmt: str | None = "EdiXml", msg: str | None = None, meta: bool = True, box: str = "box-1") -> dict:
    content = {}
    if meta:
        content["InboxMessageMeta"] = {
            "MessageId": msg or f"in-{eid}", "DocumentCirculationId": f"circ-{eid}",
            "MessageFormat": fmt, "DocumentDetails": {"DocumentType": doc_type},
        }
    return {"BoxId": box, "PartyId": "party-1", "EventId": eid, "EventDateTime": ts,
            "EventType": etype, "EventContent": content}


def line_item(status: str | None = "Changed", gtin: str = GTIN, ordered: str | None = "12", confirmed: str | None = "10",
              net_price: str | None = "55.00", net_amount: str | None = "550.00", vat_rate: str | None = "18",
              vat_amount: str | None = "99.00") -> str:
    parts = [f'<lineItem status="{status}">' if status is not None else "<lineItem>", f"<gtin>{gtin}</gtin>"]
    if ordered is not None:
        parts.append(f'<orderedQuantity unitOfMeasure="PA">{ordered}</orderedQuantity>')
    if confirmed is not None:
        parts.append(f'<confirmedQuantity unitOfMeasure="PA">{confirmed}</confirmedQuantity>')
    for tag, v in (("netPrice", net_price), ("netAmount", net_amount), ("vATRate", vat_rate), ("vATAmount", vat_amount)):
        if v is not None:
            parts.append(f"<{tag}>{v}</{tag}>")
    parts.append("</lineItem>")
    return "".join(parts)


def ordrsp(eid: str, status: str | None = "Changed", lines: list[str] | None = None, origin: str = "PO-1",
           origin_date: str = "2024-01-01", root: str = "eDIMessage") -> str:
    st = f' status="{status}"' if status is not None else ""
    items = "".join(lines if lines is not None else [line_item()])
    return (
        f'<{root} id="in-{eid}"><interchangeHeader><sender>0000000000017</sender><recipient>0000000000024</recipient>'
        f"<documentType>ORDRSP</documentType></interchangeHeader>"
        f'<orderResponse number="R-{eid}" date="2024-01-02"{st}><originOrder number="{origin}" date="{origin_date}"/>'
        f"<lineItems>{items}</lineItems></orderResponse></{root}>"
    )


def despatch_item(gtin: str = GTIN, quantity: str = "9") -> str:
    return f'<lineItem><gtin>{gtin}</gtin><despatchedQuantity unitOfMeasure="PA">{quantity}</despatchedQuantity></lineItem>'


def desadv(eid: str, origin: str = "PO-1", origin_date: str = "2024-01-01", lines: list[str] | None = None) -> str:
    items = f"<lineItems>{''.join(lines)}</lineItems>" if lines else ""
    return (
        f'<eDIMessage id="in-{eid}"><interchangeHeader><sender>0000000000017</sender><recipient>0000000000024</recipient>'
        f"<documentType>DESADV</documentType></interchangeHeader>"
        f'<despatchAdvice number="D-{eid}" date="2024-01-03" status="Original"><originOrder number="{origin}" date="{origin_date}"/>'
        f"{items}</despatchAdvice></eDIMessage>"
    )


def stsmsg(message_id: str = "out-1") -> str:
    return (
        f"<statusReport><reportItem><messageId>{message_id}</messageId>"
        "<statusItem><dateTime>2024-01-01T10:00:00Z</dateTime><description>Delivered</description></statusItem>"
        "<statusItem><dateTime>2024-01-01T11:00:00Z</dateTime><description>Read</description></statusItem>"
        "</reportItem></statusReport>"
    )


def body_response(rid: str, msg: str, xml_text: str | None = None, raw_b64: str | None = None, box: str = "box-1",
                  fetched: str = "2024-01-02 10:00:00", status: int = 200) -> tuple:
    b64 = raw_b64 if raw_b64 is not None else base64.b64encode(xml_text.encode("utf-8")).decode("ascii")
    body = json.dumps({"Data": {"BoxId": box, "MessageId": msg, "MessageBody": b64}})
    return (rid, "body", box, msg, f"/v1/boxes/{box}/messages/{msg}", fetched, 1, status, None, body)


def page_response(rid: str, events: list[dict] | None, last: str | None, box: str = "box-1", after: str | None = None,
                  fetched: str = "2024-01-02 10:00:00", status: int | None = 200, body: str | None = None,
                  attempt: int = 1, transport_error: str | None = None) -> tuple:
    url = f"/v1/boxes/{box}/events" + (f"?after={after}" if after else "")
    if body is None and events is not None:
        body = json.dumps({"Events": events, "LastEventId": last}, ensure_ascii=False)
    return (rid, "events", box, None, url, fetched, attempt, status, transport_error, body)


def responses_df(spark: SparkSession, rows: list[tuple]):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        rows,
        "response_id string, kind string, box_id string, message_id string, request_url string, fetched_at string, "
        "attempt int, http_status int, transport_error string, body string",
    )
    return df.withColumn("fetched_at", F.to_timestamp("fetched_at")).select(*[f.name for f in schemas.RESPONSES])


def inbox_rows(events: list[dict], docs: dict[str, str] | None = None, processed: set[str] | None = None) -> list[tuple]:
    docs = docs or {}
    processed = processed or set()
    return [
        (e["EventId"], e["BoxId"], e["PartyId"], e["EventDateTime"], e["EventType"], json.dumps(e, ensure_ascii=False),
         docs.get(e["EventId"]), e["EventId"] in processed)
        for e in events
    ]


def order_line(line_id: str = "L1", order_id: str = "PO-1-ID", gtin: str = GTIN, unit_id: str = "U10",
               volume: str = "120", price: str = "5", amount: str = "600", vat_rate: str = "0.18",
               vat_amount: str = "108", line_no: int = 1, product_id: str = "P1", comment: str | None = "old") -> tuple:
    d = Decimal
    return (line_id, order_id, product_id, unit_id, 0, gtin, GTIN_TYPE, "Milk", "A1", None, None,
            d(volume), d(price) if price is not None else None, d(amount), d(vat_rate), d(vat_amount), 0, comment, line_no)


def tables(spark: SparkSession, inbox: list[tuple], responses: list[tuple] | None = None,
           links: list[tuple] | None = None, lines: list[tuple] | None = None, units: list[tuple] | None = None,
           orders: list[tuple] | None = None, boxes: list[tuple] | None = None, products: list[tuple] | None = None,
           suppliers: list[tuple] | None = None, past: list[tuple] | None = None) -> Tables:
    from datetime import datetime

    d = Decimal
    links = links if links is not None else [("out-1", "PO-1-ID", "tp_StoreRequests", "PO-1", datetime(2024, 1, 1), None)]
    orders = orders if orders is not None else [("PO-1-ID", "PO-1", datetime(2024, 1, 1), 5)]
    lines = lines if lines is not None else [order_line()]
    units = units if units is not None else [("U10", "pack of 10", d("10")), ("U0", "broken", d("0")), ("U3", "pack of 3", d("3"))]
    products = products if products is not None else [("P1", "Milk", GTIN), ("P2", "Bread", "0000000000456")]
    boxes = boxes if boxes is not None else [("box-1", None)]
    return Tables(spark, None, {
        "inbox": spark.createDataFrame(inbox, schemas.INBOX),
        "responses": responses_df(spark, responses or []),
        "sent_messages": spark.createDataFrame(links, schemas.SENT_MESSAGES),
        "purchase_orders": spark.createDataFrame(orders, schemas.PURCHASE_ORDERS),
        "order_lines": spark.createDataFrame(lines, schemas.ORDER_LINES),
        "products": spark.createDataFrame(products, schemas.PRODUCTS),
        "units": spark.createDataFrame(units, schemas.UNITS),
        "settings": spark.createDataFrame([(GTIN_TYPE, "note-type")], schemas.SETTINGS),
        "object_types": spark.createDataFrame([("tp_StoreRequests", 7)], schemas.OBJECT_TYPES),
        "boxes": spark.createDataFrame(boxes, schemas.BOXES),
        "partner_mapping": spark.createDataFrame([], schemas.PARTNER_MAPPING),
        "order_suppliers": spark.createDataFrame(suppliers or [], schemas.ORDER_SUPPLIERS),
        "past_lines": spark.createDataFrame(past or [], schemas.PAST_LINES),
    })
