"""Declared schemas of the stored tables and of the payloads they carry.

Schemas are always declared, never inferred: inferring a schema costs an
extra pass over the data and turns identifiers such as ``00123`` into numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D6 = T.DecimalType(18, 6)

RESPONSES = T.StructType([
    T.StructField("response_id", S),
    T.StructField("kind", S),
    T.StructField("box_id", S),
    T.StructField("message_id", S),
    T.StructField("request_url", S),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("transport_error", S),
    T.StructField("body", S),
])

INBOX = T.StructType([
    T.StructField("event_id", S),
    T.StructField("box_id", S),
    T.StructField("party_id", S),
    T.StructField("event_time", S),
    T.StructField("event_type", S),
    T.StructField("event_json", S),
    T.StructField("document_xml", S),
    T.StructField("is_processed", T.BooleanType()),
])

BOXES = T.StructType([
    T.StructField("box_id", S),
    T.StructField("last_event_id", S),
])

SENT_MESSAGES = T.StructType([
    T.StructField("msg_id", S),
    T.StructField("doc_id", S),
    T.StructField("doc_type", S),
    T.StructField("doc_name", S),
    T.StructField("doc_date", T.TimestampNTZType()),
    T.StructField("original_doc_id", S),
])

PURCHASE_ORDERS = T.StructType([
    T.StructField("order_id", S),
    T.StructField("order_name", S),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("status_id", T.IntegerType()),
])

ORDER_LINES = T.StructType([
    T.StructField("line_id", S),
    T.StructField("order_id", S),
    T.StructField("product_id", S),
    T.StructField("unit_id", S),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("identifier_code", S),
    T.StructField("identifier_type", S),
    T.StructField("item_name", S),
    T.StructField("article", S),
    T.StructField("stock", D6),
    T.StructField("daily_use", D6),
    T.StructField("volume", D6),
    T.StructField("price", T.DecimalType(30, 10)),
    T.StructField("amount", T.DecimalType(18, 4)),
    T.StructField("vat_rate", T.DecimalType(18, 3)),
    T.StructField("vat_amount", T.DecimalType(18, 4)),
    T.StructField("edit_index", T.IntegerType()),
    T.StructField("comment", S),
    T.StructField("line_no", T.IntegerType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", S),
    T.StructField("product_name", S),
    T.StructField("gtin", S),
])

UNITS = T.StructType([
    T.StructField("unit_id", S),
    T.StructField("unit_name", S),
    T.StructField("rate", D6),
])

SETTINGS = T.StructType([
    T.StructField("gtin_identifier_type", S),
    T.StructField("log_note_type", S),
])

OBJECT_TYPES = T.StructType([
    T.StructField("doc_type", S),
    T.StructField("object_type_id", T.IntegerType()),
])

PARTNER_MAPPING = T.StructType([
    T.StructField("partner_id", S),
    T.StructField("partner_gln", S),
    T.StructField("box_id", S),
])

# The supplier each purchase order goes to, known before any response.
ORDER_SUPPLIERS = T.StructType([
    T.StructField("order_id", S),
    T.StructField("partner_gln", S),
])

# Answered order lines of an earlier period, as sent and as confirmed.
PAST_LINES = T.StructType([
    T.StructField("line_id", S),
    T.StructField("order_id", S),
    T.StructField("product_id", S),
    T.StructField("unit_id", S),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("partner_gln", S),
    T.StructField("volume", D6),
    T.StructField("price", T.DecimalType(30, 10)),
    T.StructField("confirmed_volume", D6),
    T.StructField("confirmed_price", T.DecimalType(30, 10)),
])

TABLES = {
    "responses": RESPONSES,
    "inbox": INBOX,
    "boxes": BOXES,
    "sent_messages": SENT_MESSAGES,
    "purchase_orders": PURCHASE_ORDERS,
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "units": UNITS,
    "settings": SETTINGS,
    "object_types": OBJECT_TYPES,
    "partner_mapping": PARTNER_MAPPING,
    "order_suppliers": ORDER_SUPPLIERS,
    "past_lines": PAST_LINES,
}

# Output tables written by a processing run.
ERRORS = T.StructType([
    T.StructField("error_id", S),
    T.StructField("event_id", S),
    T.StructField("code", S),
    T.StructField("line_pos", T.IntegerType()),
    T.StructField("error_number", T.IntegerType()),
    T.StructField("detail", S),
])

NOTES = T.StructType([
    T.StructField("note_id", S),
    T.StructField("event_id", S),
    T.StructField("line_pos", T.IntegerType()),
    T.StructField("note_type", S),
    T.StructField("order_id", S),
    T.StructField("line_id", S),
    T.StructField("text", S),
    T.StructField("object_type_id", T.IntegerType()),
])

RECEIPTS = T.StructType([
    T.StructField("receipt_id", S),
    T.StructField("event_id", S),
    T.StructField("order_id", S),
    T.StructField("box_id", S),
    T.StructField("name", S),
    T.StructField("date", T.TimestampNTZType()),
])

RECEIPT_LINES = T.StructType([
    T.StructField("receipt_id", S),
    T.StructField("event_id", S),
    T.StructField("line_pos", T.IntegerType()),
    T.StructField("order_id", S),
    T.StructField("gtin", S),
    T.StructField("despatched_quantity", D6),
    T.StructField("quantity_unit", S),
    T.StructField("line_id", S),
])

# Order messages ready to be sent to suppliers.
OUTGOING_MESSAGES = T.StructType([
    T.StructField("order_id", S),
    T.StructField("msg_id", S),
    T.StructField("partner_gln", S),
    T.StructField("n_lines", T.IntegerType()),
    T.StructField("ready", T.BooleanType()),
    T.StructField("document_xml", S),
])

STATUS_LOG = T.StructType([
    T.StructField("event_id", S),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("doc_id", S),
    T.StructField("doc_type", S),
    T.StructField("text", S),
])

DELIVERY_REPORTS = T.StructType([
    T.StructField("event_id", S),
    T.StructField("box_id", S),
    T.StructField("state", S),
    T.StructField("text", S),
])

QUARANTINE = T.StructType([
    T.StructField("response_id", S),
    T.StructField("kind", S),
    T.StructField("good", T.BooleanType()),
    T.StructField("reason", S),
])

OUTCOMES = T.StructType([
    T.StructField("event_id", S),
    T.StructField("box_id", S),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("outcome", S),
    T.StructField("doc_type", S),
    T.StructField("doc_id", S),
    T.StructField("is_processed", T.BooleanType()),
    T.StructField("batch_id", T.LongType()),
])

# Decoded message bodies kept by a stream, one row per good body response.
LANDED_BODIES = T.StructType([
    T.StructField("box_key", S),
    T.StructField("msg_key", S),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("response_id", S),
    T.StructField("document_xml", S),
])

# (mailbox, message) pairs that had a status-200 body response.
BODY_KEYS = T.StructType([
    T.StructField("box_key", S),
    T.StructField("msg_key", S),
])

EVENT_COUNTS = T.StructType([
    T.StructField("event_type", S),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("events", T.LongType()),
])

LOG_TABLES = {
    "errors": ERRORS,
    "notes": NOTES,
    "receipts": RECEIPTS,
    "receipt_lines": RECEIPT_LINES,
    "outgoing_messages": OUTGOING_MESSAGES,
    "status_log": STATUS_LOG,
    "delivery_reports": DELIVERY_REPORTS,
    "quarantine": QUARANTINE,
    "outcomes": OUTCOMES,
    "event_counts": EVENT_COUNTS,
    "landed_bodies": LANDED_BODIES,
    "body_keys": BODY_KEYS,
}

# ---------------------------------------------------------------- payloads

# One event page.  Events are kept as raw JSON text so that each event can be
# stored exactly as it arrived and re-parsed with its own schema.
EVENT_PAGE = T.StructType([
    T.StructField("Events", T.ArrayType(S)),
    T.StructField("LastEventId", S),
])

# The fields of one event that the pipeline reads.  InboxMessageMeta is kept
# as text as well, to tell a JSON object from null, a scalar or absence.
EVENT = T.StructType([
    T.StructField("BoxId", S),
    T.StructField("PartyId", S),
    T.StructField("EventId", S),
    T.StructField("EventDateTime", S),
    T.StructField("EventType", S),
    T.StructField("EventContent", T.StructType([
        T.StructField("InboxMessageMeta", S),
    ])),
])

INBOX_MESSAGE_META = T.StructType([
    T.StructField("MessageId", S),
    T.StructField("DocumentCirculationId", S),
    T.StructField("MessageFormat", S),
    T.StructField("DocumentDetails", T.StructType([
        T.StructField("DocumentType", S),
        T.StructField("DocumentNumber", S),
    ])),
])


def _texts() -> T.ArrayType:
    """A repeated text element; item 1 is the first in document order."""
    return T.ArrayType(S)


def _quantities() -> T.ArrayType:
    """A repeated element with text and a unit-of-measure attribute."""
    return T.ArrayType(T.StructType([
        T.StructField("_VALUE", S),
        T.StructField("_unitOfMeasure", S),
    ]))


# The 24 fields of an order-response line item, spelled as on the wire.
LINE_TEXT_FIELDS = (
    "gtin", "internalBuyerCode", "internalSupplierCode", "serialNumber",
    "orderLineNumber", "typeOfUnit", "description", "comment",
    "expireDate", "manufactoringDate",
)
LINE_QUANTITY_FIELDS = ("orderedQuantity", "confirmedQuantity", "onePlaceQuantity")
LINE_NUMBER_FIELDS = (
    "netPrice", "netPriceWithVAT", "netAmount", "exciseDuty",
    "vATRate", "vATAmount", "amount",
)

LINE_ITEM = T.StructType(
    [T.StructField("_status", S)]
    + [T.StructField(f, _texts()) for f in LINE_TEXT_FIELDS]
    + [T.StructField(f, _quantities()) for f in LINE_QUANTITY_FIELDS]
    + [T.StructField(f, _texts()) for f in LINE_NUMBER_FIELDS]
)

DESPATCH_ITEM = T.StructType([
    T.StructField("gtin", _texts()),
    T.StructField("despatchedQuantity", _quantities()),
])

_ORIGIN = T.ArrayType(T.StructType([
    T.StructField("_number", S),
    T.StructField("_date", S),
]))

# One schema for every document root the pipeline reads.  Spark's XML reader
# ignores the root element's name, so one parse serves order responses,
# despatch advices and status reports; the root is checked separately.
# Every element is an array so that the first occurrence can be taken.
DOCUMENT = T.StructType([
    T.StructField("_id", S),
    T.StructField("interchangeHeader", T.ArrayType(T.StructType([
        T.StructField("sender", _texts()),
        T.StructField("recipient", _texts()),
        T.StructField("documentType", _texts()),
    ]))),
    T.StructField("orderResponse", T.ArrayType(T.StructType([
        T.StructField("_number", S),
        T.StructField("_date", S),
        T.StructField("_status", S),
        T.StructField("originOrder", _ORIGIN),
        T.StructField("lineItems", T.ArrayType(T.StructType([
            T.StructField("lineItem", T.ArrayType(LINE_ITEM)),
        ]))),
    ]))),
    T.StructField("despatchAdvice", T.ArrayType(T.StructType([
        T.StructField("_number", S),
        T.StructField("_date", S),
        T.StructField("_status", S),
        T.StructField("originOrder", _ORIGIN),
        T.StructField("lineItems", T.ArrayType(T.StructType([
            T.StructField("lineItem", T.ArrayType(DESPATCH_ITEM)),
        ]))),
    ]))),
    T.StructField("reportItem", T.ArrayType(T.StructType([
        T.StructField("messageId", _texts()),
        T.StructField("statusItem", T.ArrayType(T.StructType([
            T.StructField("dateTime", _texts()),
            T.StructField("description", _texts()),
        ]))),
    ]))),
    T.StructField("_corrupt_record", S),
])
