"""Polling side: landed responses to inbox rows, cursors and documents.

The poller that calls the mailbox API lands one row per HTTP response in
``responses``.  These operators turn those rows into the next inbox and
cursors and into decoded message bodies.  All of them are set-based: no
mailbox, page or message is handled one at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edi_spark import config, schemas
from edi_spark.config import DEFAULT_CONFIG, EdiConfig
from edi_spark.functions.json import (
    JSON_OPTIONS, VARIANT_OPTIONS, is_json_object, items_by_brackets, json_payload_reason, string_member,
)
from edi_spark.functions.text import code_key, id_key

# Standard padded base64 (RFC 4648), no line breaks.
_BASE64 = r"\A(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def _is_blank_cursor(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "") | (F.lower(F.trim(c)) == "null")


def plan_event_polls(boxes: DataFrame, cfg: EdiConfig = DEFAULT_CONFIG) -> DataFrame:
    """One event-feed request per mailbox, resuming after its cursor when it has one."""
    cursor = F.when(~_is_blank_cursor(F.col("last_event_id")), F.col("last_event_id"))
    base = F.concat(F.lit(cfg.api_prefix), F.col("box_id"), F.lit("/events"))
    return boxes.select(
        "box_id",
        cursor.alias("cursor"),
        F.when(cursor.isNull(), base).otherwise(F.concat(base, F.lit("?after="), cursor)).alias("request_url"),
    )


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Landed responses with repeated rows collapsed; copies share a response id."""
    return responses.dropDuplicates(["response_id"])


def triage_label() -> Column:
    """'transport_error', 'ok', 'reauth' (401 on a first attempt) or 'failed'."""
    status = F.col("http_status")
    return (
        F.when(F.col("transport_error").isNotNull() | status.isNull(), F.lit("transport_error"))
        .when(status == 200, F.lit("ok"))
        .when((status == 401) & (F.col("attempt") == 1), F.lit("reauth"))
        .otherwise(F.lit("failed"))
    )


def triage_responses(responses: DataFrame) -> DataFrame:
    """Label each landed response so that only good bodies go on."""
    labelled = responses.select(
        "response_id", "kind", "box_id", "message_id", "attempt", "http_status",
        triage_label().alias("triage"),
    )
    return distinct_responses(labelled)


def quarantine_payloads(responses: DataFrame) -> DataFrame:
    """Successful responses split into good JSON objects and quarantined bodies."""
    reason = json_payload_reason(F.col("body"))
    checked = responses.filter(F.col("http_status") == 200).select(
        "response_id", "kind", reason.isNull().alias("good"), reason.alias("reason")
    )
    return distinct_responses(checked)  # after the check, so that no body is shuffled


def good_pages(responses: DataFrame) -> DataFrame:
    """Event pages that came back 200 with a JSON object holding an Events array.

    Pages that landed as repeated rows are all there; who needs them once removes the copies
    from what it derives.
    """
    pages = responses.filter((F.col("kind") == "events") & (F.col("http_status") == 200)).filter(is_json_object(F.col("body")))
    return pages.filter(_events(F.col("body")).isNotNull())


def _events(body: Column) -> Column:
    """The items of a page's Events array as raw JSON texts."""
    return F.coalesce(F.from_json(body, "Events array<string>", JSON_OPTIONS)["Events"], items_by_brackets(body, "Events"))


def landed_events(responses: DataFrame) -> DataFrame:
    """One row per event object with a non-empty text EventId, in each good page row.

    Everything about a page's events is read in one array before the array is exploded: what
    follows an explode would read the whole page again for every event.
    """
    texts = _events(F.col("body"))
    # The kind of an item's EventId tells an object from a string that holds one's text. The kinds are
    # null for a page with very deep values or on which an object repeats a member name; its texts then decide.
    kinds = F.transform(
        F.from_json("body", "Events array<variant>", VARIANT_OPTIONS)["Events"],
        lambda v: F.coalesce(F.schema_of_variant(F.try_variant_get(v, "$.EventId", "variant")), F.lit("none")),
    )

    def read(item: Column) -> Column:
        text = item["text"]
        own = text.rlike(r"^\s*\{") & string_member(text, "EventId").isNotNull()
        return F.struct(
            text.alias("event_json"), F.coalesce(item["kind"] == "STRING", own).alias("has_id"),
            F.from_json(text, schemas.EVENT, JSON_OPTIONS).alias("ev"),
        )

    items = F.transform(F.arrays_zip(texts.alias("text"), F.coalesce(kinds, F.array()).alias("kind")), read)
    return (
        good_pages(responses)
        .select("response_id", "fetched_at", F.posexplode(items).alias("position", "item"))
        .filter(F.col("item.has_id") & (F.col("item.ev.EventId") != ""))
        .select(
            "response_id",
            F.col("position").cast("int").alias("position"),
            "fetched_at",
            F.col("item.ev.EventId").alias("event_id"),
            F.col("item.ev.BoxId").alias("box_id"),
            F.col("item.ev.PartyId").alias("party_id"),
            F.col("item.ev.EventDateTime").alias("event_time"),
            F.col("item.ev.EventType").alias("event_type"),
            F.col("item.event_json").alias("event_json"),
        )
    )


def shred_events(responses: DataFrame) -> DataFrame:
    """One row per event object with a non-empty text EventId, in each distinct good page."""
    return landed_events(responses).dropDuplicates(["response_id", "position"])


def first_copies(events: DataFrame) -> DataFrame:
    """The first landed copy of each event id, by (fetched_at, response_id, position).

    A grouped ``min_by`` keeps the reduction map-side, so a hot event id or
    mailbox never gathers its copies into one task.
    """
    order = F.struct("fetched_at", "response_id", "position")
    cols = [c for c in events.columns if c != "event_id"]
    return (
        events.groupBy("event_id")
        .agg(F.min_by(F.struct(*cols), order).alias("c"))
        .select("event_id", "c.*")
    )


def existing_ids(inbox: DataFrame, ids: DataFrame) -> DataFrame:
    """The given event ids that are stored already.

    Written as a semi join of the stored inbox against the ids, so that with a
    broadcast of these the large inbox is only scanned, never shuffled.
    """
    return inbox.select("event_id").join(ids, "event_id", "left_semi").distinct()


def append_inbox(firsts: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """New events, one per event id not stored yet, ready to append unprocessed."""
    return firsts.join(stored_ids, "event_id", "left_anti").select(
        "event_id",
        id_key(F.col("box_id")).alias("box_id"),
        "party_id",
        "event_time",
        "event_type",
        "event_json",
        F.lit(None).cast("string").alias("document_xml"),
        F.lit(False).alias("is_processed"),
    )


def advance_cursors(boxes: DataFrame, responses: DataFrame) -> DataFrame:
    """Each mailbox's cursor moved to the LastEventId of its newest good page."""
    last = string_member(F.col("body"), "LastEventId")
    newest = (
        good_pages(responses)
        .filter(last != "")
        .groupBy(id_key(F.col("box_id")).alias("box_key"))
        .agg(F.max_by(last, F.struct("fetched_at", "response_id")).alias("new_cursor"))
    )
    return (
        boxes.join(newest, id_key(boxes["box_id"]) == newest["box_key"], "left")
        .select(boxes["box_id"], F.coalesce("new_cursor", boxes["last_event_id"]).alias("last_event_id"))
    )


def landed_bodies(responses: DataFrame) -> DataFrame:
    """Message-body responses decoded to XML text, with a reason when they cannot be; repeated rows are all there."""
    text = string_member(F.col("body"), "Data", "MessageBody")
    raw = F.try_to_binary(text, F.lit("base64"))
    decoded = F.try_validate_utf8(raw.cast("string"))
    reason = (
        F.when(text.isNull(), F.lit("no_body"))
        .when(~text.rlike(_BASE64) | raw.isNull(), F.lit("bad_base64"))
        .when(decoded.isNull(), F.lit("not_utf8"))
    )
    doc = F.regexp_replace(decoded, r"^\x{FEFF}", "")
    return (
        responses.filter((F.col("kind") == "body") & (F.col("http_status") == 200)).filter(is_json_object(F.col("body")))
        .select(
            "response_id", "box_id", "message_id", "fetched_at",
            F.when(reason.isNull(), doc).alias("document_xml"),
            reason.alias("bad_reason"),
        )
    )


def decode_bodies(responses: DataFrame) -> DataFrame:
    """Each message-body response decoded to XML text, with a reason when it cannot be."""
    return distinct_responses(landed_bodies(responses))


def message_meta_id() -> Column:
    """EventContent.InboxMessageMeta.MessageId of an inbox row's event JSON."""
    meta = F.from_json("event_json", "EventContent struct<InboxMessageMeta: struct<MessageId: string>>", JSON_OPTIONS)
    return meta["EventContent"]["InboxMessageMeta"]["MessageId"]


def good_bodies(decoded: DataFrame) -> DataFrame:
    """Bodies that decoded, keyed by (lower-cased mailbox, message)."""
    return decoded.filter(F.col("bad_reason").isNull()).select(
        F.lower("box_id").alias("box_key"), F.col("message_id").alias("msg_key"), "fetched_at", "response_id",
        "document_xml",
    )


def _is_message() -> Column:
    return F.coalesce(code_key(F.col("event_type")) == config.INBOX_MESSAGE_EVENT.lower(), F.lit(False))


def message_keys(inbox: DataFrame, *columns: Column | str) -> DataFrame:
    """Mailbox and message id of the inbox messages, with further columns."""
    return inbox.filter(_is_message()).select(F.lower("box_id").alias("box_key"), message_meta_id().alias("msg_key"), *columns)


def body_changes(inbox: DataFrame, bodies: DataFrame) -> DataFrame:
    """Which body replaces the stored document of which messages: keys and response id.

    ``bodies`` are good bodies. The newest of each message counts. Only keys and digests are
    shuffled, so documents that stay as they are never leave their task.
    """
    newest = bodies.groupBy("box_key", "msg_key").agg(
        F.max_by(F.struct("response_id", F.md5("document_xml").alias("digest")), F.struct("fetched_at", "response_id")).alias("new")
    )
    stored = message_keys(inbox, F.md5("document_xml").alias("digest"))
    return (
        stored.join(newest, ["box_key", "msg_key"]).filter(~F.col("new.digest").eqNullSafe(F.col("digest")))
        .select("box_key", "msg_key", F.col("new.response_id").alias("response_id")).distinct()
    )


def changed_bodies(bodies: DataFrame, changes: DataFrame) -> DataFrame:
    """The documents that ``body_changes`` names: keys and ``fetched_xml``."""
    return (
        bodies.join(changes, ["box_key", "msg_key", "response_id"], "left_semi")
        .select("box_key", "msg_key", F.col("document_xml").alias("fetched_xml")).dropDuplicates(["box_key", "msg_key"])
    )


def body_response_keys(responses: DataFrame) -> DataFrame:
    """(mailbox, message) pairs that have a status-200 body response."""
    return (
        responses.filter((F.col("kind") == "body") & (F.col("http_status") == 200))
        .select(F.lower("box_id").alias("box_key"), F.col("message_id").alias("msg_key"))
        .distinct()
    )


def attach_bodies(inbox: DataFrame, bodies: DataFrame) -> DataFrame:
    """Inbox rows (one per event id) with each message's new document stored (see ``changed_bodies``).

    Only inbox messages take part in the join; every other event passes by
    it, so the join's shuffle covers documents alone.
    """
    events = inbox.dropDuplicates(["event_id"])
    msgs = events.filter(_is_message()).withColumn("msg_key", message_meta_id()).withColumn("box_key", F.lower("box_id"))
    joined = msgs.join(bodies, ["box_key", "msg_key"], "left").withColumn(
        "document_xml", F.coalesce("fetched_xml", "document_xml")
    )
    cols = [f.name for f in schemas.INBOX]
    return joined.select(*cols).unionByName(events.filter(~_is_message()).select(*cols))


def newly_attached_ids(inbox: DataFrame, bodies: DataFrame) -> DataFrame:
    """Event ids of the messages that a new document is for (see ``changed_bodies``)."""
    return message_keys(inbox, "event_id").join(bodies.select("box_key", "msg_key"), ["box_key", "msg_key"], "left_semi").select("event_id").distinct()


def plan_body_fetches(inbox: DataFrame, responses: DataFrame, cfg: EdiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bodies still to fetch: pending supported messages with no document and no good body."""
    meta_text = F.from_json("event_json", schemas.EVENT, JSON_OPTIONS)["EventContent"]["InboxMessageMeta"]
    meta = F.from_json(meta_text, schemas.INBOX_MESSAGE_META, JSON_OPTIONS)
    fmt = F.col("meta.MessageFormat")
    cands = (
        inbox.filter(~F.col("is_processed"))
        .dropDuplicates(["event_id"])
        .filter(code_key(F.col("event_type")) == config.INBOX_MESSAGE_EVENT.lower())
        .filter(meta_text.rlike(r"^\s*\{"))
        .withColumn("meta", meta)
        .filter(F.col("meta.MessageId").isNotNull() & (F.col("meta.MessageId") != ""))
        .filter(fmt.isNull() | (code_key(fmt) == cfg.supported_format.lower()))
        .filter(F.col("document_xml").isNull())
        .select("box_id", F.col("meta.MessageId").alias("message_id"))
    )
    landed = (
        responses.filter((F.col("kind") == "body") & (F.col("http_status") == 200))
        .select(F.lower("box_id").alias("box_key"), F.col("message_id"))
        .distinct()
    )
    todo = cands.join(
        landed,
        (F.lower(cands["box_id"]) == landed["box_key"]) & (cands["message_id"] == landed["message_id"]),
        "left_anti",
    ).distinct()
    return todo.select(
        "box_id", "message_id",
        F.concat(F.lit(cfg.api_prefix), F.col("box_id"), F.lit("/messages/"), F.col("message_id")).alias("request_url"),
    )
