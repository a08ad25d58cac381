"""Reports over the mailbox feed, the inbox and processing runs.

Every report is a grouped aggregate or a join over whole tables.  Counts by
mailbox use partial aggregation, so the hot mailbox (a large share of all
events) is reduced map-side and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edi_spark import config
from edi_spark.config import EdiConfig
from edi_spark.functions.gs1 import barcode_reason
from edi_spark.functions.json import JSON_OPTIONS
from edi_spark.functions.text import code_key, id_key, strip_ws
from edi_spark.functions.times import parse_instant
from edi_spark.functions.times_utc import local_to_instant, utc_day, utc_hour_start
from edi_spark.functions.xml import first
from edi_spark.operators.ingest import message_meta_id


def event_field(name: str) -> Column:
    """A text member of an inbox row's event JSON."""
    return F.from_json("event_json", f"{name} string", JSON_OPTIONS)[name]


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def current_doc_status(status_log: DataFrame) -> DataFrame:
    """Each document's latest status entry of the run, and its number of entries."""
    key = F.struct("event_ts", "event_id")
    return status_log.groupBy("doc_id").agg(
        F.max_by(F.struct("event_id", "event_ts", "text"), key).alias("l"),
        F.count("*").cast("int").alias("n_entries"),
    ).select("doc_id", "l.event_id", "l.event_ts", "l.text", "n_entries")


def supplier_scorecard(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per sender: response counts by header status, lines, cuts and fill rate.

    ``headers`` holds event_id, sender and status of order responses;
    ``lines`` their typed line items.  Line figures are aggregated per event
    first, so the sender-level join is one row per document.
    """
    readable = F.col("ordered_quantity").isNotNull() & F.col("confirmed_quantity").isNotNull()
    per_doc = lines.groupBy("event_id").agg(
        F.count("*").cast("bigint").alias("n_lines"),
        _count_if(readable & (F.col("confirmed_quantity") < F.col("ordered_quantity"))).alias("n_cut"),
        F.sum(F.when(readable, F.col("ordered_quantity"))).alias("ordered"),
        F.sum(F.when(readable, F.col("confirmed_quantity"))).alias("confirmed"),
    )
    st = code_key(F.col("status"))
    j = headers.select("event_id", strip_ws(F.col("sender")).alias("sender"), st.alias("st")).join(per_doc, "event_id", "left")
    agg = j.groupBy("sender").agg(
        F.count("*").cast("bigint").alias("n_responses"),
        _count_if(F.col("st") == "changed").alias("n_changed"),
        _count_if(F.col("st") == "accepted").alias("n_accepted"),
        _count_if(F.col("st") == "rejected").alias("n_rejected"),
        _count_if(~F.coalesce(F.col("st").isin("changed", "accepted", "rejected"), F.lit(False))).alias("n_other"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("n_cut"), F.lit(0)).cast("bigint").alias("n_cut"),
        F.coalesce(F.sum("ordered"), F.lit(0)).cast("decimal(38,6)").alias("ordered_total"),
        F.coalesce(F.sum("confirmed"), F.lit(0)).cast("decimal(38,6)").alias("confirmed_total"),
    )
    fill = F.when(F.col("ordered_total") != 0, F.col("confirmed_total").cast("double") / F.col("ordered_total").cast("double"))
    return agg.withColumn("fill_rate", fill)


def pending_backlog(pending: DataFrame) -> DataFrame:
    """Per mailbox: pending events, documents among them, stored bodies, oldest time."""
    ts = parse_instant(event_field("EventDateTime"))
    is_msg = F.coalesce(code_key(F.col("event_type")) == config.INBOX_MESSAGE_EVENT.lower(), F.lit(False))
    return (
        pending.select(id_key(F.col("box_id")).alias("box_id"), "event_id", is_msg.alias("is_msg"),
                       F.col("document_xml").isNotNull().alias("has_doc"), ts.alias("ts"))
        .groupBy("box_id")
        .agg(
            F.count("*").cast("bigint").alias("pending"),
            _count_if(F.col("is_msg")).alias("pending_documents"),
            _count_if(F.col("has_doc")).alias("with_document"),
            F.min("ts").alias("oldest_event_ts"),
            _count_if(F.col("ts").isNull()).alias("unparsable_times"),
        )
    )


def error_trends(errors: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Failed events and error rows per code and UTC day of the event."""
    j = errors.join(outcomes.select("event_id", "event_ts"), "event_id", "left")
    return j.groupBy("code", utc_day(F.col("event_ts")).alias("day")).agg(
        F.count_distinct("event_id").cast("bigint").alias("events"),
        F.count("*").cast("bigint").alias("error_rows"),
    )


def duplicate_events(inbox: DataFrame, shredded: DataFrame) -> DataFrame:
    """Events stored or landed more than once, with their copy counts."""
    a = inbox.groupBy("event_id").agg(F.count("*").cast("bigint").alias("inbox_copies"))
    b = (
        shredded.select("event_id", "response_id", "position", "fetched_at").distinct()
        .groupBy("event_id")
        .agg(F.count("*").cast("bigint").alias("page_copies"), F.min("fetched_at").alias("first_fetched_at"))
    )
    j = a.join(b, "event_id", "full_outer").fillna(0, ["inbox_copies", "page_copies"])
    return j.filter(F.col("inbox_copies") + F.col("page_copies") >= 2).select(
        "event_id", "inbox_copies", "page_copies", "first_fetched_at"
    )


def late_events(inbox: DataFrame, shredded: DataFrame, first_copies: DataFrame) -> DataFrame:
    """New events that landed after later-dated events of the same mailbox.

    The watermark of a page is the running maximum event time over the
    mailbox's earlier pages (and its stored events).  It is built in three
    levels so that no window holds a whole mailbox: event times are reduced
    to one maximum per page; pages are grouped by the UTC hour they landed
    in, and a window per mailbox runs over hours (bounded by the time span,
    not by traffic); a window per (mailbox, hour) runs over that hour's pages
    (bounded by the polling rate).  Events are then joined back to their page.
    """
    new = first_copies.join(inbox.select("event_id").distinct(), "event_id", "left_anti")
    considered = (
        new.select(
            "event_id", "response_id", "fetched_at",
            id_key(F.col("box_id")).alias("box_key"),
            parse_instant(F.col("event_time")).alias("event_ts"),
        ).filter(F.col("event_ts").isNotNull())
    )
    stored = (
        inbox.select(id_key(F.col("box_id")).alias("box_key"),
                     parse_instant(event_field("EventDateTime")).alias("ts"))
        .groupBy("box_key").agg(F.max("ts").alias("stored_max"))
    )
    pages = (
        considered.groupBy("box_key", "fetched_at", "response_id").agg(F.max("event_ts").alias("page_max"))
        .withColumn("hour", utc_hour_start(F.col("fetched_at")))
    )
    hours = pages.groupBy("box_key", "hour").agg(F.max("page_max").alias("hour_max"))
    by_hour = Window.partitionBy("box_key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("before_hour", F.max("hour_max").over(by_hour)).drop("hour_max")
    in_hour = (
        Window.partitionBy("box_key", "hour").orderBy("fetched_at", "response_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    marks = (
        pages.withColumn("before_in_hour", F.max("page_max").over(in_hour))
        .join(hours, ["box_key", "hour"])
        .join(stored, "box_key", "left")
    )
    wm = F.greatest(F.col("before_hour"), F.col("before_in_hour"), F.col("stored_max"))
    j = considered.join(marks.select("box_key", "response_id", wm.alias("watermark_ts")), ["box_key", "response_id"])
    late = j.filter(F.col("event_ts") < F.col("watermark_ts"))
    secs = F.floor((F.unix_micros("watermark_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000)).cast("bigint")
    return late.select(
        "event_id", F.col("box_key").alias("box_id"), "response_id", "event_ts", "watermark_ts",
        secs.alias("lateness_seconds"),
    )


def gtin_check_digits(order_lines: DataFrame, products: DataFrame, settings: DataFrame) -> DataFrame:
    """Malformed or check-digit-failing barcodes on order lines and products."""
    s = F.broadcast(settings.select(F.col("gtin_identifier_type").alias("_gt")))
    ol = order_lines.join(s, order_lines["identifier_type"] == s["_gt"], "left_semi").select(
        F.lit("order_lines").alias("source"), F.col("line_id").alias("id"), F.col("identifier_code").alias("code")
    )
    pr = products.select(F.lit("products").alias("source"), F.col("product_id").alias("id"), F.col("gtin").alias("code"))
    both = ol.unionByName(pr).withColumn("reason", barcode_reason(F.col("code"), (8, 12, 13, 14)))
    return both.filter(F.col("reason").isNotNull())


def gln_check(docs: DataFrame) -> DataFrame:
    """Invalid sender and recipient location numbers of stored documents."""
    hdr = first(F.col("doc.interchangeHeader"))
    d = docs.filter(F.col("well_formed") & (F.col("root") == "eDIMessage"))
    pairs = d.select(
        "event_id",
        F.explode(F.array(
            F.struct(F.lit("sender").alias("role"), first(hdr["sender"]).alias("gln")),
            F.struct(F.lit("recipient").alias("role"), first(hdr["recipient"]).alias("gln")),
        )).alias("p"),
    ).select("event_id", "p.role", "p.gln")
    return pairs.withColumn("reason", barcode_reason(F.col("gln"), (13,))).filter(F.col("reason").isNotNull())


def response_line_coverage(changes: DataFrame, matched: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Order lines of each applied change that its response did not mention.

    ``changes`` holds event_id and order_id of applied changes.
    """
    lines = order_lines.select("order_id", "line_id", "identifier_code", "line_no")
    all_lines = changes.join(lines, "order_id", "inner")
    hit = matched.select("event_id", "line_id").distinct()
    return all_lines.join(hit, ["event_id", "line_id"], "left_anti").select(
        "event_id", "order_id", "line_id", "identifier_code", "line_no"
    )


def inbox_compaction(inbox: DataFrame) -> DataFrame:
    """The inbox with one row per event id."""
    return inbox.dropDuplicates(["event_id"])


def poll_health(triage: DataFrame, quarantine: DataFrame, responses: DataFrame) -> DataFrame:
    """Per mailbox and call kind: calls by triage label, retries, bad bodies, last success."""
    fetched = responses.select("response_id", "fetched_at").dropDuplicates(["response_id"])
    bad = quarantine.filter(~F.col("good")).select("response_id", F.lit(True).alias("bad_body"))
    j = triage.join(fetched, "response_id", "left").join(bad, "response_id", "left")
    ok = F.col("triage") == "ok"
    return j.groupBy(id_key(F.col("box_id")).alias("box_id"), "kind").agg(
        F.count("*").cast("bigint").alias("calls"),
        _count_if(ok).alias("ok"),
        _count_if(F.col("triage") == "reauth").alias("reauth"),
        _count_if(F.col("triage") == "failed").alias("failed"),
        _count_if(F.col("triage") == "transport_error").alias("transport_error"),
        _count_if(F.col("attempt") == 2).alias("second_attempts"),
        _count_if(ok & F.coalesce(F.col("bad_body"), F.lit(False))).alias("bad_bodies"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_ok_at"),
    )


def event_volume_by_hour(inbox: DataFrame) -> DataFrame:
    """Distinct events per mailbox, event type and UTC hour of event time."""
    ts = parse_instant(event_field("EventDateTime"))
    return (
        inbox.select("event_id", "box_id", "event_type", ts.alias("ts"))
        .filter(F.col("ts").isNotNull())
        .groupBy("box_id", "event_type", utc_hour_start(F.col("ts")).alias("hour_start"))
        .agg(F.count_distinct("event_id").cast("bigint").alias("events"))
    )


def approx_distinct_messages(inbox: DataFrame, shredded: DataFrame) -> DataFrame:
    """Estimated distinct inbox message ids per mailbox (HyperLogLog++, 1% error)."""
    both = inbox.select("box_id", "event_json").unionByName(shredded.select("box_id", "event_json"))
    ids = both.select(id_key(F.col("box_id")).alias("box_id"), message_meta_id().alias("m"))
    return (
        ids.filter(F.col("m").isNotNull())
        .groupBy("box_id")
        .agg(F.approx_count_distinct("m", 0.01).cast("double").alias("messages_estimate"))
    )


def response_latency_quantiles(headers: DataFrame, event_ts: DataFrame, sent_messages: DataFrame,
                               purchase_orders: DataFrame, buyer_offset_hours: int = 3,
                               purchase_order_type: str = "tp_StoreRequests") -> DataFrame:
    """Per supplier, median and 90th percentile of hours from order to first response.

    Quantiles come from ``percentile_approx`` (rank error 1/10,000 of n),
    which always returns one of the observed latencies.
    """
    from edi_spark.operators import matching

    links = matching.all_order_links(sent_messages, EdiConfig(purchase_order_type=purchase_order_type))
    heads = headers.select("event_id", F.lit("ORDRSP").alias("document_type"), "origin_number", "origin_date", "sender")
    m = matching.document_orders(heads.drop("sender"), links).filter(F.col("n_orders") == 1)
    timed = event_ts.filter(F.col("event_ts").isNotNull())
    j = m.select("event_id", "order_id").join(heads.select("event_id", "sender"), "event_id").join(timed, "event_id")
    firsts = j.groupBy("order_id").agg(F.min_by(F.struct("sender", "event_ts"), F.struct("event_ts", "event_id")).alias("f"))
    po = purchase_orders.select("order_id", local_to_instant(F.col("order_date"), buyer_offset_hours).alias("placed"))
    lat = firsts.join(po, "order_id").select(
        strip_ws(F.col("f.sender")).alias("sender"),
        ((F.unix_micros("f.event_ts") - F.unix_micros("placed")) / F.lit(3_600_000_000.0)).alias("h"),
    )
    return lat.groupBy("sender").agg(
        F.count("*").cast("bigint").alias("n"),
        F.percentile_approx("h", 0.5, 10000).alias("p50"),
        F.percentile_approx("h", 0.9, 10000).alias("p90"),
    )


def top_changed_products(headers: DataFrame, lines: DataFrame, k: int = 20) -> DataFrame:
    """The k barcodes with the most changed lines in changed responses."""
    changed = headers.filter(code_key(F.col("status")) == "changed").select("event_id")
    counts = (
        lines.join(changed, "event_id", "left_semi")
        .filter(code_key(F.col("status")) == "changed")
        .select(strip_ws(F.col("gtin")).alias("gtin"))
        .filter(F.col("gtin").isNotNull() & (F.col("gtin") != ""))
        .groupBy("gtin").agg(F.count("*").cast("bigint").alias("changed_lines"))
    )
    top = counts.orderBy(F.desc("changed_lines"), F.asc("gtin")).limit(k)
    w = Window.orderBy(F.desc("changed_lines"), F.asc("gtin"))
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "gtin", "changed_lines")


def vat_consistency_check(lines: DataFrame) -> DataFrame:
    """Lines whose VAT amount differs from net amount times rate by more than 0.01.

    The comparison has room for every product; ``expected_vat`` is null when it does not fit.
    """
    expected = F.try_divide(F.try_multiply(F.col("net_amount"), F.col("vat_rate")), F.lit(100)).try_cast("decimal(38,6)")
    d = lines.filter(F.col("net_amount").isNotNull() & F.col("vat_rate").isNotNull() & F.col("vat_amount").isNotNull())
    d = d.withColumn("expected_vat", expected)
    return d.filter(F.abs(F.col("vat_amount") - F.col("expected_vat")) > F.lit(0.01).cast("decimal(3,2)")).select(
        "event_id", "line_pos", "net_amount", "vat_rate", "vat_amount", F.col("expected_vat").try_cast("decimal(18,6)").alias("expected_vat")
    )


def unanswered_orders(purchase_orders: DataFrame, sent_messages: DataFrame, headers: DataFrame,
                      event_ts: DataFrame, sent_status: int = 5, buyer_offset_hours: int = 3,
                      purchase_order_type: str = "tp_StoreRequests") -> DataFrame:
    """Sent purchase orders that no order response has answered yet, with their age.

    A response answers an order when it matches it by number and calendar date
    among the order's links, current or cut.  Age is measured in hours from
    the order's local date-time (a fixed UTC offset) to the latest event time
    seen in the inbox, so the report is reproducible from the tables alone.
    """
    from edi_spark.operators import matching

    links = matching.all_order_links(sent_messages, EdiConfig(purchase_order_type=purchase_order_type))
    heads = headers.select("event_id", F.lit("ORDRSP").alias("document_type"), "origin_number", "origin_date")
    answered = matching.document_orders(heads, links).filter(F.col("n_orders") == 1).select("order_id").distinct()
    n_links = links.groupBy(F.col("doc_id").alias("order_id")).agg(F.count("*").cast("int").alias("n_links"))
    as_of = F.broadcast(event_ts.agg(F.max("event_ts").alias("as_of")))
    placed = local_to_instant(F.col("order_date"), buyer_offset_hours)
    age = (F.unix_micros("as_of") - F.unix_micros("placed")) / F.lit(3_600_000_000.0)
    return (
        purchase_orders.filter(F.col("status_id") == sent_status)
        .join(answered, "order_id", "left_anti")
        .join(n_links, "order_id", "left")
        .crossJoin(as_of)
        .withColumn("placed", placed)
        .select(
            "order_id", "order_name", "order_date",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            age.alias("age_hours"),
        )
    )
