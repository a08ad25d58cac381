"""Ready-made jobs and reports over a folder of stored tables.

Each function takes a Spark session and the folder that holds the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Functions whose job
writes tables (processing, ingest, compaction) run that job into a fresh
state folder under the session's ``spark.checkpoint.dir`` and return what
the job published; the input folder is only read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edi_spark.config import DEFAULT_CONFIG, DESADV, ORDRSP, STSMSG
from edi_spark.functions.times import parse_instant
from edi_spark.operators import (
    analytics, chains, documents, ingest, matching, payloads, prices, reconcile, recovery, routing,
)
from edi_spark.plans import jobs
from edi_spark.plans.materialize import materialize
from edi_spark.plans.process import OUTCOME_COLUMNS, InboxRun
from edi_spark.plans.state import UPSERT_KEYS, StateStore
from edi_spark.sources.tables import load_tables, table_path


def _run(spark: SparkSession, path: str) -> InboxRun:
    return InboxRun(load_tables(spark, path))


def _fresh_store(spark: SparkSession, path: str, label: str) -> StateStore:
    """An empty state folder over the folder's tables."""
    return StateStore(spark, jobs.run_folder(spark, label), base=path)


def _processed(spark: SparkSession, path: str, label: str = "process") -> StateStore:
    """Run one processing batch over the folder's tables into a fresh state folder."""
    store = _fresh_store(spark, path, label)
    jobs.process_batch(store, 1)
    return store


def _published(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A log table's rows appended by one processing job."""
    store = _processed(spark, path)
    return store.read_batch(table, 1)


def _table_after(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A mutable table as it stands after one processing job."""
    store = _processed(spark, path)
    return store.read(table)


# ------------------------------------------------------------------ polling


def plan_event_polls(spark: SparkSession, path: str) -> DataFrame:
    """One event-feed request per mailbox."""
    return ingest.plan_event_polls(load_tables(spark, path).boxes)


def triage_responses(spark: SparkSession, path: str) -> DataFrame:
    """Each landed response labelled ok, reauth, failed or transport_error."""
    return ingest.triage_responses(load_tables(spark, path).responses)


def quarantine_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Writes unreadable bodies to the quarantine; returns every successful response with its verdict."""
    checked = materialize(ingest.quarantine_payloads(load_tables(spark, path).responses))
    _fresh_store(spark, path, "quarantine").commit(1, {}, {"quarantine": checked.filter(~F.col("good"))})
    return checked


def shred_events(spark: SparkSession, path: str) -> DataFrame:
    """One row per event in each good event page."""
    return ingest.shred_events(load_tables(spark, path).responses)


def ingest_event_pages(spark: SparkSession, path: str) -> DataFrame:
    """Runs the ingest job and returns the next inbox it published."""
    store = _fresh_store(spark, path, "ingest")
    jobs.ingest_batch(store, 1, load_tables(spark, path).responses)
    return store.read("inbox").dropDuplicates(["event_id"])


def plan_body_fetches(spark: SparkSession, path: str) -> DataFrame:
    """Message bodies still to fetch."""
    t = load_tables(spark, path)
    return ingest.plan_body_fetches(t.inbox, t.responses)


def decode_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Landed message bodies decoded to XML text, or flagged."""
    return ingest.decode_bodies(load_tables(spark, path).responses)


def attach_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Stores fetched documents on their inbox messages and returns the inbox."""
    store = _fresh_store(spark, path, "attach")
    store.commit(1, {}, {}, {"inbox": InboxRun(store.tables()).attached_changes})
    return store.read("inbox").dropDuplicates(["event_id"])


def event_meta(spark: SparkSession, path: str) -> DataFrame:
    """Metadata and parsed time of every inbox event."""
    return documents.event_meta(load_tables(spark, path).inbox.dropDuplicates(["event_id"]))


def partner_boxes(spark: SparkSession, path: str, default_box: str = DEFAULT_CONFIG.default_box) -> DataFrame:
    """Each trading partner's mailboxes, or the default mailbox."""
    t = load_tables(spark, path)
    docs = documents.parse_documents(t.inbox.dropDuplicates(["event_id"]).filter(F.col("document_xml").isNotNull()))
    return matching.partner_boxes(t.partner_mapping, docs, default_box)


def json_to_xml(spark: SparkSession, path: str) -> DataFrame:
    """Stored event JSON exported as XML."""
    return payloads.json_to_xml(load_tables(spark, path).inbox.dropDuplicates(["event_id"]))


# --------------------------------------------------------------- processing


def pending_events(spark: SparkSession, path: str) -> DataFrame:
    """Unprocessed inbox events, one per event id."""
    return routing.pending_events(load_tables(spark, path).inbox).select(*routing.PENDING_COLUMNS)


def route_events(spark: SparkSession, path: str) -> DataFrame:
    """Each pending event's route."""
    return routing.route_events(routing.pending_events(load_tables(spark, path).inbox))


def acknowledge_events(spark: SparkSession, path: str) -> DataFrame:
    """Pending events of the acknowledged types."""
    return routing.acknowledge_events(routing.pending_events(load_tables(spark, path).inbox))


def format_gate(spark: SparkSession, path: str) -> DataFrame:
    """Pending inbox messages checked against the supported format."""
    return routing.format_gate(_run(spark, path).events)


def route_documents(spark: SparkSession, path: str) -> DataFrame:
    """Supported inbox messages dispatched by document type."""
    ev = _run(spark, path).events
    passed = ev.filter((F.col("route") == "process") & ~F.col("bad_event") & F.col("format_ok"))
    return routing.route_documents(passed)


def ordrsp_headers(spark: SparkSession, path: str) -> DataFrame:
    """Header fields of pending order responses."""
    return _run(spark, path).ordrsp_headers


def ordrsp_lines(spark: SparkSession, path: str) -> DataFrame:
    """Typed line items of pending order responses."""
    return _run(spark, path).ordrsp_lines


def desadv_headers(spark: SparkSession, path: str) -> DataFrame:
    """Header fields of pending despatch advices."""
    return _run(spark, path).desadv_headers


def first_status_items(spark: SparkSession, path: str) -> DataFrame:
    """First status item of each pending status report."""
    return _run(spark, path).status_items


def match_orders(spark: SparkSession, path: str) -> DataFrame:
    """The purchase order each pending response or advice answers."""
    return _run(spark, path).matched_orders


def unmatched_documents(spark: SparkSession, path: str) -> DataFrame:
    """Pending responses and advices with no order, or an ambiguous one."""
    return _run(spark, path).unmatched_documents


def route_responses(spark: SparkSession, path: str) -> DataFrame:
    """Matched order responses by header status."""
    return _run(spark, path).responses_routed


def match_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of changed responses matched to order lines."""
    return _run(spark, path).match_lines


def unmatched_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of changed responses that match no order line."""
    return _run(spark, path).unmatched_lines


def enrich_units(spark: SparkSession, path: str) -> DataFrame:
    """Matched lines with current values, product check and unit rate."""
    return _run(spark, path).enriched


def reprice_lines(spark: SparkSession, path: str) -> DataFrame:
    """New values of usable changed lines."""
    return reconcile.reprice_lines(_run(spark, path).line_facts)


def describe_changes(spark: SparkSession, path: str) -> DataFrame:
    """Change comments of usable changed lines."""
    return reconcile.describe_changes(_run(spark, path).line_facts)


def apply_line_status(spark: SparkSession, path: str) -> DataFrame:
    """New values and comment of every matched line by line status."""
    return _run(spark, path).applied


def gate_messages(spark: SparkSession, path: str) -> DataFrame:
    """All-or-nothing check of each changed response."""
    return _run(spark, path).gate


def match_status_reports(spark: SparkSession, path: str) -> DataFrame:
    """The document each status report names."""
    return _run(spark, path).status_matches


def sequence_events(spark: SparkSession, path: str) -> DataFrame:
    """Whether an earlier applied change on the same document precedes each event."""
    return _run(spark, path).sequence


def resolve_lookups(spark: SparkSession, path: str) -> DataFrame:
    """Lookups per linked document type."""
    t = load_tables(spark, path)
    return matching.resolve_lookups(t.sent_messages, t.settings, t.object_types)


def process_inbox(spark: SparkSession, path: str) -> DataFrame:
    """Runs the processing job and returns the outcomes it published."""
    return _published(spark, path, "outcomes").select(*OUTCOME_COLUMNS)


def retry_failed_events(spark: SparkSession, path: str) -> DataFrame:
    """Reprocesses stored pending events with no new feed input; returns the outcomes."""
    store = _fresh_store(spark, path, "retry")
    jobs.retry_batch(store, 1)
    return store.read_batch("outcomes", 1).select(*OUTCOME_COLUMNS)


def changed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Order lines that suppliers changed in the run, with old and new values."""
    run = _run(spark, path)
    return changed_lines_of(run)


def changed_lines_of(run: InboxRun) -> DataFrame:
    """changed_lines from a run's frames."""
    ch = run.applied_changes.filter(F.lower(F.rtrim("status")) == "changed")
    old = run.enriched.select("event_id", "line_pos", "old_volume", "old_price")
    orders = run.changed_events.select("event_id", "order_id")
    return ch.join(old, ["event_id", "line_pos"]).join(orders, "event_id").select(
        "event_id", "line_pos", "order_id", "line_id", "old_volume",
        F.col("volume").alias("new_volume"), "old_price", F.col("price").alias("new_price"), "comment",
    )


def merge_lines(spark: SparkSession, path: str) -> DataFrame:
    """Order lines after the run, as the processing job wrote them."""
    return _table_after(spark, path, "order_lines")


def transition_orders(spark: SparkSession, path: str) -> DataFrame:
    """Purchase orders after the run, as the processing job wrote them."""
    return _table_after(spark, path, "purchase_orders")


def unlink_changed_orders(spark: SparkSession, path: str) -> DataFrame:
    """Order links after the run, as the processing job wrote them."""
    return _table_after(spark, path, "sent_messages")


def mark_processed(spark: SparkSession, path: str) -> DataFrame:
    """The inbox after the run, as the processing job wrote it."""
    return _table_after(spark, path, "inbox").dropDuplicates(["event_id"])


def create_receipts(spark: SparkSession, path: str) -> DataFrame:
    """Goods-receipt headers the processing job appended."""
    return _published(spark, path, "receipts")


def receipt_lines(spark: SparkSession, path: str) -> DataFrame:
    """Goods-receipt lines the processing job appended."""
    return _published(spark, path, "receipt_lines")


def export_orders(spark: SparkSession, path: str) -> DataFrame:
    """Processes the inbox, then sends every order that waits; returns these orders, ready or not."""
    return jobs.export_batch(_processed(spark, path), 2)


def recover_blocked_changes(spark: SparkSession, path: str) -> DataFrame:
    """Order lines that unmatched response lines mean by their product's catalogue barcode."""
    run = _run(spark, path)
    unmatched = run.unmatched_lines.join(run.changed_events, "event_id")
    return recovery.lines_by_catalogue(unmatched, run.t.order_lines, run.t.products)


def recover_unmatched_documents(spark: SparkSession, path: str) -> DataFrame:
    """The order that documents without exactly one most likely answer."""
    run = _run(spark, path)
    senders = run.ordrsp_headers.select("event_id", "sender").unionByName(run.desadv_headers.select("event_id", "sender"))
    gtins = run.ordrsp_lines.select("event_id", "gtin").unionByName(documents.desadv_lines(run.events).select("event_id", "gtin"))
    return recovery.orders_by_products(
        run.unmatched_documents.join(senders, "event_id"), gtins, matching.live_order_links(run.t.sent_messages),
        run.t.order_suppliers, run.t.order_lines, run.t.products,
    )


def source_shortfalls(spark: SparkSession, path: str) -> DataFrame:
    """Another supplier for every quantity that suppliers cut or rejected in the run."""
    run = _run(spark, path)
    missing = prices.missing_volumes(run.t.order_lines, run.order_lines_changes, run.outcomes)
    return prices.source_shortfalls(missing, run.t.order_suppliers, run.t.past_lines)


def compact_state(spark: SparkSession, path: str) -> DataFrame:
    """Ingests, processes, folds the state into snapshots, and counts the rows of each table."""
    store = _fresh_store(spark, path, "fold")
    jobs.ingest_batch(store, 1, load_tables(spark, path).responses)
    jobs.process_batch(store, 2)
    jobs.compact_state(store)
    names = (*UPSERT_KEYS, "errors", "notes", "receipts", "status_log", "delivery_reports")
    counts = [store.read(name).agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows")) for name in names]
    return reduce(DataFrame.unionByName, counts)


def change_notes(spark: SparkSession, path: str) -> DataFrame:
    """Audit notes the processing job appended."""
    return _published(spark, path, "notes")


def doc_status_log(spark: SparkSession, path: str) -> DataFrame:
    """Status entries the processing job appended."""
    return _published(spark, path, "status_log")


def delivery_reports(spark: SparkSession, path: str) -> DataFrame:
    """Delivery reports the processing job queued."""
    return _published(spark, path, "delivery_reports")


def error_log(spark: SparkSession, path: str) -> DataFrame:
    """Error rows the processing job appended."""
    return _published(spark, path, "errors")


def inbox_compaction(spark: SparkSession, path: str) -> DataFrame:
    """Replaces the inbox with one row per event and returns the table written."""
    store = _fresh_store(spark, path, "compact")
    store.commit(1, {"inbox": analytics.inbox_compaction(load_tables(spark, path).inbox)}, {})
    return store.read("inbox")


# ------------------------------------------------------------------ reports


def current_doc_status(spark: SparkSession, path: str) -> DataFrame:
    """Each touched document's latest status entry of the run."""
    return analytics.current_doc_status(_run(spark, path).status_log)


def error_trends(spark: SparkSession, path: str) -> DataFrame:
    """A run's failed events per error code and UTC day."""
    run = _run(spark, path)
    return analytics.error_trends(run.errors, run.outcomes)


def response_line_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Order lines of applied changes that the response did not mention."""
    run = _run(spark, path)
    changes = run.outcomes.filter(F.col("outcome") == "changed").select("event_id", F.col("doc_id").alias("order_id"))
    return analytics.response_line_coverage(changes, run.match_lines, run.t.order_lines)


def pending_backlog(spark: SparkSession, path: str) -> DataFrame:
    """Per mailbox: pending events, documents, stored bodies and the oldest."""
    return analytics.pending_backlog(routing.pending_events(load_tables(spark, path).inbox))


def duplicate_events(spark: SparkSession, path: str) -> DataFrame:
    """Events stored or landed more than once."""
    t = load_tables(spark, path)
    return analytics.duplicate_events(t.inbox, ingest.shred_events(t.responses))


def late_events(spark: SparkSession, path: str) -> DataFrame:
    """New events that landed after later-dated events of their mailbox."""
    t = load_tables(spark, path)
    shredded = ingest.shred_events(t.responses)
    return analytics.late_events(t.inbox, shredded, ingest.first_copies(shredded))


def gtin_check_digits(spark: SparkSession, path: str) -> DataFrame:
    """Malformed or wrong barcodes on order lines and products."""
    t = load_tables(spark, path)
    return analytics.gtin_check_digits(t.order_lines, t.products, t.settings)


def poll_health(spark: SparkSession, path: str) -> DataFrame:
    """Per mailbox and call kind: successes, re-logins, failures and bad bodies."""
    t = load_tables(spark, path)
    return analytics.poll_health(ingest.triage_responses(t.responses), ingest.quarantine_payloads(t.responses), t.responses)


def approx_distinct_messages(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct inbox messages per mailbox."""
    t = load_tables(spark, path)
    return analytics.approx_distinct_messages(t.inbox, ingest.shred_events(t.responses))


def payload_key_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Key paths of event JSON with the number of events carrying each."""
    t = load_tables(spark, path)
    stored = t.inbox.select("event_id", "event_json")
    landed = ingest.shred_events(t.responses).select("event_id", "event_json")
    return payloads.payload_key_inventory(stored.unionByName(landed))


def cursor_chains(spark: SparkSession, path: str) -> DataFrame:
    """Each good page placed on its mailbox's cursor chain."""
    t = load_tables(spark, path)
    return chains.cursor_chains(t.boxes, t.responses)


# ---------------------------------------------------------------- streaming


def _stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """The folder to watch for landed responses, and a file-name filter within it."""
    if table_path(spark, path, "responses").endswith(".parquet"):
        return path, "responses.parquet"
    return f"{path.rstrip('/')}/responses", None


def _stream_store(spark: SparkSession, path: str, label: str) -> tuple[StateStore, str]:
    root = jobs.run_folder(spark, label)
    store = StateStore(spark, f"{root}/state", base=path, base_excludes=("responses",))
    return store, f"{root}/stream-checkpoint"
