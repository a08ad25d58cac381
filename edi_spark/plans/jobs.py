"""Jobs that run a plan and publish its tables as one batch of a state folder.

``ingest_batch`` appends new events and moves cursors; ``process_batch``
processes the pending inbox and writes every table effect; ``retry_batch``
reprocesses what is still pending with no new feed input.  Each commits
its batch whole (see :mod:`edi_spark.plans.state`), so a replayed batch
changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edi_spark import schemas
from edi_spark.config import DEFAULT_CONFIG, EdiConfig
from edi_spark.operators import effects, ingest, orders
from edi_spark.plans.ingest import INBOX_COLUMNS, IngestRun
from edi_spark.plans.materialize import checkpoint_root, discard, materialize, small_side
from edi_spark.plans.process import OUTCOME_COLUMNS, InboxRun
from edi_spark.plans.state import UPSERT_KEYS, StaleState, StateStore


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job's state under the session's shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; it names the shared folder for job state")
    return f"{root.rstrip('/')}/edi-state/{label}-{uuid.uuid4().hex}"


def _on_current_state(store: StateStore, batch_id: int | None, epoch: tuple[str, int] | None, run: Callable[[int], bool]) -> bool:
    """Run a job on the state as it stands, and again when another batch was published meanwhile.

    ``run`` gets the batch to read the tables at and publishes its own. Returns False for a replay.
    """
    while True:
        if store.is_replay(epoch) or (batch_id is not None and store.is_committed(batch_id)):
            return False
        try:
            return run(store.latest() or 0)
        except StaleState:
            continue


def ingest_batch(store: StateStore, batch_id: int | None, responses: DataFrame, cfg: EdiConfig = DEFAULT_CONFIG,
                 keep_responses: bool = False, epoch: tuple[str, int] | None = None) -> bool:
    """Append a batch of landed responses' new events to the inbox and advance cursors."""

    def run(at: int) -> bool:
        ing = IngestRun(store.tables(at).replace(responses=responses), cfg)
        appends = {"inbox": ing.new_events, "quarantine": ing.quarantine}
        if keep_responses:
            appends["responses"] = responses
        try:
            return store.commit(batch_id, {"boxes": ing.boxes_next}, appends, epoch=epoch, read_at=at)
        finally:
            ing.release()

    return _on_current_state(store, batch_id, epoch, run)


def _process_commit(store: StateStore, batch_id: int | None, run: InboxRun, at: int, extra_snapshots: dict | None = None,
                    extra_appends: dict | None = None, epoch: tuple[str, int] | None = None) -> bool:
    """Publish a run: changed rows of the mutable tables as upserts, log rows as appends.

    A run's write is proportional to what it changed, not to the size of the
    inbox or of the order tables.
    """
    errors = effects.new_errors(run.errors, store.log("errors", at))
    upserts = {
        "inbox": run.inbox_changes,
        "order_lines": run.order_lines_changes,
        "purchase_orders": run.purchase_orders_changes,
        "sent_messages": run.sent_messages_changes,
    }
    appends = {
        "outcomes": run.outcome_table().withColumn("batch_id", F.lit(at + 1 if batch_id is None else batch_id).cast("long")),
        "errors": errors,
        "notes": run.notes,
        "receipts": run.receipts,
        "receipt_lines": run.receipt_lines,
        "status_log": run.status_log,
        "delivery_reports": run.delivery_reports,
    }
    appends.update(extra_appends or {})
    try:
        return store.commit(batch_id, extra_snapshots or {}, appends, upserts, epoch, read_at=at)
    finally:
        run.release()


def process_batch(store: StateStore, batch_id: int | None, responses: DataFrame | None = None,
                  cfg: EdiConfig = DEFAULT_CONFIG) -> bool:
    """Process the pending inbox against the current state and publish every effect."""

    def run(at: int) -> bool:
        tables = store.tables(at)
        if responses is not None:
            tables = tables.replace(responses=responses)
        return _process_commit(store, batch_id, InboxRun(tables, cfg), at)

    return _on_current_state(store, batch_id, None, run)


def retry_batch(store: StateStore, batch_id: int | None, cfg: EdiConfig = DEFAULT_CONFIG) -> bool:
    """Reprocess events still pending, with no new feed input; cursors stay as they are."""
    return process_batch(store, batch_id, None, cfg)


def export_batch(store: StateStore, batch_id: int | None = None, cfg: EdiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the message of every order that waits and is ready, and link it to its order.

    Returns all waiting orders, so that those that are not ready can be looked into. A linked
    order waits no longer, so running the job again sends nothing twice.
    """
    found: list[DataFrame] = []

    def run(at: int) -> bool:
        t = store.tables(at)
        waiting = materialize(orders.outgoing_orders(
            t.purchase_orders, t.order_lines, t.sent_messages, t.order_suppliers, t.units, t.settings, cfg
        ))
        found.append(waiting)
        ready = waiting.filter("ready")
        links = orders.order_links(ready, t.purchase_orders, cfg)
        return store.commit(batch_id, {}, {"outgoing_messages": ready, "sent_messages": links}, read_at=at)

    if not _on_current_state(store, batch_id, None, run):
        raise ValueError(f"batch {batch_id} is published already")
    return found[-1]


def working_inbox(stored: DataFrame, new_events: DataFrame, new_bodies: DataFrame) -> DataFrame:
    """The events that a micro-batch can change: pending ones, new ones and those a body landed for.

    Bodies are fetched for pending messages, so the processed part of the stored inbox is only
    looked at when a body came for none of these.
    """
    work = stored.filter(~F.col("is_processed")).select(*INBOX_COLUMNS).unionByName(new_events.select(*INBOX_COLUMNS))
    keys = new_bodies.select("box_key", "msg_key").distinct()
    others = materialize(keys.join(ingest.message_keys(work).distinct(), ["box_key", "msg_key"], "left_anti"))
    if others.isEmpty():
        return work
    key = F.struct(F.lower("box_id").alias("box_key"), ingest.message_meta_id().alias("msg_key"))
    late = (
        stored.filter("is_processed").withColumn("key", key)
        .join(small_side(others.select(F.struct("box_key", "msg_key").alias("key"))), "key", "left_semi")
    )
    return work.unionByName(late.select(*INBOX_COLUMNS))


def ingest_and_process_batch(store: StateStore, batch_id: int | None, responses: DataFrame,
                             cfg: EdiConfig = DEFAULT_CONFIG, epoch: tuple[str, int] | None = None) -> bool:
    """One micro-batch of the stream: ingest its pages, then process the inbox, as one batch.

    It works on pending and new events alone; the stored inbox is filtered at the scan and never
    shuffled.  Raw responses are not kept.  The state keeps what later batches need from
    them: the decoded good bodies (so a body that lands before its event is
    still found) and the keys of status-200 body responses.  Each body is
    decoded once, in the batch it lands in, and a batch reads back only the
    logged bodies of its pending messages and of the messages it has new
    bodies for.
    """
    batch = responses.persist()

    def run(at: int) -> bool:
        before = store.tables(at)
        ing = IngestRun(before.replace(responses=batch), cfg)
        new_bodies = materialize(ingest.good_bodies(ingest.landed_bodies(batch)))
        new_keys = ingest.body_response_keys(batch)
        inbox = materialize(working_inbox(before.inbox, ing.new_events, new_bodies))
        # Only bodies that can still matter are read back from the log: those of pending
        # messages, and older copies of this batch's bodies (so the newest still wins).
        messages = ingest.message_keys(inbox).filter(F.col("msg_key").isNotNull())
        wanted = materialize(messages.unionByName(new_bodies.select("box_key", "msg_key")).distinct())
        bodies = store.log("landed_bodies", at).join(small_side(wanted), ["box_key", "msg_key"], "left_semi").unionByName(new_bodies)
        keys = store.log("body_keys", at).join(small_side(wanted), ["box_key", "msg_key"], "left_semi").unionByName(new_keys)
        tables = before.replace(inbox=inbox, responses=batch)
        try:
            return _process_commit(
                store, batch_id, InboxRun(tables, cfg, landed_bodies=bodies, body_keys=keys), at,
                extra_snapshots={"boxes": ing.boxes_next},
                extra_appends={"quarantine": ing.quarantine, "inbox": ing.new_events,
                               "landed_bodies": new_bodies, "body_keys": new_keys},
                epoch=epoch,
            )
        finally:
            ing.release()
            for df in (new_bodies, inbox, wanted):
                discard(df)

    try:
        return _on_current_state(store, batch_id, epoch, run)
    finally:
        batch.unpersist()


def outcomes_of(store: StateStore, batch_id: int | None = None) -> DataFrame:
    """Outcomes published by one processing batch (default: the newest)."""
    log = store.log("outcomes")
    if batch_id is None:
        batch_id = log.agg(F.max("batch_id")).first()[0]
    return log.filter(F.col("batch_id") == F.lit(batch_id)).select(*OUTCOME_COLUMNS)


def compact_state(store: StateStore) -> bool:
    """Fold every state table and log into a snapshot; False when nothing was published since the last one.

    Tables with a key keep one row per key, logs keep every row but repeated body keys.
    Reads then scan one folder per table and the batches since.  The snapshot holds the batches
    published before it began; later ones stay on top of it, so it may run beside a stream.
    Batches that it replaces are removed if this store object wrote them, since a process never
    deletes what another one made; ``store.replaced()`` names the rest.
    """
    upto = store.latest()
    if upto is None or upto == store.last_snapshot():
        return False
    tables = {}
    for name in (*UPSERT_KEYS, *schemas.LOG_TABLES):
        once = name == "inbox"  # the largest table; its upserts hold no null ids
        df = store.read(name, upto, once)
        if df is not None:
            key = ["box_key", "msg_key"] if name == "body_keys" else [UPSERT_KEYS[name]] if name in UPSERT_KEYS and not once else None
            tables[name] = df.dropDuplicates(key) if key else df
    done = store.snapshot(upto, tables)
    store.remove_replaced()
    return done
