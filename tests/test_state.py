"""Publishing runs as whole batches of a state folder."""

from __future__ import annotations

import uuid

import pytest

from edi_spark import schemas
from edi_spark.plans import jobs
from edi_spark.plans.state import StaleState, StateStore
from tests import builders as b


def _store(spark, tmp_path, t):
    base = tmp_path / "base"
    for name, df in t.overrides.items():
        df.write.parquet(str(base / f"{name}.parquet"))
    return StateStore(spark, str(tmp_path / "state"), base=str(base))


def test_replay_changes_nothing_and_errors_are_logged_once(spark, tmp_path):
    events = [b.event("e1"), b.event("e2", doc_type="STSMSG")]
    lines = [b.line_item(), b.line_item(gtin="9999999999999")]
    t = b.tables(spark, b.inbox_rows(events, {"e1": b.ordrsp("e1", lines=lines), "e2": b.stsmsg()}))
    store = _store(spark, tmp_path, t)
    assert jobs.process_batch(store, 1)
    assert not jobs.process_batch(store, 1)
    assert store.committed() == [1]
    assert store.log("errors").count() == 1
    # A retry run: the same failure is not logged again; the processed event stays processed.
    assert jobs.retry_batch(store, 2)
    assert store.log("errors").count() == 1
    out = {r.event_id: r.outcome for r in store.read_batch("outcomes", 2).collect()}
    assert out == {"e1": "LINE_NOT_FOUND"}
    flags = {r.event_id: r.is_processed for r in store.read("inbox").collect()}
    assert flags == {"e1": False, "e2": True}


def test_uncommitted_attempt_is_invisible(spark, tmp_path):
    t = b.tables(spark, b.inbox_rows([b.event("e1")], {"e1": b.ordrsp("e1", status="Accepted")}))
    store = _store(spark, tmp_path, t)
    # A crashed attempt: tables written, marker never written.
    half = f"{store.root}/data/{uuid.uuid4().hex}/purchase_orders"
    spark.createDataFrame([("PO-1-ID", "PO-1", None, 99)], t.purchase_orders.schema).write.parquet(half)
    assert store.committed() == []
    assert store.tables().purchase_orders.first().status_id == 5
    assert jobs.process_batch(store, 1)
    assert store.read("purchase_orders").first().status_id == 11


def test_the_inbox_is_shuffled_once_to_fold_it(spark, tmp_path):
    events = [b.event("e1"), b.event("e2", doc_type="DESADV")]
    docs = {"e1": b.ordrsp("e1", status="Accepted"), "e2": b.desadv("e2", origin="PO-404")}
    store = _store(spark, tmp_path, b.tables(spark, b.inbox_rows(events + events, docs)))
    assert jobs.process_batch(store, 1)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        folded = store.read("inbox", once=True)
        plan = folded._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The stored rows, the upserted ids and the upserted rows.
    assert plan.count("Exchange hashpartitioning(event_id") == 3
    assert sorted(r.event_id for r in folded.collect()) == ["e1", "e2"]


def test_compaction_keeps_the_merged_tables(spark, tmp_path):
    events = [b.event("e1"), b.event("e2", doc_type="DESADV", ts="2024-01-02T11:00:00Z")]
    # e2 names an unknown order, stays pending and keeps its two stored copies; e1 is upserted once.
    docs = {"e1": b.ordrsp("e1", status="Accepted"), "e2": b.desadv("e2", origin="PO-404")}
    t = b.tables(spark, b.inbox_rows(events + events, docs))
    store = _store(spark, tmp_path, t)
    assert jobs.process_batch(store, 1)
    before = {name: sorted(store.read(name).dropDuplicates().collect()) for name in ("inbox", "order_lines", "purchase_orders")}
    assert store.read("inbox").count() == 3
    assert jobs.compact_state(store) and not jobs.compact_state(store)
    for name, rows in before.items():
        assert sorted(store.read(name).collect()) == rows
    assert store.read("inbox").count() == 2


def test_a_batch_published_during_compaction_is_kept(spark, tmp_path, monkeypatch):
    store = _store(spark, tmp_path, b.tables(spark, b.inbox_rows([b.event("e0")])))

    def land(event_id: str) -> bool:
        return jobs.ingest_batch(store, None, b.responses_df(spark, [b.page_response(f"p-{event_id}", [b.event(event_id)], event_id)]))

    assert land("e1")
    write = store._write

    def slow_write(parts):
        monkeypatch.setattr(store, "_write", write)
        assert land("e2")
        return write(parts)

    monkeypatch.setattr(store, "_write", slow_write)
    assert jobs.compact_state(store)
    assert {r.event_id for r in store.read("inbox").collect()} == {"e0", "e1", "e2"}
    assert store.read("boxes").first().last_event_id == "e2"
    assert store.committed() == [2] and store.replaced() == []
    assert len(store.files.names(f"{store.root}/data")) == 2  # the snapshot and the batch after it
    # Another process may not delete what this one wrote.
    other = StateStore(spark, store.root, base=store.base)
    assert jobs.compact_state(other) and len(other.replaced()) == 2
    assert {r.event_id for r in other.read("inbox").collect()} == {"e0", "e1", "e2"}


def test_a_run_on_old_tables_is_not_published(spark, tmp_path):
    store = _store(spark, tmp_path, b.tables(spark, []))
    rows = spark.createDataFrame([("t", None, 1)], schemas.LOG_TABLES["event_counts"])
    assert store.commit(None, {}, {"event_counts": rows}, read_at=0)
    with pytest.raises(StaleState):
        store.commit(None, {}, {"event_counts": rows}, read_at=0)
    assert store.log("event_counts").count() == 1


def test_finished_runs_leave_no_checkpoints(spark, tmp_path):
    store = _store(spark, tmp_path, b.tables(spark, b.inbox_rows([b.event("e1")], {"e1": b.ordrsp("e1")})))
    folder = spark.sparkContext.getCheckpointDir()
    before = set(store.files.names(folder))
    assert jobs.process_batch(store, None)
    assert set(store.files.names(folder)) <= before
