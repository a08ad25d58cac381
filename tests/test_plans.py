"""Plan properties of a processing run: one parse per document, no Python, no cartesian products."""

from __future__ import annotations

from edi_spark.operators import documents, ingest, routing
from edi_spark.plans import process
from edi_spark.plans.materialize import materialize
from edi_spark.plans.process import InboxRun
from edi_spark.sources.tables import load_tables
from tests import builders as b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pending_filter_reaches_the_scan(spark, sf0001):
    p = _plan(routing.pending_events(load_tables(spark, sf0001).inbox))
    assert "PushedFilters: [IsNotNull(is_processed), Not(EqualTo(is_processed,true))]" in p


def test_each_document_is_parsed_once(spark):
    t = b.tables(spark, b.inbox_rows([b.event("e1")], {"e1": b.ordrsp("e1")}))
    parsed = documents.parse_documents(documents.add_event_meta(t.inbox))
    heads = documents.ordrsp_headers(parsed)
    lines = documents.ordrsp_lines(parsed)
    for df in (heads, lines):
        assert _plan(df).count("from_xml(") == 1


def test_run_plans_have_no_python_and_no_cartesian_products(spark):
    events = [b.event("e1"), b.event("e2", doc_type="DESADV"), b.event("e3", doc_type="STSMSG")]
    t = b.tables(spark, b.inbox_rows(events, {"e1": b.ordrsp("e1"), "e2": b.desadv("e2"), "e3": b.stsmsg()}))
    run = InboxRun(t)
    frames = ["outcomes", "order_lines_next", "purchase_orders_next", "sent_messages_next", "receipts", "notes",
              "status_log", "delivery_reports", "errors", "inbox_next"]
    for name in frames:
        p = _plan(getattr(run, name))
        assert "EvalPython" not in p, name
        assert "CartesianProduct" not in p, name
        if name != "notes":
            assert "BroadcastNestedLoopJoin" not in p, name
    run.release()


def test_a_run_reads_pending_events_and_good_calls_alone(spark, sf0001):
    tables = load_tables(spark, sf0001)
    run = InboxRun(tables, persist=False)
    assert "Not(EqualTo(is_processed,true))" in _plan(run.events)
    assert "EqualTo(kind,body), EqualTo(http_status,200)" in _plan(ingest.landed_bodies(tables.responses))


def test_few_joins_share_one_task(spark, monkeypatch):
    """Joins on the event id run in one task, which holds memory for all their sorts at once."""
    joins = []

    def counted(df):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return materialize(df)

    monkeypatch.setattr(process, "materialize", counted)
    run = InboxRun(b.tables(spark, b.inbox_rows([b.event("e1")], {"e1": b.ordrsp("e1")})))
    assert [r.outcome for r in run.outcome_table().collect()] == ["changed"]
    assert max(joins) <= 8, joins
