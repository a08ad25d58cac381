"""Hand-worked cases of one processing run (one order PO-1, one GTIN line, unit rate 10)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from edi_spark.plans.process import InboxRun
from tests import builders as b


def _run(spark, events, docs=None, **kw) -> InboxRun:
    return InboxRun(b.tables(spark, b.inbox_rows(events, docs), **kw))


def _outcomes(run) -> dict:
    return {r.event_id: r.outcome for r in run.outcome_table().collect()}


def _line(run, line_id="L1"):
    return run.order_lines_next.filter(F.col("line_id") == line_id).first()


def test_changed_response_reprices_line_and_unlinks_order(spark):
    e = b.event("e1")
    run = _run(spark, [e], {"e1": b.ordrsp("e1")})
    assert _outcomes(run) == {"e1": "changed"}
    line = _line(run)
    assert line.volume == Decimal("100.000000")
    assert line.price == Decimal("5.5000000000")
    assert line.amount == Decimal("550.0000")
    assert line.vat_rate == Decimal("0.180")
    assert line.vat_amount == Decimal("99.0000")
    assert line.comment == "old"
    assert run.purchase_orders_next.first().status_id == 10
    link = run.sent_messages_next.first()
    assert link.doc_id is None and link.original_doc_id == "PO-1-ID"
    assert run.delivery_reports.count() == 0
    note = run.notes.first()
    assert note.text == "Changed by supplier: Qty [12.00->10.00] Price [50.00->55.00]"
    assert note.order_id == "PO-1-ID" and note.line_id == "L1" and note.object_type_id == 7 and note.note_type == "note-type"
    assert [r.text for r in run.status_log.collect()] == ["Changes received from supplier"]


def test_rejected_line_zeroes_volume_only(spark):
    run = _run(spark, [b.event("e1")], {"e1": b.ordrsp("e1", lines=[b.line_item(status="Rejected")])})
    line = _line(run)
    assert line.volume == 0 and line.amount == Decimal("600.0000") and line.price == Decimal("5.0000000000")
    assert run.notes.first().text == "Rejected by supplier"


def test_accepted_and_unknown_line_keep_values_and_write_notes(spark):
    for status, text in (("Accepted", "Accepted by supplier"), ("Unknown", "old")):
        run = _run(spark, [b.event("e1")], {"e1": b.ordrsp("e1", lines=[b.line_item(status=status)])})
        line = _line(run)
        assert line.volume == Decimal("120") and line.price == Decimal("5")
        assert run.notes.first().text == text


def test_changed_line_without_price_nulls_price(spark):
    run = _run(spark, [b.event("e1")], {"e1": b.ordrsp("e1", lines=[b.line_item(net_price=None)])})
    assert _line(run).price is None
    assert run.notes.first().text == "Changed by supplier: Qty [12.00->10.00]"


def test_unknown_gtin_blocks_the_whole_message(spark):
    lines = [b.line_item(), b.line_item(gtin="9999999999999")]
    run = _run(spark, [b.event("e1")], {"e1": b.ordrsp("e1", lines=lines)})
    out = run.outcome_table().first()
    assert out.outcome == "LINE_NOT_FOUND" and not out.is_processed
    errs = run.errors.collect()
    assert [(r.code, r.line_pos) for r in errs] == [("LINE_NOT_FOUND", 2)]
    assert _line(run).volume == Decimal("120")
    assert run.notes.count() == 0 and run.purchase_orders_next.first().status_id == 5


def test_change_with_no_lines_passes(spark):
    run = _run(spark, [b.event("e1")], {"e1": b.ordrsp("e1", lines=[])})
    assert _outcomes(run) == {"e1": "changed"}
    assert run.purchase_orders_next.first().status_id == 10
    assert run.sent_messages_next.first().doc_id is None
    assert run.notes.count() == 0


def test_accepted_and_rejected_headers(spark):
    for status, code in (("Accepted", 11), ("Rejected", 10)):
        run = _run(spark, [b.event("e1")], {"e1": b.ordrsp("e1", status=status)})
        assert run.purchase_orders_next.first().status_id == code
        assert run.delivery_reports.count() == 1
        assert run.sent_messages_next.first().doc_id == "PO-1-ID"


def test_change_then_despatch_blocks_the_despatch(spark):
    e1 = b.event("e1", ts="2024-01-02T09:00:00Z")
    e2 = b.event("e2", doc_type="DESADV", ts="2024-01-02T10:00:00Z")
    run = _run(spark, [e1, e2], {"e1": b.ordrsp("e1"), "e2": b.desadv("e2")})
    assert _outcomes(run) == {"e1": "changed", "e2": "ORDER_NOT_FOUND"}
    # Relinked later: a retry over the next state finds the order again.
    nxt = run.t.replace(
        inbox=run.inbox_next,
        sent_messages=run.sent_messages_next.unionByName(
            spark.createDataFrame([("out-2", "PO-1-ID", "tp_StoreRequests", "PO-1", None, None)],
                                  run.t.sent_messages.schema).withColumn("doc_date", F.lit("2024-01-01").cast("timestamp_ntz"))
        ),
        order_lines=run.order_lines_next, purchase_orders=run.purchase_orders_next,
    )
    retry = InboxRun(nxt)
    assert _outcomes(retry) == {"e2": "despatched"}
    assert retry.purchase_orders_next.first().status_id == 11


def test_despatch_then_change_both_apply(spark):
    e1 = b.event("e1", doc_type="DESADV", ts="2024-01-02T09:00:00Z")
    e2 = b.event("e2", ts="2024-01-02T10:00:00Z")
    run = _run(spark, [e1, e2], {"e1": b.desadv("e1"), "e2": b.ordrsp("e2")})
    assert _outcomes(run) == {"e1": "despatched", "e2": "changed"}
    assert run.purchase_orders_next.first().status_id == 10
    r = run.receipts.first()
    assert r.name == "D-e1" and r.order_id == "PO-1-ID"
    texts = {x.event_id: x.text for x in run.status_log.collect()}
    assert texts["e1"] == "Goods receipt ND-e1 created, dated 03.01.2024"


def test_status_reports(spark):
    e1 = b.event("e1", doc_type="STSMSG")
    e2 = b.event("e2", doc_type="STSMSG")
    run = _run(spark, [e1, e2], {"e1": b.stsmsg("out-1"), "e2": b.stsmsg("out-unknown")})
    assert _outcomes(run) == {"e1": "status_applied", "e2": "status_ignored"}
    assert [(r.event_id, r.text) for r in run.status_log.collect()] == [("e1", "Delivered")]
    assert run.errors.count() == 0


def test_link_date_is_a_calendar_date(spark):
    from datetime import datetime

    for when, outcome in ((datetime(2024, 1, 1, 18, 0), "accepted"), (datetime(2024, 1, 2), "ORDER_NOT_FOUND")):
        links = [("out-1", "PO-1-ID", "tp_StoreRequests", "PO-1", when, None)]
        run = _run(spark, [b.event("e1")], {"e1": b.ordrsp("e1", status="Accepted")}, links=links)
        assert _outcomes(run) == {"e1": outcome}


def test_two_live_orders_are_ambiguous(spark):
    from datetime import datetime

    links = [("out-1", "PO-1-ID", "tp_StoreRequests", "PO-1", datetime(2024, 1, 1), None),
             ("out-9", "PO-9-ID", "TP_StoreRequests ", "po-1 ", datetime(2024, 1, 1), None)]
    run = _run(spark, [b.event("e1")], {"e1": b.ordrsp("e1")}, links=links)
    assert _outcomes(run) == {"e1": "AMBIGUOUS_ORDER"}


def test_repeated_gtin_last_line_wins_with_two_notes(spark):
    lines = [b.line_item(confirmed="10"), b.line_item(confirmed="7", net_amount="385.00")]
    run = _run(spark, [b.event("e1")], {"e1": b.ordrsp("e1", lines=lines)})
    assert _line(run).volume == Decimal("70.000000")
    assert run.notes.count() == 2


def test_vat_rate_not_applicable_and_garbage(spark):
    run = _run(spark, [b.event("e1")], {"e1": b.ordrsp("e1", lines=[b.line_item(vat_rate="NOT_APPLICABLE")])})
    assert _outcomes(run) == {"e1": "changed"} and _line(run).vat_rate is None
    run = _run(spark, [b.event("e1")], {"e1": b.ordrsp("e1", lines=[b.line_item(vat_rate="abc")])})
    assert _outcomes(run) == {"e1": "BAD_LINE"}
    assert [(r.code, r.line_pos) for r in run.errors.collect()] == [("BAD_LINE", 1)]


def test_zero_rate_or_missing_quantity_is_a_bad_line(spark):
    run = _run(spark, [b.event("e1")], {"e1": b.ordrsp("e1")}, lines=[b.order_line(unit_id="U0")])
    assert _outcomes(run) == {"e1": "BAD_LINE"}
    run = _run(spark, [b.event("e1")], {"e1": b.ordrsp("e1", lines=[b.line_item(confirmed=None)])})
    assert _outcomes(run) == {"e1": "BAD_LINE"}


def test_rounded_price_comparison(spark):
    lines = [b.order_line(unit_id="U3", price="33.3333333333", volume="30")]
    run = _run(spark, [b.event("e1")], {"e1": b.ordrsp("e1", lines=[b.line_item(net_price="100", confirmed="10")])},
               lines=lines)
    assert run.notes.first().text == "Changed by supplier:"


def test_format_gate(spark):
    e1 = b.event("e1", fmt=None, doc_type="ORDRSP")
    e2 = b.event("e2", fmt="Json")
    run = _run(spark, [e1, e2], {"e1": b.ordrsp("e1", status="Accepted"), "e2": b.ordrsp("e2")})
    assert _outcomes(run) == {"e1": "accepted", "e2": "UNSUPPORTED_FORMAT"}


def test_padded_lower_case_status(spark):
    run = _run(spark, [b.event("e1")], {"e1": b.ordrsp("e1", status="changed ")})
    assert _outcomes(run) == {"e1": "changed"}


def test_bad_events_and_payloads(spark):
    events = [
        b.event("e1", meta=False),
        b.event("e2", ts="31.02.2026 25:61"),
        b.event("e3"),
        b.event("e4"),
        b.event("e5"),
    ]
    responses = [
        b.body_response("r4", "in-e4", raw_b64="%%%notbase64"),
        b.body_response("r5", "in-e5", xml_text=b.ordrsp("e5", root="wrongRoot")),
    ]
    run = _run(spark, events, responses=responses)
    assert _outcomes(run) == {
        "e1": "BAD_EVENT", "e2": "BAD_EVENT", "e3": "BODY_MISSING", "e4": "BAD_PAYLOAD", "e5": "BAD_PAYLOAD",
    }


def test_unknown_types(spark):
    events = [b.event("e1", etype="MessageCheckingOk"), b.event("e2", etype=None), b.event("e3", etype="MessageDelivered"),
              b.event("e4", doc_type="INVOIC")]
    run = _run(spark, events, {"e4": b.ordrsp("e4")})
    assert _outcomes(run) == {"e1": "UNKNOWN_EVENT_TYPE", "e2": "UNKNOWN_EVENT_TYPE", "e3": "acknowledged",
                              "e4": "UNKNOWN_DOCUMENT_TYPE"}
    detail = run.errors.filter(F.col("event_id") == "e4").first().detail
    assert '"EventId": "e4"' in detail


def test_body_from_responses_is_attached_and_kept(spark):
    e = b.event("e1", box="box-1")
    # Mailbox case differs between the event and the landed body; the newest good body wins.
    responses = [
        b.body_response("r1", "in-e1", xml_text=b.ordrsp("e1", status="Rejected"), box="BOX-1", fetched="2024-01-02 10:00:00"),
        b.body_response("r2", "in-e1", xml_text="﻿" + b.ordrsp("e1", status="Accepted"), box="box-1",
                        fetched="2024-01-02 11:00:00"),
    ]
    run = _run(spark, [e], responses=responses)
    assert _outcomes(run) == {"e1": "accepted"}
    stored = run.inbox_next.first()
    assert stored.is_processed and stored.document_xml.startswith("<eDIMessage")


def test_every_pending_event_gets_one_outcome(spark):
    events = [b.event(f"e{i}", ts=f"2024-01-02T0{i}:00:00Z") for i in range(1, 6)]
    docs = {e["EventId"]: b.ordrsp(e["EventId"], status="Accepted") for e in events}
    run = _run(spark, events, docs)
    out = run.outcome_table()
    assert out.count() == 5 and out.select("event_id").distinct().count() == 5
