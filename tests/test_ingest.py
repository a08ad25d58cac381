"""Polling side: pages and bodies landed by the poller."""

from __future__ import annotations

import base64
import json

from edi_spark.operators import ingest
from tests import builders as b


def test_events_without_id_are_skipped_but_counted_in_position(spark):
    e1 = b.event("e1")
    no_id = dict(b.event("x")); no_id.pop("EventId")
    rows = [b.page_response("p1", [no_id, "not an object", e1], "e1")]
    shredded = ingest.shred_events(b.responses_df(spark, rows)).collect()
    assert [(r.event_id, r.position) for r in shredded] == [("e1", 2)]


def test_triage_labels(spark):
    rows = [
        b.page_response("a", [], None),
        b.page_response("b", [], None, status=401),
        b.page_response("c", [], None, status=401, attempt=2),
        b.page_response("d", [], None, status=404),
        b.page_response("e", [], None, status=None),
        b.page_response("f", [], None, status=200, transport_error="reset"),
    ]
    got = {r.response_id: r.triage for r in ingest.triage_responses(b.responses_df(spark, rows)).collect()}
    assert got == {"a": "ok", "b": "reauth", "c": "failed", "d": "failed", "e": "transport_error", "f": "transport_error"}


def test_quarantine_reasons(spark):
    bodies = {"a": '{"x": 1}', "b": "  ", "c": "[1, 2]", "d": '{"x": 1', "e": '{"x": 1} junk', "f": "{'x': 1}", "g": None}
    rows = [b.page_response(k, None, None, body=v) for k, v in bodies.items()]
    got = {r.response_id: r.reason for r in ingest.quarantine_payloads(b.responses_df(spark, rows)).collect()}
    assert got == {"a": None, "b": "empty", "c": "not_object", "d": "malformed", "e": "malformed", "f": "malformed",
                   "g": "empty"}


def test_decode_bodies(spark):
    xml_text = "<statusReport/>"
    good = base64.b64encode(xml_text.encode()).decode()
    chunked = good[:8] + "\n" + good[8:]
    cp1251 = base64.b64encode("<a>Привет</a>".encode("cp1251")).decode()
    bom = base64.b64encode(("﻿" + xml_text).encode("utf-8")).decode()
    rows = [
        b.body_response("a", "m", raw_b64=good),
        b.body_response("b", "m", raw_b64=chunked),
        b.body_response("c", "m", raw_b64=cp1251),
        b.body_response("d", "m", raw_b64=bom),
        b.body_response("e", "m", raw_b64="aGk"),
        ("f", "body", "box-1", "m", "/x", "2024-01-02 10:00:00", 1, 200, None, '{"Data": {"MessageBody": 5}}'),
    ]
    got = {r.response_id: (r.bad_reason, r.document_xml) for r in ingest.decode_bodies(b.responses_df(spark, rows)).collect()}
    assert got["a"] == (None, xml_text)
    assert got["b"][0] == "bad_base64"
    assert got["c"][0] == "not_utf8"
    assert got["d"] == (None, xml_text)
    assert got["e"][0] == "bad_base64"
    assert got["f"][0] == "no_body"


def test_plan_event_polls(spark):
    boxes = [("a", None), ("b", "null"), ("c", " "), ("d", "NULL"), ("e", "ev-9")]
    t = b.tables(spark, [], boxes=boxes)
    got = {r.box_id: (r.cursor, r.request_url) for r in ingest.plan_event_polls(t.boxes).collect()}
    assert got["a"] == (None, "/v1/boxes/a/events")
    assert got["b"][0] is None and got["c"][0] is None and got["d"][0] is None
    assert got["e"] == ("ev-9", "/v1/boxes/e/events?after=ev-9")


def test_plan_body_fetches(spark):
    events = [b.event("e1"), b.event("e2"), b.event("e3", fmt="Json"), b.event("e4")]
    inbox = b.inbox_rows(events, docs={"e4": "<x/>"})
    responses = [b.body_response("r2", "in-e2", xml_text="<x/>")]
    t = b.tables(spark, inbox, responses=responses)
    got = [(r.box_id, r.message_id) for r in ingest.plan_body_fetches(t.inbox, t.responses).collect()]
    assert got == [("box-1", "in-e1")]
