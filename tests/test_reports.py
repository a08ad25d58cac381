"""Reports against brute-force versions computed in plain Python from collected rows."""

from __future__ import annotations

import collections
import json
import os
import re
import xml.etree.ElementTree as ET
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from edi_spark import queries
from edi_spark.operators import ingest
from edi_spark.sources.tables import load_tables


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _instant(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?", text):
        return None
    m = re.fullmatch(r"(.{19})(\.\d+)?(Z|[+-]\d{2}:\d{2})?", text)
    base, frac, zone = m.group(1), m.group(2) or "", m.group(3)
    frac = (frac[1:7] if frac else "").ljust(6, "0")
    try:
        t = datetime.strptime(base, "%Y-%m-%dT%H:%M:%S").replace(microsecond=int(frac))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t = t - sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def _utc(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts


def _shredded(spark, folder):
    return [r.asDict() for r in ingest.shred_events(load_tables(spark, folder).responses).collect()]


def test_late_events_brute_force(spark, odd):
    t = load_tables(spark, odd)
    inbox = [r.asDict() for r in t.inbox.collect()]
    stored_ids = {r["event_id"] for r in inbox}
    first = {}
    for r in _shredded(spark, odd):
        key = (_utc(r["fetched_at"]), r["response_id"], r["position"])
        if r["event_id"] not in stored_ids and (r["event_id"] not in first or key < first[r["event_id"]][0]):
            first[r["event_id"]] = (key, r)
    stored_max = collections.defaultdict(lambda: None)
    for r in inbox:
        ts = _instant(json.loads(r["event_json"]).get("EventDateTime"))
        b = (r["box_id"] or "").strip().lower()
        if ts is not None and (stored_max[b] is None or ts > stored_max[b]):
            stored_max[b] = ts
    considered = []
    for key, r in first.values():
        ts = _instant(r["event_time"])
        if ts is not None:
            considered.append((r["box_id"].strip().lower(), (key[0], key[1]), ts, r))
    expected = {}
    for box, page, ts, r in considered:
        marks = [stored_max[box]] + [t2 for b2, p2, t2, _ in considered if b2 == box and p2 < page]
        marks = [m for m in marks if m is not None]
        if marks and ts < max(marks):
            wm = max(marks)
            expected[r["event_id"]] = (box, r["response_id"], ts, wm, int((wm - ts).total_seconds() // 1))
    got = {r.event_id: (r.box_id, r.response_id, _utc(r.event_ts), _utc(r.watermark_ts), r.lateness_seconds)
           for r in queries.late_events(spark, odd).collect()}
    assert got == expected


def test_cursor_chains_brute_force(spark, odd):
    t = load_tables(spark, odd)
    got = {r.response_id: r.step for r in queries.cursor_chains(spark, odd).collect()}
    pages = [r.asDict() for r in ingest.good_pages(t.responses).select(
        "response_id", "box_id", "request_url", F.get_json_object("body", "$.LastEventId").alias("LastEventId")).collect()]
    starts = {r.box_id.strip().lower(): r.cursor for r in ingest.plan_event_polls(t.boxes).collect()}
    expected = {p["response_id"]: None for p in pages}
    for box, start in starts.items():
        mine = [p for p in pages if (p["box_id"] or "").strip().lower() == box]
        cursors, step, seen = {start}, 1, {start}
        while cursors:
            nxt = set()
            for p in mine:
                m = re.search(r"[?&]after=([^&]*)", p["request_url"])
                req = m.group(1) if m else None
                if req in cursors and expected[p["response_id"]] is None:
                    expected[p["response_id"]] = step
                    if p["LastEventId"]:
                        nxt.add(p["LastEventId"])
            cursors = nxt - seen
            seen |= cursors
            step += 1
    assert got == expected


def test_approx_distinct_messages_within_five_percent(spark, odd):
    t = load_tables(spark, odd)
    exact = collections.defaultdict(set)
    rows = [(r.box_id, r.event_json) for r in t.inbox.collect()] + [(r["box_id"], r["event_json"]) for r in _shredded(spark, odd)]
    for box, text in rows:
        try:
            meta = json.loads(text).get("EventContent", {}).get("InboxMessageMeta")
        except (ValueError, AttributeError):
            continue
        if isinstance(meta, dict) and isinstance(meta.get("MessageId"), str):
            exact[(box or "").strip().lower()].add(meta["MessageId"])
    got = {r.box_id: r.messages_estimate for r in queries.approx_distinct_messages(spark, odd).collect()}
    assert set(got) == set(exact)
    for box, ids in exact.items():
        assert abs(got[box] - len(ids)) <= 0.05 * len(ids)


def _documents(spark, folder):
    """Attached documents of every inbox event, with the event's document type."""
    from edi_spark.plans.process import InboxRun

    run = InboxRun(load_tables(spark, folder))
    out = []
    for r in run.attached.collect():
        if r.document_xml is None:
            continue
        meta = (json.loads(r.event_json).get("EventContent") or {}).get("InboxMessageMeta")
        dt = ((meta or {}).get("DocumentDetails") or {}).get("DocumentType") if isinstance(meta, dict) else None
        try:
            root = ET.fromstring(r.document_xml.lstrip("﻿").encode("utf-8"))
        except ET.ParseError:
            continue
        out.append((r.event_id, (dt or "").strip().upper() if dt is not None else None, root, r))
    return out


def _first_text(el, path):
    found = el.find(path)
    return None if found is None else (found.text or "")


def test_unanswered_orders(spark):
    from datetime import datetime

    from edi_spark.operators import analytics, documents
    from tests import builders as b

    # Made-up orders: PO-1 is answered by a response, PO-2 is sent and unanswered, PO-3 is a draft.
    orders = [("PO-1-ID", "PO-1", datetime(2024, 1, 1), 5), ("PO-2-ID", "PO-2", datetime(2024, 1, 1, 3), 5),
              ("PO-3-ID", "PO-3", datetime(2024, 1, 1), 1)]
    links = [("out-1", None, "tp_StoreRequests", "PO-1", datetime(2024, 1, 1), "PO-1-ID"),
             ("out-2", "PO-2-ID", "tp_StoreRequests", "PO-2", datetime(2024, 1, 1, 3), None)]
    t = b.tables(spark, b.inbox_rows([b.event("e1", ts="2024-01-02T09:00:00Z")], {"e1": b.ordrsp("e1")}),
                 links=links, orders=orders)
    docs = documents.parse_documents(documents.add_event_meta(t.inbox))
    got = analytics.unanswered_orders(t.purchase_orders, t.sent_messages, documents.ordrsp_headers(docs),
                                      docs.select("event_ts")).collect()
    assert [(r.order_id, r.n_links) for r in got] == [("PO-2-ID", 1)]
    # 2024-01-01 03:00 at UTC+3 is 00:00 UTC; the latest event is 2024-01-02 09:00 UTC.
    assert got[0].age_hours == 33.0


def test_partner_boxes(spark):
    from edi_spark import schemas
    from edi_spark.operators import documents, matching
    from tests import builders as b

    # Made-up partners: one mapped to two mailboxes (one row repeated), one with a null mailbox,
    # one seen only as a document sender.
    mapping = spark.createDataFrame(
        [("p1", "4600000000017", "BOX-A "), ("p1", "4600000000017", "box-a"), ("p1", "4600000000017", "box-b"),
         ("p2", "4600000000024", None)], schemas.PARTNER_MAPPING)
    doc = b.ordrsp("e1").replace("<sender>0000000000017</sender>", "<sender> 4600000000031 </sender>")
    t = b.tables(spark, b.inbox_rows([b.event("e1")], {"e1": doc}))
    docs = documents.parse_documents(t.inbox)
    got = sorted(tuple(r) for r in matching.partner_boxes(mapping, docs, "default-box").collect())
    assert got == [("4600000000017", "box-a", False), ("4600000000017", "box-b", False),
                   ("4600000000024", "default-box", True), ("4600000000031", "default-box", True)]


def test_current_doc_status_takes_the_latest_entry(spark):
    from datetime import datetime

    from edi_spark import schemas
    from edi_spark.operators import analytics

    log = spark.createDataFrame([
        ("e1", datetime(2024, 1, 1, 10), "PO-1", "tp_StoreRequests", "Accepted"),
        ("e2", datetime(2024, 1, 1, 12), "PO-1", "tp_StoreRequests", "Goods receipt ND-1 created, dated 01.01.2024"),
        ("e0", datetime(2024, 1, 1, 12), "PO-1", "tp_StoreRequests", "Rejected"),
        ("e3", datetime(2024, 1, 1, 9), "PO-2", "tp_StoreRequests", "Delivered"),
    ], schemas.STATUS_LOG)
    got = {r.doc_id: (r.event_id, r.text, r.n_entries) for r in analytics.current_doc_status(log).collect()}
    assert got == {"PO-1": ("e2", "Goods receipt ND-1 created, dated 01.01.2024", 3), "PO-2": ("e3", "Delivered", 1)}
