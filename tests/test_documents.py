"""Document shredding against the standard-library XML parser."""

from __future__ import annotations

import json
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from edi_spark.plans.process import InboxRun
from edi_spark.sources.tables import load_tables

WIRE = ("orderedQuantity", "confirmedQuantity", "netPrice", "netPriceWithVAT", "netAmount", "exciseDuty",
        "vATRate", "vATAmount", "amount")
COLS = ("ordered_quantity", "confirmed_quantity", "net_price", "net_price_with_vat", "net_amount", "excise_duty",
        "vat_rate", "vat_amount", "amount")


def _num(text):
    if text is None:
        return None
    t = text.strip()
    import re

    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    try:
        d = Decimal(t).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 12 else None


def test_ordrsp_headers_and_lines_match_elementtree(spark, sf001):
    run = InboxRun(load_tables(spark, sf001))
    heads = {r.event_id: r for r in run.ordrsp_headers.collect()}
    lines = {(r.event_id, r.line_pos): r for r in run.ordrsp_lines.collect()}
    pending = [r for r in run.attached.collect() if not r.is_processed and r.document_xml]
    seen = 0
    for r in pending:
        meta = (json.loads(r.event_json).get("EventContent") or {}).get("InboxMessageMeta") or {}
        dt = ((meta.get("DocumentDetails") or {}).get("DocumentType") or "").strip().upper()
        if dt != "ORDRSP":
            continue
        root = ET.fromstring(r.document_xml.lstrip("﻿").encode())
        if root.tag != "eDIMessage":
            assert r.event_id not in heads
            continue
        seen += 1
        h = heads[r.event_id]
        body = root.find("orderResponse")
        assert h.msg_id == root.get("id")
        assert h.sender == root.find("interchangeHeader/sender").text
        assert h.status == body.get("status")
        assert h.origin_number == body.find("originOrder").get("number")
        items = [li for lis in body.findall("lineItems") for li in lis.findall("lineItem")]
        for pos, li in enumerate(items, start=1):
            got = lines[(r.event_id, pos)]
            gt = li.find("gtin")
            assert got.gtin == (None if gt is None else (gt.text or ""))
            assert got.status == li.get("status")
            bad = False
            for wire, col in zip(WIRE, COLS):
                el = li.find(wire)
                text = None if el is None else el.text
                assert getattr(got, col) == _num(text)
                if text is not None and text.strip() and _num(text) is None:
                    bad = bad or not (wire == "vATRate" and text.strip() == "NOT_APPLICABLE")
            assert got.bad_number == bad
        assert not (r.event_id, len(items) + 1) in lines
    assert seen > 0
