"""The set-based run equals a plain sequential model of the same rules.

The model processes events one at a time in (time, id) order and mutates
links as it goes, which is the behaviour the set-based plan reproduces with
one grouped minimum per document.
"""

from __future__ import annotations

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from edi_spark.plans.process import InboxRun
from tests import builders as b

GTINS = {"PO-1": ["0000000000123", "0000000000456"], "PO-2": ["0000000000789"]}

event_spec = st.fixed_dictionaries({
    "kind": st.sampled_from(["ORDRSP", "DESADV", "STSMSG"]),
    "order": st.sampled_from(["PO-1", "PO-2"]),
    "status": st.sampled_from(["Changed", "Accepted", "Rejected", "Pending"]),
    "unknown_line": st.booleans(),
    "report_unknown": st.booleans(),
})


def _model(events):
    live = {"PO-1": True, "PO-2": True}
    out = {}
    for e in sorted(events, key=lambda e: (e["ts"], e["id"])):
        if e["kind"] == "STSMSG":
            found = not e["report_unknown"] and live[e["order"]]
            out[e["id"]] = "status_applied" if found else "status_ignored"
            continue
        if not live[e["order"]]:
            out[e["id"]] = "ORDER_NOT_FOUND"
            continue
        if e["kind"] == "DESADV":
            out[e["id"]] = "despatched"
            continue
        status = e["status"]
        if status == "Pending":
            out[e["id"]] = "UNKNOWN_RESPONSE_STATUS"
        elif status in ("Accepted", "Rejected"):
            out[e["id"]] = status.lower()
        elif e["unknown_line"]:
            out[e["id"]] = "LINE_NOT_FOUND"
        else:
            out[e["id"]] = "changed"
            live[e["order"]] = False
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(specs=st.lists(event_spec, min_size=1, max_size=6), minutes=st.permutations(list(range(10))))
def test_run_equals_sequential_model(spark, specs, minutes):
    events, docs = [], {}
    for i, spec in enumerate(specs):
        eid = f"e{i}"
        ts = f"2024-01-02T10:{minutes[i]:02d}:00Z"
        spec = dict(spec, id=eid, ts=ts)
        specs[i] = spec
        events.append(b.event(eid, doc_type=spec["kind"], ts=ts))
        if spec["kind"] == "STSMSG":
            msg = "out-unknown" if spec["report_unknown"] else f"out-{spec['order'][-1]}"
            docs[eid] = b.stsmsg(msg)
        elif spec["kind"] == "DESADV":
            docs[eid] = b.desadv(eid, origin=spec["order"])
        else:
            lines = [b.line_item(gtin=g) for g in GTINS[spec["order"]]]
            if spec["unknown_line"]:
                lines.append(b.line_item(gtin="0000000009999"))
            docs[eid] = b.ordrsp(eid, status=spec["status"], lines=lines, origin=spec["order"])
    links = [("out-1", "PO-1-ID", "tp_StoreRequests", "PO-1", datetime(2024, 1, 1), None),
             ("out-2", "PO-2-ID", "tp_StoreRequests", "PO-2", datetime(2024, 1, 1), None)]
    orders = [("PO-1-ID", "PO-1", datetime(2024, 1, 1), 5), ("PO-2-ID", "PO-2", datetime(2024, 1, 1), 5)]
    lines = [b.order_line(line_id="L1", gtin=GTINS["PO-1"][0]),
             b.order_line(line_id="L2", gtin=GTINS["PO-1"][1], line_no=2),
             b.order_line(line_id="L3", order_id="PO-2-ID", gtin=GTINS["PO-2"][0])]
    run = InboxRun(b.tables(spark, b.inbox_rows(events, docs), links=links, orders=orders, lines=lines))
    got = {r.event_id: r.outcome for r in run.outcome_table().collect()}
    run.release()
    assert got == _model(specs)
