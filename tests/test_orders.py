"""Orders as a whole: sending, receiving, matching by other keys, and reports. All documents are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timezone
from decimal import Decimal as D
from xml.etree import ElementTree as ET

from pyspark.sql import functions as F

from edi_spark.operators import chains, documents, matching, prices, recovery
from edi_spark.plans import jobs
from edi_spark.plans.process import InboxRun
from edi_spark.plans.state import StateStore
from tests import builders as b

OTHER = "0000000000456"


def _store(spark, tmp_path, t) -> StateStore:
    for name, df in t.overrides.items():
        df.write.parquet(str(tmp_path / "base" / f"{name}.parquet"))
    return StateStore(spark, str(tmp_path / "state"), base=str(tmp_path / "base"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_changed_order_is_sent_again_once(spark, tmp_path):
    lines = [b.order_line(), b.order_line("L2", gtin="x\x01<&", line_no=None, price=None), b.order_line("L3", order_id="PO-2-ID", unit_id="U0")]
    placed = [("PO-1-ID", "PO-1", datetime(2024, 1, 1), 5), ("PO-2-ID", "PO-2", datetime(2024, 1, 1), 5), ("PO-3-ID", "PO-3", datetime(2024, 1, 1), 1)]
    t = b.tables(spark, b.inbox_rows([b.event("e1")], {"e1": b.ordrsp("e1")}), lines=lines, orders=placed,
                 suppliers=[("PO-1-ID", "0000000000017"), ("PO-2-ID", "0000000000017")])
    store = _store(spark, tmp_path, t)
    jobs.process_batch(store, None)  # the change cuts the order's link
    waiting = {r.order_id: r for r in jobs.export_batch(store).collect()}
    assert {k: (r.n_lines, r.ready) for k, r in waiting.items()} == {"PO-1-ID": (2, True), "PO-2-ID": (1, False)}
    root = ET.fromstring(waiting["PO-1-ID"].document_xml)
    assert root.get("id") == waiting["PO-1-ID"].msg_id and root.findtext("interchangeHeader/documentType") == "ORDERS"
    assert root.find("order").attrib == {"number": "PO-1", "date": "2024-01-01"}
    items = [{e.tag: e.text for e in item} for item in root.iter("lineItem")]
    assert items == [{"gtin": b.GTIN, "description": "Milk", "orderedQuantity": "10.000000", "netPrice": "55.000000"},
                     {"gtin": "x<&", "description": "Milk", "orderedQuantity": "12.000000"}]
    assert waiting["PO-2-ID"].document_xml is None
    assert {r.order_id for r in jobs.export_batch(store).collect()} == {"PO-2-ID"}
    assert store.log("outgoing_messages").count() == 1
    assert [r.msg_id for r in store.read("sent_messages").where("doc_id = 'PO-1-ID'").collect()] == [waiting["PO-1-ID"].msg_id]


def test_receipt_lines_keep_items_without_a_match(spark, tmp_path):
    items = [b.despatch_item(), b.despatch_item(OTHER, "1,5"), "<lineItem/>"]
    t = b.tables(spark, b.inbox_rows([b.event("e1", doc_type="DESADV")], {"e1": b.desadv("e1", lines=items)}))
    store = _store(spark, tmp_path, t)
    assert jobs.process_batch(store, 1) and not jobs.process_batch(store, 1)
    receipt = store.log("receipts").first().receipt_id
    assert sorted(map(tuple, store.log("receipt_lines").collect()), key=lambda r: r[2]) == [
        (receipt, "e1", 1, "PO-1-ID", b.GTIN, D("9.000000"), "PA", "L1"), (receipt, "e1", 2, "PO-1-ID", OTHER, None, "PA", None),
        (receipt, "e1", 3, "PO-1-ID", None, None, None, None)]


def test_blocked_lines_are_found_in_the_catalogue(spark):
    lines = [b.order_line(), b.order_line("L2", gtin="own-2", product_id="P2", line_no=2), b.order_line("L3", gtin="own-3", product_id="P2", line_no=3),
             b.order_line("L4", gtin="own-4", product_id="P3")]
    response = b.ordrsp("e1", lines=[b.line_item(gtin=g) for g in (b.GTIN, f" {OTHER} ", "777", "")])
    whole = b.ordrsp("e2", lines=[b.line_item(gtin=OTHER)])
    products = [("P1", "Milk", b.GTIN), ("P2", "Bread", OTHER), ("P3", "Salt", ""), ("P4", "Tea", "777")]
    run = InboxRun(b.tables(spark, b.inbox_rows([b.event("e1"), b.event("e2")], {"e1": response, "e2": whole}), lines=lines, products=products))
    found = recovery.lines_by_catalogue(run.unmatched_lines.join(run.changed_events, "event_id"), run.t.order_lines, run.t.products)
    assert _rows(found) == [
        ("e1", 2, "PO-1-ID", f" {OTHER} ", "L3", "P2", False), ("e1", 3, "PO-1-ID", "777", None, None, False),
        ("e1", 4, "PO-1-ID", "", None, None, False), ("e2", 1, "PO-1-ID", OTHER, "L3", "P2", True)]


def test_unmatched_documents_find_their_order_by_products(spark):
    docs = spark.createDataFrame([
        ("wrong-date", "ORDER_NOT_FOUND", " po-1 ", "2020-01-01", "S1"), ("two", "AMBIGUOUS_ORDER", "PO-1", "2024-01-01", None),
        ("other-supplier", "ORDER_NOT_FOUND", "PO-1", None, "S9"), ("no-products", "ORDER_NOT_FOUND", "PO-1", None, "S1"), ("blank", "ORDER_NOT_FOUND", " ", None, None),
    ], "event_id string, code string, origin_number string, origin_date string, sender string")
    gtins = spark.createDataFrame([("wrong-date", b.GTIN), ("wrong-date", OTHER), ("two", "none"), ("two", None)], "event_id string, gtin string")
    links = [(f"m{i}", f"O{i}", "tp_StoreRequests", "PO-1", datetime(2024, 1, day), None) for i, day in enumerate((1, 1, 2))]
    t = b.tables(spark, [], links=links, lines=[b.order_line("L1", "O1"), b.order_line("L2", "O2"), b.order_line("L3", "O2", gtin="x", product_id="P2")],
                 suppliers=[("O0", "s1"), ("O1", "S1 "), ("O2", None)])
    got = recovery.orders_by_products(docs, gtins, matching.live_order_links(t.sent_messages), t.order_suppliers, t.order_lines, t.products)
    assert {r.event_id: (r.n_candidates, r.order_id) for r in got.collect()} == {
        "wrong-date": (2, "O2"), "two": (0, None), "other-supplier": (1, "O2"), "no-products": (3, None), "blank": (0, None)}


def test_shortfalls_go_to_the_cheapest_other_supplier(spark):
    day = datetime(2025, 1, 1)

    def past(i, gln, price, product="P1", when=day, volume="5"):
        return (f"p{i}", "o", product, "U", when, gln, D(1), D(1), D(volume), D(price) if price else None)

    missing = spark.createDataFrame([("O1", "L1", "P1", D(3)), ("O2", "L2", "P1", D(3)), ("O3", "L3", "P9", D(3))],
                                    "order_id string, line_id string, product_id string, missing_volume decimal(38,6)")
    t = b.tables(spark, [], suppliers=[("O1", " A"), ("O2", None)], past=[
        past(1, "A", "1"), past(2, "B", "2"), past(3, "B ", "7", when=datetime(2024, 1, 1)), past(4, "C", "2", when=datetime(2025, 2, 1)),
        past(5, " ", "0.5"), past(6, "D", "0.5", volume="0"), past(7, "E", None)])
    got = {r.line_id: (r.n_suppliers, r.partner_gln, r.price) for r in prices.source_shortfalls(missing, t.order_suppliers, t.past_lines).collect()}
    assert got == {"L1": (2, "C", D(2)), "L2": (3, "A", D(1)), "L3": (0, None, None)}


def test_missing_volume_of_cut_and_rejected_orders(spark):
    events = [b.event("e1"), b.event("e2", ts="2024-01-02T10:00:00Z")]
    lines = [b.order_line(), b.order_line("L2", "PO-2-ID")]
    links = [(f"m{i}", f"PO-{i}-ID", "tp_StoreRequests", f"PO-{i}", datetime(2024, 1, 1), None) for i in (1, 2)]
    run = InboxRun(b.tables(spark, b.inbox_rows(events, {"e1": b.ordrsp("e1"), "e2": b.ordrsp("e2", status="Rejected", origin="PO-2")}), lines=lines, links=links))
    assert _rows(prices.missing_volumes(run.t.order_lines, run.order_lines_changes, run.outcomes)) == [
        ("PO-1-ID", "L1", "P1", D("20.000000")), ("PO-2-ID", "L2", "P1", D("120.000000"))]


def test_price_versions_equal_a_walk_through_time(spark):
    rng = random.Random(4)
    quotes = [(f"e{i}", rng.choice(["S1", " S1 ", "S2", None]), rng.choice(["1", "2", " "]), rng.choice([None, 5, 5, 6]), rng.randrange(20)) for i in range(150)]
    heads = spark.createDataFrame([(e, s) for e, s, *_ in quotes], "event_id string, sender string")
    lines = spark.createDataFrame([(e, g, n + 1, None if p is None else D(p + n)) for e, _, g, p, _ in quotes for n in range(2)],
                                  "event_id string, gtin string, line_pos int, net_price decimal(18,6)")
    at = [datetime(2024, 1, 1 + d, tzinfo=timezone.utc) for d in range(20)]
    times = spark.createDataFrame([(e, at[d]) for e, *_, d in quotes], "event_id string, event_ts timestamp")
    expected: dict = {}
    for e, s, g, p, d in sorted(quotes, key=lambda q: (q[4], q[0])):
        if s and g.strip() and p is not None:
            versions = expected.setdefault((s.strip(), g), [])
            if versions and versions[-1][0] == p + 1:
                versions[-1][2] += 1
            else:
                versions.append([p + 1, d, 1])
    got: dict = {}
    for r in prices.supplier_price_history(heads, lines, times).orderBy("version").selectExpr("*", "day(valid_from) - 1 as d", "day(valid_to) - 1 as until").collect():
        got.setdefault((r.sender, r.gtin), []).append([int(r.net_price), r.d, r.n_quotes])
        following = expected[r.sender, r.gtin][r.version :]
        assert r.until == (following[0][1] if following else None)
    assert got == expected


def test_cursor_steps_equal_a_walk(spark):
    rng = random.Random(1)
    hops = {("long", f"{i}", f"{i + 1}") for i in range(1000)}
    hops |= {("net", str(rng.randrange(40)), str(rng.randrange(40))) for _ in range(60)} | {("loop", "a", "b"), ("loop", "b", "a")}
    starts = [("long", "3"), ("net", "0"), ("loop", "a"), ("empty", "")]
    expected = {}
    for box, place in starts:
        edge, n = {place}, 0
        while edge:
            expected |= {(box, p): n for p in edge}
            edge, n = {c for x, a, c in hops if x == box and a in edge and (box, c) not in expected}, n + 1
    got = chains.cursor_steps(spark.createDataFrame(starts, "box_key string, place string"),
                              spark.createDataFrame(list(hops), "box_key string, place string, next string"))
    assert {(r.box_key, r.place): r.hops for r in got.collect()} == expected
