"""Unusual but valid input is kept, and no single value stops a run. All payloads are made up for the tests."""

from __future__ import annotations

import json
import time
from decimal import Decimal

from pyspark.sql import functions as F

from edi_spark.functions import times
from edi_spark.functions.json import json_payload_reason
from edi_spark.operators import analytics, documents, ingest, payloads
from edi_spark.plans.process import InboxRun
from tests import builders as b


def _outcomes(run) -> dict:
    return {r.event_id: r.outcome for r in run.outcome_table().collect()}


def test_large_values_and_repeated_names_are_valid_json(spark):
    texts = ['{"a": 1, "a": 2}', json.dumps({"a": "x" * 21_000_000}), '{"a": 1} {"b": 2}', '{"a": 1}\n', '{"a": 0],0}', "{..},0]"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, c string")
    got = {r.i: r.x for r in df.select("i", json_payload_reason(F.col("c")).alias("x")).collect()}
    assert got == {0: None, 1: None, 2: "malformed", 3: None, 4: "malformed", 5: "malformed"}


def test_one_odd_event_costs_no_other(spark):
    good = json.dumps(b.event("e1"))
    page = '{"Events": [%s, {"EventId": "e2", "x": 1, "x": 2}, {"EventId": 5}, {"EventId": ""}, 7, null], "LastEventId": "e2"}' % good
    texts = '{"Events": [%s, "{\\"EventId\\": \\"e3\\"}"], "LastEventId": 9}' % good
    rows = [b.page_response("p1", None, None, body=page), b.page_response("p2", None, None, body=texts, fetched="2024-01-02 11:00:00")]
    responses = b.responses_df(spark, rows + rows[:1])
    found = sorted((r.response_id, r.event_id) for r in ingest.shred_events(responses).collect())
    assert found == [("p1", "e1"), ("p1", "e2"), ("p2", "e1")]
    boxes = b.tables(spark, [b.inbox_rows([b.event("e0")])[0]]).boxes
    assert ingest.advance_cursors(boxes, responses).first().last_event_id == "e2"  # a number moves no cursor


def test_long_numbers_and_deep_values_cost_no_event(spark):
    deep = "[" * 1100 + "]" * 1100
    page = '{"LastEventId": "e3", "Events": [%s, {"EventId": "e2", "x": %s, "y": "a,]\\"["}, {"EventId": "e3", "n": %s}, "{}", []]}' % (
        json.dumps(b.event("e1")), deep, "7" * 1100)
    rows = [b.page_response("p1", None, None, body=page), b.page_response("p2", None, None, body='{"Events": [{"EventId": "e4", "n": %s}]}' % ("7" * 1100)),
            b.page_response("p3", None, None, body='{"Events": %s7}' % deep)]
    responses = b.responses_df(spark, rows)
    assert {r.response_id: r.reason for r in ingest.quarantine_payloads(responses).collect()} == {"p1": None, "p2": None, "p3": "malformed"}
    found = {r.event_id: (r.position, r.event_json) for r in ingest.shred_events(responses).collect()}
    assert {k: v[0] for k, v in found.items()} == {"e1": 0, "e2": 1, "e3": 2, "e4": 0}
    assert found["e2"][1] == '{"EventId": "e2", "x": %s, "y": "a,]\\"["}' % deep


def test_reading_a_page_takes_time_in_proportion_to_its_events(spark):
    def seconds(n: int) -> float:
        page = b.responses_df(spark, [b.page_response("p1", [b.event(f"e{i}") for i in range(n)], "e1")]).persist()
        page.count()
        times = []
        for _ in range(3):
            start = time.perf_counter()
            assert ingest.shred_events(page).count() == n
            times.append(time.perf_counter() - start)
        return min(times)

    seconds(100)
    assert seconds(20_000) < 20 * seconds(5_000)
    plan = ingest.shred_events(b.responses_df(spark, []))._jdf.queryExecution().optimizedPlan().toString()
    after = plan[: plan.index("Generate")]  # the steps that follow the explode are printed before it
    assert "from_json" not in after and "body" not in after


def test_bodies_by_kind(spark):
    def body(value: str) -> str:
        return '{"Data": {"BoxId": "box-1", "MessageId": "m", "MessageBody": %s}}' % value

    cases = {"5": "no_body", "null": "no_body", "{}": "no_body", '"PGEvPg=="': None, '"PGEvPg==\\n"': "bad_base64", '"PGE"': "bad_base64",
             json.dumps("{" * 2000): "bad_base64", json.dumps("[" * 20): "bad_base64", json.dumps({"a": "x" * 2000}): "no_body",
             json.dumps(["x" * 2000]): "no_body", "[1]": "no_body", "true": "no_body", '"true"': "not_utf8", '"1234"': "not_utf8", "1" * 1200: "no_body",
             json.dumps("A" * 21_000_000): None}
    rows = [(str(i), "body", "box-1", "m", "/", "2024-01-02 10:00:00", 1, 200, None, body(v)) for i, v in enumerate(cases)]
    got = {int(r.response_id): r.bad_reason for r in ingest.decode_bodies(b.responses_df(spark, rows)).select("response_id", "bad_reason").collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_an_overflowing_line_fails_its_event_alone(spark):
    huge = b.ordrsp("e1", lines=[b.line_item(confirmed="999999999999")])
    run = InboxRun(b.tables(spark, b.inbox_rows([b.event("e1"), b.event("e2")], {"e1": huge, "e2": b.ordrsp("e2")})))
    assert _outcomes(run) == {"e1": "BAD_LINE", "e2": "changed"}


def test_vat_report_takes_any_readable_number(spark):
    row = ("e1", 1, Decimal("900000000000"), Decimal("2000"), Decimal("1"))
    lines = spark.createDataFrame([row], "event_id string, line_pos int, net_amount decimal(18,6), vat_rate decimal(18,6), vat_amount decimal(18,6)")
    assert [r.expected_vat for r in analytics.vat_consistency_check(lines).collect()] == [None]


def test_half_a_character_exports(spark):
    df = spark.createDataFrame([("e1", '{"a": "x\\ud83d"}')], "event_id string, event_json string")
    assert payloads.json_to_xml(df).first().xml == "<root><a>x�</a></root>"


def test_offsets_without_minutes_or_colon(spark):
    texts = ["2026-03-01T10:00:00+03", "2026-03-01T10:00:00+0300", "2026-03-01T10:00:00.5-01", "2026-03-01T10:00:00Z\n"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, c string")
    got = [r.x for r in df.select(F.unix_millis(times.parse_instant(F.col("c"))).alias("x")).orderBy("i").collect()]
    seven = 1772348400000
    assert got == [seven, seven, seven + 4 * 3600_000 + 500, None]


def test_a_document_has_one_root(spark):
    sound = b.ordrsp("e1")
    docs = {"e1": sound, "e2": sound + sound, "e3": sound + "text<!-- a --> > ", "e4": sound + "\n<!-- > --><?p q?>", "e5": sound + "<!-- a --> b <!-- c -->",
            "e6": sound.replace("<sender>", "<!-- </eDIMessage> --><sender>"), "e7": sound.replace("0000000000017", "<![CDATA[</eDIMessage>]]>"),
            "e8": sound + "</eDIMessage>", "e9": sound + "<![CDATA[ ]]>", "f1": "<eDIMessage><eDIMessage/><a b='>'/></eDIMessage >",
            "f2": "<eDIMessage a='>'/>"}
    t = b.tables(spark, b.inbox_rows([b.event(e) for e in docs], docs))
    parsed = documents.parse_documents(documents.add_event_meta(t.inbox))
    assert {r.event_id: r.well_formed for r in parsed.select("event_id", "well_formed").collect()} == {
        "e1": True, "e2": False, "e3": False, "e4": True, "e5": False,
        "e6": True, "e7": True, "e8": False, "e9": False, "f1": True, "f2": True,
    }


def test_an_empty_quantity_is_an_empty_text(spark):
    items = [b.line_item().replace("</lineItem>", x + "</lineItem>") for x in ("", "<onePlaceQuantity/>", '<onePlaceQuantity unitOfMeasure="PA"></onePlaceQuantity>', "<onePlaceQuantity>5</onePlaceQuantity>")]
    run = InboxRun(b.tables(spark, b.inbox_rows([b.event("e1")], {"e1": b.ordrsp("e1", lines=items)})))
    got = {r.line_pos: (r.one_place_quantity, r.one_place_quantity_unit, r.bad_number) for r in run.ordrsp_lines.collect()}
    assert got == {1: (None, None, False), 2: ("", None, False), 3: ("", "PA", False), 4: ("5", None, False)}
