"""Column helpers: strict JSON, instants, decimals, GS1 check digits, XML roots."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from edi_spark.functions import gs1, numbers, times, xml
from edi_spark.functions.json import json_payload_reason


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r.x for r in df.select(fn(F.col("c")).alias("x")).collect()]


def test_json_reason_is_strict(spark):
    cases = {
        '{"x": 1}': None, ' {"x": 1}\n': None, "[1]": "not_object", '"s"': "not_object", "  ": "empty",
        '{"x": 1} junk': "malformed", '{"x": 1}]': "malformed", '{"x": 1},': "malformed", '{"x": 1},0]': "malformed",
        "{'x': 1}": "malformed", '{"x": 01}': "malformed", '{"x": NaN}': "malformed", '{"x": 1,}': "malformed",
        '{"x": "a\nb"}': "malformed", '{/*c*/"x": 1}': "malformed", '{"x":': "malformed",
    }
    got = _one_col(spark, list(cases), json_payload_reason)
    assert dict(zip(cases, got)) == cases


def test_instants_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        vals = ["2026-05-29T11:29:09.539Z", "2026-03-02T01:11:12+03:00", "2026-03-02T01:11:12",
                "2026-03-02T01:11:12.123456789Z", "31.02.2026 25:61", "", None, "2026-02-31T01:00:00Z"]
        df = spark.createDataFrame([(v,) for v in vals], "c string")
        got = [r.x for r in df.select(F.unix_micros(times.parse_instant(F.col("c"))).alias("x")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == 1780054149539000
    assert got[1] == got[2] - 3 * 3600 * 1_000_000
    assert got[3] % 1_000_000 == 123456
    assert got[4:] == [None, None, None, None]


def test_read_decimal(spark):
    vals = ["10.00", " 5 ", "1,5", "abc", "", None, "1.2345675", "-.5", "5.", "1e5", "9999999999999"]
    got = _one_col(spark, vals, numbers.read_decimal)
    assert got == [Decimal("10"), Decimal("5"), None, None, None, None, Decimal("1.234568"), Decimal("-0.5"),
                   Decimal("5"), None, None]
    bad = _one_col(spark, vals, numbers.is_unreadable)
    assert bad == [False, False, True, True, False, False, False, False, False, True, True]


def test_fmt2_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal("12.345"),), (Decimal("0.005"),), (Decimal("-1.5"),)], "c decimal(18,6)")
    assert [r.x for r in df.select(numbers.fmt2(F.col("c")).alias("x")).collect()] == ["12.35", "0.01", "-1.50"]


def test_gs1_reasons(spark):
    vals = ["4600300002306", "4600300002307", "96385074", " 4600300002306 ", "12a", "", None, "123", "00012345600012"]
    got = _one_col(spark, vals, lambda c: gs1.barcode_reason(c, (8, 12, 13, 14)))
    assert got == [None, "bad_check_digit", None, None, "not_digits", "empty", "empty", "bad_length", None]


def test_root_names(spark):
    vals = ['<?xml version="1.0"?><!-- c --><eDIMessage id="1"/>', "﻿<statusReport/>", "hello", None,
            "<!DOCTYPE x><ediMessage/>"]
    assert _one_col(spark, vals, xml.root_name) == ["eDIMessage", "statusReport", None, None, "ediMessage"]


def test_well_formed_documents(spark):
    from edi_spark.operators import documents

    # Made-up documents: good ones, one cut off, one with text after the root, one that is not XML.
    texts = ["<statusReport><reportItem/></statusReport>", '<?xml version="1.0"?><eDIMessage id="1"/>\n<!-- end -->\n',
             "<eDIMessage><broken></eDIMessage>", "<eDIMessage/> trailing words", "not xml"]
    df = spark.createDataFrame([(t,) for t in texts], "document_xml string")
    got = [r.well_formed for r in documents.parse_documents(df).collect()]
    assert got == [True, True, False, False, False]


def _python_reason(text):
    import json

    if text is None or text.strip(" \t\n\r") == "":
        return "empty"
    try:
        value = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "malformed"
    return None if isinstance(value, dict) else "not_object"


def test_json_reason_matches_a_strict_parser(spark):
    import json

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    scalars = st.one_of(st.none(), st.booleans(), st.integers(-1000, 1000), st.text(max_size=5))
    values = st.recursive(scalars, lambda c: st.one_of(st.lists(c, max_size=3),
                                                       st.dictionaries(st.text(max_size=3), c, max_size=3)),
                          max_leaves=6)
    texts = st.builds(
        lambda v, cut, tail: (json.dumps(v)[:cut] if cut is not None else json.dumps(v)) + tail,
        values, st.one_of(st.none(), st.integers(0, 8)), st.sampled_from(["", " ", "\n", "]", ",0]", "}", " x", ",{}"]),
    )

    @settings(max_examples=1, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(batch=st.lists(texts, min_size=200, max_size=200))
    def check(batch):
        got = _one_col(spark, batch, json_payload_reason)
        assert got == [_python_reason(t) for t in batch]

    check()
