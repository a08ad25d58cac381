"""XML export and key-path inventory of event JSON, against independent versions."""

from __future__ import annotations

import json
import os
import xml.etree.ElementTree as ET

from edi_spark import queries
from edi_spark.operators import ingest, payloads
from edi_spark.sources.tables import load_tables


class _Pairs(list):
    """A JSON object as its (key, value) pairs, in text order."""


def _expected_tree(value):
    """JSON object as (tag, text, children) triples, in member order."""
    out = []
    for k, v in value:
        items = v if isinstance(v, list) and not isinstance(v, _Pairs) else [v]
        for item in items:
            if isinstance(item, _Pairs):
                out.append((k, None, _expected_tree(item)))
            elif item is None:
                out.append((k, None, []))
            elif item is True or item is False:
                out.append((k, "true" if item else "false", []))
            else:
                out.append((k, str(item), []))
    return out


def _tree(el):
    return [(c.tag, c.text if len(c) == 0 else None, _tree(c)) for c in el]


def test_json_to_xml_round_trip(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = {r.event_id: r.xml for r in queries.json_to_xml(spark, folder).collect()}
    src = {r.event_id: r.event_json for r in load_tables(spark, folder).inbox.collect()}
    assert set(got) == set(src)
    checked = 0
    for eid, text in src.items():
        try:
            value = json.loads(text, object_pairs_hook=_Pairs, parse_float=str, parse_int=str)
        except ValueError:
            assert got[eid] is None
            continue
        root = ET.fromstring(got[eid])
        assert root.tag == "root"
        assert _tree(root) == _expected_tree(value)
        checked += 1
    assert checked > 0


def test_json_to_xml_escapes_and_orders(spark):
    df = spark.createDataFrame([("a", '{"z": "x&<y>", "a": [1, 2.50], "e": [], "n": null, "t": true, "o": {"k": "Привет"}}'),
                                ("b", "[1]"), ("c", '{"x": 1} tail')], "event_id string, event_json string")
    got = {r.event_id: r.xml for r in payloads.json_to_xml(df).collect()}
    assert got["a"] == "<root><z>x&amp;&lt;y&gt;</z><a>1</a><a>2.50</a><n></n><t>true</t><o><k>Привет</k></o></root>"
    assert got["b"] is None and got["c"] is None


def test_deep_values_export(spark):
    deep = '{"a": %s[1, [2], {"b\\u0041": []}]%s, "c": %s3%s}' % ("[" * 3000, "]" * 3000, '{"k": ' * 3000, "}" * 3000)
    df = spark.createDataFrame([("e", deep)], "event_id string, event_json string")
    xml = payloads.json_to_xml(df).first().xml
    assert xml.count("<a>") == xml.count("</a>") == 3000 + 4 and xml.count("<k>") == 3000 and "<a>1</a><a><a>2</a></a><a></a>" in xml
    assert {r.path for r in payloads.payload_key_inventory(df).collect()} == {"a[]", "a[].bA[]", "c", *("c" + ".k" * n for n in range(1, 3001))}


def _paths(value, prefix=""):
    found = set()
    if isinstance(value, dict):
        for k, v in value.items():
            p = f"{prefix}.{k}" if prefix else k
            if isinstance(v, list):
                p += "[]"
                found.add(p)
                stack = list(v)
                while stack:
                    item = stack.pop()
                    if isinstance(item, list):
                        stack.extend(item)
                    else:
                        found |= _paths(item, p)
            else:
                found.add(p)
                found |= _paths(v, p)
    return found


def test_payload_key_inventory_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    t = load_tables(spark, folder)
    rows = [(r.event_id, r.event_json) for r in t.inbox.collect()]
    rows += [(r.event_id, r.event_json) for r in ingest.shred_events(t.responses).collect()]
    carriers = {}
    for eid, text in rows:
        try:
            value = json.loads(text)
        except ValueError:
            continue
        for p in _paths(value):
            carriers.setdefault(p, set()).add(eid)
    expected = {p: len(ids) for p, ids in carriers.items()}
    got = {r.path: r.events for r in queries.payload_key_inventory(spark, folder).collect()}
    assert got == expected
