"""Archives as a round trip. The pages are made up for the test."""

from __future__ import annotations

import gzip
import os

from edi_spark.llm.warc import read_warc, write_warc


def test_pages_come_back(spark, tmp_path):
    pages = [(i, f"http://a.example/{i}", f"<p>{i % 7}</p>" * 50) for i in range(60)]
    pages += [(70, None, None), (71, "http://a.example/\r\nX: y", ""), (72, "http://b.example/", "é" * 100_000), (None, "http://c.example/", "lost")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)
    for name in ("one", "two"):
        write_warc(table, str(tmp_path / name), shards=4, file_bytes=2000)
    payloads = {i: (html or "").encode() for i, _, html in pages if i is not None}
    first: dict[bytes, int] = {}
    for i in sorted(payloads):
        first.setdefault(payloads[i], i)
    rows = read_warc(spark, str(tmp_path / "one")).collect()
    assert sorted(r["page_id"] for r in rows) == sorted(payloads)
    for r in rows:
        data = payloads[r["page_id"]]
        origin = first[data]
        assert r["payload_bytes"] == len(data)
        assert (r["record_type"], r["refers_to"]) == (("response", None) if origin == r["page_id"] else ("revisit", origin))
        assert r["payload"] is None if r["refers_to"] is not None else bytes(r["payload"]) == data
    files = [n for n in sorted(os.listdir(tmp_path / "one")) if n.endswith(".gz")]
    assert len(files) > 4
    for name in files:  # the same pages give the same bytes, which any gzip reader takes
        data = (tmp_path / "one" / name).read_bytes()
        assert data == (tmp_path / "two" / name).read_bytes() and gzip.decompress(data).startswith(b"WARC/1.1")
    write_warc(table.limit(0), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).count() == 0
