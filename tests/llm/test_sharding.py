"""Shards are nearly equal, whole and numbered without gaps, whatever the sizes and copies."""

from __future__ import annotations

import zlib
from collections import defaultdict

from edi_spark.llm.sharding import assign_shards


def test_shards_are_even_and_whole(spark, odd_docs, odd_texts, no_docs):
    # A third of the rows share one text.
    texts = [(i, "same text " * 20 if i % 3 == 0 else f"text {i} " * (i % 50)) for i in range(3000)]
    rows = assign_shards(spark.createDataFrame(texts, "doc_id long, text string"), 10).collect()
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert sorted(r["doc_id"] for r in rows) == list(range(3000))
    assert len(slots) == 10 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    odd = {r["doc_id"]: r for r in assign_shards(odd_docs, 3).collect()}
    for i, text in odd_texts:
        data = (text or "").encode()
        assert (odd[i]["size"], odd[i]["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
    assert assign_shards(no_docs, 3).count() == 0
