"""Benchmark passages against a search for every window."""

from __future__ import annotations

import re

import pytest

from edi_spark.llm import decontamination
from edi_spark.llm.decontamination import find_contamination


def _words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("broadcast_words", [decontamination.BROADCAST_WORDS, 0])
def test_hits_equal_brute_force(spark, odd_docs, odd_texts, no_docs, monkeypatch, broadcast_words):
    monkeypatch.setattr(decontamination, "BROADCAST_WORDS", broadcast_words)
    texts = dict(odd_texts)
    passage = texts[26]
    items = [(1, passage), (2, " ".join(passage.split()[5:16])), (3, "one"), (4, "Two"), (5, None), (6, "..."), (7, "the " * 12), (8, "the the"), (None, "one")]
    windows: dict[tuple, set[str]] = {}
    for i, text in items:
        words = _words(text)
        size = min(10, len(words))
        for s in range(len(words) - size + 1) if size and i else ():
            windows.setdefault(tuple(words[s : s + size]), set()).add(str(i))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in find_contamination(odd_docs, table).collect()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        words, hit, names = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for s in range(len(words) - size + 1):
                if some := windows.get(tuple(words[s : s + size])):
                    hit |= set(range(s, s + size))
                    names |= some
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["item_ids"]) == (len(words), len(hit), sorted(names))
    assert find_contamination(no_docs, table).count() == 0
    assert {r["n_hit"] for r in find_contamination(odd_docs, table.limit(0)).collect()} == {0}
