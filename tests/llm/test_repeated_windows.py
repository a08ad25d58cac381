"""Removal of repeated word windows against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from edi_spark.llm import repeated_windows as r
from edi_spark.llm.word_windows import window_hashes, word_hashes


def _plain(texts, length):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts}
    count = Counter(tuple(w[a : a + length]) for w in words.values() for a in range(len(w) - length + 1))
    out = {}
    for i, w in words.items():
        gone = {a + k for a in range(len(w) - length + 1) if count[tuple(w[a : a + length])] > 1 for k in range(length)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("length", [35, 5, 1])
def test_equals_plain_counting(spark, odd_texts, odd_docs, length):
    got = r.remove_repeated_windows(odd_docs, length=length)
    assert set(got.columns) == {*odd_docs.columns, "n_words", "n_removed"}
    assert {x.doc_id: (x.n_words, x.n_removed, x.kept) for x in got.collect()} == _plain(odd_texts, length)


def test_small_flushes_and_many_copies(spark, monkeypatch):
    monkeypatch.setattr(r, "FLUSH_BYTES", 2_000)
    rng = random.Random(3)
    base = [" ".join(rng.choices("abcdefgh", k=90)) for _ in range(4)]
    texts = [(i, " ".join([*rng.choices("klmnop", k=20), *rng.choice(base).split()[rng.randrange(40) :], *rng.choices("klmnop", k=20)])) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(7)
    got = {x.doc_id: (x.n_words, x.n_removed, x.kept) for x in r.remove_repeated_windows(docs, length=12).collect()}
    assert got == _plain(texts, 12)


def test_no_rows_and_no_ids(spark, no_docs):
    assert r.remove_repeated_windows(no_docs).count() == 0
    text = "a b c " * 30
    docs = spark.createDataFrame([(None, text), (None, text), (2**60 + 1, "x y")], "doc_id long, text string")
    assert sorted(x.n_removed for x in r.remove_repeated_windows(docs).collect()) == [0, 0, 0]


def test_hashes_depend_on_the_words_alone():
    texts = [b"one two  three", b"", b" two three\x0bfour ", ("é " * 400_000).encode(), b"x" * 2_000_000 + b" two three"]
    words, counts = word_hashes(texts)
    assert counts.tolist() == [3, 0, 3, 400_000, 3]
    assert words[1] == words[3] and words[2] == words[4] and len({*words[:6].tolist()}) == 4
    pairs = window_hashes(words, 2)
    assert pairs[1] == pairs[3] == pairs[-1] and pairs[0] != pairs[1]
