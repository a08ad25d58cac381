"""Removal of repeated passages against a search for every string in every earlier document."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from edi_spark.llm import repeats


def repeated_bytes(docs: list[tuple[int, bytes]], length: int) -> dict[int, np.ndarray]:
    first: dict[bytes, int] = {}
    for i, text in sorted(docs):
        for s in range(len(text) - length + 1):
            first.setdefault(text[s : s + length], i)
    out = {i: np.zeros(len(text), bool) for i, text in docs}
    for i, text in docs:
        for s in range(len(text) - length + 1):
            if first[text[s : s + length]] < i:
                out[i][s : s + length] = True
    return out


@pytest.mark.parametrize("seed", range(60))
def test_spans_equal_brute_force_without_spark(seed, monkeypatch):
    rng = random.Random(seed)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", rng.choice([300, 1 << 20]))
    letters = b"ab" if seed % 3 else "aé\0z".encode()
    parts = [bytes(rng.choice(letters) for _ in range(rng.randint(0, 300))) for _ in range(4)] + [b"ab" * 100, b"a" * 170, b""]
    docs = [
        (i * 3, b"".join(p[rng.randint(0, len(p) // 2) :][: rng.randint(0, 200)] for p in rng.choices(parts, k=rng.randint(1, 4))))
        for i in range(rng.randint(1, 14))
    ]
    rng.shuffle(docs)
    sent = pd.concat([repeats._sent([t for _, t in docs[k : k + 3]], np.array([i for i, _ in docs[k : k + 3]]), 4, 50) for k in range(0, len(docs), 3)])
    found, texts = {i: np.zeros(len(t), bool) for i, t in docs}, dict(docs)
    for _, rows in sent.groupby("shard"):
        whole, partly = repeats._sorted_out(rows)
        for i, start, end in whole.itertuples(index=False):
            found[i][start:end] = True
        if len(partly):
            cut = [texts[i][s : s + n] for i, s, n in zip(partly["doc_id"], partly["start"], partly["size"])]
            which, start = repeats.matched_strings(cut, partly["doc_id"].to_numpy(), partly["hash"].to_numpy(), 50)
            for i, s in zip(partly["doc_id"].to_numpy()[which], partly["start"].to_numpy()[which] + start):
                found[i][s : s + 50] = True
    expected = repeated_bytes(docs, 50)
    assert all((found[i] == expected[i]).all() for i in found)


def test_odd_rows(odd_docs, odd_texts, no_docs):
    out = {r["doc_id"]: r for r in repeats.remove_repeats(odd_docs).collect()}
    texts = [(i, (t or "").encode()) for i, t in odd_texts]
    for i, gone in repeated_bytes(texts, 50).items():
        data = dict(texts)[i]
        assert (out[i]["n_bytes"], out[i]["n_removed"]) == (len(data), gone.sum())
        assert out[i]["n_spans"] == (np.diff(np.append(False, gone).astype(int)) == 1).sum()
        assert bytes(out[i]["kept"]) == np.frombuffer(data, np.uint8)[~gone].tobytes()
    assert set(odd_docs.columns) <= set(out[10].asDict())
    assert repeats.remove_repeats(no_docs).count() == 0
