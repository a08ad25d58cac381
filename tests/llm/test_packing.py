"""Packed pieces against the tokenizer library, as an exact round trip."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from edi_spark.llm.packing import pack_documents
from edi_spark.llm.queries import word_tokenizer


def test_pieces_give_back_every_text(odd_docs, odd_texts, no_docs):
    pieces = pack_documents(odd_docs, word_tokenizer(), length=512).collect()
    tokenizer = Tokenizer.from_file(word_tokenizer())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for i, text in odd_texts:
        ids = b"".join(bytes(p["token_ids"]) for p in sorted(by_doc[i], key=lambda p: p["start"]))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for some in by_sequence.values():
        at = 0
        for p in sorted(some, key=lambda p: p["offset"]):
            assert p["offset"] == at and p["length"] * 4 == len(p["token_ids"])
            at += p["length"]
        assert at == 512 or (at < 512 and at.bit_count() == 1)  # nothing to pad
    assert pack_documents(no_docs, word_tokenizer()).count() == 0
