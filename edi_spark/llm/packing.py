"""Packing of tokenised documents into training sequences of bounded length.

Each partition packs its own documents in one pass and bounded memory. It keeps a fixed
number of open sequences. A document goes whole into the open sequence that it fills best.
If it fits in none, its first part fills up the fullest one, which is emitted, and the rest
is placed again. At the end the leftovers are merged: joined end to end, cut at the
sequence length, and the last rest is cut at powers of two, so that it needs no padding.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from struct import pack as pack_ids

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edi_spark.llm.text_batches import freeing, limit_batches

#: Sequences that a partition keeps open.
OPEN_SEQUENCES = 64
#: Chunks of text whose ids a task keeps; the store starts anew when full.
CACHED_CHUNKS = 400_000
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
#: Latin letters, then punctuation: cut here as the tokenizer cuts them. All else goes to the tokenizer itself.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def _byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def encoder(vocabulary: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids, as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the JSON text of a word-level BPE tokenizer that drops white space.
    White space always parts its tokens, so the ids of a chunk between spaces are kept and
    used again. New chunks of plain letters are merged by ``tiktoken`` with the same ranks,
    which is several times faster than and equal to ``tokenizers``, which does the others.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    symbols, end = _byte_symbols(), "</w>"
    ranks = {}
    for token, rank in json.loads(vocabulary)["model"]["vocab"].items():
        word = token.removesuffix(end)
        if all(c in symbols for c in word) and not token.startswith("<|"):
            ranks[bytes(symbols[c] for c in word) + b"\xff" * token.endswith(end)] = rank
    merge = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
    known: dict[str, bytes] = {"": b""}

    def chunk_ids(chunk: str) -> bytes:
        if plain := _PLAIN.fullmatch(chunk):
            word, marks = plain.groups()
            ids = merge(word.lower().encode() + b"\xff")
            if marks:
                ids += merge(marks.encode() + b"\xff")
        else:
            ids = tokenizer.encode(chunk, add_special_tokens=False).ids
        return pack_ids(f"<{len(ids)}I", *ids)

    def encode(text: str) -> bytes:
        chunks = text.replace("\n", " ").split(" ")
        try:
            return b"".join([known[c] for c in chunks])
        except KeyError:
            if len(known) > CACHED_CHUNKS:
                known.clear()
                known[""] = b""
            for chunk in chunks:
                if chunk not in known:
                    known[chunk] = chunk_ids(chunk)
            return b"".join([known[c] for c in chunks])

    return encode


class Packer:
    """Packs documents (id, token bytes) in order; ``add`` and ``finish`` return closed sequences.

    A sequence is a list of pieces (doc_id, start, doc_tokens, token bytes).
    """

    def __init__(self, length: int, open_sequences: int = OPEN_SEQUENCES):
        self.length, self.most = length, open_sequences
        self.room: list[tuple[int, int]] = []  # free tokens and number of each open sequence, in order
        self.open: dict[int, list[tuple]] = {}
        self.count = 0

    def _place(self, number: int, room: int, piece: tuple) -> Iterator[list[tuple]]:
        self.open.setdefault(number, []).append(piece)
        room -= len(piece[3]) // 4
        if room:
            insort(self.room, (room, number))
        else:
            yield self.open.pop(number)

    def add(self, doc_id: int, ids: bytes) -> Iterator[list[tuple]]:
        total, start = len(ids) // 4, 0
        while start < total:
            size = min(total - start, self.length)
            best = bisect_left(self.room, (size, -1))
            if best < len(self.room) and size < self.length:
                room, number = self.room.pop(best)
            elif len(self.room) < self.most or size == self.length:
                self.count += 1
                room, number = self.length, self.count
            else:
                room, number = self.room.pop(0)  # the fullest: filled up, then emitted
                size = room
            yield from self._place(number, room, (doc_id, start, total, ids[4 * start : 4 * (start + size)]))
            start += size

    def finish(self) -> Iterator[list[tuple]]:
        rest = [piece for _, number in self.room for piece in self.open[number]]
        left, sequence = sum(len(p[3]) for p in rest) // 4, []
        room = size = self.length if left >= self.length else 1 << max(left.bit_length() - 1, 0)
        for doc_id, start, total, ids in rest:
            while ids:
                taken, ids = ids[: 4 * room], ids[4 * room :]
                sequence.append((doc_id, start, total, taken))
                start += len(taken) // 4
                room -= len(taken) // 4
                if not room:
                    yield sequence
                    left, sequence = left - size, []
                    room = size = self.length if left >= self.length else 1 << max(left.bit_length() - 1, 0)
        self.room, self.open = [], {}


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of documents in sequences: where each lies, and its token ids (unsigned 32-bit, little-endian).

    Every row gives at least one token, ``end_id``; a null text counts as empty. Rows that
    repeat an id are packed each. No sequence is longer than ``length``; a shorter one has a
    power of two as its length. Only the columns named above return.
    """
    limit_batches(docs.sparkSession)
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(_read_text(tokenizer_path))

    @freeing
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, packer = encoder(vocabulary.value), Packer(length)
        end = np.array([end_id], dtype="<u4").tobytes()
        number, rows, size = TaskContext.get().partitionId() << 40, [], 0

        def table() -> pd.DataFrame:
            return pd.DataFrame(rows, columns=[c.split()[0] for c in _PIECES.split(", ")])

        def closed() -> Iterator[list[tuple]]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                    yield from packer.add(None if pd.isna(doc_id) else doc_id, encode(text or "") + end)
            yield from packer.finish()

        for sequence in closed():
            offset = 0
            for doc_id, start, total, ids in sequence:
                rows.append((doc_id, start, len(ids) // 4, total, number, offset, ids))
                offset += len(ids) // 4
            number, size = number + 1, size + offset
            if size > 2_000_000:
                yield table()
                rows, size = [], 0
        yield table()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInPandas(pack, _PIECES)


def _read_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
