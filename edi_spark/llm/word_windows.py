"""Hashes of the words of many texts and of windows over them, computed as whole arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

#: Text bytes hashed at once.
PIECE = 1 << 19
#: Longer words are hashed one by one, as their bytes could be chosen to collide.
LONG_WORD = 64
_ODD = 0x9E3779B97F4A7C15
_SPACES = b" \t\n\r\x0b\x0c"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(count: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and of its inverse."""
    one = np.ones(1, np.uint64)
    return tuple(np.concatenate((one, np.full(count - 1, b, np.uint64).cumprod())) for b in (base, pow(base, -1, 1 << 64)))


def _sums(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """A hash of ``values[start:end]`` for each start and end, equal for equal slices wherever they lie."""
    power, inverse = _powers(1 << int(len(values)).bit_length(), base)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def _pieces(text: bytes) -> list[bytes]:
    """A text cut between words into pieces of about ``PIECE`` bytes."""
    if len(text) <= PIECE:
        return [text]
    out, a = [], 0
    while a < len(text):
        b = min((i for i in (text.find(bytes([s]), a + PIECE) for s in _SPACES) if i >= 0), default=len(text))
        out.append(text[a:b])
        a = b
    return out


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of words of each text. Words lie between ASCII white space."""
    hashes, counts, waiting, size = [], [], [], 0

    def flush() -> None:
        data = np.frombuffer(b" ".join(waiting) + b" ", np.uint8)
        inside = np.concatenate(([False], ~((data == 32) | ((data >= 9) & (data <= 13)))))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        found = _sums(data.astype(np.uint64) + np.uint64(1), start, end, _ODD)
        for i in np.flatnonzero(end - start > LONG_WORD):
            found[i] = xxhash.xxh3_64_intdigest(data[start[i] : end[i]].tobytes())
        hashes.append(found)
        stops = np.cumsum([len(w) + 1 for w in waiting])
        counts.append(np.diff(np.searchsorted(start, stops), prepend=0))

    owners = []
    for number, text in enumerate(texts):
        for piece in _pieces(text):
            waiting.append(piece)
            owners.append(number)
            size += len(piece)
            if size >= PIECE:
                flush()
                waiting, size = [], 0
    if waiting:
        flush()
    per_text = np.bincount(owners, np.concatenate(counts), len(texts)).astype(np.int64) if counts else np.zeros(len(texts), np.int64)
    return np.concatenate(hashes) if hashes else np.empty(0, np.uint64), per_text


def window_hashes(words: np.ndarray, length: int, base: int = _ODD) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive word hashes."""
    start = np.arange(max(len(words) - length + 1, 0))
    return _sums(words, start, start + length, base) if len(start) else np.empty(0, np.uint64)


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (``np.minimum`` or ``np.maximum``) of every ``width`` consecutive values."""
    have = 1
    while have < width and len(values):
        step = min(have, width - have)
        values = best(values[:-step], values[step:]) if len(values) > step else values[:0]
        have += step
    return values
