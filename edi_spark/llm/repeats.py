"""Removal of passages that an earlier document already holds.

A byte is removed when a string of ``length`` bytes (50) that covers it also starts
in a document with a smaller id. Three steps find those bytes exactly:

1. Every ``length``-byte string belongs to the smallest hash of the short grams inside
   it, so equal strings get equal hashes wherever they lie. Neighbouring strings with one
   hash form a *stretch*, whose hashes and position travel to the shard of that hash.
   Whole stretches that an earlier document repeats are settled there. A map-side combine
   settles them before the shuffle where one task has seen both.
2. Stretches that share their hash with a different stretch may match in part. Only their
   texts are fetched and indexed: their suffixes are sorted, the Burrows-Wheeler transform
   is run-compressed, match lengths are measured at the run heads alone and streamed
   through the text, since inside a run a match only gets one byte shorter per step.
   Suffixes that match over the full length form one group, whose smallest document keeps
   the string.
3. The marked spans return to their documents, which are cut.

Text that occurs once is never shuffled for the index, and a passage shared by a third of
all documents reaches its shard once per task, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edi_spark.llm.text_batches import freeing, limit_batches

#: Bytes of a gram; a string of ``length`` bytes holds ``length - GRAM + 1`` grams.
GRAM = 16
#: Text bytes that a task gathers before it sends its stretches on.
FLUSH_BYTES = 4 << 20
#: Text bytes hashed at once, and suffixes sorted at once.
BLOCK_BYTES = 1 << 19
_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_STRETCHES = "shard long, doc binary, start binary, size binary, hash binary, content binary, late binary, n long"
_COLUMNS = [c.split()[0] for c in _STRETCHES.split(", ")]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _M1
    return x ^ (x >> np.uint64(29))


def _least_gram(text: np.ndarray, length: int) -> np.ndarray:
    """For each start of a ``length``-byte string, the smallest hash of its grams."""
    n = len(text) - GRAM + 1
    words = np.ndarray((n + 8,), dtype="<u8", buffer=text, strides=(1,))
    least = _mix(_mix(words[:n]) + words[8 : n + 8] * _M2)
    width, have = length - GRAM + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return least


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Stretches of some texts: text number, start, end and hash of each.

    A stretch covers at most ``length`` neighbouring strings with one hash.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    if sizes.max(initial=0) < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    joined = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum(sizes)
    least = _least_gram(joined, length)
    fits = np.zeros(len(least), dtype=np.int8)  # 1 where a string begins and ends in one text
    firsts, lasts = (ends - sizes)[sizes >= length], ends[sizes >= length] - length + 1
    fits[firsts] = 1
    inner = lasts < len(fits)
    np.subtract.at(fits, lasts[inner], 1)
    fits = np.cumsum(fits, dtype=np.int8).astype(bool)
    breaks = np.flatnonzero((least[1:] != least[:-1]) | (fits[1:] != fits[:-1])) + 1
    heads = np.unique(np.concatenate(([0], breaks, firsts)))
    tails = np.append(heads[1:], len(least))
    heads, tails = heads[fits[heads]], tails[fits[heads]]
    pieces = -(-(tails - heads) // length)  # periodic text repeats one hash for long
    which = np.repeat(np.arange(len(heads)), pieces)
    turn = np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = heads[which] + turn * length
    end = np.minimum(start + length, tails[which]) + length - 1
    text = np.searchsorted(ends, start, side="right")
    return text, start - (ends - sizes)[text], end - (ends - sizes)[text], _mix(least[start] * _M3)


def _match_groups(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups of equal ``length``-byte strings among some texts.

    Returns text number, start and group number of each string, in suffix order.
    """
    sizes = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    chars = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.int64) + 1
    ends = np.cumsum(sizes) - 1
    chars[ends] = 0  # ends of texts sort before every byte
    n, longest = len(chars), int(sizes.max())
    padded = np.concatenate((chars, np.zeros(longest + 8, np.int64)))
    stop = np.repeat(ends, sizes)  # of the text that holds a position
    rank = np.zeros(n, dtype=np.int64)
    for j in range(7):
        rank = (rank << 9) | np.where(np.arange(n) + j <= stop, padded[j : n + j], 0)
    have = 7
    order = np.argsort(rank)
    while True:
        ordered = rank[order]
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
        rank = new
        if have >= longest:
            break
        after = np.arange(n) + have
        inside = after <= stop
        rank = rank * (n + 1)
        rank[inside] += new[after[inside]]
        order = np.argsort(rank)
        have *= 2
    order = np.argsort(rank * (n + 1) + np.arange(n))  # equal suffixes stay in text order
    # The transform: the byte before each suffix. Runs of it are all that is compared.
    before = chars[order - 1]
    before[order == 0] = 0
    head = np.append(True, (before[1:] != before[:-1]) | (before[1:] == 0))
    rows = np.flatnonzero(head)
    rows = rows[rows > 0]
    reach = np.zeros(n, dtype=np.int64)
    for some in np.array_split(rows, len(rows) * longest // BLOCK_BYTES + 1):
        a, b, across = order[some], order[some - 1], np.arange(longest)
        same = (padded[a[:, None] + across] == padded[b[:, None] + across]) & (padded[a[:, None] + across] > 0)
        reach[a] = np.where(same.all(1), longest, same.argmin(1))
    # Within a run, the match of position i is that of i - 1 less one byte.
    sampled = np.zeros(n, dtype=bool)
    sampled[order[head]] = True
    last = np.maximum.accumulate(np.where(sampled, np.arange(n), 0))
    match = reach[last] - (np.arange(n) - last)
    group = np.cumsum(match[order] < length)
    whole = stop[order] - order >= length
    order, group = order[whole], group[whole]
    text = np.searchsorted(ends, order, side="left")
    return text, order - (ends + 1 - sizes)[text], group


def _hopeful(texts: list[bytes], owner: np.ndarray, length: int) -> np.ndarray:
    """Texts that share the hash of a ``length``-byte string with a text of another owner.

    The others can't match, so the index need not hold them.
    """
    joined = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    count = sizes - length + 1
    which = np.repeat(np.arange(len(texts)), count)
    start = np.arange(len(which)) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(count) + count, count)
    words = np.ndarray((len(joined) - 7,), dtype="<u8", buffer=joined, strides=(1,))
    hashes = np.zeros(len(start), np.uint64)
    for k in (*range(0, length - 8, 8), length - 8):
        hashes = _mix(hashes ^ words[start + k])
    order = np.argsort(hashes)
    hashes, own = hashes[order], owner[which[order]]
    first = np.flatnonzero(_runs(hashes))
    shared = np.minimum.reduceat(own, first) != np.maximum.reduceat(own, first)
    return np.unique(which[order][np.repeat(shared, np.diff(np.append(first, len(own))))])


def matched_strings(texts: list[bytes], owner: np.ndarray, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and start of each ``length``-byte string that a text of a smaller owner holds."""
    left = _hopeful(texts, owner, length)
    order = left[np.argsort(hashes[left], kind="stable")]
    edges = np.flatnonzero(_runs(hashes[order]))
    sizes = np.cumsum([0, *(len(texts[i]) for i in order)])
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    a = 0
    while a < len(order):  # whole groups of one hash, up to the size of a block
        b = edges[max(np.searchsorted(sizes[edges], sizes[a] + BLOCK_BYTES, side="right") - 1, np.searchsorted(edges, a))]
        b = b if b > a else (edges[edges > a].min(initial=len(order)))
        block = order[a:b]
        text, start, group = _match_groups([texts[i] for i in block], length)
        if len(text):
            own = owner[block][text]
            first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            least = np.repeat(np.minimum.reduceat(own, first), np.diff(np.append(first, len(group))))
            found.append((block[text[own > least]], start[own > least]))
        a = b
    return tuple(np.concatenate(x) for x in zip(*found))


def _content_hash(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice, which is at least 8 bytes long."""
    words = np.ndarray((len(text) - 7,), dtype="<u8", buffer=text, strides=(1,))
    out = (end - start).astype(np.uint64)
    for k in range(0, int((end - start).max(initial=0)), 8):
        out = _mix(out ^ words[np.minimum(start + k, end - 8)])
    return out


def _runs(*keys: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before it."""
    return np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0))[: len(keys[0])]


def _sent(texts: list[bytes], ids: np.ndarray, shards: int, length: int) -> pd.DataFrame:
    """One row per shard with the stretches of some documents.

    ``late`` marks stretches that a smaller document of the same task repeats.
    """
    parts, a = [], 0
    starts_of = np.cumsum([0, *map(len, texts)])
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(starts_of, starts_of[a] + BLOCK_BYTES, side="right")) - 1)
        text, start, end, hashes = stretches(texts[a:b], length)
        if len(text):
            joined, shift = np.frombuffer(b"".join(texts[a:b]), np.uint8), (starts_of[a:b] - starts_of[a])[text]
            parts.append((ids[a:b][text], start, end - start, hashes, _content_hash(joined, start + shift, end + shift)))
        a = b
    if not parts:
        return pd.DataFrame(columns=_COLUMNS)
    doc, start, size, hashes, content = (np.concatenate(x) for x in zip(*parts))
    shard = (hashes % np.uint64(shards)).astype(np.int32)
    order = np.lexsort((doc, content, shard))
    doc, start, size, hashes, content, shard = (x[order] for x in (doc, start, size, hashes, content, shard))
    first = _runs(content, hashes, shard)
    late = doc != doc[first][np.cumsum(first) - 1]
    order = np.lexsort((start, doc, shard))  # neighbours then differ little and pack well
    doc, start, size, hashes, content, shard, late = (x[order] for x in (doc, start, size, hashes, content, shard, late))
    edges = np.append(np.flatnonzero(_runs(shard)), len(shard))
    packed = (doc, start.astype(np.int32), size.astype(np.uint8), hashes.astype(np.uint32), np.where(late, 0, content), late)
    return pd.DataFrame(
        [(int(shard[a]), *(pa.compress(x[a:b].tobytes(), codec="zstd", asbytes=True) for x in packed), b - a) for a, b in zip(edges, edges[1:])],
        columns=_COLUMNS,
    )


def _merged(doc: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans sorted by document and start, joined where they touch."""
    end, order = start + size, np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    number = np.cumsum(np.append(True, doc[1:] != doc[:-1])) if len(doc) else doc
    far = int(end.max(initial=0)) + 1
    reach = np.maximum.accumulate(end + number * far) - number * far
    head = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > reach[:-1]))) if len(doc) else order
    return doc[head], start[head], reach[np.append(head[1:], len(doc)) - 1] if len(doc) else end


def _sorted_out(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Stretches of a shard that a smaller document repeats, and those that may match in part."""
    types = {"doc": np.int64, "start": np.int32, "size": np.uint8, "hash": np.uint32, "content": np.uint64, "late": np.bool_}
    got = {
        c: np.concatenate([np.frombuffer(pa.decompress(x, int(n) * np.dtype(t).itemsize, codec="zstd", asbytes=True), t) for x, n in zip(rows[c], rows["n"])])
        for c, t in types.items()
    }
    late = got.pop("late")
    done = {c: got[c][late] for c in ("doc", "start", "size")}
    got = {c: x[~late] for c, x in got.items()}
    order = np.lexsort((got["doc"], got["content"], got["hash"]))
    got = {c: x[order] for c, x in got.items()}
    group, text = _runs(got["hash"]), _runs(got["hash"], got["content"])
    late = got["doc"] != got["doc"][text][np.cumsum(text) - 1]
    texts = np.add.reduceat(text, np.flatnonzero(group)) if len(text) else text
    docs = np.maximum.reduceat(got["doc"], np.flatnonzero(group)) != np.minimum.reduceat(got["doc"], np.flatnonzero(group)) if len(text) else text
    partly = ~late & ((texts > 1) & docs)[np.cumsum(group) - 1]
    done = _merged(*(np.concatenate((done[c], got[c][late])).astype(np.int64) for c in ("doc", "start", "size")))
    return pd.DataFrame(dict(zip(("doc_id", "start", "end"), done))), pd.DataFrame({
        "doc_id": got["doc"][partly], "start": got["start"][partly], "size": got["size"][partly].astype(np.int32), "hash": got["hash"][partly].astype(np.int64),
    })


def _texts_sent(rows: list[tuple]) -> pd.DataFrame:
    """One row per shard for stretches given as (shard, hash, document, start, text)."""
    out, rows = [], sorted(rows)
    for shard, some in groupby(rows, key=lambda x: x[0]):
        _, hashes, docs, starts, texts = zip(*some)
        sizes = np.array([len(t) for t in texts], np.uint8).tobytes()
        out.append((shard, np.array((hashes, docs, starts), np.int64).tobytes(), sizes, pa.compress(b"".join(texts), codec="zstd", asbytes=True)))
    return pd.DataFrame(out, columns=["shard", "places", "sizes", "texts"])


def _texts_received(sizes: bytes, data: bytes) -> list[bytes]:
    ends = np.cumsum(np.frombuffer(sizes, np.uint8), dtype=np.int64).tolist()
    joined = pa.decompress(data, ends[-1], codec="zstd", asbytes=True)
    return [joined[a:b] for a, b in zip([0, *ends], ends)]


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Byte spans that an earlier document holds: ``doc_id``, ``start``, ``end`` (exclusive).

    Spans of one document may overlap, since each comes from one shard. Rows with a null
    id or text have none. Rows that repeat an id count as one document.
    """
    limit_batches(docs.sparkSession)
    shards = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @freeing
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, ids, size = [], [], 0
        for batch in batches:
            for i, text in zip(batch["doc_id"], batch["text"]):
                texts.append(bytes(text))
                ids.append(i)
                size += len(text)
                if size >= FLUSH_BYTES:
                    yield _sent(texts, np.array(ids), shards, length)
                    texts, ids, size = [], [], 0
        if texts:
            yield _sent(texts, np.array(ids), shards, length)

    @freeing
    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for batch in batches:
            for i, text, wanted in zip(batch[id_col], batch["__text"], batch["__wanted"]):
                if wanted is not None:
                    rows += [(x["hash"] % shards, x["hash"], int(i), x["start"], text[x["start"] : x["start"] + x["size"]]) for x in wanted]
                    size += len(text)
            if size >= FLUSH_BYTES:
                yield _texts_sent(rows)
                rows, size = [], 0
        yield _texts_sent(rows)

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, docs, starts = np.concatenate([np.frombuffer(x, np.int64).reshape(3, -1) for x in rows["places"]], axis=1)
        texts = [t for sizes, data in zip(rows["sizes"], rows["texts"]) for t in _texts_received(sizes, data)]
        text, start = matched_strings(texts, docs, hashes, length)
        return pd.DataFrame(dict(zip(("doc_id", "start", "end"), _merged(docs[text], starts[text] + start, np.full(len(text), length)))))

    key, text = F.col(id_col).cast("long"), F.col(text_col).cast("binary")
    long = docs.select(key.alias("doc_id"), text.alias("text")).where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    sent = long.mapInPandas(send, _STRETCHES).groupBy("shard")
    whole = sent.applyInPandas(lambda rows: _sorted_out(rows)[0], "doc_id long, start long, end long")
    partly = sent.applyInPandas(lambda rows: _sorted_out(rows)[1], "doc_id long, start int, size int, hash long")
    wanted = partly.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_list(F.struct("start", "size", "hash")).alias("__wanted"))
    # An outer join of all columns, like that of ``remove_repeats``: Spark then shuffles the documents once for both.
    return whole.union(
        docs.join(wanted, key == F.col("__id"), "left")
        .withColumn("__text", F.when(F.col("__wanted").isNotNull(), text)).drop(text_col)
        .mapInPandas(cut_out, "shard long, places binary, sizes binary, texts binary")
        .groupBy("shard")
        .applyInPandas(match, "doc_id long, start long, end long")
    )


def _cutter(whole_characters: bool):
    """A function from texts and their repeated spans to what is left, the bytes removed and the number of cuts."""

    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for data, some in zip(text, spans):
            if data is None:
                out.append((None, 0, 0))
                continue
            kept, at, removed, n = [], 0, 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in some):
                if start > at or not n:
                    kept.append(data[at:start])
                    n += 1
                removed += max(0, end - max(start, at))
                at = max(at, end)
            left = b"".join([*kept, data[at:]])
            out.append((left.decode("utf-8", "ignore").encode() if whole_characters else left, removed, n))
        return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    # Spark would run a deterministic function again, in a worker of its own, for each filter on its results.
    result = T.StructType().add("kept", T.BinaryType()).add("n_removed", T.LongType()).add("n_spans", T.LongType())
    return F.pandas_udf(cut, result).asNondeterministic()


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, whole_characters: bool = False
) -> DataFrame:
    """Documents with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (remaining bytes) added.

    All other columns and all rows stay. A null text counts as empty. Columns of the input
    that bear one of these names are replaced. A row without an id is never cut. With
    ``whole_characters``, ``kept`` also lacks what is left of a character that a cut splits.
    """
    spans = (
        repeated_spans(docs, id_col, text_col, length)
        .groupBy(F.col("doc_id").alias("__id"))
        .agg(F.collect_list(F.struct("start", "end")).alias("__spans"))
    )
    cut = F.col("__cut")
    found = F.col("__spans").isNotNull()
    return (
        docs.join(spans, F.col(id_col).cast("long") == F.col("__id"), "left")
        .withColumn("__bytes", F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")))
        .withColumn("__cut", _cutter(whole_characters)(F.when(found, F.col("__bytes")), F.col("__spans")))
        .withColumns({
            "n_bytes": F.octet_length("__bytes").cast("long"),
            "n_removed": F.when(found, cut["n_removed"]).otherwise(F.lit(0).cast("long")),
            "n_spans": F.when(found, cut["n_spans"]).otherwise(F.lit(0).cast("long")),
            "kept": F.when(found, cut["kept"]).otherwise(F.col("__bytes")),
        })
        .drop("__bytes", "__id", "__spans", "__cut")
    )
