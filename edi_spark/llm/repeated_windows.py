"""Removal of word windows that occur more than once, after a count-min prefilter.

Counting every window of a corpus exactly would shuffle many times its text. So a sketch
comes first. Every window is counted under the least hash of the short word grams inside it;
neighbours mostly share that gram, so there are few counts, and equal windows always have the
same one. Each task counts its texts' grams, and Spark merges the counts of all tasks by
column. As in any count-min sketch, several windows may share a column, so a count is never
below that of a window in it: columns of a count below two hold no repeated window. What a
task sees twice it knows to be repeated, so it sends a frequent column once.

The second pass takes the windows of the other columns alone and groups them exactly, by two
hashes of 64 bits each. Windows that a task sees twice are settled there, so the copies of a
window reach the task that groups its column once per task, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edi_spark.llm.text_batches import freeing, limit_batches
from edi_spark.llm.word_windows import mix, sliding, window_hashes, word_hashes
from edi_spark.plans.materialize import materialize

#: Words of the grams whose hashes choose a window's column.
GRAM = 8
#: Text bytes that a task gathers before it sends its counts or windows on.
FLUSH_BYTES = 8 << 20
#: Text bytes whose windows form one group of the exact pass, on average.
GROUP_BYTES = 16 << 20
_SECOND = 0xBF58476D1CE4E5B9
_PARTS = {"column": np.uint64, "window": np.uint64, "doc": np.int64, "start": np.int64, "size": np.int64, "many": np.bool_}


def _gathered(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[bytes], list]]:
    """Ids, texts and columns of the documents, some ``FLUSH_BYTES`` of text at a time."""
    ids, texts, columns, size = [], [], [], 0
    for batch in batches:
        for i, text, some in zip(batch["doc_id"], batch["text"], batch.get("columns", [None] * len(batch))):
            if text is None:
                continue
            ids.append(i)
            texts.append(bytes(text))
            columns.append(some)
            size += len(text)
            if size >= FLUSH_BYTES:
                yield np.array(ids, np.int64), texts, columns
                ids, texts, columns, size = [], [], [], 0
    if ids:
        yield np.array(ids, np.int64), texts, columns


def _columns(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Word hashes, their text's number, the gram hashes, each window's column, and whether it lies in one text."""
    words, counts = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    gram = min(GRAM, length)
    grams = window_hashes(words, gram, _SECOND) | np.uint64(1)
    least = sliding(grams, length - gram + 1, np.minimum)
    return words, text, grams, least, text[: len(least)] == text[length - 1 :][: len(least)]


def sketch(texts: list[bytes], length: int) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """The columns of each text's windows: those counted once in all texts, those counted more often, and of the latter
    those to be sent on, each by one text.
    """
    _, text, grams, least, whole = _columns(texts, length)
    width = len(grams) - len(least) + 1
    none = np.zeros(width - 1, np.uint64)
    # A gram counts if it is the least of any window that holds it; no hash is 0.
    of_windows = sliding(np.concatenate((none, np.where(whole, least, np.uint64(0)), none)), width, np.maximum)
    at = np.flatnonzero(of_windows == grams) if len(least) else np.empty(0, np.int64)
    _, first, column, count = np.unique(grams[at], return_index=True, return_inverse=True, return_counts=True)
    often = count[column] > 1
    sender = np.zeros(len(at), bool)
    sender[first] = True
    edges = np.searchsorted(text[at], np.arange(1, len(texts)))
    values = grams[at].astype(np.int64)
    return tuple([np.unique(v[m]) for v, m in zip(np.split(values, edges), np.split(mask, edges))] for mask in (~often, often, often & sender))


def _spans(doc: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans joined where they touch."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], (start + size)[order]
    if not len(doc):
        return doc, start, end
    number = np.cumsum(np.append(0, doc[1:] != doc[:-1]))
    far = int(end.max()) + 1
    reach = np.maximum.accumulate(end + number * far) - number * far
    head = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > reach[:-1])))
    return doc[head], start[head], reach[np.append(head[1:], len(doc)) - 1]


def _grouped(part: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Windows sorted so that equal ones meet, and where each group begins."""
    order = np.lexsort((part["start"], part["doc"], part["window"], part["column"]))
    part = {c: x[order] for c, x in part.items()}
    new = np.append(True, (part["column"][1:] != part["column"][:-1]) | (part["window"][1:] != part["window"][:-1]))
    return part, np.flatnonzero(new[: len(order)])


def _packed(part: dict[str, np.ndarray], shards: int) -> pd.DataFrame:
    """One row per shard with its windows, sorted by place, so that neighbours pack well."""
    shard = mix(part["column"]) % np.uint64(shards)
    order = np.lexsort((part["start"], part["doc"], shard))
    part, shard = {c: x[order] for c, x in part.items()}, shard[order]
    edges = np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1])[: len(shard)]), len(shard))
    rows = [(int(shard[a]), b - a, *(pa.compress(part[c][a:b].tobytes(), codec="zstd", asbytes=True) for c in _PARTS)) for a, b in zip(edges, edges[1:])]
    return pd.DataFrame(rows, columns=["shard", "n", *_PARTS])


def _settled(ids: np.ndarray, texts: list[bytes], columns: list, length: int) -> dict[str, np.ndarray]:
    """The windows in repeated columns of some texts: each once if new, and spans for those found twice here.

    A span stands for windows that are settled: ``window`` is 0 there, and ``size`` tells its length.
    """
    words, text, _, least, whole = _columns(texts, length)
    # A column is looked up with its text, since each text brings its own.
    known = np.concatenate([mix(np.asarray(c, np.int64).astype(np.uint64)) ^ mix(np.full(len(c), i + 1, np.uint64)) for i, c in enumerate(columns)])
    at = np.flatnonzero(whole)
    at = at[np.isin(mix(least[at]) ^ mix((text[at] + 1).astype(np.uint64)), known)]
    part = {"column": least[at], "window": window_hashes(words, length)[at] | np.uint64(1), "doc": ids[text[at]]}
    part["start"] = at - np.searchsorted(text, text[at])
    part, first = _grouped(part)
    count = np.diff(np.append(first, len(at)))
    many = np.repeat(count > 1, count)
    doc, start, end = _spans(*(part[c][many] for c in ("doc", "start")), np.full(many.sum(), length))
    zero = np.zeros(len(doc), np.uint64)
    out = {c: part[c][first] for c in part} | {"size": np.full(len(first), length), "many": count > 1}
    done = {"column": mix(doc.astype(np.uint64)), "window": zero, "doc": doc, "start": start, "size": end - start, "many": zero.astype(bool)}
    return {c: np.concatenate((out[c], done[c])) for c in _PARTS}


def _repeated(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans of the windows of a shard that occur more than once."""
    part = {
        c: np.concatenate([np.frombuffer(pa.decompress(x, int(n) * np.dtype(t).itemsize, codec="zstd", asbytes=True), t) for x, n in zip(rows[c], rows["n"])])
        for c, t in _PARTS.items()
    }
    done = part["window"] == 0
    spans = [part[c][done] for c in ("doc", "start", "size")]
    part, first = _grouped({c: x[~done] for c, x in part.items()})
    count = np.diff(np.append(first, len(part["doc"])))
    seen = np.repeat((count > 1) | (np.logical_or.reduceat(part["many"], first) if len(first) else count > 1), count)
    found = _spans(*(np.concatenate((a, part[c][seen])) for a, c in zip(spans, ("doc", "start", "size"))))
    return pd.DataFrame(dict(zip(("doc_id", "start", "end"), found)))


def repeated_word_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 35) -> DataFrame:
    """Word spans that lie in a window found more than once: ``doc_id``, ``start``, ``end`` (exclusive).

    Spans of one document may overlap. Rows with a null id or text have none.
    """
    limit_batches(docs.sparkSession)
    key, text = F.col(id_col).cast("long"), F.col(text_col).cast("binary")

    @freeing
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, texts, _ in _gathered(batches):
            yield pd.DataFrame(dict(zip(("doc_id", "once", "often", "sent"), (ids, *sketch(texts, length)))))

    long = docs.select(key.alias("doc_id"), text.alias("text")).where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= 2 * length - 1))
    counts = materialize(long.mapInPandas(count, "doc_id long, once array<long>, often array<long>, sent array<long>"))
    single = counts.select("doc_id", F.explode("once").alias("column"))
    repeated = (
        single.select("column", F.lit(1).alias("n")).union(counts.select(F.explode("sent"), F.lit(2)))
        .groupBy("column").agg(F.sum("n").alias("total")).where("total > 1").select("column")
    )
    wanted = (
        single.join(repeated, "column").select("doc_id", "column").union(counts.select("doc_id", F.explode("often")))
        .groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("column").alias("columns"))
    )
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // GROUP_BYTES)

    @freeing
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, texts, columns in _gathered(batches):
            yield _packed(_settled(ids, texts, columns, length), shards)

    return (
        docs.join(wanted, key == F.col("__id"), "left")
        .select(F.coalesce(key, F.lit(0)).alias("doc_id"), F.when(F.col("columns").isNotNull(), text).alias("text"), "columns")
        .mapInPandas(send, "shard long, n long, " + ", ".join(f"{c} binary" for c in _PARTS))
        .groupBy("shard").applyInPandas(_repeated, "doc_id long, start long, end long")
    )


def _cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    out = []
    for data, some in zip(text, spans):
        words = bytes(data).split() if data is not None else []
        gone = np.zeros(len(words) + 1, np.int64)
        for span in some if some is not None else ():
            gone[span["start"]] += 1
            gone[span["end"]] -= 1
        kept = [w for w, g in zip(words, gone.cumsum().tolist()) if not g] if some is not None else words
        out.append((b" ".join(kept).decode("utf-8", "replace"), len(words), len(words) - len(kept)))
    return pd.DataFrame(out, columns=["kept", "n_words", "n_removed"])


def remove_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 35) -> DataFrame:
    """Documents with ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by spaces) added.

    A word goes if a window of ``length`` words that covers it also starts anywhere else, in
    this document or another; windows are those of the input. Words lie between ASCII white
    space. All other columns and all rows stay; columns that bear one of the new names are
    replaced. A null text has no words. Rows without an id are never cut and count for nothing;
    rows that repeat an id count each, and each loses what any of them loses.
    """
    spans = (
        repeated_word_spans(docs, id_col, text_col, length)
        .groupBy(F.col("doc_id").alias("__id")).agg(F.collect_list(F.struct("start", "end")).alias("__spans"))
    )
    return (
        docs.join(spans, F.col(id_col).cast("long") == F.col("__id"), "left")
        .withColumn("__cut", F.pandas_udf(_cut, "kept string, n_words long, n_removed long")(F.col(text_col).cast("binary"), F.col("__spans")))
        .withColumns({c: F.col(f"__cut.{c}") for c in ("kept", "n_words", "n_removed")})
        .drop("__id", "__spans", "__cut")
    )
