"""Near-duplicate documents by SimHash fingerprints, found with Golay-code keys.

Two fingerprints of 64 bits link when at most three bits differ. Each fingerprint is
split into four segments of 16 bits, so one segment holds no error; the other 48 bits
form two halves, one of which holds at most one error. The perfect Golay code of length
23 absorbs that error: a half decodes to its nearest codeword, and a half at the edge of
its codeword's sphere also lies beside five other codewords. Joining the nearest codeword
of one side with all nearby codewords of the other finds every pair with one error there,
at equal error-free segments. The bit distance of each candidate is then checked.

Only distinct fingerprints are joined, so copies never form pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edi_spark.llm.components import connected_components
from edi_spark.llm.text_batches import limit_batches
from edi_spark.plans.materialize import materialize

#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
#: Segments of a fingerprint; one of them is free of errors at up to three errors.
SEGMENTS = 4
#: Largest bit distance that the keys are complete for.
MAX_DISTANCE = 3


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of a text: a bit is set if over half the hashes have it.

    A text of fewer words counts as one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined, ends = b" ".join(words), list(accumulate(map(len, words)))
    hashed = xxhash.xxh64_intdigest
    hashes = np.array(
        [hashed(joined[a + i : b + i + size - 1], 42) for i, (a, b) in enumerate(zip([0, *ends], ends[size - 1 :]))],
        dtype="<u8",
    )
    total = np.zeros(64, np.int64)
    for some in np.array_split(hashes, len(hashes) // 4096 + 1):
        total += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(total * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _remainder(words: np.ndarray) -> np.ndarray:
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY << (bit - 11), 0)
    return words


@cache
def _error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """By remainder: the error of up to three bits, and the five errors of four bits if it has three."""
    near = np.array([sum(1 << i for i in c) for n in range(4) for c in combinations(range(23), n)])
    nearest = np.zeros(2048, np.int64)
    nearest[_remainder(near)] = near
    far = np.array([sum(1 << i for i in c) for c in combinations(range(23), 4)])
    far = far[np.argsort(_remainder(far), kind="stable")]
    others = np.zeros((2048, 5), np.int64)
    others[np.unique(_remainder(far))] = far.reshape(-1, 5)
    return nearest, others


def _codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the nearest codeword of each 23-bit word, the indexes of five others, and whether these lie beside it."""
    nearest, others = _error_patterns()
    rest = _remainder(words)
    return (words ^ nearest[rest]) >> 11, (words[:, None] ^ others[rest]) >> 11, others[rest][:, 0] > 0


def keys(prints: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Keys of fingerprints as (row, key), for the nearest codewords and for all nearby ones.

    Of two fingerprints at most ``MAX_DISTANCE`` bits apart, one's nearest keys meet the other's nearby keys.
    """
    prints = prints.astype("<i8").view("<u8")
    parts = [(prints >> np.uint64(16 * i) & np.uint64(0xFFFF)).astype(np.int64) for i in range(SEGMENTS)]
    one, many = [], []
    rows = np.arange(len(prints))
    for exact in range(SEGMENTS):
        a, b, c = (parts[i] for i in range(SEGMENTS) if i != exact)
        for half, word in enumerate((a << 7 | b >> 9, (b & 0x1FF) << 14 | c >> 2)):  # 23 of 24 bits
            base = (exact * 2 + half) << 28 | parts[exact] << 12
            nearest, others, edge = _codewords(word)
            one.append((rows, base | nearest))
            many += [(rows, base | nearest), (np.repeat(rows[edge], 5), (base[edge][:, None] | others[edge]).ravel())]
    return tuple(tuple(np.concatenate(x) for x in zip(*some)) for some in (one, many))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of each document."""

    limit_batches(docs.sparkSession)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch["text"]], dtype="<u8").view("<i8")
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": prints})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInPandas(
        hashed, "doc_id long, fingerprint long"
    )


def links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints at most ``distance`` bits apart."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be from 0 to {MAX_DISTANCE}")

    def keyed(side: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                values = batch["fingerprint"].to_numpy()
                rows, found = keys(values)[side]
                yield pd.DataFrame({"key": found, "fingerprint": values[rows]})

        return run

    distinct = prints.select("fingerprint").distinct()
    # Spark doesn't know that a fingerprint has up to 48 keys. It would take them for a table small enough
    # to broadcast, and build that in the driver's memory.
    near = distinct.mapInPandas(keyed(0), "key long, fingerprint long").withColumnRenamed("fingerprint", "a").hint("merge")
    nearby = distinct.mapInPandas(keyed(1), "key long, fingerprint long").withColumnRenamed("fingerprint", "b")
    return (
        near.join(nearby, (near["key"] == nearby["key"]) & (F.col("a") < F.col("b"))
                  & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
        .select("a", "b")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of each document.

    ``component_id`` is the smallest id that links of at most ``distance`` differing bits
    reach. Null and empty texts have fingerprint 0 and link like any other. Rows that repeat
    an id each return. A null id returns with the component of its text, null if it is alone.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle))
    groups = connected_components(links(prints, distance))
    least = (
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
        .join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    whole = least.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = materialize(least.join(whole, "component").select("fingerprint", "component_id"))
    return prints.join(labels, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
