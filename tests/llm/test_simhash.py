"""Near-duplicate groups against all pairs, and the Golay keys' guarantee."""

from __future__ import annotations

import numpy as np
import xxhash

from edi_spark.llm import simhash


def test_keys_meet_for_up_to_three_errors():
    rng = np.random.default_rng(7)
    a = rng.integers(-(2**63), 2**63 - 1, 30_000)
    b = a.copy()
    for _ in range(3):
        b ^= np.where(rng.random(len(a)) < 0.9, np.int64(1) << rng.integers(0, 64, len(a)), 0)
    (rows, near), _ = simhash.keys(a)
    _, (others, nearby) = simhash.keys(b)
    met = set(zip(rows.tolist(), near.tolist())) & set(zip(others.tolist(), nearby.tolist()))
    assert {row for row, _ in met} == set(range(len(a)))


def test_fingerprint_by_definition():
    text = "The cat\tsat\non THE Mat É"
    words = ["the", "cat", "sat", "on", "the", "mat", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 5)
    assert simhash.fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_groups_equal_all_pairs(odd_docs, odd_texts, no_docs):
    prints = {i: simhash.fingerprint(t) for i, t in odd_texts}
    group = {i: i for i in prints}
    for _ in prints:  # the smallest id spreads along the links
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(odd_docs).collect()}
    assert found == group
    assert simhash.near_duplicates(no_docs).count() == 0


def test_a_chain_of_links_is_one_group(spark):
    rows = [(i, (1 << i) - 1) for i in range(0, 60, 3)]
    links = simhash.links(spark.createDataFrame(rows, "doc_id long, fingerprint long"))
    assert links.count() == len(rows) - 1
    parts = simhash.connected_components(links)
    assert {r["component"] for r in parts.collect()} == {0} and parts.count() == len(rows)


def test_keys_are_not_broadcast(spark):
    links = simhash.links(spark.range(1000).withColumnRenamed("id", "fingerprint"))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_read_their_links_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    links = spark.createDataFrame([(1, 2), (2, 3), (5, 6)], "a long, b long").mapInPandas(count, "a long, b long")
    parts = simhash.connected_components(links).collect()
    assert {(r["node"], r["component"]) for r in parts} == {(1, 1), (2, 1), (3, 1), (5, 5), (6, 5)} and read.value == 3
