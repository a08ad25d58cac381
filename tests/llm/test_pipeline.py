"""The pipeline's stages on a small table: each keeps the table's columns and does its part."""

from __future__ import annotations

import corpus_pipeline


def test_stages_take_odd_rows(spark, odd_docs, sf0001, no_docs):
    docs, counts = odd_docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        docs = kept.persist()
        counts.append(docs.count())
        assert stage(spark, no_docs, sf0001).count() == 0
    ids = {r["doc_id"] for r in docs.collect()}
    assert counts == sorted(counts, reverse=True) and {15, 21} <= ids and not {16, 23, 27} & ids
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).select("doc_id").distinct().count() == len(ids)
