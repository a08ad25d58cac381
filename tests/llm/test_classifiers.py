"""Toxicity and quality scores: held-out accuracy on the tables, misspellings, quotations and odd rows."""

from __future__ import annotations

import numpy as np

from edi_spark.llm import queries, quality, toxicity

# A lexicon made up for the test.
LEXICON = toxicity.Lexicon({"worthless": 5.0, "idiot": 4.0})


def _separation(spark, folder, scores, label):
    known = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = scores(spark, folder).where("held_out").join(known, "doc_id").collect()
    good, bad = ([r["score"] for r in rows if r[label] == x] for x in (1, 0))
    return np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])


def test_held_out_documents_are_told_apart(spark, sf001):
    assert _separation(spark, sf001, queries.toxicity_scores, "toxic") > 0.9
    assert _separation(spark, sf001, queries.quality_scores, "quality") > 0.9


def test_one_edit_is_a_misspelling():
    assert all(LEXICON.misspelled(w) == 5 for w in ("wortless", "worthlesss", "worthlexs", "worthles", "worthless"))
    assert all(LEXICON.misspelled(w) == 4 for w in ("idot", "idiiot", "xidiot", "idiom", "diot"))
    assert not any(LEXICON.misspelled(w) for w in ("idt", "worth", "", "iditos"))


def test_quoted_finds_count_apart():
    abuse, quoted = (toxicity.features(LEXICON, t) for t in ("you idiot and more", 'they said "you idiot" and more'))
    assert abuse[0] > 0 == abuse[4] and quoted[4] > 0 == quoted[0]


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(13, 1), (14, 0), (15, None), (99, 1)], "doc_id long, label int")
    for add in (toxicity.add_toxicity, quality.add_quality):
        rows = add(odd_docs, labels).collect()
        assert len(rows) == 18 and all(0 <= r["score"] <= 1 for r in rows)
        assert add(no_docs, labels.limit(0)).count() == 0
