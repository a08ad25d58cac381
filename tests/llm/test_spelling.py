"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from edi_spark.llm import spelling


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _plain(count):
    out = {}
    for w, n in count.items():
        near = sorted((-m, v) for v, m in count.items() if _near(w, v))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        out[w] = (form, n, len(near), count.get(form))
    root = {}
    for w in out:
        last = w
        while out[last][0]:
            last = out[last][0]
        root[w] = last
    return sorted((w, f, root[w], n, k, m) for w, (f, n, k, m) in out.items())


def test_equals_all_pairs(spark):
    rng = random.Random(2)
    base = ["".join(rng.choices("abcdeéß", k=rng.randint(6, 9))) for _ in range(60)]
    count = Counter({w: rng.choice([5, 25, 125, 3000]) for w in base})
    for w in base * 6:
        i = rng.randrange(len(w))
        v = rng.choice([w[:i] + w[i + 1 :], w[:i] + rng.choice("abxÿ") + w[i:], w[:i] + rng.choice("abxÿ") + w[i + 1 :]])
        count[v] = rng.choice([5, 7, 25, 30])
    words = spark.createDataFrame(list(count.items()), "word string, n long")
    got = spelling.group_variants(words)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == _plain(count)


def test_words_of_texts(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([("Größe GRÖSSE größe×a; x-größe",), (None,), ("",)], "text string")
    assert sorted(map(tuple, spelling.count_words(docs, least_length=5, least_count=1).collect())) == [("grÖsse", 1), ("größe", 2), ("größe×a", 1)]
    assert spelling.group_variants(spelling.count_words(no_docs)).count() == 0
    assert spelling.count_words(odd_docs, least_length=1).where("n < 5 or word rlike '[A-Z]'").count() == 0
