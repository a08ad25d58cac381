"""Odd rows that every corpus operator must take. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, score double, kept string, size long"


def _words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty and very long texts, copies, near copies, shared passages and odd characters."""
    long = _words(1, 6000)
    passage = _words(2, 40)
    near = _words(3, 300)
    return [
        (10, None), (11, ""), (12, " \n\t "), (13, "one"), (14, "one two"), (15, long), (16, long), (17, "the " * 4000),
        (18, f"{_words(4, 30)} {passage} {_words(5, 30)}"), (19, f"{passage.upper()}"), (20, f"{_words(6, 9)}\n{passage}"),
        (21, near), (22, near + " end"), (23, near), (24, "Ünï\0cödé … 😀 ½ don't <|endoftext|>"), (25, "x" * 70_000), (26, passage), (27, passage),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as a table with a null in every other column and columns of clashing names."""
    rows = [(i, t, None if i % 2 else "en", None, None, None) for i, t in odd_texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
