"""Toxicity scores of whole texts, from a learned lexicon and its misspellings.

The lexicon holds the words and word beginnings that are far more frequent in toxic
training texts. It is stored as a trie. A Levenshtein automaton of distance one runs over
the trie together with each new word, so a misspelled term is found without listing its
misspellings. The window around each find tells a quotation from abuse: finds between
quotation marks or after a reply mark count apart. A logistic model weighs the finds.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edi_spark.llm.logistic import fit_logistic, probability
from edi_spark.llm.sampling import bounded_sample
from edi_spark.llm.text_batches import freeing, limit_batches

#: Labelled texts used for training, at most.
TRAINING_ROWS = 4_000
#: Terms of the lexicon, at most.
LEXICON_TERMS = 3_000
#: Least log-likelihood ratio for which a term enters the lexicon.
LEAST_EVIDENCE = 14.0
#: Characters on either side of a find that show whether it is quoted.
WINDOW = 40
#: Words that a task remembers; the store starts anew when full.
KNOWN_WORDS = 300_000
STEM_LENGTHS = range(4, 9)
_WORD = re.compile(r"\w+")
_OPENING, _CLOSING = "\"“„«‘", "\"”“»’"


def _terms(word: str) -> Iterator[str]:
    """A word, and its beginnings marked with an asterisk."""
    yield word
    for n in STEM_LENGTHS:
        if n < len(word):
            yield word[:n] + "*"


@dataclass
class TermCounts:
    """How often texts of either label use each term, at most three times a text, and their words."""

    terms: tuple[Counter, Counter] = field(default_factory=lambda: (Counter(), Counter()))
    words: np.ndarray = field(default_factory=lambda: np.zeros(2))

    def add(self, text: str, label: int) -> None:
        found = Counter(_WORD.findall(text.lower()))
        self.words[label] += sum(found.values())
        here: dict[str, int] = {}
        for word, n in found.items():
            for term in _terms(word):
                here[term] = here.get(term, 0) + n
        self.terms[label].update({term: min(n, 3) for term, n in here.items()})


def learn_lexicon(parts: list[TermCounts]) -> dict[str, float]:
    """Terms with their weight, the logarithm of how much more often toxic texts use them.

    A beginning only counts if several words share it.
    """
    words = sum((p.words for p in parts), np.zeros(2))
    toxic: Counter = Counter()
    for part in parts:
        toxic.update(part.terms[1])
    share = words[1] / max(words.sum(), 1)
    scored, alone = [], set()
    for term, n in toxic.items():
        if n < 3:
            continue
        other = sum(p.terms[0][term] for p in parts)
        expected = share * (n + other)
        if n <= 3 * expected:
            continue
        evidence = 2 * (n * math.log(n / expected) + (other * math.log(other / (n + other - expected)) if other else 0))
        if evidence >= LEAST_EVIDENCE:
            scored.append((evidence, term, math.log((n + 0.5) / (words[1] + 1)) - math.log((other + 0.5) / (words[0] + 1))))
            if not term.endswith("*"):
                alone.update((t, n, other) for t in _terms(term))
    best = sorted((x for x in scored if (x[1], toxic[x[1]], sum(p.terms[0][x[1]] for p in parts)) not in alone or x[1][-1] != "*"), reverse=True)
    return {term: weight for _, term, weight in best[:LEXICON_TERMS]}


@dataclass
class Lexicon:
    """Terms as a trie, with the halves of which a word one edit away shares one, by its length."""

    terms: dict[str, float]
    trie: dict = field(default_factory=dict)
    heads: dict[int, set[tuple[int, str]]] = field(default_factory=dict)
    tails: dict[int, set[tuple[int, str]]] = field(default_factory=dict)
    roots: set[str] = field(default_factory=set)
    clean: set[str] = field(default_factory=set)

    def __post_init__(self) -> None:
        self.roots = {term.rstrip("*")[:4] for term in self.terms}
        for term, weight in self.terms.items():
            if term.endswith("*") or len(term) < 5:
                continue
            node = self.trie
            for char in term:
                node = node.setdefault(char, {})
            node[""] = weight
            half = len(term) // 2
            for size in range(len(term) - 1, len(term) + 2):
                self.heads.setdefault(half, set()).add((size, term[:half]))
                self.tails.setdefault(len(term) - half, set()).add((size, term[half:]))

    def misspelled(self, word: str) -> float:
        """Greatest weight of a term one edit from ``word``; 0 if there is none."""
        size = len(word)
        for n, some in self.heads.items():
            if (size, word[:n]) in some:
                break
        else:
            for n, some in self.tails.items():
                if (size, word[-n:]) in some:
                    break
            else:
                return 0.0
        best = 0.0
        # A state of the automaton is the set of (position in the word, errors) it can be in.
        stack = [(self.trie, frozenset({(0, 0), (1, 1)}))]
        while stack:
            node, state = stack.pop()
            for char, child in node.items():
                if not char:
                    if (size, 0) in state or (size, 1) in state:
                        best = max(best, child)
                    continue
                after = set()
                for at, errors in state:
                    if at < size and word[at] == char:
                        after.add((at + 1, errors))
                        if not errors:
                            after.add((at + 2, 1))  # the word's next character is surplus
                    if not errors:
                        after |= {(at, 1), (at + 1, 1)}  # a character is missing or wrong
                if after:
                    stack.append((child, frozenset(after)))
        return best

    def hits(self, words: set[str]) -> dict[str, tuple[float, float]]:
        """The words that are terms or misspelled ones, with their weight as either."""
        if len(self.clean) > KNOWN_WORDS:
            self.clean.clear()
        found = {}
        for word in words - self.clean:
            exact = max([self.terms.get(t, 0.0) for t in _terms(word)]) if word[:4] in self.roots else 0.0
            wrong = 0.0 if exact else self.misspelled(word)
            if exact or wrong:
                found[word] = (exact, wrong)
            else:
                self.clean.add(word)
        return found


def _quoted(text: str, start: int, end: int) -> bool:
    """Whether the window around a find opens a quotation before it and closes it after."""
    before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    line = text.rfind("\n", 0, start) + 1
    opened = any(before.rfind(a) > (before.rfind(b) if a != b else -1) and b in after for a, b in zip(_OPENING, _CLOSING))
    return text.startswith(">", line) or (opened and sum(before.count(q) for q in '"') % 2 == ('"' in before))


def features(lexicon: Lexicon, text: str | None) -> list[float]:
    """What the finds in a text amount to: terms, misspelled ones and quoted ones, also by length."""
    lower = (text or "").lower()
    words = _WORD.findall(lower)
    hits = lexicon.hits(set(words))
    exact = wrong = quoted = 0.0
    if hits:
        for found in re.finditer(rf"\b(?:{'|'.join(hits)})\b", lower):
            a, b = hits[found.group()]
            if _quoted(lower, *found.span()):
                quoted += a + b
            else:
                exact, wrong = exact + a, wrong + b
    size = len(words) + 20
    return [math.log1p(exact), 20 * exact / size, math.log1p(wrong), 20 * wrong / size, math.log1p(quoted)]


@dataclass
class ToxicityModel:
    terms: dict[str, float]
    weights: np.ndarray

    def score(self, lexicon: Lexicon, texts: Iterator[str | None]) -> np.ndarray:
        return probability(self.weights, np.array([features(lexicon, t) for t in texts]).reshape(-1, 5))


def train(texts: list[str], labels: np.ndarray, folds: int = 4) -> ToxicityModel:
    """Learn the lexicon and the weights of its finds.

    The weights are fitted on finds from lexicons learned without the text at hand, so that
    terms seen by chance in training do not look reliable.
    """
    found = np.zeros((len(texts), 5))
    parts = [TermCounts() for _ in range(folds)]
    for i, text in enumerate(texts):
        parts[i % folds].add(text, labels[i])
    for k in range(folds):
        lexicon = Lexicon(learn_lexicon(parts[:k] + parts[k + 1 :]))
        for i in range(k, len(texts), folds):
            found[i] = features(lexicon, texts[i])
    return ToxicityModel(learn_lexicon(parts), fit_logistic(found, labels))


def add_toxicity(
    docs: DataFrame, labels: DataFrame, name: str = "score", id_col: str = "doc_id", text_col: str = "text", label_col: str = "label",
    rows: int = TRAINING_ROWS,
) -> DataFrame:
    """``docs`` with its toxicity from 0 to 1 in the column ``name``, which replaces one of that name.

    ``labels`` gives some ids the label 1 (toxic) or 0; other labels are ignored. About
    ``rows`` of them, chosen by a hash of the id, train the model. Null texts count as empty
    and score like texts without finds. Without any label all scores are 0.5.
    """
    limit_batches(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label")).where("__label in (0, 1)")
    # The sample is bounded by ``rows``, so it may be broadcast and its texts collected.
    sample = (
        docs.select(F.col(id_col).alias("__id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
        .join(F.broadcast(bounded_sample(known, rows, "__id")), "__id").toPandas().sort_values(["__id", "text"])
    )
    model = train(sample["text"].tolist(), sample["__label"].to_numpy(dtype=np.int64))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @freeing
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        lexicon = Lexicon(model.terms)
        for texts in batches:
            yield pd.Series(model.score(lexicon, texts))

    return docs.withColumn(name, F.pandas_udf(scored, "double")(F.col(text_col).cast("string")))
