"""Text quality from trusted positives and unlabelled text alone.

A logistic model is fitted by positive-unlabelled learning: the risk of taking good text
for bad is measured on the trusted positives, and the risk on bad text as the risk on
unlabelled text less the share that its good part accounts for. That difference can't be
negative for true risks, so training steps back from it once it is (the non-negative
unbiased risk estimator). The class prior, the share of good text among all text, is
estimated beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edi_spark.llm.logistic import probability
from edi_spark.llm.sampling import bounded_sample
from edi_spark.llm.text_batches import limit_batches

#: Positives, and unlabelled texts, used for training, at most.
TRAINING_ROWS = 10_000
FEATURES = 14


def features(text: str | None) -> np.ndarray:
    """Shares of symbols, capitals, digits, repeated words and lines, and word lengths of a text."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    n, size = max(len(words), 1), max(len(data), 1)
    upper, digits = counts[65:91].sum(), counts[48:58].sum()
    letters = upper + counts[97:123].sum() + counts[128:].sum()
    stops = counts[44] + counts[46]
    marks = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum() - stops
    same = sum(a == b for a, b in zip(words, words[1:]))
    root = np.sqrt  # small shares tell as much as large ones
    return np.array([
        root(marks / size), root(upper / size), root(digits / size), root(stops / n), root(counts[33] / n), root(counts[124] / n),
        root(same / n), min(len(set(words)) / n ** 0.8, 2), 1 - len(set(lines)) / max(len(lines), 1), min((size - counts[32]) / n, 20) / 10,
        np.log1p(len(words)) / 5, float(len(words) < 5), letters / size, float(not words),
    ])


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.03) -> np.ndarray:
    """Weights (intercept first) that minimise the non-negative risk with logistic loss.

    Without positives or unlabelled rows, the weights give the prior for every text.
    """
    weights = np.zeros(good.shape[1] + 1)
    prior = min(max(prior, 0.01), 0.99)
    weights[0] = np.log(prior / (1 - prior))
    if not len(good) or not len(unlabelled):
        return weights
    one = [np.hstack([np.ones((len(x), 1)), x]) for x in (good, unlabelled)]
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p_good, p_all = probability(weights, good), probability(weights, unlabelled)
        bad_risk = -np.log1p(-p_all + 1e-12).mean() + prior * np.log1p(-p_good + 1e-12).mean()
        bad = one[1].T @ p_all / len(p_all) - prior * one[0].T @ p_good / len(p_good)
        gradient = bad - prior * one[0].T @ (1 - p_good) / len(p_good) if bad_risk >= 0 else -bad
        gradient[1:] += 1e-4 * weights[1:]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def _feature_rows(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"good": batch["good"], "row": [features(t).tolist() for t in batch["text"]]})

    return texts.mapInPandas(run, "good int, row array<double>")


def add_quality(
    docs: DataFrame, labels: DataFrame, name: str = "score", id_col: str = "doc_id", text_col: str = "text", label_col: str = "label",
    rows: int = TRAINING_ROWS,
) -> DataFrame:
    """``docs`` with its quality from 0 to 1 in the column ``name``, which replaces one of that name.

    ``labels`` gives some ids the label 1 (good) or 0; other labels are ignored. Texts with
    label 1 are the trusted positives; their share is the estimate of the class prior; label
    0 serves nothing else. Unlabelled text is drawn from all of ``docs``. Training takes about
    ``rows`` texts of each kind, chosen by a hash of the id. Null texts count as empty.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("__id"), F.col(text_col).cast("string").alias("text"))
    known = labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("good")).where("good in (0, 1)")
    prior = known.agg(F.avg("good")).first()[0]
    # Both samples are bounded by ``rows``, so one may be broadcast and the features of both collected.
    good = texts.join(F.broadcast(bounded_sample(known.where("good = 1"), rows, "__id")), "__id")
    sample = _feature_rows(
        good.select("text", "good").union(bounded_sample(texts, rows, "__id").select("text", F.lit(0).alias("good")))
    ).toPandas()
    table = np.array(sample["row"].tolist()).reshape(-1, FEATURES)
    is_good = sample["good"].to_numpy() == 1
    weights = fit_positive_unlabelled(table[is_good], table[~is_good], 0.5 if prior is None else prior)

    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(probability(weights, np.array([features(t) for t in texts]).reshape(-1, FEATURES)))

    return docs.withColumn(name, F.pandas_udf(scored, "double")(F.col(text_col).cast("string")))
