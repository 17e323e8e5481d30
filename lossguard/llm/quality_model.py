"""Quality classifier learnt from trusted good documents and unlabelled web text.

Positive-unlabelled learning: no document needs to be known as bad. The
unlabelled text is a mixture of good and bad, so the risk on bad documents is
the risk on all text less the good documents' part of it, which the class prior
weighs. That difference is kept from going below zero (the non-negative unbiased
risk), or the model could drive it down by learning the good documents by heart.
The class prior is estimated from the same two samples (``estimate_prior``).

A text is described by the shares of its bytes and of the steps between kinds
of characters, which the order of letters, marks and spaces leaves in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest samples of trusted and of unlabelled documents that the model is fitted on.
MAX_GOOD, MAX_UNLABELLED = 8_000, 16_000
ACCEPT_FROM = 0.3
_STEPS, _RATE, _DECAY = 600, 0.05, 1e-4
#: Bytes that count as a kind of their own; others are letters, capitals, digits, marks or beyond ASCII.
_OWN_KIND = b" \n.,"


def _kinds() -> np.ndarray:
    kinds = np.full(256, 4)
    kinds[ord("a"):ord("z") + 1], kinds[ord("A"):ord("Z") + 1], kinds[ord("0"):ord("9") + 1], kinds[128:] = 0, 1, 2, 3
    for i, byte in enumerate(_OWN_KIND):
        kinds[byte] = 5 + i
    return kinds


def describe(texts: list[str]) -> np.ndarray:
    """One row of features per text; all zero but the length for an empty one."""
    kinds, n_kinds = _kinds(), 5 + len(_OWN_KIND)
    rows = np.zeros((len(texts), 128 + n_kinds * n_kinds + 1), dtype=np.float32)
    for row, text in zip(rows, texts, strict=True):
        data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
        if len(data):
            of = kinds[data]
            row[:128] = np.bincount(data, minlength=256)[:128] / len(data)
            row[128:-1] = np.bincount(of[:-1] * n_kinds + of[1:], minlength=n_kinds * n_kinds) / len(data)
        row[-1] = np.log1p(len(data)) / 10
    rows[:, :-1] = np.sqrt(rows[:, :-1])
    return rows


@dataclass(frozen=True)
class QualityModel:
    """A linear model on standardised features; ``score`` is the probability of a good document."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def logit(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale @ self.weights + self.bias

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(describe(texts)), -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk of the logistic loss with Adam steps over all rows."""
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    good, unlabelled = (good - mean) / scale, (unlabelled - mean) / scale
    weights = np.zeros(good.shape[1] + 1)
    moment, square = np.zeros_like(weights), np.zeros_like(weights)

    def forward(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        z = x @ weights[:-1] + weights[-1]
        return np.logaddexp(0, z), 1 / (1 + np.exp(-z))

    def gradient(x: np.ndarray, by_row: np.ndarray) -> np.ndarray:
        return np.append(by_row @ x, by_row.sum()) / len(x)

    for step in range(1, _STEPS + 1):
        (loss_good, p_good), (loss_all, p_all) = forward(good), forward(unlabelled)
        as_bad = gradient(unlabelled, p_all) - prior * gradient(good, p_good)
        bad_risk = loss_all.mean() - prior * loss_good.mean()
        # Below zero the model has overfitted: step back up on that part alone.
        grad = prior * gradient(good, p_good - 1) + as_bad if bad_risk >= 0 else -as_bad
        grad[:-1] += _DECAY * weights[:-1]
        moment, square = 0.9 * moment + 0.1 * grad, 0.999 * square + 0.001 * grad ** 2
        weights -= _RATE * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, weights[:-1], float(weights[-1]))


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good documents in the unlabelled text; the rows of both must be in random order.

    Whatever ranks the texts, the part of the unlabelled ones above a bar is at
    least the prior times the part of the good ones above it. So the prior is at
    most the ratio of the two, and close to it where hardly any bad text passes.
    A model from every other row ranks the remaining rows; the bar is the one
    with the lowest ratio once its sampling error is added (confidence 90%).
    """
    model = fit(good[::2], unlabelled[::2], 0.5)
    ours, others = (np.sort(model.logit(x[1::2])) for x in (good, unlabelled))
    if not len(ours) or not len(others):
        return 0.5
    above = 1 - np.arange(len(ours)) / len(ours)
    ratio = (1 - np.searchsorted(others, ours) / len(others)) / above
    error = (np.sqrt(np.log(40) / 2 / len(ours)) + np.sqrt(np.log(40) / 2 / len(others))) / above
    return float(np.clip(ratio[np.argmin(ratio + error)], 0.01, 0.99))


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are for testing only."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on documents labelled good outside the held-out fifth, and on unlabelled ones.

    Samples are the documents with the smallest hashed ids, so a rerun gets the
    same ones. Without any good document every text scores 0.5.
    """
    trusted = labels.where(~is_held_out(F.col("doc_id")) & (F.col("quality") == 1)).select("doc_id").distinct()

    def sample(ids: DataFrame, most: int) -> np.ndarray:
        picked = ids.withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id").limit(most)
        rows = docs.select("doc_id", "text").join(picked, "doc_id").select(
            "place", "doc_id", _describe_column(F.col("text")).alias("x")).collect()
        return np.array([np.frombuffer(r["x"], dtype=np.float32) for r in sorted(rows)])

    good = sample(trusted, MAX_GOOD)
    unlabelled = sample(docs.select("doc_id").distinct(), MAX_UNLABELLED)
    if not len(good):
        width = describe([""]).shape[1]
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    return fit(good, unlabelled, estimate_prior(good, unlabelled))


def _describe_column(text: Column) -> Column:
    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in describe(texts.fillna("").tolist())], dtype=object)

    return features(text)


def score_column(text: Column, model: QualityModel) -> Column:
    """Score of each whole text, 0 to 1; NULL counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts.fillna("").tolist()))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``."""
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                         score_column(F.col("text"), train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_FROM).cast("int"))
