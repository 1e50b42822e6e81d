"""Severity of toxic language by cumulative-link ordinal regression.

Severity has ordered grades.  One weight per feature serves all thresholds
between them: P(grade > k) = sigmoid(sum of weights - threshold k).  A text's
expected severity is the sum of these probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparestock.llm.tables import add_columns
from sparestock.llm.words import term_features

# Slots in which occurrences are counted to choose features.
COUNT_SLOTS = 1 << 22
# Labelled documents that a model is fitted on at most; chosen by a hash of their ids.
SAMPLE_DOCUMENTS = 5000
GRADES = 4
# A text is toxic if it has a higher grade than 0 with this probability or more.
TOXIC_FROM = 0.4


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``text, label`` of at most ``size`` labelled documents, the same ones at every run.

    Null labels and ids are left out, and an id labelled twice counts once, with its larger label.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    # The sample has at most ``size`` narrow rows, so it can be broadcast.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class SeverityModel:
    """Weights of a few features, by their sorted hashes, and ordered thresholds between grades."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, thresholds: np.ndarray):
        self.features, self.weights, self.thresholds = features, weights, thresholds

    def above(self, documents: list[np.ndarray]) -> np.ndarray:
        """P(grade > k) for each document, given by its features, and each threshold k."""
        scores = [self.weights[np.isin(self.features, own, assume_unique=True)].sum() for own in documents]
        return _sigmoid(np.array(scores).reshape(-1, 1) - self.thresholds)


def telling_features(documents: list[np.ndarray], toxic: np.ndarray) -> list[np.ndarray]:
    """Reduce each document to features that toxic documents hold far more often than others.

    A feature stays if it occurs in four toxic documents or more, and five
    standard deviations more often than the share of toxic documents explains.
    """
    inside, overall = np.zeros(COUNT_SLOTS, np.int32), np.zeros(COUNT_SLOTS, np.int32)
    slots = lambda own: np.unique(own % np.uint64(COUNT_SLOTS)).astype(np.int64)
    for own, is_toxic in zip(documents, toxic):
        overall[slots(own)] += 1
        if is_toxic:
            inside[slots(own)] += 1
    share = toxic.mean()
    telling = (inside >= 4) & (inside - share * overall > 5 * np.sqrt(overall * share * (1 - share)))
    return [own[telling[(own % np.uint64(COUNT_SLOTS)).astype(np.int64)]] for own in documents]


def severity_grades(telling: list[np.ndarray], toxic: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """Grades for documents that are only labelled toxic or not.

    Clean ones have grade 0.  Toxic ones are split evenly over the others by
    how many telling features they hold.
    """
    found = np.array([len(own) for own in telling])
    if not toxic.any():
        return np.zeros(len(telling), np.int64)
    cuts = np.quantile(found[toxic], np.arange(1, grades - 1) / (grades - 1))
    return np.where(toxic, 1 + (found[:, None] > cuts).sum(axis=1), 0)


def fit_severity(telling: list[np.ndarray], grades: np.ndarray, steps: int = 300, sparsity: float = 2e-4) -> SeverityModel:
    """Fit by proximal gradient steps with momentum; ``sparsity`` drives the weights of idle features to zero.

    Without examples of a higher grade the model finds every text clean.
    """
    levels = int(grades.max(initial=0))
    used, column = np.unique(np.concatenate([np.empty(0, np.uint64), *telling]), return_inverse=True)
    if levels == 0:
        return SeverityModel(used, np.zeros(len(used)), np.array([20.0]))
    row = np.repeat(np.arange(len(telling)), [len(own) for own in telling])
    weights = np.zeros(len(used))
    share = np.array([(grades > k).mean() for k in range(levels)])
    thresholds = np.log((1 - share) / np.maximum(share, 1e-6))
    ahead, ahead_t, rate = weights, thresholds, 1.0
    for step in range(1, steps + 1):
        scores = np.bincount(row, ahead[column], len(telling))
        padded = np.concatenate(([-np.inf], ahead_t, [np.inf]))
        high, low = _sigmoid(padded[grades + 1] - scores), _sigmoid(padded[grades] - scores)
        likely = np.maximum(high - low, 1e-9)
        up, down = high * (1 - high) / likely, low * (1 - low) / likely
        slope = np.bincount(column, ((up - down) / len(telling))[row], len(used))
        slope_t = np.array([down[grades == k + 1].sum() - up[grades == k].sum() for k in range(levels)]) / len(telling)
        moved = ahead - rate * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * sparsity, 0)
        new_t = np.sort(ahead_t - rate * slope_t)
        momentum = (step - 1) / (step + 2)
        ahead, ahead_t = new + momentum * (new - weights), np.sort(new_t + momentum * (new_t - thresholds))
        weights, thresholds = new, new_t
    return SeverityModel(used[weights != 0], weights[weights != 0], thresholds)


def learn_severity(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit a model to the documents that ``labels`` (``doc_id, toxic``) marks, or to a bounded sample of them."""
    sample = labelled_sample(docs, labels, "toxic").collect()
    toxic = np.array([row.label == 1 for row in sample], dtype=bool)
    if not toxic.any():
        return fit_severity([], np.zeros(0, np.int64))
    # A few texts at a time, as the hashes of words take many times the space of the features.
    texts = [row.text for row in sample]
    features = [own for start in range(0, len(texts), 256) for own in term_features(texts[start : start + 256])]
    telling = telling_features(features, toxic)
    return fit_severity(telling, severity_grades(telling, toxic))


def rate_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` with ``severity`` (expected grade) and ``toxic``, which replace columns of those names.

    Whole texts are rated.  A null or empty text has the lowest severity.
    """

    def rate(batch: pa.RecordBatch) -> list[pa.Array]:
        above = model.above(list(term_features(batch.column("text").to_pylist())))
        return [pa.array(above.sum(axis=1)), pa.array(above[:, 0] >= TOXIC_FROM)]

    return add_columns(docs, "severity double, toxic boolean", rate)
