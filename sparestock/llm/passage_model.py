"""Document quality from passages, by attention-based multiple-instance learning.

Only whole documents have labels.  Every passage of a text is encoded, a gated
attention weighs the passages, and the weighted sum is scored.  Encoder,
attention and score are learned together from the documents' labels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparestock.llm.tables import add_columns
from sparestock.llm.toxicity import labelled_sample
from sparestock.llm.words import word_hashes

PASSAGE_WORDS = 64
SAMPLE_DOCUMENTS = 4000
_HIDDEN, _GATES = 16, 8
# Kinds of bytes: small letters, capitals, digits, line ends, other blanks, not ASCII, and each punctuation mark.
_PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum()]
_KINDS = np.full(256, 4)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[10], _KINDS[128:] = 0, 1, 2, 3, 5
_KINDS[_PUNCTUATION] = 6 + np.arange(len(_PUNCTUATION))
_N_KINDS = 6 + len(_PUNCTUATION)
FEATURES = _N_KINDS + 2


def passages(text: str | None) -> np.ndarray:
    """One row of features for each run of PASSAGE_WORDS words; a text without words has one row of zeros.

    Features are the kinds of characters per word, the share of distinct
    words, and the passage's share of a full one.
    """
    words = next(word_hashes([text]))
    if len(words) == 0:
        return np.zeros((1, FEATURES))
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    kinds = _KINDS[data]
    inside = ~np.isin(data, [9, 10, 11, 12, 13, 32])
    starts = inside & ~np.concatenate(([False], inside[:-1]))
    passage = np.maximum(np.cumsum(starts) - 1, 0) // PASSAGE_WORDS
    n = passage[-1] + 1
    sizes = np.bincount(np.arange(len(words)) // PASSAGE_WORDS, minlength=n)
    counts = np.bincount(passage * _N_KINDS + kinds, minlength=n * _N_KINDS).reshape(n, _N_KINDS)
    cuts = range(0, len(words), PASSAGE_WORDS)
    distinct = np.array([len(set(words[i : i + PASSAGE_WORDS].tolist())) for i in cuts])
    return np.column_stack([np.log1p(counts / sizes[:, None]), distinct / sizes, sizes / PASSAGE_WORDS])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class PassageModel:
    """Weights of the encoder, the gated attention and the score."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES + 1, _HIDDEN), "content": (_HIDDEN, _GATES), "gate": (_HIDDEN, _GATES)}
        self.weights = {name: draw.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()}
        self.weights |= {"attend": draw.normal(0, 0.3, _GATES), "score": draw.normal(0, 0.3, _HIDDEN + 1)}
        self.mean, self.spread = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, bags: list[np.ndarray]) -> dict[str, np.ndarray]:
        w, first = self.weights, np.cumsum([0, *(len(bag) for bag in bags[:-1])])
        bag_of = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
        x = np.column_stack([(np.concatenate(bags) - self.mean) / self.spread, np.ones(len(bag_of))])
        h = np.tanh(x @ w["encode"])
        content, gate = np.tanh(h @ w["content"]), _sigmoid(h @ w["gate"])
        pull = (content * gate) @ w["attend"]
        force = np.exp(pull - np.maximum.reduceat(pull, first)[bag_of])
        share = force / np.add.reduceat(force, first)[bag_of]
        pooled = np.column_stack([np.add.reduceat(share[:, None] * h, first), np.ones(len(bags))])
        return {"x": x, "h": h, "content": content, "gate": gate, "share": share, "pooled": pooled, "bag_of": bag_of, "first": first}

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for each document, given by its passages."""
        return _sigmoid(self._forward(bags)["pooled"] @ self.weights["score"])

    def _slopes(self, bags: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(bags)
        error = (_sigmoid(f["pooled"] @ w["score"]) - labels) / len(labels)
        to_pooled = (error[:, None] * w["score"][:-1])[f["bag_of"]]
        worth = (to_pooled * f["h"]).sum(axis=1)
        to_pull = f["share"] * (worth - np.add.reduceat(f["share"] * worth, f["first"])[f["bag_of"]])
        to_both = to_pull[:, None] * w["attend"]
        to_content = to_both * f["gate"] * (1 - f["content"] ** 2)
        to_gate = to_both * f["content"] * f["gate"] * (1 - f["gate"])
        to_h = f["share"][:, None] * to_pooled + to_content @ w["content"].T + to_gate @ w["gate"].T
        return {
            "score": f["pooled"].T @ error,
            "attend": (f["content"] * f["gate"]).T @ to_pull,
            "content": f["h"].T @ to_content,
            "gate": f["h"].T @ to_gate,
            "encode": f["x"].T @ (to_h * (1 - f["h"] ** 2)),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.01) -> PassageModel:
        """Adam steps over shuffled batches; without examples the first weights stay."""
        if len(bags) == 0:
            return self
        rows = np.concatenate(bags)
        self.mean, self.spread = rows.mean(axis=0), rows.std(axis=0) + 0.05
        speed = {name: np.zeros_like(w) for name, w in self.weights.items()}
        power = {name: np.zeros_like(w) for name, w in self.weights.items()}
        draw, step = np.random.default_rng(1), 0
        for _ in range(epochs):
            order = draw.permutation(len(bags))
            for start in range(0, len(order), batch):
                chosen, step = order[start : start + batch], step + 1
                for name, slope in self._slopes([bags[i] for i in chosen], labels[chosen]).items():
                    slope = slope + 1e-4 * self.weights[name]
                    speed[name] = 0.9 * speed[name] + 0.1 * slope
                    power[name] = 0.99 * power[name] + 0.01 * slope**2
                    self.weights[name] -= rate * speed[name] / (1 - 0.9**step) / (np.sqrt(power[name] / (1 - 0.99**step)) + 1e-8)
        return self


def learn_quality(docs: DataFrame, labels: DataFrame) -> PassageModel:
    """Fit a model to the documents that ``labels`` (``doc_id, quality``) marks, or to SAMPLE_DOCUMENTS of them."""
    sample = labelled_sample(docs, labels, "quality", SAMPLE_DOCUMENTS).collect()
    return PassageModel().fit([passages(row.text) for row in sample], np.array([float(row.label) for row in sample]))


def score_quality(docs: DataFrame, model: PassageModel) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality, from the whole text alone; null counts as empty."""
    rate = lambda batch: [pa.array(model.score([passages(text) for text in batch.column("text").to_pylist()]))]
    return add_columns(docs, "score double", rate)
