"""Quality of documents from a linear-chain conditional random field over their lines.

Every line is good or bad. Its own features and those of the lines before and after it speak for either, and
neighbouring lines tend to agree. Forward-backward sums give each line's probability of being good; their mean,
weighted by the lines' lengths, is the quality of the document.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewise.llm.labelled import training_sample

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"
_STOPS = b".,;:'\"?-()"
_SYMBOLS = bytes(c for c in range(0x21, 0x7F) if not chr(c).isalnum() and c not in _STOPS)
N_OWN = 11


def line_features(line: str) -> tuple[float, ...]:
    """Shares of character kinds, and how much the line repeats itself."""
    data = line.encode()
    words = data.split()
    n, m = len(data) or 1, len(words) or 1
    share = lambda kind: (len(data) - len(data.translate(None, kind))) / n
    symbols = share(_SYMBOLS)
    same = sum(map(eq, words, words[1:])) / m
    return (
        1.0, symbols, float(symbols > 0.05), share(_UPPER), share(_DIGITS), share(_STOPS), len(set(words)) / m, same,
        float(same > 0.2), min(n / m, 40) / 10, np.log1p(m),
    )


def document_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(features, lengths) of the lines that aren't blank; a text without any has one empty line."""
    lines = [x for x in (text or "").split("\n") if x and not x.isspace()] or [""]
    own = np.array([line_features(x) for x in lines])
    around = np.zeros((len(lines), 2 * N_OWN))
    around[1:, :N_OWN] = own[:-1]
    around[:-1, N_OWN:] = own[1:]
    return np.hstack([own, around]), np.array([len(x) or 1 for x in lines], float)


@dataclass
class QualityModel:
    """Weights of the features for "good", and of each pair of neighbouring labels (bad, good)."""

    weights: np.ndarray
    moves: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def line_chances(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return marginals(((features - self.centre) / self.scale) @ self.weights, self.moves, sizes)[0]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """0 to 1 for each text."""
        found = [document_features(t) for t in texts]
        sizes = np.array([len(n) for _, n in found])
        good = self.line_chances(np.vstack([x for x, _ in found]), sizes)
        lengths, doc = np.concatenate([n for _, n in found]), np.repeat(np.arange(len(texts)), sizes)
        return np.clip(np.bincount(doc, good * lengths) / np.bincount(doc, lengths), 0, 1)


def marginals(logits: np.ndarray, moves: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many documents at once, whose lines stand end to end.

    Gives each line's probability of being good, and the expected number of each pair of neighbouring labels.
    """
    order = np.argsort(-sizes, kind="stable")
    first, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    own = np.stack([np.zeros(len(logits)), logits], axis=1)
    forward, back = own.copy(), np.zeros_like(own)
    active = [np.searchsorted(-sizes, -t, side="left") for t in range(int(sizes[0]))]  # documents with more than t lines
    for t in range(1, int(sizes[0])):
        at = first[: active[t]] + t
        forward[at] += np.logaddexp(forward[at - 1][:, :1] + moves[0], forward[at - 1][:, 1:] + moves[1])
    for t in range(int(sizes[0]) - 1, 0, -1):
        at = first[: active[t]] + t
        after = own[at] + back[at]
        back[at - 1] = np.logaddexp(moves[:, 0] + after[:, :1], moves[:, 1] + after[:, 1:])
    both = forward + back
    good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500)))
    later = np.ones(len(logits), bool)
    later[first] = False
    at = np.flatnonzero(later)
    total = np.logaddexp(both[at, 0], both[at, 1])
    pairs = forward[at - 1][:, :, None] + moves + (own[at] + back[at])[:, None, :] - total[:, None, None]
    return good, np.exp(pairs).sum(axis=0)


def train_quality(texts: list[str], labels: list[int], steps: int = 300) -> QualityModel:
    """Fits the field by Adam; every line of a training document has the document's label.

    Without training documents every text scores 0.5.
    """
    width = 3 * N_OWN
    if not texts:
        return QualityModel(np.zeros(width), np.zeros((2, 2)), np.zeros(width), np.ones(width))
    found = [document_features(t) for t in texts]
    x, sizes = np.vstack([f for f, _ in found]), np.array([len(n) for _, n in found])
    centre, scale = x.mean(axis=0), x.std(axis=0)
    centre[scale < 1e-9], scale[scale < 1e-9] = 0, 1
    x = (x - centre) / scale
    y = np.repeat(np.array(labels, float), sizes)
    per_line = np.repeat(1 / sizes, sizes)  # a long document counts no more than a short one
    truth = np.array([[((1 - np.array(labels)) * (sizes - 1)).sum(), 0], [0, (np.array(labels) * (sizes - 1)).sum()]], float)
    w, first, second = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for step in range(1, steps + 1):
        good, pairs = marginals(x @ w[:width], w[width:].reshape(2, 2), sizes)
        slope = np.append(x.T @ ((y - good) * per_line) / len(sizes), ((truth - pairs) / len(y)).ravel()) - 1e-3 * w
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w += 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return QualityModel(w[:width], w[width:].reshape(2, 2), centre, scale)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learns from a bounded sample of ``labels.quality``; held-out ids take no part."""
    return train_quality(*training_sample(docs, labels, "quality"))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality`` from 0 to 1, from the whole text alone. NULL counts as the empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        some = texts.tolist()
        return pd.Series(np.concatenate([model.scores(some[i : i + 500]) for i in range(0, len(some), 500)] or [[]]))

    return docs.withColumn("quality", score("text"))
