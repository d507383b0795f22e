"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

A document is a bag of sentences. Each sentence has a probability of its own, and a document is toxic unless
all of its sentences are harmless: ``1 - product(1 - p)``. The likelihood of the document labels under this
noisy-or trains the weights of the sentences' words, so no sentence needs a label.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewise.llm.labelled import training_sample

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
_EDGES = re.compile(r"^\W+|\W+$")
#: Words remembered by a scoring task.
REMEMBERED = 200_000


@lru_cache(maxsize=50_000)
def word_features(word: str) -> tuple[str, ...]:
    """A word and its beginnings: inflected forms of an insult share them."""
    word = _EDGES.sub("", word.lower())
    return tuple(dict.fromkeys((word, *(word[:n] + "-" for n in (4, 5, 6) if len(word) > n)))) if word else ()


@dataclass
class ToxicityModel:
    """Weights of words and word beginnings, and the log-odds that they add to.

    A sentence without any of them is harmless: however long a clean text is, its score stays 0.
    """

    weights: dict[str, float]
    bias: float

    def __post_init__(self) -> None:
        self._known: dict[str, float] = {}

    def __getstate__(self):
        return {"weights": self.weights, "bias": self.bias, "_known": {}}

    def _weight(self, word: str) -> float:
        value = self._known.get(word)
        if value is None:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            value = self._known[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return value

    def forget(self) -> None:
        """Drops remembered words: a Python worker lives on after its task."""
        self._known.clear()
        word_features.cache_clear()

    def sentence_logits(self, sentences: list[str]) -> np.ndarray:
        weight = self._weight
        evidence = np.array([sum(map(weight, set(s.split()))) for s in sentences], float)
        return np.where(evidence > 0, evidence + self.bias, -np.inf)

    def document_score(self, text: str | None) -> float:
        """0 to 1; 0 for a text without words."""
        logits = self.sentence_logits(SENTENCE_END.split(text or ""))
        return float(-np.expm1(-np.logaddexp(0, logits).sum()))


def train_toxicity(texts: list[str], labels: list[int], features: int = 20_000, steps: int = 400) -> ToxicityModel:
    """Fits the noisy-or to document labels by Adam, on the features that are commonest in toxic documents.

    With documents of one class only, or none, the model knows no words and gives every text the same low score.
    """
    words = lambda text: {f for w in set(text.split()) for f in word_features(w)}
    toxic, clean, n = Counter(), Counter(), Counter(labels)
    for text in (t for t, y in zip(texts, labels) if y):
        toxic.update(words(text))
    toxic = Counter({f: c for f, c in toxic.items() if c >= 3})
    for text in (t for t, y in zip(texts, labels) if not y):
        clean.update(words(text) & toxic.keys())
    odds = {f: (c + 0.5) / (n[1] + 1) / ((clean[f] + 0.5) / (n[0] + 1)) for f, c in toxic.items()}
    chosen = sorted((f for f in odds if odds[f] > 2), key=lambda f: (-odds[f], f))[:features]
    if not chosen or not n[0]:
        return ToxicityModel({}, -12.0)
    column = {f: i for i, f in enumerate(chosen)}
    row, col, doc = [], [], []
    for d, text in enumerate(texts):
        for s in SENTENCE_END.split(text):
            if not (found := {column[f] for f in words(s) if f in column}):
                continue
            row += [len(doc)] * len(found)
            col += found
            doc.append(d)
    row, col, doc, y = np.array(row, np.int64), np.array(col, np.int64), np.array(doc, np.int64), np.array(labels)
    w = np.zeros(len(chosen) + 1)
    w[-1] = -4.0
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        logits = np.bincount(row, w[col], len(doc)) + w[-1]
        harmless = np.bincount(doc, np.logaddexp(0, logits), len(y))  # -log of the chance that no sentence is toxic
        pull = np.where(y == 1, 1 / np.expm1(np.clip(harmless, 1e-9, 50)), -1.0)[doc] / (1 + np.exp(-logits))
        slope = np.append(np.bincount(col, pull[row], len(chosen)), pull.sum()) / len(y)
        slope[:-1] -= 2e-5 * w[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        w[:-1] = np.maximum(w[:-1], 0)  # a word can offend, not excuse
    return ToxicityModel({f: float(v) for f, v in zip(chosen, w) if v > 0.05}, float(w[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from a bounded sample of ``labels.toxic``; held-out ids take no part."""
    return train_toxicity(*training_sample(docs, labels, "toxic"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with ``column`` from 0 to 1, from the whole text alone. NULL counts as the empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        try:
            for texts in batches:
                yield pd.Series([model.document_score(t) for t in texts], dtype=float)
        finally:
            model.forget()

    return docs.withColumn(column, score("text"))


def offending_sentences(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """(doc_id, sentence, first_char, probability) of every sentence at or above ``threshold``."""
    kinds = "array<struct<sentence:string,first_char:int,probability:double>>"

    @F.pandas_udf(kinds)
    def located(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            ends = [m.span() for m in SENTENCE_END.finditer(text or "")]
            starts = [0, *(e for _, e in ends)]
            sentences = [text[a:b] for a, b in zip(starts, [*(s for s, _ in ends), len(text or "")])] if text else []
            chances = 1 / (1 + np.exp(-model.sentence_logits(sentences)))
            out.append([{"sentence": s, "first_char": a, "probability": float(p)} for s, a, p in zip(sentences, starts, chances) if p >= threshold])
        return pd.Series(out)

    return docs.select("doc_id", F.explode(located("text")).alias("s")).select("doc_id", "s.*")
