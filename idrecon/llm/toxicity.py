"""Toxic text: character n-gram embeddings averaged into a linear softmax, trained jointly.

A text is the mean of the embeddings of its character n-grams (three to six letters, with word edges), so a
misspelling never seen in training still shares most n-grams with the word it hides. Embeddings and softmax are
trained together on a bounded labelled sample. After training, each n-gram's embedding times the softmax
weights is one number, and scoring a text of any length is the mean of those numbers.

Missing and empty texts have no n-grams and get the score of the bias alone.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idrecon.llm.words import labelled_sample

GRAMS = (3, 4, 5, 6)
BUCKET_BITS = 17
DIMENSIONS = 4
# Labelled rows of each class that training reads.
PER_CLASS = 2500

# ASCII letters and digits stand for themselves, all other ASCII characters for a space.
_ASCII = np.array([ord(c) if c.isalnum() else 32 for c in map(chr, range(128))], np.uint32)


def gram_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of all character n-grams of a text, repeats included. N-grams may touch a word edge only at
    their own ends."""
    letters = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.where(letters < 128, _ASCII[letters & 127], letters)
    edges = np.cumsum(letters == 32, dtype=np.int32)
    found = []
    for n in GRAMS:
        count = letters.size - n + 1
        if count <= 0:
            continue
        mixed = np.full(count, n, np.uint32)
        for i in range(n):
            mixed = mixed * np.uint32(0x01000193) + letters[i : i + count]
        inside = edges[n - 2 : n - 2 + count] == edges[:count]
        found.append((mixed[inside] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: each n-gram bucket's share in the log-odds of the toxic class."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        grams = gram_buckets(text)
        odds = self.bias + (float(self.weights[grams].mean()) if grams.size else 0.0)
        return float(1.0 / (1.0 + np.exp(-np.clip(odds, -500, 500))))


def fit(examples: Iterable[tuple[str, int]], epochs: int = 5, batch: int = 64, rate: float = 0.1,
        gain: float = 10.0, decay: float = 1e-4, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax with Adam on (text, 0 or 1) rows. Without rows every score is 0.5.

    ``gain`` scales the mean embedding, so that a few telling words in a long text can still decide.
    """
    rows = [(*np.unique(gram_buckets(text), return_counts=True), int(label)) for text, label in examples]
    rows = [(ids, (gain * n / n.sum()).astype(np.float32), label) for ids, n, label in rows if ids.size]
    buckets = 1 << BUCKET_BITS
    if not rows:
        return ToxicityModel(np.zeros(buckets, np.float32), 0.0)
    random = np.random.default_rng(seed)
    state = {
        "embedding": random.normal(0, 0.1, (buckets, DIMENSIONS)).astype(np.float32),
        "softmax": random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32),
        "bias": np.zeros(2, np.float32),
    }
    first = {name: np.zeros_like(value) for name, value in state.items()}
    second = {name: np.zeros_like(value) for name, value in state.items()}
    step, steps = 0, epochs * -(-len(rows) // batch)
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for start in range(0, len(rows), batch):
            chosen = [rows[i] for i in order[start : start + batch]]
            ids = np.concatenate([row[0] for row in chosen])
            share = np.concatenate([row[1] for row in chosen])
            owner = np.repeat(np.arange(len(chosen)), [row[0].size for row in chosen])
            starts = np.searchsorted(owner, np.arange(len(chosen)))
            mean = np.add.reduceat(state["embedding"][ids] * share[:, None], starts, axis=0)
            logits = mean @ state["softmax"] + state["bias"]
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), [row[2] for row in chosen]] -= 1
            error /= len(chosen)
            back = (error @ state["softmax"].T)[owner] * share[:, None]
            gradient = {
                "embedding": np.stack([np.bincount(ids, back[:, d], buckets) for d in range(DIMENSIONS)], axis=1),
                "softmax": mean.T @ error,
                "bias": error.sum(axis=0),
            }
            step += 1
            pace = rate * (1 - (step - 1) / steps)
            for name, value in state.items():
                slope = gradient[name].astype(np.float32) + decay * value
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope * slope - second[name])
                value -= pace * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6)
    toxic = state["softmax"][:, 1] - state["softmax"][:, 0]
    return ToxicityModel(gain * (state["embedding"] @ toxic), float(state["bias"][1] - state["bias"][0]))


def learn_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit on about ``per_class`` rows of each class of ``labels`` (doc_id, toxic).

    The sample holds more of the rarer class than the labels do; the bias is moved back to the labels' shares.
    """
    examples, shares = labelled_sample(documents, labels, "toxic", per_class)
    model = fit(examples)
    if len(shares) < 2:
        return model
    return ToxicityModel(model.weights, model.bias + float(np.log(shares[0] / shares[1])))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The probability that a text is toxic, 0 to 1; whole texts are read, missing ones count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)

    return score(F.coalesce(text, F.lit("")))
