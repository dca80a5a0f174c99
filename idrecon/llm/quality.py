"""Text quality without labels: weak heuristics, their accuracies, and a linear scorer that learns from both.

Each heuristic votes a text good, poor or abstains. How far each can be trusted is estimated by expectation
maximisation from how the heuristics agree over all documents and sources: only the counts of vote patterns are needed.
The pattern's posterior probability then labels a bounded sample, on which a linear scorer over hashed word shapes is
trained. The scorer sees finer signs than the heuristics, and it also judges texts on which all of them abstain.

Missing and empty texts score as the scorer's bias says. Documents without a source count as one source.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idrecon.llm.words import whole_text
from idrecon.sources.snapshots import work_root

BUCKETS = 1 << 14
SAMPLE_DOCUMENTS = 4000
# Where a source says little, good texts are expected to set off a heuristic this rarely. The expectation weighs as much
# as so many documents and this share of the source's own.
FALSE_ALARMS = 0.001
PRIOR_DOCUMENTS, PRIOR_SHARE = 100, 0.5
# How much more the overall share of poor texts counts for a source than its own.
LEVELLING = 2
# Sources with at least this share of all documents have false alarms of their own; the others share theirs.
SOURCE_SHARE = 0.001
GOOD, POOR, ABSTAIN = 1, 0, -1

Pattern = tuple[str | None, tuple[int, ...]]  # source and votes

_DIGITS = bytes.maketrans(b"123456789", b"000000000")
_SHAPES = bytes.maketrans(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)),
                          b"A" * 26 + b"a" * 26 + b"a" * 128)
_RUNS = re.compile(rb"([Aa0])\1+")


def _measures(text: str) -> list[tuple[float, float, float]]:
    """(value, good up to, poor from) of each heuristic."""
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    raw = text.encode().translate(_DIGITS)
    shape = raw.translate(_SHAPES)
    letters = shape.count(b"a") + shape.count(b"A")
    spaces = sum(map(shape.count, (b" ", b"\n", b"\t")))
    marks = len(shape) - letters - spaces - shape.count(b"0")
    count = max(1, len(words))
    return [
        (marks / max(1, len(shape) - spaces), 0.06, 0.15),  # punctuation and symbols among all signs
        (shape.count(b"A") / max(1, letters), 0.15, 0.4),  # capitals among letters
        (1 - len(set(lines)) / max(1, len(lines)), 0.1, 0.3),  # repeated lines
        (sum(map(str.__eq__, words, words[1:])) / count, 0.02, 0.15),  # words that repeat the one before
        (sum(not re.search(r"\w", word) for word in words) / count, 0.03, 0.15),  # words without letter or digit
        (raw.count(b"0") / max(1, len(raw)), 0.05, 0.25),  # digits
        (raw.count(b"!") / count, 0.1, 0.4),  # exclamation marks by word
    ]


def votes(text: str | None) -> list[int]:
    """Each heuristic's vote; all abstain on texts of fewer than five words."""
    measures = _measures(text or "")
    if len((text or "").split()) < 5:
        return [ABSTAIN] * len(measures)
    return [GOOD if value <= good else POOR if value >= poor else ABSTAIN for value, good, poor in measures]


def posteriors(patterns: Mapping[Pattern, int], rounds: int = 200) -> dict[Pattern, float]:
    """The probability that a text of each source and vote pattern is good, with the heuristics' accuracies fitted to
    the counts of all patterns.

    How often each set of flaws marks a poor text is the same for all sources, while the share of poor texts varies
    somewhat between them. How often each heuristic votes poor on good texts is estimated for every source, so a flaw
    that is far more frequent in one source than in others is taken for that source's style. A flaw that is as frequent
    everywhere stays a flaw. Texts without a flaw count as good.
    """
    if not patterns:
        return {}
    names = {source: i for i, source in enumerate(dict.fromkeys(source for source, _ in patterns))}
    at = np.array([names[source] for source, _ in patterns])
    table, weight = np.array([votes for _, votes in patterns]), np.array(list(patterns.values()), float)
    poor, cast = (table == POOR).astype(float), (table != ABSTAIN).astype(float)
    flaws = (poor @ (1 << np.arange(table.shape[1]))).astype(int)  # the set of heuristics that voted poor, as bits

    def by_source(values: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(names), values.shape[1]))
        np.add.at(sums, at, values)
        return sums

    documents = by_source(weight[:, None])
    prior = PRIOR_DOCUMENTS + PRIOR_SHARE * documents
    good = np.where(flaws > 0, 0.02, 0.98)
    for _ in range(rounds):
        bad = weight * (1 - good) * (flaws > 0)
        kinds = np.bincount(flaws, bad) / max(bad.sum(), 1e-9)
        level = (by_source(bad[:, None]) / documents + LEVELLING * bad.sum() / weight.sum())[at, 0] / (1 + LEVELLING)
        sure = (weight * good)[:, None]
        alarm = ((by_source(sure * poor) + FALSE_ALARMS * prior) / (by_source(sure * cast) + prior))[at]
        likely = np.exp((poor * np.log(alarm) + (cast - poor) * np.log(1 - alarm)).sum(axis=1)) * (1 - level)
        good = np.where(flaws > 0, likely / (likely + level * kinds[flaws] + 1e-300), 0.98)
    return {pattern: float(p) for pattern, p in zip(patterns, good, strict=True)}


def shape_buckets(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the shapes of a text's words, with their shares, and of its votes. A shape keeps symbols and
    shortens runs of letters or digits."""
    shapes = Counter((text or "").encode().translate(_DIGITS).translate(_SHAPES).split())
    short: Counter[bytes] = Counter()
    for shape, times in shapes.items():
        short[_RUNS.sub(rb"\1\1", shape)] += times
    total = max(1, short.total())
    names = [*short, *(b"vote %d %d" % pair for pair in enumerate(votes(text)))]
    shares = [times / total for times in short.values()] + [0.2] * (len(names) - len(short))
    return np.array([zlib.crc32(name) % BUCKETS for name in names]), np.array(shares)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        buckets, shares = shape_buckets(text)
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[buckets] @ shares, -50, 50))))


def fit(examples: Iterable[tuple[str, float]], epochs: int = 20, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Logistic regression on (text, probability of being good) rows, by AdaGrad."""
    rows = [(*shape_buckets(text), good) for text, good in examples]
    weights, bias, squares, bias_square = np.zeros(BUCKETS), 0.0, np.full(BUCKETS, 1e-6), 1e-6
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            buckets, shares, good = rows[i]
            error = 1 / (1 + np.exp(-np.clip(bias + weights[buckets] @ shares, -50, 50))) - good
            slope = error * shares
            squares[buckets] += slope * slope
            weights[buckets] -= rate * slope / np.sqrt(squares[buckets])
            bias_square += error * error
            bias -= rate * error / np.sqrt(bias_square)
    return QualityModel(weights, float(bias))


def learn_quality(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS, source: str = "source") -> QualityModel:
    """Estimate the heuristics over all documents, then train the scorer on about ``sample`` of them."""
    work_root(documents.sparkSession)

    @F.pandas_udf("array<int>")
    def vote(texts: pd.Series) -> pd.Series:
        return texts.map(votes)

    texts = documents.select("doc_id", whole_text().alias("text"), F.coalesce(F.col(source), F.lit("")).alias("source"))
    counted = texts.select("source", vote("text").alias("votes")).groupBy("source", "votes").count().checkpoint()
    total = counted.agg(F.sum("count")).first()[0] or 0
    large = F.broadcast(counted.groupBy("source").agg(F.sum("count").alias("count")).where(  # at most 1 / SOURCE_SHARE rows
        F.col("count") >= SOURCE_SHARE * total).select("source", F.col("source").alias("named")))
    patterns = counted.join(large, "source", "left").groupBy("named", "votes").agg(F.sum("count").alias("count")).collect()
    good = posteriors({(row["named"], tuple(row["votes"])): row["count"] for row in sorted(
        patterns, key=lambda row: (row["named"] or "", row["named"] is None, row["votes"]))})
    share = min(1.0, sample / max(1, total))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(13)), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))
    rows = texts.where(drawn).join(large, "source", "left").select("text", "named").collect()
    return fit(sorted((row["text"], good[row["named"], tuple(votes(row["text"]))]) for row in rows))


def quality(model: QualityModel, text: Column) -> Column:
    """The probability that a text is good, 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)

    return score(F.coalesce(text, F.lit("")))
