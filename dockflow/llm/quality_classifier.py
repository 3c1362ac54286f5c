"""A factorisation machine over hashed words and structure statistics that scores text quality."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import pandas_udf

from dockflow.session import ship_to_executors

WORD_BUCKETS = 1 << 14
BINS = 16
LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
MARKS = b"#*$%&|<>!@^~_=+{}[]\\/"


def structure(text: str) -> np.ndarray:
    """Statistics of a text's form and size, each from 0 to 1."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    n, size = max(1, len(words)), max(1, len(data))
    lines = [line for line in data.split(b"\n") if line.strip()]

    def share(chars: bytes) -> float:
        return (size - len(data.translate(None, chars))) / size

    return np.array(
        [
            np.log1p(len(data)) / 20,
            np.log1p(n) / 16,
            len(set(words)) / n,
            sum(a == b for a, b in pairwise(words)) / n,
            1 - len(set(lines)) / max(1, len(lines)),
            np.log1p(len(lines)) / 12,
            min(1, size / n / 20),
            1 - share(LETTERS),
            share(MARKS) * 4,
            share(bytes(range(65, 91))),
            share(b"0123456789") * 2,
            share(b".,;:?'\"()-") * 4,
        ]
    )


N_STATISTICS = len(structure(""))
N_FEATURES = WORD_BUCKETS + N_STATISTICS * BINS


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text with their values: its distinct words, hashed, and the bin of each statistic."""
    words = np.array([crc32(w) % WORD_BUCKETS for w in set(text.encode("utf-8", "replace").lower().split())], np.int64)
    bins = np.minimum((structure(text) * BINS).astype(np.int64), BINS - 1)
    bins += WORD_BUCKETS + BINS * np.arange(N_STATISTICS)
    values = np.concatenate([np.full(len(words), 1 / np.sqrt(max(1, len(words)))), np.full(N_STATISTICS, 0.5)])
    return np.concatenate([words, bins]), values.astype(np.float32)


@dataclass
class FactorisationMachine:
    """score = bias + sum of w_i x_i + sum over pairs of <v_i, v_j> x_i x_j, as a logit."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logit(self, numbers: np.ndarray, values: np.ndarray) -> float:
        """In time linear in the features: half of (the sum's square less the squares' sum) is the sum over pairs."""
        scaled = self.factors[numbers] * values[:, None]
        total = scaled.sum(axis=0)
        pairs = 0.5 * (total @ total - (scaled * scaled).sum())
        return float(self.bias + self.weights[numbers] @ values + pairs)

    def score(self, text: str | None) -> float:
        """Probability of label 1; NULL counts as the empty text."""
        return float(1 / (1 + np.exp(-np.clip(self.logit(*features(text or "")), -30, 30))))


def fit(
    labelled: list[tuple[str, int]], rank: int = 8, epochs: int = 8, batch: int = 128, rate: float = 0.05
) -> FactorisationMachine:
    """Learn from (text, label) pairs by Adagrad on the log loss, both classes weighted alike.

    Without rows of both classes, every text scores the share of label 1, or one half.
    """
    labels = np.array([label for _, label in labelled], np.float32)
    share = labels.mean() if len(labels) else 0.5
    random = np.random.default_rng(7)
    weights = np.zeros(N_FEATURES, np.float32)
    factors = random.normal(0, 0.02, (N_FEATURES, rank)).astype(np.float32)
    if len(set(labels)) < 2:
        return FactorisationMachine(float(np.clip(40 * share - 20, -20, 20)), weights, factors * 0)
    rows = [features(text) for text, _ in labelled]
    cost = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    bias, seen_bias = 0.0, 1e-6
    seen_w, seen_v = np.full(N_FEATURES, 1e-6, np.float32), np.full((N_FEATURES, rank), 1e-6, np.float32)
    for _ in range(epochs):
        for chosen in np.array_split(random.permutation(len(rows)), -(-len(rows) // batch)):
            numbers = np.concatenate([rows[i][0] for i in chosen])
            values = np.concatenate([rows[i][1] for i in chosen])
            lengths = np.array([len(rows[i][0]) for i in chosen])
            starts, row = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(chosen)), lengths)
            scaled = factors[numbers] * values[:, None]
            total = np.add.reduceat(scaled, starts)
            pairs = 0.5 * ((total**2).sum(axis=1) - np.add.reduceat((scaled**2).sum(axis=1), starts))
            logit = bias + np.add.reduceat(weights[numbers] * values, starts) + pairs
            slope = cost[chosen] * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[chosen]) / len(chosen)
            by_value = slope[row] * values
            grad_w = np.bincount(numbers, by_value, N_FEATURES) + 1e-6 * weights
            push = by_value[:, None] * (total[row] - scaled)
            grad_v = np.stack([np.bincount(numbers, push[:, f], N_FEATURES) for f in range(rank)], axis=1) + 1e-6 * factors
            seen_bias += slope.sum() ** 2
            seen_w += grad_w**2
            seen_v += grad_v**2
            bias -= rate * slope.sum() / seen_bias**0.5
            weights -= (rate * grad_w / np.sqrt(seen_w)).astype(np.float32)
            factors -= (rate * grad_v / np.sqrt(seen_v)).astype(np.float32)
    return FactorisationMachine(float(bias), weights, factors)


def quality_scores(spark: SparkSession, model: FactorisationMachine, text: Column) -> Column:
    """The model's probability, for each text of a column, that its quality is good; the model has a fixed size."""
    ship_to_executors(spark)
    sent = spark.sparkContext.broadcast(model)

    @pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield part.map(sent.value.score).astype(float)

    return scores(text)
