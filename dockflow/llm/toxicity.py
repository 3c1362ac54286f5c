"""Toxicity of texts by a bidirectional gated recurrent network over words and their characters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import pandas_udf

from dockflow.session import ship_to_executors

WINDOW, STRIDE = 64, 48
BUCKETS = 1 << 14
WORD_DIM, CHAR_DIM, HIDDEN = 4, 12, 8
GRAMS = (3, 5)
REMEMBERED = 400_000
WORDS_AT_ONCE = 4096
WINDOWS_AT_ONCE = 1024
MARKS = b".,;:!?%&#*$|\"'()[]-_"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text, split at ASCII white space; NULL has none."""
    return (text or "").lower().encode("utf-8", "replace").split()


def word_inputs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its bucket, and the buckets of its character n-grams, flat, with each word's start there.

    The n-grams run over the word without marks at its ends, between two border
    signs. Where one would pass the word's end stands the number ``BUCKETS``.
    """
    bare = [word.strip(MARKS) for word in words]
    buckets = np.array([crc32(word) % BUCKETS for word in bare], np.int64)
    flat = np.frombuffer(b"".join([b"^%b$" % word for word in bare]), np.uint8).astype(np.uint32)
    lengths = np.fromiter(map(len, bare), np.int64, len(bare)) + 2
    starts = np.cumsum(lengths) - lengths
    left = np.repeat(starts + lengths, lengths) - np.arange(len(flat))  # signs up to the word's end
    grams = np.empty((len(flat), len(GRAMS)), np.int64)
    for column, n in enumerate(GRAMS):
        code = np.full(len(flat), n, np.uint32)
        for i in range(n):
            code = (code ^ np.roll(flat, -i)) * np.uint32(0x01000193)
        grams[:, column] = np.where(left >= n, (code >> np.uint32(9)) % BUCKETS, BUCKETS)
    return buckets, grams.ravel(), starts * len(GRAMS)


def windows_of(n_words: int) -> np.ndarray:
    """Starts of the overlapping windows that together cover ``n_words`` words; one at least."""
    return np.arange(0, max(1, n_words - WINDOW + STRIDE), STRIDE)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read_both_ways(gates: np.ndarray, here: np.ndarray, back: np.ndarray) -> np.ndarray:
    """Gate inputs of one step: the forward halves from words ``here``, the backward halves from words ``back``."""
    x = np.take(gates, here, axis=0).reshape(len(here), 3, 2, HIDDEN)
    x[:, :, 1] = gates.reshape(-1, 3, 2, HIDDEN)[back, :, 1]
    return x.reshape(len(here), -1)


def _both_directions(rows: int, seed: np.random.Generator | None) -> np.ndarray:
    """State weights in which the forward and the backward half of the state don't mix; ones if there is no seed."""
    out = np.zeros((2 * HIDDEN, 3, 2 * HIDDEN), np.float32)
    for half in (slice(0, HIDDEN), slice(HIDDEN, None)):
        out[half, :, half] = 1 if seed is None else seed.normal(0, HIDDEN**-0.5, (HIDDEN, 3, HIDDEN))
    return out.reshape(2 * HIDDEN, 6 * HIDDEN)


@dataclass
class RecurrentNetwork:
    """Word and character embeddings, a gated recurrent unit read both ways, attention pooling and a logistic output."""

    weights: dict[str, np.ndarray]
    known: dict[bytes, int] = field(default_factory=dict)
    table: np.ndarray | None = None

    @classmethod
    def new(cls, seed: int = 11) -> RecurrentNetwork:
        random = np.random.default_rng(seed)
        state, dim = 2 * HIDDEN, WORD_DIM + CHAR_DIM

        def draw(scale: float, *shape: int) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        return cls(
            {
                "words": draw(0.1, BUCKETS, WORD_DIM),
                "chars": draw(0.3, BUCKETS + 1, CHAR_DIM),
                "input": draw(dim**-0.5, dim, 3 * state),
                "gates": np.zeros(3 * state, np.float32),
                "state": _both_directions(state, random),
                "attend": draw(state**-0.5, state, state),
                "query": draw(state**-0.5, state),
                "out": draw(state**-0.5, state),
                "bias": np.full(1, -1, np.float32),
            }
        )

    def embed(self, inputs: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """The network's input for each word: its own embedding beside the scaled sum of its characters'."""
        buckets, grams, starts = inputs
        counts = np.diff(np.append(starts, len(grams)))[:, None]
        chars = np.add.reduceat(self.weights["chars"][grams], starts) / np.sqrt(counts, dtype=np.float32)
        return np.concatenate([self.weights["words"][buckets], chars], axis=1)

    def forward(self, gates: np.ndarray, index: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows. ``gates`` has a row of gate inputs per distinct word; ``index`` picks them, -1 for none.

        ``keep`` gets what ``backward`` needs.
        """
        w, state, (n, length) = self.weights, 2 * HIDDEN, index.shape
        there = index >= 0
        full = there.all()
        hidden, steps = np.zeros((n, state), np.float32), []
        states = np.empty((n, length, state), np.float32)
        for t in range(length):
            back = length - 1 - t
            x = _read_both_ways(gates, index[:, t], index[:, back])
            mixed = hidden @ w["state"]
            both = _sigmoid(x[:, : 2 * state] + mixed[:, : 2 * state])
            z, r = both[:, :state], both[:, state:]
            new = 2 * _sigmoid(2 * (x[:, 2 * state :] + r * mixed[:, 2 * state :])) - 1
            before, hidden = hidden, new + z * (hidden - new)
            alive = True if full else np.repeat(np.stack([there[:, t], there[:, back]], axis=1), HIDDEN, axis=1)
            if not full:
                hidden *= alive
            states[:, t, :HIDDEN], states[:, back, HIDDEN:] = hidden[:, :HIDDEN], hidden[:, HIDDEN:]
            if keep is not None:
                steps.append((before, z, r, new, mixed[:, 2 * state :], alive))
        focus = 2 * _sigmoid(2 * (states @ w["attend"])) - 1
        share = np.exp(np.where(there, focus @ w["query"], -30))
        share /= share.sum(axis=1, keepdims=True)
        pooled = np.einsum("nt,nth->nh", share, states)
        if keep is not None:
            keep.extend([steps, states, focus, share, pooled])
        return pooled @ w["out"] + w["bias"][0]

    def backward(self, slope: np.ndarray, index: np.ndarray, n_words: int, keep: list) -> tuple[dict, np.ndarray]:
        """Gradients of the weights above the inputs, and of each distinct word's gate inputs, from those of the logits."""
        w, state, (n, length) = self.weights, 2 * HIDDEN, index.shape
        steps, states, focus, share, pooled = keep
        grad = {"out": slope @ pooled, "bias": slope.sum(keepdims=True)}
        d_pooled = slope[:, None] * w["out"]
        d_share = np.einsum("nh,nth->nt", d_pooled, states)
        d_score = share * (d_share - (share * d_share).sum(axis=1, keepdims=True))
        grad["query"] = np.einsum("nt,nth->h", d_score, focus)
        d_focus = d_score[:, :, None] * w["query"] * (1 - focus**2)
        grad["attend"] = np.einsum("nti,ntj->ij", states, d_focus)
        d_states = share[:, :, None] * d_pooled[:, None] + d_focus @ w["attend"].T
        grad["state"] = np.zeros_like(w["state"])
        d_gates = np.empty((length, n, 3, 2, HIDDEN), np.float32)
        carried = np.zeros((n, state), np.float32)
        for t in reversed(range(length)):
            back = length - 1 - t
            before, z, r, new, mixed, alive = steps[t]
            carried = carried + np.concatenate([d_states[:, t, :HIDDEN], d_states[:, back, HIDDEN:]], axis=1)
            carried = carried * alive
            d_new = carried * (1 - z) * (1 - new**2)
            d_r = d_new * mixed * r * (1 - r)
            d_z = carried * (before - new) * z * (1 - z)
            d_mixed = np.concatenate([d_z, d_r, d_new * r], axis=1)
            grad["state"] += before.T @ d_mixed
            carried = carried * z + d_mixed @ w["state"].T
            d_x = np.concatenate([d_z, d_r, d_new], axis=1).reshape(n, 3, 2, HIDDEN)
            d_gates[t, :, :, 0], d_gates[back, :, :, 1] = d_x[:, :, 0], d_x[:, :, 1]
        grad["state"] *= _both_directions(state, None)
        order = np.argsort(index.T, axis=None, kind="stable")
        order = order[np.searchsorted(index.T.ravel()[order], 0) :]
        starts = np.searchsorted(index.T.ravel()[order], np.arange(n_words))
        return grad, np.add.reduceat(d_gates.reshape(length * n, -1)[order], starts)

    def _rows(self, words: list[bytes]) -> np.ndarray:
        """Rows of ``table`` (gate inputs) for ``words``, which gets those that it lacks; its last row stands for no word."""
        new = [word for word in set(words) if word not in self.known]
        if self.table is None or len(self.known) + len(new) >= len(self.table):
            self.known, new = {}, list(set(words))
            self.table = np.zeros((max(REMEMBERED, 2 * len(new)), len(self.weights["gates"])), np.float32)
        for at in range(0, len(new), WORDS_AT_ONCE):
            part, size = new[at : at + WORDS_AT_ONCE], len(self.known)
            self.table[size : size + len(part)] = self.embed(word_inputs(part)) @ self.weights["input"]
            self.table[size : size + len(part)] += self.weights["gates"]
            self.known.update(zip(part, range(size, size + len(part)), strict=True))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def window_logits(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """For each text, given as words, the logits of all its windows."""
        counts, parts = [], []
        for words in texts:
            starts = windows_of(len(words))
            counts.append(len(starts))
        flat = self._rows([word for words in texts for word in words])
        at = 0
        for words, count in zip(texts, counts, strict=True):
            rows = np.full((count - 1) * STRIDE + WINDOW, -1, np.int64)
            rows[: len(words)] = flat[at : at + len(words)]
            at += len(words)
            parts.append(np.lib.stride_tricks.sliding_window_view(rows, WINDOW)[::STRIDE])
        index = np.concatenate(parts)
        logits = [
            self.forward(self.table, index[i : i + WINDOWS_AT_ONCE]) for i in range(0, len(index), WINDOWS_AT_ONCE)
        ]
        return np.split(np.concatenate(logits), np.cumsum(counts)[:-1])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The largest probability of toxicity among each text's windows."""
        out, held, n_words = [], [], 0
        for text in [*texts, None]:
            if n_words > WINDOWS_AT_ONCE * STRIDE or (text is None and len(out) + len(held) == len(texts)):
                out += [logits.max() for logits in self.window_logits(held)] if held else []
                held, n_words = [], 0
            held.append(words_of(text))
            n_words += len(held[-1])
        return _sigmoid(np.clip(np.array(out, float), -30, 30))


def _suspicion(texts: list[list[bytes]], labels: np.ndarray) -> list[np.ndarray]:
    """For each word of each text, how much more often its rarest-placed n-gram occurs in toxic texts."""
    number = {word: i for i, word in enumerate({word for words in texts for word in words})}
    _, grams, starts = word_inputs(list(number))
    stops = np.append(starts[1:], len(grams))
    seen = np.zeros((2, BUCKETS + 1))
    rows = [np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in texts]
    for row, label in zip(rows, labels, strict=True):
        distinct = np.unique(row)
        if len(distinct):
            held = np.concatenate([grams[starts[i] : stops[i]] for i in distinct])
            seen[label, np.unique(held)] += 1
    totals = np.bincount(labels, minlength=2)[:, None]
    clean, toxic = np.log((seen + 1) / (totals + 2))
    worst = np.maximum.reduceat((toxic - clean)[grams], starts)
    return [worst[row] for row in rows]


def fit(labelled: list[tuple[str, int]], rounds: int = 3, steps: int = 300, batch: int = 192, rate: float = 0.01) -> RecurrentNetwork:
    """Learn from (text, label) pairs, where a toxic text may be toxic in one passage only.

    Each text stands for itself with the window that looks worst: at first by
    the n-grams that toxic texts have more often, in later rounds by the network
    itself. Clean texts add a window drawn at random. Without toxic texts every
    score is near zero.
    """
    model, random = RecurrentNetwork.new(), np.random.default_rng(3)
    labelled = [(text, label) for text, label in labelled if words_of(text)]
    texts = [words_of(text) for text, _ in labelled]
    labels = np.array([label for _, label in labelled], np.int64)
    if not labels.any():
        model.weights["out"][:], model.weights["bias"][:] = 0, -10
        return model
    suspicion = _suspicion(texts, labels)
    moments = {name: [np.zeros_like(w), np.zeros_like(w)] for name, w in model.weights.items()}
    step = 0
    for turn in range(rounds):
        if turn:
            model.known, model.table = {}, None
            worst = [int(np.argmax(logits)) * STRIDE for logits in model.window_logits(texts)]
        else:
            worst = [max(0, int(np.argmax(s)) - WINDOW // 2) if len(s) else 0 for s in suspicion]
        chosen = [(words[at : at + WINDOW], y) for words, at, y in zip(texts, worst, labels, strict=True)]
        chosen += [
            (words[at : at + WINDOW], 0)
            for words, y in zip(texts, labels, strict=True)
            if not y
            for at in [int(random.choice(windows_of(len(words))))]
        ]
        share = np.mean([y for _, y in chosen])
        while step < steps * (turn + 1) // rounds:
            for part in np.array_split(random.permutation(len(chosen)), -(-len(chosen) // batch)):
                step += 1
                _learn(model, [chosen[i] for i in part], share, moments, step, rate)
    model.known, model.table = {}, None
    return model


def _learn(model: RecurrentNetwork, windows: list, share: float, moments: dict, step: int, rate: float) -> None:
    """One Adam step on the log loss of a batch of windows."""
    number = {word: i for i, word in enumerate({word for words, _ in windows for word in words})}
    index = np.full((len(windows), WINDOW), -1)
    for row, (words, _) in zip(index, windows, strict=True):
        row[: len(words)] = [number[word] for word in words]
    labels = np.array([y for _, y in windows])
    inputs, w, keep = word_inputs(list(number)), model.weights, []
    embedded = model.embed(inputs)
    gates = np.concatenate([embedded @ w["input"] + w["gates"], np.zeros((1, len(w["gates"])))]).astype(np.float32)
    chance = _sigmoid(np.clip(model.forward(gates, index, keep), -30, 30))
    slope = ((chance - labels) * np.where(labels, 0.5 / share, 0.5 / (1 - share)) / len(windows)).astype(np.float32)
    grad, d_gates = model.backward(slope, index, len(number), keep)
    grad["input"], grad["gates"] = embedded.T @ d_gates, d_gates.sum(axis=0)
    d_embedded = d_gates @ w["input"].T
    buckets, grams, starts = inputs
    counts = np.diff(np.append(starts, len(grams)))
    by_gram = np.repeat(d_embedded[:, WORD_DIM:] / np.sqrt(counts)[:, None], counts, axis=0)
    grad["words"] = np.stack([np.bincount(buckets, d_embedded[:, k], BUCKETS) for k in range(WORD_DIM)], axis=1)
    grad["chars"] = np.stack([np.bincount(grams, by_gram[:, k], BUCKETS + 1) for k in range(CHAR_DIM)], axis=1)
    for name, g in grad.items():
        mean, square = moments[name]
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        w[name] -= (rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)).astype(np.float32)


def toxicity_scores(spark: SparkSession, model: RecurrentNetwork, text: Column) -> Column:
    """The model's probability of toxicity for each text of a column; the model has a fixed size."""
    ship_to_executors(spark)
    sent = spark.sparkContext.broadcast(model)

    @pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(sent.value.scores(part.tolist()))

    return scores(text)
