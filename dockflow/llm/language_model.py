"""Word-pair language model learnt from a corpus and applied to all of its texts, block by block."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.session import ship_to_executors

BLOCK_BYTES = 12 << 20
END = 0x9E3779B97F4A7C14
PAIR_WEIGHT = 500.0
STRETCH = 512


def _to_planes(values: np.ndarray) -> bytes:
    """Integers as bytes of equal place side by side, so that a shuffle's compression removes the empty high ones."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _from_planes(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, len(data) // width).T).view(kind).ravel()


def token_numbers(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts as even 64-bit hashes, one after the other, and how many each text has.

    Tokens are words, A-Z in lower case, between ASCII white space, and an end.
    """
    from xxhash import xxh3_64_intdigest

    known, parts, lengths = {}, [], []
    for text in texts:
        words = text.encode("utf-8", "replace").lower().split()
        for word in set(words).difference(known):
            known[word] = xxh3_64_intdigest(word) & ~1
        parts.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
        parts.append(np.array([END], np.uint64))
        lengths.append(len(words) + 1)
    return np.concatenate(parts), np.array(lengths)


class Block:
    """The n-grams of a block of texts: each distinct word and pair once, and which of them each token completes.

    The word before a text's first is its end, as if texts stood in a circle;
    thus a word is the first of a pair as often as it occurs.
    """

    def __init__(self, texts: list[str], held_out: np.ndarray):
        tokens, self.lengths = token_numbers(texts)
        self.starts = np.cumsum(self.lengths) - self.lengths
        before = self.of_previous(tokens)
        mixed = (before ^ (before >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + tokens
        pairs = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB) | np.uint64(1)
        self.keys, places = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
        self.words, self.pairs = places[: len(tokens)], places[len(tokens) :]
        learnt = np.repeat(~held_out, self.lengths)
        size = len(self.keys)
        self.counts = np.bincount(self.words[learnt], minlength=size) + np.bincount(self.pairs[learnt], minlength=size)

    def of_previous(self, values: np.ndarray) -> np.ndarray:
        """For each token the value of the one before it; for the first, that of the text's end."""
        previous = np.roll(values, 1)
        previous[self.starts] = values[self.starts + self.lengths - 1]
        return previous

    def cuts(self, ranges: int) -> np.ndarray:
        """Where ``ranges`` equal ranges of keys begin and end among the block's sorted keys."""
        firsts = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)
        return np.append(np.searchsorted(self.keys, firsts), len(self.keys))


def _totals(rows: pd.DataFrame) -> pd.DataFrame:
    """Counts over the whole corpus of the n-grams of one key range, sent back to each block that has them.

    A block gets a bit for each of its keys, whether the corpus has it oftener
    than the block, and the totals of those keys.
    """
    keys = [_from_planes(k, "<u8") for k in rows["keys"]]
    counts = [_from_planes(c, "<u4") for c in rows["counts"]]
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(places, np.concatenate(counts), len(distinct)).astype("<u8")
    out, at = [], 0
    for block, own in zip(rows["block"], counts, strict=True):
        of_block = total[places[at : at + len(own)]]
        at += len(own)
        more = of_block != own
        out.append((block, np.packbits(more).tobytes(), _to_planes(of_block[more])))
    return pd.DataFrame(out, columns=["block", "more", "totals"]).assign(range=rows["range"].iloc[0])


class BackoffAutomaton:
    """Word pairs of a corpus as an automaton that reads texts and adds up log probabilities (base 10).

    Each learnt word is a state, "this came last", and one more state, the
    root, knows nothing. A learnt pair is an arc from its first word's state,
    with the pair's smoothed probability. Where a state has no arc for the next
    word, its failure arc leads to the root at the weight that the state leaves
    for unseen words; the root has an arc for every word. Reading a learnt word
    leads to its state, reading any other to the root.

    ``counts`` has the corpus's count of each n-gram of ``block``, whose numbers
    also name words and states.
    """

    def __init__(self, block: Block, counts: np.ndarray, n_words: int, n_distinct: int, pair_weight: float):
        self.root = len(counts)
        alone = (counts + 0.5) / (n_words + 0.5 * (n_distinct + 1))
        failure = np.append(pair_weight / (counts + pair_weight), 1.0)
        self.word_logs, self.failure_logs = np.log10(alone), np.log10(failure)
        self.states = np.where(counts > 0, np.arange(self.root), self.root)
        arcs = np.full(self.root, -1)
        arcs[block.pairs] = self._arc(block.of_previous(block.words), block.words)
        pairs = np.flatnonzero((arcs >= 0) & (counts > 0))
        pairs = pairs[np.argsort(arcs[pairs])]
        self.arcs = np.append(arcs[pairs], np.iinfo(np.int64).max)
        before, word = np.divmod(arcs[pairs], self.root + 1)
        self.arc_logs = np.log10(counts[pairs] / (counts[before] + pair_weight) + failure[before] * alone[word])

    def _arc(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        return state * (self.root + 1) + word

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states that follow once each state has read its word, and the log probabilities of doing so."""
        wanted = self._arc(state, word)
        place = np.searchsorted(self.arcs, wanted)
        logs = self.failure_logs[state] + self.word_logs[word]
        has_arc = self.arcs[place] == wanted
        logs[has_arc] = self.arc_logs[place[has_arc]]
        return self.states[word], logs

    def read(self, block: Block) -> np.ndarray:
        """The log probability of each text of ``block``, all texts read side by side from left to right.

        A text begins in the state of its end. Long texts are read in stretches,
        each from the state that the word before it leads to.
        """
        parts = -(-block.lengths // STRETCH)
        text = np.repeat(np.arange(len(parts)), parts)
        skipped = (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)) * STRETCH
        lengths = np.minimum(block.lengths[text] - skipped, STRETCH)
        longest_first = np.argsort(-lengths, kind="stable")
        text, lengths = text[longest_first], lengths[longest_first]
        at = block.starts[text] + skipped[longest_first]
        state, total = self.states[block.of_previous(block.words)[at]], np.zeros(len(text))
        for i in range(lengths.max(initial=0)):
            n = np.searchsorted(-lengths, -i)
            state, logs = self.step(state[:n], block.words[at[:n] + i])
            total[:n] += logs
        return np.bincount(text, total, len(parts))


def _scores(
    block: Block, answers: pd.DataFrame, ranges: int, n_words: int, n_distinct: int, pair_weight: float
) -> dict[str, np.ndarray]:
    """Scores of a block's texts once the corpus's counts have come back."""
    counts, cuts = block.counts.astype(np.uint64), block.cuts(ranges)
    for number, more, totals in zip(answers["range"], answers["more"], answers["totals"], strict=True):
        first, last = cuts[number], cuts[number + 1]
        changed = np.unpackbits(np.frombuffer(more, np.uint8), count=last - first).astype(bool)
        counts[first:last][changed] = _from_planes(totals, "<u8")
    automaton = BackoffAutomaton(block, counts.astype(float), n_words, n_distinct, pair_weight)
    return {
        "n_tokens": block.lengths,
        "n_known": np.add.reduceat((counts[block.words] > 0).astype(np.int64), block.starts),
        "train_tokens": np.full(len(block.lengths), n_words),
        "base_score": np.add.reduceat(automaton.word_logs[block.words], block.starts),
        "score": automaton.read(block),
    }


def _learnt_words(texts: DataFrame) -> tuple[int, int]:
    """How many tokens, and how many distinct ones, the texts have that are not held out."""
    learnt = texts.where(~F.col("held_out"))
    words = F.split(F.translate("text", ascii_uppercase, ascii_lowercase), r"[\x20\x09-\x0D]+")
    counts = learnt.select(F.explode(words).alias("word")).where("word != ''").groupBy(F.xxhash64("word")).count()
    n_words, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
    ends = learnt.count()
    return (n_words or 0) + ends, n_distinct + (ends > 0)


def language_model_scores(
    docs: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    pair_weight: float = PAIR_WEIGHT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every text of ``docs`` by a model learnt from all rows that ``held_out`` (never NULL) leaves in.

    Columns: the id, held_out, n_tokens, n_known (tokens that were learnt),
    train_tokens, base_score (words alone) and score (pairs, smoothed with
    the words alone at a weight of ``pair_weight`` occurrences).

    No task needs the whole model. Texts are dealt into blocks of about
    ``block_bytes``. A block sends its distinct n-grams, with its own counts, to the
    tasks that add up a range of them, and gets back totals of those that other
    blocks have too. So each block builds its part of the automaton with exact
    counts of the whole corpus. N-grams of one block and range travel together
    and empty ranges send nothing, so there are never more messages than n-grams.

    Defined results for odd input: a NULL text is empty and has one token, its
    end; repeated rows count and are scored as often as they occur; other columns
    are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_to_executors(spark)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // block_bytes + 1)
    texts = docs.select(
        F.col(id_col).cast("string").alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        held_out.alias("held_out"),
    )
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n)).cast("int")).repartition(n, "block")

    def n_grams(rows: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows["text"].tolist(), rows["held_out"].to_numpy(bool))
        cuts = block.cuts(n)
        ranges = np.flatnonzero(np.diff(cuts)).astype(np.int32)
        spans = list(zip(cuts[ranges], cuts[ranges + 1], strict=True))
        counts = block.counts.astype("<u4")
        return pd.DataFrame(
            {
                "range": ranges,
                "block": rows["block"].iloc[0],
                "keys": [_to_planes(block.keys[a:b]) for a, b in spans],
                "counts": [_to_planes(counts[a:b]) for a, b in spans],
            }
        )

    def scored(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows["text"].tolist(), rows["held_out"].to_numpy(bool))
        found = _scores(block, answers, n, n_words, n_distinct, pair_weight)
        return rows[["id", "held_out"]].assign(**found)

    n_words, n_distinct = _learnt_words(texts)
    sent = dealt.groupBy("block").applyInPandas(n_grams, "range int, block int, keys binary, counts binary")
    answers = sent.groupBy("range").applyInPandas(
        _totals, "block int, more binary, totals binary, range int"
    )
    columns = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    both = dealt.groupBy("block").cogroup(answers.groupBy("block"))
    found = both.applyInPandas(scored, f"id string, {columns}")
    return found.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), *found.columns[1:])
