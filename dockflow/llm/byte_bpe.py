"""Byte-level BPE encoding by prefix dynamic programming, and decoding, as DataFrame columns."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import pandas_udf

from dockflow.session import ship_to_executors

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 200_000
ROWS_AT_ONCE = 500
SHORT = 64
NEVER = 1 << 62


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with a base64 token and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """Encoder and decoder for one vocabulary of ranked byte strings.

    For each prefix of a byte string the encoding ends in one particular token.
    It is the token whose bytes end the prefix and which can follow the last
    token of what comes before. Following these last tokens back from the end
    spells the encoding.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.edges: dict[int, tuple[list[bytes], list[int], list[bytes], list[int]]] = {}
        self.follows: dict[tuple[int, int], bool] = {}
        self.lasts: dict[bytes, int] = {}

    def _edges(self, token: int) -> tuple[list[bytes], list[int], list[bytes], list[int]]:
        """The tokens that stand at the left edge of ``token`` while merges build it, with the rank that ends
        each one's time there, and the same for its right edge."""
        found = self.edges.get(token)
        if found is None:
            data = self.tokens[token]
            found = ([data], [NEVER], [data], [NEVER])
            for i in range(1, len(data)):
                a, b = self.ranks.get(data[:i], NEVER), self.ranks.get(data[i:], NEVER)
                if max(a, b) < token and self._stay_apart(a, b, token):
                    lefts, left_until, _, _ = self._edges(a)
                    _, _, rights, right_until = self._edges(b)
                    found = (
                        [*lefts, data],
                        [*left_until[:-1], token, NEVER],
                        [*rights, data],
                        [*right_until[:-1], token, NEVER],
                    )
                    break
            self.edges[token] = found
        return found

    def _stay_apart(self, a: int, b: int, below: int = NEVER) -> bool:
        """Whether merges of a rank under ``below`` leave the border between adjacent tokens ``a`` and ``b``.

        As both are built, pairs of edge tokens face each other at the border.
        One of them joins across it if that merge ranks before the merges that
        take the two away; of equal merges, the leftmost comes first.
        """
        _, _, rights, right_until = self._edges(a)
        lefts, left_until, _, _ = self._edges(b)
        i = j = 0
        while True:
            across = self.ranks.get(rights[i] + lefts[j], NEVER)
            if across < below and across < right_until[i] and across <= left_until[j]:
                return False
            if right_until[i] == left_until[j] == NEVER:
                return True
            if right_until[i] <= left_until[j]:
                i += 1
            else:
                j += 1

    def _fits(self, a: int, b: int) -> bool:
        fits = self.follows.get((a, b))
        if fits is None:
            if len(self.follows) > REMEMBERED:
                self.follows.clear()
            fits = self.follows[a, b] = self._stay_apart(a, b)
        return fits

    def last(self, data: bytes) -> int:
        """The last token of ``data``, a short byte string; what is found for its prefixes is remembered."""
        token = self.lasts.get(data)
        if token is None:
            for start in range(len(data)):
                token = self.ranks.get(data[start:])
                if token is not None and (not start or self._fits(self.last(data[:start]), token)):
                    break
            if len(self.lasts) > REMEMBERED:
                self.lasts.clear()
            self.lasts[data] = token
        return token

    def ends(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``data``, however long, the empty one (-1) first.

        ``known`` may hold those of a shorter prefix: after an append or an edit,
        pass the entries up to the first changed byte and only the rest is found.
        """
        ends = known or [-1]
        for stop in range(len(ends), len(data) + 1):
            for start in range(max(0, stop - self.longest), stop):
                token = self.ranks.get(data[start:stop])
                if token is not None and (not start or self._fits(ends[start], token)):
                    break
            ends.append(token)
        return ends

    def encode(self, data: bytes) -> list[int]:
        """The tokens of ``data``, one piece of the split pattern."""
        found, at = [], len(data)
        ends = self.ends(data) if at > SHORT else None
        while at:
            found.append(ends[at] if ends else self.last(data[:at]))
            at -= len(self.tokens[found[-1]])
        return found[::-1]


class TextCodec:
    """Texts to packed token ids (little-endian unsigned 32-bit) and back, remembering recent pieces."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        import regex

        self.pairs = BytePairs(ranks)
        self.pieces = regex.compile(split).findall
        self.packed: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """Packed ids of ``text``; NULL counts as empty."""
        packed, ids = self.packed, []
        for piece in self.pieces(text or ""):
            known = packed.get(piece)
            if known is None:
                if len(packed) > REMEMBERED:
                    packed.clear()
                known = np.array(self.pairs.encode(piece.encode("utf-8", "replace")), "<u4").tobytes()
                if len(piece) <= SHORT:
                    packed[piece] = known
            ids.append(known)
        return b"".join(ids)

    def decode(self, packed: bytes | None) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.pairs.tokens.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


@cache
def _codec(ranks_file: bytes, split: str) -> TextCodec:
    return TextCodec({base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks_file.splitlines())}, split)


def byte_bpe(spark: SparkSession, path: str, split: str = SPLIT) -> tuple:
    """Functions (encode, decode) on columns, for the vocabulary of ranks at ``path``.

    ``encode`` turns a text column into binary: its token ids, each a
    little-endian unsigned 32-bit integer, special tokens never among them.
    ``decode`` turns that into the text's UTF-8 bytes. NULL counts as empty.
    The file, whose size is the vocabulary's, is read here and sent to the executors.

    Sets the session to pass at most ``ROWS_AT_ONCE`` rows to Python at a time, as
    a batch of texts and its ids stay in memory together.
    """
    ship_to_executors(spark)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(batch)) <= ROWS_AT_ONCE:
        spark.conf.set(batch, ROWS_AT_ONCE)
    with open(path, "rb") as file:
        ranks_file = spark.sparkContext.broadcast(file.read())

    @pandas_udf("binary")
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(ranks_file.value, split)
        for part in texts:
            yield part.map(codec.encode)

    @pandas_udf("binary")
    def decoded(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(ranks_file.value, split)
        for part in ids:
            yield part.map(codec.decode)

    def encode(text: Column) -> Column:
        return encoded(text)

    def decode(ids: Column) -> Column:
        return decoded(ids)

    return encode, decode
