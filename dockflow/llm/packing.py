"""Packing tokenised documents into training sequences under several limits at once."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StructField, StructType

from dockflow.llm.byte_bpe import SPLIT
from dockflow.session import materialize, ship_to_executors

POOL_PIECES = 16_384


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold: tokens, segments, and tokens that the loss counts."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


def pack_vectors(demands: np.ndarray, capacity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each row of ``demands`` and its place in the order of packing.

    One bin is filled at a time with the item that fits and whose demands have
    the largest dot product with what is left of the bin, all as shares of
    ``capacity``. Items with equal demands are interchangeable, so the choice is
    among distinct demands. Each item must fit an empty bin.
    """
    kinds, kind_of = np.unique(demands, axis=0, return_inverse=True)
    members = np.split(np.argsort(kind_of, kind="stable"), np.cumsum(np.bincount(kind_of, minlength=len(kinds)))[:-1])
    left = np.array([len(m) for m in members])
    shares = kinds / capacity
    bins, order = np.empty(len(demands), np.int64), np.empty(len(demands), np.int64)
    room, current = capacity.copy(), 0
    for placed in range(len(demands)):
        fits = (left > 0) & (kinds <= room).all(axis=1)
        if not fits.any():
            room, current = capacity.copy(), current + 1
            fits = left > 0
        kind = int(np.argmax(np.where(fits, shares @ (room / capacity), -1)))
        left[kind] -= 1
        item = members[kind][left[kind]]
        bins[item], order[item] = current, placed
        room = room - kinds[kind]
    return bins, order


def pack(pieces: DataFrame, limits: Limits = Limits(), pool_pieces: int = POOL_PIECES) -> DataFrame:
    """``pieces`` with sequence_id and offset: the sequence that holds each piece, and the tokens before it there.

    Needs the columns length, segments and loss_tokens (long), each within its
    limit. Pieces are dealt at random into pools of about ``pool_pieces``, packed
    apart from each other; each pool may leave one sequence part empty. An empty
    table gives an empty result; other columns pass through, but for
    sequence_id, offset and pool, which are replaced.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset", "pool"))
    pools = pieces.count() // pool_pieces + 1
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)

    def fill(pool: pa.Table) -> pa.Table:
        demands = np.column_stack([pool[name].to_numpy() for name in ("length", "segments", "loss_tokens")])
        bins, order = pack_vectors(demands.astype(float), capacity)
        in_order = np.argsort(order)
        bins, length = bins[in_order], demands[in_order, 0]
        before = np.cumsum(length) - length
        offset = before - before[np.searchsorted(bins, bins)]
        sequence_id = pool["pool"][0].as_py() * (1 << 32) + bins
        packed = pool.drop_columns(["pool"]).take(pa.array(in_order))
        return packed.append_column("sequence_id", pa.array(sequence_id)).append_column("offset", pa.array(offset))

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    dealt = pieces.withColumn("pool", F.floor(F.rand(5) * pools).cast("long"))
    return dealt.groupBy("pool").applyInArrow(fill, schema)


@cache
def _encoding(ranks_file: bytes):
    import base64

    import tiktoken

    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_pieces(
    docs: DataFrame, ranks_path: str, end_id: int = 0, max_tokens: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents as token pieces of at most ``max_tokens``: one row per piece, the columns of ``pack`` included.

    A document is its text's ids by the byte-level BPE vocabulary at
    ``ranks_path`` (special tokens are ordinary text) and ``end_id``. Columns: the id, start (the
    document's ids before the piece), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers) and doc_tokens. The loss counts
    every token of a piece but its first, which nothing before it predicts. A
    NULL text is empty and gives one piece that holds ``end_id`` alone; repeated
    rows give repeated pieces; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_to_executors(spark)
    with open(ranks_path, "rb") as file:
        ranks_file = spark.sparkContext.broadcast(file.read())

    @pandas_udf("array<struct<start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint>>")
    def cut(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks_file.value)

        def pieces(text: str) -> list[tuple[int, ...]]:
            ids = np.append(encoding.encode_to_numpy(text, disallowed_special=()), end_id).astype("<u4")
            cuts = ((start, ids[start : start + max_tokens]) for start in range(0, len(ids), max_tokens))
            return [(start, len(piece), zlib.crc32(piece), len(ids)) for start, piece in cuts]

        for part in parts:
            yield part.map(pieces)

    return docs.select(id_col, F.inline(cut(F.coalesce(F.col(text_col), F.lit(""))))).withColumns(
        {"segments": F.lit(1).cast("long"), "loss_tokens": F.col("length") - 1}
    )


def pack_documents(docs: DataFrame, ranks_path: str, limits: Limits = Limits(), end_id: int = 0) -> DataFrame:
    """The token pieces of ``docs`` with their places in sequences of at most ``limits``."""
    return pack(token_pieces(docs, ranks_path, end_id, limits.tokens), limits)
