"""Finding the phrases of a benchmark in a corpus, by a positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.session import materialize, ship_to_executors, work_dir

#: A-Z in lower case, and a space for every other ASCII character that is neither letter nor digit.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
WINDOW = 10
SHARD_BYTES = 8 << 20
PHRASES_AT_ONCE = 100_000
CANDIDATES_AT_ONCE = 1 << 20


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: letters, digits and all characters beyond ASCII, A-Z in lower case."""
    return (text or b"").translate(WORD_BYTES).split()


def _hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


@dataclass
class Postings:
    """An inverted index of some texts: sorted term hashes, how many postings each has, and their positions in order.

    Positions count words over all texts; ``lengths`` has the words of each text.
    """

    terms: np.ndarray
    counts: np.ndarray
    positions: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(texts: list[bytes | None]) -> Postings:
        numbers: dict[bytes, int] = {}
        found = []
        for text in texts:
            words = words_of(text)
            for word in set(words).difference(numbers):
                numbers[word] = len(numbers)
            found.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
        hashes = _hashes(list(numbers))
        order = np.argsort(hashes)
        rank = np.empty(len(order), np.uint16 if len(order) <= 1 << 16 else np.uint32)
        rank[order] = np.arange(len(order))
        tokens = rank[np.concatenate([np.empty(0, np.uint32), *found])]
        return Postings(
            hashes[order],
            np.bincount(tokens, minlength=len(order)).astype(np.uint32),
            np.argsort(tokens, kind="stable").astype(np.uint32),
            np.array([len(words) for words in found], np.uint32),
        )

    def search(self, phrases: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Where ``phrases`` (a row of term hashes each) occur: pairs of phrase and first position.

        A phrase occurs at a place of its length within one text if each of its
        words stands there at most ``slop`` words from where it should. The
        postings of a phrase's rarest word give the candidates; those of its
        other words, from rare to frequent, are moved by the words' offsets and
        intersected with them.
        """
        if not len(self.terms) or not phrases.size:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        known = np.flatnonzero((self.terms[at] == phrases).all(axis=1))
        terms, width = at[known], phrases.shape[1]
        by_rarity = np.argsort(self.counts[terms], axis=1, kind="stable")
        starts = np.concatenate([[0], np.cumsum(self.counts, dtype=np.int64)])
        ends = np.cumsum(self.lengths, dtype=np.int64)
        keys = np.repeat(np.arange(len(self.terms)) << 32, self.counts) | self.positions
        rarest = terms[np.arange(len(terms)), by_rarity[:, 0]]
        counts = self.counts[rarest].astype(np.int64)
        turn = np.cumsum(counts) * (2 * slop + 1) // CANDIDATES_AT_ONCE
        found = [np.empty((2, 0), np.int64)]
        for part in np.split(np.arange(len(terms)), np.flatnonzero(np.diff(turn)) + 1):
            n = counts[part]
            phrase = np.repeat(part, n)
            posting = np.arange(len(phrase)) - np.repeat(np.cumsum(n) - n, n) + starts[rarest[phrase]]
            place = self.positions[posting].astype(np.int64)
            text = np.searchsorted(ends, place, side="right")
            first = place - by_rarity[phrase, 0]
            if slop:
                moves = np.arange(-slop, slop + 1)
                phrase, text = np.repeat(phrase, len(moves)), np.repeat(text, len(moves))
                first = (first[:, None] + moves).ravel()
                phrase, first, text = np.unique([phrase, first, text], axis=1)
            low, high = ends[text] - self.lengths[text], ends[text]
            inside = (first >= low) & (first + width <= high)
            for k in range(0 if slop else 1, width):
                phrase, first, low, high = (x[inside] for x in (phrase, first, low, high))
                word = by_rarity[phrase, k]
                term = terms[phrase, word] << 32
                near = np.searchsorted(keys, term | np.maximum(first + word - slop, low))
                inside = keys[np.minimum(near, len(keys) - 1)] <= (term | np.minimum(first + word + slop, high - 1))
                inside &= near < len(keys)
            found.append(np.stack([known[phrase[inside]], first[inside]]))
        return tuple(np.concatenate(found, axis=1))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A positional inverted index of the words of ``docs``, written as a table in the shared work folder.

    Each row indexes the texts of some documents, about ``SHARD_BYTES`` of text:
    rows (a number of its own per document), ids, lengths (in words) and the
    postings. A text is never split. No shuffle takes place.
    """
    spark = docs.sparkSession
    ship_to_executors(spark)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2)
            shard = np.cumsum([len(text.as_buffer() or b"") if text.is_valid else 0 for text in texts]) // SHARD_BYTES
            edges = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), batch.num_rows] if batch.num_rows else []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                postings = Postings.of(texts[a:b].to_pylist())
                whole = pa.array([0, b - a], pa.int32())
                lists = [batch.column(0)[a:b], batch.column(1)[a:b], pa.array(postings.lengths.astype(np.int64))]
                binaries = [pa.array([x.tobytes()]) for x in (postings.terms, postings.counts, postings.positions)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.ListArray.from_arrays(whole, x) for x in lists), *binaries],
                    ["rows", "ids", "lengths", "terms", "counts", "positions"],
                )

    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    postings = "terms binary, counts binary, positions binary"
    path = work_dir(spark, "phrase-index")
    texts.mapInArrow(indexed, f"rows array<long>, ids array<{id_type}>, lengths array<long>, {postings}").write.parquet(path)
    return spark.read.parquet(path)


def phrases_of(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Every ``window`` consecutive words of each item, as item (the id as text) and terms (hashes of the words).

    An item of fewer words is one phrase; one without words has none.
    """
    ship_to_executors(items.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                terms = _hashes(words_of(text))
                if len(terms):
                    found = np.lib.stride_tricks.sliding_window_view(terms, min(window, len(terms)))
                    items = pa.array([item.as_py()] * len(found), pa.string())
                    yield pa.RecordBatch.from_arrays([items, pa.array([x.tobytes() for x in found])], ["item", "terms"])

    texts = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col).cast("binary"))
    return texts.mapInArrow(cut, "item string, terms binary").distinct()


def _merged(row: np.ndarray, item: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of words with those that touch or overlap, of one row and item, made one."""
    if not len(row):
        return row, item, start, stop
    order = np.lexsort([start, item, row])
    row, item, start, stop = (x[order] for x in (row, item, start, stop))
    other = np.append(True, (row[1:] != row[:-1]) | (item[1:] != item[:-1]))
    group = np.cumsum(other) << 32
    reach = np.maximum.accumulate(group + stop)
    first = np.flatnonzero(other | np.append(True, (group + start)[1:] > reach[:-1]))
    last = np.append(first[1:], len(row)) - 1
    return row[first], item[first], start[first], (reach - group)[last]


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Where ``phrases`` occur in the texts of ``index``: columns row, item, start and stop (in words, stop excluded).

    With ``slop`` 0 phrases match exactly, and otherwise by proximity (see
    ``Postings.search``). Occurrences of one item that touch or overlap are one
    row. Every part of the index is searched where it lies, for
    ``PHRASES_AT_ONCE`` phrases at a time, which is all that is broadcast.
    """
    spark = index.sparkSession
    phrases = materialize(phrases)
    n = phrases.count() // PHRASES_AT_ONCE + 1
    found = None
    for turn in range(n):
        part = phrases.where(F.pmod(F.xxhash64("item", "terms"), F.lit(n)) == turn).toPandas()
        by_width = [
            (group["item"].to_numpy(), np.frombuffer(b"".join(group["terms"]), np.uint64).reshape(len(group), -1))
            for _, group in part.groupby(part["terms"].map(len))
        ]
        wanted = spark.sparkContext.broadcast(by_width)

        def matches(batches: Iterator[pa.RecordBatch], wanted=wanted) -> Iterator[pa.RecordBatch]:
            items = np.unique(np.concatenate([[""], *(items for items, _ in wanted.value)]).astype(str))
            for batch in batches:
                for i in range(batch.num_rows):
                    rows, lengths = (batch.column(k)[i].values.to_numpy() for k in (0, 1))
                    kinds = (np.uint64, np.uint32, np.uint32)
                    arrays = [np.frombuffer(batch.column(k)[i].as_buffer(), kind) for k, kind in enumerate(kinds, 2)]
                    postings, ends = Postings(*arrays, lengths), np.cumsum(lengths)
                    places = [np.empty((4, 0), np.int64)]
                    for names, terms in wanted.value:
                        phrase, start = postings.search(terms, slop)
                        text = np.searchsorted(ends, start, side="right")
                        start = start - (ends - lengths)[text]
                        item = np.searchsorted(items, names.astype(str))[phrase]
                        places.append(np.stack([text, item, start, start + terms.shape[1]]))
                    text, item, start, stop = _merged(*np.concatenate(places, axis=1))
                    columns = [rows[text], items[item].astype(object), start, stop]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int64()), strict=True)],
                        ["row", "item", "start", "stop"],
                    )

        here = index.select("rows", "lengths", "terms", "counts", "positions").mapInArrow(
            matches, "row long, item string, start long, stop long"
        )
        here = materialize(here)
        wanted.destroy()
        found = here if found is None else found.union(here)
    return found


def contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """One row per document: its id, n_words, n_hit (words in passages that ``items`` has too) and the items found.

    ``items`` has item_id and text; a passage is ``window`` consecutive words of
    an item, or the whole item if it is shorter. ``items_found`` lists ids as
    text, sorted. Defined results for odd input: a NULL or empty text has no
    words; items without words are found nowhere; items with a NULL id count as
    one with an empty id; repeated rows each get a row; other columns are
    ignored; without documents the result is empty.
    """
    index = build_index(docs, id_col, text_col)
    matches = find_phrases(index, phrases_of(items, window=window), slop)
    hits = matches.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("places"), F.sort_array(F.collect_set("item")).alias("items")
    )
    nothing = F.struct(F.lit(0).cast("long").alias("reach"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(
        "places",
        nothing,
        lambda so_far, place: F.struct(
            F.greatest(so_far["reach"], place["stop"]).alias("reach"),
            (so_far["n"] + F.greatest(place["stop"] - F.greatest(so_far["reach"], place["start"]), F.lit(0))).alias("n"),
        ),
    )["n"]
    texts = index.select(F.inline(F.arrays_zip("rows", "ids", "lengths")))
    return texts.join(hits.select(F.col("row").alias("rows"), covered.alias("n_hit"), "items"), "rows", "left").select(
        F.col("ids").alias(id_col),
        F.col("lengths").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items_found"),
    )
