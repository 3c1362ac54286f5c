"""Short codes for vectors: product quantisation of integer vectors by dictionaries of their values."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.keys import attach, with_run
from dockflow.session import materialize, ship_to_executors

SCALE = 1024
#: Scaled components are held within this size, so that squared distances fit 64 bits.
LARGEST = 1 << 26
ENTRIES = 256
ROWS_AT_ONCE = 1024


def scaled(vectors: np.ndarray) -> np.ndarray:
    """floor(SCALE * x) of every component, as integers."""
    return np.clip(np.floor(vectors.astype(float) * SCALE), -LARGEST, LARGEST).astype(np.int64)


@dataclass
class Block:
    """Vectors of a block: per dimension the distinct values in order, and each vector's place among them."""

    values: list[np.ndarray]
    codes: list[np.ndarray]

    @staticmethod
    def of(vectors: np.ndarray) -> Block:
        found = [np.unique(column, return_inverse=True) for column in scaled(vectors).T]
        return Block([values for values, _ in found], [codes.astype(np.uint32) for _, codes in found])

    def nearest(self, book: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest entry of ``book`` by its part from dimension ``first`` on, and the squared distance.

        The squared differences of every distinct value to all entries are
        tabulated once; a distance is then a sum of rows looked up by code.
        """
        width = book.shape[1]
        values, codes = self.values[first : first + width], self.codes[first : first + width]
        reach = sum(int(max(v[-1], b.max()) - min(v[0], b.min())) ** 2 for v, b in zip(values, book.T, strict=True))
        kind = np.int32 if reach < 1 << 31 else np.int64
        tables = [((v[:, None] - b[None, :]) ** 2).astype(kind) for v, b in zip(values, book.T, strict=True)]
        n = len(self.codes[0])
        entries, errors = np.empty(n, np.int64), np.empty(n, np.int64)
        for at in range(0, n, ROWS_AT_ONCE):
            part = slice(at, at + ROWS_AT_ONCE)
            distances = np.zeros((len(range(*part.indices(n))), len(book)), kind)
            for table, code in zip(tables, codes, strict=True):
                distances += table[code[part]]
            entries[part] = distances.argmin(axis=1)
            errors[part] = np.take_along_axis(distances, entries[part, None], axis=1)[:, 0]
        return entries, errors

    def sums(self, entries: np.ndarray, n_entries: int, first: int, width: int) -> np.ndarray:
        """The sum of the parts of each entry, from how often it has each distinct value."""
        found = np.empty((n_entries, width), np.int64)
        for i in range(width):
            values = self.values[first + i]
            places = entries * len(values) + self.codes[first + i]
            found[:, i] = np.bincount(places, minlength=n_entries * len(values)).reshape(n_entries, -1) @ values
        return found


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (row, vector) as one row each: the rows, and the block of their vectors."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        block = Block.of(vectors)
        rows = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
        columns = [[[array.tobytes() for array in part]] for part in (block.values, block.codes)]
        yield pa.RecordBatch.from_arrays([rows, *(pa.array(c, pa.list_(pa.binary())) for c in columns)], ["rows", "values", "codes"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Block]]:
    for batch in batches:
        for i in range(batch.num_rows):
            values, codes = ([np.frombuffer(x.as_buffer(), kind) for x in batch.column(k)[i].values] for k, kind in ((1, np.int64), (2, np.uint32)))
            yield batch.column(0)[i].values, Block(values, codes)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)), F.lit(False))


def learn_codebooks(blocks: DataFrame, books: list[np.ndarray], rounds: int) -> list[np.ndarray]:
    """``books`` after ``rounds`` of assigning each part to its nearest entry and moving entries to their parts' mean.

    Means are rounded down; an entry without parts stays. Only the books and
    one sum per entry and dimension pass through the driver.
    """
    edges = np.cumsum([0, *(book.shape[1] for book in books)])

    for _ in range(rounds):
        now = list(books)

        def totals(batches: Iterator[pa.RecordBatch], books: list[np.ndarray] = now) -> Iterator[pa.RecordBatch]:
            sums, counts = [np.zeros_like(book) for book in books], np.zeros((len(books), len(books[0])), np.int64)
            for _, block in _read(batches):
                for p, book in enumerate(books):
                    entries, _ = block.nearest(book, edges[p])
                    sums[p] += block.sums(entries, len(book), edges[p], book.shape[1])
                    counts[p] += np.bincount(entries, minlength=len(book))
            part, entry = np.nonzero(counts)
            columns = {"part": part.astype(np.int32), "entry": entry.astype(np.int32), "n": counts[part, entry]}
            vectors = pa.array([sums[p][k] for p, k in zip(part, entry, strict=True)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns.values()), vectors], [*columns, "sums"])

        found = blocks.mapInArrow(totals, "part int, entry int, n long, sums array<long>").groupBy("part", "entry")
        width = max(book.shape[1] for book in books)
        merged = found.agg(F.sum("n"), *(F.sum(F.get("sums", F.lit(i))) for i in range(width))).collect()
        books = [book.copy() for book in books]
        for part, entry, n, *sums in merged:
            books[part][entry] = [total // n for total in sums[: books[part].shape[1]]]
    return books


def vector_codes(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4, entries: int = ENTRIES, rounds: int = 4
) -> tuple[DataFrame, list[np.ndarray]]:
    """``rows`` with code and error instead of their vectors, and the codebooks.

    A component x counts as the integer floor(1024 * x). Vectors are cut into
    ``parts`` of equal width. The codebook of a part starts as that part of the
    ``entries`` (256 at most) vectors with the smallest ids and learns for
    ``rounds``. ``code`` is the nearest entry of each part, two hexadecimal digits
    each, and ``error`` the squared distances summed over the parts.

    Defined results for odd input: vectors that are NULL or hold a NULL, NaN or
    infinite component are left out, and so are those of another length than
    most; components beyond 65,536 in size count as that; of vectors with equal
    ids the smaller comes first, and NULL ids come last; repeated rows each get
    a row; columns named code or error are replaced and others passed on; an
    empty table gives an empty result and no codebooks.
    """
    spark = rows.sparkSession
    ship_to_executors(spark)
    kept = F.struct(*(c for c in rows.columns if c not in (vector_col, "code", "error"))).alias("row")
    vectors = rows.where(usable(F.col(vector_col))).select(kept, F.col(vector_col).alias("vector"))
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    row_type = vectors.schema["row"].dataType.simpleString()
    if not lengths or not lengths.length:
        return vectors.select("row.*", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).where("false"), []
    vectors = vectors.where(F.size("vector") == lengths.length)
    least = vectors.orderBy(F.col("row")[id_col].asc_nulls_last(), "vector").limit(entries).collect()
    edges = [lengths.length * p // parts for p in range(parts + 1)]
    start = scaled(np.array([row.vector for row in least]))
    blocks = materialize(vectors.mapInArrow(_blocks, f"rows array<{row_type}>, values array<binary>, codes array<binary>"))
    books = learn_codebooks(blocks, [start[:, a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)], rounds)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in _read(batches):
            found = [block.nearest(book, edge) for book, edge in zip(books, edges[:-1], strict=True)]
            codes = np.stack([entries for entries, _ in found], axis=1).astype(np.uint8)
            texts = pa.array([code.tobytes().hex() for code in codes])
            yield pa.RecordBatch.from_arrays([rows, texts, pa.array(sum(errors for _, errors in found))], ["row", "code", "error"])

    return blocks.mapInArrow(coded, f"row {row_type}, code string, error long").select("row.*", "code", "error"), books


def with_group_total(rows: DataFrame, group: str, value: str, total: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over the rows that share ``group``; NULLs share one group."""
    rows = materialize(
        with_run(rows.withColumns({"_named": F.col(group).isNotNull(), "_key": F.coalesce(F.col(group).cast("string"), F.lit(""))}))
    )
    totals = rows.groupBy("_named", "_key").agg(F.sum(value).alias(total))
    return attach(rows, totals, ["_named", "_key"]).drop("_named", "_key")
