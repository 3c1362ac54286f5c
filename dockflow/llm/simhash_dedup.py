"""Near-duplicate texts by SimHash fingerprints, compared many at a time on bit planes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from dockflow.llm.components import connected_components
from dockflow.llm.keys import attach, with_run
from dockflow.session import materialize, ship_to_executors

HASHES_AT_ONCE = 1 << 16
TILE = 4096


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles, each hashed with XXH64 (seed 42).

    A bit is set if it is set in over half of the hashes. Letters A-Z count as
    a-z; words are separated by ASCII white space. A text with fewer words than
    a shingle is one shingle, and one without words (or NULL) has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    stops = ends[-n:].tolist()
    set_bits = np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        part = slice(at, at + HASHES_AT_ONCE)
        hashes = [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[part], stops[part], strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        set_bits += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """``fingerprint`` of a text column, as a signed long."""

    @pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in part], np.uint64).view(np.int64))

    return of(text)


def _planes(values: np.ndarray) -> list[int]:
    """Bit planes of 64-bit ``values``: integer k holds bit k of every value, the first value lowest."""
    bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    return [int.from_bytes(plane.tobytes(), "little") for plane in packed]


def _lanes(mask: int, n: int) -> np.ndarray:
    """Positions of the set bits of ``mask``, all under ``n``."""
    packed = np.frombuffer(mask.to_bytes(-(-n // 8), "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))


def _within(planes: list[int], lag: int, alive: int, radius: int) -> int:
    """The lanes of ``alive`` whose value and the one ``lag`` further differ in at most ``radius`` bits.

    All distances are counted at once, in binary counters that are bit planes
    too: a plane of differences is added with carry and save. A lane whose
    counter passes the radius leaves; when none is left the block is abandoned.
    """
    counters = [0] * (radius + 1).bit_length()
    limit = radius + 1
    for plane in planes:
        carry = (plane ^ (plane >> lag)) & alive
        for k, held in enumerate(counters):
            counters[k], carry = held ^ carry, held & carry
        over = alive
        for k, held in enumerate(counters):
            over &= held if limit >> k & 1 else ~held
        alive &= ~over
        if not alive:
            break
    return alive


def close_pairs(values: np.ndarray, same_group: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links that join what lies within ``radius`` bits in one group, a spanning forest of it.

    ``values`` are fingerprints sorted by group; ``same_group[i]`` says whether
    value i and the next share one. Returns positions.
    """
    planes, n = _planes(values), len(values)
    next_too = int.from_bytes(np.packbits(same_group, bitorder="little").tobytes(), "little")
    parent = np.arange(n)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    left, right = [], []
    lag, together = 1, next_too
    while together:
        close = _within(planes, lag, together, radius)
        if close:
            a = _lanes(close, n)
            a = a[parent[a] != parent[a + lag]]
            for i in a.tolist():
                x, y = root(i), root(i + lag)
                if x != y:
                    parent[max(x, y)] = min(x, y)
                    left.append(i)
                    right.append(i + lag)
            while not np.array_equal(parent, up := parent[parent]):
                parent[:] = up
        together &= next_too >> lag
        lag += 1
    return left, right


def _links_of_sorted(parts: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links within the groups of rows that come sorted by group, a block of whole groups at a time."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["value"].to_numpy(np.int64)
        keys = rows[["band", "bits", "tile", "other"]].to_numpy(np.int64)
        same = np.append((keys[1:] == keys[:-1]).all(axis=1), False)
        a, b = close_pairs(values.view(np.uint64), same, radius)
        return pd.DataFrame({"a": values[a], "b": values[b]})

    held = pd.DataFrame()
    for part in parts:
        held = pd.concat([held, part], ignore_index=True)
        keys = held[["band", "bits", "tile", "other"]].to_numpy(np.int64)
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        done = 0
        for start in starts:
            if start - done >= TILE:
                yield links(held.iloc[done:start])
                done = start
        held = held.iloc[done:]
    if len(held):
        yield links(held)


def close_fingerprints(values: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in at most ``radius`` bits.

    ``values`` has the column value (long, distinct, not NULL). The links join
    everything that pairs within the radius would join. The 64 bits fall into
    ``radius`` + 2 pieces; two close fingerprints agree in at least two pieces, so
    only fingerprints that share a pair of pieces are compared. A pair of pieces
    shared by more than ``TILE`` values is dealt out as pairs of tiles, each a
    group of its own.
    """
    spark = values.sparkSession
    ship_to_executors(spark)
    pieces = radius + 2
    edges = [64 * i // pieces for i in range(pieces + 1)]
    piece_masks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(pieces)]
    masks = [int(np.uint64(piece_masks[i] | piece_masks[j]).view(np.int64)) for i, j in combinations(range(pieces), 2)]
    bands = F.array(*(F.struct(F.lit(i).alias("band"), F.col("value").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)))
    keyed = values.select("value", F.inline(bands))

    crowded = keyed.groupBy("band", "bits").count().where(F.col("count") > TILE)
    tiles = crowded.select("band", "bits", F.ceil(F.col("count") / (TILE // 2)).cast("int").alias("tiles"))
    tiled = keyed.join(tiles, ["band", "bits"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    own = F.pmod(F.xxhash64("value"), F.col("tiles")).cast("int")
    others = F.when(F.col("tiles") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("tiles") - 1), own)
    )
    dealt = tiled.withColumn("own", own).withColumn("with", F.explode(others))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = ["band", "bits", "tile", "other"]
    grouped = dealt.select(
        "value", "band", "bits", F.least("own", "with").alias("tile"), F.greatest("own", "with").alias("other")
    )
    in_order = grouped.repartition(n, *key).sortWithinPartitions(*key)
    return in_order.mapInPandas(lambda parts: _links_of_sorted(parts, radius), "a long, b long")


def simhash_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """One row per row of ``docs``: its id, fingerprint (16 hex digits) and component_id.

    Texts whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest id that links lead to, the row's own
    included. Defined results for odd input: texts without words (NULL too) all
    have fingerprint 0; NULL ids are larger than any other; repeated rows share
    their result; other columns are ignored; an empty table gives an empty result.
    """
    ship_to_executors(docs.sparkSession)
    rows = materialize(
        with_run(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("value")))
    )
    values = materialize(rows.groupBy("value").agg(F.min("id").alias("least_id")))
    roots = connected_components(close_fingerprints(values.select("value"), radius))
    linked = values.join(roots, values.value == roots.node, "left").select(
        "value", "least_id", F.coalesce("root", "value").alias("root")
    )
    components = materialize(with_run(linked))
    least = components.groupBy("root").agg(F.min("least_id").alias("component_id"))
    by_value = attach(components, least, ["root"]).select("value", "component_id")
    return attach(rows, by_value, ["value"]).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """The row of each component with the smallest id, with all its columns.

    Rows are told apart by a number in a written copy of ``docs``, not by id:
    ids may repeat or be NULL (then larger than any other), and exactly one row
    of each component stays.
    """
    rows = materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    name = F.struct(F.col("doc")[id_col].isNull().alias("unnamed"), F.col("doc")[id_col].alias("id"), "row").alias("name")
    found = simhash_components(rows.select(name, F.col("doc")[text_col].alias("text")), "name", "text", shingle_words, radius)
    gone = found.where("name.row <> component_id.row").select("name.row")
    return rows.join(gone, "row", "left_anti").select("doc.*")
