"""Exact and near duplicates, components and shards against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockflow.llm.components import connected_components
from dockflow.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from dockflow.llm.sharding import size_shards
from dockflow.llm.simhash_dedup import close_pairs, drop_near_duplicates, fingerprint, simhash_components

SCHEMA = "doc_id long, text string, digest string, value string, id string"


def rows(seed: int = 1) -> list[tuple]:
    """Made-up texts: a frequent copy, white-space variants, near copies, empty and NULL texts; names that clash."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdef", k=5)) for _ in range(60)]
    long = r.choices(words, k=2500)
    texts = [None, "", " ", "\n\t", "one two", "one  two", "One two", " one two", "x"]
    texts += [" ".join(r.choices(words, k=r.randint(1, 40))) for _ in range(60)]
    texts += ["the same text"] * 80
    texts += [" ".join([*long[:i], "changed", *long[i + 1 :]]) for i in range(0, 2500, 60)]
    r.shuffle(texts)
    return [(3 * i + 1, t, "d", "v", "i") for i, t in enumerate(texts)]


def test_exact_duplicates_match_grouping_by_normalised_text(spark):
    data = rows()
    groups = defaultdict(list)
    for doc_id, text, *_ in data:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    docs = spark.createDataFrame(data, SCHEMA).repartition(37)
    assert {tuple(r) for r in exact_duplicates(docs, fan_in=3).collect()} == expected
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {min(ids) for ids in groups.values()}


def test_repeated_rows_and_null_ids_keep_one_row(spark):
    docs = spark.createDataFrame([(5, "a"), (5, "a"), (None, "a"), (None, "b"), (7, None)], "doc_id long, text string")
    found = exact_duplicates(docs).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 1, True),
        (5, 3, False),
        (5, 3, False),
        (5, 3, True),
        (7, 1, True),
    ]


def test_dropping_copies_keeps_one_row_of_each_text_whatever_the_ids(spark):
    data = [(5, "a", 1), (5, "a", 1), (6, "a", 2), (5, "b", 3), (None, "c", 4), (None, "c", 4), (None, "a", 5), (None, "d", 6)]
    docs = spark.createDataFrame(data, "doc_id long, text string, row long").repartition(3)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [(5, "a", 1), (5, "b", 3), (None, "c", 4), (None, "d", 6)]


def test_fingerprints_match_a_count_bit_by_bit():
    for _, text, *_ in rows(3):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
        assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    data = rows(2)
    values = np.array([fingerprint(text) for _, text, *_ in data], np.uint64)
    ids = [row[0] for row in data]
    root = list(range(len(ids)))
    for _ in range(len(ids)):
        changed = False
        for i, value in enumerate(values):
            near = np.flatnonzero(np.bitwise_count(values ^ value) <= 2)
            least = min(root[j] for j in near)
            changed |= any(root[j] != least for j in near)
            for j in near:
                root[j] = least
        if not changed:
            break
    least_id = {r: min(ids[j] for j in range(len(ids)) if root[j] == r) for r in set(root)}
    docs = spark.createDataFrame(data, SCHEMA).repartition(5)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_components(docs).collect()}
    assert found == {i: (f"{int(v):016x}", least_id[r]) for i, v, r in zip(ids, values, root, strict=True)}
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(least_id.values())


def test_bit_planes_find_all_close_values_of_a_group():
    r = np.random.default_rng(4)
    centres = r.integers(0, 1 << 63, 12, dtype=np.uint64)
    values = np.repeat(centres, 40) ^ (np.uint64(1) << r.integers(0, 64, 480, dtype=np.uint64))
    same = np.ones(480, bool)
    same[[99, 479]] = False
    a, b = close_pairs(values, same, 2)
    assert all(int(values[i] ^ values[j]).bit_count() <= 2 and (i < 100) == (j < 100) for i, j in zip(a, b, strict=True))
    parts = {(int(np.argmin(np.bitwise_count(centres ^ v))), i < 100) for i, v in enumerate(values)}
    assert len(a) == 480 - len(parts)  # a spanning forest of what lies within 2 bits


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    links = [*chain, *((1000, i) for i in range(1001, 1060)), (7, 7), (8, 9), (9, 8), (1059, 2000)]
    random.Random(1).shuffle(links)
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 141)} | {i: 1000 for i in [*range(1000, 1060), 2000]} | {8: 8, 9: 8}


@pytest.mark.parametrize("hot", [0, 600])
def test_shards_are_even_ordered_and_gapless(spark, hot):
    r = random.Random(3)
    data = [(i, r.randrange(-(10**18), 10**18), r.randint(8, 900)) for i in range(1500)]
    data += [(10_000 + i, 5, 400) for i in range(hot)]
    found = size_shards(spark.createDataFrame(data, "doc_id long, key long, size long").repartition(6), 7).collect()
    assert sorted(x.doc_id for x in found) == sorted(x[0] for x in data)
    shards = defaultdict(list)
    for x in found:
        shards[x.shard].append(x)
    sizes = [sum(x.size for x in shards[s]) for s in range(7)]
    assert max(sizes) - min(sizes) <= 1800
    for s in range(7):
        assert sorted(x.slot for x in shards[s]) == list(range(len(shards[s])))
        if s:
            assert max(x.key for x in shards[s - 1]) <= min(x.key for x in shards[s])


def test_rows_of_size_zero_have_their_place(spark):
    for sizes in ([0] * 20, [0] * 10 + [5] + [0] * 10):
        data = [(i, i, size) for i, size in enumerate(sizes)]
        found = size_shards(spark.createDataFrame(data, "doc_id long, key long, size long"), 4).collect()
        assert sorted(x.doc_id for x in found) == list(range(len(sizes)))
        assert {x.shard for x in found} <= {0, 1, 2, 3} and (any(sizes) or {x.shard for x in found} == {0, 1, 2, 3})


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(docs).count() == simhash_components(docs).count() == 0
    assert size_shards(docs.select("doc_id", F.lit(1).cast("long").alias("key"), F.lit(1).cast("long").alias("size")), 3).count() == 0
