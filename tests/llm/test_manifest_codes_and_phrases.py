"""Merkle manifests, vector codes and phrase search against plain Python versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow.llm.merkle_manifest import fold, row_digest, siblings, with_proofs
from dockflow.llm.phrase_index import Postings, build_index, contamination, find_phrases, phrases_of
from dockflow.llm.vector_codes import vector_codes, with_group_total


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a run of digests and the siblings of each, level by level."""
    nodes, proofs = [(d, [i]) for i, d in enumerate(digests)], [[] for _ in digests]
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for i, (_, below) in enumerate(run):
                for leaf in below:
                    proofs[leaf] += [d for k, (d, _) in enumerate(run) if k != i]
        nodes = [(sha(*(d for d, _ in run)), [leaf for _, below in run for leaf in below]) for run in runs]
    return nodes[0][0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 1}, {"a": 600, "b": 8, None: 9, "é": 1, "z": 65}])
def test_proofs_match_a_tree_built_in_order(spark, sizes):
    ids = iter(random.Random(1).sample(range(10_000), sum(sizes.values())))
    rows = [(next(ids), lang, "mine") for lang, n in sizes.items() for _ in range(n)]
    rows.sort(key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    trees = [tree([sha(f"{len(str(i))}:{i}") for i, *_ in part]) for _, part in groupby(rows, lambda r: r[1])]
    root, above = tree([subroot for subroot, _ in trees])
    expected = [(subroot, root, sha(*own, *up)) for (subroot, proofs), up in zip(trees, above, strict=True) for own in proofs]
    leaves = spark.createDataFrame(rows, "id long, lang string, proof string").repartition(5).withColumn("leaf", row_digest(F.col("id")))
    found = with_proofs(leaves, "lang", "id", "leaf").select(
        "id", "subroot", "root", F.sha2(siblings(F.col("proof")), 256), fold(F.col("leaf"), F.col("proof")), fold(F.lit("0"), F.col("proof"))
    )
    got = {r[0]: r[1:] for r in found.collect()}
    assert {i: r[:3] for i, r in got.items()} == {i: e for (i, *_), e in zip(rows, expected, strict=True)}
    assert all(good == root and (bad != root or bad == "0") for *_, good, bad in got.values())


def test_row_digests_frame_values_and_repeated_rows_are_leaves_of_their_own(spark):
    rows = spark.createDataFrame([(1, "é", None), (1, "é", None), (None, None, "x")], "id long, text string, lang string")
    leaves = rows.withColumn("leaf", row_digest(F.col("id"), F.col("text")))
    found = with_proofs(leaves, "lang", "id", "leaf").collect()
    assert sorted(r.leaf for r in found) == sorted([sha("1:12:é")] * 2 + [sha("--")])
    assert len({r.root for r in found}) == 1 and {len(r.proof) for r in found} == {1, 2}
    assert with_proofs(leaves.where("false"), "lang", "id", "leaf").count() == 0


def plain_codes(vectors: list[list[float]], rounds: int, n_entries: int) -> list[tuple[str, int]]:
    """Codes and errors of vectors sorted by id, one distance at a time."""
    scaled = [[int(np.floor(x * 1024)) for x in v] for v in vectors]
    width = len(scaled[0]) // 4
    out = [("", 0)] * len(scaled)
    for p in range(4):
        parts = [v[p * width : (p + 1) * width] for v in scaled]
        book = parts[:n_entries]
        for turn in range(rounds + 1):
            far = [[sum((x - y) ** 2 for x, y in zip(part, entry, strict=True)) for entry in book] for part in parts]
            nearest = [d.index(min(d)) for d in far]
            if turn < rounds:
                groups = [[part for part, k in zip(parts, nearest, strict=True) if k == e] for e in range(len(book))]
                book = [[sum(c) // len(g) for c in zip(*g, strict=True)] if g else b for g, b in zip(groups, book, strict=True)]
        out = [(code + f"{k:02x}", error + d[k]) for (code, error), k, d in zip(out, nearest, far, strict=True)]
    return out


@pytest.mark.parametrize("n, scale", [(150, 1.0), (7, 1.0), (60, 900.0)])
def test_vector_codes_match_distances_one_by_one(spark, n, scale):
    r = np.random.default_rng(3)
    vectors = (r.normal(size=(n, 8)) * scale).astype(np.float32).tolist()
    vectors[n // 2] = vectors[1]
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0]]
    rows = [(i, v, i % 3 or None, "c") for i, v in enumerate([*vectors, *odd])]
    random.Random(2).shuffle(rows)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(4)
    codes, books = vector_codes(table, entries=20, rounds=3)
    expected = plain_codes(vectors, 3, 20)
    found = {x.vec_id: x for x in with_group_total(codes, "label", "error", "total").collect()}
    assert [(found[i].code, found[i].error) for i in range(n)] == expected and len(found) == n
    totals = {k: sum(e for i, (_, e) in enumerate(expected) if (i % 3 or None) == k) for k in (None, 1, 2)}
    assert all(x.total == totals[x.label] for x in found.values())
    assert [b.shape for b in books] == [(min(n, 20), 2)] * 4


def test_vectors_without_a_usable_row_give_an_empty_result(spark):
    codes, books = vector_codes(spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int"))
    assert codes.columns == ["vec_id", "label", "code", "error"] and codes.count() == 0 and books == []


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def made_up_texts(r: random.Random, n: int, most: int) -> list[str | None]:
    return [r.choice([" ", ", ", "\n"]).join(r.choices(["the", "The", "é", "x1", "of-a", "İ"], k=r.randint(0, most))) for _ in range(n)]


@pytest.mark.parametrize("window", [1, 4])
def test_contamination_matches_a_search_of_every_window(spark, window):
    r = random.Random(window)
    docs = [None, "", "¡", *made_up_texts(r, 60, 60)]
    items = [None, "?", "é", *made_up_texts(r, 12, 9)]
    data = [(i if i % 9 else None, t, "w") for i, t in enumerate(docs)]
    found = contamination(
        spark.createDataFrame(data, "doc_id long, text string, words string").repartition(3),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
        window=window,
    )
    expected = []
    for doc_id, text, _ in data:
        words, hit, seen = plain_words(text), set(), set()
        for item, item_text in enumerate(items):
            wanted = plain_words(item_text)
            size = min(window, len(wanted))
            for i in range(len(wanted) - size + 1 if wanted else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == wanted[i : i + size]:
                        hit.update(range(at, at + size))
                        seen.add(str(item))
        expected.append((doc_id, len(words), len(hit), sorted(seen)))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_proximity_lets_words_stand_a_little_apart():
    texts = [b"a b x c", b"c b a", b"a b", b"c a x x b c", b"a b c"]
    postings = Postings.of(texts)
    wanted = Postings.of([b"a b c"]).terms
    by_word = {w: next(t for t in wanted if t in Postings.of([w]).terms) for w in (b"a", b"b", b"c")}
    phrase = np.array([[by_word[w] for w in (b"a", b"b", b"c")]])
    ends = np.cumsum(postings.lengths)

    def texts_with(slop: int) -> set[int]:
        return set(np.searchsorted(ends, postings.search(phrase, slop)[1], side="right").tolist())

    assert texts_with(0) == {4}
    assert texts_with(1) == {0, 3, 4}
    assert texts_with(2) == {0, 1, 3, 4}


def test_many_phrases_are_searched_in_turns(spark, monkeypatch):
    monkeypatch.setattr("dockflow.llm.phrase_index.PHRASES_AT_ONCE", 3)
    docs = spark.createDataFrame([(i, f"w{i} w{i + 1} w{i + 2}") for i in range(12)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"w{i} w{i + 1}") for i in range(10)], "item_id long, text string")
    found = find_phrases(build_index(docs), phrases_of(items, window=2)).groupBy("item").count().collect()
    assert {r.item: r["count"] for r in found} == {"0": 1} | {str(i): 2 for i in range(1, 10)}
