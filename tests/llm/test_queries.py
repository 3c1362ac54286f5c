"""The queries over whole tables and the stages of the corpus pipeline, on small made-up tables with odd rows."""

from __future__ import annotations

import random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dockflow.llm import queries
from dockflow.llm.labelled import labelled_sample
from dockflow.llm.quality_rules import judge_quality

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TABLES = {
    "documents": DOCUMENTS,
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
QUERIES = {
    queries.quality_rules: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    queries.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    queries.byte_bpe_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.exact_dedup: "doc_id keep_id group_size kept text_sha256",
    queries.simhash_dedup: "doc_id fingerprint component_id",
    queries.quality_classifier_scores: "doc_id held_out score predicted",
    queries.packing: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    queries.toxicity: "doc_id held_out score predicted",
    queries.sharding: "doc_id size text_crc32 law shard slot grown_shard",
    queries.html_extraction: "page_id url text n_chars",
    queries.merkle_manifest: "doc_id leaf subroot root proof_sha256 folded_root verified",
    queries.vector_compression: "vec_id code error label_error codebooks_sha256",
    queries.decontamination: "doc_id n_words n_hit n_items items_sha256 contaminated",
}
BIG = 1152921504606846977  # not a floating-point number


def prose(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choices("etaoinshr", k=r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """A folder of made-up tables with odd rows, and one of empty tables."""
    r = random.Random(1)
    texts = [None, "", "\n", *(prose(r, 40) for _ in range(30))]
    documents = [(i, t, "en", None, None) for i, t in enumerate(texts)]
    documents += [(None, prose(r, 30), None, "s", 1), (BIG, prose(r, 30), "en", "s", 1), documents[9], documents[9]]
    rows = {
        "documents": documents,
        "labels": [(i, i % 2, (i // 2) % 2) for i in range(30)] + [(3, None, None), (None, 1, 1)],
        "pages": [(1, None, None), (None, "http://a.example/", "<p>x"), (BIG, "http://a.example/b", "<article>y"), (1, None, None)],
        "benchmark": [(None, None), (4, texts[7]), (4, texts[7])],
        "embeddings": [(i, [r.random() for _ in range(8)], i % 2 or None) for i in range(9)] + [(BIG, [0.5] * 8, 1), (10, None, 1)],
    }
    full, empty = (str(tmp_path_factory.mktemp(name)) for name in ("full", "empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{full}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{empty}/{name}.parquet")
    return full, empty


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_every_row_has_its_result_and_empty_tables_have_none(spark, folders, query):
    full, empty = folders
    found = query(spark, full)
    assert found.columns == QUERIES[query].split()
    table = {"page_id": "pages", "vec_id": "embeddings"}.get(found.columns[0], "documents")
    given = spark.read.parquet(f"{full}/{table}.parquet")
    if table == "embeddings":
        given = given.where("embedding is not null")
    ids = [row[0] for row in (found.where("start = 0") if query is queries.packing else found).collect()]
    assert sorted(ids, key=repr) == sorted((row[0] for row in given.collect()), key=repr)
    assert query(spark, empty).count() == 0


def test_stages_keep_what_they_should_and_all_columns(spark, folders):
    full, empty = folders
    r = random.Random(2)
    text, other = prose(r, 3000), prose(r, 50)
    near = text.replace(text.split()[1500], "changed", 1)
    rows = [(3, text), (5, near), (5, other), (None, near), (5, near), (None, prose(r, 20)), (7, None)]
    docs = spark.createDataFrame([(i, t, "en", "own", 1) for i, t in rows], DOCUMENTS).withColumn("score", F.lit("own"))
    stages = dict(corpus_pipeline.STAGES)
    for name in ("toxicity", "quality classifier"):
        kept = stages[name](spark, docs, full)
        assert kept.columns == docs.columns and set(kept.collect()) <= set(docs.collect())
    assert sorted((x.doc_id or 0, x.text) for x in stages["exact dedup"](spark, docs, full).where("text is not null").collect()) == sorted(
        [(3, text), (5, near), (5, other), (0, rows[5][1])]
    )
    left = stages["near dedup"](spark, docs, full)
    assert left.columns == docs.columns
    assert sorted(((x.doc_id, x.text) for x in left.collect()), key=repr) == sorted([(3, text), (5, other), rows[5], (7, None)], key=repr)
    for stage in stages.values():
        assert stage(spark, docs.where("false"), full).count() == 0
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_labels_of_the_held_out_fold_are_never_learnt(spark):
    ids = range(200)
    docs = spark.createDataFrame([(i, str(i)) for i in ids] + [(7, "7")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in ids], "doc_id long, quality int")
    sample = labelled_sample(docs, labels, "quality", 1000)
    assert sorted(int(text) for text, _ in sample) == [i for i in ids if crc32(str(i).encode()) % 5]
    assert all(label == int(text) % 2 for text, label in sample)


def test_prose_passes_the_rules_and_each_fault_fails(spark):
    r = random.Random(3)
    good = [prose(r, 60) + "." for _ in range(5)]
    bad = {
        "few words": prose(r, 19),
        "repeated passages": f"{good[0][:200]} " * 4,
        "symbols": " ".join(f"{word} #" for word in good[1].split()),
        "repeated lines": "\n".join([prose(r, 4)] * 6 + [prose(r, 30)]),
        "long words": " ".join("x" * 20 + prose(r, 1) for _ in range(40)),
        "capitals": good[2].upper(),
        "few letters": " ".join(f"{word} 12345678" for word in good[3].split()),
        "stuttered words": " ".join(f"{word} {word}" for word in good[4].split()),
    }
    rows = [(name, text) for name, text in [*(("good", text) for text in good), *bad.items()]]
    found = judge_quality(spark.createDataFrame(rows, "name string, text string"))
    assert {(x.name, x.kept) for x in found.select("name", "kept").collect()} == {("good", True), *((name, False) for name in bad)}
