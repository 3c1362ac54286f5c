"""Queries that apply the operators to the landed tables; each takes a session and a data folder.

Rows that repeat each get their own result, and rows without an id have a NULL
one; a NULL text counts as empty, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import language_model, quality_classifier
from dockflow.llm import toxicity as toxicity_model
from dockflow.llm.byte_bpe import byte_bpe, tokenizer_file
from dockflow.llm.exact_dedup import exact_duplicates
from dockflow.llm.html_text import extract_text
from dockflow.llm.labelled import in_fold, labelled_sample
from dockflow.llm.merkle_manifest import fold, row_digest, siblings, with_proofs
from dockflow.llm.packing import pack_documents
from dockflow.llm.phrase_index import contamination
from dockflow.llm.quality_rules import judge_quality
from dockflow.llm.sharding import size_shards
from dockflow.llm.simhash_dedup import simhash_components
from dockflow.llm.vector_codes import vector_codes, with_group_total
from dockflow.sources.tables import read_table

QUALITY_SAMPLE = 2000
TOXICITY_SAMPLE = 1500


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes all quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n, repeated = F.col("n_words"), F.col("n_repeat_words")
    return judge_quality(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        ((n < 20) | (100 * repeated > 30 * n)).alias("base_failed"),
        "kept",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal size, equal texts side by side."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    return size_shards(rows, 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its component of links within 2 bits."""
    return simhash_components(read_table(spark, data_dir, "documents"), shingle_words=3, radius=2)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by the multilingual byte-level BPE vocabulary and decoded again, as digests."""
    encode, decode = byte_bpe(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = read_table(spark, data_dir, "documents").select("doc_id", encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces in sequences of at most 1024 tokens."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return packed.drop("segments", "loss_tokens")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability by a word-pair model of four fifths of the documents, beside that of words alone."""
    return language_model.language_model_scores(read_table(spark, data_dir, "documents"), in_fold("doc_id", 1))


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """The probability that a row of ``docs`` is of good quality, learnt from QUALITY_SAMPLE labelled rows a class."""
    model = quality_classifier.fit(labelled_sample(docs, labels, "quality", QUALITY_SAMPLE))
    return quality_classifier.quality_scores(docs.sparkSession, model, F.col("text"))


def toxicity_score(docs: DataFrame, labels: DataFrame) -> Column:
    """The probability that a row of ``docs`` is toxic, learnt from TOXICITY_SAMPLE labelled rows a class."""
    model = toxicity_model.fit(labelled_sample(docs, labels, "toxic", TOXICITY_SAMPLE))
    return toxicity_model.toxicity_scores(docs.sparkSession, model, F.col("text"))


def _predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", in_fold("doc_id", 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality; 1 is predicted from 0.3 on."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return _predictions(docs, quality_score(docs, labels), 0.3)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of toxicity, that of its worst window; 1 is predicted from 0.5 on."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return _predictions(docs, toxicity_score(docs, labels), 0.5)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def merkle_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's digest, its proof in a manifest by language, and whether a copy still verifies.

    In a third of the copies, chosen by id, capital letters A-Z of the text were
    changed to small ones; those with a capital letter fail.
    """
    docs = read_table(spark, data_dir, "documents")
    rest = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.translate("text", ascii_uppercase, ascii_lowercase)
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    leaf = row_digest(*rest, F.col("text"))
    leaves = docs.select(
        "doc_id", "lang", leaf.alias("leaf"), F.when(tampered, row_digest(*rest, changed)).otherwise(leaf).alias("copy")
    )
    proof = F.col("proof")
    found = with_proofs(leaves, "lang", "doc_id", "leaf").select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings(proof), 256).alias("proof_sha256"),
        fold(F.col("copy"), proof).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's four-byte code, its error, the error of all vectors of its label, and a digest of the codebooks."""
    codes, books = vector_codes(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return with_group_total(codes, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that lie in passages of ten words which benchmark items have too."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items_found").cast("long").alias("n_items"),
        F.sha2(F.array_join("items_found", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
