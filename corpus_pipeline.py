"""A corpus pipeline: toxicity, quality, exact and near duplicates, then packing into training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` writes
every stage's result as Parquet under the shared checkpoint folder and reads it
again, so a lost executor repeats no earlier stage.

Odd input has the same result in every stage: a NULL text counts as empty; rows
are told apart by their place, so ids may repeat or be NULL; of rows with equal
or nearly equal texts one stays, that with the smallest id; all columns are
passed on until the last stage, which gives the id and the pieces; an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.llm.byte_bpe import tokenizer_file
from dockflow.llm.exact_dedup import drop_exact_duplicates
from dockflow.llm.packing import pack_documents
from dockflow.llm.queries import quality_score, toxicity_score
from dockflow.llm.simhash_dedup import drop_near_duplicates
from dockflow.session import work_dir
from dockflow.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose worst window is less likely toxic than not."""
    return docs.where(toxicity_score(docs, read_table(spark, data_dir, "labels")) < 0.5)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose probability of good quality is 0.3 or more."""
    return docs.where(quality_score(docs, read_table(spark, data_dir, "labels")) >= 0.3)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by fingerprints (three-word shingles) within 2 bits."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token pieces of the documents left, with their places in sequences of at most 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", without_toxic),
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the last one's result."""
    docs, folder = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
