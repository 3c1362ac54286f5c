"""Exact duplicates of texts, found by merging sorted runs of digests up a tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.keys import RUN, attach, with_run
from dockflow.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def merge_runs(runs: DataFrame, n_runs: int, fan_in: int) -> DataFrame:
    """Merge digest runs in rounds until one run is left; a row per digest with its smallest member and count.

    In each round, ``fan_in`` neighbouring runs become one: with 8, three
    binomial rounds at a time. A merged run is spread over the cluster by its
    digest, so no round gathers a run in one task, and a digest meets at most
    ``fan_in`` rows of its own per round however many texts share it.
    """
    while n_runs > 1:
        n_runs = -(-n_runs // fan_in)
        runs = (
            runs.withColumn(RUN, F.floor(F.col(RUN) / fan_in).cast("int"))
            .groupBy(RUN, "digest", "n_bytes")
            .agg(F.min("first").alias("first"), F.sum("members").alias("members"))
        )
    return runs.drop(RUN)


def _grouped(texts: DataFrame, fan_in: int) -> DataFrame:
    """``texts`` (id, text and row, a number of its own) with digest, first and members of each text's group, and kept.

    first and members are NULL for a text that no other row has.
    """
    rows = materialize(
        with_run(texts).select(
            "id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.octet_length("text").alias("n_bytes"),
            "row",
            RUN,
        )
    )
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    runs = rows.groupBy(RUN, "digest", "n_bytes").agg(F.min(first).alias("first"), F.count("*").alias("members"))
    groups = merge_runs(runs, rows.rdd.getNumPartitions(), fan_in).where("members > 1")
    found = attach(rows, groups, ["digest", "n_bytes"])
    return found.withColumn("kept", F.col("members").isNull() | (F.col("first.row") == F.col("row")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 8) -> DataFrame:
    """One row per row of ``docs``: its id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after each run of ASCII white space
    became one space; SHA-256 and byte length together stand for the text. Of
    equal texts the row with the smallest id stays. Defined results for odd
    input: a NULL text is an empty text, and empty texts are equal to each
    other; a NULL id is larger than any other; of rows that repeat both id and
    text exactly one stays; other columns are ignored; an empty table gives an
    empty result.
    """
    text = normalised(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.monotonically_increasing_id().alias("row"))
    return _grouped(texts, fan_in).select(
        F.col("id").alias(id_col),
        F.when(F.col("members").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("members", F.lit(1)).cast("long").alias("group_size"),
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns.

    Rows are told apart by a number in a written copy of ``docs``, not by id:
    ids may repeat or be NULL, and one row of each text stays.
    """
    rows = materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    doc = F.col("doc")
    texts = rows.select(doc[id_col].alias("id"), normalised(doc[text_col]).alias("text"), "row")
    gone = _grouped(texts, fan_in=8).where("not kept").select("row")
    return rows.join(gone, "row", "left_anti").select("doc.*")
