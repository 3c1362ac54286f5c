"""Bounded samples of labelled texts, which classifiers learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_col: str, fold: int, folds: int = 5) -> Column:
    """Whether a row's id falls into ``fold`` by its CRC-32, as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds == fold


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    rows_per_class: int,
    max_bytes: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[tuple[str, int]]:
    """Texts of ``docs`` with their 0/1 ``label``, ``rows_per_class`` of each at most, in a fixed order.

    The classes are drawn by a hash of the id. Texts over ``max_bytes`` are left
    out, and of rows that repeat an id one text is taken, so the sample's size is
    bounded. An id labelled both ways counts as 1; ids in fold 0 are kept for
    evaluation and never drawn.
    """
    known = (
        labels.where(F.col(label).isNotNull() & ~in_fold(id_col, 0)).groupBy(id_col).agg(F.max(label).alias("label"))
    )
    drawn = [known.where(F.col("label") == v).orderBy(F.xxhash64(id_col), id_col).limit(rows_per_class) for v in (0, 1)]
    texts = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = texts.join(F.broadcast(drawn[0].union(drawn[1])), id_col).where(F.octet_length("text") <= max_bytes)
    one_each = found.groupBy(id_col, "label").agg(F.min("text").alias("text"))
    return [(r.text, r.label) for r in sorted(one_each.collect(), key=lambda r: r[id_col])]
