"""Joining values to rows by a key that a large share of the rows may have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = "_run"


def with_run(df: DataFrame) -> DataFrame:
    """``df`` with the number of the partition that holds each row; write it out before reading the number twice."""
    return df.withColumn(RUN, F.spark_partition_id())


def attach(rows: DataFrame, values: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of ``values`` (one row per key) to ``rows`` that no frequent key can overload.

    The values first meet each distinct (key, run) once, at most one row per
    key and run. The rows then find theirs by key and run together, so even a
    key that every row has is spread over as many tasks as there are runs.
    Rows need the column that ``with_run`` adds; it is dropped here. Keys must
    not be NULL.
    """
    per_run = rows.select(*keys, RUN).distinct().join(values, keys)
    return rows.join(per_run, [*keys, RUN], "left").drop(RUN)
