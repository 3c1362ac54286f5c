"""Operators over decoded station readings: repeated polls, current state, validation.

Readings repeat: the poller re-publishes an unchanged reading every few
seconds, so one (station, update time) pair arrives many times. These
operators group on that pair or on the station. Every grouping here is an
aggregate with a map-side partial step (``min``/``max`` of a struct, counts),
so a station holding a large share of the messages is combined inside each
task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_FIELDS = ["numbikesavailable", "numdocksavailable", "capacity", "nom_arrondissement_communes"]


def dedup_polls(readings: DataFrame, carry: Sequence[str] = READING_FIELDS) -> DataFrame:
    """One row per (stationcode, duedate): the earliest message, and how many share the key.

    Rows without a station code or time are dropped. The kept message is the
    one with the smallest (timestamp, partition, offset); ``carry`` columns
    come from it. ``copies`` counts the messages sharing the key.
    """
    first = F.min(F.struct("timestamp", "partition", "offset", *carry)).alias("first")
    grouped = (
        readings.filter(F.col("stationcode").isNotNull() & F.col("duedate").isNotNull())
        .groupBy("stationcode", "duedate")
        .agg(first, F.count(F.lit(1)).alias("copies"))
    )
    return grouped.select(
        "stationcode",
        "duedate",
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        *[F.col(f"first.{c}").alias(c) for c in carry],
        "copies",
    )


def latest_per_station(readings: DataFrame, fields: Sequence[str], keep_order: bool = False) -> DataFrame:
    """The newest reading per station: greatest duedate, then timestamp, partition, offset.

    With ``keep_order`` the timestamp, partition and offset of the kept
    message are returned too, so the result can be merged again.
    """
    newest = F.max(F.struct("duedate", "timestamp", "partition", "offset", *fields)).alias("newest")
    grouped = (
        readings.filter(F.col("stationcode").isNotNull() & F.col("duedate").isNotNull())
        .groupBy("stationcode")
        .agg(newest)
    )
    order = ["timestamp", "partition", "offset"] if keep_order else []
    return grouped.select(
        "stationcode",
        F.col("newest.duedate").alias("duedate"),
        *[F.col(f"newest.{c}").alias(c) for c in [*fields, *order]],
    )


def invalid_reason(is_object: Column) -> Column:
    """The first validation rule a decoded station message breaks, or NULL when valid."""
    counts = ["numbikesavailable", "numdocksavailable", "capacity"]
    bad_count = F.lit(False)
    for c in counts:
        bad_count = bad_count | F.col(c).isNull() | (F.col(c) < 0)
    over = (F.col("numbikesavailable").cast("long") + F.col("numdocksavailable").cast("long")) > F.col("capacity")
    return (
        F.when(~is_object, F.lit("not_object"))
        .when(F.col("stationcode").isNull(), F.lit("no_station"))
        .when(F.col("duedate").isNull(), F.lit("no_time"))
        .when(bad_count, F.lit("bad_count"))
        .when(over, F.lit("over_capacity"))
    )
