"""Periods in which something that should report regularly didn't.

A silence longer than a limit never fits between two events of one time bucket
as long as the limit. So the first and last event of each bucket are all that is
needed: they combine map-side and in a stream's state, whatever the order of
arrival, and a source with most of the events is one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.session import materialize


def activity(events: DataFrame, key: str, time: str, limit: str) -> DataFrame:
    """The first and last ``time`` of each ``key`` in every bucket of length ``limit``; works on streams too."""
    return events.groupBy(key, F.window(time, limit)["start"].alias("bucket")).agg(
        F.min(time).alias("first"), F.max(time).alias("last")
    )


def silences(active: DataFrame, key: str, limit: str) -> DataFrame:
    """Silences of each ``key`` longer than ``limit``: since (its last event) and until (its next, NULL if it still lasts).

    ``active`` is the result of :func:`activity` for the same limit, or several
    of them together. A key's last silence counts if the newest event of any
    key is more than ``limit`` later. The time before a key's first event is none.
    """
    merged = materialize(active.groupBy(key, "bucket").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    now = merged.agg(F.max(F.unix_micros("last"))).first()[0]
    following = F.lead("first").over(Window.partitionBy(key).orderBy("bucket"))
    heard = F.coalesce("until", F.timestamp_micros(F.lit(now or 0)))
    return (
        merged.select(key, F.col("last").alias("since"), following.alias("until"))
        .where(heard > F.col("since") + F.expr(f"interval {limit}"))
    )
