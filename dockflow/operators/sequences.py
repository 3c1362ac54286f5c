"""Previous and next row per key, without sending a whole key to one task.

``lag`` and ``lead`` over ``Window.partitionBy(key)`` put every row of a key
into one task, and one station may carry a large share of all readings. These
helpers partition the window by (key, bucket) instead, where the bucket is a
coarse time (an hour or a day) that never decreases along the order. Inside a
bucket the window gives the neighbour directly; for the first (or last) row of
a bucket the neighbour is the last (or first) row of the nearest bucket
before (or after) it, taken from a one-row-per-bucket summary that is
combined map-side. The summary is small (keys x buckets) and is joined back
on (key, bucket), the same keys the window already shuffled on.

The order columns must identify a row within its key. Each helper reads its
input twice (rows and summary), so the input is first written once to the
session's checkpoint folder (narrow rows only) rather than recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.session import materialize


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def with_previous(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value: Column, bucket: Column, out: str = "prev"
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key (NULL for the first)."""
    key = list(key)
    df = materialize(df.withColumn("_bucket", bucket).withColumn("_value", value))
    inner = Window.partitionBy(*key, "_bucket").orderBy(*order)
    ranked = df.withColumn(out, F.lag("_value").over(inner)).withColumn("_rn", F.row_number().over(inner))
    last = df.groupBy(*key, "_bucket").agg(F.max_by("_value", _order_struct(order)).alias("_edge"))
    carried = last.withColumn("_carry", F.lag("_edge").over(Window.partitionBy(*key).orderBy("_bucket"))).select(
        *key, "_bucket", "_carry"
    )
    joined = ranked.join(carried, [*key, "_bucket"], "left")
    return joined.withColumn(out, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col(out))).drop(
        "_rn", "_carry", "_bucket", "_value"
    )


def with_next(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value: Column, bucket: Column, out: str = "next"
) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key (NULL for the last)."""
    key = list(key)
    df = materialize(df.withColumn("_bucket", bucket).withColumn("_value", value))
    inner = Window.partitionBy(*key, "_bucket").orderBy(*order)
    desc = Window.partitionBy(*key, "_bucket").orderBy(*[F.col(c).desc() for c in order])
    ranked = df.withColumn(out, F.lead("_value").over(inner)).withColumn("_rn", F.row_number().over(desc))
    first = df.groupBy(*key, "_bucket").agg(F.min_by("_value", _order_struct(order)).alias("_edge"))
    carried = first.withColumn("_carry", F.lead("_edge").over(Window.partitionBy(*key).orderBy("_bucket"))).select(
        *key, "_bucket", "_carry"
    )
    joined = ranked.join(carried, [*key, "_bucket"], "left")
    return joined.withColumn(out, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col(out))).drop(
        "_rn", "_carry", "_bucket", "_value"
    )


def with_running_max_before(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value: Column, bucket: Column, out: str = "running_max"
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over earlier rows of the same key (NULL for the first).

    A two-level prefix maximum: within a (key, bucket) window the running
    maximum of the rows before; across buckets the maximum of all earlier
    buckets, from a one-row-per-bucket summary. A key with most of the rows is
    thereby split over as many tasks as it has buckets.
    """
    key = list(key)
    df = materialize(df.withColumn("_bucket", bucket).withColumn("_value", value))
    inner = (
        Window.partitionBy(*key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = df.withColumn("_inner_max", F.max("_value").over(inner))
    per_bucket = df.groupBy(*key, "_bucket").agg(F.max("_value").alias("_bucket_max"))
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn("_carry", F.max("_bucket_max").over(earlier)).select(*key, "_bucket", "_carry")
    joined = ranked.join(carried, [*key, "_bucket"], "left")
    return joined.withColumn(out, F.greatest(F.col("_inner_max"), F.col("_carry"))).drop(
        "_inner_max", "_carry", "_bucket", "_value"
    )


def with_last_known(df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str], bucket: Column) -> DataFrame:
    """``df`` with each NULL in the columns ``values`` replaced by the key's latest earlier value, if it has one.

    Inside a bucket a window looks back; for the rows before a bucket's first
    value it is carried over from earlier buckets, out of the summary.
    """
    key = list(key)
    df = materialize(df.withColumn("_bucket", bucket))
    until_now = Window.partitionBy(*key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    known = [F.max_by(v, F.when(F.col(v).isNotNull(), _order_struct(order))).alias(v) for v in values]
    last = df.groupBy(*key, "_bucket").agg(*known)
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*key, "_bucket", *[F.last(v, ignorenulls=True).over(earlier).alias(f"_{v}") for v in values])
    here = df.withColumns({v: F.last(v, ignorenulls=True).over(until_now) for v in values})
    joined = here.join(carried, [*key, "_bucket"], "left")
    return joined.withColumns({v: F.coalesce(v, f"_{v}") for v in values}).select(*df.drop("_bucket").columns)


def as_of_join(
    rows: DataFrame, records: DataFrame, key: str, time: str, tie: Sequence[str], bucket: Column, out: str = "record"
) -> DataFrame:
    """Add ``out``: the newest record of the same key at or before the row's time, or else the first one after it.

    ``records`` has the columns ``key`` and ``time`` too, neither NULL in it; of
    records at one time the greatest by the columns ``tie`` counts. ``out`` is a
    struct of their other columns, NULL if the key has no record. Rows with a NULL
    key or time are kept, without a record.

    Rows and records of a (key, bucket) are put in order together; ``bucket``
    is a column of the time, such as its day, that never decreases with it.
    A summary of one row per bucket carries records over to later buckets, so a
    key with a large share of the rows is spread over as many tasks as it has
    buckets.
    """
    values = F.struct(*[c for c in records.columns if c not in (key, time, *tie)])
    found = F.struct(F.col(time).alias("_time"), *tie, values.alias("_values"))
    newest = records.groupBy(key, time).agg(F.max(found).alias("_record"))
    both = rows.select(key, time, F.struct("*").alias("_row"), F.lit(None).cast(newest.schema["_record"].dataType).alias("_record"))
    both = both.unionByName(newest, allowMissingColumns=True).withColumn("_bucket", bucket)
    both = materialize(both)

    in_order = Window.partitionBy(key, "_bucket").orderBy(time, F.col("_row").isNotNull())
    here = F.max("_record").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole_key = Window.partitionBy(key)
    earlier = whole_key.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = both.groupBy(key, "_bucket").agg(F.min("_record").alias("_first"), F.max("_record").alias("_last"))
    carried = summary.select(
        key, "_bucket", F.coalesce(F.max("_last").over(earlier), F.min("_first").over(whole_key)).alias("_carried")
    )
    joined = both.withColumn("_here", here).where("_row is not null").join(carried, [key, "_bucket"], "left")
    return joined.select("_row.*", F.coalesce("_here", "_carried")["_values"].alias(out))
