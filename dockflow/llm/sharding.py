"""Shards of near-equal size, cut from the key order at sampled splitters."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.session import materialize

SAMPLES_PER_RANGE = 32


def _literal(values: list[int]) -> Column:
    return F.expr(f"array({','.join(f'{v}L' for v in values)})")


def _range_of(key: Column, splitters: list[tuple[int, int]]) -> Column:
    """How many splitters (key, tie) are at or below the row's (key, tie): binary search in a constant array."""
    if not splitters:
        return F.lit(0)
    bounds = F.expr("array(" + ",".join(f"named_struct('key', {_long(k)}, 'tie', {_long(t)})" for k, t in splitters) + ")")
    steps = [1 << b for b in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda at, step: F.when(
            at + step <= len(splitters), F.when(F.get(bounds, at + step - 1) <= key, at + step).otherwise(at)
        ).otherwise(at),
    )


def _long(value: int) -> str:
    return f"{value}L" if value > -(1 << 63) else "(-9223372036854775807L - 1L)"


def _cut(sample: list[tuple[int, int]], parts: int) -> list[tuple[int, int]]:
    """The quantile boundaries that divide a sorted sample into ``parts``."""
    return sorted({sample[len(sample) * i // parts] for i in range(1, parts)}) if sample else []


def _sample(rows: DataFrame, share: Column) -> list[tuple[int, int]]:
    """Keys of rows drawn with probability ``share`` of their size, sorted."""
    return sorted((r.key, r.tie) for r in rows.where(F.rand(17) < F.col("weight") * share).select("key", "tie").collect())


def size_shards(rows: DataFrame, n_shards: int, ranges_per_shard: int = 16) -> DataFrame:
    """``rows`` (columns key and size, both long and not NULL, and others) with shard and slot.

    1. A size-weighted sample of keys, bounded by the number of ranges, gives
       splitters at its quantiles; every row belongs to the range between two.
    2. Ranges whose exact size is over twice the mean, as a frequent key makes
       them, are subdivided at splitters sampled inside them, which may part
       rows of one key.
    3. The exact sizes of the ranges place each on the line from 0 to the total
       size; that line, cut into ``n_shards`` equal stretches, gives the shards.

    Rows of one key lie side by side, and a shard may end between any two rows,
    so shard sizes differ by about one row. ``slot`` numbers a shard's rows from
    0 without gaps. Only the splitters and one size per range reach the driver.
    Rows in equal order are told apart by a number of their own, so repeated
    rows are kept; if all sizes are 0, every row counts as 1; an empty table
    gives an empty result. Columns named tie, weight, range, start, line, shard
    or slot are not passed on.
    """
    rows = rows.drop("weight", "range", "start", "line", "shard", "slot")
    rows = materialize(rows.withColumn("tie", F.monotonically_increasing_id()))
    spark = rows.sparkSession
    n_ranges = max(n_shards * ranges_per_shard, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    total, n_rows = rows.agg(F.sum("size"), F.count("*")).first()
    if not n_rows:
        return rows.drop("tie").withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    rows = rows.withColumn("weight", F.col("size") if total else F.lit(1).cast("long"))
    total = total or n_rows

    lowest = -(1 << 63)
    splitters = _cut(_sample(rows, F.lit(SAMPLES_PER_RANGE * n_ranges / total)), n_ranges)
    splitters = sorted({(key, lowest) for key, _ in splitters})
    place = F.struct("key", "tie")
    size_of = dict(rows.groupBy(_range_of(place, splitters).alias("r")).agg(F.sum("weight")).collect())
    overfull = {r: size for r, size in size_of.items() if size > 2 * total / n_ranges}
    if overfull:
        inside = rows.where(_range_of(place, splitters).isin(*overfull))
        drawn: dict[int, list[tuple[int, int]]] = {r: [] for r in overfull}
        for at in _sample(inside, F.lit(SAMPLES_PER_RANGE * n_ranges / total)):
            drawn[bisect_right(splitters, at)].append(at)
        for r, sample in drawn.items():
            splitters = splitters + _cut(sample, -(-overfull[r] * n_ranges // total))
        splitters = sorted(set(splitters))

    ranged = rows.withColumn("range", _range_of(place, splitters))
    exact = {r: (size, n) for r, size, n in ranged.groupBy("range").agg(F.sum("weight"), F.count("*")).collect()}
    sizes, counts = zip(*(exact.get(r, (0, 0)) for r in range(len(splitters) + 1)), strict=True)
    size_before, rows_before = ([0, *accumulate(x)][:-1] for x in (sizes, counts))

    in_order = Window.partitionBy("range").orderBy("key", "tie")
    start = F.sum("weight").over(in_order) - F.col("weight") + F.get(_literal(size_before), F.col("range"))
    ordered = ranged.withColumns(
        {"start": start, "line": F.row_number().over(in_order) - 1 + F.get(_literal(rows_before), F.col("range"))}
    )
    placed = materialize(
        ordered.withColumn("shard", F.expr(f"int(least(start * {n_shards} div {total}L, {n_shards - 1}L))")).drop(
            "weight", "range", "start", "tie"
        )
    )
    first_line = dict(placed.groupBy("shard").agg(F.min("line")).collect())
    before = _literal([first_line.get(s, 0) for s in range(n_shards)])
    return placed.withColumn("slot", F.col("line") - F.get(before, F.col("shard"))).drop("line")
