"""The bucketed neighbour and prefix-maximum operators equal plain per-key windows.

The rows are made up: one hot key holding most rows over many buckets (with
gaps), and a few small keys.
"""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from dockflow.operators.sequences import with_next, with_previous, with_running_max_before
from tests.helpers import rows_of_spark, same_multiset


def _rows(spark):
    rng = random.Random(7)
    rows = []
    for t in range(3000):
        if t % 500 < 400:
            rows.append(("hot", t, rng.randint(-50, 50)))
    for key in ("a", "b", "c"):
        for t in rng.sample(range(3000), 20):
            rows.append((key, t, rng.choice([None, rng.randint(0, 9)])))
    return spark.createDataFrame(rows, "k string, t long, v int")


def test_previous_next_and_running_max_match_plain_windows(spark):
    df = _rows(spark)
    bucket = F.floor(F.col("t") / 100)
    w = Window.partitionBy("k").orderBy("t")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "k", "t", "v",
        F.lag("v").over(w).alias("prev"),
        F.lead("v").over(w).alias("next"),
        F.max("v").over(before).alias("run"),
    )
    got = with_previous(df, ["k"], ["t"], F.col("v"), bucket, out="prev")
    got = with_next(got, ["k"], ["t"], F.col("v"), bucket, out="next")
    got = with_running_max_before(got, ["k"], ["t"], F.col("v"), bucket, out="run")
    ok, why = same_multiset(rows_of_spark(got.select("k", "t", "v", "prev", "next", "run")), rows_of_spark(expected))
    assert ok, why
