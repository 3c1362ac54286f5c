"""Approximate aggregates: distinct stations, quantiles, heavy hitters.

Sketch-based aggregates (HyperLogLog++ for distinct counts, Greenwald-Khanna
summaries for quantiles) keep a fixed-size buffer per group, merge map-side
and never hold a group's values in one place, so a group can be arbitrarily
large. The accuracy parameters are chosen for the error bounds stated on each
function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.time import day_label, hour_start
from dockflow.operators.readings import dedup_polls
from dockflow.operators.windows import in_commune, windowed_agg
from dockflow.plans.inputs import stations
from dockflow.session import materialize

# Relative standard deviation of the distinct-count sketch: 2% keeps 95% of
# estimates within about 4% of the truth even for a thousand stations.
DISTINCT_RSD = 0.02
# Quantile sketch accuracy: the rank error is at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_stations_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct Paris stations reporting per sliding window and day."""
    paris = in_commune(stations(spark, data_dir))
    result = windowed_agg(
        paris,
        "duedate",
        [F.approx_count_distinct("stationcode", DISTINCT_RSD).cast("double").alias("stations")],
        [day_label(F.col("duedate")).alias("date")],
    )
    return result.select(F.col("window.start").alias("window_start"), "date", "stations")


def approx_bike_quantiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of Paris bikes available per UTC hour."""
    rows = in_commune(dedup_polls(stations(spark, data_dir, keep=("partition", "offset", "timestamp"))))
    rows = rows.filter(F.col("numbikesavailable").isNotNull())
    q = F.percentile_approx("numbikesavailable", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = rows.groupBy(hour_start(F.col("duedate")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), q.alias("q")
    )
    return agg.select(
        "hour_start", "readings", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def approx_feed_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 95th and 99th percentiles of station message arrival delay, in seconds."""
    rows = stations(spark, data_dir, keep=("partition", "offset", "timestamp")).filter(F.col("duedate").isNotNull())
    lag = (F.unix_micros("timestamp") - F.unix_micros("duedate")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = rows.agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
    return agg.select(
        "messages",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"),
    )


def approx_top_stations(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Stations producing more than ``share`` of all station messages, with their counts.

    The station key space is small (one row per station after the map-side
    combine), so the counts are exact; the total is a one-row aggregate
    broadcast to the per-station counts.
    """
    rows = stations(spark, data_dir).filter(F.col("stationcode").isNotNull())
    per = materialize(rows.groupBy("stationcode").agg(F.count(F.lit(1)).alias("messages")))
    total = per.agg(F.sum("messages").alias("n")).withColumn("_one", F.lit(1))
    joined = per.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return joined.filter(F.col("messages") > F.col("n") * share).select(
        "stationcode",
        F.col("messages").cast("double").alias("messages"),
        (F.col("messages") / F.col("n")).alias("share"),
    )
