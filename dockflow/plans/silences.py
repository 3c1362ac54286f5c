"""Plans about what is missing: outages of the feeds, silent stations, and how many stations reported at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.operators.silences import activity, silences
from dockflow.operators.windows import in_commune
from dockflow.plans.inputs import feed, stations
from dockflow.plans.streams import landed_settings, run_to_end
from dockflow.session import work_dir
from dockflow.streaming.watch import OUTAGE, SILENCE, recorded_activity, start_station_watch

#: Sketches of 2^14 registers estimate within about 1% of the exact number.
SKETCH_SIZE = 14


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of over ten minutes in which a topic received no message, one that still lasts included."""
    both = [feed(spark, data_dir, name).select("topic", "timestamp") for name in ("station_feed", "weather_feed")]
    found = silences(activity(both[0].union(both[1]), "topic", "timestamp", OUTAGE), "topic", OUTAGE)
    return found.select("topic", F.col("since").alias("outage_start"), F.col("until").alias("outage_end"))


def station_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of over two hours without a new reading of a station, watched on the stream of messages."""
    _, s = landed_settings(spark, data_dir, "station_silence_alerts")
    run_to_end(start_station_watch(spark, s))
    found = silences(recorded_activity(spark, s.output, "stationcode"), "stationcode", SILENCE)
    return found.select("stationcode", F.col("since").alias("silent_since"), F.col("until").alias("resumed_at"))


def write_station_sketches(spark: SparkSession, data_dir: str, path: str) -> None:
    """Store one small summary per day of the Paris stations that reported on it."""
    rows = in_commune(stations(spark, data_dir)).where("stationcode is not null and duedate is not null")
    sketch = F.hll_sketch_agg("stationcode", F.lit(SKETCH_SIZE)).alias("sketch")
    rows.groupBy(F.to_date("duedate").alias("day")).agg(sketch).write.parquet(path)


def stations_in_ranges(sketches: DataFrame) -> DataFrame:
    """How many stations reported in each range between two days of ``sketches``, by joining the days' summaries."""
    first = sketches.agg(F.min("day")).first()[0]
    starts = F.explode(F.sequence(F.lit(first).cast("date"), F.col("day")))
    spans = sketches.select(starts.alias("first_day"), F.col("day").alias("last_day"), "sketch")
    spans = spans.join(sketches.select(F.col("day").alias("first_day")), "first_day", "left_semi")
    until = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = F.hll_union_agg("sketch").over(until)
    return spans.select("first_day", "last_day", F.hll_sketch_estimate(joined).cast("double").alias("stations"))


def distinct_stations_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of Paris stations that reported in any range of days, from stored daily summaries."""
    path = work_dir(spark, "station_sketches")
    write_station_sketches(spark, data_dir, path)
    return stations_in_ranges(spark.read.parquet(path))
