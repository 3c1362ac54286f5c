"""Streams that record when stations and topics were last heard of, to find out about silences while they last.

The state is one row per source and time bucket. Every micro-batch logs the
buckets it changed; :func:`dockflow.operators.silences.silences` over the log
gives the silences as of then. A late event that falls into a silence splits,
shortens or removes it, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockflow.operators.silences import activity
from dockflow.schemas import STATION_TOPIC, WEATHER_TOPIC
from dockflow.session import use_utc
from dockflow.streaming.jobs import StreamSettings, start_stream, station_stream, topic_stream
from dockflow.streaming.sinks import ParquetBatchSink, read_batches

#: A topic without a message, and a station without a new reading, for longer than this is silent.
OUTAGE = "10 minutes"
SILENCE = "2 hours"


def _start(active: DataFrame, settings: StreamSettings) -> StreamingQuery:
    return start_stream(
        active, ParquetBatchSink(settings.output), "update", settings.checkpoint, settings.trigger, settings.query_name
    )


def start_station_watch(spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
    """Record under ``settings.output`` when each station updated its reading."""
    readings = station_stream(spark, settings, delay=None).where("stationcode is not null and duedate is not null")
    return _start(activity(readings, "stationcode", "duedate", SILENCE), settings)


def start_feed_watch(spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
    """Record under ``settings.output`` when messages arrived on each topic."""
    use_utc(spark)
    topics = [topic_stream(spark, settings, topic).select("topic", "timestamp") for topic in (STATION_TOPIC, WEATHER_TOPIC)]
    return _start(activity(topics[0].union(topics[1]), "topic", "timestamp", OUTAGE), settings)


def recorded_activity(spark: SparkSession, path: str, key: str) -> DataFrame:
    """What the watch that writes to ``path`` has recorded so far, by ``key`` (stationcode or topic)."""
    from pyspark.sql.types import StringType, StructField, StructType, TimestampType

    times = [StructField(name, TimestampType()) for name in ("bucket", "first", "last")]
    return read_batches(spark, path, StructType([StructField(key, StringType()), *times])).drop("_batch")
