"""Decoded inputs shared by the plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators.ingest import decode_station, decode_weather
from dockflow.session import use_utc
from dockflow.sources.tables import read_feed, read_responses, read_table


def stations(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ("partition", "offset"), with_flag: bool = False
) -> DataFrame:
    """Decoded station_feed messages, one row per message."""
    use_utc(spark)
    return decode_station(read_feed(spark, data_dir, "station_feed"), keep, with_flag)


def weather(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ("partition", "offset"), with_flag: bool = False
) -> DataFrame:
    """Decoded weather_feed messages, one row per message."""
    use_utc(spark)
    return decode_weather(read_feed(spark, data_dir, "weather_feed"), keep, with_flag)


def feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed topic table, undecoded."""
    use_utc(spark)
    return read_feed(spark, data_dir, name)


def responses(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed response table."""
    use_utc(spark)
    return read_responses(spark, data_dir, name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any landed table by name."""
    use_utc(spark)
    return read_table(spark, data_dir, name)
