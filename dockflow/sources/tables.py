"""Reading the landed Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from dockflow.schemas import RESPONSE_SCHEMA, TOPIC_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table ``name`` of ``data_dir`` (Parquet, columns pruned by the plan)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed topic table (station_feed, weather_feed) with its fixed schema."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(table_path(data_dir, name))


def read_responses(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed response table (station_responses, weather_responses)."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(table_path(data_dir, name))


def read_named(reader: DataFrameReader | DataStreamReader, folder: str, pattern: str) -> DataFrame:
    """The Parquet files in ``folder`` that ``pattern`` names, in batch or as a stream.

    A name without wildcards is that of one table, which may be a file or a
    folder of files. Spark streams a single file only from a wildcard path, so
    the name is passed on as a pattern that matches nothing else.
    """
    if any(c in pattern for c in "*?[{"):
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    return reader.parquet(f"{folder.rstrip('/')}/[{pattern[0]}]{pattern[1:]}")


def read_landed_messages(spark: SparkSession, output: str) -> DataFrame:
    """The typed table written by a landing job under ``output``, with ``batch`` and ``day`` partition columns.

    Filters on ``day`` prune whole partitions, so analyses of a time range
    read neither other days nor any JSON.
    """
    return spark.read.parquet(f"{output.rstrip('/')}/messages")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Messages a landing job under ``output`` could not decode, with the raw value and ``batch``; none if all decoded."""
    from dockflow.streaming.sinks import paths_exist

    path = f"{output.rstrip('/')}/quarantine"
    if not paths_exist(spark, f"{path}/batch=*"):
        return spark.createDataFrame([], "partition int, offset long, timestamp timestamp, value binary, batch int")
    return spark.read.parquet(path)
