"""Message topics: read and publish, on Kafka or on a folder of Parquet files.

Kafka is the production transport. A folder of Parquet files with Kafka's
source columns (key, value, topic, partition, offset, timestamp,
timestamp_type) stands in for it where no broker is reachable, for example
when replaying a landed topic table; it supports the same batch and
streaming reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.schemas import TOPIC_COLUMNS, TOPIC_SCHEMA
from dockflow.sources.tables import read_named


def read_topic(
    spark: SparkSession,
    topic: str,
    source: str = "kafka",
    *,
    bootstrap_servers: str | None = None,
    path: str | None = None,
    pattern: str = "*.parquet",
    streaming: bool = True,
    starting_offsets: str = "latest",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Messages of ``topic`` with the landed-table columns.

    ``source="kafka"`` subscribes to the topic on ``bootstrap_servers``,
    starting at ``starting_offsets`` (the latest offsets by default, as a
    live consumer does; a batch read covers the earliest to the latest
    offsets, since Kafka batch reads cannot start at the latest). ``source="files"`` reads Parquet files named by
    ``pattern`` inside the folder ``path``, or the one table of that name, be it
    a file or a folder of files; as a stream, each new file is picked up once,
    oldest first.
    """
    reader = spark.readStream if streaming else spark.read
    if source == "kafka":
        if not bootstrap_servers:
            raise ValueError("bootstrap_servers is required for the kafka source")
        if not streaming and starting_offsets == "latest":
            starting_offsets = "earliest"
        r = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        if not streaming:
            r = r.option("endingOffsets", "latest")
        df = r.options(**(options or {})).load().withColumnRenamed("timestampType", "timestamp_type")
        return df.select(*TOPIC_COLUMNS)
    if source == "files":
        if not path:
            raise ValueError("path is required for the files source")
        r = reader.schema(TOPIC_SCHEMA)
        if streaming and max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = read_named(r.options(**(options or {})), path, pattern)
        return df.filter(F.col("topic") == F.lit(topic)).select(*TOPIC_COLUMNS)
    raise ValueError(f"unknown topic source {source!r}")


def write_topic(
    df: DataFrame,
    topic: str,
    target: str = "kafka",
    *,
    bootstrap_servers: str | None = None,
    path: str | None = None,
) -> None:
    """Publish each row's ``value`` as one unkeyed message to ``topic``.

    On Kafka the broker assigns partitions and offsets. In a Parquet folder
    the message partition is the Spark partition and offsets are unique
    within one publish call; each call appends one set of files.
    """
    value = F.col("value").cast("binary")
    if target == "kafka":
        if not bootstrap_servers:
            raise ValueError("bootstrap_servers is required for the kafka target")
        (
            df.select(value.alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
        return
    if target == "files":
        if not path:
            raise ValueError("path is required for the files target")
        messages = df.select(
            F.lit(None).cast("binary").alias("key"),
            value.alias("value"),
            F.lit(topic).alias("topic"),
            F.spark_partition_id().alias("partition"),
            F.monotonically_increasing_id().alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestamp_type"),
        )
        messages.select(*[f.name for f in TOPIC_SCHEMA.fields]).write.mode("append").parquet(path)
        return
    raise ValueError(f"unknown topic target {target!r}")
