"""The streaming jobs: windowed bike sums, windowed weather means, their join, landing.

Each job reads a topic (Kafka, or a folder of landed Parquet messages),
decodes it with the fixed schema, sets the event-time watermark, aggregates
and hands each micro-batch to a sink. Source, sink and checkpoint are
settings, so the same job runs against a broker in production and against a
landed table in a test. Run one until stopped with::

    python -m dockflow.streaming.jobs bikes_window_jsonl \\
        --source kafka --bootstrap-servers broker:9092 \\
        --output /shared/results/bikes --checkpoint /shared/checkpoints/bikes

State lives in the checkpoint: a restarted job resumes after the last
committed micro-batch. The shuffle partition count of a stateful job is fixed
by its first checkpoint, so set ``spark.sql.shuffle.partitions`` before the
first start.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockflow.operators.ingest import decode_messages
from dockflow.operators.joins import bikes_and_weather
from dockflow.operators.windows import bike_availability, flat_window, labelled, weather_summary
from dockflow.schemas import STATION_SCHEMA, STATION_TOPIC, WEATHER_SCHEMA, WEATHER_TOPIC
from dockflow.session import use_utc
from dockflow.sources.topics import read_topic
from dockflow.streaming.sinks import ConsoleSink, DocumentSink, JsonLinesSink

STATION_DELAY = "10 minutes"
WEATHER_DELAY = "10 minutes"
WEATHER_LOG_DELAY = "5 minutes"
JOIN_DELAY = "5 minutes"

# State store for long-running jobs: keeps window and join state on local disk
# instead of the executor heap. Fixed by the checkpoint of the first start.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class StreamSettings:
    """Where a job reads, writes and keeps its checkpoint."""

    checkpoint: str
    source: str = "kafka"
    bootstrap_servers: str | None = None
    station_path: str | None = None
    weather_path: str | None = None
    station_pattern: str = "*.parquet"
    weather_pattern: str = "*.parquet"
    starting_offsets: str = "latest"
    max_files_per_trigger: int | None = None
    output: str | None = None
    collection_factory: object | None = None
    trigger: dict = field(default_factory=dict)
    query_name: str | None = None
    console_rows: int | None = None
    tee_path: str | None = None
    source_options: dict[str, str] = field(default_factory=dict)
    pick: int | None = None


def topic_stream(spark: SparkSession, settings: StreamSettings, topic: str) -> DataFrame:
    """Messages of a topic as a stream, from the source that the settings name."""
    station = topic == STATION_TOPIC
    return read_topic(
        spark,
        topic,
        settings.source,
        bootstrap_servers=settings.bootstrap_servers,
        path=settings.station_path if station else settings.weather_path,
        pattern=settings.station_pattern if station else settings.weather_pattern,
        streaming=True,
        starting_offsets=settings.starting_offsets,
        max_files_per_trigger=settings.max_files_per_trigger,
        options=settings.source_options,
    )


def station_stream(spark: SparkSession, settings: StreamSettings, delay: str | None = STATION_DELAY) -> DataFrame:
    """Decoded station messages as a stream, watermarked on duedate."""
    use_utc(spark)
    msgs = topic_stream(spark, settings, STATION_TOPIC)
    df = decode_messages(msgs, STATION_SCHEMA, keep=("partition", "offset", "timestamp"))
    return with_lateness(df, "duedate", delay) if delay else df


def weather_stream(spark: SparkSession, settings: StreamSettings, delay: str | None = WEATHER_DELAY) -> DataFrame:
    """Decoded weather messages as a stream, watermarked on date."""
    use_utc(spark)
    msgs = topic_stream(spark, settings, WEATHER_TOPIC)
    df = decode_messages(msgs, WEATHER_SCHEMA, keep=("partition", "offset", "timestamp"))
    return with_lateness(df, "date", delay) if delay else df


def with_lateness(df: DataFrame, time: str, delay: str) -> DataFrame:
    """Event-time watermark: input older than the newest time minus ``delay`` may be dropped.

    In update and append modes late input to closed windows is dropped and
    closed windows leave the state; complete mode keeps everything.
    """
    return df.withWatermark(time, delay)


def start_stream(
    result: DataFrame,
    sink,
    mode: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start ``result`` in output ``mode``, handing each (batch, batch_id) to ``sink``.

    ``trigger`` takes the keyword of ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "10 seconds"}`` or ``{"availableNow": True}``); the
    default runs micro-batches back to back. The checkpoint makes the query
    resume after its last committed batch.
    """
    writer = result.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _start(result: DataFrame, sink, mode: str, settings: StreamSettings) -> StreamingQuery:
    return start_stream(result, sink, mode, settings.checkpoint, settings.trigger, settings.query_name)


def _documents(settings: StreamSettings):
    if settings.collection_factory is not None:
        return settings.collection_factory
    if not settings.output:
        raise ValueError("a collection factory or an output folder is required")
    return settings.output


def bikes_window_result(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """Paris bike sums per sliding window and day over the station stream (window kept)."""
    return bike_availability(station_stream(spark, settings))


def start_bikes_window(spark: SparkSession, settings: StreamSettings, sink: str = "console") -> StreamingQuery:
    """Start the windowed bike sum: console in complete mode, or a log or collection in update mode."""
    result = bikes_window_result(spark, settings)
    if sink == "console":
        return _start(result, ConsoleSink(settings.console_rows, tee_path=settings.tee_path), "complete", settings)
    if sink == "jsonl":
        return _start(result, JsonLinesSink(settings.output), "update", settings)
    if sink == "documents":
        name = settings.query_name or "bikes_window"
        doc_sink = DocumentSink(_documents(settings), name, ["window.start", "date"], "insert")
        return _start(result, doc_sink, "update", settings)
    if sink == "upsert":
        name = settings.query_name or "bikes_window"
        doc_sink = DocumentSink(_documents(settings), name, ["window.start", "date"], "upsert")
        return _start(result.select("window", "date", "num_bikes_available"), doc_sink, "update", settings)
    raise ValueError(f"unknown sink {sink!r}")


def start_weather_window(spark: SparkSession, settings: StreamSettings, sink: str = "console") -> StreamingQuery:
    """Start the windowed weather means in complete mode.

    The console job keys by the day as DATE under a 10-minute watermark; the
    log and collection jobs key by text labels under a 5-minute watermark.
    """
    if sink == "console":
        result = flat_window(weather_summary(weather_stream(spark, settings, WEATHER_DELAY), day_as="date"))
        return _start(result, ConsoleSink(settings.console_rows, tee_path=settings.tee_path), "complete", settings)
    summary = weather_summary(weather_stream(spark, settings, WEATHER_LOG_DELAY), day_as="string")
    result = labelled(summary).select("window_start", "window_end", "date_only", "avg_temperature", "avg_wind")
    if sink == "jsonl":
        return _start(result, JsonLinesSink(settings.output), "complete", settings)
    if sink == "documents":
        name = settings.query_name or "weather_window"
        doc_sink = DocumentSink(_documents(settings), name, ["window_start", "date_only"], "insert")
        return _start(result, doc_sink, "complete", settings)
    raise ValueError(f"unknown sink {sink!r}")


def start_bikes_weather_join(spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
    """Join both streams on equal event time, aggregate per window, print closed windows (append).

    Only the weather stream carries a watermark; it closes the instants of both
    sides and the windows. The state holds counts and sums per open instant and
    window, however many readings share an instant.
    """
    stations = station_stream(spark, settings, delay=None)
    weather = weather_stream(spark, settings, JOIN_DELAY)
    result = bikes_and_weather(stations, weather)
    return _start(result, ConsoleSink(settings.console_rows, tee_path=settings.tee_path), "append", settings)


class LandingSink:
    """Writes decoded messages to a table folder and undecodable ones to a quarantine folder.

    Both outputs are partitioned by batch id (``batch=...``) and the typed
    table further by the UTC day of the event time (``day=...``; no time
    gives the default partition), so later analyses of a time range read only
    its days. Each batch overwrites its own partition, so a replayed batch
    leaves exactly one copy of each message.
    """

    def __init__(self, table_path: str, quarantine_path: str, fields: list[str], time_field: str):
        self.table_path = table_path
        self.quarantine_path = quarantine_path
        self.fields = fields
        self.time_field = time_field

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            good = df.filter(F.col("is_object")).select(
                "partition", "offset", "timestamp", *self.fields, F.to_date(self.time_field).alias("day")
            )
            bad = df.filter(~F.col("is_object")).select("partition", "offset", "timestamp", "value")
            good.write.mode("overwrite").partitionBy("day").parquet(f"{self.table_path}/batch={batch_id}")
            if not bad.isEmpty():
                bad.write.mode("overwrite").parquet(f"{self.quarantine_path}/batch={batch_id}")
        finally:
            df.unpersist()


def start_landing(spark: SparkSession, settings: StreamSettings, kind: str = "station") -> StreamingQuery:
    """Decode a topic into a typed table, with messages that are not JSON objects quarantined.

    ``settings.output`` holds ``messages/`` and ``quarantine/``.
    """
    use_utc(spark)
    schema = STATION_SCHEMA if kind == "station" else WEATHER_SCHEMA
    topic = STATION_TOPIC if kind == "station" else WEATHER_TOPIC
    msgs = topic_stream(spark, settings, topic)
    decoded = decode_messages(msgs, schema, keep=("partition", "offset", "timestamp", "value"), with_flag=True)
    out = settings.output.rstrip("/")
    time_field = "duedate" if kind == "station" else "date"
    sink = LandingSink(f"{out}/messages", f"{out}/quarantine", [f.name for f in schema.fields], time_field)
    return _start(decoded, sink, "append", settings)


def start_station_state(spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
    """Maintain the newest reading per station in a versioned table under ``settings.output``."""
    from dockflow.streaming.merge import StateMergeSink

    stations = station_stream(spark, settings, delay=None).filter(
        F.col("stationcode").isNotNull() & F.col("duedate").isNotNull()
    )
    return _start(stations, StateMergeSink(settings.output), "append", settings)


def start_directory_history(spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
    """Maintain the versioned station directory from landed station responses.

    ``settings.station_path`` is the folder of landed response files;
    ``settings.output`` holds the record store and the history versions.
    """
    from dockflow.operators.ingest import station_records
    from dockflow.sources.responses import read_response_files
    from dockflow.streaming.merge import HistoryMergeSink

    use_utc(spark)
    responses = read_response_files(spark, settings.station_path, streaming=True, options=_file_options(settings))
    records = station_records(responses, wide=True, keep=("response_id", "fetched_at")).filter(
        F.col("stationcode").isNotNull() & F.col("duedate").isNotNull()
    )
    return _start(records, HistoryMergeSink(settings.output), "append", settings)


def start_publishing(spark: SparkSession, settings: StreamSettings, kind: str = "station") -> StreamingQuery:
    """Publish the messages of landed API responses to their topic as the response files arrive.

    Response files are read from ``settings.station_path`` or ``weather_path``.
    Messages go to Kafka if ``bootstrap_servers`` is set, and else to the topic
    folder ``settings.output``. With ``pick``, each response gives only the message
    at that position. A batch replayed after a failure publishes its messages
    again, as Kafka has no transaction for Spark's writes.
    """
    from dockflow.plans.responses import publish, station_messages, weather_messages
    from dockflow.schemas import STATION_FIELDS, WEATHER_FIELDS
    from dockflow.sources.responses import read_response_files

    use_utc(spark)
    station = kind == "station"
    path = settings.station_path if station else settings.weather_path
    messages = station_messages if station else weather_messages
    topic, fields = (STATION_TOPIC, STATION_FIELDS) if station else (WEATHER_TOPIC, WEATHER_FIELDS)
    if settings.bootstrap_servers:
        where = {"target": "kafka", "bootstrap_servers": settings.bootstrap_servers}
    else:
        where = {"target": "files", "path": settings.output}

    def send(batch: DataFrame, batch_id: int) -> None:
        publish(messages(batch, settings.pick), topic, fields, **where)

    return _start(read_response_files(spark, path, True, _file_options(settings)), send, "append", settings)


def start_daily_availability(spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
    """See :func:`dockflow.streaming.restate.start_daily_availability`."""
    from dockflow.streaming import restate

    return restate.start_daily_availability(spark, settings)


def start_hourly_report(spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
    """See :func:`dockflow.streaming.restate.start_hourly_report`."""
    from dockflow.streaming import restate

    return restate.start_hourly_report(spark, settings)


def start_watch(spark: SparkSession, settings: StreamSettings, kind: str = "station") -> StreamingQuery:
    """See :mod:`dockflow.streaming.watch`: record when stations, or topics, were last heard of."""
    from dockflow.streaming import watch

    return (watch.start_station_watch if kind == "station" else watch.start_feed_watch)(spark, settings)


def _file_options(settings: StreamSettings) -> dict:
    return {"maxFilesPerTrigger": str(settings.max_files_per_trigger)} if settings.max_files_per_trigger else {}


JOBS = {
    "bikes_window_console": lambda spark, s: start_bikes_window(spark, s, "console"),
    "bikes_window_jsonl": lambda spark, s: start_bikes_window(spark, s, "jsonl"),
    "bikes_window_documents": lambda spark, s: start_bikes_window(spark, s, "documents"),
    "upsert_bike_documents": lambda spark, s: start_bikes_window(spark, s, "upsert"),
    "weather_window_console": lambda spark, s: start_weather_window(spark, s, "console"),
    "weather_window_jsonl": lambda spark, s: start_weather_window(spark, s, "jsonl"),
    "weather_window_documents": lambda spark, s: start_weather_window(spark, s, "documents"),
    "bikes_weather_join_console": start_bikes_weather_join,
    "land_station_messages": lambda spark, s: start_landing(spark, s, "station"),
    "land_weather_messages": lambda spark, s: start_landing(spark, s, "weather"),
    "station_state": start_station_state,
    "station_directory_history": start_directory_history,
    "publish_station_responses": lambda spark, s: start_publishing(spark, s, "station"),
    "publish_weather_responses": lambda spark, s: start_publishing(spark, s, "weather"),
    "daily_availability": start_daily_availability,
    "hourly_report": start_hourly_report,
    "watch_stations": lambda spark, s: start_watch(spark, s, "station"),
    "watch_topics": lambda spark, s: start_watch(spark, s, "topic"),
}


def _trigger(args) -> dict:
    if args.available_now:
        return {"availableNow": True}
    if args.processing_time:
        return {"processingTime": args.processing_time}
    return {}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, build the settings and run the job until it stops."""
    parser = argparse.ArgumentParser(description="Run a dockflow streaming job until stopped.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--source", default="kafka", choices=["kafka", "files"])
    parser.add_argument("--bootstrap-servers")
    parser.add_argument("--station-path")
    parser.add_argument("--weather-path")
    parser.add_argument("--starting-offsets", default="latest")
    parser.add_argument("--output", help="result folder (JSON Lines log, landing tables or document folder)")
    parser.add_argument("--mongo-uri")
    parser.add_argument("--mongo-database")
    parser.add_argument("--mongo-collection")
    parser.add_argument("--station-pattern", default="*.parquet")
    parser.add_argument("--weather-pattern", default="*.parquet")
    parser.add_argument(
        "--source-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="option of the message source, such as maxOffsetsPerTrigger=1000000 or kafka.security.protocol=SSL",
    )
    parser.add_argument("--pick", type=int, help="publish only the message at this position of each response")
    parser.add_argument("--processing-time", help="trigger interval such as '10 seconds'")
    parser.add_argument(
        "--available-now", action="store_true", help="process what is available now, then stop (backfill)"
    )
    args = parser.parse_args(argv)
    factory = None
    if args.mongo_uri:
        from dockflow.sources.documents import MongoCollectionFactory

        factory = MongoCollectionFactory(args.mongo_uri, args.mongo_database, args.mongo_collection)
    settings = StreamSettings(
        checkpoint=args.checkpoint,
        source=args.source,
        bootstrap_servers=args.bootstrap_servers,
        station_path=args.station_path,
        weather_path=args.weather_path,
        station_pattern=args.station_pattern,
        weather_pattern=args.weather_pattern,
        starting_offsets=args.starting_offsets,
        output=args.output,
        collection_factory=factory,
        trigger=_trigger(args),
        query_name=args.job,
        source_options=dict(option.split("=", 1) for option in args.source_option),
        pick=args.pick,
    )
    spark = (
        SparkSession.builder.appName(f"dockflow-{args.job}")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        .getOrCreate()
    )
    JOBS[args.job](spark, settings).awaitTermination()


if __name__ == "__main__":
    main()
