"""Streaming jobs run over the landed topic tables, with their delivered results read back.

Each plan starts the job on the landed table as the topic (one micro-batch
with the whole table, then a closing batch with no data), waits for it to
drain (trigger ``availableNow``), and returns what the sink holds in the
shape of the job's result. Checkpoints and outputs go to a new folder under
the session's checkpoint folder.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.operators.ingest import decode_station, encode_messages
from dockflow.operators.windows import bike_availability, flat_window
from dockflow.plans.inputs import stations
from dockflow.schemas import STATION_FIELDS, STATION_SCHEMA, STATION_TOPIC, WEATHER_SCHEMA
from dockflow.session import use_utc, work_dir
from dockflow.sources.tables import read_landed_messages
from dockflow.sources.topics import read_topic, write_topic
from dockflow.streaming import archive, jobs, restate
from dockflow.streaming.sinks import JsonLinesSink, last_batch, read_batches, read_documents, read_json_log

WINDOW = T.StructType([T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())])

BIKES_LOG_SCHEMA = T.StructType(
    [
        T.StructField("window", WINDOW),
        T.StructField("date", T.StringType()),
        T.StructField("num_bikes_available", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

WEATHER_LOG_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("date_only", T.StringType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("avg_wind", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def landed_settings(spark: SparkSession, data_dir: str, name: str, **extra) -> tuple[str, jobs.StreamSettings]:
    """Settings that stream the landed feeds of ``data_dir`` into a new work folder."""
    use_utc(spark)
    base = work_dir(spark, name)
    settings = jobs.StreamSettings(
        checkpoint=f"{base}/checkpoint",
        source="files",
        station_path=data_dir,
        weather_path=data_dir,
        station_pattern="station_feed.parquet",
        weather_pattern="weather_feed.parquet",
        starting_offsets="earliest",
        output=f"{base}/output",
        trigger={"availableNow": True},
        query_name=name,
        **extra,
    )
    return base, settings


def run_to_end(query) -> None:
    """Wait until a query started with ``availableNow`` has drained its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_by_batch(rows: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the row of the highest batch_id (one aggregate, combined map-side)."""
    value_cols = [c for c in rows.columns if c not in key]
    newest = F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_newest")
    return rows.groupBy(*key).agg(newest).select(*key, *[F.col(f"_newest.{c}").alias(c) for c in value_cols])


def _flat_bikes(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[c for c in rows.columns if c != "window"],
    )


def bikes_window_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-mode bike sums printed per micro-batch; returns the last printed table."""
    base, s = landed_settings(spark, data_dir, "bikes_window_console")
    s.tee_path = f"{base}/printed"
    run_to_end(jobs.start_bikes_window(spark, s, "console"))
    printed = last_batch(read_batches(spark, s.tee_path)).drop("_batch")
    return _flat_bikes(printed).select("window_start", "window_end", "date", "num_bikes_available")


def bikes_window_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update-mode bike sums logged as JSON Lines; returns the newest logged row per group."""
    _, s = landed_settings(spark, data_dir, "bikes_window_jsonl")
    run_to_end(jobs.start_bikes_window(spark, s, "jsonl"))
    log = _flat_bikes(read_json_log(spark, s.output, BIKES_LOG_SCHEMA))
    return latest_by_batch(log, ["window_start", "date"]).select(
        "window_start", "window_end", "date", "num_bikes_available", "batch_id"
    )


def bikes_window_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update-mode bike sums inserted as documents; returns the newest document per group."""
    _, s = landed_settings(spark, data_dir, "bikes_window_documents")
    run_to_end(jobs.start_bikes_window(spark, s, "documents"))
    docs = _flat_bikes(read_documents(spark, s.output, BIKES_LOG_SCHEMA))
    return latest_by_batch(docs, ["window_start", "date"]).select(
        "window_start", "window_end", "date", "num_bikes_available", "batch_id"
    )


def upsert_bike_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike sums upserted as one current document per window and day; returns the collection."""
    _, s = landed_settings(spark, data_dir, "upsert_bike_documents")
    run_to_end(jobs.start_bikes_window(spark, s, "upsert"))
    docs = _flat_bikes(read_documents(spark, s.output, BIKES_LOG_SCHEMA))
    return docs.select("window_start", "window_end", "date", "num_bikes_available")


def weather_window_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-mode weather means printed per micro-batch; returns the last printed table."""
    base, s = landed_settings(spark, data_dir, "weather_window_console")
    s.tee_path = f"{base}/printed"
    run_to_end(jobs.start_weather_window(spark, s, "console"))
    return last_batch(read_batches(spark, s.tee_path)).drop("_batch").select(
        "window_start", "window_end", "meteo_date", "avg_temperature", "avg_wind"
    )


def stream_weather_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather window means as a complete-mode stream; returns the last emission."""
    base, s = landed_settings(spark, data_dir, "stream_weather_complete")
    s.tee_path = f"{base}/emitted"
    run_to_end(jobs.start_weather_window(spark, s, "console"))
    return last_batch(read_batches(spark, s.tee_path)).drop("_batch").select(
        "window_start", "window_end", "meteo_date", "avg_temperature", "avg_wind"
    )


def weather_window_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-mode labelled weather means logged as JSON Lines; returns the last batch's rows."""
    _, s = landed_settings(spark, data_dir, "weather_window_jsonl")
    run_to_end(jobs.start_weather_window(spark, s, "jsonl"))
    log = read_json_log(spark, s.output, WEATHER_LOG_SCHEMA)
    return last_batch(log, "batch_id").select(*[f.name for f in WEATHER_LOG_SCHEMA.fields])


def weather_window_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-mode labelled weather means inserted as documents; returns the last batch's documents."""
    _, s = landed_settings(spark, data_dir, "weather_window_documents")
    run_to_end(jobs.start_weather_window(spark, s, "documents"))
    docs = read_documents(spark, s.output, WEATHER_LOG_SCHEMA)
    return last_batch(docs, "batch_id").select(*[f.name for f in WEATHER_LOG_SCHEMA.fields])


def bikes_weather_join_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both streams matched on equal time, then a windowed aggregate in append mode; returns every emitted row."""
    base, s = landed_settings(spark, data_dir, "bikes_weather_join_console")
    s.tee_path = f"{base}/printed"
    run_to_end(jobs.start_bikes_weather_join(spark, s))
    return read_batches(spark, s.tee_path).select("date", "total_bikes_available", "avg_temperature", "avg_wind")


def land_station_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station topic landed as a typed table (undecodable messages quarantined); returns the table."""
    _, s = landed_settings(spark, data_dir, "land_station_messages")
    run_to_end(jobs.start_landing(spark, s, "station"))
    return read_landed_messages(spark, s.output).select(
        "partition", "offset", "timestamp", *[f.name for f in STATION_SCHEMA.fields]
    )


def land_weather_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather topic landed as a typed table (undecodable messages quarantined); returns the table."""
    _, s = landed_settings(spark, data_dir, "land_weather_messages")
    run_to_end(jobs.start_landing(spark, s, "weather"))
    return read_landed_messages(spark, s.output).select(
        "partition", "offset", "timestamp", *[f.name for f in WEATHER_SCHEMA.fields]
    )


def sink_jsonl_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bike window result written through the JSON Lines sink and read back."""
    base = work_dir(spark, "sink_jsonl_roundtrip")
    JsonLinesSink(f"{base}/log").write(bike_availability(stations(spark, data_dir)), 0)
    back = read_json_log(spark, f"{base}/log", BIKES_LOG_SCHEMA)
    return _flat_bikes(back).select("window_start", "window_end", "date", "num_bikes_available")


def topic_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded station rows published to a topic, consumed from the earliest message and decoded."""
    base = work_dir(spark, "topic_roundtrip")
    encoded = encode_messages(stations(spark, data_dir), STATION_FIELDS)
    write_topic(encoded, STATION_TOPIC, "files", path=f"{base}/topic")
    consumed = read_topic(spark, STATION_TOPIC, "files", path=f"{base}/topic", streaming=False)
    return decode_station(consumed, keep=()).select(*STATION_FIELDS)


def landed_bikes_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed Paris bike sums computed from the typed table of the station landing job.

    The station topic is landed once (decoded, partitioned by event day,
    undecodable messages quarantined); the sums then read typed columns only,
    with no JSON parsing, and a filter on ``day`` would prune whole days.
    """
    _, s = landed_settings(spark, data_dir, "landed_bikes_by_window")
    run_to_end(jobs.start_landing(spark, s, "station"))
    typed = read_landed_messages(spark, s.output)
    return flat_window(bike_availability(typed)).select("window_start", "window_end", "date", "num_bikes_available")


def restated_daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paris availability per day as first published when the day closed, and as restated by late messages."""
    _, s = landed_settings(spark, data_dir, "restated_daily_availability")
    run_to_end(restate.start_daily_availability(spark, s))
    return restate.restated_figures(spark, s.output, restate.DAILY_FIGURES)


def responses_to_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses published to both topics, read back and reported: hourly Paris bikes beside the weather."""
    base, s = landed_settings(spark, data_dir, "responses_to_hourly_report")
    topics = {kind: f"{base}/{kind}_topic" for kind in ("station", "weather")}
    for kind, topic in topics.items():
        producer = replace(
            s,
            checkpoint=f"{base}/{kind}_checkpoint",
            output=topic,
            station_pattern="station_responses.parquet",
            weather_pattern="weather_responses.parquet",
        )
        run_to_end(restate.start_publishing_with_origin(spark, producer, kind))
    report = replace(
        s, station_path=topics["station"], weather_path=topics["weather"], station_pattern="*.parquet", weather_pattern="*.parquet"
    )
    run_to_end(restate.start_hourly_report(spark, report))
    return restate.restated_figures(spark, s.output, restate.HOURLY_FIGURES).drop("day")


def readings_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paris readings that drop out of the comparison with the weather because no weather message covers their hour."""
    _, s = landed_settings(spark, data_dir, "readings_without_weather")
    run_to_end(restate.start_uncovered_readings(spark, s))
    return restate.readings_not_covered(spark, s.output)


def station_reading_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known reading of every station once, from the messages and the landed responses, read back from its table."""
    _, s = landed_settings(spark, data_dir, "station_reading_archive")
    run_to_end(archive.start_reading_archive(spark, s, data_dir, "station_responses.parquet"))
    return archive.reading_archive(spark, s.output)
