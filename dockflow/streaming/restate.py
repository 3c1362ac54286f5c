"""Figures per day that late messages correct after they were published.

A stream's aggregate forgets a day once it is closed. Here every micro-batch
adds its rows to a store partitioned by day and works out again, from all rows
stored, the figures of just the days that it touched. So the figures depend on
the messages alone, not on the order or the batches they arrive in, and each
batch reads and writes only its own days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dockflow.functions.json import encode_json
from dockflow.functions.time import forecast_time, hour_start
from dockflow.operators.ingest import decode_messages, flatten_numbered
from dockflow.operators.windows import in_commune
from dockflow.schemas import RESPONSE_SCHEMA, STATION_FIELDS, STATION_SCHEMA, STATION_TOPIC, WEATHER_FIELDS, WEATHER_SCHEMA, WEATHER_TOPIC
from dockflow.session import use_utc
from dockflow.sources.tables import read_named
from dockflow.sources.topics import write_topic
from dockflow.streaming.jobs import StreamSettings, start_stream, station_stream, topic_stream
from dockflow.streaming.sinks import paths_exist

#: How long after its end a day is closed and its figure published.
CLOSING_DELAY = "10 minutes"


class RestatingSink:
    """foreachBatch sink that stores rows by their column ``day`` and restates the figures of the days touched.

    ``restate`` gets all rows stored for some whole days and returns their
    figures, with the column ``day``. A replayed batch overwrites what it wrote
    before and leaves out later batches, so it changes nothing.
    """

    def __init__(self, path: str, restate: Callable[[DataFrame], DataFrame]):
        self.path = path.rstrip("/")
        self.restate = restate

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.where("day is not null")
        if batch.isEmpty():
            return
        folder = f"batch={batch_id}"
        batch.write.mode("overwrite").partitionBy("day").parquet(f"{self.path}/rows/{folder}")
        stored = spark.read.schema(T.StructType([*batch.schema.fields, T.StructField("batch", T.LongType())]))
        rows = stored.parquet(f"{self.path}/rows").where(F.col("batch") <= batch_id)
        days = [row.day for row in rows.where(F.col("batch") == batch_id).select("day").distinct().collect()]
        figures = self.restate(rows.where(F.col("day").isin(days)).drop("batch"))
        figures.write.mode("overwrite").parquet(f"{self.path}/figures/{folder}")
        spark.createDataFrame([(day,) for day in days], "day date").coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/days/{folder}"
        )


def restated_figures(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The figures that a :class:`RestatingSink` last stated for each day; ``schema`` names them, day included."""
    path = path.rstrip("/")
    if not paths_exist(spark, f"{path}/days/batch=*"):
        return spark.createDataFrame([], schema)
    newest = spark.read.parquet(f"{path}/days").groupBy("day").agg(F.max("batch").alias("batch"))
    wanted = T.StructType.fromDDL(schema)
    figures = spark.read.schema(T.StructType([*wanted.fields, T.StructField("batch", T.IntegerType())])).parquet(f"{path}/figures")
    return figures.join(newest, ["day", "batch"]).select(*wanted.names)


# --- daily availability ---------------------------------------------------------

DAILY_FIGURES = "day date, readings long, late_readings long, first_avg_bikes double, avg_bikes double"


def daily_availability(messages: DataFrame, closing_delay: str = CLOSING_DELAY) -> DataFrame:
    """Per day of Paris readings: the mean of those that came before the day closed, and that of all.

    Of messages that repeat a station and time the earliest counts.
    """
    first = F.min(F.struct("timestamp", "partition", "offset", "numbikesavailable", "nom_arrondissement_communes"))
    kept = messages.groupBy("day", "stationcode", "duedate").agg(first.alias("first")).select("day", "first.*")
    closing = (F.date_add("day", 1)).cast("timestamp") + F.expr(f"interval {closing_delay}")
    late, bikes = F.col("timestamp") >= closing, F.col("numbikesavailable")
    return in_commune(kept).groupBy("day").agg(
        F.count("*").alias("readings"),
        F.count_if(late).alias("late_readings"),
        F.avg(F.when(~late, bikes)).alias("first_avg_bikes"),
        F.avg(bikes).alias("avg_bikes"),
    )


def start_daily_availability(spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
    """Publish each day's Paris availability under ``settings.output`` and restate it when late messages arrive."""
    timed = station_stream(spark, settings, delay=None).where("stationcode is not null and duedate is not null")
    sink = RestatingSink(settings.output, daily_availability)
    return start_stream(
        timed.withColumn("day", F.to_date("duedate")), sink, "append", settings.checkpoint, settings.trigger, settings.query_name
    )


# --- from responses to an hourly report --------------------------------------------

HOURLY_FIGURES = "hour_start timestamp, readings long, avg_bikes double, avg_temperature double, avg_wind double, day date"

#: Where a message comes from: its response, the place in it, and the fetch time in microseconds.
_ORIGIN = [
    T.StructField("response_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("fetched_at", T.LongType()),
]
_WEATHER_TEXT = T.StructType(
    [T.StructField("date", T.StringType()), T.StructField("hour_data", T.StringType()), *WEATHER_SCHEMA.fields[2:]]
)


def start_publishing_with_origin(spark: SparkSession, settings: StreamSettings, kind: str = "station") -> StreamingQuery:
    """Publish the messages of a landed table of API responses, as it grows, each with its origin.

    The table is what ``settings.station_pattern`` or ``weather_pattern`` names
    in the folder ``station_path`` or ``weather_path``. Messages go to Kafka if
    ``bootstrap_servers`` is set, and else to the topic folder
    ``settings.output``. A batch that is replayed publishes its messages again;
    their origin tells consumers so.
    """
    from dockflow.plans.responses import station_messages

    use_utc(spark)
    station = kind == "station"
    path, pattern = (
        (settings.station_path, settings.station_pattern) if station else (settings.weather_path, settings.weather_pattern)
    )
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if settings.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", settings.max_files_per_trigger)
    fields = [*(STATION_FIELDS if station else WEATHER_FIELDS), *(field.name for field in _ORIGIN)]
    where = {"target": "files", "path": settings.output}
    if settings.bootstrap_servers:
        where = {"target": "kafka", "bootstrap_servers": settings.bootstrap_servers}

    def send(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("fetched_at", F.unix_micros("fetched_at"))
        keep = ("response_id", "fetched_at")
        rows = station_messages(batch, keep=keep) if station else flatten_numbered(batch, _WEATHER_TEXT, keep=keep)
        write_topic(rows.select(encode_json(fields).alias("value")), STATION_TOPIC if station else WEATHER_TOPIC, **where)

    landed = read_named(reader, path, pattern)
    return start_stream(landed, send, "append", settings.checkpoint, settings.trigger, settings.query_name)


def hourly_report(rows: DataFrame) -> DataFrame:
    """Per hour with a station message: readings, mean bikes, and the mean temperature and wind of its forecasts.

    Of messages that repeat a station and time the one fetched first counts;
    a forecast counts once per place in a response.
    """
    first = F.min(F.struct("fetched_at", "response_id", "pos", "numbikesavailable")).alias("first")
    readings = rows.where("stationcode is not null").groupBy("day", "hour_start", "stationcode", "duedate").agg(first)
    bikes = readings.groupBy("day", "hour_start").agg(
        F.count("*").alias("readings"), F.avg("first.numbikesavailable").alias("avg_bikes")
    )
    forecasts = rows.where("stationcode is null").dropDuplicates(["response_id", "pos"])
    weather = forecasts.groupBy("hour_start").agg(F.avg("temperature").alias("avg_temperature"), F.avg("wind").alias("avg_wind"))
    return bikes.join(weather, "hour_start", "left")


def start_hourly_report(spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
    """Keep the hourly report of both topics under ``settings.output``, from messages that carry their origin."""
    use_utc(spark)
    station = decode_messages(
        topic_stream(spark, settings, STATION_TOPIC), T.StructType([*STATION_SCHEMA.fields, *_ORIGIN]), keep=()
    ).where("stationcode is not null and duedate is not null")
    weather = decode_messages(
        topic_stream(spark, settings, WEATHER_TOPIC), T.StructType([*_WEATHER_TEXT.fields, *_ORIGIN]), keep=()
    )
    origin = [field.name for field in _ORIGIN]
    readings = station.select("stationcode", "duedate", "numbikesavailable", *origin, hour_start(F.col("duedate")).alias("hour_start"))
    event_time = forecast_time(F.col("date"), F.col("hour_data"))
    forecasts = weather.select("temperature", "wind", *origin, hour_start(event_time).alias("hour_start"))
    rows = readings.unionByName(forecasts, allowMissingColumns=True).withColumn("day", F.to_date("hour_start"))
    sink = RestatingSink(settings.output, hourly_report)
    return start_stream(rows, sink, "append", settings.checkpoint, settings.trigger, settings.query_name)


# --- readings that no weather covers ---------------------------------------------

_UNCOVERED = "day date, stationcode string, duedate timestamp, numbikesavailable int, newest timestamp"


def uncovered_readings(rows: DataFrame) -> DataFrame:
    """Paris readings in hours without a weather message, and in a row of its own the newest Paris reading of each day."""
    first = F.min(F.struct("timestamp", "partition", "offset", "numbikesavailable", "nom_arrondissement_communes"))
    readings = rows.where("stationcode is not null").groupBy("day", "hour_start", "stationcode", "duedate").agg(first.alias("first"))
    paris = in_commune(readings.select("day", "hour_start", "stationcode", "duedate", "first.*"))
    covered = rows.where("stationcode is null").select("hour_start").distinct()
    missing = paris.join(covered, "hour_start", "left_anti").select("day", "stationcode", "duedate", "numbikesavailable")
    return missing.unionByName(paris.groupBy("day").agg(F.max("duedate").alias("newest")), allowMissingColumns=True)


def start_uncovered_readings(spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
    """Keep under ``settings.output`` the Paris readings that no weather message covers; late messages correct them."""
    readings = station_stream(spark, settings, delay=None).where("stationcode is not null and duedate is not null")
    weather = decode_messages(topic_stream(spark, settings, WEATHER_TOPIC), _WEATHER_TEXT, keep=())
    hours = weather.select(hour_start(forecast_time(F.col("date"), F.col("hour_data"))).alias("hour_start"))
    rows = readings.withColumn("hour_start", hour_start(F.col("duedate"))).unionByName(hours, allowMissingColumns=True)
    sink = RestatingSink(settings.output, uncovered_readings)
    return start_stream(
        rows.withColumn("day", F.to_date("hour_start")), sink, "append", settings.checkpoint, settings.trigger, settings.query_name
    )


def readings_not_covered(spark: SparkSession, path: str) -> DataFrame:
    """The readings that :func:`start_uncovered_readings` found, of hours that are over by the newest Paris reading."""
    found = restated_figures(spark, path, _UNCOVERED)
    newest = found.agg(F.max(F.unix_micros("newest"))).first()[0]
    is_over = hour_start(F.col("duedate")) + F.expr("interval 1 hour") <= F.timestamp_micros(F.lit(newest or 0))
    return found.where(F.col("stationcode").isNotNull() & is_over).select("stationcode", "duedate", "numbikesavailable")
