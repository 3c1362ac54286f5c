"""Plans over the two message feeds: decoding, filters, windows and the time join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.time import day_from_epoch, day_label, day_of, epoch_seconds, in_zone
from dockflow.operators.ingest import encode_messages
from dockflow.operators.joins import bikes_and_weather, join_on_time
from dockflow.operators.windows import (
    bike_availability,
    flat_window,
    in_commune,
    labelled,
    time_window,
    weather_summary,
)
from dockflow.plans.inputs import stations, weather
from dockflow.schemas import STATION_FIELDS, WEATHER_FIELDS

STATION_COLUMNS = ["partition", "offset", *STATION_FIELDS]


def decode_station_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station message's bytes decoded into the six typed station fields."""
    return stations(spark, data_dir)


def decode_weather_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weather message's bytes decoded into the four typed weather fields."""
    return weather(spark, data_dir)


def stations_with_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded station messages with their arrival time and an is_object flag."""
    return stations(spark, data_dir, keep=("partition", "offset", "timestamp"), with_flag=True)


def paris_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded station messages whose commune is exactly Paris."""
    return in_commune(stations(spark, data_dir))


def bikes_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paris bikes available summed per 10-minute window sliding by 5 minutes and per UTC day."""
    return flat_window(bike_availability(stations(spark, data_dir)))


def tumbling_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paris bikes available summed per non-overlapping 10-minute window and UTC day."""
    return flat_window(bike_availability(stations(spark, data_dir), size="10 minutes", slide="10 minutes"))


def local_day_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paris windowed bike sums keyed by the Europe/Paris calendar day of each reading."""
    local_day = F.date_format(in_zone(F.col("duedate")), "yyyy-MM-dd")
    return flat_window(bike_availability(stations(spark, data_dir), day=local_day, day_name="local_date"))


def weather_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature and wind per sliding 10-minute window and UTC day (DATE)."""
    return flat_window(weather_summary(weather(spark, data_dir), day_as="date"))


def weather_by_window_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed weather means with the day and the window bounds as text labels."""
    summary = weather_summary(weather(spark, data_dir), day_as="string")
    return labelled(summary).select("window_start", "window_end", "date_only", "avg_temperature", "avg_wind")


def window_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Paris reading with a time, once per sliding window holding it."""
    paris = in_commune(stations(spark, data_dir)).filter(F.col("duedate").isNotNull())
    return paris.select("partition", "offset", time_window(F.col("duedate")).alias("window")).select(
        "partition", "offset", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")
    )


def time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day label, day, Paris wall time, Paris day, epoch seconds and day-from-epoch per message."""
    ts = F.col("duedate")
    local = in_zone(ts)
    return stations(spark, data_dir).select(
        "partition",
        "offset",
        day_label(ts).alias("day_label"),
        day_of(ts).alias("day"),
        local.alias("local_time"),
        F.date_format(local, "yyyy-MM-dd").alias("local_day"),
        epoch_seconds(ts).alias("epoch_seconds"),
        day_from_epoch(epoch_seconds(ts)).alias("day_from_epoch"),
    )


def join_exact_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a Paris station reading and a weather reading at the same instant."""
    return join_on_time(stations(spark, data_dir), weather(spark, data_dir))


def bikes_weather_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes summed and weather averaged over joined pairs per window and day, window dropped."""
    return bikes_and_weather(stations(spark, data_dir), weather(spark, data_dir))


def bikes_weather_by_window_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined window totals and means with the window kept."""
    return bikes_and_weather(stations(spark, data_dir), weather(spark, data_dir), keep_window=True)


def encode_station_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded station rows written back as one JSON message each, nulls kept."""
    return encode_messages(stations(spark, data_dir), STATION_FIELDS, keep=("partition", "offset"))


def encode_weather_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded weather rows written back as one JSON message each, nulls kept."""
    return encode_messages(weather(spark, data_dir), WEATHER_FIELDS, keep=("partition", "offset"))
