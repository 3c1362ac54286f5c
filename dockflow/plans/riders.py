"""Plans about what riders meet: stations in service, the nearest bike when there is none, and the weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.time import PARIS, forecast_time, hour_start, in_zone
from dockflow.operators.ingest import decode_messages, flatten_numbered
from dockflow.operators.readings import dedup_polls
from dockflow.operators.rebalancing import nearby_pairs
from dockflow.operators.sequences import as_of_join, with_last_known, with_next
from dockflow.plans.analytics import dedup_station_polls, station_empty_sessions
from dockflow.plans.city import hourly_usage, station_positions
from dockflow.plans.inputs import feed, responses
from dockflow.schemas import STATION_SCHEMA

# --- time in service -----------------------------------------------------------------

_SWITCHES = ["is_renting", "is_returning"]
_COUNTS = ["numbikesavailable", "numdocksavailable"]

#: What the feed says of a station that rents bikes out or takes them back.
YES = "OUI"


def _json_string(value: Column) -> Column:
    """The text of a variant that is a JSON string; NULL for any other."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _midnight(day: Column) -> Column:
    """The instant at which a day begins in Paris."""
    return F.convert_timezone(F.lit(PARIS), F.current_timezone(), day.cast("timestamp_ntz")).cast("timestamp")


def split_by_local_day(spans: DataFrame, start: str, end: str) -> DataFrame:
    """``spans`` cut at midnight in Paris: a row per ``day`` that a span touches, with its microseconds there, ``micros``."""
    first, last = (F.to_date(in_zone(t)) for t in (F.col(start), F.col(end) - F.expr("interval 1 microsecond")))
    days = spans.where(F.col(start) < F.col(end)).withColumn("day", F.explode(F.sequence(first, last)))
    begins, ends = F.greatest(start, _midnight(F.col("day"))), F.least(end, _midnight(F.date_add("day", 1)))
    return days.withColumn("micros", F.unix_micros(ends) - F.unix_micros(begins))


def station_service_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds per station and Paris day for which its state is known, a bike could be taken, and one returned.

    A reading holds until the station's next one. A value that a reading lacks
    is the last one known; a station that never said otherwise is in service.
    """
    switches = [T.StructField(name, T.VariantType()) for name in _SWITCHES]
    schema = T.StructType([*STATION_SCHEMA.fields, *switches])
    messages = decode_messages(feed(spark, data_dir, "station_feed"), schema, keep=("timestamp", "partition", "offset"))
    messages = messages.withColumns({name: _json_string(F.col(name)) for name in _SWITCHES})
    readings = dedup_polls(messages, [*_COUNTS, *_SWITCHES]).select("stationcode", "duedate", *_COUNTS, *_SWITCHES)
    day = F.date_trunc("day", "duedate")
    readings = with_next(readings, ["stationcode"], ["duedate"], F.col("duedate"), day, out="until")
    readings = with_last_known(readings, ["stationcode"], ["duedate"], [*_COUNTS, *_SWITCHES], day)

    def seconds(condition: Column | None = None) -> Column:
        micros = F.col("micros") if condition is None else F.when(condition, F.col("micros")).otherwise(0)
        return F.sum(micros) / 1e6

    def in_service(count: str, switch: str) -> Column:
        return (F.col(count) > 0) & F.coalesce(F.col(switch) == YES, F.lit(True))

    return split_by_local_day(readings, "duedate", "until").groupBy("stationcode", "day").agg(
        seconds().alias("known_seconds"),
        seconds(in_service("numbikesavailable", "is_renting")).alias("rent_seconds"),
        seconds(in_service("numdocksavailable", "is_returning")).alias("return_seconds"),
    )


# --- the nearest bike -------------------------------------------------------------------


def nearest_bike_when_empty(spark: SparkSession, data_dir: str, reach_m: int = 1000) -> DataFrame:
    """For each time a station ran out of bikes, the nearest station within ``reach_m`` metres that then had one.

    Each station is paired with its neighbours once. What a neighbour had at
    that moment is its newest reading until then, found by an as-of join.
    """
    places = station_positions(spark, data_dir)
    near = nearby_pairs(places.withColumn("give", F.lit(1)), places.withColumn("take", F.lit(1)), "stationcode", reach_m)
    near = near.where("from_station != to_station").select(F.col("from_station").alias("empty_station"), "to_station", "distance_m")
    empty = station_empty_sessions(spark, data_dir).select(
        F.col("stationcode").alias("empty_station"), F.col("empty_from").alias("duedate")
    )
    asked = empty.join(near, "empty_station", "left").withColumnRenamed("to_station", "stationcode")
    known = dedup_station_polls(spark, data_dir).where("numbikesavailable is not null").select(
        "stationcode", "duedate", F.col("duedate").alias("read_at"), "numbikesavailable"
    )
    found = as_of_join(asked, known, "stationcode", "duedate", [], F.date_trunc("day", "duedate"), out="reading")
    has_bike = (F.col("reading.read_at") <= F.col("duedate")) & (F.col("reading.numbikesavailable") > 0)
    candidate = F.struct("distance_m", "stationcode", F.col("reading.numbikesavailable").alias("bikes"))
    nearest = found.groupBy("empty_station", "duedate").agg(F.min(F.when(has_bike, candidate)).alias("nearest"))
    return nearest.select(
        F.col("empty_station").alias("stationcode"),
        F.col("duedate").alias("empty_from"),
        F.col("nearest.stationcode").alias("nearest_station"),
        "nearest.distance_m",
        "nearest.bikes",
    )


# --- usage and weather --------------------------------------------------------------------

_NUMBERS = ["temperature", "wind", "humidity"]
_FORECAST = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("hour_data", T.StringType()),
        *(T.StructField(name, T.IntegerType()) for name in _NUMBERS),
        T.StructField("text", T.VariantType()),
    ]
)


def hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hour's temperature, wind, humidity and sky, each as the newest landed response that has it forecasts it."""
    entries = flatten_numbered(
        responses(spark, data_dir, "weather_responses"), _FORECAST, keep=("response_id", "fetched_at")
    ).withColumn("sky", _json_string(F.col("text")))
    timed = entries.withColumn("hour_start", hour_start(forecast_time(F.col("date"), F.col("hour_data"))))
    order = F.struct("fetched_at", "response_id", "pos")
    newest = [F.max_by(f, F.when(F.col(f).isNotNull(), order)).alias(f) for f in (*_NUMBERS, "sky")]
    return timed.where("hour_start is not null").groupBy("hour_start").agg(*newest)


def usage_by_weather_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which share of the ups and downs in bikes taken goes with temperature, wind, humidity and sky, time of day aside.

    Usage and weather are compared with their means at the same hour of the
    day. ``explained`` is the squared correlation for a number, and for the sky
    the share of the variance that lies between its kinds.
    """
    hours = hourly_usage(spark, data_dir).select("hour_start", "bikes_taken").join(hourly_forecast(spark, data_dir), "hour_start")
    factors = [F.struct(F.lit(f).alias("factor"), F.col(f).cast("double").alias("number"), F.lit(None).cast("string").alias("sky")) for f in _NUMBERS]
    factors.append(F.struct(F.lit("sky").alias("factor"), F.lit(None).cast("double").alias("number"), F.col("sky").alias("sky")))
    rows = hours.select("hour_start", "bikes_taken", F.inline(F.array(*factors))).where("number is not null or sky is not null")
    alike = Window.partitionBy("factor", F.hour(in_zone(F.col("hour_start"))))
    rows = rows.withColumns({"usage": F.col("bikes_taken") - F.avg("bikes_taken").over(alike), "number": F.col("number") - F.avg("number").over(alike)})
    # Deviations have a mean of zero. Numbers are one group, each kind of sky is another.
    kinds = rows.groupBy("factor", "sky").agg(
        F.count("*").alias("n"),
        F.avg("usage").alias("mean_usage"),
        F.sum(F.col("usage") * F.col("usage")).alias("uu"),
        F.sum(F.col("usage") * F.col("number")).alias("un"),
        F.sum(F.col("number") * F.col("number")).alias("nn"),
    )
    between = F.try_divide(F.sum(F.col("n") * F.col("mean_usage") * F.col("mean_usage")), F.sum("uu"))
    together = F.try_divide(F.sum("un") * F.sum("un"), F.sum("uu") * F.sum("nn"))
    explained = kinds.groupBy("factor").agg(
        F.sum("n").alias("hours"), F.when(F.col("factor") == "sky", between).otherwise(together).alias("explained")
    )
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, (*_NUMBERS, "sky")))).alias("factor"))
    return every.join(explained, "factor", "left").select("factor", F.coalesce("hours", F.lit(0)).alias("hours"), "explained")
