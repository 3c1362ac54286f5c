"""Plans about the city as a whole: how many bikes move, where they stand, and what the messages carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.json import parse_json_text
from dockflow.functions.time import hour_start
from dockflow.operators.ingest import flatten_records, message_text
from dockflow.operators.rebalancing import nearby_pairs, serve_nearest_first
from dockflow.operators.sequences import as_of_join, with_previous
from dockflow.operators.windows import in_commune, sums_by_panes
from dockflow.plans.analytics import dedup_station_polls, station_current_state, weather_hourly_series
from dockflow.plans.inputs import feed, responses
from dockflow.session import work_dir

_POSITION = T.StructType(
    [T.StructField("stationcode", T.StringType()), T.StructField("coordonnees_geo", T.ArrayType(T.DoubleType()))]
)


def hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paris stations and bikes at each hour's end, and bikes taken and returned during it.

    A station's newest count is its first one plus all changes since. So the
    city's total is a running sum over one row per hour, and no station's
    history is gathered. Hours without a reading give no row.
    """
    rows = in_commune(dedup_station_polls(spark, data_dir)).where("numbikesavailable >= 0")
    rows = rows.select("stationcode", "duedate", F.col("numbikesavailable").cast("long").alias("bikes"))
    rows = with_previous(rows, ["stationcode"], ["duedate"], F.col("bikes"), F.date_trunc("day", "duedate"), out="before")
    change = F.col("bikes") - F.col("before")
    per_hour = rows.groupBy(hour_start(F.col("duedate")).alias("hour_start")).agg(
        F.count_if(F.col("before").isNull()).alias("new_stations"),
        F.sum(F.coalesce(change, F.col("bikes"))).alias("net"),
        F.sum(F.coalesce(F.greatest(-change, F.lit(0)), F.lit(0))).alias("bikes_taken"),
        F.sum(F.coalesce(F.greatest(change, F.lit(0)), F.lit(0))).alias("bikes_returned"),
    )
    until_now = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return per_hour.select(
        "hour_start",
        F.sum("new_stations").over(until_now).alias("stations"),
        F.sum("net").over(until_now).alias("bikes"),
        "bikes_taken",
        "bikes_returned",
    )


def hourly_city_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes at Paris stations at each hour's end, bikes taken and returned during it, and the hour's weather."""
    return hourly_usage(spark, data_dir).join(weather_hourly_series(spark, data_dir), "hour_start", "left").select(
        "hour_start", "stations", "bikes", "bikes_taken", "bikes_returned", "avg_temperature", "avg_wind"
    )


def rolling_day_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, mean bikes and share of empty stations in Paris over 24 hours, restated every 5 minutes."""
    rows = in_commune(dedup_station_polls(spark, data_dir)).where("numbikesavailable >= 0")
    bikes = F.col("numbikesavailable")
    sums = {"readings": F.lit(1), "bikes": bikes, "empty": F.when(bikes == 0, 1).otherwise(0)}
    return sums_by_panes(rows, "duedate", sums, panes=288, slide="5 minutes").select(
        "window_start",
        "window_end",
        "readings",
        (F.col("bikes") / F.col("readings")).alias("avg_bikes"),
        (F.col("empty") / F.col("readings")).alias("empty_share"),
    )


def station_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns stationcode, latitude and longitude: each station's place in its newest landed record that has one."""
    keep = ("response_id", "fetched_at")
    records = flatten_records(responses(spark, data_dir, "station_responses"), _POSITION, keep)
    place = F.col("coordonnees_geo")
    placed = records.select(
        "stationcode",
        *keep,
        "pos",
        F.when(F.size(place) == 2, F.get(place, 0)).alias("latitude"),
        F.get(place, 1).alias("longitude"),
    ).where("stationcode is not null and latitude between -90 and 90 and longitude between -180 and 180")
    newest = F.max(F.struct("fetched_at", "response_id", "pos", "latitude", "longitude")).alias("newest")
    return placed.groupBy("stationcode").agg(newest).select("stationcode", "newest.latitude", "newest.longitude")


def _cell(degrees: Column) -> Column:
    """Number of the hundredth of a degree that holds a coordinate, from its decimal digits."""
    return F.floor(degrees.cast("decimal(20,15)") * 100).cast("int")


def station_area_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes available per cell of 0.01 degree and UTC hour: the sum of the mean counts of the stations in it.

    Stations of unknown place share a cell without numbers.
    """
    per_station = (
        dedup_station_polls(spark, data_dir)
        .where("numbikesavailable is not null")
        .groupBy("stationcode", hour_start(F.col("duedate")).alias("hour_start"))
        .agg(F.count("*").alias("readings"), F.avg("numbikesavailable").alias("bikes"))
    )
    cells = station_positions(spark, data_dir).select(
        "stationcode", _cell(F.col("latitude")).alias("lat_cell"), _cell(F.col("longitude")).alias("lon_cell")
    )
    return (
        per_station.join(cells, "stationcode", "left")
        .groupBy("lat_cell", "lon_cell", "hour_start")
        .agg(F.count("*").alias("stations"), F.sum("readings").alias("readings"), F.sum("bikes").alias("bikes"))
    )


_DESCRIPTION = T.StructType(
    [
        T.StructField("stationcode", T.StringType()),
        T.StructField("duedate", T.TimestampType()),
        T.StructField("name", T.VariantType()),
        T.StructField("coordonnees_geo", T.VariantType()),
    ]
)


def station_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and position of a station in every landed record that has a station, a time and a name.

    The position is NULL unless it is an array of exactly two numbers.
    """
    keep = ("response_id", "fetched_at")
    records = flatten_records(responses(spark, data_dir, "station_responses"), _DESCRIPTION, keep)
    place = F.col("coordonnees_geo")
    latitude, longitude = (F.try_variant_get(place, f"$[{i}]", "double") for i in (0, 1))
    is_pair = (
        F.schema_of_variant(place).rlike("^ARRAY<(BIGINT|DECIMAL|DOUBLE|FLOAT)")
        & latitude.isNotNull()
        & longitude.isNotNull()
        & F.try_variant_get(place, "$[2]", "variant").isNull()
    )
    named = (F.schema_of_variant("name") == "STRING") & F.col("stationcode").isNotNull() & F.col("duedate").isNotNull()
    return records.where(named).select(
        "stationcode",
        "duedate",
        "fetched_at",
        "response_id",
        "pos",
        F.try_variant_get("name", "$", "string").alias("name"),
        F.when(is_pair, latitude).alias("latitude"),
        F.when(is_pair, longitude).alias("longitude"),
    )


def write_readings_with_station_and_weather(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the flat table for dashboards: each reading with its station's name and position and the weather of its hour.

    Name and position come from the station's newest landed record at the time
    of the reading, or from the first later one. Readings without a record or
    weather are kept. The table is partitioned by ``day``, so a dashboard reads
    only the days it shows.
    """
    readings = dedup_station_polls(spark, data_dir)
    described = as_of_join(
        readings,
        station_descriptions(spark, data_dir),
        "stationcode",
        "duedate",
        ["fetched_at", "response_id", "pos"],
        F.date_trunc("day", "duedate"),
        out="station",
    )
    weather = weather_hourly_series(spark, data_dir).select("hour_start", "avg_temperature", "avg_wind")
    flat = described.withColumn("hour_start", hour_start(F.col("duedate"))).join(weather, "hour_start", "left")
    flat.select(
        "stationcode",
        "duedate",
        "station.name",
        "nom_arrondissement_communes",
        "station.latitude",
        "station.longitude",
        "numbikesavailable",
        "numdocksavailable",
        "capacity",
        F.col("avg_temperature").alias("temperature"),
        F.col("avg_wind").alias("wind"),
        F.to_date("duedate").alias("day"),
    ).write.partitionBy("day").parquet(path)


def readings_with_station_and_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat table for dashboards, written to a new folder and read back."""
    path = work_dir(spark, "readings_with_station_and_weather")
    write_readings_with_station_and_weather(spark, data_dir, path)
    return spark.read.parquet(path).drop("day")


def rebalancing_plan(spark: SparkSession, data_dir: str, reach_m: int = 1000) -> DataFrame:
    """Which bikes to carry from stations over half full to stations under it, at most ``reach_m`` metres away.

    Each station's newest reading counts. The nearest pairs are served first,
    each with as many bikes as both stations still allow.
    """
    state = station_current_state(spark, data_dir).where("capacity > 0 and numbikesavailable >= 0")
    placed = state.join(station_positions(spark, data_dir), "stationcode").select(
        "stationcode", "latitude", "longitude", F.expr("numbikesavailable - capacity div 2").alias("over")
    )
    from_stations = placed.where("over > 0").withColumnRenamed("over", "give")
    to_stations = placed.where("over < 0").withColumn("take", -F.col("over")).drop("over")
    served = serve_nearest_first(nearby_pairs(from_stations, to_stations, "stationcode", reach_m))
    return served.select("from_station", "to_station", "distance_m", F.col("bikes").cast("int").alias("bikes"))


_ANY_OBJECT = T.MapType(T.StringType(), T.VariantType())


def _json_type(value: Column) -> Column:
    """The JSON type of a variant; NULL and the JSON null are both 'null'."""
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (kind == "VOID"), "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which top-level fields the messages of both topics carry, in which JSON types, how often and from when to when.

    Messages that are not JSON objects count under the type 'not_object', with
    no field. Of a key that an object repeats, the first value counts.
    """
    both = feed(spark, data_dir, "station_feed").union(feed(spark, data_dir, "weather_feed"))
    parsed = both.select("topic", "timestamp", parse_json_text(message_text(F.col("value")), _ANY_OBJECT).alias("object"))
    keys = F.map_keys("object")
    types = F.transform(F.map_values("object"), _json_type)
    fields = F.filter(
        F.transform(keys, lambda key, i: F.struct(key.alias("field"), F.get(types, i).alias("json_type"), i.alias("i"))),
        lambda found: F.array_position(keys, found["field"]) == found["i"] + 1,
    )
    none = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("not_object").alias("json_type"), F.lit(0).alias("i")))
    found = parsed.select("topic", "timestamp", F.inline(F.when(F.col("object").isNull(), none).otherwise(fields)))
    return found.groupBy("topic", "field", "json_type").agg(
        F.count("*").alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
