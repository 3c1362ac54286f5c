"""Plans over the landed station and weather API responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.operators.ingest import (
    drop_empty,
    encode_messages,
    facet_counts,
    numbered_entries,
    flatten_numbered,
    parse_hours,
    parse_records,
    pick_position,
    rank_newest,
    refine,
    station_records,
    top_n,
)
from dockflow.operators.sequences import with_next, with_previous
from dockflow.plans.inputs import responses
from dockflow.functions.time import local_wall_time_to_instant
from dockflow.schemas import JSON_READ_OPTIONS, STATION_FIELDS, STATION_TOPIC, WEATHER_FIELDS, WEATHER_TOPIC
from dockflow.session import materialize, work_dir
from dockflow.sources.topics import write_topic

STATION = "station_responses"
WEATHER = "weather_responses"


def flatten_station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every station response, in array order, cut to the six message fields."""
    return station_records(responses(spark, data_dir, STATION))


def flatten_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per numbered hour (hour1..hourN) of every weather response, in numeric order."""
    return flatten_numbered(responses(spark, data_dir, WEATHER))


def nonempty_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses of both kinds whose container is present and non-empty, with its entry count."""
    station = drop_empty(parse_records(responses(spark, data_dir, STATION)), "records").select(
        F.lit("station").alias("source"), "response_id", F.size("records").alias("entries")
    )
    weather = drop_empty(parse_hours(responses(spark, data_dir, WEATHER)), "hour_hour").select(
        F.lit("weather").alias("source"), "response_id", F.size("hour_hour").alias("entries")
    )
    return station.unionByName(weather)


def refine_installed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of installed stations in Paris, as the station API's refine options keep them."""
    records = station_records(responses(spark, data_dir, STATION), wide=True)
    kept = refine(records, nom_arrondissement_communes="Paris", is_installed="OUI")
    return kept.select(
        "response_id",
        "pos",
        "stationcode",
        "name",
        "is_installed",
        "is_renting",
        "is_returning",
        "nom_arrondissement_communes",
    )


def top_records_per_response(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """The ``n`` newest records of each station response, ranked by update time."""
    records = station_records(responses(spark, data_dir, STATION))
    return top_n(records, n).select("response_id", "rank", "pos", "duedate", "stationcode")


def pick_station_record(spark: SparkSession, data_dir: str, pos: int = 10) -> DataFrame:
    """The record at 0-based array position ``pos`` of each station response."""
    records = station_records(responses(spark, data_dir, STATION))
    return pick_position(records, pos).select("response_id", *STATION_FIELDS)


def pick_weather_hour(spark: SparkSession, data_dir: str, pos: int = 10) -> DataFrame:
    """The hour11 entry (0-based position ``pos``) of each weather response."""
    hours = flatten_numbered(responses(spark, data_dir, WEATHER))
    return pick_position(hours, pos).select("response_id", *WEATHER_FIELDS)


def refined_ranked_records(
    responses_df: DataFrame,
    commune: str = "Paris",
    installed: str = "OUI",
    n: int = 500,
    keep: Sequence[str] = ("response_id",),
) -> DataFrame:
    """Station records as the refined, sorted, limited API request returns them.

    Records of ``commune`` with ``is_installed`` equal to ``installed``, newest
    ``duedate`` first (NULL last, ties by array index), at most ``n`` per
    response; ``pos`` is the rank.
    """
    records = station_records(responses_df, wide=True, keep=keep)
    kept = refine(records, nom_arrondissement_communes=commune, is_installed=installed)
    ranked = kept.withColumn("rank", rank_newest()).filter(F.col("rank") < n)
    return ranked.select(*keep, F.col("rank").alias("pos"), *STATION_FIELDS)


def station_messages(
    responses_df: DataFrame, pick: int | None = None, keep: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Rows that the station producer publishes: refined, newest first, 500 per response, or only rank ``pick``."""
    ranked = refined_ranked_records(responses_df, keep=keep)
    return ranked if pick is None else pick_position(ranked, pick).drop("pos")


def weather_messages(responses_df: DataFrame, pick: int | None = None) -> DataFrame:
    """Rows that the weather producer publishes: one per numbered hour, or only position ``pick``."""
    hours = flatten_numbered(responses_df)
    return hours if pick is None else pick_position(hours, pick).drop("pos")


def publish(rows: DataFrame, topic: str, fields: list[str], target: str = "kafka", **where) -> None:
    """Publish each row as one unkeyed UTF-8 JSON message of ``fields`` (in order, nulls kept)."""
    write_topic(encode_messages(rows, fields), topic, target, **where)


def _published(spark: SparkSession, rows: DataFrame, topic: str, fields: list[str]) -> DataFrame:
    """``rows``, once each has gone to a new topic folder as one message."""
    rows = materialize(rows)
    publish(rows, topic, fields, "files", path=work_dir(spark, topic))
    return rows


def publish_station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the refined station records of every response, newest first, 500 each; returns them."""
    return _published(spark, station_messages(responses(spark, data_dir, STATION)), STATION_TOPIC, STATION_FIELDS)


def publish_station_pick(spark: SparkSession, data_dir: str, pos: int = 10) -> DataFrame:
    """Publish one station message per response, the refined record at rank ``pos``; returns them."""
    return _published(spark, station_messages(responses(spark, data_dir, STATION), pos), STATION_TOPIC, STATION_FIELDS)


def publish_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one weather message per numbered hour of every response; returns them."""
    return _published(spark, weather_messages(responses(spark, data_dir, WEATHER)), WEATHER_TOPIC, WEATHER_FIELDS)


def publish_weather_pick(spark: SparkSession, data_dir: str, pos: int = 10) -> DataFrame:
    """Publish one weather message per response, that of hour11; returns them."""
    return _published(spark, weather_messages(responses(spark, data_dir, WEATHER), pos), WEATHER_TOPIC, WEATHER_FIELDS)


FACETS = ["name", "is_installed", "is_renting", "is_returning", "nom_arrondissement_communes", "duedate"]

_FACET_SCHEMA = T.StructType([T.StructField("fields", T.MapType(T.StringType(), T.StringType()))])


def station_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facet counts: how many records carry each value of six fields, NULL for missing.

    Values are the fields' JSON text unchanged (a number as its decimal text),
    so each record is read as a map of raw texts.
    """
    rec = drop_empty(parse_records(responses(spark, data_dir, STATION)), "records")
    records = rec.select(F.explode("records").alias("record"))
    fields = records.select(F.from_json(F.col("record"), _FACET_SCHEMA)["fields"].alias("_fields"))
    texts = fields.select(*[F.try_element_at(F.col("_fields"), F.lit(f)).alias(f) for f in FACETS])
    return facet_counts(texts, FACETS)


_FIELDS_TEXT = T.StructType([T.StructField("fields", T.StringType())])


def _fields_text(record):
    return F.from_json(record, _FIELDS_TEXT)["fields"]


def _lacks_any(entry_text, fields):
    keys = F.array(*[F.lit(f) for f in fields])
    present = F.coalesce(F.json_object_keys(entry_text), F.array().cast("array<string>"))
    return F.size(F.array_except(keys, present)) > 0


def response_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per response: is the body a JSON object, how many entries, how many lack a message field."""
    st = parse_records(responses(spark, data_dir, STATION), keep=("response_id", "http_status"), with_flag=True)
    st_entries = F.when(F.size("records") > 0, F.size("records"))
    st_incomplete = F.when(
        F.size("records") > 0,
        F.size(F.filter("records", lambda r: _lacks_any(_fields_text(r), STATION_FIELDS))),
    )
    station = st.select(
        F.lit("station").alias("source"),
        "response_id",
        "http_status",
        F.col("is_object").alias("is_json"),
        st_entries.cast("int").alias("entries"),
        st_incomplete.cast("int").alias("incomplete"),
    )
    wh = parse_hours(responses(spark, data_dir, WEATHER), keep=("response_id", "http_status"), with_flag=True)
    wh_entries = F.when(F.size("hour_hour") > 0, F.size("hour_hour"))
    wh_incomplete = F.when(
        F.size("hour_hour") > 0,
        F.size(F.filter(F.map_values("hour_hour"), lambda v: _lacks_any(v, WEATHER_FIELDS))),
    )
    weather = wh.select(
        F.lit("weather").alias("source"),
        "response_id",
        "http_status",
        F.col("is_object").alias("is_json"),
        wh_entries.cast("int").alias("entries"),
        wh_incomplete.cast("int").alias("incomplete"),
    )
    return station.unionByName(weather)


def weather_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather responses whose numbered hour keys skip a number in 1..N, with the missing numbers."""
    hours = drop_empty(parse_hours(responses(spark, data_dir, WEATHER)), "hour_hour")
    n = F.size("hour_hour")
    missing = F.filter(
        F.sequence(F.lit(1), n),
        lambda i: ~F.array_contains(F.map_keys("hour_hour"), F.concat(F.lit("hour"), i.cast("string"))),
    )
    return (
        hours.select("response_id", n.cast("int").alias("n_keys"), missing.cast("array<int>").alias("missing"))
        .filter(F.size("missing") > 0)
    )


def station_directory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned station directory: a new version whenever name, capacity or commune changes.

    Records are ordered per station by (duedate, fetched_at, response_id, pos).
    Previous and next rows come from :mod:`dockflow.operators.sequences`, which
    splits each station by day, so a station with a large share of the records
    is spread over many tasks.
    """
    recs = station_records(responses(spark, data_dir, STATION), wide=True, keep=("response_id", "fetched_at"))
    recs = recs.filter(F.col("stationcode").isNotNull() & F.col("duedate").isNotNull()).select(
        "stationcode", "duedate", "fetched_at", "response_id", "pos", "name", "capacity", "nom_arrondissement_communes"
    )
    order = ["duedate", "fetched_at", "response_id", "pos"]
    attrs = F.struct("name", "capacity", "nom_arrondissement_communes")
    day = F.date_trunc("day", F.col("duedate"))
    with_prev = with_previous(recs, ["stationcode"], order, attrs, day, out="prev")
    starts = with_prev.filter(F.col("prev").isNull() | ~F.col("prev").eqNullSafe(attrs)).drop("prev")
    versions = with_next(starts, ["stationcode"], order, F.col("duedate"), F.date_trunc("day", F.col("duedate")), out="valid_to")
    return versions.select(
        "stationcode",
        F.col("duedate").alias("valid_from"),
        "valid_to",
        "name",
        "capacity",
        "nom_arrondissement_communes",
    )


_HOUR_TEXT = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("hour_data", T.StringType()),
        T.StructField("temperature", T.IntegerType()),
        T.StructField("wind", T.IntegerType()),
    ]
)


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the forecast of one hour changes across successive weather responses.

    Every numbered hour entry of every weather response whose ``date`` text
    is a bare day ``yyyy-M-d`` and ``hour_data`` is ``H:mm`` names a forecast
    hour (Paris local time, as a UTC instant). Per forecast hour: how many
    responses forecast it, the first and last forecast temperature by fetch
    time, and the range of temperature and wind forecasts.
    """
    hours = drop_empty(
        parse_hours(responses(spark, data_dir, WEATHER), keep=("response_id", "fetched_at")), "hour_hour"
    )
    entries = hours.select(
        "response_id", "fetched_at", F.explode(numbered_entries(F.col("hour_hour"))).alias("e")
    )
    parsed = entries.select(
        "response_id", "fetched_at", F.from_json(F.col("e.entry"), _HOUR_TEXT, JSON_READ_OPTIONS).alias("h")
    )
    day, hour = F.col("h.date"), F.col("h.hour_data")
    ok = day.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$") & hour.rlike(r"^[0-9]{1,2}:[0-9]{2}$")
    timed = parsed.select(
        "response_id",
        "fetched_at",
        F.when(ok, local_wall_time_to_instant(F.concat_ws(" ", day, hour), "yyyy-M-d H:mm")).alias("forecast_hour"),
        F.col("h.temperature").alias("temperature"),
        F.col("h.wind").alias("wind"),
    ).filter(F.col("forecast_hour").isNotNull())
    order = F.struct("fetched_at", "response_id")
    return timed.groupBy("forecast_hour").agg(
        F.countDistinct("response_id").alias("responses"),
        F.min_by("temperature", order).alias("first_temperature"),
        F.max_by("temperature", order).alias("last_temperature"),
        (F.max("temperature") - F.min("temperature")).alias("temperature_range"),
        (F.max("wind") - F.min("wind")).alias("wind_range"),
    )
