"""From raw bytes and landed API responses to typed rows, and back to messages.

* :func:`decode_messages` turns topic messages into typed fields (one parse per
  message, permissive).
* :func:`encode_messages` is its inverse: one UTF-8 JSON object per row.
* :func:`flatten_records` and :func:`flatten_numbered` replace the producers'
  per-response Python loops: one row per record of a station response, or per
  numbered hour of a weather response, each decoded like a message.
* :func:`top_n`, :func:`pick_position` and :func:`refine` are the request
  options of the station API (sort, rows, refine) and the producers' pick of one
  record per poll, as Spark operators over the flattened rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.json import decode_frame, encode_json, field_columns, is_json_object, parse_json_text
from dockflow.schemas import JSON_READ_OPTIONS, STATION_SCHEMA, STATION_WIDE_SCHEMA, WEATHER_SCHEMA


def message_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; NULL if they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def decode_messages(
    feed: DataFrame,
    schema: T.StructType,
    keep: Sequence[str] = ("partition", "offset"),
    with_flag: bool = False,
) -> DataFrame:
    """Typed fields of each message's JSON ``value``, next to the ``keep`` columns.

    One row per message. A field that does not fit its type is NULL and the
    others are kept; NULL, empty, non-JSON and non-object values give all-NULL
    fields. With ``with_flag`` an ``is_object`` column tells which values were
    JSON objects.
    """
    return decode_frame(feed, message_text(F.col("value")), schema, keep, with_flag)


def decode_station(feed: DataFrame, keep: Sequence[str] = ("partition", "offset"), with_flag: bool = False) -> DataFrame:
    """Station messages decoded to the six station fields."""
    return decode_messages(feed, STATION_SCHEMA, keep, with_flag)


def decode_weather(feed: DataFrame, keep: Sequence[str] = ("partition", "offset"), with_flag: bool = False) -> DataFrame:
    """Weather messages decoded to the four weather fields."""
    return decode_messages(feed, WEATHER_SCHEMA, keep, with_flag)


def encode_messages(df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One JSON text ``value`` per row with ``fields`` in order, nulls kept."""
    return df.select(*[F.col(c) for c in keep], encode_json(list(fields)).alias("value"))


# --- landed API responses ----------------------------------------------------

_RECORDS_TEXT = T.StructType([T.StructField("records", T.ArrayType(T.StringType()))])
_HOURS_TEXT = T.StructType([T.StructField("hour_hour", T.MapType(T.StringType(), T.StringType()))])


def drop_empty(df: DataFrame, container: str) -> DataFrame:
    """Rows whose ``container`` (array or map) is present and non-empty."""
    return df.filter(F.col(container).isNotNull() & (F.size(F.col(container)) > 0))


def _parse_container(
    responses: DataFrame, schema: T.StructType, container: str, keep: Sequence[str], with_flag: bool
) -> DataFrame:
    body = F.col("body")
    parsed = parse_json_text(body, schema)
    flag = is_json_object(parsed)
    extra = [flag.alias("is_object")] if with_flag else []
    return responses.select(*[F.col(c) for c in keep], F.when(flag, parsed[container]).alias(container), *extra)


def parse_records(
    responses: DataFrame, keep: Sequence[str] = ("response_id",), with_flag: bool = False
) -> DataFrame:
    """Each station body's ``records`` array as raw JSON text per record.

    Records stay text here so that one record with a wrong-typed field cannot
    null the whole array; each is decoded on its own afterwards. With
    ``with_flag`` an ``is_object`` column tells whether the body is a JSON
    object, from the same single parse.
    """
    return _parse_container(responses, _RECORDS_TEXT, "records", keep, with_flag)


def parse_hours(responses: DataFrame, keep: Sequence[str] = ("response_id",), with_flag: bool = False) -> DataFrame:
    """Each weather body's ``hour_hour`` object as a map of key to raw entry text (see :func:`parse_records`)."""
    return _parse_container(responses, _HOURS_TEXT, "hour_hour", keep, with_flag)


def flatten_records(
    responses: DataFrame,
    schema: T.StructType = STATION_SCHEMA,
    keep: Sequence[str] = ("response_id",),
) -> DataFrame:
    """One row per record of each station response, in array order.

    ``pos`` is the 0-based array index. Each record's ``fields`` object is
    decoded as a station message is, cut to ``schema``; a missing field or
    ``fields`` object gives NULLs. Bodies that are not JSON objects and
    missing, NULL or empty ``records`` give no rows.
    """
    records = drop_empty(parse_records(responses, keep), "records")
    exploded = records.select(*[F.col(c) for c in keep], F.posexplode("records").alias("pos", "record"))
    record_schema = T.StructType([T.StructField("fields", schema)])
    parsed = exploded.select(
        *[F.col(c) for c in keep],
        F.col("pos").cast("int").alias("pos"),
        F.from_json(F.col("record"), record_schema, JSON_READ_OPTIONS)["fields"].alias("_fields"),
        "record",
    )
    fields = F.struct(*field_columns(F.col("_fields"), F.col("record"), schema, "$.fields"))
    return parsed.select(*[F.col(c) for c in keep], "pos", F.inline(F.array(fields)))


def numbered_entries(hours: Column, prefix: str = "hour") -> Column:
    """Array of (pos, text) for keys prefix1..prefixN of a map of N keys, in numeric order.

    Keys missing inside 1..N give no element (a key holding JSON null is
    present); keys beyond N are never looked up.
    """
    n = F.size(hours)
    looked_up = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.struct(
            (i - 1).cast("int").alias("pos"),
            F.try_element_at(hours, F.concat(F.lit(prefix), i.cast("string"))).alias("entry"),
            F.map_contains_key(hours, F.concat(F.lit(prefix), i.cast("string"))).alias("present"),
        ),
    )
    return F.filter(looked_up, lambda e: e["present"])


def flatten_numbered(
    responses: DataFrame,
    schema: T.StructType = WEATHER_SCHEMA,
    root: str = "hour_hour",
    prefix: str = "hour",
    keep: Sequence[str] = ("response_id",),
) -> DataFrame:
    """One row per numbered entry (hour1..hourN) of each weather response.

    ``pos`` is i - 1 for key ``prefix + i``. Order is numeric whatever the key
    order in the text. Each entry is decoded as a weather message is.
    """
    hours = drop_empty(parse_hours(responses, keep), root)
    exploded = hours.select(*[F.col(c) for c in keep], F.explode(numbered_entries(F.col(root), prefix)).alias("e"))
    parsed = exploded.select(
        *[F.col(c) for c in keep],
        F.col("e.pos").alias("pos"),
        F.from_json(F.col("e.entry"), schema, JSON_READ_OPTIONS).alias("_entry"),
        F.col("e.entry").alias("_text"),
    )
    fields = F.struct(*field_columns(F.col("_entry"), F.col("_text"), schema))
    return parsed.select(*[F.col(c) for c in keep], "pos", F.inline(F.array(fields)))


def refine(df: DataFrame, **equals: str) -> DataFrame:
    """Rows whose columns equal the given texts exactly (NULL fails)."""
    cond = F.lit(True)
    for column, value in equals.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.filter(cond)


def rank_newest(by: str = "duedate", per: str = "response_id", tie: str = "pos") -> Column:
    """0-based rank within ``per``, newest ``by`` first, NULL last, ties by ``tie``."""
    w = Window.partitionBy(per).orderBy(F.col(by).desc_nulls_last(), F.col(tie).asc())
    return (F.row_number().over(w) - 1).cast("int")


def top_n(df: DataFrame, n: int = 500, by: str = "duedate", per: str = "response_id", tie: str = "pos") -> DataFrame:
    """The ``n`` newest rows of each ``per`` group with their 0-based ``rank``.

    A rank filter over a window becomes a per-partition group limit in the
    physical plan, so each response is cut to ``n`` before the sort finishes.
    """
    return df.withColumn("rank", rank_newest(by, per, tie)).filter(F.col("rank") < n)


def pick_position(df: DataFrame, pos: int = 10, column: str = "pos") -> DataFrame:
    """Rows at ``pos`` (0-based) only: the 11th record or hour11 by default."""
    return df.filter(F.col(column) == pos)


def station_records(responses: DataFrame, wide: bool = False, keep: Sequence[str] = ("response_id",)) -> DataFrame:
    """Flattened station records, with the six message fields or the wide list."""
    return flatten_records(responses, STATION_WIDE_SCHEMA if wide else STATION_SCHEMA, keep)


def facet_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Rows (facet, value, n): how many rows carry each value of each field.

    Values are compared as text (NULL is its own value). The unpivot keeps
    one narrow row per field and row, and the counts combine map-side.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value")) for f in fields])
    return (
        df.select(F.explode(pairs).alias("fv"))
        .groupBy(F.col("fv.facet").alias("facet"), F.col("fv.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
