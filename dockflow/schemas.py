"""Record schemas of the two feeds and the JSON options used to read them.

Field names are the wire format of the station and weather messages, so they
are kept exactly as the producers write them.
"""

from __future__ import annotations

from pyspark.sql import types as T

STATION_TOPIC = "velib_data"
WEATHER_TOPIC = "meteo_data"

# The six fields of a station message, in message order.
STATION_FIELDS = [
    "duedate",
    "stationcode",
    "numbikesavailable",
    "numdocksavailable",
    "capacity",
    "nom_arrondissement_communes",
]

# The four fields of a weather message, in message order.
WEATHER_FIELDS = ["date", "hour_data", "temperature", "wind"]

STATION_SCHEMA = T.StructType(
    [
        T.StructField("duedate", T.TimestampType()),
        T.StructField("stationcode", T.StringType()),
        T.StructField("numbikesavailable", T.IntegerType()),
        T.StructField("numdocksavailable", T.IntegerType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("nom_arrondissement_communes", T.StringType()),
    ]
)

# Station records as the API returns them, with the descriptive fields that the
# producer normally drops.
STATION_WIDE_SCHEMA = T.StructType(
    STATION_SCHEMA.fields
    + [
        T.StructField("name", T.StringType()),
        T.StructField("is_installed", T.StringType()),
        T.StructField("is_renting", T.StringType()),
        T.StructField("is_returning", T.StringType()),
        T.StructField("mechanical", T.IntegerType()),
        T.StructField("ebike", T.IntegerType()),
    ]
)

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("date", T.TimestampType()),
        T.StructField("hour_data", T.StringType()),
        T.StructField("temperature", T.IntegerType()),
        T.StructField("wind", T.IntegerType()),
    ]
)

# Columns of a message as a Kafka consumer sees it; the landed topic tables
# use the same names, with ``timestamp_type`` for Kafka's ``timestampType``.
TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type"]

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Accepted event-time text: a day 'yyyy-M-d' alone (midnight UTC), or an
# ISO-8601 date-time with an offset or 'Z' and an optional fraction. Anything
# else, such as a date-time without an offset or '20/03/2024', reads as NULL.
EVENT_TIME_PATTERN = "[yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX][yyyy-M-d]"

# Options of every JSON read: the strict event-time pattern, UTC for a bare day,
# and standard JSON only (no single quotes, no NaN).
JSON_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "timestampFormat": EVENT_TIME_PATTERN,
    "timeZone": "UTC",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Timestamps written as ISO-8601 with milliseconds and an explicit offset.
EVENT_TIME_WRITE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSxxx"

JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": EVENT_TIME_WRITE_PATTERN,
    "timeZone": "UTC",
}

