"""An archive of every known station reading, fed by the topic and by the landed API responses.

Most records of a response never became messages, and messages may tell of
times that no landed response covers. The archive has each station and time
once, and says how many messages and records tell of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockflow.operators.ingest import flatten_records
from dockflow.operators.readings import READING_FIELDS
from dockflow.schemas import RESPONSE_SCHEMA
from dockflow.sources.tables import read_named
from dockflow.streaming.jobs import StreamSettings, start_stream, station_stream
from dockflow.streaming.restate import RestatingSink, restated_figures

ARCHIVE = (
    "stationcode string, duedate timestamp, numbikesavailable int, numdocksavailable int, capacity int, "
    "nom_arrondissement_communes string, messages long, records long, day date"
)

_MESSAGE, _RECORD = ["timestamp", "partition", "offset"], ["fetched_at", "response_id", "pos"]


def archived_readings(rows: DataFrame) -> DataFrame:
    """One row per station and time: the newest record of it, or else its first message, and how many there are of each.

    A message or record counts once, however often it was taken in.
    """
    fields = F.struct(*READING_FIELDS)
    taken_in = rows.groupBy("day", "stationcode", "duedate", "is_record", *_MESSAGE, *_RECORD).agg(F.min(fields).alias("fields"))
    is_record = F.col("is_record")
    first_message = F.min(F.when(~is_record, F.struct(*_MESSAGE, "fields")))["fields"]
    newest_record = F.max(F.when(is_record, F.struct(*_RECORD, "fields")))["fields"]
    known = taken_in.groupBy("day", "stationcode", "duedate").agg(
        F.coalesce(newest_record, first_message).alias("fields"),
        F.count_if(~is_record).alias("messages"),
        F.count_if(is_record).alias("records"),
    )
    return known.select("stationcode", "duedate", "fields.*", "messages", "records", "day")


def start_reading_archive(spark: SparkSession, settings: StreamSettings, responses: str, pattern: str = "*.parquet") -> StreamingQuery:
    """Add new station messages, and records of the landed responses in the folder ``responses``, to the archive.

    The archive is a table under ``settings.output``; read it with
    :func:`reading_archive`. Each run adds what came since the last one and
    rewrites only the days that it tells of.
    """
    messages = station_stream(spark, settings, delay=None).withColumn("is_record", F.lit(False))
    landed = read_named(spark.readStream.schema(RESPONSE_SCHEMA), responses, pattern)
    records = flatten_records(landed, keep=("response_id", "fetched_at")).withColumn("is_record", F.lit(True))
    rows = messages.unionByName(records, allowMissingColumns=True).where("stationcode is not null and duedate is not null")
    sink = RestatingSink(settings.output, archived_readings)
    return start_stream(
        rows.withColumn("day", F.to_date("duedate")), sink, "append", settings.checkpoint, settings.trigger, settings.query_name
    )


def reading_archive(spark: SparkSession, path: str) -> DataFrame:
    """All readings in the archive under ``path``."""
    return restated_figures(spark, path, ARCHIVE).drop("day")
