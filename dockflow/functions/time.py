"""Time labels as built-in Column expressions.

Day and hour labels follow the session time zone; the query plans pin it to
UTC (see :func:`dockflow.session.use_utc`). Zone conversions take the zone as
a parameter, Europe/Paris by default since the station feed is for Paris.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARIS = "Europe/Paris"


def day_label(ts: Column) -> Column:
    """'yyyy-MM-dd' of an event time (the event's own day, not its window's)."""
    return F.date_format(ts, "yyyy-MM-dd")


def day_of(ts: Column) -> Column:
    """The day of an event time as a DATE."""
    return F.to_date(ts)


def window_labels(window: Column) -> list[Column]:
    """Window bounds as 'yyyy-MM-dd HH:mm:ss' text, named window_start and window_end."""
    return [
        F.date_format(window["start"], "yyyy-MM-dd HH:mm:ss").alias("window_start"),
        F.date_format(window["end"], "yyyy-MM-dd HH:mm:ss").alias("window_end"),
    ]


def in_zone(ts: Column, tz: str = PARIS) -> Column:
    """Wall-clock time of an instant in ``tz`` as TIMESTAMP_NTZ, daylight saving applied."""
    return F.convert_timezone(F.current_timezone(), F.lit(tz), ts.cast("timestamp_ntz"))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down."""
    return F.unix_seconds(ts)


def day_from_epoch(seconds: Column) -> Column:
    """'yyyy-MM-dd' of an epoch-seconds value, in the session zone."""
    return F.date_format(F.timestamp_seconds(seconds), "yyyy-MM-dd")


def hour_start(ts: Column) -> Column:
    """Start of the hour [h, h + 1 h) holding ``ts``."""
    return F.date_trunc("hour", ts)


def minute_start(ts: Column) -> Column:
    """Start of the minute holding ``ts``."""
    return F.date_trunc("minute", ts)


def forecast_time(day: Column, hour: Column) -> Column:
    """Instant of a weather reading from its day ('yyyy-M-d') and hour ('H:mm') texts in Paris; other texts give NULL."""
    well_formed = day.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$") & hour.rlike(r"^[0-9]{1,2}:[0-9]{2}$")
    return F.when(well_formed, local_wall_time_to_instant(F.concat_ws(" ", day, hour), "yyyy-M-d H:mm"))


def local_wall_time_to_instant(wall_text: Column, pattern: str, tz: str = PARIS) -> Column:
    """Instant of a wall-clock time written in ``tz``, NULL when the text does not parse.

    The text is read as a zone-less local time and then placed in ``tz``, so a
    reading of 14:00 in Paris becomes 13:00 UTC in winter and 12:00 in summer.
    """
    local = F.try_to_timestamp(wall_text, F.lit(pattern)).cast("timestamp_ntz")
    return F.convert_timezone(F.lit(tz), F.current_timezone(), local).cast("timestamp")
