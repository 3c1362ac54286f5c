"""Event-time window aggregates: the bike sum, the weather means, the joined pair.

Windows are epoch-aligned and half-open [start, end). With the default 10-minute
size and 5-minute slide every row with a time lands in exactly two windows, and
a row without a time in none. The day key is the event's own UTC day, so a
window crossing midnight yields one row per day.

All functions work on batch and streaming DataFrames alike; the stateful
streaming pieces (watermark, output mode) are added by :mod:`dockflow.streaming`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.time import day_label, day_of, window_labels

SIZE = "10 minutes"
SLIDE = "5 minutes"
COMMUNE = "Paris"


def in_commune(stations: DataFrame, commune: str = COMMUNE, column: str = "nom_arrondissement_communes") -> DataFrame:
    """Rows whose commune equals ``commune`` exactly: case-sensitive, untrimmed, NULL dropped."""
    return stations.filter(F.col(column) == F.lit(commune))


def time_window(ts: Column, size: str = SIZE, slide: str = SLIDE) -> Column:
    """The window struct (start, end) of ``ts``; sliding when ``slide`` < ``size``."""
    return F.window(ts, size, slide)


def windowed_agg(
    df: DataFrame,
    time: str,
    aggs: list[Column],
    keys: list[Column],
    size: str = SIZE,
    slide: str = SLIDE,
) -> DataFrame:
    """``aggs`` per (window of ``time``, ``keys``) over rows that have a time."""
    return (
        df.filter(F.col(time).isNotNull())
        .groupBy(time_window(F.col(time), size, slide).alias("window"), *keys)
        .agg(*aggs)
    )


def sums_by_panes(df: DataFrame, time: str, sums: dict[str, Column], panes: int, slide: str = SLIDE, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sums per ``keys`` and window of ``panes`` times ``slide``, for windows that hold many slides.

    Each row is added up once, in the pane of one slide that holds it, and the
    windows are added up from panes. So a long window doesn't multiply the
    rows, only the panes. Columns: window_start, window_end, the keys, the sums.
    """
    step = F.expr(f"interval {slide}")
    added = [F.sum(value).alias(name) for name, value in sums.items()]
    per_pane = df.where(F.col(time).isNotNull()).groupBy(F.window(time, slide)["start"].alias("pane"), *keys).agg(*added)
    starts = F.sequence(F.col("pane") - step * (panes - 1), F.col("pane"), step)
    held = per_pane.withColumn("window_start", F.explode(starts))
    windows = held.groupBy("window_start", *keys).agg(*[F.sum(name).alias(name) for name in sums])
    return windows.select("window_start", (F.col("window_start") + step * panes).alias("window_end"), *keys, *sums)


def flat_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct by window_start and window_end columns."""
    rest = [c for c in df.columns if c != "window"]
    return df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *rest,
    )


def bike_availability(
    stations: DataFrame,
    commune: str = COMMUNE,
    size: str = SIZE,
    slide: str = SLIDE,
    day: Column | None = None,
    day_name: str = "date",
) -> DataFrame:
    """Sum of ``numbikesavailable`` per (window, day) for one commune.

    Every repeated message counts; NULL counts are skipped and an all-NULL
    group sums to NULL. Output: window, ``day_name`` (text), num_bikes_available.
    The sum is combined map-side, so only one partial row per group and task
    crosses the shuffle.
    """
    day = day if day is not None else day_label(F.col("duedate"))
    return windowed_agg(
        in_commune(stations, commune),
        "duedate",
        [F.sum("numbikesavailable").alias("num_bikes_available")],
        [day.alias(day_name)],
        size,
        slide,
    )


def weather_summary(
    weather: DataFrame,
    size: str = SIZE,
    slide: str = SLIDE,
    day_as: str = "date",
) -> DataFrame:
    """Means of temperature and wind per (window, day), each skipping its own NULLs.

    ``day_as="date"`` keys by the UTC day as DATE (meteo_date); ``"string"``
    keys by its 'yyyy-MM-dd' text (date_only).
    """
    if day_as == "date":
        day = day_of(F.col("date")).alias("meteo_date")
    else:
        day = day_label(F.col("date")).alias("date_only")
    return windowed_agg(
        weather,
        "date",
        [F.avg("temperature").alias("avg_temperature"), F.avg("wind").alias("avg_wind")],
        [day],
        size,
        slide,
    )


def labelled(summary: DataFrame) -> DataFrame:
    """A weather summary keyed by text: window bounds as 'yyyy-MM-dd HH:mm:ss'."""
    rest = [c for c in summary.columns if c != "window"]
    return summary.select(*window_labels(F.col("window")), *rest)
