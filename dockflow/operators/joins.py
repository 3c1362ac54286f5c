"""The exact-time join of stations and weather, and the aggregate over its pairs.

Readings are paired when the weather time equals the station time to the
microsecond. The pairs themselves are many-to-many (m station rows and n
weather rows at one instant give m * n pairs), which is what
:func:`join_on_time` returns; instants with very many pairs are split over
several tasks by salting.

The windowed aggregate over the pairs does not need the pairs: a station
reading's bikes are counted once per weather partner, and a weather reading's
values once per station partner. :func:`bikes_and_weather` therefore reduces
each side to one row per instant first (count, sums, non-NULL counts), joins
those one-to-one and weights the sums by the partner counts. The result equals
aggregating the m * n pairs exactly, while the shuffle carries one row per
instant and side, so a popular instant (midnight, the top of an hour) cannot
create a hot task. Streams do the same in one aggregate over both sides, whose
state is one row per open instant instead of the readings themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.time import day_label
from dockflow.session import materialize
from dockflow.operators.windows import COMMUNE, SIZE, SLIDE, flat_window, in_commune, time_window


# Rows of one instant and side that one task handles; it builds at most the square of this in pairs.
ROWS_PER_SPLIT = 2_000


def instant_splits(s: DataFrame, w: DataFrame, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Instants that either side has more than ``rows_per_split`` times, and into how many parts each side falls."""
    station_rows = s.groupBy(F.col("duedate").alias("_instant")).agg(F.count("*").alias("m"))
    weather_rows = w.groupBy(F.col("date").alias("_instant")).agg(F.count("*").alias("n"))
    parts = station_rows.join(weather_rows, "_instant").select(
        "_instant",
        F.ceil(F.col("m") / rows_per_split).cast("int").alias("_s_parts"),
        F.ceil(F.col("n") / rows_per_split).cast("int").alias("_w_parts"),
    )
    return parts.filter("_s_parts > 1 OR _w_parts > 1")


def _salted(side: DataFrame, splits: DataFrame, time: str, row: list[str], own: str, other: str) -> DataFrame:
    """``side`` with each row in one of its instant's own parts and copied to every part of the other side."""
    parts = side.join(splits, F.col(time) == F.col("_instant"), "left").fillna(1, ["_s_parts", "_w_parts"])
    dealt = parts.withColumn(f"{own}_salt", F.pmod(F.xxhash64(*row), F.col(f"{own}_parts")).cast("int"))
    copies = F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1))
    return dealt.withColumn(f"{other}_salt", copies).drop("_instant", "_s_parts", "_w_parts")


def _salted_join(s: DataFrame, w: DataFrame, rows_per_split: int) -> DataFrame:
    """Equality join on the instant and on both sides' parts of it."""
    splits = instant_splits(s, w, rows_per_split)
    s = _salted(s, splits, "duedate", ["station_partition", "station_offset"], "_s", "_w")
    w = _salted(w, splits, "date", ["weather_partition", "weather_offset"], "_w", "_s")
    return s.withColumnRenamed("duedate", "date").join(w, ["date", "_s_salt", "_w_salt"]).withColumnRenamed("date", "duedate")


def join_on_time(
    stations: DataFrame,
    weather: DataFrame,
    commune: str = COMMUNE,
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Every (station, weather) pair with weather.date == station.duedate.

    Stations are cut to ``commune`` first. NULL times never match. Columns:
    station_partition, station_offset, weather_partition, weather_offset,
    duedate, numbikesavailable, temperature, wind.

    An instant may be frequent on either side (midnight collects every bare-day
    weather reading). Each side of it falls into parts of about
    ``rows_per_split`` rows, and every pair of parts is joined on its own, so no
    task builds more than the square of that in pairs of one instant. The narrow
    inputs are written once to the checkpoint folder so the counting pass does
    not decode the feeds again. Streams use the plain join.
    """
    s = in_commune(stations, commune).filter(F.col("duedate").isNotNull()).select(
        F.col("partition").alias("station_partition"),
        F.col("offset").alias("station_offset"),
        "duedate",
        "numbikesavailable",
    )
    w = weather.filter(F.col("date").isNotNull()).select(
        F.col("partition").alias("weather_partition"),
        F.col("offset").alias("weather_offset"),
        "date",
        "temperature",
        "wind",
    )
    if s.isStreaming or w.isStreaming:
        joined = s.join(w, s["duedate"] == w["date"], "inner")
    else:
        joined = _salted_join(materialize(s), materialize(w), rows_per_split)
    return joined.select(
        "station_partition",
        "station_offset",
        "weather_partition",
        "weather_offset",
        "duedate",
        "numbikesavailable",
        "temperature",
        "wind",
    )


def _instants_joined(stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Counts and sums of both sides per instant, for batch input: each side reduced, then joined one to one."""
    s = stations.groupBy("duedate").agg(
        F.count(F.lit(1)).alias("m"),
        F.sum("numbikesavailable").alias("bikes"),
    )
    w = weather.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("temperature").alias("temp_sum"),
        F.count("temperature").alias("temp_n"),
        F.sum("wind").alias("wind_sum"),
        F.count("wind").alias("wind_n"),
    )
    return s.join(w, s["duedate"] == w["date"], "inner")


def _instants_merged(stations: DataFrame, weather: DataFrame) -> DataFrame:
    """The same rows for streams: both sides run into one aggregate, which keeps one row of state per instant.

    The weather comes first in the union, so its watermark closes the instants of both sides.
    """
    w = weather.select(
        "date", F.lit(0).alias("is_station"), F.lit(None).cast("int").alias("numbikesavailable"), "temperature", "wind"
    )
    s = stations.select(
        F.col("duedate").alias("date"),
        F.lit(1).alias("is_station"),
        "numbikesavailable",
        F.lit(None).cast("int").alias("temperature"),
        F.lit(None).cast("int").alias("wind"),
    )
    merged = w.union(s).groupBy("date").agg(
        F.sum("is_station").alias("m"),
        F.sum("numbikesavailable").alias("bikes"),
        F.sum(1 - F.col("is_station")).alias("n"),
        F.sum("temperature").alias("temp_sum"),
        F.count("temperature").alias("temp_n"),
        F.sum("wind").alias("wind_sum"),
        F.count("wind").alias("wind_n"),
    )
    return merged.filter("m > 0 AND n > 0")


def bikes_and_weather(
    stations: DataFrame,
    weather: DataFrame,
    commune: str = COMMUNE,
    size: str = SIZE,
    slide: str = SLIDE,
    keep_window: bool = False,
) -> DataFrame:
    """Bikes summed and weather averaged over joined pairs, per (window, day) of the weather time.

    Output columns: [window_start, window_end,] date, total_bikes_available,
    avg_temperature, avg_wind. Both sides are reduced to counts and sums per
    instant first (see the module notes). As a stream this takes append mode
    and a watermark on the weather's date.
    """
    s = in_commune(stations, commune).filter(F.col("duedate").isNotNull())
    w = weather.filter(F.col("date").isNotNull())
    per_instant = _instants_merged(s, w) if s.isStreaming or w.isStreaming else _instants_joined(s, w)
    result = per_instant.groupBy(
        time_window(F.col("date"), size, slide).alias("window"), day_label(F.col("date")).alias("date")
    ).agg(
        F.sum(F.col("bikes") * F.col("n")).alias("total_bikes_available"),
        F.try_divide(F.sum(F.col("temp_sum") * F.col("m")).cast("double"), F.sum(F.col("temp_n") * F.col("m"))).alias(
            "avg_temperature"
        ),
        F.try_divide(F.sum(F.col("wind_sum") * F.col("m")).cast("double"), F.sum(F.col("wind_n") * F.col("m"))).alias(
            "avg_wind"
        ),
    )
    if keep_window:
        return flat_window(result).select(
            "window_start", "window_end", "date", "total_bikes_available", "avg_temperature", "avg_wind"
        )
    return result.select("date", "total_bikes_available", "avg_temperature", "avg_wind")
