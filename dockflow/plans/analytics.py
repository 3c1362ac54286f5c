"""Plans that answer the question behind the feeds: how availability moves and with what.

They build on decoded readings with repeated polls removed, hourly series of
both feeds, and the result log of the streaming bike job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.time import forecast_time, hour_start, in_zone, minute_start
from dockflow.operators.ingest import decode_messages
from dockflow.operators.readings import READING_FIELDS, dedup_polls, invalid_reason, latest_per_station
from dockflow.operators.sequences import with_next, with_previous, with_running_max_before
from dockflow.operators.windows import in_commune, time_window
from dockflow.plans.inputs import feed, stations, table
from dockflow.schemas import STATION_FIELDS, WEATHER_SCHEMA
from dockflow.session import materialize

TIMED = ("partition", "offset", "timestamp")


def _seconds_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


# --- repeated polls and per-station series -----------------------------------


def dedup_station_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decoded reading per (station, update time): the first message, with its copy count."""
    return dedup_polls(stations(spark, data_dir, keep=TIMED))


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_polls(stations(spark, data_dir, keep=TIMED))


def station_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose (bikes, docks, capacity) differ from the station's previous reading."""
    counts = F.struct("numbikesavailable", "numdocksavailable", "capacity")
    rows = with_previous(
        _readings(spark, data_dir), ["stationcode"], ["duedate"], counts, F.date_trunc("day", "duedate"), out="prev"
    )
    changed = rows.filter(F.col("prev").isNull() | ~F.col("prev").eqNullSafe(counts))
    return changed.select(
        "stationcode",
        "duedate",
        "numbikesavailable",
        "numdocksavailable",
        "capacity",
        F.col("prev.numbikesavailable").alias("prev_numbikesavailable"),
    )


def station_empty_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive readings with no bike, from the first empty reading to the next one with bikes."""
    rows = _readings(spark, data_dir).filter(F.col("numbikesavailable").isNotNull())
    rows = rows.select("stationcode", "duedate", "numbikesavailable")
    day = F.date_trunc("day", "duedate")
    rows = with_previous(rows, ["stationcode"], ["duedate"], F.col("numbikesavailable"), day, out="prev_bikes")
    rows = with_next(
        rows, ["stationcode"], ["duedate"], F.struct("duedate", "numbikesavailable"), day, out="next_reading"
    )
    empty = F.col("numbikesavailable") == 0
    starts = empty & (F.col("prev_bikes").isNull() | (F.col("prev_bikes") != 0))
    rows = rows.withColumn("_start", F.when(starts, F.col("duedate")))
    rows = with_running_max_before(rows, ["stationcode"], ["duedate"], F.col("_start"), day, out="_open")
    in_run = rows.filter(empty).withColumn("run_start", F.coalesce(F.col("_start"), F.col("_open")))
    ends = F.col("next_reading").isNull() | (F.col("next_reading.numbikesavailable") != 0)
    return in_run.groupBy("stationcode", "run_start").agg(
        F.max(F.when(ends, F.col("next_reading.duedate"))).alias("empty_until"),
        F.count(F.lit(1)).alias("readings"),
    ).select("stationcode", F.col("run_start").alias("empty_from"), "empty_until", "readings")


def station_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest reading of every station, all communes; late arrivals never replace newer ones."""
    return latest_per_station(stations(spark, data_dir, keep=TIMED), READING_FIELDS)


def stale_stations(spark: SparkSession, data_dir: str, threshold_hours: float = 6.0) -> DataFrame:
    """Stations whose newest reading lags the feed's newest by more than ``threshold_hours``.

    The feed's newest time is the greatest of the per-station maxima, joined to
    them as a broadcast of that single row.
    """
    rows = stations(spark, data_dir).filter(F.col("stationcode").isNotNull() & F.col("duedate").isNotNull())
    per_station = materialize(rows.groupBy("stationcode").agg(F.max("duedate").alias("last_duedate")))
    feed_time = per_station.agg(F.max("last_duedate").alias("feed_time")).withColumn("_one", F.lit(1))
    joined = per_station.withColumn("_one", F.lit(1)).join(F.broadcast(feed_time), "_one")
    behind = _seconds_between(F.col("feed_time"), F.col("last_duedate")) / 3600.0
    return joined.filter(behind > threshold_hours).select(
        "stationcode", "last_duedate", behind.alias("hours_behind")
    )


def station_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean share of docks holding a bike, per station and UTC hour."""
    rows = _readings(spark, data_dir).filter(F.col("numbikesavailable").isNotNull() & (F.col("capacity") > 0))
    return rows.groupBy("stationcode", hour_start(F.col("duedate")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.col("numbikesavailable") / F.col("capacity")).alias("occupancy"),
    )


def empty_full_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each station is empty or full, per UTC day."""
    return _readings(spark, data_dir).groupBy("stationcode", F.to_date("duedate").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("numbikesavailable") == 0).alias("empty_readings"),
        F.count_if(F.col("numdocksavailable") == 0).alias("full_readings"),
    )


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily minimum, maximum and mean bikes available per station."""
    return _readings(spark, data_dir).groupBy("stationcode", F.to_date("duedate").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("numbikesavailable").alias("min_bikes"),
        F.max("numbikesavailable").alias("max_bikes"),
        F.avg("numbikesavailable").alias("avg_bikes"),
    )


def commune_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes available per commune (as given) and UTC hour, with the number of stations reporting."""
    rows = _readings(spark, data_dir)
    return rows.groupBy(
        F.col("nom_arrondissement_communes").alias("commune"), hour_start(F.col("duedate")).alias("hour_start")
    ).agg(
        F.countDistinct("stationcode").alias("stations"),
        F.count(F.lit(1)).alias("readings"),
        F.avg("numbikesavailable").alias("avg_bikes"),
    )


def ebike_share_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Electric share of available bikes per commune and UTC day, over deduplicated readings."""
    from dockflow.operators.ingest import decode_messages
    from dockflow.schemas import STATION_WIDE_SCHEMA

    wide = T.StructType([f for f in STATION_WIDE_SCHEMA.fields if f.name in (*STATION_FIELDS, "mechanical", "ebike")])
    rows = decode_messages(feed(spark, data_dir, "station_feed"), wide, keep=TIMED)
    kept = dedup_polls(rows, carry=[*READING_FIELDS, "mechanical", "ebike"])
    counted = kept.filter(F.col("mechanical").isNotNull() & F.col("ebike").isNotNull())
    agg = counted.groupBy(
        F.col("nom_arrondissement_communes").alias("commune"), F.to_date("duedate").alias("day")
    ).agg(F.sum("ebike").alias("ebike"), F.sum("mechanical").alias("mechanical"))
    return agg.withColumn(
        "ebike_share", F.try_divide(F.col("ebike").cast("double"), F.col("ebike") + F.col("mechanical"))
    )


def top_stations_by_day(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` Paris stations with the highest mean bikes available, per UTC day.

    The rank window is partitioned by day, whose rows are one per station.
    """
    rows = in_commune(_readings(spark, data_dir)).filter(F.col("numbikesavailable").isNotNull())
    means = rows.groupBy(F.to_date("duedate").alias("day"), "stationcode").agg(
        F.avg("numbikesavailable").alias("avg_bikes")
    )
    w = Window.partitionBy("day").orderBy(F.col("avg_bikes").desc(), F.col("stationcode").asc())
    return (
        means.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("day", "rank", "stationcode", "avg_bikes")
    )


def station_rank_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of Paris stations by their greatest bikes available within each sliding window."""
    rows = in_commune(_readings(spark, data_dir)).filter(F.col("numbikesavailable").isNotNull())
    per = rows.groupBy(time_window(F.col("duedate")).alias("window"), "stationcode").agg(
        F.max("numbikesavailable").alias("max_bikes")
    )
    per = per.select(F.col("window.start").alias("window_start"), "stationcode", "max_bikes")
    w = Window.partitionBy("window_start").orderBy(F.col("max_bikes").desc())
    return per.withColumn("rank", F.dense_rank().over(w).cast("int"))


PEAKS = {"morning": (7, 10), "evening": (17, 20)}


def rebalancing_hotspots(spark: SparkSession, data_dir: str, share: float = 0.5) -> DataFrame:
    """Stations mostly empty or mostly full during weekday peaks, where bikes need moving.

    Peaks are 07:00-10:00 and 17:00-20:00 Paris local time, Monday to Friday,
    over deduplicated readings with both counts. One row per (station, peak)
    whose empty or full share reaches ``share``; ``readings`` tells how many back it.
    """
    rows = _readings(spark, data_dir).filter(
        F.col("numbikesavailable").isNotNull() & F.col("numdocksavailable").isNotNull()
    )
    local = in_zone(F.col("duedate"))
    hour, weekday = F.hour(local), F.dayofweek(local)
    peak = F.lit(None).cast("string")
    for name, (lo, hi) in PEAKS.items():
        peak = F.when((hour >= lo) & (hour < hi), F.lit(name)).otherwise(peak)
    tagged = rows.withColumn("peak", F.when(weekday.between(2, 6), peak)).filter(F.col("peak").isNotNull())
    agg = tagged.groupBy("stationcode", "peak").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.count_if(F.col("numbikesavailable") == 0) / F.count(F.lit(1))).alias("empty_share"),
        (F.count_if(F.col("numdocksavailable") == 0) / F.count(F.lit(1))).alias("full_share"),
    )
    return agg.filter((F.col("empty_share") >= share) | (F.col("full_share") >= share))


# --- message-level reports ------------------------------------------------------


def invalid_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station messages breaking a validation rule, with the first rule broken."""
    rows = stations(spark, data_dir, with_flag=True)
    return rows.select("partition", "offset", invalid_reason(F.col("is_object")).alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def quarantined_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid station messages with their raw value, ready for a quarantine table."""
    rows = stations(spark, data_dir, keep=("partition", "offset", "timestamp", "value"), with_flag=True)
    return rows.select(
        "partition", "offset", "timestamp", "value", invalid_reason(F.col("is_object")).alias("reason")
    ).filter(F.col("reason").isNotNull())


def write_quarantine(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the invalid station messages (raw value and first rule broken) to a Parquet table."""
    quarantined_station_readings(spark, data_dir).write.mode("overwrite").parquet(path)


def feed_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay between a station update and its message, per UTC hour of arrival."""
    rows = stations(spark, data_dir, keep=TIMED).filter(F.col("duedate").isNotNull())
    lag = _seconds_between(F.col("timestamp"), F.col("duedate"))
    return rows.groupBy(hour_start(F.col("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg(lag).alias("avg_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
    )


def late_message_report(spark: SparkSession, data_dir: str, delay_seconds: int = 600, block: int = 100_000) -> DataFrame:
    """Messages behind a 10-minute watermark kept per topic partition in offset order.

    The watermark of a message is the greatest duedate among earlier messages
    of its partition minus the delay. The running maximum is computed per
    block of ``block`` offsets and carried across blocks, so one topic
    partition does not become one task.
    """
    rows = stations(spark, data_dir).filter(F.col("duedate").isNotNull()).select("partition", "offset", "duedate")
    rows = with_running_max_before(
        rows, ["partition"], ["offset"], F.col("duedate"), F.floor(F.col("offset") / block), out="seen"
    )
    watermark = F.col("seen") - F.make_interval(secs=F.lit(delay_seconds))
    return (
        rows.withColumn("watermark", watermark)
        .filter(F.col("duedate") < F.col("watermark"))
        .select(
            "partition",
            "offset",
            "duedate",
            "watermark",
            _seconds_between(F.col("watermark"), F.col("duedate")).alias("behind_seconds"),
        )
    )


def duplicate_payload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads published at least twice in a topic partition, with copies and time span."""
    msgs = feed(spark, data_dir, "station_feed").filter(F.col("value").isNotNull())
    grouped = msgs.groupBy("partition", "value").agg(
        F.min("offset").alias("first_offset"),
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    return grouped.filter(F.col("copies") >= 2).select(
        "partition", "first_offset", "copies", _seconds_between(F.col("_last"), F.col("_first")).alias("span_seconds")
    )


def topic_throughput_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and value bytes per topic and UTC minute of arrival."""
    both = feed(spark, data_dir, "station_feed").select("topic", "timestamp", "value").unionByName(
        feed(spark, data_dir, "weather_feed").select("topic", "timestamp", "value")
    )
    return both.groupBy("topic", minute_start(F.col("timestamp")).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("long").alias("value_bytes"),
    )


# --- weather time and hourly series -----------------------------------------------

_WEATHER_TEXT = T.StructType([T.StructField("date", T.StringType()), T.StructField("hour_data", T.StringType())])


def _timed_weather(spark: SparkSession, data_dir: str, fields: Sequence[T.StructField] = ()) -> DataFrame:
    """Each weather message's ``fields`` and event_time: its day and hour texts read as Paris wall time."""
    schema = T.StructType([*_WEATHER_TEXT.fields, *fields])
    rows = decode_messages(feed(spark, data_dir, "weather_feed"), schema)
    return rows.withColumn("event_time", forecast_time(F.col("date"), F.col("hour_data")))


def weather_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """True event time of each weather message from its day and hour fields, Paris local time."""
    return _timed_weather(spark, data_dir).select("partition", "offset", "event_time")


def _hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _timed_weather(spark, data_dir, [WEATHER_SCHEMA["temperature"], WEATHER_SCHEMA["wind"]])
    return rows.where("event_time is not null").groupBy(hour_start(F.col("event_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("wind").alias("avg_wind"),
    )


def hourly_bikes_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly Paris bike availability beside hourly weather, joined on the hour.

    Each side is aggregated to one row per hour before the join.
    """
    bikes = in_commune(_readings(spark, data_dir)).groupBy(hour_start(F.col("duedate")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("numbikesavailable").alias("avg_bikes")
    )
    return bikes.join(_hourly_weather(spark, data_dir).drop("messages"), "hour_start").select(
        "hour_start", "readings", "avg_bikes", "avg_temperature", "avg_wind"
    )


_SKY = T.StructType([T.StructField("text", T.StringType())])


def sky_condition_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly Paris bike availability per sky condition of the weather forecast.

    The sky condition is the weather message's ``text`` (for example "Pluie
    faible"); an hour takes the smallest text among its messages with one,
    since repeated messages of an hour carry the same values. Hours are
    joined to the hourly Paris availability as in hourly_bikes_with_weather.
    """
    per_hour = _hourly_sky(spark, data_dir)
    bikes = in_commune(_readings(spark, data_dir)).groupBy(hour_start(F.col("duedate")).alias("hour_start")).agg(
        F.avg("numbikesavailable").alias("avg_bikes")
    )
    joined = bikes.join(per_hour, "hour_start").filter(F.col("avg_bikes").isNotNull())
    return joined.groupBy("sky").agg(F.count(F.lit(1)).alias("hours"), F.avg("avg_bikes").alias("avg_bikes"))


# Sky conditions of the weather forecast that count as rain: the forecast
# texts are French, "Pluie ..." for rain and "Averses" for showers.
RAIN_WORDS = ["pluie", "averse"]


def _hourly_sky(spark: SparkSession, data_dir: str) -> DataFrame:
    sky = _timed_weather(spark, data_dir, _SKY.fields).where("event_time is not null and text is not null")
    return sky.groupBy(hour_start(F.col("event_time")).alias("hour_start")).agg(F.min("text").alias("sky"))


def rain_effect_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: mean bikes available in rainy hours, in dry hours, and the difference.

    An hour is rainy when its forecast sky text mentions rain or showers
    (``RAIN_WORDS``, case-insensitive) and dry otherwise; hours without a
    sky text are left out. Station means are over the station's hourly means
    of deduplicated readings; stations need hours of both kinds.
    """
    words = "|".join(RAIN_WORDS)
    sky = _hourly_sky(spark, data_dir).select(
        "hour_start", F.lower(F.col("sky")).rlike(words).alias("rainy")
    )
    per_hour = _readings(spark, data_dir).filter(F.col("numbikesavailable").isNotNull()).groupBy(
        "stationcode", hour_start(F.col("duedate")).alias("hour_start")
    ).agg(F.avg("numbikesavailable").alias("bikes"))
    joined = per_hour.join(sky, "hour_start")
    agg = joined.groupBy("stationcode").agg(
        F.count_if(F.col("rainy")).alias("rainy_hours"),
        F.count_if(~F.col("rainy")).alias("dry_hours"),
        F.avg(F.when(F.col("rainy"), F.col("bikes"))).alias("rainy_bikes"),
        F.avg(F.when(~F.col("rainy"), F.col("bikes"))).alias("dry_bikes"),
    )
    return agg.filter((F.col("rainy_hours") > 0) & (F.col("dry_hours") > 0)).withColumn(
        "difference", F.col("rainy_bikes") - F.col("dry_bikes")
    )


def weather_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every UTC hour from the first to the last weather reading, with or without data."""
    hourly = _hourly_weather(spark, data_dir)
    bounds = hourly.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    hours = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    joined = hours.join(hourly, "hour_start", "left")
    return joined.select(
        "hour_start",
        F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages"),
        "avg_temperature",
        "avg_wind",
        (F.coalesce(F.col("messages"), F.lit(0)) > 0).alias("has_data"),
    )


def _pearson(x, y):
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def _slope(x, y):
    return F.try_divide(F.covar_samp(x, y), F.var_samp(x))


def bikes_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation and least-squares slope of hourly bikes on temperature and on wind."""
    h = hourly_bikes_with_weather(spark, data_dir)
    b = F.col("avg_bikes")
    t_ok = b.isNotNull() & F.col("avg_temperature").isNotNull()
    w_ok = b.isNotNull() & F.col("avg_wind").isNotNull()
    bt, t = F.when(t_ok, b), F.when(t_ok, F.col("avg_temperature"))
    bw, w = F.when(w_ok, b), F.when(w_ok, F.col("avg_wind"))
    return h.agg(
        F.count_if(t_ok).alias("hours"),
        _pearson(bt, t).alias("corr_temperature"),
        _pearson(bw, w).alias("corr_wind"),
        _slope(t, bt).alias("slope_temperature"),
        _slope(w, bw).alias("slope_wind"),
    ).select(
        "hours",
        *[
            F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)
            for c in ["corr_temperature", "corr_wind", "slope_temperature", "slope_wind"]
        ],
    )


def bikes_weather_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares: hourly bikes = intercept + a * temperature + b * wind, with r2.

    One aggregation pass collects the centred cross-products; the 2x2 normal
    equations are solved in column expressions. Coefficients are NULL with
    fewer than three hours or a singular design.
    """
    h = hourly_bikes_with_weather(spark, data_dir).filter(
        F.col("avg_bikes").isNotNull() & F.col("avg_temperature").isNotNull() & F.col("avg_wind").isNotNull()
    )
    y, x1, x2 = F.col("avg_bikes"), F.col("avg_temperature"), F.col("avg_wind")
    s = h.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("my"),
        F.avg(x1).alias("m1"),
        F.avg(x2).alias("m2"),
        (F.covar_pop(x1, x1) * F.count(F.lit(1))).alias("s11"),
        (F.covar_pop(x2, x2) * F.count(F.lit(1))).alias("s22"),
        (F.covar_pop(x1, x2) * F.count(F.lit(1))).alias("s12"),
        (F.covar_pop(x1, y) * F.count(F.lit(1))).alias("s1y"),
        (F.covar_pop(x2, y) * F.count(F.lit(1))).alias("s2y"),
        (F.covar_pop(y, y) * F.count(F.lit(1))).alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    scale = F.col("s11") * F.col("s22")
    solvable = (F.col("n") >= 3) & (scale > 0) & (F.abs(det) > F.lit(1e-12) * scale)
    b1 = F.when(solvable, (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det)
    b2 = F.when(solvable, (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det)
    fit = s.select("*", b1.alias("b1"), b2.alias("b2"))
    intercept = F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")
    rss = F.col("syy") - F.col("b1") * F.col("s1y") - F.col("b2") * F.col("s2y")
    r2 = F.when(F.col("syy") > 0, F.lit(1.0) - rss / F.col("syy"))
    return fit.select(
        F.col("n").alias("rows"),
        intercept.alias("intercept"),
        F.col("b1").alias("coef_temperature"),
        F.col("b2").alias("coef_wind"),
        F.when(F.col("b1").isNotNull(), r2).alias("r2"),
    )


def temperature_band_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly Paris bike availability per 5-degree temperature band."""
    h = hourly_bikes_with_weather(spark, data_dir).filter(
        F.col("avg_temperature").isNotNull() & F.col("avg_bikes").isNotNull()
    )
    band = (F.floor(F.col("avg_temperature") / 5) * 5).cast("int")
    return h.groupBy(band.alias("band_low")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("avg_bikes").alias("avg_bikes")
    )


# --- the result log -----------------------------------------------------------------


def latest_result_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value per (run, window, day) of an update-mode result log: its highest batch."""
    log = table(spark, data_dir, "availability_log")
    newest = F.max_by(F.struct("window_end", "num_bikes_available", "batch_id"), F.col("batch_id")).alias("newest")
    return log.groupBy("run_id", "window_start", "date").agg(newest).select(
        "run_id",
        "window_start",
        F.col("newest.window_end").alias("window_end"),
        "date",
        F.col("newest.num_bikes_available").alias("num_bikes_available"),
        F.col("newest.batch_id").alias("batch_id"),
    )


def log_replay_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result log without the copies that replayed micro-batches left."""
    log = table(spark, data_dir, "availability_log")
    return log.select("run_id", "batch_id", "window_start", "window_end", "date", "num_bikes_available").distinct()
