"""Silences and distinct stations against plain Python versions, in batch and as streams."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from dockflow.operators.silences import activity, silences
from dockflow.plans import feeds
from dockflow.plans import silences as plans
from dockflow.plans.inputs import feed
from dockflow.plans.streams import run_to_end
from dockflow.streaming.jobs import StreamSettings
from dockflow.streaming.watch import OUTAGE, recorded_activity, start_feed_watch


def gaps(events: list[tuple], limit: timedelta) -> set[tuple]:
    """(key, since, until) of every silence, one key at a time."""
    times = defaultdict(set)
    for key, at in events:
        times[key].add(at)
    now = max(at for _, at in events)
    found = set()
    for key, ats in times.items():
        in_order = [*sorted(ats), None]
        found |= {(key, a, b) for a, b in zip(in_order, in_order[1:], strict=False) if (b or now) - a > limit}
    return found


def test_outages_match_and_streams_in_any_order_agree(spark, sf0001, tmp_dir):
    both = feed(spark, sf0001, "station_feed").union(feed(spark, sf0001, "weather_feed"))
    expected = gaps([tuple(r) for r in both.select("topic", "timestamp").collect()], timedelta(minutes=10))
    assert expected and {tuple(r) for r in plans.feed_outages(spark, sf0001).collect()} == expected
    settings = StreamSettings(
        checkpoint=f"{tmp_dir}/checkpoint", source="files", station_path=f"{tmp_dir}/topics/*", weather_path=f"{tmp_dir}/topics/*",
        output=f"{tmp_dir}/out", trigger={"availableNow": True},
    )
    for turn in (1, 0):
        both.where(F.col("offset") % 2 == turn).write.parquet(f"{tmp_dir}/topics/{turn}")
        run_to_end(start_feed_watch(spark, settings))
    found = silences(recorded_activity(spark, settings.output, "topic"), "topic", OUTAGE)
    assert {tuple(r) for r in found.collect()} == expected


def test_silent_stations_match(spark, sf0001):
    rows = feeds.decode_station_messages(spark, sf0001).where("stationcode is not null and duedate is not null")
    expected = gaps([tuple(r) for r in rows.select("stationcode", "duedate").collect()], timedelta(hours=2))
    assert expected and {tuple(r) for r in plans.station_silence_alerts(spark, sf0001).collect()} == expected


def test_a_silence_as_long_as_the_limit_is_none(spark):
    rows = spark.sql("select 'a' as k, timestamp '2024-01-01 00:00:00' + make_dt_interval(0, 0, m) as at from values (5), (15), (26), (26) as t(m)")
    found = silences(activity(rows, "k", "at", "10 minutes"), "k", "10 minutes").collect()
    assert [(r.since.minute, r.until.minute) for r in found] == [(15, 26)]
    assert silences(activity(rows.where("false"), "k", "at", "10 minutes"), "k", "10 minutes").count() == 0


def test_stations_in_every_range_of_days(spark, sf0001):
    rows = feeds.paris_stations(spark, sf0001).where("stationcode is not null and duedate is not null")
    by_day = defaultdict(set)
    for r in rows.select(F.to_date("duedate").alias("day"), "stationcode").collect():
        by_day[r.day].add(r.stationcode)
    found = {(r.first_day, r.last_day): r.stations for r in plans.distinct_stations_in_range(spark, sf0001).collect()}
    expected = {(a, b): len(set().union(*(s for d, s in by_day.items() if a <= d <= b))) for a in by_day for b in by_day if a <= b}
    assert found.keys() == expected.keys()
    assert all(abs(found[days] - n) <= 0.05 * n for days, n in expected.items())
