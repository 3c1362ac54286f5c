"""As-of joins, rebalancing and restated figures against plain Python versions; arrivals in any order and restarts."""

from __future__ import annotations

import json
import math
import random
from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from dockflow.operators.sequences import as_of_join
from dockflow.plans import analytics, city, streams
from dockflow.plans.inputs import responses
from dockflow.plans.responses import publish_station_records, publish_weather_hours
from dockflow.schemas import TOPIC_SCHEMA
from dockflow.streaming import restate
from dockflow.streaming.jobs import StreamSettings
from tests import pyref
from tests.helpers import rows_of_spark, same_multiset

START = datetime(2024, 3, 9, tzinfo=timezone.utc)


def test_each_row_gets_the_newest_earlier_record_or_else_the_next(spark):
    r = random.Random(1)
    times = [START + timedelta(hours=6 * i) for i in range(40)]
    rows = [(r.choice(["hot", "hot", "a", "b", "none", None]), r.choice([*times, None]), i) for i in range(300)]
    records = [(r.choice(["hot", "a", "b"]), r.choice(times[8:]), r.randrange(3), f"n{i}") for i in range(60)]
    found = as_of_join(
        spark.createDataFrame(rows, "key string, at timestamp, row int"),
        spark.createDataFrame(records, "key string, at timestamp, tie int, name string").dropDuplicates(["key", "at", "tie"]),
        "key",
        "at",
        ["tie"],
        F.date_trunc("day", "at"),
    ).select("row", "record.name")
    by_key = defaultdict(dict)
    kept = spark.createDataFrame(records, "key string, at timestamp, tie int, name string").dropDuplicates(["key", "at", "tie"])
    for x in kept.collect():
        by_key[x.key][x.at.replace(tzinfo=timezone.utc), x.tie] = x.name

    def expected(key, at):
        known = by_key.get(key, {})
        if at is None or not known:
            return None
        earlier = [k for k in known if k[0] <= at]
        first = min((k[0] for k in known), default=None)
        return known[max(earlier) if earlier else max(k for k in known if k[0] == first)]

    got = {x.row: x.name for x in found.collect()}
    assert len(got) == len(rows)
    assert got == {i: expected(key, at) for key, at, i in rows}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dashboard_table_has_every_reading_with_its_station_and_weather(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fetched = {r["response_id"]: r["fetched_at"] for r in pyref.table(data_dir, "station_responses")}
    known = defaultdict(list)
    for response_id, pos, (due, code, *_), fields in pyref.station_records(data_dir):
        if due and code is not None and isinstance(fields.get("name"), str):
            place = fields.get("coordonnees_geo")
            good = isinstance(place, list) and len(place) == 2 and all(type(x) in (int, float) for x in place)
            known[code].append(((due, fetched[response_id], response_id, pos), fields["name"], *(place if good else (None, None))))
    hourly = analytics.weather_hourly_series(spark, data_dir).select("hour_start", "avg_temperature", "avg_wind")
    weather = {h: (t, w) for h, t, w in rows_of_spark(hourly)}
    expected = []
    readings = analytics.dedup_station_polls(spark, data_dir).select(
        "stationcode", "duedate", "nom_arrondissement_communes", "numbikesavailable", "numdocksavailable", "capacity"
    )
    for code, due, commune, *counts in rows_of_spark(readings):
        records = known.get(code, [])
        earlier = [x for x in records if x[0][0] <= due]
        first = min((x[0][0] for x in records), default=None)
        _, name, lat, lon = max(earlier or [x for x in records if x[0][0] == first], default=(None,) * 4)
        expected.append((code, due, name, commune, lat, lon, *counts, *weather.get(due[:13] + ":00:00", (None, None))))
    ok, why = same_multiset(rows_of_spark(city.readings_with_station_and_weather(spark, data_dir)), expected)
    assert ok, why


def test_bikes_are_moved_as_if_pairs_were_served_one_by_one(spark, sf001):
    place = {r.stationcode: (r.latitude, r.longitude) for r in city.station_positions(spark, sf001).collect()}
    state = analytics.station_current_state(spark, sf001).where("capacity > 0 and numbikesavailable >= 0").collect()
    over = {r.stationcode: r.numbikesavailable - r.capacity // 2 for r in state if r.stationcode in place}

    def metres(a: str, b: str) -> int:
        (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, place[x]) for x in (a, b))
        half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        return round(2 * 6_371_000 * math.asin(math.sqrt(half)))

    pairs = sorted((metres(a, b), a, b) for a in over if over[a] > 0 for b in over if over[b] < 0)
    expected = []
    for far, a, b in pairs:
        bikes = min(over[a], -over[b])
        if far <= 1000 and bikes > 0:
            expected.append((a, b, far, bikes))
            over[a] -= bikes
            over[b] += bikes
    assert sorted(map(tuple, city.rebalancing_plan(spark, sf001).collect())) == sorted(expected)


def made_up_messages() -> list[dict]:
    """Made-up station messages: repeats, late ones, another commune, and counts that are missing."""
    r = random.Random(4)
    found = []
    for i in range(240):
        due = START + timedelta(minutes=r.randrange(0, 4 * 1440, 30))
        came = due + timedelta(minutes=r.choice([1, 2, 30, 60 * 24, 60 * 50]))
        body = {
            "duedate": due.isoformat(),
            "stationcode": r.choice("abc"),
            "numbikesavailable": r.choice([1, 5, 9, None]),
            "nom_arrondissement_communes": r.choice(["Paris", "Paris", "Paris", "Vanves"]),
        }
        found.append({"topic": "velib_data", "partition": 0, "offset": i, "timestamp": came, "timestamp_type": 0, "value": json.dumps(body).encode(), "body": body, "due": due})
    return found


@pytest.mark.parametrize("order", ["as sent", "reversed", "at once"])
def test_daily_figures_are_the_same_for_any_order_of_arrival(spark, tmp_dir, order):
    messages = made_up_messages()
    first = {}
    for m in sorted(messages, key=lambda m: (m["timestamp"], m["offset"])):
        first.setdefault((m["body"]["stationcode"], m["due"]), m)
    days = defaultdict(list)
    for m in first.values():
        if m["body"]["nom_arrondissement_communes"] == "Paris":
            closing = m["due"].replace(hour=0, minute=10) + timedelta(days=1)
            days[m["due"].date()].append((m["timestamp"] >= closing, m["body"]["numbikesavailable"]))

    def mean(values):
        values = [v for v in values if v is not None]
        return sum(values) / len(values) if values else None

    expected = [
        (day.isoformat(), len(rows), sum(late for late, _ in rows), mean(b for late, b in rows if not late), mean(b for _, b in rows))
        for day, rows in days.items()
    ]
    parts = [messages] if order == "at once" else [messages[i : i + 60] for i in range(0, 240, 60)]
    settings = StreamSettings(
        checkpoint=f"{tmp_dir}/checkpoint", source="files", station_path=f"{tmp_dir}/topic/*", output=f"{tmp_dir}/out", trigger={"availableNow": True}
    )
    for number, part in enumerate(reversed(parts) if order == "reversed" else parts):
        rows = [tuple(m.get(name) for name in TOPIC_SCHEMA.names) for m in part]
        spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{tmp_dir}/topic/{number}")
        streams.run_to_end(restate.start_daily_availability(spark, settings))
    ok, why = same_multiset(rows_of_spark(restate.restated_figures(spark, settings.output, restate.DAILY_FIGURES)), expected)
    assert ok, why


def test_only_the_days_that_a_batch_touches_are_restated_and_a_replay_changes_nothing(spark, tmp_dir):
    sink = restate.RestatingSink(tmp_dir, lambda rows: rows.groupBy("day").agg(F.sum("n").alias("n")))
    batches = [spark.createDataFrame(rows, "d string, n int").select(F.to_date("d").alias("day"), "n") for rows in (
        [("2024-01-01", 1), ("2024-01-02", 2), (None, 9)], [("2024-01-02", 5)], [(None, 1)], [("2024-01-01", 7)]
    )]
    for number in (0, 1, 2, 3, 1, 0):
        sink(batches[number], number)
    figures = restate.restated_figures(spark, tmp_dir, "day date, n long")
    assert sorted((str(r.day), r.n) for r in figures.collect()) == [("2024-01-01", 8), ("2024-01-02", 7)]
    written = spark.read.parquet(f"{tmp_dir}/figures").select("batch", "day").collect()
    assert sorted((r.batch, str(r.day)) for r in written) == [(0, "2024-01-01"), (0, "2024-01-02"), (1, "2024-01-02"), (3, "2024-01-01")]
    assert restate.restated_figures(spark, f"{tmp_dir}/none", "day date, n long").count() == 0


def expected_report(spark, data_dir: str) -> list[tuple]:
    """The hourly report from the published rows, worked out in plain Python."""
    fetched = {r["response_id"]: r["fetched_at"] for r in pyref.table(data_dir, "station_responses")}
    first = {}
    for r in publish_station_records(spark, data_dir).collect():
        if r.stationcode is not None and r.duedate is not None:
            key = (r.stationcode, r.duedate)
            first[key] = min(first.get(key, (fetched[r.response_id], r.response_id, r.pos, r)), (fetched[r.response_id], r.response_id, r.pos, r), key=lambda x: x[:3])
    hours, weather = defaultdict(list), defaultdict(list)
    for *_, r in first.values():
        hours[r.duedate.replace(minute=0, second=0, microsecond=0)].append(r.numbikesavailable)
    texts = {
        (r["response_id"], i - 1): (body["hour_hour"][f"hour{i}"] or {})
        for r in pyref.table(data_dir, "weather_responses")
        if isinstance(body := pyref.loads(r["body"]), dict) and isinstance(body.get("hour_hour"), dict)
        for i in range(1, len(body["hour_hour"]) + 1)
        if f"hour{i}" in body["hour_hour"]
    }
    published = publish_weather_hours(spark, data_dir).collect()
    named = [(r, texts[r.response_id, r.pos].get("date"), texts[r.response_id, r.pos].get("hour_data")) for r in published]
    days = spark.createDataFrame([(i, d, h) for i, (_, d, h) in enumerate(named)], "i int, d string, h string")
    for x in days.select("i", restate.forecast_time(F.col("d"), F.col("h")).alias("at")).where("at is not null").collect():
        weather[x["at"].replace(minute=0, second=0, microsecond=0)].append(named[x["i"]][0])

    def mean(values):
        values = [v for v in values if v is not None]
        return sum(values) / len(values) if values else None

    return [
        (h.isoformat(), len(bikes), mean(bikes), mean(r.temperature for r in weather[h]), mean(r.wind for r in weather[h]))
        for h, bikes in hours.items()
    ]


def test_report_of_responses_is_the_same_in_one_and_in_many_arrivals_with_replays(spark, tmp_dir, sf001):
    expected = expected_report(spark, sf001)
    ok, why = same_multiset(rows_of_spark(streams.responses_to_hourly_report(spark, sf001)), expected)
    assert ok, why

    base = StreamSettings(
        checkpoint="", source="files", station_path=f"{tmp_dir}/station/*", weather_path=f"{tmp_dir}/weather/*", trigger={"availableNow": True}
    )
    report = replace(
        base, checkpoint=f"{tmp_dir}/r", station_path=f"{tmp_dir}/station_topic", weather_path=f"{tmp_dir}/weather_topic", output=f"{tmp_dir}/out"
    )
    for turn in (2, 0, 1):
        for kind in ("station", "weather"):
            landed = responses(spark, sf001, f"{kind}_responses").where(F.col("response_id") % 3 == turn)
            landed.write.parquet(f"{tmp_dir}/{kind}/{turn}")
            # The second turn starts from a lost checkpoint, so that all messages so far are published again.
            producer = replace(base, checkpoint=f"{tmp_dir}/{kind}-{turn == 0}", output=f"{tmp_dir}/{kind}_topic")
            streams.run_to_end(restate.start_publishing_with_origin(spark, producer, kind))
        streams.run_to_end(restate.start_hourly_report(spark, report))
    found = restate.restated_figures(spark, report.output, restate.HOURLY_FIGURES).drop("day")
    ok, why = same_multiset(rows_of_spark(found), expected)
    assert ok, why


def test_readings_without_weather_and_those_with_it_are_all_paris_readings(spark, tmp_dir, sf001):
    paris = analytics.dedup_station_polls(spark, sf001).where("nom_arrondissement_communes = 'Paris'")
    readings = rows_of_spark(paris.select("stationcode", "duedate", "numbikesavailable"))
    times = rows_of_spark(analytics.weather_event_time(spark, sf001).where("event_time is not null").select("event_time"))
    covered, newest = {at[:13] for (at,) in times}, max(due for _, due, _ in readings)
    expected = [r for r in readings if r[1][:13] not in covered and r[1][:13] < newest[:13]]
    assert expected and len(expected) < len(readings)
    ok, why = same_multiset(rows_of_spark(streams.readings_without_weather(spark, sf001)), expected)
    assert ok, why

    settings = StreamSettings(
        checkpoint=f"{tmp_dir}/checkpoint", source="files", station_path=f"{tmp_dir}/s/*", weather_path=f"{tmp_dir}/w/*",
        output=f"{tmp_dir}/out", trigger={"availableNow": True},
    )
    for turn in (1, 0):
        for kind, name in (("s", "station_feed"), ("w", "weather_feed")):
            spark.read.parquet(f"{sf001}/{name}.parquet").where(F.col("offset") % 2 == turn).write.parquet(f"{tmp_dir}/{kind}/{turn}")
        streams.run_to_end(restate.start_uncovered_readings(spark, settings))
    ok, why = same_multiset(rows_of_spark(restate.readings_not_covered(spark, settings.output)), expected)
    assert ok, why
