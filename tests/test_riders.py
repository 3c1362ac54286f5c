"""Service time, nearest bikes, weather factors and the reading archive against plain Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, time, timedelta, timezone
from math import asin, cos, isclose, radians, sin, sqrt
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow.plans import city, riders
from dockflow.plans.analytics import station_empty_sessions
from dockflow.plans.inputs import feed, responses
from dockflow.plans.streams import run_to_end
from dockflow.streaming.archive import reading_archive, start_reading_archive
from dockflow.streaming.jobs import StreamSettings
from tests.pyref import STATION, decode_obj, loads, station_records, table

PARIS = ZoneInfo("Europe/Paris")


def message(row: dict):
    try:
        return loads(row["value"].decode()) if row["value"] is not None else None
    except UnicodeDecodeError:
        return None


def moment(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def first_messages(data_dir: str) -> tuple[dict, Counter]:
    """The raw object and fields of the first message of each (station, time), and how many there are."""
    found, copies = {}, Counter()
    for row in sorted(table(data_dir, "station_feed"), key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        raw = message(row)
        due, code, *rest = decode_obj(raw, STATION)
        if due is not None and code is not None:
            found.setdefault((code, moment(due)), (rest, raw))
            copies[code, moment(due)] += 1
    return found, copies


def readings_by_station(data_dir: str) -> dict:
    by_station = defaultdict(list)
    for (code, due), (fields, raw) in sorted(first_messages(data_dir)[0].items()):
        by_station[code].append((due, fields, raw))
    return by_station


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_service_time_matches(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = defaultdict(lambda: [0.0, 0.0, 0.0])
    for code, rows in readings_by_station(data_dir).items():
        state = [None] * 4
        for (due, fields, raw), (until, *_) in zip(rows, rows[1:], strict=False):
            switches = [raw.get(s) if isinstance(raw.get(s), str) else None for s in ("is_renting", "is_returning")]
            state = [old if new is None else new for old, new in zip(state, [*fields[:2], *switches], strict=True)]
            while due < until:
                day = due.astimezone(PARIS).date()
                end = min(until, datetime.combine(day + timedelta(1), time(), PARIS).astimezone(timezone.utc))
                seconds = (end - due).total_seconds()
                open_ = [(state[i] or 0) > 0 and state[i + 2] in (None, "OUI") for i in (0, 1)]
                for i, counts in enumerate([True, *open_]):
                    expected[code, day][i] += seconds * counts
                due = end
    found = {(r.stationcode, r.day): list(r)[2:] for r in riders.station_service_time(spark, data_dir).collect()}
    assert expected and found.keys() == expected.keys()
    assert all(np.allclose(found[k], expected[k], atol=1e-5) for k in expected)


def metres(a, b) -> int:
    (lat, lon), (lat2, lon2) = (map(radians, p) for p in (a, b))
    half = sin((lat2 - lat) / 2) ** 2 + cos(lat) * cos(lat2) * sin((lon2 - lon) / 2) ** 2
    return round(2 * 6_371_000 * asin(sqrt(half)))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_nearest_bikes_match(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    places = {r.stationcode: (r.latitude, r.longitude) for r in city.station_positions(spark, data_dir).collect()}
    readings = readings_by_station(data_dir)
    expected = {}
    for code, at, *_ in station_empty_sessions(spark, data_dir).collect():
        at = at.astimezone(timezone.utc)
        candidates = []
        for other, place in places.items():
            if other != code and code in places and metres(places[code], place) <= 1000:
                until = [f[0] for due, f, _ in readings.get(other, []) if due <= at and f[0] is not None]
                if until and until[-1] > 0:
                    candidates.append((metres(places[code], place), other, until[-1]))
        far, other, bikes = min(candidates, default=(None, None, None))
        expected[code, at] = (other, far, bikes)
    rows = riders.nearest_bike_when_empty(spark, data_dir).collect()
    found = {(r.stationcode, r.empty_from.astimezone(timezone.utc)): tuple(r)[2:] for r in rows}
    assert len(rows) == len(expected) and found == expected
    assert any(nearest for nearest, *_ in expected.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_weather_factors_match(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    newest = defaultdict(dict)
    for r in sorted(table(data_dir, "weather_responses"), key=lambda r: (r["fetched_at"], r["response_id"])):
        body = loads(r["body"])
        entries = body.get("hour_hour") if isinstance(body, dict) else None
        entries = entries if isinstance(entries, dict) else {}
        for entry in (entries.get(f"hour{i + 1}") for i in range(len(entries))):
            try:
                at = datetime.strptime(f"{entry['date']} {entry['hour_data']}", "%Y-%m-%d %H:%M").replace(tzinfo=PARIS)
            except (KeyError, TypeError, ValueError):
                continue
            hour = at.astimezone(timezone.utc).replace(minute=0)
            for field, kind in (("temperature", int), ("wind", int), ("humidity", int), ("text", str)):
                if isinstance(entry.get(field), kind):
                    newest[field][hour] = entry[field]
    usage = {r.hour_start.astimezone(timezone.utc): r.bikes_taken for r in city.hourly_city_usage(spark, data_dir).collect()}

    def deviations(values: dict) -> np.ndarray:
        alike = defaultdict(list)
        for hour, value in values.items():
            alike[hour.astimezone(PARIS).hour].append(value)
        return np.array([value - np.mean(alike[hour.astimezone(PARIS).hour]) for hour, value in values.items()])

    found = {r.factor: (r.hours, r.explained) for r in riders.usage_by_weather_factor(spark, data_dir).collect()}
    assert found.keys() == {"temperature", "wind", "humidity", "sky"}
    for factor, (hours, explained) in found.items():
        values = newest["text" if factor == "sky" else factor]
        shared = [hour for hour in usage if hour in values]
        assert hours == len(shared)
        taken = deviations({hour: usage[hour] for hour in shared})
        if factor == "sky":
            kinds = np.array([values[hour] for hour in shared])
            between = sum((kinds == k).sum() * taken[kinds == k].mean() ** 2 for k in set(kinds))
            expected = between / (taken**2).sum() if taken.any() else None
        else:
            numbers = deviations({hour: values[hour] for hour in shared})
            expected = np.corrcoef(taken, numbers)[0, 1] ** 2 if taken.any() and numbers.any() else None
        assert explained is None if expected is None else isclose(explained, expected, abs_tol=1e-9)


def test_archive_is_the_same_in_any_order_and_after_repeats(spark, odd, tmp_dir):
    messages, copies = first_messages(odd)
    fetched = {r["response_id"]: r["fetched_at"] for r in table(odd, "station_responses")}
    records = defaultdict(list)
    for response_id, pos, (due, code, *rest), _ in station_records(odd):
        if due is not None and code is not None:
            records[code, moment(due)].append(((fetched[response_id], response_id, pos), rest))
    expected = {
        key: (*(max(records[key])[1] if key in records else messages[key][0]), copies[key], len(records.get(key, [])))
        for key in {*messages, *records}
    }
    settings = StreamSettings(
        checkpoint=f"{tmp_dir}/checkpoint", source="files", station_path=f"{tmp_dir}/topic/*", output=f"{tmp_dir}/out", trigger={"availableNow": True}
    )
    topic, landed = feed(spark, odd, "station_feed"), responses(spark, odd, "station_responses")
    for run, turns in enumerate([[1], [0], [0, 1]]):  # the last run repeats everything
        topic.where((F.col("offset") % 2).isin(turns)).write.parquet(f"{tmp_dir}/topic/{run}")
        landed.where((F.col("response_id") % 2).isin(turns)).write.parquet(f"{tmp_dir}/responses/{run}")
        run_to_end(start_reading_archive(spark, settings, f"{tmp_dir}/responses/*"))
        if run:
            rows = reading_archive(spark, settings.output).collect()
            assert len(rows) == len(expected)
            assert {(r.stationcode, r.duedate.astimezone(timezone.utc)): tuple(r)[2:] for r in rows} == expected
