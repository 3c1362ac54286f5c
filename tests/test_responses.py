"""Response plans against the brute-force Python reading of the same tables."""

from __future__ import annotations

from collections import Counter

import pytest

from dockflow.plans import responses as R
from tests import pyref
from tests.helpers import rows_of_spark, same_multiset

FOLDERS = ["sf001", "odd"]


def _newest_first(rows):
    # rows: (pos, decoded) -> rank order: duedate desc, NULL last, then pos
    return sorted(rows, key=lambda r: (r[1][0] is None, "" if r[1][0] is None else _neg(r[1][0]), r[0]))


def _neg(iso):
    return tuple(-ord(c) for c in iso)


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_station_records(spark, request, folder):
    d = request.getfixturevalue(folder)
    expected = [(rid, pos, *dec) for rid, pos, dec, _ in pyref.station_records(d)]
    ok, why = same_multiset(rows_of_spark(R.flatten_station_records(spark, d)), expected)
    assert ok, why


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_weather_hours(spark, request, folder):
    d = request.getfixturevalue(folder)
    expected = [(rid, pos, *dec) for rid, pos, dec in pyref.weather_hours(d)]
    ok, why = same_multiset(rows_of_spark(R.flatten_weather_hours(spark, d)), expected)
    assert ok, why


@pytest.mark.parametrize("folder", FOLDERS)
def test_pick_weather_hour(spark, request, folder):
    d = request.getfixturevalue(folder)
    expected = [(rid, *dec) for rid, pos, dec in pyref.weather_hours(d) if pos == 10]
    ok, why = same_multiset(rows_of_spark(R.pick_weather_hour(spark, d)), expected)
    assert ok, why


@pytest.mark.parametrize("folder", FOLDERS)
def test_pick_station_record(spark, request, folder):
    d = request.getfixturevalue(folder)
    expected = [(rid, *dec) for rid, pos, dec, _ in pyref.station_records(d) if pos == 10]
    ok, why = same_multiset(rows_of_spark(R.pick_station_record(spark, d)), expected)
    assert ok, why


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_records_and_publish(spark, request, folder):
    d = request.getfixturevalue(folder)
    by_resp: dict = {}
    kept: dict = {}
    for rid, pos, dec, raw in pyref.station_records(d, pyref.STATION + ["is_installed"]):
        by_resp.setdefault(rid, []).append((pos, dec))
        if dec[5] == "Paris" and dec[6] == "OUI":
            kept.setdefault(rid, []).append((pos, dec))
    top = []
    for rid, rows in by_resp.items():
        for rank, (pos, dec) in enumerate(_newest_first(rows)[:500]):
            top.append((rid, rank, pos, dec[0], dec[1]))
    ok, why = same_multiset(rows_of_spark(R.top_records_per_response(spark, d)), top)
    assert ok, why
    published, picked = [], []
    for rid, rows in kept.items():
        for rank, (pos, dec) in enumerate(_newest_first(rows)[:500]):
            published.append((rid, rank, *dec[:6]))
            if rank == 10:
                picked.append((rid, *dec[:6]))
    ok, why = same_multiset(rows_of_spark(R.publish_station_records(spark, d)), published)
    assert ok, why
    ok, why = same_multiset(rows_of_spark(R.publish_station_pick(spark, d)), picked)
    assert ok, why


@pytest.mark.parametrize("folder", FOLDERS)
def test_refine_installed(spark, request, folder):
    d = request.getfixturevalue(folder)
    fields = ["stationcode", "name", "is_installed", "is_renting", "is_returning", "nom_arrondissement_communes"]
    expected = [
        (rid, pos, *dec)
        for rid, pos, dec, _ in pyref.station_records(d, fields)
        if dec[5] == "Paris" and dec[2] == "OUI"
    ]
    ok, why = same_multiset(rows_of_spark(R.refine_installed(spark, d)), expected)
    assert ok, why


@pytest.mark.parametrize("folder", FOLDERS)
def test_station_facets(spark, request, folder):
    d = request.getfixturevalue(folder)
    counts: Counter = Counter()
    for _, _, _, raw in pyref.station_records(d):
        for facet in R.FACETS:
            v = raw.get(facet) if isinstance(raw, dict) else None
            counts[(facet, pyref.dec_str(v))] += 1
    expected = [(f, v, n) for (f, v), n in counts.items()]
    ok, why = same_multiset(rows_of_spark(R.station_facets(spark, d)), expected)
    assert ok, why


@pytest.mark.parametrize("folder", FOLDERS)
def test_nonempty_quality_and_gaps(spark, request, folder):
    d = request.getfixturevalue(folder)
    nonempty, quality, gaps = [], [], []
    for source, name, container, keys in [
        ("station", "station_responses", "records", pyref.STATION),
        ("weather", "weather_responses", "hour_hour", pyref.WEATHER),
    ]:
        for r in pyref.table(d, name):
            body = pyref.loads(r["body"])
            is_obj = isinstance(body, dict)
            c = body.get(container) if is_obj else None
            kind_ok = isinstance(c, list) if source == "station" else isinstance(c, dict)
            entries = len(c) if kind_ok and c else None
            incomplete = None
            if entries:
                items = c if source == "station" else list(c.values())
                if source == "station":
                    items = [i.get("fields") if isinstance(i, dict) else None for i in items]
                incomplete = sum(1 for i in items if not (isinstance(i, dict) and all(k in i for k in keys)))
                nonempty.append((source, r["response_id"], entries))
                if source == "weather":
                    missing = [i for i in range(1, entries + 1) if f"hour{i}" not in c]
                    if missing:
                        gaps.append((r["response_id"], entries, tuple(missing)))
            quality.append((source, r["response_id"], r["http_status"], is_obj, entries, incomplete))
    for got, expected in [
        (R.nonempty_responses(spark, d), nonempty),
        (R.response_quality_report(spark, d), quality),
        (R.weather_hour_gaps(spark, d), gaps),
    ]:
        ok, why = same_multiset(rows_of_spark(got), expected)
        assert ok, why


def test_published_messages_read_back(spark, sf001, tmp_dir):
    from pyspark.sql import functions as F

    from dockflow.operators.ingest import decode_station, decode_weather
    from dockflow.plans.inputs import responses
    from dockflow.schemas import STATION_FIELDS, WEATHER_FIELDS
    from dockflow.sources.topics import read_topic

    landed = responses(spark, sf001, R.STATION)
    R.publish(R.station_messages(landed), "velib_data", STATION_FIELDS, "files", path=f"{tmp_dir}/st")
    back = decode_station(read_topic(spark, "velib_data", "files", path=f"{tmp_dir}/st", streaming=False), keep=())
    expected = R.publish_station_records(spark, sf001).drop("response_id", "pos")
    ok, why = same_multiset(rows_of_spark(back), rows_of_spark(expected))
    assert ok, why
    landed = responses(spark, sf001, R.WEATHER)
    R.publish(R.weather_messages(landed, 10), "meteo_data", WEATHER_FIELDS, "files", path=f"{tmp_dir}/we")
    back = decode_weather(read_topic(spark, "meteo_data", "files", path=f"{tmp_dir}/we", streaming=False), keep=())
    expected = R.pick_weather_hour(spark, sf001).drop("response_id")
    ok, why = same_multiset(rows_of_spark(back), rows_of_spark(expected))
    assert ok, why
    raw = read_topic(spark, "velib_data", "files", path=f"{tmp_dir}/st", streaming=False)
    assert raw.filter(F.col("key").isNotNull()).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_directory_history_against_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    fetched = {r["response_id"]: r["fetched_at"] for r in pyref.table(d, "station_responses")}
    fields = ["stationcode", "duedate", "name", "capacity", "nom_arrondissement_communes"]
    per_station: dict = {}
    for rid, pos, dec, _ in pyref.station_records(d, fields):
        code, due = dec[0], dec[1]
        if code is None or due is None:
            continue
        key = (due, fetched[rid].replace(tzinfo=None).isoformat(), rid, pos)
        per_station.setdefault(code, []).append((key, dec[2:]))
    expected = []
    for code, recs in per_station.items():
        recs.sort(key=lambda r: r[0])
        starts = [r for i, r in enumerate(recs) if i == 0 or r[1] != recs[i - 1][1]]
        for i, (key, attrs) in enumerate(starts):
            valid_to = starts[i + 1][0][0] if i + 1 < len(starts) else None
            expected.append((code, key[0], valid_to, *attrs))
    ok, why = same_multiset(rows_of_spark(R.station_directory_history(spark, d)), expected)
    assert ok, why
