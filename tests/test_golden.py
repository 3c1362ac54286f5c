"""Golden cases on small hand-made feeds: decoding edge cases and the three windowed results.

All messages below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from dockflow.plans import feeds
from dockflow.schemas import TOPIC_SCHEMA
from tests.helpers import rows_of_spark, same_multiset


def _feed(spark, folder, name, payloads, topic):
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else bytearray((p if isinstance(p, str) else json.dumps(p)).encode())
        rows.append((i, 0, topic, None, value, dt.datetime(2024, 1, 1), 0))
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _station(t, bikes, commune="Paris", code="1"):
    return {"duedate": t, "stationcode": code, "numbikesavailable": bikes, "nom_arrondissement_communes": commune}


@pytest.fixture()
def golden(spark, tmp_dir):
    stations = [
        _station("2024-01-01T10:00:00Z", 5),
        _station("2024-01-01T10:00:00Z", 5),
        _station("2024-01-01T10:02:00Z", 7),
        _station("2024-01-01T10:05:00Z", 10),
        _station("2024-01-01T10:05:00Z", 20, "Créteil"),
        _station("2024-01-01T12:00:00Z", None),
        _station("2024-01-01T23:58:00Z", 3),
        _station("2024-01-02T00:01:00Z", 4),
        _station(None, 9),
        "{not json",
    ]
    weather = [
        {"date": "2024-01-01T10:00:00Z", "temperature": 8, "wind": 10},
        {"date": "2024-01-01T10:00:00Z", "temperature": 10, "wind": 20},
        {"date": "2024-01-01T10:05:00Z", "temperature": -3, "wind": None},
        {"date": "2024-01-01T10:05:00Z", "temperature": None, "wind": 30},
        {"date": "2024-1-2", "temperature": 4, "wind": 6},
    ]
    _feed(spark, tmp_dir, "station_feed", stations, "velib_data")
    _feed(spark, tmp_dir, "weather_feed", weather, "meteo_data")
    return tmp_dir


def _t(s):
    return dt.datetime.fromisoformat(s).isoformat()


def test_bike_sums(spark, golden):
    got = feeds.bikes_by_window(spark, golden).select(
        F.date_format("window_start", "MM-dd HH:mm"), "date", "num_bikes_available"
    )
    expected = [
        ("01-01 09:55", "2024-01-01", 17),
        ("01-01 10:00", "2024-01-01", 27),
        ("01-01 10:05", "2024-01-01", 10),
        ("01-01 11:55", "2024-01-01", None),
        ("01-01 12:00", "2024-01-01", None),
        ("01-01 23:50", "2024-01-01", 3),
        ("01-01 23:55", "2024-01-01", 3),
        ("01-01 23:55", "2024-01-02", 4),
        ("01-02 00:00", "2024-01-02", 4),
    ]
    ok, why = same_multiset(rows_of_spark(got), expected)
    assert ok, why


def test_weather_means(spark, golden):
    got = feeds.weather_by_window(spark, golden).select(
        F.date_format("window_start", "MM-dd HH:mm"), F.col("meteo_date").cast("string"), "avg_temperature", "avg_wind"
    )
    expected = [
        ("01-01 09:55", "2024-01-01", 9.0, 15.0),
        ("01-01 10:00", "2024-01-01", 5.0, 20.0),
        ("01-01 10:05", "2024-01-01", -3.0, 30.0),
        ("01-01 23:55", "2024-01-02", 4.0, 6.0),
        ("01-02 00:00", "2024-01-02", 4.0, 6.0),
    ]
    ok, why = same_multiset(rows_of_spark(got), expected)
    assert ok, why


def test_joined_window_totals(spark, golden):
    got = feeds.bikes_weather_by_window_keyed(spark, golden).select(
        F.date_format("window_start", "MM-dd HH:mm"), "date", "total_bikes_available", "avg_temperature", "avg_wind"
    )
    expected = [
        ("01-01 09:55", "2024-01-01", 20, 9.0, 15.0),
        ("01-01 10:00", "2024-01-01", 40, 6.6, 18.0),
        ("01-01 10:05", "2024-01-01", 20, -3.0, 30.0),
    ]
    ok, why = same_multiset(rows_of_spark(got), expected)
    assert ok, why
    unkeyed = feeds.bikes_weather_by_window(spark, golden)
    ok, why = same_multiset(rows_of_spark(unkeyed), [r[1:] for r in expected])
    assert ok, why
    pairs = feeds.join_exact_time(spark, golden)
    assert pairs.count() == 2 * 2 + 1 * 2


DECODE_CASES = [
    ('{"duedate": "2024-01-01T10:02:00+01:00"}', "2024-01-01T09:02:00", None, None),
    ('{"duedate": "2024-3-9"}', "2024-03-09T00:00:00", None, None),
    ('{"duedate": "2024-03-09"}', "2024-03-09T00:00:00", None, None),
    ('{"duedate": 1704067200}', "2024-01-01T00:00:00", None, None),
    ('{"duedate": "2024-03-09T10:00:00.1234567Z"}', "2024-03-09T10:00:00.123456", None, None),
    ('{"duedate": "x", "capacity": 7}', None, 7, None),
    ('{"duedate": "1704067200"}', None, None, None),
    ('{"duedate": "20/03/2024 10:02:11"}', None, None, None),
    ('{"duedate": "2024-03-20T10:02:11"}', None, None, None),
    ('{"duedate": "2024-02-30T25:00:00+01:00"}', None, None, None),
    ('{"capacity": "7"}', None, None, None),
    ('{"capacity": 7.5}', None, None, None),
    ('{"capacity": 3000000000}', None, None, None),
    ('{"capacity": -1}', None, -1, None),
    ('{"stationcode": 12}', None, None, "12"),
    ('{"StationCode": "9", "stationcode": "10"}', None, None, "10"),
    ("{bad", None, None, None),
    ('[{"capacity": 1}]', None, None, None),
    ('{"capacity": 1, "duedate": "2024-03-', None, None, None),
    ("", None, None, None),
    (None, None, None, None),
    ("null", None, None, None),
]


def test_decode_cases(spark, tmp_dir):
    _feed(spark, tmp_dir, "station_feed", [c[0] for c in DECODE_CASES], "velib_data")
    got = feeds.stations_with_flag(spark, tmp_dir).orderBy("offset").select(
        "duedate", "capacity", "stationcode", "is_object"
    )
    rows = rows_of_spark(got)
    for (text, due, cap, code), (g_due, g_cap, g_code, g_obj) in zip(DECODE_CASES, rows):
        assert (g_due, g_cap, g_code) == (due, cap, code), text
        assert g_obj == (text is not None and text.startswith("{") and text.count("{") == text.count("}")), text


def test_quarantine_table_holds_raw_invalid_messages(spark, golden, tmp_dir):
    from dockflow.plans import analytics

    out = f"{tmp_dir}/quarantine"
    analytics.write_quarantine(spark, golden, out)
    rows = {r["offset"]: r for r in spark.read.parquet(out).collect()}
    assert rows[9]["reason"] == "not_object" and bytes(rows[9]["value"]) == b"{not json"
    assert rows[8]["reason"] == "no_time"


def test_hot_instants_are_split_without_changing_the_pairs(spark, tmp_dir):
    from dockflow.operators.joins import join_on_time
    from dockflow.plans.inputs import stations, weather

    hot_time = "2024-01-01T00:00:00Z"
    st_rows = [_station(hot_time, i, code=str(i)) for i in range(30)] + [_station("2024-01-01T10:00:00Z", 1)]
    we_rows = [{"date": "2024-1-1", "temperature": t, "wind": 1} for t in range(7)] + [
        {"date": "2024-01-01T10:00:00Z", "temperature": 3, "wind": 2}
    ]
    _feed(spark, tmp_dir, "station_feed", st_rows, "velib_data")
    _feed(spark, tmp_dir, "weather_feed", we_rows, "meteo_data")
    s, w = stations(spark, tmp_dir), weather(spark, tmp_dir)
    plain = join_on_time(s, w)
    split = join_on_time(s, w, rows_per_split=4)
    assert split.count() == 30 * 7 + 1
    ok, why = same_multiset(rows_of_spark(split), rows_of_spark(plain))
    assert ok, why
    assert "xxhash64" in split._jdf.queryExecution().executedPlan().toString()


def test_only_whole_json_objects_decode(spark):
    from pyspark.sql import types as T

    from dockflow.functions.json import is_json_object, parse_json_text

    schema = T.StructType([T.StructField("capacity", T.IntegerType()), T.StructField("duedate", T.TimestampType())])
    objects = {
        '{"capacity": 7}': 7,
        ' {"capacity": "x", "duedate": 1} ': None,
        '{"capacity": 7, "duedate": "2024-3-9T10:00:00Z"}': 7,
    }
    others = ["{'capacity': 7}", '{"capacity": 7} xyz', '{"capacity": 7}{"capacity": 8}', "[1]", "7", "", None]
    rows = spark.createDataFrame([(t,) for t in [*objects, *others]], "text string")
    parsed = parse_json_text(F.col("text"), schema)
    found = rows.select("text", is_json_object(parsed).alias("ok"), parsed["capacity"].alias("n"), parsed["duedate"].alias("t"))
    result = {r.text: (r.ok, r.n, r.t) for r in found.collect()}
    assert {text: result[text][:2] for text in objects} == {text: (True, n) for text, n in objects.items()}
    assert result['{"capacity": 7, "duedate": "2024-3-9T10:00:00Z"}'][2] is None
    assert all(result[text] == (False, None, None) for text in others)


def test_instants_frequent_in_the_weather_only_are_split(spark):
    import datetime as dt

    from dockflow.operators.joins import join_on_time

    noon = dt.datetime(2024, 1, 1, 12)
    s = spark.createDataFrame([(0, 1, noon, 5, "Paris")], "partition int, offset long, duedate timestamp, numbikesavailable int, nom_arrondissement_communes string")
    w = spark.createDataFrame([(0, i, noon, i, 1) for i in range(50)], "partition int, offset long, date timestamp, temperature int, wind int")
    found = join_on_time(s, w, rows_per_split=4).collect()
    assert sorted(r.weather_offset for r in found) == list(range(50))


def test_only_whole_json_objects_in_valid_text_decode_and_numbers_are_exact_epochs(spark):
    """Made-up payloads: broken ends, invalid bytes, and event times given as numbers."""
    from dockflow.operators.ingest import decode_station

    payloads = {
        b'{"capacity":7}} junk': None,
        b'{"capacity":7},"x":1': None,
        b'{"capacity":7},{"x":1}': None,
        b'{"capacity":7}]': None,
        b'{"capacity":7}\xff': None,
        b'[{"capacity":7}]': None,
        b'{"capacity":7': None,
        b' {"capacity":7}\n': (None, 7),
        b'{"capacity":7,"duedate":1704067200.5}': ("2024-01-01 00:00:00.5", 7),
        b'{"capacity":7,"duedate":1704067200}': ("2024-01-01 00:00:00", 7),
        b'{"capacity":7,"duedate":99999999999999999}': (None, 7),
        b'{"capacity":7,"duedate":"1704067200"}': (None, 7),
        b'{"capacity":"7","duedate":"2024-01-01T01:00:00+01:00"}': ("2024-01-01 00:00:00", None),
    }
    feed = spark.createDataFrame(list(enumerate(payloads)), "offset long, value binary")
    found = decode_station(feed, keep=("offset",), with_flag=True).selectExpr("offset", "is_object", "string(duedate) t", "capacity")
    got = [(r.t, r.capacity) if r.is_object else None for r in found.orderBy("offset").collect()]
    assert got == list(payloads.values())
