"""Streaming jobs over the landed tables deliver the batch results; sinks are idempotent."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from dockflow.plans import feeds, streams
from dockflow.schemas import RESPONSE_SCHEMA, STATION_TOPIC, TOPIC_SCHEMA, WEATHER_TOPIC
from dockflow.streaming.sinks import DocumentSink, JsonLinesSink, ParquetBatchSink, read_documents
from tests.helpers import rows_of_spark, same_multiset


def _same(a, b):
    ok, why = same_multiset(rows_of_spark(a), rows_of_spark(b))
    assert ok, why


@pytest.fixture(scope="module")
def data(request):
    return request.getfixturevalue("sf001")


def test_bike_jobs_deliver_the_batch_sums(spark, data):
    expected = feeds.bikes_by_window(spark, data)
    _same(streams.bikes_window_console(spark, data), expected)
    _same(streams.bikes_window_jsonl(spark, data).drop("batch_id"), expected)
    _same(streams.bikes_window_documents(spark, data).drop("batch_id"), expected)
    _same(streams.upsert_bike_documents(spark, data), expected)


def test_weather_jobs_deliver_the_batch_means(spark, data):
    _same(streams.weather_window_console(spark, data), feeds.weather_by_window(spark, data))
    _same(streams.stream_weather_complete(spark, data), feeds.weather_by_window(spark, data))
    labelled = feeds.weather_by_window_labelled(spark, data)
    _same(streams.weather_window_jsonl(spark, data).drop("batch_id"), labelled)
    _same(streams.weather_window_documents(spark, data).drop("batch_id"), labelled)


def test_join_job_emits_closed_windows_once(spark, data):
    got = streams.bikes_weather_join_console(spark, data)
    keyed = feeds.bikes_weather_by_window_keyed(spark, data)
    latest = feeds.decode_weather_messages(spark, data).agg(F.max("date").alias("m")).first()["m"]
    closed = keyed.filter(F.col("window_end") <= F.lit(latest) - F.expr("INTERVAL 5 MINUTES")).drop(
        "window_start", "window_end"
    )
    _same(got, closed)


def test_join_job_keeps_instants_instead_of_readings(spark, tmp_dir):
    import json
    from itertools import product

    from dockflow.schemas import STATION_TOPIC, TOPIC_SCHEMA, WEATHER_TOPIC
    from dockflow.sources.topics import read_topic
    from dockflow.streaming import jobs
    from dockflow.streaming.sinks import read_batches

    # Made-up readings: (minute, bikes, commune) and (minute, temperature); 80 and 60 of them share minute 7.
    stations = [(7, n % 5, "Paris") for n in range(80)] + [(7, 50, "Clichy"), (8, 3, "Paris"), (11, None, "Paris")]
    weather = [(7, n % 7) for n in range(60)] + [(9, 30), (11, 4), (11, None)]

    def arrive(number, topic, rows):
        values = [bytearray(json.dumps(r).encode()) for r in rows]
        messages = [(number * 1000 + i, 0, topic, None, v, None, 0) for i, v in enumerate(values)]
        spark.createDataFrame(messages, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{tmp_dir}/{topic}/{number}")

    settings = jobs.StreamSettings(
        checkpoint=f"{tmp_dir}/checkpoint",
        source="files",
        station_path=f"{tmp_dir}/{STATION_TOPIC}/*",
        weather_path=f"{tmp_dir}/{WEATHER_TOPIC}/*",
        starting_offsets="earliest",
        tee_path=f"{tmp_dir}/printed",
        trigger={"availableNow": True},
    )
    state = []
    for number in range(3):  # two arrivals with half of the readings each, then one that closes the windows
        s = [{"duedate": f"2024-03-20T10:{m:02}:00Z", "numbikesavailable": b, "nom_arrondissement_communes": c}
             for m, b, c in stations[number::2]] if number < 2 else []
        w = [{"date": f"2024-03-20T10:{m:02}:00Z", "temperature": t, "wind": 1} for m, t in weather[number::2]]
        arrive(number, STATION_TOPIC, s)
        arrive(number, WEATHER_TOPIC, w if number < 2 else [{"date": "2024-03-20T11:00:00Z"}])
        query = jobs.start_bikes_weather_join(spark, settings)
        streams.run_to_end(query)
        state += [o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"]]

    expected = []
    for start in (0, 5, 10):
        pairs = [(b, t) for (m, b, c), (n, t) in product(stations, weather)
                 if m == n and c == "Paris" and start <= m < start + 10]
        bikes, temperatures = ([v for v in side if v is not None] for side in zip(*pairs, strict=True))
        mean = sum(temperatures) / len(temperatures)
        expected.append(("2024-03-20", sum(bikes) if bikes else None, mean, 1.0))
    got = rows_of_spark(read_batches(spark, settings.tee_path).drop("_batch"))
    ok, why = same_multiset(got, expected)
    assert ok, why
    assert 0 < max(state) <= 5  # minutes 7, 8, 9 and 11, and the closing message
    assert read_topic(spark, STATION_TOPIC, "files", path=settings.station_path, streaming=False).count() == len(stations)


def test_landing_splits_objects_from_quarantine(spark, data):
    landed = streams.land_station_messages(spark, data)
    decoded = feeds.stations_with_flag(spark, data)
    expected = decoded.filter("is_object").drop("is_object")
    _same(landed, expected)


def test_jsonl_and_topic_roundtrips(spark, data):
    _same(streams.sink_jsonl_roundtrip(spark, data), feeds.bikes_by_window(spark, data))
    back = streams.topic_roundtrip(spark, data)
    decoded = feeds.decode_station_messages(spark, data).drop("partition", "offset")
    truncated = decoded.withColumn("duedate", F.date_trunc("millisecond", "duedate"))
    _same(back, truncated)


def test_sinks_skip_empty_batches_and_replays(spark, tmp_dir):
    empty = spark.range(0).select(F.lit("2024-01-01").alias("date"), F.col("id").alias("n"))
    rows = spark.createDataFrame([("2024-01-01", 1), ("2024-01-02", None)], "date string, n long")
    log = os.path.join(tmp_dir, "log")
    JsonLinesSink(log)(empty, 0)
    assert not os.path.exists(log)
    JsonLinesSink(log)(rows, 1)
    JsonLinesSink(log)(rows, 1)
    assert sorted(os.listdir(log)) == ["batch-000000000001"]
    assert spark.read.json(log + "/batch-*").count() == 2

    ParquetBatchSink(os.path.join(tmp_dir, "pq"))(empty, 0)
    assert not os.path.exists(os.path.join(tmp_dir, "pq"))

    coll = os.path.join(tmp_dir, "docs")
    sink = DocumentSink(coll, "q", ["date"], "insert")
    sink(empty, 0)
    assert not os.path.exists(coll)
    sink(rows, 5)
    sink(rows, 5)
    docs = read_documents(spark, coll, "date string, n long, batch_id long")
    assert sorted(rows_of_spark(docs), key=str) == [("2024-01-01", 1, 5), ("2024-01-02", None, 5)]

    up = os.path.join(tmp_dir, "upsert")
    usink = DocumentSink(up, "q", ["date"], "upsert")
    usink(rows, 1)
    usink(spark.createDataFrame([("2024-01-01", 7)], "date string, n long"), 2)
    docs = read_documents(spark, up, "date string, n long, batch_id long")
    assert sorted(rows_of_spark(docs), key=str) == [("2024-01-01", 7, 2), ("2024-01-02", None, 1)]


def test_documents_reach_a_database_without_empty_connections(spark, tmp_dir):
    def connect():
        import json
        import uuid

        class Collection:
            """Stands in for a database: each connection is a file of the documents it got."""

            def __init__(self):
                self.file = open(os.path.join(tmp_dir, uuid.uuid4().hex), "w")

            def insert_many(self, docs):
                self.file.writelines(json.dumps(doc) + "\n" for doc in docs)

            def close(self):
                self.file.close()

        return Collection()

    rows = spark.createDataFrame([("2024-01-01", 1), ("2024-01-02", None)], "date string, n long")
    sink = DocumentSink(connect, "q", ["date"])
    sink(rows.where("n > 5"), 0)
    assert not os.listdir(tmp_dir)
    sink(rows.repartition(8), 1)
    assert len(os.listdir(tmp_dir)) <= 2
    got = sorted(rows_of_spark(spark.read.schema("_id string, date string, n long").json(tmp_dir)), key=str)
    assert got == [("q|1|2024-01-01", "2024-01-01", 1), ("q|1|2024-01-02", "2024-01-02", None)]


def test_documents_where_the_shared_folder_is_a_uri(spark, sf0001, tmp_dir, monkeypatch):
    monkeypatch.setattr("dockflow.session.checkpoint_root", lambda _: f"file://{tmp_dir}")
    _same(streams.upsert_bike_documents(spark, sf0001), feeds.bikes_by_window(spark, sf0001))
    expected = feeds.weather_by_window_labelled(spark, sf0001)
    _same(streams.weather_window_documents(spark, sf0001).drop("batch_id"), expected)


def test_producer_publishes_arriving_responses(spark, tmp_dir):
    from dockflow.sources.topics import read_topic
    from dockflow.streaming import jobs

    # Made-up responses in the weather API's form.
    hours = ", ".join(f'"hour{i}": {{"date": "2024-3-20", "hour_data": "{i}:00", "temperature": {i}}}' for i in (1, 2))
    os.makedirs(f"{tmp_dir}/landed")
    for name, body in (("1_200", f'{{"hour_hour": {{{hours}}}}}'), ("2_503", "unavailable")):
        with open(f"{tmp_dir}/landed/{name}.json", "w") as file:
            file.write(body)
    settings = jobs.StreamSettings(
        checkpoint=f"{tmp_dir}/checkpoint",
        weather_path=f"{tmp_dir}/landed",
        output=f"{tmp_dir}/topic",
        trigger={"availableNow": True},
    )
    for _ in range(2):  # the second run finds nothing new
        streams.run_to_end(jobs.JOBS["publish_weather_responses"](spark, settings))
    sent = read_topic(spark, "meteo_data", "files", path=settings.output, streaming=False)
    texts = sorted(r.v for r in sent.select(F.col("value").cast("string").alias("v")).collect())
    assert len(texts) == 2 and all('"wind":null' in text for text in texts)


def test_job_command_line_runs_a_backfill(spark, data, tmp_dir):
    import subprocess
    import sys
    from pathlib import Path

    root = Path(__file__).resolve().parents[1]
    out = os.path.join(tmp_dir, "log")
    cmd = [
        sys.executable, "-m", "dockflow.streaming.jobs", "bikes_window_jsonl",
        "--source", "files", "--station-path", data, "--station-pattern", "station_feed.parquet",
        "--starting-offsets", "earliest", "--available-now",
        "--output", out, "--checkpoint", os.path.join(tmp_dir, "ck"),
    ]
    submit = "--master local[2] --conf spark.ui.enabled=false pyspark-shell"
    env = dict(os.environ, PYTHONPATH=str(root), PYSPARK_SUBMIT_ARGS=submit)
    subprocess.run(cmd, cwd=root, env=env, check=True, timeout=600, capture_output=True)
    log = streams.read_json_log(spark, out, streams.BIKES_LOG_SCHEMA)
    got = streams.latest_by_batch(streams._flat_bikes(log), ["window_start", "date"]).drop("batch_id")
    _same(got.select("window_start", "window_end", "date", "num_bikes_available"), feeds.bikes_by_window(spark, data))


def test_sums_from_the_landed_table_equal_the_topic_sums(spark, data):
    _same(streams.landed_bikes_by_window(spark, data), feeds.bikes_by_window(spark, data))


def test_streams_over_dirty_tables(spark, odd):
    _same(streams.bikes_window_jsonl(spark, odd).drop("batch_id"), feeds.bikes_by_window(spark, odd))
    _same(streams.stream_weather_complete(spark, odd), feeds.weather_by_window(spark, odd))


def test_weather_landing_keeps_the_objects(spark, data):
    from dockflow.plans.inputs import weather

    landed = streams.land_weather_messages(spark, data)
    decoded = weather(spark, data, keep=("partition", "offset", "timestamp"), with_flag=True)
    _same(landed, decoded.filter("is_object").drop("is_object"))


@pytest.fixture(scope="module")
def tables_of_files(spark, tmp_path_factory):
    """A data folder whose tables are folders of two files each; all messages and responses are made up for the test."""
    folder, at = tmp_path_factory.mktemp("tables"), dt.datetime(2024, 3, 9)
    bike = {"duedate": "2024-03-09T10:02:00+00:00", "nom_arrondissement_communes": "Paris"}
    bikes = [bike | {"stationcode": code, "numbikesavailable": n} for code, n in (("1", 5), ("2", 7))]
    hours = [
        {"date": f"2024-03-{day}T10:02:00+00:00", "hour_data": "11:00", "temperature": t, "wind": 20} for day, t in (("09", 8), ("10", 9))
    ]
    for name, topic, messages in (("station_feed", STATION_TOPIC, bikes), ("weather_feed", WEATHER_TOPIC, hours)):
        rows = [(i, 0, topic, None, json.dumps(message).encode(), at, 0) for i, message in enumerate(messages)]
        spark.createDataFrame(rows, TOPIC_SCHEMA).repartition(2, "offset").write.parquet(f"{folder}/{name}.parquet")
    stations = [{"records": [{"fields": fields | {"is_installed": "OUI"}}]} for fields in bikes]
    weather = [{"hour_hour": {"hour1": {"date": "2024-03-09", "hour_data": "11:00", "temperature": t, "wind": 20}}} for t in (8, 9)]
    for name, bodies in (("station_responses", stations), ("weather_responses", weather)):
        rows = [(i, at, 200, json.dumps(body)) for i, body in enumerate(bodies)]
        spark.createDataFrame(rows, RESPONSE_SCHEMA).repartition(2, "response_id").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("bikes_weather_join_console", ["total_bikes_available", "avg_temperature"], [(12, 8.0)] * 2),
        ("bikes_window_console", ["date", "num_bikes_available"], [("2024-03-09", 12)] * 2),
        ("land_station_messages", ["offset", "numbikesavailable"], [(0, 5), (1, 7)]),
        ("land_weather_messages", ["offset", "temperature"], [(0, 8), (1, 9)]),
        ("landed_bikes_by_window", ["date", "num_bikes_available"], [("2024-03-09", 12)] * 2),
        ("responses_to_hourly_report", ["readings", "avg_bikes", "avg_temperature"], [(2, 6.0, 8.5)]),
        ("stream_weather_complete", ["avg_temperature", "avg_wind"], [(8.0, 20.0)] * 2 + [(9.0, 20.0)] * 2),
        ("weather_window_console", ["avg_temperature", "avg_wind"], [(8.0, 20.0)] * 2 + [(9.0, 20.0)] * 2),
    ],
)
def test_a_table_may_be_a_folder_of_files(spark, tables_of_files, name, columns, expected):
    found = getattr(streams, name)(spark, tables_of_files).select(*columns).collect()
    assert sorted(map(tuple, found)) == expected
