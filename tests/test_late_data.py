"""Output modes and late data on hand-made single-row arrivals.

Each arrival is one made-up station message in its own file, delivered one
per micro-batch, so the watermark moves between batches exactly as a live
feed would move it.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from dockflow.schemas import TOPIC_SCHEMA
from dockflow.streaming import jobs
from dockflow.streaming.sinks import ParquetBatchSink, read_batches


def _arrivals(spark, folder, times_values, topic="velib_data", key="duedate"):
    for i, (t, v) in enumerate(times_values):
        payload = {key: t, "stationcode": "1", "numbikesavailable": v, "nom_arrondissement_communes": "Paris"}
        row = [(i, 0, topic, None, bytearray(json.dumps(payload).encode()), None, 0)]
        df = spark.createDataFrame(row, TOPIC_SCHEMA).withColumn("timestamp", F.current_timestamp())
        path = f"{folder}/chunk-{i:04d}"
        df.coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_700_000_000 + i, 1_700_000_000 + i))


def _run(spark, tmp_dir, mode):
    topic = f"{tmp_dir}/topic"
    _arrivals(
        spark,
        topic,
        [
            ("2024-01-01T10:02:00Z", 1),
            ("2024-01-01T11:00:00Z", 2),
            ("2024-01-01T10:03:00Z", 4),
            ("2024-01-01T10:04:00Z", 8),
        ],
    )
    s = jobs.StreamSettings(
        checkpoint=f"{tmp_dir}/ck-{mode}",
        source="files",
        station_path=f"{topic}/chunk-*",
        starting_offsets="earliest",
        max_files_per_trigger=1,
        trigger={"availableNow": True},
    )
    result = jobs.bikes_window_result(spark, s)
    out = f"{tmp_dir}/out-{mode}"
    q = jobs.start_stream(result, ParquetBatchSink(out), mode, s.checkpoint, s.trigger)
    q.awaitTermination()
    rows = read_batches(spark, out).select(
        "_batch", F.date_format("window.start", "HH:mm").alias("w"), "num_bikes_available"
    )
    by_batch: dict = {}
    for r in rows.collect():
        by_batch.setdefault(r["_batch"], {})[r["w"]] = r["num_bikes_available"]
    return by_batch


def test_update_mode_drops_late_input_after_the_watermark_moves(spark, tmp_dir):
    got = _run(spark, tmp_dir, "update")
    assert got[0] == {"09:55": 1, "10:00": 1}
    assert got[1] == {"10:55": 2, "11:00": 2}
    assert got[2] == {"09:55": 5, "10:00": 5}
    assert 3 not in got


def test_complete_mode_keeps_every_row(spark, tmp_dir):
    got = _run(spark, tmp_dir, "complete")
    last = got[max(got)]
    assert last == {"09:55": 13, "10:00": 13, "10:55": 2, "11:00": 2}


def test_append_mode_emits_closed_windows_once(spark, tmp_dir):
    got = _run(spark, tmp_dir, "append")
    emitted = {}
    for rows in got.values():
        for w, v in rows.items():
            assert w not in emitted
            emitted[w] = v
    assert emitted == {"09:55": 5, "10:00": 5}


def test_update_mode_evicts_closed_windows_from_state(spark, tmp_dir):
    topic = f"{tmp_dir}/topic"
    _arrivals(
        spark,
        topic,
        [("2024-01-01T10:02:00Z", 1), ("2024-01-01T11:00:00Z", 2), ("2024-01-01T13:00:00Z", 4)],
    )
    s = jobs.StreamSettings(
        checkpoint=f"{tmp_dir}/ck-state",
        source="files",
        station_path=f"{topic}/chunk-*",
        starting_offsets="earliest",
        max_files_per_trigger=1,
        trigger={"availableNow": True},
    )
    result = jobs.bikes_window_result(spark, s)
    q = jobs.start_stream(result, ParquetBatchSink(f"{tmp_dir}/out-state"), "update", s.checkpoint, s.trigger)
    q.awaitTermination()
    state = [p["stateOperators"][0]["numRowsTotal"] for p in q.recentProgress]
    assert max(state) <= 4
    assert state[-1] == 2
