"""Areas of stations, from small made-up responses and messages."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from dockflow.operators.windows import in_commune, sums_by_panes
from dockflow.plans import city, feeds
from dockflow.schemas import RESPONSE_SCHEMA, TOPIC_SCHEMA


def test_areas_follow_the_newest_valid_coordinates(spark, tmp_dir):
    at = [datetime(2024, 3, 9, hour, tzinfo=timezone.utc) for hour in range(4)]

    def body(*records):
        return json.dumps({"records": [{"fields": {"stationcode": code, "coordonnees_geo": geo}} for code, geo in records]})

    landed = [
        {"response_id": 1, "fetched_at": at[0], "http_status": 200, "body": body(("a", [48.88, 2.3]), ("b", [48.889, 2.309]))},
        {"response_id": 2, "fetched_at": at[1], "http_status": 200, "body": body(("a", ["48.1", 2.3]), ("b", [91, 2.3]))},
        {"response_id": 3, "fetched_at": at[2], "http_status": 200, "body": body(("c", [-0.001, 0]), ("d", [1, 2, 3]))},
    ]
    readings = [("a", 3), ("a", 5), ("b", 2), ("c", 1), ("d", 7), ("e", 1), ("e", None)]
    messages = [
        {
            "topic": "station",
            "partition": 0,
            "offset": i,
            "timestamp": at[3],
            "timestamp_type": 0,
            "value": json.dumps(
                {"stationcode": code, "duedate": f"2024-03-09T01:{i:02d}:00Z", "numbikesavailable": bikes}
            ).encode(),
        }
        for i, (code, bikes) in enumerate(readings)
    ]
    for name, rows, schema in (("station_responses", landed, RESPONSE_SCHEMA), ("station_feed", messages, TOPIC_SCHEMA)):
        values = [tuple(row.get(field) for field in schema.names) for row in rows]
        spark.createDataFrame(values, schema).write.parquet(f"{tmp_dir}/{name}.parquet")
    found = city.station_area_availability(spark, str(tmp_dir)).collect()
    assert {(r.lat_cell, r.lon_cell, r.stations, r.readings, r.bikes) for r in found} == {
        (4888, 230, 2, 3, 6.0),
        (-1, 0, 1, 1, 1.0),
        (None, None, 2, 2, 8.0),
    }


def test_windows_from_panes_equal_windows_from_rows(spark, odd):
    rows = in_commune(feeds.decode_station_messages(spark, odd)).withColumn("date", F.date_format("duedate", "yyyy-MM-dd"))
    found = sums_by_panes(rows, "duedate", {"num_bikes_available": F.col("numbikesavailable")}, panes=2, keys=("date",))
    expected = feeds.bikes_by_window(spark, odd)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
