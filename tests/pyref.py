"""A plain-Python statement of the decoding rules, used as a brute-force check.

It reads the landed tables with pyarrow and applies the rules one value at a
time with the json module, independently of the Spark code.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})")
DAY = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})")
STATION = ["duedate", "stationcode", "numbikesavailable", "numdocksavailable", "capacity", "nom_arrondissement_communes"]
WEATHER = ["date", "hour_data", "temperature", "wind"]
KINDS = {
    "duedate": "time", "date": "time",
    "stationcode": "str", "nom_arrondissement_communes": "str", "hour_data": "str",
    "name": "str", "is_installed": "str", "is_renting": "str", "is_returning": "str",
    "numbikesavailable": "int", "numdocksavailable": "int", "capacity": "int",
    "temperature": "int", "wind": "int", "mechanical": "int", "ebike": "int",
}


def dec_time(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=v)).isoformat()
    if not isinstance(v, str):
        return None
    m = DAY.fullmatch(v)
    if m:
        try:
            return dt.datetime(int(m[1]), int(m[2]), int(m[3])).isoformat()
        except ValueError:
            return None
    m = ISO.fullmatch(v)
    if m:
        try:
            frac = (m[7] or "").ljust(6, "0")[:6]
            t = dt.datetime(int(m[1]), int(m[2]), int(m[3]), int(m[4]), int(m[5]), int(m[6]), int(frac or 0))
        except ValueError:
            return None
        if m[8] != "Z":
            sign = 1 if m[8][0] == "+" else -1
            t -= sign * dt.timedelta(hours=int(m[8][1:3]), minutes=int(m[8][4:6]))
        return t.isoformat()
    return None


def dec_int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**31) <= v < 2**31 else None


def dec_str(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def decode_obj(obj, fields):
    if not isinstance(obj, dict):
        return tuple(None for _ in fields)
    out = []
    for f in fields:
        kind = KINDS[f]
        v = obj.get(f)
        out.append(dec_time(v) if kind == "time" else dec_int(v) if kind == "int" else dec_str(v))
    return tuple(out)


def loads(text):
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return None


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def station_records(data_dir, fields=STATION):
    for r in table(data_dir, "station_responses"):
        body = loads(r["body"])
        if not isinstance(body, dict):
            continue
        recs = body.get("records")
        if not isinstance(recs, list) or not recs:
            continue
        for i, rec in enumerate(recs):
            f = rec.get("fields") if isinstance(rec, dict) else None
            yield r["response_id"], i, decode_obj(f, fields), f


def weather_hours(data_dir):
    for r in table(data_dir, "weather_responses"):
        body = loads(r["body"])
        if not isinstance(body, dict):
            continue
        hh = body.get("hour_hour")
        if not isinstance(hh, dict) or not hh:
            continue
        for i in range(1, len(hh) + 1):
            if f"hour{i}" in hh:
                yield r["response_id"], i - 1, decode_obj(hh[f"hour{i}"], WEATHER)
