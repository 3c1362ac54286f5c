"""Comparing Spark results with DuckDB results and with hand-made expectations."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

FEED_TABLES = ["station_feed", "weather_feed", "station_responses", "weather_responses", "availability_log"]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if v is pd.NaT:
        return None
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _exact_part(row):
    return tuple(None if isinstance(v, float) else v for v in row)


def _close(x, y):
    if isinstance(x, float) and isinstance(y, (int, float)) or isinstance(y, float) and isinstance(x, (int, float)):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def _float_key(row):
    return tuple((v is None, v if isinstance(v, float) else 0.0) for v in row)


def _tolerant_equal(a: list[tuple], b: list[tuple]) -> bool:
    if len(a) != len(b):
        return False
    groups: dict = {}
    for r in a:
        groups.setdefault(_exact_part(r), [[], []])[0].append(r)
    for r in b:
        groups.setdefault(_exact_part(r), [[], []])[1].append(r)
    for left, right in groups.values():
        if len(left) != len(right):
            return False
        for x, y in zip(sorted(left, key=_float_key), sorted(right, key=_float_key)):
            if not all((p is None and q is None) or (p is not None and q is not None and _close(p, q)) for p, q in zip(x, y)):
                return False
    return True


def same_multiset(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    ca, cb = Counter(a), Counter(b)
    if ca == cb or _tolerant_equal(a, b):
        return True, ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"{len(a)} vs {len(b)} rows; only in first: {only_a}; only in second: {only_b}"
