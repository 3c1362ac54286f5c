"""Plan shape and algebraic laws of the core queries."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockflow.operators.ingest import decode_station, encode_messages
from dockflow.plans import feeds
from dockflow.schemas import STATION_FIELDS, STATION_SCHEMA


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["bikes_by_window", "weather_by_window", "bikes_weather_by_window", "join_exact_time", "time_labels"]
)
def test_core_plans_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(feeds, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, marker


def test_messages_are_parsed_once_and_scans_are_pruned(spark, sf001):
    plan = _plan(feeds.bikes_by_window(spark, sf001))
    assert plan.count("from_json(") == 1
    assert "ReadSchema: struct<value:binary>" in plan


def test_window_sums_count_each_kept_row_twice(spark, sf001):
    total = feeds.bikes_by_window(spark, sf001).agg(F.sum("num_bikes_available")).first()[0]
    kept = feeds.paris_stations(spark, sf001).filter(F.col("duedate").isNotNull())
    assert total == 2 * kept.agg(F.sum("numbikesavailable")).first()[0]
    tumbling = feeds.tumbling_bikes(spark, sf001).agg(F.sum("num_bikes_available")).first()[0]
    assert tumbling == kept.agg(F.sum("numbikesavailable")).first()[0]


def test_every_timed_paris_row_lands_in_two_windows(spark, sf001):
    assigned = feeds.window_assignment(spark, sf001)
    per_row = assigned.groupBy("partition", "offset").count()
    assert per_row.filter("count <> 2").count() == 0
    timed = feeds.paris_stations(spark, sf001).filter(F.col("duedate").isNotNull()).count()
    assert per_row.count() == timed


_text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))
_int = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
_time = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 1, 1)).map(
        lambda t: t.replace(microsecond=(t.microsecond // 1000) * 1000)
    ),
)
_row = st.tuples(_time, _text, _int, _int, _int, _text)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_row, min_size=1, max_size=40))
def test_decode_inverts_encode(spark, rows):
    df = spark.createDataFrame(rows, STATION_SCHEMA)
    encoded = encode_messages(df, STATION_FIELDS).select(F.col("value").cast("binary").alias("value"))
    back = decode_station(encoded, keep=())
    got = sorted(map(tuple, back.collect()), key=repr)
    expected = sorted(map(tuple, df.collect()), key=repr)
    assert got == expected
