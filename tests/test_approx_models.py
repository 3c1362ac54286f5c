"""Approximate aggregates within their error bounds; models checked on held-out data."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dockflow.operators.readings import dedup_polls
from dockflow.plans import approx, feeds, models
from dockflow.plans.inputs import stations

FOLDERS = ["sf001", "odd"]


def _rank_ok(sorted_values, v, q, tol):
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(sorted_values) if x == v]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tol * n + 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_stations_within_bounds(spark, request, folder):
    d = request.getfixturevalue(folder)
    est = approx.approx_distinct_stations_by_window(spark, d)
    paris = feeds.paris_stations(spark, d).filter(F.col("duedate").isNotNull())
    from dockflow.operators.windows import windowed_agg

    exact = windowed_agg(
        paris, "duedate", [F.countDistinct("stationcode").alias("exact")], [F.date_format("duedate", "yyyy-MM-dd").alias("date")]
    ).select(F.col("window.start").alias("window_start"), "date", "exact")
    joined = est.join(exact, ["window_start", "date"], "full_outer").collect()
    assert all(r["stations"] is not None and r["exact"] is not None for r in joined)
    errs = [abs(r["stations"] - r["exact"]) / max(r["exact"], 1) for r in joined]
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert max(errs) <= 0.15


@pytest.mark.parametrize("folder", FOLDERS)
def test_bike_quantiles_within_rank_bounds(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {r["hour_start"]: r for r in approx.approx_bike_quantiles_by_hour(spark, d).collect()}
    rows = dedup_polls(stations(spark, d, keep=("partition", "offset", "timestamp")))
    rows = rows.filter((F.col("nom_arrondissement_communes") == "Paris") & F.col("numbikesavailable").isNotNull())
    groups = rows.groupBy(F.date_trunc("hour", "duedate").alias("h")).agg(F.sort_array(F.collect_list("numbikesavailable")).alias("v"))
    for r in groups.collect():
        g = got[r["h"]]
        assert g["readings"] == len(r["v"])
        assert _rank_ok(r["v"], g["p50"], 0.5, 0.01) and _rank_ok(r["v"], g["p90"], 0.9, 0.01)
        assert g["p50"] <= g["p90"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_lag_quantiles_within_rank_bounds(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = approx.approx_feed_lag_quantiles(spark, d).first()
    rows = stations(spark, d, keep=("partition", "offset", "timestamp")).filter(F.col("duedate").isNotNull())
    lags = sorted(
        r[0] for r in rows.select(((F.unix_micros("timestamp") - F.unix_micros("duedate")) / 1e6).alias("l")).collect()
    )
    assert got["messages"] == len(lags)
    for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
        assert _rank_ok(lags, got[name], q, 0.001)
    assert got["p50"] <= got["p95"] <= got["p99"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_stations_cover_heavy_hitters(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {r["stationcode"]: r for r in approx.approx_top_stations(spark, d).collect()}
    counts = feeds.decode_station_messages(spark, d).filter(F.col("stationcode").isNotNull()).groupBy("stationcode").count()
    n = sum(r["count"] for r in counts.collect())
    for r in counts.collect():
        if r["count"] > 0.011 * n:
            assert r["stationcode"] in got
        if r["count"] <= 0.009 * n:
            assert r["stationcode"] not in got
        if r["stationcode"] in got:
            assert abs(got[r["stationcode"]]["messages"] - r["count"]) <= 0.001 * n


def test_profile_clusters_assign_every_station(spark, sf001):
    got = models.station_profile_clusters(spark, sf001)
    profiles = models.daily_profiles(spark, sf001)
    assert got.count() == profiles.count()
    clusters = {r["cluster"] for r in got.select("cluster").distinct().collect()}
    assert clusters <= set(range(4)) and len(clusters) >= 2


def test_forecast_beats_the_mean_on_held_out_hours(spark, sf001):
    pred = models.held_out_forecasts(spark, sf001)
    rows = pred.collect()
    assert rows
    features = models.forecast_features(spark, sf001)
    mean = features.agg(F.avg("bikes_next")).first()[0]
    rmse = math.sqrt(sum((r["predicted"] - r["actual"]) ** 2 for r in rows) / len(rows))
    baseline = math.sqrt(sum((mean - r["actual"]) ** 2 for r in rows) / len(rows))
    assert rmse < baseline


def test_every_station_gets_a_forecast_of_its_next_hour(spark, sf001):
    got = models.availability_forecast_model(spark, sf001)
    latest = models.hourly_station_features(spark, sf001).groupBy("stationcode").agg(F.max("hour_start").alias("at"))
    late = got.join(latest, "stationcode").where(F.unix_seconds("hour_start") - F.unix_seconds("at") == 3600)
    assert got.count() == late.count() == latest.where("stationcode is not null").count()
    assert got.where("predicted is null").count() == 0
