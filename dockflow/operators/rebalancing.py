"""Matching places with a surplus to nearby places with a shortage, nearest pairs first."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.session import materialize

EARTH_RADIUS_M = 6_371_000


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in whole metres between points in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).cast("int")


def _cubes(side_m: float) -> list[Column]:
    """Numbers of the cube of ``side_m`` metres that holds a point of the globe, along each axis."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis * EARTH_RADIUS_M / side_m).cast("int") for axis in axes]


def nearby_pairs(givers: DataFrame, takers: DataFrame, name: str, reach_m: int) -> DataFrame:
    """Pairs of a giver and a taker at most ``reach_m`` apart: from_station, to_station, distance_m, give and take.

    Both sides have ``name``, latitude and longitude, the givers also give and
    the takers take. Points this close lie in the same or in touching cubes of
    a grid in space, so only those are joined, at any place on the globe.
    """
    x, y, z = _cubes(reach_m + 1)
    steps = F.array(*(F.struct(*(F.lit(d).alias(axis) for d, axis in zip(step, "ijk", strict=True))) for step in product((-1, 0, 1), repeat=3)))
    near = givers.select("*", x.alias("x"), y.alias("y"), z.alias("z"), F.inline(steps))
    near = near.select(
        F.col(name).alias("from_station"),
        F.col("latitude").alias("from_lat"),
        F.col("longitude").alias("from_lon"),
        "give",
        *((F.col(axis) + F.col(step)).alias(axis) for axis, step in zip("xyz", "ijk", strict=True)),
    )
    there = takers.select(F.col(name).alias("to_station"), "latitude", "longitude", "take", x.alias("x"), y.alias("y"), z.alias("z"))
    far = distance_m(F.col("from_lat"), F.col("from_lon"), F.col("latitude"), F.col("longitude")).alias("distance_m")
    pairs = near.join(there, ["x", "y", "z"]).select("from_station", "to_station", far, "give", "take")
    return pairs.where(F.col("distance_m") <= reach_m)


def _round(pairs: DataFrame) -> DataFrame:
    """``pairs`` after one round: those still open that come first for both of their stations have their ``bikes``."""
    givers, takers = Window.partitionBy("from_station"), Window.partitionBy("to_station")
    waiting = F.col("bikes").isNull() & (F.col("give") > 0) & (F.col("take") > 0)
    turn = F.when(waiting, F.struct("distance_m", "from_station", "to_station"))
    pairs = pairs.withColumn("turn", turn).withColumn("from_first", F.min("turn").over(givers))
    pairs = pairs.withColumn("to_first", F.min("turn").over(takers))
    is_next = (F.col("turn") == F.col("from_first")) & (F.col("turn") == F.col("to_first"))
    pairs = pairs.withColumn("now", F.when(is_next, F.least("give", "take")))
    pairs = pairs.withColumn("take", F.col("take") - F.coalesce(F.sum("now").over(takers), F.lit(0)))
    pairs = pairs.withColumn("give", F.col("give") - F.coalesce(F.sum("now").over(givers), F.lit(0)))
    return pairs.withColumn("bikes", F.coalesce("bikes", "now")).drop("turn", "from_first", "to_first", "now")


def serve_nearest_first(pairs: DataFrame, rounds_at_once: int = 4) -> DataFrame:
    """``pairs`` that are served, with ``bikes``: how many each moves (see :func:`nearby_pairs` for the columns).

    The outcome is that of serving all pairs one after the other, by distance
    and then by the names. It is found in rounds: a pair that comes first for
    both of its stations can't be affected by any other, so all such pairs are
    served at once; each uses up one of its stations, whose other pairs end.
    Every few rounds the pairs still open are written out and go on alone.
    """
    served = None
    pairs = pairs.withColumn("bikes", F.lit(None).cast("long"))
    while True:
        for _ in range(rounds_at_once):
            pairs = _round(pairs)
        pairs = materialize(pairs)
        now = pairs.where("bikes is not null")
        served = now if served is None else served.union(now)
        pairs = pairs.where("bikes is null and give > 0 and take > 0")
        if pairs.isEmpty():
            return served
