"""Models over the hourly series: station profile clusters and an hour-ahead forecast.

Both are fitted with Spark MLlib, whose estimators run distributed passes over
the feature table; the feature tables are built with DataFrame aggregates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.time import hour_start, in_zone
from dockflow.operators.readings import dedup_polls
from dockflow.plans.analytics import _hourly_weather
from dockflow.plans.inputs import stations
from dockflow.session import materialize

HOURS = list(range(24))


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_polls(stations(spark, data_dir, keep=("partition", "offset", "timestamp")))


def daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: mean occupancy (bikes / capacity) for each hour of the Paris day, 24 columns.

    Hours without readings take the station's overall mean occupancy.
    """
    rows = _readings(spark, data_dir).filter(F.col("numbikesavailable").isNotNull() & (F.col("capacity") > 0))
    rows = rows.select(
        "stationcode",
        F.hour(in_zone(F.col("duedate"))).alias("hod"),
        (F.col("numbikesavailable") / F.col("capacity")).alias("occ"),
    )
    wide = rows.groupBy("stationcode").pivot("hod", HOURS).agg(F.avg("occ"))
    overall = rows.groupBy("stationcode").agg(F.avg("occ").alias("overall"), F.count(F.lit(1)).alias("readings"))
    joined = wide.join(overall, "stationcode")
    return joined.select(
        "stationcode",
        "readings",
        *[F.coalesce(F.col(str(h)), F.col("overall")).alias(f"h{h:02d}") for h in HOURS],
    )


def station_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Stations grouped by their daily occupancy profile with k-means (k clusters).

    Columns: stationcode, readings, cluster, and the 24 hourly profile values.
    """
    profiles = daily_profiles(spark, data_dir)
    features = VectorAssembler(inputCols=[f"h{h:02d}" for h in HOURS], outputCol="features")
    model = Pipeline(stages=[features, KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")])
    fitted = model.fit(profiles)
    return fitted.transform(profiles).select(
        "stationcode", "readings", F.col("cluster").cast("int").alias("cluster"), *[f"h{h:02d}" for h in HOURS]
    )


def hourly_station_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC hour: readings, mean bikes, mean occupancy and the hour's forecast weather.

    Readings are deduplicated polls; occupancy uses rows with a positive
    capacity; the weather means come from messages whose event time falls in
    the hour (NULL when none).
    """
    rows = _readings(spark, data_dir).filter(F.col("numbikesavailable").isNotNull())
    occ = F.when(F.col("capacity") > 0, F.col("numbikesavailable") / F.col("capacity"))
    per_hour = rows.groupBy("stationcode", hour_start(F.col("duedate")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("numbikesavailable").alias("avg_bikes"),
        F.avg(occ).alias("occupancy"),
    )
    weather = _hourly_weather(spark, data_dir).drop("messages")
    return per_hour.join(weather, "hour_start", "left").select(
        "stationcode", "hour_start", "readings", "avg_bikes", "occupancy", "avg_temperature", "avg_wind"
    )


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (station, hour) with the mean bikes of that hour, its hour of the Paris day, and the next hour's weather.

    ``bikes_next``, the next hour's mean, is NULL where the station has no reading then.
    """
    per_hour = _readings(spark, data_dir).filter(F.col("numbikesavailable").isNotNull()).groupBy(
        "stationcode", hour_start(F.col("duedate")).alias("hour_start")
    ).agg(F.avg("numbikesavailable").alias("bikes"))
    nxt = per_hour.select(
        "stationcode",
        (F.col("hour_start") - F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
        F.col("bikes").alias("bikes_next"),
    )
    weather = _hourly_weather(spark, data_dir).select(
        (F.col("hour_start") - F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
        F.col("avg_temperature").alias("temp_next"),
        F.col("avg_wind").alias("wind_next"),
    )
    rows = per_hour.join(nxt, ["stationcode", "hour_start"], "left").join(weather, "hour_start", "left")
    return rows.select(
        "stationcode",
        "hour_start",
        "bikes",
        F.hour(in_zone(F.col("hour_start"))).alias("hod"),
        F.coalesce("temp_next", F.lit(0.0)).alias("temp_next"),
        F.coalesce("wind_next", F.lit(0.0)).alias("wind_next"),
        F.col("temp_next").isNotNull().cast("double").alias("has_weather"),
        "bikes_next",
    )


def _forecaster() -> Pipeline:
    """Linear regression of the next hour's mean on this hour's, the hour of day (one-hot) and the weather to come."""
    return Pipeline(
        stages=[
            OneHotEncoder(inputCols=["hod"], outputCols=["hod_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=["bikes", "hod_vec", "temp_next", "wind_next", "has_weather"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="bikes_next", predictionCol="predicted", regParam=0.0),
        ]
    )


def _forecasts(model, rows: DataFrame, *more) -> DataFrame:
    return model.transform(rows).select(
        "stationcode",
        (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
        "predicted",
        F.col("bikes").alias("current"),
        *more,
    )


def availability_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's mean bikes in the hour after that of its latest reading, as predicted from all earlier hours.

    Columns: stationcode, hour_start (of the predicted hour), predicted and
    current (the mean of the latest hour with readings).
    """
    rows = materialize(forecast_features(spark, data_dir))
    model = _forecaster().fit(rows.where("bikes_next is not null"))
    latest = rows.groupBy("stationcode").agg(F.max_by(F.struct(*rows.columns[1:]), "hour_start").alias("latest"))
    return _forecasts(model, latest.select("stationcode", "latest.*"))


def held_out_forecasts(spark: SparkSession, data_dir: str, train_share: float = 0.8) -> DataFrame:
    """How the forecast does: learnt from the first ``train_share`` of the time span, applied to the rest.

    Columns as in :func:`availability_forecast_model`, and the actual mean.
    """
    rows = materialize(forecast_features(spark, data_dir).where("bikes_next is not null"))
    time = F.unix_seconds("hour_start")
    first, last = rows.agg(F.min(time), F.max(time)).first()
    cut = first + (last - first) * train_share
    model = _forecaster().fit(rows.where(time < cut))
    return _forecasts(model, rows.where(time >= cut), F.col("bikes_next").alias("actual"))
