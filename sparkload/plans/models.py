"""Models trained with Spark ML on the derived tables.

* ``aq_pm25_forecast``: linear regression of hourly PM2.5 on values known a day
  ahead (the reading 24 hours earlier, the 24-hour mean ending then, the
  station mean and the hour of day), used to forecast the next 24 hours.
* ``location_pollution_clusters``: k-means over each station's standardised
  mean pollutant profile.
* ``attempt_failure_model``: logistic regression of attempt failure on job,
  task, UTC hour and retry number, trained on older attempts and scoring the
  newest ones.

Features are built with DataFrame joins and windows; Spark ML fits the models
with distributed passes over the training rows.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkload.functions import dates
from sparkload.operators import hourly
from sparkload.operators import tasklogs as tl
from sparkload.plans import air_quality, run_history
from sparkload.session import cut_lineage

DAY = 86400


def pm25_features(readings: DataFrame, targets: DataFrame) -> DataFrame:
    """Features for predicting PM2.5 at each (location_id, time) in ``targets``
    from readings at least 24 hours older."""
    past = readings.select("location_id", (F.col("time") + F.expr("INTERVAL 24 HOURS")).alias("time"), F.col("pm2_5").alias("_past"))
    rows = targets.withColumn("_target", F.lit(True)).unionByName(past, allowMissingColumns=True)
    station = Window.partitionBy("location_id").orderBy("_t")
    mean = F.avg("_past")
    hour = F.hour("time") * (2 * math.pi / 24)
    return (
        rows.withColumn("_t", dates.epoch_seconds(F.col("time")))
        .withColumn("lag24", mean.over(station.rangeBetween(0, 0)))
        .withColumn("mean24", mean.over(station.rangeBetween(-(DAY - 1), 0)))
        .withColumn("station_mean", mean.over(station.rangeBetween(Window.unboundedPreceding, 0)))
        .where("_target")
        .withColumn("lag24", F.coalesce("lag24", "mean24", "station_mean"))
        .withColumn("mean24", F.coalesce("mean24", "station_mean"))
        .withColumn("hour_sin", F.sin(hour))
        .withColumn("hour_cos", F.cos(hour))
        .drop("_past", "_target", "_t")
    )


FORECAST_FEATURES = ["lag24", "mean24", "station_mean", "hour_sin", "hour_cos"]


def fit_pm25_model(readings: DataFrame):
    train = pm25_features(readings, readings.where(F.col("pm2_5").isNotNull()).select("location_id", "time", "pm2_5"))
    train = train.dropna(subset=FORECAST_FEATURES)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="pm2_5", regParam=0.01),
    ])
    return pipe.fit(train)


def forecast_pm25(readings: DataFrame, model, hours: int = 24) -> DataFrame:
    """PM2.5 forecasts for the ``hours`` after each station's last reading."""
    last = readings.groupBy("location_id").agg(F.max("time").alias("_last"))
    grid = last.select(
        "location_id",
        F.explode(
            F.sequence(
                F.col("_last") + F.expr("INTERVAL 1 HOUR"),
                F.col("_last") + F.make_dt_interval(hours=F.lit(hours)),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("time"),
    )
    # All readings are older than the forecast hours; their mean stands in for a station
    # whose readings are all less than a day old.
    known = readings.groupBy("location_id").agg(F.avg("pm2_5").alias("_known"))
    feats = pm25_features(readings, grid).join(known, "location_id")
    feats = feats.withColumns({c: F.coalesce(c, "_known") for c in ("lag24", "mean24", "station_mean")})
    feats = feats.dropna(subset=FORECAST_FEATURES)
    return model.transform(feats).select("location_id", "time", F.col("prediction").alias("pm2_5_forecast"))


def aq_pm25_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next-24-hour PM2.5 forecast per station."""
    readings = cut_lineage(air_quality.readings(spark, base).select("location_id", "time", "pm2_5"))
    model = fit_pm25_model(readings)
    return forecast_pm25(readings, model)


def station_profiles(readings: DataFrame) -> DataFrame:
    return readings.groupBy("location_id").agg(*[F.avg(m).alias(m) for m in hourly.MEASURES])


def location_pollution_clusters(spark: SparkSession, base: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Stations grouped by their mean pollutant profile."""
    profiles = cut_lineage(station_profiles(air_quality.readings(spark, base)))
    n = profiles.count()
    cols = list(hourly.MEASURES)
    filled = [f"{c}_f" for c in cols]
    pipe = Pipeline(stages=[
        Imputer(inputCols=cols, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipe.fit(profiles)
    return model.transform(profiles).select("location_id", F.col("cluster").cast("int").alias("cluster"), *cols)


ATTEMPT_CATEGORIES = ["dag_id", "task_id"]
HASHED_FEATURES = 1 << 16


def attempt_features(atts: DataFrame) -> DataFrame:
    return atts.select(
        *tl.IDENTITY,
        "start_ts",
        "status",
        (F.col("status") != "ok").cast("double").alias("label"),
        F.hour(dates.utc_wall_clock(F.col("start_ts"))).cast("double").alias("hour"),
        F.col("attempt").cast("double").alias("retry_number"),
    )


def attempt_failure_model(spark: SparkSession, base: str, train_share: float = 0.8) -> DataFrame:
    """Failure probability of the newest attempts, from a model of older ones.

    Attempts starting before the ``train_share`` quantile of start time train
    the model; the later ones are scored."""
    feats = cut_lineage(attempt_features(run_history.attempts(spark, base)))
    cutoff_s = feats.select(F.unix_seconds("start_ts").alias("s")).approxQuantile("s", [train_share], 0.001)[0]
    is_old = F.unix_seconds("start_ts") < F.lit(cutoff_s)
    train, new = feats.where(is_old), feats.where(~is_old)
    # Names are hashed, so that no list of all jobs and tasks is gathered.
    hashed = FeatureHasher(
        inputCols=[*ATTEMPT_CATEGORIES, "hour", "retry_number"], categoricalCols=["hour"],
        outputCol="features", numFeatures=HASHED_FEATURES,
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01)
    model = Pipeline(stages=[hashed, lr]).fit(train)
    scored = model.transform(new)
    return scored.select(
        *tl.IDENTITY, "status", vector_to_array("probability")[1].alias("p_fail")
    )
