"""Learned estimates over the loaded trips, trained and scored with Spark ML.

Fares come from gradient-boosted trees with absolute loss, tips from a ridge
regression (most card tips are zero, so a tip's mean is what can be learned).
Both run distributed on the executors; features are plain columns of
the staged trips, so training and scoring scale with the tables.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cleaning import parse_money
from tidemark.io import read_table
from tidemark.plans.chicago import delivery_winners
from tidemark.plans.nyc import staged_trips


def _gbt(label: str, seed: int = 7, rounds: int = 60, step: float = 0.1,
         depth: int = 5) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol=label, lossType="absolute",
                        maxIter=rounds, maxDepth=depth, stepSize=step, seed=seed)


def _card_trips(raw: DataFrame) -> DataFrame:
    """Card-paid trips with parsable fare and tips, one row per trip id and delivery."""
    w = delivery_winners(raw).filter(F.col("payment_type") == "Credit Card")
    rows = w.select(
        "trip_id", "batch_no", parse_money(F.col("fare")).cast("double").alias("fare_v"),
        parse_money(F.col("tips")).cast("double").alias("tip_v"),
        F.coalesce(F.col("trip_miles").cast("double"), F.lit(0.0)).alias("miles"),
        F.coalesce(F.col("trip_seconds").cast("double"), F.lit(0.0)).alias("seconds"),
        F.coalesce("pickup_community_area", F.lit(-1)).cast("double").alias("pu_area"),
        F.coalesce("dropoff_community_area", F.lit(-1)).cast("double").alias("do_area"),
        F.coalesce("company", F.lit("UNKNOWN")).alias("company"))
    return rows.filter(F.col("fare_v").isNotNull() & F.col("tip_v").isNotNull()) \
        .withColumn("fare_log", F.log1p(F.greatest(F.col("fare_v"), F.lit(0.0))))


def tip_model(raw: DataFrame) -> DataFrame:
    """Predict tips of delivery-2 card trips from a model trained on delivery 1.

    Trips that come again in delivery 2 are left out of the training rows.
    """
    trips = _card_trips(raw)
    score = trips.filter(F.col("batch_no") == 2)
    train = trips.filter(F.col("batch_no") == 1).join(score.select("trip_id"), "trip_id", "left_anti")
    named = ["company", "pu_area", "do_area"]
    pipe = Pipeline(stages=[
        StringIndexer(inputCols=named, outputCols=[f"{c}_ix" for c in named], handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in named], outputCols=[f"{c}_hot" for c in named]),
        VectorAssembler(inputCols=["fare_v", "fare_log", "miles", "seconds", *(f"{c}_hot" for c in named)],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="tip_v", regParam=1.0, standardization=False)])
    model = pipe.fit(train)
    return model.transform(score).select(
        "trip_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_tip"))


def chicago_tip_model(spark: SparkSession, base: str) -> DataFrame:
    return tip_model(read_table(spark, base, "cab_trips"))


def _fare_rows(trips: DataFrame) -> DataFrame:
    acc = trips.filter(
        F.col("accepted") & (F.col("file_type") == "yellow") & (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
        & (F.col("dropoff_datetime") > F.col("pickup_datetime")))
    secs = F.timestamp_diff("SECOND", "pickup_datetime", "dropoff_datetime")
    return acc.select(
        "file_url", "line_no", "trip_month", F.col("fare_amount").cast("double").alias("fare"),
        F.col("trip_distance").cast("double").alias("distance"), secs.cast("double").alias("seconds"),
        F.hour("pickup_datetime").cast("double").alias("hour"),
        F.dayofweek("pickup_datetime").cast("double").alias("dow"),
        F.coalesce("rate_code_id", F.lit(-1)).cast("double").alias("rate_code"),
        F.coalesce("passenger_count", F.lit(-1)).cast("double").alias("passengers"))


def fare_model(trips: DataFrame) -> DataFrame:
    """Predict fares of 2019 yellow trips (staged lines) from a model trained on earlier files."""
    rows = _fare_rows(trips)
    cut = F.lit("2019-01-01").cast("date")
    train = rows.filter(F.col("trip_month") < cut)
    score = rows.filter(F.col("trip_month") >= cut)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["distance", "seconds", "hour", "dow", "rate_code", "passengers"],
                        outputCol="features"),
        _gbt("fare", rounds=25, step=0.2)])
    model = pipe.fit(train)
    return model.transform(score).select(
        "file_url", "line_no", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_fare"))


def nyc_fare_model(spark: SparkSession, base: str) -> DataFrame:
    return fare_model(staged_trips(spark, base))
