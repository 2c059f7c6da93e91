from pyspark.sql import functions as F

from tidemark.plans import models
from tidemark.plans.nyc import staged_trips


def test_tip_model_beats_mean_on_held_out_delivery(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/cab_trips.parquet")
    trips = models._card_trips(raw)
    mean = trips.filter("batch_no = 1").agg(F.avg("tip_v")).first()[0]
    truth = trips.filter("batch_no = 2").select("trip_id", "tip_v")
    pred = models.tip_model(raw)
    assert pred.count() == truth.select("trip_id").distinct().count()
    assert pred.filter("predicted_tip < 0").count() == 0
    error = pred.join(truth, "trip_id").agg(F.avg(F.pow(F.col("predicted_tip") - F.col("tip_v"), 2))).first()[0]
    base = truth.agg(F.avg(F.pow(F.lit(mean) - F.col("tip_v"), 2))).first()[0]
    assert error <= 0.9 * base


def test_fare_model_beats_median_on_later_files(spark, sf001):
    trips = staged_trips(spark, sf001)
    rows = models._fare_rows(trips)
    cut = F.lit("2019-01-01").cast("date")
    median = rows.filter(F.col("trip_month") < cut).approxQuantile("fare", [0.5], 0)[0]
    truth = rows.filter(F.col("trip_month") >= cut).select("file_url", "line_no", "fare")
    pred = models.fare_model(trips)
    assert pred.count() == truth.count()
    j = pred.join(truth, ["file_url", "line_no"])
    mae = j.agg(F.avg(F.abs(F.col("predicted_fare") - F.col("fare")))).first()[0]
    base = truth.agg(F.avg(F.abs(F.lit(median) - F.col("fare")))).first()[0]
    assert mae <= 0.5 * base
