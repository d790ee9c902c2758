"""Forecast and risk model checked on held-out data."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from nightledger.operators import models
from nightledger.plans.relations import Relations


def test_forecast_holds_up_on_held_out_months(spark, data_root):
    r = Relations.from_folder(spark, os.path.join(data_root, "sf0.01"))
    mart = r.mart.cache()
    keys = ["property_id", "property_name", "city"]
    totals = {"model": 0.0, "last": 0.0, "mean12": 0.0}
    for as_of in (dt.date(2023, 7, 1), dt.date(2024, 1, 1), dt.date(2024, 7, 1), dt.date(2025, 1, 1)):
        a = F.lit(as_of)
        forecast = models.occupancy_forecast(mart, as_of)
        assert forecast.where((F.col("forecast_rate") < 0) | (F.col("forecast_rate") > 1)).count() == 0
        actual = mart.select(*keys, F.col("month").alias("forecast_month"), F.col("occupancy_rate").alias("y"))
        history = mart.where((F.col("month") < a) & (F.col("month") >= F.add_months(a, -12)))
        last = history.where(F.col("month") == F.add_months(a, -1)).select(*keys, F.col("occupancy_rate").alias("last"))
        mean12 = history.groupBy(*keys).agg(F.avg("occupancy_rate").alias("mean12"))
        m = (
            forecast.join(actual, keys + ["forecast_month"]).join(last, keys).join(mean12, keys)
            .agg(
                F.avg(F.abs(F.col("forecast_rate") - F.col("y"))).alias("model"),
                F.avg(F.abs(F.col("last") - F.col("y"))).alias("last"),
                F.avg(F.abs(F.col("mean12") - F.col("y"))).alias("mean12"),
                F.count(F.lit(1)).alias("n"),
            )
            .first()
        )
        assert m["n"] > 50
        for k in totals:
            totals[k] += m[k]
    assert totals["model"] <= totals["last"] * 1.02, totals
    assert totals["model"] < totals["mean12"], totals


def test_risk_model_is_calibrated_on_held_out_stays(spark, data_root):
    r = Relations.from_folder(spark, os.path.join(data_root, "sf0.01"))
    features = models.cancellation_features(r.tenancies, r.rooms, r.properties)
    scores = models.cancellation_risk_scores(features).where("held_out").collect()
    y = [s["cancelled"] for s in scores]
    p = [min(max(s["cancel_probability"], 1e-9), 1 - 1e-9) for s in scores]
    base = sum(y) / len(y)
    train_base = features.where("is_training").agg(F.avg("label")).first()[0]

    def logloss(q):
        return -sum(yi * math.log(qi) + (1 - yi) * math.log(1 - qi) for yi, qi in zip(y, q)) / len(y)

    assert len(scores) > 1000
    assert abs(sum(p) / len(p) - base) < 0.03
    assert logloss(p) <= logloss([train_base] * len(y)) + 0.01
