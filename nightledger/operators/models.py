"""Forecasting and risk models on Spark.

``occupancy_forecast`` is an exponential-smoothing forecast per property
computed with one grouped aggregate over the trailing months and no
per-property Python.

``cancellation_risk_model`` fits a Spark ML logistic regression on stay, room
and property attributes to estimate the chance that a booking is cancelled.
Training and scoring are distributed MLlib stages; rows are split into
training and held-out sets by a hash of the stay id, so the split is stable
across runs and cluster sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.parsing import normalize_label
from nightledger.operators.occupancy import GROUP_KEYS


def occupancy_forecast(
    mart: DataFrame,
    as_of_month: dt.date,
    horizon: int = 3,
    alpha: float = 0.8,
) -> DataFrame:
    """Forecast the rate of the ``horizon`` months from ``as_of_month`` per property.

    Simple exponential smoothing: the level is the mean of all earlier monthly
    rates weighted by ``(1 - alpha) ** age`` (age 0 is the property's latest
    month), and the forecast is that level for every month of the
    horizon. Occupancy moves much like a random walk here, so a damped trend
    did worse on held-out months than a flat level. Only months before
    ``as_of_month`` are used, so the forecast can be scored on later months.
    """
    as_of = F.lit(as_of_month)
    latest = F.max("month").over(Window.partitionBy(*GROUP_KEYS))
    hist = mart.where(F.col("month") < as_of).withColumn("age", F.months_between(latest, F.col("month")).cast("int"))
    weight = F.pow(F.lit(1.0 - alpha), F.col("age"))
    fitted = hist.groupBy(*GROUP_KEYS).agg(
        F.try_divide(F.sum(weight * F.col("occupancy_rate")), F.sum(weight)).alias("level"),
        F.count(F.lit(1)).alias("basis_months"),
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    return fitted.select(*GROUP_KEYS, "level", "basis_months", steps).select(
        *GROUP_KEYS,
        F.add_months(as_of, F.col("horizon") - 1).alias("forecast_month"),
        F.col("horizon").cast("int").alias("horizon"),
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("level"))).alias("forecast_rate"),
        F.col("basis_months").cast("long").alias("basis_months"),
    )


def cancellation_features(tenancies: DataFrame, rooms: DataFrame, properties: DataFrame) -> DataFrame:
    """One labelled row per staged stay that is active or cancelled, with model features.

    Features known at booking time only: stay length, check-in month and
    weekday, normalized room type, property city, and the tenant's number of
    stays. The update time is left out, since cancellations rewrite it.
    """
    labelled = tenancies.where(
        F.col("status").isin("active", "cancelled")
    )
    room_attrs = (
        rooms.where(F.col("room_id").isNotNull())
        .groupBy("room_id")
        .agg(F.min(normalize_label("room_type")).alias("room_type"), F.min("property_id").alias("property_id"))
    )
    cities = (
        properties.where(F.col("property_id").isNotNull())
        .groupBy("property_id")
        .agg(F.min(normalize_label("city")).alias("city"))
    )
    tenant_stays = (
        tenancies.where(F.col("tenant_id").isNotNull())
        .groupBy("tenant_id")
        .agg(F.count_distinct("tenancy_id").alias("tenant_stays"))
    )
    nights = F.datediff("check_out_date", "check_in_date")
    return (
        labelled.join(room_attrs, "room_id", "left")
        .join(cities, "property_id", "left")
        .join(tenant_stays, "tenant_id", "left")
        .select(
            "tenancy_id",
            (F.col("status") == "cancelled").cast("double").alias("label"),
            F.log1p(F.greatest(F.lit(0), F.coalesce(nights, F.lit(0))).cast("double")).alias("log_nights"),
            F.coalesce(nights <= 0, F.lit(True)).cast("double").alias("non_positive"),
            F.coalesce(F.sin(F.month("check_in_date") * F.lit(3.141592653589793 / 6)), F.lit(0.0)).alias("month_sin"),
            F.coalesce(F.cos(F.month("check_in_date") * F.lit(3.141592653589793 / 6)), F.lit(0.0)).alias("month_cos"),
            F.coalesce(F.dayofweek("check_in_date").cast("string"), F.lit("unknown")).alias("weekday"),
            F.coalesce(F.col("room_type"), F.lit("unknown")).alias("room_type"),
            F.coalesce(F.col("city"), F.lit("unknown")).alias("city"),
            F.log1p(F.coalesce(F.col("tenant_stays"), F.lit(0)).cast("double")).alias("log_tenant_stays"),
            (F.abs(F.xxhash64("tenancy_id")) % 10 < 8).alias("is_training"),
        )
    )


def fit_cancellation_model(features: DataFrame):
    """Fit the logistic-regression pipeline on the training rows."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher

    # Cities are free text: hashing needs no list of them on the driver.
    hasher = FeatureHasher(
        inputCols=["log_nights", "non_positive", "month_sin", "month_cos", "log_tenant_stays", "weekday", "room_type", "city"],
        outputCol="features", numFeatures=1 << 14,
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0,
                            maxIter=50)
    return Pipeline(stages=[hasher, lr]).fit(features.where(F.col("is_training")))


def cancellation_risk_scores(features: DataFrame, model=None) -> DataFrame:
    """Every labelled stay with its predicted cancellation probability; ``held_out`` ones didn't train the model."""
    from pyspark.ml.functions import vector_to_array

    features = features.persist()
    model = model or fit_cancellation_model(features)
    return model.transform(features).select(
        "tenancy_id",
        F.col("label").cast("int").alias("cancelled"),
        vector_to_array("probability")[1].alias("cancel_probability"),
        (~F.col("is_training")).alias("held_out"),
    )
