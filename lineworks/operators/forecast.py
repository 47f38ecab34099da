"""Next-day highest temperature per station, learned with Spark ML.

Readings are reduced to one row per station and day before any window, so a
window partition is bounded by the days in the record. Features of day d: its
own highest valid temperature, the two previous available daily maxima with
their ages in days, the season (day of year as sine and cosine) and the
station's latitude and elevation. The label is the highest temperature of day
d + 1, so only days followed by a day with readings enter training and testing.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.session import broadcast_if_small

FEATURES = ["t0", "t1", "t2", "age1", "age2", "doy_sin", "doy_cos", "lat", "elevation"]


def daily_features(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per station and day with the forecast features and the next day's maximum as label."""
    valid = readings.where((F.col("status") == "valid") & F.col("observed_at").isNotNull())
    daily = valid.groupBy("usaf", "wban", F.to_date("observed_at").alias("day")).agg(
        F.max("temperature").cast("double").alias("t0")
    )
    w = Window.partitionBy("usaf", "wban").orderBy("day")
    f = (
        daily.withColumn("t1", F.lag("t0", 1).over(w))
        .withColumn("t2", F.lag("t0", 2).over(w))
        .withColumn("age1", F.datediff("day", F.lag("day", 1).over(w)).cast("double"))
        .withColumn("age2", F.datediff("day", F.lag("day", 2).over(w)).cast("double"))
        .withColumn("next_day", F.lead("day", 1).over(w))
        .withColumn("next_t", F.lead("t0", 1).over(w))
    )
    angle = F.dayofyear("day") * F.lit(2 * math.pi / 365.25)
    f = f.withColumn("doy_sin", F.sin(angle)).withColumn("doy_cos", F.cos(angle))
    f = f.withColumn("label", F.when(F.date_add("day", 1) == F.col("next_day"), F.col("next_t")))
    meta = stations.select(
        "usaf", "wban", F.col("lat").alias("lat"), F.coalesce("elevation_m", F.lit(0.0)).alias("elevation")
    ).dropDuplicates(["usaf", "wban"])
    f = f.join(broadcast_if_small(meta), ["usaf", "wban"], "left").fillna({"lat": 0.0, "elevation": 0.0})
    return f.where(F.col("t1").isNotNull() & F.col("t2").isNotNull())


def train_forecast(features: DataFrame, last_train_year: int | None = None):
    """Fit on days up to ``last_train_year``; return (model, held-out predictions).

    By default the last fifth of the years in the data, one at least, is held out.
    """
    labelled = features.where(F.col("label").isNotNull())
    if last_train_year is None:
        first, last = labelled.agg(F.min(F.year("day")), F.max(F.year("day"))).first()
        last_train_year = last - max(1, (last - first + 1) // 5) if last is not None else 0
    train = labelled.where(F.year("day") <= last_train_year)
    test = labelled.where(F.year("day") > last_train_year)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0),
    ])
    model = pipeline.fit(train)
    predicted = model.transform(test).select(
        "usaf", "wban", "day",
        F.col("label").alias("actual_next_max"),
        F.col("prediction").alias("predicted_next_max"),
        F.col("t0").alias("persistence_next_max"),
    )
    return model, predicted
