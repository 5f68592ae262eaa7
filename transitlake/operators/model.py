"""A delay model trained and scored with Spark MLlib.

Each observation is one trip run at one stop (a row of the arrival delays).
Features are the route and stop (one-hot), the local hour of the scheduled
time, the delay the same run showed at its previous stop (the recent delay,
0 with an indicator when there is none) and the day's regional
precipitation and snowfall.  Earlier service dates train the model; the
latest date is scored as the live set.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.timefn import local_hour

FEATURES = ["route_vec", "stop_vec", "hour", "prev_delay", "has_prev", "prcp", "snow"]


def delay_features(delays: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Observations with the model's raw features; ``weather_days`` holds
    ``service_date, region_prcp, region_snow``."""
    run = Window.partitionBy("source", "trip_id", "service_date").orderBy("stop_sequence")
    prev = F.lag("delay_secs").over(run)
    return (
        delays.withColumn("prev_delay_raw", prev)
        .join(weather_days, "service_date", "left")
        .select(
            "source", "route_id", "trip_id", "service_date", "stop_sequence", "stop_id", "delay_secs",
            F.concat_ws(":", "source", F.coalesce("route_id", F.lit(""))).alias("route_key"),
            F.concat_ws(":", "source", F.coalesce("stop_id", F.lit(""))).alias("stop_key"),
            local_hour(F.col("scheduled_time")).cast("double").alias("hour"),
            F.coalesce(F.col("prev_delay_raw"), F.lit(0)).cast("double").alias("prev_delay"),
            F.col("prev_delay_raw").isNotNull().cast("double").alias("has_prev"),
            F.coalesce("region_prcp", F.lit(0.0)).alias("prcp"),
            F.coalesce("region_snow", F.lit(0.0)).alias("snow"),
            F.col("delay_secs").cast("double").alias("label"),
        )
    )


def delay_pipeline(reg: float = 0.1) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["route_key", "stop_key"], outputCols=["route_idx", "stop_idx"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["route_idx", "stop_idx"], outputCols=["route_vec", "stop_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0),
    ])


OUTPUT = ("source string, route_id string, trip_id string, service_date date, stop_sequence bigint, "
          "stop_id string, delay_secs bigint, predicted_delay_secs double, split string")


def train_and_score(obs: DataFrame) -> DataFrame:
    """Fit on the training dates and score every observation.

    Returns the observation keys with ``delay_secs``, ``predicted_delay_secs``
    and ``split`` ('train' or 'live').  With a single service date there is no
    live day and every row trains; with no rows the result is empty.
    """
    dates = obs.select("service_date").distinct().count()
    if dates == 0:
        return obs.sparkSession.createDataFrame([], OUTPUT)
    last = obs.agg(F.max("service_date")).first()[0]
    train = obs.where(F.col("service_date") < F.lit(last)) if dates > 1 else obs
    model = delay_pipeline().fit(train)
    live = F.col("service_date") == F.lit(last) if dates > 1 else F.lit(False)
    return model.transform(obs).select(
        "source", "route_id", "trip_id", "service_date", "stop_sequence", "stop_id", "delay_secs",
        F.col("prediction").alias("predicted_delay_secs"),
        F.when(live, F.lit("live")).otherwise(F.lit("train")).alias("split"),
    )
