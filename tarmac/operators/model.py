"""Predicting arrival delay once the departure delay is known.

A Spark ML pipeline: the carrier, origin and destination codes are indexed
and one-hot encoded (codes unseen in training fall into a shared bucket),
then assembled with the departure delay, scheduled hour and weekday into a
feature vector for a linear regression.  Training is distributed (one pass
of normal-equation statistics); scoring is a per-row map inside the scan
stage.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import all_present

MODEL_FIELDS = ["flight_date", "origin", "dest", "carrier", "crs_dep_time", "day_of_week",
                "dep_delay", "arr_delay"]
CODES = ["carrier", "origin", "dest"]
OUTPUT = ["flight_date", "origin", "dest", "carrier", "crs_dep_time", "arr_delay",
          "predicted_delay"]


def model_rows(flights: DataFrame) -> DataFrame:
    """Rows with every model field present, plus the derived numeric inputs."""
    used = flights.where(all_present([f for f in MODEL_FIELDS if f != "day_of_week"])
                         & F.col("day_of_week").isNotNull())
    return used.select(*MODEL_FIELDS,
                       (F.col("crs_dep_time") / 100).cast("int").cast("double").alias("dep_hour"),
                       F.col("day_of_week").cast("double").alias("weekday"))


def delay_pipeline(reg_param: float = 0.01) -> Pipeline:
    index = StringIndexer(inputCols=CODES, outputCols=[f"{c}_idx" for c in CODES],
                          handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[f"{c}_idx" for c in CODES],
                           outputCols=[f"{c}_vec" for c in CODES], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["dep_delay", "dep_hour", "weekday"]
                               + [f"{c}_vec" for c in CODES], outputCol="features")
    regress = LinearRegression(featuresCol="features", labelCol="arr_delay",
                               predictionCol="predicted_delay", regParam=reg_param,
                               elasticNetParam=0.0)
    return Pipeline(stages=[index, onehot, assemble, regress])


def train(rows: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    return delay_pipeline(reg_param).fit(rows)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(*OUTPUT)


def split_by_date(rows: DataFrame, last_training_day: str) -> tuple[DataFrame, DataFrame]:
    cut = F.to_date(F.lit(last_training_day))
    return rows.where(F.col("flight_date") <= cut), rows.where(F.col("flight_date") > cut)


def baseline_mae(train_rows: DataFrame, test_rows: DataFrame) -> DataFrame:
    """Mean absolute error of predicting each (origin, dest, carrier) by its
    mean training delay (the overall training mean for unseen keys)."""
    key_means = train_rows.groupBy("origin", "dest", "carrier").agg(F.avg("arr_delay").alias("_m"))
    overall = train_rows.agg(F.avg("arr_delay")).scalar()
    pred = test_rows.join(key_means, ["origin", "dest", "carrier"], "left")
    return pred.agg(F.avg(F.abs(F.col("arr_delay") - F.coalesce("_m", overall))).alias("mae"))
