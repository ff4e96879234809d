"""Each working disk's daily failure probability, from a logistic regression on its age and model."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.functions.dates import reading_day
from fleetstats.plans.disks import model_key
from fleetstats.session import work_folder
from fleetstats.sources.curated import observations

FEATURES = ["age", "age_unknown", "model_key"]


def disk_days(obs: DataFrame) -> DataFrame:
    """One row per disk and day: whether it failed, its age in 10,000 power-on hours and its model."""
    known = obs.where("serial_number is not null and date is not null")
    days = known.groupBy("serial_number", reading_day(F.col("date")).alias("day")).agg(
        F.coalesce(F.max(F.col("failure") == 1), F.lit(False)).cast("double").alias("failed"),
        (F.max("s9_power_on_hours") / 10_000).alias("hours"),
        F.min("model").alias("model"),
    )
    return days.select(
        "serial_number",
        "day",
        "failed",
        F.coalesce("hours", F.lit(0.0)).alias("age"),
        F.col("hours").isNull().cast("double").alias("age_unknown"),
        F.coalesce(F.concat(F.lit("model "), model_key(F.col("model"))), F.lit("unknown")).alias("model_key"),
    )


def disk_failure_risk(obs: DataFrame, staging: str) -> DataFrame:
    """The failure probability of every disk whose latest day was without a failure.

    The fit minimizes the log loss summed over all disk-days plus half the squared
    coefficients, the intercept left free. Equal disk-days are counted first, so the
    iterations run over distinct ages and models, stored in the folder ``staging``, and
    not over the history. Without any failure every probability is 0.
    """
    days = disk_days(obs)
    days.groupBy("failed", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("weight")).write.parquet(staging)
    cases = obs.sparkSession.read.parquet(staging)
    state = F.max_by(F.struct("failed", *FEATURES), "day").alias("state")
    latest = days.groupBy("serial_number").agg(F.max("day").alias("last_day"), state).where("state.failed = 0")
    latest = latest.select("serial_number", "last_day", "state.*")
    total, failures = cases.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("failed"))).first()
    if not failures:
        return latest.select("serial_number", "last_day", F.lit(0.0).alias("failure_probability"))
    fit = LogisticRegression(
        labelCol="failed", weightCol="weight", regParam=1 / total, standardization=False, maxIter=1000, tol=1e-13
    )
    steps = [
        StringIndexer(inputCol="model_key", outputCol="model_index"),
        OneHotEncoder(inputCol="model_index", outputCol="model_flags", dropLast=False),
        VectorAssembler(inputCols=["age", "age_unknown", "model_flags"], outputCol="features"),
        fit,
    ]
    scored = Pipeline(stages=steps).fit(cases).transform(latest)
    return scored.select("serial_number", "last_day", vector_to_array("probability")[1].alias("failure_probability"))


def disk_failure_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return disk_failure_risk(observations(spark, data_dir), work_folder(spark, "disk_day_cases"))
