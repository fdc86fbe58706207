"""Predicting pipeline-run failures from the pipeline, its trigger type and start time.

A Spark ML pipeline (one-hot categories plus hour and weekday, regularised logistic
regression, so the scores stay calibrated probabilities) is trained on the earlier runs
and scored on the later ones, so the reported scores are held-out predictions. Training
is distributed; only the time cut-off (one quantile) comes back to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.operators.inventory import latest_runs, run_records

FINISHED = ("Succeeded", "Failed", "Cancelled")
CATEGORIES = ("workspace", "pipelineName", "invokedBy_invokedByType", "weekday", "hour")


def run_features(raw: DataFrame) -> DataFrame:
    """Finished runs (latest state) with their label and categorical features."""
    runs = latest_runs(run_records(raw)).where(
        F.col("status").isin(*FINISHED) & F.col("runStart").isNotNull())
    return runs.select(
        "runId", "workspace", "pipelineName",
        F.coalesce("invokedBy_invokedByType", F.lit("(none)")).alias("invokedBy_invokedByType"),
        "runStart",
        F.date_format("runStart", "E").alias("weekday"),
        F.hour("runStart").cast("string").alias("hour"),
        (F.col("status") == "Failed").cast("double").alias("label"))


def run_failure_classifier(raw: DataFrame, train_share: float = 0.8,
                           reg: float = 0.05) -> DataFrame:
    """Held-out failure scores: one row per run in the latest ``1 - train_share`` of
    start times, with its outcome, failure probability and predicted outcome."""
    data = run_features(raw).withColumn("t", F.unix_micros("runStart"))
    cutoff = data.approxQuantile("t", [train_share], 0.001)[0]
    train, test = data.where(F.col("t") <= cutoff), data.where(F.col("t") > cutoff)
    stages = [StringIndexer(inputCols=list(CATEGORIES),
                            outputCols=[f"{c}_i" for c in CATEGORIES], handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORIES],
                                outputCols=[f"{c}_v" for c in CATEGORIES],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORIES],
                                  outputCol="features"))
    stages.append(LogisticRegression(maxIter=100, regParam=reg))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    return scored.select(
        "runId", "workspace", "pipelineName", "invokedBy_invokedByType", "runStart",
        F.col("label").cast("boolean").alias("failed"),
        vector_to_array("probability")[1].alias("failure_probability"),
        (F.col("prediction") == 1.0).alias("predicted_failed"))
