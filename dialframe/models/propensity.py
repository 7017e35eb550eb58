"""Predict interview completion using logistic regression on region, age band, zone and local hour."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialframe.operators.codes import DONE, offset_hours, with_status, with_zone
from dialframe.operators.respondents import live
from dialframe.operators.staging import create_literal_df, stage
from dialframe.sources.tables import Tables

# Statuses of calls that were made and didn't end in a completed interview.
UNSUCCESSFUL = ("PARTIAL", "REFUSED", "NO_ANSWER", "BUSY", "WRONG_NUMBER")

_FEATURES = ["region", "age_band", "zone", "local_hour"]


def call_features(tables: Tables) -> DataFrame:
    """Return features and the ``completed`` label for live detail rows. The label is null until a call has an outcome."""
    details = with_zone(
        with_status(live(tables.details), tables.code_book), tables.code_book
    )
    status = F.col("status")
    return details.select(
        "id",
        "load_month",
        F.when(status.isin(DONE, *UNSUCCESSFUL), status == DONE).alias("completed"),
        F.lower(F.trim("dop2")).alias("region"),
        F.trim("dop3").alias("age_band"),
        "zone",
        F.pmod(F.hour("callafterdate") + offset_hours(), 24)
        .cast("string")
        .alias("local_hour"),
    )


def train(calls: DataFrame, l2_penalty: float = 5.0) -> PipelineModel:
    """Fit the model on calls that have an outcome. ``l2_penalty`` shrinks rare feature values towards the average.

    Calls are pre-aggregated into weighted rows, so the optimiser iterates over feature combinations rather than calls.
    """
    # One pseudo-observation per class keeps the fit defined when the training data is empty or has a single class.
    pseudo_counts = create_literal_df(
        calls.sparkSession, [(True, 1), (False, 1)], "completed boolean, count bigint"
    )
    call_counts = (
        calls.dropna(subset="completed").groupBy(*_FEATURES, "completed").count()
    )
    hasher = FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=2**15)
    training_df = hasher.transform(
        call_counts.unionByName(pseudo_counts, allowMissingColumns=True)
    )
    training_df = stage(
        training_df.select(
            "features", "count", F.col("completed").cast("double").alias("label")
        )
    )
    total_weight = training_df.agg(F.sum("count")).first()[0]
    regression = LogisticRegression(
        weightCol="count",
        regParam=l2_penalty / total_weight,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    return PipelineModel([hasher, regression.fit(training_df)])


def score(model: PipelineModel, calls: DataFrame) -> DataFrame:
    """Predict each contact's completion probability. Null and unseen feature values do not contribute to the score."""
    return model.transform(calls).select(
        "id", "completed", vector_to_array("probability")[1].alias("score")
    )


def quality(predictions: DataFrame) -> dict[str, float | None]:
    """Return ROC AUC and calibration metrics for the calls with a known outcome."""
    labeled = predictions.dropna(subset="completed").select(
        "score", F.col("completed").cast("double").alias("label")
    )
    num_calls, completion_rate, mean_score = labeled.agg(
        F.count("*"), F.avg("label"), F.avg("score")
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labeled)
        if num_calls and 0 < completion_rate < 1
        else None
    )
    return {
        "calls": num_calls,
        "completed_share": completion_rate,
        "mean_score": mean_score,
        "area_under_roc": auc,
    }
