"""Impute missing ratings from a respondent's other answers using naive Bayes.

The model is a table of counts, so training is one aggregation and prediction is one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialframe.operators.joins import broadcast_if_small
from dialframe.operators.respondents import (
    RESPONDENT_KEY,
    get_questionnaire_answers,
    keep_latest,
    get_questionnaire_questions,
    recency_key,
    respondents,
)
from dialframe.operators.staging import stage
from dialframe.sources.tables import Tables

# The tags of the five-point satisfaction scale.
RATINGS = ("sat1", "sat2", "sat3", "sat4", "sat5")


def build_rating_features(tables: Tables, sort_order: int = 3) -> DataFrame:
    """Build one feature row per respondent with answers.

    ``rating`` is the latest rating at ``sort_order``, if any. ``clues`` holds the other latest answers as hashed features.
    """
    respondents_df = respondents(tables).select(RESPONDENT_KEY, "app_id", "load_month")
    latest_answers = keep_latest(
        get_questionnaire_answers(
            respondents_df, get_questionnaire_questions(tables), tables.answers
        ),
        "load_month",
        "sort_order",
    )
    is_rating_question = F.col("sort_order").eqNullSafe(sort_order)
    latest_rating = F.max(F.when(is_rating_question, recency_key()))["answer"]
    feature = F.when(
        ~is_rating_question & F.isnotnull("answer"), F.xxhash64("question_id", "answer")
    )
    return stage(
        latest_answers.groupBy(RESPONDENT_KEY, "load_month").agg(
            F.when(latest_rating.isin(*RATINGS), latest_rating).alias("rating"),
            F.collect_list(feature).alias("clues"),
        )
    )


def _rating_counts() -> list[Column]:
    return [F.count_if(F.col("rating") == rating).alias(rating) for rating in RATINGS]


def impute_ratings(
    training_df: DataFrame,
    scoring_df: DataFrame,
    prior_weight: float = 5.0,
    min_support: int = 3,
) -> DataFrame:
    """Train on the labeled rows of ``training_df`` and return actual and ``predicted`` ratings for ``scoring_df``.

    Each feature's rating distribution is smoothed towards the prior with ``prior_weight`` pseudo-counts. Features seen
    fewer than ``min_support`` times, such as most free text, are ignored.
    """
    labeled = training_df.dropna(subset="rating")
    class_counts = labeled.agg(*_rating_counts()).first()
    prior = {
        rating: (class_counts[rating] + 1) / (sum(class_counts) + len(RATINGS))
        for rating in RATINGS
    }

    feature_counts = (
        labeled.select("rating", F.explode("clues").alias("clue"))
        .groupBy("clue")
        .agg(F.count("*").alias("seen"), *_rating_counts())
    )
    log_lifts = (
        F.log(
            (F.col(r) / prior[r] + prior_weight) / (F.col("seen") + prior_weight)
        ).alias(r)
        for r in RATINGS
    )
    model = broadcast_if_small(
        feature_counts.filter(F.col("seen") >= min_support).select("clue", *log_lifts)
    )

    features = scoring_df.select(
        RESPONDENT_KEY, "rating", F.explode_outer("clues").alias("clue")
    ).join(model, "clue", "left")
    class_scores = (
        F.struct(
            (F.zeroifnull(F.sum(r)) + F.log(F.lit(prior[r]))).alias("odds"),
            F.lit(r).alias("tag"),
        )
        for r in RATINGS
    )
    return features.groupBy(RESPONDENT_KEY, "rating").agg(
        F.greatest(*class_scores)["tag"].alias("predicted")
    )


def accuracy(predictions: DataFrame) -> dict[str, float | None]:
    """Return the number of respondents who gave a rating and the prediction accuracy among them."""
    is_correct = (F.col("predicted") == F.col("rating")).cast("double")
    return (
        predictions.agg(
            F.count("rating").alias("rated"), F.avg(is_correct).alias("accuracy")
        )
        .first()
        .asDict()
    )
