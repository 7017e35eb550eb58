"""Machine learning plans that train models on earlier loads and apply them to later ones."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialframe.models import imputation, propensity, segments, themes
from dialframe.operators.staging import run_concurrently, stage
from dialframe.plans.common import ANSWERS_SQL, CONTACTS_SQL, logger
from dialframe.sources.files import HadoopPath, unique_work_dir
from dialframe.sources.tables import Tables
from dialframe.sources.warehouse import Warehouse

# Contacts loaded on or after this date are held out from training.
HOLDOUT_START_DATE = date(2023, 10, 1)


def _report_holdout_metrics(output_dir: HadoopPath, metrics: dict) -> None:
    (output_dir / "quality.json").write_text(json.dumps(metrics))
    logger.info(
        "Quality on the held-out loads, also kept in %s: %s", output_dir.path, metrics
    )


def completion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the completion probability of the holdout contacts, and save the model and its evaluation metrics."""
    features_df = propensity.call_features(Tables(spark, data_dir))
    is_holdout = F.col("load_month") >= HOLDOUT_START_DATE
    output_dir = HadoopPath(spark, unique_work_dir(spark, "propensity"))
    model = propensity.train(features_df.filter(~is_holdout))
    scored_df = stage(propensity.score(model, features_df.filter(is_holdout)))
    run_concurrently(
        spark,
        lambda: model.save((output_dir / "model").path),
        lambda: _report_holdout_metrics(output_dir, propensity.quality(scored_df)),
    )
    return scored_df


HELD_OUT_CALLS_SQL = f"""{CONTACTS_SQL}
SELECT id, CASE WHEN status = 'DONE' THEN true
                WHEN status IN ('PARTIAL', 'REFUSED', 'NO_ANSWER', 'BUSY', 'WRONG_NUMBER') THEN false END AS completed
FROM contacts WHERE NOT archive AND load_month >= DATE '{HOLDOUT_START_DATE}'
"""


def impute_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ratings, and also predict the holdout respondents' ratings to measure accuracy."""
    features_df = imputation.build_rating_features(Tables(spark, data_dir))
    is_training_row = F.isnotnull("rating") & (F.col("load_month") < HOLDOUT_START_DATE)
    imputed_df = stage(
        imputation.impute_ratings(
            features_df.filter(is_training_row), features_df.filter(~is_training_row)
        )
    )
    _report_holdout_metrics(
        HadoopPath(spark, unique_work_dir(spark, "imputation")),
        imputation.accuracy(imputed_df),
    )
    return imputed_df


HELD_OUT_RATINGS_SQL = f"""{ANSWERS_SQL}, rated AS (
  SELECT dj_record_ext_id,
         first(answer ORDER BY createdate DESC NULLS LAST, answer DESC NULLS LAST) FILTER (sort_order = 3) AS last_word
  FROM given GROUP BY ALL
)
SELECT dj_record_ext_id, if(regexp_full_match(last_word, 'sat[1-5]'), last_word, NULL) AS rating
FROM rated JOIN respondents USING (dj_record_ext_id) WHERE rating IS NULL OR load_month >= DATE '{HOLDOUT_START_DATE}'
"""


def respondent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each questionnaire's respondents into five segments, and write the segment profiles."""
    segmentation = segments.segment_respondents(Tables(spark, data_dir))
    with Warehouse.scratch(spark, "segments").transaction() as transaction:
        transaction.append(segments.SEGMENT_PROFILES, segmentation.profiles)
    return segmentation.members


ANSWER_VECTORS_SQL = f"""{ANSWERS_SQL}
SELECT dj_record_ext_id, app_id, list(question_id || '=' || answer ORDER BY question_id) AS options
FROM coded GROUP BY ALL
"""


def open_answer_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct free-text answers per question with their main theme, its label, and all theme tags."""
    return themes.find_themes(Tables(spark, data_dir)).answers
