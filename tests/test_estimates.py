"""Check that sketches, samples and models stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from dialframe import Tables
from dialframe.models import propensity, segments, themes
from dialframe.operators import interviews, sketches
from dialframe.operators.respondents import RESPONDENT_KEY
from dialframe.plans import cohorts, learning, tabulation
from tests.builders import DONE_ID, to_multiset, make_survey_tables, make_tables
from tests.compare import connect_duckdb


def join_with_exact(
    result_df, data_dir: str, sql: str, join_keys: list[str]
) -> pd.DataFrame:
    """Join the result one-to-one with the exact SQL result, suffixing its overlapping columns with ``_exact``."""
    actual = result_df.toArrow().to_pandas(date_as_object=False)
    exact = connect_duckdb(data_dir).sql(sql).df()
    joined = actual.merge(exact, on=join_keys, suffixes=("", "_exact"), validate="1:1")
    assert len(joined) == len(actual) == len(exact) > 0
    return joined


def assert_within_error_bounds(errors: pd.Series, sizes: pd.Series) -> None:
    normalized_errors = errors.abs() / np.maximum(0.05 * sizes, 2)
    assert (normalized_errors <= 1).mean() >= 0.99 and normalized_errors.max() <= 3


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_cohort_sizes_are_within_error_bounds(spark, data_dir):
    join_keys = ["app_id", "question_a", "tag_a", "question_b", "tag_b"]
    joined = join_with_exact(
        cohorts.approx_cohort_sizes(spark, data_dir),
        data_dir,
        cohorts.EXACT_COHORT_SIZES_SQL,
        join_keys,
    )
    for column in ("union_size", "intersect_size", "except_size"):
        assert_within_error_bounds(
            joined[column] - joined[f"{column}_exact"], joined["union_size_exact"]
        )


def test_cohort_sizes_when_cardinality_exceeds_sketch_capacity(spark):
    ids = spark.range(90_000)
    base_tables = make_survey_tables(spark, [(1, "q1"), (2, "q2")], [1], [])
    answers = ids.selectExpr(
        "id AS dj_record_ext_id",
        "explode(array(1L, 2L)) AS question_id",
        "'r' AS answer",
        "timestamp_ntz'2024-01-01' AS createdate",
    )
    tables = base_tables.replace(
        dj_record=base_tables.records.drop("id").join(ids),
        dj_record_ext=base_tables.details.drop("id")
        .join(ids)
        .withColumn("dj_record_id", F.col("id")),
        question_answer=answers.where("dj_record_ext_id % (question_id + 1) = 0"),
    )
    [row] = sketches.estimate_cohort_sizes(
        sketches.filter_sketches(tables).checkpoint()
    ).collect()
    assert (row.union_size, row.intersect_size, row.except_size) == pytest.approx(
        (60_000, 15_000, 15_000), abs=3000
    )


def test_interview_duration_percentiles_are_within_rank_error(spark, data_dir):
    joined = join_with_exact(
        tabulation.approx_interview_durations(spark, data_dir),
        data_dir,
        tabulation.SORTED_DURATIONS_SQL,
        ["dj_id"],
    )
    for row, percentile in product(joined.itertuples(), (25, 50, 75, 90)):
        durations, estimate, count = (
            list(row.seconds),
            getattr(row, f"p{percentile}"),
            row.interviews,
        )
        ranks = range(
            bisect_left(durations, estimate) + 1, bisect_right(durations, estimate) + 1
        )
        assert count == len(durations)
        assert any(
            abs(rank - percentile * count / 100) <= 0.01 * count + 1 for rank in ranks
        )


def test_recheck_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    tables = make_survey_tables(spark, [], list(range(2030)), [])

    def sample_respondent_ids(source: Tables, seed: int) -> set[int]:
        return {
            row[RESPONDENT_KEY]
            for row in interviews.recheck_sample(source, 0.1, seed)
            .where("picked")
            .collect()
        }

    sampled_ids = sample_respondent_ids(tables, seed=1)
    assert len(sampled_ids) == 203
    assert (
        0.35 < np.mean([respondent_id < 1015 for respondent_id in sampled_ids]) < 0.65
    )
    assert (
        sample_respondent_ids(
            tables.replace(dj_record_ext=tables.details.repartition(5)), seed=1
        )
        == sampled_ids
    )
    assert sample_respondent_ids(tables, seed=2) != sampled_ids


def test_propensity_ranks_held_out_calls(spark, medium_dir):
    scored_df = learning.completion_propensity(spark, medium_dir)
    metrics = propensity.quality(scored_df)
    assert metrics["calls"] >= 500 and metrics["area_under_roc"] >= 0.64
    assert metrics["mean_score"] == pytest.approx(metrics["completed_share"], abs=0.07)


def test_saved_model_trained_on_single_class_scores_unseen_values(spark, tmp_path):
    training_tables = make_tables(
        spark,
        dj_record_ext=[
            {"id": n, "cause_codes_id": DONE_ID, "dop2": "north"} for n in range(3)
        ],
    )
    propensity.train(propensity.call_features(training_tables)).save(
        str(tmp_path / "model")
    )
    scoring_tables = make_tables(
        spark,
        dj_record_ext=[
            {"id": 7, "dop2": "elsewhere", "load_month": date(2024, 1, 1)},
            (8,),
        ],
    )
    scored_rows = propensity.score(
        PipelineModel.load(str(tmp_path / "model")),
        propensity.call_features(scoring_tables),
    ).collect()
    assert [0 < row.score < 1 for row in scored_rows] == [True, True]


def test_imputed_ratings_beat_majority_class_baseline(spark, medium_dir):
    ratings = (
        learning.impute_missing_ratings(spark, medium_dir)
        .toArrow()
        .to_pandas()
        .dropna(subset="rating")
    )
    assert (ratings.predicted == ratings.rating).mean() >= ratings.rating.value_counts(
        normalize=True
    ).max() + 0.15


def test_segments_converge_to_compact_clusters(spark, medium_dir):
    joined = join_with_exact(
        learning.respondent_segments(spark, medium_dir),
        medium_dir,
        learning.ANSWER_VECTORS_SQL,
        [RESPONDENT_KEY, "app_id"],
    )
    joined["vector"] = joined.options.map("|".join)
    assert (joined.coded_answers == joined.options.map(len)).all()
    assert joined.groupby(["app_id", "vector"]).segment.nunique().max() == 1
    assert joined.app_id.value_counts().max() >= 500
    for _, app_df in joined.groupby("app_id"):
        vectors = app_df.vector.str.get_dummies("|").astype(float)
        centroids = vectors.groupby(app_df.segment).mean()
        distances = ((vectors.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assigned_distances = distances[
            np.arange(len(app_df)), centroids.index.get_indexer(app_df.segment)
        ]
        assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
        if len(app_df) >= 500:
            assert list(centroids.index) == [1, 2, 3, 4, 5]
            assert (
                assigned_distances.sum()
                <= 0.85 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
            )


def test_segments_do_not_depend_on_partitioning(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    repartitioned_tables = tables.replace(question_answer=tables.answers.repartition(7))
    baseline, repartitioned = (
        segments.segment_respondents(source, seed=4)
        for source in (tables, repartitioned_tables)
    )
    assert to_multiset(baseline.members) == to_multiset(repartitioned.members)
    sizes = baseline.profiles.select("app_id", "segment", "segment_size").distinct()
    assert to_multiset(sizes) == to_multiset(
        baseline.members.groupBy("app_id", "segment").count()
    )


def test_themes_match_topics_and_ignore_filler_phrases(spark):
    # These complaints are synthetic test data.
    topics = {
        "courier parcel van": "arrives late|gets lost|takes detours",
        "price tariff bill": "keeps rising|seems unfair|eats savings",
        "signal network reception": "drops often|stays weak|fades indoors",
        "app menu screen": "freezes daily|forgets passwords|loads slowly",
        "clerk adviser manager": "sounds rude|ignores callers|mumbles excuses",
        "office lobby counter": "closes early|looks dirty|feels cramped",
    }
    topic_by_answer = {
        f"{prefix}{subject} {complaint}{suffix}": subjects
        for subjects, complaints in topics.items()
        for prefix, subject, complaint, suffix in product(
            ["", "Frankly speaking, ", "well the "],
            subjects.split(),
            complaints.split("|"),
            ["", "; nothing else"],
        )
    }
    rows = [
        (1, 1, answer)
        for answer in [
            *topic_by_answer,
            "r;n",
            "7",
            None,
            "r;some note",
            "unrelated remark",
            "van gets lost, bill seems unfair",
        ]
    ]
    result_by_answer = {
        row.answer: row
        for row in themes.find_themes(
            make_tables(spark, question_answer=rows), "english"
        ).answers.collect()
    }

    assert result_by_answer.keys() == {
        *topic_by_answer,
        "unrelated remark",
        "van gets lost, bill seems unfair",
    }
    assert len(
        {
            (topic, result_by_answer[answer].theme)
            for answer, topic in topic_by_answer.items()
        }
    ) == len(topics)
    assert all(
        topic_by_answer[result_by_answer[answer].label] == topic
        for answer, topic in topic_by_answer.items()
    )
    assert result_by_answer["unrelated remark"].theme is None
    assert set(
        result_by_answer["van gets lost, bill seems unfair"].tags.split(";")
    ) == {
        result_by_answer["van gets lost"].tags,
        result_by_answer["bill seems unfair"].tags,
    }


def test_many_rare_topics_get_distinct_themes(spark):
    words = ["zq" + "".join(letters) for letters in product("abcdefghijkl", repeat=3)][
        :1500
    ]
    topics = [words[start : start + 6] for start in range(0, len(words), 6)]
    topic_by_answer = {
        " ".join(terms): topic[0]
        for topic in topics
        for terms in combinations(topic, 3)
    }
    tables = make_tables(
        spark, question_answer=[(1, 1, answer) for answer in topic_by_answer]
    )
    result_rows = themes.find_themes(tables, "english").answers.collect()
    pairs = {(topic_by_answer[row.answer], row.theme) for row in result_rows}
    assert len(result_rows) == len(topic_by_answer) and len(pairs) == 250
    assert {theme for _, theme in pairs} == set(range(1, 251))
