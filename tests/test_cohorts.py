"""Tests for cohort statistics through the Python and SQL APIs, and for the other SQL functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dialframe import Tables, sql_api
from dialframe.functions.dates import shift
from dialframe.operators import cohorts, exports, interviews, tabulation
from dialframe.operators.codes import with_zone_outcome
from dialframe.operators.dictionary import (
    lookup_outcome,
    translate,
    with_answer_name,
    with_tag,
)
from dialframe.operators.respondents import ALL_JOBS
from dialframe.operators.staging import create_literal_df
from dialframe.sources.remote import STATS_SCHEMA, RemoteView
from tests.builders import (
    LARGE_SCALE_SETTINGS,
    ANSWER_DICTIONARY_ROWS,
    to_multiset,
    plan_of,
    settings,
    count_shuffled_rows,
    make_survey_tables,
)

QUESTIONS = [
    (question_id, f"q{question_id}", f"Question {question_id}", question_id)
    for question_id in (1, 2, 3)
]
ANSWERS_BY_RESPONDENT = {
    1: ["a", "n", "r"],
    2: ["a", "r", "n"],
    3: ["r", "n", "zz"],
    4: ["a", "n"],
    5: ["a", "n", "twice"],
    6: ["o'k", "", "r"],
}
LABELS = "Первый вариант;Нет"


@pytest.fixture(scope="module")
def tables(spark):
    """Build survey tables where respondent 5, the only one in job 2, has an answer with duplicate dictionary entries."""
    answers = [
        (respondent_id, question_id, answer)
        for respondent_id, responses in ANSWERS_BY_RESPONDENT.items()
        for question_id, answer in enumerate(responses, start=1)
    ]
    return make_survey_tables(
        spark,
        QUESTIONS,
        list(ANSWERS_BY_RESPONDENT),
        answers,
        dj=[(1,), (2,)],
        dj_record=[
            (respondent_id, 2 if respondent_id == 5 else 1)
            for respondent_id in ANSWERS_BY_RESPONDENT
        ],
        question_answer_locale=[
            *ANSWER_DICTIONARY_ROWS,
            ("twice", "Другое"),
            ("twice", "Другое"),
            ("o'k", "О'кей"),
            ("void", ""),
        ],
    )


@pytest.fixture(scope="module")
def sql(spark, tables, tmp_path_factory):
    view_path = str(tmp_path_factory.mktemp("remote") / "view")
    create_literal_df(spark, [(1, 2, 30), (2, 0, 5)], STATS_SCHEMA).write.parquet(
        view_path
    )
    sql_api.register_table_functions(tables, RemoteView("parquet", {"path": view_path}))
    return lambda statement, *arguments: spark.sql(
        statement, dict(zip("abcde", arguments, strict=False))
    )


@pytest.mark.parametrize(
    ("condition", "filters", "labels", "expected"),
    [
        ("intersect all", "1;2", LABELS, [(1, "Да"), (0, None)]),
        (" UNION ", "1;2", LABELS, [(1, "Да"), (1, "Нет"), (1, None), (0, None)]),
        ("except", "1;2", f"{LABELS};Другое", [(1, None)]),
        ("intersect", "1;2", "О'кей", [(1, "Да")]),
        ("union", "1;2", "Да;Другое", []),
    ],
)
def test_python_and_sql_return_expected_statistics(
    tables, sql, condition, filters, labels, expected
):
    rows = cohorts.compute_answer_stats(
        tables, 1, 3, condition, filters, labels
    ).rows.collect()
    assert to_multiset(
        (row.answers_count, row.answer_name) for row in rows
    ) == to_multiset(expected)
    sql_df = sql(
        "SELECT * FROM cohort_stats(1, 3, :a, :b, :c) WHERE failure IS NULL",
        condition,
        filters,
        labels,
    )
    assert to_multiset(sql_df.drop("failure")) == to_multiset(rows)


def test_ambiguous_answer_fails_only_its_job(tables, sql):
    stats = cohorts.compute_answer_stats(
        tables, ALL_JOBS, 3, "intersect", [1, 2], LABELS.split(";")
    )
    assert set(to_multiset(stats.rows, "dj_id")) == {(1,)}
    assert to_multiset(stats.failures) == to_multiset([(2, "Ambiguous answer: twice")])
    sql_df = sql(
        "SELECT dj_id, failure FROM cohort_stats('all', 3, 'intersect', '1;2', :a)",
        LABELS,
    )
    assert to_multiset(sql_df) == to_multiset([(1, None), (1, None)]) + to_multiset(
        stats.failures
    )


def test_ambiguous_label_fails_every_job(tables, sql):
    failures_df = cohorts.compute_answer_stats(
        tables, ALL_JOBS, 3, "union", "1", "Другое"
    ).failures
    assert to_multiset(failures_df) == to_multiset(
        [(1, "Ambiguous label: Другое"), (2, "Ambiguous label: Другое")]
    )
    assert to_multiset(
        sql("SELECT dj_id, failure FROM cohort_stats('all', 3, 'union', '1', 'Другое')")
    ) == to_multiset(failures_df)


def test_ambiguous_tag_label_or_timezone_resolves_to_null(spark, tables):
    def make_input_df(column: str, *values: str):
        return create_literal_df(spark, zip(values), f"{column} string")

    answer_names_df = with_answer_name(
        make_input_df("answer", "r", "twice", "zz"), tables.dictionary
    )
    assert to_multiset(
        answer_names_df.select("answer_name", lookup_outcome())
    ) == to_multiset([("Да", "matched"), (None, "ambiguous"), (None, "unknown")])
    tags_df = with_tag(make_input_df("label", "Да", "Другое", "zz"), tables.dictionary)
    assert to_multiset(tags_df.select("tag", lookup_outcome())) == to_multiset(
        [("r", "matched"), (None, "ambiguous"), ("", "unknown")]
    )
    timezones_df = with_zone_outcome(
        make_input_df("timezone", "5", "7", "zz"), tables.code_book
    )
    assert to_multiset(timezones_df, "zone", "outcome") == to_multiset(
        [("YEKT", "matched"), (None, "ambiguous"), ("MSK", "default")]
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ((None, 3, "union", "1", "Да"), cohorts.MISSING_ARGUMENT),
        ((1, None, "union", "1", "Да"), cohorts.MISSING_ARGUMENT),
        ((1, 3, " ", "1", "Да"), cohorts.MISSING_ARGUMENT),
        ((1, 3, "union", "", "Да"), cohorts.MISSING_ARGUMENT),
        ((1, 3, "union", "1", None), cohorts.MISSING_ARGUMENT),
        ((1, 3, "union; drop", "1", "Да"), "must be intersect"),
    ],
)
def test_rejects_invalid_arguments(tables, sql, arguments, message):
    with pytest.raises(ValueError, match=message):
        cohorts.compute_answer_stats(tables, *arguments)
    with pytest.raises(Exception, match=message):
        sql("SELECT * FROM cohort_stats(:a, :b, :c, :d, :e)", *arguments).collect()


def test_reports_invalid_requests_and_evaluates_valid_ones(tables):
    requests = [
        ("except", "a", "n"),
        ("except", "a", "n"),
        ("xor", "a", "n"),
        ("union", " ", "n"),
        (None, "a", "n"),
    ]
    result = cohorts.evaluate_cohort_requests(
        tables,
        create_literal_df(
            tables.spark, requests, "set_operator string, tag_1 string, tag_2 string"
        ),
    )
    assert to_multiset(result.rows) == to_multiset(
        [(1, "except", "a", "n", "zz", 1, 1)]
    )
    assert to_multiset(result.failures, "reason") == {
        ("Unknown operator",): 1,
        (cohorts.MISSING_ARGUMENT,): 2,
    }


@pytest.mark.parametrize(
    "report", [tabulation.toplines, interviews.quality_flags, exports.long_export]
)
def test_single_job_report_matches_filtered_full_report(spark, odd_dir, report):
    tables = Tables(spark, odd_dir)
    expected = to_multiset(report(tables).filter("dj_id = 1"))
    assert expected and to_multiset(report(tables, job=1)) == expected


def test_tag_filter_is_pushed_down_to_scan(spark, small_dir):
    flags_df = cohorts.filter_flags(
        Tables(spark, small_dir),
        [cohorts.CohortFilter(1, "yes"), cohorts.CohortFilter(2, "no")],
    )
    assert "In(answer, [no,yes])" in plan_of(flags_df)


def test_export_and_counters_from_sql(tables, sql):
    assert to_multiset(sql("SELECT * FROM survey_export(2)")) == to_multiset(
        exports.wide_export(tables, 2)
    )
    assert to_multiset(sql("SELECT * FROM job_counters(1)")) == to_multiset(
        [(1, 2, 30)]
    )
    assert sql("SELECT * FROM job_counters()").count() == 2


def test_sql_scalar_functions_match_dataframe_operators(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    for _ in range(2):
        sql_api.register_scalar_functions(tables)
    translated_df = translate(tables.answers, tables.dictionary)
    assert (
        translated_df.filter("NOT translate_answer(answer) <=> answer_text").collect()
        == []
    )
    sql_expr = F.expr(
        "shift_time(ts, shift_by.months, shift_by.days, shift_by.micros, is_forward)"
    )
    assert (
        tables.activity.filter(
            ~sql_expr.eqNullSafe(shift("ts", "shift_by", "is_forward"))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "call", ["survey_export(1)", "cohort_stats(1, 1, 'union', '1', 'Да')"]
)
def test_registration_is_lazy_and_single_job_query_shuffles_only_its_answers(
    spark, tmp_path, call
):
    spark = spark.newSession()
    num_other_answers = 20_000
    answers = [(1, 1, "r"), *((2, 1, f"text {i}") for i in range(num_other_answers))]
    tables = make_survey_tables(
        spark, QUESTIONS, [1, 2], answers, dj=[(1,), (2,)], dj_record=[(1, 1), (2, 2)]
    )
    tables.answers.write.parquet(f"{tmp_path}/answers")
    tables = tables.replace(question_answer=spark.read.parquet(f"{tmp_path}/answers"))
    get_spark_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_spark_job_id = max(get_spark_job_ids())
    sql_api.register_table_functions(tables)
    assert max(get_spark_job_ids()) == last_spark_job_id

    with settings(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        result_df = spark.sql(f"SELECT * FROM {call}")
        assert result_df.collect()
    assert 0 < count_shuffled_rows(result_df) < num_other_answers / 10
