"""Tests that large batches are shuffled only once and irrelevant rows are filtered out before the shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dialframe import Tables, sql_api
from dialframe.jobs import answer_store
from dialframe.jobs.merging import TASK_ROWS_SETTING, aggregate_max_per_key
from dialframe.operators.cohorts import CohortFilter
from dialframe.operators.exports import wide_export
from dialframe.operators.staging import create_literal_df
from dialframe.sources.warehouse import id_range_partitioned_table
from dialframe.streaming import answers, intake
from tests.builders import (
    to_multiset,
    jan,
    plan_of,
    settings,
    count_shuffled_rows,
    shuffles_of_stored_rows,
    make_survey_tables,
    table,
)

QUESTIONS = [(number, f"q{number}", "", number) for number in range(1, 101)]
BULK_ANSWERS = [
    (respondent, number, "a", jan(5))
    for respondent in (1, 2)
    for number in range(1000, 2000)
]


def test_skewed_key_is_split_across_tasks_and_joined_to_lookup(spark, warehouse):
    schema = "id bigint, part int, value int"
    skewed_rows = [(1, part, value) for part in (None, *range(200)) for value in (1, 2)]
    df = create_literal_df(
        spark,
        [*skewed_rows, (-50_000, 1, None), (50_000, None, 3), (None, 1, 4)],
        schema,
    )
    lookup_df = create_literal_df(
        spark, [(1, "one"), (50_000, None), (2, "unused")], "id bigint, name string"
    )
    with settings(spark, {TASK_ROWS_SETTING: "20"}):
        result_df = aggregate_max_per_key(
            warehouse.snapshot(),
            id_range_partitioned_table("t", schema, "id"),
            df,
            ["id", "part"],
            lookup_df,
        )
    expected = [
        *((1, part, 2, ["one"]) for part in (None, *range(200))),
        (-50_000, 1, None, []),
    ]
    assert to_multiset(result_df, "id", "part", "value", "matches.name") == to_multiset(
        [*expected, (50_000, None, 3, [None])]
    )
    assert (
        max(
            to_multiset(result_df.select(F.spark_partition_id().alias("task"))).values()
        )
        < 100
    )


def test_fieldwork_progress_shuffles_batch_once(spark, warehouse):
    job = answers.FieldworkProgress(
        warehouse, make_survey_tables(spark, QUESTIONS, [1, 2], [])
    )
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8"}),
        shuffles_of_stored_rows(spark) as shuffle_row_counts,
        warehouse.transaction() as transaction,
    ):
        job.store(
            transaction,
            table(spark, "question_answer", [*BULK_ANSWERS, (3, 1, "early", jan(5))]),
        )
    assert to_multiset(warehouse.read_values(answers.FIELDWORK_HOURS)) == to_multiset(
        [(1, jan(5), len(BULK_ANSWERS), 0, 2)]
    )
    assert to_multiset(warehouse.read(job.waiting), "answer") == to_multiset(
        [("early",)]
    )
    assert len(BULK_ANSWERS) <= sum(shuffle_row_counts) < 1.1 * len(BULK_ANSWERS)


def test_merge_latest_deduplicates_and_writes_with_one_shuffle(
    spark, warehouse, at_scale
):
    with shuffles_of_stored_rows(spark) as shuffle_row_counts:
        answer_store.merge_latest(
            warehouse, table(spark, "question_answer", BULK_ANSWERS)
        )
    assert to_multiset(
        warehouse.read_values(answer_store.LATEST_ANSWERS)
    ) == to_multiset((*row, "first") for row in BULK_ANSWERS)
    assert len(BULK_ANSWERS) <= sum(shuffle_row_counts) < 1.1 * len(BULK_ANSWERS)


def test_merge_latest_rewrites_only_changed_partitions_under_skew(
    spark, warehouse, at_scale
):
    target_table = answer_store.LATEST_ANSWERS
    unchanged_row = (20_000, 1, "same", jan(2))
    first_batch = [
        (1, 1, "old", jan(2)),
        (1, 2, None, None),
        (2, 1, "kept", None),
        unchanged_row,
    ]
    second_batch = [
        (1, 1, None, jan(3)),
        (1, 1, "older", jan(1)),
        (1, 2, None, None),
        (40_000, 1, None, None),
        unchanged_row,
    ]
    with settings(spark, {TASK_ROWS_SETTING: "2"}):
        answer_store.merge_latest(
            warehouse, table(spark, "question_answer", first_batch)
        )
        folders_before = warehouse.snapshot().folders(target_table, {("1",)})
        answer_store.merge_latest(
            warehouse, table(spark, "question_answer", second_batch)
        )
    assert (
        folders_before
        and warehouse.snapshot().folders(target_table, {("1",)}) == folders_before
    )
    changed_rows = [
        (1, 1, None, jan(3), "updated"),
        (40_000, 1, None, None, "inserted"),
    ]
    assert to_multiset(warehouse.read_values(target_table)) == to_multiset(
        [*changed_rows, *((*row, "first") for row in first_batch[1:])]
    )


def test_answer_ingestion_shuffles_batch_once(spark, warehouse, at_scale):
    job = intake.AnswerIngestion(warehouse, table(spark, "dj_record", [(7, 70)]))
    batch_df = intake.union_answers_and_details(
        table(spark, "question_answer", BULK_ANSWERS),
        table(spark, "dj_record_ext", [(1, 7)]),
    )
    with (
        shuffles_of_stored_rows(spark) as shuffle_row_counts,
        warehouse.transaction() as transaction,
    ):
        job.store(transaction, batch_df)
    states = to_multiset(
        intake.get_answer_states(warehouse.snapshot()), "state", "dj_id"
    )
    assert states == {("accepted", 70): 1000, ("waiting", None): 1000}
    assert len(BULK_ANSWERS) <= sum(shuffle_row_counts) < 1.1 * len(BULK_ANSWERS)


def test_cohort_counts_filter_unrelated_answers_before_shuffle(spark, warehouse):
    respondents = list(range(1, 301))
    questions = [*QUESTIONS[:3], (4, "another survey's", "", 3)]
    links = [(1, 1), (2, 1), (3, 1), (4, 2)]
    tables = make_survey_tables(
        spark, questions, respondents, [], app_question_staff=links
    )
    job = answers.CohortCounts(
        warehouse, tables, [CohortFilter(1, "yes"), CohortFilter(2, "no")], show=3
    )
    unrelated_answers = [
        (respondent, number, "a")
        for respondent in respondents
        for number in range(1000, 1050)
    ]
    batch_df = table(
        spark,
        "question_answer",
        [*unrelated_answers, (1, 2, "no"), (1, 3, "sat1"), (1, 4, "not asked")],
    )
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}),
        shuffles_of_stored_rows(spark) as shuffle_row_counts,
        warehouse.transaction() as transaction,
    ):
        job.store(transaction, batch_df)
    assert to_multiset(warehouse.read_values(answers.COHORT_COUNTS)) == to_multiset(
        [(1, "sat1", 1, 0, 1)]
    )
    assert 0 < sum(shuffle_row_counts) < len(unrelated_answers) / 2


def test_sql_export_avoids_shuffling_unanswered_questions_and_sort_merge_join_on_app_id(
    spark,
):
    spark = spark.newSession()
    respondents = list(range(100))
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "20k",
        },
    ):
        sql_api.register_table_functions(
            make_survey_tables(spark, QUESTIONS, respondents, [(1, 2, "a", jan(5))])
        )
        export_df = spark.sql("SELECT * FROM survey_export()")
        rows = export_df.collect()
    assert len(rows) == len(respondents) * len(QUESTIONS)
    assert count_shuffled_rows(export_df) < len(rows) / 4
    assert "SortMergeJoin [app_id" not in plan_of(export_df)


@pytest.mark.parametrize("repeated_links", [False, True])
def test_sql_export_matches_wide_export_including_blanks(
    spark, odd_dir, repeated_links
):
    spark = spark.newSession()
    tables = Tables(spark, odd_dir)
    if repeated_links:
        answer_rows = [
            (1, 2, "a"),
            (2, 3, "b"),
            *((3, 1, f"c{number}") for number in range(25)),
            (3, 2, "d"),
            (4, 0, "e"),
        ]
        links = [(0, 1), (1, 1), (1, 1), (2, 1), (3, 1)]
        questions = [(0, None, "", 0), *QUESTIONS[:3]]
        tables = make_survey_tables(
            spark, questions, [1, 2, 3, 4, 5], answer_rows, app_question_staff=links
        )
    sql_api.register_table_functions(tables)
    assert to_multiset(spark.sql("SELECT * FROM survey_export()")) == to_multiset(
        wide_export(tables)
    )
