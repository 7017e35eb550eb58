from __future__ import annotations

import csv
from pathlib import Path

import pytest

from dialframe import Tables
from dialframe.jobs import export_store
from dialframe.operators import dictionary, exports
from dialframe.operators.ordering import LARGE_GROUP_SETTING
from dialframe.operators.respondents import RESPONDENT_KEY
from tests.builders import (
    ANSWER_DICTIONARY_ROWS,
    to_multiset,
    jan,
    plan_of,
    settings,
    make_survey_tables,
    table,
)

QUESTIONS = [
    (1, "q1", "First", 1, False, jan(10)),
    (2, "q5", "Second", 2, False, jan(10)),
    (3, "q9", "Third", 3, False, jan(10)),
]
ANSWERS = [
    (10, 1, "yes", jan(12)),
    (10, 3, "no", jan(5)),
    (11, 1, "yes", jan(11)),
    (11, 1, "no", jan(13)),
    (11, 2, "yes", jan(14)),
]


def make_two_job_tables(spark, answers):
    """Build survey tables with respondent 10 in job 1 (all questions) and 11 in job 2 (first question only)."""
    return make_survey_tables(
        spark,
        QUESTIONS,
        [10, 11],
        answers,
        dj=[(1, 1), (2, 2)],
        dj_record=[(10, 1), (11, 2)],
        app_question_staff=[(1, 1), (2, 1), (3, 1), (1, 2)],
    )


@pytest.mark.parametrize("large_group_rows", ["1000", "2"])
def test_repeated_answer_shifts_subsequent_columns(spark, large_group_rows):
    with settings(spark, {LARGE_GROUP_SETTING: large_group_rows}):
        wide_df = exports.wide_export(
            make_survey_tables(spark, QUESTIONS, [10, 11], ANSWERS), job=1
        )
    assert wide_df.columns == [
        "dj_id",
        RESPONDENT_KEY,
        *(f"q{n}" for n in range(1, 21)),
        "modifydate",
    ]
    assert to_multiset(
        wide_df, RESPONDENT_KEY, "q1", "q2", "q3", "q4", "modifydate"
    ) == to_multiset(
        [("10", "yes", None, "no", None, jan(day)) for day in (12, 10, 10)]
        + [("11", "yes", "no", "yes", None, jan(day)) for day in (11, 13, 14, 10)]
    )


def test_truncated_and_unnamed_questions_still_add_respondent_rows(spark):
    tables = make_survey_tables(
        spark,
        [(0, None, "Unnamed", 0), *QUESTIONS],
        [10],
        [(10, 0, "hidden", jan(20)), *ANSWERS],
    )
    assert to_multiset(exports.wide_export(tables, width=2), "q1", "q2") == {
        ("yes", None): 4
    }
    assert to_multiset(exports.collapsed_export(tables, width=4)) == to_multiset(
        [(1, 10, "yes", None, "no", None, jan(20))]
    )
    assert to_multiset(exports.audit_column_shifts(tables, width=2)) == to_multiset(
        [(1, 10, 0, None, 1)]
    )


def test_export_is_empty_for_unknown_job(spark):
    assert (
        exports.wide_export(
            make_survey_tables(spark, QUESTIONS, [10], ANSWERS), job=99
        ).collect()
        == []
    )


def test_export_scans_answers_once_and_prunes_columns(spark, small_dir):
    plan = plan_of(exports.wide_export(Tables(spark, small_dir)))
    assert plan.count("question_answer.parquet") == 1
    assert "Not(EqualTo(archive,true))" in plan
    assert "dop5" not in plan
    assert "phone" not in plan


def test_translate_maps_answer_codes_to_labels(spark):
    cases = {
        "r;n": "Да, Нет",
        "n;zz;a;n": "Нет, Первый вариант",
        "r; n": "Да",
        "zz;yy": "zz;yy",
        "raw": "raw",
        "": "",
        None: None,
    }
    answers = table(spark, "question_answer", [{"answer": answer} for answer in cases])
    translated_df = dictionary.translate(
        answers, table(spark, "question_answer_locale", ANSWER_DICTIONARY_ROWS)
    )
    assert to_multiset(translated_df, "answer", "answer_text") == to_multiset(
        cases.items()
    )


def test_reexporting_job_overwrites_only_its_partition(spark, warehouse):
    export_table = export_store.positional_table(2)
    export_store.write_positional_export(
        warehouse, make_two_job_tables(spark, ANSWERS), width=2
    )
    other_job_folders = warehouse.snapshot().folders(export_table, {("2",)})
    export_df = export_store.write_positional_export(
        warehouse, make_two_job_tables(spark, [(10, 2, "new", jan(20))]), job=1, width=2
    )
    assert to_multiset(export_df, RESPONDENT_KEY, "q1", "q2") == to_multiset(
        [(10, None, "new"), (11, "yes", "no")]
    )
    assert warehouse.snapshot().folders(export_table, {("2",)}) == other_job_folders

    archived_job_tables = make_two_job_tables(spark, ANSWERS).replace(
        dj=table(spark, "dj", [{"id": 1, "archive": True}])
    )
    assert to_multiset(
        export_store.write_positional_export(
            warehouse, archived_job_tables, job=1, width=2
        ),
        "dj_id",
    ) == to_multiset([(2,)])


def test_labelled_export_writes_job_specific_columns(spark, tmp_path):
    special_chars_answer = ' say "hi",\r\nthen go '
    tables = make_two_job_tables(
        spark,
        [
            (10, 1, "r;n", jan(1)),
            (10, 2, "", jan(1)),
            (11, 1, special_chars_answer, jan(1)),
        ],
    )
    export_store.write_labelled_export(tables, str(tmp_path))

    def read_csv_rows(pattern: str) -> list[list[str]]:
        [csv_path] = Path(tmp_path).glob(pattern)
        with csv_path.open(newline="", encoding="utf-8") as csv_file:
            return list(csv.reader(csv_file))

    assert read_csv_rows("answers/*/dj_id=1/*.csv") == [
        [RESPONDENT_KEY, "q1", "q2", "q3"],
        ["10", "Да, Нет", "", ""],
    ]
    assert read_csv_rows("answers/*/dj_id=2/*.csv") == [
        [RESPONDENT_KEY, "q1"],
        ["11", special_chars_answer],
    ]
    assert ["1", "2", "2", "q5", "Second"] in read_csv_rows("legend/*.csv")
    assert to_multiset(
        export_store.read_labelled_export(spark, str(tmp_path))
    ) == to_multiset([(1, 10, ["Да, Нет", "", None]), (2, 11, [special_chars_answer])])


def test_refresh_rewrites_only_changed_respondents_and_is_idempotent(spark, warehouse):
    def read_answer_lists():
        return to_multiset(
            warehouse.read(export_store.ANSWER_LISTS),
            RESPONDENT_KEY,
            "answers",
            "refreshed",
        )

    late_answer = (12, 1, "late", jan(2))
    new_answer = (11, 3, "new", jan(16))
    export_store.write_answer_lists(
        warehouse, make_survey_tables(spark, QUESTIONS, [10, 11, 12], ANSWERS), jan(15)
    )
    current_tables = make_survey_tables(
        spark, QUESTIONS, [10, 11, 12], [*ANSWERS, late_answer, new_answer]
    )
    export_store.refresh_answer_lists(
        warehouse,
        current_tables,
        jan(17),
        table(spark, "question_answer", [late_answer]),
    )
    version = warehouse.snapshot().version
    export_store.refresh_answer_lists(warehouse, current_tables, jan(17))

    assert read_answer_lists() == to_multiset(
        [
            (10, ["yes", "no"], False),
            (11, ["yes", "no", "yes", "new"], True),
            (12, ["late"], True),
        ]
    )
    assert warehouse.snapshot().version == version
