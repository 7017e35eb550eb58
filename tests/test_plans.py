"""Test catalog queries against their reference SQL."""

from __future__ import annotations

import sys

import pytest

from dialframe.plans import housekeeping, imports, learning, periods, tabulation
from dialframe.plans.catalog import all_queries
from dialframe.plans.steps import aggregates, filters, storage
from tests.builders import plan_of
from tests.compare import assert_matches_sql, connect_duckdb

QUERIES = all_queries()

# Where IDs, scores or samples are nondeterministic, the reference SQL covers only the other columns.
PARTIALLY_DETERMINISTIC_SQL = {
    "import_report": imports.IMPORT_MESSAGES_SQL,
    "import_contacts_deduped": imports.DISTINCT_CONTACTS_SQL,
    "cohort_recontact_import": imports.RECONTACTS_SQL,
    "copy_table_rollback": housekeeping.COPY_ATTEMPTS_SQL,
    "completion_propensity": learning.HELD_OUT_CALLS_SQL,
    "impute_missing_ratings": learning.HELD_OUT_RATINGS_SQL,
    "recheck_sample": tabulation.RECHECK_QUOTAS_SQL,
    "append_records_with_ids": storage.APPENDED_RECORDS_SQL,
    "register_load": storage.REGISTERED_LOADS_SQL,
}

# These queries are checked against error bounds in test_estimates.py.
APPROXIMATE_QUERIES = {
    "approx_cohort_sizes",
    "approx_interview_durations",
    "open_answer_themes",
    "respondent_segments",
}

EXACT_QUERIES = sorted(QUERIES.keys() - APPROXIMATE_QUERIES)
STEP_QUERIES = [name for name in EXACT_QUERIES if ".steps." in QUERIES[name].__module__]
JOB_QUERIES = [name for name in EXACT_QUERIES if name not in STEP_QUERIES]


def assert_query_matches_reference(spark, data_dir: str, name: str) -> None:
    query = QUERIES[name]
    connection = connect_duckdb(data_dir)
    result_df = query(spark, data_dir)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan_of(result_df)
    arrow_table = result_df.toArrow()
    if name in PARTIALLY_DETERMINISTIC_SQL:
        if "id" in arrow_table.column_names:
            assert len(arrow_table["id"].drop_null().unique()) == len(arrow_table)
        assert_matches_sql(
            arrow_table.select(
                connection.sql(PARTIALLY_DETERMINISTIC_SQL[name]).columns
            ),
            connection,
            PARTIALLY_DETERMINISTIC_SQL[name],
        )
    else:
        assert_matches_sql(
            arrow_table,
            connection,
            getattr(sys.modules[query.__module__], f"{name.upper()}_SQL"),
        )


@pytest.mark.parametrize(
    "name",
    [*STEP_QUERIES, "cohort_answer_stats", "survey_answers_wide", "rake_weights"],
)
def test_query_matches_reference_sql(spark, small_dir, name):
    assert_query_matches_reference(spark, small_dir, name)


@pytest.mark.parametrize(
    ("query", "bounds"),
    [
        (
            periods.partition_forward,
            ["GreaterThanOrEqual(ts,2024-01-01", "LessThan(ts,2026-01-01"],
        ),
        (
            periods.partition_backward,
            ["GreaterThanOrEqual(ts,2020-10-01", "LessThan(ts,2025-01-01"],
        ),
        (filters.filter_expired, ["LessThan(ts,2020-09-01"]),
    ],
)
def test_time_filters_are_pushed_down_to_scan(spark, small_dir, query, bounds):
    pushed_filters = plan_of(query(spark, small_dir)).partition("PushedFilters")[2]
    assert [bound for bound in bounds if bound not in pushed_filters] == []


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (aggregates.order_questions, ["dj_record_ext_id", "sort_order", "qnumber"]),
        (QUERIES["cohort_answer_stats"], ["dj_id", "q_number", "id", "answer"]),
    ],
)
def test_rows_are_sorted_with_nulls_last(spark, small_dir, query, order):
    sort_keys = [
        [(row[name] is None, row[name]) for name in order]
        for row in query(spark, small_dir).collect()
    ]
    assert len(sort_keys) > 20 and sort_keys == sorted(sort_keys)


def test_new_load_ids_start_after_max_existing_id(spark, small_dir):
    [(max_load_id,)] = (
        connect_duckdb(small_dir)
        .sql("SELECT max(load_id) FROM dj_record_ext")
        .fetchall()
    )
    assert (
        min(row.id for row in storage.register_load(spark, small_dir).collect())
        == max_load_id + 1
    )
