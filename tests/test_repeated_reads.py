"""Check that jobs avoid redundant input scans and still handle edge-case rows correctly."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from dialframe.jobs import answer_store
from dialframe.jobs.merging import TASK_ROWS_SETTING
from dialframe.operators.cohorts import compute_answer_stats
from dialframe.operators.contacts import build_dial_queue
from dialframe.operators.exports import wide_export
from dialframe.operators.respondents import ALL_JOBS, stage_roster
from dialframe.streaming import intake
from tests.builders import (
    QUEUE_ID,
    to_multiset,
    jan,
    settings,
    make_survey_tables,
    table,
)


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return a copy of the DataFrame and a function that reports how many times the copy has been scanned."""
    spark, rows = df.sparkSession, df.collect()
    rows_read = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize(rows, 1).map(
        lambda row: rows_read.add(1) or row
    )
    return spark.createDataFrame(rdd, df.schema), lambda: rows_read.value / len(rows)


def test_merge_latest_scans_initial_incremental_and_replayed_batches_twice(
    spark, warehouse, at_scale
):
    initial_rows = [
        (1, 1, "old", jan(1)),
        (2, 1, "kept", jan(1)),
        (20_000, 1, "undated"),
        (None, 1, "x", jan(1)),
    ]
    incremental_rows = [
        (1, 1, "new", jan(2)),
        (20_000, 1, "dated", jan(2)),
        (1, None, "y", jan(2)),
    ]
    for rows in (initial_rows, incremental_rows, initial_rows):
        batch_df, get_scan_count = with_scan_counter(
            table(spark, "question_answer", rows)
        )
        answer_store.merge_latest(warehouse, batch_df)
        assert get_scan_count() == 2
    stored_df = warehouse.read_values(answer_store.LATEST_ANSWERS)
    assert to_multiset(stored_df, "answer", "origin") == to_multiset(
        [("new", "updated"), ("dated", "updated"), ("kept", "first")]
    )


def test_late_undated_duplicate_and_null_key_answers_are_merged_or_quarantined(
    spark, warehouse
):
    null_key_rows = [
        (None, None, None, None),
        (60_000, None, "x", jan(20)),
        (60_000, None, "x", jan(20)),
    ]
    first_batch = [
        (1, 1, "a", jan(1)),
        (2, 1, "z", jan(9)),
        (20_000, 1, None, None),
        (-40_000, 1, "a", jan(3)),
    ]
    replayed_row = (60_000, 1, "same", jan(2))
    # None of these rows is newer than the latest stored timestamp in its key range.
    second_batch = [
        (1, 1, None, jan(2)),
        (1, 1, None, jan(2)),
        (20_000, 1, "", None),
        (-40_000, 1, "b", jan(3)),
    ]
    answer_store.merge_latest(
        warehouse, table(spark, "question_answer", [*first_batch, replayed_row])
    )
    untouched_folders = warehouse.snapshot().folders(
        answer_store.LATEST_ANSWERS, {("3",)}
    )
    for rows in (
        [],
        [*second_batch, (3, 1, "undated", None), replayed_row, *null_key_rows],
        null_key_rows,
    ):
        answer_store.merge_latest(warehouse, table(spark, "question_answer", rows))
    unmodified_rows = [
        (*first_batch[1], "first"),
        (*replayed_row, "first"),
        (3, 1, "undated", None, "inserted"),
    ]
    updated_rows = [(*row, "updated") for row in second_batch[1:]]
    assert to_multiset(
        warehouse.read_values(answer_store.LATEST_ANSWERS)
    ) == to_multiset([*unmodified_rows, *updated_rows])
    assert to_multiset(
        warehouse.read_values(answer_store.KEYLESS_ANSWERS)
    ) == to_multiset([(*null_key_rows[0], 1), (*null_key_rows[1], 2)])
    assert (
        untouched_folders
        and warehouse.snapshot().folders(answer_store.LATEST_ANSWERS, {("3",)})
        == untouched_folders
    )
    assert warehouse.snapshot().version == 2


def test_ingestion_scans_batch_three_times_plus_once_for_oversized_ranges(
    spark, warehouse, at_scale
):
    job = intake.AnswerIngestion(warehouse, table(spark, "dj_record", [(7, 70)]))

    def ingest_and_get_states(answers: list, details: list, expected_scans: int = 3):
        input_dfs = table(spark, "question_answer", answers), table(
            spark, "dj_record_ext", details
        )
        batch_df, get_scan_count = with_scan_counter(
            intake.union_answers_and_details(*input_dfs)
        )
        with warehouse.transaction() as transaction:
            job.store(transaction, batch_df)
        assert get_scan_count() == expected_scans
        return to_multiset(
            intake.get_answer_states(warehouse.snapshot()),
            "dj_record_ext_id",
            "state",
            "dj_id",
        )

    answer_rows = 2 * [
        (1, 1, "a", jan(1)),
        (20_000, None, None),
        (-40_000, 1, ""),
        (None, None, None),
    ]
    unchanged_states = [
        (1, "accepted", 70),
        (-40_000, "waiting", None),
        (None, "rejected", None),
    ]
    assert ingest_and_get_states(
        answer_rows, [(1, 7), (1, 7), (None, 7)]
    ) == to_multiset([*unchanged_states, (20_000, "waiting", None)])
    final_states = to_multiset([*unchanged_states, (20_000, "accepted", None)])
    assert ingest_and_get_states([], [(20_000, None)]) == final_states
    assert ingest_and_get_states(answer_rows, []) == final_states
    # A key range exceeds this limit only when its stored row is counted too.
    with settings(spark, {TASK_ROWS_SETTING: "2"}):
        assert ingest_and_get_states(answer_rows, [], expected_scans=4) == final_states


def test_reports_share_one_details_scan_and_cohorts_scan_answers_once(spark):
    questions = [(number, f"q{number}", "", number) for number in (1, 2)]
    answer_rows = [
        (1, 1, "r"),
        (1, 2, "a"),
        (1, 2, "a"),
        (2, 1, "r"),
        (3, 1, "r"),
        (None, 2, "a"),
        (1, None, None),
    ]
    id_pairs = [(1, 1), (2, 2), (2, 2), (3, None)]
    queued_details = [
        (detail_id, record_id, False, QUEUE_ID, jan(1))
        for detail_id, record_id in id_pairs
    ]
    base_tables = make_survey_tables(
        spark, questions, [1, 2], answer_rows, dj_record_ext=queued_details
    )
    (details, get_detail_scan_count), (answers, get_answer_scan_count) = (
        with_scan_counter(base_tables.details),
        with_scan_counter(base_tables.answers),
    )
    tables = base_tables.replace(dj_record_ext=details, question_answer=answers)

    roster = stage_roster(tables)
    stats = compute_answer_stats(tables, ALL_JOBS, 2, "union", "1", "Да", roster).rows
    assert to_multiset(stats, "answer", "answers_count") == to_multiset(
        [("a", 2), (None, 0)]
    )
    assert get_answer_scan_count() == 1
    assert to_multiset(wide_export(tables, roster=roster)) == to_multiset(
        wide_export(base_tables)
    )
    assert to_multiset(
        build_dial_queue(tables, jan(2, 10), roster=roster),
        "dj_record_ext_id",
        "position",
    ) == to_multiset([(1, 1), (2, 2)])
    assert get_detail_scan_count() == 1
