"""Tests for time-partitioned tables, answer tables, table copies and the event log."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dialframe.errors import SchemaError
from dialframe.jobs import answer_store
from dialframe.jobs.activity_store import ACTIVITY, ActivityStore, PartitionLayout
from dialframe.jobs.event_log import EventLog
from dialframe.jobs.period_tables import RANGE_START, PeriodTables
from dialframe.jobs.table_copy import copy_columns
from dialframe.operators.periods import PartitionHorizon, get_period_start
from dialframe.operators.staging import create_literal_df
from dialframe.sources.warehouse import Table
from tests.builders import to_multiset, jan, make_survey_tables, table

ANCHOR = date(2024, 1, 31)
USERS = Table("user", "user_id bigint not null, value double")


@pytest.fixture
def store(warehouse):
    return ActivityStore(warehouse)


def activity(spark, *rows):
    return table(
        spark,
        "stat_activity",
        [
            (activity_id, name, datetime(year, month, 1))
            for activity_id, name, year, month in rows
        ],
    )


def names(store) -> list[str]:
    layout = PartitionLayout(store.warehouse.snapshot())
    return [layout.name(*period) for period in layout.ranges()]


@settings(database=None, derandomize=True)
@given(
    st.dates(date(1900, 1, 1), date(2200, 1, 1)),
    st.sampled_from(["month", "year"]),
    st.integers(-100, 100),
)
def test_periods_have_no_gaps_or_overlaps(anchor, unit, offset):
    assert (
        get_period_start(anchor, unit, 0) <= anchor < get_period_start(anchor, unit, 1)
    )
    assert get_period_start(
        get_period_start(anchor, unit, offset), unit, 1
    ) == get_period_start(anchor, unit, offset + 1)


def test_extend_includes_anchor_in_both_directions_and_ignores_non_positive_counts(
    store,
):
    store.extend_forward("t", 0, "month", ANCHOR)
    store.extend_backward("t", -1, "month", ANCHOR)
    assert store.warehouse.snapshot().version == 0
    store.extend_forward("t", 3, "month", ANCHOR)
    store.extend_backward("t", 3, "month", ANCHOR)
    assert names(store) == [
        "t#2023_11",
        "t#2023_12",
        "t#2024_01",
        "t#2024_02",
        "t#2024_03",
    ]
    with pytest.raises(ValueError, match="overlap"):
        store.extend_forward("t", 1, "year", ANCHOR)


def test_apply_policy_is_idempotent_and_never_drops_partitions(spark, store):
    activity_df = activity(
        spark,
        (1, "stat_session", 2020, 10),
        (2, "stat_session", 2020, 9),
        (3, "operation", 2026, 1),
    )
    for _ in range(2):
        store.apply_policy(ANCHOR, activity_df)
    assert store.warehouse.snapshot().version == 1
    assert len(names(store)) == 3 * 51 + 3 * 5
    store.apply_policy(date(2030, 1, 1))
    assert to_multiset(store.rows(), "id") == to_multiset([(1,)])
    assert to_multiset(store.rejects(), "id", "reject_reason") == to_multiset(
        [(2, "too_old"), (3, "too_new")]
    )


def test_retention_keeps_cutoff_month_and_partially_expired_years(spark, store):
    store.merge(
        activity(
            spark,
            (1, "stat_session", 2020, 8),
            (2, "stat_session", 2020, 9),
            (3, "stat_session", 2019, 1),
            (4, "operation", 2019, 12),
            (5, "operation", 2020, 1),
        )
    )
    folders_before = set(store.warehouse.snapshot().folders(ACTIVITY))
    assert store.expire("stat_session", ANCHOR) == [
        "stat_session#2019_01",
        "stat_session#2020_08",
    ]
    assert store.expire("operation", ANCHOR) == ["operation#2019"]
    assert store.expire("stat_session", ANCHOR) == []
    assert to_multiset(store.rows(), "id") == to_multiset([(2,), (5,)])
    assert set(store.warehouse.snapshot().folders(ACTIVITY)) < folders_before


def test_maintenance_loads_eligible_rejected_rows_once(spark, store):
    activity_df = activity(
        spark,
        (1, "stat_session", 2021, 2),
        (2, "stat_session", 2021, 3),
        (3, "stat_session", 2024, 1),
        (4, "operation", 2026, 1),
    )
    store.apply_policy(date(2023, 1, 31), activity_df)
    retained_folders = store.warehouse.snapshot().folders(
        ACTIVITY, {("stat_session", "2021-03-01")}
    )
    assert "stat_session#2021_02" in store.maintain(date(2024, 7, 31))
    assert store.maintain(date(2024, 7, 31)) == []
    assert store.warehouse.snapshot().version == 2
    assert (to_multiset(store.rows(), "id"), to_multiset(store.rejects(), "id")) == (
        to_multiset([(2,), (3,)]),
        to_multiset([(4,)]),
    )
    assert set(retained_folders) < set(store.warehouse.snapshot().folders(ACTIVITY))


def test_merge_skips_existing_id_with_different_timestamp(spark, store):
    store.merge(activity(spark, (1, "operation", 2020, 1)))
    batch_df = activity(spark, (1, "operation", 2023, 1), (2, "operation", 2023, 1))
    assert to_multiset(store.merge(batch_df), "id") == to_multiset([(2,)])
    assert store.merge(batch_df).collect() == []
    assert store.warehouse.snapshot().version == 2


def test_merge_deduplicates_ids_within_batch(spark, store):
    store.merge(
        activity(
            spark,
            (1, "operation", 2020, 1),
            (1, "operation", 2020, 1),
            (1, "operation", 2023, 1),
        )
    )
    assert to_multiset(store.rows(), "id", "period_start") == to_multiset(
        [(1, date(2023, 1, 1))]
    )


def test_period_table_partitioning_and_expiry_are_idempotent(spark, warehouse):
    visits = [
        (date(2023, 12, 31), ["a"]),
        *[(date(2024, 1, 1), None)] * 2,
        (None, []),
        (date.max, []),
    ]
    visits_df = create_literal_df(spark, visits, "`seen on` date, pages array<string>")
    store = PeriodTables(warehouse)
    horizon = PartitionHorizon("month", forward=2, backward=3)
    for column in ("pages", "missing"):
        with pytest.raises(SchemaError):
            store.lay_out("visit", visits_df, column, horizon, ANCHOR)
    assert not warehouse.root.exists()

    for _ in range(2):
        store.lay_out("visit", visits_df, "seen on", horizon, ANCHOR)
    assert list(store.ranges("visit")) == [
        "visit#2023_11",
        "visit#2023_12",
        "visit#2024_01",
        "visit#2024_02",
    ]
    files_before = set(store.rows("visit").inputFiles())
    assert [store.expire("visit", ANCHOR, months=0) for _ in range(2)] == [
        ["visit#2023_11", "visit#2023_12"],
        [],
    ]
    assert to_multiset(store.rows("visit").drop(RANGE_START)) == to_multiset(
        visits[1:3]
    )
    assert to_multiset(store.rejects("visit")) == to_multiset(visits[3:])
    assert (
        set(store.rows("visit").inputFiles()) < files_before
        and warehouse.snapshot().version == 2
    )


def test_period_table_loads_rejected_rows_when_their_partition_is_added(
    spark, warehouse
):
    visits = [
        (date(2024, 1, 5),),
        *[(date(2024, 3, 1),)] * 2,
        (date(2024, 4, 30),),
        (None,),
    ]
    visits_df = create_literal_df(spark, visits, "day date")
    store = PeriodTables(warehouse)
    horizon = PartitionHorizon("month", forward=1, backward=1)
    store.lay_out("visit", visits_df, "day", horizon, ANCHOR)
    data_files = store.rows("visit").inputFiles()
    reject_files = store.rejects("visit").inputFiles()
    store.extend("visit", horizon, date(2024, 2, 1))
    assert store.rejects("visit").inputFiles() == reject_files

    for _ in range(2):
        store.extend("visit", horizon, date(2024, 3, 1))
    assert to_multiset(store.rows("visit"), "day") == to_multiset(
        visits[:3]
    ) and to_multiset(store.rejects("visit")) == to_multiset(visits[3:])
    store.lay_out("visit", visits_df.limit(0), "day", horizon, date(2024, 4, 1))
    assert to_multiset(store.rows("visit"), "day") == to_multiset(
        visits[:4]
    ) and to_multiset(store.rejects("visit")) == to_multiset(visits[4:])
    assert set(data_files) < set(store.rows("visit").inputFiles())


def test_read_range_scans_only_overlapping_partitions(spark, store):
    store.merge(
        activity(
            spark,
            *((month, "stat_session", 2023, month) for month in range(1, 6)),
            (9, "operation", 2022, 1),
        )
    )
    result_df = store.read_range(datetime(2023, 2, 15), datetime(2023, 4, 1))
    assert to_multiset(result_df, "id") == to_multiset([(3,)])
    assert sorted(
        re.search("period_start=([^/]+)", file)[1] for file in result_df.inputFiles()
    ) == ["2023-02-01", "2023-03-01"]
    assert (
        store.read_range(datetime(2023, 3, 20), datetime(2023, 3, 10)).inputFiles()
        == []
    )


def test_load_answers_is_idempotent(spark, warehouse):
    tables = make_survey_tables(
        spark,
        [(1, "q1")],
        [1],
        [(1, 1, "a", jan(1)), (1, 1, "a", jan(1)), (1, 1, "a"), (None, 1, "a")],
    )
    for _ in range(2):
        answer_store.load_answers(warehouse, tables)
    assert to_multiset(
        answer_store.read_loaded_answers(warehouse), "verdict", "copies"
    ) == to_multiset([("ok", 2), ("no_date", 1), ("null_key", 1)])
    assert warehouse.snapshot().partitions(answer_store.CLEAN_ANSWERS) == {
        ("2024-01-01",)
    }


def test_quarantined_answer_is_accepted_once_respondent_exists(spark, warehouse):
    for respondents in ([1], [1, 2], [1]):
        answer_store.load_answers(
            warehouse,
            make_survey_tables(spark, [(1, "q1")], respondents, [(2, 1, "a", jan(1))]),
        )
    assert to_multiset(
        answer_store.read_loaded_answers(warehouse), "verdict"
    ) == to_multiset([("ok",)])


def test_merge_latest_ignores_stale_and_replayed_batches(spark, warehouse):
    latest_df = table(spark, "question_answer", [(1, 1, None, jan(2)), (None, 1, "x")])
    for batch_df in (
        latest_df,
        table(spark, "question_answer", [(1, 1, "stale", jan(1)), (1, 1, "undated")]),
        latest_df,
    ):
        answer_store.merge_latest(warehouse, batch_df)
    assert warehouse.snapshot().version == 1
    assert to_multiset(
        warehouse.read_values(answer_store.LATEST_ANSWERS)
    ) == to_multiset([(1, 1, None, jan(2), "first")])
    assert warehouse.read(answer_store.KEYLESS_ANSWERS).count() == 1


def test_failed_copy_is_rolled_back_reported_and_logged(spark, warehouse, tmp_path):
    log = EventLog(spark, str(tmp_path / "log"))
    source_df = create_literal_df(
        spark, [(1, 0.1), (None, 2.0)], "user_id bigint, value double"
    )
    assert copy_columns(
        source_df.dropna(), warehouse, USERS, ["user_id", "value"], log
    ) == (True, "user OK")
    assert copy_columns(
        source_df.dropna(), warehouse, USERS, ["user_id"], log
    ).succeeded
    failed_result = copy_columns(source_df, warehouse, USERS, ["user_id", "value"], log)
    assert re.fullmatch(
        r"user error: P0001, .*user\.user_id must not be null.* &context: copy of .*",
        failed_result.text,
    )
    assert to_multiset(warehouse.read(USERS)) == to_multiset([(1, 0.1), (1, None)])
    assert log.read().count() == 3


@pytest.mark.parametrize("columns", [["user_id"], ["other"], ["value"]])
def test_copy_validates_columns_before_writing(spark, warehouse, columns):
    source_df = create_literal_df(spark, [("1", 2)], "user_id string, other int")
    assert not copy_columns(source_df, warehouse, USERS, columns).succeeded
    assert not warehouse.root.exists()


def test_event_log_encodes_entries_and_drops_incomplete_ones(spark, tmp_path):
    log = EventLog(spark, str(tmp_path / "log"))
    assert log.read().collect() == []
    log.write('it\'s "ok"', "")
    log.write("no comment", None)
    assert to_multiset(log.read()) == to_multiset([('"its \\"ok\\""', '""')])
