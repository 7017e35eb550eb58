"""Test helpers for building small tables and inspecting query execution."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from dialframe import Tables
from dialframe.operators.ordering import LARGE_GROUP_SETTING
from dialframe.operators.staging import create_literal_df
from dialframe.sources.schemas import SCHEMAS, parse

# Exercise large-table code paths on small data by disabling auto-broadcast and lowering the large-group threshold.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    LARGE_GROUP_SETTING: "5",
}

QUEUE_ID, BARRED_ID, DONE_ID = 1, 2, 3
CODE_LOOKUP_ROWS = [
    (QUEUE_ID, "cause_code", "QUEUE"),
    (BARRED_ID, "cause_code", "BLACK_LIST"),
    (DONE_ID, "cause_code", "DONE"),
    (4, "cause_code", "REFUSED"),
    (11, "time_zone", "MSK", "3"),
    (12, "time_zone", "YEKT", "5"),
    (13, "time_zone", "VLAT", "10"),
    (14, "time_zone", "KRAT", "7"),
    (15, "time_zone", "NOVT", "7"),
]
ANSWER_DICTIONARY_ROWS = [
    ("a", "Первый вариант"),
    ("n", "Нет"),
    ("r", "Да"),
    ("raw", None),
]

_DEFAULTS = {
    "archive": False,
    "app_archive": False,
    "app_id": 1,
    "project_shortname": "Poll",
    "in_queue": True,
    "load_month": date(2023, 5, 1),
}


def table(
    spark: SparkSession, name: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build an input table from dicts or sequences of leading column values. Other columns get a default or null."""
    columns = parse(SCHEMAS[name]).names
    row_dicts = (
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=False))
        for row in rows
    )
    return create_literal_df(
        spark,
        ([{**_DEFAULTS, **row}.get(c) for c in columns] for row in row_dicts),
        SCHEMAS[name],
    )


def make_tables(
    spark: SparkSession, **rows_by_table: Iterable[Sequence | Mapping]
) -> Tables:
    """Build ``Tables`` from rows. Defaults to one active job, the standard lookup tables and an empty blacklist."""
    rows_by_table = {
        "dj": [(1,)],
        "code_book": CODE_LOOKUP_ROWS,
        "question_answer_locale": ANSWER_DICTIONARY_ROWS,
        "black_list": [],
        **rows_by_table,
    }
    return Tables(
        spark,
        **{name: table(spark, name, rows) for name, rows in rows_by_table.items()},
    )


def make_survey_tables(
    spark: SparkSession,
    questions: list,
    respondent_ids: list[int],
    answers: list,
    **overrides,
) -> Tables:
    """Build ``Tables`` for a single job in which every respondent is asked every question."""
    survey_rows = {
        "question": questions,
        "app_question_staff": [(question[0], 1) for question in questions],
        "dj_record": [
            (respondent_id, 1, f"7900000{respondent_id:04d}")
            for respondent_id in respondent_ids
        ],
        "dj_record_ext": [
            (respondent_id, respondent_id, False, DONE_ID)
            for respondent_id in respondent_ids
        ],
        "question_answer": answers,
    }
    return make_tables(spark, **{**survey_rows, **overrides})


def jan(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, minute)


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*(columns or rows.columns)).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def plan_of(df: DataFrame) -> str:
    """Return the physical plan. After a ``collect``, this shows the final adaptive query execution (AQE) plan."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Count the rows shuffled by an already collected query, excluding subqueries. AQE must be disabled."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


@contextmanager
def shuffles_of_stored_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Record ``count_shuffled_rows`` for each DataFrame checkpointed or written to Parquet inside the block."""
    df_class = type(spark.range(0))
    shuffle_counts = []
    original_checkpoint = df_class.checkpoint
    original_hint = df_class.hint
    original_parquet = DataFrameWriter.parquet

    def patched_hint(df: DataFrame, name: str, *columns: str) -> DataFrame:
        # Spark ignores the rebalance hint when AQE is disabled, so force the shuffle.
        return (
            df.repartition(*columns)
            if name == "rebalance"
            else original_hint(df, name, *columns)
        )

    def record_shuffle_count(df: DataFrame) -> None:
        copy_df = df.select("*")
        copy_df.collect()
        shuffle_counts.append(count_shuffled_rows(copy_df))

    with (
        settings(spark, {"spark.sql.adaptive.enabled": "false"}),
        patch.object(df_class, "hint", patched_hint),
        patch.object(
            df_class,
            "checkpoint",
            lambda df: record_shuffle_count(df) or original_checkpoint(df),
        ),
        patch.object(
            DataFrameWriter,
            "parquet",
            lambda writer, path: record_shuffle_count(writer._df)
            or original_parquet(writer, path),
        ),
    ):
        yield shuffle_counts
