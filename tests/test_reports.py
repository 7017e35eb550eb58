"""Test reports on a small survey against hand-computed expected values."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from dialframe.plans.catalog import all_queries
from dialframe.sources.schemas import SCHEMAS
from tests.builders import (
    BARRED_ID,
    DONE_ID,
    QUEUE_ID,
    to_multiset,
    jan,
    make_survey_tables,
)

DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
# These phone numbers are synthetic test data.
A, B, C, D, BARRED = (f"7900000000{number}" for number in range(5))

# Contact ID -> (job ID, phone, status ID, region, time zone ID, due time, interview date, answers).
CONTACTS = {
    1: (1, A, DONE_ID, "north", None, None, datetime(2023, 12, 5), ["yes", "no"]),
    2: (1, B, DONE_ID, "north", None, None, jan(2), ["yes", "no"]),
    3: (1, C, DONE_ID, "north", None, None, jan(3), ["yes", "yes"]),
    4: (1, A, DONE_ID, "south", None, None, jan(4), ["no", "yes"]),
    5: (1, D, QUEUE_ID, "south", 12, jan(20), jan(5), ["no"]),
    6: (1, BARRED, BARRED_ID, "south", None, jan(1), None, []),
    7: (2, A, QUEUE_ID, None, None, jan(9), None, []),
    8: (2, A, QUEUE_ID, None, None, jan(8), None, []),
    9: (2, B, QUEUE_ID, None, 13, jan(1), None, []),
    10: (2, "700", QUEUE_ID, None, 11, jan(7), None, []),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    tables = make_survey_tables(
        spark,
        [(1, "q1", "", 1), (2, "q2", "", 2)],
        [],
        [
            (contact_id, question_id, answer, day)
            for contact_id, (*_, day, answers) in CONTACTS.items()
            for question_id, answer in enumerate(answers, 1)
        ],
        dj=[(1, 1, 9), (2, 1, 9)],
        dj_record=[
            (contact_id, job_id, phone)
            for contact_id, (job_id, phone, *_) in CONTACTS.items()
        ],
        dj_record_ext=[
            (
                contact_id,
                contact_id,
                False,
                status_id,
                due_at,
                None,
                timezone_id,
                None,
                region,
            )
            for contact_id, (
                _,
                _,
                status_id,
                region,
                timezone_id,
                due_at,
                _,
                _,
            ) in CONTACTS.items()
        ],
        question_answer_locale=[("yes", "Да"), ("no", "Нет")],
        black_list=[(BARRED,)],
        stat_activity=[
            (
                36 * month + row_index,
                "operation",
                datetime(2021 + month // 12, month % 12 + 1, 1),
            )
            for month in range(36)
            for row_index in range(month)
        ],
    )
    output_dir = tmp_path_factory.mktemp("survey")
    for name in filter(tables.__contains__, SCHEMAS):
        tables[name].coalesce(1).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def to_rounded_multiset(rows):
    return to_multiset(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def test_partition_growth_forecast_extrapolates_linear_trend(spark, data_dir):
    forecast = all_queries()["partition_growth_forecast"](spark, data_dir).collect()
    assert len(forecast) == 72
    assert to_rounded_multiset(
        row for row in forecast if row.forecast_rows
    ) == to_multiset(
        ("operation", date(2024, month, 1), 35 + month, 1) for month in range(1, 13)
    )
