from __future__ import annotations

import json
import re
from datetime import UTC, date, datetime, timedelta, timezone

import duckdb
import pytest
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from dialframe.functions import dates, phones, text
from dialframe.operators.staging import create_literal_df

HOUR = 3_600_000_000


def apply(spark, column_fn, values, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn("value")).collect()]


def test_question_number_concatenates_all_digits(spark):
    cases = {
        "q1_2": 12,
        None: -1,
        "intro": -1,
        "q007": 7,
        "q2147483647": 2147483647,
        "q2147483648": -1,
        "q٣": -1,
    }
    assert apply(spark, text.question_number, cases) == list(cases.values())


def test_strict_question_number_raises_only_for_names_without_a_number(spark):
    def parse_strict(name):
        return text.question_number(name, strict=True)

    assert apply(spark, parse_strict, ["q4", None]) == [4, -1]
    with pytest.raises(PySparkException, match="intro"):
        apply(spark, parse_strict, ["intro"])


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    cases = {
        None: True,
        "": True,
        "  ": True,
        "\t": False,
        "\u00a0": False,
        "\n": False,
        " a ": False,
    }
    assert apply(spark, text.is_blank, cases) == list(cases.values())


def test_json_quote_matches_json_dumps(spark):
    values = [
        *map(chr, range(0x82)),
        "",
        'say "hi"',
        "\\u001B",
        "$0 \\1 /",
        "Ё🙂’\u2028",
        'a\\"\x1b\n',
    ]
    assert apply(spark, text.json_quote, values) == [
        json.dumps(value, ensure_ascii=False) for value in values
    ]


def test_canonical_phone(spark):
    equivalent_phones = [
        "79001234567",
        "89001234567",
        "9001234567",
        "+7 (900) 123-45-67",
    ]
    assert set(apply(spark, phones.canonical_phone, equivalent_phones)) == {
        "79001234567"
    }
    assert apply(
        spark, phones.canonical_phone, ["7001234567", "19001234567", "123", None]
    ) == ["77001234567", None, None, None]


def test_shift_applies_months_first_and_returns_null_when_out_of_range(spark):
    cases = [
        (datetime(2024, 1, 31, 10), 1, 1, 2 * HOUR, True, datetime(2024, 3, 1, 12)),
        (datetime(2024, 3, 31, 10), 1, 1, 2 * HOUR, False, datetime(2024, 2, 28, 8)),
        (
            datetime(2024, 3, 31, 10),
            1,
            0,
            1,
            None,
            datetime(2024, 2, 29, 9, 59, 59, 999999),
        ),
        (datetime(2024, 3, 10, 1, 30), 0, 0, HOUR, True, datetime(2024, 3, 10, 2, 30)),
        (datetime(2024, 1, 1), None, 0, 0, True, None),
        (datetime(2024, 1, 1), 12 * 8000, 0, 0, True, None),
        (datetime(2024, 1, 1), -(2**31), 2**31 - 1, -(2**63), False, None),
        (None, 1, 1, 1, True, None),
    ]
    schema = "base timestamp_ntz, months int, days int, micros bigint, forward boolean, expected timestamp_ntz"
    shifted = dates.shift("base", F.struct("months", "days", "micros"), "forward")
    assert (
        create_literal_df(spark, cases, schema)
        .filter(~shifted.eqNullSafe(F.col("expected")))
        .collect()
        == []
    )


def test_period_names_and_bounds(spark):
    def build_period_struct(timestamp):
        table_name = F.lit("t")
        return F.struct(
            dates.load_month_suffix(timestamp),
            dates.period_label(table_name, timestamp),
            dates.period_label(table_name, timestamp, "year"),
            dates.period_end(timestamp),
        )

    [actual] = apply(
        spark, build_period_struct, [datetime(2024, 3, 5)], "timestamp_ntz"
    )
    assert tuple(actual) == ("3_2024", "t#2024_03", "t#2024", date(2024, 4, 1))


def test_run_time_is_naive_utc():
    assert dates.run_time(
        datetime(2024, 1, 1, 1, tzinfo=timezone(timedelta(hours=3)))
    ) == datetime(2023, 12, 31, 22)
    assert abs(dates.run_time().replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=1
    )


REGEX_ATOMS = st.sampled_from(
    [
        "7",
        "0",
        ".",
        r"\d",
        r"\+",
        "[0-5]",
        "[^7]",
        "[[:digit:]]",
        "[[:punct:] ]",
        "(7|08)",
    ]
)
QUANTIFIED_ATOMS = st.tuples(
    REGEX_ATOMS, st.sampled_from(["", "", "*", "+", "?", "{2}", "{1,3}"])
).map("".join)
