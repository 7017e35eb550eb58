"""Small edge-case versions of all tables, with nulls, ties, duplicates, orphaned foreign keys and skewed keys.

All names, numbers and messages are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dialframe.operators.periods import PARTITION_POLICY
from dialframe.sources.schemas import SCHEMAS, parse
from tests.builders import CODE_LOOKUP_ROWS

TEXTS = [
    "",
    " ",
    "  x ",
    "\t",
    " ",
    "it's",
    'say "hi", ok',
    '"',
    '""',
    "a\nb",
    "c\r\nd",
    '\\"',
    "Ё🙂",
    "�",
]
TAGS = [
    "yes",
    "no",
    "sat1",
    "sat2",
    "sat3",
    "sat4",
    "agr1",
    "agr2",
    "m1",
    "m2",
    "twice",
    "bare",
    "void",
]
LABELS = [
    "Да",
    "Нет",
    "Плохо",
    "Так себе",
    "Терпимо",
    "Хорошо",
    "Д'а",
    "Другое",
    "Другое",
    "б",
    "а",
    None,
    "",
]
PHONES = [f"7900000{i:04d}" for i in range(60)]
EDGE_CASE_PHONES = [
    "+7 (900) 000-00-01",
    "89000000002",
    "9000000003",
    "79000000004\n",
    "123",
    "",
    " ",
    "нет",
]
TIMESTAMPS = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 6, 30, 23, 59, 59, 999999),
    datetime(2023, 7, 1),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 1, 1),
    datetime(2024, 1, 31, 10),
]


def write_edge_case_tables(output_dir: Path, seed: int, num_records: int = 150) -> str:
    """Write the tables as Parquet and return their directory. ``num_records=0`` leaves the fact tables empty."""
    rng = random.Random(seed)

    def sample_value(values, hot_value=None):
        draw = rng.random()
        return (
            None
            if draw < 0.06
            else (
                hot_value
                if hot_value is not None and draw < 0.39
                else rng.choice(list(values))
            )
        )

    def sample_bool(true_probability: float):
        return None if rng.random() < 0.04 else rng.random() < true_probability

    def sample_timestamp():
        base = sample_value(TIMESTAMPS)
        return base and base + rng.choice([0, 0, 1, 2, 5]) * timedelta(
            minutes=30, microseconds=rng.choice([0, 0, 1])
        )

    def sample_phone():
        return sample_value(PHONES + EDGE_CASE_PHONES, hot_value=PHONES[0])

    def sample_contact_fields():
        return [
            sample_value(TEXTS),
            sample_value(["north", "North ", "south", ""]),
            sample_value(["young", "old", "?"]),
            sample_value(PHONES + EDGE_CASE_PHONES),
            sample_value(TEXTS),
        ]

    def sample_load_month():
        return date(2023, rng.choice([1, 9, 10, 12]), rng.choice([1, 1, 17]))

    def make_activity_row(row_id: int):
        boundary = datetime(
            rng.choice([1969, *range(2019, 2027)]), rng.choice([1, 3, 9, 10]), 1
        )
        ts = sample_value(
            [boundary, boundary - timedelta(microseconds=1)],
            hot_value=datetime(2022, 11, 15, 12),
        )
        received_at = sample_value(
            [
                datetime(2023, 10, 25),
                datetime(2023, 11, 1),
                boundary,
                boundary + timedelta(days=1),
            ]
        )
        interval = {
            "months": sample_value([-13, 0, 1]),
            "days": sample_value([-1, 0, 31]),
            "micros": sample_value([-1, 0, 10**11]),
        }
        table_name = sample_value(
            [*PARTITION_POLICY, "Operation", ""], hot_value="stat_session"
        )
        return [
            row_id,
            table_name,
            ts,
            sample_value(range(5)),
            sample_value([0.1, -2.5, 1e300]),
            received_at,
            sample_value([interval]),
            sample_bool(0.5),
        ]

    answers = [
        *TAGS,
        "yes",
        "no",
        "no",
        "no",
        "YES",
        "yes ",
        "m1;m2",
        "m2;zz;m1;m2",
        ";",
        "void;bare",
        "x9",
        "7",
        *TEXTS[:9],
    ]
    messages = [
        *TEXTS,
        "\x1b[0m\x0b",
        "\\u001B",
        "dial error: 57014, late\nvery",
        "dial error: 5701, x",
        "a_1 error: P0001, ",
    ]
    rows_by_table = {
        "dj": [
            (1, 1, 1, False, False, "Poll"),
            (2, 2, 1, False, False, "conTEST"),
            (3, 1, None, True, False, "Old"),
        ]
        + [
            (
                job_id,
                sample_value(range(1, 5)),
                sample_value([1, 2]),
                sample_bool(0.1),
                sample_bool(0.1),
                sample_value(["Poll", "Тест"]),
            )
            for job_id in range(4, 9)
        ],
        "question": [
            (
                question_id,
                f"q{question_id}",
                "Same",
                question_id,
                False,
                sample_timestamp(),
            )
            for question_id in range(1, 5)
        ]
        + [
            (
                question_id,
                sample_value(["q1_2", "it's", "q99999999999", "q007", None]),
                sample_value(["Same", "Other"]),
                sample_value(range(1, 6)),
                sample_bool(0.1),
                sample_timestamp(),
            )
            for question_id in range(5, 12)
        ]
        + [(12, None, None, 1, False, None)],
        "app_question_staff": [
            (question_id, app_id) for question_id in range(1, 5) for app_id in (1, 2)
        ]
        + [(12, 4)]
        + [
            (sample_value(range(1, 14)), sample_value(range(1, 4), hot_value=1))
            for _ in range(40)
        ],
        "question_answer_locale": [
            *zip(TAGS, LABELS, strict=True),
            ("twice", "я"),
            ("m1", "Другое"),
            (None, "Без кода"),
            ("m1;m2", "Оба"),
        ],
        "code_book": [(*row, None)[:4] for row in CODE_LOOKUP_ROWS]
        + [
            (16, "time_zone", "ROAM", None),
            (17, "time_zone", None, "-1"),
            (5, "cause_code", None, None),
        ],
        "dj_record": [
            (
                row_id,
                sample_value(range(1, 10), hot_value=1),
                sample_phone(),
                sample_bool(0.8),
                sample_load_month(),
            )
            for row_id in range(num_records)
        ],
        "dj_record_ext": [
            (
                row_id,
                sample_value(range(num_records + 5), hot_value=7),
                sample_bool(0.05),
                sample_value([1, 1, 2, 3, 4, 5, 11], hot_value=3),
                sample_timestamp(),
                sample_value(range(4)),
                sample_value(range(10, 18)),
                *sample_contact_fields(),
                sample_load_month(),
            )
            for row_id in range(num_records)
        ],
        "question_answer": [
            (
                sample_value(range(num_records + 5), hot_value=rng.choice([1, 2, 3])),
                sample_value([*range(1, 14), 2, 2, 3, 3], hot_value=1),
                sample_value(answers, hot_value=rng.choice(["yes", "no"])),
                sample_timestamp(),
            )
            for _ in range(num_records * 12)
        ],
        "import_phones": [
            (
                sample_phone(),
                sample_value(
                    ["MSK", "3", "5", "VLAT", "msk", " 5", "", "-1", "ROAM"] * 8 + ["7"]
                ),
                *sample_contact_fields(),
                sample_value(range(1, 11), hot_value=2),
                sample_timestamp(),
            )
            for _ in range(num_records)
        ],
        "black_list": [
            (sample_value(PHONES[1:] + EDGE_CASE_PHONES), None)
            for _ in range(num_records // 15)
        ]
        + [
            (None, "4$"),
            (None, "4$"),
            (PHONES[9], "^[[:digit:]]{3}$"),
            (None, r"^\+7 \("),
            (None, r"0\d4"),
            (None, "never"),
        ],
        "stat_activity": [make_activity_row(row_id) for row_id in range(num_records)],
        "log_calls": [
            (sample_value(messages), sample_value(TEXTS), sample_timestamp())
            for _ in range(num_records)
        ],
    }
    for table_name in ("question_answer", "import_phones", "log_calls"):
        rows_by_table[table_name] += (
            rows_by_table[table_name][: num_records // 5]
            + rows_by_table[table_name][:1] * 30
        )

    for table_name, rows in rows_by_table.items():
        schema = parse(SCHEMAS[table_name])
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rng.sample(rows, len(rows))
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)
