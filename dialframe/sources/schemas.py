"""Schema definitions for the service's tables. Timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType

from dialframe.errors import SchemaError

# The free-form contact fields: given name, region, age band, second phone and note.
CONTACT_FIELDS = ("dop1", "dop2", "dop3", "dop4", "dop5")
_CONTACT_DDL = ", ".join(f"{name} string" for name in CONTACT_FIELDS)

SCHEMAS = {
    "dj": "id bigint, app_id bigint, project_id bigint, archive boolean, app_archive boolean, project_shortname string",
    "question": "id bigint, name string, descr string, sort_order int, archive boolean, modifydate timestamp_ntz",
    "app_question_staff": "question_id bigint, app_id bigint",
    "question_answer_locale": "tag string, rus_text string",
    "code_book": "id bigint, kind string, code string, utc_offset string",
    "dj_record": "id bigint, dj_id bigint, phone string, in_queue boolean, load_month date",
    "dj_record_ext": (
        "id bigint, dj_record_id bigint, archive boolean, cause_codes_id bigint, callafterdate timestamp_ntz, "
        f"load_id bigint, timezone_id bigint, {_CONTACT_DDL}, load_month date"
    ),
    "question_answer": "dj_record_ext_id bigint, question_id bigint, answer string, createdate timestamp_ntz",
    "import_phones": f"phone string, timezone string, {_CONTACT_DDL}, dj_id bigint, staged_at timestamp_ntz",
    "black_list": "phone string, phone_template string",
    "stat_activity": (
        "id bigint, table_name string, ts timestamp_ntz, user_id bigint, amount double, received_at timestamp_ntz, "
        "shift_by struct<months: int, days: int, micros: bigint>, is_forward boolean"
    ),
    "log_calls": "message_log string, comment_log string, called_at timestamp_ntz",
}


@cache
def parse(ddl: str) -> StructType:
    """Parse a DDL column list into a ``StructType``."""
    return StructType.fromDDL(ddl)


def validate_schema(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise ``SchemaError`` if an expected column is missing or has a different type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
