"""Column expressions, each applied to the table it is designed for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialframe.functions import dates, text
from dialframe.operators.blacklist import Blacklist
from dialframe.operators.respondents import RESPONDENT_KEY
from dialframe.plans.common import CONTACTS_SQL, NOW, NOW_SQL
from dialframe.plans.housekeeping import json_string_sql
from dialframe.sources.tables import Tables

_ANSWERS_WITH_QUESTIONS_SQL = "question_answer JOIN question ON id = question_id"


def _answers_with_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return tables.answers.join(
        tables.questions.withColumnRenamed("id", "question_id"), "question_id"
    )


def question_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the question number from the question name for each answer."""
    return _answers_with_questions(spark, data_dir).select(
        RESPONDENT_KEY, "name", text.question_number("name").alias("qnumber")
    )


QUESTION_NUMBER_SQL = f"""
SELECT dj_record_ext_id, name, coalesce(try_cast(regexp_replace(name, '[^0-9]', '', 'g') AS INT), -1) AS qnumber
FROM {_ANSWERS_WITH_QUESTIONS_SQL}
"""


def latest_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the later of each answer's creation time and its question's modification time."""
    changed_at = dates.latest_timestamp("createdate", "modifydate")
    return _answers_with_questions(spark, data_dir).select(
        RESPONDENT_KEY, "question_id", changed_at.alias("changed_at")
    )


LATEST_CHANGE_SQL = f"""
SELECT dj_record_ext_id, question_id, greatest(createdate, modifydate) AS changed_at FROM {_ANSWERS_WITH_QUESTIONS_SQL}
"""


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each answer into one row per token, with its zero-based position."""
    return Tables(spark, data_dir).answers.select(
        RESPONDENT_KEY,
        "question_id",
        F.posexplode(text.tokens("answer")).alias("place", "token"),
    )


SPLIT_TOKENS_SQL = """
SELECT dj_record_ext_id, question_id, generate_subscripts(parts, 1)::INT - 1 AS place, unnest(parts) AS token
FROM (SELECT *, string_split(answer, ';') AS parts FROM question_answer)
"""


def nth_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the second token of each answer, or null if there is none."""
    return Tables(spark, data_dir).answers.select(
        RESPONDENT_KEY,
        "question_id",
        text.nth_token("answer", 1).alias("second_choice"),
    )


NTH_TOKEN_SQL = """
SELECT dj_record_ext_id, question_id, string_split(answer, ';')[2] AS second_choice FROM question_answer
"""


def coalesce_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged phone number with its raw time zone, using the default zone when it is null."""
    return Tables(spark, data_dir).staged.select(
        "phone", F.coalesce("timezone", F.lit("MSK")).alias("timezone")
    )


COALESCE_DEFAULT_SQL = (
    "SELECT phone, coalesce(timezone, 'MSK') AS timezone FROM import_phones"
)


def cast_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast respondent IDs to strings and digit-only answers to integer scores."""
    score = F.when(
        text.extract_digits("answer") == F.col("answer"),
        F.col("answer").try_cast("int"),
    )
    return Tables(spark, data_dir).answers.select(
        F.col(RESPONDENT_KEY).cast("string"), "question_id", score.alias("score")
    )


CAST_VALUES_SQL = """
SELECT dj_record_ext_id::VARCHAR AS dj_record_ext_id, question_id,
       if(regexp_full_match(answer, '[0-9]+'), try_cast(answer AS INT), NULL) AS score
FROM question_answer
"""


def concat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each log message and comment: ``complete`` propagates nulls, while ``available`` skips them."""
    parts = ["message_log", F.lit(" | "), "comment_log"]
    return Tables(spark, data_dir).log_calls.select(
        F.concat(*parts).alias("complete"), F.concat_ws("", *parts).alias("available")
    )


CONCAT_TEXT_SQL = """
SELECT message_log || ' | ' || comment_log AS complete, concat(message_log, ' | ', comment_log) AS available
FROM log_calls
"""


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each contact's region and flag blank values."""
    return Tables(spark, data_dir).details.select(
        "id", F.trim("dop2").alias("region"), text.is_blank("dop2").alias("blank")
    )


TRIM_TEXT_SQL = "SELECT id, trim(dop2, ' ') AS region, coalesce(region, '') = '' AS blank FROM dj_record_ext"


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove single quotes from each log message."""
    return Tables(spark, data_dir).log_calls.select(
        text.strip_quotes("message_log").alias("message")
    )


STRIP_QUOTES_SQL = "SELECT replace(message_log, chr(39), '') AS message FROM log_calls"


def json_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each log message as a JSON string."""
    return Tables(spark, data_dir).log_calls.select(
        text.json_quote("message_log").alias("message")
    )


JSON_QUOTE_SQL = f"SELECT {json_string_sql('message_log')} AS message FROM log_calls"


def load_month_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table name suffix of each record's monthly partition."""
    return Tables(spark, data_dir).records.select(
        "id", dates.load_month_suffix("load_month").alias("suffix")
    )


LOAD_MONTH_SUFFIX_SQL = (
    "SELECT id, month(load_month) || '_' || year(load_month) AS suffix FROM dj_record"
)


def period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly and yearly partition labels for each activity row."""
    labels = (
        dates.period_label("table_name", "ts", unit).alias(f"{unit}_label")
        for unit in ("month", "year")
    )
    return Tables(spark, data_dir).activity.select("id", *labels)


PERIOD_LABEL_SQL = """
SELECT id, table_name || strftime(ts, '#%Y_%m') AS month_label, table_name || strftime(ts, '#%Y') AS year_label
FROM stat_activity
"""


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and exclusive end of the month and year containing each activity timestamp."""
    bound_fns = {"start": dates.period_start, "end": dates.period_end}
    bounds = (
        fn("ts", unit).alias(f"{unit}_{suffix}")
        for unit in ("month", "year")
        for suffix, fn in bound_fns.items()
    )
    return Tables(spark, data_dir).activity.select("id", *bounds)


PERIOD_BOUNDS_SQL = """
SELECT id, date_trunc('month', ts)::DATE AS month_start, last_day(ts) + 1 AS month_end,
       make_date(year(ts), 1, 1) AS year_start, make_date(year(ts) + 1, 1, 1) AS year_end
FROM stat_activity
"""


def shift_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each activity date by the months component of its ``shift_by`` interval."""
    return Tables(spark, data_dir).activity.select(
        "id", dates.shift_months("ts", F.col("shift_by.months")).alias("shifted")
    )


SHIFT_MONTHS_SQL = (
    "SELECT id, (ts + to_months(shift_by.months))::DATE AS shifted FROM stat_activity"
)


def stamp_run_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the earliest call time of every staged phone number to the same run timestamp."""
    return Tables(spark, data_dir).staged.select(
        "dj_id", "phone", dates.timestamp_ntz_literal(NOW).alias("callafterdate")
    )


STAMP_RUN_TIME_SQL = (
    f"SELECT dj_id, phone, {NOW_SQL} AS callafterdate FROM import_phones"
)


def regex_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records whose phone number matches any blacklist pattern."""
    tables = Tables(spark, data_dir)
    return (
        Blacklist(tables.black_list)
        .with_templates(tables.records)
        .select("id", (F.size("templates") > 0).alias("matched"))
    )


REGEX_MATCH_SQL = f"""{CONTACTS_SQL}
SELECT id, EXISTS (FROM template_hits h WHERE h.phone = r.phone) AS matched FROM dj_record r
"""
