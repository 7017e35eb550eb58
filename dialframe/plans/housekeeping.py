"""Table copy and event log plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialframe.jobs.event_log import EventLog
from dialframe.jobs.table_copy import copy_columns
from dialframe.operators import logs
from dialframe.operators.staging import union_all
from dialframe.sources.files import unique_work_dir
from dialframe.sources.tables import Tables
from dialframe.sources.warehouse import Table, Warehouse

FAILURE_PATTERN_SQL = "'^([a-z0-9_]+) error: ([0-9A-Z]{5}), '"


def _read_user_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).activity.select(
        "user_id", F.col("amount").alias("value")
    )


def copy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy user IDs and amounts from the activity table into a new ``user`` table."""
    warehouse = Warehouse.scratch(spark, "copy")
    target = Table("user", "user_id bigint, value double")
    status = copy_columns(
        _read_user_values(spark, data_dir), warehouse, target, ["user_id", "value"]
    )
    if not status.succeeded:
        raise RuntimeError(status.text)
    return warehouse.read(target)


COPY_TABLE_SQL = "SELECT user_id, amount AS value FROM stat_activity"


def copy_table_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy into a table with a NOT NULL ``user_id``, first without nulls and then with them; report both attempts."""
    warehouse = Warehouse.scratch(spark, "copy")
    target = Table("user", "user_id bigint not null, value double")
    log = EventLog(spark, unique_work_dir(spark, "log"))
    values_df = _read_user_values(spark, data_dir)
    reports = []
    for attempt, source_df in enumerate(
        [values_df.dropna(subset="user_id"), values_df], start=1
    ):
        status = copy_columns(source_df, warehouse, target, source_df.columns, log)
        reports.append(
            source_df.agg(F.count("*").alias("source_rows")).select(
                F.lit(attempt).alias("attempt"),
                "source_rows",
                F.lit(status.succeeded).alias("succeeded"),
                warehouse.read(target).agg(F.count("*")).scalar().alias("target_rows"),
                log.read().agg(F.count("*")).scalar().alias("log_rows"),
                F.lit(status.text).alias("status"),
            )
        )
    return union_all(reports)


COPY_ATTEMPTS_SQL = """
SELECT 1 AS attempt, count(user_id) AS source_rows, true AS succeeded, count(user_id) AS target_rows,
       1::BIGINT AS log_rows
FROM stat_activity
UNION ALL
SELECT 2, count(*), count(*) = count(user_id), count(user_id) * if(count(*) = count(user_id), 2, 1), 2
FROM stat_activity
"""


def append_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all log calls to a new event log."""
    log = EventLog(spark, unique_work_dir(spark, "log"))
    log.append(Tables(spark, data_dir).log_calls)
    return log.read()


def json_string_sql(text_sql: str) -> str:
    """Build a SQL expression that encodes ``text_sql`` as a JSON string, character by character."""
    escaped = (
        "if(unicode(c) < 32, lower(to_json(c)::VARCHAR), to_json(c)::VARCHAR)[2:-2]"
    )
    return f"""'"' || array_to_string([{escaped} FOR c IN string_split({text_sql}, '')], '') || '"'"""


APPEND_LOG_SQL = f"""
SELECT {json_string_sql("replace(message_log, chr(39), '')")} AS message,
       {json_string_sql("replace(comment_log, chr(39), '')")} AS comment
FROM log_calls WHERE message_log IS NOT NULL AND comment_log IS NOT NULL
"""


def log_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the errors in the log calls by day, source and error code."""
    return logs.summarize_errors(Tables(spark, data_dir).log_calls)


LOG_ERROR_SUMMARY_SQL = f"""
SELECT called_at::DATE AS day, regexp_extract(message_log, {FAILURE_PATTERN_SQL}, 1) AS source,
       regexp_extract(message_log, {FAILURE_PATTERN_SQL}, 2) AS error_code, count(*) AS failures,
       count(DISTINCT message_log) AS distinct_messages, count(*) - count(comment_log) AS unlogged,
       min(called_at) AS first_at, max(called_at) AS last_at
FROM log_calls WHERE regexp_matches(message_log, {FAILURE_PATTERN_SQL}) GROUP BY ALL
"""
