"""Row filters and column projections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialframe.functions.dates import in_range
from dialframe.jobs.contact_import import NOTHING_TO_IMPORT
from dialframe.operators import guards
from dialframe.operators.periods import filter_partitionable, is_expired, part_name
from dialframe.operators.respondents import RESPONDENT_KEY, live, get_active_questions
from dialframe.operators.screening import drop_known_phones, filter_by_production_jobs
from dialframe.plans.common import CONTACTS_SQL, PERIODS_SQL, TODAY
from dialframe.sources.tables import Tables


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project staged rows onto the columns of a new record."""
    return Tables(spark, data_dir).staged.select(
        "dj_id", "phone", F.lit(True).alias("in_queue")
    )


PROJECT_COLUMNS_SQL = "SELECT dj_id, phone, true AS in_queue FROM import_phones"


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active (non-archived) contact details."""
    return live(Tables(spark, data_dir).details)


FILTER_ACTIVE_SQL = "SELECT * FROM dj_record_ext WHERE archive = false"


def filter_by_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answers matching a single cohort filter: "yes" to an active first question."""
    tables = Tables(spark, data_dir)
    joined_df = tables.answers.join(get_active_questions(tables), "question_id")
    return joined_df.filter(
        (F.col("sort_order") == 1) & (F.col("answer") == "yes")
    ).select(*tables.answers.columns)


FILTER_BY_PARAMS_SQL = """
SELECT a.* FROM question_answer a JOIN question ON id = question_id
WHERE NOT archive AND sort_order = 1 AND answer = 'yes'
"""


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answers to questions with a non-null name, since only those get an export column."""
    tables = Tables(spark, data_dir)
    named_questions_df = tables.questions.filter(F.isnotnull("name")).select(
        F.col("id").alias("question_id")
    )
    return tables.answers.join(named_questions_df, "question_id", "left_semi").select(
        RESPONDENT_KEY, "question_id", "answer"
    )


FILTER_IN_LIST_SQL = """
SELECT dj_record_ext_id, question_id, answer FROM question_answer JOIN question ON id = question_id
WHERE name IN (SELECT name FROM question)
"""


def require_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows left to import, raising an error if there are none."""
    tables = Tables(spark, data_dir)
    remaining_df = guards.require_non_empty(
        drop_known_phones(tables.staged, tables.records, tables.jobs), NOTHING_TO_IMPORT
    )
    return remaining_df.agg(F.count("*").alias("survivors"))


REQUIRE_ROWS_SQL = f"{CONTACTS_SQL} SELECT count(*) AS survivors FROM staged WHERE NOT (production AND known)"


def filter_period_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity rows in the half-open range [2023-01-01, 2024-01-01)."""
    is_in_year = in_range("ts", datetime(2023, 1, 1), datetime(2024, 1, 1))
    return (
        Tables(spark, data_dir)
        .activity.filter(is_in_year)
        .select("id", "table_name", "ts")
    )


FILTER_PERIOD_RANGE_SQL = (
    "SELECT id, table_name, ts FROM stat_activity WHERE year(ts) = 2023"
)


def filter_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity rows past their retention period, with their partition names."""
    return (
        filter_partitionable(Tables(spark, data_dir).activity)
        .filter(is_expired(TODAY))
        .select("id", part_name())
    )


FILTER_EXPIRED_SQL = f"""{PERIODS_SQL}
SELECT id, part_name FROM placed WHERE ts < if(unit = 'month', DATE '2020-09-01', DATE '2020-01-01')
"""


def filter_not_ilike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that belong to non-test projects."""
    tables = Tables(spark, data_dir)
    return filter_by_production_jobs(tables.records, tables.jobs).select(
        "id", "dj_id", "phone"
    )


FILTER_NOT_ILIKE_SQL = """
SELECT r.id, dj_id, phone FROM dj_record r JOIN dj ON dj.id = dj_id WHERE project_shortname NOT ILIKE '%test%'
"""
