"""Aggregation, pivot, sort and set operation steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialframe.operators import cohorts, dictionary, exports
from dialframe.operators.ordering import with_row_number
from dialframe.operators.respondents import RESPONDENT_KEY
from dialframe.plans.common import ANSWERS_SQL, YES_THEN_NO, cohort_filter_sql
from dialframe.plans.exports import PIVOTED_SQL
from dialframe.sources.tables import Tables

_SAID_YES_SQL = cohort_filter_sql(1, "'yes'")
_SAID_NO_SQL = cohort_filter_sql(2, "'no'")


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows."""
    return Tables(spark, data_dir).staged.agg(F.count("*").alias("staged_rows"))


COUNT_ROWS_SQL = "SELECT count(*) AS staged_rows FROM import_phones"


def answer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the answers of all respondents by job, question text and answer."""
    return cohorts.count_answers(exports.long_rows(Tables(spark, data_dir)))


ANSWER_DISTRIBUTION_SQL = f"""{ANSWERS_SQL}
SELECT dj_id, descr, answer, min(question_id) AS id, max(sort_order) AS q_number, count(answer) AS answers_count
FROM long_rows GROUP BY ALL
"""


def order_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answer distribution with rows numbered in report order within each job."""
    return with_row_number(
        answer_distribution(spark, data_dir), ["dj_id"], cohorts.stats_sort_order()
    ).drop("group_size")


ORDER_STATISTICS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY dj_id ORDER BY q_number, id, answer) AS position
FROM ({ANSWER_DISTRIBUTION_SQL})
"""


def concat_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the labels of each distinct answer, omitting answers with no labels."""
    tables = Tables(spark, data_dir)
    return dictionary.build_translations(tables.answers, tables.dictionary)


CONCAT_LABELS_SQL = f"{ANSWERS_SQL} FROM translated"


def pivot_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each respondent's first 20 answers into positional columns."""
    return exports.collapsed_export(Tables(spark, data_dir)).drop("modifydate")


PIVOT_BY_POSITION_SQL = f"{PIVOTED_SQL} FROM pivoted"


def number_answer_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slot (export column position) assigned to each answer."""
    return (
        exports.long_export(Tables(spark, data_dir))
        .dropna(subset="slot")
        .select(RESPONDENT_KEY, "question_id", "answer", "slot")
    )


NUMBER_ANSWER_SLOTS_SQL = (
    f"{ANSWERS_SQL} SELECT dj_record_ext_id, question_id, answer, slot FROM slots"
)


def order_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the long-format rows by respondent, then by question sort order and number, with nulls last."""
    columns = [
        RESPONDENT_KEY,
        "sort_order",
        "qnumber",
        "question_id",
        "createdate",
        "answer",
    ]
    return (
        exports.long_rows(Tables(spark, data_dir))
        .select(*columns)
        .orderBy(*map(F.asc_nulls_last, columns))
    )


ORDER_QUESTIONS_SQL = f"""{ANSWERS_SQL}
SELECT dj_record_ext_id, sort_order, qnumber, question_id, createdate, answer FROM long_rows ORDER BY ALL
"""


def _get_cohort_members(
    spark: SparkSession, data_dir: str, set_operation: str, filters=YES_THEN_NO
) -> DataFrame:
    return cohorts.cohort(Tables(spark, data_dir), set_operation, filters).select(
        "dj_id", RESPONDENT_KEY
    )


def respondents_with_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the respondents who answered yes to question 1."""
    return _get_cohort_members(spark, data_dir, "union", YES_THEN_NO[:1])


RESPONDENTS_WITH_ANSWER_SQL = f"{ANSWERS_SQL} {_SAID_YES_SQL}"


def cohort_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the respondents who answered yes to question 1 and no to question 2."""
    return _get_cohort_members(spark, data_dir, "intersect")


COHORT_INTERSECT_SQL = f"{ANSWERS_SQL} {_SAID_NO_SQL} INTERSECT {_SAID_YES_SQL}"


def cohort_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the respondents who answered yes to question 1 or no to question 2."""
    return _get_cohort_members(spark, data_dir, "union")


COHORT_UNION_SQL = f"{ANSWERS_SQL} {_SAID_NO_SQL} UNION {_SAID_YES_SQL}"


def cohort_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the respondents who answered no to question 2, excluding those who answered yes to question 1."""
    return _get_cohort_members(spark, data_dir, "except")


COHORT_EXCEPT_SQL = f"{ANSWERS_SQL} {_SAID_NO_SQL} EXCEPT {_SAID_YES_SQL}"
