"""Predefined queries for cohort membership and statistics."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from dialframe.operators import cohorts, sketches, tabulation
from dialframe.operators.cohorts import CohortFilter
from dialframe.operators.respondents import ALL_JOBS
from dialframe.operators.staging import create_literal_df
from dialframe.plans.common import (
    ANSWERS_SQL,
    YES_THEN_NO,
    report_failures_and_get_rows,
    cohort_filter_sql,
)
from dialframe.sources.tables import Tables
from dialframe.sources.warehouse import Warehouse


def answer_stats_sql(
    target_sort_order: int, set_operator: str, filters: dict[int, str]
) -> str:
    """Build the cohort statistics SQL using native set operators. ``filters`` maps sort order to answer label."""
    tag_template = "coalesce((SELECT min(tag) FROM question_answer_locale WHERE rus_text = '{}'), '')"
    members_sql = f" {set_operator} ".join(
        cohort_filter_sql(sort_order, tag_template.format(label))
        for sort_order, label in reversed(filters.items())
    )
    labels_sql = ", ".join(f"'{label}'" for label in filters.values())
    return f"""{ANSWERS_SQL}, counts AS (
  SELECT min(question_id) AS id, dj_id, descr, max(sort_order) AS q_number, count(answer) AS answers_count, answer
  FROM long_rows SEMI JOIN ({members_sql}) USING (dj_record_ext_id) WHERE sort_order = {target_sort_order} GROUP BY ALL
)
SELECT * EXCLUDE (answer), (SELECT min(coalesce(rus_text, tag)) FROM question_answer_locale WHERE tag = answer)
         AS answer_name, answer
FROM counts
WHERE dj_id NOT IN (SELECT dj_id FROM counts WHERE (SELECT count(*) FROM question_answer_locale WHERE tag = answer) > 1)
  AND NOT EXISTS (
    SELECT 1 FROM question_answer_locale WHERE rus_text IN ({labels_sql}) GROUP BY rus_text HAVING count(*) > 1)
"""


def cohort_answer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count question 3 answers per job for respondents who answered yes to question 1 and no to question 2."""
    return yes_then_no_stats(Tables(spark, data_dir))


def yes_then_no_stats(
    tables: Tables, respondents: DataFrame | None = None
) -> DataFrame:
    return report_failures_and_get_rows(
        cohorts.compute_answer_stats(
            tables, ALL_JOBS, 3, "intersect all", "1;2", "Да;Нет", respondents
        )
    )


COHORT_ANSWER_STATS_SQL = answer_stats_sql(3, "INTERSECT ALL", {1: "Да", 2: "Нет"})


def cohort_answer_stats_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count question 2 answers per job for respondents with no on question 1 or a mid-scale rating on question 3."""
    tables = Tables(spark, data_dir)
    return report_failures_and_get_rows(
        cohorts.compute_answer_stats(
            tables, ALL_JOBS, 2, "union all", "1;3", "Нет;Терпимо"
        )
    )


COHORT_ANSWER_STATS_UNION_SQL = answer_stats_sql(
    2, "UNION ALL", {1: "Нет", 3: "Терпимо"}
)


def cohort_answer_stats_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count question 4 answers per job for respondents with no on question 2, excluding yes on 1 or "good" on 3."""
    tables = Tables(spark, data_dir)
    return report_failures_and_get_rows(
        cohorts.compute_answer_stats(
            tables, ALL_JOBS, 4, "except", "1;3;2", "Да;Хорошо;Нет"
        )
    )


COHORT_ANSWER_STATS_EXCEPT_SQL = answer_stats_sql(
    4, "EXCEPT", {1: "Да", 3: "Хорошо", 2: "Нет"}
)


def cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return respondents matching any of three filters, with their phone numbers, for a follow-up campaign."""
    return cohorts.compute_memberships(
        Tables(spark, data_dir), [*YES_THEN_NO, CohortFilter(3, "sat4")]
    )


COHORT_MEMBERS_SQL = f"""{ANSWERS_SQL}
SELECT dj_record_ext_id, dj_id, phone, count(*)::INT AS filters_met, count(*) = 3 AS in_intersect,
       min(sort_order) = 3 AS in_except
FROM said JOIN respondents USING (dj_id, dj_record_ext_id)
JOIN (VALUES (1, 'yes'), (2, 'no'), (3, 'sat4')) filters(sort_order, answer) USING (sort_order, answer)
GROUP BY ALL
"""


def cohort_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count question 3 answers for all twelve combinations of set operator and yes/no answers to questions 1 and 2."""
    combinations = product(cohorts.SET_OPERATIONS, ("yes", "no"), ("yes", "no"))
    requests = create_literal_df(
        spark, combinations, "set_operator string, tag_1 string, tag_2 string"
    )
    return report_failures_and_get_rows(
        cohorts.evaluate_cohort_requests(Tables(spark, data_dir), requests)
    )


COHORT_REQUEST_BATCH_SQL = f"""{ANSWERS_SQL}, tested AS (
  SELECT dj_id, dj_record_ext_id, set_operator, tag_1, tag_2,
         bool_or(sort_order = 1 AND answer = tag_1) AS one, bool_or(sort_order = 2 AND answer = tag_2) AS two
  FROM said, unnest(['intersect', 'union', 'except']) o(set_operator),
       unnest(['yes', 'no']) a(tag_1), unnest(['yes', 'no']) b(tag_2)
  WHERE sort_order IN (1, 2) AND answer IS NOT NULL GROUP BY ALL
), members AS (
  SELECT *, count(*) OVER (PARTITION BY dj_id, set_operator, tag_1, tag_2) AS cohort_size FROM tested
  WHERE CASE set_operator WHEN 'intersect' THEN one AND two WHEN 'union' THEN one OR two ELSE two AND NOT one END
)
SELECT dj_id, set_operator, tag_1, tag_2, answer, count(*) AS answers_count, cohort_size
FROM members JOIN given USING (dj_id, dj_record_ext_id) WHERE sort_order = 3 AND answer IS NOT NULL GROUP BY ALL
"""


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ``YES_THEN_NO`` cohort with the job's other respondents on every question."""
    return tabulation.compare_cohort(Tables(spark, data_dir), YES_THEN_NO)


COHORT_PROFILE_SQL = f"""{ANSWERS_SQL}, members AS (
  SELECT dj_record_ext_id FROM coded WHERE sort_order = 1 AND answer = 'yes'
  INTERSECT SELECT dj_record_ext_id FROM coded WHERE sort_order = 2 AND answer = 'no'
), counts AS (
  SELECT dj_id, question_id, answer, count(*) FILTER (inside) AS cohort_count,
         sum(cohort_count) OVER question::BIGINT AS cohort_base, count(*) FILTER (NOT inside) AS rest_count,
         sum(rest_count) OVER question::BIGINT AS rest_base
  FROM (SELECT *, dj_record_ext_id IN (FROM members) AS inside FROM coded)
  GROUP BY dj_id, question_id, answer WINDOW question AS (PARTITION BY dj_id, question_id)
)
SELECT * EXCLUDE (p), CASE WHEN cohort_base > 0 AND rest_base > 0 AND p < 1
  THEN (cohort_count / cohort_base - rest_count / rest_base) / sqrt(p * (1 - p) * (1 / cohort_base + 1 / rest_base))
  END AS z
FROM (SELECT *, (cohort_count + rest_count) / (cohort_base + rest_base) AS p FROM counts)
"""


def approx_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per filter, then estimate the size of every two-filter cohort from the sketches alone."""
    with Warehouse.scratch(spark, "sketches").transaction() as transaction:
        stored_sketches = transaction.append(
            sketches.FILTER_SKETCHES, sketches.filter_sketches(Tables(spark, data_dir))
        )
    return sketches.estimate_cohort_sizes(stored_sketches)


EXACT_COHORT_SIZES_SQL = f"""{ANSWERS_SQL}, sets AS (
  SELECT app_id, question_id, answer AS tag, list(DISTINCT dj_record_ext_id) AS ids
  FROM given WHERE answer IN (SELECT tag FROM question_answer_locale) GROUP BY ALL
)
SELECT app_id, a.question_id AS question_a, a.tag AS tag_a, b.question_id AS question_b, b.tag AS tag_b,
       len(list_distinct(a.ids || b.ids)) AS union_size, len(list_intersect(a.ids, b.ids)) AS intersect_size,
       len(b.ids) - intersect_size AS except_size
FROM sets a JOIN sets b USING (app_id) WHERE a.question_id < b.question_id
"""
