"""Survey answer tabulations and interview reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialframe.operators import interviews, tabulation, weighting
from dialframe.plans.common import ANSWERS_SQL
from dialframe.sources.tables import Tables

_PAIRS_SQL = f"""{ANSWERS_SQL}, pairs AS (
  SELECT a.dj_id, a.question_id AS question_a, b.question_id AS question_b, a.answer AS answer_a, b.answer AS answer_b
  FROM coded a JOIN coded b USING (dj_record_ext_id) WHERE a.question_id < b.question_id
)"""

INTERVIEWS_SQL = f"""{ANSWERS_SQL}, interviews AS (
  SELECT dj_record_ext_id, dj_id, status, epoch_us(max(createdate)) - epoch_us(min(createdate)) AS duration_micros,
         count(DISTINCT question_id) FILTER (regexp_full_match(answer, 'agr[1-5]')) >= 3
           AND count(DISTINCT answer) FILTER (regexp_full_match(answer, 'agr[1-5]')) = 1 AS straight_line
  FROM respondents JOIN question_answer USING (dj_record_ext_id) GROUP BY ALL HAVING count(DISTINCT createdate) > 1
)"""


def answer_toplines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the answer distribution for each job and question."""
    return tabulation.toplines(Tables(spark, data_dir))


ANSWER_TOPLINES_SQL = f"""{ANSWERS_SQL}
SELECT dj_id, question_id, answer, (SELECT min(rus_text) FROM question_answer_locale WHERE tag = answer) AS answer_name,
       respondents, respondents / sum(respondents) OVER (PARTITION BY dj_id, question_id) AS share,
       rank() OVER (PARTITION BY dj_id, question_id ORDER BY respondents DESC)::INT AS answer_rank
FROM (SELECT dj_id, question_id, answer, count(*) AS respondents FROM latest WHERE answer IS NOT NULL GROUP BY ALL)
"""


def multi_choice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the respondents who mention each option of each question."""
    return tabulation.count_option_mentions(Tables(spark, data_dir))


MULTI_CHOICE_COUNTS_SQL = f"""{ANSWERS_SQL}, mentioned AS (
  SELECT *, place = min(place) OVER (PARTITION BY dj_record_ext_id, question_id) AS leads,
         count(DISTINCT dj_record_ext_id) OVER (PARTITION BY dj_id, question_id) AS base
  FROM latest JOIN answer_tokens USING (answer) WHERE tag IN (SELECT tag FROM question_answer_locale)
)
SELECT dj_id, question_id, tag, count(*) AS mentions, count(*) FILTER (leads) AS first_mentions, base,
       mentions / base AS share
FROM mentioned GROUP BY dj_id, question_id, tag, base
"""


def answer_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate every pair of questions within each job."""
    return tabulation.compute_crosstabs(Tables(spark, data_dir))


ANSWER_CROSSTABS_SQL = f"""{_PAIRS_SQL}
SELECT *, respondents / sum(respondents) OVER (PARTITION BY dj_id, question_a, question_b, answer_a) AS share_of_a,
       respondents / sum(respondents) OVER (PARTITION BY dj_id, question_a, question_b, answer_b) AS share_of_b
FROM (SELECT *, count(*) AS respondents FROM pairs GROUP BY ALL)
"""


def question_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each pair of questions using chi-square and Cramer's V."""
    return tabulation.compute_association(Tables(spark, data_dir))


QUESTION_ASSOCIATION_SQL = f"""{_PAIRS_SQL}, cells AS (
  SELECT question_a, question_b, answer_a, answer_b, n, coalesce(seen, 0) AS observed, in_a * in_b / n AS expected
  FROM (SELECT question_a, question_b, count(*) AS n FROM pairs GROUP BY ALL)
  NATURAL JOIN (SELECT question_a, question_b, answer_a, count(*) AS in_a FROM pairs GROUP BY ALL)
  NATURAL JOIN (SELECT question_a, question_b, answer_b, count(*) AS in_b FROM pairs GROUP BY ALL)
  NATURAL LEFT JOIN (SELECT * EXCLUDE (dj_id), count(*) AS seen FROM pairs GROUP BY ALL)
), tested AS (
  SELECT question_a, question_b, n, sum((observed - expected) ** 2 / expected) AS chi_square,
         count(DISTINCT answer_a) AS r, count(DISTINCT answer_b) AS c
  FROM cells GROUP BY ALL
)
SELECT question_a, question_b, n AS respondents, chi_square, ((r - 1) * (c - 1))::INT AS freedom,
       sqrt(chi_square / (n * (least(r, c) - 1))) AS cramers_v
FROM tested WHERE r > 1 AND c > 1
"""


def questionnaire_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute respondent drop-off by question position for each job's questionnaire."""
    return tabulation.compute_dropoff(Tables(spark, data_dir))


QUESTIONNAIRE_DROPOFF_SQL = f"""{ANSWERS_SQL}, starters AS (
  SELECT dj_id, app_id, list(sort_order) AS places, max(sort_order) AS furthest
  FROM given WHERE answer IS NOT NULL AND sort_order IS NOT NULL GROUP BY dj_id, app_id, dj_record_ext_id
)
SELECT dj_id, sort_order, count(*) FILTER (list_contains(places, sort_order)) AS answered,
       count(*) FILTER (furthest >= sort_order) AS reached, count(*) FILTER (furthest = sort_order) AS stopped,
       reached / count(*) AS reach_share
FROM starters JOIN (SELECT DISTINCT app_id, sort_order FROM asked WHERE sort_order IS NOT NULL) USING (app_id)
GROUP BY dj_id, sort_order
"""


def answer_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each answer's monthly share and three-month rolling share across all jobs."""
    return tabulation.compute_monthly_trend(Tables(spark, data_dir))


ANSWER_TREND_SQL = f"""{ANSWERS_SQL}, months AS (
  SELECT question_id, date_trunc('month', createdate)::DATE AS month_start, answer, count(*) AS respondents
  FROM coded WHERE createdate IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.respondents / sum(o.respondents) FILTER (o.month_start = m.month_start) AS share,
       sum(o.respondents) FILTER (o.answer = m.answer) / sum(o.respondents) AS share_3m
FROM months m JOIN months o
  ON o.question_id = m.question_id AND date_diff('month', o.month_start, m.month_start) BETWEEN 0 AND 2
GROUP BY m.question_id, m.month_start, m.answer, m.respondents
"""


def panel_answer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive answers to the same question from the same phone number."""
    return tabulation.panel_changes(Tables(spark, data_dir))


PANEL_ANSWER_CHANGES_SQL = """
WITH latest AS (
  SELECT phone, a.* FROM question_answer a
  JOIN dj_record_ext e ON e.id = dj_record_ext_id JOIN dj_record r ON r.id = dj_record_id
  WHERE NOT archive AND regexp_full_match(phone, '[0-9]{11}')
  QUALIFY row_number() OVER (
    PARTITION BY dj_record_ext_id, question_id ORDER BY createdate DESC NULLS LAST, answer DESC NULLS LAST) = 1
), steps AS (
  SELECT phone, question_id, answer AS answer_after,
         lag(answer) OVER (PARTITION BY phone, question_id ORDER BY createdate, dj_record_ext_id) AS answer_before
  FROM latest
  WHERE question_id IS NOT NULL AND createdate IS NOT NULL AND answer IN (SELECT tag FROM question_answer_locale)
)
SELECT question_id, answer_before, answer_after, count(*) AS transitions, count(DISTINCT phone) AS phones,
       transitions / sum(transitions) OVER (PARTITION BY question_id, answer_before) AS share
FROM steps WHERE answer_before IS NOT NULL GROUP BY question_id, answer_before, answer_after
"""


def interview_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed interviews with speeding and straight-lining flags."""
    return interviews.quality_flags(Tables(spark, data_dir))


INTERVIEW_QUALITY_FLAGS_SQL = f"""{INTERVIEWS_SQL}
SELECT dj_record_ext_id, dj_id, duration_micros, job_median_micros, 3 * duration_micros < job_median_micros AS rushed,
       straight_line
FROM interviews JOIN (
  SELECT dj_id, list_sort(list(duration_micros))[(count(*) + 1) // 2] AS job_median_micros
  FROM interviews WHERE status = 'DONE' GROUP BY dj_id) USING (dj_id)
WHERE status = 'DONE'
"""


def approx_interview_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate quartiles and 90th percentile of interview duration per job."""
    return interviews.compute_duration_percentiles(Tables(spark, data_dir))


SORTED_DURATIONS_SQL = f"""{INTERVIEWS_SQL}
SELECT dj_id, list_sort(list(duration_micros / 1e6)) AS seconds FROM interviews GROUP BY dj_id
"""


def recheck_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 10% random sample of each job's completed interviews for supervisor callbacks."""
    return interviews.recheck_sample(Tables(spark, data_dir))


RECHECK_QUOTAS_SQL = f"""{ANSWERS_SQL}
SELECT dj_record_ext_id, dj_id, phone, (count(*) OVER (PARTITION BY dj_id) + 9) // 10 AS quota
FROM respondents WHERE status = 'DONE' AND phone IS NOT NULL
"""


def rake_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights that match each job's completed interviews to its contact list by region and age band."""
    return weighting.compute_raking_weights(Tables(spark, data_dir))


_RAKING_STEPS = "".join(f""", step_{step + 1} AS (
  SELECT * REPLACE (weight * target_{margin} / sum(weight) OVER (PARTITION BY dj_id, {margin}) AS weight)
  FROM step_{step})""" for step, margin in enumerate(["dop2", "dop3"] * 10))

RAKE_WEIGHTS_SQL = f"""{ANSWERS_SQL}, step_0 AS (
  SELECT dj_record_ext_id, dj_id, dop2, dop3, 1::DOUBLE AS weight,
         count(*) OVER (PARTITION BY dj_id, dop2) AS target_dop2,
         count(*) OVER (PARTITION BY dj_id, dop3) AS target_dop3
  FROM respondents QUALIFY status = 'DONE'
){_RAKING_STEPS}
SELECT dj_record_ext_id, dj_id, dop2, dop3, weight / avg(weight) OVER (PARTITION BY dj_id) AS weight FROM step_20
"""
