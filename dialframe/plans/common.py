"""Standard arguments and shared SQL CTEs for the predefined queries."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from dialframe.operators.cohorts import RequestResults, CohortFilter
from dialframe.sources.files import unique_work_dir

logger = logging.getLogger("dialframe.plans")

# Use a fixed reference time so that query results are reproducible.
NOW = datetime(2024, 1, 31, 10)
TODAY = NOW.date()

# Filters for "yes" to question 1 and "no" to question 2.
YES_THEN_NO = (CohortFilter(1, "yes"), CohortFilter(2, "no"))

_MAX_LOGGED_FAILURES = 20


def report_failures_and_get_rows(result: RequestResults) -> DataFrame:
    """Return the rows of successful requests. Write all failures to the shared directory and log the first few."""
    sample_failures = result.failures.take(_MAX_LOGGED_FAILURES)
    if sample_failures:
        failures_dir = unique_work_dir(result.rows.sparkSession, "failures")
        result.failures.write.parquet(failures_dir)
        logger.warning(
            "Some requests failed; all are listed in %s: %s",
            failures_dir,
            [row.asDict() for row in sample_failures],
        )
    return result.rows


NOW_SQL = f"TIMESTAMP '{NOW}'"

ANSWERS_SQL = """
WITH respondents AS (
  SELECT e.* EXCLUDE (id), e.id AS dj_record_ext_id, r.dj_id, r.phone, r.in_queue, j.app_id, s.code AS status
  FROM dj_record_ext e JOIN dj_record r ON r.id = e.dj_record_id JOIN dj j ON j.id = r.dj_id
  LEFT JOIN code_book s ON s.id = e.cause_codes_id AND s.kind = 'cause_code'
  WHERE NOT e.archive AND NOT j.archive AND NOT j.app_archive
), links AS (
  SELECT l.app_id, l.question_id, q.name, q.descr, q.sort_order, q.modifydate AS edited_at,
         coalesce(try_cast(regexp_replace(q.name, '[^0-9]', '', 'g') AS INT), -1) AS qnumber
  FROM app_question_staff l JOIN question q ON q.id = l.question_id WHERE NOT q.archive
), asked AS (
  SELECT DISTINCT * FROM links
), long_rows AS (
  SELECT dj_id, dj_record_ext_id, question_id, name, descr, sort_order, qnumber, answer, createdate,
         greatest(createdate, edited_at) AS modifydate
  FROM respondents JOIN links USING (app_id) LEFT JOIN question_answer USING (dj_record_ext_id, question_id)
), slots AS (
  SELECT *, row_number() OVER (
    PARTITION BY dj_record_ext_id ORDER BY sort_order, qnumber, question_id, createdate, answer)::INT AS slot
  FROM long_rows WHERE name IS NOT NULL
), given AS (
  SELECT dj_id, app_id, dj_record_ext_id, question_id, sort_order, answer, createdate
  FROM respondents JOIN asked USING (app_id) JOIN question_answer USING (dj_record_ext_id, question_id)
), latest AS (
  SELECT * FROM given QUALIFY row_number() OVER (
    PARTITION BY dj_record_ext_id, question_id ORDER BY createdate DESC NULLS LAST, answer DESC NULLS LAST) = 1
), coded AS (
  SELECT * FROM latest WHERE answer IN (SELECT tag FROM question_answer_locale)
), said AS (
  SELECT DISTINCT dj_id, dj_record_ext_id, sort_order, answer
  FROM respondents JOIN question_answer USING (dj_record_ext_id) JOIN question q ON q.id = question_id
  WHERE NOT q.archive
), answer_tokens AS (
  SELECT answer, tag, min(place) AS place
  FROM (SELECT answer, unnest(parts) AS tag, generate_subscripts(parts, 1) AS place
        FROM (SELECT DISTINCT answer, string_split(answer, ';') AS parts FROM question_answer))
  GROUP BY ALL
), translated AS (
  SELECT answer, string_agg(rus_text, ', ' ORDER BY place, rus_text) AS answer_text
  FROM answer_tokens JOIN question_answer_locale USING (tag) WHERE rus_text IS NOT NULL GROUP BY answer
)"""

CONTACTS_SQL = """
WITH RECURSIVE production AS (
  SELECT id AS dj_id FROM dj WHERE NOT contains(lower(project_shortname), 'test')
), statuses AS (
  SELECT id AS cause_codes_id, code AS status FROM code_book WHERE kind = 'cause_code'
), zones AS (
  SELECT id AS timezone_id, code AS zone, utc_offset FROM code_book WHERE kind = 'time_zone'
), contacts AS (
  SELECT e.*, r.dj_id, r.phone, r.in_queue, status, zone, utc_offset
  FROM dj_record_ext e LEFT JOIN dj_record r ON r.id = e.dj_record_id
  LEFT JOIN statuses USING (cause_codes_id) LEFT JOIN zones USING (timezone_id)
), phones AS (
  SELECT phone FROM dj_record WHERE phone IS NOT NULL UNION SELECT phone FROM import_phones WHERE phone IS NOT NULL
), listed AS (
  SELECT DISTINCT phone FROM black_list WHERE phone IS NOT NULL
), template_hits AS (
  SELECT DISTINCT p.phone, b.phone_template
  FROM phones p JOIN (SELECT * FROM black_list WHERE phone_template IS NOT NULL) b
    ON regexp_matches(p.phone, b.phone_template, 's')
), barred AS (
  SELECT phone FROM listed UNION SELECT phone FROM template_hits
), spellings AS (
  SELECT timezone AS spelling, count(timezone_id)::INT AS matches,
         CASE WHEN count(timezone_id) = 1 THEN min(zone) ELSE 'MSK' END AS zone
  FROM (SELECT DISTINCT timezone FROM import_phones)
  LEFT JOIN zones ON utc_offset = coalesce(timezone, '3') OR zone = coalesce(timezone, 'MSK')
  GROUP BY timezone
), staged AS (
  SELECT i.*, matches, zone,
         coalesce(dj_id IN (FROM production), false) AS production,
         EXISTS (FROM dj_record r WHERE r.dj_id = i.dj_id AND r.phone = i.phone) AS known,
         CASE WHEN phone IN (FROM barred) THEN 'BLACK_LIST' ELSE 'QUEUE' END AS status
  FROM import_phones i JOIN spellings ON spelling IS NOT DISTINCT FROM timezone
), survivors AS (
  SELECT * FROM staged WHERE dj_id IS NOT NULL AND NOT (production AND known)
), outcomes AS (
  SELECT dj_id, production, count(*) FILTER (NOT (production AND known)) AS survivors,
         CASE WHEN survivors = 0 THEN 'Imported records not found'
              WHEN bool_or(NOT (production AND known) AND phone IS NOT NULL AND matches > 1)
              THEN 'Ambiguous time zone' END AS failure
  FROM staged WHERE dj_id IS NOT NULL GROUP BY dj_id, production
), imported AS (
  SELECT * FROM survivors WHERE dj_id IN (SELECT dj_id FROM outcomes WHERE failure IS NULL)
)"""

PERIODS_SQL = """
WITH units(table_name, unit, months) AS (
  VALUES ('stat_operation', 'month', 1), ('stat_session', 'month', 1), ('stat_surfing', 'month', 1),
         ('logon_transition', 'year', 12), ('operation', 'year', 12), ('user_session', 'year', 12)
), routed AS (
  SELECT *, date_trunc(unit, ts)::DATE AS period_start,
         table_name || if(unit = 'month', strftime(ts, '#%Y_%m'), strftime(ts, '#%Y')) AS part_name,
         CASE WHEN unit IS NULL THEN 'unknown_table'
              WHEN ts IS NULL THEN 'no_time'
              WHEN ts < if(unit = 'month', DATE '2020-10-01', DATE '2021-01-01') THEN 'too_old'
              WHEN ts >= if(unit = 'month', DATE '2025-01-01', DATE '2026-01-01') THEN 'too_new' END AS reject_reason
  FROM stat_activity LEFT JOIN units USING (table_name)
), placed AS (
  SELECT * FROM routed WHERE period_start IS NOT NULL
)"""


def cohort_filter_sql(sort_order: int, tag_sql: str) -> str:
    """Build SQL that selects the job and respondent IDs matching a single cohort filter."""
    return f"SELECT dj_id, dj_record_ext_id FROM said WHERE sort_order = {sort_order} AND answer = {tag_sql}"
