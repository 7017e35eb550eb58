"""Plans for answer validation and loading, and data quality checks on stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialframe.jobs import answer_store
from dialframe.operators import dictionary, guards, integrity
from dialframe.plans.common import ANSWERS_SQL
from dialframe.sources.tables import Tables
from dialframe.sources.warehouse import Warehouse

REQUIRED_DETAIL_COLUMNS = (
    "dj_record_id",
    "cause_codes_id",
    "callafterdate",
    "load_id",
    "timezone_id",
    "dop1",
    "dop2",
)


def require_non_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and blank values in the required columns of the details table."""
    return guards.find_blank_values(
        Tables(spark, data_dir).details, REQUIRED_DETAIL_COLUMNS
    )


REQUIRE_NON_BLANK_SQL = " UNION ALL ".join(
    f"""SELECT id, '{name}' AS column_name, if({name} IS NULL, 'null', 'blank') AS problem
        FROM dj_record_ext WHERE coalesce(trim({name}::VARCHAR, ' '), '') = ''"""
    for name in REQUIRED_DETAIL_COLUMNS
)


def answers_validate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw answers, load them into clean and quarantine tables, and return the rows of both."""
    warehouse = Warehouse.scratch(spark, "answers")
    answer_store.load_answers(warehouse, Tables(spark, data_dir))
    return answer_store.read_loaded_answers(warehouse)


ANSWERS_VALIDATE_LOAD_SQL = """
SELECT a.*, CASE
  WHEN dj_record_ext_id IS NULL OR question_id IS NULL THEN 'null_key'
  WHEN j.id IS NULL THEN 'unknown_respondent'
  WHEN question_id NOT IN (SELECT id FROM question) THEN 'unknown_question'
  WHEN NOT EXISTS (FROM app_question_staff l WHERE l.app_id = j.app_id AND l.question_id = a.question_id)
    THEN 'off_questionnaire'
  WHEN coalesce(trim(answer, ' '), '') = '' THEN 'blank_answer'
  WHEN createdate IS NULL THEN 'no_date' ELSE 'ok' END AS verdict
FROM (SELECT *, count(*) AS copies FROM question_answer GROUP BY ALL) a
LEFT JOIN dj_record_ext e ON e.id = dj_record_ext_id LEFT JOIN dj_record r ON r.id = dj_record_id
LEFT JOIN dj j ON j.id = dj_id
"""


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each code found in the answers or the dictionary, with any problem in its dictionary entry."""
    tables = Tables(spark, data_dir)
    return dictionary.compute_coverage(tables.answers, tables.dictionary)


DICTIONARY_COVERAGE_SQL = f"""{ANSWERS_SQL}, codes AS (
  SELECT tag FROM question_answer_locale WHERE tag IS NOT NULL
  UNION SELECT tag FROM answer_tokens WHERE regexp_full_match(tag, '[A-Za-z][A-Za-z0-9_]*')
), used AS (
  SELECT tag, count(answer) AS answer_rows, count(DISTINCT question_id) AS questions
  FROM codes LEFT JOIN (FROM answer_tokens JOIN question_answer USING (answer)) USING (tag) GROUP BY tag
), entries AS (
  SELECT tag, count(*) AS entries, min(rus_text) AS label FROM question_answer_locale GROUP BY tag
)
SELECT used.*, coalesce(entries, 0) AS dictionary_rows,
       CASE WHEN entries IS NULL THEN 'missing' WHEN entries > 1 THEN 'repeated_tag' WHEN label IS NULL THEN 'no_label'
            WHEN (SELECT count(*) FROM question_answer_locale WHERE rus_text = label) > 1 THEN 'shared_label'
            ELSE 'ok' END AS state
FROM used LEFT JOIN entries e USING (tag)
"""


def approx_frequent_untranslated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent answers with no dictionary translation, as candidates for new tags."""
    tables = Tables(spark, data_dir)
    return dictionary.find_frequent_untranslated(tables.answers, tables.dictionary)


APPROX_FREQUENT_UNTRANSLATED_SQL = f"""{ANSWERS_SQL}
SELECT answer, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM question_answer ANTI JOIN translated USING (answer) WHERE answer IS NOT NULL
GROUP BY answer QUALIFY estimated_rows >= 0.0015 * total_rows
"""


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and orphaned foreign keys that cause rows to be dropped from exports and statistics."""
    return integrity.check_foreign_keys(Tables(spark, data_dir))


BROKEN_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{foreign_key}' AS reference, count(*) AS child_rows, count(*) - count({foreign_key}) AS null_rows,
               count({foreign_key}) FILTER (p.id IS NULL) AS orphan_rows,
               count(DISTINCT {foreign_key}) FILTER (p.id IS NULL) AS orphan_values
        FROM {foreign_key.partition(".")[0]} LEFT JOIN (FROM {parent}) p ON p.id = {foreign_key}"""
    for foreign_key, parent in {
        "dj_record.dj_id": "dj",
        "import_phones.dj_id": "dj",
        "dj_record_ext.dj_record_id": "dj_record",
        "dj_record_ext.cause_codes_id": "code_book WHERE kind = 'cause_code'",
        "dj_record_ext.timezone_id": "code_book WHERE kind = 'time_zone'",
        "question_answer.dj_record_ext_id": "dj_record_ext",
        "question_answer.question_id": "question",
        "app_question_staff.question_id": "question",
    }.items()
)
