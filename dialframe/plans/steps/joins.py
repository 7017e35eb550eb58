"""Joins and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialframe.operators import codes, dictionary, exports, screening
from dialframe.operators.blacklist import Blacklist
from dialframe.operators.cohorts import cohort
from dialframe.operators.joins import keep_matching
from dialframe.operators.ordering import assign_ids
from dialframe.operators.respondents import (
    RESPONDENT_KEY,
    explode_question_links,
    get_questionnaire_questions,
    get_respondent_jobs,
)
from dialframe.operators.screening import JOB_PHONE_KEYS
from dialframe.plans.common import (
    ANSWERS_SQL,
    CONTACTS_SQL,
    YES_THEN_NO,
    cohort_filter_sql,
)
from dialframe.plans.exports import PIVOTED_SQL
from dialframe.sources.schemas import CONTACT_FIELDS
from dialframe.sources.tables import Tables


def respondent_question_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each respondent to every question link in their job's questionnaire."""
    tables = Tables(spark, data_dir)
    return (
        get_respondent_jobs(tables)
        .join(explode_question_links(get_questionnaire_questions(tables)), "app_id")
        .select("dj_id", RESPONDENT_KEY, "question_id")
    )


RESPONDENT_QUESTION_GRID_SQL = f"""{ANSWERS_SQL}
SELECT dj_id, dj_record_ext_id, question_id FROM respondents JOIN links USING (app_id)
"""


def attach_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join answers to the respondent-question grid: unanswered questions are kept and repeated answers fan out."""
    return exports.long_rows(Tables(spark, data_dir)).select(
        RESPONDENT_KEY, "question_id", "answer", "createdate"
    )


ATTACH_ANSWERS_SQL = f"{ANSWERS_SQL} SELECT dj_record_ext_id, question_id, answer, createdate FROM long_rows"


def attach_modify_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a three-column pivot back to its long-format rows to add their modification dates."""
    return exports.wide_export(Tables(spark, data_dir), width=3)


ATTACH_MODIFY_DATES_SQL = f"""{PIVOTED_SQL}
SELECT dj_id, dj_record_ext_id::VARCHAR AS dj_record_ext_id, q1, q2, q3, modifydate FROM pivoted NATURAL JOIN long_rows
"""


def restrict_to_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region and age band of respondents in the yes-then-no cohort."""
    return cohort(Tables(spark, data_dir), "intersect", YES_THEN_NO).select(
        RESPONDENT_KEY, "dop2", "dop3"
    )


RESTRICT_TO_COHORT_SQL = f"""{ANSWERS_SQL}
SELECT dj_record_ext_id, dop2, dop3
FROM respondents SEMI JOIN ({cohort_filter_sql(1, "'yes'")} INTERSECT {cohort_filter_sql(2, "'no'")}) USING (dj_record_ext_id)
"""


def drop_known_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop staged rows whose phone number already exists in the same production job."""
    tables = Tables(spark, data_dir)
    return screening.drop_known_phones(
        tables.staged, tables.records, tables.jobs
    ).select(*JOB_PHONE_KEYS, "staged_at")


DROP_KNOWN_PHONES_SQL = f"{CONTACTS_SQL} SELECT dj_id, phone, staged_at FROM staged WHERE NOT (production AND known)"


def match_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows whose phone number exactly matches a blacklist entry."""
    tables = Tables(spark, data_dir)
    return keep_matching(tables.staged, tables.black_list, ["phone"]).select(
        *JOB_PHONE_KEYS
    )


MATCH_BLACKLIST_SQL = "SELECT dj_id, phone FROM import_phones WHERE phone IN (SELECT phone FROM black_list)"


def match_blacklist_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows whose phone number matches a blacklist pattern, with the matching patterns."""
    tables = Tables(spark, data_dir)
    return (
        Blacklist(tables.black_list)
        .with_templates(tables.staged.select(*JOB_PHONE_KEYS))
        .filter(F.size("templates") > 0)
    )


MATCH_BLACKLIST_PATTERNS_SQL = f"""{CONTACTS_SQL}
SELECT dj_id, phone, templates FROM import_phones
JOIN (SELECT phone, list_sort(list(phone_template)) AS templates FROM template_hits GROUP BY phone) USING (phone)
"""


def resolve_time_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each staged row's time zone; the result is null if the raw value is ambiguous."""
    tables = Tables(spark, data_dir)
    return codes.with_zone_outcome(
        tables.staged.select(*JOB_PHONE_KEYS, "timezone"), tables.code_book
    )


RESOLVE_TIME_ZONE_SQL = f"""{CONTACTS_SQL}
SELECT dj_id, phone, timezone, matches, ['default', 'matched', 'ambiguous'][least(matches, 2) + 1] AS outcome,
       if(matches < 2, zone, NULL) AS zone
FROM staged
"""


def lookup_status_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the initial status ID for new contacts to each staged row."""
    tables = Tables(spark, data_dir)
    queue_status_id = codes.status_ids(tables.code_book, codes.QUEUE)[codes.QUEUE]
    return tables.staged.select(
        *JOB_PHONE_KEYS, queue_status_id.alias("cause_codes_id")
    )


LOOKUP_STATUS_CODE_SQL = """
SELECT dj_id, phone, (SELECT id FROM code_book WHERE kind = 'cause_code' AND code = 'QUEUE') AS cause_codes_id
FROM import_phones
"""


def lookup_answer_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct answer with its count and dictionary label; the label is null if the tag is ambiguous."""
    tables = Tables(spark, data_dir)
    labeled_df = dictionary.with_answer_name(
        tables.answers.groupBy("answer").count(), tables.dictionary
    )
    return labeled_df.select("*", dictionary.lookup_outcome())


_OUTCOME_SQL = (
    "['unknown', 'matched', 'ambiguous'][least(dictionary_rows, 2) + 1] AS outcome"
)

LOOKUP_ANSWER_LABEL_SQL = f"""
SELECT answer, count, if(count(tag) = 1, min(coalesce(rus_text, tag)), NULL) AS answer_name,
       count(tag) AS dictionary_rows, {_OUTCOME_SQL}
FROM (SELECT answer, count(*) AS count FROM question_answer GROUP BY answer)
LEFT JOIN question_answer_locale ON tag = answer GROUP BY answer, count
"""


def lookup_answer_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the tag that each exported answer text resolves to when used as a cohort label."""
    tables = Tables(spark, data_dir)
    labels_df = (
        dictionary.translate(tables.answers, tables.dictionary)
        .select(F.col("answer_text").alias("label"))
        .distinct()
    )
    return dictionary.with_tag(labels_df, tables.dictionary).select(
        "*", dictionary.lookup_outcome()
    )


LOOKUP_ANSWER_TAG_SQL = f"""{ANSWERS_SQL}
SELECT label, if(count(rus_text) < 2, coalesce(min(tag), ''), NULL) AS tag, count(rus_text) AS dictionary_rows,
       {_OUTCOME_SQL}
FROM (SELECT DISTINCT coalesce(answer_text, answer) AS label FROM question_answer LEFT JOIN translated USING (answer))
LEFT JOIN question_answer_locale ON rus_text = label GROUP BY label
"""


def attach_staged_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new record to the contact fields of every staged row with the same job and phone number."""
    records_df, _ = assign_ids(
        Tables(spark, data_dir).staged.dropna(subset="dj_id"), "dj_record_id", after=0
    )
    return screening.attach_payload(records_df).select(*JOB_PHONE_KEYS, *CONTACT_FIELDS)


ATTACH_STAGED_PAYLOAD_SQL = f"""
SELECT dj_id, phone, {", ".join(CONTACT_FIELDS)}
FROM import_phones JOIN (SELECT dj_id, phone FROM import_phones) USING (dj_id, phone)
"""


def match_answer_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the tokens of each distinct answer to their dictionary labels, dropping unlabeled tokens."""
    tables = Tables(spark, data_dir)
    return dictionary.label_tokens(tables.answers, tables.dictionary).select(
        "answer", "tag", "labels"
    )


MATCH_ANSWER_TOKENS_SQL = f"""{ANSWERS_SQL}
SELECT answer, tag, string_agg(rus_text, ', ' ORDER BY rus_text) AS labels
FROM answer_tokens JOIN question_answer_locale USING (tag) WHERE rus_text IS NOT NULL GROUP BY ALL
"""


def production_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows per job and flag production jobs."""
    tables = Tables(spark, data_dir)
    return screening.with_production_flag(
        tables.staged.groupBy("dj_id").agg(F.count("*").alias("staged_rows")),
        tables.jobs,
    )


PRODUCTION_JOBS_SQL = f"{CONTACTS_SQL} SELECT dj_id, count(*) AS staged_rows, production FROM staged GROUP BY ALL"
