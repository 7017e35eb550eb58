"""Spark SQL functions for the read-only jobs. Registering them again replaces the existing definitions.

They are SQL functions over temporary views, so Spark inlines each call and optimises it with the caller's query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialframe.functions.text import TOKEN_SEPARATOR
from dialframe.operators.cohorts import CONDITION_PATTERN, MISSING_ARGUMENT
from dialframe.operators.dictionary import LABEL_SEPARATOR, aggregate_tag_labels
from dialframe.operators.exports import EXPORT_WIDTH
from dialframe.operators.joins import (
    broadcast_if_sources_small,
    fits_broadcast_threshold,
)
from dialframe.operators.respondents import (
    ALL_JOBS,
    get_active_jobs,
    get_active_questions,
    explode_question_links,
    get_questionnaire_questions,
    get_respondent_jobs,
)
from dialframe.sources.remote import RemoteView, job_counters
from dialframe.sources.tables import Tables

# Map lookups in Spark are linear scans, so the dictionary is hash-bucketed into this many nested maps.
_LABEL_BUCKETS = 16
_MAX_LITERAL_BYTES = 256 << 10

_TOKENS = f"array_distinct(split(answer, '{TOKEN_SEPARATOR}'))"
_JOB_FILTER = f"(job = '{ALL_JOBS}' OR dj_id = try_cast(job AS BIGINT))"

_TRANSLATE_BY_MAP = f"""
translate_answer(answer STRING) RETURNS STRING
RETURN coalesce(
  aggregate(
    transform({_TOKENS}, tag -> {{buckets}}[pmod(hash(tag), {_LABEL_BUCKETS})][tag]),
    CAST(NULL AS STRING),
    (text, labels) -> coalesce(concat(text, '{LABEL_SEPARATOR}', labels), text, labels)),
  answer)
"""

_TRANSLATE_BY_JOIN = f"""
translate_answer(answer STRING) RETURNS STRING
RETURN coalesce(
  (SELECT if(count(*) > 0,
             array_join(sort_array(collect_list(struct(place, labels))).labels, '{LABEL_SEPARATOR}'), NULL)
   FROM posexplode({_TOKENS}) AS tokens(place, token) JOIN dialframe_labels ON tag = token),
  answer)
"""

_SHIFT_TIME = """
shift_time(base TIMESTAMP_NTZ, months INT, days INT, micros BIGINT, forward BOOLEAN) RETURNS TIMESTAMP_NTZ
RETURN dialframe_in_calendar(if(forward,
  try_add(try_add(base, try_make_interval(0, months, 0, days)), INTERVAL '0.000001' SECOND * micros),
  try_subtract(try_subtract(base, try_make_interval(0, months, 0, days)), INTERVAL '0.000001' SECOND * micros)))
"""

_CHECK_TIMESTAMP_RANGE = """
dialframe_in_calendar(moment TIMESTAMP_NTZ) RETURNS TIMESTAMP_NTZ
RETURN if(year(moment) BETWEEN 1 AND 9999, moment, NULL)
"""

# A join alone would shuffle every job's answers, so a fixed-size bitmap of the job's respondent ids pre-filters them
# at scan time. The long-format rows are the union of answered and unanswered questions, as in ``attach_answers``.
_BITMAP_WORD_COUNT = 1 << 15
_BITMAP_WORD_INDEX = (
    f"CAST(pmod(shiftright(dj_record_ext_id, 6), {_BITMAP_WORD_COUNT}) AS INT)"
)
_BITMAP_BIT_INDEX = "CAST(pmod(dj_record_ext_id, 64) AS INT)"
_JOB_ROWS = f"""
asked AS (
  SELECT * FROM dialframe_respondents WHERE {_JOB_FILTER}
), sieve AS (
  SELECT word, bit_or(bits) AS bits
  FROM (SELECT {_BITMAP_WORD_INDEX} AS word, shiftleft(1L, {_BITMAP_BIT_INDEX}) AS bits FROM asked
        UNION ALL SELECT CAST(id AS INT), 0L FROM range({_BITMAP_WORD_COUNT}))
  GROUP BY word
), answers AS (
  SELECT * FROM dialframe_answers
  WHERE job = '{ALL_JOBS}'
     OR getbit((SELECT sort_array(collect_list(struct(word, bits))).bits FROM sieve)[{_BITMAP_WORD_INDEX}], {_BITMAP_BIT_INDEX}) = 1
), given AS (
  SELECT * FROM (SELECT * FROM answers LEFT SEMI JOIN {{links}} USING (question_id))
  JOIN asked USING (dj_record_ext_id) JOIN {{links}} USING (app_id, question_id)
), progress AS (
  SELECT * FROM asked
  LEFT JOIN (SELECT dj_record_ext_id, collect_set(question_id) AS answered FROM given GROUP BY dj_record_ext_id)
    USING (dj_record_ext_id)
)"""
_IS_UNANSWERED = "answered IS NULL OR NOT array_contains(answered, question_id)"

# These subqueries are inlined at each join. As CTEs, small questionnaires would lose their broadcast hint, and the
# resulting skewed shuffle would send all respondents of a questionnaire to one task.
_EXPORTED_LINKS = "(SELECT * FROM dialframe_links WHERE exported)"
_SHOWN_LINKS = "(SELECT * FROM dialframe_links WHERE sort_order = show)"

_SLOT_COLUMNS = ", ".join(
    f"get(slots, {index}) AS q{index + 1}" for index in range(EXPORT_WIDTH)
)

# Each task keeps only the top rows per respondent before the window, which bounds the window partition size.
# Unanswered questions are placeholders in ``slots`` and are expanded to rows only after the last sort and shuffle. A
# question whose answers all fall beyond EXPORT_WIDTH also gets a placeholder, which falls beyond that limit too.
_SURVEY_EXPORT = f"""
survey_export(job STRING DEFAULT '{ALL_JOBS}') RETURNS TABLE
RETURN WITH {_JOB_ROWS.format(links=_EXPORTED_LINKS)},
numbered AS (
  SELECT dj_record_ext_id, export_rank, question_id, answer, row_number() OVER (
    PARTITION BY dj_record_ext_id ORDER BY export_rank, createdate NULLS LAST, answer NULLS LAST) AS number
  FROM given WHERE name IS NOT NULL
), firsts AS (
  SELECT dj_record_ext_id, collect_list(struct(export_rank, number, question_id, answer)) AS entries
  FROM numbered WHERE number <= {EXPORT_WIDTH} GROUP BY dj_record_ext_id
), gapped AS (
  SELECT dj_record_ext_id, entries,
         filter(blanks, blank -> NOT array_contains(entries.question_id, blank.question_id)) AS gaps
  FROM firsts JOIN asked USING (dj_record_ext_id) JOIN dialframe_forms USING (app_id)
), pivoted AS (
  SELECT dj_record_ext_id AS respondent, sort_array(concat(first(entries), flatten(collect_list(gaps)))).answer AS slots
  FROM gapped GROUP BY dj_record_ext_id
), long_rows AS (
  SELECT dj_id, dj_record_ext_id, slots, greatest(createdate, modifydate) AS modifydate
  FROM given LEFT JOIN pivoted ON dj_record_ext_id <=> respondent
  UNION ALL
  SELECT dj_id, dj_record_ext_id, slots, modifydate
  FROM progress LEFT JOIN pivoted ON dj_record_ext_id <=> respondent
  JOIN {_EXPORTED_LINKS} USING (app_id) WHERE {_IS_UNANSWERED}
)
SELECT dj_id, CAST(dj_record_ext_id AS STRING) AS dj_record_ext_id, {_SLOT_COLUMNS}, modifydate FROM long_rows
"""

_JOB_COUNTERS = f"""
job_counters(job STRING DEFAULT '{ALL_JOBS}') RETURNS TABLE
RETURN SELECT * FROM dialframe_counters WHERE {_JOB_FILTER}
"""

_SET_OPERATOR = f"regexp_extract(lower(condition), r'{CONDITION_PATTERN}', 1)"

# Constant folding reduces this to an error for invalid arguments, or to a pushed-down predicate for valid ones.
_VALIDATED_JOB_FILTER = f"""
CASE WHEN show IS NULL
       OR (trim(job) != '' AND trim(condition) != '' AND trim(filters) != '' AND trim(labels) != '') IS NOT TRUE
     THEN raise_error('{MISSING_ARGUMENT}')
     WHEN {_SET_OPERATOR} = '' THEN raise_error('The condition must be intersect, union or except')
     ELSE {_JOB_FILTER} END
"""

_COHORT_STATS = f"""
cohort_stats(job STRING, show INT, condition STRING, filters STRING, labels STRING) RETURNS TABLE
RETURN WITH {_JOB_ROWS.format(links=_SHOWN_LINKS)},
long_rows AS (
  SELECT dj_id, dj_record_ext_id, question_id, descr, sort_order, answer FROM given
  UNION ALL
  SELECT dj_id, dj_record_ext_id, question_id, descr, sort_order, NULL
  FROM progress JOIN {_SHOWN_LINKS} USING (app_id) WHERE {_IS_UNANSWERED}
), wanted AS (
  SELECT number, CAST(place AS INT) AS sort_order, coalesce(min(tag), '') AS answer,
         if(count(rus_text) > 1, min(rus_text), NULL) AS ambiguous_label
  FROM (SELECT posexplode(split(filters, '{TOKEN_SEPARATOR}')) AS (number, place))
  LEFT JOIN dialframe_dictionary ON rus_text = get(split(labels, '{TOKEN_SEPARATOR}'), number)
  GROUP BY number, place
), members AS (
  SELECT dj_record_ext_id
  FROM answers JOIN dialframe_questions USING (question_id) JOIN wanted USING (sort_order, answer)
  GROUP BY dj_record_ext_id
  HAVING CASE {_SET_OPERATOR}
    WHEN 'intersect' THEN count(DISTINCT number) = size(split(filters, '{TOKEN_SEPARATOR}'))
    WHEN 'except' THEN min(number) = size(split(filters, '{TOKEN_SEPARATOR}')) - 1
    ELSE true END
), counts AS (
  SELECT min(question_id) AS id, dj_id, descr, max(sort_order) AS q_number, count(answer) AS answers_count, answer
  FROM long_rows LEFT SEMI JOIN members USING (dj_record_ext_id)
  GROUP BY dj_id, descr, answer
), named AS (
  SELECT * FROM counts LEFT JOIN (
    SELECT tag AS answer, min(coalesce(rus_text, tag)) AS answer_name, count(*) AS entries
    FROM dialframe_dictionary GROUP BY tag) USING (answer)
), lines AS (
  SELECT dj_id, struct(id, descr, q_number, answers_count, answer_name, answer) AS line,
         if(entries > 1, 'Ambiguous answer: ' || answer, NULL) AS reason
  FROM named
  UNION ALL SELECT dj_id, NULL, NULL FROM dialframe_jobs WHERE {_VALIDATED_JOB_FILTER}
), judged AS (
  SELECT *, coalesce('Ambiguous label: ' || (SELECT min(ambiguous_label) FROM wanted), first_reason) AS failure
  FROM (SELECT *, min(reason) OVER (PARTITION BY dj_id) AS first_reason FROM lines)
)
SELECT line.id, dj_id, line.descr, line.q_number, line.answers_count, line.answer_name, line.answer, failure
FROM judged WHERE (line IS NULL) = (failure IS NOT NULL)
"""


def _create_temp_functions(spark: SparkSession, *definitions: str) -> None:
    for definition in definitions:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def register_scalar_functions(tables: Tables) -> None:
    """Register ``translate_answer(answer)`` and ``shift_time(base, months, days, micros, forward)``.

    A small dictionary is inlined as a map literal for per-row lookups; a larger one is joined.
    """
    labels_df = aggregate_tag_labels(tables.dictionary)
    [size_bytes] = labels_df.agg(
        F.zeroifnull(F.sum(F.octet_length(F.concat("tag", "labels")) + 8))
    ).first()
    if fits_broadcast_threshold(tables.dictionary) and size_bytes <= _MAX_LITERAL_BYTES:
        entries = F.map_from_entries(F.collect_list(F.struct("tag", "labels")))
        buckets_df = labels_df.groupBy(
            F.pmod(F.hash("tag"), _LABEL_BUCKETS).alias("bucket")
        ).agg(entries.alias("entries"))
        buckets_json = buckets_df.agg(
            F.to_json(F.map_from_entries(F.collect_list(F.struct("bucket", "entries"))))
        ).first()[0]
        # Hex encoding prevents SQL injection through tags or labels. Spark constant-folds the expression.
        literal = f"from_json(CAST(X'{buckets_json.encode().hex()}' AS STRING), 'map<string, map<string, string>>')"
        _create_temp_functions(
            tables.spark,
            _TRANSLATE_BY_MAP.format(
                buckets=f"CAST({literal} AS MAP<INT, MAP<STRING, STRING>>)"
            ),
        )
    else:
        labels_df.createOrReplaceTempView("dialframe_labels")
        _create_temp_functions(tables.spark, _TRANSLATE_BY_JOIN)
    _create_temp_functions(tables.spark, _CHECK_TIMESTAMP_RANGE, _SHIFT_TIME)


def _build_answer_placeholders(tables: Tables) -> DataFrame:
    """Build null placeholders for each questionnaire's named questions. They sort after answers of the same rank."""
    row_number = F.lit(EXPORT_WIDTH + 1).alias("number")
    null_answer = F.lit(None).cast("string").alias("answer")
    placeholders = F.collect_list(
        F.struct("export_rank", row_number, "question_id", null_answer)
    ).alias("blanks")
    placeholders_df = (
        explode_question_links(get_questionnaire_questions(tables))
        .dropna(subset="name")
        .groupBy("app_id")
        .agg(placeholders)
    )
    return broadcast_if_sources_small(
        placeholders_df, tables.question_links, tables.questions
    )


def register_table_functions(tables: Tables, remote: RemoteView | None = None) -> None:
    """Register ``survey_export(job)``, ``cohort_stats(job, show, condition, filters, labels)`` and, if ``remote`` is
    set, ``job_counters(job)``. ``job`` is an id or ``'all'``. Registration reads no rows.

    If a job's statistics fail, it returns one row with the reason in ``failure``, which is null in all other rows.
    """
    views = {
        "jobs": get_active_jobs(tables),
        "respondents": get_respondent_jobs(tables),
        "questions": get_active_questions(tables),
        "links": explode_question_links(get_questionnaire_questions(tables)),
        "forms": _build_answer_placeholders(tables),
        "answers": tables.answers,
        "dictionary": tables.dictionary,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(f"dialframe_{name}")
    _create_temp_functions(tables.spark, _SURVEY_EXPORT, _COHORT_STATS)
    if remote:
        job_counters(tables.spark, remote).createOrReplaceTempView("dialframe_counters")
        _create_temp_functions(tables.spark, _JOB_COUNTERS)
