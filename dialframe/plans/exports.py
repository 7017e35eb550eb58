"""Survey export and answer translation plans."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialframe import sql_api
from dialframe.functions.dates import timestamp_ntz_literal
from dialframe.jobs import export_store
from dialframe.operators import dictionary, exports
from dialframe.plans.common import ANSWERS_SQL, NOW
from dialframe.sources.files import unique_work_dir
from dialframe.sources.tables import Tables
from dialframe.sources.warehouse import Warehouse

_SLOT_COLUMNS = ", ".join(
    f"max(answer) FILTER (slot = {n}) AS q{n}"
    for n in range(1, exports.EXPORT_WIDTH + 1)
)
PIVOTED_SQL = f"{ANSWERS_SQL}, pivoted AS (SELECT dj_id, dj_record_ext_id, {_SLOT_COLUMNS} FROM slots GROUP BY ALL)"


def survey_answers_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each respondent's answers into 20 positional columns, repeating the row for each modification date."""
    return exports.wide_export(Tables(spark, data_dir))


SURVEY_ANSWERS_WIDE_SQL = f"""{PIVOTED_SQL}
SELECT p.* REPLACE (dj_record_ext_id::VARCHAR AS dj_record_ext_id), modifydate
FROM pivoted p JOIN long_rows USING (dj_record_ext_id)
"""


def survey_answers_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per respondent, question and answer, including unanswered questions."""
    return exports.long_export(Tables(spark, data_dir))


SURVEY_ANSWERS_LONG_SQL = f"""{ANSWERS_SQL}
SELECT * EXCLUDE (createdate) FROM slots
UNION ALL SELECT * EXCLUDE (createdate), NULL FROM long_rows WHERE name IS NULL
"""


def survey_answers_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the positional export with one row per respondent, partitioned by job."""
    return export_store.write_positional_export(
        Warehouse.scratch(spark, "export"), Tables(spark, data_dir)
    )


SURVEY_ANSWERS_COLLAPSED_SQL = f"""{PIVOTED_SQL}
SELECT p.*, (SELECT max(modifydate) FROM long_rows l WHERE l.dj_record_ext_id = p.dj_record_ext_id) AS modifydate
FROM pivoted p
"""


def survey_export_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each job to CSV with one labelled column per question, and read the files back."""
    output_dir = unique_work_dir(spark, "delivery")
    export_store.write_labelled_export(Tables(spark, data_dir), output_dir)
    return export_store.read_labelled_export(spark, output_dir)


SURVEY_EXPORT_LABELLED_SQL = f"""{ANSWERS_SQL}
SELECT r.dj_id, dj_record_ext_id, list(coalesce(answer_text, answer) ORDER BY q.sort_order, question_id) AS answers
FROM respondents r JOIN asked q USING (app_id)
LEFT JOIN latest l USING (dj_record_ext_id, question_id) LEFT JOIN translated USING (answer)
GROUP BY ALL HAVING count(l.dj_id) > 0
"""


def survey_export_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the answer lists as of the start of 2024, then upsert the respondents that have changed since."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "export")
    cutoff = datetime(2024, 1, 1)
    initial_df = tables.answers.filter(
        F.isnull("createdate") | (F.col("createdate") < timestamp_ntz_literal(cutoff))
    )
    export_store.write_answer_lists(
        warehouse, tables.replace(question_answer=initial_df), complete_until=cutoff
    )
    export_store.refresh_answer_lists(warehouse, tables, complete_until=NOW)
    return warehouse.read_values(export_store.ANSWER_LISTS)


SURVEY_EXPORT_REFRESH_SQL = f"""{ANSWERS_SQL}
SELECT dj_id, dj_record_ext_id,
       coalesce(list(answer ORDER BY sort_order, question_id, createdate, answer) FILTER (answer IS NOT NULL), [])
         AS answers,
       max(greatest(createdate, edited_at)) AS modifydate, coalesce(modifydate >= DATE '2024-01-01', false) AS refreshed
FROM respondents JOIN asked USING (app_id) LEFT JOIN question_answer USING (dj_record_ext_id, question_id)
GROUP BY dj_id, dj_record_ext_id
"""


def export_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find respondents whose positional export is truncated or has columns shifted by duplicates."""
    return exports.audit_column_shifts(Tables(spark, data_dir))


EXPORT_SHIFT_AUDIT_SQL = f"""{ANSWERS_SQL}
SELECT dj_id, dj_record_ext_id, count(*) FILTER (surplus)::INT AS surplus_slots,
       min(slot) FILTER (surplus) AS first_surplus_slot, count(answer) FILTER (slot > 20)::INT AS lost_answers
FROM (SELECT *, slot > min(slot) OVER (PARTITION BY dj_record_ext_id, question_id) AS surplus FROM slots)
GROUP BY ALL HAVING surplus_slots > 0 OR lost_answers > 0
"""


def translate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored answers with their tags mapped to labels."""
    tables = Tables(spark, data_dir)
    return dictionary.translate(tables.answers, tables.dictionary)


TRANSLATE_ANSWERS_SQL = f"""{ANSWERS_SQL}
SELECT a.*, coalesce(answer_text, answer) AS answer_text FROM question_answer a LEFT JOIN translated USING (answer)
"""


def sql_scalar_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the translation and date shift SQL functions to all answers."""
    tables = Tables(spark, data_dir)
    sql_api.register_scalar_functions(tables)
    query = """
        SELECT dj_record_ext_id, question_id, translate_answer(answer) AS answer_text,
               shift_time(createdate, 1, 1, 7200000000, answer = 'yes') AS shifted
        FROM {answers}
    """
    return spark.sql(query, answers=tables.answers)


SQL_SCALAR_FUNCTIONS_SQL = f"""{ANSWERS_SQL}
SELECT dj_record_ext_id, question_id, coalesce(answer_text, answer) AS answer_text,
       createdate + if(answer = 'yes', 1, -1) * INTERVAL '1 month 1 day 2 hours' AS shifted
FROM question_answer LEFT JOIN translated USING (answer)
"""


def sql_table_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the positional export through its SQL table function and aggregate by job."""
    sql_api.register_table_functions(Tables(spark, data_dir))
    query = """
        SELECT dj_id, count(DISTINCT dj_record_ext_id) AS respondents, count(*) AS export_rows,
               max(modifydate) AS last_modifydate
        FROM survey_export('all') GROUP BY dj_id
    """
    return spark.sql(query)


SQL_TABLE_FUNCTIONS_SQL = f"""{ANSWERS_SQL}
SELECT dj_id, count(DISTINCT dj_record_ext_id) AS respondents, count(*) AS export_rows,
       max(modifydate) AS last_modifydate
FROM long_rows GROUP BY dj_id HAVING count(name) > 0
"""
