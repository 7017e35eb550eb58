"""Referential integrity checks for rows that joins would silently drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialframe.functions.text import is_blank
from dialframe.operators.codes import status_lookup, zone_lookup
from dialframe.operators.joins import flag_matching
from dialframe.operators.respondents import RESPONDENT_KEY, join_records
from dialframe.operators.staging import union_all
from dialframe.sources.tables import Tables


def count_orphans(
    child_df: DataFrame, foreign_key: str, parent_ids: DataFrame
) -> DataFrame:
    """Return a single row with the counts of null and orphaned values in a foreign key column."""
    value_counts = child_df.groupBy(F.col(foreign_key).alias("value")).count()
    joined = value_counts.join(
        parent_ids.toDF("parent"), F.col("value") == F.col("parent"), "left"
    )
    is_orphan = F.isnotnull("value") & F.isnull("parent")
    return joined.agg(
        F.zeroifnull(F.sum("count")).alias("child_rows"),
        F.zeroifnull(F.sum(F.when(F.isnull("value"), F.col("count")))).alias(
            "null_rows"
        ),
        F.zeroifnull(F.sum(F.when(is_orphan, F.col("count")))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_values"),
    )


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Count null and orphaned values for every foreign key used by exports and statistics."""
    foreign_keys = {
        ("dj_record", "dj_id"): tables.jobs.select("id"),
        ("import_phones", "dj_id"): tables.jobs.select("id"),
        ("dj_record_ext", "dj_record_id"): tables.records.select("id"),
        ("dj_record_ext", "cause_codes_id"): status_lookup(tables.code_book).select(
            "cause_codes_id"
        ),
        ("dj_record_ext", "timezone_id"): zone_lookup(tables.code_book).select(
            "timezone_id"
        ),
        ("question_answer", RESPONDENT_KEY): tables.details.select("id"),
        ("question_answer", "question_id"): tables.questions.select("id"),
        ("app_question_staff", "question_id"): tables.questions.select("id"),
    }
    return union_all(
        count_orphans(tables[table], column, parent_ids).select(
            F.lit(f"{table}.{column}").alias("reference"), "*"
        )
        for (table, column), parent_ids in foreign_keys.items()
    )


def validate_answers(tables: Tables) -> DataFrame:
    """Return each distinct answer row with its row count (``copies``) and a ``verdict``, which is ``ok`` if valid."""
    records = tables.records.join(
        tables.jobs.select(F.col("id").alias("dj_id"), "app_id"), "dj_id"
    )
    contacts = join_records(tables.details, records).select(
        F.col("id").alias(RESPONDENT_KEY), "dj_id", "app_id"
    )
    distinct_answers = tables.answers.groupBy(*tables.answers.columns).agg(
        F.count("*").alias("copies")
    )
    df = distinct_answers.join(contacts, RESPONDENT_KEY, "left")
    df = flag_matching(
        df,
        tables.questions.withColumnRenamed("id", "question_id"),
        ["question_id"],
        "known",
    )
    df = flag_matching(df, tables.question_links, ["app_id", "question_id"], "asked")
    verdict = (
        F.when(F.isnull(RESPONDENT_KEY) | F.isnull("question_id"), "null_key")
        .when(F.isnull("dj_id"), "unknown_respondent")
        .when(~F.col("known"), "unknown_question")
        .when(~F.col("asked"), "off_questionnaire")
        .when(is_blank("answer"), "blank_answer")
        .when(F.isnull("createdate"), "no_date")
        .otherwise("ok")
    )
    return df.select(*distinct_answers.columns, verdict.alias("verdict"))
