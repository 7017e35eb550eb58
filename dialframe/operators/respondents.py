"""Who was asked what: the joins that every answer report starts from."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialframe.functions.text import question_number
from dialframe.operators.joins import (
    broadcast_if_sources_small,
    prune_by_batch_keys,
    prune_by_id_ranges,
)
from dialframe.operators.staging import stage, stage_as_table
from dialframe.sources.tables import Tables

ALL_JOBS = "all"
Job = int | Literal["all"]

RESPONDENT_KEY = "dj_record_ext_id"


def live(rows: DataFrame) -> DataFrame:
    """The rows that aren't archived. A null flag is not live."""
    return rows.filter(~F.col("archive"))


def filter_by_job(rows: DataFrame, job: Job) -> DataFrame:
    """The rows whose ``dj_id`` is this job, or all rows for ``ALL_JOBS``."""
    return rows if job == ALL_JOBS else rows.filter(F.col("dj_id") == int(job))


def get_active_jobs(tables: Tables, job: Job = ALL_JOBS) -> DataFrame:
    """``dj_id`` and ``app_id`` of the live jobs whose questionnaire is live too."""
    return filter_by_job(
        live(tables.jobs)
        .filter(~F.col("app_archive"))
        .select(F.col("id").alias("dj_id"), "app_id"),
        job,
    )


def get_active_questions(tables: Tables) -> DataFrame:
    return live(tables.questions).withColumnRenamed("id", "question_id").drop("archive")


def join_records(
    details: DataFrame, records: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the columns of each detail's record, such as its job and phone."""
    shared = [
        name for name in records.columns if name in details.columns and name != "id"
    ]
    return details.join(
        records.drop(*shared).withColumnRenamed("id", "dj_record_id"),
        "dj_record_id",
        how,
    )


def respondents(
    tables: Tables, job: Job = ALL_JOBS, roster: DataFrame | None = None
) -> DataFrame:
    """The live details of live jobs, keyed by ``dj_record_ext_id``, with their record's columns and ``app_id``.

    Given the ``staged_roster`` of the same tables, they are taken from it, with its columns.
    """
    if roster is not None:
        return filter_by_job(roster, job)
    records = tables.records.join(get_active_jobs(tables, job), "dj_id")
    return join_records(live(tables.details), records).withColumnRenamed(
        "id", RESPONDENT_KEY
    )


def stage_roster(tables: Tables) -> DataFrame:
    """Join the respondents once for several reports, with the columns that exports, cohorts and the dial queue use."""
    calling = ("phone", "in_queue", "cause_codes_id", "timezone_id", "callafterdate")
    return stage_as_table(
        respondents(tables).select(RESPONDENT_KEY, "dj_id", "app_id", *calling)
    )


def get_respondent_jobs(
    tables: Tables, job: Job = ALL_JOBS, roster: DataFrame | None = None
) -> DataFrame:
    """Each respondent's id, job and questionnaire."""
    return respondents(tables, job, roster).select(RESPONDENT_KEY, "dj_id", "app_id")


def lookup_batch_contacts(tables: Tables, batch: DataFrame) -> DataFrame:
    """The details that a batch names and that lead to a job, with that job and whether both are ``live``."""
    details = tables.details.select(
        F.col("id").alias(RESPONDENT_KEY), "dj_record_id", "archive"
    )
    details = stage(prune_by_id_ranges(batch, details, RESPONDENT_KEY))
    records = prune_by_id_ranges(
        details,
        tables.records.select(F.col("id").alias("dj_record_id"), "dj_id"),
        "dj_record_id",
    )
    jobs = tables.jobs.selectExpr(
        "id AS dj_id", "app_id", "archive OR app_archive AS job_archive"
    )
    contacts = details.join(records, "dj_record_id").join(jobs, "dj_id")
    return contacts.selectExpr(
        RESPONDENT_KEY, "dj_id", "app_id", "(archive OR job_archive) IS FALSE AS live"
    )


def filter_answers_by_job(tables: Tables, job: Job) -> Tables:
    """The tables with only one job's answers, so that a report on it doesn't shuffle those of all the others."""
    if job == ALL_JOBS:
        return tables
    return tables.replace(
        question_answer=prune_by_batch_keys(
            get_respondent_jobs(tables, job), tables.answers, [RESPONDENT_KEY]
        )
    )


def get_questionnaire_questions(tables: Tables) -> DataFrame:
    """One row per questionnaire and live question, with the question's columns and how often it is linked, ``links``.

    ``place`` ranks a questionnaire's questions from 1, by ``sort_order`` and id. ``export_rank`` does so in the order
    of the positional export, unnamed questions last. A questionnaire without a named question isn't ``exported``.
    """
    form = Window.partitionBy("app_id")
    named = F.isnotnull("name")
    sort_order = F.asc_nulls_last("sort_order")
    links = (
        tables.question_links.dropna()
        .repartition("app_id")
        .groupBy("app_id", "question_id")
    )
    questions = links.agg(F.count("*").alias("links")).join(
        get_active_questions(tables), "question_id"
    )
    ranked = questions.withColumn("qnumber", question_number("name")).withColumns(
        {
            "place": F.row_number().over(form.orderBy(sort_order, "question_id")),
            "export_rank": F.row_number().over(
                form.orderBy(named.desc(), sort_order, "qnumber", "question_id")
            ),
            "exported": F.bool_or(named).over(form),
        }
    )
    return broadcast_if_sources_small(ranked, tables.question_links, tables.questions)


def explode_question_links(rows: DataFrame) -> DataFrame:
    """Repeat each row as often as its question is linked to its questionnaire."""
    return rows.withColumn("links", F.explode(F.sequence(F.lit(1), "links"))).drop(
        "links"
    )


def filter_answers_by_questions(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """The answers to a few questions, to thin the table out before it is shuffled."""
    return answers.join(questions.select("question_id"), "question_id", "left_semi")


def get_questionnaire_answers(
    asked: DataFrame, questions: DataFrame, answers: DataFrame
) -> DataFrame:
    """The answer rows of the ``asked`` respondents to the ``questions`` of their own questionnaire."""
    # The answers are the largest table and are never broadcast. Later steps reuse their partitioning by respondent.
    return (
        answers.hint("merge")
        .join(asked, RESPONDENT_KEY)
        .join(questions, ["app_id", "question_id"])
    )


def attach_answers(
    asked: DataFrame, questions: DataFrame, answers: DataFrame
) -> DataFrame:
    """Pair respondents with their questions and each answer; an unanswered question stays, with a null answer.

    This is a left join of the respondent-by-question grid to the answers, taken in two halves. That way the grid is
    never shuffled, and a respondent with very many answers can be split, which an outer join's optional side can't.
    """
    given = get_questionnaire_answers(asked, questions, answers)
    answered = given.groupBy(RESPONDENT_KEY).agg(
        F.collect_set("question_id").alias("_answered")
    )
    grid = asked.join(answered, RESPONDENT_KEY, "left").join(questions, "app_id")
    skipped = grid.filter(
        F.isnull("_answered") | ~F.array_contains("_answered", F.col("question_id"))
    )
    return given.unionByName(skipped.drop("_answered"), allowMissingColumns=True)


def get_respondent_answers(tables: Tables, job: Job = ALL_JOBS) -> DataFrame:
    """The respondents' answer rows to their own job's questions, with the job and the question's columns."""
    return get_questionnaire_answers(
        get_respondent_jobs(tables, job),
        get_questionnaire_questions(tables),
        filter_answers_by_job(tables, job).answers,
    )


def recency_key() -> Column:
    """Orders the versions of an answer: by ``createdate``, then by the text, nulls lowest."""
    return F.struct("createdate", "answer")


def keep_latest(answers: DataFrame, *carried: str) -> DataFrame:
    """The latest row per respondent and question. ``carried`` columns must be the same in all of its versions."""
    keys = [RESPONDENT_KEY, "question_id", *carried]
    return (
        answers.groupBy(*keys)
        .agg(F.max(recency_key()).alias("latest"))
        .select(*keys, "latest.*")
    )


def get_latest_answers(tables: Tables, job: Job = ALL_JOBS) -> DataFrame:
    """Each respondent's latest answer to each of its job's questions that it has a row for."""
    return keep_latest(
        get_respondent_answers(tables, job), "dj_id", "app_id", "sort_order", "place"
    )


def filter_coded_answers(answers: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The rows whose whole answer is a dictionary tag."""
    return answers.join(
        dictionary.select(F.col("tag").alias("answer")), "answer", "left_semi"
    )


def coded_answers(tables: Tables, job: Job = ALL_JOBS) -> DataFrame:
    """The latest answers that are dictionary tags."""
    return filter_coded_answers(get_latest_answers(tables, job), tables.dictionary)
