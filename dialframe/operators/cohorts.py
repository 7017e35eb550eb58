"""Select respondent cohorts with set operations over answer filters, and aggregate their answers to other questions.

All filters are evaluated in one pass over the answers. The set operation is then a predicate on per-respondent flags.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialframe.functions.text import TOKEN_SEPARATOR, is_blank
from dialframe.operators.dictionary import with_answer_name, with_tag
from dialframe.operators.joins import (
    broadcast_if_small,
    fits_broadcast_threshold,
    join_aggregate,
    prune_by_batch_keys,
)
from dialframe.operators.respondents import (
    ALL_JOBS,
    RESPONDENT_KEY,
    Job,
    get_questionnaire_answers,
    attach_answers,
    get_active_jobs,
    get_active_questions,
    filter_answers_by_job,
    explode_question_links,
    filter_answers_by_questions,
    get_questionnaire_questions,
    get_respondent_jobs,
    respondents,
)
from dialframe.operators.staging import create_literal_df, stage
from dialframe.sources.tables import Tables

MISSING_ARGUMENT = "One of input vars not found"

SET_OPERATIONS = ("union", "intersect", "except")

# The operands are sets of respondents, so a trailing "all" has no effect.
CONDITION_PATTERN = rf"^\s*({'|'.join(SET_OPERATIONS)})(\s+all)?\s*$"


class CohortFilter(NamedTuple):
    """Matches answers exactly equal to ``tag`` on an active question at ``sort_order`` in any questionnaire."""

    sort_order: int
    tag: str


@dataclass(frozen=True)
class RequestResults:
    """The result ``rows`` of successful requests, and the ``failures``, each with a ``reason``."""

    rows: DataFrame
    failures: DataFrame


def set_operator(condition: str) -> str:
    """Parse a condition string into ``intersect``, ``union`` or ``except``."""
    match = re.match(CONDITION_PATTERN, condition.lower())
    if not match:
        raise ValueError(
            f"The condition must be intersect, union or except, with or without all, not {condition!r}"
        )
    return match[1]


def is_member(set_operation: str, flags: Sequence[Column]) -> Column:
    """Build the cohort membership predicate from filter flags. ``except`` is the last filter minus the others."""
    if set_operation == "except":
        return reduce(operator.and_, [flags[-1], *(~flag for flag in flags[:-1])])
    return reduce(
        {"intersect": operator.and_, "union": operator.or_}[set_operation], flags
    )


def flag_names(filters: Sequence[CohortFilter]) -> list[str]:
    return [f"met_{i}" for i in range(1, len(filters) + 1)]


def filter_flags(tables: Tables, filters: Sequence[CohortFilter]) -> DataFrame:
    """Return one row per respondent id that matches any filter, with the flags ``met_1``, ``met_2``, ..."""
    questions = get_active_questions(tables).filter(
        F.col("sort_order").isin([f.sort_order for f in filters])
    )
    candidates = tables.answers.filter(
        F.col("answer").isin([f.tag for f in filters])
    ).join(questions, "question_id")
    predicates = [
        (F.col("sort_order") == f.sort_order) & (F.col("answer") == f.tag)
        for f in filters
    ]
    flags = (
        F.bool_or(predicate).alias(name)
        for name, predicate in zip(flag_names(filters), predicates, strict=True)
    )
    return (
        candidates.filter(is_member("union", predicates))
        .groupBy(RESPONDENT_KEY)
        .agg(*flags)
    )


def cohort(
    tables: Tables,
    condition: str,
    filters: Sequence[CohortFilter],
    job: Job = ALL_JOBS,
    roster: DataFrame | None = None,
) -> DataFrame:
    """Return the respondents selected by combining the filters with the set operation in ``condition``."""
    flags = [F.col(name) for name in flag_names(filters)]
    members = filter_flags(filter_answers_by_job(tables, job), filters).filter(
        is_member(set_operator(condition), flags)
    )
    return respondents(tables, job, roster).join(members, RESPONDENT_KEY, "left_semi")


def compute_memberships(
    tables: Tables, filters: Sequence[CohortFilter], job: Job = ALL_JOBS
) -> DataFrame:
    """Return the respondents that match any filter, with their phone and intersect and except membership flags."""
    flags = [F.col(name) for name in flag_names(filters)]
    return (
        respondents(tables, job)
        .join(filter_flags(filter_answers_by_job(tables, job), filters), RESPONDENT_KEY)
        .select(
            RESPONDENT_KEY,
            "dj_id",
            "phone",
            sum(flag.cast("int") for flag in flags).alias("filters_met"),
            is_member("intersect", flags).alias("in_intersect"),
            is_member("except", flags).alias("in_except"),
        )
    )


def get_questions_at_position(tables: Tables, sort_order: int) -> DataFrame:
    """Return each questionnaire's questions at the given position."""
    return get_questionnaire_questions(tables).filter(F.col("sort_order") == sort_order)


def count_answers(df: DataFrame) -> DataFrame:
    """Count long-format rows by job, question text and answer. Unanswered rows form a group whose count is 0."""
    return df.groupBy("dj_id", "descr", "answer").agg(
        F.min("question_id").alias("id"),
        F.max("sort_order").alias("q_number"),
        F.count("answer").alias("answers_count"),
    )


def _parse_list(values: str | Sequence) -> list:
    return values.split(TOKEN_SEPARATOR) if isinstance(values, str) else list(values)


def _resolve_filters(
    tables: Tables, positions: list[int], labels: list[str]
) -> tuple[list[CohortFilter], list[str]]:
    """Zip positions with labels and resolve the labels to tags. Return the filters and any ambiguous labels."""
    padded = (labels + [None] * len(positions))[: len(positions)]
    labels_df = create_literal_df(
        tables.spark, [(label,) for label in set(padded)], "label string"
    )
    lookup = {
        row.label: row for row in with_tag(labels_df, tables.dictionary).collect()
    }
    resolved = [
        CohortFilter(pos, lookup[label].tag or "")
        for pos, label in zip(positions, padded, strict=True)
    ]
    return resolved, sorted(
        label for label, row in lookup.items() if row.dictionary_rows > 1
    )


def _select_relevant_answers(
    tables: Tables, filters: Sequence[CohortFilter], target_position: int
) -> DataFrame:
    """Select answers that match a filter or the target question. Dates are nulled, as the statistics don't use them."""
    questions = get_active_questions(tables).filter(
        F.col("sort_order").isin([target_position, *(f.sort_order for f in filters)])
    )
    questions = questions.select(F.col("question_id").alias("placed_id"), "sort_order")
    predicates = [
        (F.col("sort_order") == f.sort_order) & (F.col("answer") == f.tag)
        for f in filters
    ]
    join_condition = (F.col("question_id") == F.col("placed_id")) & reduce(
        operator.or_, predicates, F.col("sort_order") == target_position
    )
    return tables.answers.join(questions, join_condition, "left_semi").withColumn(
        "createdate", F.lit(None).cast("timestamp_ntz")
    )


def compute_answer_stats(
    tables: Tables,
    job: Job,
    target_position: int,
    condition: str,
    filters: str | Sequence[int],
    labels: str | Sequence[str],
    roster: DataFrame | None = None,
) -> RequestResults:
    """Count a cohort's answers to the question at ``target_position``, for one job or ``ALL_JOBS``.

    ``filters`` holds question positions and ``labels`` the required answer at each, as lists or as delimited strings
    such as ``"1;2"`` and ``"Да;Нет"``.
    A job fails if any label, or any answer in its results, matches multiple dictionary rows.
    """
    if any(
        value in (None, [], ()) or not str(value).strip(" ")
        for value in (job, target_position, condition, filters, labels)
    ):
        raise ValueError(MISSING_ARGUMENT)
    condition = set_operator(condition)
    resolved, ambiguous_labels = _resolve_filters(
        tables, list(map(int, _parse_list(filters))), _parse_list(labels)
    )

    if job == ALL_JOBS and fits_broadcast_threshold(tables.questions):
        # Reuse one shuffle-free scan for the filters, the target answers and the detection of skipped questions.
        tables = tables.replace(
            question_answer=stage(
                _select_relevant_answers(tables, resolved, target_position)
            )
        )
    members = cohort(tables, condition, resolved, job, roster).filter(
        F.lit(not ambiguous_labels)
    )
    member_keys = stage(members.select(RESPONDENT_KEY, "dj_id", "app_id"))
    target_questions = explode_question_links(
        get_questions_at_position(tables, target_position)
    )
    target_answers = filter_answers_by_questions(target_questions, tables.answers).drop(
        "createdate"
    )
    if job != ALL_JOBS:
        target_answers = prune_by_batch_keys(
            member_keys, target_answers, [RESPONDENT_KEY]
        )
    counts = count_answers(
        attach_answers(member_keys, target_questions, target_answers)
    )
    labelled_counts = stage(with_answer_name(counts, tables.dictionary))

    if ambiguous_labels:
        reason = F.lit(f"Ambiguous label: {ambiguous_labels[0]}")
        failures = get_active_jobs(tables, job).select("dj_id", reason.alias("reason"))
    else:
        reason = F.concat(F.lit("Ambiguous answer: "), F.min("answer"))
        failures = (
            labelled_counts.filter(F.col("dictionary_rows") > 1)
            .groupBy("dj_id")
            .agg(reason.alias("reason"))
        )
    stats = join_aggregate(labelled_counts, failures, ["dj_id"], "left_anti")
    stats = stats.select(
        "id", "dj_id", "descr", "q_number", "answers_count", "answer_name", "answer"
    )
    return RequestResults(stats.orderBy("dj_id", *stats_sort_order()), failures)


def stats_sort_order() -> list[Column]:
    """Return the sort expressions for a job's statistics."""
    return [F.asc_nulls_last(name) for name in ("q_number", "id", "answer")]


def evaluate_cohort_requests(
    tables: Tables,
    requests: DataFrame,
    positions: Sequence[int] = (1, 2),
    target_position: int = 3,
) -> RequestResults:
    """Evaluate a batch of cohort requests for all jobs in one pass.

    A request has a ``set_operator`` and the required tags ``tag_1``, ``tag_2``, ..., one for each of ``positions``.
    Respondents are pre-aggregated by *profile*, the set of requested filters they match, so the cost of each additional
    request scales with the number of profiles rather than respondents.
    """
    tag_cols = [f"tag_{i}" for i in range(1, len(positions) + 1)]
    request_cols = ["set_operator", *tag_cols]
    is_incomplete = reduce(operator.or_, map(is_blank, request_cols))
    reason = F.when(is_incomplete, MISSING_ARGUMENT).when(
        _parse_set_operator() == "", "Unknown operator"
    )
    validated = requests.select(*request_cols).distinct().withColumn("reason", reason)

    filter_array = F.arrays_zip(
        F.lit(list(positions)).alias("sort_order"), F.array(*tag_cols).alias("answer")
    )
    filters = validated.filter(F.isnull("reason")).select(
        *request_cols, F.posexplode(filter_array).alias("number", "filter")
    )
    profiles = stage(
        _build_filter_profiles(tables, filters.select("filter.*").distinct())
    )
    cohorts = stage(_match_request_profiles(profiles, filters, request_cols))

    questions = get_questions_at_position(tables, target_position)
    target_answers = get_questionnaire_answers(
        profiles,
        questions,
        filter_answers_by_questions(questions, tables.answers.dropna(subset="answer")),
    )
    counts = (
        join_aggregate(
            target_answers.groupBy("dj_id", "profile", "answer").count(),
            cohorts,
            ["dj_id", "profile"],
        )
        .groupBy("dj_id", *request_cols, "answer")
        .agg(F.sum("count").alias("answers_count"))
    )
    sizes = cohorts.groupBy("dj_id", *request_cols).agg(
        F.sum("respondents").alias("cohort_size")
    )
    return RequestResults(
        join_aggregate(counts, sizes, ["dj_id", *request_cols]),
        validated.filter(F.isnotnull("reason")),
    )


def _parse_set_operator() -> Column:
    return F.regexp_extract(F.lower("set_operator"), CONDITION_PATTERN, 1)


def _match_request_profiles(
    profiles: DataFrame, filters: DataFrame, request_cols: list[str]
) -> DataFrame:
    """Return the profiles in each request's cohort, with their number of ``respondents`` per job."""
    flags = [F.array_contains("numbers", i) for i in range(len(request_cols) - 1)]
    membership_cases = (
        F.when(_parse_set_operator() == name, is_member(name, flags))
        for name in SET_OPERATIONS
    )
    return (
        profiles.groupBy("dj_id", "profile")
        .agg(F.count("*").alias("respondents"))
        .withColumn("filter", F.explode("profile"))
        .join(filters, "filter")
        .groupBy("dj_id", "profile", "respondents", *request_cols)
        .agg(F.collect_set("number").alias("numbers"))
        .filter(F.coalesce(*membership_cases))
    )


def _build_filter_profiles(tables: Tables, filters: DataFrame) -> DataFrame:
    """Return the respondents that match any filter, with the sorted array of matched filters as ``profile``."""
    question_filters = broadcast_if_small(
        get_active_questions(tables)
        .join(filters, "sort_order")
        .select("question_id", *filters.columns)
    )
    profile = F.sort_array(F.collect_set(F.struct("sort_order", "answer")))
    profiles = (
        tables.answers.join(question_filters, ["question_id", "answer"])
        .groupBy(RESPONDENT_KEY)
        .agg(profile.alias("profile"))
    )
    return get_respondent_jobs(tables).join(profiles, RESPONDENT_KEY)
