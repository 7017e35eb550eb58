"""Answer exports in long format (one row per answer) and wide format (one column per answer position)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialframe.functions.dates import latest_timestamp
from dialframe.operators.dictionary import translate
from dialframe.operators.joins import broadcast_if_small, join_aggregate
from dialframe.operators.ordering import assign_ids, find_skewed_keys, with_row_number
from dialframe.operators.respondents import (
    ALL_JOBS,
    RESPONDENT_KEY,
    Job,
    get_questionnaire_answers,
    attach_answers,
    get_latest_answers,
    get_active_jobs,
    filter_answers_by_job,
    explode_question_links,
    get_questionnaire_questions,
    get_respondent_jobs,
)
from dialframe.operators.staging import union_all
from dialframe.sources.tables import Tables

# Number of answer columns in the positional export.
EXPORT_WIDTH = 20

# Sort order used to assign a respondent's rows to slots, nulls last.
_SLOT_ORDER = ("export_rank", "createdate", "answer")


def long_rows(tables: Tables, job: Job = ALL_JOBS) -> DataFrame:
    """Return one row per respondent, question link and answer. Unanswered questions get one row with a null answer."""
    links = explode_question_links(get_questionnaire_questions(tables))
    return attach_answers(
        get_respondent_jobs(tables, job),
        links,
        filter_answers_by_job(tables, job).answers,
    )


def assign_export_slots(
    tables: Tables,
    job: Job = ALL_JOBS,
    width: int = EXPORT_WIDTH,
    roster: DataFrame | None = None,
) -> DataFrame:
    """Return the long-format rows with ``slot`` and ``modifydate``. Unnamed questions get a null slot.

    Each row also includes its respondent's first ``width`` answers (``leading``) and ``last_change``. Skewed
    respondents, with too many answers for one task, are numbered across partitions; the rest need a single shuffle.
    """
    if width < 1:
        raise ValueError("The width must be at least 1")
    asked = get_respondent_jobs(tables, job, roster)
    questions = get_questionnaire_questions(tables)
    answers = filter_answers_by_job(tables, job).answers
    links = explode_question_links(questions).withColumn("named", F.isnotnull("name"))
    skewed_keys = find_skewed_keys(answers, [RESPONDENT_KEY])
    if skewed_keys is None:
        numbered = _assign_slots_by_array_sort(asked, links, answers, width)
    else:
        numbered = union_all(
            assign_slots(
                asked.join(skewed_keys, RESPONDENT_KEY, how),
                links,
                answers.join(skewed_keys, RESPONDENT_KEY, how),
                width,
            )
            for assign_slots, how in [
                (_assign_slots_by_array_sort, "left_anti"),
                (_assign_slots_distributed, "left_semi"),
            ]
        )
    with_questions = numbered.join(questions, ["app_id", "export_rank"])
    return with_questions.withColumns(
        {
            "slot": F.when(F.isnotnull("name"), F.col("position").cast("int")),
            "modifydate": latest_timestamp("createdate", "modifydate"),
        }
    )


def _slot_struct(createdate: Column, answer: Column) -> Column:
    """Pack a long-format row into a struct that sorts in slot order."""
    return F.struct(
        "export_rank",
        F.isnull(createdate).alias("undated"),
        createdate.alias("createdate"),
        F.isnull(answer).alias("unanswered"),
        answer.alias("answer"),
        "named",
    )


def _assign_slots_by_array_sort(
    asked: DataFrame, links: DataFrame, answers: DataFrame, width: int
) -> DataFrame:
    """Assign slots by sorting an array of each respondent's answers, with placeholders for unanswered questions."""
    keys = [RESPONDENT_KEY, "dj_id", "app_id"]
    joined = asked.join(answers.hint("merge"), RESPONDENT_KEY, "left").join(
        links, ["app_id", "question_id"], "left"
    )
    entry = F.when(
        F.isnotnull("export_rank"), _slot_struct(F.col("createdate"), F.col("answer"))
    )
    placeholder = _slot_struct(
        F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("string")
    )
    questionnaires = links.groupBy("app_id").agg(
        F.collect_list(placeholder).alias("form"),
        F.max("modifydate").alias("edited_at"),
    )
    unanswered = F.filter(
        "form", lambda x: ~F.array_contains("answered", x["export_rank"])
    )
    collected = joined.groupBy(*keys).agg(
        F.collect_list(entry).alias("given"),
        F.collect_list(entry)["export_rank"].alias("answered"),
    )
    sorted_entries = join_aggregate(collected, questionnaires, ["app_id"]).select(
        *keys,
        F.sort_array(F.concat("given", unanswered)).alias("sheet"),
        latest_timestamp(F.array_max("given.createdate"), "edited_at").alias(
            "last_change"
        ),
    )
    leading = F.transform(
        F.slice("sheet", 1, width), lambda x: F.when(x["named"], x["answer"])
    )
    exploded = sorted_entries.withColumn("leading", leading).select(
        "*", F.posexplode_outer("sheet").alias("index", "row")
    )
    sort_columns = (f"row.{name}" for name in _SLOT_ORDER)
    return exploded.select(
        *keys,
        *sort_columns,
        (F.col("index") + 1).alias("position"),
        "leading",
        "last_change",
    )


def _assign_slots_distributed(
    asked: DataFrame, links: DataFrame, answers: DataFrame, width: int
) -> DataFrame:
    """Assign slots for skewed respondents. A unique id breaks ties so duplicate rows can also span partitions."""
    columns = [RESPONDENT_KEY, "dj_id", "app_id", *_SLOT_ORDER]
    with_ids, _ = assign_ids(
        attach_answers(asked, links, answers).select(*columns, "named", "modifydate"),
        "copy",
        after=0,
    )
    numbered = with_row_number(
        with_ids, [RESPONDENT_KEY], [*map(F.asc_nulls_last, _SLOT_ORDER), "copy"]
    )
    leading_entry = F.when(
        F.col("named") & (F.col("position") <= width), F.struct("position", "answer")
    )
    summary = numbered.groupBy(RESPONDENT_KEY).agg(
        F.sort_array(F.collect_list(leading_entry))["answer"].alias("leading"),
        F.max(latest_timestamp("createdate", "modifydate")).alias("last_change"),
    )
    return numbered.select(*columns, "position").join(
        broadcast_if_small(summary), RESPONDENT_KEY
    )


def _answer_columns(width: int) -> list[Column]:
    return [F.get("leading", index).alias(f"q{index + 1}") for index in range(width)]


def long_export(tables: Tables, job: Job = ALL_JOBS) -> DataFrame:
    """Return one row per respondent, question link and answer, with the question text and ``slot``."""
    question_columns = ["question_id", "name", "descr", "sort_order", "qnumber"]
    return assign_export_slots(tables, job).select(
        "dj_id", RESPONDENT_KEY, *question_columns, "answer", "modifydate", "slot"
    )


def wide_export(
    tables: Tables,
    job: Job = ALL_JOBS,
    width: int = EXPORT_WIDTH,
    roster: DataFrame | None = None,
) -> DataFrame:
    """Pivot each respondent's first answers to ``q1``, ``q2``, ..., repeated per long row with its ``modifydate``.

    Columns map to positions rather than questions, so a repeated answer shifts later answers to the right.
    """
    exported = assign_export_slots(tables, job, width, roster).filter("exported")
    return exported.select(
        "dj_id",
        F.col(RESPONDENT_KEY).cast("string"),
        *_answer_columns(width),
        "modifydate",
    )


def collapsed_export(
    tables: Tables, job: Job = ALL_JOBS, width: int = EXPORT_WIDTH
) -> DataFrame:
    """Return one row per respondent with the answer columns and the latest ``modifydate``."""
    first_rows = assign_export_slots(tables, job, width).filter(F.col("slot") == 1)
    return first_rows.select(
        "dj_id",
        RESPONDENT_KEY,
        *_answer_columns(width),
        F.col("last_change").alias("modifydate"),
    )


def audit_column_shifts(
    tables: Tables, job: Job = ALL_JOBS, width: int = EXPORT_WIDTH
) -> DataFrame:
    """Find respondents whose positional export has columns shifted by repeats or answers truncated at ``width``."""
    # Without repeats, a question's slot equals its rank, so the difference is the running count of repeats.
    repeat_count = F.col("slot") - F.col("export_rank")
    slots = assign_export_slots(tables, job).filter(F.isnotnull("slot"))
    audit = slots.groupBy("dj_id", RESPONDENT_KEY).agg(
        F.max(repeat_count).alias("surplus_slots"),
        F.min(F.when(repeat_count > 0, F.col("slot"))).alias("first_surplus_slot"),
        F.count(F.when(F.col("slot") > width, F.col("answer")))
        .cast("int")
        .alias("lost_answers"),
    )
    return audit.filter((F.col("surplus_slots") > 0) | (F.col("lost_answers") > 0))


def build_legend(tables: Tables, job: Job = ALL_JOBS) -> DataFrame:
    """Map each position in a job's labelled export to its question."""
    job_questions = get_active_jobs(tables, job).join(
        get_questionnaire_questions(tables), "app_id"
    )
    return job_questions.select(
        "dj_id", F.col("place").alias("position"), "question_id", "name", "descr"
    )


def labelled_export(tables: Tables, job: Job = ALL_JOBS) -> DataFrame:
    """Return each respondent's translated latest ``answers``, one per question. Respondents with none are omitted."""
    latest = translate(
        get_latest_answers(tables, job), tables.dictionary, drawn_from=tables.answers
    )
    answer_map = F.map_from_entries(F.collect_list(F.struct("place", "answer_text")))
    collected = latest.groupBy(RESPONDENT_KEY, "dj_id", "app_id").agg(
        answer_map.alias("by_place")
    )
    question_counts = (
        get_questionnaire_questions(tables)
        .groupBy("app_id")
        .agg(F.max("place").alias("length"))
    )
    answer_array = F.transform(
        F.sequence(F.lit(1), "length"), lambda position: F.col("by_place")[position]
    )
    return join_aggregate(collected, question_counts, ["app_id"]).select(
        "dj_id", RESPONDENT_KEY, answer_array.alias("answers")
    )


def collect_answer_lists(
    asked: DataFrame, questions: DataFrame, answers: DataFrame
) -> DataFrame:
    """Collect each ``asked`` respondent's non-null answers in questionnaire order, with the latest ``modifydate``.

    Duplicates are preserved in the output, but are shuffled as counts and only expanded in the final array.
    """
    answer_counts = (
        get_questionnaire_answers(asked, questions, answers)
        .groupBy(RESPONDENT_KEY, "place", "createdate", "answer")
        .count()
    )
    entry = F.struct(
        "place",
        F.isnull("createdate").alias("undated"),
        "createdate",
        "answer",
        "count",
    )
    collected = answer_counts.groupBy(RESPONDENT_KEY).agg(
        F.sort_array(F.collect_list(F.when(F.isnotnull("answer"), entry))).alias(
            "entries"
        ),
        F.max("createdate").alias("answered_at"),
    )
    last_modified = questions.groupBy("app_id").agg(
        F.max("modifydate").alias("edited_at")
    )
    answer_array = F.flatten(
        F.transform(
            "entries", lambda x: F.array_repeat(x["answer"], x["count"].cast("int"))
        )
    )
    return (
        join_aggregate(asked, last_modified, ["app_id"])
        .join(collected, RESPONDENT_KEY, "left")
        .select(
            "dj_id",
            RESPONDENT_KEY,
            F.coalesce(answer_array, F.array().cast("array<string>")).alias("answers"),
            latest_timestamp("answered_at", "edited_at").alias("modifydate"),
        )
    )
