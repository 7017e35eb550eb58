"""Interview-level analysis: durations, sessionization, quality flags and recheck sampling."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialframe.functions.dates import floor_minutes, micros_between
from dialframe.operators.codes import DONE, with_status
from dialframe.operators.joins import join_aggregate
from dialframe.operators.ordering import with_row_number
from dialframe.operators.respondents import (
    ALL_JOBS,
    RESPONDENT_KEY,
    Job,
    filter_answers_by_job,
    get_respondent_jobs,
    respondents,
)
from dialframe.sources.tables import Tables

# The tags of the five-point agreement scale.
AGREEMENT_TAGS = ("agr1", "agr2", "agr3", "agr4", "agr5")

SESSION_GAP_MINUTES = 30


def completes(tables: Tables, job: Job = ALL_JOBS) -> DataFrame:
    """Return the respondents who completed their interview."""
    return with_status(respondents(tables, job), tables.code_book).filter(
        F.col("status") == DONE
    )


def _compute_durations(answers: DataFrame) -> DataFrame:
    duration = micros_between(F.min("createdate"), F.max("createdate"))
    return (
        answers.groupBy(RESPONDENT_KEY)
        .agg(duration.alias("duration_micros"))
        .filter(F.col("duration_micros") > 0)
    )


def quality_flags(
    tables: Tables, job: Job = ALL_JOBS, rush_factor: int = 3, min_ratings: int = 3
) -> DataFrame:
    """Flag completed interviews for speeding (relative to the job's median duration) and straight-lining."""
    tables = filter_answers_by_job(tables, job)
    durations = (
        completes(tables, job)
        .select(RESPONDENT_KEY, "dj_id")
        .join(_compute_durations(tables.answers), RESPONDENT_KEY)
    )
    ranked = with_row_number(durations, ["dj_id"], ["duration_micros", RESPONDENT_KEY])
    median_rows = ranked.filter(
        F.col("position") == F.shiftright(F.col("group_size") + 1, 1)
    )
    medians = median_rows.select(
        "dj_id", F.col("duration_micros").alias("job_median_micros")
    )
    is_straight_line = (F.count_distinct("question_id") >= min_ratings) & (
        F.min("answer") == F.max("answer")
    )
    ratings = (
        tables.answers.filter(F.col("answer").isin(*AGREEMENT_TAGS))
        .groupBy(RESPONDENT_KEY)
        .agg(is_straight_line.alias("uniform"))
    )
    return join_aggregate(
        ranked.join(ratings, RESPONDENT_KEY, "left"), medians, ["dj_id"]
    ).select(
        *durations.columns,
        "job_median_micros",
        (F.col("duration_micros") * rush_factor < F.col("job_median_micros")).alias(
            "rushed"
        ),
        F.coalesce("uniform", F.lit(False)).alias("straight_line"),
    )


def compute_duration_percentiles(
    tables: Tables,
    job: Job = ALL_JOBS,
    percentiles: Sequence[int] = (25, 50, 75, 90),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate interview duration percentiles per job, in seconds, with a rank error of at most ``1 / accuracy``."""
    durations = get_respondent_jobs(tables, job).join(
        _compute_durations(filter_answers_by_job(tables, job).answers), RESPONDENT_KEY
    )
    estimates = F.percentile_approx(
        F.col("duration_micros") / 1e6, [p / 100 for p in percentiles], accuracy
    )
    summary = durations.groupBy("dj_id").agg(
        F.count("*").alias("interviews"), estimates.alias("seconds")
    )
    return summary.select(
        "dj_id",
        "interviews",
        *(F.col("seconds")[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
    )


def recheck_sample(
    tables: Tables, fraction: float = 0.1, seed: int = 0, job: Job = ALL_JOBS
) -> DataFrame:
    """Flag exactly ``fraction`` of each job's completed interviews, rounded up, for a verification call.

    Rows are ranked by a hash of the seed and id, so the sample is independent of input order and partitioning.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The share must lie between 0 and 1")
    candidates = (
        completes(tables, job)
        .dropna(subset="phone")
        .select(RESPONDENT_KEY, "dj_id", "phone")
    )
    ranked = with_row_number(
        candidates, ["dj_id"], [F.xxhash64(F.lit(seed), RESPONDENT_KEY), RESPONDENT_KEY]
    )
    # Use Decimal: floating-point error can push a whole-number product slightly higher, so ceil would turn 3 into 4.
    sample_size = F.ceil(F.col("group_size") * F.lit(Decimal(str(fraction)))).cast(
        "bigint"
    )
    return ranked.select(
        *candidates.columns,
        sample_size.alias("quota"),
        (F.col("position") <= sample_size).alias("picked"),
    )


def to_answer_intervals(answers: DataFrame) -> DataFrame:
    """Convert each timestamped answer to a zero-length interval for ``merge_sessions``."""
    timestamped = answers.dropna(subset=[RESPONDENT_KEY, "createdate"])
    timestamp = F.col("createdate")
    return timestamped.select(
        RESPONDENT_KEY,
        timestamp.alias("first_at"),
        timestamp.alias("last_at"),
        F.lit(1).alias("answer_rows"),
    )


def merge_sessions(
    intervals: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge a respondent's intervals into sessions when they are at most ``gap_minutes`` apart.

    Intervals that start in the same ``gap_minutes`` time bucket always share a session. Pre-aggregating them limits
    the window to one row per bucket, regardless of how many answers the respondent has.
    """
    aggregations = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("answer_rows").alias("answer_rows"),
    ]
    buckets = intervals.groupBy(
        RESPONDENT_KEY, floor_minutes("first_at", gap_minutes)
    ).agg(*aggregations)
    window = Window.partitionBy(RESPONDENT_KEY).orderBy("first_at")
    idle_micros = micros_between(
        F.max("last_at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "first_at",
    )
    flagged = buckets.withColumn("resumed", idle_micros > gap_minutes * 60_000_000)
    sessionized = flagged.withColumn("sitting", F.count_if("resumed").over(window))
    return (
        sessionized.groupBy(RESPONDENT_KEY, "sitting")
        .agg(*aggregations)
        .drop("sitting")
    )
