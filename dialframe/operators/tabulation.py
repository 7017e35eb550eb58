"""Answer tabulation: distributions, crosstabs, trends and panel changes.

Rows are aggregated to counts before shares are computed. Window partitions are therefore bounded by the dictionary
and questionnaire sizes rather than by a job's respondent count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialframe.functions.dates import month_number, period_start
from dialframe.functions.phones import is_valid_phone
from dialframe.operators.cohorts import CohortFilter, is_member
from dialframe.operators.dictionary import explode_answer_tokens
from dialframe.operators.joins import join_aggregate
from dialframe.operators.ordering import find_skewed_keys, with_lag
from dialframe.operators.respondents import (
    ALL_JOBS,
    RESPONDENT_KEY,
    Job,
    coded_answers,
    get_respondent_answers,
    filter_coded_answers,
    keep_latest,
    get_latest_answers,
    live,
    get_active_jobs,
    get_questionnaire_questions,
    join_records,
)
from dialframe.operators.staging import stage
from dialframe.sources.tables import Tables

_QUESTION_PAIR_KEYS = ("question_a", "question_b")


def _window_sum(column: str, *keys: str) -> Column:
    return F.sum(column).over(Window.partitionBy(*keys))


def _count_respondents(answers: DataFrame, *keys: str) -> DataFrame:
    return answers.groupBy(*keys).agg(F.count("*").alias("respondents"))


def toplines(tables: Tables, job: Job = ALL_JOBS) -> DataFrame:
    """Compute the distribution of latest answers per question, with each answer's share and rank."""
    question_keys = ["dj_id", "question_id"]
    counts = _count_respondents(
        get_latest_answers(tables, job).dropna(subset="answer"),
        *question_keys,
        "answer",
    )
    # Rank distinct counts instead of answers: an open-ended question has one answer per respondent but few counts.
    tie_groups = counts.groupBy(*question_keys, "respondents").agg(
        F.count("*").alias("answers"), F.sum("respondents").alias("given")
    )
    cumulative_answers = F.sum("answers").over(
        Window.partitionBy(*question_keys).orderBy(F.desc("respondents"))
    )
    ranks = tie_groups.select(
        *question_keys,
        "respondents",
        (F.col("respondents") / _window_sum("given", *question_keys)).alias("share"),
        (cumulative_answers - F.col("answers") + 1).cast("int").alias("answer_rank"),
    )
    labels = tables.dictionary.groupBy(F.col("tag").alias("answer")).agg(
        F.min("rus_text").alias("answer_name")
    )
    ranked = join_aggregate(counts, ranks, [*question_keys, "respondents"]).join(
        labels, "answer", "left"
    )
    return ranked.select(
        *question_keys, "answer", "answer_name", "respondents", "share", "answer_rank"
    )


def count_option_mentions(tables: Tables, job: Job = ALL_JOBS) -> DataFrame:
    """Count the respondents who mention each option of a question, and those who mention it first."""
    question_keys = ["dj_id", "question_id"]
    counts = _count_respondents(
        get_latest_answers(tables, job), *question_keys, "answer"
    )
    mentions = explode_answer_tokens(counts).join(tables.dictionary, "tag", "left_semi")
    is_first = F.col("token_position") == F.min("token_position").over(
        Window.partitionBy(*question_keys, "answer")
    )
    option_counts = (
        mentions.withColumn(
            "first", F.when(is_first, F.col("respondents")).otherwise(0)
        )
        .groupBy(*question_keys, "tag")
        .agg(
            F.sum("respondents").alias("mentions"),
            F.sum("first").alias("first_mentions"),
        )
    )
    counts_with_base = option_counts.withColumn(
        "base", _window_sum("first_mentions", *question_keys)
    )
    return counts_with_base.withColumn("share", F.col("mentions") / F.col("base"))


def _count_answer_pairs(answers: DataFrame, *keys: str) -> DataFrame:
    """Count respondents per combination of answers to two questions, partitioned by question pair.

    Each respondent has one answer per question, so pairs per respondent are bounded by the questionnaire length.
    Pairs are aggregated map-side, so only the counts are shuffled.
    """
    respondent_answers = answers.groupBy(RESPONDENT_KEY, *keys).agg(
        F.sort_array(F.collect_list(F.struct("question_id", "answer"))).alias("sheet")
    )
    exploded = respondent_answers.select(
        *keys, "sheet", F.posexplode("sheet").alias("earlier", "b")
    )
    pairs = exploded.select(
        *keys, "b", F.explode(F.slice("sheet", 1, F.col("earlier"))).alias("a")
    )
    flat_pairs = pairs.select(
        *keys,
        *(F.col(f"{side}.question_id").alias(f"question_{side}") for side in "ab"),
        *(F.col(f"{side}.answer").alias(f"answer_{side}") for side in "ab"),
    )
    return _count_respondents(flat_pairs, *flat_pairs.columns).repartition(
        *keys, *_QUESTION_PAIR_KEYS
    )


def compute_crosstabs(tables: Tables, job: Job = ALL_JOBS) -> DataFrame:
    """Cross-tabulate every pair of questions in a job, with row and column shares for each cell."""
    shares = {
        f"share_of_{side}": F.col("respondents")
        / _window_sum("respondents", "dj_id", *_QUESTION_PAIR_KEYS, f"answer_{side}")
        for side in "ab"
    }
    return _count_answer_pairs(coded_answers(tables, job), "dj_id").withColumns(shares)


def compute_association(tables: Tables, job: Job = ALL_JOBS) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V for each pair of questions, pooled across jobs."""
    cells = _count_answer_pairs(coded_answers(tables, job)).withColumns(
        {
            "n": _window_sum("respondents", *_QUESTION_PAIR_KEYS),
            "margins": _window_sum(
                "respondents", *_QUESTION_PAIR_KEYS, "answer_a"
            ).cast("decimal(18)")
            * _window_sum("respondents", *_QUESTION_PAIR_KEYS, "answer_b").cast(
                "decimal(18)"
            ),
        }
    )
    n = F.col("n")
    expected = F.col("margins").cast("double") / n
    pair_stats = cells.groupBy(*_QUESTION_PAIR_KEYS, "n").agg(
        F.sum((F.col("respondents") - expected) ** 2 / expected).alias("filled_cells"),
        # Each empty cell contributes its expected count. Over all cells, products of marginal totals sum to n squared.
        (
            (n.cast("decimal(18)") * n.cast("decimal(18)") - F.sum("margins")).cast(
                "double"
            )
            / n
        ).alias("empty_cells"),
        *(
            (F.size(F.collect_set(f"answer_{side}")) - 1).alias(f"freedom_{side}")
            for side in "ab"
        ),
    )
    chi_square = F.col("filled_cells") + F.col("empty_cells")
    min_dof = F.least("freedom_a", "freedom_b")
    return pair_stats.filter(min_dof > 0).select(
        *_QUESTION_PAIR_KEYS,
        n.alias("respondents"),
        chi_square.alias("chi_square"),
        (F.col("freedom_a") * F.col("freedom_b")).alias("freedom"),
        F.least(F.sqrt(chi_square / (n * min_dof)), F.lit(1.0)).alias("cramers_v"),
    )


def compare_cohort(
    tables: Tables, filters: Sequence[CohortFilter], job: Job = ALL_JOBS
) -> DataFrame:
    """Compare respondents whose latest answers match all filters with the rest of the job (two-proportion z-test)."""
    question_keys = ["dj_id", "question_id"]
    respondent_window = Window.partitionBy(RESPONDENT_KEY)
    filter_matches = [
        F.bool_or(
            F.col("sort_order").eqNullSafe(f.sort_order) & (F.col("answer") == f.tag)
        ).over(respondent_window)
        for f in filters
    ]
    counts = (
        coded_answers(tables, job)
        .withColumn("member", is_member("intersect", filter_matches))
        .groupBy(*question_keys, "answer")
        .agg(
            F.count_if("member").alias("cohort_count"),
            F.count_if(~F.col("member")).alias("rest_count"),
        )
        .withColumns(
            {
                f"{side}_base": _window_sum(f"{side}_count", *question_keys)
                for side in ("cohort", "rest")
            }
        )
    )
    count_cols = [
        F.col(name)
        for name in ("cohort_count", "cohort_base", "rest_count", "rest_base")
    ]
    cohort_count, cohort_base, rest_count, rest_base = count_cols
    pooled_share = (cohort_count + rest_count) / (cohort_base + rest_base)
    standard_error = F.sqrt(
        pooled_share * (1 - pooled_share) * (1 / cohort_base + 1 / rest_base)
    )
    is_testable = (cohort_base > 0) & (rest_base > 0) & (pooled_share < 1)
    z_score = F.when(
        is_testable,
        (cohort_count / cohort_base - rest_count / rest_base) / standard_error,
    )
    return counts.select(*question_keys, "answer", *count_cols, z_score.alias("z"))


def compute_dropoff(tables: Tables, job: Job = ALL_JOBS) -> DataFrame:
    """Count the respondents who answered, reached and stopped at each position in a job's questionnaire."""
    position_keys = ["dj_id", "sort_order"]
    answers = get_respondent_answers(tables, job).dropna(
        subset=["answer", "sort_order"]
    )
    answered_positions = answers.groupBy(RESPONDENT_KEY, "dj_id").agg(
        F.collect_set("sort_order").alias("places")
    )
    counts = (
        answered_positions.select(
            "dj_id",
            F.array_max("places").alias("furthest"),
            F.explode("places").alias("sort_order"),
        )
        .groupBy(*position_keys)
        .agg(
            F.count("*").alias("answered"),
            F.count_if(F.col("sort_order") == F.col("furthest")).alias("stopped"),
        )
    )
    all_positions = (
        get_active_jobs(tables, job)
        .join(get_questionnaire_questions(tables), "app_id")
        .select(*position_keys)
        .dropna()
        .distinct()
    )
    reached = F.sum("stopped").over(
        Window.partitionBy("dj_id").orderBy(F.desc("sort_order"))
    )
    funnel = all_positions.join(counts, position_keys, "left").fillna(0)
    funnel = funnel.withColumns(
        {"reached": reached, "starters": _window_sum("stopped", "dj_id")}
    ).filter("starters > 0")
    share = F.col("reached") / F.col("starters")
    return funnel.select(
        *position_keys, "answered", "reached", "stopped", share.alias("reach_share")
    )


def compute_monthly_trend(tables: Tables, job: Job = ALL_JOBS) -> DataFrame:
    """Compute each answer's monthly share and trailing three-month share, pooled across jobs."""
    dated_answers = (
        coded_answers(tables, job)
        .dropna(subset="createdate")
        .withColumn("month_start", period_start("createdate"))
    )
    counts = _count_respondents(
        dated_answers, "question_id", "month_start", "answer"
    ).repartition("question_id")

    def rolling_3m_sum(*keys: str) -> Column:
        return F.sum("respondents").over(
            Window.partitionBy(*keys)
            .orderBy(month_number("month_start"))
            .rangeBetween(-2, 0)
        )

    return counts.withColumns(
        {
            "share": F.col("respondents")
            / _window_sum("respondents", "question_id", "month_start"),
            "share_3m": rolling_3m_sum("question_id", "answer")
            / rolling_3m_sum("question_id"),
        }
    )


def panel_changes(tables: Tables) -> DataFrame:
    """Count answer transitions between consecutive interviews with the same phone number and question."""
    valid_records = tables.records.filter(is_valid_phone("phone"))
    panel = stage(
        join_records(live(tables.details), valid_records).select(
            F.col("id").alias(RESPONDENT_KEY), "phone"
        )
    )
    dated_answers = tables.answers.dropna(subset=["question_id", "createdate"])
    answers = filter_coded_answers(
        keep_latest(dated_answers.join(panel, RESPONDENT_KEY), "phone"),
        tables.dictionary,
    )
    # A placeholder phone number can be shared by any fraction of the contacts, causing data skew.
    skewed_keys = find_skewed_keys(panel, ["phone"])
    lagged_answers = with_lag(
        answers,
        ["phone", "question_id"],
        ["createdate", RESPONDENT_KEY],
        "answer",
        skewed_keys,
    )
    counts = (
        lagged_answers.dropna(subset="previous")
        .groupBy(
            "question_id",
            F.col("previous").alias("answer_before"),
            F.col("answer").alias("answer_after"),
        )
        .agg(
            F.count("*").alias("transitions"), F.count_distinct("phone").alias("phones")
        )
    )
    return counts.withColumn(
        "share",
        F.col("transitions")
        / _window_sum("transitions", "question_id", "answer_before"),
    )
