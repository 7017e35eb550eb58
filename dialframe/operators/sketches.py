"""Bounded-size sketches for approximate distinct counts without rescanning the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialframe.operators.respondents import (
    RESPONDENT_KEY,
    get_respondent_answers,
    filter_coded_answers,
)
from dialframe.session import get_shuffle_partitions
from dialframe.sources.tables import Tables
from dialframe.sources.warehouse import Table

PHONE_SKETCHES = Table(
    "phone_sketches",
    "project_id bigint, load_month date, records bigint, sketch binary",
)
FILTER_SKETCHES = Table(
    "filter_sketches", "app_id bigint, question_id bigint, tag string, sketch binary"
)


def phone_sketches(tables: Tables, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of phones per project and load month (16 kB and about 1% error by default)."""
    job_projects = tables.jobs.select(F.col("id").alias("dj_id"), "project_id").dropna()
    project_records = tables.records.dropna(subset="phone").join(job_projects, "dj_id")
    # Hash first: the sketch ignores empty strings, which must count as a distinct phone value.
    sketch = F.hll_sketch_agg(F.xxhash64("phone"), precision)
    return project_records.groupBy("project_id", "load_month").agg(
        F.count("*").alias("records"), sketch.alias("sketch")
    )


def phone_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each project's monthly and cumulative distinct phone counts from its sketches."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("project_id").orderBy("load_month")
    )
    return sketches.select(
        "project_id",
        "load_month",
        "records",
        F.hll_sketch_estimate("sketch").alias("month_phones"),
        F.hll_sketch_estimate(cumulative_sketch).alias("phones_to_date"),
    )


def filter_sketches(tables: Tables, precision: int = 13) -> DataFrame:
    """Build a theta sketch of respondents per question and answer tag (at most 128 kB and 1% error by default)."""
    coded_answers = get_respondent_answers(
        tables.replace(
            question_answer=filter_coded_answers(tables.answers, tables.dictionary)
        )
    )
    grouped = coded_answers.groupBy(
        "app_id", "question_id", F.col("answer").alias("tag")
    )
    return grouped.agg(F.theta_sketch_agg(RESPONDENT_KEY, precision).alias("sketch"))


def estimate_cohort_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate cohort sizes for every pair of filters on different questions of the same questionnaire.

    The number of pairs is bounded by the questionnaire and dictionary sizes, regardless of the respondent count.
    """
    estimates = sketches.select(
        "app_id", "question_id", "tag", "sketch", F.theta_sketch_estimate("sketch")
    )
    left, right = (
        estimates.toDF(
            "app_id",
            f"question_{side}",
            f"tag_{side}",
            f"sketch_{side}",
            f"size_{side}",
        )
        for side in "ab"
    )
    # Include the second question in the join key to spread each questionnaire's work over one key per question.
    right_keys = right.select("app_id", "question_b").distinct()
    join_keys = ["app_id", "question_b"]
    num_partitions = get_shuffle_partitions(sketches.sparkSession)
    expanded_left = left.join(right_keys, "app_id").filter(
        F.col("question_a") < F.col("question_b")
    )
    pairs = expanded_left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    intersect_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")),
        "size_a",
        "size_b",
    )
    return pairs.withColumn("intersect_size", intersect_size).select(
        "app_id",
        "question_a",
        "tag_a",
        "question_b",
        "tag_b",
        (F.col("size_a") + F.col("size_b") - F.col("intersect_size")).alias(
            "union_size"
        ),
        "intersect_size",
        (F.col("size_b") - F.col("intersect_size")).alias("except_size"),
    )
