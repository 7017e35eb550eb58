"""Raking: weight a job's completed interviews to match the marginal distributions of its full contact list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialframe.operators.codes import DONE, with_status
from dialframe.operators.joins import join_aggregate
from dialframe.operators.ordering import find_skewed_keys
from dialframe.operators.respondents import ALL_JOBS, RESPONDENT_KEY, Job, respondents
from dialframe.operators.staging import stage, stage_as_table
from dialframe.sources.tables import Tables


def _sum_by_window(
    cells: DataFrame, column: str, keys: list[str], name: str
) -> DataFrame:
    return cells.withColumn(name, F.sum(column).over(Window.partitionBy(*keys)))


def _sum_by_join(
    cells: DataFrame, column: str, keys: list[str], name: str
) -> DataFrame:
    cells = stage_as_table(cells.drop(name))
    return join_aggregate(
        cells, cells.groupBy(*keys).agg(F.sum(column).alias(name)), keys
    )


def compute_raking_weights(
    tables: Tables,
    margins: Sequence[str] = ("dop2", "dop3"),
    iterations: int = 10,
    job: Job = ALL_JOBS,
) -> DataFrame:
    """Weight completed interviews by iterative proportional fitting on ``margins``, normalized to a mean of 1 per job.

    Interviews with the same margin values get the same weight, so fitting runs on one cell per combination. A job
    usually has few cells, which are fitted within one partition; high-cardinality margins fall back to joins.
    """
    cell_keys = ["dj_id", *margins]
    contacts = with_status(respondents(tables, job), tables.code_book)
    contacts = stage(
        contacts.select(
            RESPONDENT_KEY,
            *cell_keys,
            F.col("status").eqNullSafe(DONE).alias("complete"),
        )
    )
    cells = stage(
        contacts.groupBy(*cell_keys).agg(
            F.count("*").alias("contacts"), F.count_if("complete").alias("completes")
        )
    )
    with_sum = _sum_by_join
    if find_skewed_keys(cells, ["dj_id"]) is None:
        cells = cells.repartition("dj_id")
        with_sum = _sum_by_window

    for margin in margins:
        cells = with_sum(cells, "contacts", ["dj_id", margin], f"target_{margin}")
    cells = cells.filter(F.col("completes") > 0).withColumn(
        "mass", F.col("completes").cast("double")
    )
    for margin in [*margins] * iterations:
        cells = with_sum(cells, "mass", ["dj_id", margin], "total")
        cells = cells.withColumn(
            "mass", F.col("mass") * F.col(f"target_{margin}") / F.col("total")
        )

    cells = with_sum(
        with_sum(cells, "mass", ["dj_id"], "total"),
        "completes",
        ["dj_id"],
        "job_completes",
    )
    weight = (
        F.col("mass") / F.col("completes") * F.col("job_completes") / F.col("total")
    )
    return join_aggregate(
        contacts.filter("complete").drop("complete"),
        cells.select(*cell_keys, weight.alias("weight")),
        cell_keys,
    )
