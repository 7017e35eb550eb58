"""Deciding which staged contacts an import takes, before anything is written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialframe.operators.blacklist import Blacklist
from dialframe.operators.cohorts import CohortFilter, cohort
from dialframe.operators.joins import (
    broadcast_if_small,
    delete_matching,
    join_aggregate,
    flag_matching,
    prune_by_batch_keys,
)
from dialframe.operators.ordering import with_running_sums
from dialframe.operators.respondents import RESPONDENT_KEY
from dialframe.session import get_shuffle_partitions
from dialframe.sources.schemas import CONTACT_FIELDS
from dialframe.sources.tables import Tables

# Projects with such a short name are for trying things out, and may load a number again.
TEST_PROJECT_PATTERN = "%test%"

JOB_PHONE_KEYS = ("dj_id", "phone")


def production_jobs(
    jobs: DataFrame, test_pattern: str = TEST_PROJECT_PATTERN
) -> DataFrame:
    """The jobs whose project has a name that doesn't mark it as a test, keyed by ``dj_id``."""
    return jobs.filter(
        ~F.col("project_shortname").ilike(test_pattern)
    ).withColumnRenamed("id", "dj_id")


def with_production_flag(rows: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add ``production``, which is false for test projects and unknown jobs."""
    marked = production_jobs(jobs).select("dj_id", F.lit(True).alias("production"))
    return rows.join(marked, "dj_id", "left").select(
        *rows.columns, F.isnotnull("production").alias("production")
    )


def filter_by_production_jobs(rows: DataFrame, jobs: DataFrame) -> DataFrame:
    return rows.join(production_jobs(jobs), "dj_id", "left_semi")


def drop_known_phones(
    staged: DataFrame, records: DataFrame, jobs: DataFrame
) -> DataFrame:
    """The staged rows, less the numbers that their production job already holds. Null phones survive."""
    return delete_matching(
        staged,
        prune_by_batch_keys(
            staged, filter_by_production_jobs(records, jobs), JOB_PHONE_KEYS
        ),
        JOB_PHONE_KEYS,
    )


def deduplicate_staged_phones(staged: DataFrame) -> DataFrame:
    """The most recently staged row of each job and phone; the other columns break ties."""
    newest = F.max(F.struct("staged_at", "timezone", *CONTACT_FIELDS))
    return (
        staged.groupBy(*JOB_PHONE_KEYS)
        .agg(newest.alias("row"))
        .select(*JOB_PHONE_KEYS, "row.*")
    )


def attach_payload(contacts: DataFrame) -> DataFrame:
    """Give each new record the contact data of every row staged with its job and phone; null phones get none.

    A number staged k times thus yields k * k rows. Its records are dealt into lanes, so that many tasks share them.
    """
    tasks = get_shuffle_partitions(contacts.sparkSession)
    contacts = contacts.dropna(subset="phone")
    lane_count = F.least(F.count("*"), F.lit(4 * tasks))
    lanes = broadcast_if_small(
        contacts.groupBy(*JOB_PHONE_KEYS)
        .agg(lane_count.alias("_lanes"))
        .filter("_lanes > 1")
    )
    repeated = join_aggregate(contacts, lanes, JOB_PHONE_KEYS)
    records = repeated.select(
        *JOB_PHONE_KEYS,
        "dj_record_id",
        F.pmod(F.hash("dj_record_id"), "_lanes").alias("_lane"),
    )
    payloads = repeated.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    ).drop("dj_record_id")
    keys = [*JOB_PHONE_KEYS, "_lane"]
    paired = records.repartition(tasks, *keys).join(
        payloads.repartition(tasks, *keys), keys
    )
    return join_aggregate(contacts, lanes, JOB_PHONE_KEYS, "left_anti").unionByName(
        paired.select(*contacts.columns)
    )


def preview(tables: Tables) -> DataFrame:
    """What an import would do with each staged job and number, without writing anything."""
    blacklist = Blacklist(tables.black_list)
    numbers = tables.staged.groupBy(*JOB_PHONE_KEYS).agg(
        F.count("*").alias("staged_rows")
    )
    marked = with_production_flag(
        flag_matching(numbers, tables.records, JOB_PHONE_KEYS, "known"), tables.jobs
    )
    return blacklist.with_templates(blacklist.with_listed(marked)).select(
        *numbers.columns,
        "known",
        (F.col("known") & F.col("production")).alias("dropped"),
        "listed",
        F.size("templates").alias("templates"),
    )


def flag_known_phones(
    staged: DataFrame, records: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Add ``dropped`` to a series of uploads: whether the production job holds the number by the time of the upload.

    It does if it held it at the start or an earlier upload listed it, so the uploads needn't be applied one by one.
    A null ``staged_at`` is a job's last upload.
    """
    listed = filter_by_production_jobs(staged, jobs).dropna(subset="phone")
    first = listed.groupBy(*JOB_PHONE_KEYS).agg(F.min("staged_at").alias("_first_at"))
    marked = flag_matching(
        staged, filter_by_production_jobs(records, jobs), JOB_PHONE_KEYS, "dropped"
    )
    listed_earlier = F.isnotnull("_first_at") & ~F.col("staged_at").eqNullSafe(
        F.col("_first_at")
    )
    dated = join_aggregate(marked, first, JOB_PHONE_KEYS, "left")
    return dated.withColumn("dropped", F.col("dropped") | listed_earlier).drop(
        "_first_at"
    )


def compute_upload_totals(marked: DataFrame) -> DataFrame:
    """The rows that each upload lists, loses and adds, from the result of ``mark_superseded``."""
    return marked.groupBy("dj_id", "staged_at").agg(
        F.count("*").alias("staged_rows"),
        F.count_if("dropped").alias("dropped_rows"),
        F.count_if(~F.col("dropped")).alias("records_added"),
    )


def with_upload_sequence(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Add each upload's ``upload_number`` within its job, and the job's ``records_after`` it."""
    order = [F.asc_nulls_last("staged_at")]
    in_turn = with_running_sums(
        uploads,
        ["dj_id"],
        order,
        uploads_so_far=F.lit(1),
        added_so_far=F.col("records_added"),
    )
    held = records.groupBy("dj_id").agg(F.count("*").alias("held"))
    return join_aggregate(in_turn, held, ["dj_id"], "left").select(
        *uploads.columns,
        F.col("uploads_so_far").cast("int").alias("upload_number"),
        (F.zeroifnull("held") + F.col("added_so_far")).alias("records_after"),
    )


def build_recontact_list(
    tables: Tables, condition: str, filters: Sequence[CohortFilter]
) -> DataFrame:
    """One contact per phone in a cohort, with the data of its newest respondent and the number of ``sources``."""
    members = cohort(tables, condition, filters).dropna(subset="phone")
    newest = F.max(
        F.struct(
            F.col(RESPONDENT_KEY).alias("source_id"), "timezone_id", *CONTACT_FIELDS
        )
    )
    contacts = members.groupBy("phone").agg(
        F.count("*").alias("sources"), newest.alias("source")
    )
    return contacts.select("phone", "sources", "source.*")
