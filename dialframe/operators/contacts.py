"""Reports on stored contacts: dial queues, call outcomes and duplicate phone numbers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialframe.functions.dates import timestamp_ntz_literal
from dialframe.functions.phones import canonical_phone, is_valid_phone
from dialframe.operators.blacklist import Blacklist, is_barred
from dialframe.operators.codes import (
    BLACK_LIST,
    DONE,
    QUEUE,
    offset_hours,
    with_status,
    with_zone,
)
from dialframe.operators.components import connected_components
from dialframe.operators.joins import join_aggregate, flag_matching
from dialframe.operators.ordering import with_row_number
from dialframe.operators.respondents import (
    ALL_JOBS,
    RESPONDENT_KEY,
    Job,
    live,
    respondents,
    join_records,
)
from dialframe.operators.screening import JOB_PHONE_KEYS, filter_by_production_jobs
from dialframe.operators.staging import stage
from dialframe.session import get_shuffle_partitions
from dialframe.sources.tables import Tables

# The first and last local hour (inclusive) in which calls are allowed.
CALLING_HOURS = (9, 20)


def build_dial_queue(
    tables: Tables,
    now: datetime,
    job: Job = ALL_JOBS,
    calling_hours: tuple[int, int] = CALLING_HOURS,
    roster: DataFrame | None = None,
) -> DataFrame:
    """Return each job's deduplicated phone numbers that may be called now, ranked with the most overdue first."""
    contacts = with_zone(
        with_status(respondents(tables, job, roster), tables.code_book),
        tables.code_book,
    )
    due = contacts.withColumn(
        "local_time",
        F.timestamp_add("HOUR", offset_hours(), timestamp_ntz_literal(now)),
    ).filter(
        (F.col("status") == QUEUE)
        & F.col("in_queue")
        & F.isnotnull("phone")
        & (F.col("callafterdate") <= timestamp_ntz_literal(now))
        & F.hour("local_time").between(*calling_hours)
    )
    earliest = due.groupBy(*JOB_PHONE_KEYS).agg(
        F.min(F.struct("callafterdate", RESPONDENT_KEY, "local_time")).alias("first")
    )
    allowed = (
        Blacklist(tables.black_list)
        .screen(earliest)
        .filter(~is_barred())
        .select(*JOB_PHONE_KEYS, "first.*")
    )
    queue = with_row_number(allowed, ["dj_id"], ["callafterdate", RESPONDENT_KEY])
    return queue.select(
        *JOB_PHONE_KEYS, RESPONDENT_KEY, "callafterdate", "local_time", "position"
    )


def roll_up_outcomes(tables: Tables) -> DataFrame:
    """Count loaded, queued, blacklisted and completed contacts per load, job and project, and in total.

    Each level is pre-aggregated by phone. A record has one phone, so both distinct counts are then additive.
    """
    levels = ["project_id", "dj_id", "load_id"]
    records = tables.records.join(
        tables.jobs.select(F.col("id").alias("dj_id"), "project_id"), "dj_id"
    )
    details = with_status(join_records(live(tables.details), records), tables.code_book)
    outcomes = {"queued": QUEUE, "barred": BLACK_LIST, "done": DONE}
    level = F.lit(["load", "job", "project", "all"])[F.bit_count(F.grouping_id())]
    per_phone = details.groupingSets(
        [[*levels[:depth], "phone"] for depth in range(4)], *levels, "phone"
    ).agg(
        level.alias("level"),
        F.count("*").alias("details"),
        F.count_distinct("dj_record_id").alias("records"),
        *(
            F.count_if(F.col("status") == code).alias(name)
            for name, code in outcomes.items()
        ),
    )
    totals = per_phone.groupBy("level", *levels).agg(
        F.sum("details").alias("details"),
        F.sum("records").alias("records"),
        F.count("phone").alias("phones"),
        *(F.sum(name).alias(name) for name in outcomes),
    )
    return totals.withColumn(
        "success_rate",
        F.try_divide("done", F.col("details") - F.col("queued") - F.col("barred")),
    )


def compute_job_overlap(records: DataFrame) -> DataFrame:
    """Count the phone numbers shared by each pair of jobs.

    Phones are pre-aggregated by the set of jobs containing them, so pairs are generated once per set, not per phone.
    """
    job_set = F.sort_array(F.collect_set("dj_id")).alias("jobs")
    job_set_counts = stage(
        records.dropna(subset=list(JOB_PHONE_KEYS))
        .groupBy("phone")
        .agg(job_set)
        .groupBy("jobs")
        .count()
    )
    # Distribute each set's jobs across tasks to avoid skew when a phone number appears in every job.
    exploded_jobs = job_set_counts.select(
        "jobs", "count", F.posexplode("jobs").alias("earlier", "dj_b")
    )
    sizes = exploded_jobs.groupBy("dj_b").agg(F.sum("count").alias("phones_b"))
    shared = (
        exploded_jobs.repartition(
            get_shuffle_partitions(records.sparkSession), "jobs", "dj_b"
        )
        .withColumn("dj_a", F.explode(F.slice("jobs", 1, F.col("earlier"))))
        .groupBy("dj_a", "dj_b")
        .agg(F.sum("count").alias("shared"))
    )
    pairs = join_aggregate(
        join_aggregate(shared, sizes.toDF("dj_a", "phones_a"), ["dj_a"]),
        sizes,
        ["dj_b"],
    )
    jaccard = F.col("shared") / (
        F.col("phones_a") + F.col("phones_b") - F.col("shared")
    )
    return pairs.select(
        "dj_a", "dj_b", "phones_a", "phones_b", "shared", jaccard.alias("jaccard")
    )


def normalize_phone_records(records: DataFrame, black_list: DataFrame) -> DataFrame:
    """Add each record's canonical phone, and flag the blacklisted phones and duplicates that exact matching misses."""
    normalized = records.select(
        "id", "dj_id", "phone", canonical_phone("phone").alias("canonical")
    )
    duplicates = (
        normalized.dropna(subset=["dj_id", "canonical"])
        .groupBy("dj_id", "canonical")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("records"))
        .filter(F.col("records") > 1)
    )
    canonical_black_list = black_list.select(
        canonical_phone("phone").alias("canonical")
    )
    flagged = flag_matching(
        flag_matching(normalized, black_list, ["phone"], "listed"),
        canonical_black_list,
        ["canonical"],
        "alike",
    )
    return join_aggregate(flagged, duplicates, ["dj_id", "canonical"], "left").select(
        *normalized.columns,
        (F.col("alike") & ~F.col("listed")).alias("missed_block"),
        F.nullif("first_id", "id").alias("duplicate_of"),
    )


def find_duplicate_details(tables: Tables) -> DataFrame:
    """Find active details with a duplicate phone in a production job. ``kept_id`` is the one with the most answers."""
    records = filter_by_production_jobs(tables.records, tables.jobs).filter(
        F.col("phone").rlike("[0-9]")
    )
    answer_counts = tables.answers.groupBy(F.col(RESPONDENT_KEY).alias("id")).agg(
        F.count("*").alias("answer_rows")
    )
    details = join_records(live(tables.details), records).join(
        answer_counts, "id", "left"
    )
    details = stage(
        details.select(
            "id", *JOB_PHONE_KEYS, F.zeroifnull("answer_rows").alias("answer_rows")
        )
    )
    kept_id = F.min(F.struct((-F.col("answer_rows")).alias("fewer"), "id"))["id"]
    groups = details.groupBy(*JOB_PHONE_KEYS).agg(
        kept_id.alias("kept_id"), F.count("*").alias("details")
    )
    duplicates = groups.filter(F.col("details") > 1).drop("details")
    return join_aggregate(details, duplicates, JOB_PHONE_KEYS).filter(
        F.col("id") != F.col("kept_id")
    )


def group_linked_phones(tables: Tables) -> DataFrame:
    """Group phones that are transitively linked by secondary phones, and count the blacklisted ones per group."""
    records = tables.records.filter(is_valid_phone("phone"))
    details = tables.details.filter(is_valid_phone("dop4"))
    edges = join_records(details, records).select(
        F.col("phone").alias("a"), F.col("dop4").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "phone")
    linked = stage(flag_matching(components, tables.black_list, ["phone"], "listed"))
    groups = linked.groupBy("component").agg(
        F.min("phone").alias("group_phone"),
        F.count("*").alias("group_size"),
        F.count_if("listed").alias("listed_in_group"),
    )
    grouped = join_aggregate(linked.drop("listed"), groups, ["component"]).drop(
        "component"
    )
    all_phones = records.select("phone").union(details.select("dop4")).distinct()
    return flag_matching(
        all_phones.join(grouped, "phone", "left"),
        tables.black_list,
        ["phone"],
        "listed",
    ).select(
        "phone",
        F.coalesce("group_phone", "phone").alias("group_phone"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("listed_in_group", F.col("listed").cast("bigint")).alias(
            "listed_in_group"
        ),
    )
