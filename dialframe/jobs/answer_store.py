"""Warehouse tables for the validated answer history and each respondent's latest answers."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialframe.jobs.merging import (
    aggregate_max_per_key,
    range_partitions,
    read_candidate_rows,
    summarize_batch,
    filter_new_rows,
)
from dialframe.operators.integrity import validate_answers
from dialframe.operators.joins import join_aggregate
from dialframe.operators.respondents import RESPONDENT_KEY, recency_key
from dialframe.operators.staging import run_concurrently, stage
from dialframe.sources.schemas import SCHEMAS
from dialframe.sources.tables import Tables
from dialframe.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    id_range_partitioned_table,
    month_partitioned_table,
)

_ANSWER = SCHEMAS["question_answer"]
_ANSWER_KEYS = (RESPONDENT_KEY, "question_id")

ANSWER_COLUMNS = (RESPONDENT_KEY, "question_id", "answer", "createdate")

CLEAN_ANSWERS = month_partitioned_table(
    "clean_answer", f"{_ANSWER}, copies bigint", "createdate"
)
REJECTED_ANSWERS = month_partitioned_table(
    "rejected_answer", f"{_ANSWER}, copies bigint, verdict string", "createdate"
)
LATEST_ANSWERS = id_range_partitioned_table(
    "latest_answer", f"{_ANSWER}, origin string", RESPONDENT_KEY
)
KEYLESS_ANSWERS = month_partitioned_table(
    "keyless_answer", f"{_ANSWER}, copies bigint", "createdate"
)


def read_loaded_answers(warehouse: Warehouse) -> DataFrame:
    """Return the union of accepted and quarantined answers, with the validation result in ``verdict``."""
    snapshot = warehouse.snapshot()
    accepted_df = snapshot.read(CLEAN_ANSWERS).withColumn("verdict", F.lit("ok"))
    return accepted_df.unionByName(snapshot.read(REJECTED_ANSWERS)).drop("month")


def load_answers(warehouse: Warehouse, tables: Tables) -> None:
    """Deduplicate ``tables.answers``, load the valid rows and quarantine the rest. No row ends up in both tables.

    A redelivered row is released from quarantine if it is now valid, for example because its respondent arrived late.
    """
    validated_df, is_valid = stage(validate_answers(tables)), F.col("verdict") == "ok"
    with warehouse.transaction() as transaction:
        if transaction.folders(CLEAN_ANSWERS):
            validated_df = stage(
                filter_new_rows(
                    transaction, CLEAN_ANSWERS, validated_df, ANSWER_COLUMNS
                )
            )
        accepted_df = validated_df.filter(is_valid)

        def update_quarantine() -> None:
            def join_accepted(df: DataFrame, how: str) -> DataFrame:
                return join_aggregate(
                    df, accepted_df.select(*ANSWER_COLUMNS), ANSWER_COLUMNS, how
                )

            released_df = join_accepted(
                transaction.read_around(REJECTED_ANSWERS, accepted_df), "left_semi"
            )
            transaction.rewrite(
                REJECTED_ANSWERS, released_df, lambda df: join_accepted(df, "left_anti")
            )
            rejected_df = filter_new_rows(
                transaction,
                REJECTED_ANSWERS,
                validated_df.filter(~is_valid),
                ANSWER_COLUMNS,
            )
            transaction.append(REJECTED_ANSWERS, rejected_df)

        run_concurrently(
            tables.spark,
            lambda: transaction.append(CLEAN_ANSWERS, accepted_df),
            update_quarantine,
        )


def _get_latest_answers(
    snapshot: Snapshot,
    batch_df: DataFrame,
    stored_df: DataFrame,
    row_counts: Mapping[int, int],
) -> DataFrame:
    """Return the latest row per respondent and question with its ``origin``, clustered by id range.

    The ``newer`` column flags rows that are new or supersede the stored row.
    """
    incoming_df = batch_df.select(*_ANSWER_KEYS, recency_key().alias("offered"))
    combined_df = incoming_df.unionByName(
        stored_df.select(*_ANSWER_KEYS, recency_key().alias("stored"), "origin"),
        allowMissingColumns=True,
    )
    insert_origin = (
        "inserted" if snapshot.properties.get("latest_answers_started") else "first"
    )
    change_type = F.when(F.isnull("stored"), insert_origin).when(
        F.col("offered") > F.col("stored"), "updated"
    )
    latest_df = aggregate_max_per_key(
        snapshot, LATEST_ANSWERS, combined_df, _ANSWER_KEYS, sizes=row_counts
    ).withColumns(
        {
            "latest": F.greatest("offered", "stored"),
            "origin": F.coalesce(change_type, "origin"),
            "newer": change_type.isNotNull(),
        }
    )
    return latest_df.select(*_ANSWER_KEYS, "latest.*", "origin", "newer")


def _inspect_stored_ranges(
    snapshot: Snapshot, summary_df: DataFrame, id_ranges: set[int]
) -> tuple[Counter[int], set[int]]:
    """Return the stored row counts for a batch's id ranges, and the ranges where all incoming rows may be stale.

    An answer newer than every stored row in its range must be an insert or an update, so that range always changes.
    Any non-null timestamp counts as newer than null.
    """
    affected_partitions = range_partitions(id_ranges) & snapshot.partitions(
        LATEST_ANSWERS
    )
    if not affected_partitions:
        return Counter(), set()
    stored_df = snapshot.read(LATEST_ANSWERS, affected_partitions).select(
        "id_range", "createdate", F.lit(True).alias("stored")
    )
    combined_df = stored_df.unionByName(
        summary_df.select("id_range", "newest"), allowMissingColumns=True
    )
    has_newer_answer = F.coalesce(
        F.max("newest") > F.max("createdate"), F.max("newest").isNotNull()
    )
    range_stats_df = combined_df.groupBy("id_range").agg(
        F.count("stored").alias("size"), has_newer_answer.alias("overtaken")
    )
    range_stats = range_stats_df.filter("size > 0").collect()
    return Counter({row.id_range: row.size for row in range_stats}), {
        row.id_range for row in range_stats if not row.overtaken
    }


def _write_latest_answers(
    transaction: Transaction,
    batch_df: DataFrame,
    summary_df: DataFrame,
    batch_counts: Counter[int],
) -> None:
    """Write the id ranges with inserts or updates. ``summary_df`` and ``batch_counts`` come from ``summarize_batch``."""
    batch_df = transaction.with_generated(LATEST_ANSWERS, batch_df)
    stored_counts, possibly_stale_ranges = _inspect_stored_ranges(
        transaction, summary_df, set(batch_counts)
    )

    def get_latest_in_ranges(id_ranges: set[int], stored_df: DataFrame) -> DataFrame:
        row_counts = {
            id_range: batch_counts[id_range] + stored_counts[id_range]
            for id_range in id_ranges
        }
        return _get_latest_answers(
            transaction,
            batch_df.filter(F.col("id_range").isin(id_ranges)),
            stored_df,
            row_counts,
        )

    changed_ranges = set(batch_counts) - possibly_stale_ranges
    if possibly_stale_ranges:
        candidates_df = read_candidate_rows(
            transaction,
            LATEST_ANSWERS,
            batch_df,
            RESPONDENT_KEY,
            range_partitions(possibly_stale_ranges),
        )
        upserts_df = get_latest_in_ranges(possibly_stale_ranges, candidates_df).filter(
            "newer"
        )
        changed_ranges |= {
            int(id_range)
            for (id_range,) in transaction.partitions_for(LATEST_ANSWERS, upserts_df)
        }
    if changed_ranges:
        partitions = range_partitions(changed_ranges)
        latest_df = get_latest_in_ranges(
            changed_ranges, transaction.read(LATEST_ANSWERS, partitions)
        )
        transaction.replace(LATEST_ANSWERS, latest_df, partitions, gathered=True)


def merge_latest(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Upsert a batch into the latest-answers table, writing only the id ranges with inserts or updates.

    ``origin`` is ``first`` for rows from the initial batch, and ``inserted`` or ``updated`` for rows from later batches.
    """
    batch_df = batch_df.select(*ANSWER_COLUMNS)
    with warehouse.transaction() as transaction:
        summary_df, batch_counts = summarize_batch(
            transaction,
            LATEST_ANSWERS,
            batch_df,
            _ANSWER_KEYS,
            F.max("createdate").alias("newest"),
        )
        null_key_df = summary_df.filter(F.isnull("id_range")).select(
            *ANSWER_COLUMNS, "copies"
        )
        run_concurrently(
            warehouse.spark,
            lambda: _write_latest_answers(
                transaction,
                batch_df.dropna(subset=list(_ANSWER_KEYS)),
                summary_df,
                batch_counts,
            ),
            lambda: transaction.append(
                KEYLESS_ANSWERS,
                filter_new_rows(
                    transaction, KEYLESS_ANSWERS, null_key_df, ANSWER_COLUMNS
                ),
            ),
        )
        transaction.properties["latest_answers_started"] = True
