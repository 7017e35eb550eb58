"""Streaming ingestion of answers that may arrive before their respondent details."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialframe.jobs.answer_store import ANSWER_COLUMNS
from dialframe.jobs.merging import (
    aggregate_max_per_key,
    range_partitions,
    read_candidate_rows,
    summarize_batch,
    filter_new_rows,
)
from dialframe.operators.joins import prune_by_id_ranges
from dialframe.operators.respondents import RESPONDENT_KEY
from dialframe.operators.staging import run_concurrently, stage
from dialframe.sources.schemas import SCHEMAS
from dialframe.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    id_range_partitioned_table,
    month_partitioned_table,
)
from dialframe.streaming.job import WarehouseStream

_ANSWER_SCHEMA = SCHEMAS["question_answer"]

ARRIVED_DETAILS = id_range_partitioned_table(
    "arrived_detail",
    f"{RESPONDENT_KEY} bigint, dj_id bigint, load_id bigint",
    RESPONDENT_KEY,
)
ACCEPTED_ANSWERS = id_range_partitioned_table(
    "accepted_answer", f"{_ANSWER_SCHEMA}, dj_id bigint, load_id bigint", RESPONDENT_KEY
)
PENDING_ANSWERS = id_range_partitioned_table(
    "waiting_answer", _ANSWER_SCHEMA, RESPONDENT_KEY
)
REJECTED_ANSWERS = month_partitioned_table(
    "anonymous_answer", _ANSWER_SCHEMA, "createdate"
)


def union_answers_and_details(
    answers_df: DataFrame, details_df: DataFrame
) -> DataFrame:
    """Union the two streams so that they share a checkpoint and each batch is one transaction."""
    nested_details_df = details_df.select(
        F.struct(F.col("id").alias(RESPONDENT_KEY), "dj_record_id", "load_id").alias(
            "detail"
        )
    )
    return answers_df.select(*ANSWER_COLUMNS).unionByName(
        nested_details_df, allowMissingColumns=True
    )


class AnswerIngestion(WarehouseStream):
    """Deduplicates answers from ``union_answers_and_details`` and stores them as accepted, pending or rejected.

    Answers without a respondent id are rejected. Pending answers are accepted when their respondent details arrive.
    """

    name = "answer_intake"
    outputs = (ARRIVED_DETAILS, ACCEPTED_ANSWERS, PENDING_ANSWERS, REJECTED_ANSWERS)

    def __init__(self, warehouse: Warehouse, records_df: DataFrame):
        super().__init__(warehouse)
        self._records = records_df.select(F.col("id").alias("dj_record_id"), "dj_id")

    def store(self, transaction: Transaction, batch_df: DataFrame) -> None:
        answers_df = batch_df.filter(F.isnull("detail")).drop("detail")
        details_df, range_counts = run_concurrently(
            self.warehouse.spark,
            lambda: self._add_details(
                transaction, batch_df.select("detail.*").dropna(subset=RESPONDENT_KEY)
            ),
            lambda: self._reject_anonymous(transaction, answers_df),
        )

        # Every action on a batch rescans all of its files, so derive the partitions to read from the row counts.
        valid_df = answers_df.dropna(subset=RESPONDENT_KEY)
        batch_partitions = range_partitions(range_counts)
        pending_partitions = (
            batch_partitions & transaction.partitions(PENDING_ANSWERS)
        ) | transaction.partitions_for(PENDING_ANSWERS, details_df)
        pending_df = transaction.read(PENDING_ANSWERS, pending_partitions).select(
            *ANSWER_COLUMNS
        )
        accepted_df = read_candidate_rows(
            transaction, ACCEPTED_ANSWERS, valid_df, RESPONDENT_KEY, batch_partitions
        ).select(*ANSWER_COLUMNS)
        existing_df = transaction.with_generated(
            ACCEPTED_ANSWERS, pending_df.union(accepted_df)
        )
        range_counts += Counter(dict(existing_df.groupBy("id_range").count().collect()))

        candidates_df = valid_df.union(pending_df)
        combined_df = candidates_df.withColumn("stored", F.lit(False)).union(
            accepted_df.withColumn("stored", F.lit(True))
        )
        known_details_df = read_candidate_rows(
            transaction,
            ARRIVED_DETAILS,
            candidates_df,
            RESPONDENT_KEY,
            batch_partitions | pending_partitions,
        )
        new_df = aggregate_max_per_key(
            transaction,
            ACCEPTED_ANSWERS,
            combined_df,
            ANSWER_COLUMNS,
            known_details_df,
            range_counts,
        ).filter("NOT stored")
        flagged_df = stage(
            new_df.select(
                *ANSWER_COLUMNS,
                (F.size("matches") > 0).alias("found"),
                F.inline_outer("matches"),
            )
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: transaction.append(
                ACCEPTED_ANSWERS, flagged_df.filter("found"), gathered=True
            ),
            lambda: transaction.replace(
                PENDING_ANSWERS,
                flagged_df.filter("NOT found"),
                pending_partitions,
                gathered=True,
            ),
        )

    def _reject_anonymous(
        self, transaction: Transaction, answers_df: DataFrame
    ) -> Counter[int]:
        """Store the answers without a respondent id, and count the others by id range in the same pass."""
        summary_df, range_counts = summarize_batch(
            transaction, ACCEPTED_ANSWERS, answers_df, [RESPONDENT_KEY]
        )
        anonymous_df = summary_df.filter(F.isnull("id_range")).select(*ANSWER_COLUMNS)
        transaction.append(
            REJECTED_ANSWERS,
            filter_new_rows(
                transaction, REJECTED_ANSWERS, anonymous_df, ANSWER_COLUMNS
            ),
        )
        return range_counts

    def _add_details(
        self, transaction: Transaction, details_df: DataFrame
    ) -> DataFrame:
        details_df = stage(details_df.dropDuplicates([RESPONDENT_KEY]))
        new_df = filter_new_rows(
            transaction, ARRIVED_DETAILS, details_df, [RESPONDENT_KEY]
        )
        records_df = prune_by_id_ranges(details_df, self._records, "dj_record_id")
        return transaction.append(
            ARRIVED_DETAILS, new_df.join(records_df, "dj_record_id", "left")
        )


def get_answer_states(snapshot: Snapshot) -> DataFrame:
    """Return each distinct answer with its ``state``, plus ``dj_id`` and ``load_id`` for accepted answers."""
    states_df = snapshot.read(ACCEPTED_ANSWERS).withColumn("state", F.lit("accepted"))
    for table, state in [(PENDING_ANSWERS, "waiting"), (REJECTED_ANSWERS, "rejected")]:
        states_df = states_df.unionByName(
            snapshot.read(table).withColumn("state", F.lit(state)),
            allowMissingColumns=True,
        )
    return states_df.select(*ANSWER_COLUMNS, "state", "dj_id", "load_id")
