"""Tables maintained incrementally from the stream of incoming answers.

All state is stored in tables partitioned by respondent, month or job. Each batch reads only the partitions it affects.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialframe.functions.dates import floor_minutes
from dialframe.functions.text import is_blank
from dialframe.jobs.answer_store import ANSWER_COLUMNS
from dialframe.jobs.merging import (
    add_counts,
    aggregate_max_per_key,
    read_matching_rows,
    read_candidate_rows,
    upsert,
)
from dialframe.operators.cohorts import (
    SET_OPERATIONS,
    CohortFilter,
    filter_flags,
    flag_names,
    is_member,
    get_questions_at_position,
)
from dialframe.operators.interviews import (
    SESSION_GAP_MINUTES,
    to_answer_intervals,
    merge_sessions,
)
from dialframe.operators.joins import broadcast_if_small, join_aggregate
from dialframe.operators.respondents import (
    RESPONDENT_KEY,
    get_questionnaire_answers,
    lookup_batch_contacts,
    keep_latest,
    filter_answers_by_questions,
    get_questionnaire_questions,
)
from dialframe.operators.staging import run_concurrently, stage
from dialframe.sources.schemas import SCHEMAS
from dialframe.sources.tables import Tables
from dialframe.sources.warehouse import (
    Table,
    Transaction,
    Warehouse,
    id_range_partitioned_table,
    month_partitioned_table,
)
from dialframe.streaming.job import WarehouseStream

_COHORT_COUNTS = {f"{operation}_count": operation for operation in SET_OPERATIONS}

# Caps the exponential backoff: an unmatched answer is retried at least once every 2 ** 10 batches.
_MAX_MISSES = 10

FIELDWORK_HOURS = month_partitioned_table(
    "fieldwork_hour",
    "dj_id bigint, hour_start timestamp_ntz, answer_rows bigint, blank_rows bigint, respondents bigint",
    "hour_start",
)
COUNTED_ANSWERS = id_range_partitioned_table(
    "counted_answer", SCHEMAS["question_answer"], RESPONDENT_KEY
)
RESPONDENT_ANSWERS = id_range_partitioned_table(
    "answer_sheet",
    f"{RESPONDENT_KEY} bigint, dj_id bigint, question_ids array<bigint>, answers array<string>, "
    "createdates array<timestamp_ntz>, last_createdate timestamp_ntz",
    RESPONDENT_KEY,
)
INTERVIEW_SESSIONS = id_range_partitioned_table(
    "sitting",
    f"{RESPONDENT_KEY} bigint, first_at timestamp_ntz, last_at timestamp_ntz, answer_rows bigint",
    RESPONDENT_KEY,
)
COHORT_STATE = id_range_partitioned_table(
    "cohort_evidence",
    f"{RESPONDENT_KEY} bigint, dj_id bigint, met array<boolean>, answer string, copies bigint",
    RESPONDENT_KEY,
)
COHORT_COUNTS = id_range_partitioned_table(
    "cohort_count",
    f"dj_id bigint, answer string, {', '.join(f'{name} bigint' for name in _COHORT_COUNTS)}",
    "dj_id",
    width=16,
)

TablesSource = Tables | Callable[[], Tables]


class RespondentStream(WarehouseStream):
    """Base class for jobs that need each answer's respondent. The lookup runs per batch to allow concurrent imports.

    ``tables`` may be a callable that returns the current tables. Answers with no matching detail, record or job are
    stored in the ``waiting`` table. They are retried in the next batch and then with exponential backoff, so that
    orphaned ids don't slow down every batch. The first batch after ``start`` or ``retry_waiting`` retries all of them.
    Answers with a null respondent id are also stored there, but never retried.
    """

    # Set in subclasses that join answers to respondents themselves. They get unfiltered answers, saving a shuffle.
    joins_respondents = False

    def __init__(self, warehouse: Warehouse, tables: TablesSource):
        super().__init__(warehouse)
        self._current_tables = tables if callable(tables) else tables.replace
        self._turns = count()
        self.waiting = Table(
            f"{self.name}_waiting",
            f"{SCHEMAS['question_answer']}, misses int",
            ("misses",),
        )
        self.outputs = (*self.outputs, self.waiting)

    @abstractmethod
    def apply(
        self, transaction: Transaction, tables: Tables, respondents_df: DataFrame
    ) -> None:
        """Update the output tables with the new answers in ``tables.answers`` that belong to ``respondents_df``."""

    def retry_waiting(self) -> None:
        """Retry all pending answers in the next batch. Call this when an import completes while the stream runs."""
        self._turns = count()

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        self.retry_waiting()
        return super().start(stream_df, **trigger)

    def store(self, transaction: Transaction, batch_df: DataFrame) -> None:
        batch_index = next(self._turns)
        tables = self._current_tables()
        retry_partitions = {
            (str(misses),)
            for misses in range(_MAX_MISSES + 1)
            if batch_index % 2**misses == 0
        }
        candidates_df = batch_df.select(
            *ANSWER_COLUMNS, F.lit(-1).alias("misses")
        ).union(transaction.read(self.waiting, retry_partitions))
        contacts_df = broadcast_if_small(lookup_batch_contacts(tables, candidates_df))
        respondents_df = contacts_df.filter("live").drop("live")

        misses = F.when(
            F.isnotnull(RESPONDENT_KEY),
            F.least(F.col("misses") + 1, F.lit(_MAX_MISSES)),
        )
        # Even large batches usually have few unmatched ids, so broadcast them to avoid shuffling the answers.
        unmatched_ids_df = broadcast_if_small(
            candidates_df.select(RESPONDENT_KEY)
            .distinct()
            .join(contacts_df, RESPONDENT_KEY, "left_anti")
        )
        unmatched_df = join_aggregate(
            candidates_df, unmatched_ids_df, [RESPONDENT_KEY], "left_semi"
        ).withColumn("misses", misses)
        answers_df = (
            candidates_df
            if self.joins_respondents
            else candidates_df.join(respondents_df, RESPONDENT_KEY, "left_semi")
        )
        batch_tables = tables.replace(question_answer=answers_df)
        run_concurrently(
            self.warehouse.spark,
            partial(transaction.replace, self.waiting, unmatched_df, retry_partitions),
            partial(self.apply, transaction, batch_tables, respondents_df),
        )


class FieldworkProgress(RespondentStream):
    """Counts distinct answers, blank answers and active respondents per job and hour."""

    name = "fieldwork_progress"
    outputs = (COUNTED_ANSWERS, FIELDWORK_HOURS)
    joins_respondents = True

    def apply(
        self, transaction: Transaction, tables: Tables, respondents_df: DataFrame
    ) -> None:
        answers_df = tables.answers.dropna(subset="createdate")
        is_new = ~F.col("counted")
        counted_df = read_candidate_rows(
            transaction, COUNTED_ANSWERS, answers_df, RESPONDENT_KEY
        ).withColumn("counted", F.lit(True))
        combined_df = answers_df.withColumn("counted", F.lit(False)).unionByName(
            counted_df
        )
        deduplicated_df = aggregate_max_per_key(
            transaction,
            COUNTED_ANSWERS,
            combined_df,
            ANSWER_COLUMNS,
            respondents_df.drop("app_id"),
        )
        deduplicated_df = stage(deduplicated_df.filter(F.size("matches") > 0))
        hourly_df = deduplicated_df.groupBy(
            RESPONDENT_KEY,
            "matches",
            floor_minutes("createdate", 60).alias("hour_start"),
        ).agg(
            F.count_if(is_new).alias("answer_rows"),
            F.count_if(is_new & is_blank("answer")).alias("blank_rows"),
            F.bool_and(is_new).cast("int").alias("respondents"),
        )
        deltas_df = (
            hourly_df.filter("answer_rows > 0")
            .select(F.inline("matches"), "*")
            .drop(RESPONDENT_KEY, "matches")
        )
        run_concurrently(
            self.warehouse.spark,
            partial(
                transaction.append,
                COUNTED_ANSWERS,
                deduplicated_df.filter(is_new),
                gathered=True,
            ),
            partial(
                add_counts,
                transaction,
                FIELDWORK_HOURS,
                deltas_df,
                ["dj_id", "hour_start"],
            ),
        )


class RespondentAnswers(RespondentStream):
    """Maintains one row of latest answers per respondent, with timestamps so late data can't overwrite newer ones."""

    name = "respondent_answers"
    outputs = (RESPONDENT_ANSWERS,)
    joins_respondents = True

    def apply(
        self, transaction: Transaction, tables: Tables, respondents_df: DataFrame
    ) -> None:
        existing_df = read_matching_rows(
            transaction, RESPONDENT_ANSWERS, respondents_df, [RESPONDENT_KEY]
        )
        entries = F.inline(F.arrays_zip("question_ids", "answers", "createdates"))
        existing_answers_df = existing_df.select(
            RESPONDENT_KEY, entries.alias("question_id", "answer", "createdate")
        )
        versions_df = get_questionnaire_answers(
            respondents_df,
            get_questionnaire_questions(tables),
            existing_answers_df.unionByName(tables.answers),
        )
        latest_df = keep_latest(versions_df, "dj_id", "place")
        sorted_answers = F.sort_array(
            F.collect_list(F.struct("place", "question_id", "answer", "createdate"))
        )
        updates_df = latest_df.groupBy(RESPONDENT_KEY, "dj_id").agg(
            sorted_answers["question_id"].alias("question_ids"),
            sorted_answers["answer"].alias("answers"),
            sorted_answers["createdate"].alias("createdates"),
            F.max("createdate").alias("last_createdate"),
        )
        upsert(transaction, RESPONDENT_ANSWERS, updates_df, [RESPONDENT_KEY])


class InterviewSessions(WarehouseStream):
    """Maintains each respondent's sessions, including open ones. A late row may extend a session or merge two.

    Spark's session windows emit a session only when the watermark closes it, and drop rows that arrive later, so
    this job uses the sessions table as its state instead.
    """

    name = "interview_sittings"
    outputs = (INTERVIEW_SESSIONS,)

    def __init__(self, warehouse: Warehouse, gap_minutes: int = SESSION_GAP_MINUTES):
        super().__init__(warehouse)
        self._gap_minutes = gap_minutes

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return to_answer_intervals(stream_df)

    def store(self, transaction: Transaction, batch_df: DataFrame) -> None:
        intervals_df = read_matching_rows(
            transaction, INTERVIEW_SESSIONS, batch_df, [RESPONDENT_KEY]
        ).unionByName(batch_df)
        upsert(
            transaction,
            INTERVIEW_SESSIONS,
            merge_sessions(intervals_df, self._gap_minutes),
            [RESPONDENT_KEY],
        )


class CohortCounts(RespondentStream):
    """Counts answers at question position ``show`` for the union, intersection and difference of the filters.

    An answer to a filter question can change a respondent's cohort membership long after their answers at ``show``
    arrived. Each batch therefore retracts its respondents' previous contributions and adds their current ones.
    """

    name = "cohort_counts"
    outputs = (COHORT_STATE, COHORT_COUNTS)
    joins_respondents = True

    def __init__(
        self,
        warehouse: Warehouse,
        tables: TablesSource,
        filters: Sequence[CohortFilter],
        show: int,
    ):
        super().__init__(warehouse, tables)
        self._filters = filters
        self._show = show

    def apply(
        self, transaction: Transaction, tables: Tables, respondents_df: DataFrame
    ) -> None:
        batch_state_df = stage(self._evidence(tables, respondents_df))
        existing_state_df = read_matching_rows(
            transaction, COHORT_STATE, batch_state_df, [RESPONDENT_KEY]
        )
        # Existing rows belong to both the pre-batch state (sign -1) and the post-batch state (sign +1).
        signed_state_df = existing_state_df.withColumn(
            "sign", F.explode(F.lit([-1, 1]))
        ).unionByName(batch_state_df.withColumn("sign", F.lit(1)))
        run_concurrently(
            self.warehouse.spark,
            partial(transaction.append, COHORT_STATE, batch_state_df),
            partial(
                add_counts,
                transaction,
                COHORT_COUNTS,
                self._contributions(signed_state_df),
                ["dj_id", "answer"],
            ),
        )

    def _evidence(self, tables: Tables, respondents_df: DataFrame) -> DataFrame:
        """Return the batch's filter match flags and answer counts at position ``show`` for each respondent.

        Both are filtered and pre-aggregated before a single join to the respondents, so tasks sort only relevant rows.
        """
        flags_df = filter_flags(tables, self._filters).select(
            RESPONDENT_KEY, F.array(*flag_names(self._filters)).alias("met")
        )
        questions_df = get_questions_at_position(tables, self._show).select(
            "app_id", "question_id", "sort_order"
        )
        target_answers_df = filter_answers_by_questions(
            questions_df, tables.answers.dropna(subset="answer")
        )
        counts_df = target_answers_df.groupBy(
            RESPONDENT_KEY, "question_id", "answer"
        ).agg(F.count("*").alias("copies"))
        return (
            flags_df.unionByName(counts_df, allowMissingColumns=True)
            .join(respondents_df, RESPONDENT_KEY)
            .join(questions_df, ["app_id", "question_id"], "left")
            .filter(F.isnotnull("met") | F.isnotnull("sort_order"))
            .select(RESPONDENT_KEY, "dj_id", "met", "answer", "copies")
        )

    def _contributions(self, signed_state_df: DataFrame) -> DataFrame:
        names = flag_names(self._filters)
        flag_aggs = (
            F.bool_or(F.col("met")[index]).alias(name)
            for index, name in enumerate(names)
        )
        flags_df = (
            signed_state_df.dropna(subset="met")
            .groupBy(RESPONDENT_KEY, "sign")
            .agg(*flag_aggs)
        )
        flag_columns = [F.col(name) for name in names]
        count_deltas = (
            (
                is_member(operation, flag_columns).cast("int")
                * F.col("sign")
                * F.col("copies")
            ).alias(name)
            for name, operation in _COHORT_COUNTS.items()
        )
        return join_aggregate(
            signed_state_df.dropna(subset="answer"), flags_df, [RESPONDENT_KEY, "sign"]
        ).select("dj_id", "answer", *count_deltas)
