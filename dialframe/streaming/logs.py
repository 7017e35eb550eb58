"""Streaming jobs that write log calls to the event log and track failure rates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from dialframe.errors import CheckpointMismatchError
from dialframe.jobs.event_log import EventLog
from dialframe.jobs.merging import upsert
from dialframe.operators.logs import failure_rates
from dialframe.sources.warehouse import Transaction, month_partitioned_table
from dialframe.streaming.job import StreamJob, WarehouseStream

FAILURE_RATES = month_partitioned_table(
    "failure_rate",
    "window_start timestamp_ntz, calls bigint, failures bigint, failure_rate double",
    "window_start",
)


class LogWriter(StreamJob):
    """Appends calls to the event log. Appends are keyed by stream id and batch id, so replays are idempotent."""

    def __init__(self, event_log: EventLog, checkpoint_dir: str):
        super().__init__(checkpoint_dir)
        self._log = event_log
        self._stream_id = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint_dir).hex

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._log.claim(self._stream_id, self.query_id()) != self.query_id():
            raise CheckpointMismatchError(
                f"The log was written with other saved progress than {self._progress_folder} holds"
            )
        self._log.append(batch_df, f"{self._stream_id}-{batch_id}")


class FailureRates(WarehouseStream):
    """Upserts failure rates over sliding windows. Only the month partitions affected by a batch are rewritten."""

    name = "failure_rates"
    outputs = (FAILURE_RATES,)
    output_mode = "update"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return failure_rates(stream_df)

    def store(self, transaction: Transaction, batch_df: DataFrame) -> None:
        upsert(transaction, FAILURE_RATES, batch_df, ["window_start"])
