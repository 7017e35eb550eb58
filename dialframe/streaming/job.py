"""Base classes for streaming jobs. No job sets a watermark, so late data is never dropped."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dialframe.errors import CheckpointMismatchError
from dialframe.sources.files import HadoopPath
from dialframe.sources.warehouse import Table, Transaction, Warehouse

AVAILABLE_NOW = {"availableNow": True}


class StreamJob(ABC):
    """A streaming job that writes with ``foreachBatch`` and checkpoints to ``checkpoint_dir``."""

    output_mode = "append"

    def __init__(self, checkpoint_dir: str):
        self._progress_folder = checkpoint_dir

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run incrementally, with state managed by Spark."""
        return stream_df

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. On restart, Spark replays an interrupted batch with the same ``batch_id``."""

    def query_id(self) -> str:
        """Return the query id from the checkpoint. If the checkpoint is lost, the stream starts over with a new id."""
        checkpoint_path = HadoopPath(SparkSession.active(), self._progress_folder)
        return json.loads((checkpoint_path / "metadata").read_text())["id"]

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume from the checkpoint. Without a ``trigger``, stop after processing all available data."""
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._progress_folder)
            .foreachBatch(self.write)
            .trigger(**(trigger or AVAILABLE_NOW))
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df).awaitTermination()


class WarehouseStream(StreamJob):
    """Writes to ``outputs`` exactly once by committing each batch's data, query id and batch id in one transaction."""

    name: str
    outputs: tuple[Table, ...]

    def __init__(self, warehouse: Warehouse):
        super().__init__((warehouse.root / "_streams" / self.name).path)
        self.warehouse = warehouse

    @abstractmethod
    def store(self, transaction: Transaction, batch_df: DataFrame) -> None:
        """Apply one batch of the transformed stream to the output tables."""

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.warehouse.transaction() as transaction:
            current_batch = {"query": self.query_id(), "number": batch_id}
            committed_batches = transaction.properties.setdefault("streams", {})
            last_batch = committed_batches.get(
                self.name, current_batch | {"number": -1}
            )
            if last_batch == current_batch:
                # Consume the replayed batch anyway: Spark updates its state store only when the batch is read.
                batch_df.write.format("noop").mode("append").save()
                return
            if last_batch != current_batch | {"number": batch_id - 1}:
                raise CheckpointMismatchError(
                    f"{self.name} has lost its saved progress: batch {current_batch} follows {last_batch}"
                )
            self.store(transaction, batch_df)
            committed_batches[self.name] = current_batch

    def compact(self) -> None:
        """Compact the small files appended by micro-batches. Run periodically while the job is stopped."""
        with self.warehouse.transaction() as transaction:
            for table in self.outputs:
                transaction.compact(table)
