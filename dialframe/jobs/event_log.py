"""An append-only event log written outside job transactions, so its entries persist when a job fails."""

from __future__ import annotations

import re
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from dialframe.operators.logs import format_log_entries
from dialframe.operators.staging import create_literal_df
from dialframe.sources.files import HadoopPath

LOG_SCHEMA = "message string, comment string"

# Fallback for errors that have no SQLSTATE.
_DEFAULT_SQLSTATE = "XX000"


def format_failure_status(source: str, error: BaseException, context: str) -> str:
    """Format an error as a single line, in the format that the log reports use to count errors."""
    sql_state = error.getSqlState() if isinstance(error, PySparkException) else None
    match = re.search(r"SQLSTATE: ([0-9A-Z]{5})", str(error))
    message = str(error).strip().partition("\n")[0] or type(error).__name__
    return f"{source} error: {sql_state or (match[1] if match else _DEFAULT_SQLSTATE)}, {message} &context: {context}"


class EventLog:
    """A log stored as a directory with one subdirectory per append. Safe for concurrent writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = HadoopPath(spark, path)

    def append(self, entries: DataFrame, append_id: str | None = None) -> None:
        """Append entries with ``message_log`` and ``comment_log`` columns. Idempotent for a given ``append_id``."""
        target = self._root / (append_id or uuid.uuid4().hex)
        if not target.exists():
            temp_dir = self._root / f"_draft-{uuid.uuid4().hex}"
            format_log_entries(entries).write.parquet(temp_dir.path)
            if not temp_dir.publish_as(target) and not target.exists():
                raise OSError(f"Could not publish {target.path}")

    def write(self, message: str | None, comment: str | None) -> None:
        """Append a single entry."""
        self.append(
            create_literal_df(
                self._spark,
                [(message, comment)],
                "message_log string, comment_log string",
            )
        )

    def read(self) -> DataFrame:
        """Read all entries written so far."""
        paths = [(self._root / name).path for name in self._root.children()]
        if not paths:
            return create_literal_df(self._spark, [], LOG_SCHEMA)
        return self._spark.read.schema(LOG_SCHEMA).parquet(*paths)

    def claim(self, writer: str, owner: str) -> str:
        """Register ``owner`` for a writer name unless it is already claimed, and return the registered owner."""
        owner_file = self._root / f"_writer-{writer}"
        if not owner_file.exists():
            temp_file = self._root / f"_draft-{uuid.uuid4().hex}"
            temp_file.write_text(owner)
            temp_file.publish_as(owner_file)
        return owner_file.read_text()
