"""Copy columns from one table to another."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from dialframe.jobs.event_log import EventLog, format_failure_status
from dialframe.operators.guards import require_columns
from dialframe.sources.schemas import validate_schema, parse
from dialframe.sources.warehouse import Table, Warehouse


class CopyStatus(NamedTuple):
    succeeded: bool
    text: str


def copy_columns(
    source: DataFrame,
    warehouse: Warehouse,
    target: Table,
    columns: Sequence[str],
    log: EventLog | None = None,
) -> CopyStatus:
    """Atomically append the given columns of ``source`` to ``target``, filling the other target columns with null.

    Failures are returned as a status instead of raised, so a scheduler can continue with its other copies.
    """
    context = f"copy of {', '.join(columns)} into {target.name}"
    try:
        require_columns(source, columns)
        df = source.select(*columns)
        schema = parse(target.columns).toNullable()
        validate_schema(schema, df.schema, target.name)
        with warehouse.transaction() as transaction:
            transaction.append(target, df.to(schema))
        status = CopyStatus(True, f"{target.name} OK")
    except Exception as error:
        status = CopyStatus(False, format_failure_status(target.name, error, context))
    if log:
        log.write(status.text, context)
    return status
