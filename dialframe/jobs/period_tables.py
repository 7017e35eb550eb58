"""Tables of any schema, range-partitioned by month or year on one of their own columns."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialframe.errors import SchemaError
from dialframe.functions.dates import period_start
from dialframe.jobs.activity_store import PartitionLayout
from dialframe.operators.periods import (
    RETENTION_MONTHS,
    PartitionHorizon,
    retention_cutoff,
)
from dialframe.operators.staging import run_concurrently
from dialframe.sources.warehouse import Snapshot, Table, Transaction, Warehouse

RANGE_START = "range_start"


def _tables(snapshot: Snapshot, name: str) -> tuple[Table, Table]:
    """Return the partitioned data table and the reject table that back a period table."""
    if name not in snapshot.properties.get("period_tables", {}):
        raise ValueError(f"The warehouse holds no period table {name}")
    columns = snapshot.properties["period_tables"][name]["columns"]
    return Table(
        f"{name}_period", f"{columns}, {RANGE_START} date", (RANGE_START,)
    ), Table(f"{name}_reject", columns)


def _get_range_starts(snapshot: Snapshot, name: str) -> set[date]:
    return {
        start for table, start in PartitionLayout(snapshot).ranges() if table == name
    }


def _range_start(snapshot: Snapshot, name: str, horizon: PartitionHorizon) -> Column:
    return period_start(
        f"`{snapshot.properties['period_tables'][name]['time_column']}`", horizon.unit
    )


def _route_rows(
    transaction: Transaction, name: str, df: DataFrame, horizon: PartitionHorizon
) -> None:
    data_table, reject_table = _tables(transaction, name)
    df = df.withColumn(RANGE_START, _range_start(transaction, name, horizon))
    has_partition = F.col(RANGE_START).isin(_get_range_starts(transaction, name))
    run_concurrently(
        df.sparkSession,
        partial(transaction.append, data_table, df.filter(has_partition)),
        partial(
            transaction.append, reject_table, df.filter(~has_partition.eqNullSafe(True))
        ),
    )


def _extend_ranges(
    transaction: Transaction, name: str, horizon: PartitionHorizon, anchor: date
) -> None:
    """Add missing partitions, rewriting the reject table only if a rejected row belongs in one of them."""
    (_, reject_table), existing_starts = _tables(transaction, name), _get_range_starts(
        transaction, name
    )
    PartitionLayout(transaction).cover(name, horizon, anchor)
    if transaction.folders(reject_table) and (
        new_starts := _get_range_starts(transaction, name) - existing_starts
    ):
        rejected = transaction.read(reject_table)
        if not rejected.filter(
            _range_start(transaction, name, horizon).isin(new_starts)
        ).isEmpty():
            transaction.drop(reject_table)
            _route_rows(transaction, name, rejected, horizon)


class PeriodTables:
    """Manages period tables. The warehouse stores each schema and time column, so later calls need only the table name."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def lay_out(
        self,
        name: str,
        df: DataFrame,
        time_column: str,
        horizon: PartitionHorizon,
        anchor: date,
        batch_id: str | None = None,
    ) -> None:
        """Create or ``extend`` a table, then append each row to its partition, or to the reject table if it has none.

        Rows don't need an id. Instead, loads are idempotent per ``batch_id``, which defaults to the anchor date.
        """
        if dict(df.dtypes).get(time_column) not in (
            "date",
            "timestamp",
            "timestamp_ntz",
        ):
            raise SchemaError(
                f"{name}: {time_column} is not a date or timestamp column"
            )
        if RANGE_START in df.columns:
            raise SchemaError(f"{name}: the column name {RANGE_START} is reserved")
        table_spec = {
            "columns": df.schema.toNullable().toDDL(),
            "time_column": time_column,
        }
        batch_id = batch_id or anchor.isoformat()
        with self.warehouse.transaction() as transaction:
            metadata = transaction.properties.setdefault(
                "period_tables", {}
            ).setdefault(name, table_spec | {"loaded": []})
            if not table_spec.items() <= metadata.items():
                raise SchemaError(
                    f"{name} is stored as {metadata['columns']}, split by {metadata['time_column']}"
                )
            if batch_id in metadata["loaded"]:
                return
            metadata["loaded"].append(batch_id)
            _extend_ranges(transaction, name, horizon, anchor)
            _route_rows(transaction, name, df, horizon)

    def extend(self, name: str, horizon: PartitionHorizon, anchor: date) -> None:
        """Add the partitions that ``horizon`` requires at ``anchor``, and move matching rejected rows into them."""
        with self.warehouse.transaction() as transaction:
            _extend_ranges(transaction, name, horizon, anchor)

    def expire(
        self,
        name: str,
        anchor: date,
        months: int = RETENTION_MONTHS,
        as_of: datetime | None = None,
    ) -> list[str]:
        """Drop the partitions that ended before the retention cutoff, and return their names in order."""
        with self.warehouse.transaction(as_of) as transaction:
            layout, (data_table, _) = PartitionLayout(transaction), _tables(
                transaction, name
            )
            expired = layout.expire([name], retention_cutoff(anchor, months))
            transaction.drop(data_table, {(start.isoformat(),) for _, start in expired})
        return [layout.name(*period) for period in expired]

    def ranges(self, name: str) -> dict[str, date]:
        """Return the name and start date of each of a table's partitions, including empty ones."""
        layout = PartitionLayout(self.warehouse.snapshot())
        return {
            layout.name(table, start): start
            for table, start in layout.ranges()
            if table == name
        }

    def rows(self, name: str) -> DataFrame:
        """Read the accepted rows with their ``range_start``. Filtering on that column enables partition pruning."""
        snapshot = self.warehouse.snapshot()
        return snapshot.read(_tables(snapshot, name)[0])

    def rejects(self, name: str) -> DataFrame:
        """Read the rows rejected because their time column was null or outside every partition."""
        snapshot = self.warehouse.snapshot()
        return snapshot.read(_tables(snapshot, name)[1])
