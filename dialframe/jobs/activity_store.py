"""Time-partitioned storage for the six activity tables: partition management, loading, retention and range reads."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialframe.functions.dates import in_range
from dialframe.operators.joins import add_key_range_filter
from dialframe.operators.periods import (
    PERIOD_KEYS,
    PARTITION_POLICY,
    RETENTION_MONTHS,
    PartitionHorizon,
    count_by_period,
    filter_partitionable,
    get_period_start,
    retention_cutoff,
    with_period,
)
from dialframe.operators.staging import run_concurrently, create_literal_df, union_all
from dialframe.sources.schemas import SCHEMAS
from dialframe.sources.warehouse import Snapshot, Table, Transaction, Warehouse

# Each activity table is a directory of period partitions; sharing one root lets a single Spark job write them all.
ACTIVITY = Table(
    "activity", f"{SCHEMAS['stat_activity']}, period_start date", PERIOD_KEYS
)
REJECTS = Table("activity_reject", f"{SCHEMAS['stat_activity']}, reject_reason string")


class PartitionLayout:
    """Each table's time unit and registered partitions (including empty ones), stored in the snapshot properties."""

    def __init__(self, snapshot: Snapshot):
        self._properties = snapshot.properties

    @property
    def _tables(self) -> dict[str, dict]:
        return self._properties.get("layout", {})

    @property
    def units(self) -> dict[str, str]:
        return {table: entry["unit"] for table, entry in self._tables.items()}

    def ranges(self) -> list[tuple[str, date]]:
        """Return the table name and start date of every partition, in sorted order."""
        return [
            (table, date.fromisoformat(start))
            for table, entry in sorted(self._tables.items())
            for start in entry["starts"]
        ]

    def add(self, table: str, unit: str, starts: Iterable[date]) -> None:
        new_starts = {start.isoformat() for start in starts}
        if new_starts:
            entry = self._properties.setdefault("layout", {}).setdefault(
                table, {"unit": unit, "starts": []}
            )
            if entry["unit"] != unit:
                raise ValueError(
                    f"{table} is split by {entry['unit']}, so ranges by {unit} would overlap"
                )
            entry["starts"] = sorted(new_starts.union(entry["starts"]))

    def cover(self, table: str, horizon: PartitionHorizon, anchor: date) -> None:
        """Register the partitions that ``horizon`` requires around the anchor date."""
        offsets = [*range(horizon.forward), *range(0, -horizon.backward, -1)]
        self.add(
            table,
            horizon.unit,
            (get_period_start(anchor, horizon.unit, offset) for offset in offsets),
        )

    def expire(self, tables: Collection[str], cutoff: date) -> list[tuple[str, date]]:
        """Unregister and return the partitions of ``tables`` that end on or before the cutoff."""
        expired = [
            period
            for period in self.ranges()
            if period[0] in tables and self.end(*period) <= cutoff
        ]
        for table, start in expired:
            self._tables[table]["starts"].remove(start.isoformat())
        return expired

    def end(self, table: str, start: date) -> date:
        return get_period_start(start, self._tables[table]["unit"], 1)

    def name(self, table: str, start: date) -> str:
        month_suffix = (
            f"_{start.month:02d}" if self._tables[table]["unit"] == "month" else ""
        )
        return f"{table}#{start.year:04d}{month_suffix}"


def _get_new_rows(df: DataFrame, snapshot: Snapshot, *tables: Table) -> DataFrame:
    """Deduplicate by id, keeping the greatest row in struct order, and exclude ids already in any of ``tables``."""
    required_id = F.coalesce(
        "id", F.raise_error("An activity row must have an id")
    ).alias("id")
    df = (
        df.groupBy(required_id)
        .agg(F.max(F.struct(*df.drop("id").columns)).alias("row"))
        .select("id", "row.*")
    )
    existing_id_dfs = [
        snapshot.read(table).select("id") for table in tables if snapshot.folders(table)
    ]
    return (
        add_key_range_filter(df, "id").join(
            union_all(existing_id_dfs), "id", "left_anti"
        )
        if existing_id_dfs
        else df
    )


class ActivityStore:
    """Time-partitioned warehouse tables. Rows are deduplicated by ``id``, so loads are idempotent."""

    def __init__(
        self,
        warehouse: Warehouse,
        policy: Mapping[str, PartitionHorizon] = PARTITION_POLICY,
    ):
        self.warehouse = warehouse
        self._policy = policy

    def rows(self) -> DataFrame:
        return self.warehouse.read(ACTIVITY)

    def rejects(self) -> DataFrame:
        return self.warehouse.read(REJECTS)

    def ranges(self) -> DataFrame:
        """Return the ``table_name`` and ``period_start`` of every registered partition."""
        partitions = PartitionLayout(self.warehouse.snapshot()).ranges()
        return create_literal_df(
            self.warehouse.spark, partitions, "table_name string, period_start date"
        )

    def extend_forward(
        self, table: str, num_periods: int, unit: str, anchor: date
    ) -> None:
        """Ensure ``num_periods`` consecutive partitions exist, starting with the anchor date's period."""
        with self.warehouse.transaction() as transaction:
            PartitionLayout(transaction).add(
                table,
                unit,
                (
                    get_period_start(anchor, unit, offset)
                    for offset in range(num_periods)
                ),
            )

    def extend_backward(
        self, table: str, num_periods: int, unit: str, anchor: date
    ) -> None:
        """Ensure ``num_periods`` consecutive partitions exist, ending with the anchor date's period."""
        with self.warehouse.transaction() as transaction:
            PartitionLayout(transaction).add(
                table,
                unit,
                (
                    get_period_start(anchor, unit, -offset)
                    for offset in range(num_periods)
                ),
            )

    def apply_policy(self, anchor: date, df: DataFrame | None = None) -> None:
        """Add the partitions the policy requires at the anchor date and load any new rows. Nothing is dropped."""
        with self.warehouse.transaction() as transaction:
            self._cover(PartitionLayout(transaction), anchor)
            if df is not None:
                self.route(
                    transaction, _get_new_rows(df, transaction, ACTIVITY, REJECTS)
                )

    def route(self, transaction: Transaction, df: DataFrame) -> None:
        """Append rows to their partitions, routing rows with no matching partition to the rejects table."""
        assigned_df = self._place(PartitionLayout(transaction), df)
        run_concurrently(
            self.warehouse.spark,
            partial(
                transaction.append,
                ACTIVITY,
                assigned_df.filter(F.isnull("reject_reason")),
            ),
            partial(
                transaction.append,
                REJECTS,
                assigned_df.filter(F.isnotnull("reject_reason")),
            ),
        )

    def merge(self, batch_df: DataFrame) -> DataFrame:
        """Insert and return the rows with new ids, creating their partitions even outside the policy's horizon.

        Rows with a null timestamp or an unknown table can't be partitioned and are skipped.
        """
        with self.warehouse.transaction() as transaction:
            layout = PartitionLayout(transaction)
            units = self._units(layout)
            inserted_df = transaction.append(
                ACTIVITY,
                _get_new_rows(
                    filter_partitionable(batch_df, units), transaction, ACTIVITY
                ),
            )
            for table, start in transaction.partitions(ACTIVITY):
                layout.add(table, units[table], [date.fromisoformat(start)])
        return inserted_df

    def expire(
        self,
        table: str,
        anchor: date,
        months: int = RETENTION_MONTHS,
        as_of: datetime | None = None,
    ) -> list[str]:
        """Drop a table's partitions that end on or before the retention cutoff, and return their names in order.

        Files are retained for active readers until ``Warehouse.reclaim``, whose grace period starts at ``as_of``.
        """
        with self.warehouse.transaction(as_of) as transaction:
            return self._expire(transaction, [table], retention_cutoff(anchor, months))

    def maintain(self, anchor: date, months: int = RETENTION_MONTHS) -> list[str]:
        """Roll all tables forward to the anchor date: add partitions, drop expired ones and reprocess rejected rows.

        Returns the names of the dropped partitions.
        """
        with self.warehouse.transaction() as transaction:
            layout = PartitionLayout(transaction)
            self._cover(layout, anchor)
            dropped = self._expire(
                transaction, list(self._policy), retention_cutoff(anchor, months)
            )
            rejected_df = transaction.read(REJECTS).drop("reject_reason")
            if (
                not self._place(layout, rejected_df)
                .filter(F.isnull("reject_reason"))
                .isEmpty()
            ):
                transaction.drop(REJECTS)
                self.route(transaction, rejected_df)
        return dropped

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows with a timestamp in ``[start, end)``, pruning partitions outside that range."""
        snapshot = self.warehouse.snapshot()
        layout = PartitionLayout(snapshot)

        def overlaps(table: str, period_start: date) -> bool:
            lower_bound, upper_bound = (
                datetime.combine(day, time())
                for day in (period_start, layout.end(table, period_start))
            )
            return max(start, lower_bound) < min(end, upper_bound)

        partitions = {
            (table, period_start.isoformat())
            for table, period_start in layout.ranges()
            if overlaps(table, period_start)
        }
        return snapshot.read(ACTIVITY, partitions).filter(in_range("ts", start, end))

    def period_sizes(self, count_col: str = "row_count") -> DataFrame:
        """Return the current row count per partition."""
        return count_by_period(self.rows(), count_col)

    def _units(self, layout: PartitionLayout) -> dict[str, str]:
        return {
            table: horizon.unit for table, horizon in self._policy.items()
        } | layout.units

    def _cover(self, layout: PartitionLayout, anchor: date) -> None:
        for table, horizon in self._policy.items():
            layout.cover(table, horizon, anchor)

    def _place(self, layout: PartitionLayout, df: DataFrame) -> DataFrame:
        """Add ``period_start`` to each row, and set ``reject_reason`` if no registered partition matches."""
        units = self._units(layout)
        partitions = layout.ranges()
        table_starts = [
            (table, [start for name, start in partitions if name == table])
            for table in units
        ]
        layout_df = create_literal_df(
            self.warehouse.spark, table_starts, "table_name string, starts array<date>"
        )
        reject_reason = (
            F.when(F.isnull("starts"), "unknown_table")
            .when(F.isnull("ts"), "no_time")
            .when(F.array_contains("starts", F.col("period_start")), None)
            .when(F.col("period_start") < F.array_min("starts"), "too_old")
            .when(F.col("period_start") > F.array_max("starts"), "too_new")
            .otherwise("no_range")
        )
        joined_df = with_period(df, units).join(layout_df, "table_name", "left")
        return joined_df.select(
            *df.columns, "period_start", reject_reason.alias("reject_reason")
        )

    def _expire(
        self, transaction: Transaction, tables: list[str], cutoff: date
    ) -> list[str]:
        layout = PartitionLayout(transaction)
        expired = layout.expire(tables, cutoff)
        transaction.drop(
            ACTIVITY, {(table, start.isoformat()) for table, start in expired}
        )
        return [layout.name(table, start) for table, start in expired]
