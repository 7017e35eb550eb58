"""Parquet tables with atomic multi-table transactions.

Spark commits one directory at a time, but an import changes five tables. Each write therefore goes to a new directory,
and a versioned JSON snapshot lists the directories that make up each table. Changes become visible to readers only
when the next snapshot is committed. Reads scan the listed directories, and updates overwrite the affected partitions.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialframe.errors import ConcurrentWriteError
from dialframe.functions.dates import run_time
from dialframe.session import configure_session
from dialframe.sources.files import HadoopPath, ScratchDirectory, unique_work_dir
from dialframe.sources.schemas import validate_schema, parse

# The values of a table's partition columns, as strings.
Partition = tuple[str | None, ...]

RANGE_WIDTH_SETTING = "spark.dialframe.idsPerRange"
_DEFAULT_RANGE_WIDTH = 16_384
_MAX_RANGES = 4096

_WRITE_ID_COLUMN = "write_id"
_WRITE_DIR_PATTERN = re.compile(rf"{_WRITE_ID_COLUMN}=([0-9]{{10}})-[0-9a-ft-]+")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    ``columns`` is a DDL schema whose ``not null`` constraints are enforced on write. ``generated`` maps each
    generated column to the SQL expression that computes it on write.
    """

    name: str
    columns: str
    partition_by: tuple[str, ...] = ()
    generated: Mapping[str, str] = field(default_factory=dict)

    def conform(self, df: DataFrame) -> DataFrame:
        """Project ``df`` onto the table schema. Schema mismatches raise immediately, null violations at execution."""
        schema = parse(self.columns)
        validate_schema(df.schema, schema, self.name)
        not_null_checks = {
            column.name: F.coalesce(
                column.name,
                F.raise_error(f"{self.name}.{column.name} must not be null"),
            )
            for column in schema
            if not column.nullable
        }
        return df.withColumns(not_null_checks).select(
            *(f"`{name}`" for name in schema.names)
        )


def month_partitioned_table(name: str, columns: str, date_column: str) -> Table:
    """Define a table partitioned by the calendar ``month`` of ``date_column``."""
    return Table(
        name,
        f"{columns}, month date",
        ("month",),
        {"month": f"trunc(cast({date_column} AS date), 'month')"},
    )


def id_range_partitioned_table(
    name: str, columns: str, id_column: str, width: int | None = None
) -> Table:
    """Define a table partitioned by ranges of consecutive ids. Range numbers wrap around to cap the partition count.

    If ``width`` is omitted, the warehouse reads it from ``RANGE_WIDTH_SETTING`` on first use and persists that value.
    """
    range_expr = (
        f"cast(pmod({id_column} div {width or '{width}'}, {_MAX_RANGES}) AS int)"
    )
    return Table(
        name, f"{columns}, id_range int", ("id_range",), {"id_range": range_expr}
    )


def _parse_partition_path(folder: str) -> Partition:
    values = (segment.partition("=")[2] for segment in folder.split("/")[1:])
    return tuple(
        None if value == _HIVE_DEFAULT_PARTITION else unquote(value) for value in values
    )


class Snapshot:
    """All tables at one version. ``properties`` holds small metadata values that jobs commit with their data."""

    def __init__(self, root: HadoopPath, version: int, text: str):
        state = json.loads(text)
        self.version = version
        self.published_at = datetime.fromisoformat(
            state.get("published_at", datetime.min.isoformat())
        )
        self.properties: dict = state.get("properties", {})
        self._folders: dict[str, list[str]] = state.get("tables", {})
        self._root = root

    def folders(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> list[str]:
        """Return a table's data directories, optionally limited to the given partitions."""
        folders = self._folders.get(table.name, [])
        return [
            folder
            for folder in folders
            if partitions is None or _parse_partition_path(folder) in partitions
        ]

    def all_folders(self) -> set[str]:
        """Return the data directories of all tables, relative to the warehouse root."""
        return {
            f"{name}/{folder}"
            for name, folders in self._folders.items()
            for folder in folders
        }

    def partitions(self, table: Table) -> set[Partition]:
        """Return the table's non-empty partitions."""
        return {_parse_partition_path(folder) for folder in self.folders(table)}

    def partitions_for(self, table: Table, df: DataFrame) -> set[Partition]:
        """Return the existing partitions that match the partition values of ``df``."""
        if not self.folders(table):
            return set()
        values_df = self.with_generated(table, df).select(
            *(F.col(name).cast("string") for name in table.partition_by)
        )
        return {tuple(row) for row in values_df.distinct().collect()} & self.partitions(
            table
        )

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table or the given partitions. Other partitions are pruned before file listing."""
        return self._scan(table, self.folders(table, partitions))

    def read_around(self, table: Table, df: DataFrame) -> DataFrame:
        """Read all rows of the partitions that match the partition values of ``df``."""
        return self.read(table, self.partitions_for(table, df))

    def with_generated(self, table: Table, df: DataFrame) -> DataFrame:
        """Add the table's generated columns to ``df``."""
        for name, sql in table.generated.items():
            if "{width}" in sql:
                configured_width = int(
                    df.sparkSession.conf.get(
                        RANGE_WIDTH_SETTING, str(_DEFAULT_RANGE_WIDTH)
                    )
                )
                sql = sql.format(
                    width=self.properties.setdefault("ids_per_range", configured_width)
                )
            df = df.withColumn(name, F.expr(sql))
        return df

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        spark = self._root.spark
        schema = parse(table.columns)
        base_path = (self._root / table.name).path
        if not folders:
            return (
                spark.range(1)
                .select(*(F.lit(None).cast(c.dataType).alias(c.name) for c in schema))
                .limit(0)
            )
        reader = spark.read.schema(
            f"{table.columns}, {_WRITE_ID_COLUMN} string"
        ).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        return df.select(*(f"`{name}`" for name in schema.names))


class Transaction(Snapshot):
    """An uncommitted snapshot. It reads its own writes, which are invisible to other readers until commit.

    Different tables may be written from different threads. Writes shuffle by the partition columns unless
    ``gathered`` is set, meaning each table partition's rows are already co-located in one or a few tasks.
    """

    def __init__(self, root: HadoopPath, version: int, text: str):
        super().__init__(root, version, text)
        self.made: dict[str, ScratchDirectory] = {}

    def append(self, table: Table, df: DataFrame, gathered: bool = False) -> DataFrame:
        """Append ``df`` to a table and return the new rows, read back from storage."""
        folders = self._write(table, df, gathered)
        self._folders.setdefault(table.name, []).extend(folders)
        return self._scan(table, folders)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        gathered: bool = False,
    ) -> None:
        """Replace the given partitions, or the whole table, with ``df``."""
        folders = self._write(table, df, gathered)
        self.drop(table, partitions)
        self._folders[table.name].extend(folders)

    def overwrite_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        folders = self._write(table, df)
        self.drop(table, {_parse_partition_path(folder) for folder in folders})
        self._folders[table.name].extend(folders)

    def drop(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> None:
        """Drop the given partitions (all by default), leaving the others unchanged."""
        dropped = set(self.folders(table, partitions))
        self._folders[table.name] = [
            folder for folder in self.folders(table) if folder not in dropped
        ]

    def rewrite(
        self,
        table: Table,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Update or delete rows by applying ``transform`` to the partitions that match ``affected_df``."""
        if partitions := self.partitions_for(table, affected_df):
            self.replace(table, transform(self.read(table, partitions)), partitions)

    def compact(self, table: Table, max_folders: int = 16) -> None:
        """Compact each partition that appends have spread over more than ``max_folders`` directories into one."""
        folder_counts = Counter(map(_parse_partition_path, self.folders(table)))
        if fragmented := {
            partition
            for partition, count in folder_counts.items()
            if count > max_folders
        }:
            self.replace(table, self.read(table, fragmented), fragmented)

    def _write(self, table: Table, df: DataFrame, gathered: bool = False) -> list[str]:
        df = table.conform(self.with_generated(table, df))
        target = ScratchDirectory(
            self._root / table.name, f"{_WRITE_ID_COLUMN}={self.version:010d}"
        )
        self.made[f"{table.name}/{target.name}"] = target
        if not table.partition_by:
            df.write.parquet(target.location.path)
            return [] if self._scan(table, [target.name]).isEmpty() else [target.name]
        if not gathered:
            # Rebalance so that small partitions produce one file and large ones are split across tasks.
            df = df.hint("rebalance", *table.partition_by)
        df.write.partitionBy(*table.partition_by).parquet(target.location.path)
        return [
            f"{target.name}/{partition}"
            for partition in target.location.children(len(table.partition_by))
        ]

    def state(self) -> dict:
        tables = {name: folders for name, folders in self._folders.items() if folders}
        return {"tables": tables, "properties": self.properties}


class UnreferencedDirectory(NamedTuple):
    path: str
    bytes: int
    deleted: bool


class Warehouse:
    """A directory of tables that supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = HadoopPath(spark, root)
        self._snapshots = self.root / "_snapshots"
        self._seen = 0
        # Directories written by this instance's transactions, whether committed or aborted.
        self._made: dict[str, ScratchDirectory] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """Create an empty warehouse under the cluster's shared work directory."""
        return cls(spark, unique_work_dir(spark, purpose))

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. Use a single snapshot for consistent reads across tables."""
        return Snapshot(self.root, *self._latest())

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def read_values(self, table: Table) -> DataFrame:
        """Read a table without its generated partition columns."""
        return self.read(table).drop(*table.generated)

    @contextmanager
    def transaction(self, as_of: datetime | None = None) -> Iterator[Transaction]:
        """Open a transaction that commits on exit. Nothing is committed if the block raises or makes no changes."""
        version, text = self._latest()
        transaction = Transaction(self.root, version + 1, text)
        initial_state = json.dumps(transaction.state(), sort_keys=True)
        try:
            yield transaction
            if json.dumps(transaction.state(), sort_keys=True) != initial_state:
                temp_file = self._snapshots / f"_draft-{uuid.uuid4().hex}"
                temp_file.write_text(
                    json.dumps(
                        transaction.state()
                        | {"published_at": run_time(as_of).isoformat()}
                    )
                )
                if not temp_file.publish_as(self._snapshot_file(transaction.version)):
                    raise ConcurrentWriteError(
                        f"{self.root.path} was changed by another writer"
                    )
        finally:
            self._made |= transaction.made

    def reclaim(
        self, as_of: datetime | None = None, grace: timedelta = timedelta(days=7)
    ) -> list[UnreferencedDirectory]:
        """Report dropped, replaced and uncommitted directories not referenced within the ``grace`` retention period.

        Directories written by this ``Warehouse`` instance are deleted. Those from earlier runs are only reported, for
        the storage owner to remove. In-progress writes and unrelated files are neither reported nor deleted.
        """
        owned_dirs = dict(self._made)
        latest = self.snapshot()
        snapshot, referenced = latest, latest.all_folders()
        while (
            grace
            and snapshot.version > 1
            and snapshot.published_at >= run_time(as_of) - grace
        ):
            snapshot = Snapshot(
                self.root,
                snapshot.version - 1,
                self._snapshot_file(snapshot.version - 1).read_text(),
            )
            referenced |= snapshot.all_folders()
        ancestors = {
            folder.rsplit("/", levels)[0]
            for folder in referenced
            for levels in range(1, folder.count("/"))
        }

        def find_unreferenced(folder: str) -> list[str]:
            if folder not in ancestors:
                return [] if folder in referenced else [folder]
            partitions = (
                name for name in (self.root / folder).children() if "=" in name
            )
            return [
                path
                for name in partitions
                for path in find_unreferenced(f"{folder}/{name}")
            ]

        report = []
        for write_dir in self.root.children(2):
            version_match = _WRITE_DIR_PATTERN.fullmatch(write_dir.partition("/")[2])
            if write_dir in owned_dirs or (
                version_match and int(version_match[1]) <= latest.version
            ):
                for folder in find_unreferenced(write_dir):
                    report.append(
                        UnreferencedDirectory(
                            (self.root / folder).path,
                            (self.root / folder).size(),
                            write_dir in owned_dirs,
                        )
                    )
                    if write_dir in owned_dirs:
                        owned_dirs[write_dir].remove(
                            folder.removeprefix(write_dir).lstrip("/")
                        )
        return report

    def _snapshot_file(self, version: int) -> HadoopPath:
        return self._snapshots / f"{version:010d}.json"

    def _latest(self) -> tuple[int, str]:
        # List the snapshot directory once; later calls only probe for the next version.
        version = self._seen or max(
            (int(name.removesuffix(".json")) for name in self._snapshots.children()),
            default=0,
        )
        while self._snapshot_file(version + 1).exists():
            version += 1
        self._seen = version
        return version, self._snapshot_file(version).read_text() if version else "{}"
