"""Helpers for materializing intermediate results and running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from dialframe.session import default_setting
from dialframe.sources.files import (
    HadoopPath,
    ScratchDirectory,
    resolve_checkpoint_dir,
    unique_work_dir,
)
from dialframe.sources.schemas import parse

_MAX_CONCURRENT_JOBS = 8


def stage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the cluster's shared directory.

    Subsequent reads see the same rows in the same partitions, even after executor loss.
    """
    resolve_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so that Spark has accurate size statistics.

    Iterative algorithms need this: a checkpoint retains its plan's size estimate and every self-join squares it, so
    after about twenty iterations arithmetic on the huge estimates stalls query planning.
    """
    return _write_and_read(df, unique_work_dir(df.sparkSession, "stage"))


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write to Parquet and read back. Shuffle files are not needed after the write, so they are removed immediately."""
    with default_setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchTables:
    """Temporary tables deleted on release or when the ``with`` block exits. Final results must not depend on them."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ScratchDirectory] = {}

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def stage(self, df: DataFrame) -> DataFrame:
        scratch_dir = ScratchDirectory(
            HadoopPath(df.sparkSession, resolve_checkpoint_dir(df.sparkSession)),
            "scratch",
        )
        table = _write_and_read(df, scratch_dir.location.path)
        self._folders[table] = scratch_dir
        return table

    def release(self, *tables: DataFrame) -> None:
        for table in tables:
            self._folders.pop(table).remove()

    def replace(self, table: DataFrame, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as the next iteration's state, then release the previous ``table``."""
        staged = self.stage(df)
        self.release(table)
        return staged


def stage_and_measure(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass. Metrics must be numbers or strings."""
    # An ``Observation`` object would make the session unserializable in Spark 4.1, which breaks MLlib models.
    observed = df.observe("staged", *metrics)
    staged = stage(observed)
    metric_values = observed._jdf.queryExecution().observedMetrics().apply("staged")
    return staged, [metric_values.get(index) for index in range(len(metrics))]


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame of arguments or settings. Using Arrow provides size statistics and avoids Python workers."""
    schema = parse(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
