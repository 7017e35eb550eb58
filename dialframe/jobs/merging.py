"""Merge a batch into a partitioned table, reading and writing only the affected partitions."""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialframe.operators.joins import (
    delete_matching,
    fits_broadcast_threshold,
    join_aggregate,
    prune_by_batch_keys,
)
from dialframe.operators.staging import stage
from dialframe.session import get_shuffle_partitions
from dialframe.sources.warehouse import Partition, Snapshot, Table, Transaction

TASK_ROWS_SETTING = "spark.dialframe.mergeTaskRows"
_DEFAULT_TASK_ROWS = 2_500_000


def read_matching_rows(
    snapshot: Snapshot, table: Table, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the rows of ``table`` whose key appears in ``batch``."""
    partitions = snapshot.partitions_for(table, batch)
    existing = snapshot.read(table, partitions).drop(*table.generated)
    return prune_by_batch_keys(batch, existing, keys) if partitions else existing


def read_candidate_rows(
    snapshot: Snapshot,
    table: Table,
    batch: DataFrame,
    key: str,
    partitions: Collection[Partition] | None = None,
) -> DataFrame:
    """Read rows like ``read_matching_rows``, but without a shuffle.

    If the batch is too large to broadcast, the result also includes the unmatched rows in its partitions. Pass the
    batch's ``partitions`` to avoid an extra scan of it.
    """
    existing = (
        snapshot.read_around(table, batch)
        if partitions is None
        else snapshot.read(table, partitions)
    )
    existing = existing.drop(*table.generated)
    return (
        existing.join(F.broadcast(batch.select(key).distinct()), key, "left_semi")
        if fits_broadcast_threshold(batch)
        else existing
    )


def range_partitions(id_ranges: Iterable[int]) -> set[Partition]:
    """Convert id range numbers to the partitions of an ``id_range_partitioned_table``."""
    return {(str(id_range),) for id_range in id_ranges}


def summarize_batch(
    snapshot: Snapshot,
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    *metrics: Column,
) -> tuple[DataFrame, Counter[int]]:
    """Compute batch statistics in one pass for an ``id_range_partitioned_table`` whose id column is in ``keys``.

    Returns a staged summary and the row count per id range. The summary has one row per ``id_range``, plus one with
    a null range for each distinct row that has a null key. Each includes its row count (``copies``) and ``metrics``.
    """
    has_keys = reduce(operator.and_, map(F.isnotnull, keys))
    group_cols = [F.when(has_keys, F.col("id_range")).alias("id_range")]
    group_cols += [F.when(~has_keys, F.col(name)).alias(name) for name in batch.columns]
    summary = stage(
        snapshot.with_generated(table, batch)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("copies"), *metrics)
    )
    return summary, Counter(
        dict(summary.select("id_range", "copies").dropna().collect())
    )


def aggregate_max_per_key(
    snapshot: Snapshot,
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    lookup: DataFrame | None = None,
    sizes: Mapping[int, int] | None = None,
) -> DataFrame:
    """Return one row per key with the maximum of each other column, clustered for an ``id_range_partitioned_table``.

    The first key is the table's id column; rows with a null id are dropped. The other keys use null-safe equality.
    If ``lookup`` is given, each row also gets ``matches``, an array of the lookup rows for its id, minus the id column.

    The aggregation, lookup and write share a single shuffle by id range. A skewed range that is too large for one
    task is pre-aggregated and then salted, with its lookup rows replicated to every salt bucket. Detecting skew
    requires counting the rows, unless ``sizes`` gives an upper bound on each range's row count.
    """
    spark, id_column = df.sparkSession, keys[0]
    value_cols = [name for name in df.columns if name not in keys]
    max_exprs = [F.max(name).alias(name) for name in value_cols]
    df = snapshot.with_generated(table, df.filter(F.isnotnull(id_column)))

    max_task_rows = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    if sizes is None:
        sizes = dict(df.groupBy("id_range").count().collect())
    num_salts = F.lit(1)
    if skewed_ranges := {
        id_range: -(-size // max_task_rows)
        for id_range, size in sizes.items()
        if size > max_task_rows
    }:
        salt_counts = F.map_from_arrays(
            F.lit(list(skewed_ranges)), F.lit(list(skewed_ranges.values()))
        )
        num_salts = F.coalesce(F.try_element_at(salt_counts, "id_range"), num_salts)
        df = df.filter(num_salts == 1).unionByName(
            df.filter(num_salts > 1).groupBy("id_range", *keys).agg(*max_exprs)
        )
    total_buckets = sum(skewed_ranges.get(id_range, 1) for id_range in sizes)
    num_tasks = max(
        min(get_shuffle_partitions(spark), total_buckets),
        sum(sizes.values()) // max_task_rows + 1,
    )

    shuffle_keys, df = ["id_range", "_lane"], df.withColumn(
        "_lane", F.pmod(F.hash(*keys), num_salts)
    )
    if lookup is None:
        return (
            df.repartition(num_tasks, *shuffle_keys)
            .groupBy(*shuffle_keys, *keys)
            .agg(*max_exprs)
            .drop(*shuffle_keys)
        )

    lookup_rows = lookup.select(
        id_column, F.struct(*lookup.drop(id_column).columns).alias("_match")
    )
    lookup_rows = snapshot.with_generated(table, lookup_rows).withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    combined = df.unionByName(lookup_rows, allowMissingColumns=True).repartition(
        num_tasks, *shuffle_keys
    )
    matches = F.collect_list("_match").over(
        Window.partitionBy(*shuffle_keys, id_column)
    )
    # A single sort on all keys satisfies the ordering of both the window and the aggregation.
    matched = (
        combined.sortWithinPartitions(*shuffle_keys, *keys)
        .withColumn("matches", matches)
        .filter(F.isnull("_match"))
    )
    return (
        matched.groupBy(*shuffle_keys, *keys)
        .agg(*max_exprs, F.first("matches").alias("matches"))
        .drop(*shuffle_keys)
    )


def filter_new_rows(
    snapshot: Snapshot, table: Table, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key doesn't exist in the table, using null-safe equality."""
    return join_aggregate(
        batch, snapshot.read_around(table, batch).select(*keys), keys, "left_anti"
    )


def upsert(
    transaction: Transaction, table: Table, df: DataFrame, keys: Sequence[str]
) -> None:
    """Insert the rows of ``df``, replacing all existing rows with the same key."""
    if transaction.folders(table):
        df = stage(df)
    partitions = transaction.partitions_for(table, df)
    if partitions:
        unchanged = delete_matching(
            transaction.read(table, partitions).drop(*table.generated), df, keys
        )
        df = unchanged.unionByName(df.select(*unchanged.columns))
    transaction.replace(table, df, partitions)


def add_counts(
    transaction: Transaction, table: Table, changes: DataFrame, keys: Sequence[str]
) -> None:
    """Add the deltas in ``changes`` to a table whose non-key columns are counts."""
    sum_exprs = [
        F.sum(name).alias(name) for name in changes.columns if name not in keys
    ]
    changes = stage(changes.groupBy(*keys).agg(*sum_exprs))
    partitions = transaction.partitions_for(table, changes)
    combined = changes.unionByName(
        transaction.read(table, partitions).drop(*table.generated)
    )
    transaction.replace(table, combined.groupBy(*keys).agg(*sum_exprs), partitions)
