"""Row numbers, running sums and lag for skewed groups.

A window function processes each group in one task. These helpers range-partition by group and sort order instead, so
a large group spans many partitions (``_slice``). Each partition is processed independently, and only one subtotal
per group and partition is combined.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialframe.operators.joins import broadcast_if_small, join_aggregate
from dialframe.operators.staging import stage

LARGE_GROUP_SETTING = "spark.dialframe.largeGroupRows"
_DEFAULT_LARGE_GROUP_ROWS = 10_000

SortOrder = Sequence[Column | str]


def _stage_with_partition_index(df: DataFrame) -> DataFrame:
    """Stage ``df`` with its partition id (``_slice``) and an ``_index`` that is consecutive within each partition."""
    return stage(
        df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_index": F.monotonically_increasing_id(),
            }
        )
    )


def _range_partition_and_stage(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    return _stage_with_partition_index(
        df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
            *group_by, *order_by
        )
    )


def assign_ids(df: DataFrame, id_column: str, after: int) -> tuple[DataFrame, int]:
    """Assign consecutive ids from ``after + 1`` without a shuffle. Return the DataFrame and the last id used.

    The rows are staged so that ids remain stable when the result is read more than once.
    """
    staged = _stage_with_partition_index(df)
    offsets, last_id = {}, after
    for partition_id, first_index, row_count in sorted(
        staged.groupBy("_slice").agg(F.min("_index"), F.count("*")).collect()
    ):
        offsets[partition_id] = last_id + 1 - first_index
        last_id += row_count
    offsets_json = json.dumps(
        [
            offsets.get(partition_id)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    offset = F.from_json(F.lit(offsets_json), "array<bigint>")[F.col("_slice")]
    return (
        staged.withColumn(id_column, F.col("_index") + offset).drop("_slice", "_index"),
        last_id,
    )


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    Rows that tie on ``order_by`` share a partition, so the last sort column should be unique.
    """
    partitioned = _range_partition_and_stage(df, group_by, order_by)
    group_window = Window.partitionBy(*group_by)
    partition_stats = partitioned.groupBy(*group_by, "_slice").agg(
        F.count("*").alias("_rows"), F.max("_index").alias("_last")
    )
    offsets = partition_stats.select(
        *group_by,
        "_slice",
        (F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_last")).alias(
            "_shift"
        ),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    with_offsets = join_aggregate(partitioned, offsets, [*group_by, "_slice"])
    return with_offsets.withColumn("position", F.col("_index") + F.col("_shift")).drop(
        "_slice", "_index", "_shift"
    )


def with_running_sums(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, **values: Column
) -> DataFrame:
    """Add a column per keyword with the group's running sum of that non-null expression, including the current row."""
    keys = [*group_by, "_slice"]
    partitioned = _range_partition_and_stage(df.withColumns(values), group_by, order_by)
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = partitioned.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in values)
    )
    offsets = subtotals.select(
        *keys,
        *(F.sum(name).over(preceding_window).alias(f"_{name}") for name in values),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("_index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(name).over(running_window) + F.zeroifnull(f"_{name}")
        for name in values
    }
    return (
        join_aggregate(partitioned, offsets, keys)
        .withColumns(running_sums)
        .select(*df.columns, *values)
    )


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the non-null keys whose row count exceeds the large-group threshold, or None if there are none."""
    threshold = int(
        df.sparkSession.conf.get(LARGE_GROUP_SETTING, str(_DEFAULT_LARGE_GROUP_ROWS))
    )
    key_counts = df.select(*keys).dropna().groupBy(*keys).count()
    skewed_keys = stage(key_counts.filter(F.col("count") > threshold).select(*keys))
    return None if skewed_keys.isEmpty() else broadcast_if_small(skewed_keys)


def with_lag(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    column: str,
    skewed_keys: DataFrame | None,
) -> DataFrame:
    """Add the lag of ``column`` per group as ``previous``. Uses a self-join for ``skewed_keys``, else a window."""
    previous = F.lag(column).over(Window.partitionBy(*group_by).orderBy(*order_by))
    if skewed_keys is None:
        return df.withColumn("previous", previous)
    numbered = with_row_number(
        df.join(skewed_keys, skewed_keys.columns, "left_semi"), group_by, order_by
    )
    lagged = numbered.select(
        *group_by,
        (F.col("position") + 1).alias("position"),
        F.col(column).alias("previous"),
    )
    joined = join_aggregate(numbered, lagged, [*group_by, "position"], "left").drop(
        "position", "group_size"
    )
    return (
        df.join(skewed_keys, skewed_keys.columns, "left_anti")
        .withColumn("previous", previous)
        .unionByName(joined)
    )
