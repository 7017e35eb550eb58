"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialframe.operators.staging import stage_and_measure


def _get_broadcast_threshold(df: DataFrame) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative where broadcasts are switched off."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast_threshold(*tables: DataFrame) -> bool:
    """Check whether stored tables together fit the broadcast threshold. Uses plan statistics and runs no Spark job."""
    size_bytes = sum(
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        for table in tables
    )
    return size_bytes <= _get_broadcast_threshold(tables[0])


def broadcast_if_sources_small(lookup: DataFrame, *sources: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if the ``sources`` that bound its size are small; otherwise it is shuffled.

    Spark estimates a join's size as the product of its inputs, so without the hint it would shuffle a fact table
    to join it to a lookup built by joining small tables.
    """
    return F.broadcast(lookup) if fits_broadcast_threshold(*sources) else lookup


def _estimate_size_bytes() -> Column:
    return F.zeroifnull(F.sum(F.octet_length(F.struct("*").cast("string"))))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Stage ``df`` and add a broadcast hint if its measured size fits the threshold; otherwise it is shuffled."""
    staged, [size_bytes] = stage_and_measure(df, _estimate_size_bytes())
    return F.broadcast(staged) if size_bytes <= _get_broadcast_threshold(df) else staged


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key. The join is null-safe, matching ``groupBy`` semantics.

    This replaces a window partitioned by the key, which would send a hot key to one task. A plain equi-join is also
    skewed because it reuses the aggregate's partitioning. Adaptive query execution only splits a hot key when both
    sides come directly from a shuffle, which the null-safe comparison ensures.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(agg_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _distinct_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    return source.select(*keys).dropna().distinct()


def prune_by_batch_keys(
    batch: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the rows whose key occurs in ``batch``.

    The batch's range of the first key is pushed down to the scan. Small key sets are broadcast to avoid a shuffle.
    """
    metrics = [_estimate_size_bytes(), *_key_bounds(keys[0])]
    batch_keys, [size_bytes, min_key, max_key] = stage_and_measure(
        _distinct_keys(batch, keys), *metrics
    )
    if size_bytes <= _get_broadcast_threshold(batch):
        batch_keys = F.broadcast(batch_keys)
    return table.filter(F.col(keys[0]).between(min_key, max_key)).join(
        batch_keys, list(keys), "left_semi"
    )


def prune_by_id_ranges(
    batch: DataFrame, table: DataFrame, key: str, max_ranges: int = 16
) -> DataFrame:
    """Apply ``prune_by_batch_keys`` on a numeric id, also skipping the largest gaps between batch ids in the scan.

    A very old or unknown id then adds one narrow range instead of forcing a scan of the full history.
    """
    bucket = F.pmod(F.shiftright(key, 14), F.lit(4096))
    ranges = []
    for min_id, max_id in sorted(
        row[1:]
        for row in batch.dropna(subset=key)
        .groupBy(bucket)
        .agg(*_key_bounds(key))
        .collect()
    ):
        if ranges and min_id <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], max_id)
        else:
            ranges.append([min_id, max_id])
    if not ranges:
        return table.limit(0)
    gaps = sorted(
        ((prev[1], curr[0]) for prev, curr in pairwise(ranges)),
        key=lambda gap: gap[0] - gap[1],
    )
    for gap_start, gap_end in gaps[: max_ranges - 1]:
        table = table.filter((F.col(key) <= gap_start) | (F.col(key) >= gap_end))
    return prune_by_batch_keys(batch, table, [key])


def _key_bounds(key: str) -> list[Column]:
    return [F.min(key), F.max(key)]


def add_key_range_filter(batch: DataFrame, key: str) -> DataFrame:
    """Add an explicit min/max filter on ``key`` to the batch. Only rows with a null key are dropped.

    Spark pushes the predicate through joins down to the Parquet scans, which skip old data if ids increase over time.
    """
    min_key, max_key = batch.agg(*_key_bounds(key)).first()
    return batch.filter(F.col(key).between(min_key, max_key))


def keep_matching(df: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``source`` (semi join). Null keys never match."""
    return join_aggregate(df, _distinct_keys(source, keys), keys, "left_semi")


def delete_matching(df: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``source`` (anti join). Rows with a null key are kept."""
    return join_aggregate(df, _distinct_keys(source, keys), keys, "left_anti")


def flag_matching(
    df: DataFrame, source: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a non-null boolean ``flag_column`` indicating whether the row's key occurs in ``source``."""
    source_keys = _distinct_keys(source, keys).withColumn(flag_column, F.lit(True))
    return join_aggregate(df, source_keys, keys, "left").withColumn(
        flag_column, F.isnotnull(flag_column)
    )


def update_matching(
    df: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Return all rows, updating those whose key occurs in ``source``. Duplicate source keys do not add rows."""
    updates = {
        name: F.when(F.col("_matched"), value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return (
        flag_matching(df, source, keys, "_matched")
        .withColumns(updates)
        .drop("_matched")
    )
