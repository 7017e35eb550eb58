"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from dialframe.session import configure_session
from dialframe.sources.files import HadoopPath, unique_work_dir
from dialframe.sources.schemas import parse

SLICE_BYTES = 2 << 20
_MAX_BLOOM_FILTER_WORDS = 1 << 20


def _source_files(directory: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute the library as a zip on shared storage, so executors can import it without having it installed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _source_files(resources.files("dialframe"), "dialframe"):
            archive.writestr(name, source)
    target = HadoopPath(
        spark, f"{unique_work_dir(configure_session(spark), 'dialframe')}.zip"
    )
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_key() -> Column:
    """Return a 128-bit digest of ``doc_id`` and ``text``, a join key that spreads duplicate texts across partitions."""
    return F.unhex(
        F.md5(
            F.concat_ws(
                ":",
                F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
                text_or_empty(),
            )
        )
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small single-file input, which Spark would otherwise process in one task."""
    if len(df.inputFiles()) != 1:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Pre-filter wide rows before a shuffle join with a small ``keys_df``. Matching rows are never dropped.

    The keys are hashed into a bit set of at most 8 MB. Beyond a few million keys, the false positive rate increases.
    """
    num_words = min(keys_df.count() // 4 + 1, _MAX_BLOOM_FILTER_WORDS)
    bit_index = F.pmod(F.xxhash64(key), F.lit(64 * num_words))
    word_index = F.shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    masks = keys_df.select(
        word_index.alias("word"),
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset).alias("bits"),
    )
    zero_words = df.sparkSession.range(num_words).selectExpr("id", "0L")
    words = masks.union(zero_words).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bit_set = words.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
    return df.where(F.getbit(bit_set[word_index.cast("int")], bit_offset) == 1)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(parse(ddl))


def slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices of about ``SLICE_BYTES`` of text each. Individual texts are never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    bounds = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return (
        slice(start, stop)
        for start, stop in zip(bounds, bounds[1:], strict=False)
        if stop > start
    )


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Mapping],
    ddl: str,
    text: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in ``ddl`` with an Arrow UDF. ``compute`` maps the input arrays to columns keyed by name."""
    ship_library(df.sparkSession)
    schema = arrow_schema(ddl)

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute(*(array[row_slice] for array in arrays)), schema)
            for row_slice in slice_by_bytes(arrays[0])
        ]
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    # Mark the UDF non-deterministic so that a filter on the result doesn't make Spark evaluate it twice.
    udf = F.arrow_udf(compute_batch, parse(ddl)).asNondeterministic()
    result_col = f"result_{uuid.uuid4().hex}"
    computed = df.withColumn(result_col, udf(text, *extra_cols))
    return computed.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping]],
    ddl: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields each batch as a mapping of column names to values."""
    ship_library(df.sparkSession)
    schema = arrow_schema(ddl)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, schema) for columns in transform(batches)
        ),
        ddl,
    )


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    ddl: str,
    batch_rows: int = 4096,
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples via Arrow, e.g. to process groups of sorted rows."""
    column_names = parse(ddl).names

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                yield from zip(
                    *(column.to_pylist() for column in batch.slice(start, 256).columns),
                    strict=True,
                )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping]:
        buffer, size = [], 0
        for row in transform(iter_rows(batches)):
            buffer.append(row)
            size += sum(len(value) for value in row if isinstance(value, str | bytes))
            if len(buffer) == batch_rows or size >= SLICE_BYTES:
                yield dict(zip(column_names, zip(*buffer, strict=True), strict=True))
                buffer, size = [], 0
        if buffer:
            yield dict(zip(column_names, zip(*buffer, strict=True), strict=True))

    return map_batches(df, process_partition, ddl)
