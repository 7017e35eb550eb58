"""Pack tokenised documents into fixed-capacity training sequences.

Spark aggregates the corpus into a length histogram, and ``cutting_stock`` computes packing patterns from it. Spark then
ranks the pieces in each size class and assigns them to the patterns' slots in order. A document is split only if it is
longer than a sequence, or if whole documents can't fill the sequences.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialframe.llm.cutting_stock import CuttingPlan, plan_cuts
from dialframe.llm.tokens import ID_TYPE
from dialframe.llm.words import offsets
from dialframe.operators.ordering import with_row_number
from dialframe.operators.staging import ScratchTables, create_literal_df


def _split_into_pieces(
    tokenised: DataFrame, max_length: int, payload: Mapping[str, Column]
) -> DataFrame:
    bytes_per_token = ID_TYPE.itemsize
    n_tokens = (F.octet_length("ids") / bytes_per_token).cast("int")

    def build_piece(start: Column) -> Column:
        ids = F.substr(
            "ids", start * bytes_per_token + 1, F.lit(max_length * bytes_per_token)
        )
        return F.struct(start.cast("long").alias("start"), ids.alias("ids"))

    pieces = F.when(
        n_tokens > 0,
        F.transform(F.sequence(F.lit(0), n_tokens - 1, F.lit(max_length)), build_piece),
    )
    return tokenised.select(
        "doc_id", n_tokens.cast("long").alias("doc_tokens"), F.inline(pieces)
    ).select(
        "doc_id",
        "start",
        n_tokens.cast("long").alias("length"),
        *(value.alias(name) for name, value in payload.items()),
        "doc_tokens",
        F.xxhash64("doc_id", "start", "ids").alias("draw"),
        F.monotonically_increasing_id().alias("piece"),
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    return histogram


def _split_histogram(histogram: np.ndarray, max_length: int) -> np.ndarray:
    """Return the length histogram after splitting every piece into pieces of ``max_length`` and a remainder."""
    n_full_pieces, remainder = np.divmod(np.arange(len(histogram)), max_length)
    split_counts = np.zeros_like(histogram)
    np.add.at(split_counts, remainder, histogram)
    split_counts[0], split_counts[max_length] = 0, n_full_pieces @ histogram
    return split_counts


def _choose_plan(
    histogram: np.ndarray, capacity: int, max_padding: float, max_classes: int
) -> tuple[int, CuttingPlan]:
    """Return the largest piece length that divides ``capacity`` and satisfies ``max_padding``, along with its plan."""
    total_tokens = int(histogram @ np.arange(len(histogram)))
    for max_length in (size for size in range(capacity, 0, -1) if capacity % size == 0):
        plan = plan_cuts(_split_histogram(histogram, max_length), capacity, max_classes)
        if (plan.sequences - 1) * capacity * (1 - max_padding) <= total_tokens:
            break
    return max_length, plan


def _build_size_class_lookup(
    spark: SparkSession, plan: CuttingPlan, capacity: int
) -> DataFrame:
    size_classes = np.searchsorted(plan.sizes, np.arange(capacity + 1)).tolist()
    return create_literal_df(
        spark, enumerate(size_classes), "length long, size_class int"
    )


def _places(spark: SparkSession, plan: CuttingPlan) -> DataFrame:
    """Map ranges of piece ranks to ranges of sequences, with one row for each size class in each pattern."""
    slots = plan.patterns * plan.repeats[:, None]
    last_ranks = np.cumsum(slots, axis=0)
    first_sequences = offsets(plan.repeats)
    pattern, size_class = np.nonzero(slots)
    last_rank = last_ranks[pattern, size_class]
    columns = [
        size_class,
        last_rank - slots[pattern, size_class] + 1,
        last_rank,
        first_sequences[pattern],
        plan.repeats[pattern],
    ]
    schema = "run_class int, first_rank long, last_rank long, first_sequence long, repeats long"
    return create_literal_df(spark, np.column_stack(columns).tolist(), schema)


def pack(
    tokenised: DataFrame,
    capacity: int = 4096,
    payload: Mapping[str, Column] | None = None,
    max_padding: float = 0.02,
    max_classes: int = 320,
) -> DataFrame:
    """Assign every token in the ``(doc_id, ids)`` rows from ``tokens.tokenize`` to exactly one sequence.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` (consecutive from 0) and ``offset`` in the sequence (contiguous from 0). To replace ``ids`` with
    derived columns, such as a checksum, pass expressions over ``ids`` as ``payload``.

    Documents are split into shorter pieces until the padding fraction, excluding the last sequence, is within
    ``max_padding``. Duplicate rows are each packed, null document ids are preserved, and rows without tokens produce no
    pieces. Pieces in a size class are ranked by content hash, so the result is deterministic. The two broadcast tables
    are bounded in size by ``capacity`` and ``max_classes``.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    spark = tokenised.sparkSession
    payload = {"ids": F.col("ids")} if payload is None else payload
    with ScratchTables() as scratch:
        pieces = scratch.stage(_split_into_pieces(tokenised, capacity, payload))
        max_length, plan = _choose_plan(
            _length_histogram(pieces, capacity), capacity, max_padding, max_classes
        )
        if max_length < capacity:
            pieces = scratch.replace(
                pieces, _split_into_pieces(tokenised, max_length, payload)
            )
        classified = pieces.join(
            F.broadcast(_build_size_class_lookup(spark, plan, capacity)), "length"
        )
        ranked = with_row_number(classified, ["size_class"], ["draw", "piece"])

    rank = F.col("position")
    join_condition = (F.col("size_class") == F.col("run_class")) & rank.between(
        F.col("first_rank"), F.col("last_rank")
    )
    assigned = ranked.join(
        F.broadcast(_places(spark, plan)), join_condition
    ).withColumn(
        "sequence_id",
        F.col("first_sequence") + (rank - F.col("first_rank")) % F.col("repeats"),
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("size_class"), rank
    )
    offset = F.sum("length").over(sequence_window) - F.col("length")
    return assigned.select(
        "doc_id",
        "start",
        "length",
        *payload,
        "doc_tokens",
        "sequence_id",
        offset.alias("offset"),
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``sequence_id``, ``n_tokens``, ``boundaries`` and ``ids``.

    ``boundaries`` holds the piece offsets, for building attention masks. ``ids`` is padded to ``capacity`` unless the
    token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array([pad_id], ID_TYPE).tobytes().hex()), pad_length)
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("boundaries"),
        F.concat(ids, padding).alias("ids"),
    )
