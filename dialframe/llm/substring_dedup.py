"""Exact substring deduplication using Burrows-Wheeler transforms (BWT) and longest common prefixes.

A BWT of the whole corpus would not fit in one task, so the corpus is sharded in a way that preserves all matches. Every
window of ``min_length`` bytes has an *anchor*, a content-defined substring (a minimizer), so equal windows have equal
anchors. Consecutive windows that share an anchor form a *piece*, and each window belongs to exactly one piece. Pieces
are partitioned into shards by anchor; a piece whose anchor is unique cannot match and is skipped.

All shards then build their ``collection_bwt`` in parallel. Each pass is a Spark job that reads the previous pass's
files from shared storage, inserts one symbol per string and writes new files. Losing an executor only requires
recomputing part of one pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialframe.llm.collection_bwt import CollectionBWT
from dialframe.llm.tasks import (
    with_computed_columns,
    map_batches,
    map_rows,
    row_key,
    text_or_empty,
)
from dialframe.llm.words import mix64
from dialframe.operators.joins import join_aggregate
from dialframe.operators.staging import ScratchTables, stage_as_table, union_all
from dialframe.session import get_shuffle_partitions

_FAN_OUT = 8
_DIGEST_BYTES = 16
_PIECES_SCHEMA = (
    "pieces array<struct<"
    "digest binary, anchor long, lead int, length int, copies int, places array<struct<first int, last int>>>>"
)
_SHARD_SCHEMA = ", ".join(
    f"{name} binary" for name in ["digests", *CollectionBWT.columns()]
)


@dataclass(frozen=True)
class ShardingConfig:
    """Performance settings for sharding. They do not affect the result."""

    symbol_bytes: int = 64
    shard_bytes: int = 4 << 20
    anchor_pieces: int = 2000


def _anchor_bytes(min_length: int) -> int:
    return max(min_length // 4, 1)


def _find_anchors(content: bytes, min_length: int) -> np.ndarray:
    """Return each window's anchor offset: the leftmost candidate whose leading bytes have the smallest hash."""
    anchor_bytes = _anchor_bytes(min_length)
    num_positions = len(content) - anchor_bytes + 1
    num_candidates = min_length - anchor_bytes + 1
    prefixes = np.ndarray(
        num_positions, "<u8", content + bytes(7), strides=(1,)
    ) << np.uint64(8 * max(8 - anchor_bytes, 0))
    keys = mix64(prefixes) << np.uint64(32) | np.arange(num_positions, dtype=np.uint64)
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return keys.astype(np.uint32)


def _extract_pieces(texts: pa.Array, min_length: int) -> dict:
    """Return each text's distinct pieces: digest, anchor hash, anchor offset (``lead``), length, count and positions."""
    anchor_bytes = _anchor_bytes(min_length)

    def split_text(content: bytes) -> list[tuple]:
        if len(content) < min_length:
            return []
        anchors = _find_anchors(content, min_length)
        starts_by_piece = defaultdict(list)
        run_starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
        for start, stop, anchor in zip(
            run_starts,
            [*run_starts[1:], len(anchors)],
            anchors[run_starts].tolist(),
            strict=True,
        ):
            starts_by_piece[
                content[start : stop - 1 + min_length], anchor - start
            ].append(start)
        return [
            build_record(piece, anchor_offset, starts)
            for (piece, anchor_offset), starts in starts_by_piece.items()
        ]

    def build_record(piece: bytes, anchor_offset: int, starts: list[int]) -> tuple:
        anchor_hash = xxhash.xxh3_64_intdigest(
            piece[anchor_offset : anchor_offset + anchor_bytes]
        ) - (1 << 63)
        # Copies whose first windows overlap or are adjacent are removed as one span, so periodic text needs few ranges.
        positions = [
            (start, stop - min_length)
            for start, stop in _merge_spans((pos, pos + min_length) for pos in starts)
        ]
        return (
            xxhash.xxh3_128_digest(piece),
            anchor_hash,
            anchor_offset,
            len(piece),
            len(starts),
            positions,
        )

    return {"pieces": list(map(split_text, texts.cast(pa.binary()).to_pylist()))}


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged = []
    for start, stop in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


def _flag_skewed_anchors(strings: DataFrame, sharding: ShardingConfig) -> DataFrame:
    """Drop strings whose anchor occurs once, and set ``crowded`` where an anchor exceeds ``anchor_pieces`` strings."""
    anchor_stats = strings.groupBy("anchor").agg(
        F.sum("copies").alias("occurrences"),
        (F.count("*") > sharding.anchor_pieces).alias("crowded"),
    )
    return join_aggregate(
        strings, anchor_stats.filter("occurrences > 1").drop("occurrences"), ["anchor"]
    )


def _candidates(
    texts: DataFrame,
    pieces: DataFrame,
    sharding: ShardingConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the distinct pieces whose anchor repeats, with their ``copies`` count and the ``content`` of one copy."""
    distinct_pieces = pieces.groupBy("digest", "anchor", "lead", "length").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("key", F.col("places.first")[0].alias("start"))).alias("home"),
    )
    distinct_pieces = scratch.stage(distinct_pieces)
    piece_struct = F.struct(
        "digest", "anchor", "lead", "length", "copies", "crowded", "home.start"
    )
    pieces_by_doc = (
        _flag_skewed_anchors(distinct_pieces, sharding)
        .groupBy("home.key")
        .agg(F.collect_list(piece_struct).alias("wanted"))
    )
    pieces_by_doc = scratch.replace(distinct_pieces, pieces_by_doc)
    content = F.substr("text", F.col("start") + 1, "length").alias("content")
    pieces_with_text = (
        texts.distinct()
        .join(pieces_by_doc, "key")
        .select(F.col("text").cast("binary"), F.inline("wanted"))
    )
    return scratch.replace(
        pieces_by_doc,
        pieces_with_text.select(
            "digest", "anchor", "lead", "copies", "crowded", content
        ),
    )


def _subdivide(strings: DataFrame, min_length: int, bucket_size: int) -> DataFrame:
    """Bucket each string's windows by ``lead // bucket_size``, using each bucket's common substring as its anchor."""
    anchor_offset = F.col("lead")
    num_windows = F.octet_length("content") - min_length + 1

    def build_part(bucket: Column) -> Column:
        min_offset = bucket * bucket_size
        max_offset = bucket * bucket_size + bucket_size - 1
        first = F.greatest(anchor_offset - max_offset, F.lit(0))
        last = F.least(anchor_offset - min_offset, num_windows - 1)
        common_substring = F.substr(
            "content",
            anchor_offset - min_offset + 1,
            F.lit(min_length - bucket_size + 1),
        )
        return F.struct(
            F.xxhash64("anchor", bucket, common_substring).alias("anchor"),
            (anchor_offset - first).alias("lead"),
            (F.col("shift") + first).alias("shift"),
            F.substr("content", first + 1, last - first + min_length).alias("content"),
        )

    buckets = F.sequence(
        *(
            F.floor(bound / bucket_size).cast("int")
            for bound in (anchor_offset - num_windows + 1, anchor_offset)
        )
    )
    parts = strings.select(
        "piece", "copies", F.inline(F.transform(buckets, build_part))
    )
    return parts.withColumn("digest", F.unhex(F.md5("content")))


def _split_skewed_anchors(
    skewed: DataFrame, min_length: int, sharding: ShardingConfig, scratch: ScratchTables
) -> DataFrame:
    """Split pieces with skewed anchors into parts with longer anchors, until no anchor has too many distinct parts.

    In the worst case this terminates when each part is a single window that is its own anchor. Returns each part with
    its source ``piece`` and its offset within that piece (``shift``).
    """
    skewed = skewed.withColumns({"piece": F.col("digest"), "shift": F.lit(0)})
    bucket_size = min_length - _anchor_bytes(min_length) + 1
    balanced_parts = []
    while not balanced_parts or not skewed.isEmpty():
        bucket_size = -(-bucket_size // _FAN_OUT)
        parts = scratch.stage(_subdivide(skewed, min_length, bucket_size))
        distinct_parts = parts.groupBy("anchor", "digest").agg(
            F.sum("copies").alias("copies")
        )
        anchors = (
            _flag_skewed_anchors(distinct_parts, sharding)
            .select("anchor", "crowded")
            .distinct()
        )
        parts = scratch.replace(parts, join_aggregate(parts, anchors, ["anchor"]))
        balanced_parts.append(parts.filter("not crowded"))
        skewed = parts.filter("crowded")
    return union_all(balanced_parts)


def _init_shards(
    rows: Iterator[tuple], width: int, shard_bytes: int
) -> Iterator[tuple]:
    """Pack whole anchor groups into shards. Each string is added at most twice, which is enough to detect duplicates."""

    def build_shard(strings: list[tuple]) -> tuple:
        digests, anchor_offsets, contents = zip(*strings, strict=True)
        return (
            b"".join(digests),
            *CollectionBWT.of(contents, anchor_offsets, width).to_row(),
        )

    strings, size = [], 0
    for _, anchor_group in groupby(rows, itemgetter(0)):
        for _, digest, anchor_offset, copies, content in anchor_group:
            strings += [(digest, anchor_offset, content)] * min(copies, 2)
            size += len(content) * min(copies, 2)
        if size >= shard_bytes:
            yield build_shard(strings)
            strings, size = [], 0
    if strings:
        yield build_shard(strings)


def _insert_column(shards: Iterator[tuple], width: int) -> Iterator[tuple]:
    for digests, *arrays in shards:
        yield digests, *CollectionBWT.from_row(arrays).insert_column(width).to_row()


def _scan(
    batches: Iterator[pa.RecordBatch], min_length: int, width: int
) -> Iterator[dict]:
    """Yield the span covered by each string's duplicate windows. They all contain the anchor, so it is contiguous."""
    for shard in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        digests, *arrays = (column[0].as_py() for column in shard.columns)
        first, last = CollectionBWT.from_row(arrays).repeated_windows(min_length, width)
        digests = np.frombuffer(digests, f"V{_DIGEST_BYTES}")
        match_mask = (last >= 0) & np.append(True, digests[1:] != digests[:-1])
        yield {
            "digest": digests[match_mask].tolist(),
            "begin": first[match_mask],
            "end": last[match_mask] + min_length,
        }


def _find_duplicate_spans(
    strings: DataFrame,
    min_length: int,
    sharding: ShardingConfig,
    scratch: ScratchTables,
) -> DataFrame:
    width = min(sharding.symbol_bytes, min_length)
    partitioned = strings.select("anchor", "digest", "lead", "copies", "content")
    partitioned = partitioned.repartition(
        get_shuffle_partitions(strings.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    initial_shards = map_rows(
        partitioned,
        partial(_init_shards, width=width, shard_bytes=sharding.shard_bytes),
        _SHARD_SCHEMA,
    )
    shards = scratch.stage(initial_shards)
    bytes_before_anchor = min_length - _anchor_bytes(min_length)
    bytes_from_anchor = min_length
    for _ in range(-(-bytes_before_anchor // width) - (-bytes_from_anchor // width)):
        shards = scratch.replace(
            shards,
            map_rows(shards, partial(_insert_column, width=width), _SHARD_SCHEMA),
        )
    scan = partial(_scan, min_length=min_length, width=width)
    return scratch.replace(
        shards, map_batches(shards, scan, "digest binary, begin long, end long")
    )


def _find_duplicate_spans_in_pieces(
    candidates: DataFrame,
    min_length: int,
    sharding: ShardingConfig,
    scratch: ScratchTables,
) -> DataFrame:
    balanced = candidates.filter("not crowded").drop("crowded")
    skewed = candidates.filter("crowded")
    if skewed.isEmpty():
        return _find_duplicate_spans(balanced, min_length, sharding, scratch)
    parts = _split_skewed_anchors(skewed, min_length, sharding, scratch)
    distinct_parts = parts.groupBy("digest", "anchor", "lead", "content").agg(
        F.sum("copies").alias("copies")
    )
    spans = _find_duplicate_spans(
        balanced.unionByName(distinct_parts), min_length, sharding, scratch
    )
    shifted_bounds = (
        (F.col(name) + F.col("shift")).alias(name) for name in ("begin", "end")
    )
    return spans.unionByName(
        parts.join(spans, "digest").select(
            F.col("piece").alias("digest"), *shifted_bounds
        )
    )


def _remove_spans(texts: pa.Array, begins: pa.Array, ends: pa.Array) -> dict:
    columns = defaultdict(list)
    for content, starts, stops in zip(
        texts.cast(pa.binary()).to_pylist(), begins, ends, strict=True
    ):
        spans = _merge_spans(
            sorted(zip(starts.as_py() or [], stops.as_py() or [], strict=True))
        )
        bounds = [0, *(bound for span in spans for bound in span), len(content)]
        remaining = b"".join(
            content[start:stop]
            for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
        )
        columns["n_bytes"].append(len(content))
        columns["n_removed"].append(len(content) - len(remaining))
        columns["removed"].append(spans)
        columns["kept"].append(remaining)
    return columns


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 400, sharding: ShardingConfig | None = None
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that occurs more than once in the corpus.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, the merged ``removed`` byte ranges, and the
    ``kept`` bytes. A range may split a multi-byte character, so ``kept`` is not guaranteed to be valid UTF-8.

    Matches never cross document boundaries, but may overlap or occur within one document. All occurrences are removed,
    so duplicate rows lose all their text unless it is shorter than ``min_length``. Null and empty texts have no kept or
    removed bytes. Identical pieces are matched by 128-bit digest; all other comparisons are byte for byte.
    """
    if min_length < 1:
        raise ValueError("A repeat must be at least one byte long")
    sharding = sharding or ShardingConfig()
    texts = docs.select("doc_id", row_key().alias("key"), text_or_empty().alias("text"))
    pieces = with_computed_columns(
        texts,
        partial(_extract_pieces, min_length=min_length),
        _PIECES_SCHEMA,
        F.col("text"),
    )
    with ScratchTables() as scratch:
        pieces = scratch.stage(pieces.select("key", F.inline("pieces")))
        candidates = _candidates(texts.drop("doc_id"), pieces, sharding, scratch)
        piece_spans = _find_duplicate_spans_in_pieces(
            candidates, min_length, sharding, scratch
        )
        matches = pieces.join(piece_spans, "digest").select(
            "key", "begin", "end", F.inline("places")
        )
        span = F.struct(
            (F.col("first") + F.col("begin")).alias("begin"),
            (F.col("last") + F.col("end")).alias("end"),
        )
        spans = matches.select("key", span.alias("span")).distinct()
        spans = stage_as_table(
            spans.groupBy("key").agg(F.collect_list("span").alias("spans"))
        )
    ddl = "n_bytes long, n_removed long, removed array<struct<start long, end long>>, kept binary"
    texts_with_spans = texts.join(spans, "key", "left")
    deduplicated = with_computed_columns(
        texts_with_spans,
        _remove_spans,
        ddl,
        F.col("text"),
        F.col("spans.begin"),
        F.col("spans.end"),
    )
    return deduplicated.select("doc_id", "n_bytes", "n_removed", "removed", "kept")
