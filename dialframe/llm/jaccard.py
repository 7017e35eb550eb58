"""An exact Jaccard similarity join on word shingles, by partitioning the universe (Deng et al., PVLDB 2015).

Two sets that meet the threshold differ in few elements; *reach* is the maximum size of their symmetric difference.
Shingles are hashed into segments, whose number depends on the set's size band. Probing a segment's subset finds all
sets that are equal in that segment, so any other set has at least one difference there; also probing its one-deletion
neighbourhood raises that to two. By the pigeonhole principle, probes that cover reach + 1 differences find every
match, and each set picks the cheapest such probes.

The join runs in four steps:

1. *Screening.* Build one set per distinct text. If more than reach of its subsets occur in no other set, it needs
   only zero-cost probes and is pruned.
2. *Probe allocation.* Build an inverted index of the remaining subsets and neighbourhoods, and choose the probes.
3. *Star verification.* Verify the sets that probe the same posting list against one of them, the hub. This connects a
   group of near-duplicates with a linear number of comparisons.
4. *Tiled verification.* Verify candidates that are still in different groups, in tiles of bounded size.

Verification compares the shingles themselves. Only set sizes and signatures rely on 64-bit hashes of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialframe.llm.tasks import (
    with_computed_columns,
    map_batches,
    map_rows,
    apply_bloom_filter,
    slice_by_bytes,
    text_or_empty,
)
from dialframe.llm.words import Words, mix64, offsets, ranges, window_hashes
from dialframe.operators.components import connected_components
from dialframe.operators.joins import join_aggregate, keep_matching
from dialframe.operators.staging import ScratchTables, stage_as_table

_LIST = ["signature", "of_deletions"]
_ENTRIES = (
    "node long, size long, indexed boolean, segment int, signature long, spare int"
)
_SUBSET = np.dtype(
    [("signature", "<u8"), ("node", "<i8"), ("lower", "i1"), ("repeated", "?")]
)
_BUCKET_SUBSETS = 200_000
_BATCH_ENTRIES = 50_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of ``width``-word shingles match when their Jaccard similarity is at least ``threshold``."""

    width: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        object.__setattr__(self, "threshold", Fraction(str(self.threshold)))
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie above 0 and not above 1"
            )

    def reach(self, size: int) -> int:
        """Return the maximum number of elements by which a set of this size can differ from a matching set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // numerator

    def reach_between(self, size: int, other_size: int) -> int:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def bands(self, size: int) -> list[int]:
        """Return the upper bound of a set's own size band, then those of the lower bands that may contain a match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        bounds = [4]
        while bounds[-1] < size:
            bounds.append(bounds[-1] * 3 // 2)
        return (
            [
                bound
                for bound in reversed(bounds)
                if bound * denominator >= size * numerator
            ]
            if size
            else []
        )

    def reaches(self, size: int) -> list[int]:
        """Return a set's reach in each of its bands. Matches in a lower band are no larger than that band's bound."""
        return [
            self.reach(size) if size <= band else self.reach_between(size, band)
            for band in self.bands(size)
        ]

    def segments(self, band: int) -> int:
        """Return the segment count: an eighth above the pigeonhole minimum, so sets can skip their most common subsets."""
        return self.reach(band) * 9 // 8 + 2


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])]


def _hash_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = window_hashes(hashes, width)
    for start, stop in zip(
        words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True
    ):
        if stop - start <= width:
            yield window_hashes(hashes[start:stop], max(stop - start, 1))
        else:
            yield _sorted_unique(shingles[start : stop - width + 1])


def _partition_shingles(
    shingles: np.ndarray, band: int, num_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's segment and each segment's signature (a sum, so deleting a shingle is a subtraction)."""
    segment_ids = (shingles % np.uint64(num_segments)).astype(np.int64)
    signatures = mix64(np.arange(num_segments, dtype=np.uint64) + np.uint64(band << 32))
    np.add.at(signatures, segment_ids, shingles)
    return segment_ids, signatures


def _profile_texts(texts: pa.Array, similarity: SimilarityConfig) -> dict:
    """Compute each text's set size and, per band, its subset signatures and *margin* (subset count minus reach)."""
    shingle_sets = list(_hash_shingles(texts, similarity.width))
    subsets = [
        [
            _partition_shingles(shingles, band, similarity.segments(band))[1].view(
                np.int64
            )
            for band in similarity.bands(len(shingles))
        ]
        for shingles in shingle_sets
    ]
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "n_subsets": [sum(map(len, bands)) for bands in subsets],
        "margins": [
            [
                len(band) - reach
                for band, reach in zip(
                    bands, similarity.reaches(len(shingles)), strict=True
                )
            ]
            for shingles, bands in zip(shingle_sets, subsets, strict=True)
        ],
        "subsets": subsets,
    }


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _bucket_subsets(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[dict]:
    """Bucket each batch's subsets by signature and pack them into one row per bucket.

    If a signature is ``repeated`` within the batch, only its first occurrence goes to the signature's bucket. The rest
    are already known to be shared, so their keys are salted to keep a common subset from skewing one bucket.
    """
    for batch in filter(len, batches):
        bands = batch["subsets"].flatten()
        bands_per_set = pc.list_value_length(batch["subsets"]).to_numpy()
        subsets_per_band = pc.list_value_length(bands).to_numpy()
        signatures = bands.flatten().to_numpy().view(np.uint64)
        _, first_indices, inverse, counts = np.unique(
            signatures, return_index=True, return_inverse=True, return_counts=True
        )
        subsets = np.empty(len(signatures), _SUBSET)
        subsets["signature"], subsets["repeated"] = signatures, counts[inverse] > 1
        subsets["node"] = (
            batch["node"].to_numpy().repeat(bands_per_set).repeat(subsets_per_band)
        )
        subsets["lower"] = ranges(np.zeros_like(bands_per_set), bands_per_set).repeat(
            subsets_per_band
        )
        keys = signatures + mix64(subsets["node"].astype(np.uint64))
        keys[first_indices] = signatures[first_indices]
        bucket_ids = (mix64(keys) % np.uint64(buckets)).astype(np.int64)
        nonempty_buckets, sizes = np.unique(bucket_ids, return_counts=True)
        chunks = np.split(
            subsets[np.argsort(bucket_ids, kind="stable")], offsets(sizes)[1:-1]
        )
        yield {
            "bucket": nonempty_buckets,
            "packed": [chunk.tobytes() for chunk in chunks],
        }


def _find_shared_subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the node and band of each subset that occurs more than once. One bucket is in memory at a time."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for _, bucket in groupby(rows, itemgetter(0)):
        subsets = np.frombuffer(b"".join(packed for _, packed in bucket), _SUBSET)
        _, inverse, counts = np.unique(
            subsets["signature"], return_inverse=True, return_counts=True
        )
        is_shared = subsets["repeated"] | (counts[inverse] > 1)
        yield {
            "node": subsets["node"][is_shared],
            "lower": subsets["lower"][is_shared].astype(np.int32),
        }


def _screen(shingle_sets: DataFrame) -> DataFrame:
    """Return the distinct texts that zero-cost probes can't rule out in every band, with one ``doc_id`` each.

    Nearly all signatures are unique, so grouping by them would only fill every task's memory with a hash table. They
    are shuffled into buckets instead; the bucket count grows with the corpus, which keeps the bucket size bounded.
    """
    [total_subsets] = shingle_sets.agg(F.zeroifnull(F.sum("n_subsets"))).first()
    bucketize = partial(_bucket_subsets, buckets=total_subsets // _BUCKET_SUBSETS + 1)
    bucketed = map_batches(
        shingle_sets.select("node", "subsets"), bucketize, "bucket long, packed binary"
    )
    buckets = bucketed.repartition("bucket").sortWithinPartitions("bucket")
    shared_counts = (
        map_batches(buckets, _find_shared_subsets, "node long, lower int")
        .groupBy("node", "lower")
        .count()
    )
    bands = shingle_sets.select(
        "node", "doc_id", "digest", F.posexplode("margins").alias("lower", "margin")
    )
    candidates = bands.join(shared_counts, ["node", "lower"], "left").filter(
        F.zeroifnull("count") >= F.col("margin")
    )
    return candidates.select("node", "doc_id", "digest").distinct()


def _build_index_entries(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, deletions: bool
) -> Iterator[dict]:
    """Yield each set's subsets, or their one-deletion neighbourhoods, per band. A set is ``indexed`` in its own band.

    Each segment has two possible probes, and ``spare`` of a band's probes may be skipped. A set only has to find
    matches no larger than itself, since the larger set of a pair finds the smaller one.
    """

    def to_columns(band_entries: list[tuple]) -> dict:
        *scalar_columns, segment_ids, signatures = zip(*band_entries, strict=True)
        repeated = (
            np.repeat(values, list(map(len, segment_ids))) for values in scalar_columns
        )
        return dict(
            zip(["node", "size", "indexed", "spare"], repeated, strict=True)
        ) | {
            "segment": np.concatenate(segment_ids).astype(np.int32),
            "signature": np.concatenate(signatures).view(np.int64),
        }

    pending, num_entries = [], 0
    for chunk in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    ):
        for node, shingles in zip(
            chunk["node"].to_pylist(),
            _hash_shingles(chunk["text"], similarity.width),
            strict=True,
        ):
            size = len(shingles)
            for band in similarity.bands(size):
                num_segments = similarity.segments(band)
                shingle_segments, subsets = _partition_shingles(
                    shingles, band, num_segments
                )
                spare_probes = (
                    2 * num_segments
                    - similarity.reach_between(size, min(size, band))
                    - 1
                )
                segment_ids = shingle_segments if deletions else np.arange(num_segments)
                signatures = (
                    subsets[shingle_segments] - shingles if deletions else subsets
                )
                pending.append(
                    (node, size, size <= band, spare_probes, segment_ids, signatures)
                )
                num_entries += len(segment_ids)
                if num_entries >= _BATCH_ENTRIES:
                    yield to_columns(pending)
                    pending, num_entries = [], 0
    if pending:
        yield to_columns(pending)


def _find_shared_entries(
    nodes: DataFrame, similarity: SimilarityConfig, scratch: ScratchTables
) -> DataFrame:
    """Return the entries that share a signature, with the lengths of that signature's two posting lists."""

    def build_entries(deletions: bool) -> DataFrame:
        generate = partial(
            _build_index_entries, similarity=similarity, deletions=deletions
        )
        return map_batches(nodes.select("node", "text"), generate, _ENTRIES).withColumn(
            "deletion", F.lit(deletions)
        )

    # Deletion entries are only ever compared with subsets, so drop those that match no subset.
    subsets = scratch.stage(build_entries(deletions=False))
    matched_deletions = scratch.stage(
        keep_matching(build_entries(deletions=True), subsets, ["signature"])
    )
    entries = subsets.unionByName(matched_deletions)
    list_sizes = entries.groupBy("signature").agg(
        F.count_if(F.col("indexed") & ~F.col("deletion")).alias("subsets"),
        F.count_if(F.col("indexed") & F.col("deletion")).alias("deletions"),
        F.count("*").alias("entries"),
    )
    shared_entries = scratch.stage(
        join_aggregate(
            entries, list_sizes.filter("entries > 1").drop("entries"), ["signature"]
        )
    )
    scratch.release(subsets, matched_deletions)
    return shared_entries


def _allocate_probes(entries: DataFrame) -> DataFrame:
    """Choose the posting lists that each set probes, skipping the ``spare`` steps with the most candidates.

    Step 1 of a segment looks up its subset among subsets. Step 2, which requires step 1, looks up its subset among
    neighbourhoods and its neighbourhood among subsets. Steps without candidates cost nothing and produce no row.
    """

    def probe_struct(step: int, of_deletions: bool, cost: Column) -> Column:
        return F.struct(
            F.lit(step).alias("step"),
            F.lit(of_deletions).alias("of_deletions"),
            cost.alias("cost"),
        )

    subset_probes = [
        probe_struct(1, False, F.col("subsets") - F.col("indexed").cast("int")),
        probe_struct(2, True, F.col("deletions")),
    ]
    options = F.when(
        F.col("deletion"), F.array(probe_struct(2, False, F.col("subsets")))
    ).otherwise(F.array(*subset_probes))
    probes = entries.select(
        "node", "size", "indexed", "spare", "segment", "signature", F.inline(options)
    )

    band_keys = ["node", "indexed", "spare"]
    cumulative_window = Window.partitionBy(*band_keys, "segment").orderBy("step")
    with_costs = (
        probes.repartition("node")
        .withColumn("total", F.sum("cost").over(cumulative_window))
        .filter("total > 0")
    )
    cost_desc_window = Window.partitionBy(*band_keys).orderBy(
        F.desc("total"), F.desc("step"), "segment"
    )
    ranked = with_costs.withColumn("rank", F.dense_rank().over(cost_desc_window))
    ranked = ranked.withColumn(
        "slack", F.col("spare") - F.max("rank").over(Window.partitionBy(*band_keys))
    )
    return ranked.filter("rank > spare and cost > 0").select(
        *_LIST, "node", "size", "slack"
    )


def _build_star_blocks(probes: DataFrame) -> DataFrame:
    """Pair the sets that probe a posting list with a hub: the one among them that overlaps most with other sets."""
    hubs = probes.groupBy(*_LIST).agg(
        F.min(F.struct("slack", "node", "size")).alias("hub")
    )
    spokes = join_aggregate(probes, hubs, _LIST).filter("node != hub.node")
    endpoints = [
        F.struct(
            F.lit(is_left).alias("left"),
            F.col(f"{prefix}node").alias("node"),
            F.col(f"{prefix}size").alias("size"),
        )
        for is_left, prefix in [(True, "hub."), (False, "")]
    ]
    sides = spokes.select(
        F.col("hub.node").alias("block"), F.inline(F.array(*endpoints))
    ).distinct()
    return sides.withColumn("group", F.col("node"))


def _build_remaining_blocks(
    probes: DataFrame, entries: DataFrame, groups: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Build blocks of each posting list's probing sets (``left``) and members, skipping pairs in its largest group.

    This leaves two blocks: probing sets outside that group against all members, and probing sets inside it against
    members outside it. Similar sets share many lists, so lists whose largest group has the same minimum node id share
    their blocks.
    """
    members = entries.filter("indexed").select(
        "signature", F.col("deletion").alias("of_deletions"), "node", "size"
    )
    sides = keep_matching(members, probes, _LIST).withColumn("left", F.lit(False))
    sides = sides.unionByName(probes.drop("slack").withColumn("left", F.lit(True)))
    sides = scratch.stage(
        sides.join(groups, "node", "left").withColumn(
            "group", F.coalesce("component", "node")
        )
    )
    group_sizes = sides.groupBy(*_LIST, "group").agg(
        F.count("*").alias("sets"), F.min("node").alias("least")
    )
    top_group = F.max(F.struct("sets", "group", "least"))
    largest_groups = group_sizes.groupBy(*_LIST).agg(
        top_group.alias("top"), F.count("*").alias("groups")
    )
    multi_group = join_aggregate(sides, largest_groups.filter("groups > 1"), _LIST)
    in_largest = F.col("group") == F.col("top.group")
    block_flags = (
        F.when(F.col("left"), F.array(in_largest))
        .when(in_largest, F.lit([False]))
        .otherwise(F.lit([False, True]))
    )
    exploded = multi_group.withColumn("half", F.explode(block_flags))
    return exploded.select(
        F.xxhash64("top.least", "half").alias("block"), "left", "node", "size", "group"
    ).distinct()


def _split_into_tiles(blocks: DataFrame, tile_shingles: int) -> DataFrame:
    """Split each block into tiles of about ``tile_shingles`` shingles per side, and deduplicate identical tiles."""

    def count_splits(side: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(side, F.col("size"))) / tile_shingles), F.count_if(side)
        )

    is_left = F.col("left")
    grid_shapes = blocks.groupBy("block").agg(
        count_splits(is_left).alias("rows"), count_splits(~is_left).alias("columns")
    )
    own_splits, other_splits = (
        F.when(is_left, F.col(a)).otherwise(F.col(b))
        for a, b in [("rows", "columns"), ("columns", "rows")]
    )
    split_id = F.pmod(F.xxhash64("node"), own_splits)
    replicated = join_aggregate(
        blocks, grid_shapes.filter("rows > 0 and columns > 0"), ["block"]
    )
    replicated = replicated.withColumn(
        "facing", F.explode(F.sequence(F.lit(0), other_splits - 1))
    )
    tile_coords = F.when(is_left, F.array(split_id, "facing")).otherwise(
        F.array("facing", split_id)
    )
    tiles = replicated.groupBy("block", tile_coords).agg(
        F.array_sort(F.collect_set(F.struct("left", "node", "group"))).alias("sets")
    )
    distinct_tiles = (
        tiles.select("sets")
        .distinct()
        .withColumn("tile", F.unhex(F.md5(F.col("sets").cast("string"))))
    )
    return distinct_tiles.select("tile", F.inline("sets"))


def _encode_shingle_sets(texts: pa.Array, width: int) -> tuple[int, list[np.ndarray]]:
    """Encode shingles as ids without hashing. Return the id count and each text's id set; texts must have words."""
    words = Words.of(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, 1)
    pad_id = len(words.vocabulary)
    starts = ranges(words.bounds[:-1], counts)
    stops = np.repeat(words.bounds[1:], counts)
    codes = np.zeros(len(starts), np.int64)
    for positions in (starts + shift for shift in range(width)):
        # Each word id is one digit of the shingle's code. Replace codes with their dense ranks to avoid overflow.
        if codes.max() >= np.iinfo(np.int64).max // (pad_id + 1):
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * (pad_id + 1) + np.where(
            positions < stops, words.ids.take(positions, mode="clip"), pad_id
        )
    unique_codes, codes = np.unique(codes, return_inverse=True)
    return len(unique_codes), [
        _sorted_unique(text_codes)
        for text_codes in np.split(codes, offsets(counts)[1:-1])
    ]


def _verify_tiles(
    rows: Iterator[tuple], similarity: SimilarityConfig
) -> Iterator[tuple]:
    """Compare each tile's left sets with its right sets, and yield an edge whenever a match merges two groups."""
    numerator, denominator = similarity.threshold.as_integer_ratio()
    for _, tile in groupby(rows, itemgetter(0)):
        _, left_flags, group_ids, texts = zip(*tile, strict=True)
        num_shingles, shingle_sets = _encode_shingle_sets(
            pa.array(texts, pa.large_string()), similarity.width
        )
        sides = ([], [])
        for is_left, group, shingles in zip(
            left_flags, group_ids, shingle_sets, strict=True
        ):
            sides[is_left].append((group, shingles))
        right, left = sides
        if not right or not left:
            continue
        right_groups = np.array([group for group, _ in right])
        sizes = np.array([len(shingles) for _, shingles in right])
        right_shingles = np.concatenate([shingles for _, shingles in right])
        starts = offsets(sizes)[:-1]
        left_groups = np.array([group for group, _ in left])
        for i, (_, shingles) in enumerate(left):
            present = np.zeros(num_shingles, np.int32)
            present[shingles] = 1
            overlap = np.add.reduceat(present[right_shingles], starts, dtype=np.int64)
            is_match = (
                overlap * denominator >= (len(shingles) + sizes - overlap) * numerator
            )
            label = left_groups[i].item()
            for other_label in set(right_groups[is_match].tolist()) - {label}:
                (
                    right_groups[right_groups == other_label],
                    left_groups[left_groups == other_label],
                ) = (label, label)
                yield label, other_label


def _verify_blocks(
    blocks: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    tile_texts = (
        _split_into_tiles(blocks, tile_shingles)
        .join(nodes, "node")
        .select("tile", "left", "group", "text")
    )
    tiles = tile_texts.repartition("tile").sortWithinPartitions("tile")
    return map_rows(
        tiles, partial(_verify_tiles, similarity=similarity), "a long, b long"
    )


def _cluster_texts(
    nodes: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
    scratch: ScratchTables,
) -> DataFrame:
    entries = _find_shared_entries(nodes, similarity, scratch)
    probes = scratch.stage(_allocate_probes(entries))

    def find_components(blocks: DataFrame) -> DataFrame:
        edges = scratch.stage(
            _verify_blocks(scratch.stage(blocks), nodes, similarity, tile_shingles)
        )
        return scratch.stage(connected_components(edges))

    star_components = find_components(_build_star_blocks(probes))
    merged_components = find_components(
        _build_remaining_blocks(probes, entries, star_components, scratch)
    )
    groups = nodes.select("digest", "node")
    for components in (star_components, merged_components):
        groups = groups.join(components, "node", "left").select(
            "digest", F.coalesce("component", "node").alias("node")
        )
    return groups.withColumnRenamed("node", "group")


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    tile_shingles: int = 100_000,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``group_size`` and text ``digest``.

    A-Z are lower-cased. A text shorter than the shingle width forms a single shingle; a text without words has no
    shingles and matches nothing. ``component_id`` is the minimum id in the document's connected component; null ids are
    ignored, so it is null only if every id in the group is. Rows match on text alone: duplicate rows form a group, and
    rows that only share an id don't. ``tile_shingles`` bounds a task's memory and doesn't affect the result.
    """
    return _cluster_documents(
        docs, similarity or SimilarityConfig(), tile_shingles
    ).drop("leader")


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    texts = docs.select(
        "doc_id", text_or_empty().alias("text"), _text_digest().alias("digest")
    )
    profile_schema = "n_shingles long, n_subsets long, margins array<long>, subsets array<array<long>>"
    profiles = with_computed_columns(
        texts,
        partial(_profile_texts, similarity=similarity),
        profile_schema,
        F.col("text"),
    ).drop("text")
    with ScratchTables() as scratch:
        profiles = scratch.stage(profiles)
        shingle_sets = profiles.filter("n_shingles > 0").dropDuplicates(["digest"])
        shingle_sets = scratch.stage(
            shingle_sets.withColumn("node", F.monotonically_increasing_id())
        )
        profiles = scratch.replace(
            profiles, profiles.select("doc_id", "n_shingles", "digest")
        )
        candidates = scratch.replace(shingle_sets, _screen(shingle_sets))
        candidate_texts = join_aggregate(
            apply_bloom_filter(texts, candidates, "digest"),
            candidates,
            ["digest", "doc_id"],
        )
        nodes = scratch.stage(
            candidate_texts.select("node", "digest", "text").distinct()
        )
        groups = _cluster_texts(nodes, similarity, tile_shingles, scratch)

        # A text pruned by screening still forms a group with its exact duplicates, unless it has no words.
        fallback_key = F.when(F.col("n_shingles") > 0, F.col("digest"))
        group_key = F.coalesce(
            F.col("group").cast("string").cast("binary"), fallback_key
        )
        members = scratch.stage(
            profiles.join(groups, "digest", "left").withColumn("group", group_key)
        )
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
        grouped = members.filter("group is not null")
        leaders = grouped.groupBy("group").agg(
            F.min(sort_key).alias("leader"), F.count("*").alias("group_size")
        )
        ungrouped = members.filter("group is null").withColumns(
            {"leader": sort_key, "group_size": F.lit(1)}
        )
        all_docs = join_aggregate(grouped, leaders, ["group"]).unionByName(ungrouped)
        is_leader = F.col("leader") == sort_key
        labelled = all_docs.withColumn(
            "component_id", F.col("leader.doc_id")
        ).withColumn("leader", is_leader)
        return stage_as_table(
            labelled.select(
                "doc_id", "n_shingles", "component_id", "group_size", "digest", "leader"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    tile_shingles: int = 100_000,
) -> DataFrame:
    """Keep the row with the minimum id in each ``find_near_duplicate_groups`` group, and all rows without words.

    If several rows have that same id and text, only one of them is kept.
    """
    leaders = _cluster_documents(
        docs, similarity or SimilarityConfig(), tile_shingles
    ).filter("leader")
    keys = leaders.groupBy("doc_id", "digest").agg(
        ((F.count("*") > 1) & (F.max("group_size") > 1)).alias("repeated")
    )
    keys = stage_as_table(keys)
    keyed_docs = docs.select(
        F.struct("*").alias("document"), "doc_id", _text_digest().alias("digest")
    )
    deduplicated = join_aggregate(
        keyed_docs, keys.filter("not repeated"), ["doc_id", "digest"], "left_semi"
    )
    if not keys.filter("repeated").isEmpty():
        duplicates = join_aggregate(
            keyed_docs, keys.filter("repeated"), ["doc_id", "digest"], "left_semi"
        )
        deduplicated = deduplicated.union(
            duplicates.dropDuplicates(["doc_id", "digest"])
        )
    return deduplicated.select("document.*")
