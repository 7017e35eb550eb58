"""Nearest neighbours by inner product, with query-aware collision counting (Huang et al., PVLDB 2015).

Vectors are lifted onto a unit sphere, where the largest inner product is the smallest distance. The index is one sorted
array per random projection. A vector *collides* with a query in an array if it lies in a window centred on the query,
and one that collides in enough arrays is verified. If that doesn't yield enough neighbours within the search radius,
the radius grows and the windows widen; no array is rebuilt, which is why this is called virtual rehashing.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each block searches each shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dialframe.llm.tasks import ship_library
from dialframe.operators.joins import join_aggregate
from dialframe.operators.staging import stage_as_table

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_DIAMETER = 2.0
_HALF_WINDOW = 1.4
_PILOT_QUERIES = 16
_COUNTERS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class CollisionSearchConfig:
    """More ``projections`` make the filter more selective. More ``slack``, in standard deviations, raises recall."""

    projections: int = 192
    slack: float = 1.2
    growth: float = 1.2
    shard_rows: int = 16384
    block_rows: int = 32768
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The minimum collision count for a candidate. A vector at exactly the search radius very likely reaches it."""
        prob = math.erf(_HALF_WINDOW / math.sqrt(2))
        return math.floor(
            self.projections * prob
            - self.slack * math.sqrt(self.projections * prob * (1 - prob))
        )

    def directions(self, dimensions: int) -> np.ndarray:
        """Return random directions, orthogonal within groups of ``dimensions`` to reduce collision count variance."""
        rng = np.random.default_rng(self.seed)
        counts = np.diff([*range(0, self.projections, dimensions), self.projections])
        groups = [
            np.linalg.qr(rng.normal(size=(dimensions, count)))[0].T for count in counts
        ]
        return np.concatenate(groups) * math.sqrt(dimensions)


def _norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return np.linalg.norm(vectors / max_abs[:, None], axis=1) * max_abs


class CollisionIndex:
    """An index of one shard's sorted projections. ``verified`` counts the inner products computed by searches."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: CollisionSearchConfig
    ):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self.verified = 0
        norms = _norms(vectors)
        self._scale = norms.max()
        lifted = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        self._directions = settings.directions(lifted.shape[1])
        projected = self._directions @ lifted.T
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._places = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._places, order, np.arange(len(ids)), axis=1)

    def _collisions(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Count, for each query and vector, the projections in which the vector falls within the query's window."""
        counts = np.zeros(
            (starts.shape[1], len(self._ids)), np.min_scalar_type(len(starts))
        )
        for positions, start, size in zip(self._places, starts, sizes, strict=True):
            # Positions before the window wrap around to large unsigned numbers.
            counts += (positions - start[:, None] < size[:, None]).view(np.uint8)
        return counts

    def _candidates(self, centres: np.ndarray, radii: np.ndarray) -> list[np.ndarray]:
        arrays = list(zip(self._sorted, centres, strict=True))
        starts = np.array(
            [
                values.searchsorted(centre - _HALF_WINDOW * radii)
                for values, centre in arrays
            ]
        )
        stops = np.array(
            [
                values.searchsorted(centre + _HALF_WINDOW * radii, "right")
                for values, centre in arrays
            ]
        )
        starts, sizes = starts.astype(self._places.dtype), (stops - starts).astype(
            self._places.dtype
        )
        min_collisions = np.where(radii < _DIAMETER, self._settings.threshold, 0)
        batch_size = max(_COUNTERS_PER_BATCH // len(self._ids), 1)
        batches = (
            slice(offset, offset + batch_size)
            for offset in range(0, len(radii), batch_size)
        )
        return [
            row
            for batch in batches
            for row in self._collisions(starts[:, batch], sizes[:, batch])
            >= min_collisions[batch, None]
        ]

    def _distances(self, scores: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.clip(2 - 2 * scores / query_norms / self._scale, 0, _DIAMETER**2)
        )

    def start_radius(self, queries: np.ndarray, count: int) -> float:
        """Estimate the radius covering ``count`` neighbours from a sample of queries. This only reduces rehashing."""
        sample = queries[:: max(len(queries) // _PILOT_QUERIES, 1)][:_PILOT_QUERIES]
        scores = np.sort(sample @ self._vectors.T, axis=1)[
            :, -min(count + 1, len(self._ids))
        ]
        return max(float(np.median(self._distances(scores, _norms(sample)))), 0.05)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, count: int, radius: float
    ) -> dict:
        """Return each query's top ``count`` verified vectors, expanding its radius until they all lie within it."""
        norms = _norms(queries)
        centres = self._directions[:, :-1] @ (queries / norms[:, None]).T
        unseen = query_ids[:, None] != self._ids
        ids = [np.zeros(0, np.int64)] * len(queries)
        scores = [np.zeros(0)] * len(queries)
        active, radii = np.arange(len(queries)), np.full(len(queries), radius)
        while active.size:
            for query, is_candidate in zip(
                active, self._candidates(centres[:, active], radii), strict=True
            ):
                new_indices = np.flatnonzero(is_candidate & unseen[query])
                unseen[query, new_indices] = False
                self.verified += len(new_indices)
                candidate_ids = np.append(ids[query], self._ids[new_indices])
                candidate_scores = np.append(
                    scores[query],
                    (self._vectors[new_indices] * queries[query]).sum(axis=1),
                )
                top_k = np.lexsort((candidate_ids, -candidate_scores))[:count]
                ids[query], scores[query] = (
                    candidate_ids[top_k],
                    candidate_scores[top_k],
                )
            kth_scores = np.array(
                [
                    scores[query][-1] if len(scores[query]) == count else -np.inf
                    for query in active
                ]
            )
            kth_distances = self._distances(kth_scores, norms[active])
            outside_radius = kth_distances > radii
            active, radii = (
                active[outside_radius],
                np.minimum(radii * self._settings.growth, kth_distances)[
                    outside_radius
                ],
            )
        result_query_ids = np.repeat(
            query_ids, [len(neighbour_ids) for neighbour_ids in ids]
        )
        return {
            "query_id": result_query_ids,
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }


def _stage_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    valid_vectors = vectors.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return stage_as_table(
        valid_vectors.distinct().withColumn("dimensions", F.size("embedding"))
    )


def _to_numpy(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    return table["vec_id"].to_numpy(), table[
        "embedding"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _search_tile(
    vectors: pa.Table, queries: pa.Table, count: int, settings: CollisionSearchConfig
) -> pa.Table:
    results = []
    if len(vectors) and len(queries):
        index, (query_ids, query_vectors) = CollisionIndex(
            *_to_numpy(vectors), settings
        ), _to_numpy(queries)
        radius = index.start_radius(query_vectors, count)
        for batch in (
            slice(start, start + 1024) for start in range(0, len(query_ids), 1024)
        ):
            results.append(
                pa.record_batch(
                    index.search(query_ids[batch], query_vectors[batch], count, radius),
                    _NEIGHBOUR_SCHEMA,
                )
            )
    return pa.Table.from_batches(results, _NEIGHBOUR_SCHEMA)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    settings: CollisionSearchConfig | None = None,
) -> DataFrame:
    """Return up to ``count`` approximate nearest neighbours per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have a ``vec_id`` and an ``embedding``. The score is the inner product of the original vectors in double
    precision, and ties go to the smaller id. A query never matches its own id or vectors of another dimension, and gets
    all eligible vectors if there are fewer than ``count``. Rows are dropped if their id or vector is null, or the
    vector is zero or contains a null or non-finite value. Duplicate rows count once, and an id with several vectors
    gets the highest of their scores. All other rows are indexed.
    """
    settings = settings or CollisionSearchConfig()
    ship_library(vectors.sparkSession)
    vectors = _stage_valid_vectors(vectors)
    queries = _stage_valid_vectors(queries)

    def count_partitions(
        df: DataFrame, rows_per_partition: int, output_col: str
    ) -> DataFrame:
        return df.groupBy("dimensions").agg(
            F.ceil(F.count("*") / rows_per_partition).alias(output_col)
        )

    def assign_tiles(df: DataFrame, hash_col: str, replicate_col: str) -> DataFrame:
        partition_id = F.pmod(F.xxhash64("vec_id", "embedding"), F.col(f"{hash_col}s"))
        replica_id = F.explode(F.sequence(F.lit(0), F.col(f"{replicate_col}s") - 1))
        return join_aggregate(df, grid_shapes, ["dimensions"]).withColumns(
            {hash_col: partition_id, replicate_col: replica_id}
        )

    shards = count_partitions(vectors, settings.shard_rows, "shards")
    blocks = count_partitions(queries, settings.block_rows, "blocks")
    grid_shapes = stage_as_table(shards.join(blocks, "dimensions"))
    tile_keys = ["dimensions", "shard", "block"]
    tiled_vectors, tiled_queries = assign_tiles(
        vectors, hash_col="shard", replicate_col="block"
    ), assign_tiles(queries, hash_col="block", replicate_col="shard")
    # Tiles are small but compute-heavy, so each gets its own task rather than being coalesced with others.
    [num_tiles] = grid_shapes.agg(
        F.zeroifnull(F.sum(F.col("shards") * F.col("blocks")))
    ).first()
    num_partitions = max(min(4 * num_tiles, 100_000), 1)
    tiled_vectors, tiled_queries = (
        df.select(*tile_keys, "vec_id", "embedding").repartition(
            num_partitions, *tile_keys
        )
        for df in (tiled_vectors, tiled_queries)
    )
    candidates = (
        tiled_vectors.groupBy(*tile_keys)
        .cogroup(tiled_queries.groupBy(*tile_keys))
        .applyInArrow(
            lambda shard, block: _search_tile(shard, block, count, settings),
            from_arrow_schema(_NEIGHBOUR_SCHEMA),
        )
    )
    best_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= count
    )
