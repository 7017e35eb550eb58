"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialframe.operators.staging import stage_and_measure, stage_as_table


def _hash_rank(endpoint: str, seed: int) -> Column:
    return F.xxhash64(endpoint, F.lit(seed))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _reduce_to_star_edges(edges: DataFrame, seed: int, batch_size: int) -> DataFrame:
    """Rewrite each component within a batch of about ``batch_size`` edges as a star rooted at its minimum-rank node.

    This acts as a combiner: it preserves connectivity, but a chain within one batch contracts in a single iteration.
    """

    def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_size:
                yield pa.concat_batches(buffer)
                buffer = []
        if buffer:
            yield pa.concat_batches(buffer)

    def build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
            rank = np.empty(len(endpoints.dictionary), dtype=np.int64)
            rank[endpoints.indices] = np.concatenate([batch["rank_a"], batch["rank_b"]])
            by_rank = np.argsort(rank)
            a, b = np.split(np.argsort(by_rank)[endpoints.indices], 2)
            parent = np.arange(len(rank))
            while not np.array_equal(parent[a], parent[b]):
                np.minimum.at(
                    parent,
                    np.maximum(parent[a], parent[b]),
                    np.minimum(parent[a], parent[b]),
                )
                while not np.array_equal(parent, parent[parent]):
                    parent = parent[parent]
            nodes = endpoints.dictionary.take(by_rank)
            leaves = np.flatnonzero(parent != np.arange(len(parent)))
            yield pa.record_batch(
                {"a": nodes.take(leaves), "b": nodes.take(parent[leaves])}
            )

    ranked = edges.withColumns(
        {f"rank_{endpoint}": _hash_rank(endpoint, seed) for endpoint in "ab"}
    )
    return ranked.mapInArrow(build_star_edges, edges.schema.toNullable())


def _find_min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``leader``: the minimum-rank node among itself and its neighbours."""
    min_endpoint = F.least(
        *(
            F.struct(
                _hash_rank(endpoint, seed).alias("rank"),
                F.col(endpoint).alias("leader"),
            )
            for endpoint in "ab"
        )
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))


def connected_components(edges: DataFrame, batch_size: int = 100_000) -> DataFrame:
    """Assign each ``node`` linked to another by an edge ``(a, b)`` to a ``component``, identified by one of its nodes.

    Each iteration ranks the nodes at random and merges every node into its leader. This shrinks the graph by a constant
    factor in expectation, so a chain of n nodes takes about log n iterations, and a high-degree node needs only one
    partial aggregation. Once the graph fits in one batch, each star is a connected component.
    """
    leader_mappings = []
    while True:
        seed = len(leader_mappings)
        edges, [edge_count] = stage_and_measure(
            _reduce_to_star_edges(_deduplicate_edges(edges), seed, batch_size),
            F.count("*"),
        )
        if edge_count <= batch_size:
            break
        leaders = stage_as_table(_find_min_rank_neighbours(edges, seed))
        leader_mappings.append(leaders)
        for endpoint in "ab":
            joined = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
            edges = joined.withColumn(endpoint, F.col("leader")).drop("leader")

    star_edges = _reduce_to_star_edges(edges.coalesce(1), seed, batch_size)
    components = stage_as_table(
        star_edges.select(F.explode(F.array("a", "b")), "b")
        .toDF("node", "component")
        .distinct()
    )
    for leaders in reversed(leader_mappings):
        merged = leaders.join(
            components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = merged.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components
