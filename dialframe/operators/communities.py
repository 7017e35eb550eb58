"""Community detection on a weighted graph by greedy modularity maximisation (Clauset, Newman and Moore, 2004).

Merges run in parallel: in each iteration every community selects the neighbour with the highest modularity gain, and
merges into it if that neighbour has a higher weighted degree and isn't itself merging into another community. The
globally best merge is always applied, which guarantees termination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialframe.operators.joins import join_aggregate
from dialframe.operators.staging import ScratchTables, stage_as_table


def _propose_merges(
    directed_edges: DataFrame, total_weight: int, min_share: float
) -> DataFrame:
    """Return each community's highest-gain neighbour as ``target``, if that neighbour has a higher weighted degree."""
    strengths = directed_edges.groupBy("a").agg(F.sum("weight"))
    cross_edges = directed_edges.filter("a != b")
    for endpoint in "ab":
        cross_edges = join_aggregate(
            cross_edges, strengths.toDF(endpoint, f"strength_{endpoint}"), [endpoint]
        )
    gain = (
        F.col("weight")
        - F.col("strength_a").cast("double") * F.col("strength_b") / total_weight
    )
    candidates = cross_edges.filter(
        (gain > 0)
        & (F.col("weight") >= min_share * F.least("strength_a", "strength_b"))
    )
    best = candidates.groupBy("a", "strength_a").agg(
        F.max(F.struct(gain, "strength_b", "b")).alias("best")
    )
    proposals = best.filter(
        "strength_a < best.strength_b OR (strength_a = best.strength_b AND a < best.b)"
    )
    return proposals.selectExpr("a AS community", "best.b AS target")


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(
        merges.select(F.col("community").alias(column), "target"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("target", column)).select(*df.columns)


def detect_communities(edges: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Assign each ``node`` in the edges ``(a, b, weight)`` to a ``community``, identified by one of its nodes.

    Weights are integers, so the result doesn't depend on partitioning. Two communities merge only if the edge between
    them carries at least ``min_share`` of the smaller weighted degree; in a very large graph, modularity alone would
    accept any edge.
    """
    with ScratchTables() as scratch:
        directed_edges = scratch.stage(
            edges.select("a", "b", "weight").union(edges.select("b", "a", "weight"))
        )
        members = scratch.stage(
            directed_edges.selectExpr("a AS node", "a AS community").distinct()
        )
        total_weight = directed_edges.agg(F.sum("weight")).first()[0] or 1
        while not (
            proposals := scratch.stage(
                _propose_merges(directed_edges, total_weight, min_share)
            )
        ).isEmpty():
            merges = proposals.join(
                proposals.selectExpr("community AS target"), "target", "left_anti"
            )
            members = scratch.replace(
                members, _apply_merges(members, "community", merges)
            )
            merged = _apply_merges(
                _apply_merges(directed_edges, "a", merges), "b", merges
            )
            directed_edges = scratch.replace(
                directed_edges,
                merged.groupBy("a", "b").agg(F.sum("weight").alias("weight")),
            )
        return stage_as_table(members)
