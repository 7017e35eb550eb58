"""Segment respondents by their answers, running k-means for all questionnaires at once.

A respondent's sparse vector is the sorted list of their selected options. Identical vectors are deduplicated and
weighted, and all cross-row sums are integers, so the result doesn't depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialframe.operators.joins import broadcast_if_small
from dialframe.operators.respondents import RESPONDENT_KEY, coded_answers
from dialframe.operators.staging import ScratchTables, stage
from dialframe.sources.tables import Tables
from dialframe.sources.warehouse import Table

SEGMENT_PROFILES = Table(
    "segment_profile",
    "app_id bigint, segment int, segment_size bigint, question_id bigint, answer string, share double",
)

# Sentinel option prepended to every vector, so that its counts give the segment sizes.
_POPULATION_SEGMENT = 0


@dataclass(frozen=True)
class Segmentation:
    """Segment assignments per respondent, and each segment's size and answer distribution."""

    members: DataFrame
    profiles: DataFrame


def segment_respondents(
    tables: Tables, num_segments: int = 5, seed: int = 0, tolerance: float = 0.03
) -> Segmentation:
    """Cluster each questionnaire's respondents until at most a ``tolerance`` fraction of them would be reassigned."""
    answers = stage(
        coded_answers(tables).select(RESPONDENT_KEY, "app_id", "question_id", "answer")
    )
    option_index = F.row_number().over(
        Window.partitionBy("app_id").orderBy("question_id", "answer")
    )
    options = broadcast_if_small(
        answers.drop(RESPONDENT_KEY).distinct().withColumn("option", option_index)
    )
    options_by_respondent = answers.join(
        options, ["app_id", "question_id", "answer"]
    ).groupBy(RESPONDENT_KEY, "app_id")
    respondent_vectors = stage(
        options_by_respondent.agg(
            F.sort_array(F.collect_list("option")).alias("vector")
        )
    )

    weighted_vectors = respondent_vectors.groupBy("app_id", "vector").agg(
        F.count("*").alias("weight")
    )
    assignments = _fit_kmeans(weighted_vectors, num_segments, seed, tolerance)

    members = respondent_vectors.join(assignments, ["app_id", "vector"])
    members = members.select(
        RESPONDENT_KEY, "app_id", F.size("vector").alias("coded_answers"), "segment"
    )
    return Segmentation(members, _build_profiles(assignments, options))


def _fit_kmeans(
    vectors: DataFrame, num_segments: int, seed: int, tolerance: float
) -> DataFrame:
    """Run Lloyd's algorithm from a random assignment, leaving converged apps unchanged.

    ``nearest`` holds each vector's next assignment. Every reassignment lowers the sum of squared distances or, on a
    tie, the segment id, so the loop terminates.
    """
    initial_segment = (
        F.pmod(F.xxhash64(F.lit(seed), "vector"), num_segments) + 1
    ).cast("int")
    vectors = stage(
        vectors.withColumns({"segment": F.lit(0), "nearest": initial_segment})
    )
    update_centroids = _make_centroid_updater(num_segments)
    is_converged = F.isnull("moving")
    assignment_cols = {
        "segment": F.when(is_converged, F.col("segment")).otherwise(F.col("nearest")),
        "nearest": F.when(is_converged, F.col("segment")).otherwise(
            _nearest_segment(num_segments)
        ),
    }
    with ScratchTables() as scratch:
        while not (
            centroids := scratch.stage(
                update_centroids(vectors).filter(F.col("moving") > max(tolerance, 0))
            )
        ).isEmpty():
            vectors = stage(
                vectors.join(centroids, "app_id", "left")
                .withColumns(assignment_cols)
                .select(*vectors.columns)
            )
    return vectors


def _make_centroid_updater(num_segments: int) -> Callable[[DataFrame], DataFrame]:
    """Return a function that computes each app's reassigned fraction (``moving``), centroids and squared norms."""
    segment_ids = range(1, num_segments + 1)
    totals = F.col("counts")[_POPULATION_SEGMENT]

    def sum_weight_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("weight")).otherwise(0))

    def compute_centroid(name: str) -> Column:
        # An empty segment gets the zero vector as its centroid, which is nearest to respondents with the fewest answers.
        return F.transform(
            F.col("counts")[name],
            lambda count: count / F.greatest(totals[name], F.lit(1)),
        )

    def compute_squared_norm(name: str) -> Column:
        return F.aggregate(
            F.slice(name, 2, F.size(name)), F.lit(0.0), lambda acc, x: acc + x * x
        )

    option = F.explode(F.array_prepend("vector", _POPULATION_SEGMENT))
    counts = {"moved": sum_weight_if(F.col("nearest") != F.col("segment"))}
    counts |= {f"count_{n}": sum_weight_if(F.col("nearest") == n) for n in segment_ids}
    option_counts = F.struct(
        "option", *(count.alias(name) for name, count in counts.items())
    ).alias("counts")
    reassigned_fraction = (
        totals["moved"] / sum(totals[f"count_{n}"] for n in segment_ids)
    ).alias("moving")
    centroids = [compute_centroid(f"count_{n}").alias(f"mean_{n}") for n in segment_ids]
    squared_norms = {
        f"norm_{n}": compute_squared_norm(f"mean_{n}") for n in segment_ids
    }
    return lambda vectors: (
        vectors.withColumn("option", option)
        .groupBy("app_id", "option")
        .agg(option_counts)
        .groupBy("app_id")
        .agg(F.sort_array(F.collect_list("counts")).alias("counts"))
        .select("app_id", reassigned_fraction, *centroids)
        .withColumns(squared_norms)
    )


def _nearest_segment(num_segments: int) -> Column:
    """Return the nearest segment by squared distance. The vector's norm is the same for every segment, so it is omitted."""

    def compute_distance(segment_id: int) -> Column:
        return F.aggregate(
            "vector",
            F.col(f"norm_{segment_id}"),
            lambda acc, option: acc - 2 * F.col(f"mean_{segment_id}")[option],
        )

    distances = (
        F.struct(compute_distance(n).alias("distance"), F.lit(n).alias("segment"))
        for n in range(1, num_segments + 1)
    )
    return F.array_min(F.array(*distances))["segment"]


def _build_profiles(vectors: DataFrame, options: DataFrame) -> DataFrame:
    counts = vectors.withColumn(
        "option", F.explode(F.array_prepend("vector", _POPULATION_SEGMENT))
    )
    counts = counts.groupBy("app_id", "segment", "option").agg(
        F.sum("weight").alias("respondents")
    )
    counts_with_size = counts.withColumn(
        "segment_size",
        F.max("respondents").over(Window.partitionBy("app_id", "segment")),
    )
    share = F.col("respondents") / F.col("segment_size")
    return counts_with_size.join(options, ["app_id", "option"]).select(
        "app_id",
        "segment",
        "segment_size",
        "question_id",
        "answer",
        share.alias("share"),
    )
