from __future__ import annotations

import numpy as np

from dialframe.llm import queries
from dialframe.llm.neighbours import (
    CollisionIndex,
    CollisionSearchConfig,
    find_nearest_neighbours,
)
from dialframe.operators.staging import create_literal_df
from tests.builders import to_multiset, plan_of


def embeddings(spark, rows):
    return create_literal_df(
        spark,
        ((*row, "clash") for row in rows),
        "vec_id long, embedding array<float>, score string",
    )


def check_and_compute_recall(neighbours_df, vectors_df) -> float:
    """Validate the scores and ranking, and return mean recall@20 against an exact search."""
    vectors_pdf = vectors_df.orderBy("vec_id").toPandas()
    matrix = np.stack(vectors_pdf.embedding).astype(float)
    recalls = []
    for query_id, rows in neighbours_df.orderBy("rank").toPandas().groupby("query_id"):
        scores = np.where(
            vectors_pdf.vec_id == query_id, -np.inf, matrix @ matrix[query_id]
        )
        assert (
            rows["rank"].tolist() == list(range(1, 21))
            and rows.score.is_monotonic_decreasing
        )
        np.testing.assert_allclose(rows.score, scores[rows.vec_id], rtol=1e-12)
        recalls.append(
            np.isin(rows.vec_id, np.argsort(-scores, kind="stable")[:20]).mean()
        )
    assert len(recalls) == len(vectors_pdf) // 20
    return np.mean(recalls)


def test_recall_on_sample_table(spark, medium_dir):
    neighbours_df = queries.nearest_embeddings(spark, medium_dir)
    assert (
        check_and_compute_recall(
            neighbours_df, queries.read(spark, medium_dir, "embeddings")
        )
        >= 0.95
    )
    assert "Cartesian" not in plan_of(neighbours_df) and "NestedLoop" not in plan_of(
        neighbours_df
    )


def test_recall_across_shards_and_blocks_with_varying_norms_and_dense_cluster(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))
    matrix[::3] = matrix[0] + rng.normal(0, 1e-3, (1000, 24))
    vectors_df = embeddings(spark, enumerate(matrix.tolist()))
    config = CollisionSearchConfig(shard_rows=700, block_rows=60)
    assert (
        check_and_compute_recall(
            find_nearest_neighbours(
                vectors_df, vectors_df.where("vec_id % 20 = 0"), 20, config
            ),
            vectors_df,
        )
        >= 0.95
    )


def test_search_verifies_few_candidates_when_initial_radius_is_too_small():
    matrix = np.random.default_rng(2).normal(size=(6000, 48))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index = CollisionIndex(np.arange(6000), matrix, CollisionSearchConfig())
    assert (
        len(index.search(np.arange(30), matrix[:30], 20, radius=0.05)["vec_id"]) == 600
    )
    assert index.verified < 0.15 * 30 * 6000


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, -1]),
        (1, [-4, 0]),
        (4, [1, 1, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    vectors_df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=5), (None, [9, 9])]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 or vec_id > 3")
    )
    assert to_multiset(neighbours_df) == to_multiset(
        [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -4.0)]
    )


def test_empty_index_returns_no_neighbours(spark):
    assert (
        find_nearest_neighbours(
            embeddings(spark, []), embeddings(spark, [(1, [1.0])])
        ).collect()
        == []
    )
