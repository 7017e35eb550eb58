from __future__ import annotations

import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dialframe.llm import jaccard
from dialframe.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.builders import to_multiset, shuffles_of_stored_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    edited,
    measure_memory,
    make_edge_case_rows,
    prose,
)


def make_near_duplicate_corpus(seed: int) -> list[tuple[int, str]]:
    """Build a corpus for testing near-duplicate detection.

    Includes pairs of many sizes above and below the threshold, a loose cluster, a chain of successive edits,
    and texts that share a passage.
    """
    rng = random.Random(seed)
    texts = [
        "Two Words",
        "two\twords",
        "two words more",
        "É",
        "é",
        "a b c d",
        "a b c d e",
    ]
    for num_words in [*range(5, 160), 400, 1500]:
        texts += [
            text := prose(rng, num_words),
            edited(rng, text, rng.randint(1, 1 + num_words // 25)),
        ]
        texts.append(" ".join(text.split()[: num_words * rng.randint(78, 90) // 100]))
    base_text = prose(rng, 150)
    shared_passage = prose(rng, 60)
    texts += [edited(rng, base_text, rng.randint(0, 7)) for _ in range(150)]
    texts += [f"{shared_passage} {prose(rng, rng.randint(1, 30))}" for _ in range(40)]
    for _ in range(30):
        texts.append(edited(rng, texts[-1], 1))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("width", "threshold", "tile_shingles"),
    [(4, "0.85", 100_000), (5, "0.8", 900), (1, "0.5", 5000)],
)
def test_groups_match_brute_force(spark, width, threshold, tile_shingles):
    rows = [*make_near_duplicate_corpus(width), *make_edge_case_rows()]
    docs_df = documents(spark, rows, clashing=["digest", "component_id", "node"])
    groups_df = find_near_duplicate_groups(
        docs_df, SimilarityConfig(width, threshold), tile_shingles
    )
    expected = brute_force.similar_groups(rows, width, Fraction(threshold))
    assert to_multiset(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == to_multiset(expected)


@settings(database=None, derandomize=True)
@given(st.integers(1, 5000), st.fractions(Fraction(1, 10), 1, max_denominator=100))
def test_probed_bands_cover_smallest_possible_match_with_enough_segments(
    size, threshold
):
    config = SimilarityConfig(1, threshold)
    assert config.bands(-(-size * threshold // 1))[0] == config.bands(size)[-1]
    for band in config.bands(size):
        assert 2 * config.segments(band) > config.reach_between(size, min(size, band))


def test_deduplication_keeps_one_row_per_group_and_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(24)]
    rows = [
        (3, " ".join(words)),
        (2, " ".join(words[:20])),
        (1, " ".join(words[5:])),
        *make_edge_case_rows(100),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows, clashing=["digest", "document"])
    )
    assert deduplicated_df.columns == ["doc_id", "text", "digest", "document"]
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(set(rows[1:]))


def test_unrelated_texts_are_pruned_without_shuffling_a_row_per_subset(spark):
    rows = [
        (doc_id, " ".join(f"w{doc_id}x{position}" for position in range(3000)))
        for doc_id in range(10)
    ]
    with shuffles_of_stored_rows(spark) as shuffle_counts:
        groups_df = find_near_duplicate_groups(documents(spark, rows))
    assert to_multiset(groups_df, "doc_id", "component_id") == to_multiset(
        (doc_id, doc_id) for doc_id, _ in rows
    )
    num_subsets = len(rows) * sum(
        map(SimilarityConfig().segments, SimilarityConfig().bands(2996))
    )
    assert sum(shuffle_counts) < num_subsets / 10


def test_finds_near_duplicates_across_partitions_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_BUCKET_SUBSETS", 100)
    rows = [*make_near_duplicate_corpus(7), *make_edge_case_rows(100)]
    groups_df = find_near_duplicate_groups(documents(spark, rows).repartition(5))
    expected = brute_force.similar_groups(rows, 5, Fraction(4, 5))
    assert to_multiset(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == to_multiset(expected)


def test_index_entries_scale_linearly_with_cluster_size_in_bounded_batches():
    shared_text = " ".join(f"w{i}" for i in range(1000))

    def get_batch_sizes(cluster_size: int) -> list[int]:
        input_batch = pa.record_batch(
            {
                "node": range(cluster_size),
                "text": [f"{shared_text} own{node}" for node in range(cluster_size)],
            }
        )
        return [
            len(batch["node"])
            for batch in jaccard._build_index_entries(
                iter([input_batch]), SimilarityConfig(), deletions=True
            )
        ]

    small_cluster_counts = get_batch_sizes(60)
    large_cluster_counts = get_batch_sizes(300)
    assert (
        sum(large_cluster_counts)
        == 5 * sum(small_cluster_counts)
        == 300 * 997 * len(SimilarityConfig().bands(997))
    )
    assert max(large_cluster_counts) < 100_000


def test_full_tile_verification_uses_bounded_memory():
    words = [f"w{i}" for i in range(100_000)]
    docs = [(True, 1, words), (False, 2, words[::-1]), (False, 3, words[10_000:])]
    tile = [
        (b"", is_left, group, " ".join(doc_words)) for is_left, group, doc_words in docs
    ]
    assert list(jaccard._verify_tiles(iter(tile), SimilarityConfig())) == [(1, 3)]
    _, peak_bytes = measure_memory(
        lambda: list(jaccard._verify_tiles(iter(tile), SimilarityConfig()))
    )
    assert peak_bytes < 100 * sum(len(doc_words) for _, _, doc_words in docs)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
