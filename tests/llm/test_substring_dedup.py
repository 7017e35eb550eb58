from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dialframe.llm.collection_bwt import CollectionBWT
from dialframe.llm.substring_dedup import ShardingConfig, remove_duplicate_substrings
from tests.builders import to_multiset
from tests.llm import brute_force
from tests.llm.corpus import documents, edited, make_edge_case_rows, prose

STRINGS = st.lists(
    st.text("\0ab", min_size=1, max_size=24).map(str.encode), min_size=1, max_size=8
)


def build_collection(
    strings: list[bytes], width: int, alignment_offset: int = 0
) -> CollectionBWT:
    collection = CollectionBWT.of(strings, [alignment_offset] * len(strings), width)
    while collection.cursors.size:
        collection = CollectionBWT.from_row(collection.insert_column(width).to_row())
    return collection


@settings(database=None, derandomize=True, deadline=None)
@given(STRINGS)
def test_bwt_and_lcp_match_naive_suffix_sort(strings):
    suffixes = sorted(
        (text[offset:], i, offset)
        for i, text in enumerate(strings)
        for offset in range(len(text) + 1)
    )
    alphabet = sorted(set(b"".join(strings)))
    collection = build_collection(strings, width=1)
    expected_bwt = [
        alphabet.index(strings[i][offset - 1]) if offset else -1
        for _, i, offset in suffixes
    ]
    assert collection.bwt.tolist() == expected_bwt
    texts = [b"", *(text for text, _, _ in suffixes)]
    assert collection.lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip(texts, texts[1:], strict=False)
    ]


@settings(database=None, derandomize=True, deadline=None, max_examples=200)
@given(STRINGS, st.integers(1, 4), st.integers(4, 7), st.integers(0, 3))
def test_multibyte_symbols_find_exact_offsets_of_equally_aligned_duplicates(
    strings, width, length, alignment_offset
):
    windows = [
        [
            (text[offset : offset + length], offset % width)
            for offset in range(len(text) - length + 1)
        ]
        for text in strings
    ]
    window_counts = Counter(
        window for text_windows in windows for window in text_windows
    )
    duplicate_offsets = [
        [
            offset
            for offset, window in enumerate(text_windows)
            if window_counts[window] > 1
        ]
        for text_windows in windows
    ]
    actual = zip(
        *build_collection(strings, width, alignment_offset).repeated_windows(
            length, width
        ),
        strict=True,
    )
    assert [[first, last] if last >= 0 else [] for first, last in actual] == [
        offsets[:1] + offsets[-1:] for offsets in duplicate_offsets
    ]


def planted(min_length: int) -> list[tuple[int, str]]:
    """Build rows with exact and near duplicates, a shared passage, periodic texts and edge cases.

    Includes repeated substrings of exactly ``min_length`` bytes and of one byte less.
    """
    rng = random.Random(min_length)
    original = prose(rng, 400, "east")
    passage = prose(rng, 120)
    at_threshold, below_threshold = (
        prose(rng, min_length).encode("ascii", "replace").decode()[:size]
        for size in (min_length, min_length - 1)
    )
    texts = [
        original,
        original,
        *(edited(rng, original, 4) for _ in range(5)),
        f"1{at_threshold}2",
        f"3{at_threshold}4",
    ]
    texts += [
        f"5{below_threshold}6{below_threshold}7",
        "a" * min_length,
        "b" * (min_length + 1),
        "xyz" * 30_000,
        "q " * 150 + prose(rng, 80),
    ]
    texts += [
        prose(rng, rng.randint(1, 70)) + passage[rng.randint(0, 9) :] + prose(rng, 60)
        for _ in range(40)
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    ("length", "sharding"),
    [
        (400, ShardingConfig()),
        (400, ShardingConfig(symbol_bytes=200, shard_bytes=20_000, anchor_pieces=3)),
        (21, ShardingConfig(8)),
    ],
)
def test_substring_deduplication_matches_brute_force(spark, length, sharding):
    rows = planted(length)
    result_df = remove_duplicate_substrings(
        documents(spark, rows, clashing=["key", "kept", "spans"]), length, sharding
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len((text or "").encode()) - len(deduplicated),
            spans,
            deduplicated,
        )
        for (doc_id, text), (spans, deduplicated) in zip(
            rows,
            brute_force.without_repeats([text for _, text in rows], length),
            strict=True,
        )
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_duplicate_substrings(
            documents(spark, []), sharding=ShardingConfig(symbol_bytes=400)
        ).collect()
        == []
    )
