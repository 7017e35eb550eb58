from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dialframe.llm import queries
from dialframe.llm.cutting_stock import plan_cuts, price_patterns, solve_relaxation
from dialframe.llm.packing import assemble_sequences, pack
from dialframe.llm.tokens import ID_TYPE, _Encoder, tokenize, tokenizer_file
from dialframe.operators.staging import create_literal_df
from tests.builders import to_multiset
from tests.llm.corpus import documents, measure_memory, make_edge_case_rows, prose


def as_bytes(token_ids) -> bytes:
    return np.array(token_ids, ID_TYPE).tobytes()


def check_and_get_sequence_lengths(segments, capacity: int) -> list[int]:
    """Check that sequence IDs and offsets are contiguous and no sequence exceeds capacity; return the lengths."""
    lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id]
        lengths[segment.sequence_id] += segment.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def test_pricing_finds_highest_value_pattern():
    sizes = np.array([3, 5, 7])
    prices = np.array([0.2, 0.45, 0.5])
    feasible_patterns = [
        counts for counts in np.ndindex(8, 5, 4) if counts @ sizes <= 23
    ]
    assert (price_patterns(sizes, prices, 23) @ prices).max() == pytest.approx(
        max(feasible_patterns @ prices)
    )


def test_textbook_cutting_stock_instance_reaches_known_optimum():
    sizes = np.array([14, 31, 36, 45])
    demands = np.array([211, 395, 610, 97])
    assert solve_relaxation(sizes, demands, 100, gap=0)[1].sum() == pytest.approx(
        452.25
    )
    assert (
        plan_cuts(
            np.bincount(sizes, demands, 101).astype(int), 100, max_classes=4
        ).sequences
        == 453
    )


def test_column_generation_is_within_three_percent_of_lower_bound():
    lengths = np.random.default_rng(0).integers(900, 1500, 100_000)
    assert (
        plan_cuts(np.bincount(lengths), 4096, max_classes=100).sequences
        < 1.03 * lengths.sum() / 4096
    )


@settings(database=None, derandomize=True, deadline=None, max_examples=60)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 10**12) | st.integers(1, 5)),
    st.integers(1, 64),
)
def test_plan_has_exactly_one_slot_per_segment(counts, max_classes):
    histogram = np.array([counts.get(length, 0) for length in range(65)])
    plan = plan_cuts(histogram, 64, max_classes)
    assert (plan.patterns @ plan.sizes <= 64).all() and (plan.repeats > 0).all()
    assert (
        np.cumsum(plan.repeats @ plan.patterns).tolist()
        == np.cumsum(histogram)[plan.sizes].tolist()
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_full_text_encoding(spark, name, by_word):
    rows = make_edge_case_rows()
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenized_df = tokenize(
        documents(spark, rows, clashing=["ids"]), tokenizer_file(name), 2, by_word
    )
    expected = [
        as_bytes([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for _, text in rows
    ]
    assert to_multiset(tokenized_df, "doc_id", "ids") == to_multiset(
        zip((doc_id for doc_id, _ in rows), expected, strict=True)
    )


def test_word_cache_uses_little_memory_and_preserves_token_ids():
    rng = random.Random(2)
    encoder = _Encoder(Path(tokenizer_file(queries.VOCABULARY)).read_text("utf-8"))
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(20_000)]
    encoder.by_word(pa.array(["first"]))
    retained_bytes, _ = measure_memory(
        lambda: encoder.by_word(pa.array([" ".join(words)]))
    )
    assert retained_bytes < 50 * len(words)
    mixed_text = " ".join(
        rng.sample([*words[:3000], *prose(rng, 3000).split(), "long" * 20], 6001)
    )
    for texts in (
        ["", " "],
        ["", mixed_text, "first"],
        [mixed_text],
        [text or "" for _, text in make_edge_case_rows(100)],
    ):
        actual, expected = encoder.by_word(pa.array(texts)), encoder.by_text(
            pa.array(texts)
        )
        assert [token_ids.tobytes() for token_ids in actual] == [
            token_ids.tobytes() for token_ids in expected
        ]


def test_every_token_is_in_exactly_one_segment_including_edge_cases(spark):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.VOCABULARY))
    rows = [
        *make_edge_case_rows(),
        *((doc_id, prose(rng, rng.randint(1, 900))) for doc_id in range(300)),
    ]
    segments = queries.packing_manifest(
        documents(spark, rows, clashing=["start", "length", "offset"])
    ).collect()
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(token_ids), 4096):
            chunk = token_ids[start : start + 4096]
            expected[
                doc_id, start, len(chunk), zlib.crc32(as_bytes(chunk)), len(token_ids)
            ] += 1
    assert to_multiset(segment[:5] for segment in segments) == expected
    lengths = check_and_get_sequence_lengths(segments, 4096)
    assert len(lengths) <= sum(lengths) / 4096 + 2


def test_packing_splits_segments_to_reduce_padding_and_preserves_token_ids(spark):
    rows = [
        (doc_id, as_bytes(range(100 * doc_id + 1, 100 * doc_id + 34)))
        for doc_id in range(200)
    ]
    packed_df = pack(
        create_literal_df(
            spark, [*rows, (200, None), (201, b"")], "doc_id long, ids binary"
        ),
        capacity=64,
    )
    assert len(check_and_get_sequence_lengths(packed_df.collect(), 64)) == 104
    sequences = assemble_sequences(packed_df, capacity=64).collect()
    token_ids = np.concatenate([np.frombuffer(row.ids, ID_TYPE) for row in sequences])
    assert as_bytes(np.sort(token_ids[token_ids > 0])) == b"".join(
        content for _, content in rows
    )
    assert all(
        len(row.ids) == 4 * (row.n_tokens if row.n_tokens.bit_count() == 1 else 64)
        for row in sequences
    )


def test_empty_input_returns_empty_manifest(spark):
    assert queries.packing_manifest(documents(spark, [])).collect() == []
