"""Check the predefined queries that have exact results against brute force on the sample documents."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from hashlib import sha256

import pytest

from dialframe.llm import queries
from tests.builders import to_multiset
from tests.llm import brute_force


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return (
        queries.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )


def test_similar_documents(spark, small_dir, rows):
    expected = brute_force.similar_groups(rows, 4, Fraction(85, 100))
    assert to_multiset(
        queries.similar_documents(spark, small_dir).drop("group_size")
    ) == to_multiset(expected)


def test_repeated_substrings(spark, small_dir, rows):
    expected = brute_force.without_repeats([text for _, text in rows], 400)
    assert to_multiset(queries.repeated_substrings(spark, small_dir)) == to_multiset(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for (doc_id, text), (spans, deduplicated) in zip(rows, expected, strict=True)
    )


def test_personal_data_spans(spark, small_dir, rows):
    actual = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, small_dir).collect()
    }
    for doc_id, text in rows:
        base_spans = brute_force.base_spans(text)
        serialized_spans, counts = ",".join(
            ":".join(map(str, span)) for span in base_spans
        ), Counter(kind for kind, _, _ in base_spans)
        assert actual[doc_id][1:5] == tuple(
            counts[kind] for kind in brute_force.PII_PATTERNS
        )
        assert (
            actual[doc_id].base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        )
        assert actual[doc_id].spans.startswith(serialized_spans)
