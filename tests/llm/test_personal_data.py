"""PII detection and redaction tests. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import random
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from dialframe.llm.personal_data import find_base_spans, find_personal_data, redact
from dialframe.operators.staging import create_literal_df
from tests.builders import to_multiset
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows, prose

PII_FRAGMENTS = [
    *"aé@.-_+ ()1",
    "0255",
    "256",
    "1.2",
    "b.c",
    "555 01",
    "4111111111111111",
]


@settings(database=None, derandomize=True, max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert find_base_spans(text) == brute_force.base_spans(text)


def test_very_long_tokens_take_linear_time():
    start = time.process_time()
    assert (
        find_base_spans(
            " x ".join(
                ["a" * 300_000, "7" * 300_000, "1.2.3." + "9" * 9000, "a." * 100_000]
            )
        )
        == []
    )
    assert time.process_time() - start < 5


def learned(spark, texts: list[str], **options) -> set[tuple[str, str]]:
    pii_rows = find_personal_data(
        documents(spark, enumerate(texts)), **options
    ).collect()
    spans = [
        (texts[row.doc_id], span)
        for row in pii_rows
        for span in row.spans
        if span.learned
    ]
    return {(span.kind, text[span.start : span.end]) for text, span in spans}


def test_bootstrapping_iteratively_learns_new_identifiers_and_patterns(spark):
    rng = random.Random(8)
    local_phones = [f"(020) 555-01{i}" for i in range(10, 18)]
    mentions = [f"Call me at +44 20 5550 1{i}" for i in range(10, 30)]
    mentions += [
        f"{prefix} {phone}"
        for phone in local_phones
        for prefix in ("call me at:", "pager")
    ]
    mentions += [
        "pager 99-88-77-66",
        "call me at home",
        *(f"order 2024-0{i}-11" for i in range(9)),
    ]
    mentions += [
        *(f"the +44 20 5550 2{i}" for i in range(10, 30)),
        "the ISO-8859-1",
        *["the weather"] * 99,
    ]
    texts = [f"{prose(rng, 9)} {mention} {prose(rng, 9)}" for mention in mentions]
    assert learned(spark, texts) == {
        ("phone", phone) for phone in [*local_phones, "99-88-77-66"]
    }


def test_custom_seeds_propagate_entity_type_and_duplicates_add_no_support(spark):
    texts = [f"{word} patient no. MR-100{i}" for i, word in enumerate("abcde")]
    texts += [*["write to ann@example.org"] * 50, "write to room_1234"]
    seeds_df = create_literal_df(
        spark, [("record", f"MR-100{i}") for i in range(4)], "kind string, value string"
    )
    assert learned(spark, texts, seeds=seeds_df) == {
        ("record", f"MR-100{i}") for i in range(5)
    }


def test_detects_base_spans_in_edge_cases_and_redacts_only_pii(spark):
    pii_text = "🙂 ann@example.org, +1 10.0.0.255 4 or 10.0.0.1 4111-1111-1111-1111; not 4111-1111-1111-1112"
    rows = [(1, pii_text), (1, pii_text), (None, pii_text), *make_edge_case_rows()]
    docs = documents(spark, rows, clashing=["spans", "key", "masked"])
    expected_spans = [
        (doc_id, [(*span, False) for span in brute_force.base_spans(text)])
        for doc_id, text in rows
    ]
    assert to_multiset(find_personal_data(docs)) == to_multiset(expected_spans)
    redacted_text = "🙂 [EMAIL], [PHONE] or [IP] [CARD]; not 4111-1111-1111-1112"
    expected_rows = [
        (doc_id, redacted_text if text == pii_text else text, *["clash"] * 3)
        for doc_id, text in rows
    ]
    assert to_multiset(redact(docs)) == to_multiset(expected_rows)


def test_redact_handles_empty_input(spark):
    assert redact(documents(spark, [])).collect() == []
