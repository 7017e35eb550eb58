"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, groupby

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def similar_groups(
    rows: Sequence[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    """Return ``(doc_id, shingle count, minimum id in the group)`` for each ``(doc_id, text)``, comparing all pairs."""
    shingle_sets, groups = [shingles(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        min_size, max_size = sorted([len(shingle_sets[i]), len(shingle_sets[j])])
        if (
            min_size
            and min_size * threshold.denominator >= threshold.numerator * max_size
            and groups[i] != groups[j]
        ):
            overlap = len(shingle_sets[i] & shingle_sets[j])
            if overlap >= threshold * (min_size + max_size - overlap):
                groups = [
                    groups[i] if group == groups[j] else group for group in groups
                ]
    min_id_by_group = {}
    for (doc_id, _), group in zip(rows, groups, strict=True):
        if doc_id is not None:
            min_id_by_group[group] = min(doc_id, min_id_by_group.get(group, doc_id))
    return [
        (doc_id, len(shingle_set), min_id_by_group.get(group))
        for (doc_id, _), shingle_set, group in zip(
            rows, shingle_sets, groups, strict=True
        )
    ]


def without_repeats(
    texts: Sequence[str | None], window_size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's duplicate spans and remaining bytes, by counting every sliding window."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + window_size]
        for text in encoded_texts
        for start in range(len(text) - window_size + 1)
    )
    results = []
    for text in encoded_texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if window_counts[text[start : start + window_size]] > 1:
                duplicate_mask[start : start + window_size] = b"\x01" * window_size
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining))
    return results


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = []
    for pii_type, pattern in PII_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_terms = [
                digit * (1 + position % 2)
                for position, digit in enumerate(reversed(digits))
            ]
            is_valid = {
                "email": True,
                "ip": pii_type == "ip"
                and all(int(octet) <= 255 for octet in match[0].split(".")),
                "card": 16 <= len(digits) <= 19
                and sum(value - 9 * (value > 9) for value in luhn_terms) % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }
            if is_valid[pii_type]:
                spans.append((pii_type, *match.span()))
    return spans


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, code points in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
