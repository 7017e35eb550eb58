"""Detect personal data (PII) by bootstrapping from regex matches (Agichtein and Gravano, 2000).

Emails, IP addresses, card numbers and phone numbers in their standard formats are the *seeds*. The n-grams of one to
three words on either side of a mention are its *patterns*. Spark alternately scores the two sides of the
pattern-identifier graph: a pattern's confidence reflects how often, across the corpus, its slot holds known identifiers
of one kind, and an identifier's confidence comes from the patterns it occurs in. A specific pattern such as "call me
at" therefore detects numbers that no regex covers, which in turn yield new patterns, while "the" detects nothing.

Long random strings in quotes are seeds of the kind ``secret``. Their format alone is weak evidence, so they are used to
learn patterns but are reported only when a high-confidence pattern confirms them.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialframe.llm.tasks import (
    with_computed_columns,
    map_batches,
    row_key,
    slice_by_bytes,
    text_or_empty,
)
from dialframe.llm.words import Words, window_hashes
from dialframe.operators.joins import join_aggregate
from dialframe.operators.staging import ScratchTables, stage_as_table

BASE_KINDS = ("email", "ip", "card", "phone")

# (*SKIP) resumes after a run in which no match can start, which keeps the search linear.
_PII_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]+"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_SECRET_PATTERN = regex.compile(
    r"""(?<=["'])(?=[\w+/=-]*[0-9])(?=[\w+/=-]*[A-Za-z])[\w+/=-]{32,}+(?=["'])""",
    regex.ASCII,
)
_IDENTIFIER_PATTERN = regex.compile(
    r"(?:\([0-9]++\)|\+?[0-9]++)(?:[\x20./-]?(?:\([0-9]++\)|[0-9]++))*+(?![\w@])"
    r"|[^\W\d_]++(?![\w@]|[.+/=-]\w)(*SKIP)(*FAIL)"
    r"|[\w@]++(?:[.+/=-][\w@]++)*+"
)
_PREFILTER_PATTERN = r"[0-9@_]"
_MIN_IDENTIFIER_CHARS = 6
_CONTEXT_WIDTHS = (1, 2, 3)
_SIDES = ("before", "after")
_CONTEXT_TRANSLATION = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
_BLOOM_FILTER_BITS = 1 << 24
_MENTIONS_SCHEMA = "mentions array<struct<kind string, start int, end int, instance string, before array<long>, after array<long>>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping settings. A trusted pattern needs ``min_confidence`` and ``min_support`` distinct identifiers.

    Confidence is multiplied by ``decay`` at each step from the seeds, and ``iterations`` limits semantic drift.
    """

    min_confidence: float = 0.5
    min_support: int = 3
    decay: float = 0.95
    iterations: int = 4


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(octet) <= 3 and int(octet or 0) <= 255
            for octet in (octet.lstrip("0") for octet in value.split("."))
        )
    if kind == "card":
        return 16 <= len(digits := _extract_digits(value)) <= 19 and _passes_luhn(
            digits
        )
    return kind == "email" or 8 <= len(_extract_digits(value)) <= 15


def find_base_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the leftmost non-overlapping matches of each PII regex. Invalid matches are dropped and not rescanned."""
    return [
        (kind, *match.span())
        for kind, pattern in _PII_PATTERNS.items()
        for match in pattern.finditer(text)
        if _is_valid(kind, match[0])
    ]


def _find_candidate_spans(text: str) -> list[tuple[str | None, int, int]]:
    """Return the seed spans, plus other identifier-like spans with a kind of ``None``."""
    spans = find_base_spans(text)
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\x01" * (end - start)
    for kind, pattern in (("secret", _SECRET_PATTERN), (None, _IDENTIFIER_PATTERN)):
        for match in pattern.finditer(text):
            start, end = match.span()
            if (
                end - start >= _MIN_IDENTIFIER_CHARS
                and 1 not in covered[start:end]
                and regex.search(_PREFILTER_PATTERN, match[0])
            ):
                covered[start:end] = b"\x01" * (end - start)
                spans.append((kind, start, end))
    return spans


def _context_words(texts: pa.Array) -> Words:
    normalised = [
        text.translate(_CONTEXT_TRANSLATION)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return Words.of(pa.array(normalised, pa.string()))


def _count_words_before(text: str, positions: set[int]) -> dict[int, int]:
    """Map each character position to the number of context words that start before it."""
    word_counts, count, previous = {}, 0, 0
    for position in sorted(positions):
        last_char = (
            text[max(previous - 1, 0) : previous]
            .encode()
            .translate(_CONTEXT_TRANSLATION)
        )
        count += len(
            (
                last_char
                + text[previous:position].encode().translate(_CONTEXT_TRANSLATION)
            ).split()
        ) - len(last_char.split())
        word_counts[position], previous = count, position
    return word_counts


def _extract_mentions(texts: pa.Array) -> dict:
    """Extract each text's seeds and candidates, with the hashes of the n-grams before and after them."""
    mentions = [[] for _ in range(len(texts))]
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    )
    indexed_texts = zip(
        candidate_rows.to_pylist(), texts.take(candidate_rows).to_pylist(), strict=True
    )
    matches = [
        (row, text, spans)
        for row, text in indexed_texts
        if (spans := _find_candidate_spans(text))
    ]
    words = _context_words(pa.array([text for _, text, _ in matches], pa.string()))
    word_hashes = words.hashes()
    ngram_hashes = {
        width: window_hashes(word_hashes, width).view(np.int64)
        for width in _CONTEXT_WIDTHS
    }
    for (row, text, spans), doc_start, doc_end in zip(
        matches, words.bounds, words.bounds[1:], strict=False
    ):
        word_counts = _count_words_before(
            text, {position for _, *positions in spans for position in positions}
        )
        for kind, start, end in spans:
            left, right = doc_start + word_counts[start], doc_start + word_counts[end]
            before = [
                ngram_hashes[width][left - width]
                for width in _CONTEXT_WIDTHS
                if left - width >= doc_start
            ]
            after = [
                ngram_hashes[width][right]
                for width in _CONTEXT_WIDTHS
                if right + width <= doc_end
            ]
            mentions[row].append(
                (kind, start, end, text[start:end].lower(), before, after)
            )
    return {"mentions": mentions}


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], sieve: Broadcast
) -> Iterator[dict]:
    bloom_filter = np.unpackbits(sieve.value.view(np.uint8), bitorder="little").view(
        bool
    )
    for texts in (
        batch["text"][row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        words = _context_words(texts)
        word_hashes = words.hashes()
        for width in _CONTEXT_WIDTHS:
            ngram_hashes = window_hashes(word_hashes, width).view(np.int64)
            ngram_hashes = ngram_hashes[
                words.starts_window(width)[: len(ngram_hashes)]
                & bloom_filter[ngram_hashes % _BLOOM_FILTER_BITS]
            ]
            yield dict(
                zip(
                    ["words", "occurrences"],
                    np.unique(ngram_hashes, return_counts=True),
                    strict=True,
                )
            )


def _count_pattern_occurrences(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count the patterns' n-grams in the corpus. A fixed-size Bloom filter drops most others before the shuffle."""
    bit_index = F.pmod("words", F.lit(_BLOOM_FILTER_BITS))
    bitmasks = patterns.groupBy(F.shiftright(bit_index, 6).alias("cell")).agg(
        F.bit_or(
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
            )
        ).alias("bits")
    )
    bitmask_table = bitmasks.toArrow()
    bloom_filter = np.zeros(_BLOOM_FILTER_BITS // 64, "<i8")
    bloom_filter[bitmask_table["cell"].to_numpy()] = bitmask_table["bits"].to_numpy()
    count_fn = partial(
        _count_ngrams, sieve=texts.sparkSession.sparkContext.broadcast(bloom_filter)
    )
    counts = map_batches(
        texts.select("text").filter(F.lit(len(bitmask_table) > 0)),
        count_fn,
        "words long, occurrences long",
    )
    return counts.groupBy("words").agg(F.sum("occurrences").alias("occurrences"))


def _build_pattern_graph(
    texts: DataFrame,
    mentions: DataFrame,
    config: BootstrapConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Build the pattern-identifier edges for patterns that could meet the support and confidence thresholds.

    ``fillers`` counts the values in a pattern's slot: each distinct identifier once, and other values per occurrence.
    """
    sides = [
        F.struct(F.lit(side).alias("side"), F.col(side).alias("sequences"))
        for side in _SIDES
    ]
    contexts = mentions.select("instance", F.inline(F.array(*sides)))
    edges = contexts.select("instance", "side", F.explode("sequences").alias("words"))
    edges = scratch.stage(edges.groupBy("instance", "side", "words").count())
    patterns = edges.groupBy("side", "words").agg(
        F.count("*").alias("instances"), F.sum("count").alias("mentions")
    )
    patterns = scratch.stage(patterns.filter(F.col("instances") >= config.min_support))
    n_fillers = (
        1
        + F.col("instances")
        + F.greatest(F.col("occurrences") - F.col("mentions"), F.lit(0))
    )
    pattern_counts = patterns.join(
        _count_pattern_occurrences(texts, patterns), "words"
    ).withColumn("fillers", n_fillers)
    candidates = pattern_counts.filter(
        F.col("instances") >= config.min_confidence * F.col("fillers")
    )
    return scratch.stage(
        join_aggregate(
            edges, candidates.select("side", "words", "fillers"), ["side", "words"]
        )
    )


def _score_identifiers(
    graph: DataFrame, known: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Score patterns from the known identifiers, then score each identifier from its best pattern on each side."""
    pattern_keys = ["side", "words"]
    grouped = graph.join(known, "instance").groupBy(*pattern_keys, "kind", "fillers")
    confidence_sum = F.sum(F.col("confidence").cast("decimal(20, 6)")).cast("double")
    scored = grouped.agg(
        (confidence_sum / F.col("fillers")).alias("confidence"),
        F.count("*").alias("support"),
    )
    supported = scored.filter(F.col("support") >= config.min_support)
    trusted = supported.filter(F.col("confidence") >= config.min_confidence)
    scored_edges = join_aggregate(
        graph, trusted.select(*pattern_keys, "kind", "confidence"), pattern_keys
    )
    error_probs = [
        1 - F.zeroifnull(F.max(F.when(F.col("side") == side, F.col("confidence"))))
        for side in _SIDES
    ]
    return scored_edges.groupBy("instance", "kind").agg(
        (config.decay * (1 - error_probs[0] * error_probs[1])).alias("confidence")
    )


def _bootstrap(
    graph: DataFrame, seeds: DataFrame, config: BootstrapConfig, scratch: ScratchTables
) -> DataFrame:
    """Return the most likely ``kind`` of each identifier confirmed by a trusted pattern."""
    known, total_confidence = seeds, 0.0
    for _ in range(max(config.iterations, 1)):
        confirmed = scratch.stage(_score_identifiers(graph, known, config))
        previous_total, [total_confidence] = (
            total_confidence,
            confirmed.agg(F.zeroifnull(F.sum("confidence"))).first(),
        )
        if total_confidence - previous_total < 1e-3:
            break
        known = (
            seeds.unionByName(confirmed)
            .groupBy("instance", "kind")
            .agg(F.max("confidence").alias("confidence"))
        )
    return confirmed.groupBy("instance").agg(
        F.max(F.struct("confidence", "kind"))["kind"].alias("kind")
    )


def _span_struct(source: Column, learned: bool) -> Column:
    return F.struct(
        *(source[name].alias(name) for name in ("kind", "start", "end")),
        F.lit(learned).alias("learned"),
    )


def _detect_spans(
    docs: DataFrame, seeds: DataFrame | None, config: BootstrapConfig
) -> DataFrame:
    texts = docs.select("doc_id", row_key().alias("key"), text_or_empty().alias("text"))
    doc_mentions = stage_as_table(
        with_computed_columns(
            texts, _extract_mentions, _MENTIONS_SCHEMA, F.col("text")
        ).drop("text")
    )
    mentions = doc_mentions.select("key", F.inline("mentions"))
    known = mentions.filter("kind is not null").select("instance", "kind")
    if seeds is not None:
        known = known.union(seeds.select(F.lower("value"), "kind").dropna())
    with ScratchTables() as scratch:
        known = scratch.stage(known.distinct().withColumn("confidence", F.lit(1.0)))
        kinds = _bootstrap(
            _build_pattern_graph(texts, mentions, config, scratch),
            known,
            config,
            scratch,
        )
        candidates = mentions.filter(
            F.col("kind").isNull() | ~F.col("kind").isin(*BASE_KINDS)
        )
        confirmed = join_aggregate(
            candidates.select("key", "start", "end", "instance"), kinds, ["instance"]
        )
        learned_spans = stage_as_table(
            confirmed.groupBy("key").agg(
                F.collect_set(_span_struct(F.struct("*"), True)).alias("learned")
            )
        )
    base_spans = F.transform(
        F.filter("mentions", lambda mention: mention["kind"].isin(*BASE_KINDS)),
        lambda mention: _span_struct(mention, False),
    )
    spans = F.concat(base_spans, F.coalesce(F.array_sort("learned"), F.array()))
    return doc_mentions.join(learned_spans, "key", "left").select(
        "doc_id", "key", spans.alias("spans")
    )


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig | None = None,
) -> DataFrame:
    """Return one row per document: ``doc_id`` and its PII ``spans`` of ``(kind, start, end, learned)``.

    Offsets are in code points. Regex spans come first, sorted in ``BASE_KINDS`` order and then by start, and may
    overlap each other. Learned spans follow, sorted by kind and start, and never overlap another span. ``seeds`` may
    add known ``(kind, value)`` pairs of any kind, which are used to learn patterns in the same way as secrets. Null and
    empty texts have no spans. Duplicate rows get the same spans and add no support to a pattern. Ties between kinds go
    to the name that sorts last.
    """
    return _detect_spans(docs, seeds, config or BootstrapConfig()).drop("key")


def _mask_text(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Mask the spans, then reapply the PII regexes until none matches, as masking can expose an adjacent number."""
    while spans:
        parts, cursor = [], 0
        for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        text = "".join([*parts, text[cursor:]])
        spans = find_base_spans(text)
    return text


def _mask_batch(texts: pa.Array, spans: pa.Array) -> dict:
    span_lists = (
        [(span["kind"], span["start"], span["end"]) for span in row_spans or []]
        for row_spans in spans.to_pylist()
    )
    return {"masked": list(map(_mask_text, texts.to_pylist(), span_lists))}


def redact(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig | None = None,
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans merge into one placeholder. Texts without spans, including
    null texts, are unchanged.
    """
    detected = _detect_spans(docs, seeds, config or BootstrapConfig()).filter(
        F.size("spans") > 0
    )
    detected = stage_as_table(detected.select("key", "spans").distinct())
    # Every span contains a prefilter character, so texts without one can skip the shuffle.
    may_contain_pii = text_or_empty().rlike(_PREFILTER_PATTERN)
    keyed = docs.filter(may_contain_pii).select(
        F.struct("*").alias("document"), row_key().alias("key")
    )
    text_to_mask = F.when(
        F.col("spans").isNotNull(),
        F.make_valid_utf8(F.col("document.text").cast("string")),
    )
    masked = with_computed_columns(
        keyed.join(detected, "key", "left"),
        _mask_batch,
        "masked string",
        text_to_mask,
        F.col("spans"),
    )
    document = F.col("document").withField(
        "text", F.coalesce("masked", "document.text")
    )
    return (
        masked.select(document.alias("document"))
        .select("document.*")
        .union(docs.filter(~may_contain_pii))
    )
