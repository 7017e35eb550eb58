"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., NeurIPS 2016).

Rules are labelling functions over text statistics that vote good, vote bad or abstain. No labels are needed:
expectation-maximisation estimates each rule's vote distribution on good and bad texts from the rules' agreement across
the corpus. Documents are classified by their posterior probability of being good, so a single unreliable rule can't
reject one.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialframe.llm.tasks import with_computed_columns, text_or_empty
from dialframe.llm.words import Words
from dialframe.operators.staging import stage_as_table

BAD, ABSTAIN, GOOD = 0, 1, 2
MAX_RULES = 12

_STATISTICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, "
    "n_closed_lines long, n_stutters long, n_lettered_words long, n_plain_words long, n_upper_words long, "
    "n_exclamations long"
)
_SYMBOLS = b"#*$%&|<>"
_SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?\"')…”»。")
_PLAIN_WORD_PATTERN = (
    r"^[(\"'«“¿¡]?[\p{L}\p{M}]+(['’-][\p{L}\p{M}]+)*[)\"'»”]?[.,;:!?]?$"
)

# Priors for the proportions of bad and good texts, and for how often a rule votes bad, abstains and votes good on each
# class. They make the classes identifiable and prevent a corpus with no bad texts from being split in two.
_PRIOR_CLASSES = np.array([0.2, 0.8])
_PRIOR_VOTES = np.array([[0.45, 0.2, 0.35], [0.02, 0.18, 0.8]])
_PRIOR_SHARE = 0.05


def _flag_repeated_words(words: Words) -> np.ndarray:
    """Flag each word that belongs to a trigram occurring more than once in the same text."""
    starts = np.flatnonzero(words.starts_window(3))
    trigram_ids = np.repeat(np.arange(len(words.counts)), words.counts)[starts]
    for shift in range(3):
        trigram_ids, _ = pd.factorize(
            trigram_ids * len(words.vocabulary) + words.ids[starts + shift]
        )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    flags = np.zeros(len(words.ids), bool)
    flags[repeated_starts[:, None] + np.arange(3)] = True
    return flags


def _line_counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines),
    )


def _compute_statistics(texts: pa.Array) -> dict:
    words = Words.of(texts)
    contents = texts.cast(pa.binary()).to_pylist()

    def sum_over_words(vocab_values: pa.Array) -> np.ndarray:
        return words.sum_per_text(
            vocab_values.to_numpy(zero_copy_only=False)[words.ids]
        )

    n_lines, n_duplicate_lines, n_punctuated_lines = zip(
        *map(_line_counts, contents), strict=True
    )
    return {
        "n_words": words.counts,
        "word_chars": sum_over_words(pc.utf8_length(words.vocabulary)),
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in contents
        ],
        "n_dup_lines": n_duplicate_lines,
        "n_repeat_words": words.sum_per_text(_flag_repeated_words(words)),
        "n_lines": n_lines,
        "n_closed_lines": n_punctuated_lines,
        "n_stutters": words.sum_per_text(
            (words.ids == np.roll(words.ids, -1)) & words.starts_window(2)
        ),
        "n_lettered_words": sum_over_words(
            pc.match_substring_regex(words.vocabulary, r"\p{L}")
        ),
        "n_plain_words": sum_over_words(
            pc.match_substring_regex(words.vocabulary, _PLAIN_WORD_PATTERN)
        ),
        "n_upper_words": sum_over_words(pc.utf8_is_upper(words.vocabulary)),
        "n_exclamations": [text.count(b"!") for text in contents],
    }


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the quality rules; all are 0 for a null or empty text.

    ``word_chars`` counts the code points in words and ``n_symbols`` the characters ``#*$%&|<>``. Blank lines are
    ignored, and ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words`` counts words in a repeated
    trigram, and ``n_stutters`` counts words immediately followed by the same word.
    """
    return with_computed_columns(
        docs, _compute_statistics, _STATISTICS_SCHEMA, text_or_empty()
    )


def vote(is_good: Column, is_bad: Column) -> Column:
    """Build a rule that votes ``BAD`` if ``is_bad``, else ``GOOD`` if ``is_good``, and otherwise abstains."""
    return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


def standard_rules() -> dict[str, Column]:
    """Return the default rules for prose in space-delimited languages. They abstain on texts that are too short."""

    def per_word(count_col: str) -> Column:
        return F.when(F.col("n_words") >= 20, F.col(count_col) / F.col("n_words"))

    def per_line(count_col: str) -> Column:
        return F.when(F.col("n_lines") >= 4, F.col(count_col) / F.col("n_lines"))

    def vote_on_ratio(
        ratio: Column, good_threshold: float, bad_threshold: float
    ) -> Column:
        return vote(ratio <= good_threshold, ratio > bad_threshold)

    mean_word_length = per_word("word_chars")
    return {
        "symbols": vote_on_ratio(per_word("n_symbols"), 0.02, 0.1),
        "repeated_phrases": vote_on_ratio(per_word("n_repeat_words"), 0.2, 0.4),
        "stutters": vote_on_ratio(per_word("n_stutters"), 0.05, 0.15),
        "repeated_lines": vote_on_ratio(per_line("n_dup_lines"), 0.15, 0.4),
        "open_lines": vote_on_ratio(1 - per_line("n_closed_lines"), 0.3, 0.6),
        "words_without_letters": vote_on_ratio(
            1 - per_word("n_lettered_words"), 0.1, 0.2
        ),
        "malformed_words": vote_on_ratio(1 - per_word("n_plain_words"), 0.15, 0.3),
        "capitals": vote_on_ratio(per_word("n_upper_words"), 0.1, 0.4),
        "exclamations": vote_on_ratio(per_word("n_exclamations"), 0.05, 0.25),
        "word_length": vote(
            mean_word_length.between(3.5, 8), ~mean_word_length.between(3, 10)
        ),
    }


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model with (bad, good) proportions ``classes`` and probabilities ``votes[rule, class, vote]``."""

    rules: Mapping[str, Column]
    classes: np.ndarray
    votes: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = self.votes * self.classes[:, None]
        correct = joint[:, 0, BAD] + joint[:, 1, GOOD]
        return dict(
            zip(
                self.rules,
                (correct / joint[:, :, [BAD, GOOD]].sum(axis=(1, 2))).tolist(),
                strict=True,
            )
        )

    def probability(self) -> Column:
        """Return the posterior probability that a row from ``with_text_statistics`` is good."""
        log_odds = F.lit(float(np.log(self.classes[1] / self.classes[0])))
        for rule, log_likelihood_ratios in zip(
            self.rules.values(),
            np.log(self.votes[:, 1] / self.votes[:, 0]),
            strict=True,
        ):
            log_odds += F.lit(log_likelihood_ratios.tolist())[rule]
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    statistics: DataFrame, rules: Mapping[str, Column], tolerance: float = 1e-7
) -> LabelModel:
    """Estimate the class proportions and each rule's vote probabilities from all rows.

    Spark counts the distinct vote combinations. There are at most ``3 ** len(rules)``, regardless of corpus size, and
    expectation-maximisation runs on those counts until no vote probability changes by more than ``tolerance``.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    vote_counts = sorted(statistics.groupBy(F.array(*rules.values())).count().collect())
    one_hot_votes = np.eye(3)[
        np.array([votes for votes, _ in vote_counts], int).reshape(-1, len(rules))
    ]
    counts = np.array([count for _, count in vote_counts], float)
    pseudocounts = _PRIOR_CLASSES * (10 + _PRIOR_SHARE * counts.sum())
    class_probs = _PRIOR_CLASSES
    vote_probs = np.tile(_PRIOR_VOTES, (len(rules), 1, 1))
    while True:
        joint = class_probs * np.exp(
            np.einsum("brv,rcv->bc", one_hot_votes, np.log(vote_probs))
        )
        expected_counts = counts[:, None] * joint / joint.sum(axis=1, keepdims=True)
        class_counts = expected_counts.sum(axis=0) + pseudocounts
        expected_votes = (
            np.einsum("brv,bc->rcv", one_hot_votes, expected_counts)
            + pseudocounts[:, None] * _PRIOR_VOTES
        )
        previous_probs = vote_probs
        class_probs = class_counts / class_counts.sum()
        vote_probs = expected_votes / class_counts[:, None]
        if np.abs(vote_probs - previous_probs).max() <= tolerance:
            return LabelModel(rules, class_probs, vote_probs)


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return one row per document: ``doc_id``, its statistics, ``base_failed``, ``kept`` and ``probability``.

    A document fails the hard filters if it has fewer than ``min_words`` words (including null and empty texts), or more
    than ``max_repeat_percent`` of its words in repeated trigrams. Other documents are kept if their probability is at
    least ``min_probability``. Duplicate rows each contribute to the fit and get the same result.
    """
    statistics = stage_as_table(
        with_text_statistics(docs.select("doc_id", "text")).drop("text")
    )
    model = fit_label_model(statistics, standard_rules() if rules is None else rules)
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    scored = statistics.withColumns(
        {"base_failed": base_failed, "probability": model.probability()}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= min_probability)
    )
