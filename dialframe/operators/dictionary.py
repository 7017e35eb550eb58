"""Answer dictionary lookups between tags and labels, and dictionary coverage reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialframe.functions.text import TOKEN_SEPARATOR, tokens
from dialframe.operators.joins import broadcast_if_small

LABEL_SEPARATOR = ", "

_CODE_PATTERN = r"\A[A-Za-z][A-Za-z0-9_]*\z"


def explode_answer_tokens(df: DataFrame) -> DataFrame:
    """Explode ``answer`` into one ``tag`` row per distinct token, with ``token_position`` in first-occurrence order."""
    return df.select(
        "*",
        F.posexplode(F.array_distinct(tokens("answer"))).alias("token_position", "tag"),
    )


def aggregate_tag_labels(dictionary: DataFrame) -> DataFrame:
    """Return one row per labelled tag, with all of its ``labels`` concatenated in code point order."""
    labels = F.array_join(F.sort_array(F.collect_list("rus_text")), LABEL_SEPARATOR)
    return dictionary.dropna().groupBy("tag").agg(labels.alias("labels"))


def label_tokens(answers: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Join the tokens of each distinct answer to their ``labels``, dropping unlabelled tokens."""
    return explode_answer_tokens(answers.select("answer").distinct()).join(
        aggregate_tag_labels(dictionary), "tag"
    )


def build_translations(answers: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Build ``answer_text`` for each distinct answer with at least one labelled token."""
    ordered_labels = F.sort_array(F.collect_list(F.struct("token_position", "labels")))[
        "labels"
    ]
    text = F.array_join(ordered_labels, LABEL_SEPARATOR)
    return (
        label_tokens(answers, dictionary)
        .groupBy("answer")
        .agg(text.alias("answer_text"))
    )


def translate(
    df: DataFrame, dictionary: DataFrame, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Add ``answer_text``: the labels of the answer's tags, or the original answer if no tag has a label.

    Only the tags and the distinct multi-choice answers are translated, then joined back as a lookup table. If
    ``df`` is expensive to compute, pass its source table as ``drawn_from`` to read the answers from there instead.
    """
    source = df if drawn_from is None else drawn_from
    multi_choice = source.select("answer").filter(
        F.col("answer").contains(TOKEN_SEPARATOR)
    )
    translations = build_translations(
        multi_choice.union(dictionary.select("tag")), dictionary
    )
    translated = df.join(broadcast_if_small(translations), "answer", "left")
    return translated.select(
        *df.columns, F.coalesce("answer_text", "answer").alias("answer_text")
    )


def lookup_outcome() -> Column:
    """Classify a dictionary lookup as ``unknown``, ``matched`` or ``ambiguous``."""
    matches = F.col("dictionary_rows")
    return (
        F.when(matches == 0, "unknown")
        .when(matches == 1, "matched")
        .otherwise("ambiguous")
        .alias("outcome")
    )


def with_answer_name(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Look up each answer by exact match and add ``answer_name``: its label, or the tag if it has none.

    The name is null if the tag is unknown or ambiguous; ``dictionary_rows`` distinguishes the two cases.
    """
    name = F.when(F.count("*") == 1, F.min(F.coalesce("rus_text", "tag")))
    names = dictionary.groupBy(F.col("tag").alias("answer")).agg(
        name.alias("answer_name"), F.count("*").alias("dictionary_rows")
    )
    return df.join(names, "answer", "left").fillna({"dictionary_rows": 0})


def with_tag(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the ``tag`` for each ``label``: empty if there's none, null if there are multiple ``dictionary_rows``."""
    tags = dictionary.groupBy(F.col("rus_text").alias("label")).agg(
        F.min("tag").alias("tag"), F.count("*").alias("dictionary_rows")
    )
    joined = df.join(tags, "label", "left").fillna({"tag": "", "dictionary_rows": 0})
    return joined.withColumn("tag", F.when(F.col("dictionary_rows") <= 1, F.col("tag")))


def compute_coverage(answers: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return usage counts and the dictionary ``state`` for every code in the answers or the dictionary."""
    label_counts = dictionary.groupBy("rus_text").agg(F.count("*").alias("label_uses"))
    entries = (
        dictionary.filter(F.isnotnull("tag"))
        .join(label_counts, "rus_text", "left")
        .groupBy("tag")
        .agg(
            F.count("*").alias("dictionary_rows"),
            F.max("label_uses").alias("label_uses"),
        )
    )
    usage = (
        explode_answer_tokens(answers.groupBy("question_id", "answer").count())
        .join(entries, "tag", "left")
        .filter(F.isnotnull("dictionary_rows") | F.col("tag").rlike(_CODE_PATTERN))
        .groupBy("tag")
        .agg(
            F.sum("count").alias("answer_rows"),
            F.count_distinct("question_id").alias("questions"),
        )
    )
    state = (
        F.when(F.isnull("dictionary_rows"), "missing")
        .when(F.col("dictionary_rows") > 1, "repeated_tag")
        .when(F.isnull("label_uses"), "no_label")
        .when(F.col("label_uses") > 1, "shared_label")
        .otherwise("ok")
    )
    counts = (
        F.zeroifnull(name).alias(name)
        for name in ("answer_rows", "questions", "dictionary_rows")
    )
    return usage.join(entries, "tag", "full").select(
        "tag", *counts, state.alias("state")
    )


def find_frequent_untranslated(
    answers: DataFrame, dictionary: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find answers with no labelled token that account for at least ``min_share`` of all untranslated rows.

    ``estimated_rows`` is exact. An exact count shuffles each task's distinct answers once and avoids the single-task
    final merge that a frequent-items sketch would need.
    """
    tag_labels = aggregate_tag_labels(dictionary)
    counts = (
        answers.filter(F.isnotnull("answer"))
        .groupBy("answer")
        .agg(F.count("*").alias("estimated_rows"))
    )
    untranslated = (
        explode_answer_tokens(counts)
        .join(tag_labels, "tag", "left")
        .groupBy("answer", "estimated_rows")
        .agg(F.count("labels").alias("labelled_tokens"))
        .filter(F.col("labelled_tokens") == 0)
    )
    total = untranslated.agg(F.sum("estimated_rows")).scalar()
    return untranslated.select(
        "answer", "estimated_rows", total.alias("total_rows")
    ).filter(F.col("estimated_rows") >= F.col("total_rows") * min_share)
