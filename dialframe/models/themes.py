"""Extract themes from free-text answers so they can be aggregated like coded answers.

Words that co-occur far more often than expected by chance belong to the same topic. Co-occurrence counts over all
texts form a graph over the vocabulary, and each community in that graph is a theme. The number of themes is inferred
from the data, and generic phrases drop out because they aren't associated with any particular topic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialframe.functions.text import TOKEN_SEPARATOR
from dialframe.operators.communities import detect_communities
from dialframe.operators.dictionary import translate
from dialframe.operators.joins import broadcast_if_small, join_aggregate
from dialframe.operators.ordering import with_row_number
from dialframe.operators.staging import stage, stage_as_table
from dialframe.sources.tables import Tables

# Matches two consecutive words, or a non-Latin word, which can't be an answer code.
_PROSE_PATTERN = r"\p{L}\s+\p{L}|[\p{L}&&[^A-Za-z]]{2}"
_CLAUSE_BREAK = r"[,;.!?\n]+"


@dataclass(frozen=True)
class Themes:
    """The theme ``catalogue``, and each question's distinct ``answers`` with their assigned themes."""

    catalogue: DataFrame
    answers: DataFrame


def find_themes(
    tables: Tables, language: str = "russian", min_lift: float = 3.0, min_words: int = 4
) -> Themes:
    """Extract themes from all free-text answers that have no dictionary translation.

    A word pair must co-occur at least ``min_lift`` times as often as expected by chance, and a theme needs at least
    ``min_words`` words. Answers that contain no theme word are still returned, with a null ``theme``.
    """
    answers = _get_free_text_answers(tables)
    texts = answers.groupBy("text_id", "answer").agg(
        F.sum("answer_rows").alias("weight")
    )
    text_clauses = texts.select(
        "text_id",
        "weight",
        F.explode(F.split(F.lower("answer"), _CLAUSE_BREAK)).alias("clause"),
    )
    text_clauses = text_clauses.withColumn("clause", F.trim("clause"))
    clauses = (
        text_clauses.groupBy("clause")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("words", _content_words(language))
    )
    clauses = stage(clauses.filter(F.size("words") > 0))

    lexicon = _build_lexicon(clauses, min_lift, min_words)
    clause_themes = stage(_assign_clause_themes(clauses, lexicon))
    catalogue = broadcast_if_small(_build_catalogue(clause_themes, lexicon))
    coded = answers.join(
        _assign_text_themes(text_clauses, clause_themes), "text_id", "left"
    ).join(catalogue, "theme", "left")
    return Themes(
        catalogue,
        coded.select(
            "question_id", "answer", "answer_rows", *catalogue.columns, "tags"
        ),
    )


def _get_free_text_answers(tables: Tables) -> DataFrame:
    """Return each question's distinct free-text answers. ``text_id`` is a hash key that avoids copying the text."""
    answer_counts = tables.answers.groupBy("question_id", "answer").agg(
        F.count("*").alias("answer_rows")
    )
    free_text = translate(
        stage(answer_counts.filter(F.col("answer").rlike(_PROSE_PATTERN))),
        tables.dictionary,
    )
    return free_text.filter(F.col("answer_text") == F.col("answer")).withColumn(
        "text_id", F.sha2("answer", 256)
    )


def _content_words(language: str) -> Column:
    def tokenize(text: Column) -> Column:
        return F.regexp_extract_all(F.translate(text, "ё", "е"), F.lit(r"\p{L}{2,}"), 0)

    stop_words = F.lit(" ".join(StopWordsRemover.loadDefaultStopWords(language)))
    return F.array_except(tokenize(F.col("clause")), tokenize(stop_words))


def _assign_clause_themes(clauses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Assign each clause the most frequent ``theme`` among its words. ``hits`` counts its words in the lexicon."""
    word_themes = clauses.select(
        "clause", "weight", F.explode("words").alias("word")
    ).join(lexicon, "word")
    top_theme = F.mode("theme", deterministic=True)
    return word_themes.groupBy("clause", "weight").agg(
        top_theme.alias("theme"), F.count("*").alias("hits")
    )


def _build_catalogue(clause_themes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each theme's most frequent clause as ``label`` and its five most frequent words as ``keywords``."""
    labels = clause_themes.groupBy("theme").agg(
        F.max(F.struct("weight", "clause"))["clause"].alias("label")
    )
    rank = F.row_number().over(
        Window.partitionBy("theme").orderBy(F.desc("uses"), "word")
    )
    top_words = lexicon.withColumn("rank", rank).filter("rank <= 5")
    keywords = F.array_join(
        F.sort_array(F.collect_list(F.struct("rank", "word")))["word"], ", "
    )
    return labels.join(
        top_words.groupBy("theme").agg(keywords.alias("keywords")), "theme"
    )


def _assign_text_themes(text_clauses: DataFrame, clause_themes: DataFrame) -> DataFrame:
    """Assign each text its primary ``theme``, and all its themes as multi-choice ``tags``, by descending hits."""
    theme_hits = (
        text_clauses.join(clause_themes, "clause")
        .groupBy("text_id", "theme")
        .agg(F.sum("hits").alias("hits"))
    )
    ranked = F.sort_array(F.collect_list(F.struct(-F.col("hits"), "theme")))["theme"]
    tags = F.array_join(
        F.transform(ranked, lambda theme: F.concat(F.lit("theme"), theme)),
        TOKEN_SEPARATOR,
    )
    return theme_hits.groupBy("text_id").agg(
        ranked[0].alias("theme"), tags.alias("tags")
    )


def _build_lexicon(clauses: DataFrame, min_lift: float, min_words: int) -> DataFrame:
    """Return the ``theme`` and ``uses`` of each word in a theme. Themes are numbered by descending frequency."""
    tokens = clauses.select(
        "weight", "words", F.posexplode("words").alias("place", "word")
    )
    vocabulary = stage_as_table(
        tokens.groupBy("word").agg(F.sum("weight").alias("uses"))
    )
    [total_clauses] = clauses.agg(F.zeroifnull(F.sum("weight"))).first()

    neighbours = tokens.select(
        "weight",
        "word",
        F.explode(F.slice("words", F.col("place") + 2, 2)).alias("next"),
    )
    pairs = neighbours.groupBy(
        F.least("word", "next").alias("a"), F.greatest("word", "next").alias("b")
    )
    cooccurrences = pairs.agg(F.sum("weight").alias("together")).filter("together > 1")
    for endpoint in "ab":
        cooccurrences = cooccurrences.join(
            vocabulary.toDF(endpoint, f"uses_{endpoint}"), endpoint
        )
    lift = F.col("together") / F.col("uses_a") * total_clauses / F.col("uses_b")
    # Log-scale the weights so that fixed phrases don't dominate the weaker edges between a topic's phrases.
    edges = cooccurrences.filter(lift >= min_lift).select(
        "a", "b", F.floor(1000 * F.log1p("together")).alias("weight")
    )

    members = vocabulary.join(
        detect_communities(edges).withColumnRenamed("node", "word"), "word"
    )
    communities = members.groupBy("community").agg(
        F.count("*").alias("words"), F.sum("uses").alias("uses")
    )
    ranked = with_row_number(
        communities.filter(F.col("words") >= min_words),
        [],
        [F.desc("uses"), "community"],
    )
    themes = ranked.select("community", F.col("position").cast("int").alias("theme"))
    return stage_as_table(
        join_aggregate(members, themes, ["community"]).drop("community")
    )
