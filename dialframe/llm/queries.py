"""Predefined queries taking ``(spark, data_dir)``. Each runs one operator on a full table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialframe.llm.jaccard import SimilarityConfig, find_near_duplicate_groups
from dialframe.llm.language import fit_dictionaries, identify_language
from dialframe.llm.mixing import cyclic_weights, plan_mix
from dialframe.llm.neighbours import find_nearest_neighbours
from dialframe.llm.packing import assemble_sequences, pack
from dialframe.llm.personal_data import BASE_KINDS, find_personal_data
from dialframe.llm.quality_model import fit_network, score_quality
from dialframe.llm.quality_rules import evaluate_quality
from dialframe.llm.substring_dedup import remove_duplicate_substrings
from dialframe.llm.tasks import repartition_small_input
from dialframe.llm.tokens import tokenize, tokenizer_file
from dialframe.session import configure_session

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096
SOURCE_WEIGHTS = (1, 2, 3)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{data_dir}/{table}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def _tokenize_docs(docs: DataFrame) -> DataFrame:
    return tokenize(
        docs.select("doc_id", "text"),
        tokenizer_file(VOCABULARY),
        END_OF_DOCUMENT,
        by_word=True,
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return pack(
        _tokenize_docs(docs), SEQUENCE_TOKENS, payload={"ids_crc32": F.crc32("ids")}
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Build the sequences described by ``packing_manifest``, with their token ids and piece boundaries."""
    return assemble_sequences(
        pack(_tokenize_docs(docs), SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the manifest."""
    return packing_manifest(repartition_small_input(read(spark, data_dir, "documents")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    groups = find_near_duplicate_groups(
        repartition_small_input(read(spark, data_dir, "documents")),
        SimilarityConfig(width=4, threshold=0.85),
    )
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the labelled documents outside the holdout set."""
    docs = read(spark, data_dir, "documents")
    predictions = identify_language(
        repartition_small_input(docs.select("doc_id", "text")),
        fit_dictionaries(docs.filter(~held_out())),
    )
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        "margin",
        "rejected",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every duplicated substring of at least 400 bytes."""
    return remove_duplicate_substrings(
        repartition_small_input(read(spark, data_dir, "documents")), min_length=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, with at most three copies of each."""
    plan = plan_mix(read(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, training on the labels outside the holdout set."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = (
        read(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", F.col("quality").alias("label"))
    )
    predicted = (F.col("score") >= 0.3).cast("int")
    scored = score_quality(repartition_small_input(docs), fit_network(docs, labels))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours found by inner product for each vector whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), count=20
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document. Per-kind counts and the digest cover regex spans; ``spans`` also has learned ones."""

    def format_span(span: Column) -> Column:
        kind = F.concat(F.when(span["learned"], "learned_").otherwise(""), span["kind"])
        return F.concat_ws(
            ":", kind, span["start"].cast("string"), span["end"].cast("string")
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: ~span["learned"])
    return find_personal_data(
        repartition_small_input(read(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        F.sha2(F.array_join(F.transform(base_spans, format_span), ","), 256).alias(
            "base_sha256"
        ),
        F.array_join(F.transform("spans", format_span), ",").alias("spans"),
        (F.size("spans") - F.size(base_spans)).cast("long").alias("n_learned"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the weighted quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = evaluate_quality(
        repartition_small_input(read(spark, data_dir, "documents"))
    )
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "probability")
