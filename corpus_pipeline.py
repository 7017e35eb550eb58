"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the ``documents`` schema. Run as a script to write the sequences: ``corpus_pipeline.py DATA OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialframe.llm.jaccard import drop_near_duplicates
from dialframe.llm.language import fit_dictionaries, identify_language
from dialframe.llm.mixing import apply_mix, cyclic_weights, plan_mix
from dialframe.llm.personal_data import redact
from dialframe.llm.queries import (
    SOURCE_WEIGHTS,
    held_out,
    packing_manifest,
    read,
    training_sequences,
)
from dialframe.llm.tasks import repartition_small_input
from dialframe.operators.staging import ScratchTables, stage_as_table
from dialframe.session import build_session


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or whose language is ambiguous."""
    nested_df = repartition_small_input(docs).select(
        F.struct("*").alias("document"), "text"
    )
    identified_df = identify_language(
        nested_df, fit_dictionaries(docs.filter(~held_out()))
    )
    return identified_df.filter("not rejected").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(repartition_small_input(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No documents are dropped."""
    masked_df = redact(repartition_small_input(docs))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times and keeps its id."""
    return apply_mix(docs, plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the packing manifest for 4,096-token sequences. Copies of a document are packed independently."""
    return packing_manifest(repartition_small_input(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def _prepare_docs_for_packing(
    spark: SparkSession, sf_dir: str, scratch: ScratchTables
) -> DataFrame:
    (_, first_stage), *middle_stages, _ = STAGES
    docs = scratch.stage(first_stage(spark, read(spark, sf_dir, "documents"), sf_dir))
    for _, stage in middle_stages:
        docs = scratch.replace(docs, stage(spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    _, last_stage = STAGES[-1]
    with ScratchTables() as scratch:
        return stage_as_table(
            last_stage(spark, _prepare_docs_for_packing(spark, sf_dir, scratch), sf_dir)
        )


def write_sequences(spark: SparkSession, sf_dir: str, output_path: str) -> None:
    """Write the token ids as packed by ``run``, one row per sequence. ``output_path`` must not already exist."""
    with ScratchTables() as scratch:
        training_sequences(
            repartition_small_input(_prepare_docs_for_packing(spark, sf_dir, scratch))
        ).write.parquet(output_path)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    write_sequences(build_session("corpus-pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
