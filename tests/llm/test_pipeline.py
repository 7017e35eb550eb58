from __future__ import annotations

import random
import zlib

import corpus_pipeline
from dialframe.operators.staging import stage_as_table
from tests.builders import to_multiset
from tests.llm.corpus import (
    SYLLABLES_BY_LANGUAGE,
    documents,
    edited,
    make_edge_case_rows,
    prose,
)

COLUMNS = "lang string, source string, n_chars long"


def test_stage_outputs_propagate_downstream(spark):
    rng = random.Random(9)
    texts = [
        (prose(rng, 300, lang), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for _ in range(40)
    ]
    # The email address is synthetic.
    texts += [
        (f"{prose(rng, 80)} ann@example.org", "north"),
        (edited(rng, texts[0][0], 2), "north"),
        texts[1],
    ]
    rows = [
        (doc_id, text, lang, "abc"[doc_id % 3], len(text))
        for doc_id, (text, lang) in enumerate(texts)
    ]
    docs = documents(
        spark,
        [*rows, *((*row, None, None, None) for row in make_edge_case_rows())],
        COLUMNS,
        ["rejected", "unit"],
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stage_as_table(stage(spark, results[-1], "unused")))
    _, identified_df, deduplicated_df, redacted_df, mixed_df, packed_df = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert identified_df.filter("doc_id < 9003").count() == len(rows)
    assert to_multiset(
        deduplicated_df.filter("doc_id < 9000"), "doc_id"
    ) == to_multiset(zip(range(121)))
    [redacted_row] = redacted_df.dropna().exceptAll(deduplicated_df).collect()
    assert redacted_row.text.endswith(" [EMAIL]") and redacted_row.n_chars == len(
        redacted_row.text
    )
    assert redacted_df.count() == deduplicated_df.count()
    assert (
        set(to_multiset(mixed_df)) < set(to_multiset(redacted_df))
        and 1 < max(to_multiset(mixed_df).values()) <= 3
    )
    assert to_multiset(packed_df.filter("start = 0"), "doc_id") == to_multiset(
        mixed_df, "doc_id"
    )


def test_written_sequences_match_manifest(spark, small_dir, tmp_path):
    corpus_pipeline.write_sequences(spark, small_dir, f"{tmp_path}/sequences")
    sequences = {
        row.sequence_id: row
        for row in spark.read.parquet(f"{tmp_path}/sequences").collect()
    }
    segments = corpus_pipeline.run(spark, small_dir).collect()
    assert (
        0
        < sum(segment.length for segment in segments)
        == sum(row.n_tokens for row in sequences.values())
    )
    for segment in segments:
        sequence = sequences[segment.sequence_id]
        assert segment.offset in sequence.boundaries
        assert (
            zlib.crc32(
                sequence.ids[4 * segment.offset : 4 * (segment.offset + segment.length)]
            )
            == segment.ids_crc32
        )


def test_empty_corpus_returns_empty_manifest(spark, tmp_path):
    documents(spark, [], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
