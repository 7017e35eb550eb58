"""Tests for the quality rules and the byte-level classifier. The low-quality texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialframe.llm import queries
from dialframe.llm.quality_model import (
    CHUNK_BYTES,
    ByteNetwork,
    split_into_chunks,
    fit_network,
    score_quality,
)
from dialframe.llm.quality_rules import fit_label_model, evaluate_quality, vote
from tests.builders import to_multiset
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows, prose


def junk(rng: random.Random, words: int) -> str:
    tokens = prose(rng, words).split()
    return rng.choice(
        [" | ".join(tokens), "$$$ ".join(tokens), "!! ".join(tokens).upper()]
    )


def test_text_statistics_and_base_rules_match_brute_force(spark):
    rng = random.Random(5)
    tokens = ["a", "b", "A", "é#", "<|", "\n", "\n", " ", " ", " ", "\r", " "]
    rows = [
        *make_edge_case_rows(),
        *((i, "".join(rng.choices(tokens, k=i))) for i in range(400)),
    ]
    quality_df = evaluate_quality(documents(spark, rows, clashing=["n_words", "kept"]))
    expected_stats = [
        (doc_id, *brute_force.text_statistics(text)) for doc_id, text in rows
    ]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert to_multiset(quality_df, *columns) == to_multiset(
        (*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected_stats
    )
    assert quality_df.where("kept and base_failed or kept is null").isEmpty()


def test_label_model_estimates_rule_accuracies_without_labels(spark):
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.8, "d": 0.7, "e": 0.55}
    rules = {}
    for name, accuracy in accuracies.items():
        random_value = F.pmod(F.xxhash64("id", F.lit(name)), 1250) / 1000
        true_label = F.col("id") % 4 > 0
        prediction = F.when(random_value < 1, true_label == (random_value < accuracy))
        rules[name] = vote(prediction, ~prediction)
    assert fit_label_model(spark.range(30_000), rules).accuracies() == pytest.approx(
        accuracies, abs=0.04
    )


@pytest.mark.parametrize("junk_rows", [0, 60])
def test_rejects_low_quality_text_but_tolerates_one_failed_rule(spark, junk_rows):
    rng = random.Random(6)
    clean_texts = [
        *(prose(rng, rng.randint(60, 500)) for _ in range(300)),
        prose(rng, 200).upper(),
    ]
    rows = enumerate([*clean_texts, *(junk(rng, 200) for _ in range(junk_rows))])
    assert to_multiset(
        evaluate_quality(documents(spark, rows)).where("kept"), "doc_id"
    ) == to_multiset(zip(range(len(clean_texts))))


@pytest.mark.parametrize("length", [0, 127, 128, 129, 240, 241, 250])
def test_chunks_cover_every_convolution_window(length):
    content = bytes(range(length))
    chunks = split_into_chunks(content)
    assert chunks and len(chunks) % CHUNK_BYTES == 0
    assert all(content[start : start + 4] in chunks for start in range(length))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.2, param.shape) for param in ByteNetwork.untrained(rng))
    )
    content = prose(random.Random(0), 40).encode()
    chunks = np.frombuffer(split_into_chunks(content), np.uint8).reshape(
        -1, CHUNK_BYTES
    )
    gradient = network.gradient(chunks, np.array([len(chunks)]), np.ones(1))
    for name, param_gradient in gradient._asdict().items():
        step = rng.normal(0, 1e-8, param_gradient.shape)
        perturbed_network = network._replace(**{name: getattr(network, name) + step})
        loss_delta = np.log(
            network.score([content]) / perturbed_network.score([content])
        )[0]
        assert loss_delta == pytest.approx((param_gradient * step).sum(), rel=1e-3)


def test_network_learns_despite_invalid_labels_and_scores_full_text(spark):
    rng = random.Random(7)
    rows = [
        (doc_id, (prose if doc_id % 4 else junk)(rng, 100)) for doc_id in range(200)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(100)),
        (None, 1),
        (9000, None),
        (9005, 1),
        (-1, 0),
    ]
    docs = documents(
        spark,
        [*rows, (200, prose(rng, 300) + junk(rng, 5000)), *make_edge_case_rows()],
        clashing=["score", "label"],
    )
    network = fit_network(
        docs, spark.createDataFrame(labels, "doc_id long, label int"), steps=120
    )
    scored_rows = score_quality(docs, network).collect()
    assert len(scored_rows) == docs.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert all(
        (row.score > 0.5) == (row.doc_id % 4 > 0)
        for row in scored_rows
        if row.doc_id in range(100, 201)
    )


def test_handles_empty_labels_and_documents(spark):
    empty_df = documents(spark, [])
    network = fit_network(empty_df, spark.createDataFrame([], "doc_id long, label int"))
    assert to_multiset(
        score_quality(documents(spark, [(1, "text")]), network), "score"
    ) == {(0.5,): 1}
    assert (
        score_quality(empty_df, network).collect()
        == evaluate_quality(empty_df).collect()
        == []
    )


def test_held_out_accuracy(spark, medium_dir):
    labels_df = queries.read(spark, medium_dir, "labels")
    model_results = (
        queries.quality_scores(spark, medium_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (model_results.predicted == model_results.quality).mean() >= 0.95
    rule_results = (
        queries.rule_verdicts(spark, medium_dir)
        .where("not base_failed")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (rule_results.kept == rule_results.quality).mean() >= 0.98
