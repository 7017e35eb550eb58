from __future__ import annotations

import random

import pytest

from dialframe.llm import queries
from dialframe.llm.language import fit_dictionaries, identify_language
from tests.builders import to_multiset, plan_of
from tests.llm.corpus import (
    SYLLABLES_BY_LANGUAGE,
    documents,
    make_edge_case_rows,
    prose,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    rows = [
        (1, prose(rng, 80, lang), lang)
        for lang in ["north"] * 300 + ["south"] * 30 + ["east"] * 30
    ]
    return documents(
        spark,
        [*rows, (2, "unlabelled", None), (3, None, "void"), (4, "123", "void")],
        "lang string",
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return fit_dictionaries(labelled, sample_rows=100)


def test_dictionaries_are_bounded_and_ignore_duplicates_and_partitioning(
    labelled, dictionaries
):
    assert dictionaries.keys() == SYLLABLES_BY_LANGUAGE.keys()
    assert all(len(content.decode()) <= 100 * 202 for content in dictionaries.values())
    assert (
        fit_dictionaries(labelled.union(labelled).repartition(5), sample_rows=100)
        == dictionaries
    )


def test_prediction_uses_full_text_and_rejects_unknown_scripts(spark, dictionaries):
    rng = random.Random(3)
    rows = [
        (1, prose(rng, 8, "south").upper()),
        (2, prose(rng, 2000) + prose(rng, 9000, "east")),
        (3, "αβγ δεζ ηθι"),
    ]
    predictions_df = identify_language(
        documents(spark, rows, clashing=["score", "lang"]), dictionaries
    )
    assert to_multiset(
        predictions_df, "doc_id", "lang_pred", "rejected"
    ) == to_multiset([(1, "south", False), (2, "east", False), (3, "east", True)])
    assert "Exchange" not in plan_of(predictions_df)


def test_only_texts_without_letters_are_undetermined(spark, dictionaries):
    predictions = identify_language(
        documents(spark, [*make_edge_case_rows(), (1, "12 + 3 🙂")]), dictionaries
    ).collect()
    assert len(predictions) == len(make_edge_case_rows()) + 1
    for row in predictions:
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, row.text or ""))
        ) and 0 <= row.score <= 1
        assert row.rejected or row.lang_pred != "und"


def test_handles_empty_input_and_zero_or_one_language(spark, dictionaries):
    docs_df = documents(spark, [(1, "words")])
    assert fit_dictionaries(documents(spark, [], "lang string")) == {}
    assert to_multiset(
        identify_language(docs_df, {}), "lang_pred", "score", "rejected"
    ) == to_multiset([("und", 0.0, False)])
    assert to_multiset(
        identify_language(docs_df, {"east": dictionaries["east"]}), "lang_pred"
    ) == to_multiset([("east",)])
    assert identify_language(documents(spark, []), dictionaries).collect() == []


def test_held_out_accuracy(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir).join(
        queries.read(spark, medium_dir, "documents"), "doc_id"
    )
    held_out = predictions_df.where("held_out").toPandas()
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() >= 0.97 and held_out.rejected.mean() <= 0.03
