from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from dialframe.llm.mixing import apply_mix, cyclic_weights, named_weights, plan_mix
from tests.builders import to_multiset, plan_of
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows

WEIGHTS = cyclic_weights([1, 2, 3])


def test_targets_are_capped_at_three_copies_and_excess_is_redistributed(spark):
    sizes = {"B": 500, "a": 60, "é": 10, "ü": 400, "Ａ": 0, "🙂": 0, None: 30}
    docs = documents(
        spark,
        [(1, "w " * size, source) for source, size in sizes.items()],
        "source string",
    )
    actual = {
        row.source: (row.target, row.taken) for row in plan_mix(docs, WEIGHTS).collect()
    }
    capped = {source: (3 * size, 3 * size) for source, size in sizes.items()}
    assert actual == capped | {"B": (350, 500), "ü": (350, 400)}


@pytest.mark.usefixtures("at_scale")
def test_mix_approximates_targets_deterministically_without_udfs(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, "w " * rng.randint(0, 200), rng.choice(["hot", "hot", "b", "c", None]))
        for doc_id in range(900)
    ]
    rows += [(*row, "odd") for row in make_edge_case_rows()] + [
        (7, "the same row", "copies")
    ] * 3000
    docs = documents(spark, rows, "source string", clashing=["size", "unit", "copies"])
    plan = plan_mix(docs, WEIGHTS, max_copies=10)
    assert not re.search("Python|Pandas|Arrow|Cartesian", plan_of(plan))
    assert to_multiset(plan, "doc_id", "size") == to_multiset(
        (doc_id, len(brute_force.words(text))) for doc_id, text, _ in rows
    )
    assert to_multiset(plan) == to_multiset(
        plan_mix(docs.repartition(7), WEIGHTS, max_copies=10)
    )
    for _, source_plan in plan.toPandas().groupby("source", dropna=False):
        assert (
            abs(source_plan.taken.sum() - source_plan.target.iloc[0])
            <= source_plan["size"].max() / 2
        )
        assert source_plan.copies.max() - source_plan.copies.min() <= 1

    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    assert to_multiset(mixed_df, "doc_id", "source") == to_multiset(
        row[:2] for row in plan.collect() for _ in range(row.copies)
    )


def test_fixed_size_sample_follows_unequal_inclusion_probabilities(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "'' AS text", "'web' AS source", "id % 3 * 2 + 1 AS worth"
    )
    plan = plan_mix(
        docs,
        named_weights({"web": 1}),
        share=1.3,
        size=F.lit(1),
        priority=F.col("worth"),
    ).toPandas()
    assert plan.copies.sum() == 7800
    assert (plan.groupby("inclusion").copies.mean() - 1).tolist() == pytest.approx(
        [0.1, 0.3, 0.5], abs=0.03
    )


def test_mix_handles_empty_input_and_null_text(spark):
    empty_df = documents(spark, [], "source string")
    assert apply_mix(empty_df, plan_mix(empty_df, WEIGHTS)).collect() == []
    null_text_df = documents(spark, [(1, None, None)], "source string")
    assert to_multiset(plan_mix(null_text_df, WEIGHTS), "target", "taken") == {
        (0, 0): 1
    }
