"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997), in DataFrame operations only.

A source whose target is 2.4 times its size contributes two guaranteed copies of every document. The remaining 0.4 is a
fixed-size sample with unequal inclusion probabilities: each document draws a uniform number, is ranked by the odds of
that draw divided by the odds of its inclusion, and the lowest ranks are selected. The sample size is fixed in the unit
of the targets, which is words by default; with ``size=F.lit(1)`` it is a fixed number of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialframe.llm.words import WORD_PATTERN
from dialframe.operators.joins import join_aggregate
from dialframe.operators.ordering import with_row_number, with_running_sums
from dialframe.operators.staging import stage_as_table

Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name; the key ``None`` applies to documents with a null source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("Weights can't be negative")
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources in code point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
        numbered = with_row_number(sources, [], [F.asc_nulls_last("source")])
        return numbered.select(
            *sources.columns,
            F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
        )

    return assign_weights


def compute_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` size to each row of ``source``, ``source_size`` and ``weight``.

    A budget of ``share`` times the total size is allocated by weight. Each target is capped at ``max_copies`` times its
    source's size, and the excess is redistributed among the other sources until none exceeds its cap.
    """
    cap = max_copies * F.col("source_size")
    weight = F.col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = cap <= size_per_weight * weight
        remaining_budget = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        [next_size_per_weight] = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), size_per_weight * weight)
            )
        size_per_weight = next_size_per_weight


def _sampling_units(
    docs: DataFrame, size: Column | None, priority: Column | None
) -> DataFrame:
    size = (
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN))
        if size is None
        else size
    )
    units = docs.select(
        "doc_id",
        F.col("source").cast("string"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        (F.lit(None) if priority is None else priority)
        .cast("double")
        .alias("priority"),
        _unit_key().alias("unit"),
        F.monotonically_increasing_id().alias("row"),
    )
    effective_priority = (
        F.log1p("size")
        if priority is None
        else F.greatest(F.nanvl("priority", F.lit(0.0)), F.lit(0.0))
    )
    return units.withColumn("priority", effective_priority)


def _unit_key() -> Column:
    text_hash = F.md5(F.col("text").cast("string"))
    return F.unhex(
        F.md5(
            F.to_json(
                F.array(
                    F.col("doc_id").cast("string"),
                    F.col("source").cast("string"),
                    text_hash,
                )
            )
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    Returns one row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``inclusion``,
    ``copies``, ``taken`` (size times copies) and ``unit``, the join key for ``apply_mix``. Each source's output size is
    within half a document of its target. Inclusion probabilities are proportional to ``priority``, by default
    the logarithm of the size, so that fragments are the least likely to be repeated; a null priority ranks last.

    The null source is treated like any other. Null and empty texts have size 0 and get only their source's guaranteed
    copies. Draws depend only on id, source, text and seed, so they are deterministic. Duplicate rows tie, and are
    selected individually. No text is shuffled, and a source of any size is ranked across many tasks.
    """
    units = stage_as_table(_sampling_units(docs, size, priority))
    totals = units.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum((F.col("size") * F.col("priority")).cast("decimal(38, 9)"))
        .cast("double")
        .alias("priority_mass"),
    )
    sources = compute_source_targets(stage_as_table(weights(totals)), share, max_copies)
    base_copies = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    sources = sources.withColumns(
        {
            "certain": base_copies,
            "sample_size": F.col("target") - base_copies * F.col("source_size"),
        }
    )

    raw_inclusion = F.zeroifnull(
        F.try_divide(F.col("sample_size") * F.col("priority"), "priority_mass")
    )
    inclusion = F.least(raw_inclusion, F.lit(1.0))
    draw = (F.shiftrightunsigned(F.xxhash64("unit", F.lit(seed)), 12) + 0.5) / 2.0**52
    rank = F.coalesce(
        F.try_divide(draw * (1 - inclusion), (1 - draw) * inclusion),
        F.lit(float("inf")),
    )
    ranked = join_aggregate(units, sources, ["source"]).withColumns(
        {"inclusion": inclusion, "rank": rank}
    )
    ranked = with_running_sums(
        ranked, ["source"], ["rank", "unit", "row"], reached=F.col("size")
    )

    is_sampled = (F.col("size") > 0) & (
        F.col("reached") - F.col("size") / 2 < F.col("sample_size")
    )
    copies = F.col("certain") + is_sampled.cast("long")
    return ranked.withColumns(
        {"copies": copies, "taken": copies * F.col("size")}
    ).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "inclusion",
        "copies",
        "taken",
        "unit",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus: each row of ``docs``, with all its columns, repeated as specified by ``plan``."""
    plan = stage_as_table(plan.select("unit", "copies"))
    min_copies = plan.groupBy("unit").agg(F.min("copies").cast("int").alias("agreed"))
    keyed_docs = docs.select(F.struct("*").alias("document"), _unit_key().alias("unit"))
    selected_docs = join_aggregate(
        keyed_docs, min_copies.filter("agreed > 0"), ["unit"]
    )
    mixed_docs = selected_docs.select(
        F.inline(F.array_repeat("document", F.col("agreed")))
    )

    # The sample cutoff may fall between duplicate rows, leaving some with one more copy than the others.
    extra_copies = stage_as_table(
        join_aggregate(plan, min_copies, ["unit"])
        .filter("copies > agreed")
        .select("unit")
    )
    if extra_copies.isEmpty():
        return mixed_docs
    extra_docs = keyed_docs.join(
        extra_copies.distinct(), "unit", "left_semi"
    ).dropDuplicates(["unit"])
    return mixed_docs.union(
        join_aggregate(extra_copies, extra_docs, ["unit"]).select("document.*")
    )
