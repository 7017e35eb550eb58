"""Test the general-purpose operators against plain Python references and on skewed data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dialframe.errors import DataError, SchemaError
from dialframe.operators import guards, joins, ordering
from dialframe.operators.components import connected_components
from dialframe.operators.screening import attach_payload
from dialframe.operators.staging import create_literal_df, stage
from tests.builders import to_multiset, plan_of, settings, table

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def max_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows have a null key and the rest are spread across many keys."""
    key = F.when(F.col("id") % 2 == 1, F.col("id") % 101)
    return spark.range(3000, numPartitions=4).select(
        "id", key.alias("key"), (F.hash("id") % 50).alias("value")
    )


def test_row_number_matches_window_function_and_splits_skewed_group(spark, skewed):
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "id",
        F.row_number().over(window.orderBy("value", "id")),
        F.count("*").over(window),
    )
    with settings(spark, NO_COALESCING):
        numbered_df = ordering.with_row_number(skewed, ["key"], ["value", "id"])
        assert max_partition_share(numbered_df) < 0.4
    assert to_multiset(numbered_df, "id", "position", "group_size") == to_multiset(
        expected_df.collect()
    )


def test_running_sums_match_window_function(spark, skewed):
    expected_df = skewed.select(
        "id", F.sum("value").over(Window.partitionBy("key").orderBy("id"))
    )
    with settings(spark, NO_COALESCING):
        result_df = ordering.with_running_sums(
            skewed, ["key"], ["id"], total=F.col("value")
        )
    assert to_multiset(result_df, "id", "total") == to_multiset(expected_df.collect())


def test_lag_matches_with_and_without_skew_handling(spark, skewed):
    assert ordering.find_skewed_keys(skewed, ["key"]) is None
    with settings(spark, {ordering.LARGE_GROUP_SETTING: "14", **NO_COALESCING}):
        skewed_keys = ordering.find_skewed_keys(skewed, ["key"])
        assert 0 < skewed_keys.count() < 101
        result_df = ordering.with_lag(skewed, ["key"], ["id"], "value", skewed_keys)
    assert to_multiset(result_df, "id", "previous") == to_multiset(
        ordering.with_lag(skewed, ["key"], ["id"], "value", None), "id", "previous"
    )


def test_assigned_ids_are_consecutive_and_stable(spark):
    df = (
        spark.range(100, numPartitions=10)
        .filter("id < 10 OR id > 54")
        .withColumn("noise", F.rand())
    )
    numbered_df, last_id = ordering.assign_ids(df, "new_id", after=2**40)
    assert sorted(row.new_id for row in numbered_df.collect()) == list(
        range(2**40 + 1, last_id + 1)
    )
    assert to_multiset(numbered_df) == to_multiset(numbered_df.repartition(3))
    assert ordering.assign_ids(df.limit(0), "new_id", after=7)[1] == 7


def test_assigned_ids_are_stable_after_shuffle_output_loss(spark):
    nondeterministic_df = (
        spark.range(200)
        .selectExpr("java_method('java.util.UUID', 'randomUUID') AS token")
        .repartition(4)
    )
    numbered_df, _ = ordering.assign_ids(nondeterministic_df, "id", after=0)
    initial_rows = to_multiset(numbered_df)
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(numbered_df) == initial_rows


@pytest.mark.usefixtures("at_scale")
def test_join_aggregate_uses_aqe_skew_join(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        joined_df = joins.join_aggregate(skewed, skewed.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 3000
    assert "skew=true" in plan_of(joined_df)


def test_broadcasts_only_within_size_threshold(spark):
    fact_df = spark.range(10**6)
    lookup_df = spark.range(10**6).filter("id < 500")
    for threshold, expect_broadcast in [("100k", True), ("1k", False)]:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            size_checked_df, source_checked_df = joins.broadcast_if_small(
                lookup_df
            ), joins.broadcast_if_sources_small(lookup_df, spark.range(500))
            assert (
                "BroadcastHashJoin" in plan_of(fact_df.join(size_checked_df, "id"))
            ) == expect_broadcast
            assert (
                "BroadcastHashJoin" in plan_of(fact_df.join(source_checked_df, "id"))
            ) == expect_broadcast


def test_batch_key_range_is_pushed_down_to_scan(spark, tmp_path):
    spark.range(1000).write.parquet(f"{tmp_path}/stored")
    stored_df = spark.read.parquet(f"{tmp_path}/stored")
    batch_df = stage(create_literal_df(spark, [(7,), (9,), (None,)], "id bigint"))
    for result_df in (
        joins.prune_by_batch_keys(batch_df, stored_df, ["id"]),
        joins.add_key_range_filter(batch_df, "id").join(stored_df, "id"),
    ):
        assert "GreaterThanOrEqual(id,7), LessThanOrEqual(id,9)" in plan_of(result_df)
        assert to_multiset(result_df) == to_multiset([(7,), (9,)])


def test_null_keys_never_match_and_duplicate_keys_match_once(spark):
    target_df = create_literal_df(
        spark, [(1, "a"), (2, "b"), (None, "c")], "key int, value string"
    )
    source_df = create_literal_df(spark, [(1,), (1,), (None,)], "key int")
    assert to_multiset(
        joins.keep_matching(target_df, source_df, ["key"]), "value"
    ) == to_multiset([("a",)])
    assert to_multiset(
        joins.delete_matching(target_df, source_df, ["key"]), "value"
    ) == to_multiset([("b",), ("c",)])
    assert to_multiset(
        joins.update_matching(target_df, source_df, ["key"], {"value": F.lit("x")})
    ) == to_multiset([(1, "x"), (2, "b"), (None, "c")])


def test_attach_payload_spreads_skewed_phone_across_partitions(spark):
    contacts = spark.range(200).selectExpr(
        "1 AS dj_id", "'7' AS phone", "id AS dj_record_id", "id AS payload"
    )
    joined_df = attach_payload(contacts)
    assert to_multiset(joined_df, "dj_record_id", "payload") == to_multiset(
        (a, b) for a in range(200) for b in range(200)
    )
    assert max_partition_share(joined_df) < 0.4


@pytest.mark.parametrize("batch_edges", [3, 1000])
def test_connected_components_match_reference_on_chains_stars_and_cycles(
    spark, batch_edges
):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(999, n) for n in range(200, 300)]
        + [(5000, 5000), (None, 3)]
    )
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(70)]
    expected_components: list[set] = []
    for edge in ({a, b} for a, b in edges if a is not None and a != b):
        expected_components = [c for c in expected_components if not c & edge] + [
            edge.union(*(c for c in expected_components if c & edge))
        ]

    # With the smaller batches, nearly all merging has to happen across tasks.
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxBytesPerBatch": "1k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "30",
        },
    ):
        components_df = connected_components(
            create_literal_df(spark, edges, "a int, b int"), batch_edges
        )
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert to_multiset(members_df, "nodes") == to_multiset(
        (sorted(component),) for component in expected_components
    )


def test_guards_raise_on_blank_values_missing_columns_and_empty_input(spark):
    df = create_literal_df(
        spark, [(1, " "), (2, None), (3, "x")], "id int, name string"
    )
    assert guards.require_non_blank_values(df, ["id"]) is df
    with pytest.raises(
        DataError, match="name is blank in 1 rows; name is null in 1 rows"
    ):
        guards.require_non_blank_values(df, ["id", "name"])
    with pytest.raises(DataError, match="no rows"):
        guards.require_non_blank_values(df.limit(0), ["id"])
    with pytest.raises(SchemaError, match="phone"):
        guards.find_blank_values(df, ["phone"])
