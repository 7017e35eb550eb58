from __future__ import annotations

import re
import uuid
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from dialframe import Tables, Warehouse
from dialframe.errors import ConcurrentWriteError, SchemaError
from dialframe.jobs.merging import read_matching_rows, upsert
from dialframe.operators.joins import prune_by_id_ranges
from dialframe.operators.staging import ScratchTables, create_literal_df
from dialframe.sources.files import resolve_checkpoint_dir
from dialframe.sources.remote import STATS_VIEW, RemoteView, read_job_counters
from dialframe.sources.warehouse import (
    RANGE_WIDTH_SETTING,
    Table,
    id_range_partitioned_table,
)
from tests.builders import to_multiset, jan, plan_of, settings

COLUMNS = "id bigint, part string"
UNPARTITIONED_TABLE = Table("plain", COLUMNS)
PARTITIONED_TABLE = Table("split", COLUMNS, ("part",))
RANGE_PARTITIONED_TABLE = id_range_partitioned_table("ranged", COLUMNS, "id")


def make_df(spark, *rows):
    return create_literal_df(spark, rows, COLUMNS)


def test_missing_or_mistyped_column_raises_schema_error(spark, tmp_path):
    spark.range(1).selectExpr("id AS tag").write.parquet(
        f"{tmp_path}/question_answer_locale.parquet"
    )
    with pytest.raises(
        SchemaError, match="tag is bigint, not string; rus_text is missing"
    ):
        Tables(spark, str(tmp_path))["question_answer_locale"]
    with pytest.raises(SchemaError, match="phone is missing"):
        Tables(spark, black_list=spark.range(1))


def test_defaults_do_not_override_user_config(spark):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert spark.conf.get(config_key) == "true"
    with settings(spark, {config_key: "false"}):
        Tables(spark)
        assert spark.conf.get(config_key) == "false"


def test_cluster_requires_checkpoint_dir():
    cluster_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_checkpoint_dir(cluster_spark)


def test_failed_transaction_rolls_back(spark, warehouse):
    with pytest.raises(KeyError), warehouse.transaction() as transaction:
        transaction.append(UNPARTITIONED_TABLE, make_df(spark, (1, "a")))
        assert transaction.read(UNPARTITIONED_TABLE).count() == 1
        assert warehouse.read(UNPARTITIONED_TABLE).count() == 0
        raise KeyError
    assert warehouse.snapshot().version == 0
    assert [folder.deleted for folder in warehouse.reclaim()] == [True]


def test_rewrite_replaces_only_affected_partitions(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.append(
            PARTITIONED_TABLE,
            make_df(spark, (1, "a/b=%c"), (2, "a/b=%c"), (3, None), (4, "kept")),
        )
    before = warehouse.snapshot()
    with warehouse.transaction() as transaction:
        delete_condition = F.col("id").isin(1, 3)
        transaction.rewrite(
            PARTITIONED_TABLE,
            transaction.read(PARTITIONED_TABLE).filter(delete_condition),
            lambda df: df.filter(~delete_condition),
        )

    assert to_multiset(warehouse.read(PARTITIONED_TABLE)) == to_multiset(
        [(2, "a/b=%c"), (4, "kept")]
    )
    assert warehouse.snapshot().folders(
        PARTITIONED_TABLE, {("kept",)}
    ) == before.folders(PARTITIONED_TABLE, {("kept",)})
    assert before.read(PARTITIONED_TABLE).count() == 4
    assert len(warehouse.reclaim(grace=timedelta(0))) == 2


def get_scanned_ranges(df) -> set[int]:
    return {int(re.search("id_range=([0-9]+)", file)[1]) for file in df.inputFiles()}


def test_upsert_with_sparse_ids_reads_and_rewrites_only_matching_partitions(
    spark, warehouse
):
    existing_rows = [
        (1, "old"),
        (1, "old too"),
        (2, "stays"),
        (2, "stays"),
        (15, "far"),
        (25, "far"),
        (35, "recent"),
    ]
    with settings(
        spark, {RANGE_WIDTH_SETTING: "10"}
    ), warehouse.transaction() as transaction:
        upsert(
            transaction, RANGE_PARTITIONED_TABLE, make_df(spark, *existing_rows), ["id"]
        )
    before = warehouse.snapshot()
    batch_df = make_df(spark, (1, "new"), (36, "new"), (9999, "unknown"))
    assert get_scanned_ranges(
        read_matching_rows(before, RANGE_PARTITIONED_TABLE, batch_df, ["id"])
    ) == {0, 3}

    with warehouse.transaction() as transaction:
        upsert(transaction, RANGE_PARTITIONED_TABLE, batch_df, ["id"])
    assert to_multiset(warehouse.read_values(RANGE_PARTITIONED_TABLE)) == to_multiset(
        existing_rows[2:]
    ) + to_multiset(batch_df)
    assert warehouse.snapshot().folders(
        RANGE_PARTITIONED_TABLE, {("1",), ("2",)}
    ) == before.folders(RANGE_PARTITIONED_TABLE, {("1",), ("2",)})
    assert not re.search(
        "Window|Exchange", plan_of(warehouse.read(RANGE_PARTITIONED_TABLE))
    )


def test_id_range_predicates_are_pushed_down_to_scan(spark, tmp_path):
    spark.range(200_000).write.parquet(f"{tmp_path}/ids")
    batch_df = make_df(
        spark, (3, None), (190_000, None), (190_007, None), (10**12, None), (None, None)
    )
    pruned_df = prune_by_id_ranges(
        batch_df, spark.read.parquet(f"{tmp_path}/ids"), "id"
    )
    assert "Or(LessThanOrEqual(id,3),GreaterThanOrEqual(id,190000))" in plan_of(
        pruned_df
    )
    assert to_multiset(pruned_df) == to_multiset([(3,), (190_000,), (190_007,)])


def test_compaction_rewrites_only_partitions_over_folder_limit(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.append(PARTITIONED_TABLE, make_df(spark, (1, "busy"), (2, "quiet")))
        transaction.append(PARTITIONED_TABLE, make_df(spark, (1, "busy")))
        unchanged_folders = transaction.folders(PARTITIONED_TABLE, {("quiet",)})
        transaction.compact(PARTITIONED_TABLE, max_folders=1)
    assert to_multiset(warehouse.read(PARTITIONED_TABLE)) == to_multiset(
        [(1, "busy"), (1, "busy"), (2, "quiet")]
    )
    assert len(
        warehouse.snapshot().folders(PARTITIONED_TABLE)
    ) == 2 and unchanged_folders[0] in warehouse.snapshot().folders(PARTITIONED_TABLE)


def test_reclaim_respects_grace_period_and_deletes_only_current_run_files(
    spark, warehouse
):
    with Warehouse(spark, warehouse.root.path).transaction(jan(1)) as transaction:
        transaction.append(PARTITIONED_TABLE, make_df(spark, (1, "earlier run")))
    with warehouse.transaction(jan(1)) as transaction:
        transaction.append(
            PARTITIONED_TABLE, make_df(spark, (2, "expired"), (3, "kept"))
        )
    with warehouse.transaction(jan(10)) as transaction:
        transaction.drop(PARTITIONED_TABLE, {("earlier run",), ("expired",)})
    unmanaged_file = Path(warehouse.root.path, PARTITIONED_TABLE.name, "notes.txt")
    unmanaged_file.write_text("not the warehouse's")

    assert warehouse.reclaim(jan(17)) == []
    with warehouse.transaction(jan(18)) as open_transaction:
        open_transaction.append(PARTITIONED_TABLE, make_df(spark, (4, "in progress")))
        retained_folder, deleted_folder = warehouse.reclaim(jan(18))
    assert (retained_folder.deleted, Path(retained_folder.path).exists()) == (
        False,
        True,
    )
    assert (
        deleted_folder.deleted,
        Path(deleted_folder.path).exists(),
        deleted_folder.bytes > 0,
    ) == (True, False, True)
    assert warehouse.reclaim(jan(18)) == [retained_folder]
    assert unmanaged_file.exists() and to_multiset(
        warehouse.read(PARTITIONED_TABLE)
    ) == to_multiset([(3, "kept"), (4, "in progress")])


def test_scratch_tables_are_cleaned_up(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    with ScratchTables() as scratch:
        staged_df = scratch.stage(spark.range(3))
        replacement_df = scratch.replace(staged_df, staged_df.filter("id > 0"))
        assert (exists_on_disk(staged_df), replacement_df.count()) == (False, 2)
    assert not exists_on_disk(replacement_df)


def test_conflicting_commit_raises_concurrent_write_error(spark, warehouse):
    with pytest.raises(
        ConcurrentWriteError
    ), warehouse.transaction() as slow_transaction:
        slow_transaction.properties["winner"] = "slow"
        with Warehouse(spark, warehouse.root.path).transaction() as fast_transaction:
            fast_transaction.properties["winner"] = "fast"
    assert warehouse.snapshot().properties == {"winner": "fast"}


def test_read_job_counters_pushes_job_filter_down_to_jdbc(spark):
    # Derby ships with Spark and runs in-process, so it needs no server or port. The credentials are dummy values.
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    credentials = {"user": "poll", "password": "made-up"}
    spark._jvm.System.setProperty("derby.stream.error.field", "java.lang.System.err")
    counters_df = create_literal_df(
        spark, [(1, 2, 30), (2, 0, 5)], "ID bigint, SUCCESS_CNT bigint, NUMBERS_CNT int"
    )
    counters_df.coalesce(1).write.jdbc(url, STATS_VIEW, properties=credentials)
    view = RemoteView.jdbc(url, **credentials)

    result_df = read_job_counters(spark, view, 1)
    assert result_df.dtypes == [
        ("dj_id", "bigint"),
        ("success_cnt", "int"),
        ("loaded_cnt", "int"),
    ]
    assert to_multiset(result_df) == to_multiset([(1, 2, 30)])
    assert "EqualTo(ID,1)" in plan_of(result_df)
    assert "made-up" not in plan_of(result_df) + repr(view)
    assert read_job_counters(spark, view, 9).collect() == []
    with pytest.raises(SchemaError, match="busy_cnt"):
        view.read(spark, "busy_cnt int")
