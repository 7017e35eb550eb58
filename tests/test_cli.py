from __future__ import annotations

from pathlib import Path

import pytest

from dialframe import Warehouse
from dialframe.cli import main
from dialframe.sources.schemas import SCHEMAS
from tests.builders import to_multiset, make_survey_tables


def test_list_prints_query_names(capsys):
    assert main(["list"]) == 0
    assert "survey_answers_wide" in capsys.readouterr().out


def test_query_writes_to_output_directory(spark, small_dir, tmp_path):
    assert (
        main(
            ["query", "count_rows", "--data", small_dir, "--output", f"{tmp_path}/out"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").first().staged_rows > 0


def test_import_is_idempotent_for_same_run_id(spark, small_dir, tmp_path, capsys):
    for _ in range(2):
        assert (
            main(
                [
                    "import",
                    "--data",
                    small_dir,
                    "--warehouse",
                    str(tmp_path),
                    "--run-id",
                    "monday",
                    "--distinct",
                ]
            )
            == 0
        )
        assert "Import ended" in capsys.readouterr().out
    assert Warehouse(spark, str(tmp_path)).snapshot().version == 2


def test_export_includes_imported_contact(spark, tmp_path):
    tables = make_survey_tables(
        spark,
        [(1, "q1")],
        [1],
        [(1, 1, "yes")],
        import_phones=[{"dj_id": 1, "phone": "700"}],
    )
    for table_name in filter(tables.__contains__, SCHEMAS):
        tables[table_name].write.parquet(f"{tmp_path}/{table_name}.parquet")
    path_args = ["--data", str(tmp_path), "--warehouse", f"{tmp_path}/stored"]
    assert main(["import", *path_args, "--run-id", "monday"]) == 0
    assert main(["export", *path_args, "--output", f"{tmp_path}/out"]) == 0
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out"), "dj_record_ext_id", "q1"
    ) == to_multiset([(1, "yes"), (2, None)])


def test_partition_expire_and_list_unused_directories_for_arbitrary_table(
    spark, small_dir, tmp_path, capsys
):
    table_args = [
        "--warehouse",
        f"{tmp_path}/stored",
        "--table",
        "dj_record",
        "--anchor",
        "2024-01-31",
    ]
    assert (
        main(
            [
                "partition",
                "--data",
                small_dir,
                *table_args,
                "--by",
                "load_month",
                "--yearly",
            ]
        )
        == 0
    )
    assert main(["expire", *table_args, "--months", "12"]) == 0
    assert "dj_record#2022" in capsys.readouterr().out
    assert (
        main(
            [
                "unused",
                *table_args[:2],
                "--grace-days",
                "0",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    [expired_partition] = (
        spark.read.parquet(f"{tmp_path}/out")
        .filter("path LIKE '%range_start%'")
        .collect()
    )
    assert (
        expired_partition.path.endswith("range_start=2022-01-01")
        and Path(expired_partition.path).is_dir()
    )


@pytest.mark.usefixtures("spark")
def test_invalid_argument_logs_error_and_returns_nonzero_exit_code(small_dir, caplog):
    assert (
        main(
            [
                "cohort",
                "--data",
                small_dir,
                "--show",
                "3",
                "--filters",
                " ",
                "--labels",
                "Да",
            ]
        )
        == 1
    )
    assert "One of input vars not found" in caplog.text
