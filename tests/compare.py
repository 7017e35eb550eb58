"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dialframe.sources.schemas import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for table in SCHEMAS:
        conn.sql(
            f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    return conn


def assert_matches_sql(
    result: DataFrame | pa.Table, conn: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``result`` matches the query's columns, types and rows. Doubles are compared with a tolerance."""
    conn.register(
        "actual", result.toArrow() if isinstance(result, DataFrame) else result
    )
    conn.sql(f"CREATE OR REPLACE TEMP TABLE expected AS {sql}")
    actual, expected = conn.sql("FROM actual"), conn.sql("FROM expected")
    assert list(zip(actual.columns, map(str, actual.types), strict=True)) == list(
        zip(expected.columns, map(str, expected.types), strict=True)
    )

    float_cols = [
        f'"{name}"'
        for name, dtype in zip(actual.columns, actual.types, strict=True)
        if str(dtype) == "DOUBLE"
    ]
    exact_cols = ", ".join(
        f'"{name}"' for name in actual.columns if f'"{name}"' not in float_cols
    )
    unexpected, missing = (
        conn.sql(
            f"SELECT {exact_cols} FROM {left} EXCEPT ALL SELECT {exact_cols} FROM {right} ORDER BY ALL LIMIT 3"
        ).fetchall()
        for left, right in [("actual", "expected"), ("expected", "actual")]
    )
    assert (
        not unexpected and not missing
    ), f"unexpected rows: {unexpected}; missing rows: {missing}"

    for name in float_cols:
        actual_values, expected_values = (
            np.array(
                conn.sql(
                    f"SELECT {name} FROM {table} ORDER BY {exact_cols}, {name}"
                ).fetchall(),
                dtype=float,
            )
            for table in ("actual", "expected")
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=name
        )
