"""Data quality checks that fail a job before it writes invalid data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dialframe.errors import DataError, SchemaError
from dialframe.functions.text import is_blank


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"No such column: {', '.join(missing)}")


def require_non_empty(df: DataFrame, message: str) -> DataFrame:
    """Return ``df``, or raise ``DataError`` with ``message`` if it is empty."""
    if df.isEmpty():
        raise DataError(message)
    return df


def find_blank_values(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return one row per null or blank value in ``columns``, with the ``keys``, ``column_name`` and ``problem``."""
    require_columns(df, [*keys, *columns])
    checks = []
    for name in dict.fromkeys(columns):
        problem = F.when(F.isnull(name), "null")
        if isinstance(df.schema[name].dataType, StringType):
            problem = problem.when(is_blank(name), "blank")
        checks.append(
            F.struct(F.lit(name).alias("column_name"), problem.alias("problem"))
        )
    check_results = F.array(*checks).cast(
        "array<struct<column_name: string, problem: string>>"
    )
    return df.select(*keys, F.inline(check_results)).filter(F.isnotnull("problem"))


def require_non_blank_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``df``, or raise ``DataError`` if it is empty or has null or blank values in ``columns``."""
    violations = (
        find_blank_values(df, columns, keys=())
        .groupBy("column_name", "problem")
        .count()
    )
    messages = [
        f"{name} is {problem} in {count} rows"
        for name, problem, count in sorted(violations.collect())
    ]
    if messages:
        raise DataError("; ".join(messages))
    return require_non_empty(df, "The input has no rows")
