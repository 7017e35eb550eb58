"""Monthly and yearly partition periods for the activity tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialframe.functions.dates import (
    month_number,
    period_end,
    period_label,
    period_start,
)

MONTHS_PER_UNIT = {"month": 1, "year": 12}

# Retention period in months, counted back from the anchor date's month.
RETENTION_MONTHS = 40

PERIOD_KEYS = ("table_name", "period_start")

# Maps each table to its partition granularity, "month" or "year".
TableUnits = Mapping[str, str]


@dataclass(frozen=True)
class PartitionHorizon:
    """Number of periods a table covers forward and backward. Both counts include the anchor date's period."""

    unit: str
    forward: int
    backward: int


MONTHLY = PartitionHorizon("month", forward=12, backward=40)
YEARLY = PartitionHorizon("year", forward=2, backward=4)

# The partitioned activity tables and their horizons.
PARTITION_POLICY = {
    "stat_operation": MONTHLY,
    "stat_session": MONTHLY,
    "stat_surfing": MONTHLY,
    "logon_transition": YEARLY,
    "operation": YEARLY,
    "user_session": YEARLY,
}
TABLE_UNITS = {table: horizon.unit for table, horizon in PARTITION_POLICY.items()}


def get_period_start(anchor: date, unit: str, offset: int) -> date:
    """Return the first day of the period ``offset`` periods after the one containing ``anchor``."""
    months_per_period = MONTHS_PER_UNIT[unit]
    year, month = divmod(
        ((anchor.year * 12 + anchor.month - 1) // months_per_period + offset)
        * months_per_period,
        12,
    )
    return date(year, month + 1, 1)


def retention_cutoff(anchor: date, months: int = RETENTION_MONTHS) -> date:
    """Return the earliest retained date. Only periods that end by then expire, so a partly retained year is kept."""
    return get_period_start(anchor, "month", -months)


def _case_by_unit(units: TableUnits, build_expr: Callable[[str], Column]) -> Column:
    """Select the expression for the partition unit of each row's table, or null for unknown tables."""
    tables_by_unit = {
        unit: [table for table in units if units[table] == unit]
        for unit in MONTHS_PER_UNIT
    }
    return F.coalesce(
        *(
            F.when(F.col("table_name").isin(names), build_expr(unit))
            for unit, names in tables_by_unit.items()
        )
    )


def with_period(df: DataFrame, units: TableUnits = TABLE_UNITS) -> DataFrame:
    """Add ``period_start``, derived from ``ts``. It is null if the timestamp is null or the table is unknown."""
    return df.withColumn(
        "period_start", _case_by_unit(units, lambda unit: period_start("ts", unit))
    )


def filter_partitionable(df: DataFrame, units: TableUnits = TABLE_UNITS) -> DataFrame:
    """Filter to rows with a non-null timestamp and a known table, and add ``period_start``."""
    return with_period(
        df.filter(F.col("table_name").isin(*units) & F.isnotnull("ts")), units
    )


def part_name(units: TableUnits = TABLE_UNITS) -> Column:
    """Build the partition name from ``table_name`` and ``period_start``."""
    return _case_by_unit(
        units, lambda unit: period_label("table_name", "period_start", unit)
    ).alias("part_name")


def end_of_period(units: TableUnits = TABLE_UNITS) -> Column:
    """Return the exclusive end date of the period identified by ``table_name`` and ``period_start``."""
    return _case_by_unit(units, lambda unit: period_end("period_start", unit)).alias(
        "period_end"
    )


def is_expired(
    anchor: date, months: int = RETENTION_MONTHS, units: TableUnits = TABLE_UNITS
) -> Column:
    """Check whether a row's period has expired. The redundant bound on ``ts`` enables predicate pushdown."""
    cutoff = retention_cutoff(anchor, months)
    return (F.col("ts") < _start_of_day(cutoff)) & (
        end_of_period(units) <= F.lit(cutoff)
    )


def _start_of_day(day: date | None) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def count_by_period(df: DataFrame, count_column: str = "row_count") -> DataFrame:
    return df.groupBy(*PERIOD_KEYS).agg(F.count("*").alias(count_column))


def join_period_counts(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Left join ``others`` to ``df`` on the period keys, filling missing counts with 0."""
    for other in others:
        df = df.join(other, list(PERIOD_KEYS), "left")
    return df.fillna(0)


def count_rows_per_range(
    ranges: DataFrame, df: DataFrame, units: TableUnits = TABLE_UNITS
) -> DataFrame:
    """Count the rows in each range, including empty ranges. The scan is limited to the overall time bounds."""
    start_date, end_date = ranges.agg(
        F.min("period_start"), F.max(end_of_period(units))
    ).first()
    in_range = df.filter(
        (F.col("ts") >= _start_of_day(start_date))
        & (F.col("ts") < _start_of_day(end_date))
    )
    counts = join_period_counts(
        ranges, count_by_period(filter_partitionable(in_range, units))
    )
    return counts.select(
        part_name(units), *PERIOD_KEYS, end_of_period(units), "row_count"
    )


def describe_periods(df: DataFrame, units: TableUnits = TABLE_UNITS) -> DataFrame:
    """Summarize each table's non-empty periods: chronological position, row count, time range and preceding gap."""
    grouped = filter_partitionable(df, units).groupBy(*PERIOD_KEYS)
    periods = grouped.agg(
        F.count("*").alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    window = Window.partitionBy("table_name").orderBy("period_start")
    period_index = _case_by_unit(
        units,
        lambda unit: F.floor(month_number("period_start") / MONTHS_PER_UNIT[unit]),
    )
    return periods.select(
        part_name(units),
        *PERIOD_KEYS,
        F.row_number().over(window).alias("position"),
        "row_count",
        "first_ts",
        "last_ts",
        (period_index - F.lag(period_index).over(window) - 1)
        .cast("int")
        .alias("empty_before"),
    )
