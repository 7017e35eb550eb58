"""Forecast monthly row counts for the activity tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialframe.functions.dates import in_range, month_number, shift_months
from dialframe.operators.periods import PARTITION_POLICY, get_period_start
from dialframe.operators.staging import create_literal_df


def forecast(
    activity: DataFrame,
    as_of_date: date,
    history_months: int = 36,
    horizon_months: int = 12,
    tables: Collection[str] = PARTITION_POLICY,
) -> DataFrame:
    """Extrapolate each table's least-squares trend from the ``history_months`` full months before ``as_of_date``.

    Centering the month index reduces the fit to two sums over the rows. Months without rows add nothing to either sum,
    so they count as 0.
    """
    if history_months < 2 or horizon_months < 1:
        raise ValueError("A forecast needs two months of history and one month ahead")
    start, end = (
        datetime.combine(get_period_start(as_of_date, "month", offset), time())
        for offset in (-history_months, 0)
    )
    midpoint = (history_months - 1) / 2
    sum_of_squares = history_months * (history_months**2 - 1) / 12
    centered_month = month_number("ts") - month_number(F.lit(start.date())) - midpoint
    trends = (
        activity.filter(F.col("table_name").isin(*tables) & in_range("ts", start, end))
        .groupBy("table_name")
        .agg(
            (F.count("*") / history_months).alias("mean"),
            (F.sum(centered_month) / sum_of_squares).alias("monthly_growth"),
        )
    )
    table_names = create_literal_df(
        activity.sparkSession, [(table,) for table in tables], "table_name string"
    )
    months = table_names.join(trends, "table_name", "left").fillna(0.0)
    months = months.withColumn(
        "number",
        F.explode(
            F.sequence(
                F.lit(history_months), F.lit(history_months + horizon_months - 1)
            )
        ),
    )
    forecast_rows = F.greatest(
        F.col("mean") + F.col("monthly_growth") * (F.col("number") - midpoint),
        F.lit(0.0),
    )
    month_start = shift_months(F.lit(start.date()), F.col("number"))
    return months.select(
        "table_name",
        month_start.alias("month_start"),
        forecast_rows.alias("forecast_rows"),
        "monthly_growth",
    )
