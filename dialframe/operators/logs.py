"""Log entry formatting and failure metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialframe.functions.text import json_quote, strip_quotes

# Matches the prefix of a failure status: "SOURCE error: CODE, TEXT &context: CONTEXT".
_FAILURE_PATTERN = r"\A([a-z0-9_]+) error: ([0-9A-Z]{5}), "


def format_log_entries(calls: DataFrame) -> DataFrame:
    """Format the message and comment as JSON strings without apostrophes. Calls where either is null are dropped."""
    valid_calls = calls.dropna(subset=["message_log", "comment_log"])
    return valid_calls.select(
        *(
            json_quote(strip_quotes(f"{name}_log")).alias(name)
            for name in ("message", "comment")
        )
    )


def is_failure() -> Column:
    return F.col("message_log").rlike(_FAILURE_PATTERN)


def summarize_errors(calls: DataFrame) -> DataFrame:
    """Aggregate failures by day, source and error code, including those not logged because of a null comment."""
    return (
        calls.filter(is_failure())
        .groupBy(
            F.col("called_at").cast("date").alias("day"),
            F.regexp_extract("message_log", _FAILURE_PATTERN, 1).alias("source"),
            F.regexp_extract("message_log", _FAILURE_PATTERN, 2).alias("error_code"),
        )
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("message_log").alias("distinct_messages"),
            F.count_if(F.isnull("comment_log")).alias("unlogged"),
            F.min("called_at").alias("first_at"),
            F.max("called_at").alias("last_at"),
        )
    )


def failure_rates(
    calls: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Compute the failure rate over sliding windows for a batch or streaming DataFrame of calls."""
    windows = calls.groupBy(F.window("called_at", window_duration, slide_duration))
    counts = windows.agg(
        F.count("*").alias("calls"), F.count_if(is_failure()).alias("failures")
    )
    rate = F.col("failures") / F.col("calls")
    return counts.select(
        F.col("window.start").alias("window_start"),
        "calls",
        "failures",
        rate.alias("failure_rate"),
    )
