"""Plans for the time-partitioned activity tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialframe.functions.dates import timestamp_ntz_literal, period_label, shift
from dialframe.jobs.activity_store import ACTIVITY, ActivityStore
from dialframe.jobs.period_tables import RANGE_START, PeriodTables
from dialframe.models import growth
from dialframe.operators import periods
from dialframe.operators.periods import (
    MONTHLY,
    PERIOD_KEYS,
    PARTITION_POLICY,
    YEARLY,
    count_by_period,
    filter_partitionable,
    part_name,
    join_period_counts,
)
from dialframe.operators.staging import create_literal_df, stage, union_all
from dialframe.plans.common import NOW, NOW_SQL, PERIODS_SQL, TODAY, logger
from dialframe.sources.tables import Tables
from dialframe.sources.warehouse import Warehouse

_MONTHLY_TABLES = {
    table: horizon for table, horizon in PARTITION_POLICY.items() if horizon == MONTHLY
}
_OTHER_TABLES = {
    "question_answer": ("createdate", MONTHLY),
    "log_calls": ("called_at", MONTHLY),
    "dj_record": ("load_month", YEARLY),
}


def _create_activity_store(spark: SparkSession) -> ActivityStore:
    return ActivityStore(Warehouse.scratch(spark, "activity"))


def _ranges_sql(direction: int, months: int, years: int) -> str:
    return f"""{PERIODS_SQL}, ranges AS (
  SELECT table_name, unit, (DATE '2024-01-01' + to_months({direction} * step * months))::DATE AS period_start,
         (period_start + to_months(months))::DATE AS period_end
  FROM (SELECT *, unnest(range(if(unit = 'month', {months}, {years})))::INT AS step FROM units)
)
SELECT table_name || if(unit = 'month', strftime(period_start, '#%Y_%m'), strftime(period_start, '#%Y')) AS part_name,
       table_name, period_start, period_end,
       (SELECT count(*) FROM stat_activity a
        WHERE a.table_name = r.table_name AND ts >= period_start AND ts < period_end) AS row_count
FROM ranges r
"""


def partition_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create each table's current and future range partitions, and count the rows in each range."""
    store = _create_activity_store(spark)
    for table, horizon in PARTITION_POLICY.items():
        store.extend_forward(table, horizon.forward, horizon.unit, TODAY)
    return periods.count_rows_per_range(
        store.ranges(), Tables(spark, data_dir).activity
    )


PARTITION_FORWARD_SQL = _ranges_sql(1, months=12, years=2)


def partition_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create each table's current and historical range partitions, and count the rows in each range."""
    store = _create_activity_store(spark)
    for table, horizon in PARTITION_POLICY.items():
        store.extend_backward(table, horizon.backward, horizon.unit, TODAY)
    return periods.count_rows_per_range(
        store.ranges(), Tables(spark, data_dir).activity
    )


PARTITION_BACKWARD_SQL = _ranges_sql(-1, months=40, years=4)


def apply_partition_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six activity tables using the partition policy, and return each row's partition or reject reason."""
    store = _create_activity_store(spark)
    store.apply_policy(TODAY, Tables(spark, data_dir).activity)
    all_rows_df = store.rows().unionByName(store.rejects(), allowMissingColumns=True)
    return all_rows_df.select("id", "table_name", "ts", part_name(), "reject_reason")


APPLY_PARTITION_POLICY_SQL = f"""{PERIODS_SQL}
SELECT id, table_name, ts, if(reject_reason IS NULL, part_name, NULL) AS part_name, reject_reason FROM routed
"""


def apply_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly tables, drop expired partitions, and compare partition row counts before and after."""
    store = ActivityStore(Warehouse.scratch(spark, "activity"), _MONTHLY_TABLES)
    before_df = count_by_period(
        store.merge(Tables(spark, data_dir).activity), "rows_before"
    )
    dropped = [name for table in _MONTHLY_TABLES for name in store.expire(table, TODAY)]
    counts_df = join_period_counts(before_df, store.period_sizes("rows_after"))
    return counts_df.select(
        part_name(),
        part_name().isin(dropped).alias("dropped"),
        "rows_before",
        "rows_after",
    )


APPLY_RETENTION_SQL = f"""{PERIODS_SQL}
SELECT part_name, period_start < DATE '2020-09-01' AS dropped, count(*) AS rows_before,
       count(*) FILTER (ts >= DATE '2020-09-01') AS rows_after
FROM placed WHERE unit = 'month' GROUP BY ALL
"""


def reclaim_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention twice and vacuum twice, and count each partition's rows in the table and on disk."""
    store = ActivityStore(Warehouse.scratch(spark, "activity"), _MONTHLY_TABLES)
    before_df = stage(
        count_by_period(store.merge(Tables(spark, data_dir).activity), "rows_before")
    )
    for as_of in (datetime(2023, 10, 31), datetime(2024, 1, 31)):
        for table in _MONTHLY_TABLES:
            store.expire(table, as_of.date(), as_of=as_of)

    table_dir = store.warehouse.root / ACTIVITY.name
    disk_counts = []
    for count_column, as_of in {
        "on_disk_first": datetime(2024, 2, 1),
        "on_disk_last": datetime(2024, 2, 15),
    }.items():
        deleted = store.warehouse.reclaim(as_of=as_of)
        logger.info(
            "The clean-up deleted %d folders of %d bytes",
            len(deleted),
            sum(part.bytes for part in deleted),
        )
        disk_counts.append(
            stage(
                count_by_period(
                    spark.read.schema(ACTIVITY.columns).parquet(table_dir.path),
                    count_column,
                )
            )
        )
    return (
        join_period_counts(before_df, store.period_sizes("rows_after"), *disk_counts)
        .select(part_name(), "*")
        .drop(*PERIOD_KEYS)
    )


RECLAIM_STORAGE_SQL = f"""{PERIODS_SQL}
SELECT part_name, count(*) AS rows_before, count(*) FILTER (ts >= DATE '2020-09-01') AS rows_after,
       count(*) FILTER (ts >= DATE '2020-06-01') AS on_disk_first, rows_after AS on_disk_last
FROM placed WHERE unit = 'month' GROUP BY part_name
"""


def partition_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition answers, log calls and records by their time columns, apply retention, and count rows per partition."""
    tables = Tables(spark, data_dir)
    store = PeriodTables(Warehouse.scratch(spark, "periods"))

    def partition_and_report(
        name: str, time_column: str, horizon: periods.PartitionHorizon
    ) -> DataFrame:
        def read_all_rows() -> DataFrame:
            df = store.rows(name).unionByName(
                store.rejects(name), allowMissingColumns=True
            )
            label = period_label(F.lit(name), RANGE_START, horizon.unit)
            return df.withColumn(
                "part_name", F.coalesce(label, F.lit(f"{name}#rejected"))
            )

        store.lay_out(name, tables[name], time_column, horizon, TODAY)
        partition_names = [*store.ranges(name), f"{name}#rejected"]
        before_df = (
            read_all_rows().groupBy("part_name").agg(F.count("*").alias("rows_before"))
        )
        dropped = store.expire(name, date(2026, 5, 31))
        row_counts_df = (
            read_all_rows().groupBy("part_name", *tables[name].columns).count()
        )
        after_df = row_counts_df.groupBy("part_name").agg(
            F.sum("count").alias("rows_after"), F.count("*").alias("distinct_after")
        )
        partitions = [
            (partition, name, partition in dropped) for partition in partition_names
        ]
        partitions = create_literal_df(
            spark, partitions, "part_name string, table_name string, dropped boolean"
        )
        return (
            partitions.join(before_df, "part_name", "left")
            .join(after_df, "part_name", "left")
            .fillna(0)
        )

    return union_all(
        partition_and_report(name, *partition_spec)
        for name, partition_spec in _OTHER_TABLES.items()
    )


PARTITION_ANY_TABLE_SQL = " UNION ALL ".join(
    f"""FROM (
WITH ranges AS (
  SELECT DISTINCT date_trunc('{horizon.unit}', DATE '{TODAY}' + step * INTERVAL 1 {horizon.unit}) AS start
  FROM range({1 - horizon.backward}, {horizon.forward}) steps(step)
), sizes AS (
  SELECT start AS found, sum(copies)::BIGINT AS total, count(*) AS different
  FROM (SELECT *, count(*) AS copies FROM {name} GROUP BY ALL)
  LEFT JOIN ranges ON start = date_trunc('{horizon.unit}', {time_column}) GROUP BY start
)
SELECT '{name}#' || coalesce(strftime(start, '{"%Y_%m" if horizon == MONTHLY else "%Y"}'), 'rejected') AS part_name,
       '{name}' AS table_name, (start < DATE '2023-01-01') IS TRUE AS dropped, coalesce(total, 0) AS rows_before,
       if(dropped, 0, rows_before) AS rows_after, if(dropped, 0, coalesce(different, 0)) AS distinct_after
FROM (FROM ranges UNION ALL SELECT NULL) LEFT JOIN sizes ON start IS NOT DISTINCT FROM found)"""
    for name, (time_column, horizon) in _OTHER_TABLES.items()
)


def partition_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the tables as of January 2023, run maintenance as of July 2024, and report each partition's state."""
    store = _create_activity_store(spark)
    activity_df = filter_partitionable(Tables(spark, data_dir).activity)
    store.apply_policy(date(2023, 1, 31), activity_df.drop("period_start"))
    initial_ranges_df = store.ranges().withColumn("at_first", F.lit(True))
    store.maintain(date(2024, 7, 31))
    final_ranges_df = store.ranges().withColumn("at_last", F.lit(True))
    in_initial = F.col("at_first")
    in_final = F.col("at_last")
    state = (
        F.when(in_initial & in_final, "kept")
        .when(in_initial, "expired")
        .when(in_final, "admitted")
        .otherwise("rejected")
    )
    report_df = join_period_counts(
        count_by_period(activity_df),
        initial_ranges_df,
        final_ranges_df,
        store.period_sizes("stored_rows"),
    )
    return report_df.select(
        *PERIOD_KEYS, state.alias("state"), "row_count", "stored_rows"
    )


PARTITION_MAINTENANCE_SQL = f"""{PERIODS_SQL}
SELECT table_name, period_start, state, count(*) AS row_count,
       count(*) FILTER (state IN ('kept', 'admitted')) AS stored_rows
FROM (SELECT *, CASE WHEN ts < if(unit = 'month', DATE '2019-10-01', DATE '2020-01-01') THEN 'rejected'
                     WHEN ts < if(unit = 'month', DATE '2021-03-01', DATE '2021-01-01') THEN 'expired'
                     WHEN ts < if(unit = 'month', DATE '2024-01-01', DATE '2025-01-01') THEN 'kept'
                     WHEN ts < if(unit = 'month', DATE '2025-07-01', DATE '2026-01-01') THEN 'admitted'
                     ELSE 'rejected' END AS state FROM placed)
GROUP BY ALL
"""


def list_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's periods in chronological order, with row counts, timestamp ranges and gaps."""
    return periods.describe_periods(Tables(spark, data_dir).activity)


LIST_PERIODS_SQL = f"""{PERIODS_SQL}
SELECT part_name, table_name, period_start, row_number() OVER by_age::INT AS position, count(*) AS row_count,
       min(ts) AS first_ts, max(ts) AS last_ts,
       (date_diff(unit, lag(period_start) OVER by_age, period_start) - 1)::INT AS empty_before
FROM placed GROUP BY part_name, table_name, period_start, unit
WINDOW by_age AS (PARTITION BY table_name ORDER BY period_start)
"""


def scan_period_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six activity tables partitioned by period, then scan mid-November 2022 through February 2023."""
    store = _create_activity_store(spark)
    store.merge(Tables(spark, data_dir).activity)
    range_df = store.read_range(datetime(2022, 11, 15, 12), datetime(2023, 3, 1))
    return range_df.select("id", "table_name", part_name(), "ts", "user_id", "amount")


SCAN_PERIOD_RANGE_SQL = f"""{PERIODS_SQL}
SELECT id, table_name, part_name, ts, user_id, amount FROM placed
WHERE ts >= TIMESTAMP '2022-11-15 12:00:00' AND ts < DATE '2023-03-01'
"""


def partition_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each table's monthly row counts for the next twelve months from the last three years."""
    return growth.forecast(Tables(spark, data_dir).activity, TODAY)


PARTITION_GROWTH_FORECAST_SQL = f"""{PERIODS_SQL}, history AS (
  SELECT table_name, number, (SELECT count(*) FROM stat_activity a
    WHERE a.table_name = u.table_name AND date_trunc('month', ts) = DATE '2021-01-01' + to_months(number::INT)) AS size
  FROM units u, range(36) months(number)
), lines AS (
  SELECT table_name, regr_slope(size, number) AS slope, regr_intercept(size, number) AS intercept
  FROM history GROUP BY ALL
)
SELECT table_name, (DATE '2021-01-01' + to_months(number::INT))::DATE AS month_start,
       greatest(intercept + slope * number, 0) AS forecast_rows, slope AS monthly_growth
FROM lines, range(36, 48) months(number)
"""


def shift_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift the run timestamp and each activity row's timestamp using that row's interval and direction."""
    base_timestamps = {"from_now": timestamp_ntz_literal(NOW), "from_ts": F.col("ts")}
    shifted_columns = (
        shift(ts, "shift_by", "is_forward").alias(name)
        for name, ts in base_timestamps.items()
    )
    return Tables(spark, data_dir).activity.select("id", *shifted_columns)


SHIFT_TIMESTAMPS_SQL = f"""
SELECT id, {NOW_SQL} + period AS from_now, ts + period AS from_ts
FROM (SELECT *, if(is_forward, 1, -1)
        * (to_months(shift_by.months) + to_days(shift_by.days) + to_microseconds(shift_by.micros)) AS period
      FROM stat_activity)
"""
