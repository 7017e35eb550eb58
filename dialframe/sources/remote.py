"""Readers for job counters stored in an external database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialframe.errors import SchemaError
from dialframe.sources.schemas import parse

STATS_VIEW = "calls_stat_view"
STATS_SCHEMA = "id bigint, success_cnt int, numbers_cnt int"


@dataclass(frozen=True)
class RemoteView:
    """A table or view in any Spark data source. Options may contain credentials, so they are excluded from ``repr``."""

    format: str
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def jdbc(cls, url: str, view: str = STATS_VIEW, **options: str) -> RemoteView:
        """Return a JDBC-backed view. ``options`` are Spark's JDBC options, such as ``user`` and ``password``."""
        return cls("jdbc", {"url": url, "dbtable": view, **options})

    def read(self, spark: SparkSession, ddl: str) -> DataFrame:
        """Read the columns in ``ddl``, matching source names case-insensitively and casting to the declared types."""
        df = spark.read.format(self.format).options(**self.options).load()
        schema = parse(ddl)
        missing_columns = set(schema.names) - {name.lower() for name in df.columns}
        if missing_columns:
            raise SchemaError(
                f"The remote view lacks {', '.join(sorted(missing_columns))}"
            )
        return df.to(schema)


def job_counters(spark: SparkSession, view: RemoteView) -> DataFrame:
    """Read the counts of completed and loaded phone numbers for every job in the view."""
    return view.read(spark, STATS_SCHEMA).toDF("dj_id", "success_cnt", "loaded_cnt")


def read_job_counters(spark: SparkSession, view: RemoteView, job_id: int) -> DataFrame:
    """Read one job's counters, or no rows if it is not in the view. The filter is pushed down to the source."""
    return job_counters(spark, view).filter(F.col("dj_id") == job_id)


def read_counters_for_jobs(jobs_df: DataFrame, view: RemoteView) -> DataFrame:
    """Read the counters for the jobs in a ``dj`` table."""
    return job_counters(jobs_df.sparkSession, view).join(
        jobs_df.select(F.col("id").alias("dj_id")), "dj_id", "left_semi"
    )
