"""Spark session settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The web UI is disabled, so skip rendering verbose query plan descriptions.
    "spark.sql.ui.explainMode": "simple",
    # Clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression costs more than query planning for small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "dialframe",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured Spark session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the project's default settings to a running session without overriding values set by the user."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    defaults = {
        # Split skewed join partitions even if that introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Preserve parallelism on small shuffles, such as writing one day's rows to hundreds of partition directories.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # Run partition discovery with one task per core rather than one per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        # Limit Python worker memory and executor off-heap buffers when rows contain long strings.
        "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    }
    if is_local(spark):
        # AQE can't coalesce streaming state partitions, and a single machine gains nothing from the default of 200.
        defaults["spark.sql.shuffle.partitions"] = parallelism
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a Spark config value for the duration of a ``with`` block, unless it is already set."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
