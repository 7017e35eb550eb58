"""Route incoming activity rows to their period partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialframe.functions.dates import micros_between
from dialframe.jobs.activity_store import ACTIVITY, REJECTS, ActivityStore
from dialframe.operators.periods import part_name
from dialframe.sources.warehouse import Snapshot, Transaction
from dialframe.streaming.job import WarehouseStream


class PeriodRouter(WarehouseStream):
    """Appends each row to its table's period partition, or to the rejects table if no period range covers it."""

    name = "period_routing"
    outputs = (ACTIVITY, REJECTS)

    def __init__(self, activity_store: ActivityStore):
        super().__init__(activity_store.warehouse)
        self._activity = activity_store

    def store(self, transaction: Transaction, batch_df: DataFrame) -> None:
        self._activity.route(transaction, batch_df)


def count_arrivals_by_destination(
    snapshot: Snapshot, late_after_hours: int = 24
) -> DataFrame:
    """Count total and late-arriving rows for each period partition and for the rejects table."""
    arrivals_df = snapshot.read(ACTIVITY).unionByName(
        snapshot.read(REJECTS), allowMissingColumns=True
    )
    is_late = micros_between("ts", "received_at") > late_after_hours * 3_600_000_000
    destination = F.coalesce(part_name(), F.lit("rejected")).alias("part_name")
    return arrivals_df.groupBy(destination).agg(
        F.count("*").alias("row_count"), F.count_if(is_late).alias("late_rows")
    )
