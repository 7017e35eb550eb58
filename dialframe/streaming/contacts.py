"""Streaming contact ingestion: load CSV files into the staging table, then create records from staged rows."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialframe.functions.dates import run_time
from dialframe.functions.text import is_blank
from dialframe.jobs.contact_import import QUARANTINE, find_invalid_rows
from dialframe.jobs.contact_store import (
    RECORDS,
    append_records,
    require_bootstrapped,
    with_new_ids,
)
from dialframe.jobs.merging import read_matching_rows
from dialframe.operators.blacklist import Blacklist, is_barred
from dialframe.operators.codes import BLACK_LIST, QUEUE
from dialframe.operators.joins import delete_matching, flag_matching
from dialframe.operators.screening import JOB_PHONE_KEYS, filter_by_production_jobs
from dialframe.operators.staging import run_concurrently, stage
from dialframe.sources.csv_files import get_read_options
from dialframe.sources.schemas import SCHEMAS, parse
from dialframe.sources.tables import Tables
from dialframe.sources.warehouse import (
    Snapshot,
    Table,
    Transaction,
    Warehouse,
    id_range_partitioned_table,
)
from dialframe.streaming.job import WarehouseStream

_STAGING_SCHEMA = SCHEMAS["import_phones"]

STAGING = Table("import_phones", _STAGING_SCHEMA)
REJECTED_LINES = Table(
    "refused_line",
    f"{_STAGING_SCHEMA}, verdict string, source_file string, raw_text string",
)
SCREENED_RECORDS = Table(
    "screened_record", "id bigint, dj_id bigint, phone string, status string"
)
SEEN_PHONES = id_range_partitioned_table(
    "taken_number", "dj_id bigint, phone string", "dj_id", width=8
)


def read_contact_stream(
    spark: SparkSession, input_dir: str, line_ending: str = "\n"
) -> DataFrame:
    """Read a directory of CSV files as a stream. Rows that don't match the schema have ``raw_text`` set.

    Values may contain line breaks, so Spark reads each file in one task. Split large lists into several files.
    """
    reader = spark.readStream.schema(f"{_STAGING_SCHEMA}, raw_text string")
    raw_df = reader.options(
        **get_read_options(line_ending), columnNameOfCorruptRecord="raw_text"
    ).csv(input_dir)
    return raw_df.select("*", F.col("_metadata.file_path").alias("source_file"))


class ContactStaging(WarehouseStream):
    """Loads ``read_contact_stream`` into staging and stores invalid rows separately. No file is loaded twice."""

    name = "contact_staging"
    outputs = (STAGING, REJECTED_LINES)

    def __init__(self, warehouse: Warehouse, jobs: DataFrame):
        super().__init__(warehouse)
        self._jobs = jobs.select(F.col("id").alias("dj_id"))

    def store(self, transaction: Transaction, batch_df: DataFrame) -> None:
        is_parsed = F.isnull("raw_text")
        verdict = (
            F.when(~is_parsed, "malformed")
            .when(~F.col("known_job"), "unknown_job")
            .when(is_blank("phone"), "blank_phone")
            .otherwise("staged")
        )
        parsed_cols = {
            name: F.when(is_parsed, F.col(name))
            for name in parse(_STAGING_SCHEMA).names
        }
        validated_df = stage(
            flag_matching(batch_df, self._jobs, ["dj_id"], "known_job").withColumns(
                {**parsed_cols, "verdict": verdict}
            )
        )
        is_valid = F.col("verdict") == "staged"
        run_concurrently(
            self.warehouse.spark,
            partial(transaction.append, STAGING, validated_df.filter(is_valid)),
            partial(transaction.append, REJECTED_LINES, validated_df.filter(~is_valid)),
        )


def get_staging_results(snapshot: Snapshot) -> DataFrame:
    """Return all staged and rejected rows, with the validation result in ``verdict``."""
    rejected_df = snapshot.read(REJECTED_LINES).drop("source_file", "raw_text")
    return (
        snapshot.read(STAGING)
        .withColumn("verdict", F.lit("staged"))
        .unionByName(rejected_df)
    )


class ContactStream(WarehouseStream):
    """Creates records deduplicated by job and phone number, and screens them against the blacklist.

    Records are written to the month partition of ``as_of``, which defaults to each batch's processing time.
    The first batch backfills the production jobs' phone numbers into a table partitioned by job id range,
    so each batch reads only the partitions for its own jobs.
    """

    name = "contact_stream"
    outputs = (RECORDS, SCREENED_RECORDS, SEEN_PHONES, QUARANTINE)

    def __init__(
        self, warehouse: Warehouse, tables: Tables, as_of: datetime | None = None
    ):
        super().__init__(warehouse)
        require_bootstrapped(warehouse.snapshot(), RECORDS)
        self._jobs = tables.jobs
        self._blacklist = Blacklist(tables.black_list)
        self._as_of = as_of

    def store(self, transaction: Transaction, batch_df: DataFrame) -> None:
        if not transaction.folders(SEEN_PHONES):
            transaction.append(
                SEEN_PHONES,
                filter_by_production_jobs(transaction.read(RECORDS), self._jobs),
            )
        seen_df = read_matching_rows(transaction, SEEN_PHONES, batch_df, JOB_PHONE_KEYS)
        unseen_df = delete_matching(
            batch_df.select(*JOB_PHONE_KEYS).dropna().distinct(),
            seen_df,
            JOB_PHONE_KEYS,
        )
        new_df = with_new_ids(
            transaction, self._blacklist.screen(unseen_df), "dj_record_id"
        )
        screening_cols = {
            "id": F.col("dj_record_id"),
            "status": F.when(is_barred(), BLACK_LIST).otherwise(QUEUE),
        }
        run_concurrently(
            self.warehouse.spark,
            partial(append_records, transaction, new_df, run_time(self._as_of)),
            partial(
                transaction.append, SCREENED_RECORDS, new_df.withColumns(screening_cols)
            ),
            partial(transaction.append, SEEN_PHONES, new_df),
            partial(
                transaction.append,
                QUARANTINE,
                find_invalid_rows(batch_df).withColumn("run_id", F.lit(self.name)),
            ),
        )
