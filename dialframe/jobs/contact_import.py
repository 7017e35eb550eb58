"""Import staged contact lists into dial jobs.

All jobs in a run are imported together using joins and committed in a single transaction. A job that can't be
imported is skipped and reported without blocking the others.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialframe.functions.dates import run_time
from dialframe.jobs.contact_store import (
    CALL_STATES,
    RECORDS,
    append_details,
    append_loads,
    append_records,
    ensure_codes,
    require_bootstrapped,
    read_contacts,
    update_details,
    with_new_ids,
)
from dialframe.jobs.event_log import EventLog, format_failure_status
from dialframe.operators.blacklist import Blacklist, is_barred
from dialframe.operators.codes import (
    BLACK_LIST,
    DEFAULT_ZONE,
    QUEUE,
    STATUS,
    ZONE,
    resolve_zones,
    status_ids,
    zone_id,
)
from dialframe.operators.joins import broadcast_if_small, prune_by_batch_keys
from dialframe.operators.respondents import (
    ALL_JOBS,
    RESPONDENT_KEY,
    Job,
    filter_by_job,
    join_records,
)
from dialframe.operators.screening import (
    JOB_PHONE_KEYS,
    attach_payload,
    drop_known_phones,
    with_upload_sequence,
    flag_known_phones,
    deduplicate_staged_phones,
    compute_upload_totals,
    with_production_flag,
)
from dialframe.operators.staging import run_concurrently, create_literal_df, stage
from dialframe.sources.schemas import SCHEMAS
from dialframe.sources.tables import Tables
from dialframe.sources.warehouse import Table, Transaction, Warehouse

NOTHING_TO_IMPORT = "Imported records not found"
AMBIGUOUS_ZONE = "Ambiguous time zone"

OUTCOMES = Table(
    "import_outcome",
    "run_id string, dj_id bigint, production boolean, survivors bigint, failure string, load_id bigint",
    ("run_id",),
)
VALID_ROWS = Table("import_survivor", f"run_id string, {SCHEMAS['import_phones']}")
QUARANTINE = Table(
    "import_quarantine", f"run_id string, {SCHEMAS['import_phones']}, reason string"
)
UPLOADS = Table(
    "import_upload",
    "run_id string, dj_id bigint, upload_number int, staged_at timestamp_ntz, "
    "staged_rows bigint, dropped_rows bigint, records_added bigint, records_after bigint",
    ("run_id",),
)


@dataclass(frozen=True)
class ImportRun:
    """Parameters of an import run. Rerunning a completed ``run_id`` is a no-op, so a scheduler can safely retry.

    ``description`` and ``countload`` are written to the load rows as is; ``countload`` defaults to the imported row count.
    """

    description: str = ""
    countload: int | None = None
    as_of: datetime = field(default_factory=run_time)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __post_init__(self) -> None:
        if not self.run_id:
            raise ValueError("A run needs an id")

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumn("run_id", F.lit(self.run_id))

    def count_or(self, fallback_column: str) -> Column:
        return F.coalesce(F.lit(self.countload), fallback_column)


def find_invalid_rows(staged: DataFrame) -> DataFrame:
    """Return the staged rows with a null job id or phone number, with the rejection ``reason``."""
    reason = F.when(F.isnull("dj_id"), "no_job").when(F.isnull("phone"), "no_phone")
    return staged.withColumn("reason", reason).filter(F.isnotnull("reason"))


def build_status_lines(outcomes: DataFrame) -> DataFrame:
    """Build seven status lines (steps 1 to 7) per imported job, and only the failure reason (step 0) per failed job."""
    count = F.col("survivors").cast("string")
    # Callers of the import depend on the exact wording of these status lines.
    lines = [
        F.when(F.col("production"), "Duplicates deleted").otherwise("Test project"),
        F.concat(F.lit("Count records for import "), count),
        F.concat(F.lit("Inserted into dj_record  "), count),
        F.lit("_dj_load_id = "),
        F.lit("Black list scanned"),
        F.lit("Black list with templates scanned"),
        F.lit("Import ended"),
    ]
    steps = outcomes.select(
        "*", F.posexplode(F.array("failure", *lines)).alias("step", "message")
    )
    load_id = F.when(F.col("step") == 4, F.col("load_id"))
    return steps.filter((F.col("step") == 0) == F.isnotnull("failure")).select(
        "dj_id", "step", "message", load_id.alias("load_id")
    )


def _get_accepted_rows(new_contacts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the new contacts of successful jobs with their ``load_id``, staged because the import's writes reuse them."""
    return stage(
        new_contacts.join(outcomes.select("dj_id", "load_id").dropna(), "dj_id")
    )


class ContactImporter:
    """Imports ``tables.staged`` into a warehouse, which must already be bootstrapped with the records table.

    ``progress`` is called with a short message after each stage of a run. Failed runs are recorded in ``log``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        tables: Tables,
        log: EventLog | None = None,
        progress: Callable[[str], None] = lambda message: None,
    ):
        self._warehouse = warehouse
        self._tables = tables
        self._log = log
        self._progress = progress

    def import_lists(
        self, run: ImportRun, job: Job = ALL_JOBS, bar_everywhere: bool = True
    ) -> DataFrame:
        """Import every staged row that doesn't already exist in its job, and return each job's outcome.

        A phone number listed k times produces k records with k details each. If an imported number is blacklisted,
        all of its details in every job are flagged, or only the new ones when ``bar_everywhere`` is false.
        """
        return self._once(
            run, OUTCOMES, partial(self._import_lists, run, job, bar_everywhere)
        )

    def import_distinct(self, run: ImportRun, job: Job = ALL_JOBS) -> DataFrame:
        """Deduplicate by job and phone number, and import one record and one detail for each. Suited to large lists.

        Existing details are unchanged, and an ambiguous time zone falls back to the default instead of failing its job.
        """
        return self._once(run, OUTCOMES, partial(self._import_distinct, run, job))

    def import_follow_up(
        self, run: ImportRun, job: int, contacts: DataFrame
    ) -> DataFrame:
        """Import prepared contacts, unique by ``phone`` and with ``timezone_id`` and contact fields, into one job."""
        job_contacts = contacts.withColumn("dj_id", F.lit(job).cast("bigint"))
        return self._once(
            run, OUTCOMES, partial(self._import_numbers, run, job_contacts)
        )

    def backfill(self, run: ImportRun, job: Job = ALL_JOBS) -> DataFrame:
        """Backfill records from a series of uploads as if they were imported in order, and return one row per upload."""
        return self._once(run, UPLOADS, partial(self._backfill, run, job))

    def contacts_of(self, outcomes: DataFrame) -> DataFrame:
        """Return the stored contacts added by the run that produced ``outcomes``."""
        contacts = read_contacts(self._warehouse.snapshot(), self._tables.code_book)
        return contacts.join(outcomes.select("load_id"), "load_id", "left_semi")

    def _once(
        self,
        run: ImportRun,
        report_table: Table,
        import_fn: Callable[[Transaction], None],
    ) -> DataFrame:
        run_partitions = {(run.run_id,)}
        try:
            with self._warehouse.transaction() as transaction:
                require_bootstrapped(transaction, RECORDS)
                if not transaction.folders(report_table, run_partitions):
                    import_fn(transaction)
        except Exception as error:
            if self._log:
                self._log.write(
                    format_failure_status("import", error, f"run {run.run_id}"),
                    run.description,
                )
            raise
        return (
            self._warehouse.snapshot().read(report_table, run_partitions).drop("run_id")
        )

    def _import_lists(
        self, run: ImportRun, job: Job, bar_everywhere: bool, transaction: Transaction
    ) -> None:
        tables = self._tables
        records = transaction.read(RECORDS)
        staged = filter_by_job(tables.staged.dropna(subset="dj_id"), job)
        screened, statuses = self._screen(staged, records, tables.code_book)
        new_contacts = with_new_ids(
            transaction, resolve_zones(screened, tables.code_book), "dj_record_id"
        )

        jobs = (
            staged
            if job == ALL_JOBS
            else create_literal_df(tables.spark, [(job,)], "dj_id bigint")
        )
        ambiguous = F.isnotnull("phone") & (F.col("matches") > 1)
        outcomes = self._judge(transaction, run, jobs, new_contacts, ambiguous)
        contacts = _get_accepted_rows(new_contacts, outcomes)

        def blacklist_existing_details() -> None:
            blacklisted = broadcast_if_small(
                prune_by_batch_keys(
                    contacts.filter(is_barred()), records, ["phone"]
                ).select("id")
            )
            details = join_records(
                transaction.read(CALL_STATES), blacklisted, "left_semi"
            )
            unflagged = details.filter(
                ~F.col("cause_codes_id").eqNullSafe(statuses[BLACK_LIST])
            )
            update_details(transaction, unflagged, cause_codes_id=statuses[BLACK_LIST])

        extra_writes = [partial(transaction.append, VALID_ROWS, run.stamp(contacts))]
        if bar_everywhere:
            extra_writes.append(blacklist_existing_details)
        self._store(transaction, run, outcomes, contacts, attach_payload, *extra_writes)

    def _import_distinct(
        self, run: ImportRun, job: Job, transaction: Transaction
    ) -> None:
        staged = filter_by_job(self._tables.staged, job)
        deduplicated = deduplicate_staged_phones(
            staged.dropna(subset=list(JOB_PHONE_KEYS))
        )
        # An added default time zone is only a fallback; zone names are matched against the input code book.
        full_code_book = ensure_codes(transaction, self._tables, (ZONE, DEFAULT_ZONE))
        contacts = resolve_zones(deduplicated, self._tables.code_book)
        contacts = contacts.withColumn(
            "timezone_id",
            F.coalesce("timezone_id", zone_id(full_code_book, DEFAULT_ZONE)),
        )
        self._import_numbers(run, contacts, transaction)
        transaction.append(QUARANTINE, run.stamp(find_invalid_rows(staged)))

    def _import_numbers(
        self, run: ImportRun, contacts: DataFrame, transaction: Transaction
    ) -> None:
        full_code_book = ensure_codes(
            transaction, self._tables, (STATUS, QUEUE), (STATUS, BLACK_LIST)
        )
        screened, _ = self._screen(contacts, transaction.read(RECORDS), full_code_book)
        new_contacts = with_new_ids(transaction, screened, "dj_record_id")
        outcomes = self._judge(
            transaction, run, contacts, new_contacts, ambiguous=F.lit(False)
        )
        self._store(
            transaction,
            run,
            outcomes,
            _get_accepted_rows(new_contacts, outcomes),
            details_of=lambda df: df,
        )

    def _screen(
        self, contacts: DataFrame, records: DataFrame, code_book: DataFrame
    ) -> tuple[DataFrame, Mapping[str, Column]]:
        """Return the contacts that are new to their job, with their initial status, and the status-to-id mapping."""
        tables = self._tables
        statuses, blacklist, new_contacts = run_concurrently(
            tables.spark,
            partial(status_ids, code_book, QUEUE, BLACK_LIST),
            partial(Blacklist, tables.black_list),
            partial(drop_known_phones, contacts, records, tables.jobs),
        )
        status = F.when(is_barred(), statuses[BLACK_LIST]).otherwise(statuses[QUEUE])
        return (
            blacklist.screen(new_contacts).withColumn("cause_codes_id", status),
            statuses,
        )

    def _judge(
        self,
        transaction: Transaction,
        run: ImportRun,
        jobs: DataFrame,
        new_contacts: DataFrame,
        ambiguous: Column,
    ) -> DataFrame:
        """Write one outcome per job, with either a ``failure`` or a new ``load_id``, and return the written rows."""
        aggregations = [
            F.count("dj_record_id").alias("survivors"),
            F.bool_or("ambiguous").alias("ambiguous"),
        ]
        flagged = new_contacts.select(
            "dj_id", "dj_record_id", ambiguous.alias("ambiguous")
        )
        totals = (
            flagged.unionByName(jobs.select("dj_id"), allowMissingColumns=True)
            .groupBy("dj_id")
            .agg(*aggregations)
        )
        failure = F.when(F.col("survivors") == 0, NOTHING_TO_IMPORT).when(
            F.col("ambiguous"), AMBIGUOUS_ZONE
        )
        job_results = with_production_flag(totals, self._tables.jobs).withColumn(
            "failure", failure
        )
        results_with_ids = with_new_ids(transaction, job_results, "load_id")
        outcomes = results_with_ids.withColumn(
            "load_id", F.when(F.isnull("failure"), F.col("load_id"))
        )
        return transaction.append(OUTCOMES, run.stamp(outcomes))

    def _store(
        self,
        transaction: Transaction,
        run: ImportRun,
        outcomes: DataFrame,
        contacts: DataFrame,
        details_of: Callable[[DataFrame], DataFrame],
        *extra_writes: Callable[[], object],
    ) -> None:
        """Write the loads and records while preparing the new details concurrently, then write the details."""
        loads = outcomes.filter(F.isnull("failure"))
        details, *_ = run_concurrently(
            self._tables.spark,
            lambda: with_new_ids(transaction, details_of(contacts), RESPONDENT_KEY),
            partial(
                append_loads,
                transaction,
                loads,
                F.lit(run.description),
                run.count_or("survivors"),
            ),
            partial(append_records, transaction, contacts, run.as_of),
            *extra_writes,
        )
        self._progress("records written")
        append_details(transaction, details, run.as_of)
        self._progress("details written")

    def _backfill(self, run: ImportRun, job: Job, transaction: Transaction) -> None:
        tables = self._tables
        records = filter_by_job(transaction.read(RECORDS), job)
        staged = filter_by_job(tables.staged.dropna(subset="dj_id"), job).select(
            *JOB_PHONE_KEYS, "staged_at"
        )
        flagged = stage(flag_known_phones(staged, records, tables.jobs))
        uploads = compute_upload_totals(flagged)

        def write_records() -> None:
            new_records = with_new_ids(
                transaction, flagged.filter(~F.col("dropped")), "dj_record_id"
            )
            append_records(transaction, new_records, run.as_of)

        def write_loads() -> None:
            loads = with_new_ids(
                transaction, uploads.filter(F.col("records_added") > 0), "load_id"
            )
            overview = F.concat_ws(
                " ", F.lit(run.description), F.col("staged_at").cast("string")
            )
            append_loads(transaction, loads, overview, run.count_or("records_added"))

        def write_report() -> None:
            transaction.append(
                UPLOADS, run.stamp(with_upload_sequence(uploads, records))
            )

        run_concurrently(tables.spark, write_records, write_loads, write_report)
        self._progress("records written")
