"""Warehouse tables for records, details, loads and answers, and id allocation for new rows.

Details are split across two tables. Contact data is immutable, while the mutable call status and archive flag live
in a separate narrow table, so blacklisting or archiving a contact doesn't rewrite any contact data.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialframe.errors import DataError
from dialframe.functions.dates import timestamp_ntz_literal, load_month_suffix, run_time
from dialframe.operators.codes import with_status, with_zone
from dialframe.operators.joins import broadcast_if_small
from dialframe.operators.ordering import assign_ids
from dialframe.operators.respondents import RESPONDENT_KEY, join_records
from dialframe.operators.staging import run_concurrently, create_literal_df, union_all
from dialframe.sources.schemas import CONTACT_FIELDS, SCHEMAS, parse
from dialframe.sources.tables import Tables
from dialframe.sources.warehouse import (
    Snapshot,
    Table,
    Transaction,
    Warehouse,
    month_partitioned_table,
)

RECORDS = month_partitioned_table("dj_record", SCHEMAS["dj_record"], "load_month")
DETAILS = month_partitioned_table(
    "dj_record_ext",
    "id bigint, callafterdate timestamp_ntz, load_id bigint, timezone_id bigint, "
    f"{', '.join(f'{name} string' for name in CONTACT_FIELDS)}, load_month date",
    "load_month",
)
CALL_STATES = month_partitioned_table(
    "call_state",
    "id bigint, dj_record_id bigint, archive boolean, cause_codes_id bigint, load_month date",
    "load_month",
)
ANSWERS = month_partitioned_table(
    "question_answer", SCHEMAS["question_answer"], "createdate"
)
LOADS = Table("dj_load", "id bigint, dj_id bigint, overview string, countload bigint")
ADDED_CODES = Table("added_code", SCHEMAS["code_book"])

_ID_KINDS = ("dj_record_id", RESPONDENT_KEY, "load_id")
# The column holding each id kind, per table. Dangling foreign keys count too, or a new id could match orphaned rows.
_ID_COLUMNS = {
    RECORDS.name: ("id", "NULL", "NULL"),
    DETAILS.name: ("dj_record_id", "id", "load_id"),
    ANSWERS.name: ("NULL", RESPONDENT_KEY, "NULL"),
}


def bootstrap_warehouse(
    warehouse: Warehouse, tables: Tables, *target_tables: Table
) -> Warehouse:
    """Initialize a warehouse with working copies of input tables, and record the maximum ids across all inputs."""

    def compute_max_ids() -> dict[str, int | None]:
        id_dfs = (
            tables[name].selectExpr(*columns)
            for name, columns in _ID_COLUMNS.items()
            if name in tables
        )
        max_exprs = (F.max(kind).alias(kind) for kind in _ID_KINDS)
        return (
            union_all(df.toDF(*_ID_KINDS) for df in id_dfs)
            .agg(*max_exprs)
            .first()
            .asDict()
        )

    with warehouse.transaction() as transaction:
        writes = []
        for table in target_tables:
            if table in adopted(transaction) or transaction.folders(table):
                raise ValueError(f"The warehouse already holds {table.name}")
            transaction.properties.setdefault("adopted", []).append(table.name)
            physical_tables = (DETAILS, CALL_STATES) if table is DETAILS else (table,)
            writes += [
                partial(transaction.replace, target, tables[table.name])
                for target in physical_tables
            ]
        *_, max_ids = run_concurrently(tables.spark, *writes, compute_max_ids)
        transaction.properties["last_ids"] = {
            kind: max(get_last_id(transaction, kind), max_ids[kind] or 0)
            for kind in max_ids
        }
    return warehouse


def adopted(snapshot: Snapshot) -> list[Table]:
    """Return the input tables that have been bootstrapped into the warehouse."""
    return [
        table
        for table in (RECORDS, DETAILS, ANSWERS)
        if table.name in snapshot.properties.get("adopted", [])
    ]


def require_bootstrapped(snapshot: Snapshot, table: Table) -> None:
    """Raise if ``table`` isn't bootstrapped, since without its history a job would treat every phone number as new."""
    if table not in adopted(snapshot):
        raise DataError(f"The warehouse has not adopted {table.name}")


def read_details(snapshot: Snapshot) -> DataFrame:
    """Read the stored details with their full schema, plus the ``month`` partition column."""
    details = snapshot.read(CALL_STATES).join(
        snapshot.read(DETAILS).drop("load_month", "month"), "id"
    )
    return details.select(*parse(SCHEMAS[DETAILS.name]).names, "month")


def with_added_codes(code_book: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Extend the code book with the codes added in the warehouse, which stored details may reference."""
    return (
        code_book.union(snapshot.read(ADDED_CODES))
        if snapshot.folders(ADDED_CODES)
        else code_book
    )


def ensure_codes(
    transaction: Transaction, tables: Tables, *required_codes: tuple[str, str]
) -> DataFrame:
    """Return the input code book plus any required ``(kind, code)`` it is missing, persisting those on first use.

    Added codes get ids below every id in use, so they can't collide with dangling references or future codes.
    """
    key = F.concat_ws(" ", "kind", "code")
    code_book = tables.code_book

    def find_missing(
        codes: DataFrame, expected: set[tuple[str, str]]
    ) -> set[tuple[str, str]]:
        found = (
            codes.filter(key.isin([" ".join(pair) for pair in expected]))
            .select("kind", "code")
            .distinct()
        )
        return expected - set(map(tuple, found.collect()))

    if not (missing := find_missing(code_book, set(required_codes))):
        return code_book
    if new_codes := sorted(find_missing(transaction.read(ADDED_CODES), missing)):
        stored = with_warehouse_tables(tables, transaction)
        used_ids = stored.details.select(
            F.least("cause_codes_id", "timezone_id")
        ).union(stored.code_book.select("id"))
        min_id = min(used_ids.groupBy().min().first()[0] or 0, 0)
        rows = [
            (min_id - offset, kind, code, None)
            for offset, (kind, code) in enumerate(new_codes, start=1)
        ]
        transaction.append(
            ADDED_CODES, create_literal_df(tables.spark, rows, ADDED_CODES.columns)
        )
    return code_book.union(
        transaction.read(ADDED_CODES).filter(
            key.isin([" ".join(pair) for pair in missing])
        )
    )


def with_warehouse_tables(tables: Tables, snapshot: Snapshot) -> Tables:
    """Return the input tables with each bootstrapped table replaced by its warehouse copy."""
    overrides = {
        table.name: read_details(snapshot) if table is DETAILS else snapshot.read(table)
        for table in adopted(snapshot)
    }
    if snapshot.folders(ADDED_CODES):
        overrides["code_book"] = with_added_codes(tables.code_book, snapshot)
    return tables.replace(**overrides)


def get_last_id(snapshot: Snapshot, kind: str) -> int:
    """Return the highest ``dj_record_id``, ``dj_record_ext_id`` or ``load_id`` allocated so far."""
    return snapshot.properties.get("last_ids", {}).get(kind, 0)


def with_new_ids(transaction: Transaction, df: DataFrame, kind: str) -> DataFrame:
    """Stage ``df`` with new ids in the column named by ``kind``. The id counter is committed together with the rows."""
    df_with_ids, last_id = assign_ids(df, kind, get_last_id(transaction, kind))
    transaction.properties.setdefault("last_ids", {})[kind] = last_id
    return df_with_ids


def _load_month(as_of: datetime) -> Column:
    return F.lit(run_time(as_of).date().replace(day=1))


def append_records(
    transaction: Transaction, contacts: DataFrame, as_of: datetime
) -> DataFrame:
    """Append ``dj_record_id``, ``dj_id`` and ``phone`` as queued records to the run's month partition."""
    values = {
        "id": F.col("dj_record_id"),
        "in_queue": F.lit(True),
        "load_month": _load_month(as_of),
    }
    return transaction.append(RECORDS, contacts.withColumns(values))


def append_details(
    transaction: Transaction, contacts: DataFrame, as_of: datetime
) -> None:
    """Append rows with a new ``dj_record_ext_id`` to the run's month partition, as active details due at ``as_of``."""
    values = {
        "id": F.col(RESPONDENT_KEY),
        "archive": F.lit(False),
        "callafterdate": timestamp_ntz_literal(as_of),
        "load_month": _load_month(as_of),
    }
    writes = (
        partial(transaction.append, table, contacts.withColumns(values))
        for table in (DETAILS, CALL_STATES)
    )
    run_concurrently(contacts.sparkSession, *writes)


def append_loads(
    transaction: Transaction, loads: DataFrame, overview: Column, countload: Column
) -> DataFrame:
    """Append one load row per ``load_id`` and ``dj_id``."""
    values = {
        "id": F.col("load_id"),
        "overview": overview.cast("string"),
        "countload": countload.cast("bigint"),
    }
    return transaction.append(LOADS, loads.withColumns(values))


def update_details(
    transaction: Transaction, keys_df: DataFrame, **values: Column
) -> None:
    """Update the status or archive flag of the details that ``keys_df`` identifies by ``id`` and ``load_month``.

    ``keys_df`` must not contain duplicate keys. Only the call state partitions for those months are rewritten.
    """
    keys_df = broadcast_if_small(
        keys_df.select("id", "load_month", F.lit(True).alias("hit"))
    )
    updates = {
        name: F.when(F.col("hit"), value).otherwise(F.col(name))
        for name, value in values.items()
    }
    transaction.rewrite(
        CALL_STATES,
        keys_df,
        lambda states: states.join(
            keys_df.drop("load_month"), "id", "left"
        ).withColumns(updates),
    )


def read_contacts(snapshot: Snapshot, code_book: DataFrame) -> DataFrame:
    """Read every stored detail with its record's job and phone and its status and zone codes (null if unmatched)."""
    states = join_records(snapshot.read(CALL_STATES), snapshot.read(RECORDS), "left")
    details = states.join(snapshot.read(DETAILS).drop("load_month", "month"), "id")
    code_book = with_added_codes(code_book, snapshot)
    return with_zone(with_status(details, code_book), code_book)


def count_rows_by_month(snapshot: Snapshot, table: Table, newer_than: int) -> DataFrame:
    """Count the rows in each month partition, both in total and with an id above ``newer_than``."""
    by_month = snapshot.read(table).groupBy("month")
    counts = by_month.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("id") > newer_than).alias("appended_rows"),
    )
    name = F.concat(F.lit(f"{table.name}_"), load_month_suffix("month"))
    return counts.select(
        name.alias("month_table"),
        F.col("month").alias("load_month"),
        "row_count",
        "appended_rows",
    )
