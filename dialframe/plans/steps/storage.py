"""Table reads, appends, deletes and updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialframe.jobs import contact_store
from dialframe.jobs.contact_import import ContactImporter, ImportRun
from dialframe.jobs.contact_store import CALL_STATES, DETAILS, RECORDS
from dialframe.operators import joins
from dialframe.operators.codes import BLACK_LIST, status_ids
from dialframe.operators.respondents import get_respondent_jobs, join_records
from dialframe.operators.staging import stage
from dialframe.plans.common import ANSWERS_SQL, CONTACTS_SQL, NOW, NOW_SQL
from dialframe.plans.imports import create_scratch_warehouse
from dialframe.sources.schemas import CONTACT_FIELDS
from dialframe.sources.tables import Tables, read_table
from dialframe.sources.warehouse import Warehouse


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read two columns of the activity table with an explicit schema."""
    return read_table(
        spark, f"{data_dir}/stat_activity.parquet", "user_id bigint, amount double"
    )


SCAN_TABLE_SQL = "SELECT user_id, amount FROM stat_activity"


def scan_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read queued records from all monthly partitions through the parent table."""
    return (
        create_scratch_warehouse(Tables(spark, data_dir), RECORDS)
        .read(RECORDS)
        .filter("in_queue")
    )


SCAN_PARTITIONED_SQL = "SELECT *, date_trunc('month', load_month)::DATE AS month FROM dj_record WHERE in_queue"


def stage_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count respondents per job and per questionnaire, reusing one materialized join for both aggregations."""
    respondents_df = stage(get_respondent_jobs(Tables(spark, data_dir)))
    job_counts_df = respondents_df.groupBy("app_id", "dj_id").agg(
        F.count("*").alias("job_respondents")
    )
    return job_counts_df.join(
        respondents_df.groupBy("app_id").agg(F.count("*").alias("app_respondents")),
        "app_id",
    )


STAGE_RESULT_SQL = f"""{ANSWERS_SQL}
SELECT app_id, dj_id, count(*) AS job_respondents, sum(count(*)) OVER (PARTITION BY app_id)::BIGINT AS app_respondents
FROM respondents WHERE app_id IS NOT NULL GROUP BY app_id, dj_id
"""


def append_records_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one queued record per staged row, and return the new records with their IDs."""
    tables = Tables(spark, data_dir)
    with create_scratch_warehouse(tables, RECORDS).transaction() as transaction:
        records_df = contact_store.with_new_ids(
            transaction, tables.staged.select("dj_id", "phone"), "dj_record_id"
        )
        return contact_store.append_records(transaction, records_df, NOW).select(
            "id", "dj_id", "phone", "in_queue"
        )


APPENDED_RECORDS_SQL = "SELECT dj_id, phone, true AS in_queue FROM import_phones"


def append_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged rows to the run month's partition of an empty table, regardless of when they were staged."""
    with Warehouse.scratch(spark, "contacts").transaction() as transaction:
        staged_df = Tables(spark, data_dir).staged.select("dj_id", "phone")
        records_df = contact_store.with_new_ids(transaction, staged_df, "dj_record_id")
        return contact_store.append_records(transaction, records_df, NOW).select(
            "dj_id", "phone", "month"
        )


APPEND_BY_MONTH_SQL = f"SELECT dj_id, phone, date_trunc('month', {NOW_SQL})::DATE AS month FROM import_phones"


def register_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one load row per staged job, and return the loads with IDs that continue the existing sequence."""
    tables = Tables(spark, data_dir)
    job_counts_df = tables.staged.dropna(subset="dj_id").groupBy("dj_id").count()
    with create_scratch_warehouse(tables).transaction() as transaction:
        loads_df = contact_store.with_new_ids(transaction, job_counts_df, "load_id")
        return contact_store.append_loads(
            transaction, loads_df, F.lit("Staged contact lists"), F.col("count")
        )


REGISTERED_LOADS_SQL = """
SELECT dj_id, 'Staged contact lists' AS overview, count(*) AS countload
FROM import_phones WHERE dj_id IS NOT NULL GROUP BY dj_id
"""


def append_contact_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an import and return the appended details: status, earliest call time, time zone and contact fields."""
    tables = Tables(spark, data_dir)
    importer = ContactImporter(create_scratch_warehouse(tables, RECORDS), tables)
    imported_df = importer.contacts_of(importer.import_lists(ImportRun(as_of=NOW)))
    return imported_df.select(
        "dj_id", "phone", "status", "zone", "callafterdate", *CONTACT_FIELDS
    )


APPEND_CONTACT_DETAILS_SQL = f"""{CONTACTS_SQL}
SELECT dj_id, phone, status, zone, {NOW_SQL} AS callafterdate, {", ".join(CONTACT_FIELDS)}
FROM imported JOIN (SELECT dj_id, phone FROM imported) USING (dj_id, phone)
"""


def delete_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete records with a blacklisted phone number from a warehouse table, and return the remaining rows."""
    tables = Tables(spark, data_dir)
    warehouse = create_scratch_warehouse(tables, RECORDS)
    blacklist_df = tables.black_list
    with warehouse.transaction() as transaction:
        affected_df = joins.keep_matching(
            transaction.read(RECORDS), blacklist_df, ["phone"]
        )
        transaction.rewrite(
            RECORDS,
            affected_df,
            lambda df: joins.delete_matching(df, blacklist_df, ["phone"]),
        )
    return warehouse.read(RECORDS).drop("month")


DELETE_MATCHING_SQL = "SELECT * FROM dj_record ANTI JOIN black_list USING (phone)"


def update_from_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the ``BLACK_LIST`` status on stored contacts with a blacklisted phone number, and return all statuses."""
    tables = Tables(spark, data_dir)
    warehouse = create_scratch_warehouse(tables, DETAILS)
    with warehouse.transaction() as transaction:
        blacklisted_records_df = joins.keep_matching(
            tables.records, tables.black_list, ["phone"]
        )
        affected_df = stage(
            join_records(
                transaction.read(CALL_STATES), blacklisted_records_df, "left_semi"
            )
        )
        updates = {
            "cause_codes_id": status_ids(tables.code_book, BLACK_LIST)[BLACK_LIST]
        }
        transaction.rewrite(
            CALL_STATES,
            affected_df,
            lambda df: joins.update_matching(df, affected_df, ["id"], updates),
        )
    return warehouse.read(CALL_STATES).select("id", "cause_codes_id")


UPDATE_FROM_JOIN_SQL = f"""{CONTACTS_SQL}
SELECT id, if(phone IN (FROM listed), (SELECT cause_codes_id FROM statuses WHERE status = 'BLACK_LIST'), cause_codes_id)
         AS cause_codes_id
FROM contacts
"""
