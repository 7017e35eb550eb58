"""Contact import plans, each run on scratch copies of the records and details tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialframe.jobs import contact_store
from dialframe.jobs.contact_import import ContactImporter, ImportRun, build_status_lines
from dialframe.jobs.contact_store import DETAILS, RECORDS, get_last_id
from dialframe.operators import codes, screening
from dialframe.operators.cohorts import CohortFilter
from dialframe.operators.contacts import build_dial_queue
from dialframe.operators.exports import wide_export
from dialframe.operators.respondents import RESPONDENT_KEY, stage_roster
from dialframe.operators.staging import run_concurrently, stage
from dialframe.plans.cohorts import yes_then_no_stats
from dialframe.plans.common import ANSWERS_SQL, CONTACTS_SQL, NOW, NOW_SQL
from dialframe.sources.files import unique_work_dir
from dialframe.sources.schemas import CONTACT_FIELDS
from dialframe.sources.tables import Tables
from dialframe.sources.warehouse import Table, Warehouse

_FIELDS_SQL = ", ".join(CONTACT_FIELDS)


def create_scratch_warehouse(tables: Tables, *tables_to_copy: Table) -> Warehouse:
    """Create a scratch warehouse with copies of the input tables that a job modifies."""
    return contact_store.bootstrap_warehouse(
        Warehouse.scratch(tables.spark, "contacts"), tables, *tables_to_copy
    )


def import_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every staged list and return all stored details; ``old_id`` is null for newly inserted rows."""
    tables = Tables(spark, data_dir)
    warehouse = create_scratch_warehouse(tables, RECORDS, DETAILS)
    old_id = F.when(
        F.col("id") <= get_last_id(warehouse.snapshot(), RESPONDENT_KEY), F.col("id")
    ).alias("old_id")
    ContactImporter(warehouse, tables).import_lists(
        ImportRun("Staged contact lists", as_of=NOW)
    )
    return contact_store.read_contacts(warehouse.snapshot(), tables.code_book).select(
        "id",
        old_id,
        "dj_record_id",
        "load_id",
        "dj_id",
        "phone",
        "status",
        "zone",
        "callafterdate",
        *CONTACT_FIELDS,
    )


IMPORTED_CONTACTS_SQL = f"""{CONTACTS_SQL}
SELECT id AS old_id, dj_id, phone,
       if(phone IN (SELECT phone FROM imported WHERE status = 'BLACK_LIST'), 'BLACK_LIST', status) AS status,
       zone, callafterdate, {_FIELDS_SQL}
FROM contacts
UNION ALL
SELECT NULL, dj_id, phone, status, zone, {NOW_SQL}, {_FIELDS_SQL}
FROM imported JOIN (SELECT dj_id, phone FROM imported) USING (dj_id, phone)
"""


def import_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every staged list and return each job's status lines."""
    tables = Tables(spark, data_dir)
    importer = ContactImporter(
        create_scratch_warehouse(tables, RECORDS, DETAILS), tables
    )
    return build_status_lines(
        importer.import_lists(ImportRun("Staged contact lists", as_of=NOW))
    )


IMPORT_MESSAGES_SQL = f"""{CONTACTS_SQL}
SELECT dj_id, 0 AS step, failure AS message FROM outcomes WHERE failure IS NOT NULL
UNION ALL
SELECT dj_id, unnest(range(1, 8))::INT, unnest([
  if(production, 'Duplicates deleted', 'Test project'), 'Count records for import ' || survivors,
  'Inserted into dj_record  ' || survivors, '_dj_load_id = ', 'Black list scanned',
  'Black list with templates scanned', 'Import ended'])
FROM outcomes WHERE failure IS NULL
"""


def reports_after_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the staged lists, write three reports from the updated tables, and count export rows by job and phone."""
    tables = Tables(spark, data_dir)
    output_dir = unique_work_dir(spark, "reports")
    warehouse = create_scratch_warehouse(tables, RECORDS, DETAILS)
    max_existing_id = get_last_id(warehouse.snapshot(), RESPONDENT_KEY)
    ContactImporter(warehouse, tables).import_lists(
        ImportRun("Staged contact lists", as_of=NOW)
    )

    updated_tables = contact_store.with_warehouse_tables(tables, warehouse.snapshot())
    roster_df = stage_roster(updated_tables)
    run_concurrently(
        spark,
        lambda: wide_export(updated_tables, roster=roster_df).write.parquet(
            f"{output_dir}/export"
        ),
        lambda: yes_then_no_stats(updated_tables, roster_df).write.parquet(
            f"{output_dir}/cohort"
        ),
        lambda: build_dial_queue(updated_tables, NOW, roster=roster_df).write.parquet(
            f"{output_dir}/queue"
        ),
    )
    grouped = spark.read.parquet(f"{output_dir}/export").groupBy(
        F.col(RESPONDENT_KEY).cast("bigint").alias(RESPONDENT_KEY)
    )
    export_stats_df = grouped.agg(
        F.count("*").alias("export_rows"), F.max("modifydate").alias("modifydate")
    )
    return (
        export_stats_df.join(roster_df, RESPONDENT_KEY)
        .groupBy("dj_id", "phone")
        .agg(
            F.count("*").alias("respondents"),
            F.count_if(F.col(RESPONDENT_KEY) > max_existing_id).alias(
                "new_respondents"
            ),
            F.sum("export_rows").alias("export_rows"),
            F.max("modifydate").alias("last_modifydate"),
        )
    )


REPORTS_AFTER_IMPORT_SQL = f"""
WITH new_details AS (
  {CONTACTS_SQL}
  SELECT dj_id, phone, count(*) * count(*) AS details FROM imported WHERE phone IS NOT NULL GROUP BY ALL
)
FROM ({ANSWERS_SQL}, forms AS (
  SELECT j.id AS dj_id, count(*) AS links, max(edited_at) AS edited_at FROM dj j JOIN links USING (app_id)
  WHERE NOT archive AND NOT app_archive GROUP BY j.id HAVING count(name) > 0
), both_kinds AS (
  SELECT dj_id, phone, count(DISTINCT dj_record_ext_id) AS people, 0 AS added, count(*) AS lines,
         max(modifydate) AS last
  FROM long_rows JOIN respondents USING (dj_id, dj_record_ext_id) SEMI JOIN forms USING (dj_id) GROUP BY dj_id, phone
  UNION ALL SELECT dj_id, phone, details, details, details * links, edited_at FROM new_details JOIN forms USING (dj_id)
)
SELECT dj_id, phone, sum(people)::BIGINT AS respondents, sum(added)::BIGINT AS new_respondents,
       sum(lines)::BIGINT AS export_rows, max(last) AS last_modifydate
FROM both_kinds GROUP BY ALL)
"""


def import_contacts_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import one record and one detail row per distinct staged job and phone, and return the new details."""
    tables = Tables(spark, data_dir)
    importer = ContactImporter(
        create_scratch_warehouse(tables, RECORDS, DETAILS), tables
    )
    imported_df = importer.contacts_of(
        importer.import_distinct(ImportRun("Staged contact lists", as_of=NOW))
    )
    return imported_df.select(
        "id", "dj_record_id", "dj_id", "phone", "status", "zone", *CONTACT_FIELDS
    )


DISTINCT_CONTACTS_SQL = f"""{CONTACTS_SQL}
SELECT dj_id, phone, status, zone, {_FIELDS_SQL} FROM survivors WHERE phone IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dj_id, phone
  ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in ("staged_at", "timezone", *CONTACT_FIELDS))}) = 1
"""


def import_successive_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each job's uploads in chronological order, and report the row counts per upload."""
    tables = Tables(spark, data_dir)
    return ContactImporter(create_scratch_warehouse(tables, RECORDS), tables).backfill(
        ImportRun("Upload", as_of=NOW)
    )


IMPORT_SUCCESSIVE_UPLOADS_SQL = f"""{CONTACTS_SQL}, numbered AS (
  SELECT *, dense_rank() OVER (PARTITION BY dj_id ORDER BY staged_at)::INT AS upload_number
  FROM staged WHERE dj_id IS NOT NULL
), uploads AS (
  SELECT dj_id, upload_number, staged_at, count(*) AS staged_rows, count(*) FILTER (dropped) AS dropped_rows,
         count(*) FILTER (NOT dropped) AS records_added
  FROM (SELECT *, production AND phone IS NOT NULL
          AND (known OR upload_number > min(upload_number) OVER (PARTITION BY dj_id, phone)) AS dropped FROM numbered)
  GROUP BY ALL
)
SELECT *, ((SELECT count(*) FROM dj_record r WHERE r.dj_id = u.dj_id)
           + sum(records_added) OVER (PARTITION BY dj_id ORDER BY upload_number))::BIGINT AS records_after
FROM uploads u
"""


def cohort_recontact_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the dissatisfied respondents of all jobs into a new follow-up job, and return its details."""
    tables = Tables(spark, data_dir)
    recontact_df = screening.build_recontact_list(
        tables, "union", [CohortFilter(3, "sat1"), CohortFilter(3, "sat2")]
    )
    warehouse, contacts_df, max_job_id = run_concurrently(
        spark,
        lambda: create_scratch_warehouse(tables, RECORDS, DETAILS),
        lambda: stage(recontact_df),
        lambda: tables.jobs.select("id")
        .union(tables.records.select("dj_id"))
        .agg(F.max("id"))
        .first()[0]
        or 0,
    )
    importer = ContactImporter(warehouse, tables)
    imported_df = importer.contacts_of(
        importer.import_follow_up(
            ImportRun("Dissatisfied respondents", as_of=NOW),
            max_job_id + 1,
            contacts_df,
        )
    )
    with_lineage_df = imported_df.join(
        contacts_df.select("phone", "source_id", "sources"), "phone"
    )
    return with_lineage_df.select(
        "id", "phone", "source_id", "sources", "status", "timezone_id", *CONTACT_FIELDS
    )


RECONTACTS_SQL = f"""{CONTACTS_SQL}
SELECT phone, id AS source_id, count(*) OVER (PARTITION BY phone) AS sources,
       if(phone IN (FROM barred), 'BLACK_LIST', 'QUEUE') AS status, timezone_id, {_FIELDS_SQL}
FROM contacts
WHERE NOT archive AND phone IS NOT NULL AND dj_id IN (SELECT id FROM dj WHERE NOT archive AND NOT app_archive)
  AND id IN (SELECT dj_record_ext_id FROM question_answer JOIN question q ON q.id = question_id
             WHERE NOT q.archive AND sort_order = 3 AND answer IN ('sat1', 'sat2'))
QUALIFY id = max(id) OVER (PARTITION BY phone)
"""


def screen_staged_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the import, flagging staged phones that already exist, are duplicated, or match a blacklist entry or pattern."""
    return screening.preview(Tables(spark, data_dir))


SCREEN_STAGED_PHONES_SQL = f"""{CONTACTS_SQL}
SELECT *, coalesce(phone IN (FROM listed), false) AS listed,
       (SELECT count(*) FROM template_hits h WHERE h.phone = s.phone)::INT AS templates
FROM (SELECT dj_id, phone, count(*) AS staged_rows, known, known AND production AS dropped FROM staged GROUP BY ALL) s
"""


def resolve_time_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each job's staged time zone strings against the code book."""
    tables = Tables(spark, data_dir)
    return codes.zone_report(tables.staged, tables.code_book)


RESOLVE_TIME_ZONES_SQL = f"""{CONTACTS_SQL}
SELECT dj_id, timezone, count(*) AS staged_rows, matches,
       CASE matches WHEN 0 THEN 'default' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS outcome,
       if(matches < 2, zone, NULL) AS zone
FROM staged GROUP BY ALL
"""


def append_by_load_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged rows as records just after a month boundary, and count the rows per monthly partition."""
    tables = Tables(spark, data_dir)
    warehouse = create_scratch_warehouse(tables, RECORDS, DETAILS)
    before = warehouse.snapshot()
    with warehouse.transaction() as transaction:
        staged_df = tables.staged.select("dj_id", "phone").dropna(subset="dj_id")
        new_records_df = contact_store.with_new_ids(
            transaction, staged_df, "dj_record_id"
        )
        contact_store.append_records(
            transaction, new_records_df, as_of=datetime(2024, 2, 1, 0, 30)
        )
    after = warehouse.snapshot()
    record_counts_df = contact_store.count_rows_by_month(
        after, RECORDS, newer_than=get_last_id(before, "dj_record_id")
    )
    return record_counts_df.unionByName(
        contact_store.count_rows_by_month(
            after, DETAILS, newer_than=get_last_id(before, RESPONDENT_KEY)
        )
    )


APPEND_BY_LOAD_MONTH_SQL = """
SELECT name || '_' || month(loaded) || '_' || year(loaded) AS month_table,
       date_trunc('month', loaded)::DATE AS load_month, count(*) AS row_count,
       count(*) FILTER (appended) AS appended_rows
FROM (SELECT 'dj_record' AS name, load_month AS loaded, false AS appended FROM dj_record
      UNION ALL SELECT 'dj_record_ext', load_month, false FROM dj_record_ext
      UNION ALL SELECT 'dj_record', DATE '2024-02-01', true FROM import_phones WHERE dj_id IS NOT NULL)
GROUP BY ALL
"""
