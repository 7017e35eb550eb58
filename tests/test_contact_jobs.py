"""Tests for contact import jobs and contact store maintenance."""

from __future__ import annotations

from datetime import date

import pytest

from dialframe.errors import DataError, TemplateError
from dialframe.jobs.contact_import import (
    QUARANTINE,
    VALID_ROWS,
    ContactImporter,
    ImportRun,
    build_status_lines,
)
from dialframe.jobs.contact_store import (
    CALL_STATES,
    DETAILS,
    LOADS,
    RECORDS,
    bootstrap_warehouse,
    read_details,
    read_contacts,
)
from dialframe.jobs.event_log import EventLog
from tests.builders import (
    BARRED_ID,
    CODE_LOOKUP_ROWS,
    DONE_ID,
    to_multiset,
    jan,
    table,
    make_tables,
)

NOW = jan(31, 10)
APRIL = date(2023, 4, 1)
UNTOUCHED_MONTH = {(APRIL.isoformat(),)}


def staged(job_id, *contacts):
    return [
        {"dj_id": job_id, "phone": phone, "timezone": zone} for phone, zone in contacts
    ]


@pytest.fixture
def tables(spark):
    """Job 1 has phone 700 and job 2 has 701; both are blacklisted. Detail 9 references a missing record."""
    return make_tables(
        spark,
        dj=[(1,), (2,), {"id": 3, "project_shortname": "Load_TEST"}],
        dj_record=[(1, 1, "700"), (2, 2, "701")],
        dj_record_ext=[
            {
                "id": 1,
                "dj_record_id": 1,
                "cause_codes_id": DONE_ID,
                "load_month": APRIL,
            },
            {"id": 2, "dj_record_id": 2, "cause_codes_id": DONE_ID, "archive": True},
            {"id": 9, "dj_record_id": 5, "load_id": 40},
        ],
        black_list=[("700",), ("701",), (None, "66$")],
        import_phones=staged(
            1,
            ("700", None),
            ("701", "5"),
            ("702", "VLAT"),
            ("702", "XXX"),
            ("766", None),
            (None, None),
        )
        + staged(2, ("701", None))
        + staged(3, ("700", "7"))
        + staged(None, ("703", None)),
    )


@pytest.fixture
def store(warehouse, tables):
    return bootstrap_warehouse(warehouse, tables, RECORDS, DETAILS)


def test_import_matches_hand_computed_results(store, tables):
    initial_snapshot = store.snapshot()
    outcomes = ContactImporter(store, tables).import_lists(
        ImportRun("January list", countload=6, as_of=NOW)
    )

    contacts = read_contacts(store.snapshot(), tables.code_book)
    assert to_multiset(
        contacts.filter("id <= 9"), "id", "phone", "status"
    ) == to_multiset([(1, "700", "DONE"), (2, "701", "BLACK_LIST"), (9, None, None)])
    assert to_multiset(contacts.filter("id > 9"), "phone", "zone", "status") == {
        ("701", "YEKT", "BLACK_LIST"): 1,
        ("702", "VLAT", "QUEUE"): 2,
        ("702", "MSK", "QUEUE"): 2,
        ("766", "MSK", "BLACK_LIST"): 1,
    }
    [load] = store.read(LOADS).collect()
    assert load.id > 40 and tuple(load)[1:] == (1, "January list", 6)
    assert to_multiset(
        contacts.filter("id > 9"), "load_id", "archive", "callafterdate", "month"
    ) == {(load.id, False, NOW, date(2024, 1, 1)): 6}
    assert to_multiset(store.read(RECORDS).filter("id > 5"), "dj_id", "in_queue") == {
        (1, True): 5
    }
    assert store.read(VALID_ROWS).count() == 5
    assert store.snapshot().folders(
        CALL_STATES, UNTOUCHED_MONTH
    ) == initial_snapshot.folders(CALL_STATES, UNTOUCHED_MONTH)
    assert sorted(map(tuple, build_status_lines(outcomes).collect())) == [
        (1, 1, "Duplicates deleted", None),
        (1, 2, "Count records for import 5", None),
        (1, 3, "Inserted into dj_record  5", None),
        (1, 4, "_dj_load_id = ", load.id),
        (1, 5, "Black list scanned", None),
        (1, 6, "Black list with templates scanned", None),
        (1, 7, "Import ended", None),
        (2, 0, "Imported records not found", None),
        (3, 0, "Ambiguous time zone", None),
    ]


def test_failed_import_commits_nothing_logs_error_and_can_be_retried(
    spark, store, tables, tmp_path
):
    def fail_after_details_written(stage_name: str) -> None:
        if stage_name == "details written":
            raise OSError("disk full")

    log = EventLog(spark, str(tmp_path / "log"))
    run = ImportRun(as_of=NOW, run_id="january")
    version = store.snapshot().version
    with pytest.raises(OSError):
        ContactImporter(store, tables, log, fail_after_details_written).import_lists(
            run, job=1
        )
    assert store.snapshot().version == version

    for _ in range(2):
        outcomes = ContactImporter(store, tables, log).import_lists(run, job=1)
    assert store.snapshot().version == version + 1
    assert to_multiset(outcomes, "dj_id", "survivors") == to_multiset([(1, 5)])
    assert to_multiset(log.read(), "message") == to_multiset(
        [('"import error: XX000, disk full &context: run january"',)]
    )


def test_blacklisting_can_be_limited_to_new_load(store, tables):
    ContactImporter(store, tables).import_lists(
        ImportRun(), job=1, bar_everywhere=False
    )
    contacts = read_contacts(store.snapshot(), tables.code_book).filter("phone = '701'")
    assert to_multiset(contacts, "dj_id", "status") == to_multiset(
        [(1, "BLACK_LIST"), (2, "DONE")]
    )


def test_job_without_staged_rows_reports_failure(store, tables):
    outcomes = ContactImporter(store, tables).import_lists(ImportRun(), job=77)
    assert to_multiset(outcomes, "dj_id", "failure") == to_multiset(
        [(77, "Imported records not found")]
    )
    assert (store.read(RECORDS).count(), store.read(LOADS).count()) == (2, 0)


def test_invalid_templates_and_duplicate_statuses_raise_before_any_write(
    spark, store, tables
):
    initial_paths = store.root.children(2)
    invalid_template_tables = tables.replace(
        black_list=table(spark, "black_list", [(None, r"\m7")])
    )
    with pytest.raises(TemplateError):
        ContactImporter(store, invalid_template_tables).import_lists(ImportRun())
    duplicate_status_tables = tables.replace(
        code_book=table(
            spark, "code_book", [*CODE_LOOKUP_ROWS, (99, "cause_code", "QUEUE")]
        )
    )
    with pytest.raises(DataError, match="QUEUE"):
        ContactImporter(store, duplicate_status_tables).import_lists(ImportRun())
    assert store.root.children(2) == initial_paths


def test_import_raises_when_records_are_not_bootstrapped(warehouse, tables):
    with pytest.raises(DataError, match="not adopted dj_record"):
        ContactImporter(warehouse, tables).import_lists(ImportRun())
    assert not warehouse.root.exists()


def test_missing_lookup_codes_resolve_to_null(spark, warehouse, tables):
    tables = tables.replace(code_book=table(spark, "code_book", []))
    importer = ContactImporter(bootstrap_warehouse(warehouse, tables, RECORDS), tables)
    importer.import_lists(ImportRun(), job=3)
    assert to_multiset(
        read_details(warehouse.snapshot()), "cause_codes_id", "timezone_id"
    ) == to_multiset([(None, None)])
    assert warehouse.read(LOADS).first().id == 41


def test_blacklisting_across_months_does_not_rewrite_detail_partitions(
    spark, warehouse
):
    details = [
        {"id": n, "dj_record_id": 1, "dop1": "Ann", "load_month": date(2023, n, 1)}
        for n in (1, 2, 3)
    ]
    staged_rows = staged(1, ("700", None))
    tables = make_tables(
        spark,
        dj_record=[(1, 2, "700")],
        dj_record_ext=details,
        black_list=[("700",)],
        import_phones=staged_rows,
    )
    initial_snapshot = bootstrap_warehouse(
        warehouse, tables, RECORDS, DETAILS
    ).snapshot()
    ContactImporter(warehouse, tables).import_lists(ImportRun(as_of=NOW))
    stored_df = read_details(warehouse.snapshot())
    assert to_multiset(stored_df, "dop1", "cause_codes_id") == {
        ("Ann", BARRED_ID): 3,
        (None, BARRED_ID): 1,
    }
    assert set(initial_snapshot.folders(DETAILS)) < set(
        warehouse.snapshot().folders(DETAILS)
    )


def test_distinct_import_preserves_existing_details_and_reimports_only_test_jobs(
    store, tables
):
    importer = ContactImporter(store, tables)
    initial_folders = store.snapshot().folders(DETAILS)
    first_import_df = importer.contacts_of(
        importer.import_distinct(ImportRun(as_of=NOW))
    )
    assert to_multiset(first_import_df, "dj_id", "phone", "status") == to_multiset(
        [
            (1, "701", "BLACK_LIST"),
            (1, "702", "QUEUE"),
            (1, "766", "BLACK_LIST"),
            (3, "700", "BLACK_LIST"),
        ]
    )
    assert to_multiset(store.read(QUARANTINE), "reason") == to_multiset(
        [("no_job",), ("no_phone",)]
    )
    assert set(initial_folders) < set(store.snapshot().folders(DETAILS))
    assert to_multiset(
        importer.contacts_of(importer.import_distinct(ImportRun(as_of=NOW))),
        "dj_id",
        "phone",
    ) == to_multiset([(3, "700")])


def test_backfill_writes_one_load_per_upload_with_new_records(spark, store, tables):
    uploads = [
        (jan(1), "700"),
        (jan(2), "710"),
        (jan(2), "710"),
        (None, "710"),
        (None, "711"),
    ]
    staged_df = table(
        spark,
        "import_phones",
        [
            {"dj_id": 1, "staged_at": staged_at, "phone": phone}
            for staged_at, phone in uploads
        ],
    )
    report = ContactImporter(store, tables.replace(import_phones=staged_df)).backfill(
        ImportRun("Upload", as_of=NOW)
    )
    assert to_multiset(
        report, "upload_number", "records_added", "records_after"
    ) == to_multiset([(1, 0, 1), (2, 2, 3), (3, 1, 4)])
    assert to_multiset(store.read(LOADS), "countload") == to_multiset([(2,), (1,)])
    assert to_multiset(store.read(RECORDS), "id") == to_multiset(
        [(1,), (2,), (6,), (7,), (8,)]
    )
