from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dialframe.errors import DataError
from dialframe.jobs.contact_import import QUARANTINE
from dialframe.jobs.contact_store import RECORDS, bootstrap_warehouse
from dialframe.jobs.event_log import EventLog
from dialframe.operators.cohorts import CohortFilter
from dialframe.sources.csv_files import write_csv
from dialframe.sources.schemas import SCHEMAS
from dialframe.streaming import answers, contacts, intake, logs
from tests.builders import to_multiset, jan, make_survey_tables, table, make_tables

QUESTIONS = [(number, f"q{number}", "", number) for number in (1, 2, 3)]
HEADER = "phone,timezone,dop1,dop2,dop3,dop4,dop5,dj_id,staged_at"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the stream's source directory and runs a job on all available data."""

    def append_and_process(job, table_name: str, rows: list) -> None:
        source_dir = str(tmp_path / "inbox")
        if rows:
            table(spark, table_name, rows).coalesce(1).write.mode("append").parquet(
                source_dir
            )
        job.catch_up(spark.readStream.schema(SCHEMAS[table_name]).parquet(source_dir))

    return append_and_process


def inject_failure_after(monkeypatch, job, method_name: str) -> None:
    """Patch the job to fail once, immediately after the given method completes."""
    original = getattr(job, method_name)

    def call_then_fail(*args):
        original(*args)
        monkeypatch.undo()
        raise OSError("machine lost")

    monkeypatch.setattr(job, method_name, call_then_fail)


@pytest.mark.parametrize(
    "method", ["store", "write"], ids=["before publishing", "after publishing"]
)
def test_failed_batch_is_counted_exactly_once_and_state_is_recovered(
    spark, warehouse, deliver, monkeypatch, method
):
    job = answers.FieldworkProgress(
        warehouse, make_survey_tables(spark, QUESTIONS, [1, 2], [])
    )
    first_answer = (1, 1, "yes", jan(5, 10, 1))
    inject_failure_after(monkeypatch, job, method)
    with pytest.raises(StreamingQueryException, match="machine lost"):
        deliver(job, "question_answer", [first_answer])
    deliver(
        job,
        "question_answer",
        [first_answer, (1, 2, " ", jan(5, 10, 59)), (2, 1, "no", jan(5, 10))],
    )
    assert to_multiset(warehouse.read_values(answers.FIELDWORK_HOURS)) == to_multiset(
        [(1, jan(5, 10), 3, 1, 2)]
    )


def test_replayed_batch_is_logged_exactly_once(spark, deliver, monkeypatch, tmp_path):
    log = EventLog(spark, str(tmp_path / "log"))
    job = logs.LogWriter(log, str(tmp_path / "progress"))
    inject_failure_after(monkeypatch, job, "write")
    with pytest.raises(StreamingQueryException):
        deliver(job, "log_calls", [("it's", "a")])
    deliver(job, "log_calls", [("it's", "a")])
    assert to_multiset(log.read()) == {('"its"', '"a"'): 2}


def test_stream_fails_when_checkpoint_is_lost(spark, warehouse, deliver, tmp_path):
    job = answers.InterviewSessions(warehouse)
    checkpoint_dir = Path(warehouse.root.path, "_streams")
    deliver(job, "question_answer", [(1, 1, "a", jan(5))])
    checkpoint_dir.rename(tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="lost its saved progress"):
        deliver(job, "question_answer", [(2, 1, "a", jan(5))])


def test_log_writer_fails_when_checkpoint_is_lost(spark, deliver, tmp_path):
    job = logs.LogWriter(
        EventLog(spark, str(tmp_path / "log")), str(tmp_path / "progress")
    )
    deliver(job, "log_calls", [("first", "a")])
    (tmp_path / "progress").rename(tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="other saved progress"):
        deliver(job, "log_calls", [("second", "a")])


def test_unmatched_answers_stay_pending_until_respondent_is_imported(
    spark, warehouse, deliver
):
    respondents = [1]
    job = answers.FieldworkProgress(
        warehouse, lambda: make_survey_tables(spark, QUESTIONS, respondents, [])
    )
    deliver(
        job,
        "question_answer",
        [(1, 1, "a", jan(5)), (2, 1, "early", jan(5)), (None, 1, "nobody's", jan(5))],
    )
    assert to_multiset(warehouse.read(job.waiting), "answer") == to_multiset(
        [("early",), ("nobody's",)]
    )
    respondents.append(2)
    deliver(job, "question_answer", [(1, 2, "b", jan(5))])
    assert to_multiset(warehouse.read(job.waiting), "answer") == to_multiset(
        [("nobody's",)]
    )
    assert to_multiset(warehouse.read_values(answers.FIELDWORK_HOURS)) == to_multiset(
        [(1, jan(5), 3, 0, 2)]
    )
    assert not Path(warehouse.root.path, "_streams", job.name, "state").exists()


def test_pending_answers_are_retried_with_backoff_and_processed_once(spark, warehouse):
    class RecordingStream(answers.RespondentStream):
        name, outputs = "recorder", ()

        def apply(self, transaction, tables, asked):
            processed_answers.extend(row.answer for row in tables.answers.collect())

    def run_batch_and_get_retry_counts(*rows) -> dict:
        with warehouse.transaction() as transaction:
            job.store(transaction, table(spark, "question_answer", rows))
        return {row.answer: row.misses for row in warehouse.read(job.waiting).collect()}

    processed_answers, respondents = [], [1]
    job = RecordingStream(
        warehouse, lambda: make_survey_tables(spark, QUESTIONS, respondents, [])
    )
    assert run_batch_and_get_retry_counts(
        (2, 1, "b"), (3, 1, "c"), (None, 1, "nobody's")
    ) == {"b": 0, "c": 0, "nobody's": None}
    assert [run_batch_and_get_retry_counts()["b"] for _ in range(2)] == [1, 2]
    pending_files = warehouse.read(job.waiting).inputFiles()
    respondents.append(2)
    run_batch_and_get_retry_counts((1, 1, "a"))
    assert (
        processed_answers == ["a"]
        and warehouse.read(job.waiting).inputFiles() == pending_files
    )
    assert run_batch_and_get_retry_counts() == {
        "c": 3,
        "nobody's": None,
    } and processed_answers == ["a", "b"]
    respondents.append(3)
    job.retry_waiting()
    assert run_batch_and_get_retry_counts() == {
        "nobody's": None
    } and processed_answers == ["a", "b", "c"]


def test_pending_answers_are_accepted_when_detail_record_arrives(
    spark, warehouse, tmp_path
):
    job = intake.AnswerIngestion(warehouse, table(spark, "dj_record", [(7, 70)]))

    def ingest(**rows_by_table: list):
        for name, rows in rows_by_table.items():
            table(spark, name, rows).coalesce(1).write.mode("append").parquet(
                str(tmp_path / name)
            )
        table_names = ("question_answer", "dj_record_ext")
        streams = (
            spark.readStream.schema(SCHEMAS[name]).parquet(str(tmp_path / name))
            for name in table_names
        )
        job.catch_up(intake.union_answers_and_details(*streams))
        return to_multiset(
            intake.get_answer_states(warehouse.snapshot()),
            "answer",
            "state",
            "dj_id",
            "load_id",
        )

    answer_rows = [(1, 1, "a"), (2, 1, "b"), (2, 1, "b"), (None, 1, "c")]
    unchanged_states = [("a", "accepted", None, None)]
    unchanged_states.append(("c", "rejected", None, None))
    assert ingest(question_answer=answer_rows, dj_record_ext=[(1,)]) == to_multiset(
        [("b", "waiting", None, None), *unchanged_states]
    )
    expected_states = to_multiset([("b", "accepted", 70, 5), *unchanged_states])
    assert (
        ingest(dj_record_ext=[{"id": 2, "dj_record_id": 7, "load_id": 5}])
        == expected_states
    )
    assert ingest(question_answer=answer_rows, dj_record_ext=[(1,)]) == expected_states


def test_late_answer_merges_two_sessions(warehouse, deliver):
    job = answers.InterviewSessions(warehouse)
    deliver(
        job,
        "question_answer",
        [(1, 1, "a", jan(5, 10)), (1, 2, "b", jan(5, 11)), (2, 1, "a", jan(30))],
    )
    assert warehouse.read(answers.INTERVIEW_SESSIONS).count() == 3
    deliver(job, "question_answer", [(1, 3, "c", jan(5, 10, 30))])
    sessions_df = warehouse.read_values(answers.INTERVIEW_SESSIONS)
    assert to_multiset(sessions_df) == to_multiset(
        [(1, jan(5, 10), jan(5, 11), 3), (2, jan(30), jan(30), 1)]
    )


def test_late_filter_answer_removes_respondent_from_cohort(spark, warehouse, deliver):
    job = answers.CohortCounts(
        warehouse,
        make_survey_tables(spark, QUESTIONS, [1], []),
        [CohortFilter(1, "yes"), CohortFilter(2, "no")],
        show=3,
    )
    deliver(job, "question_answer", [(1, 3, "sat1"), (1, 3, "sat1"), (1, 2, "no")])
    assert to_multiset(warehouse.read_values(answers.COHORT_COUNTS)) == to_multiset(
        [(1, "sat1", 2, 0, 2)]
    )
    deliver(job, "question_answer", [(1, 1, "yes")])
    assert to_multiset(warehouse.read_values(answers.COHORT_COUNTS)) == to_multiset(
        [(1, "sat1", 2, 2, 0)]
    )


def test_phone_number_id_is_stable_across_batches(spark, warehouse, deliver):
    def make_upload_rows(*phones):
        return [{"dj_id": 5, "phone": phone} for phone in phones]

    tables = make_tables(spark, black_list=[("701",)], dj_record=[])
    with pytest.raises(DataError, match="adopted"):
        contacts.ContactStream(warehouse, tables)
    job = contacts.ContactStream(
        bootstrap_warehouse(warehouse, tables, RECORDS), tables
    )
    deliver(job, "import_phones", make_upload_rows("700", "700", None))
    deliver(job, "import_phones", make_upload_rows("701", "700"))
    assert to_multiset(warehouse.read(contacts.SCREENED_RECORDS)) == to_multiset(
        [(1, 5, "700", "QUEUE"), (2, 5, "701", "BLACK_LIST")]
    )
    assert to_multiset(warehouse.read(QUARANTINE), "reason") == to_multiset(
        [("no_phone",)]
    )


def stage_contact_files(spark, warehouse, source_dir: Path, **options) -> None:
    contacts.ContactStaging(warehouse, make_tables(spark).jobs).catch_up(
        contacts.read_contact_stream(spark, str(source_dir), **options)
    )


def test_contact_csv_round_trip_preserves_arbitrary_text(spark, warehouse, tmp_path):
    rng = random.Random(5)

    def make_random_text():
        return rng.choice(
            [
                None,
                *(
                    "".join(rng.choices('"\\,\n\r #\t+0ёN🙂', k=length))
                    for length in range(5)
                ),
            ]
        )

    random_rows = [
        [
            *(make_random_text() for _ in range(7)),
            rng.choice([1, None]),
            jan(1).replace(microsecond=n),
        ]
        for n in range(600)
    ]
    contacts_df = table(spark, "import_phones", [*random_rows, [None] * 9])
    write_csv(contacts_df, str(tmp_path / "files"))
    stage_contact_files(spark, warehouse, tmp_path / "files")
    assert to_multiset(
        contacts.get_staging_results(warehouse.snapshot()).drop("verdict")
    ) == to_multiset(contacts_df)


def test_invalid_lines_are_quarantined_and_files_are_loaded_once(
    spark, warehouse, tmp_path
):
    # The invalid lines are synthetic test data.
    source_dir = tmp_path / "files"
    source_dir.mkdir()
    lines = [
        HEADER,
        "007,,,,,,,1,2024-01-02 03:04:05",
        "700,,,,,,,x,",
        "701,short",
        " ,,,,,,,1,",
        "702,,,,,,,9,",
    ]
    (source_dir / "list.csv").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode()
    )
    for _ in range(2):
        stage_contact_files(spark, warehouse, source_dir, line_ending="\r\n")
    assert to_multiset(warehouse.read(contacts.STAGING), "phone") == to_multiset(
        [("007",)]
    )
    rejected_rows = warehouse.read(contacts.REJECTED_LINES).collect()
    assert to_multiset(
        (row.verdict, row.phone, row.raw_text and row.raw_text.strip())
        for row in rejected_rows
    ) == to_multiset(
        [
            ("malformed", None, "700,,,,,,,x,"),
            ("malformed", None, "701,short"),
            ("blank_phone", " ", None),
            ("unknown_job", "702", None),
        ]
    )
    assert all(row.source_file.endswith("list.csv") for row in rejected_rows)
