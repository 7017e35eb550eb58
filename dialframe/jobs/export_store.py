"""Write exports and incrementally refresh the stored answer lists."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialframe.functions.dates import timestamp_ntz_literal
from dialframe.jobs.merging import upsert
from dialframe.operators.exports import (
    EXPORT_WIDTH,
    collect_answer_lists,
    collapsed_export,
    labelled_export,
    build_legend,
)
from dialframe.operators.joins import (
    broadcast_if_small,
    flag_matching,
    prune_by_id_ranges,
)
from dialframe.operators.respondents import (
    ALL_JOBS,
    RESPONDENT_KEY,
    Job,
    get_questionnaire_answers,
    lookup_batch_contacts,
    get_questionnaire_questions,
    get_respondent_jobs,
)
from dialframe.operators.staging import run_concurrently, create_literal_df
from dialframe.sources.csv_files import get_read_options, write_csv
from dialframe.sources.files import HadoopPath, unique_work_dir
from dialframe.sources.tables import Tables
from dialframe.sources.warehouse import Table, Warehouse, id_range_partitioned_table

_ANSWER_LIST_SCHEMA = f"dj_id bigint, {RESPONDENT_KEY} bigint, answers array<string>"

ANSWER_LISTS = id_range_partitioned_table(
    "answer_list",
    f"{_ANSWER_LIST_SCHEMA}, modifydate timestamp_ntz, refreshed boolean",
    RESPONDENT_KEY,
)


def positional_table(width: int = EXPORT_WIDTH) -> Table:
    """Return the table definition for a positional export with ``width`` answer columns, partitioned by job."""
    answers_ddl = ", ".join(f"q{position} string" for position in range(1, width + 1))
    return Table(
        f"answers_{width}_wide",
        f"dj_id bigint, {RESPONDENT_KEY} bigint, {answers_ddl}, modifydate timestamp_ntz",
        ("dj_id",),
    )


def write_positional_export(
    warehouse: Warehouse, tables: Tables, job: Job = ALL_JOBS, width: int = EXPORT_WIDTH
) -> DataFrame:
    """Overwrite the selected jobs' partitions with the collapsed export, and return the full stored table."""
    table = positional_table(width)
    with warehouse.transaction() as transaction:
        if job != ALL_JOBS:
            # Drop the partition explicitly so a requested job with no remaining respondents doesn't keep a stale export.
            transaction.drop(table, {(str(job),)})
        transaction.overwrite_partitions(table, collapsed_export(tables, job, width))
    return warehouse.read(table)


def write_labelled_export(tables: Tables, export_dir: str, job: Job = ALL_JOBS) -> None:
    """Write the labelled export into a new folder: ``answers/questions=<n>/dj_id=<job>/*.csv`` and ``legend/*.csv``.

    Jobs with equally many questions have the same columns and are written together.
    """
    spark = tables.spark
    staging_dir = HadoopPath(spark, unique_work_dir(spark, "labelled"))
    export = labelled_export(tables, job).withColumn("questions", F.size("answers"))
    export.hint("rebalance", "dj_id").write.partitionBy("questions").parquet(
        staging_dir.path
    )

    def write_partition(name: str) -> None:
        df = spark.read.schema(_ANSWER_LIST_SCHEMA).parquet((staging_dir / name).path)
        columns = [
            f"answers[{index}] AS q{index + 1}"
            for index in range(_parse_question_count(name))
        ]
        write_csv(
            df.selectExpr("dj_id", RESPONDENT_KEY, *columns),
            f"{export_dir}/answers/{name}",
            "dj_id",
        )

    write_legend = partial(
        write_csv,
        build_legend(tables, job).orderBy("dj_id", "position"),
        f"{export_dir}/legend",
    )
    run_concurrently(
        spark,
        write_legend,
        *(partial(write_partition, name) for name in staging_dir.children()),
    )


def _parse_question_count(partition_name: str) -> int:
    return int(partition_name.removeprefix("questions="))


def read_labelled_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a labelled export, combining each respondent's answer columns into an ``answers`` array."""
    question_counts = [
        _parse_question_count(name)
        for name in HadoopPath(spark, f"{export_dir}/answers").children()
    ]
    if not question_counts:
        return create_literal_df(spark, [], _ANSWER_LIST_SCHEMA)
    columns = [f"q{position}" for position in range(1, max(question_counts) + 1)]
    schema = ", ".join(
        [
            f"{RESPONDENT_KEY} bigint",
            *(f"{name} string" for name in columns),
            "questions int, dj_id bigint",
        ]
    )
    df = (
        spark.read.schema(schema)
        .options(**get_read_options())
        .csv(f"{export_dir}/answers")
    )
    return df.select(
        "dj_id",
        RESPONDENT_KEY,
        F.slice(F.array(*columns), 1, F.col("questions")).alias("answers"),
    )


def write_answer_lists(
    warehouse: Warehouse, tables: Tables, complete_until: datetime
) -> None:
    """Build the full answer list export from answers complete up to the ``complete_until`` watermark (exclusive)."""
    answer_lists = collect_answer_lists(
        get_respondent_jobs(tables), get_questionnaire_questions(tables), tables.answers
    )
    with warehouse.transaction() as transaction:
        transaction.replace(
            ANSWER_LISTS, answer_lists.withColumn("refreshed", F.lit(False))
        )
        transaction.properties["answer_lists_until"] = complete_until.isoformat()


def refresh_answer_lists(
    warehouse: Warehouse,
    tables: Tables,
    complete_until: datetime,
    late_answers: DataFrame | None = None,
) -> None:
    """Rebuild the answer lists of respondents whose answers or questions changed since the last watermark.

    ``late_answers`` holds rows that arrived after the watermark but are dated before it. The new watermark is
    committed together with the rows, so a failed refresh is safe to retry.
    """
    with warehouse.transaction() as transaction:
        watermark = datetime.fromisoformat(transaction.properties["answer_lists_until"])
        questions = get_questionnaire_questions(tables)
        new_answers = tables.answers.filter(
            F.col("createdate") >= timestamp_ntz_literal(watermark)
        )
        if late_answers is not None:
            new_answers = new_answers.unionByName(late_answers)
        edited_questions = questions.filter(
            F.col("modifydate") >= timestamp_ntz_literal(watermark)
        )
        # An edited question affects every respondent of its questionnaire; otherwise only new answers matter.
        no_edits = edited_questions.isEmpty()
        respondents = (
            lookup_batch_contacts(tables, new_answers).filter("live").drop("live")
            if no_edits
            else get_respondent_jobs(tables)
        )
        respondents = flag_matching(
            respondents,
            get_questionnaire_answers(respondents, questions, new_answers),
            [RESPONDENT_KEY],
            "answered",
        )
        respondents = flag_matching(respondents, edited_questions, ["app_id"], "edited")
        changed = broadcast_if_small(
            respondents.filter("answered OR edited").drop("answered", "edited")
        )
        answer_lists = collect_answer_lists(
            changed,
            questions,
            prune_by_id_ranges(changed, tables.answers, RESPONDENT_KEY),
        )
        upsert(
            transaction,
            ANSWER_LISTS,
            answer_lists.withColumn("refreshed", F.lit(True)),
            [RESPONDENT_KEY],
        )
        transaction.properties["answer_lists_until"] = max(
            watermark, complete_until
        ).isoformat()
