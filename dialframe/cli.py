"""Command-line interface for scheduled jobs and predefined queries."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dialframe.functions.dates import run_time
from dialframe.jobs import contact_store, contact_upkeep
from dialframe.jobs.activity_store import ActivityStore
from dialframe.jobs.contact_import import ContactImporter, ImportRun, build_status_lines
from dialframe.jobs.event_log import EventLog
from dialframe.jobs.period_tables import PeriodTables
from dialframe.operators import cohorts, contacts, exports
from dialframe.operators.blacklist import Blacklist
from dialframe.operators.periods import MONTHLY, RETENTION_MONTHS, YEARLY
from dialframe.operators.respondents import ALL_JOBS
from dialframe.operators.staging import create_literal_df
from dialframe.plans.catalog import all_queries
from dialframe.plans.common import report_failures_and_get_rows
from dialframe.session import build_session
from dialframe.sources.tables import Tables
from dialframe.sources.warehouse import Warehouse

_EXPORTS = {
    "wide": exports.wide_export,
    "collapsed": exports.collapsed_export,
    "long": exports.long_export,
    "labelled": exports.labelled_export,
}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return all_queries()[args.name](spark, args.data)


def _load_source_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Load the source tables, reading the contact tables from the warehouse instead if one is specified."""
    tables = Tables(spark, args.data)
    if not args.warehouse:
        return tables
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    contact_store.require_bootstrapped(snapshot, contact_store.RECORDS)
    return contact_store.with_warehouse_tables(tables, snapshot)


def _run_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _EXPORTS[args.shape](_load_source_tables(spark, args), args.job)


def _run_queue(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return contacts.build_dial_queue(
        _load_source_tables(spark, args), run_time(args.as_of), args.job
    )


def _run_cohort(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = _load_source_tables(spark, args)
    stats = cohorts.compute_answer_stats(
        tables, args.job, args.show, args.condition, args.filters, args.labels
    )
    return report_failures_and_get_rows(stats)


def _open_contact_warehouse(tables: Tables, path: str) -> Warehouse:
    """Open the warehouse at ``path``, bootstrapping records and details from the source tables on first use."""
    warehouse = Warehouse(tables.spark, path)
    if not contact_store.adopted(warehouse.snapshot()):
        contact_store.bootstrap_warehouse(
            warehouse, tables, contact_store.RECORDS, contact_store.DETAILS
        )
    return warehouse


def _run_import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = Tables(spark, args.data)
    event_log = EventLog(spark, f"{args.warehouse}/log")
    importer = ContactImporter(
        _open_contact_warehouse(tables, args.warehouse), tables, event_log
    )
    run = ImportRun(args.description, args.countload, run_time(args.as_of), args.run_id)
    return build_status_lines(
        (importer.import_distinct if args.distinct else importer.import_lists)(
            run, args.job
        )
    )


def _run_rescreen(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = Tables(spark, args.data)
    blacklist = Blacklist(tables.black_list)
    return contact_upkeep.rescreen(
        _open_contact_warehouse(tables, args.warehouse), tables, blacklist
    ).filter("changed")


def _run_withdraw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    load_ids_df = create_literal_df(spark, zip(args.loads), "load_id bigint")
    contact_upkeep.withdraw_loads(warehouse, Tables(spark, args.data), load_ids_df)
    remaining_df = warehouse.read(contact_store.DETAILS).join(
        load_ids_df, "load_id", "left_semi"
    )
    return (
        remaining_df.groupBy("load_id")
        .count()
        .withColumnRenamed("count", "details_kept")
    )


def _run_partition(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = PeriodTables(Warehouse(spark, args.warehouse))
    source_df = spark.read.parquet(f"{args.data}/{args.table}.parquet")
    store.lay_out(
        args.table,
        source_df,
        args.by,
        YEARLY if args.yearly else MONTHLY,
        args.anchor,
        args.delivery,
    )
    return store.rejects(args.table)


def _expire(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    dropped = PeriodTables(Warehouse(spark, args.warehouse)).expire(
        args.table, args.anchor, args.months
    )
    return create_literal_df(spark, zip(dropped), "dropped string")


def _run_unused(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    unused = Warehouse(spark, args.warehouse).reclaim(
        args.as_of, timedelta(days=args.grace_days)
    )
    return create_literal_df(
        spark,
        [(folder.path, folder.bytes) for folder in unused],
        "path string, bytes bigint",
    )


def _run_load_activity(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = ActivityStore(Warehouse(spark, args.warehouse))
    store.apply_policy(args.anchor, Tables(spark, args.data).activity)
    return store.rejects().groupBy("reject_reason").count()


def _run_maintain_activity(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    dropped = ActivityStore(Warehouse(spark, args.warehouse)).maintain(args.anchor)
    return create_literal_df(spark, [(name,) for name in dropped], "dropped string")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dialframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    shared_options = {
        "data": {"required": True, "help": "folder of <table>.parquet inputs"},
        "warehouse": {"required": True, "help": "folder of the stored tables"},
        "job": {
            "type": lambda text: text if text == ALL_JOBS else int(text),
            "default": ALL_JOBS,
        },
        "anchor": {
            "type": date.fromisoformat,
            "default": run_time().date(),
            "help": "default: today",
        },
        "as-of": {
            "type": datetime.fromisoformat,
            "help": "time of the run in UTC; default: now",
        },
        "table": {"required": True},
    }

    def add_command(
        name: str, handler, summary: str, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, the first rows are shown",
        )
        for option in options:
            subparser.add_argument(f"--{option}", **shared_options[option])
        return subparser

    def add_report_command(
        name: str, handler, summary: str, *options: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, summary, "data", "job", *options)
        subparser.add_argument(
            "--warehouse",
            help="take the records and details from what imports have stored there",
        )
        return subparser

    subparsers.add_parser("list", help="list the ready-made queries")
    query_parser = add_command("query", _run_query, "run a ready-made query", "data")
    query_parser.add_argument("name", choices=all_queries(), metavar="name")

    export_parser = add_report_command("export", _run_export, "export answers")
    export_parser.add_argument("--shape", choices=_EXPORTS, default="collapsed")

    add_report_command(
        "queue", _run_queue, "list the numbers that may be called now", "as-of"
    )

    cohort_parser = add_report_command(
        "cohort", _run_cohort, "count a cohort's answers to one question"
    )
    cohort_parser.add_argument(
        "--show", type=int, required=True, help="place of the question to count"
    )
    cohort_parser.add_argument(
        "--condition", default="intersect", help="intersect, union or except"
    )
    cohort_parser.add_argument(
        "--filters", required=True, help="places of the filter questions, as in '1;2'"
    )
    cohort_parser.add_argument(
        "--labels", required=True, help="the label wanted at each place, as in 'Да;Нет'"
    )

    import_parser = add_command(
        "import",
        _run_import,
        "import the staged contact lists",
        "data",
        "warehouse",
        "job",
        "as-of",
    )
    import_parser.add_argument(
        "--run-id",
        required=True,
        help="names the run; repeating a finished run changes nothing",
    )
    import_parser.add_argument("--description", default="")
    import_parser.add_argument("--countload", type=int)
    import_parser.add_argument(
        "--distinct", action="store_true", help="one record and one detail per number"
    )

    add_command(
        "rescreen",
        _run_rescreen,
        "apply the current blacklists to the stored contacts",
        "data",
        "warehouse",
    )
    add_command(
        "load-activity",
        _run_load_activity,
        "store activity rows by period",
        "data",
        "warehouse",
        "anchor",
    )
    add_command(
        "maintain-activity",
        _run_maintain_activity,
        "add ranges and drop expired periods",
        "warehouse",
        "anchor",
    )

    withdraw_parser = add_command(
        "withdraw",
        _run_withdraw,
        "take back loads, except the contacts called",
        "data",
        "warehouse",
    )
    withdraw_parser.add_argument("loads", type=int, nargs="+", metavar="load_id")

    partition_parser = add_command(
        "partition",
        _run_partition,
        "store any table by period",
        "data",
        "warehouse",
        "table",
        "anchor",
    )
    partition_parser.add_argument(
        "--by", required=True, help="its date or timestamp column"
    )
    partition_parser.add_argument(
        "--yearly", action="store_true", help="split by year instead of by month"
    )
    partition_parser.add_argument(
        "--delivery",
        help="names these rows, so that they are loaded once; default: the anchor",
    )

    expire_parser = add_command(
        "expire",
        _expire,
        "drop the expired periods of such a table",
        "warehouse",
        "table",
        "anchor",
    )
    expire_parser.add_argument("--months", type=int, default=RETENTION_MONTHS)

    unused_parser = add_command(
        "unused",
        _run_unused,
        "list the folders that may be removed",
        "warehouse",
        "as-of",
    )
    unused_parser.add_argument(
        "--grace-days",
        type=float,
        default=7,
        help="how long dropped data is kept for readers",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. If it rejects its arguments or data, log a one-line error and return exit code 1."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logger = logging.getLogger("dialframe")
    logger.setLevel(logging.INFO)
    try:
        result_df = args.run(
            SparkSession.getActiveSession()
            or build_session(f"dialframe {args.command}"),
            args,
        )
    except ValueError as exc:
        logger.error("%s", exc)
        return 1
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
    return 0
