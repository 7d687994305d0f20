"""Run the shop's jobs from the command line or from a scheduler."""

import argparse
import logging
import os
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from vendaval.errors import JobError
from vendaval.functions.parsing import KNOWN_DATE_FORMATS
from vendaval.jobs import (
    customers,
    deliveries,
    direct,
    history,
    intake,
    recovery,
    reporting,
    tracing,
    transfer,
    weekly,
)
from vendaval.jobs.landing import Feed
from vendaval.queries.catalog import get_all_queries
from vendaval.schemas import FEED_COLUMNS, STORED_TABLES
from vendaval.session import build_session, remove_scratch_dir
from vendaval.sources.database import Database
from vendaval.sources.feed import Inbox
from vendaval.sources.warehouse import Warehouse
from vendaval.streaming import ingest, live_reports, settlement

STREAMS = {
    "deliveries": ingest.ingest_deliveries,
    "first-seen": ingest.insert_first_seen,
    "quarantine": ingest.route_lines,
    "status-changes": live_reports.emit_status_changes,
    "late-by-day": live_reports.count_late_by_day,
    "weekly-revenue": live_reports.total_weekly_revenue,
    "settled-days": settlement.settle_days,
}
DATE_FORMATS = {date_format.name: date_format for date_format in KNOWN_DATE_FORMATS}

_OPTIONS = {
    "--warehouse": {"required": True, "help": "the folder that holds the tables"},
    "--feed": {"required": True, "help": "a CSV file, or a folder of them"},
    "--inbox": {
        "required": True,
        "help": "a folder with one run_date=yyyy-MM-dd folder per delivery",
    },
    "--encoding": {"default": "UTF-8"},
    "--date-formats": {"nargs": "+", "choices": DATE_FORMATS, "default": ["iso"]},
    "--time": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "identifies the run; repeat it to resume",
    },
    "--date": {"required": True, "type": date.fromisoformat},
    "--url": {"required": True, "help": "the database's JDBC address"},
    "--user": {},
    "--password-variable": {
        "metavar": "NAME",
        "help": "the environment variable that holds the password",
    },
    "--output": {"help": "a folder for the result"},
    "--sales-table": {
        "choices": reporting.SALES_TABLES,
        "help": "the one that was written last unless given",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="vendaval", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    run_options = ("--warehouse", "--feed", "--encoding", "--date-formats", "--time")
    attach_parser = add_command(
        "attach", "start tables from existing Parquet", "--warehouse"
    )
    attach_parser.add_argument(
        "tables", nargs="+", metavar="TABLE=PATH", type=_parse_named_path
    )
    add_command(
        "direct",
        "load a feed under its own ids, then report",
        "--warehouse",
        "--feed",
        "--date",
    )
    add_command(
        "lenient", "stage, fill defaults, check, append and report", *run_options
    )
    weekly_parser = add_command(
        "weekly", "stage, validate, version and report", *run_options
    )
    weekly_parser.add_argument(
        "--stop-after", choices=weekly.STAGES, default=weekly.STAGES[-1]
    )
    add_command(
        "backfill",
        "apply every unfinished delivery, oldest first",
        "--warehouse",
        "--inbox",
        "--encoding",
    )
    add_command(
        "redo",
        "replace a day's delivery by a corrected one",
        *run_options[:-1],
        "--date",
    )
    add_command(
        "admit",
        "apply the deliveries that were set aside, in their place in time",
        "--warehouse",
    )
    add_command("trace", "record what became of every delivered line", "--warehouse")
    stream_parser = add_command(
        "stream", "follow an inbox", "--warehouse", "--inbox", "--encoding"
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--header", default=",".join(FEED_COLUMNS), help="the files' columns, in order"
    )
    stream_parser.add_argument(
        "--every", help='keep running and look this often, as in "10 minutes"'
    )
    uploads_parser = add_command(
        "uploads",
        "load branch uploads with differing headers",
        "--warehouse",
        "--feed",
        "--date",
    )
    uploads_parser.add_argument("--encoding", help="detected per file unless given")
    add_command(
        "report",
        "export the weekly report without loading",
        "--warehouse",
        "--date",
        "--output",
        "--sales-table",
    )
    add_command(
        "export",
        "export all current sales as sorted CSV",
        "--warehouse",
        "--output",
        "--sales-table",
    )
    database_options = ("--warehouse", "--url", "--user", "--password-variable")
    publish_parser = add_command(
        "publish",
        "bring a SQL database up to date with the stored tables",
        *database_options,
    )
    publish_parser.add_argument(
        "--tables", nargs="+", choices=STORED_TABLES, default=()
    )
    import_parser = add_command(
        "import", "replace tables with those of a SQL database", *database_options
    )
    import_parser.add_argument(
        "--tables", nargs="+", choices=STORED_TABLES, default=transfer.CURATED
    )
    add_command(
        "deduplicate", "remove copies from the plain sales table", "--warehouse"
    )
    add_command(
        "merge-customers", "file near-duplicate customers under one id", "--warehouse"
    )
    add_command(
        "bootstrap",
        "start the history from the plain sales table",
        "--warehouse",
        "--date",
    )
    add_command("compact", "shrink the history", "--warehouse")
    add_command("repair", "close the history's gaps and overlaps", "--warehouse")
    add_command(
        "rollback", "undo the history's loads after a day", "--warehouse", "--date"
    )
    add_command(
        "show", "list the tables and their paths, or print one", "--warehouse"
    ).add_argument("table", nargs="?")
    add_command("unused", "list the folders that no table uses any more", "--warehouse")
    query_parser = add_command(
        "query",
        "run a query on a snapshot and print it or write it as Parquet",
        "--output",
    )
    query_parser.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--snapshot",
        required=True,
        help="a folder that holds each table as <name>.parquet",
    )
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Execute a parsed command."""
    if args.command == "query":
        result_df = get_all_queries()[args.name](spark, args.snapshot)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=40)
        return

    warehouse = Warehouse(spark, args.warehouse)
    match args.command:
        case "attach":
            warehouse.attach(dict(args.tables))
        case "direct":
            _print_paths(direct.load_and_report(warehouse, args.feed, args.date))
        case "lenient":
            weekly.run_lenient(warehouse, _build_feed(args), args.time)
        case "weekly":
            weekly.run_weekly(warehouse, _build_feed(args), args.time, args.stop_after)
        case "backfill":
            deliveries.backfill(
                warehouse, Inbox(spark, args.inbox, args.encoding)
            ).orderBy("run_date").show(1000)
        case "redo":
            recovery.reprocess_delivery(warehouse, args.date, _build_feed(args))
        case "admit":
            recovery.admit_overtaken(warehouse)
        case "trace":
            tracing.trace_lines(warehouse).groupBy("fate").count().show()
        case "stream":
            inbox = Inbox(spark, args.inbox, args.encoding, args.header.split(","))
            STREAMS[args.name](warehouse, inbox, args.every).awaitTermination()
        case "uploads":
            intake.load_upload_folder(warehouse, args.feed, args.date, args.encoding)
        case "report":
            _print_paths(
                reporting.export_reports(
                    warehouse, args.date, args.output, args.sales_table
                )
            )
        case "export":
            print(reporting.export_sales(warehouse, args.output, args.sales_table))
        case "publish":
            transfer.publish_tables(
                warehouse, _build_database(spark, args), args.tables
            )
        case "import":
            transfer.import_tables(warehouse, _build_database(spark, args), args.tables)
        case "deduplicate":
            direct.remove_duplicate_sales(warehouse)
        case "merge-customers":
            customers.merge_duplicates(warehouse)
        case "bootstrap":
            history.bootstrap_history(warehouse, args.date)
        case "compact":
            history.compact_history(warehouse)
        case "repair":
            history.repair_history(warehouse)
        case "rollback":
            history.roll_back_history(warehouse, args.date)
        case "unused":
            print(*warehouse.unused_paths(), sep="\n")
        case "show" if args.table:
            warehouse.read(args.table).show(truncate=40)
        case "show":
            _print_paths(
                {
                    name: " ".join(warehouse.locations(name))
                    for name in warehouse.tables()
                }
            )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 0 on success, or 1 if the job raises JobError."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vendaval").setLevel(logging.INFO)
    spark = build_session()
    try:
        execute(spark, args)
    except JobError as error:
        print(f"vendaval: {error}", file=sys.stderr)
        return 1
    finally:
        remove_scratch_dir(spark)
        spark.stop()
    return 0


def _build_feed(args: argparse.Namespace) -> Feed:
    return Feed(
        args.feed, args.encoding, [DATE_FORMATS[name] for name in args.date_formats]
    )


def _build_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    credentials = {
        "user": args.user,
        "password": args.password_variable and os.environ[args.password_variable],
    }
    return Database(
        spark, args.url, {name: value for name, value in credentials.items() if value}
    )


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not path:
        raise argparse.ArgumentTypeError(f"expected TABLE=PATH, got {text!r}")
    return name, path


def _print_paths(paths: dict[str, str]) -> None:
    for name, path in paths.items():
        print(f"{name}\t{path}")
