"""Command-line interface. Exits with a non-zero code on any failure."""

import argparse
import json
import logging
import os
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path
from string import Template

from pyspark.sql import SparkSession

from ratingsnap.catalog import discover_queries
from ratingsnap.delivery import audit, backfill, evidence, extract
from ratingsnap.delivery.export import export_report, parse_date
from ratingsnap.plans.scenarios import FINANCIAL_ONLY
from ratingsnap.quality import old_export, old_history
from ratingsnap.session import build_session
from ratingsnap.settings import CUTOVER
from ratingsnap.sources import jdbc
from ratingsnap.sources.stored_table import StoredTable
from ratingsnap.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ratingsnap").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the CSV report for a date to an archive and append to its status marker."""
    options = {
        "run_day": args.run_day,
        "cutover": args.cutover,
        "models": None if args.all_models else FINANCIAL_ONLY,
    }
    date_str = args.report_date
    export_report(
        spark,
        date_str,
        lambda: _open_warehouse(spark, args, parse_date(date_str)),
        args.output,
        **options
    )


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the outcome of each selected entity for a report date, plus a summary."""
    audit.write_audit(
        _open_warehouse(spark, args, args.report_date),
        args.report_date,
        args.output,
        cutover=args.cutover,
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill month-end reports for a date range, resuming from any previous run."""
    report_dates = backfill.list_month_ends(args.first, args.last)
    table = StoredTable(spark, args.output)
    backfill.backfill(
        _open_warehouse(spark, args, args.last),
        report_dates,
        table,
        cutover=args.cutover,
    )


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a typed extract of the nine warehouse tables for later runs."""
    extract.write_extract(spark, _open_warehouse(spark, args), args.output)


def _run_reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile an old export against the report and explain each mismatched row."""
    old_export_df = old_history.read_old_export(
        spark, args.old_files, args.report_date, args.old_run_day
    )
    diff_df = old_export.reconcile(
        old_export_df, _open_warehouse(spark, args, args.report_date), args.cutover
    )
    old_export.with_review_flag(diff_df).write.parquet(args.output)


def _run_evidence(spark: SparkSession, args: argparse.Namespace) -> None:
    """Snapshot the warehouse rows needed to reproduce the report for a date."""
    warehouse = _open_warehouse(spark, args, args.report_date)
    evidence.archive_evidence(
        spark, warehouse, args.report_date, args.output, args.cutover
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query and show its first rows, or write the full result to a new Parquet directory."""
    result_df = discover_queries()[args.name](spark, args.source)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _open_warehouse(
    spark: SparkSession, args: argparse.Namespace, approved_until: date | None = None
) -> Warehouse:
    if args.source:
        return Warehouse.from_parquet(spark, args.source, check=True)
    if args.from_extract:
        return Warehouse.from_extract(spark, args.from_extract)
    settings = json.loads(Path(args.database).read_text(encoding="utf-8"))
    options = {
        name: Template(value).substitute(os.environ)
        for name, value in settings.pop("options", {}).items()
    }
    sources = {
        table: jdbc.SourceTable(**source)
        for table, source in settings.pop("tables", {}).items()
    }
    return jdbc.open_warehouse(
        spark,
        jdbc.Database(options=options, **settings),
        sources,
        approved_until=approved_until,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratingsnap", description="Point-in-time credit-rating reports on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    io_parser = argparse.ArgumentParser(add_help=False)
    source_group = io_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source",
        metavar="FOLDER",
        help="folder that holds <table>.parquet for the nine tables",
    )
    source_group.add_argument(
        "--from-extract", metavar="FOLDER", help="output of an earlier extract command"
    )
    source_group.add_argument(
        "--database", metavar="FILE", help="JSON file with JDBC settings"
    )
    io_parser.add_argument("--output", metavar="FOLDER", required=True)
    cutover_parser = argparse.ArgumentParser(add_help=False)
    cutover_parser.add_argument(
        "--cutover",
        type=datetime.fromisoformat,
        default=CUTOVER,
        help="last legacy moment",
    )

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    export_parser = add_command("export", _run_export, io_parser, cutover_parser)
    # The job parses this date itself so that an invalid value is recorded as a failure in the status marker.
    export_parser.add_argument("report_date")
    export_parser.add_argument(
        "--run-day",
        type=parse_date,
        help="reviews due by then are left blank; default: today",
    )
    export_parser.add_argument(
        "--all-models",
        action="store_true",
        help="also report entities rated without statements",
    )
    add_command("audit", _run_audit, io_parser, cutover_parser).add_argument(
        "report_date", type=parse_date
    )
    add_command("evidence", _run_evidence, io_parser, cutover_parser).add_argument(
        "report_date", type=parse_date
    )
    backfill_parser = add_command("backfill", _run_backfill, io_parser, cutover_parser)
    backfill_parser.add_argument("first", type=parse_date)
    backfill_parser.add_argument("last", type=parse_date)
    add_command("extract", _run_extract, io_parser)
    reconcile_parser = add_command(
        "reconcile", _run_reconcile, io_parser, cutover_parser
    )
    reconcile_parser.add_argument("report_date", type=parse_date)
    reconcile_parser.add_argument(
        "old_files", help="an old CSV file, or a folder of them"
    )
    reconcile_parser.add_argument(
        "--old-run-day",
        type=parse_date,
        required=True,
        help="the day on which they were written",
    )
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("--source", metavar="FOLDER", required=True)
    query_parser.add_argument("--output", metavar="FOLDER")
    return parser
