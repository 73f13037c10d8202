"""Command-line interface with one subcommand per job. Reports go to stdout, errors to stderr."""

import argparse
import dataclasses
import datetime
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lotledger.history.corrections import Corrections
from lotledger.history.file_checks import audit_capture_files
from lotledger.pages.layouts import LAYOUTS
from lotledger.plans import build, capture, console, dashboard, load
from lotledger.plans.warehouse import Warehouse
from lotledger.queries.catalog import all_queries
from lotledger.schemas import RAW_LISTINGS, SAVED_PAGES
from lotledger.session import build_session, ensure_min_partitions
from lotledger.sources import landing, merged_csv, page_archive
from lotledger.sources.tables import TARGET_FILE_BYTES, StoredTable
from lotledger.streaming.ingest import follow_files, follow_into_warehouse
from lotledger.streaming.runner import Target

# Errors in the user's paths, files or SQL, where a message is more useful than a traceback.
_EXPECTED_ERRORS = (
    OSError,
    AnalysisException,
    build.MissingTimestampError,
    console.SqlError,
)

_PATH_ARG_HELP = {
    "pages": "Parquet table of saved pages, or the page archive",
    "archive": "folder of the page archive",
    "landing": "folder of CSV captures",
    "packed": "Parquet table of capture files; its name must end in .parquet",
    "records": "Parquet table of staged text records",
    "downloads": "Parquet table of downloaded exports",
    "warehouse": "folder of the history table, its views and its export",
    "table": "folder of a history table",
    "checkpoint": "folder for the stream's progress",
    "output": "folder to write",
    "data": "folder of input tables",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.run(build_session(args.master), args)
    except _EXPECTED_ERRORS as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_archive(spark: SparkSession, args: Namespace) -> None:
    """Add saved pages to the page archive."""
    page_archive.archive_pages(
        spark.read.schema(SAVED_PAGES).parquet(args.pages), args.archive
    )


def _run_capture(spark: SparkSession, args: Namespace) -> None:
    """Write saved pages as CSV captures."""
    layouts = [layout for layout in LAYOUTS if args.layout in (None, layout.name)]
    _print_capture_report(
        capture.capture_pages(_read_pages(spark, args), args.landing, layouts)
    )


def _run_audit(spark: SparkSession, args: Namespace) -> None:
    """List the files in a landing folder that fail validation."""
    audit = audit_capture_files(landing.read_files(spark, args.landing))
    _save_or_show(audit.filter(audit.status != "ok"), args)


def _run_pack(spark: SparkSession, args: Namespace) -> None:
    """Copy the individual files in a landing folder into a new Parquet table."""
    landing.read_files(spark, args.landing).hint("rebalance").write.parquet(args.packed)


def _run_build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the history, its views and its export from all CSV captures."""
    files = landing.read_files(spark, args.landing)
    _print_counts(
        dataclasses.asdict(build.rebuild(files, Warehouse(spark, args.warehouse)))
    )


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Capture saved pages, then build and publish."""
    warehouse = Warehouse(spark, args.warehouse)
    capture_report, build_report = capture.daily_run(
        _read_pages(spark, args), args.landing, warehouse, args.packed
    )
    _print_capture_report(capture_report)
    _print_counts(dataclasses.asdict(build_report))


def _run_follow(spark: SparkSession, args: Namespace) -> None:
    """Ingest new CSV captures as a stream, and publish after each batch."""
    files = landing.stream_files(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    if args.table_only:
        job = follow_files(
            files, Target(warehouse.history.path, args.checkpoint, args.every)
        )
    else:
        job = follow_into_warehouse(files, warehouse, args.checkpoint, args.every)
    job.query.awaitTermination()


def _run_publish(spark: SparkSession, args: Namespace) -> None:
    """Refresh the views and the export from the stored history."""
    Warehouse(spark, args.warehouse).publish()


def _run_withdraw(spark: SparkSession, args: Namespace) -> None:
    """Move the rows of the given capture files out of the history, and publish."""
    warehouse = Warehouse(spark, args.warehouse)
    file_names = spark.createDataFrame(
        [(name,) for name in args.files], "source_file string"
    )
    refreshed_dates = {*load.withdraw_files(file_names, warehouse)}
    if args.copies:
        refreshed_dates.update(load.withdraw_copies(warehouse))
    _print_counts({"days_refreshed": len(refreshed_dates)})


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left in a history table by incremental loads."""
    table = StoredTable(
        spark, args.table, spark.read.parquet(args.table).schema, "scraped_date"
    )
    compacted_dates = table.compact(args.days or None, args.target_mb * 1024**2)
    _print_counts({"days_compacted": len(compacted_dates)})


def _run_clean(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a history table from staged records."""
    corrections = Corrections(**dict.fromkeys(args.correct, True))
    _print_counts(
        build.build_history(
            _read_staged_records(spark, args), args.table, corrections
        ).set_aside
    )


def _run_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Store the staged records that a build would drop."""
    _print_counts(
        build.quarantine(
            _read_staged_records(spark, args), args.output, args.strict
        ).set_aside
    )


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Merge staged records into the history, and publish."""
    refreshed_dates = load.load_records(
        _read_staged_records(spark, args), Warehouse(spark, args.warehouse)
    )
    _print_counts({"days_refreshed": len(refreshed_dates)})


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Export the stored history as sorted CSV."""
    history = Warehouse(spark, args.warehouse).probe()
    merged_csv.export_merged_csv(history, args.output, args.single_file)


def _run_restore(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a history table from downloaded exports."""
    downloads = merged_csv.read_downloads(spark, args.downloads)
    _print_counts(build.restore_history(downloads, args.table).set_aside)


def _run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard's four datasets."""
    dashboard.refresh_dashboard(_open_history(spark, args), args.output)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against snapshots, latest_snapshot and daily_summary."""
    _open_history(spark, args)
    result = console.run_sql(spark, args.question, args.save)
    df = result.rows_or_raise()
    if not args.save:
        df.show(args.show, truncate=False)
    print(
        f"{result.row_count} rows of ({', '.join(result.columns)}) in {result.seconds:.1f} s"
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    _save_or_show(all_queries()[args.name](spark, args.data), args)


def _read_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    return ensure_min_partitions(
        spark.read.schema(SAVED_PAGES).parquet(args.pages).select(*SAVED_PAGES.names)
    )


def _read_staged_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(RAW_LISTINGS).parquet(args.records)


def _open_history(spark: SparkSession, args: Namespace) -> DataFrame:
    history = Warehouse(spark, args.warehouse).open()
    print(
        f"source: {history.source}"
        + (", older than the last load" if history.is_stale else "")
    )
    return history.rows


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.show, truncate=False)


def _print_capture_report(report: capture.CaptureReport) -> None:
    _print_counts(
        {"files_written": report.files_written, "pages_skipped": report.pages_skipped}
    )


def _print_counts(counts: dict[str, int]) -> None:
    for name, count in counts.items():
        print(f"{name}: {count}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lotledger", description="Jobs for listing snapshots."
    )
    parser.add_argument("--master", help="Spark master, such as local[*]")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_ARG_HELP[path_arg])
        return subparser

    add_command("archive", _run_archive, "pages", "archive")
    add_command("capture", _run_capture, "pages", "landing").add_argument(
        "--layout",
        choices=[layout.name for layout in LAYOUTS],
        help="capture only this site",
    )
    audit_parser = add_command("audit", _run_audit, "landing")
    add_command("pack", _run_pack, "landing", "packed")
    add_command("build", _run_build, "landing", "warehouse")
    add_command("daily", _run_daily, "pages", "landing", "warehouse").add_argument(
        "--packed", help="Parquet table of older capture files"
    )
    follow_parser = add_command(
        "follow", _run_follow, "landing", "warehouse", "checkpoint"
    )
    follow_parser.add_argument(
        "--every", help='keep looking for files this often, such as "5 minutes"'
    )
    follow_parser.add_argument(
        "--table-only", action="store_true", help="leave the rest to publish"
    )
    add_command("publish", _run_publish, "warehouse")
    withdraw_parser = add_command("withdraw", _run_withdraw, "warehouse")
    withdraw_parser.add_argument("files", nargs="*", help="names of capture files")
    withdraw_parser.add_argument(
        "--copies", action="store_true", help="also withdraw all copied files"
    )
    compact_parser = add_command("compact", _run_compact, "table")
    compact_parser.add_argument(
        "days",
        nargs="*",
        type=datetime.date.fromisoformat,
        help="only these days, as yyyy-mm-dd",
    )
    compact_parser.add_argument(
        "--target-mb",
        type=int,
        default=TARGET_FILE_BYTES // 1024**2,
        help="size of a full file",
    )
    add_command("clean", _run_clean, "records", "table").add_argument(
        "--correct",
        nargs="+",
        default=[],
        choices=[field.name for field in dataclasses.fields(Corrections)],
        help="known faults to repair",
    )
    add_command("quarantine", _run_quarantine, "records", "output").add_argument(
        "--strict", action="store_true", help="fail on a file without a valid stamp"
    )
    add_command("load", _run_load, "records", "warehouse")
    add_command("export", _run_export, "warehouse", "output").add_argument(
        "--single-file", action="store_true", help="write one part; for small histories"
    )
    add_command("restore", _run_restore, "downloads", "table")
    add_command("dashboard", _run_dashboard, "warehouse", "output")
    sql_parser = add_command("sql", _run_sql, "warehouse")
    sql_parser.add_argument(
        "question", nargs="?", default=console.DEFAULT_QUERY, help="Spark SQL"
    )
    query_parser = add_command("query", _run_query, "data")
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    for subparser in (audit_parser, sql_parser, query_parser):
        subparser.add_argument("--show", type=int, default=120, help="rows to print")
        subparser.add_argument(
            "--save", help="write all rows to this new Parquet folder instead"
        )
    return parser
