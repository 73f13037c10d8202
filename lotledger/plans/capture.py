"""The capture job, and the daily pipeline that runs it before a full build."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotledger.operators.joins import lookup_join
from lotledger.pages.extraction import (
    capture_files,
    select_captures,
    listings_per_page,
    filter_pages_by_layout,
    materialize_scan,
    skipped_pages,
)
from lotledger.pages.layouts import LAYOUTS, Layout
from lotledger.plans.build import BuildReport, rebuild
from lotledger.plans.warehouse import Warehouse
from lotledger.session import materialize, run_concurrently
from lotledger.sources.landing import read_files, write_files
from lotledger.sources.tables import store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CaptureReport:
    """The number of files a capture job wrote, and the outage pages it skipped."""

    files_written: int
    pages_skipped: int
    skipped: DataFrame


def capture_pages(
    pages: DataFrame, landing_dir: str, layouts: Sequence[Layout] = LAYOUTS
) -> CaptureReport:
    """Write one CSV file per healthy page to ``landing_dir``, overwriting any with the same name.

    If pages of several layouts map to the same file name, the layout listed last takes precedence.
    """
    parsed_df = materialize_scan(
        listings_per_page(filter_pages_by_layout(pages, layouts), layouts)
    )
    files_df = capture_files(select_captures(parsed_df, precedence=layouts), layouts)
    skipped_df = skipped_pages(parsed_df)
    files_written, pages_skipped = run_concurrently(
        pages.sparkSession, lambda: write_files(files_df, landing_dir), skipped_df.count
    )
    log.info(
        "Wrote %d captures to %s and skipped %d outage pages",
        files_written,
        landing_dir,
        pages_skipped,
    )
    return CaptureReport(files_written, pages_skipped, skipped_df)


def daily_run(
    pages: DataFrame,
    landing_dir: str,
    warehouse: Warehouse,
    packed_files: str | None = None,
) -> tuple[CaptureReport, BuildReport]:
    """Capture both sites' pages, rebuild the history from all captures, and publish it.

    ``packed_files`` is a table of older landing files; a file in ``landing_dir`` overrides a packed
    one with the same name. Every step overwrites its output, so an interrupted run is safe to retry.
    """
    capture_report = capture_pages(pages, landing_dir)
    files_df = read_files(warehouse.spark, landing_dir)
    if packed_files:
        packed_df = read_files(warehouse.spark, packed_files)
        landing_df = materialize(files_df)
        packed_only_df = lookup_join(
            packed_df, landing_df.select("file_name"), ["file_name"], "left_anti"
        )
        files_df = landing_df.unionByName(packed_only_df)
    _, build_report = run_concurrently(
        warehouse.spark,
        lambda: store(capture_report.skipped, warehouse.path("skipped_pages")),
        lambda: rebuild(files_df, warehouse),
    )
    return capture_report, build_report
