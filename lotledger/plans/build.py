"""Jobs that build a history table from scratch, using raw records, files or old exports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lotledger.analytics.reports import headline_metrics
from lotledger.history.cleaning import build_snapshots, count_unstamped
from lotledger.history.corrections import NO_CORRECTIONS, Corrections
from lotledger.history.merging import is_complete, newest_downloaded
from lotledger.history.record_checks import TIMESTAMP_REJECT_REASONS, get_rejected_rows
from lotledger.plans.warehouse import Warehouse
from lotledger.session import materialize, run_concurrently
from lotledger.sources.filesystem import list_partition_dates
from lotledger.sources.landing import parse_captures, require_captures
from lotledger.sources.merged_csv import parse_downloads
from lotledger.sources.tables import store

log = logging.getLogger(__name__)


class MissingTimestampError(ValueError):
    """Raised in strict mode when a file's path has no valid capture timestamp."""


@dataclass(frozen=True)
class WriteResult:
    """The rows a job wrote, read back from storage, and its rejected record counts by reason."""

    rows: DataFrame
    set_aside: dict[str, int]


@dataclass(frozen=True)
class BuildReport:
    """Metrics for a full build. ``snapshots_count`` counts capture timestamps, not files."""

    rows_count: int
    plates_count: int
    snapshots_count: int
    unstamped_rows: int


def build_history(
    raw_df: DataFrame, table_path: str, corrections: Corrections = NO_CORRECTIONS
) -> WriteResult:
    """Overwrite the table at ``table_path`` with the cleaned records."""
    history_df, missing_timestamp_count = _write_cleaned_history(
        raw_df, table_path, corrections
    )
    return _report_write_result(
        table_path, history_df, {"no_valid_stamp": missing_timestamp_count}
    )


def rebuild(files_df: DataFrame, warehouse: Warehouse) -> BuildReport:
    """Fully rebuild the history, its views and its export from the landing files.

    Raises ``NoCaptureFiles`` before modifying any output if there are no CSV files.
    """
    require_captures(files_df)
    history_df, missing_timestamp_count = _write_cleaned_history(
        parse_captures(files_df), warehouse.history.path
    )
    _, metrics = run_concurrently(
        warehouse.spark, warehouse.publish, headline_metrics(history_df).first
    )
    report = BuildReport(
        metrics.rows_count,
        metrics.unique_plates,
        metrics.snapshots_count,
        missing_timestamp_count,
    )
    log.info("Rebuilt %s: %s", warehouse.root, report)
    return report


def quarantine(raw_df: DataFrame, table_path: str, strict: bool = False) -> WriteResult:
    """Write the records that a build would reject, with their rejection reasons.

    If ``strict``, raises ``MissingTimestampError`` after writing if a file has no valid timestamp.
    """
    rejected_df = store(get_rejected_rows(raw_df), table_path)
    result = _report_write_result(
        table_path,
        rejected_df,
        dict(sorted(rejected_df.groupBy("reason").count().collect())),
    )
    if strict and any(
        reason in result.set_aside for reason in TIMESTAMP_REJECT_REASONS
    ):
        example_path = (
            rejected_df.filter(F.col("reason").isin(*TIMESTAMP_REJECT_REASONS))
            .first()
            .source_path
        )
        raise MissingTimestampError(
            f"{example_path} has no valid stamp; {table_path} lists all such records."
        )
    return result


def restore_history(downloads_df: DataFrame, table_path: str) -> WriteResult:
    """Overwrite the table at ``table_path`` with deduplicated records from downloaded exports."""
    records_df = materialize(parse_downloads(downloads_df))
    history_df, incomplete_count = run_concurrently(
        downloads_df.sparkSession,
        lambda: store(newest_downloaded(records_df), table_path, "scraped_date"),
        records_df.filter(~is_complete()).count,
    )
    return _report_write_result(
        table_path, history_df, {"incomplete": incomplete_count}
    )


def _write_cleaned_history(
    raw_df: DataFrame, table_path: str, corrections: Corrections = NO_CORRECTIONS
) -> tuple[DataFrame, int]:
    """Write the cleaned history, counting records without a capture timestamp during the write."""
    observation = Observation()
    history_df = store(
        build_snapshots(raw_df, corrections, observation), table_path, "scraped_date"
    )
    # Spark prunes an empty stage from the plan, along with its observed metrics.
    partition_dates = list_partition_dates(history_df, "scraped_date")
    return history_df, (
        observation.get["unstamped"] if partition_dates else count_unstamped(raw_df)
    )


def _report_write_result(
    table_path: str, df: DataFrame, rejected_counts: dict[str, int]
) -> WriteResult:
    level = logging.WARNING if any(rejected_counts.values()) else logging.INFO
    log.log(level, "Wrote %s; records set aside: %s", table_path, rejected_counts)
    return WriteResult(df, rejected_counts)
