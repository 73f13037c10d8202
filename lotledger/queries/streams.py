"""Queries that run a streaming job over the available input and return its output."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.session import scratch_folder
from lotledger.sources.inputs import input_path, stream_input
from lotledger.sources.landing import stream_files
from lotledger.streaming import ingest, plates, summaries, views
from lotledger.streaming.runner import Target


def refresh_snapshots_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the history table as capture files arrive."""
    file_stream = stream_files(spark, input_path(data_dir, "capture_files"))
    return ingest.follow_files(file_stream, _new_target(spark)).result()


def stream_pages_to_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming pages directly into the history table."""
    page_stream = stream_input(spark, data_dir, "saved_pages")
    skipped_path = scratch_folder(spark, "skipped-pages")
    return ingest.follow_pages(page_stream, _new_target(spark), skipped_path).result()


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily summary, updating past days for late-arriving captures."""
    history_stream = stream_input(spark, data_dir, "listing_history")
    return summaries.start_daily_summary_stream(
        history_stream, _new_target(spark)
    ).result()


def stream_outage_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the share of outage pages per site and hour."""
    page_stream = stream_input(spark, data_dir, "saved_pages")
    return summaries.start_outages_stream(page_stream, _new_target(spark)).result()


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest snapshot, handling out-of-order captures."""
    history_stream = stream_input(spark, data_dir, "listing_history")
    return views.start_latest_snapshot_stream(
        history_stream, _new_target(spark)
    ).result()


def stream_top_final_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the list of the 120 highest-priced plates."""
    history_stream = stream_input(spark, data_dir, "listing_history")
    return views.start_top_final_prices_stream(
        history_stream, _new_target(spark)
    ).result()


def stream_plate_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one current-state record per plate."""
    history_stream = stream_input(spark, data_dir, "listing_history")
    return plates.start_plate_state_stream(history_stream, _new_target(spark)).result()


def stream_listing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each plate's listings, merging sessions when a late capture fills a gap."""
    history_stream = stream_input(spark, data_dir, "listing_history")
    return plates.start_sessions_stream(history_stream, _new_target(spark)).result()


def stream_cross_site_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect offer mismatches between an office's two sites."""
    history_stream = stream_input(spark, data_dir, "listing_history")
    return plates.start_offer_mismatches_stream(
        history_stream, _new_target(spark)
    ).result()


def _new_target(spark: SparkSession) -> Target:
    stream_dir = scratch_folder(spark, "stream")
    return Target(f"{stream_dir}/table", f"{stream_dir}/checkpoint")
