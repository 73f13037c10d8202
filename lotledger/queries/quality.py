"""Data quality queries for capture files, staged records and the history table."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.analytics import auctions, feeds, prices, sites
from lotledger.history import file_checks, merging, record_checks
from lotledger.history.cleaning import build_snapshots
from lotledger.plans.build import quarantine
from lotledger.session import scratch_folder
from lotledger.sources.inputs import (
    input_path,
    read_history,
    read_input,
    read_raw_listings,
)
from lotledger.sources.landing import read_files


def capture_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's first validation failure, or ``ok``, with its record counts."""
    return file_checks.audit_capture_files(
        read_files(spark, input_path(data_dir, "capture_files"))
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header variants in the landed files and how they differ from the expected fields."""
    return file_checks.detect_header_drift(
        read_files(spark, input_path(data_dir, "capture_files"))
    )


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file arrival latency per day and when each day's data became complete."""
    return file_checks.build_late_file_report(
        read_input(spark, data_dir, "capture_files")
    )


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the staged records that a build rejects, and list them with their reasons."""
    quarantined = quarantine(
        read_raw_listings(spark, data_dir), scratch_folder(spark, "quarantine")
    )
    return quarantined.rows.select(
        "source_path", "row_pos", "plate_number", "current_offer", "reason"
    )


def raw_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, unparseable and distorted staged values per layout and field."""
    return record_checks.profile_raw_values(read_raw_listings(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate plates with conflicting amounts within a staged file."""
    return record_checks.find_conflicting_duplicates(read_raw_listings(spark, data_dir))


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the staged records from redelivered files against the history."""
    staged_snapshots = build_snapshots(read_raw_listings(spark, data_dir))
    return merging.redelivery_diff(read_history(spark, data_dir), staged_snapshots)


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing capture dates per feed, and feeds that have stopped delivering data."""
    return feeds.find_capture_gaps(read_history(spark, data_dir))


def unchanged_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find captures identical to the feed's previous one, which can indicate a stale site."""
    return feeds.find_unchanged_captures(read_history(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that differ from their plate's median by more than a factor of ten."""
    return prices.find_price_outliers(read_history(spark, data_dir))


def offer_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers that decreased during an auction."""
    return auctions.find_offer_decreases(read_history(spark, data_dir))


def short_raises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new bids that raised an offer by less than the auction's minimum increment."""
    return auctions.find_min_increment_violations(read_history(spark, data_dir))


def cross_site_offer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offer on the second site with the plate's last known offer on the first."""
    return sites.compare_offers_across_sites(read_history(spark, data_dir))
