"""Queries on saved pages: extraction, capture files, archiving and page health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.pages import extraction, health
from lotledger.pages.layouts import LAYOUT_A, LAYOUT_B, Layout
from lotledger.plans.capture import capture_pages
from lotledger.session import scratch_folder, ensure_min_partitions
from lotledger.sources import page_archive
from lotledger.sources.inputs import read_input
from lotledger.sources.landing import parse_captures, read_files


def capture_layout_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write layout A pages as six-column capture files, and read their records back."""
    return _capture_layout(spark, data_dir, LAYOUT_A)


def capture_layout_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write layout B pages as five-column capture files, and read their records back."""
    return _capture_layout(spark, data_dir, LAYOUT_B)


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all listings from all pages, including auctions beyond the capture limit."""
    return extraction.materialize_scan(
        extraction.extract_listings(
            ensure_min_partitions(_read_saved_pages(spark, data_dir))
        )
    )


def extract_auctions_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract auctions from layout A pages, with all six fields."""
    return _extract_section(spark, data_dir, LAYOUT_A, "auction")


def extract_fixed_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plate and price from fixed-price cards on layout A pages."""
    return _extract_section(spark, data_dir, LAYOUT_A, "fixed")


def extract_auctions_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first five auctions from each layout B page, with end date, offer and bids."""
    return _extract_section(spark, data_dir, LAYOUT_B, "auction")


def extract_fixed_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plate and price from fixed-price rows on layout B pages."""
    return _extract_section(spark, data_dir, LAYOUT_B, "fixed")


def page_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's title, size and marker, used to detect outage pages."""
    return health.page_profile(_read_saved_pages(spark, data_dir))


def page_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings captured from each page, including pages with none."""
    return extraction.materialize_scan(
        health.page_listing_counts(
            ensure_min_partitions(_read_saved_pages(spark, data_dir))
        )
    )


def page_extraction_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page sections where listings are dropped due to a malformed row or the capture limit."""
    return extraction.materialize_scan(
        health.page_extraction_losses(
            ensure_min_partitions(_read_saved_pages(spark, data_dir))
        )
    )


def page_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each feed's consecutive outage pages into episodes, with their recovery times."""
    return health.page_outage_episodes(_read_saved_pages(spark, data_dir))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages by capture date, and list them with a checksum of each page's HTML."""
    archive_path = scratch_folder(spark, "page-archive")
    page_archive.archive_pages(_read_saved_pages(spark, data_dir), archive_path)
    return page_archive.read_pages(spark, archive_path).select(
        "page_id",
        "url",
        "feed",
        "layout",
        "captured_at",
        "capture_date",
        F.sha2("html", 256).alias("html_sha256"),
    )


def first_cell_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first usable value among the three browser readings of each price cell."""
    return extraction.first_cell_reading(read_input(spark, data_dir, "cell_readings"))


def _read_saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "saved_pages")


def _extract_section(
    spark: SparkSession, data_dir: str, layout: Layout, section: str
) -> DataFrame:
    listings = extraction.extract_section(
        ensure_min_partitions(_read_saved_pages(spark, data_dir)), layout, section
    )
    return extraction.materialize_scan(listings)


def _capture_layout(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    landing_dir = scratch_folder(spark, "landing")
    capture_pages(
        ensure_min_partitions(_read_saved_pages(spark, data_dir)), landing_dir, [layout]
    )
    records = parse_captures(read_files(spark, landing_dir))
    return records.select(
        F.col("source_path").alias("source_file"), "row_pos", *layout.header
    )
