"""Factories for test rows and DataFrames."""

from datetime import datetime

from lotledger.schemas import (
    CAPTURE_FILES,
    HISTORY,
    RAW_FIELDS,
    RAW_LISTINGS,
    SAVED_PAGES,
)


def make_df(spark, rows, schema):
    """Create a DataFrame with two partitions so tests cannot rely on single-partition behavior."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def make_listing(plate, at, offer=None, feed="a", **overrides):
    """Build a history row for the ISO timestamp ``at``, deriving its file name and listing type."""
    scraped_at = datetime.fromisoformat(at)
    values = {
        "plate_number": plate,
        "current_offer": offer,
        "listing_type": "fixed_price" if offer is None else "auction",
        "source_file": f"{feed}_{scraped_at:%Y%m%d_%H%M%S}.csv",
        "scraped_at": scraped_at,
        "scraped_date": scraped_at.date(),
        **overrides,
    }
    return tuple(values.get(name) for name in HISTORY.names)


def history(spark, *listings):
    return make_df(spark, listings, HISTORY)


def make_raw_record(path, position, plate, **fields):
    """Build a staged record. Omitted fields default to null."""
    return *map({"plate_number": plate, **fields}.get, RAW_FIELDS), path, position


def make_raw_df(spark, *records):
    return make_df(spark, records, RAW_LISTINGS)


def files(spark, contents_by_name):
    """Create a DataFrame of landing files from a mapping of file names to contents."""
    return make_df(
        spark,
        [(name, text, None) for name, text in contents_by_name.items()],
        CAPTURE_FILES,
    )


def make_saved_page(page_id, html, layout="A", feed="a", at="2024-03-01 08:00"):
    return page_id, None, html, datetime.fromisoformat(at), layout, feed


def pages(spark, *saved_pages):
    return make_df(spark, saved_pages, SAVED_PAGES)
