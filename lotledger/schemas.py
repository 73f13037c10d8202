"""Explicit schemas for the inputs and the history table. Jobs never use schema inference."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()

AUCTION = "auction"
FIXED_PRICE = "fixed_price"

# The fields of a capture file, in the order of layout A's header.
RAW_FIELDS = (
    "plate_number",
    "starting_price",
    "min_increment",
    "current_offer",
    "time_to_go",
    "offers_number",
)
AMOUNT_FIELDS = ("starting_price", "min_increment", "current_offer", "offers_number")


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


HISTORY = schema_of(
    plate_number=TEXT,
    starting_price=INT,
    min_increment=INT,
    current_offer=INT,
    offers_number=INT,
    time_to_go_label=TEXT,
    time_to_go_seconds=INT,
    listing_type=TEXT,
    source_file=TEXT,
    scraped_at=LOCAL_TIME,
    scraped_date=DATE,
)
HISTORY_COLUMNS = tuple(HISTORY.names)
HISTORY_KEY = ("source_file", "plate_number")
# Uniquely identifies a capture; sorting by this key gives chronological order.
CAPTURE_KEY = ("scraped_at", "source_file")

DAILY_SUMMARY = schema_of(
    scraped_date=DATE,
    rows_count=LONG,
    unique_plates=LONG,
    auction_rows=LONG,
    fixed_price_rows=LONG,
    avg_current_offer=DOUBLE,
    max_current_offer=INT,
)

RAW_LISTINGS = schema_of(
    **dict.fromkeys(RAW_FIELDS, TEXT), source_path=TEXT, row_pos=LONG
)
CAPTURE_FILES = schema_of(file_name=TEXT, csv_text=TEXT, arrived_at=LOCAL_TIME)
MERGED_EXPORTS = schema_of(export_id=LONG, downloaded_at=LOCAL_TIME, csv_text=TEXT)
SAVED_PAGES = schema_of(
    page_id=LONG, url=TEXT, html=TEXT, captured_at=LOCAL_TIME, layout=TEXT, feed=TEXT
)
CELL_READINGS = schema_of(
    reading_id=LONG,
    feed=TEXT,
    row_index=INT,
    visible_text=TEXT,
    inner_text=TEXT,
    text_content=TEXT,
)
