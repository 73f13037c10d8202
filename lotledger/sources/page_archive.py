"""Archive of raw page HTML, partitioned by capture date so selected dates can be reprocessed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from lotledger.functions.times import capture_date
from lotledger.schemas import DATE, SAVED_PAGES
from lotledger.sources.tables import Dates, StoredTable, collect_distinct_dates

ARCHIVE = StructType([*SAVED_PAGES.fields, StructField("capture_date", DATE)])


def archive_pages(pages: DataFrame, path: str) -> None:
    """Append pages that are not yet archived. Existing pages are never rewritten."""
    new_pages = pages.withColumn("capture_date", capture_date("captured_at"))
    archive = _archive_table(pages.sparkSession, path)
    if archive.exists():
        existing_pages = read_pages(
            pages.sparkSession, path, collect_distinct_dates(new_pages, "capture_date")
        )
        new_pages = new_pages.join(existing_pages, "page_id", "left_anti")
    archive.append(new_pages)


def read_pages(spark: SparkSession, path: str, dates: Dates | None = None) -> DataFrame:
    """Read archived pages. If ``dates`` is given, only those partitions are scanned."""
    return _archive_table(spark, path).read(dates)


def _archive_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, ARCHIVE, "capture_date")
