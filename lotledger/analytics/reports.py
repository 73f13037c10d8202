"""Core reports: the two standard views and the dashboard metrics.

Plate numbers are not normalized, so each site's spelling of a plate counts as a distinct plate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.amounts import effective_price
from lotledger.operators.ranking import add_row_numbers, top_k_rows
from lotledger.schemas import AUCTION, FIXED_PRICE
from lotledger.sources.filesystem import list_partition_dates

TOP_FINAL_PRICES = 120
TOP_LATEST_PRICES = 15


def get_latest_capture_time(history: DataFrame) -> DataFrame:
    """Return one row with the latest capture time, which is null for an empty history."""
    return _prune_to_latest_partition(history).agg(
        F.max("scraped_at").alias("max_scraped_at")
    )


def latest_capture_date(history: DataFrame) -> Column:
    """Return the latest capture date as a scalar subquery."""
    return _prune_to_latest_partition(history).agg(F.max("scraped_date")).scalar()


def get_latest_capture_rows(history: DataFrame) -> DataFrame:
    """Return the rows of every file with the latest capture time across the whole history."""
    pruned = _prune_to_latest_partition(history)
    return pruned.filter(
        F.col("scraped_at") == pruned.agg(F.max("scraped_at")).scalar()
    )


def _prune_to_latest_partition(history: DataFrame) -> DataFrame:
    """Return the latest non-empty date partition, or the full history if there is none."""
    for partition_date in reversed(list_partition_dates(history, "scraped_date")):
        pruned = history.filter(F.col("scraped_date") >= partition_date)
        if not pruned.isEmpty():
            return pruned
    return history


def order_by_value(history: DataFrame) -> DataFrame:
    """Sort by offer and starting price descending, then lexicographically by plate and file."""
    return history.orderBy(
        F.desc_nulls_last("current_offer"),
        F.desc_nulls_last("starting_price"),
        "plate_number",
        "source_file",
    )


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Return the latest capture sorted by value descending, with each row's ``position``."""
    return add_row_numbers(order_by_value(get_latest_capture_rows(history)))


def get_latest_prices(history: DataFrame) -> DataFrame:
    """Return the price of every listing in the latest capture."""
    return get_latest_capture_rows(history).select(
        "plate_number", effective_price().alias("price")
    )


def top_latest_prices(history: DataFrame, k: int = TOP_LATEST_PRICES) -> DataFrame:
    """Return the ``k`` highest-priced listings in the latest capture."""
    return top_k_rows(
        get_latest_prices(history), [F.desc_nulls_last("price"), "plate_number"], k
    )


def get_final_prices(history: DataFrame) -> DataFrame:
    """Return each plate's highest observed offer (not necessarily a sale price), or null if none."""
    return history.groupBy("plate_number").agg(
        F.max("current_offer").alias("final_price")
    )


def top_final_prices(history: DataFrame, k: int = TOP_FINAL_PRICES) -> DataFrame:
    """Return the ``k`` plates with the highest offers."""
    return top_k_rows(
        get_final_prices(history), [F.desc_nulls_last("final_price"), "plate_number"], k
    )


def daily_summary(history: DataFrame) -> DataFrame:
    """Compute daily row, distinct plate and listing type counts, plus the mean and maximum offer.

    All captures of a day are included, so the mean is per observation rather than per plate.
    """
    daily_stats = history.groupBy("scraped_date").agg(
        F.count("*").alias("rows_count"),
        F.count_distinct("plate_number").alias("unique_plates"),
        F.count_if(F.col("listing_type") == AUCTION).alias("auction_rows"),
        F.count_if(F.col("listing_type") == FIXED_PRICE).alias("fixed_price_rows"),
        F.avg("current_offer").alias("avg_current_offer"),
        F.max("current_offer").alias("max_current_offer"),
    )
    return daily_stats.orderBy("scraped_date")


def daily_max_offer(history: DataFrame) -> DataFrame:
    """Return the highest listed price per day, including fixed prices."""
    daily_max = history.groupBy("scraped_date").agg(
        F.max(effective_price()).alias("max_offer")
    )
    return daily_max.orderBy("scraped_date")


def headline_metrics(history: DataFrame) -> DataFrame:
    """Return one row: counts of rows, distinct plates and capture times, and the latest capture time."""
    return history.agg(
        F.count("*").alias("rows_count"),
        F.count_distinct("plate_number").alias("unique_plates"),
        F.count_distinct("scraped_at").alias("snapshots_count"),
        F.max("scraped_at").alias("latest_snapshot"),
    )
