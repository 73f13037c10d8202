"""Streaming jobs that maintain per-period aggregates with exact distinct counts.

Each micro-batch logs its partial aggregates, and only the affected days are then recomputed from
the log. The cost of a batch scales with those days, not with the length of the history.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.times import capture_date, hour_start
from lotledger.pages.health import is_outage
from lotledger.schemas import (
    AUCTION,
    DOUBLE,
    FIXED_PRICE,
    LOCAL_TIME,
    LONG,
    TEXT,
    schema_of,
)
from lotledger.sources.tables import BatchLog, CalendarTable, summary_table
from lotledger.streaming.runner import RunningJob, Target, start

HOURLY_OUTAGES = schema_of(
    layout=TEXT,
    hour_start=LOCAL_TIME,
    page_count=LONG,
    outage_pages=LONG,
    outage_share=DOUBLE,
    feeds_down=LONG,
)

Transform = Callable[[DataFrame], DataFrame]


def start_daily_summary_stream(history_df: DataFrame, target: Target) -> RunningJob:
    """Maintain the daily summary, recomputing past days when their captures arrive late."""
    listings_df = history_df.select(
        "scraped_date", "plate_number", "listing_type", "current_offer"
    )
    table = summary_table(history_df.sparkSession, target.table)
    return _start_incremental_aggregation(
        listings_df, target, _aggregate_plate_totals, _aggregate_daily_summary, table
    )


def start_outages_stream(pages_df: DataFrame, target: Target) -> RunningJob:
    """Maintain the share of outage pages and the number of feeds down, per site and hour."""
    page_status_df = pages_df.select(
        "layout",
        hour_start("captured_at").alias("hour_start"),
        F.when(is_outage(), F.col("feed")).alias("feed_down"),
    )
    day = capture_date("hour_start")
    table = CalendarTable(pages_df.sparkSession, target.table, HOURLY_OUTAGES, day)
    return _start_incremental_aggregation(
        page_status_df, target, _count_pages, _aggregate_hourly_outages, table
    )


def _start_incremental_aggregation(
    stream_df: DataFrame,
    target: Target,
    partial_agg: Transform,
    final_agg: Transform,
    table: CalendarTable,
) -> RunningJob:
    """Start a two-phase aggregation that updates ``table`` incrementally.

    ``partial_agg`` reduces a batch to totals with a ``scraped_date``; ``final_agg`` combines them.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = partial_agg(batch_df)
        totals_log = BatchLog(
            table.spark, target.state("totals"), totals_df.schema, day="scraped_date"
        )
        totals_log.write(batch_id, totals_df)
        affected_days = totals_log.days_of(batch_id)
        table.replace_days(
            affected_days, final_agg(totals_log.read_days(affected_days))
        )

    return start(stream_df, target, process_batch, table.read)


def _aggregate_plate_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("scraped_date", "plate_number").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("listing_type") == AUCTION).alias("auctions"),
        F.count_if(F.col("listing_type") == FIXED_PRICE).alias("fixed_prices"),
        F.count("current_offer").alias("offers"),
        F.sum(F.col("current_offer").cast("double")).alias("offer_sum"),
        F.max("current_offer").alias("max_offer"),
    )


def _aggregate_daily_summary(totals: DataFrame) -> DataFrame:
    return totals.groupBy("scraped_date").agg(
        F.sum("rows").alias("rows_count"),
        F.count_distinct("plate_number").alias("unique_plates"),
        F.sum("auctions").alias("auction_rows"),
        F.sum("fixed_prices").alias("fixed_price_rows"),
        F.try_divide(F.sum("offer_sum"), F.sum("offers")).alias("avg_current_offer"),
        F.max("max_offer").alias("max_current_offer"),
    )


def _count_pages(states: DataFrame) -> DataFrame:
    return states.groupBy(
        capture_date("hour_start").alias("scraped_date"), *states.columns
    ).count()


def _aggregate_hourly_outages(counts: DataFrame) -> DataFrame:
    page_count = F.sum("count")
    outage_count = F.sum(
        F.when(F.col("feed_down").isNotNull(), F.col("count")).otherwise(0)
    )
    return counts.groupBy("layout", "hour_start").agg(
        page_count.alias("page_count"),
        outage_count.alias("outage_pages"),
        (outage_count / page_count).alias("outage_share"),
        F.count_distinct("feed_down").alias("feeds_down"),
    )
