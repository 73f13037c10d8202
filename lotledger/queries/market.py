"""Market queries: feeds, listing periods, prices, auctions and trends."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.analytics import (
    auctions,
    feeds,
    lifecycle,
    price_guide,
    prices,
    sites,
    trends,
)
from lotledger.history.cleaning import build_snapshots
from lotledger.history.merging import replace_files
from lotledger.schemas import HISTORY_KEY
from lotledger.session import scratch_folder
from lotledger.sources.inputs import read_history, read_raw_listings
from lotledger.sources.tables import store


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a change log of listings added, removed or updated between captures."""
    changes = feeds.capture_changes(read_history(spark, data_dir))
    return store(changes, scratch_folder(spark, "capture-changes"))


def latest_snapshot_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current listings from each feed's latest capture."""
    return feeds.get_latest_snapshot_per_feed(read_history(spark, data_dir))


def market_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time snapshots of the listings known at the start of each week."""
    return feeds.build_weekly_market_snapshots(read_history(spark, data_dir))


def linked_feed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of feeds that share the same plate inventory."""
    return feeds.find_linked_feed_groups(read_history(spark, data_dir))


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each plate's history into separate listing periods."""
    return lifecycle.compute_listing_periods(read_history(spark, data_dir))


def daily_market_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plates that entered, re-entered and left the market each day."""
    return lifecycle.compute_daily_market_flow(read_history(spark, data_dir))


def listing_type_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates whose listing type changed between auction and fixed price."""
    return lifecycle.find_listing_type_changes(read_history(spark, data_dir))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for fixed-price plates by digit count."""
    return lifecycle.estimate_time_on_market(read_history(spark, data_dir))


def price_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the versioned price history with each version's validity interval."""
    versions = prices.build_price_history_intervals(read_history(spark, data_dir))
    return store(versions, scratch_folder(spark, "price-history-intervals"))


def daily_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one closing price per plate and day, forward-filled across short capture gaps."""
    return prices.build_daily_price_panel(read_history(spark, data_dir))


def fixed_price_markdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixed-price plates whose asking price was reduced."""
    return prices.find_fixed_price_markdowns(read_history(spark, data_dir))


def auction_end_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each observed auction's end time from either site's label format."""
    return auctions.get_auction_end_times(read_history(spark, data_dir))


def auction_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per auction with its opening and closing offers, bids and outcome."""
    results = auctions.summarize_auction_results(read_history(spark, data_dir))
    return store(results, scratch_folder(spark, "auction-results"))


def auction_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find auctions whose end time was extended while they were active."""
    return auctions.find_extended_auctions(read_history(spark, data_dir))


def bidding_by_days_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of the final auction price reached, by days remaining."""
    return auctions.compute_bid_progress_by_days_left(read_history(spark, data_dir))


def feed_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of ended auctions with a bid, and their proceeds, per feed and week."""
    return auctions.compute_feed_sell_through(read_history(spark, data_dir))


def plate_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plate's spelling variants across the two sites."""
    return sites.get_plate_aliases(read_history(spark, data_dir))


def top_final_prices_across_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 120 highest-priced plates in the history and staged records, merging aliases."""
    history = read_history(spark, data_dir).select(
        *HISTORY_KEY, "scraped_at", "current_offer"
    )
    staged_snapshots = build_snapshots(read_raw_listings(spark, data_dir))
    return sites.get_top_final_prices_across_sites(
        replace_files(history, staged_snapshots)
    )


def price_by_digit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distribution of final prices by digit count."""
    return price_guide.summarize_prices_by_digit_count(read_history(spark, data_dir))


def plate_pattern_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price premium of patterned plate numbers over plain ones."""
    return price_guide.compute_plate_pattern_premium(read_history(spark, data_dir))


def comparable_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five past auctions with the closest numbers to each currently listed plate."""
    return price_guide.find_comparable_plates(read_history(spark, data_dir))


def daily_top_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 highest-priced plates per day, with their previous day's ranks."""
    return trends.get_daily_top_plates(read_history(spark, data_dir))


def rolling_offer_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling seven-day volume and offer level, with the week-over-week change."""
    return trends.compute_rolling_offer_trend(read_history(spark, data_dir))


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and price by month, site and listing type, with all subtotals."""
    return trends.build_market_rollup(read_history(spark, data_dir))
