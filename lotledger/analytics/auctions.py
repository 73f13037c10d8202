"""Auction reports. An auction is keyed by bare plate and the end date parsed from its label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.analytics.reports import latest_capture_date
from lotledger.functions.files import feed_of
from lotledger.functions.plates import bare_plate
from lotledger.functions.times import (
    capture_date,
    end_date,
    countdown_end_time,
    seconds_between,
    week_start,
)
from lotledger.operators.projection import with_expensive_columns
from lotledger.operators.quantiles import exact_quantiles
from lotledger.operators.sequences import with_previous
from lotledger.schemas import AUCTION, CAPTURE_KEY, HISTORY_KEY

AUCTION_KEY_COLUMNS = ("plate", "end_date")
# End time shifts below this threshold are caused by page load latency.
PAGE_LOAD_SECONDS = 60


def get_offers_with_end_date(history: DataFrame) -> DataFrame:
    """Return rows that have an offer and an end date, adding the bare ``plate`` and ``end_date``."""
    offers = history.filter(F.col("current_offer").isNotNull())
    with_end_date = with_expensive_columns(offers, {"end_date": end_date()})
    return with_end_date.filter(F.col("end_date").isNotNull()).withColumn(
        "plate", bare_plate()
    )


def get_finished_auction_offers(history: DataFrame) -> DataFrame:
    """Return positive offers, with ``days_left``, for auctions ending before the latest capture date."""
    return (
        get_offers_with_end_date(history)
        .filter(
            (F.col("current_offer") > 0)
            & (F.col("end_date") < latest_capture_date(history))
        )
        .withColumn("days_left", F.datediff("end_date", "scraped_date"))
    )


def get_auction_end_times(history: DataFrame) -> DataFrame:
    """Parse each auction row's end time from its label, since the stored seconds are unreliable."""
    return history.filter(F.col("listing_type") == AUCTION).select(
        *HISTORY_KEY,
        countdown_end_time().alias("ends_at"),
        end_date().alias("end_date"),
    )


def summarize_auction_results(history: DataFrame) -> DataFrame:
    """Return one row per auction across both sites, with first and last offer, bid count and status."""
    observation = F.struct("scraped_at", "current_offer")
    first = F.min(observation)
    last = F.max(observation)
    auctions = (
        get_offers_with_end_date(history)
        .groupBy(*AUCTION_KEY_COLUMNS)
        .agg(
            first["scraped_at"].alias("first_seen"),
            last["scraped_at"].alias("last_seen"),
            F.count("*").alias("observations"),
            first["current_offer"].alias("opening_offer"),
            last["current_offer"].alias("closing_offer"),
            F.max("offers_number").alias("bids"),
        )
    )
    status = (
        F.when(F.col("end_date") >= latest_capture_date(history), "open")
        .when(F.col("bids").isNull(), "unknown")
        .when(F.col("bids") > 0, "bid")
        .otherwise("no_bids")
    )
    return auctions.withColumn("status", status)


def find_extended_auctions(
    history: DataFrame, tolerance_seconds: int = PAGE_LOAD_SECONDS
) -> DataFrame:
    """Find auctions whose countdown end time moved later between the first and last observation."""
    observation = F.struct("scraped_at", "ends_at")
    return (
        with_expensive_columns(history, {"ends_at": countdown_end_time()})
        .filter(F.col("ends_at").isNotNull())
        .groupBy(bare_plate().alias("plate"), capture_date("ends_at").alias("end_date"))
        .agg(
            F.min(observation)["ends_at"].alias("first_end"),
            F.max(observation)["ends_at"].alias("last_end"),
        )
        .withColumn(
            "extra_seconds", seconds_between(F.col("first_end"), F.col("last_end"))
        )
        .filter(F.col("extra_seconds") > tolerance_seconds)
    )


def compute_bid_progress_by_days_left(history: DataFrame) -> DataFrame:
    """Compute the mean and median share of an auction's highest offer reached, by days left."""
    max_offer = F.max("offer").over(Window.partitionBy(*AUCTION_KEY_COLUMNS))
    shares = (
        get_finished_auction_offers(history)
        .filter(F.col("days_left") >= 0)
        .groupBy(*AUCTION_KEY_COLUMNS, "days_left")
        .agg(F.max("current_offer").alias("offer"))
        .select("days_left", (F.col("offer") / max_offer).alias("share"))
    )
    return exact_quantiles(
        shares, ["days_left"], "share", {"median": 0.5}, bin_width=1e-4
    ).select(
        "days_left",
        F.col("count").alias("auctions"),
        F.col("mean").alias("mean_share"),
        F.col("median").alias("median_share"),
    )


def find_offer_decreases(history: DataFrame) -> DataFrame:
    """Find offers below the feed's previous one, which indicates a stale page or a parsing error."""
    lagged = _with_previous_observation(history, ["source_file", "current_offer"])
    return lagged.filter(
        F.col("current_offer") < F.col("previous.current_offer")
    ).select(
        *HISTORY_KEY,
        "end_date",
        "current_offer",
        F.col("previous.source_file").alias("previous_file"),
        F.col("previous.current_offer").alias("previous_offer"),
    )


def find_min_increment_violations(history: DataFrame) -> DataFrame:
    """Find observations where new bids raised the offer by less than the minimum increment per bid.

    An auction's first bid may equal the opening offer; every later one must add the increment.
    """
    with_increment = history.filter(F.col("min_increment") > 0)
    lagged = _with_previous_observation(
        with_increment, ["current_offer", "offers_number"]
    )
    previous_bids = F.col("previous.offers_number").cast("long")
    increment_count = F.col("offers_number") - F.when(previous_bids < 1, 1).otherwise(
        previous_bids
    )
    return lagged.select(
        *HISTORY_KEY,
        "end_date",
        (F.col("current_offer").cast("long") - F.col("previous.current_offer")).alias(
            "rise"
        ),
        (increment_count * F.col("min_increment")).alias("required_rise"),
    ).filter((F.col("required_rise") > 0) & (F.col("rise") < F.col("required_rise")))


def compute_feed_sell_through(history: DataFrame) -> DataFrame:
    """Compute finished auction counts, sell-through rate and proceeds per feed and week."""
    closing_offer = F.max(F.struct("scraped_at", "current_offer"))["current_offer"]
    auctions = (
        get_finished_auction_offers(history)
        .groupBy(feed_of().alias("feed"), *AUCTION_KEY_COLUMNS)
        .agg(F.when(F.max("offers_number") > 0, closing_offer).alias("winning_offer"))
    )
    return auctions.groupBy("feed", week_start("end_date").alias("week_start")).agg(
        F.count("*").alias("auctions"),
        F.count("winning_offer").alias("with_bids"),
        (F.count("winning_offer") / F.count("*")).alias("sell_through"),
        F.coalesce(F.sum("winning_offer"), F.lit(0)).alias("proceeds"),
    )


def _with_previous_observation(
    history: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Return offers with an end date, adding the feed's prior row for that auction as ``previous``."""
    return with_previous(
        get_offers_with_end_date(history).withColumn("feed", feed_of()),
        keys=["feed", "plate_number", "end_date"],
        order=CAPTURE_KEY,
        block=week_start("scraped_at"),
        values=value_columns,
    )
