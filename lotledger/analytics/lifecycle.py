"""Listing lifecycle reports: when plates enter and leave the market, and how long they stay.

Rows are first aggregated to one per bare plate and day. Partial aggregation runs before the
shuffle, and each plate's window is bounded by the number of days, however many offices list it.
"""

from pyspark.sql import DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from lotledger.analytics.reports import latest_capture_date
from lotledger.functions.amounts import effective_price
from lotledger.functions.plates import bare_plate, digit_count
from lotledger.functions.times import SECONDS_PER_HOUR, capture_date, seconds
from lotledger.schemas import AUCTION, FIXED_PRICE

# To tolerate missed captures, a plate still counts as listed across gaps of up to this many days.
MAX_GAP_DAYS = 3
SESSION_GAP_HOURS = 96


def group_by_plate_and_day(history: DataFrame) -> GroupedData:
    """Group the history by bare ``plate`` and ``scraped_date``."""
    return history.groupBy(bare_plate().alias("plate"), "scraped_date")


def plate_day_window() -> WindowSpec:
    """Return a per-plate window ordered by date, for aggregates of ``group_by_plate_and_day``."""
    return Window.partitionBy("plate").orderBy("scraped_date")


def compute_listing_periods(
    history: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Compute each plate's continuous listing periods. A period is open if it could still continue."""
    gap_days = F.datediff(
        "scraped_date", F.lag("scraped_date").over(plate_day_window())
    )
    periods = (
        group_by_plate_and_day(history)
        .agg(
            F.count("*").alias("observations"),
            F.max(effective_price()).alias("max_price"),
        )
        .withColumn("returns", gap_days > max_gap_days)
        .withColumn(
            "spell_no", (F.count_if("returns").over(plate_day_window()) + 1).cast("int")
        )
        .groupBy("plate", "spell_no")
        .agg(
            F.min("scraped_date").alias("first_date"),
            F.max("scraped_date").alias("last_date"),
            F.count("*").cast("int").alias("days_seen"),
            F.sum("observations").alias("observations"),
            F.max("max_price").alias("max_price"),
        )
    )
    return periods.withColumn(
        "is_open", F.datediff(latest_capture_date(history), "last_date") <= max_gap_days
    )


def build_daily_sessions(history: DataFrame) -> DataFrame:
    """Aggregate rows into one session per plate and day, as input for ``merge_sessions``."""
    return (
        history.groupBy(
            bare_plate().alias("plate"), capture_date("scraped_at").alias("day")
        )
        .agg(
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
            F.count("*").alias("observations"),
            F.max("current_offer").alias("max_offer"),
        )
        .drop("day")
    )


def merge_sessions(
    sessions: DataFrame, gap_hours: int = SESSION_GAP_HOURS
) -> DataFrame:
    """Merge a plate's sessions that overlap or are at most ``gap_hours`` (24 or more) apart."""
    if gap_hours < 24:
        raise ValueError(
            "Sightings are grouped by day, so gap_hours must be at least 24."
        )
    plate_window = Window.partitionBy("plate").orderBy("first_seen", "last_seen")
    max_previous_end = F.max("last_seen").over(
        plate_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "returns",
            F.col("first_seen")
            > max_previous_end + seconds(gap_hours * SECONDS_PER_HOUR),
        )
        .withColumn("session", F.count_if("returns").over(plate_window))
        .groupBy("plate", "session")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("observations").alias("observations"),
            F.max("max_offer").alias("max_offer"),
        )
        .drop("session")
    )


def compute_daily_market_flow(history: DataFrame) -> DataFrame:
    """Count active, new, relisted and delisted plates per capture date."""
    # Grouping by last-seen date leaves at most one row per pair of dates.
    counts_by_last_seen = (
        history.select(bare_plate().alias("plate"), "scraped_date")
        .distinct()
        .withColumn("last_seen", F.lag("scraped_date").over(plate_day_window()))
        .groupBy("scraped_date", "last_seen")
        .count()
    )
    daily_counts = counts_by_last_seen.groupBy("scraped_date").agg(
        F.sum("count").alias("on_offer"),
        F.sum(F.when(F.col("last_seen").isNull(), F.col("count")).otherwise(0)).alias(
            "new_plates"
        ),
        F.max(F.struct("last_seen", "count")).alias("recent"),
    )
    date_window = Window.orderBy("scraped_date")
    seen_on_previous_date = F.col("recent.last_seen") == F.lag("scraped_date").over(
        date_window
    )
    retained_count = F.when(seen_on_previous_date, F.col("recent.count")).otherwise(0)
    return daily_counts.select(
        "scraped_date",
        "on_offer",
        "new_plates",
        (F.col("on_offer") - F.col("new_plates") - retained_count).alias(
            "returned_plates"
        ),
        (F.lag("on_offer", 1, 0).over(date_window) - retained_count).alias(
            "gone_plates"
        ),
    )


def find_listing_type_changes(history: DataFrame) -> DataFrame:
    """Find dates when a plate switched between auction and fixed price, with old and new prices."""
    plate_days = group_by_plate_and_day(history).agg(
        F.bool_or(F.col("listing_type") == AUCTION).alias("at_auction"),
        F.max(effective_price()).alias("price"),
    )
    previous = F.lag(F.struct("at_auction", "scraped_date", "price")).over(
        plate_day_window()
    )
    return (
        plate_days.withColumn("before", previous)
        .filter(F.col("at_auction") != F.col("before.at_auction"))
        .select(
            "plate",
            F.col("scraped_date").alias("switch_date"),
            F.when(F.col("at_auction"), AUCTION)
            .otherwise(FIXED_PRICE)
            .alias("new_type"),
            F.col("price").alias("new_price"),
            F.col("before.scraped_date").alias("previous_date"),
            F.col("before.price").alias("old_price"),
        )
    )


def estimate_time_on_market(
    history: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Estimate Kaplan-Meier curves of time on market for fixed-price plates, by digit count.

    Plates that are still listed are right-censored: at risk while observed, but not counted as exits.
    """
    durations = (
        history.filter(F.col("listing_type") == FIXED_PRICE)
        .groupBy(bare_plate().alias("plate"))
        .agg(
            F.min("scraped_date").alias("first_date"),
            F.max("scraped_date").alias("last_date"),
        )
        .select(
            digit_count().alias("digits"),
            (F.datediff("last_date", "first_date") + 1).alias("days"),
            (
                F.datediff(latest_capture_date(history), "last_date") > max_gap_days
            ).alias("has_left"),
        )
    )
    digits_window = Window.partitionBy("digits")
    conditional_survival = 1 - F.col("exits") / F.col("at_risk")
    return (
        durations.groupBy("digits", "days")
        .agg(F.count("*").alias("cases"), F.count_if("has_left").alias("exits"))
        .withColumn(
            "at_risk", F.sum("cases").over(digits_window.orderBy(F.desc("days")))
        )
        .withColumn(
            "survival",
            F.product(conditional_survival).over(digits_window.orderBy("days")),
        )
        .select("digits", "days", "at_risk", "exits", "survival")
    )
