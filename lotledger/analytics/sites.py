"""Cross-site reports that combine an office's own site (A) with the second site (B)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.analytics.reports import TOP_FINAL_PRICES
from lotledger.functions.files import SIDE_SUFFIX, feed_of, is_side_file
from lotledger.functions.plates import bare_plate
from lotledger.functions.times import SECONDS_PER_HOUR, period_number, seconds
from lotledger.operators.joins import lookup_join
from lotledger.operators.projection import with_expensive_columns
from lotledger.operators.ranking import top_k_rows
from lotledger.schemas import HISTORY_KEY
from lotledger.session import materialize

MAX_LAG_HOURS = 24
MISMATCH_HOURS = 12


def get_plate_aliases(history: DataFrame) -> DataFrame:
    """Return each bare plate's raw spellings, the most frequent one, and whether both sites list it."""
    spellings = history.groupBy("plate_number").agg(
        F.count("*").alias("rows"), F.count_if(is_side_file()).alias("side_rows")
    )
    return spellings.groupBy(bare_plate().alias("plate")).agg(
        F.sort_array(F.collect_list("plate_number")).alias("spellings"),
        F.min_by("plate_number", F.struct(-F.col("rows"), "plate_number")).alias(
            "main_spelling"
        ),
        F.sum("rows").alias("rows_count"),
        F.sum("side_rows").between(1, F.sum("rows") - 1).alias("on_both_sites"),
    )


def get_top_final_prices_across_sites(
    history: DataFrame, k: int = TOP_FINAL_PRICES
) -> DataFrame:
    """Return the top ``k`` bare plates by highest offer, with the time that offer was first observed."""
    offer = F.col("current_offer")
    sort_key = F.when(offer.isNotNull(), F.struct(-offer.cast("long"), "scraped_at"))
    plates = history.groupBy(bare_plate().alias("plate")).agg(
        F.max(offer).alias("final_price"),
        F.min_by("scraped_at", sort_key).alias("first_reached_at"),
    )
    return top_k_rows(plates, [F.desc_nulls_last("final_price"), "plate"], k)


def compare_offers_across_sites(
    history: DataFrame, max_lag_hours: int = MAX_LAG_HOURS
) -> DataFrame:
    """Match each site B offer to the plate's latest site A offer in the preceding ``max_lag_hours``.

    This as-of join runs on each plate's distinct capture times, partitioned by week, and is then
    joined back. That avoids a many-to-many join of A and B rows for plates that every office lists.
    """
    offers = with_expensive_columns(
        history.select(*HISTORY_KEY, "scraped_at", "current_offer"),
        {"plate": bare_plate()},
    ).filter(F.col("current_offer").isNotNull())
    offers_by_time = offers.groupBy("plate", "scraped_at").agg(
        F.max(F.when(~is_side_file(), F.col("current_offer"))).alias("offer_a"),
        F.bool_or(is_side_file()).alias("seen_on_b"),
    )
    scraped_at = F.col("scraped_at")
    max_lag = seconds(max_lag_hours * SECONDS_PER_HOUR)
    capture_week = period_number(scraped_at, 7)
    week_buckets = F.sequence(capture_week, period_number(scraped_at + max_lag, 7))
    observation_a = F.when(
        F.col("offer_a").isNotNull(),
        F.struct(scraped_at.alias("matched_at"), "offer_a"),
    )
    plate_week_window = Window.partitionBy("plate", "week").orderBy(scraped_at)
    matches = (
        offers_by_time.withColumn("week", F.explode(week_buckets))
        .withColumn(
            "match", F.last(observation_a, ignorenulls=True).over(plate_week_window)
        )
        .filter(F.col("seen_on_b") & (F.col("week") == capture_week))
        .select("plate", scraped_at, "match.*")
        .filter(F.col("matched_at") >= scraped_at - max_lag)
    )
    offers_b = offers.filter(is_side_file())
    return lookup_join(
        offers_b, matches, ["plate", "scraped_at"], salt_by=["source_file"]
    ).select(
        *HISTORY_KEY,
        F.col("current_offer").alias("offer_b"),
        "matched_at",
        "offer_a",
        (F.col("current_offer").cast("long") - F.col("offer_a")).alias("difference"),
    )


def find_offer_mismatches(
    history: DataFrame, is_new: Column | bool = True, within_hours: int = MISMATCH_HOURS
) -> DataFrame:
    """Find row pairs (``a``, ``b``) from an office's two sites that are close in time but differ in offer.

    Site A rows are first joined to site B's distinct offers for the same office, plate and day.
    Only mismatched offers are joined back to their rows, so rows with equal offers are never paired.
    Pairs in which neither row satisfies ``is_new`` are also skipped.
    """
    scraped_at = F.col("row.scraped_at")
    tolerance = seconds(within_hours * SECONDS_PER_HOUR)
    offers = history.filter(F.col("current_offer").isNotNull()).select(
        F.struct(*history.columns).alias("row"),
        feed_of().alias("feed"),
        bare_plate().alias("plate"),
        F.lit(is_new).alias("is_new"),
    )
    offers = materialize(offers)
    offers_a = offers.select(
        F.col("row").alias("a"),
        "feed",
        "plate",
        period_number(scraped_at, 1).alias("day"),
        F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("is_new")))).alias(
            "b_is_new"
        ),
    )
    day_buckets = F.sequence(
        period_number(scraped_at - tolerance, 1),
        period_number(scraped_at + tolerance, 1),
    )
    offers_b = offers.filter(F.col("feed").endswith(SIDE_SUFFIX)).select(
        F.col("row").alias("b"),
        F.left("feed", F.length("feed") - len(SIDE_SUFFIX)).alias("feed"),
        "plate",
        F.explode(day_buckets).alias("day"),
        F.col("is_new").alias("b_is_new"),
        F.col("row.current_offer").alias("offer"),
    )

    join_keys = ["feed", "plate", "day", "b_is_new"]
    distinct_offers_b = offers_b.groupBy(*join_keys, "offer").agg(
        (F.min("b.scraped_at") - tolerance).alias("since"),
        (F.max("b.scraped_at") + tolerance).alias("until"),
    )
    mismatches = lookup_join(
        offers_a, distinct_offers_b, join_keys, salt_by=["a.source_file"]
    ).filter(
        (F.col("a.current_offer") != F.col("offer"))
        & F.col("a.scraped_at").between(F.col("since"), F.col("until"))
    )
    pairs = lookup_join(
        offers_b, mismatches, [*join_keys, "offer"], salt_by=["b.source_file"]
    )
    is_within_tolerance = (
        F.abs(F.col("a.scraped_at") - F.col("b.scraped_at")) <= tolerance
    )
    return pairs.filter(is_within_tolerance).select("a", "b")
