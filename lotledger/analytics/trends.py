"""Market-wide trends over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.analytics.lifecycle import group_by_plate_and_day
from lotledger.analytics.reports import TOP_LATEST_PRICES
from lotledger.functions.amounts import effective_price
from lotledger.functions.files import layout_of
from lotledger.functions.plates import bare_plate
from lotledger.functions.times import period_number
from lotledger.operators.ranking import top_k_per_group
from lotledger.session import materialize

TOTAL_LABEL = "ALL"


def get_daily_top_plates(history: DataFrame, k: int = TOP_LATEST_PRICES) -> DataFrame:
    """Return each day's top ``k`` plates by price, with their overall rank on the previous day.

    The previous rank is computed by counting higher-ranked plates, which avoids ranking a full
    day. The broadcast DataFrames hold at most ``k`` rows per calendar day.
    """
    priced = history.filter(effective_price().isNotNull())
    prices = materialize(
        group_by_plate_and_day(priced).agg(F.max(effective_price()).alias("price"))
    )
    top_plates = materialize(
        top_k_per_group(prices, ["scraped_date"], [F.desc("price"), "plate"], k)
    )

    sort_key = F.struct((-F.col("price").cast("long")).alias("price"), "plate")
    previous_day = prices.select(
        F.date_add("scraped_date", 1).alias("scraped_date"),
        "plate",
        sort_key.alias("standing"),
    )
    top_plate_sort_keys = previous_day.join(
        F.broadcast(top_plates), ["scraped_date", "plate"], "left_semi"
    )
    previous_ranks = (
        previous_day.select("scraped_date", F.col("standing").alias("rival"))
        .join(F.broadcast(top_plate_sort_keys), "scraped_date")
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy("scraped_date", "plate")
        .agg(F.count("*").alias("previous_position"))
    )
    return top_plates.join(
        F.broadcast(previous_ranks), ["scraped_date", "plate"], "left"
    ).select("scraped_date", "position", "plate", "price", "previous_position")


def compute_rolling_offer_trend(history: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute daily rolling offer metrics and the ratio of the average to the previous window's."""
    daily_stats = history.groupBy(F.col("scraped_date").alias("trend_date")).agg(
        F.count("current_offer").alias("offers"),
        F.sum(F.col("current_offer").cast("double")).alias("offer_sum"),
        F.max("current_offer").alias("max_offer"),
    )
    date_spine = history.agg(
        F.sequence(F.min("scraped_date"), F.max("scraped_date")).alias("dates")
    ).select(F.explode("dates").alias("trend_date"))

    date_window = Window.orderBy("trend_date")
    rolling_window = date_window.rowsBetween(1 - window_days, 0)
    offer_count = F.sum("offers").over(rolling_window)
    trend = (
        date_spine.join(daily_stats, "trend_date", "left")
        .join(_compute_plate_count_deltas(history, window_days), "trend_date", "left")
        .select(
            "trend_date",
            F.sum("change").over(date_window).alias("unique_plates"),
            F.coalesce(offer_count, F.lit(0)).alias("offers"),
            F.try_divide(F.sum("offer_sum").over(rolling_window), offer_count).alias(
                "avg_offer"
            ),
            F.max("max_offer").over(rolling_window).alias("max_offer"),
        )
    )
    previous_avg_offer = F.lag("avg_offer", window_days).over(date_window)
    return trend.withColumn("week_ratio", F.try_divide("avg_offer", previous_avg_offer))


def build_market_rollup(history: DataFrame) -> DataFrame:
    """Aggregate volume and price by month, site and listing type, labeling subtotals ``ALL``."""
    dimensions = ("month", "layout", "listing_type")
    price = effective_price()
    # Pre-aggregate per plate, because the cube expands each input row into eight.
    per_plate = history.groupBy(
        F.trunc("scraped_date", "month").alias("month"),
        layout_of().alias("layout"),
        "listing_type",
        "plate_number",
    ).agg(
        F.count("*").alias("rows"),
        F.count(price).alias("prices"),
        F.sum(price.cast("double")).alias("price_sum"),
        F.max(price).alias("max_price"),
    )
    month = F.substring(F.col("month").cast("string"), 1, 7)
    totals = (
        per_plate.withColumns({"month": month, "plate": bare_plate()})
        .cube(*dimensions)
        .agg(
            F.sum("rows").alias("rows_count"),
            F.count_distinct("plate").alias("unique_plates"),
            F.try_divide(F.sum("price_sum"), F.sum("prices")).alias("avg_price"),
            F.max("max_price").alias("max_price"),
        )
    )
    return totals.fillna(TOTAL_LABEL, list(dimensions))


def _compute_plate_count_deltas(history: DataFrame, window_days: int) -> DataFrame:
    """Compute the daily change in the exact count of distinct plates in the rolling window.

    A plate enters the window when it is observed and leaves ``window_days`` after its last
    observation. Summing these deltas avoids replicating each row into every window it belongs to.
    """
    intervals = history.groupBy(
        "plate_number", period_number("scraped_date", window_days)
    ).agg(
        F.min("scraped_date").alias("enters"),
        F.date_add(F.max("scraped_date"), window_days).alias("leaves"),
    )
    next_start = F.lead("enters").over(
        Window.partitionBy("plate_number").orderBy("enters")
    )
    deltas = F.stack(F.lit(2), "enters", F.lit(1), "leaves", F.lit(-1))
    return (
        intervals.withColumn("leaves", F.least("leaves", next_start))
        .select(deltas.alias("trend_date", "step"))
        .groupBy("trend_date")
        .agg(F.sum("step").alias("change"))
    )
