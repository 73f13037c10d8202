"""Reports on plate price changes over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.analytics.lifecycle import (
    MAX_GAP_DAYS,
    group_by_plate_and_day,
    plate_day_window,
)
from lotledger.functions.amounts import effective_price
from lotledger.functions.files import feed_of, is_side_file
from lotledger.functions.plates import bare_plate
from lotledger.functions.times import week_start
from lotledger.operators.joins import lookup_join
from lotledger.operators.projection import with_expensive_columns
from lotledger.operators.quantiles import exact_quantiles
from lotledger.operators.sequences import aggregate_runs, with_previous
from lotledger.schemas import CAPTURE_KEY, FIXED_PRICE, HISTORY_KEY

LISTING_KEY_COLUMNS = ("feed", "plate_number")


def get_asking_prices(history: DataFrame) -> DataFrame:
    """Return layout B's fixed-price rows with a positive price. Layout A's are shifted and unreliable."""
    is_fixed_price = F.col("listing_type") == FIXED_PRICE
    return history.filter(
        is_fixed_price & (F.col("starting_price") > 0) & is_side_file()
    )


def build_price_history_intervals(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per listing, with a new version whenever type or price changes."""
    versions = aggregate_runs(
        history.withColumns({"feed": feed_of(), "price": effective_price()}),
        keys=LISTING_KEY_COLUMNS,
        order=CAPTURE_KEY,
        block=week_start("scraped_at"),
        state=["listing_type", "price"],
        mark=F.col("scraped_at"),
    )
    return versions.select(
        *LISTING_KEY_COLUMNS,
        F.col("run").cast("int").alias("version"),
        "listing_type",
        "price",
        F.col("first").alias("valid_from"),
        F.col("next").alias("valid_to"),
        F.col("rows_count").alias("observations"),
    )


def build_daily_price_panel(
    history: DataFrame, max_age_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Return one closing price per plate and day, forward-filling gaps for up to ``max_age_days``."""
    prices = history.withColumn("price", effective_price()).filter(
        F.col("price").isNotNull()
    )
    closing_prices = group_by_plate_and_day(prices).agg(
        F.max(F.struct("scraped_at", "price")).alias("close")
    )
    gap_days = (
        F.datediff(F.lead("scraped_date").over(plate_day_window()), "scraped_date") - 1
    )
    return (
        closing_prices.withColumn(
            "carry", F.least(F.coalesce(gap_days, F.lit(0)), F.lit(max_age_days))
        )
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), "carry")))
        .select(
            "plate",
            F.date_add("scraped_date", "age_days").alias("price_date"),
            "close.price",
            "age_days",
        )
    )


def find_fixed_price_markdowns(history: DataFrame) -> DataFrame:
    """Find marked-down fixed-price listings, with cut count, largest cut and days to the first cut."""
    prices = get_asking_prices(history).withColumn("feed", feed_of())
    lagged = with_previous(
        prices,
        LISTING_KEY_COLUMNS,
        CAPTURE_KEY,
        week_start("scraped_at"),
        ["starting_price"],
    )
    price_drop = F.col("previous.starting_price") - F.col("starting_price")
    observation = F.struct(*CAPTURE_KEY, "starting_price", "scraped_date")
    first = F.min(observation)
    first_cut = F.min(F.when(price_drop > 0, observation))
    listings = lagged.groupBy(*LISTING_KEY_COLUMNS).agg(
        first["starting_price"].alias("first_price"),
        F.max(observation)["starting_price"].alias("last_price"),
        F.count_if(price_drop > 0).alias("cuts"),
        F.max(price_drop).alias("largest_cut"),
        F.datediff(first_cut["scraped_date"], first["scraped_date"]).alias(
            "days_to_first_cut"
        ),
    )
    return listings.filter(F.col("cuts") > 0)


def find_price_outliers(history: DataFrame, factor: int = 10) -> DataFrame:
    """Find rows priced more than ``factor`` times above or below their plate's median price."""
    prices = with_expensive_columns(
        history.select(*HISTORY_KEY, effective_price().alias("price")),
        {"plate": bare_plate()},
    )
    median = F.col("median_price")

    def is_high(price_column: str) -> Column:
        return F.col(price_column) > median * factor

    def is_low(price_column: str) -> Column:
        return F.col(price_column).cast("double") * factor < median

    # Prefilter on each plate's min and max so only the few plates with outliers are joined back.
    outlier_plates = exact_quantiles(
        prices, ["plate"], "price", {"median_price": 0.5}
    ).filter((median > 0) & (is_high("max") | is_low("min")))
    direction = F.when(is_high("price"), "high").when(is_low("price"), "low")
    return (
        lookup_join(
            prices,
            outlier_plates.select("plate", median),
            ["plate"],
            salt_by=["source_file"],
        )
        .select(*HISTORY_KEY, "price", median, direction.alias("direction"))
        .filter(F.col("direction").isNotNull())
    )
