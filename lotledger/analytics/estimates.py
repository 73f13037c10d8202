"""Compact summaries that scale to large histories: sketches, heavy hitters and samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.amounts import effective_price
from lotledger.functions.plates import bare_plate
from lotledger.functions.times import week_start

# 2**15 HyperLogLog registers: at most 32 KB a day, with a standard error of 0.6%.
SKETCH_BITS = 15
QUANTILE_ACCURACY = 10_000
WEEKLY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_plate_sketches(history: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of plate numbers per day."""
    return history.groupBy("scraped_date").agg(
        F.hll_sketch_agg("plate_number", SKETCH_BITS).alias("plates")
    )


def estimate_distinct_plates(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate daily, rolling ``window_days`` and cumulative distinct plate counts from sketches."""
    cumulative_window = Window.orderBy(F.unix_date("scraped_date"))
    merged = F.hll_union_agg("plates")
    return sketches.select(
        "scraped_date",
        _estimate_cardinality(F.col("plates")).alias("plates_day"),
        _estimate_cardinality(
            merged.over(cumulative_window.rangeBetween(1 - window_days, 0))
        ).alias(f"plates_{window_days}_days"),
        _estimate_cardinality(merged.over(cumulative_window)).alias("plates_to_date"),
    )


def estimate_price_quantiles(history: DataFrame) -> DataFrame:
    """Estimate price percentiles over all observations per week and listing type, in bounded memory."""
    quantiles = F.percentile_approx(
        "price", list(WEEKLY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        history.withColumn("price", effective_price())
        .filter(F.col("price").isNotNull())
        .groupBy(week_start("scraped_date").alias("week_start"), "listing_type")
        .agg(
            F.count("*").alias("observations"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(WEEKLY_QUANTILES)
            ],
        )
    )


def find_frequent_plates(history: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find plates that account for at least ``1 / one_in`` of all rows, such as adverts and placeholders.

    Partial aggregation before the shuffle makes exact counts cheap enough.
    """
    counts = history.groupBy("plate_number").agg(F.count("*").alias("estimated_rows"))
    return counts.withColumn("total_rows", history.agg(F.count("*")).scalar()).filter(
        F.col("estimated_rows") * one_in >= F.col("total_rows")
    )


def sample_plate_histories(
    history: DataFrame, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Return all rows for about ``1 / one_in`` of bare plates, sampled by a hash of plate and seed."""
    return history.filter(F.pmod(F.xxhash64(F.lit(seed), bare_plate()), one_in) == 0)


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate a sketch's cardinality. The self-union makes the result independent of row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
