"""Tests that estimates from sketches and samples stay within their error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from lotledger.analytics import estimates
from lotledger.queries import estimates as queries
from lotledger.sources.inputs import read_history
from tests.comparing import assert_same_rows


def normalize_plate(plate):
    return plate.upper().replace(" ", "").removeprefix("ZZ")


def test_distinct_plate_estimates_are_within_five_percent(spark, data_dir):
    observations = (
        read_history(spark, data_dir).select("scraped_date", "plate_number").collect()
    )
    result = queries.approx_unique_plates(spark, data_dir).collect()
    assert {row.scraped_date for row in result} == {day for day, _ in observations}
    for window_end, *counts in result:
        for estimate, window_days in zip(counts, (1, 30, math.inf)):
            exact = len(
                {
                    plate
                    for day, plate in observations
                    if 0 <= (window_end - day).days < window_days
                }
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_sketches_have_bounded_size_and_ignore_duplicates_and_order(spark):
    plates_df = spark.range(400_000, numPartitions=1).select(
        F.date_from_unix_date((F.col("id") % 2).cast("int")).alias("scraped_date"),
        F.col("id").cast("string").alias("plate_number"),
    )
    sketches_df = estimates.build_daily_plate_sketches(plates_df)
    rebuilt_sketches_df = estimates.build_daily_plate_sketches(
        plates_df.union(plates_df).repartition(7)
    )
    assert sketches_df.agg(F.max(F.length("plates"))).first()[0] < 40_000
    counts_df = estimates.estimate_distinct_plates(sketches_df)
    assert_same_rows(counts_df, estimates.estimate_distinct_plates(rebuilt_sketches_df))
    assert math.isclose(
        counts_df.agg(F.max("plates_to_date")).first()[0], 400_000, rel_tol=0.03
    )


def test_price_quantiles_are_within_rank_error_bound(spark, data_dir):
    prices = defaultdict(list)
    for row in read_history(spark, data_dir).collect():
        price = row.starting_price if row.current_offer is None else row.current_offer
        week_start = row.scraped_date - timedelta(row.scraped_date.weekday())
        if price is not None:
            prices[week_start, row.listing_type].append(price)

    result = queries.approx_price_quantiles(spark, data_dir).collect()
    assert len(result) == len(prices)
    for week_start, listing_type, count, *quantiles in result:
        sorted_prices = sorted(prices[week_start, listing_type])
        assert count == len(sorted_prices) and quantiles == sorted(quantiles)
        for quantile, fraction in zip(quantiles, (0.5, 0.9, 0.99)):
            ranks = [
                rank for rank, price in enumerate(sorted_prices, 1) if price == quantile
            ]
            assert (
                min(abs(rank - fraction * count) for rank in ranks) <= 0.001 * count + 1
            )
