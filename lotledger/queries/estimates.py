"""Queries that return estimates based on sketches, samples and models."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.analytics import estimates
from lotledger.models import (
    bidding_styles,
    closing_offer,
    price_index,
    quick_exit,
    valuation,
)
from lotledger.session import materialize, scratch_folder
from lotledger.sources.inputs import read_history
from lotledger.sources.merged_csv import export_merged_csv
from lotledger.sources.tables import store


def approx_unique_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate daily, 30-day and to-date distinct plates."""
    sketches = estimates.build_daily_plate_sketches(read_history(spark, data_dir))
    return estimates.estimate_distinct_plates(
        store(sketches, scratch_folder(spark, "plate-sketches"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per week and listing type."""
    return estimates.estimate_price_quantiles(read_history(spark, data_dir))


def approx_most_listed_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates that account for at least 0.1% of all rows."""
    return estimates.find_frequent_plates(read_history(spark, data_dir))


def sample_plate_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the full history for a sample of about 5% of plates."""
    sample_df = materialize(
        estimates.sample_plate_histories(read_history(spark, data_dir))
    )
    export_merged_csv(sample_df, scratch_folder(spark, "extract"))
    return sample_df


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly price index from plates that were auctioned more than once."""
    return price_index.repeat_sales_index(read_history(spark, data_dir))


def predict_final_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a valuation model, then predict prices for plates from the last 30 days."""
    model_path = scratch_folder(spark, "valuation-model")
    return valuation.predict_final_price(read_history(spark, data_dir), model_path)


def forecast_closing_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each recent auction's highest offer as of three days before it ends."""
    return closing_offer.forecast_closing_offer(read_history(spark, data_dir))


def predict_quick_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent fixed-price plate's probability of being delisted within two weeks."""
    return quick_exit.predict_quick_exit(read_history(spark, data_dir))


def cluster_bidding_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster completed auctions into three bidding styles."""
    return bidding_styles.cluster_bidding_curves(read_history(spark, data_dir))
