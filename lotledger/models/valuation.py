"""Predict a plate's final auction price using only features of its number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.analytics.price_guide import get_auctioned_plates
from lotledger.analytics.reports import latest_capture_date
from lotledger.functions.plates import bare_plate, has_number
from lotledger.models.linear import (
    LinearModel,
    build_number_features,
    with_number_attributes,
)

HOLD_OUT_DAYS = 30


def train_valuation_model(history: DataFrame) -> LinearModel:
    """Fit a linear model of the log final price, so each feature has a multiplicative effect."""
    plates = get_auctioned_plates(history).filter(
        has_number() & (F.col("final_price") > 0)
    )
    return LinearModel.fit(
        with_number_attributes(plates), build_number_features(), F.log("final_price")
    )


def predict_plate_prices(plates: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``predicted_price`` to a DataFrame with a bare ``plate`` column."""
    price = F.exp(model.score(build_number_features()))
    return with_number_attributes(plates).select(
        *plates.columns, price.alias("predicted_price")
    )


def predict_final_price(
    history: DataFrame, model_path: str, hold_out_days: int = HOLD_OUT_DAYS
) -> DataFrame:
    """Train up to a cutoff date, save the model, and score plates listed and delisted after it."""
    spark = history.sparkSession
    latest_date = latest_capture_date(history)
    cutoff_date = F.date_sub(latest_date, hold_out_days)
    train_valuation_model(history.filter(F.col("scraped_date") <= cutoff_date)).save(
        spark, model_path
    )

    hold_out_plates = (
        history.groupBy(bare_plate().alias("plate"))
        .agg(
            F.min("scraped_date").alias("first_date"),
            F.max("scraped_date").alias("last_date"),
            F.max("current_offer").alias("final_price"),
        )
        .filter(
            (F.col("first_date") > cutoff_date) & (F.col("last_date") < latest_date)
        )
        .filter(has_number() & (F.col("final_price") > 0))
    )
    model = LinearModel.load(spark, model_path)
    return predict_plate_prices(hold_out_plates.select("plate", "final_price"), model)
