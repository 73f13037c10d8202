"""Forecast an auction's highest offer from the data available a few days before it ends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.analytics.auctions import (
    AUCTION_KEY_COLUMNS,
    get_finished_auction_offers,
)
from lotledger.analytics.reports import latest_capture_date
from lotledger.models.linear import (
    LinearModel,
    build_number_features,
    with_number_attributes,
)
from lotledger.session import materialize

LEAD_DAYS = 3
HOLD_OUT_DAYS = 30
# Cauchy loss scale: larger log residuals, e.g. from a misparsed amount, are down-weighted.
TYPICAL_LOG_ERROR = 0.5


def forecast_closing_offer(
    history: DataFrame, lead_days: int = LEAD_DAYS, hold_out_days: int = HOLD_OUT_DAYS
) -> DataFrame:
    """Fit the late price increase on older auctions and forecast the hold-out closing offers."""
    is_early = F.col("days_left") >= lead_days
    auctions = (
        get_finished_auction_offers(history)
        .groupBy(*AUCTION_KEY_COLUMNS)
        .agg(
            F.max(F.when(is_early, F.col("current_offer"))).alias("early_offer"),
            F.min(F.when(is_early, F.col("current_offer"))).alias("opening_offer"),
            F.max(F.when(is_early, F.col("offers_number"))).alias("early_bids"),
            F.max("current_offer").alias("final_offer"),
        )
        .filter(F.col("early_offer").isNotNull())
        .withColumn(
            "is_old",
            F.datediff(latest_capture_date(history), "end_date") >= hold_out_days,
        )
    )
    auctions = materialize(with_number_attributes(auctions))

    features = _build_early_bidding_features()
    log_increase = F.log(F.col("final_offer") / F.col("early_offer"))
    model = LinearModel.fit_robustly(
        auctions.filter("is_old"), features, log_increase, TYPICAL_LOG_ERROR
    )
    forecast = F.col("early_offer") * F.exp(
        F.greatest(model.score(features), F.lit(0.0))
    )
    return auctions.filter(~F.col("is_old")).select(
        *AUCTION_KEY_COLUMNS,
        "early_offer",
        "final_offer",
        forecast.alias("predicted_offer")
    )


def _build_early_bidding_features() -> dict[str, Column]:
    """Build plate number and early offer features, all set to 0 if bidding has not started."""
    bid_count = F.greatest("early_bids", F.lit(0))
    has_bids = (bid_count > 0) | (F.col("early_offer") > F.col("opening_offer"))
    features = build_number_features() | {
        "has_bids": F.lit(1),
        "log_bids": F.log1p(bid_count),
        "log_offer": F.log("early_offer"),
        "early_rise": 1 - F.col("opening_offer") / F.col("early_offer"),
    }
    return {
        name: F.when(has_bids, value.cast("double")).otherwise(0.0)
        for name, value in features.items()
    }
