"""Predict the probability that a newly listed fixed-price plate leaves the market quickly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.analytics.prices import get_asking_prices
from lotledger.analytics.reports import latest_capture_date
from lotledger.functions.plates import bare_plate
from lotledger.models.linear import (
    LinearModel,
    build_number_features,
    with_number_attributes,
)
from lotledger.session import materialize

QUICK_EXIT_DAYS = 14
# Days after first listing needed to distinguish an exit from a gap in the captures.
LABEL_MATURITY_DAYS = 18
HOLD_OUT_DAYS = 30


def predict_quick_exit(
    history: DataFrame, hold_out_days: int = HOLD_OUT_DAYS
) -> DataFrame:
    """Train on older listings and score the hold-out listings using only first-day features.

    A plate exits quickly when its asking price is low relative to its number's value. Plates listed
    on the first day of the history are excluded because their true listing date is unknown.
    """
    first_listing = F.min(F.struct("scraped_date", "starting_price"))
    history_start = history.agg(F.min("scraped_date")).scalar()
    listings = (
        get_asking_prices(history)
        .groupBy(bare_plate().alias("plate"))
        .agg(
            first_listing["scraped_date"].alias("first_date"),
            first_listing["starting_price"].alias("first_price"),
            F.max("scraped_date").alias("last_date"),
        )
        .withColumn("age_days", F.datediff(latest_capture_date(history), "first_date"))
        .filter(
            (F.col("first_date") > history_start)
            & (F.col("age_days") >= LABEL_MATURITY_DAYS)
        )
        .withColumn("quick", F.datediff("last_date", "first_date") < QUICK_EXIT_DAYS)
    )
    listings = materialize(with_number_attributes(listings))

    is_train = F.col("age_days") >= LABEL_MATURITY_DAYS + hold_out_days
    features = build_number_features() | {"log_price": F.log("first_price")}
    model = LinearModel.fit(
        listings.filter(is_train), features, F.col("quick"), family="binomial"
    )
    probability = 1 / (1 + F.exp(-model.score(features)))
    return listings.filter(~is_train).select(
        "plate", "first_date", "quick", probability.alias("probability")
    )
