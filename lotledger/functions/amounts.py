"""Column expressions for parsing monetary amounts and deriving the listing type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.text import empty_to_null, is_missing, matches
from lotledger.schemas import AUCTION, FIXED_PRICE


def parse_amount(text: Column | str) -> Column:
    """Parse the ASCII digits in a string as an int: ``SFr. 8'150`` becomes 8150.

    All other characters are dropped, including signs and decimal points, so ``-12.50`` becomes
    1250. Returns null if there are no digits or the value overflows 32 bits.
    """
    return empty_to_null(F.regexp_replace(text, "[^0-9]+", "")).try_cast("int")


def parse_outcome(text: Column | str) -> Column:
    """Classify the ``parse_amount`` result as missing, no_digits, overflow, distorted or clean."""
    return (
        F.when(is_missing(text), "missing")
        .when(~matches(text, r"\d"), "no_digits")
        .when(parse_amount(text).isNull(), "overflow")
        .when(matches(text, r"-\d|\d[.,]\d"), "distorted")
        .otherwise("clean")
    )


def listing_type(offer_text: Column | str) -> Column:
    """Return ``AUCTION`` if an offer is present, even an unparseable one, else ``FIXED_PRICE``."""
    return F.when(is_missing(offer_text), FIXED_PRICE).otherwise(AUCTION)


def effective_price(
    offer: Column | str = "current_offer",
    starting_price: Column | str = "starting_price",
) -> Column:
    """Return the current offer, falling back to the starting or fixed price."""
    return F.coalesce(offer, starting_price)
