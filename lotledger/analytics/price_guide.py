"""Plate valuation reports based on the final prices of other plates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.analytics.reports import latest_capture_date
from lotledger.functions.plates import (
    MIN_PATTERN_DIGITS,
    PLAIN_PATTERN,
    bare_plate,
    digit_count,
    number_pattern,
    plate_digits,
)
from lotledger.operators.joins import lookup_join
from lotledger.operators.quantiles import INT_BIN_WIDTH, exact_quantiles
from lotledger.operators.ranking import top_k_per_group
from lotledger.operators.sequences import with_running_total
from lotledger.session import materialize

PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
MAX_COMPARABLE_DIGITS = 9

_NUMBER_KEY_COLUMNS = ("digits", "number")


def get_auctioned_plates(history: DataFrame) -> DataFrame:
    """Return every bare plate that has had an offer, with its highest offer as ``final_price``."""
    return (
        history.filter(F.col("current_offer").isNotNull())
        .groupBy(bare_plate().alias("plate"))
        .agg(F.max("current_offer").alias("final_price"))
    )


def summarize_prices_by_digit_count(history: DataFrame) -> DataFrame:
    """Compute the exact distribution of final prices by digit count."""
    plates = get_auctioned_plates(history).withColumn("digits", digit_count())
    return exact_quantiles(plates, ["digits"], "final_price", PRICE_QUANTILES).select(
        "digits",
        F.col("count").alias("plates"),
        F.col("min").alias("min_price"),
        *PRICE_QUANTILES,
        F.col("max").alias("max_price"),
    )


def compute_plate_pattern_premium(history: DataFrame) -> DataFrame:
    """Compute each pattern's median price relative to plain numbers with the same digit count."""
    plates = get_auctioned_plates(history).withColumns(
        {"digits": digit_count(), "pattern": number_pattern(plate_digits())}
    )
    medians = exact_quantiles(
        plates, ["digits", "pattern"], "final_price", {"median_price": 0.5}
    )
    plain_median = F.when(F.col("pattern") == PLAIN_PATTERN, F.col("median_price"))
    baseline_price = F.max(plain_median).over(Window.partitionBy("digits"))
    return medians.filter(F.col("digits") >= MIN_PATTERN_DIGITS).select(
        "digits",
        "pattern",
        F.col("count").alias("plates"),
        "median_price",
        F.try_divide("median_price", baseline_price).alias("premium"),
    )


def find_comparable_plates(history: DataFrame, k: int = 5) -> DataFrame:
    """Find the ``k`` numerically closest past auctions for each plate listed on the latest date.

    Only numbers with the same digit count are compared. Ties are broken lexicographically by plate.
    """
    plates = materialize(
        history.groupBy(bare_plate().alias("plate"))
        .agg(
            F.max("scraped_date").alias("last_seen"),
            F.max("current_offer").alias("final_price"),
        )
        .withColumns(
            {
                "digits": digit_count(),
                "number": plate_digits().try_cast("long"),
                "on_offer": F.col("last_seen") == latest_capture_date(history),
            }
        )
    ).filter(F.col("digits").between(1, MAX_COMPARABLE_DIGITS))
    targets = plates.filter("on_offer").select("plate", *_NUMBER_KEY_COLUMNS)
    sold_plates = plates.filter(~F.col("on_offer") & F.col("final_price").isNotNull())
    comparables = _find_nearest_by_number(targets, sold_plates, k)
    return lookup_join(
        targets, comparables, _NUMBER_KEY_COLUMNS, salt_by=["plate"]
    ).select("plate", "position", "comparable", "distance", "final_price")


def _find_nearest_by_number(
    targets: DataFrame, sold_plates: DataFrame, k: int
) -> DataFrame:
    """Find the ``k`` nearest sold plates for each distinct target number.

    Sold numbers are ranked in ascending order. The k nearest plates must be among the first k plates
    for each of the k sold numbers on either side of the target, so a join on rank finds them all.
    """
    sale = F.struct(F.col("plate").alias("comparable"), "final_price").alias("sale")
    numbers = (
        top_k_per_group(sold_plates, _NUMBER_KEY_COLUMNS, ["plate"], k)
        .select(*_NUMBER_KEY_COLUMNS, sale)
        .unionByName(targets.select(*_NUMBER_KEY_COLUMNS), allowMissingColumns=True)
        .groupBy(*_NUMBER_KEY_COLUMNS)
        .agg(
            F.collect_list("sale").alias("sales"),
            F.bool_or(F.isnull("sale")).alias("is_target"),
        )
        .withColumn("is_sold", (F.size("sales") > 0).cast("int"))
    )
    number_bin = F.floor(F.col("number") / INT_BIN_WIDTH)
    ranked = with_running_total(numbers, ["digits"], ["number"], number_bin, "is_sold")
    rank = F.col("running")
    candidate_ranks = ranked.filter("is_target").select(
        *_NUMBER_KEY_COLUMNS,
        F.explode(F.sequence(rank - k + 1, rank + k)).alias("rank"),
    )
    ranked_sales = ranked.select(
        "digits",
        rank.alias("rank"),
        F.col("number").alias("sold_number"),
        F.inline("sales"),
    )
    candidates = lookup_join(
        candidate_ranks, ranked_sales, ["digits", "rank"], salt_by=["number"]
    ).withColumn("distance", F.abs(F.col("number") - F.col("sold_number")))
    return top_k_per_group(
        candidates, _NUMBER_KEY_COLUMNS, ["distance", "comparable"], k
    )
