"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.sequences import with_running_total

# Splits the 32-bit integer range into at most 65,536 bins of at most 65,536 distinct values each.
INT_BIN_WIDTH = 65_536


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
    bin_width: float = INT_BIN_WIDTH,
) -> DataFrame:
    """Compute ``count``, ``min``, ``max``, ``mean`` and interpolated quantiles for each group.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This function
    computes value counts and then ranks them by bin, so a task sorts one bin of one group at a
    time. ``bin_width`` affects only load balancing, never the result. Null values are ignored.
    """
    value_counts = (
        df.filter(F.col(value_column).isNotNull()).groupBy(*keys, value_column).count()
    )
    cumulative_counts = with_running_total(
        value_counts,
        keys,
        [value_column],
        F.floor(F.col(value_column) / bin_width),
        "count",
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.max("total").alias("count"),
        F.min(value_column).alias("min"),
        F.max(value_column).alias("max"),
        (
            F.sum(F.col(value_column).cast("double") * F.col("count")) / F.max("total")
        ).alias("mean"),
        *[
            _quantile(value_column, probability).alias(name)
            for name, probability in probabilities.items()
        ],
    )


def _quantile(value_column: str, probability: float) -> Column:
    """Interpolate a group's value at the zero-based ascending rank ``probability * (n - 1)``."""
    rank = (F.col("total") - 1) * float(probability)
    value = F.col(value_column).cast("double")
    lower = F.min(F.when(F.col("running") > F.floor(rank), value))
    upper = F.min(F.when(F.col("running") > F.ceil(rank), value))
    return lower + (upper - lower) * F.max(rank - F.floor(rank))
