"""A weekly repeat-sales price index (Bailey, Muth and Nourse, 1963).

Comparing each plate only with its own previous sale controls for changes in the mix of plates.
Spark aggregates the sales by pair of weeks, which is sufficient for the least-squares fit. The size
of the sparse system solved on the driver is therefore bounded by the number of weeks, not of sales.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.analytics.auctions import (
    AUCTION_KEY_COLUMNS,
    get_finished_auction_offers,
)
from lotledger.functions.plates import has_number
from lotledger.functions.times import week_start
from lotledger.schemas import DATE, DOUBLE, LONG, schema_of
from lotledger.sources.tables import empty_frame

PRICE_INDEX = schema_of(week_start=DATE, pairs=LONG, price_index=DOUBLE)

_PAIR_SIDES = ("earlier", "later")
# Convergence tolerance for the squared residual, relative to its initial value.
_TOLERANCE = 1e-24


def aggregate_resales_by_week_pair(history: DataFrame) -> DataFrame:
    """Count consecutive sale pairs and sum their log returns for each (earlier, later) week pair."""
    plate_window = Window.partitionBy("plate").orderBy("end_date")
    sales = (
        get_finished_auction_offers(history)
        .groupBy(*AUCTION_KEY_COLUMNS)
        .agg(F.max("current_offer").alias("price"))
        .filter(has_number())
        .withColumn("later", week_start("end_date"))
    )
    return (
        sales.withColumn("earlier", F.lag("later").over(plate_window))
        .withColumn(
            "log_return", F.log(F.col("price") / F.lag("price").over(plate_window))
        )
        .filter(F.col("earlier") < F.col("later"))
        .groupBy("earlier", "later")
        .agg(F.count("*").alias("pairs"), F.sum("log_return").alias("log_return"))
    )


def repeat_sales_index(history: DataFrame) -> DataFrame:
    """Compute the weekly price index, with a base of 100 in the first week.

    The index is null for weeks not connected to the first by a chain of resales.
    """
    spark = history.sparkSession
    resales = (
        aggregate_resales_by_week_pair(history)
        .toArrow()
        .sort_by([(name, "ascending") for name in _PAIR_SIDES])
    )
    if not len(resales):
        return empty_frame(spark, PRICE_INDEX)

    weeks, endpoints = np.unique(
        [resales[name].to_numpy() for name in _PAIR_SIDES], return_inverse=True
    )
    graph = _WeekGraph(
        len(weeks), *endpoints.reshape(2, -1), resales["pairs"].to_numpy()
    )
    log_levels = graph.fit_levels(resales["log_return"].to_numpy())
    index = pa.array(
        100 * np.exp(log_levels - log_levels[0]), mask=~graph.linked_to_first()
    )
    table = pa.table(
        [weeks, graph.degrees.astype("int64"), index], names=PRICE_INDEX.names
    )
    return spark.createDataFrame(table, PRICE_INDEX)


class _WeekGraph:
    """A graph with one node per week and one edge per pair of weeks that has resales."""

    def __init__(
        self, size: int, earlier: np.ndarray, later: np.ndarray, pairs: np.ndarray
    ):
        self.size = size
        self.earlier = earlier
        self.later = later
        self.pairs = pairs
        self.degrees = np.bincount(earlier, pairs, size) + np.bincount(
            later, pairs, size
        )

    def linked_to_first(self) -> np.ndarray:
        reachable = np.arange(self.size) == 0
        while (
            frontier_edges := reachable[self.earlier] != reachable[self.later]
        ).any():
            reachable[self.earlier[frontier_edges]] = reachable[
                self.later[frontier_edges]
            ] = True
        return reachable

    def fit_levels(self, log_returns: np.ndarray) -> np.ndarray:
        """Solve the normal equations using matrix-free preconditioned conjugate gradients."""
        log_levels = np.zeros(self.size)
        residual = self._net_inflow(log_returns)
        direction = residual / self.degrees
        error = initial_error = residual @ direction
        while error > _TOLERANCE * max(initial_error, 1):
            edge_deltas = direction[self.later] - direction[self.earlier]
            matvec = self._net_inflow(self.pairs * edge_deltas)
            step = error / (direction @ matvec)
            log_levels = log_levels + step * direction
            residual = residual - step * matvec
            error, previous_error = residual @ (residual / self.degrees), error
            direction = residual / self.degrees + error / previous_error * direction
        return log_levels

    def _net_inflow(self, flows: np.ndarray) -> np.ndarray:
        inflow = np.bincount(self.later, flows, self.size)
        return inflow - np.bincount(self.earlier, flows, self.size)
