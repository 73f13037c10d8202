"""K-means clustering of auctions by bidding style, from early to last-minute bidding.

Each auction is a point in the unit square. Spark aggregates the points into a fixed grid in one
pass, the cells are clustered with weighted k-means, and each auction is assigned its cell's
cluster. Unlike initialisation from sampled rows, this is independent of the input partitioning.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.analytics.auctions import (
    AUCTION_KEY_COLUMNS,
    get_finished_auction_offers,
)
from lotledger.session import materialize

GRID_STEPS = 64
NUM_RESTARTS = 20
MAX_ITERATIONS = 100


def bidding_curves(history: DataFrame) -> DataFrame:
    """Compute the fraction of each auction's price increase reached 5 and 2 days before its end.

    Only finished auctions whose price increased are included.
    """
    offer = F.col("current_offer")
    min_offer, max_offer = F.min(offer), F.max(offer)

    def rise_fraction(days: int) -> Column:
        offer_at_cutoff = F.max(F.when(F.col("days_left") >= days, offer))
        return F.try_divide(offer_at_cutoff - min_offer, max_offer - min_offer).alias(
            f"rise_{days}"
        )

    curves = (
        get_finished_auction_offers(history)
        .groupBy(*AUCTION_KEY_COLUMNS)
        .agg(rise_fraction(5), rise_fraction(2))
    )
    return curves.filter(F.col("rise_5").isNotNull())


def cluster_bidding_curves(history: DataFrame, k: int = 3) -> DataFrame:
    """Return the bidding curves with a ``cluster`` from 1 (earliest bidding) to ``k`` (latest)."""
    grid_row, grid_column = (
        F.floor(F.col(name) * GRID_STEPS) for name in ("rise_5", "rise_2")
    )
    cell_id = grid_row * (GRID_STEPS + 1) + grid_column
    curves = materialize(bidding_curves(history).withColumn("cell", cell_id))
    grid = (
        curves.groupBy("cell")
        .agg(F.count("*"), F.avg("rise_5"), F.avg("rise_2"))
        .collect()
    )
    if not grid:
        return curves.drop("cell").withColumn("cluster", F.lit(None).cast("int"))

    cells = np.array(sorted(grid))
    clusters = weighted_k_means(cells[:, 2:].round(9), cells[:, 1], k)
    labels = pa.table(
        {"cell": cells[:, 0].astype("int64"), "cluster": clusters.astype("int32")}
    )
    cluster_lookup = F.broadcast(history.sparkSession.createDataFrame(labels))
    return curves.join(cluster_lookup, "cell").drop("cell")


def weighted_k_means(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the labels of the best seeded restart, numbered by descending centroid coordinate sum."""
    rng = np.random.default_rng(0)
    num_clusters = min(k, len(points))
    probabilities = weights / weights.sum()
    initial_centroids = [
        rng.choice(points, num_clusters, replace=False, p=probabilities)
        for _ in range(NUM_RESTARTS)
    ]
    _, labels, centroids = min(
        (_run_lloyd_iterations(points, weights, c) for c in initial_centroids),
        key=lambda run: run[0],
    )
    return np.argsort(np.argsort(-centroids.sum(axis=1)))[labels] + 1


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the cost, labels and centroids, dropping empty clusters."""
    labels = None
    for _ in range(MAX_ITERATIONS):
        nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        if np.array_equal(nearest, labels):
            break
        labels = np.unique(nearest, return_inverse=True)[1]
        weighted_sums = np.stack(
            [np.bincount(labels, weights * coords) for coords in points.T], axis=1
        )
        centroids = weighted_sums / np.bincount(labels, weights)[:, None]
    return weights @ ((points - centroids[labels]) ** 2).sum(axis=1), labels, centroids
