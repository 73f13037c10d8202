"""Connected components by randomised contraction.

Each iteration merges every node into the neighbour with the smallest hash. This shrinks any graph
by a constant factor, so even a long chain needs only O(log n) iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.joins import LookupTable, lookup_join
from lotledger.session import materialize

_EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each node of an undirected edge list (``node``, ``other``).

    The label is an arbitrary node of the component. Nodes without an edge to another node are
    excluded.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    mappings = []
    edges = materialize(_simplify_edges(edges))
    while edge_count := edges.count():
        # Reduce the number of partitions, and therefore checkpoint files, as the graph shrinks.
        num_partitions = max(parallelism, edge_count // _EDGES_PER_TASK)
        edges = edges.coalesce(num_partitions)
        # Use each seed twice, so the second iteration contracts a star of any size to one node.
        representatives = LookupTable(
            _choose_representatives(edges, seed=len(mappings) // 2).coalesce(
                num_partitions
            ),
            ["node"],
        )
        mappings.append(representatives.table)
        contracted = _simplify_edges(
            _relabel_and_reverse_edges(
                _relabel_and_reverse_edges(edges, representatives), representatives
            )
        )
        edges = materialize(contracted.coalesce(num_partitions))

    labels = (mappings.pop() if mappings else edges).toDF("node", "component")
    for representatives in reversed(mappings):
        label_lookup = labels.withColumnRenamed("node", "leader")
        labels = lookup_join(
            representatives, label_lookup, ["leader"], "left", salt_by=["node"]
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    return (
        edges.filter(F.col("node") != F.col("other"))
        .select(
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other"),
        )
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    node_key, neighbour_key = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"), F.col(endpoint).alias("id")
        )
        for endpoint in ("node", "other")
    )
    symmetric_edges = edges.union(edges.select("other", "node"))
    return symmetric_edges.groupBy("node").agg(
        F.min(F.least(node_key, neighbour_key))["id"].alias("leader")
    )


def _relabel_and_reverse_edges(
    edges: DataFrame, representatives: LookupTable
) -> DataFrame:
    """Replace each edge's source node with its representative and reverse the edge."""
    joined_df = representatives.join(edges, salt_by=["other"])
    return joined_df.select(
        F.col("other").alias("node"), F.col("leader").alias("other")
    )
