"""Connected components of a graph stored as an edge DataFrame."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwarden.session import materialize, materialize_with_metrics


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` to its ``root``, the smallest node in its component.

    ``edges`` has the columns ``high`` and ``low``, with ``high > low``. Large-star and small-star
    steps (Kiveris et al., 2014) alternate until only stars remain. A node's neighbours are only
    aggregated or joined, never collected into a list, and every iteration is checkpointed.
    """
    node, root, high, low = map(F.col, ("node", "root", "high", "low"))
    while True:
        edges = materialize(edges.distinct())
        endpoints = edges.select(F.explode(F.array(high, low)).alias("node"), "low")
        roots, metrics = materialize_with_metrics(
            endpoints.groupBy("node").agg(
                F.min(low).alias("root"), F.count("*").alias("degree")
            ),
            unsettled=F.count_if((root < node) & (F.col("degree") > 1)),
        )
        if not metrics["unsettled"]:
            return roots.drop("degree")
        # AQE splits a hub's skewed partition in a sort-merge join not fed by an aggregation.
        large_star = edges.join(roots.hint("merge"), low == node).select(
            "high", root.alias("low")
        )
        large_star = materialize(large_star.distinct())
        minima = materialize(
            large_star.groupBy("high").agg(F.min(low).alias("root"))
        ).hint("merge")
        new_high = F.when(low == root, high).otherwise(low)
        edges = large_star.join(minima, "high").select(
            new_high.alias("high"), root.alias("low")
        )


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to at most one edge per node, to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]
