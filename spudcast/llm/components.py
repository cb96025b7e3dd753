"""Distributed connected components for graphs that may not fit on a single machine.

Every edge points from a node to one with a smaller ID. Two steps alternate until each node points
directly to the minimum ID in its component: merging edges within each partition, and pointer
jumping, which redirects each edge to its target's parent. These are the small-star and large-star
steps of Kiveris et al. (2014), which converge in at most a polylogarithmic number of iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spudcast.sources.scratch import stage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Compute connected components from a two-column edge list of integer node IDs.

    Returns ``node`` and ``root``, the minimum ID in its component. Root nodes have no row.
    """
    # Merge before the first shuffle to reduce high-degree nodes to one edge per partition.
    parents_df = _merge_within_partitions(edges_df.toDF("node", "root"))
    while True:
        parents_df = stage(_merge_within_partitions(parents_df.repartition("node")))
        shortcuts_df = stage(_find_unresolved_nodes(parents_df))
        if not shortcuts_df.count():
            return parents_df
        parents_df = parents_df.join(shortcuts_df, "root", "left").select(
            "node", F.coalesce("onward", "root").alias("root")
        )


def _find_unresolved_nodes(parents_df: DataFrame) -> DataFrame:
    """Return nodes with an outgoing edge and a degree above 1, each with its minimum parent."""
    outgoing_df = parents_df.toDF("root", "onward")
    incoming_df = parents_df.select("root", F.lit(None).alias("onward"))
    edges_by_node = outgoing_df.union(incoming_df).groupBy("root")
    degrees_df = edges_by_node.agg(
        F.min("onward").alias("onward"), F.count("*").alias("edges")
    )
    return degrees_df.filter(F.isnotnull("onward") & (F.col("edges") > 1)).drop("edges")


def _merge_within_partitions(edges_df: DataFrame) -> DataFrame:
    return edges_df.mapInArrow(_merge_partition_edges, "node bigint, root bigint")


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one star graph per local connected component."""
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(
        np.hstack(edges).astype(np.int64).ravel(), return_inverse=True
    )
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (unmerged_mask := roots[left] != roots[right]).any():
        left = roots[left[unmerged_mask]]
        right = roots[right[unmerged_mask]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    non_root_mask = nodes != nodes[roots]
    yield pa.record_batch(
        {"node": nodes[non_root_mask], "root": nodes[roots[non_root_mask]]}
    )
