"""Storage and scoring for tree ensembles represented as a table of nodes.

Thousands of nested CASE branches would exceed JVM code size limits, so the nodes are broadcast
as flat arrays and each Arrow batch is scored with a vectorized tree traversal in NumPy.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spudcast.columns import FEATURES
from spudcast.evaluation.metrics import PREDICTED
from spudcast.operators.sizes import split_into_broadcast_batches
from spudcast.sources.files import join_path
from spudcast.sources.scratch import stage, stage_result
from spudcast.sources.tables import create_small_dataframe, write_table

_NODES_SCHEMA = """
    tree_no int, node_no int, feature_name string, threshold double, left_node int, right_node int,
    leaf_value double"""
_SUMMARY_SCHEMA = """
    features array<string>, base_value double, tree_sizes array<int>,
    importances map<string, double>, log_target boolean, lowest double"""
_BYTES_PER_NODE = 40


@dataclass(frozen=True)
class TreeTable:
    """A tree ensemble whose raw prediction is ``base_value`` plus one leaf value per tree.

    Nodes stay in a DataFrame until scoring, when they are collected in size-limited batches.
    Boosting on raw barrels can predict negative values, so those predictions are floored at
    ``lowest``, the minimum training label.
    """

    nodes: DataFrame
    features: Sequence[str]
    base_value: float
    tree_sizes: Sequence[int]
    importances: Mapping[str, float]
    log_target: bool = True
    lowest: float | None = None

    @classmethod
    def find(cls, saved_models: DataFrame, run_id: str) -> "TreeTable | None":
        """Load a run's model from the ``saved_models`` table, or return None if it is missing."""
        model_df = saved_models.where(F.col("run_id") == run_id)
        sizes = F.transform("trees", lambda nodes: F.size(nodes))
        summaries = model_df.select(
            "base_value", sizes, F.map_from_entries("importances")
        ).collect()
        if not summaries:
            return None
        trees = model_df.select(F.posexplode("trees").alias("tree_no", "nodes"))
        nodes = trees.select("tree_no", F.posexplode("nodes").alias("node_no", "node"))
        return cls(
            nodes.select("tree_no", "node_no", "node.*"), FEATURES, *summaries[0]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeTable":
        """Load a model written by ``save``."""
        [summary] = (
            spark.read.schema(_SUMMARY_SCHEMA)
            .parquet(join_path(path, "summary"))
            .collect()
        )
        return cls(
            spark.read.schema(_NODES_SCHEMA).parquet(join_path(path, "nodes")), *summary
        )

    def save(self, path: str) -> None:
        """Write the nodes, then the one-row summary, so an incomplete save cannot be loaded."""
        write_table(self.nodes, join_path(path, "nodes"))
        row = [
            getattr(self, field.name) for field in fields(self) if field.name != "nodes"
        ]
        write_table(
            create_small_dataframe(self.nodes.sparkSession, [row], _SUMMARY_SCHEMA),
            join_path(path, "summary"),
        )

    def predict(self, df: DataFrame, output_column: str = PREDICTED) -> DataFrame:
        """Add predictions in barrels to a DataFrame of scaled and encoded features.

        A model too large for a single broadcast is applied in several passes over the data.
        """
        spark = df.sparkSession
        tree_batches = split_into_broadcast_batches(
            spark, [size * _BYTES_PER_NODE for size in self.tree_sizes]
        )
        if len(tree_batches) == 1:
            arrays = spark.sparkContext.broadcast(self._arrays(tree_batches[0]))
            leaf_sum = _sum_leaf_values(arrays, self.features)
        else:
            df = stage(df.withColumn("_row", F.monotonically_increasing_id()))
            sums_df = stage_result(
                spark, partial(self._sum_by_portions, df, tree_batches)
            )
            df = df.join(sums_df, "_row")
            leaf_sum = F.col("_leaves")
        output = self.base_value + leaf_sum
        barrels = (
            F.expm1(output)
            if self.log_target
            else F.greatest(output, F.lit(self.lowest))
        )
        return df.withColumn(output_column, barrels).drop("_row", "_leaves")

    def _sum_by_portions(
        self, df: DataFrame, tree_batches: Sequence[range]
    ) -> DataFrame:
        """Sum leaf values per row, making one pass per batch of trees.

        Each pass reads only row IDs and features, and stages only row IDs and partial sums.
        """
        partial_sums = []
        for tree_range in tree_batches:
            arrays = df.sparkSession.sparkContext.broadcast(self._arrays(tree_range))
            partial_sums.append(
                stage(
                    df.select(
                        "_row", _sum_leaf_values(arrays, self.features).alias("sum")
                    )
                )
            )
            arrays.destroy()
        total = F.aggregate(
            F.sort_array(F.collect_list("sum")), F.lit(0.0), lambda acc, x: acc + x
        )
        return (
            reduce(lambda a, b: a.union(b), partial_sums)
            .groupBy("_row")
            .agg(total.alias("_leaves"))
        )

    def _arrays(self, tree_range: range) -> tuple[np.ndarray, ...]:
        """Flatten trees into root indices and per-node feature, threshold, child and value arrays.

        A leaf has feature index -1, and both of its child indices point to itself.
        """
        nodes_df = self.nodes.where(
            F.col("tree_no").between(tree_range.start, tree_range.stop - 1)
        )
        nodes = nodes_df.toArrow().to_pandas().sort_values(["tree_no", "node_no"])
        node_idx = np.arange(len(nodes))
        root_idx = node_idx - nodes["node_no"].to_numpy()
        feature_idx = pd.Index(self.features).get_indexer(nodes["feature_name"])
        offsets = nodes[["right_node", "left_node"]].fillna(0).to_numpy(dtype=int)
        children = np.where(
            (feature_idx < 0)[:, None], node_idx[:, None], root_idx[:, None] + offsets
        )
        threshold, value = (
            nodes[name].to_numpy(float) for name in ("threshold", "leaf_value")
        )
        return np.unique(root_idx), feature_idx, threshold, children.ravel(), value


def _sum_leaf_values(arrays: Broadcast, features: Sequence[str]) -> Column:
    """Sum each row's leaf values across trees. Values <= the threshold go left; nulls go right."""

    @F.pandas_udf("double")
    def leaf_sum(batch: pd.DataFrame) -> pd.Series:
        roots, feature_idx, threshold, children, value = arrays.value
        # Calling take() on a flat array is faster than indexing by row and column.
        inputs = batch.to_numpy(dtype=float).ravel()
        row_offsets = np.arange(len(batch)) * len(features)
        total = np.zeros(len(batch))
        for root_idx in roots:
            node_idx = np.full(len(batch), root_idx)
            while ((split_feature := feature_idx.take(node_idx)) >= 0).any():
                goes_left = inputs.take(row_offsets + split_feature) <= threshold.take(
                    node_idx
                )
                node_idx = children.take(2 * node_idx + goes_left)
            total += value.take(node_idx)
        return pd.Series(total)

    return leaf_sum(F.struct(*features))
