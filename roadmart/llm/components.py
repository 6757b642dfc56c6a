"""Distributed connected components for arbitrary graphs. No component has to fit in a single task.

Iterations alternate between merging edges locally within a task and repointing each edge to its parent's minimum
parent. These do at least the work of the small-star and large-star steps in Kiveris et al., "Connected components in
MapReduce and beyond" (2014), so the number of iterations is logarithmic in the component size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.llm.batches import Batches, rebatch_by_key
from roadmart.llm.steps import stored_steps
from roadmart.sources.scratch import materialize

LINK_SCHEMA = "node bigint, parent bigint"

_MERGE_BATCH_SIZE = 2**19


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    Each input edge must point from a `node` to a smaller `parent`.
    """
    with stored_steps(edges_df.sparkSession) as store_step:
        while True:
            edges_df = store_step(
                edges_df.repartition("node")
                .sortWithinPartitions("node")
                .mapInArrow(_merge_edge_batches, LINK_SCHEMA)
            )
            nodes_df = store_step(_find_min_parents(edges_df))
            roots_df = nodes_df.drop("unsettled")
            if nodes_df.filter("unsettled").isEmpty():
                return materialize(roots_df)
            joined_df = edges_df.join(
                roots_df.withColumnRenamed("node", "parent"), "parent", "left"
            )
            edges_df = joined_df.select(
                "node", F.coalesce("root", "parent").alias("parent")
            )


def _find_min_parents(edges_df: DataFrame) -> DataFrame:
    """Return each node's minimum parent as `root`. Nodes with several parents or any children are `unsettled`."""
    parents_df = edges_df.select(
        F.col("parent").alias("node"), F.lit(None).alias("parent")
    )
    is_unconverged = (F.min("parent") != F.max("parent")) | F.bool_or(
        F.col("parent").isNull()
    )
    by_node = edges_df.union(parents_df).groupBy("node")
    return by_node.agg(
        F.min("parent").alias("root"), is_unconverged.alias("unsettled")
    ).dropna()


def build_star_edges(
    src_nodes: np.ndarray, dst_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the graph to one edge from each non-root node to the smallest node in its component."""
    node_ids, endpoints = np.unique(
        np.concatenate([src_nodes, dst_nodes]), return_inverse=True
    )
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(node_ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_non_root = node_ids != node_ids[root]
    return node_ids[is_non_root], node_ids[root[is_non_root]]


def _merge_edge_batches(batches: Batches) -> Batches:
    for edges in rebatch_by_key(batches, "node", _MERGE_BATCH_SIZE):
        yield pa.record_batch(
            list(
                build_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())
            ),
            edges.schema.names,
        )
