"""Connected components by iterative graph contraction.

Each task runs union-find on its partition of the edges. Nodes that appear in several partitions link
those local components, forming a smaller graph that is processed recursively. Graphs whose
neighbours have nearby IDs, such as the cells of a grid, converge in two or three levels.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmend.scaling.lookup import Lookup
from rowmend.scaling.scratch import checkpoint, checkpoint_with_metrics
from rowmend.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

EDGES_PER_TASK = 250_000


def union_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Apply union-find to the node pairs in ``edges``, starting from ``roots``, and return each node's updated root."""
    edges = roots[edges]
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        roots = roots.copy()
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    # Randomise the representatives: if chosen in ID order, a long chain could shrink by only one node per level.
    permutation = np.random.default_rng(len(nodes)).permutation(len(nodes))
    nodes = nodes[np.argsort(permutation)]
    edges = permutation[edges.reshape(-1, 2)]
    roots = union_roots(np.arange(len(nodes)), edges)
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the bigint edge list (``a``, ``b``) to the representative node of its ``component``."""
    edges, metrics = checkpoint_with_metrics(edges.select("a", "b"), edges=F.count("*"))
    if not metrics["edges"]:
        return edges.toDF("node", "component")
    num_partitions = math.ceil(metrics["edges"] / EDGES_PER_TASK)
    partitioned_df = (
        edges.coalesce(1)
        if num_partitions == 1
        else edges.repartitionByRange(num_partitions, "a", "b")
    )
    local_components_df = partitioned_df.mapInArrow(
        _merge_partition_edges, "node long, component long"
    )
    if num_partitions == 1:
        return local_components_df
    # A node has at most one row per edge partition, which bounds the window size.
    min_component = F.min("component").over(Window.partitionBy("node"))
    assignments_df = checkpoint(
        local_components_df.withColumn("chosen", min_component).distinct()
    )
    contracted_edges = (
        assignments_df.filter("component <> chosen")
        .selectExpr("component AS a", "chosen AS b")
        .distinct()
    )
    return merge_labels(
        assignments_df.filter("component = chosen").drop("chosen"),
        "component",
        contracted_edges,
    )


def merge_labels(df: DataFrame, label: str, edges: DataFrame) -> DataFrame:
    """Assign the same ``label`` to all rows whose labels are connected by ``edges``."""
    component_lookup = Lookup(
        connected_components(edges).toDF(label, "_merged"), [label]
    )
    return (
        component_lookup.attach(df)
        .withColumn(label, F.coalesce("_merged", label))
        .drop("_merged")
    )
