"""Distributed connected components for graphs of any size and topology.

Alternating large-star and small-star steps (Kiveris et al., 2014) reduce each component to a star
centered on its smallest node. Each step is a partial aggregation and a join, so a node's neighbors are never
collected in one place. Before each iteration, tasks contract the edges in their own partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.session import materialize

# Tasks emit one row per linked node instead of individual pairs: the smallest node reachable within
# the task, and the number of rows represented by the node's neighbors.
LINKED_NODES_SCHEMA = "node long, root long, n_links long"

_EDGE_BATCH_SIZE = 1_000_000


def find_local_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray, roots: np.ndarray | None = None
) -> np.ndarray:
    """Map nodes 0 to ``num_nodes - 1`` to the smallest node reachable via these edges and any existing ``roots``."""
    roots = np.arange(num_nodes) if roots is None else roots
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_linked_batch(
    ids: np.ndarray, roots: np.ndarray, n_links: np.ndarray
) -> pa.RecordBatch:
    """Build a ``LINKED_NODES_SCHEMA`` batch for nodes that have links. ``roots`` holds indices into ``ids``."""
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    has_links = n_links > 0
    return pa.record_batch(
        {
            "node": ids[has_links],
            "root": min_ids[roots[has_links]],
            "n_links": n_links[has_links],
        }
    )


def assign_component_ids(
    duplicate_groups: DataFrame, linked_nodes: DataFrame
) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to exact-duplicate groups, each a ``node`` with a ``copies`` count.

    ``linked_nodes`` holds the ``LINKED_NODES_SCHEMA`` rows from all tasks. Duplicates in a group also count as links.
    """
    linked_nodes = materialize(linked_nodes)
    link_counts = linked_nodes.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_components = link_counts.join(
        connected_components(linked_nodes.select("node", "root")), "node", "left"
    )
    component_cols = {
        "component_id": F.coalesce("root", "node"),
        "n_links": F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1,
    }
    return (
        duplicate_groups.join(node_components, "node", "left")
        .withColumns(component_cols)
        .drop("root")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with the smallest ID in its component as ``root``.

    Root nodes do not get a row of their own.
    """
    edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    while True:
        edges = materialize(
            edges.where("node != root")
            .distinct()
            .mapInArrow(_contract_partition, "node long, root long")
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _get_min_neighbors(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's smallest neighbor.

    The lookup side is materialized first because Spark only splits a skewed join key if the stage has no aggregation.
    """
    joined_edges = edges.join(
        materialize(_get_min_neighbors(edges, "root")), "root", "left"
    )
    return joined_edges.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.join(_get_min_neighbors(edges, "node"), "node").select(
        new_node.alias("node"), F.col("lowest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, is_leaf)")
    node_roles = endpoints.groupBy("id").agg(
        F.sum("is_leaf").alias("roots"), (F.min("is_leaf") == 0).alias("is_root")
    )
    return node_roles.where("roots > if(is_root, 0, 1)").count() == 0


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_buffer, num_edges = [], 0
    for batch in batches:
        edge_buffer.append(
            np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        )
        num_edges += len(batch)
        if num_edges >= _EDGE_BATCH_SIZE:
            yield _build_star_edges(np.hstack(edge_buffer))
            edge_buffer, num_edges = [], 0
    if num_edges:
        yield _build_star_edges(np.hstack(edge_buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(edges, return_inverse=True)
    roots = nodes[find_local_roots(len(nodes), *node_indices.reshape(edges.shape))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )
