"""Boosted-tree models represented as plain data and scored as Spark columns."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlens.schema import FEATURES


class Node(NamedTuple):
    """A tree node. Splits route to ``left_no`` if the feature is at most ``threshold``; leaves have no feature."""

    tree_no: int
    node_no: int
    feature: str | None
    threshold: float | None
    left_no: int | None
    right_no: int | None
    leaf_value: float | None


@dataclass(frozen=True)
class TreeModel:
    """An ensemble of trees, each rooted at node 0. The risk score is the sigmoid of the summed leaf values."""

    nodes: tuple[Node, ...]
    name: str | None = None
    version: int | None = None
    features: tuple[str, ...] = FEATURES

    @classmethod
    def from_rows(
        cls,
        nodes: Iterable[Sequence],
        name: str | None = None,
        version: int | None = None,
    ) -> "TreeModel":
        return cls(tuple(sorted(Node(*node) for node in nodes)), name, version)

    def risk(self, overrides: Mapping[str, Column] | None = None) -> Column:
        """Return the anomaly probability from the feature columns, applying any ``overrides``."""
        return 1 / (1 + F.exp(-self.margin(overrides)))

    def margin(self, overrides: Mapping[str, Column] | None = None) -> Column:
        """Return the raw margin: the sum of the predicted leaf values across all trees.

        The trees are evaluated on Arrow batches. A single SQL expression would exceed the JVM's
        method size limit for JIT compilation and run about ten times slower.
        """
        names = self.features
        trees = to_postorder(self.nodes)
        thresholds = [
            np.unique([node.threshold for node in self.nodes if node.feature == name])
            for name in names
        ]

        def predict_margin(*columns: pa.Array) -> pa.Array:
            values = [column.to_numpy(zero_copy_only=False) for column in columns]
            # Rows in the same threshold bins reach the same leaves, so score one row per bin combination.
            bin_indices = [
                np.searchsorted(edges, column)
                for edges, column in zip(thresholds, values)
            ]
            cell_ids = np.ravel_multi_index(
                bin_indices, [len(edges) + 1 for edges in thresholds]
            )
            _, unique_idx, inverse_idx = np.unique(
                cell_ids, return_index=True, return_inverse=True
            )
            margins = sum_leaf_values(
                trees,
                {name: column[unique_idx] for name, column in zip(names, values)},
                len(unique_idx),
            )
            return pa.array(margins[inverse_idx])

        inputs = [
            (overrides or {}).get(name, F.col(name)).cast("double") for name in names
        ]
        # Mark the UDF as nondeterministic so Spark does not duplicate the call in every filter on the risk.
        return F.arrow_udf(predict_margin, "double").asNondeterministic()(*inputs)


def to_postorder(nodes: Sequence[Node]) -> list[list[tuple]]:
    """Return each tree's nodes in postorder: left subtree, right subtree, then the split node."""
    nodes_by_id = {(node.tree_no, node.node_no): node for node in nodes}
    trees = []
    for root in (node for node in nodes if node.node_no == 0):
        reverse_postorder, stack = [], [root]
        while stack:
            node = stack.pop()
            reverse_postorder.append((node.feature, node.threshold, node.leaf_value))
            if node.feature is not None:
                stack += [
                    nodes_by_id[node.tree_no, node.left_no],
                    nodes_by_id[node.tree_no, node.right_no],
                ]
        trees.append(reverse_postorder[::-1])
    return trees


def sum_leaf_values(
    trees: list[list[tuple]], values: Mapping[str, np.ndarray], n_rows: int
) -> np.ndarray:
    """Sum each row's predicted leaf values across the trees returned by :func:`to_postorder`."""
    total = np.zeros(n_rows)
    for tree in trees:
        leaf_values = np.array(
            [leaf_value for feature, _, leaf_value in tree if feature is None]
        )
        total += leaf_values.take(
            predict_leaf_labels(tree, range(len(leaf_values)), values, n_rows)
        )
    return total


def predict_leaf_labels(
    tree: list[tuple],
    labels: Sequence[int],
    values: Mapping[str, np.ndarray],
    n_rows: int,
) -> np.ndarray:
    """Return the label of each row's predicted leaf. ``labels`` lists the leaf labels from left to right.

    Branchless selection between small integers is several times faster than ``np.where`` on the leaf values.
    """
    stack = []
    label_iter = iter(np.array(labels, np.min_scalar_type(max(labels))))
    for feature, threshold, _ in tree:
        if feature is None:
            stack.append(next(label_iter))
        else:
            right, left = stack.pop(), stack.pop()
            stack.append(
                right ^ ((left ^ right) * (values[feature] <= threshold).view(np.uint8))
            )
    return np.broadcast_to(stack.pop(), n_rows)
