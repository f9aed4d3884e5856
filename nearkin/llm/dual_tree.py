"""Assign integer points to their nearest centroids with a dual-tree algorithm (based on Curtin, 2017).

The point tree and centroid tree are traversed together. Two nodes' bounding boxes bound all distances between them,
so a centroid node is pruned for a point node once another is guaranteed to be closer. A point node with a single
candidate left is assigned in bulk using its precomputed sums. Point distances are computed only for unresolved
leaves, in exact integer arithmetic.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass, fields
from io import BytesIO
from typing import NamedTuple

import numpy as np

from nearkin.llm.arrays import ranges

LEAF_POINTS = 16
MAX_DISTANCE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class KdTree:
    """A complete k-d tree that splits at the median of the widest dimension. Node n has children 2n and 2n + 1.

    Leaves are padded to equal size with copies of the last point. Padding is indexed after the real points and
    excluded from the sums.

    Attributes:
        rows, points: The indices and coordinates of the points in each leaf.
        low, high: The bounding box of each node. Node 1 is the root, and node 0 is unused.
        sums: The coordinate sums of each node's points, followed by the point count.
    """

    rows: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, leaf_size: int = LEAF_POINTS) -> KdTree:
        """Build a tree from at least one point. Coordinates must fit in 32 bits."""
        points, n_points = points.astype(np.int32), len(points)
        depth = ((n_points - 1) // leaf_size).bit_length()
        order = np.arange(n_points + -n_points % 2**depth, dtype=np.int32)
        for level in range(depth):
            order = order.reshape(2**level, -1)
            coords = points.T.take(order, axis=1, mode="clip")
            split_coords = coords[
                np.ptp(coords, axis=2).argmax(axis=0), np.arange(len(order))
            ]
            order = np.take_along_axis(order, split_coords.argsort(), axis=1)
        order = order.reshape(2**depth, -1)
        leaves = points.take(order, axis=0, mode="clip")
        is_valid = (order < n_points)[..., None]

        def aggregate_nodes(values: np.ndarray, merge: np.ufunc) -> np.ndarray:
            levels = [merge.reduce(values, axis=1)]
            while len(levels[-1]) > 1:
                levels.append(merge(levels[-1][0::2], levels[-1][1::2]))
            return np.concatenate([levels[-1], *reversed(levels)])

        sums = aggregate_nodes(
            np.concatenate([leaves * is_valid, is_valid], axis=2, dtype=np.int64),
            np.add,
        )
        return cls(
            order,
            leaves,
            aggregate_nodes(leaves, np.minimum),
            aggregate_nodes(leaves, np.maximum),
            sums,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> KdTree:
        """Deserialise a tree written by :meth:`to_bytes`."""
        stream = BytesIO(data)
        return cls(*(np.load(stream) for _ in fields(cls)))

    def to_bytes(self) -> bytes:
        """Serialise the tree's arrays in field order."""
        stream = BytesIO()
        for array in astuple(self):
            np.save(stream, array)
        return stream.getvalue()


class Assignment(NamedTuple):
    """The nearest centroid for each point, and the coordinate sums and point count for each centroid."""

    nearest: np.ndarray
    sums: np.ndarray


def assign_nearest(tree: KdTree, centroids: np.ndarray) -> Assignment:
    """Assign each point to its nearest centroid by squared Euclidean distance, breaking ties by lowest index."""
    n_leaves = len(tree.rows)
    n_points = tree.sums[1, -1]
    labels = np.zeros(tree.rows.shape, np.int64)
    sums = np.zeros((len(centroids), tree.sums.shape[1]), np.int64)
    (nodes, node_labels), (leaves, candidates) = _descend(tree, centroids)

    np.add.at(sums, node_labels, tree.sums[nodes])
    leaf_counts = n_leaves >> np.log2(nodes).astype(np.int64)
    labels[ranges(nodes * leaf_counts - n_leaves, leaf_counts)] = np.repeat(
        node_labels, leaf_counts
    )[:, None]

    unresolved_leaves, inverse = np.unique(leaves, return_inverse=True)
    points = tree.points[unresolved_leaves].astype(np.int64)
    distances = np.full((len(centroids), *points.shape[:2]), MAX_DISTANCE)
    for centroid_id, centroid in enumerate(centroids):
        leaf_indices = inverse[candidates == centroid_id]
        # Omit the point's squared norm, since it is the same for every centroid.
        distances[centroid_id, leaf_indices] = centroid @ centroid - 2 * (
            points[leaf_indices] @ centroid
        )
    labels[unresolved_leaves] = distances.argmin(axis=0)

    is_valid = tree.rows[unresolved_leaves] < n_points
    valid_labels = labels[unresolved_leaves][is_valid]
    for total, values in zip(sums.T, [*points[is_valid].T, 1], strict=True):
        np.add.at(total, valid_labels, values)
    nearest = np.zeros(tree.rows.size, np.int64)
    nearest[tree.rows] = labels
    return Assignment(nearest[:n_points], sums)


def _descend(tree: KdTree, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Traverse both trees and return resolved (node, centroid) pairs and unresolved (leaf, candidate) pairs."""
    unique_centroids, centroid_ids = np.unique(centroids, axis=0, return_index=True)
    ref_tree = KdTree.of(unique_centroids, 1)
    n_leaves = len(tree.rows)
    n_ref_leaves = len(ref_tree.rows)
    # Centroid index for each reference node, or -1 if the node contains more than one centroid.
    ref_labels = np.append(
        np.full(n_ref_leaves, -1), centroid_ids.take(ref_tree.rows, mode="clip")
    )
    for node in range(n_ref_leaves - 1, 0, -1):
        ref_labels[node] = (
            ref_labels[2 * node]
            if ref_labels[2 * node] == ref_labels[2 * node + 1]
            else -1
        )

    nodes = np.ones(1, np.int64)
    ref_nodes = np.ones(1, np.int64)
    assigned = []
    upper_bounds, min_label, max_label = (
        np.full(2 * n_leaves, fill) for fill in (MAX_DISTANCE, MAX_DISTANCE, -1)
    )
    while True:
        gap_below = ref_tree.low[ref_nodes] - tree.high[nodes]
        gap_above = tree.low[nodes] - ref_tree.high[ref_nodes]
        np.minimum.at(
            upper_bounds, nodes, _squared_norms(np.minimum(gap_below, gap_above))
        )
        is_candidate = (
            _squared_norms(np.maximum(np.maximum(gap_below, gap_above), 0))
            <= upper_bounds[nodes]
        )
        nodes = nodes[is_candidate]
        ref_nodes = ref_nodes[is_candidate]
        np.minimum.at(min_label, nodes, ref_labels[ref_nodes])
        np.maximum.at(max_label, nodes, ref_labels[ref_nodes])
        is_resolved = (min_label[nodes] >= 0) & (min_label[nodes] == max_label[nodes])
        assigned.append(np.unique(nodes[is_resolved]))
        nodes = nodes[~is_resolved]
        ref_nodes = ref_nodes[~is_resolved]

        split_points = (nodes < n_leaves).any()
        split_centroids = (ref_nodes < n_ref_leaves).any()
        if split_points:
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            ref_nodes = np.tile(ref_nodes, 2)
        if split_centroids:
            nodes = np.tile(nodes, 2)
            ref_nodes = np.concatenate([2 * ref_nodes, 2 * ref_nodes + 1])
        if not (split_points or split_centroids):
            resolved = np.concatenate(assigned)
            return np.stack([resolved, min_label[resolved]]), np.stack(
                [nodes - n_leaves, ref_labels[ref_nodes]]
            )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.int64)
