"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), built and searched one level at a time.

A node's children are keyed by their Hamming distance to it, and all nodes in a child's subtree share that distance. By
the triangle inequality, a search at distance d from a node only needs to follow edges from d - radius to d + radius.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from nearkin.llm.arrays import sizes_to_bounds, ranges

BITS = 64
# ``UP_TO[d]`` selects the bits of ``BkTree.edges`` for distances up to and including ``d``.
UP_TO = np.array([2**distance - 1 for distance in range(BITS + 1)], np.uint64)


@dataclass(frozen=True)
class BkTree:
    """A BK-tree stored in breadth-first order, with each node's children sorted by distance.

    Attributes:
        fingerprints: The unsigned fingerprint of each node.
        edges: For each node, bit ``d - 1`` is set if it has a child at distance ``d``.
    """

    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> BkTree:
        """Build a tree from distinct fingerprints, equivalent to inserting them in order."""
        nodes = fingerprints.copy()
        edges = np.zeros(len(fingerprints), np.uint64)
        pending, n_nodes = fingerprints[1:], 1
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            slots = parents * BITS + np.bitwise_count(pending ^ nodes[parents]) - 1
            unique_slots, first_idx, inverse = np.unique(
                slots, return_index=True, return_inverse=True
            )
            np.bitwise_or.at(
                edges,
                unique_slots // BITS,
                np.uint64(1) << (unique_slots % BITS).astype(np.uint64),
            )
            nodes[n_nodes : n_nodes + len(unique_slots)] = pending[first_idx]
            pending = np.delete(pending, first_idx)
            parents = np.delete(n_nodes + inverse, first_idx)
            n_nodes += len(unique_slots)
        return cls(nodes, edges)

    @classmethod
    def from_bytes(cls, data: bytes) -> BkTree:
        """Deserialize a tree written by :meth:`to_bytes`."""
        return cls(*np.frombuffer(data, "<u8").reshape(2, -1))

    def to_bytes(self) -> bytes:
        """Serialize the tree using 16 bytes per node."""
        return np.stack([self.fingerprints, self.edges]).astype("<u8").tobytes()

    def search(self, probes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and node indices of all matches within Hamming distance ``radius``."""
        first_children = sizes_to_bounds(np.bitwise_count(self.edges))[:-1] + 1
        lower_masks, upper_masks = (
            UP_TO.take(np.arange(BITS + 1) + step, mode="clip")
            for step in (-radius - 1, radius)
        )
        probe_idx = np.arange(len(probes) if len(self.edges) else 0)
        nodes = np.zeros_like(probe_idx)
        matches = [np.zeros((2, 0), np.int64)]
        while len(probe_idx):
            distances = np.bitwise_count(probes[probe_idx] ^ self.fingerprints[nodes])
            match_idx = np.flatnonzero(distances <= radius)
            matches.append(np.stack([probe_idx[match_idx], nodes[match_idx]]))
            edges = self.edges[nodes] & upper_masks[distances]
            active = np.flatnonzero(edges > lower_masks[distances])
            n_skipped = np.bitwise_count(edges[active] & lower_masks[distances[active]])
            n_followed = np.bitwise_count(edges[active]) - n_skipped
            nodes = ranges(first_children[nodes[active]] + n_skipped, n_followed)
            probe_idx = np.repeat(probe_idx[active], n_followed)
        return tuple(np.concatenate(matches, axis=1))
