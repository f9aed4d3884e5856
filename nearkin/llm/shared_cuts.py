"""Find the token boundaries shared by two tokenizations of the same bytes, using divide and conquer.

Each interval between two shared boundaries is split at a shared boundary near its midpoint, found by binary search,
and both halves are split in turn. An interval that cannot be split is a leaf: one *group* of tokens. Intervals are
processed iteratively, one depth at a time across all texts in a batch, so no text can overflow the call stack.
"""

from __future__ import annotations

import numpy as np


def find_shared_boundaries(
    ends_a: np.ndarray, ends_b: np.ndarray, bounds_a: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cumulative token counts of A and B at the end of each group, in order.

    ``ends_a`` and ``ends_b`` are ascending byte offsets. ``bounds_a`` splits A's tokens into texts, and
    each text must also end on a token boundary in B.
    """
    non_empty = np.flatnonzero(np.diff(bounds_a))
    starts = bounds_a[non_empty]
    stops = bounds_a[non_empty + 1]
    # Maps each shared boundary's token position in A to its token position in B.
    boundaries_b = np.zeros(len(ends_a) + 1, np.int64)
    boundaries_b[stops] = ends_b.searchsorted(ends_a[stops - 1]) + 1
    while len(starts):
        splittable = np.flatnonzero(
            (stops - starts > 1) & (boundaries_b[stops] - boundaries_b[starts] > 1)
        )
        starts = starts[splittable]
        stops = stops[splittable]
        pivots_a, pivots_b = _cut_near_middle(ends_a, ends_b, starts, stops)
        split_intervals = np.flatnonzero(pivots_a)
        pivots = pivots_a[split_intervals]
        boundaries_b[pivots] = pivots_b[split_intervals]
        starts = np.column_stack([starts[split_intervals], pivots]).ravel()
        stops = np.column_stack([pivots, stops[split_intervals]]).ravel()
    boundaries_a = np.flatnonzero(boundaries_b)
    return boundaries_a, boundaries_b[boundaries_a]


def _cut_near_middle(
    ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shared boundary inside each interval of A, as token positions in A and B, or zeros if there is none.

    Probes A's end offsets against B's from the midpoint outwards, doubling the search window on each iteration.
    """
    boundaries_a, boundaries_b = np.zeros((2, len(starts)), np.int64)
    active, n_probed = np.arange(len(starts)), 0
    while len(active):
        probes = np.arange(n_probed, max(2 * n_probed, 1))
        deltas = np.where(probes % 2, (probes + 1) // 2, -probes // 2)
        first, last = starts[active], stops[active] - 2
        indices_a = np.clip(
            ((first + last) >> 1) + deltas[:, None], first, last
        ).ravel()
        offsets = ends_a[indices_a]
        indices_b = ends_b.searchsorted(offsets)
        matches = np.flatnonzero(ends_b[indices_b] == offsets)
        intervals = np.tile(active, len(probes))[matches]
        # If an interval has several matches, take the rightmost, which is the same boundary in A and B.
        np.maximum.at(boundaries_a, intervals, indices_a[matches] + 1)
        np.maximum.at(boundaries_b, intervals, indices_b[matches] + 1)
        n_probed += len(probes)
        active = active[(boundaries_a[active] == 0) & (last - first >= n_probed)]
    return boundaries_a, boundaries_b
