"""Group near-duplicates in a bounded sample that fits in a single task."""

from __future__ import annotations

import numpy as np

from nearkin.llm.arrays import row_sums
from nearkin.llm.block_max import Postings, SparseRows

# Two texts are near-duplicates if the Jaccard similarity of their terms is at least this percentage.
SIMILARITY_PERCENT = 70
# Percentage of a text's terms probed for candidates. It exceeds the share that a near-duplicate can be missing.
PROBED_PERCENT = 40


def group_near_duplicates(texts: SparseRows, n_terms: int) -> np.ndarray:
    """Return, for each text, the index of the first text in its group.

    Uses greedy leader clustering: each unassigned text in turn forms a group with its unassigned near-duplicates, so
    a cluster is compared with one text rather than pairwise. It is fastest when rare terms have the highest ids.
    """
    postings = Postings.of(texts)
    sizes = np.diff(texts.bounds)
    groups = np.full(len(texts), -1)
    term_mask = np.zeros(n_terms, bool)
    for leader, size in enumerate(sizes.tolist()):
        if groups[leader] >= 0:
            continue
        groups[leader], terms = (
            leader,
            texts.terms[texts.bounds[leader] : texts.bounds[leader + 1]],
        )
        n_skipped = size * (100 - PROBED_PERCENT) // 100
        row_ids, hits = np.unique(
            postings.read(postings.terms.searchsorted(terms[n_skipped:]))[1],
            return_counts=True,
        )
        row_ids = row_ids[
            (100 * (hits + n_skipped) >= SIMILARITY_PERCENT * size)
            & (groups[row_ids] < 0)
        ]
        if len(row_ids):
            candidates, term_mask[terms] = texts.take(row_ids), True
            overlaps = row_sums(term_mask[candidates.terms], candidates.bounds)
            groups[
                row_ids[
                    100 * overlaps
                    >= SIMILARITY_PERCENT * (size + sizes[row_ids] - overlaps)
                ]
            ] = leader
            term_mask[terms] = False
    return groups
