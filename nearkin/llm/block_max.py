"""Exact nearest neighbour search over sparse vectors with a block-max inverted index (Ding and Suel, 2011).

Short postings lists are scanned in full, since computing upper bounds for them would cost as much. Long lists are
split into blocks that store their maximum value, and a query skips blocks whose upper bound cannot reach its top k.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearkin.llm.arrays import (
    binary_array,
    sizes_to_bounds,
    to_ragged_bytes,
    ranges,
    sizes_to_row_indices,
    flag_run_starts,
)

BLOCK_SIZE = 128
# A postings list is long if it contains more than this fraction of the vectors.
LONG_LIST_FRACTION = 1 / 25
# Floating-point rounding can leave an upper bound slightly below a score that it should equal.
ROUNDING_TOLERANCE = 1e-9
# Limits search memory. Each query uses one cell per vector and one per long list.
CELLS_PER_BATCH = 1 << 22
# Short lists read per batch, chosen so that their postings fit in the CPU cache.
LISTS_PER_BATCH = 1024
POSTING_DTYPE = np.dtype([("vector", np.int32), ("value", np.float32)])


@dataclass(frozen=True)
class SparseRows:
    """Non-negative sparse vectors in CSR layout, with ``terms`` in ascending order within each row."""

    terms: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lists(cls, terms: pa.Array, values: pa.Array) -> SparseRows:
        """Build sparse rows from Arrow list arrays of terms and values."""
        flattened = (pc.list_flatten(column).to_numpy() for column in (terms, values))
        return cls(*flattened, sizes_to_bounds(pc.list_value_length(terms).to_numpy()))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each entry."""
        return sizes_to_row_indices(np.diff(self.bounds))

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index, in the given order."""
        starts = self.bounds[rows]
        stops = self.bounds[rows + 1]
        spans = [slice(0), *map(slice, starts.tolist(), stops.tolist())]
        terms, values = (
            np.concatenate([entries[span] for span in spans])
            for entries in (self.terms, self.values)
        )
        return SparseRows(terms, values, sizes_to_bounds(stops - starts))

    def distinct(self) -> tuple[SparseRows, np.ndarray]:
        """Return the deduplicated rows, sorted so that shared term prefixes are adjacent, and the inverse indices."""
        terms = self.terms.astype(">u4")
        keys = [
            (terms[a:b].tobytes(), self.values[a:b].tobytes())
            for a, b in pairwise(self.bounds.tolist())
        ]
        key_to_idx = {key: idx for idx, key in enumerate(sorted(set(keys)))}
        inverse = np.array([key_to_idx[key] for key in keys], np.int64)
        return self.take(np.unique(inverse, return_index=True)[1]), inverse


@dataclass(frozen=True)
class Postings:
    """An inverted index that maps each of the vectors' ``terms`` to ragged ``rows`` and their ``values``."""

    n_vectors: int
    terms: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: SparseRows) -> Postings:
        """Build the postings lists for the given vectors."""
        order = np.argsort(vectors.terms, kind="stable")
        starts = np.flatnonzero(flag_run_starts(vectors.terms[order]))
        rows = np.arange(len(vectors), dtype=np.min_scalar_type(len(vectors))).repeat(
            np.diff(vectors.bounds)
        )
        terms = vectors.terms[order[starts]]
        bounds = np.append(starts, len(order))
        return cls(
            len(vectors),
            terms.astype(np.int32),
            bounds.astype(np.int32),
            rows[order],
            vectors.values[order],
        )

    def read(self, list_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lengths of the selected lists, and the vector ids and values of all their postings."""
        sizes = self.bounds[list_idx + 1] - self.bounds[list_idx]
        posting_idx = ranges(self.bounds[list_idx], sizes)
        return sizes, self.rows.take(posting_idx), self.values.take(posting_idx)


class _SearchLists(NamedTuple):
    """The postings of an index, in a layout optimized for search.

    Attributes:
        columns: Each term's index among the long lists, or -1 if its list is short.
        short: The short lists merged across blocks, with empty entries for the remaining terms. Each is a contiguous
            buffer of ``POSTING_DTYPE`` records, so reading it takes a single copy.
        long: Each block's part of the long lists, as the flat indices and values of a list-by-vector matrix.
        maxima: The maximum value of each long list in each block.
    """

    columns: np.ndarray
    short: pa.Array
    long: list[tuple[np.ndarray, np.ndarray]]
    maxima: np.ndarray


class BlockMaxIndex:
    """An inverted index split into blocks of consecutive vectors, with per-block maximum values for pruning.

    Blocks are independent, so separate tasks can build them. Among vectors that share an id in ``groups``,
    a search returns only the highest-scoring one.
    """

    def __init__(
        self, blocks: Sequence[Postings], n_terms: int, groups: np.ndarray | None = None
    ) -> None:
        self._blocks, self._n_terms = blocks, n_terms
        self._firsts = sizes_to_bounds(
            np.array([block.n_vectors for block in blocks], np.int64)
        )
        groups = np.arange(self._firsts[-1]) if groups is None else groups
        _, groups, sizes = np.unique(groups, return_inverse=True, return_counts=True)
        # Vectors in singleton groups and missing vectors both map to group -1.
        self._groups = np.append(np.where(sizes[groups] > 1, groups, -1), -1)

    @classmethod
    def of(
        cls, vectors: SparseRows, n_terms: int, block_size: int = BLOCK_SIZE
    ) -> BlockMaxIndex:
        """Build an index from in-memory vectors."""
        block_rows = np.split(
            np.arange(len(vectors)), range(block_size, len(vectors), block_size)
        )
        return cls([Postings.of(vectors.take(rows)) for rows in block_rows], n_terms)

    @cached_property
    def _lists(self) -> _SearchLists:
        lengths = np.zeros(self._n_terms, np.int64)
        for block in self._blocks:
            lengths[block.terms] += np.diff(block.bounds)
        is_long = lengths > max(self._firsts[-1], BLOCK_SIZE) * LONG_LIST_FRACTION
        columns = np.where(is_long, is_long.cumsum() - 1, -1).astype(np.int32)
        bounds = sizes_to_bounds(lengths * ~is_long)
        postings = np.zeros(bounds[-1], POSTING_DTYPE)
        write_offsets = bounds[:-1].copy()
        rows = postings["vector"]
        values = postings["value"]
        long_lists = []
        maxima = np.zeros((is_long.sum(), len(self._blocks)))
        for block_idx, block in enumerate(self._blocks):
            sizes = np.diff(block.bounds)
            is_short_list = ~is_long[block.terms]
            block_cols = columns[block.terms].repeat(sizes)
            is_short = is_short_list.repeat(sizes)
            write_idx = ranges(
                write_offsets[block.terms[is_short_list]], sizes[is_short_list]
            )
            rows[write_idx], values[write_idx] = (
                self._firsts[block_idx] + block.rows[is_short],
                block.values[is_short],
            )
            write_offsets[block.terms] += sizes
            long_lists.append(
                (
                    block_cols[~is_short] * block.n_vectors + block.rows[~is_short],
                    block.values[~is_short],
                )
            )
            np.maximum.at(
                maxima[:, block_idx],
                block_cols[~is_short],
                block.values[~is_short].astype(np.float64),
            )
        return _SearchLists(
            columns,
            binary_array(postings.view(np.uint8), bounds * POSTING_DTYPE.itemsize),
            long_lists,
            maxima,
        )

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the ``k`` vectors with the highest positive dot product for each query.

        Results are sorted by descending score, with ties broken by lowest id, and padded with id -1 and score 0.
        """
        top_ids = np.full((len(queries), k), -1)
        top_scores = np.zeros((len(queries), k))
        if self._firsts[-1] and len(queries):
            n_cells = len(queries) * (self._firsts[-1] + len(self._lists.maxima))
            for batch in np.array_split(
                np.arange(len(queries)),
                min(n_cells // CELLS_PER_BATCH + 1, len(queries)),
            ):
                top_ids[batch], top_scores[batch] = self._search(queries.take(batch), k)
        return top_ids, top_scores

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query, scan the block with the highest upper bound, then any that can still change its top k."""
        weights, partial_scores = self._read_short(queries)
        upper_bounds = (
            np.maximum.reduceat(partial_scores, self._firsts[:-1], axis=1)
            + weights @ self._lists.maxima
        )
        top_ids = np.full((len(queries), k), -1)
        top_scores = np.zeros((len(queries), k))
        is_top_block = upper_bounds.argmax(axis=1)[:, None] == np.arange(
            len(self._blocks)
        )
        for pass_bounds in (upper_bounds * is_top_block, upper_bounds * ~is_top_block):
            for block in np.argsort(-pass_bounds.sum(axis=0)):
                active = np.flatnonzero(
                    (pass_bounds[:, block] > 0)
                    & (pass_bounds[:, block] + ROUNDING_TOLERANCE >= top_scores[:, -1])
                )
                if len(active):
                    start, stop = self._firsts[block : block + 2]
                    scores = partial_scores[active, start:stop] + self._read_long(
                        weights[active], block
                    )
                    rows, offsets = np.nonzero(
                        (scores >= top_scores[active, -1:]) & (scores > 0)
                    )
                    self._keep_best(
                        top_ids,
                        top_scores,
                        active[rows],
                        start + offsets,
                        scores[rows, offsets],
                    )
        return top_ids, top_scores

    def _read_short(self, queries: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's long-list weights and its partial dot products with all vectors over the short lists."""
        columns = self._lists.columns[queries.terms]
        rows = queries.rows()
        n_vectors = self._firsts[-1]
        long_idx = np.flatnonzero(columns >= 0)
        short_idx = np.flatnonzero(columns < 0)
        weights = np.zeros((len(queries), len(self._lists.maxima)))
        partial_scores = np.zeros((len(queries), n_vectors))
        weights[rows[long_idx], columns[long_idx]] = queries.values[long_idx]
        for batch in np.array_split(short_idx, len(short_idx) // LISTS_PER_BATCH + 1):
            data, bounds = to_ragged_bytes(self._lists.short.take(queries.terms[batch]))
            postings = data.view(POSTING_DTYPE)
            sizes = np.diff(bounds) // POSTING_DTYPE.itemsize
            flat_idx = (rows[batch] * n_vectors).repeat(sizes)
            products = queries.values[batch].astype(np.float64).repeat(sizes)
            flat_idx += postings["vector"]
            products *= postings["value"]
            np.add.at(partial_scores.ravel(), flat_idx, products)
        return weights, partial_scores

    def _read_long(self, weights: np.ndarray, block: int) -> np.ndarray:
        """Return the partial dot products with all vectors in a block over the long lists."""
        flat_idx, values = self._lists.long[block]
        matrix = np.zeros((weights.shape[1], self._blocks[block].n_vectors))
        matrix.ravel()[flat_idx] = values
        return weights @ matrix

    def _keep_best(
        self,
        top_ids: np.ndarray,
        top_scores: np.ndarray,
        rows: np.ndarray,
        vector_ids: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Merge candidates into ``top_ids`` and ``top_scores`` in place. Candidates must be sorted by query row."""
        updated_rows, sizes = np.unique(rows, return_counts=True)
        k = top_ids.shape[1]
        pad_shape = (len(updated_rows), sizes.max(initial=0))
        all_ids = np.hstack([top_ids[updated_rows], np.full(pad_shape, -1)])
        all_scores = np.hstack([top_scores[updated_rows], np.zeros(pad_shape)])
        candidate_idx = sizes_to_row_indices(sizes), ranges(
            np.full(len(sizes), k), sizes
        )
        all_ids[candidate_idx], all_scores[candidate_idx] = vector_ids, scores

        dedup_rows = np.unique(candidate_idx[0][self._groups[vector_ids] >= 0])
        groups = self._groups[all_ids[dedup_rows]]
        order = np.lexsort([all_ids[dedup_rows], -all_scores[dedup_rows], groups])
        groups = np.take_along_axis(groups, order, 1)
        row_idx, ranks = np.nonzero(
            (groups[:, 1:] == groups[:, :-1]) & (groups[:, 1:] >= 0)
        )
        duplicate_idx = dedup_rows[row_idx], order[row_idx, ranks + 1]
        all_ids[duplicate_idx], all_scores[duplicate_idx] = -1, 0

        top_k_idx = np.lexsort([all_ids, -all_scores])[:, :k]
        top_ids[updated_rows] = np.take_along_axis(all_ids, top_k_idx, 1)
        top_scores[updated_rows] = np.take_along_axis(all_scores, top_k_idx, 1)
