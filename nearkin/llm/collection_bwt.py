"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array for many short strings.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). Each iteration extends every string's
suffix by one symbol and inserts it into the sorted suffixes. The partial BWT is stored in a file with one
record per suffix, in sorted order: the preceding symbol and the length of the longest common prefix (LCP)
with the previous suffix. An iteration makes two sequential, block-wise passes over that file and writes a
new one. Shorter strings start in later iterations, so all strings finish in the final one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyarrow.fs import FileSystem

from nearkin.llm.arrays import sizes_to_bounds, ranges

BLOCK_RECORDS = 1 << 18
ALPHABET = np.arange(256, dtype=np.uint8)


@dataclass(frozen=True)
class CollectionIndex:
    """Index over the sorted suffixes of a string collection. The first rows are the empty suffixes.

    Attributes:
        bwt: The symbol preceding each suffix, or 0 if the suffix is a full string.
        lcp: The LCP length of each suffix and the previous one. It never extends past the end of a string.
        string_rows: The row index of each full string.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    string_rows: np.ndarray

    def suffix_rows(self, counts: np.ndarray) -> np.ndarray:
        """Return the row indices of each string's ``counts`` longest suffixes, concatenated in string order."""
        next_suffix_rows = self._one_shorter()
        bounds = sizes_to_bounds(counts)
        rows = np.empty(bounds[-1], next_suffix_rows.dtype)
        string_ids = np.flatnonzero(counts)
        rows[bounds[string_ids]] = self.string_rows[string_ids]
        for offset in range(1, counts.max(initial=0)):
            string_ids = string_ids[counts[string_ids] > offset]
            positions = bounds[string_ids] + offset
            rows[positions] = next_suffix_rows[rows[positions - 1] - len(counts)]
        return rows

    def prefix_classes(self, counts: np.ndarray, length: int) -> np.ndarray:
        """Return a class ID per suffix in :meth:`suffix_rows`, grouping by the first ``length`` symbols."""
        rows = self.suffix_rows(counts)
        return np.cumsum(self.lcp < length, dtype=rows.dtype)[rows]

    def _one_shorter(self) -> np.ndarray:
        """Map each non-empty suffix to the row of the next shorter suffix, using a block-wise counting sort."""
        has_predecessor = np.ones(len(self.bwt), bool)
        has_predecessor[self.string_rows] = False
        blocks = [
            slice(start, start + BLOCK_RECORDS)
            for start in range(0, len(self.bwt), BLOCK_RECORDS)
        ]
        histograms = [
            np.bincount(
                self.bwt[block][has_predecessor[block]], minlength=len(ALPHABET)
            )
            for block in blocks
        ]
        write_offsets = sizes_to_bounds(
            sum(histograms, np.zeros(len(ALPHABET), np.int64))
        )
        next_suffix_rows = np.empty(
            write_offsets[-1], np.min_scalar_type(len(self.bwt))
        )
        for block, counts in zip(blocks, histograms, strict=True):
            rows = np.flatnonzero(has_predecessor[block]) + block.start
            next_suffix_rows[ranges(write_offsets[:-1], counts)] = rows[
                np.argsort(self.bwt[rows], kind="stable")
            ]
            write_offsets[:-1] += counts
        return next_suffix_rows


class _RecordFile:
    """A record file that supports only sequential reads and full rewrites."""

    def __init__(self, folder_uri: str, dtype: np.dtype, block_records: int) -> None:
        self._system, self._folder = FileSystem.from_uri(folder_uri)
        self._dtype = dtype
        self._block_bytes = block_records * dtype.itemsize
        self._path: str | None = None

    def blocks(self) -> Iterator[np.ndarray]:
        if self._path:
            with self._system.open_input_stream(self._path, compression=None) as stream:
                while block := stream.read(self._block_bytes):
                    yield np.frombuffer(block, self._dtype)

    def replace(self, blocks: Iterable[np.ndarray]) -> None:
        path = f"{self._folder}/round-{uuid.uuid4().hex}"
        with self._system.open_output_stream(path, compression=None) as stream:
            for block in blocks:
                stream.write(block)
        self.discard()
        self._path = path

    def discard(self) -> None:
        if self._path:
            self._system.delete_file(self._path)
            self._path = None


def build_index(
    data: np.ndarray,
    bounds: np.ndarray,
    folder_uri: str,
    block_records: int = BLOCK_RECORDS,
) -> CollectionIndex:
    """Index the strings ``data[bounds[i]:bounds[i + 1]]``, using ``folder_uri`` for temporary files."""
    lengths = np.diff(bounds)
    max_length = int(lengths.max(initial=0))
    dtype = np.min_scalar_type(max(max_length, 1) << 8)
    record_file = _RecordFile(folder_uri, dtype, block_records)
    string_ids = rows = np.zeros(0, np.int64)
    try:
        for column in range(max_length, -1, -1):
            symbols = data[bounds[string_ids] + column]
            ranks, prev_lcp, next_lcp, symbol_counts = _scan(record_file.blocks(), rows)
            order = np.argsort(symbols, kind="stable")
            new_ids = np.flatnonzero(lengths == column)
            n_active = len(string_ids) + len(new_ids)

            extended_rows = n_active + sizes_to_bounds(symbol_counts)[symbols] + ranks
            rows = np.concatenate(
                [np.arange(len(string_ids), n_active), extended_rows[order]]
            )
            string_ids = np.concatenate([new_ids, string_ids[order]])
            prev_lcp, next_lcp = (
                np.pad(x[order], (len(new_ids), 0)).astype(dtype) << 8
                for x in (prev_lcp, next_lcp)
            )
            records = (
                prev_lcp | data[bounds[string_ids] + column - 1] if column else prev_lcp
            )
            record_file.replace(_insert(record_file.blocks(), rows, records, next_lcp))
        records = np.concatenate([np.zeros(0, dtype), *record_file.blocks()])
    finally:
        record_file.discard()
    return CollectionIndex(
        records.astype(np.uint8), records >> 8, rows[np.argsort(string_ids)]
    )


def _scan(
    blocks: Iterable[np.ndarray], rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compute the ranks and LCPs needed to extend the suffixes at ``rows`` (ascending) by their BWT symbols.

    Returns each row's rank (the number of earlier rows with the same symbol), the extended suffix's LCP
    with its previous and next neighbours, and the total count of each symbol. The neighbours come from
    the nearest rows with the same symbol, and the new LCP is one plus the minimum LCP in between.
    To allow streaming, each block is prefixed with the last row seen for every symbol, and the rows
    between two carried rows are reduced to their minimum LCP.
    """
    ranks, prev_lcp, next_lcp = np.zeros((3, len(rows)), np.int64)
    rank_offsets = counts = np.zeros(len(ALPHABET), np.int64)
    carried_symbols = carried_lcp = np.zeros(0, np.uint8)
    pending_ids = pending_rows = np.zeros(0, np.int64)
    offset = 0
    for block in blocks:
        start, stop = np.searchsorted(rows, [offset, offset + len(block)])
        query_ids = np.concatenate([pending_ids, np.arange(start, stop)])
        query_rows = np.concatenate(
            [pending_rows, rows[start:stop] + (len(carried_symbols) - offset)]
        )
        symbols = np.concatenate([carried_symbols, block.astype(np.uint8)])
        lcp = np.concatenate([carried_lcp, block >> 8, np.zeros(1, block.dtype)])

        by_symbol = np.argsort(symbols, kind="stable")
        symbol_bounds = np.append(
            np.searchsorted(symbols, ALPHABET, sorter=by_symbol), len(symbols)
        )
        is_query = np.zeros(len(symbols), bool)
        is_query[query_rows] = True
        query_symbols = symbols[query_rows]
        sorted_pos = np.empty_like(query_rows)
        sorted_pos[np.argsort(query_symbols, kind="stable")] = np.flatnonzero(
            is_query.take(by_symbol)
        )

        counts = np.diff(symbol_bounds)
        local_ranks = sorted_pos - symbol_bounds[query_symbols]
        ranks[query_ids] = rank_offsets[query_symbols] + local_ranks
        has_prev = np.flatnonzero(local_ranks)
        has_next = np.flatnonzero(local_ranks + 1 < counts[query_symbols])
        prev_lcp[query_ids[has_prev]] = 1 + _range_minima(
            lcp, by_symbol[sorted_pos[has_prev] - 1], query_rows[has_prev]
        )
        next_lcp[query_ids[has_next]] = 1 + _range_minima(
            lcp, query_rows[has_next], by_symbol[sorted_pos[has_next] + 1]
        )

        last_rows = np.sort(by_symbol[symbol_bounds[1:][counts > 0] - 1])
        carried_symbols = symbols[last_rows]
        carried_lcp = np.minimum.reduceat(lcp, np.append(0, last_rows + 1))[:-1]
        pending_rows = np.flatnonzero(is_query[last_rows])
        pending_ids = query_ids[np.searchsorted(query_rows, last_rows[pending_rows])]
        rank_offsets = rank_offsets + np.maximum(counts - 1, 0)
        offset += len(block)
    return ranks, prev_lcp, next_lcp, rank_offsets + (counts > 0)


def _range_minima(
    values: np.ndarray, after: np.ndarray, through: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range ``(after, through]``, reducing in reverse order to skip the gaps."""
    edges = np.stack([after[::-1], through[::-1]], axis=1).ravel() + 1
    return np.minimum.reduceat(values, edges)[-2::-2]


def _insert(
    blocks: Iterable[np.ndarray],
    rows: np.ndarray,
    records: np.ndarray,
    next_lcp: np.ndarray,
) -> Iterator[np.ndarray]:
    """Insert ``records`` at output positions ``rows`` (ascending) and set each successor's LCP to ``next_lcp``."""
    insertion_points = rows - np.arange(len(rows))
    offset = start = 0
    for block in chain(blocks, [records[:0]]):
        stop = (
            np.searchsorted(insertion_points, offset + len(block))
            if len(block)
            else len(rows)
        )
        positions = rows[start:stop] - (offset + start)
        merged = np.empty(len(block) + len(positions) + 1, records.dtype)
        is_existing = np.ones(len(merged), bool)
        is_existing[positions] = is_existing[-1] = False
        merged[is_existing], merged[positions] = block, records[start:stop]
        merged[positions + 1] = merged[positions + 1] & 0xFF | next_lcp[start:stop]
        yield merged[:-1]
        offset, start = offset + len(block), stop
