"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length encoding with random access.

Each value is split into chunks, low bits first. Level 0 stores the first chunk of every value, level 1 the
second chunk of the values that need one, and so on. Every level except the last has a continuation bitmap
and a rank directory, which stores the number of set bits before each block of that bitmap.
The rank of a value's continuation bit is its index in the next level, so a lookup takes a few small reads
per level and does not decode other values.

The encoding is an array of little-endian 64-bit words: the number of levels, each level's chunk width
and length, and then each level's chunks, bitmap and directory. Chunks never cross a word boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations, pairwise

import numpy as np

from nearkin.llm.arrays import sizes_to_bounds

WORD_DTYPE = np.dtype("<u8")
MAX_LEVELS = 4
# Bitmap words per entry of the rank directory.
RANK_BLOCK_WORDS = 8


def find_optimal_widths(values: np.ndarray, max_levels: int = MAX_LEVELS) -> list[int]:
    """Return the chunk widths that minimize the encoded size, including bitmaps and rank directories."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << bits) for bits in range(1, max_bits)),
    ]

    def estimate_bits(bit_bounds: tuple[int, ...]) -> float:
        chunk_bits = sum(
            counts[low] * 64 / (64 // (high - low))
            for low, high in pairwise(bit_bounds)
        )
        return chunk_bits + sum(counts[low] for low in bit_bounds[:-2]) * (
            1 + 1 / RANK_BLOCK_WORDS
        )

    candidates = (
        (0, *splits, max_bits)
        for n in range(max_levels)
        for splits in combinations(range(1, max_bits), n)
    )
    return [high - low for low, high in pairwise(min(candidates, key=estimate_bits))]


def encode_values(
    values: np.ndarray, widths: Sequence[int] | None = None
) -> np.ndarray:
    """Encode unsigned 32-bit values as 64-bit words. ``widths`` defaults to the optimal chunk widths."""
    widths = find_optimal_widths(values) if widths is None else widths
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"a value needs more than {sum(widths)} bits")
    header, body = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        body.append(_pack(values & np.uint32((1 << width) - 1), width))
        if level < len(widths):
            values = values >> np.uint32(width)
            has_next = values > 0
            bitmap = np.packbits(
                np.pad(has_next, (0, -len(values) % 64)), bitorder="little"
            ).view(WORD_DTYPE)
            body += [
                bitmap,
                sizes_to_bounds(np.bitwise_count(bitmap))[:-1:RANK_BLOCK_WORDS].astype(
                    WORD_DTYPE
                ),
            ]
            values = values[np.flatnonzero(has_next)]
    return np.concatenate([np.array(header, WORD_DTYPE), *body])


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    slots = np.pad(chunks, (0, -len(chunks) % (64 // width))).reshape(-1, 64 // width)
    words = np.zeros(len(slots), WORD_DTYPE)
    for slot_idx, slot in enumerate(slots.T):
        words |= slot.astype(WORD_DTYPE) << np.uint64(slot_idx * width)
    return words


class CodeReader:
    """Random access to encoded values through ``read_words(first, count)``, which may read from a file."""

    def __init__(self, read_words: Callable[[int, int], np.ndarray]) -> None:
        self._read = read_words
        n_levels = int(read_words(0, 1)[0])
        level_headers = read_words(1, 2 * n_levels).reshape(-1, 2).tolist()
        self._size = level_headers[0][1]
        self._levels = []
        chunks_offset = 1 + 2 * n_levels
        for width, size in level_headers:
            bitmap_offset = chunks_offset + _groups(size, 64 // width)
            directory_offset = bitmap_offset + _groups(size, 64)
            self._levels.append((width, chunks_offset, bitmap_offset, directory_offset))
            chunks_offset = directory_offset + _groups(size, 64 * RANK_BLOCK_WORDS)

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, position: int) -> int:
        return int(self.read(position, position + 1)[0])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in ``[start, stop)``. They are contiguous, so each level needs only one rank query."""
        if not 0 <= start <= stop <= self._size:
            raise IndexError(f"{start} to {stop} is not within {self._size} values")
        return self._read_level(0, int(start), int(stop - start))

    def _read_level(self, level: int, start: int, count: int) -> np.ndarray:
        if not count:
            return np.zeros(0, np.uint32)
        width, chunks_offset, bitmap_offset, directory_offset = self._levels[level]
        first_word, n_skipped = divmod(start, 64 // width)
        words = self._read(
            chunks_offset + first_word, _groups(n_skipped + count, 64 // width)
        )
        slots = np.empty((len(words), 64 // width), np.uint32)
        for slot_idx, slot in enumerate(slots.T):
            slot[:] = words >> np.uint64(slot_idx * width)
        values = slots.ravel()[n_skipped : n_skipped + count] & np.uint32(
            (1 << width) - 1
        )
        if level + 1 < len(self._levels):
            block_idx, n_skipped = divmod(start, 64 * RANK_BLOCK_WORDS)
            bitmap = self._read(
                bitmap_offset + block_idx * RANK_BLOCK_WORDS,
                _groups(n_skipped + count, 64),
            )
            bits = np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
            rank = int(self._read(directory_offset + block_idx, 1)[0]) + int(
                np.count_nonzero(bits[:n_skipped])
            )
            continued_idx = np.flatnonzero(bits[n_skipped : n_skipped + count])
            values[continued_idx] |= self._read_level(
                level + 1, rank, len(continued_idx)
            ) << np.uint32(width)
        return values


def _groups(size: int, group_size: int) -> int:
    return (size + group_size - 1) // group_size
