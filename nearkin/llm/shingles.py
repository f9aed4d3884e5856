"""Compute sets of word shingles, as 64-bit hashes, for the Jaccard similarity join."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from nearkin.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    list_array,
    lists_by_row,
    ranges,
    sizes_to_row_indices,
    flag_run_starts,
)
from nearkin.llm.batches import Columns, TextBatch, WordSpans, with_batch_columns

SKETCH_COLUMNS = ["sketch_a", "sketch_b", "sketch_c", "sketch_d"]
SKETCH_BITS = 64 * len(SKETCH_COLUMNS)


def with_shingles(
    documents: DataFrame, shingle_words: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Add each text's shingle set: its ``size``, a 128-bit ``digest`` (null if empty), and the sorted ``shingles``.

    Only shingles in the lowest ``sample_fraction`` of the hash range are kept; ``size`` and ``digest``
    always describe the full set.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def compute_columns(column: pa.Array) -> Columns:
        hashes, bounds = compute_shingle_sets(column, shingle_words)
        is_sampled = hashes <= max_hash
        shingles = lists_by_row(
            hashes[is_sampled].view(np.int64),
            sizes_to_row_indices(np.diff(bounds))[is_sampled],
            len(column),
        )
        return {
            "size": np.diff(bounds),
            "digest": _compute_digests(hashes, bounds),
            "shingles": shingles,
        }

    return with_batch_columns(
        documents, compute_columns, "size long, digest binary, shingles array<long>"
    )


def with_sketched_shingles(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Add the :func:`with_shingles` columns plus ``SKETCH_COLUMNS``, a bitmap in which each shingle flips one bit.

    The Hamming distance of two sketches is a lower bound on their sets' symmetric difference (Sandes et al., 2020).
    """

    def compute_columns(column: pa.Array) -> Columns:
        hashes, bounds = compute_shingle_sets(column, shingle_words)
        bit_indices = (
            sizes_to_row_indices(np.diff(bounds)) * SKETCH_BITS
            + (hashes >> np.uint64(24)).astype(np.int64) % SKETCH_BITS
        )
        sketches = np.packbits(
            np.bincount(bit_indices, minlength=len(column) * SKETCH_BITS) % 2
        ).view(np.int64)
        return {
            "size": np.diff(bounds),
            "digest": _compute_digests(hashes, bounds),
            "shingles": list_array(hashes.view(np.int64), bounds),
            **dict(
                zip(
                    SKETCH_COLUMNS,
                    sketches.reshape(len(column), -1).T.copy(),
                    strict=True,
                )
            ),
        }

    sketch_schema = ", ".join(f"{name} long" for name in SKETCH_COLUMNS)
    return with_batch_columns(
        documents,
        compute_columns,
        f"size long, digest binary, shingles array<long>, {sketch_schema}",
    )


def compute_shingle_sets(
    column: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as a ragged array of values and bounds."""
    words = WordSpans(TextBatch(column, lower=True))
    codes, vocabulary = words.encode()
    vocabulary_hashes = map(
        xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(vocabulary_hashes, np.uint64, len(vocabulary))[codes]

    # Left-pad short texts with zeros so that each yields one shingle that cannot occur in a longer text.
    word_counts = words.counts()
    padding = np.where(word_counts > 0, np.maximum(shingle_words - word_counts, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(words.bounds[:-1], padding), 0)
    rolling_hashes = np.zeros(max(len(word_hashes) - shingle_words + 1, 0), np.uint64)
    for offset in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA
            + word_hashes[offset : offset + len(rolling_hashes)]
        )

    sizes = np.maximum(word_counts + padding - shingle_words + 1, 0)
    hashes = rolling_hashes[ranges(sizes_to_bounds(word_counts + padding)[:-1], sizes)]
    rows = sizes_to_row_indices(sizes)
    for start, stop in pairwise(sizes_to_bounds(sizes).tolist()):
        hashes[start:stop].sort()
    is_first = flag_run_starts(rows, hashes)
    return hashes[is_first], sizes_to_bounds(
        np.bincount(rows[is_first], minlength=len(column))
    )


def _compute_digests(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    shingle_sets = (hashes[start:stop] for start, stop in pairwise(bounds.tolist()))
    return pa.array(
        [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ],
        pa.binary(),
    )
