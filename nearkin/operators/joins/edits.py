"""Join rows whose names are within a given edit distance.

Each right name is split into k + 1 segments. A name within k edits contains one of them unchanged, near
the same position, so only about a dozen substrings of a left name need to be probed (Li, Deng, Wang and
Feng, "Pass-Join", VLDB 2011). After removing the shared segment, the two remainders are still within
k edits, so a bucket skewed by common text is split recursively on the part that varies.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    least,
    levenshtein,
    lit,
    octet_length,
    reverse,
    shiftright,
    struct,
    substr,
    xxhash64,
)

from nearkin.functions.text import common_prefix_length
from nearkin.plans.buckets import BucketLimits, LagBound, JoinSides, bucket_join
from nearkin.plans.frames import as_side, side_columns, union_all
from nearkin.plans.packs import (
    PAIRS_PER_BATCH,
    Batches,
    rebatch,
    search_partitions,
    take_pair_batches,
)
from nearkin.plans.scratch import materialize

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDIT_LIMITS = BucketLimits(
    left_rows=400, right_rows=400, tolerated_pairs=20_000_000, max_splits=8
)

# A watchlist is broadcast only if the measured size of its probe rows is within this threshold.
BROADCAST_BYTES = 16 << 20
ROW_OVERHEAD_BYTES = 64

# Bucket keys for the same segment text differ only in these low bits, unless the names are very long.
PLACE_BITS = 12
# Batch sizes for encoding names and filtering pairs in a packed task.
NAMES_AT_ONCE, PAIRS_AT_ONCE = 20_000, 200_000
# Tasks split buckets locally, so a bucket of dissimilar names may reach this multiple of the normal size limit.
SEPARABLE_MULTIPLE = 32
# Fixed and per-row cost of splitting a bucket within a task, measured in pair comparisons.
PAIRS_PER_SPLIT, PAIRS_PER_ROW = 100_000, 100
# Sample size for choosing segment boundaries, and the maximum number of characters hashed into a segment key.
SAMPLED_NAMES, KEY_CHARACTERS = 256, 8
# Odd hash multiplier that spreads each character across the key's bits.
MIXER = 0x9E3779B97F4A7C15


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    *,
    max_distance: int,
    scope: Sequence[str] = (),
    condition: Column | None = None,
    skip_longer: Column | None = None,
    shared_opening: int = 0,
    limits: BucketLimits = EDIT_LIMITS,
) -> DataFrame:
    """Join distinct rows whose ``name`` values are within Levenshtein distance ``max_distance``.

    Each pair is returned once, with the left columns as side 1, the right columns as side 2, and
    ``distance``. The inputs are read more than once, so they should be materialized. They should
    also be deduplicated.

    Args:
        scope: Additional equi-join key columns.
        condition: An additional join predicate, applied before the distance is computed.
        skip_longer: Flags left rows that need not be matched to longer names, as in a
            self-join, where the longer name probes for the shorter.
        shared_opening: Length of a prefix that is too common to index on. Dropping the same number
            of leading characters from both names never increases their distance, so any value is safe.
    """
    scheme = _segment_scheme(left, right, max_distance, condition, skip_longer)
    return bucket_join(
        _init_join_sides(left, right, scope, shared_opening), scheme, limits
    ).distinct()


def screen_names(
    watchlist: DataFrame,
    names: DataFrame,
    *,
    max_distance: int,
    condition: Column | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Like :func:`edit_distance_join`, but broadcast a small watchlist to avoid shuffling ``names``.

    The inputs need not be materialized, and ``names`` may contain duplicates.
    """
    scheme = _segment_scheme(watchlist, names, max_distance, condition, None)
    probes, segments = scheme.split(_init_join_sides(watchlist, names, (), 0), 0)
    probe_bytes = (
        probes.agg(F.sum(octet_length("name") + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    if probe_bytes > broadcast_bytes:
        watchlist = materialize(watchlist)
        names = materialize(names.distinct())
        return edit_distance_join(
            watchlist, names, max_distance=max_distance, condition=condition
        )
    candidates = broadcast(as_side(probes, 1)).join(
        as_side(segments, 2), expr("bucket_1 = bucket_2")
    )
    return scheme.verify(candidates, 0).distinct()


def _init_join_sides(
    left: DataFrame, right: DataFrame, scope: Sequence[str], shared_opening: int
) -> JoinSides:
    initial_columns = {
        "bucket": xxhash64(lit(0), *scope),
        "_rest": substr("name", lit(shared_opening + 1)),
    }
    return JoinSides(left, right).map(lambda rows: rows.withColumns(initial_columns))


def _segment_scheme(
    left: DataFrame,
    right: DataFrame,
    max_distance: int,
    condition: Column | None,
    skip_longer: Column | None,
) -> _SegmentScheme:
    return _SegmentScheme(
        max_distance=max_distance,
        condition=lit(True) if condition is None else condition,
        skip_longer=lit(False) if skip_longer is None else skip_longer,
        columns=side_columns(left.columns, 1) + side_columns(right.columns, 2),
    )


@dataclass(frozen=True)
class _SegmentScheme:
    """Buckets right rows by the segments of ``_rest``, and left rows by the substrings that could match them.

    ``_gap`` is the length of a left name minus the length of the right names it probes for. It is
    set at the first level and stays constant after that, since both names lose equal segments.
    """

    max_distance: int
    condition: Column
    skip_longer: Column
    columns: list[str]

    def split(self, sides: JoinSides, level: int) -> JoinSides:
        max_edits = self.max_distance
        if level > 0:
            varying_part = expr(
                "substr(_rest, _profile.head + 1, length(_rest) - _profile.head - _profile.tail)"
            )
            sides = sides.map(lambda rows: rows.withColumn("_rest", varying_part))
        left, right = sides.map(
            lambda rows: rows.withColumn("_size", F.length("_rest"))
        )
        if level == 0:
            length_diffs = explode(lit(list(range(-max_edits, max_edits + 1))))
            left = left.withColumn("_gap", length_diffs).filter(
                (col("_gap") >= 0) | ~self.skip_longer
            )
        # Segment i only needs to be probed with at most i edits before it and k - i after it.
        segment_shifts = ", ".join(
            f"({i}, {shift})"
            for i in range(max_edits + 1)
            for shift in range(-i, i + 1)
        )
        probes = left.selectExpr(
            "*", f"inline(array({segment_shifts})) AS (_segment, _shift)"
        )
        probes = probes.filter(f"abs(_gap - _shift) <= {max_edits} - _segment")
        segments = right.withColumn(
            "_segment", explode(lit(list(range(max_edits + 1))))
        )
        return JoinSides(
            self._cut(probes, "_size - _gap", "_shift"),
            self._cut(segments, "_size", "0"),
        )

    def _cut(self, rows: DataFrame, length: str, shift: str) -> DataFrame:
        """Hash segment ``_segment`` of a name of this length into the bucket key and remove it from ``_rest``."""
        n_segments = self.max_distance + 1
        with_bounds = rows.selectExpr(
            "*",
            f"{length} AS _length",
            f"int(_segment * ({length}) div {n_segments}) + {shift} AS _from",
            f"int((_segment + 1) * ({length}) div {n_segments}) + {shift} AS _to",
        ).filter("_length >= 0 AND _from >= 0 AND _to <= _size")
        segment_sql = "substr(_rest, _from + 1, _to - _from)"
        updated_columns = {
            "bucket": expr(
                f"xxhash64(bucket, {segment_sql}) ^ (_length * {n_segments}L + _segment)"
            ),
            "_rest": expr("substr(_rest, 1, _from) || substr(_rest, _to + 1)"),
        }
        return with_bounds.withColumns(updated_columns).drop(
            "_size", "_segment", "_shift", "_length", "_from", "_to"
        )

    def too_full(self, limits: BucketLimits) -> Column:
        max_pairs = limits.packed_rows**2
        pair_cost_sql = (
            f"n_left * n_right / if(_profile.separable, {SEPARABLE_MULTIPLE**2}, 1)"
        )
        return expr(f"greatest({pair_cost_sql}, n_left, n_right) > {max_pairs}")

    def meet_packed(
        self, sides: JoinSides, n_rows: int, level: int, lag: LagBound | None
    ) -> DataFrame:
        """Find candidates, partitioning by segment text so a name probing it at several lengths is shuffled once."""
        left, right = sides.map(lambda rows: rows.drop("_rest", "_gap"))
        combined = union_all(
            [
                left.withColumn("_seeks", lit(True)),
                right.withColumn("_seeks", lit(False)),
            ]
        )
        left = left.drop("bucket")
        right = right.drop("bucket")
        search = partial(
            _candidate_pairs, left.columns, right.columns, self.max_distance
        )
        n_entries = n_rows * (self.max_distance + 1) ** 2
        return search_partitions(
            combined, shiftright("bucket", PLACE_BITS), n_entries, search, (left, right)
        )

    def profile(self) -> Column:
        """Estimate the common prefix (``head``) and suffix (``tail``) lengths of a bucket's remainders.

        Trimming the same number of characters from two names never increases their distance, so a wrong
        estimate loses no matches. The lengths are capped so even the shortest left remainder can be trimmed equally.
        """
        max_trim = F.min(F.length("_rest")) - self.max_distance
        prefix_len = least(
            common_prefix_length(F.min("_rest"), F.max("_rest")), max_trim
        )
        suffix_len = least(
            common_prefix_length(F.min(reverse("_rest")), F.max(reverse("_rest"))),
            max_trim - prefix_len,
        )
        return struct(
            (prefix_len + suffix_len < max_trim).alias("separable"),
            prefix_len.alias("head"),
            suffix_len.alias("tail"),
        )

    def verify(self, candidates: DataFrame, level: int) -> DataFrame:
        distance = levenshtein("name_1", "name_2", self.max_distance)
        return candidates.filter(self.condition & (distance >= 0)).select(
            *self.columns, distance.alias("distance")
        )


class _EncodedNames(NamedTuple):
    """A task's names as character codes, with each name's start offset, length and 64-bit character mask."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bits: np.ndarray


class _CandidateRanges(NamedTuple):
    """Row indices sorted by bucket. Probe row ``seekers[i]`` is compared with ``filed[lows[i]:highs[i]]``."""

    seekers: np.ndarray
    filed: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def _candidate_pairs(
    left: list[str], right: list[str], max_distance: int, rows: pa.RecordBatch
) -> Batches:
    """Return same-bucket pairs where neither character mask has over ``max_distance`` bits that the other lacks."""
    buckets = rows["bucket"].to_numpy()
    is_probe = rows["_seeks"].to_numpy(zero_copy_only=False)
    encoded = _encode_names(rows["name"])
    sides = (rows.select(left), rows.select(right))
    initial_ranges = _find_candidate_ranges(
        np.flatnonzero(is_probe),
        buckets[is_probe],
        np.flatnonzero(~is_probe),
        buckets[~is_probe],
    )

    def iter_pair_batches(
        probe_rows: np.ndarray,
        indexed_rows: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
    ) -> Batches:
        probe_bits = encoded.bits[probe_rows]
        indexed_bits = encoded.bits[indexed_rows]
        range_sizes = highs - lows
        chunk_bounds = (
            np.flatnonzero(np.diff(np.cumsum(range_sizes) // PAIRS_AT_ONCE)) + 1
        )
        for chunk in np.split(np.arange(len(probe_rows)), chunk_bounds):
            counts = range_sizes[chunk]
            left_idx = np.repeat(chunk, counts)
            right_idx = np.repeat(highs[chunk] - np.cumsum(counts), counts) + np.arange(
                len(left_idx)
            )
            left_bits = probe_bits[left_idx]
            right_bits = indexed_bits[right_idx]
            is_candidate = (
                np.maximum(
                    np.bitwise_count(left_bits & ~right_bits),
                    np.bitwise_count(right_bits & ~left_bits),
                )
                <= max_distance
            )
            yield from take_pair_batches(
                *sides,
                probe_rows[left_idx[is_candidate]],
                indexed_rows[right_idx[is_candidate]],
            )

    batches = (
        batch
        for ranges in _thinned(initial_ranges, encoded, max_distance)
        for batch in iter_pair_batches(*ranges)
    )
    return rebatch(batches, PAIRS_PER_BATCH)


def _find_candidate_ranges(
    probe_rows: np.ndarray,
    probe_keys: np.ndarray,
    indexed_rows: np.ndarray,
    index_keys: np.ndarray,
) -> _CandidateRanges:
    probe_order = np.argsort(probe_keys)
    index_order = np.argsort(index_keys)
    lows, highs = (
        np.searchsorted(index_keys[index_order], probe_keys[probe_order], side)
        for side in ("left", "right")
    )
    has_match = lows < highs
    return _CandidateRanges(
        probe_rows[probe_order[has_match]],
        indexed_rows[index_order],
        lows[has_match],
        highs[has_match],
    )


def _thinned(
    ranges: _CandidateRanges, encoded: _EncodedNames, max_distance: int
) -> Iterator[_CandidateRanges]:
    """Yield candidate ranges, recursively splitting each large bucket while that at least halves its comparisons."""
    probe_rows, indexed_rows, lows, highs = ranges
    bucket_starts = np.flatnonzero(np.diff(lows, prepend=-1))
    n_left = np.diff(bucket_starts, append=len(probe_rows))
    n_right = (highs - lows)[bucket_starts]
    is_oversized = n_left * n_right > PAIRS_PER_SPLIT + PAIRS_PER_ROW * (
        n_left + n_right
    )
    is_unsplit = np.ones(len(probe_rows), bool)
    for start, size in zip(
        bucket_starts[is_oversized], n_left[is_oversized], strict=True
    ):
        left_rows = probe_rows[start : start + size]
        right_rows = indexed_rows[lows[start] : highs[start]]
        subranges = _split_bucket(left_rows, right_rows, encoded, max_distance)
        if subranges and 2 * (subranges.highs - subranges.lows).sum() <= len(
            left_rows
        ) * len(right_rows):
            is_unsplit[start : start + size] = False
            yield from _thinned(subranges, encoded, max_distance)
    yield _CandidateRanges(
        probe_rows[is_unsplit], indexed_rows, lows[is_unsplit], highs[is_unsplit]
    )


def _split_bucket(
    probe_rows: np.ndarray,
    indexed_rows: np.ndarray,
    encoded: _EncodedNames,
    max_distance: int,
) -> _CandidateRanges | None:
    """Re-index equal-length names on new segments chosen to have roughly equal selectivity.

    No matches are lost by the choice of boundaries, or by hashing only some of a segment's characters.
    """
    codes, starts, lengths, _ = encoded
    length = lengths[indexed_rows[0]]
    probe_lengths = lengths[probe_rows]
    n_segments = max_distance + 1
    if (lengths[indexed_rows] != length).any():
        return None
    sample = codes[
        starts[indexed_rows[:: len(indexed_rows) // SAMPLED_NAMES + 1], None]
        + np.arange(length)
    ]
    collisions = (sample == np.roll(sample, len(sample) // 2, axis=0)).sum(axis=0)
    entropy = np.log((len(sample) + 1) / (collisions + 1))
    varying_positions = np.flatnonzero(entropy)
    if len(varying_positions) < n_segments:
        return None
    midpoints = (
        (np.cumsum(entropy) - entropy / 2)[varying_positions]
        * n_segments
        / entropy.sum()
    )

    def hash_segment(
        rows: np.ndarray, segment: int, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = np.full(len(rows), segment + 1, np.uint64)
        for column in codes[positions[:, None] + starts[rows]]:
            keys = keys * MIXER + column
        return rows, keys

    probes, index_entries = [], []
    for segment, positions in enumerate(
        np.split(varying_positions, np.searchsorted(midpoints, range(1, n_segments)))
    ):
        if not len(positions):
            return None
        positions = positions[np.argsort(-entropy[positions])[:KEY_CHARACTERS]]
        index_entries.append(hash_segment(indexed_rows, segment, positions))
        for shift in range(-min(segment, positions.min()), segment + 1):
            in_range = (
                abs(probe_lengths - length - shift) <= max_distance - segment
            ) & (positions.max() + shift < probe_lengths)
            probes.append(
                hash_segment(probe_rows[in_range], segment, positions + shift)
            )
    return _find_candidate_ranges(
        *(
            np.concatenate(arrays)
            for side in (probes, index_entries)
            for arrays in zip(*side, strict=True)
        )
    )


def _encode_names(names: pa.Array) -> _EncodedNames:
    chunks = [
        _encode_characters(names.slice(start, NAMES_AT_ONCE))
        for start in range(0, len(names), NAMES_AT_ONCE)
    ]
    codes, lengths, bits = map(np.concatenate, zip(*chunks, strict=True))
    return _EncodedNames(codes, np.cumsum(lengths) - lengths, lengths, bits)


def _encode_characters(names: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return codes, lengths and bitmasks. A character's last two UTF-8 bytes are its code; the last selects its bit."""
    _, offsets, data = (names := names.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[names.offset :][: len(names) + 1]
    utf8_bytes = np.append(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.uint8(0)
    )
    char_ends = np.flatnonzero(utf8_bytes[1:] & 0xC0 != 0x80)
    last_bytes = utf8_bytes[char_ends]
    bounds = np.searchsorted(char_ends, offsets - offsets[0])
    codes = (utf8_bytes[char_ends - 1] * (last_bytes >> 7)).astype(
        np.uint16
    ) << 8 | last_bytes
    lengths = np.diff(bounds)
    # Remap letters so their bits do not collide with those of digits.
    bits = np.append(
        np.uint64(1) << ((last_bytes ^ (last_bytes >> 1 & 32)) & 63), np.uint64(0)
    )
    return codes, lengths, np.bitwise_or.reduceat(bits, bounds[:-1]) * (lengths > 0)
