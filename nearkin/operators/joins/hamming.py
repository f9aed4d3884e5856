"""Join rows whose 64-bit hashes are within a given Hamming distance.

This is the multi-index search of Manku, Jain and Das Sarma (WWW 2007). Keys are extended only
for oversized buckets, so small inputs need just one split and large ones still avoid quadratic work.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from nearkin.functions.hashes import (
    HASH_BITS,
    band_masks,
    hamming_distance,
    to_signed_int64,
)
from nearkin.plans.buckets import BucketLimits, LagBound, JoinSides, bucket_join
from nearkin.plans.frames import side_columns
from nearkin.plans.packs import Batches, search_partitions, take_pair_batches

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASH_LIMITS = BucketLimits(
    left_rows=300, right_rows=300, tolerated_pairs=25_000_000, max_splits=4
)
# Tasks split buckets locally, so a bucket of dissimilar hashes may reach this multiple of the normal size limit.
SEPARABLE_MULTIPLE = 8
# Odd hash multiplier that mixes every input bit into the high bits.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def hamming_join(
    left: DataFrame,
    right: DataFrame,
    *,
    max_distance: int,
    bands: int,
    scope: Sequence[str] = (),
    lag: LagBound | None = None,
    condition: Column | None = None,
    limits: BucketLimits = HASH_LIMITS,
) -> DataFrame:
    """Join rows whose ``simhash`` values match in a band and differ in at most ``max_distance`` bits.

    Each pair is returned once, with the left columns as side 1, the right columns as side 2, and
    ``distance``. The inputs are read more than once, so they should be materialized. They should
    also be deduplicated. Pass the same DataFrame twice for a self-join with a single shuffle.
    Bucket packing is used only for a self-join with a lag.

    Args:
        scope: Additional equi-join key columns.
        lag: The allowed difference in days between the two rows.
        condition: An additional predicate, applied inside the join.
    """
    columns = side_columns(left.columns, 1) + side_columns(right.columns, 2)
    join_condition = lit(True) if condition is None else condition
    if lag:
        join_condition = lag.holds() & join_condition
    if not lag or left is not right:
        limits = replace(limits, packed_rows=0)
    sides = JoinSides(left, right).map(
        lambda rows: rows.withColumn("bucket", xxhash64(lit(0), *scope))
    )
    return bucket_join(
        sides,
        _BitPartitionScheme(max_distance, bands, join_condition, columns),
        limits,
        lag,
    )


@dataclass(frozen=True)
class _BitPartitionScheme:
    """Buckets hashes by band first, then by ``max_distance + 1`` bit partitions at each deeper level."""

    max_distance: int
    bands: int
    condition: Column
    columns: list[str]

    def masks(self, level: int) -> list[int]:
        """Return the bitmasks for a level. Deeper levels interleave their bits, each with a different stride,
        so that no mask lines up with the bits that a bucket's hashes already share."""
        if level == 0:
            return band_masks(self.bands)
        parts = self.max_distance + 1
        part_by_bit = [
            (bit + (level - 1) * (bit // parts)) % parts for bit in range(HASH_BITS)
        ]
        return [
            to_signed_int64(
                sum(
                    1 << bit
                    for bit, bit_part in enumerate(part_by_bit)
                    if bit_part == part
                )
            )
            for part in range(parts)
        ]

    def split(self, sides: JoinSides, level: int) -> JoinSides:
        mask = f"_mask{level}"
        masks = expr(
            f"explode(array({', '.join(f'{bits}L' for bits in self.masks(level))}))"
        )
        # The masked bits are not hashed, so the keys of one band differ in few bytes and compress well.
        bucket = expr(f"xxhash64(bucket, {mask}) ^ (simhash & {mask})")
        return sides.map(
            lambda rows: rows.withColumn(mask, masks).withColumn("bucket", bucket)
        )

    def too_full(self, limits: BucketLimits) -> Column:
        return expr(
            f"n_right > {limits.packed_rows} * if(_profile.separable, {SEPARABLE_MULTIPLE}, 1)"
        )

    def meet_packed(
        self, sides: JoinSides, n_rows: int, level: int, lag: LagBound
    ) -> DataFrame:
        """Find candidates per partition. Hash bits are XORed out of ``bucket`` so it compresses well in the shuffle."""
        rows = sides.left.dropna(subset=["simhash", lag.column])
        mask = f"_mask{level}"
        xor_bucket = expr(f"bucket ^ (simhash & {mask})")
        payload = rows.drop("bucket")
        search = partial(
            _find_hamming_pairs, mask, self.masks(level + 1), lag.column, lag.days
        )
        shuffle_rows = rows.withColumn("bucket", xor_bucket)
        n_entries = n_rows * len(self.masks(level))
        pairs = search_partitions(
            shuffle_rows,
            xor_bucket,
            n_entries,
            search,
            (payload, payload),
            runs="bucket",
        )
        return pairs.union(payload.select(*payload.columns, *payload.columns))

    def profile(self) -> Column:
        """Flag separable buckets, estimating the mean Hamming distance as twice the variance of the bit counts."""
        return expr(
            f"struct(2 * var_pop(bit_count(simhash)) > {3 * self.max_distance} AS separable)"
        )

    def verify(self, candidates: DataFrame, level: int) -> DataFrame:
        """Filter candidates, keeping each pair only for its first matching mask to avoid deduplicating later."""
        distance = hamming_distance("simhash_1", "simhash_2")
        pairs = candidates.filter((distance <= self.max_distance) & self.condition)
        for depth in range(level + 1):
            cases = " ".join(
                f"WHEN ((simhash_1 ^ simhash_2) & {m}L) = 0 THEN {m}L"
                for m in self.masks(depth)
            )
            pairs = pairs.filter(
                f"(_mask{depth}_1 | _mask{depth}_2) = CASE {cases} END"
            )
        return pairs.select(*self.columns, distance.alias("distance"))


def _find_hamming_pairs(
    mask: str, parts: list[int], day: str, lags: range, rows: pa.RecordBatch
) -> Batches:
    """Yield pairs of different rows that share a bucket, satisfy the lag, and differ in fewer than ``len(parts)`` bits.

    Such hashes match in at least one bit partition. For each one, the rows are therefore sorted by bucket,
    masked bits and day, and each row is compared only with the following rows that share its key within the lag.
    """
    days = rows[day].cast(pa.int32()).to_numpy()
    day_order = np.argsort(days, kind="stable")
    hashes, masks, buckets = (
        rows[name].to_numpy().view(np.uint64)[day_order]
        for name in ("simhash", mask, "bucket")
    )
    days, buckets, rows = (
        days[day_order],
        buckets ^ (hashes & masks),
        rows.drop_columns("bucket"),
    )
    parts = np.array(parts).view(np.uint64)
    max_lag = max(-lags[0], lags[-1])
    for part_idx, part in enumerate(parts):
        keys = (buckets * HASH_MULTIPLIER) ^ (hashes & part)
        for left_idx, right_idx in _iter_candidate_indices(
            (keys ^ (keys >> 32)) * HASH_MULTIPLIER, days, max_lag
        ):
            within_distance = np.bitwise_count(
                hashes[left_idx] ^ hashes[right_idx]
            ) < len(parts)
            left_idx = left_idx[within_distance]
            right_idx = right_idx[within_distance]
            diff_bits = hashes[left_idx] ^ hashes[right_idx]
            is_match = (buckets[left_idx] == buckets[right_idx]) & (
                diff_bits & part == 0
            )
            for earlier_part in parts[:part_idx]:
                is_match &= diff_bits & earlier_part != 0
            left_idx, right_idx = np.append(
                left_idx[is_match], right_idx[is_match]
            ), np.append(right_idx[is_match], left_idx[is_match])
            lag = days[left_idx] - days[right_idx]
            within_lag = (lag >= lags[0]) & (lag <= lags[-1])
            yield from take_pair_batches(
                rows,
                rows,
                day_order[left_idx[within_lag]],
                day_order[right_idx[within_lag]],
            )


def _iter_candidate_indices(
    keys: np.ndarray, days: np.ndarray, max_lag: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs with equal high key bits and ``days`` (sorted ascending) within ``max_lag``."""
    index_bits = len(keys).bit_length()
    sorted_entries = np.sort(
        keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    keys = sorted_entries >> index_bits
    indices = (sorted_entries & (2**index_bits - 1)).view(np.int64)
    offset = 1
    starts = np.flatnonzero(keys[:-1] == keys[1:])
    while len(starts):
        left_idx = indices[starts]
        right_idx = indices[starts + offset]
        within_lag = days[right_idx] - days[left_idx] <= max_lag
        yield left_idx[within_lag], right_idx[within_lag]
        offset += 1
        starts = starts[within_lag & (starts + offset < len(keys))]
        starts = starts[keys[starts] == keys[starts + offset]]
