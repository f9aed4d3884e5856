"""The bucket join used by both similarity searches: compare rows that share a bucket.

A bucket can be small in bytes but need a huge number of comparisons, which Spark's own skew handling
does not detect. Skewed buckets are therefore identified first and handled by one of two exact strategies:

* **Split.** Values within k differences of each other match in at least one of any k + 1 segments.
  This rule splits a bucket of unrelated values into much smaller ones, recursively if needed, which
  reduces the number of comparisons.
* **Tile.** Splitting does not help a bucket whose values really are similar. It is partitioned into a
  grid of tiles in which every pair occurs exactly once, which distributes the comparisons over the cluster.

Both replicate a bucket's rows several times, which is too expensive once the input is so large that every
bucket is full. Non-skewed buckets are then **packed** instead: their rows are shuffled as compressed columnar
batches, with many buckets per task, and the scheme searches each partition in memory, without a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from nearkin.plans.frames import as_side, shuffle_partitions, union_all
from nearkin.plans.scratch import materialize

# Bucket sizes are estimated from a sample containing about this many rows per full tile side.
# The estimate only selects a bucket's join strategy; every row is joined either way.
SAMPLED_ROWS_PER_TILE = 12
SAMPLE_SEED = 7
# Maximum rows per tile side for very large buckets; a task holds this many rows in memory at once.
MAX_TILE_ROWS = 20_000
TILES_PER_TASK = 100


@dataclass(frozen=True)
class BucketLimits:
    """Thresholds for detecting and subdividing skewed buckets. No setting changes the result.

    Attributes:
        left_rows: Number of left rows in the smallest tile.
        right_rows: Number of right rows in the smallest tile. A bucket with more comparisons than this tile is skewed.
        tolerated_pairs: If the skewed buckets need at most this many comparisons in total,
            they are joined without skew handling, since a single task can process them quickly.
        max_splits: Maximum number of times a bucket is split before the remainder is tiled.
        packed_rows: Row limit for a non-skewed packed bucket, where the scheme supports packing. 0 disables packing.
    """

    left_rows: int
    right_rows: int
    tolerated_pairs: int
    max_splits: int
    packed_rows: int = 0


class JoinSides(NamedTuple):
    """The two inputs of a join. In a self-join they are the same object, so transformations are applied once."""

    left: DataFrame
    right: DataFrame

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> JoinSides:
        """Apply the same transformation to both inputs."""
        left = transform(self.left)
        return JoinSides(
            left, left if self.right is self.left else transform(self.right)
        )


class LagBound(NamedTuple):
    """The allowed range of ``days`` by which the left row's date ``column`` follows the right row's."""

    column: str
    days: range

    def holds(self) -> Column:
        """Return a predicate for whether a pair's lag is within the bound."""
        return datediff(f"{self.column}_1", f"{self.column}_2").between(
            self.days[0], self.days[-1]
        )


class BucketScheme(Protocol):
    """The strategy for bucketing rows and verifying candidate pairs under one distance metric."""

    def split(self, sides: JoinSides, level: int) -> JoinSides:
        """Explode each row into one row per finer ``bucket``, such that every matching pair still shares one."""

    def too_full(self, limits: BucketLimits) -> Column:
        """Return a predicate on ``n_left``, ``n_right`` and ``_profile`` for buckets too large to pack."""

    def meet_packed(
        self, sides: JoinSides, n_rows: int, level: int, lag: LagBound | None
    ) -> DataFrame:
        """Return pairs sharing a bucket, pruning any that cannot match. ``n_rows`` is the pre-split row count."""

    def profile(self) -> Column:
        """Return a struct aggregate over a sample of a bucket's right rows.

        Its ``separable`` field indicates whether a split would reduce comparisons. If so, the bucket's rows
        are passed to :meth:`split` with the struct in their ``_profile`` column.
        """

    def verify(self, candidates: DataFrame, level: int) -> DataFrame:
        """Filter the candidate pairs from this level's buckets to the true matches."""


def bucket_join(
    sides: JoinSides,
    scheme: BucketScheme,
    limits: BucketLimits,
    lag: LagBound | None = None,
) -> DataFrame:
    """Return the verified pairs of left and right rows that have the same initial ``bucket`` value.

    Args:
        lag: A bound that all matching pairs satisfy. Tiles outside it are never generated.
    """
    matches = []
    for level in range(limits.max_splits + 1):
        skewed_buckets = _find_skewed_buckets(sides, scheme, level, limits)
        n_rows = sum(rows.count() for rows in set(sides)) if limits.packed_rows else 0
        sides = scheme.split(sides, level).map(lambda rows: rows.drop("_profile"))
        unskewed, to_tile, to_split = (
            (sides, None, None)
            if skewed_buckets is None
            else _set_apart(sides, skewed_buckets)
        )
        candidates = (
            scheme.meet_packed(unskewed, n_rows, level, lag)
            if n_rows
            else _meet(unskewed.map(_repartition_fixed) if level else unskewed)
        )
        matches.append(scheme.verify(candidates, level))
        if to_tile:
            tiles = _tiles(_split_buckets_by_day(to_tile, lag) if lag else to_tile)
            matches.append(scheme.verify(_meet(tiles.map(_repartition_fixed)), level))
        if not to_split:
            break
        sides = to_split.map(lambda rows: rows.drop("_left_tiles", "_right_tiles"))
    return union_all(matches)


def _meet(sides: JoinSides) -> DataFrame:
    """Join on the bucket using sort-merge, since it can spill and size estimates ignore the replicated rows."""
    return (
        as_side(sides.left, 1)
        .hint("merge")
        .join(as_side(sides.right, 2), expr("bucket_1 = bucket_2"))
    )


def _repartition_fixed(rows: DataFrame) -> DataFrame:
    """Repartition by bucket with a fixed count, so Spark does not coalesce small but compute-heavy partitions."""
    return rows.repartition(shuffle_partitions(rows), "bucket")


def _find_skewed_buckets(
    sides: JoinSides, scheme: BucketScheme, level: int, limits: BucketLimits
) -> DataFrame | None:
    """Return a level's skewed buckets and the strategy for each, or None if skew handling is not worthwhile.

    Rows are sampled before bucketing, so bucket entries are only built for the sample.
    """
    min_tile_rows = min(limits.left_rows, limits.right_rows)
    fraction = min(1.0, SAMPLED_ROWS_PER_TILE / min_tile_rows)
    left, right = scheme.split(
        sides.map(lambda rows: rows.sample(fraction, SAMPLE_SEED)), level
    )
    sample = right.withColumns({"_is_left": lit(left is right), "_is_right": lit(True)})
    if left is not right:
        sample = union_all([sample, left.select("bucket", lit(True).alias("_is_left"))])
    bucket_sizes = sample.groupBy("bucket").agg(
        greatest(count_if("_is_left") / fraction, lit(1.0)).alias("n_left"),
        greatest(count_if("_is_right") / fraction, lit(1.0)).alias("n_right"),
        scheme.profile().alias("_profile"),
    )
    if limits.packed_rows:
        # Each partition must fit in memory, so no oversized bucket is tolerated.
        skewed_buckets = bucket_sizes.filter(scheme.too_full(limits))
        tolerated_pairs = 0
    else:
        skewed_buckets = bucket_sizes.filter(
            f"n_left * n_right > {limits.left_rows * limits.right_rows}"
        )
        tolerated_pairs = limits.tolerated_pairs
    if (
        skewed_buckets.selectExpr("coalesce(sum(n_left * n_right), 0)").first()[0]
        <= tolerated_pairs
    ):
        return None
    should_split = expr(
        f"_profile.separable IS TRUE AND least(n_left, n_right) > {min_tile_rows} / 2"
    )
    # Tiling replicates rows, so the grid is only as fine as needed to keep all tasks busy.
    grid_size = math.isqrt(TILES_PER_TASK * shuffle_partitions(skewed_buckets))
    return materialize(
        skewed_buckets.select(
            "bucket",
            _tile_count(col("n_left"), limits.left_rows, grid_size).alias(
                "_left_tiles"
            ),
            _tile_count(col("n_right"), limits.right_rows, grid_size).alias(
                "_right_tiles"
            ),
            (should_split & (level < limits.max_splits)).alias("_split"),
            "_profile",
        )
    )


def _tile_count(n_rows: Column, rows_per_tile: int, grid_size: int) -> Column:
    return greatest(
        least(ceil(n_rows / rows_per_tile), lit(grid_size)),
        ceil(n_rows / MAX_TILE_ROWS),
    )


def _set_apart(
    sides: JoinSides, skewed_buckets: DataFrame
) -> tuple[JoinSides, JoinSides | None, JoinSides | None]:
    """Return the non-skewed rows, the rows to tile and the rows to split. The last two are None if empty."""
    skewed_sides = sides.map(
        lambda rows: materialize(rows.join(skewed_buckets, "bucket"))
    )

    def filter_skewed(condition: str) -> JoinSides | None:
        return (
            None
            if skewed_buckets.filter(condition).isEmpty()
            else skewed_sides.map(lambda rows: rows.filter(condition).drop("_split"))
        )

    return (
        sides.map(lambda rows: rows.join(skewed_buckets, "bucket", "left_anti")),
        filter_skewed("NOT _split"),
        filter_skewed("_split"),
    )


def _split_buckets_by_day(sides: JoinSides, lag: LagBound) -> JoinSides:
    """Split buckets by the left row's date, replicating each right row for every day within the lag bound."""
    left = sides.left.withColumn("_lag", lit(0))
    right = sides.right.withColumn(
        "_lag", explode(sequence(lit(lag.days[0]), lit(lag.days[-1])))
    )
    daily_columns = {
        "bucket": xxhash64("bucket", date_add(lag.column, "_lag")),
        "_left_tiles": ceil(col("_left_tiles") / len(lag.days)),
    }
    return JoinSides(left.withColumns(daily_columns), right.withColumns(daily_columns))


def _tiles(sides: JoinSides) -> JoinSides:
    """Replicate each left row across one row of its bucket's tile grid, and each right row across one column."""

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            rows.withColumn(
                f"_{side}_tile", pmod(xxhash64(*rows.columns), col(f"_{side}_tiles"))
            )
            .repartition(shuffle_partitions(rows), "bucket", f"_{side}_tile")
            .withColumn(
                f"_{other_side}_tile",
                expr(f"explode(sequence(0L, _{other_side}_tiles - 1))"),
            )
            .withColumn("bucket", xxhash64("bucket", "_left_tile", "_right_tile"))
        )

    return JoinSides(
        assign_tiles(sides.left, "left", "right"),
        assign_tiles(sides.right, "right", "left"),
    )
