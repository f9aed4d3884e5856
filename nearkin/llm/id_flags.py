"""Join per-ID boolean flags onto large or wide DataFrames without shuffling their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    when,
)
from pyspark.sql.types import IntegralType

from nearkin.plans.scratch import materialize

# Broadcast threshold, in blocks of 64 IDs (about 60 bytes per block). Covers 64 million IDs if they are dense.
BROADCAST_BLOCKS = 1_000_000


def with_flags(
    df: DataFrame,
    flags_df: DataFrame,
    key: str,
    broadcast_blocks: int = BROADCAST_BLOCKS,
) -> DataFrame:
    """Add each boolean column of ``flags_df`` to ``df``, true if set in any row with the same ``key`` (null-safe).

    Flags for each block of 64 consecutive IDs are packed into one row of bitmaps, so far more IDs can be broadcast
    than with a plain list. Above ``broadcast_blocks`` blocks, both sides are shuffled by block. Non-integer keys
    are matched by their 64-bit hash.
    """
    flag_cols = [name for name in flags_df.columns if name != key]
    id_expr = (
        f"bigint({key})"
        if isinstance(df.select(key).schema[0].dataType, IntegralType)
        else f"xxhash64({key})"
    )
    block_id = expr(f"{id_expr} >> 6")
    mask = expr(f"shiftleft(1L, coalesce(int({id_expr} & 63), 0))")
    bitmaps = (bit_or(when(col(name), mask)).alias(name) for name in flag_cols)
    blocks_df = materialize(
        flags_df.filter(" OR ".join(flag_cols))
        .groupBy(block_id.alias("_block"))
        .agg(*bitmaps)
    )
    if blocks_df.count() <= broadcast_blocks:
        blocks_df = broadcast(blocks_df)
    joined_df = df.join(blocks_df, block_id.eqNullSafe(col("_block")), "left").drop(
        "_block"
    )
    return joined_df.withColumns(
        {c: coalesce(col(c).bitwiseAND(mask) != 0, lit(False)) for c in flag_cols}
    )


def bloom_prefilter(df: DataFrame, other_df: DataFrame, hash_column: str) -> DataFrame:
    """Keep rows whose hash may occur in ``other_df``, using a Bloom filter to reduce data before a shuffle.

    The filter size is bounded, so the false positive rate grows once ``other_df`` has tens of millions of rows.
    """
    slot = pmod(hash_column, lit(64 * BROADCAST_BLOCKS)).alias("_slot")
    flagged_df = with_flags(
        df.select("*", slot), other_df.select(slot, lit(True).alias("_taken")), "_slot"
    )
    return flagged_df.filter("_taken").drop("_slot", "_taken")
