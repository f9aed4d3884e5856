"""Column expressions for 64-bit SimHashes.

Files store hashes as unsigned decimals. Tables store the same 64 bits as a signed ``bigint``, so
half of all hashes are negative. Zero is a sentinel for articles without text and is never a valid hash.
"""

from __future__ import annotations

from collections import Counter
from itertools import product
from math import comb

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    conv,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

HASH_BITS = 64
SIGN_BIT = -(2**63)


def to_signed_int64(value: int) -> int:
    """Reinterpret an unsigned 64-bit integer as a signed ``bigint``."""
    return value - 2**HASH_BITS if value >> (HASH_BITS - 1) else value


def parse_hash(text: Column) -> Column:
    """Parse a hash from ASCII digits in the range 1 to 2^64 - 1. Return null for any other input."""
    offset_value = (text.try_cast("decimal(20,0)") + SIGN_BIT).try_cast("bigint")
    return when(text.rlike(r"\A0*+[0-9]{1,20}\z"), offset_value.bitwiseXOR(SIGN_BIT))


def format_hash(simhash: Column | str) -> Column:
    """Format a hash as an unsigned decimal without leading zeros."""
    return conv(F.hex(simhash), 16, 10)


def hamming_distance(left_col: str, right_col: str) -> Column:
    """Count the bits that differ between two hash columns."""
    return bit_count(col(left_col).bitwiseXOR(col(right_col)))


def hashed_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom value in [0, 1) that is stable across retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def band_layout(num_bands: int) -> list[tuple[int, int]]:
    """Return each band's (lowest bit offset, width), from most to least significant. Wider bands come first."""
    widths = [
        HASH_BITS // num_bands + (band < HASH_BITS % num_bands)
        for band in range(num_bands)
    ]
    return [(sum(widths[band + 1 :]), width) for band, width in enumerate(widths)]


def band_masks(num_bands: int) -> list[int]:
    """Return the bit mask for each band."""
    return [
        to_signed_int64((2**width - 1) << offset)
        for offset, width in band_layout(num_bands)
    ]


def band_recall(num_bands: int, distance: int) -> float:
    """Return the probability that at least one band matches when ``distance`` randomly chosen bits differ."""
    no_match_counts = Counter({0: 1})
    for _, width in band_layout(num_bands):
        prev_counts = no_match_counts
        no_match_counts = Counter()
        for (prev_flips, count), band_flips in product(
            prev_counts.items(), range(1, width + 1)
        ):
            no_match_counts[prev_flips + band_flips] += count * comb(width, band_flips)
    return 1 - no_match_counts[distance] / comb(HASH_BITS, distance)


def band_values(simhash: Column | str, num_bands: int) -> Column:
    """Split a hash into an array of ``(band, band_value)`` structs. Band 1 has the most significant bits."""
    return array(
        *(
            struct(
                lit(band).alias("band"),
                shiftrightunsigned(simhash, offset)
                .bitwiseAND(2**width - 1)
                .cast("int")
                .alias("band_value"),
            )
            for band, (offset, width) in enumerate(band_layout(num_bands), start=1)
        )
    )


def count_shared_bands(left_col: str, right_col: str, num_bands: int) -> Column:
    """Count the bands that match between two hash columns."""
    return expr(
        " + ".join(
            f"int((({left_col} ^ {right_col}) & {mask}L) = 0)"
            for mask in band_masks(num_bands)
        )
    )
