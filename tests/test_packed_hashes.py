"""Test that Hamming joins with packed buckets match brute-force results exactly. All hashes are synthetic."""

from datetime import date, timedelta
from itertools import product

from nearkin.operators.joins.hamming import hamming_join
from nearkin.plans import buckets
from nearkin.plans.buckets import BucketLimits, LagBound
from tests import brute
from tests.helpers import assert_rows, create_df
from tests.test_similarity_joins import generate_skewed_hashes


def test_sub_buckets_of_split_skewed_bucket_are_also_packed(spark, monkeypatch):
    left_columns_per_join = []
    original_join = buckets._meet
    monkeypatch.setattr(
        buckets,
        "_meet",
        lambda sides: left_columns_per_join.append(sides.left.columns)
        or original_join(sides),
    )
    rows = [
        (value, date(2024, 3, 1) + timedelta(value % 9))
        for value in generate_skewed_hashes(1)
    ]
    expected = [
        (*left, *right, distance)
        for left, right in product(rows, rows)
        if (distance := brute.hamming_distance(left[0], right[0])) <= 4
        and brute.share_a_band(left[0], right[0])
        and -1 <= (left[1] - right[1]).days <= 3
    ]
    hashes_df = create_df(
        spark,
        [*rows, (None, rows[0][1]), (rows[0][0], None)],
        "simhash bigint, dt date",
    )
    limits = BucketLimits(2, 2, 0, 1, packed_rows=6)
    actual_df = hamming_join(
        hashes_df,
        hashes_df,
        max_distance=4,
        bands=4,
        lag=LagBound("dt", range(-1, 4)),
        limits=limits,
    )
    assert_rows(actual_df, expected)
    assert "_mask1" in actual_df._jdf.queryExecution().analyzed().toString()
    assert all("_left_tile" in columns for columns in left_columns_per_join)
