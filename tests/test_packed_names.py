"""Test that edit distance joins with packed buckets match brute-force results exactly. All names are synthetic."""

import pytest

from nearkin.operators.joins.edits import edit_distance_join
from nearkin.plans import buckets
from nearkin.plans.buckets import BucketLimits
from tests.helpers import assert_rows
from tests.test_similarity_joins import (
    reference_name_pairs,
    generate_skewed_names,
    create_name_df,
)


@pytest.mark.parametrize(
    ("max_distance", "rows_per_side"), [(0, 1000), (3, 1000), (2, 8)]
)
def test_packed_edit_join_matches_brute_force(
    spark, monkeypatch, max_distance, rows_per_side
):
    left_columns_per_join = []
    original_join = buckets._meet
    monkeypatch.setattr(
        buckets,
        "_meet",
        lambda sides: left_columns_per_join.append(sides.left.columns)
        or original_join(sides),
    )
    names = generate_skewed_names(1)
    names_df = create_name_df(spark, [*names, None])
    limits = BucketLimits(rows_per_side, rows_per_side, 0, 1, packed_rows=rows_per_side)
    actual_df = edit_distance_join(
        names_df, names_df, max_distance=max_distance, limits=limits
    )
    assert_rows(actual_df, reference_name_pairs(names, names, max_distance))
    assert all("_left_tile" in columns for columns in left_columns_per_join)
