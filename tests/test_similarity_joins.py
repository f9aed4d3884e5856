"""Test that similarity joins match brute-force results exactly under every strategy for skewed buckets."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from nearkin.operators.joins.edits import edit_distance_join, screen_names
from nearkin.operators.joins.hamming import hamming_join
from nearkin.plans import buckets
from nearkin.plans.buckets import BucketLimits
from tests import brute
from tests.helpers import assert_rows, create_df
from tests.samples import flip_bits, mutate_name

BUCKET_STRATEGIES = {
    "as they are": BucketLimits(1000, 1000, 10**9, 0),
    "tiled": BucketLimits(3, 7, 0, 0),
    "split, then tiled": BucketLimits(2, 2, 0, 2),
}
parametrize_bucket_strategies = pytest.mark.parametrize(
    "limits", BUCKET_STRATEGIES.values(), ids=BUCKET_STRATEGIES
)


def create_hash_df(spark, hashes):
    return create_df(spark, [(value,) for value in hashes], "simhash bigint")


def create_name_df(spark, names):
    return create_df(spark, [(name,) for name in names], "name string")


def generate_skewed_hashes(seed):
    """Generate groups of near-duplicate hashes from base hashes, half of which share the same top band."""
    rng = random.Random(seed)
    base_hashes = [
        rng.getrandbits(64) if i % 2 else 0xABCD << 48 | rng.getrandbits(48)
        for i in range(30)
    ]
    return sorted(
        {
            brute.to_signed(flip_bits(rng, base, rng.randrange(6)))
            for base in base_hashes
            for _ in range(12)
        }
    )


def generate_skewed_names(seed):
    rng = random.Random(seed)
    stems = [
        "",
        "ab",
        "the daily",
        "the daily news",
        "北京\N{GRINNING FACE}美食攻略",
        "aaaaaaaa",
    ]
    return sorted(
        {
            mutate_name(rng, stem, "aé美", rng.randrange(5))
            for stem in stems
            for _ in range(35)
        }
    )


def reference_name_pairs(left, right, max_distance):
    return [
        (a, b, distance)
        for a, b in product(left, right)
        if (distance := brute.edit_distance(a, b)) <= max_distance
    ]


@parametrize_bucket_strategies
def test_hamming_self_join_matches_brute_force(spark, limits):
    hashes = generate_skewed_hashes(1)
    hashes_df = create_hash_df(spark, hashes)
    similar_pairs = [
        (a, b, distance)
        for a, b in product(hashes, hashes)
        if (distance := brute.hamming_distance(a, b)) <= 4
    ]
    expected = [pair for pair in similar_pairs if brute.share_a_band(*pair[:2])]
    assert len(expected) < len(similar_pairs)
    assert_rows(
        hamming_join(hashes_df, hashes_df, max_distance=4, bands=4, limits=limits),
        expected,
    )


@pytest.mark.parametrize(("max_distance", "bands"), [(0, 4), (2, 3), (7, 8)])
def test_hamming_join_has_full_recall_with_enough_bands(spark, max_distance, bands):
    hashes = generate_skewed_hashes(2)
    left, right = hashes[::2], hashes[::3]
    expected = [
        (a, b, distance)
        for a, b in product(left, right)
        if (distance := brute.hamming_distance(a, b)) <= max_distance
    ]
    limits = BUCKET_STRATEGIES["split, then tiled"]
    actual_df = hamming_join(
        create_hash_df(spark, left),
        create_hash_df(spark, right),
        max_distance=max_distance,
        bands=bands,
        limits=limits,
    )
    assert_rows(actual_df, expected)


def test_hamming_join_matches_only_within_scope(spark):
    hashes_df = create_df(
        spark, [("x", 8), ("x", 9), ("y", 10)], "channel string, simhash bigint"
    )
    actual_df = hamming_join(
        hashes_df,
        hashes_df,
        max_distance=4,
        bands=4,
        scope=["channel"],
        condition=expr("simhash_1 < simhash_2"),
    )
    assert_rows(actual_df, [("x", 8, "x", 9, 1)])


@parametrize_bucket_strategies
def test_edit_join_matches_brute_force(spark, limits):
    names = generate_skewed_names(1)
    names_df = create_name_df(spark, names)
    assert_rows(
        edit_distance_join(names_df, names_df, max_distance=2, limits=limits),
        reference_name_pairs(names, names, 2),
    )


@pytest.mark.parametrize(
    "limits",
    [BucketLimits(2, 2, 0, 2), BucketLimits(40, 40, 0, 2)],
    ids=["all seen", "sampled"],
)
def test_edit_join_is_exact_when_common_prefix_and_suffix_are_stripped(spark, limits):
    rng = random.Random(4)
    templated_names = [
        f"thebestof{mutate_name(rng, '0000', '012', 5)}news" for _ in range(400)
    ]
    names = sorted(
        {
            *templated_names,
            *(mutate_name(rng, name, "xy", 2) for name in templated_names[:12]),
        }
    )
    names_df = create_name_df(spark, names)
    assert_rows(
        edit_distance_join(names_df, names_df, max_distance=2, limits=limits),
        reference_name_pairs(names, names, 2),
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.sets(st.text("ab\N{GRINNING FACE}", max_size=9), min_size=15, max_size=40),
    st.integers(0, 4),
    st.integers(0, 3),
)
def test_edit_join_is_exact_at_any_distance(spark, names, max_distance, shared_opening):
    names_df = create_name_df(spark, names)
    actual_df = edit_distance_join(
        names_df, names_df, max_distance=max_distance, shared_opening=shared_opening
    )
    assert_rows(actual_df, reference_name_pairs(names, names, max_distance))


@pytest.mark.parametrize("broadcast_bytes", [0, 10**7])
def test_screening_returns_same_matches_with_and_without_broadcast(
    spark, broadcast_bytes
):
    watchlist = generate_skewed_names(2)[::9]
    names = generate_skewed_names(3)
    actual_df = screen_names(
        create_name_df(spark, watchlist),
        create_name_df(spark, names),
        max_distance=2,
        broadcast_bytes=broadcast_bytes,
    )
    assert_rows(actual_df, reference_name_pairs(watchlist, names, 2))


@pytest.fixture
def meetings(monkeypatch):
    """Capture the candidate pairs produced by each bucket join, before verification."""
    candidate_dfs, original_join = [], buckets._meet
    monkeypatch.setattr(
        buckets,
        "_meet",
        lambda sides: candidate_dfs.append(original_join(sides)) or candidate_dfs[-1],
    )
    return candidate_dfs


def test_hamming_join_avoids_all_pairs_comparison_on_shared_band(spark, meetings):
    size = 20_000
    hashes_df = spark.range(size).selectExpr("xxhash64(id) >>> 16 AS simhash")
    assert hamming_join(hashes_df, hashes_df, max_distance=4, bands=4).count() >= size
    assert sum(df.count() for df in meetings) < size**2 / 100


def test_edit_join_avoids_all_pairs_comparison_on_shared_prefix(spark, meetings):
    size = 20_000
    names_df = spark.range(size).selectExpr(
        "'unnamed' || right(conv(hex(xxhash64(id)), 16, 36), 10) AS name"
    )
    assert edit_distance_join(names_df, names_df, max_distance=2).count() >= size
    assert sum(df.count() for df in meetings) < size**2 / 100
