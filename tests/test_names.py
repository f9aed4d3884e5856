"""All nicknames in these tests are synthetic."""

import random
from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest

from nearkin.operators.names import diagnostics, matching
from nearkin.operators.names.members import (
    block_sizes,
    distinct_members,
    oversized_blocks,
)
from nearkin.plans.buckets import BucketLimits
from nearkin.queries import inputs
from nearkin.queries.names import disguised_name_groups
from nearkin.rules import NameRules
from tests import brute
from tests.helpers import assert_rows, collect_row_counts, create_df
from tests.samples import mutate_name

NICKNAMES = {
    "a01": "Coffee Shop",
    "a02": "coffeeshop",
    "a03": "coffeeshops",
    "a04": "coffeeshop123",
    "a05": "koffeeshop",
    "a06": "co ffeeshop",
    "a07": "abc",
    "a08": "12345678",
    "a09": "12345@qq.com",
    "a10": "12345@QQ.com",
    "a11": "新注册公众号1",
    "a12": "微信公众号abc",
    "a13": "abcde",
    "a14": "abcdx",
    "a15": "abcdef",
    "a16": "北京美食",
    "a17": "北京美味",
    "a18": "北京美食攻略",
    "a19": "123 456",
    "a20": "123 457",
    "a21": "ab-c",
    "a22": "ab-d",
    "a23": "news:daily",
    "a24": "news:daily2",
    "a25": None,
}
EXPECTED_LOOKALIKES = [
    ("a01", "a02", 0),
    ("a01", "a03", 1),
    ("a02", "a03", 1),
    ("a13", "a15", 1),
    ("a14", "a15", 2),
    ("a16", "a18", 2),
    ("a21", "a22", 1),
    ("a23", "a24", 1),
]


def create_members_df(spark, accounts, rules=NameRules()):
    return distinct_members(create_df(spark, accounts, "accounts"), rules)


def select_ids_and_distance(pairs_df):
    return pairs_df.select("account_id_1", "account_id_2", "distance")


def test_filters_leave_19_members_in_8_blocks(spark):
    members_df = create_members_df(spark, NICKNAMES.items())
    assert (members_df.count(), block_sizes(members_df).count()) == (19, 8)


@pytest.mark.parametrize("seed", [1, 2])
def test_pairs_do_not_depend_on_row_order_or_duplicates(spark, seed):
    accounts = random.Random(seed).sample(
        list(NICKNAMES.items()) * seed, len(NICKNAMES) * seed
    )
    assert_rows(
        select_ids_and_distance(
            matching.similar_names(create_members_df(spark, accounts))
        ),
        EXPECTED_LOOKALIKES,
    )


def test_emoji_counts_as_one_edit_and_transposition_as_two(spark):
    accounts = [("a", "abcdef"), ("b", "abcdef\N{GRINNING FACE}"), ("c", "abcedf")]
    assert_rows(
        select_ids_and_distance(
            matching.similar_names(create_members_df(spark, accounts))
        ),
        [("a", "b", 1), ("a", "c", 2)],
    )


def test_lowercasing_follows_unicode_rules(spark):
    actual_df = create_members_df(spark, [("a", "İSTANBUL"), ("b", "ΟΔΟΣ ΜΑΣ")])
    assert_rows(
        actual_df, [("İST".lower(), "a", "İSTANBUL".lower()), ("οδο", "b", "οδοσμας")]
    )


def test_block_of_400_is_reported_as_oversized_and_block_of_399_is_compared(spark):
    members_df = create_members_df(
        spark,
        [
            (f"id{n}", f"{size} shared name")
            for size in (399, 400, 401)
            for n in range(size)
        ],
    )
    assert_rows(
        matching.similar_names(members_df).groupBy("block_key").count(),
        [("399", 399 * 398 // 2)],
    )
    assert_rows(oversized_blocks(members_df), [("400", 400), ("401", 401)])
    oversized_counts_df = (
        matching.similar_names_oversized(members_df).groupBy("block_key").count()
    )
    assert_rows(oversized_counts_df, [("400", 400 * 399 // 2), ("401", 401 * 400 // 2)])


def test_rules_are_configurable(spark):
    rules = NameRules(
        min_length=3,
        stop_prefixes=("test",),
        prefix_len=1,
        max_distance=1,
        short_length=0,
    )
    accounts = [
        ("a", "cat"),
        ("b", "cut"),
        ("c", "cub"),
        ("d", "test1"),
        ("e", "test2"),
    ]
    actual_df = matching.similar_names(create_members_df(spark, accounts, rules), rules)
    assert_rows(select_ids_and_distance(actual_df), [("a", "b", 1), ("b", "c", 1)])


@pytest.mark.parametrize(
    "limits", [matching.EDIT_LIMITS, BucketLimits(2, 2, 0, 1)], ids=["whole", "split"]
)
def test_search_without_blocking_applies_same_filters_as_brute_force(spark, limits):
    rng = random.Random(3)
    names = [
        (f"id{rng.randrange(40)}", mutate_name(rng, stem, "12a-", rng.randrange(3)))
        for stem in ("1212", "121212", "aaaaa") * 50
    ]
    actual_df = matching.all_similar_names(
        create_df(spark, names, "account_id string, name string"), limits=limits
    )
    assert_rows(actual_df, brute.name_pairs(names))


def test_blocking_recall_counts_heavily_duplicated_name_without_enumerating_pairs(
    spark,
):
    size = 200_000
    members_df = spark.range(size).selectExpr(
        "'the' AS block_key", "string(id) AS account_id", "'thesamename' AS name"
    )
    assert (0, 0, size * (size - 1) // 2, 0, 0.0) in collect_row_counts(
        diagnostics.blocking_recall(members_df)
    )


def test_disguised_names_normalize_to_same_skeleton(spark):
    accounts = [
        ("a", "Tea Room"),
        ("b", "ＴＥＡ\N{IDEOGRAPHIC SPACE}ｒｏｏｍ"),
        ("b", "tea-room\N{GRINNING FACE}"),
        ("c", "te aroom"),
        ("c", "tearoom"),
        ("d", "only mine"),
        ("d", "only-mine"),
        ("e", "----"),
        ("f", "----"),
        (None, "tearoom"),
    ]
    spellings = [
        ("a", "tearoom"),
        ("b", "ｔｅａ\N{IDEOGRAPHIC SPACE}ｒｏｏｍ"),
        ("b", "tea-room\N{GRINNING FACE}"),
        ("c", "tearoom"),
    ]
    assert_rows(
        matching.disguised_name_groups(create_members_df(spark, accounts)),
        [(*row, "tearoom", 3, 3) for row in spellings],
    )


def test_disguised_name_groups_match_brute_force(spark, data_dir):
    members_by_skeleton = defaultdict(set)
    for _, account_id, name in inputs.members(spark, data_dir).collect():
        members_by_skeleton[brute.name_skeleton(name)].add((account_id, name))
    expected = [
        (*member, skeleton, n_accounts, len({name for _, name in group}))
        for skeleton, group in members_by_skeleton.items()
        if skeleton and (n_accounts := len({account_id for account_id, _ in group})) > 1
        for member in group
    ]
    assert_rows(disguised_name_groups(spark, data_dir), expected)


def test_stop_prefix_must_match_strict_majority_of_block(spark):
    blocks = {
        "half": ["userA1", "userA2", "userB1", "userB2"],
        "whole": ["same", "same", "same", "sad"],
        "none": "wxyz",
    }
    rows = [
        (key, f"id{i}", name)
        for key, names in blocks.items()
        for i, name in enumerate(names)
    ]
    members_df = create_df(
        spark, rows, "block_key string, account_id string, name string"
    )
    actual_df = diagnostics.stop_prefix_candidates(members_df, NameRules(block_cap=4))
    assert_rows(
        actual_df, [("half", 4, "user", 4), ("whole", 4, "same", 3), ("none", 4, "", 4)]
    )


def test_funnel_counts_sum_to_total_candidates(spark):
    members_df = create_members_df(spark, NICKNAMES.items())
    n_candidates = sum(
        left.block_key == right.block_key
        for left, right in combinations(members_df.collect(), 2)
    )
    funnel = dict(diagnostics.candidate_funnel(members_df).collect())
    assert sum(funnel.values()) == n_candidates
    assert (funnel["matched"], funnel["both_digits"], funnel["both_short"]) == (
        len(EXPECTED_LOOKALIKES),
        1,
        2,
    )
