import hashlib
import os
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from nearkin.functions import days, hashes, text
from nearkin.operators.articles.posts import fingerprint_posts
from nearkin.rules import ArticleRules, NameRules
from tests import brute
from tests.helpers import create_df
from tests.samples import EDGE_CASE_NICKNAMES


def apply(spark, column_fn, values, data_type="string"):
    """Apply a column function to the values and return a dict mapping each input to its result."""
    df = create_df(spark, list(enumerate(values)), f"place int, value {data_type}")
    results = dict(df.select("place", column_fn(col("value"))).collect())
    return {value: results[index] for index, value in enumerate(values)}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_hash_accepts_only_nonzero_uint64_ascii_decimals(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {
        "1": 1,
        "0" * 70 + "5": 5,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): -(2**63),
        str(2**64 - 1): -1,
    }
    invalid = [
        None,
        "",
        "0",
        "00",
        "-5",
        "+5",
        "1.5",
        "1e3",
        "0x1F",
        " 5",
        "5\n",
        "５",
        str(2**64),
        "9" * 60,
    ]
    assert apply(spark, hashes.parse_hash, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(1, 2**64 - 1), min_size=1, max_size=50))
def test_hash_parse_and_format_round_trip(spark, values):
    hash_strings = [str(value) for value in values]
    assert apply(
        spark, lambda value: hashes.format_hash(hashes.parse_hash(value)), hash_strings
    ) == {s: s for s in hash_strings}


@pytest.mark.parametrize("bands", [3, 4, 5, 7, 64])
def test_bands_cover_each_bit_once(bands):
    masks = [mask % 2**64 for mask in hashes.band_masks(bands)]
    assert sum(masks) == 2**64 - 1
    assert sum(mask.bit_count() for mask in masks) == 64


def test_first_band_contains_most_significant_bits(spark):
    simhash = brute.to_signed(0xFFFF_0002_8000_0004)
    actual = apply(
        spark, lambda value: hashes.band_values(value, 4), [simhash], "bigint"
    )
    assert actual == {simhash: [(1, 0xFFFF), (2, 2), (3, 0x8000), (4, 4)]}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_day_accepts_only_valid_yyyymmdd_dates(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {
        "20240229": date(2024, 2, 29),
        "00010101": date.min,
        "15821010": date(1582, 10, 10),
    }
    invalid = [
        None,
        "",
        "20230229",
        "20241301",
        "2024-03-02",
        "240302",
        "20240302 ",
        "２０２４０３０２",
        "00000101",
    ]
    assert apply(spark, days.parse_day, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_timestamps_convert_to_utc_dates(spark):
    timestamps = [
        datetime(2024, 3, 1, 23, 59, 59, 999999, UTC),
        datetime(2024, 3, 2, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
    ]
    assert apply(spark, days.utc_day, timestamps, "timestamp") == {
        ts: ts.date() for ts in timestamps
    }


@pytest.mark.parametrize("day", ["20160231", "today", "2016-0302", "2016W091", ""])
def test_as_day_rejects_invalid_dates(day):
    with pytest.raises(ValueError, match="day"):
        days.as_day(day)


def test_window_spans_leap_day():
    window = days.get_window_days("20160302", 6)
    assert (window[0], window[-1], len(window)) == (
        date(2016, 2, 25),
        date(2016, 3, 2),
        7,
    )


def test_trim_strips_control_characters_but_preserves_non_ascii_spaces(spark):
    unicode_padded = "\N{IDEOGRAPHIC SPACE}a\N{NO-BREAK SPACE}"
    assert apply(spark, text.trim_blanks, ["\x00\t a b \x1f\n", unicode_padded]) == {
        "\x00\t a b \x1f\n": "a b",
        unicode_padded: unicode_padded,
    }


def test_skeleton_keeps_letters_and_digits_of_nfkc_form(spark):
    names = [
        *filter(None, EDGE_CASE_NICKNAMES),
        "e\N{COMBINING ACUTE ACCENT}①™ﬁ\N{ZERO WIDTH SPACE}",
        "㈱ｶﾞ",
    ]
    assert apply(spark, text.skeleton, names) == {
        name: brute.name_skeleton(name) for name in names
    }


def test_common_prefix_counts_code_points(spark):
    words = [
        "",
        "a",
        "a\N{GRINNING FACE}",
        "a\N{GRINNING FACE}b",
        "a\N{WINKING FACE}b",
        "b",
    ]
    pairs_df = create_df(
        spark,
        [(left, right) for left in words for right in words],
        "one string, other string",
    )
    for left, right, length in pairs_df.withColumn(
        "length", text.common_prefix_length("one", "other")
    ).collect():
        assert length == len(os.path.commonprefix([left, right]))


def test_simhash_is_bitwise_majority_of_distinct_word_hashes(spark):
    words = ["alpha", "beta", "北京美食", "42"]
    word_hashes = [
        int(hashlib.md5(word.encode()).hexdigest()[:16], 16) for word in words
    ]
    expected = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(word_hash >> bit & 1 for word_hash in word_hashes) > len(words)
    )
    bodies = {
        1: "alpha beta 北京美食 42",
        2: "42_北京美食，BETA\nalpha... Alpha!",
        3: " ?! ",
        4: None,
    }
    posts_df = create_df(
        spark,
        [(post_id, "a", None, body) for post_id, body in [*bodies.items()] * 2],
        "posts",
    )
    actual = sorted(fingerprint_posts(posts_df).select("post_id", "simhash").collect())
    assert actual == [
        (1, brute.to_signed(expected)),
        (2, brute.to_signed(expected)),
        (3, None),
        (4, None),
    ]


@pytest.mark.parametrize(
    ("rules", "setting"),
    [
        (NameRules, {"block_cap": 1}),
        (NameRules, {"prefix_len": 0}),
        (ArticleRules, {"bands": 0}),
        (ArticleRules, {"lookback_days": -1}),
    ],
)
def test_rules_reject_invalid_settings(rules, setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        rules(**setting)
