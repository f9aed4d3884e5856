"""Test rewritten post detection against a pure Python reference implementation. All posts are synthetic."""

import hashlib
import random
import re
from datetime import UTC, datetime, timedelta
from itertools import combinations

from nearkin.operators.articles import rewrites
from nearkin.operators.articles.rewrites import rewritten_pairs
from tests.helpers import assert_rows, create_df

MIDNIGHT = datetime(2024, 3, 1, tzinfo=UTC)


def simhash(words):
    hashes = [int(hashlib.md5(word.encode()).hexdigest()[:16], 16) for word in words]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_pairs(posts):
    words = {
        post_id: set(re.findall(r"[^\W_]+", (body or "").lower()))
        for post_id, _, _, body in posts
    }
    sorted_posts = sorted(
        {
            (sent_at, post_id, account)
            for post_id, account, sent_at, _ in posts
            if account and sent_at
        }
    )
    for (earlier_ts, id_2, account_2), (later_ts, id_1, account_1) in combinations(
        sorted_posts, 2
    ):
        n_shared = len(words[id_1] & words[id_2])
        n_union = len(words[id_1] | words[id_2])
        if (
            account_1 != account_2
            and (later_ts.date() - earlier_ts.date()).days <= 6
            and 5 * n_shared >= 3 * n_union > 0
        ):
            diff_bits = simhash(words[id_1]) ^ simhash(words[id_2])
            if diff_bits.bit_count() > 4 or all(
                diff_bits >> shift & 0xFFFF for shift in (0, 16, 32, 48)
            ):
                yield id_1, id_2, account_1, account_2, n_shared, n_shared / n_union, diff_bits.bit_count()


def make_post_body(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_jaccard_threshold_and_six_day_window_are_inclusive_bounds(spark):
    posts = [
        (1, "origin", MIDNIGHT, make_post_body(0, 40)),
        (2, "three fifths", MIDNIGHT, make_post_body(10, 50)),
        (3, "just under", MIDNIGHT, make_post_body(-11, 30)),
        (4, "origin", MIDNIGHT, make_post_body(100, 140)),
        (
            5,
            "sixth day",
            MIDNIGHT + timedelta(days=7, microseconds=-1),
            make_post_body(110, 150),
        ),
        (
            6,
            "origin",
            MIDNIGHT + timedelta(days=1, microseconds=-1),
            make_post_body(200, 240),
        ),
        (7, "seventh day", MIDNIGHT + timedelta(days=7), make_post_body(210, 250)),
    ]
    expected = list(reference_pairs(posts))
    assert [(pair[0], pair[1], pair[5]) for pair in expected] == [
        (2, 1, 0.6),
        (5, 4, 0.6),
    ]
    assert_rows(rewritten_pairs(create_df(spark, posts, "posts")), expected)


def test_pairs_match_reference_on_edge_case_rows(spark):
    rng, posts = random.Random(0), []
    for post_id in range(250):
        start = rng.randrange(30)
        text = rng.choice(
            [make_post_body(start, start + rng.randint(1, 15))] * 9
            + [None, "", "?!", "字字 W1,w1"]
        )
        sent_at = rng.choice(
            [MIDNIGHT + timedelta(hours=8 * rng.randrange(90))] * 20 + [None]
        )
        posts.append((post_id, rng.choice([None, "", *"abcdefghijkl"]), sent_at, text))
    expected = list(reference_pairs(posts))
    assert len(expected) > 100
    assert_rows(
        rewritten_pairs(create_df(spark, posts + posts[:30], "posts")), expected
    )


def test_posts_of_any_length_match_at_exact_jaccard_threshold(spark):
    posts = []
    for i, fifth in enumerate([1, 12, 13, 20, 26, 50, 52, 100, 103, 171, 900]):
        offset = 10_000 * i
        spans = [
            (0, 5 * fifth),
            (0, 3 * fifth),
            (0, 3 * fifth - 1),
            (0, 4 * fifth),
            (fifth, 5 * fifth),
        ]
        for start, stop in spans:
            posts.append(
                (
                    len(posts),
                    f"u{len(posts)}",
                    MIDNIGHT,
                    make_post_body(offset + start, offset + stop),
                )
            )
    expected = list(reference_pairs(posts))
    assert sum(pair[5] == 0.6 for pair in expected) >= 20
    assert_rows(rewritten_pairs(create_df(spark, posts, "posts")), expected)


def test_random_word_overlap_generates_few_candidates(spark, monkeypatch):
    candidate_dfs = []
    original_candidates = rewrites._candidates
    monkeypatch.setattr(
        rewrites,
        "_candidates",
        lambda *args: candidate_dfs.append(original_candidates(*args))
        or candidate_dfs[-1],
    )
    rng = random.Random(1)
    word_samples = [rng.sample(range(1_000), 40) for _ in range(400)]
    word_samples += [rng.sample(range(1_000, 30_000), 2_000) for _ in range(40)]
    posts = [
        (n, f"u{n}", MIDNIGHT, " ".join(f"w{word}" for word in words))
        for n, words in enumerate(word_samples)
    ]
    assert_rows(rewritten_pairs(create_df(spark, posts, "posts")), [])
    assert candidate_dfs[0].count() < 40
