"""Tests for article matching. All accounts and fingerprints are synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, xxhash64
from nearkin.operators.articles import diagnostics, matching, repeats
from nearkin.operators.articles.fingerprints import (
    distinct_articles,
    rejected_deliveries,
    valid_deliveries,
)
from nearkin.operators.articles.matching import (
    match_day,
    match_new_articles,
    match_history,
)
from nearkin.operators.joins.hamming import HASH_LIMITS
from nearkin.plans import buckets
from nearkin.plans.buckets import BucketLimits
from nearkin.queries.articles import SMALL_TILES
from nearkin.rules import ArticleRules
from tests import brute
from tests.helpers import create_article_df, assert_rows, collect_row_counts, create_df
from tests.samples import generate_edge_case_tables, delivery, generate_story_articles

RUN_DAY = date(2016, 9, 18)
SENT_ARTICLES = [
    ("u1", 0x1111222233334444, 0),
    ("u1", 0x1111222233334444, 0),
    ("u2", 0x1111222233334444, 0),
    ("u3", 0x1111222233334443, 1),
    ("u4", 0x111122223333B444, 6),
    ("u5", 0x1110222333324445, 1),
    ("u6", 0x111122223333445B, 1),
    ("u7", 0x1111222233334444, 7),
    ("u8", 0xFFFFFFFFFFFFFFFF, 0),
    ("u8", 0xFFFFFFFFFFFFFFFE, 2),
    ("x1", 0, 0),
]
EXPECTED_MATCHES = [
    ("u1", "u2", 0),
    ("u1", "u3", 3),
    ("u1", "u4", 4),
    ("u2", "u3", 3),
    ("u2", "u4", 4),
    ("u8", "u8", 1),
]


@pytest.mark.parametrize(
    ("bands", "extra"), [(4, []), (5, [("u1", "u5", 4), ("u2", "u5", 4)])]
)
def test_match_day_at_distance_band_and_lookback_boundaries(spark, bands, extra):
    rows = [
        delivery((account_id, simhash, RUN_DAY - timedelta(days_ago)))
        for account_id, simhash, days_ago in SENT_ARTICLES
    ]
    pairs_df = match_day(
        distinct_articles(create_df(spark, rows, "fingerprints")),
        RUN_DAY,
        ArticleRules(bands=bands),
    )
    assert_rows(
        pairs_df.select("account_id_1", "account_id_2", "distance"),
        EXPECTED_MATCHES + extra,
    )


@pytest.mark.parametrize(("n_today", "n_history"), [(45, 2100), (1, 1500)])
def test_skewed_bucket_returns_all_pairs(spark, n_today, n_history):
    articles = [(f"t{n}", 77, RUN_DAY) for n in range(n_today)] + [
        (f"h{n}", 77, RUN_DAY - timedelta(2)) for n in range(n_history)
    ]
    pairs_df = match_day(
        create_article_df(spark, articles), RUN_DAY, limits=SMALL_TILES
    )
    assert (
        pairs_df.count()
        == pairs_df.distinct().count()
        == n_today * n_history + n_today * (n_today - 1) // 2
    )


@pytest.mark.parametrize("lookback_days", [0, 1, 6])
def test_match_history_equals_brute_force_across_periods(spark, lookback_days):
    articles = generate_story_articles(seed=lookback_days, n_stories=120, n_days=150)
    pairs_df = match_history(
        create_article_df(spark, articles),
        ArticleRules(lookback_days),
        BucketLimits(2, 2, 0, 1),
    )
    assert_rows(pairs_df, brute.article_pairs(articles, lookback_days))


@pytest.mark.parametrize(
    "limits", [HASH_LIMITS, BucketLimits(2, 2, 0, 1)], ids=["whole", "tiled"]
)
def test_new_articles_match_earlier_and_later_articles_without_duplicates(
    spark, limits
):
    articles = generate_story_articles(seed=4, n_stories=120, n_days=150)
    expected = [
        pair for pair in brute.article_pairs(articles) if min(pair[0], pair[3]) < "u010"
    ]
    flagged_df = create_article_df(spark, articles).withColumn(
        "fresh", col("account_id") < "u010"
    )
    assert_rows(match_new_articles(flagged_df, limits=limits), expected)


def test_every_delivery_is_either_valid_or_rejected_with_a_reason(spark):
    deliveries_df = create_df(
        spark, generate_edge_case_tables()["fingerprints"], "fingerprints"
    )
    reason_counts = collect_row_counts(
        rejected_deliveries(deliveries_df).select("status")
    )
    assert set(reason_counts) == {
        ("no_hash",),
        ("bad_hash",),
        ("bad_day",),
        ("no_account",),
    }
    assert (
        valid_deliveries(deliveries_df).count() + reason_counts.total()
        == deliveries_df.count()
    )


class TestOneArticleSentByEveryone:
    """Enumerating these 5 billion pairs is infeasible, so passing shows that they are never materialized."""

    SIZE = 100_000

    @pytest.fixture
    def articles(self, spark):
        select_exprs = [
            "'u' || id AS account_id",
            "77L AS simhash",
            f"date_add(DATE '{RUN_DAY}', int(id % 2)) AS dt",
        ]
        return spark.range(self.SIZE).selectExpr(*select_exprs)

    def test_repeats(self, articles):
        assert (
            repeats.daily_activity(articles).filter("n_repeats = 1").count()
            == self.SIZE
        )

    def test_pair_counts(self, articles):
        assert (
            diagnostics.banding_recall(articles).agg(F.sum("n_true")).first()[0]
            == self.SIZE * (self.SIZE - 1) // 2
        )


def test_dense_buckets_shorten_incremental_periods_without_changing_pairs(
    spark, monkeypatch
):
    articles_df = create_article_df(spark, generate_story_articles(5)).withColumn(
        "fresh", xxhash64("account_id", "dt") % 3 == 0
    )
    rules = ArticleRules()
    assert matching.fresh_period_length(articles_df, rules) == 49
    expected = collect_row_counts(match_new_articles(articles_df))
    monkeypatch.setattr(matching, "_bucket_density", lambda groups, rules: 60)
    assert matching.fresh_period_length(articles_df, rules) == 3
    assert collect_row_counts(match_new_articles(articles_df)) == expected != {}


def test_uniformly_dense_buckets_are_not_rebucketed(spark, monkeypatch):
    monkeypatch.setattr(
        buckets,
        "_set_apart",
        lambda sides, hot_buckets: pytest.fail("ordinary buckets were split"),
    )
    select_exprs = [
        "'u' || id AS account_id",
        "xxhash64(id div 2) ^ (id % 2) AS simhash",
        f"DATE '{RUN_DAY}' AS dt",
    ]
    recall_df = diagnostics.banding_recall(
        spark.range(100_000).selectExpr(*select_exprs), ArticleRules(bands=8)
    )
    assert_rows(
        recall_df.select("distance", "n_true"),
        [(0, 0), (1, 50_000), (2, 0), (3, 0), (4, 0)],
    )


@pytest.mark.parametrize(
    "packed_rows", [100_000, 60], ids=["all packed", "crowd set apart"]
)
def test_packed_buckets_equal_brute_force_across_packs_and_periods(
    spark, monkeypatch, packed_rows
):
    monkeypatch.setattr(matching, "PACKING_GROUPS", 0)
    monkeypatch.setattr(matching, "MAX_PACKED_ROWS", packed_rows)
    templated_articles = [
        (f"u{n % 40:03}", 0x1234 << 48 | n, RUN_DAY + timedelta(n % 60))
        for n in range(300)
    ]
    articles = [
        *generate_story_articles(seed=7, n_stories=60, n_days=150),
        *templated_articles,
    ]
    expected = list(brute.article_pairs(articles))
    articles_df = create_article_df(spark, articles)
    assert_rows(match_history(articles_df), expected)
    flagged_df = articles_df.withColumn("fresh", col("account_id") < "u010")
    assert_rows(
        match_new_articles(flagged_df),
        [pair for pair in expected if min(pair[0], pair[3]) < "u010"],
    )


def test_unpacked_buckets_with_short_periods_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(matching, "PACKING_GROUPS", 10**9)
    monkeypatch.setattr(matching, "_bucket_density", lambda groups, rules: 60)
    articles = generate_story_articles(5)
    flagged_df = create_article_df(spark, articles).withColumn("fresh", lit(True))
    assert_rows(match_new_articles(flagged_df), brute.article_pairs(articles))


def test_dense_buckets_do_not_replicate_new_groups(spark, monkeypatch):
    join_inputs = []
    original_join = matching.hamming_join
    monkeypatch.setattr(matching, "_bucket_density", lambda groups, rules: 60)
    monkeypatch.setattr(
        matching,
        "hamming_join",
        lambda *args, **kwargs: join_inputs.extend(args)
        or original_join(*args, **kwargs),
    )
    articles = generate_story_articles(5)
    flagged_df = create_article_df(spark, articles).withColumn("fresh", lit(True))
    assert_rows(match_new_articles(flagged_df), brute.article_pairs(articles))
    assert sum(df.count() for df in set(join_inputs)) <= 2 * len(
        {article[1:] for article in articles}
    )


def test_duplicate_groups_are_sorted_by_date_within_each_file(spark):
    groups_df = matching.group_articles(
        create_article_df(spark, generate_story_articles(5))
    ).groups
    rows = groups_df.withColumn("file", input_file_name()).collect()
    for path in {row.file for row in rows}:
        days = [row.dt for row in rows if row.file == path]
        assert days == sorted(days)


def test_packed_buckets_give_the_same_lag_profile(spark, monkeypatch):
    articles_df = create_article_df(
        spark, generate_story_articles(seed=7, n_stories=60, n_days=300)
    )
    expected = collect_row_counts(diagnostics.lag_profile(articles_df))
    monkeypatch.setattr(matching, "PACKING_GROUPS", 0)
    assert collect_row_counts(diagnostics.lag_profile(articles_df)) == expected
