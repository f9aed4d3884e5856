"""Tests that computing review evidence avoids unnecessary work. All accounts and verdicts are synthetic."""

from datetime import date

from nearkin.operators.accounts import evidence
from nearkin.operators.articles.fingerprints import ARTICLE_SCHEMA
from tests.helpers import assert_rows, create_df
from tests.samples import utc_timestamp

DAY = date(2024, 2, 20)


def test_partners_arriving_after_last_review_are_pruned(spark, monkeypatch):
    increment_dfs = []
    original_by_review = evidence._by_review
    monkeypatch.setattr(
        evidence,
        "_by_review",
        lambda df, reviewed_df: increment_dfs.append(df)
        or original_by_review(df, reviewed_df),
    )
    article_rows = [
        (f"u{hour}", 7, DAY, utc_timestamp(DAY, hour)) for hour in range(20)
    ]
    articles_df = create_df(
        spark, article_rows, f"{ARTICLE_SCHEMA}, first_loaded_at timestamp"
    )
    reviews = [
        (1, "u0", utc_timestamp(DAY, 2), True),
        (2, "u0", utc_timestamp(DAY, 3), True),
        (3, "u9", utc_timestamp(DAY, 9), None),
    ]
    evidence_df = evidence.review_evidence(
        create_df(spark, reviews, "account_reviews"), articles_df
    )
    assert_rows(
        evidence_df.select("review_id", "n_sameday", "n_partners"),
        [(1, 1, 1), (2, 1, 2), (3, 0, 0)],
    )
    assert increment_dfs[0].filter("n_partners IS NOT NULL").count() == 2
