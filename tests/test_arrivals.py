"""Check that a batch is deduplicated only against stored articles from the same dates. All accounts are synthetic."""

from datetime import date

from nearkin.jobs import article_updates
from nearkin.sources.store import Store
from tests import brute
from tests.helpers import create_article_df, assert_rows


def test_large_batch_uses_adjacent_dates_for_matching_but_not_deduplication(
    spark, tmp_path, monkeypatch
):
    stored = [
        ("a", 7, date(2024, 3, 1)),
        ("b", 7, date(2024, 3, 2)),
        ("c", 6, date(2024, 3, 3)),
    ]
    new_article = ("d", 7, date(2024, 3, 2))
    store = Store(spark, str(tmp_path))
    with store.commit() as changes:
        changes.append(article_updates.ARTICLES, create_article_df(spark, stored))
    union_inputs = []
    union_all = article_updates.union_all
    monkeypatch.setattr(article_updates, "SMALL_BATCH_ROWS", 0)
    monkeypatch.setattr(
        article_updates,
        "union_all",
        lambda dfs: union_inputs.append(dfs[1]) or union_all(dfs),
    )
    batch = article_updates.ArticleBatch(
        store, create_article_df(spark, [stored[1], new_article, new_article])
    )
    assert_rows(union_inputs[0].drop("stored"), [stored[1]])
    assert_rows(batch.new, [new_article])
    assert_rows(
        batch.new_pairs(),
        set(brute.article_pairs([*stored, new_article]))
        - set(brute.article_pairs(stored)),
    )
