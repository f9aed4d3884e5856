"""Tests that a batch's articles are written without an extra shuffle. All accounts are synthetic."""

from nearkin.jobs import article_updates
from nearkin.sources import store as store_module
from tests.helpers import assert_rows, create_df
from tests.samples import delivery, generate_story_articles


def test_new_articles_are_written_without_repartitioning(spark, tmp_path, monkeypatch):
    repartition_cols = []
    original_writer = store_module.partitioned_writer
    monkeypatch.setattr(
        store_module,
        "partitioned_writer",
        lambda *args: repartition_cols.append(args[1]) or original_writer(*args),
    )
    store = store_module.Store(spark, str(tmp_path))
    articles = generate_story_articles(3)
    article_updates.apply_repeat_batch(
        store,
        1,
        create_df(spark, [delivery(article) for article in articles], "fingerprints"),
    )
    assert_rows(store.read(article_updates.ARTICLES), set(articles))
    assert sorted(repartition_cols) == ["dt", "month"]
