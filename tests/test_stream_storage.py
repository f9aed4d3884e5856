"""Test that the streaming matcher materializes each delivery only once. All accounts are synthetic."""

from datetime import date

from nearkin.jobs import article_updates
from nearkin.queries.streams import stream_near_duplicate_articles
from nearkin.sources.store import Store
from nearkin.streaming import articles
from tests.helpers import assert_rows
from tests.samples import delivery, write_tables


def test_accepted_articles_are_not_materialized_again(spark, tmp_path, monkeypatch):
    materialized_columns = []
    original_materialize = article_updates.materialize
    monkeypatch.setattr(
        article_updates,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or original_materialize(df),
    )
    day = date(2024, 3, 1)
    rows = [delivery(("a", 7, day)), delivery(("b", 6, day)), delivery(("", 7, day))]
    input_dir = write_tables(tmp_path, {"fingerprints": rows})
    output_dir = f"{tmp_path}/output"
    assert_rows(
        stream_near_duplicate_articles(spark, input_dir, output_dir),
        [("a", 7, day, "b", 6, day, 1)],
    )
    assert_rows(
        Store(spark, output_dir)
        .read(articles.QUARANTINED_DELIVERIES)
        .select("simhash", "status"),
        [("7", "no_account")],
    )
    assert not materialized_columns
