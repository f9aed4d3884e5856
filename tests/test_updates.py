"""Test that incremental updates produce the same tables regardless of batching, replays or failures."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from nearkin import filesystem
from nearkin.jobs import account_updates, article_updates
from nearkin.jobs.article_updates import BAND_INDEX, MONTHLY_REPEATS, PAIRS
from nearkin.rules import NameRules
from nearkin.sources.store import Store
from tests import brute
from tests.helpers import assert_rows, collect_row_counts, create_df
from tests.samples import (
    generate_edge_case_tables,
    delivery,
    utc_timestamp,
    generate_story_articles,
)

DAY = date(2024, 3, 1)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, f"{tmp_path}/store", shards=3)


def create_deliveries_df(spark, articles):
    return create_df(spark, map(delivery, articles), "fingerprints")


def test_merge_changes_is_independent_of_order_and_batching(spark, store, tmp_path):
    tables = generate_edge_case_tables()
    changes = random.Random(1).sample(
        tables["nickname_changes"], len(tables["nickname_changes"])
    )
    single_batch_store = Store(spark, f"{tmp_path}/at_once")
    for target, batches in (
        (single_batch_store, [changes]),
        (store, [changes[:50], changes[50:], changes[:70]]),
    ):
        account_updates.store_accounts(
            target, create_df(spark, tables["accounts"], "accounts")
        )
        for batch in batches:
            account_updates.merge_changes(
                target, create_df(spark, batch, "nickname_changes")
            )
    assert collect_row_counts(
        account_updates.read_active_accounts(store)
    ) == collect_row_counts(account_updates.read_active_accounts(single_batch_store))


def test_out_of_order_change_does_not_rename_or_reopen_account(spark, store):
    account_updates.store_accounts(
        store, create_df(spark, [("a", "old"), ("b", "old"), ("c", "old")], "accounts")
    )
    newer_changes = [
        (1, "a", "newest", False, utc_timestamp(DAY, 5)),
        (2, "b", None, True, utc_timestamp(DAY, 5)),
    ]
    older_changes = [
        (3, "a", "stale", False, utc_timestamp(DAY)),
        (4, "b", "stale", False, utc_timestamp(DAY)),
        (5, "d", None, False, utc_timestamp(DAY)),
    ]
    for batch in (newer_changes, older_changes):
        account_updates.merge_changes(
            store, create_df(spark, batch, "nickname_changes")
        )
    expected = [
        ("a", "newest", "updated", 1),
        ("c", "old", "kept", None),
        ("d", None, "inserted", 5),
    ]
    assert_rows(account_updates.read_active_accounts(store), expected)


def test_crossing_block_cap_adds_and_removes_pairs_of_unchanged_accounts(spark, store):
    rules = NameRules(block_cap=3)
    accounts = [
        ("a", "teahouse"),
        ("b", "teahouses"),
        ("c", "coffeebar"),
        ("d", "coffeebars"),
        ("e", "coffeebarn"),
    ]
    account_updates.store_accounts(
        store,
        create_df(spark, [*accounts, ("f", "juicebar"), ("g", "juicebar")], "accounts"),
    )
    account_updates.store_name_pairs(store, rules)
    changes_df = create_df(
        spark, [(1, "e", "teapot shop", False, utc_timestamp(DAY))], "nickname_changes"
    )
    coffee_pair = ("cof", "c", "coffeebar", "d", "coffeebars", 1)
    expected = [
        (*coffee_pair, "added"),
        ("tea", "a", "teahouse", "b", "teahouses", 1, "removed"),
    ]
    assert_rows(account_updates.refresh_name_pairs(store, changes_df, rules), expected)
    assert_rows(
        store.read(account_updates.NAME_PAIRS).drop("shard"),
        [coffee_pair, ("jui", "f", "juicebar", "g", "juicebar", 0)],
    )
    version = store.latest.version
    assert account_updates.refresh_name_pairs(store, changes_df, rules).isEmpty()
    assert store.latest.version == version


def test_late_original_adds_pairs_only_to_partitions_of_its_duplicates(spark, store):
    stored = [
        ("copier", 7, DAY),
        ("x", -99, DAY + timedelta(1)),
        ("y", -99, DAY + timedelta(1)),
    ]
    late_articles = [("writer", 6, DAY - timedelta(2)), stored[1]]
    article_updates.merge_pairs(store, create_deliveries_df(spark, stored))
    published_paths = store.folders(PAIRS)
    article_updates.merge_pairs(
        store,
        create_deliveries_df(spark, late_articles),
        published_before=DAY + timedelta(2),
    )
    assert_rows(
        store.read(PAIRS),
        [
            (*stored[1], *stored[2], 0, "stored"),
            (*stored[0], *late_articles[0], 1, "late"),
        ],
    )
    assert store.folders(PAIRS, [str(DAY + timedelta(1))]) == published_paths
    version = store.latest.version
    article_updates.merge_pairs(
        store,
        create_deliveries_df(spark, late_articles),
        published_before=DAY + timedelta(2),
    )
    assert store.latest.version == version


def test_monthly_counts_are_correct_after_failure_and_replay(spark, store, monkeypatch):
    articles = generate_story_articles(seed=6)
    batches = {
        1: create_deliveries_df(spark, articles[::2]),
        2: create_deliveries_df(spark, articles[1::2] + articles[:20]),
    }

    def inject_failure(*args):
        raise InterruptedError

    with pytest.raises(ValueError, match="batch 1 must be applied"):
        article_updates.apply_repeat_batch(store, 2, batches[2])
    article_updates.apply_repeat_batch(store, 1, batches[1])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "create_text", inject_failure)
        article_updates.apply_repeat_batch(store, 2, batches[2])
    reopened_store = Store(spark, store.root)
    assert [
        article_updates.apply_repeat_batch(reopened_store, *batch)
        for batch in batches.items()
    ] == [False, True]
    pairs = brute.article_pairs(articles)
    repeats = {pair[:3] for pair in pairs} | {
        pair[3:6] for pair in pairs if pair[2] == pair[5]
    }
    expected = Counter((f"{day:%Y-%m}", account_id) for account_id, _, day in repeats)
    assert_rows(
        reopened_store.read(MONTHLY_REPEATS).drop("last_batch"),
        [(*key, count) for key, count in expected.items()],
    )


def test_incremental_band_index_update_matches_full_rebuild(spark, store, tmp_path):
    fingerprints_df = create_df(
        spark, generate_edge_case_tables()["fingerprints"], "fingerprints"
    )
    rebuilt_store = Store(spark, f"{tmp_path}/afresh")
    next_day = DAY + timedelta(1)
    article_updates.update_band_index(rebuilt_store, fingerprints_df, next_day)
    article_updates.update_band_index(store, fingerprints_df, DAY)
    assert str(DAY - timedelta(6)) in store.partitions(BAND_INDEX)
    for _ in range(2):
        article_updates.update_band_index(store, fingerprints_df, next_day)
    assert store.latest.version == 2
    assert store.partitions(BAND_INDEX) == rebuilt_store.partitions(BAND_INDEX)
    assert collect_row_counts(
        store.read(BAND_INDEX).drop("indexed_on")
    ) == collect_row_counts(rebuilt_store.read(BAND_INDEX).drop("indexed_on"))
    with pytest.raises(ValueError, match="already at"):
        article_updates.update_band_index(store, fingerprints_df, DAY)


def test_merge_writes_only_changed_rows(spark, store):
    accounts_df = spark.range(10_000).selectExpr(
        "string(id) AS account_id", "'old' AS nickname"
    )
    account_updates.store_accounts(store, accounts_df)
    existing_paths = store.folders(account_updates.ACCOUNTS)
    changes = [(i, str(97 * i), "new", False, utc_timestamp(DAY)) for i in range(100)]
    account_updates.merge_changes(store, create_df(spark, changes, "nickname_changes"))
    new_paths = set(store.folders(account_updates.ACCOUNTS)) - set(existing_paths)
    assert spark.read.parquet(*new_paths).count() == 100
    assert_rows(
        account_updates.read_active_accounts(store).groupBy("nickname").count(),
        [("old", 9_900), ("new", 100)],
    )
