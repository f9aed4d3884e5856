"""Tests that an incremental refresh avoids redundant comparisons and graph edges. All accounts are synthetic."""

import random
from datetime import date
from itertools import combinations

from nearkin.jobs import account_updates
from nearkin.operators.graphs.components import spanning_edges
from nearkin.rules import NameRules
from nearkin.sources.store import Store
from tests import brute
from tests.helpers import assert_rows, collect_row_counts, create_df
from tests.samples import utc_timestamp, mutate_name


def test_spanning_edges_form_a_forest_with_the_same_components(spark):
    rng = random.Random(1)
    edges = [
        *combinations(range(30), 2),
        *((rng.randrange(30, 200), rng.randrange(200, 300)) for _ in range(200)),
    ]
    forest_edges = list(
        collect_row_counts(
            spanning_edges(
                create_df(spark, edges, "a int, b int").coalesce(1), "a", "b"
            )
        ).elements()
    )

    def find_components(graph):
        return {frozenset(brute.shortest_path_lengths(graph, node)) for node in graph}

    expected_components = find_components(brute.neighbours(edges))
    assert find_components(brute.neighbours(forest_edges)) == expected_components
    assert set(forest_edges) <= set(edges) and len(forest_edges) == sum(
        len(nodes) - 1 for nodes in expected_components
    )


def test_refresh_compares_only_changed_accounts(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path))
    account_updates.store_accounts(
        store,
        create_df(spark, [(name, f"coffee{name}") for name in "abcd"], "accounts"),
    )
    account_updates.store_name_pairs(store)
    pair_dfs = []
    original_similar_names = account_updates.similar_names
    monkeypatch.setattr(
        account_updates,
        "similar_names",
        lambda *args: pair_dfs.append(original_similar_names(*args)) or pair_dfs[-1],
    )
    changes_df = create_df(
        spark,
        [(1, "b", "coffeex", False, utc_timestamp(date(2024, 3, 1)))],
        "nickname_changes",
    )
    assert account_updates.refresh_name_pairs(store, changes_df).count() == 6
    assert_rows(
        pair_dfs[0].select("account_id_1", "account_id_2"),
        [("a", "b"), ("b", "c"), ("b", "d")],
    )


def test_incremental_refresh_equals_full_rebuild_when_blocks_cross_size_cap(
    spark, tmp_path
):
    rng = random.Random(2)
    rules = NameRules(block_cap=6)
    store = Store(spark, str(tmp_path))

    def generate_nickname():
        return f" a{rng.choice('bBcdefgh')}{rng.choice('xy ')}" + mutate_name(
            rng, "shops", "ab", rng.randrange(3)
        )

    snapshot = [(f"u{rng.randrange(90)}", generate_nickname()) for _ in range(100)]
    changes = [
        (
            n,
            f"u{rng.randrange(120)}",
            generate_nickname(),
            n % 4 == 0,
            utc_timestamp(date(2024, 3, 1)),
        )
        for n in range(50)
    ]
    changes += [
        (50 + n, *row, False, utc_timestamp(date(2024, 3, 1)))
        for n, row in enumerate(snapshot[:5])
    ]
    account_updates.store_accounts(store, create_df(spark, snapshot, "accounts"))
    account_updates.store_name_pairs(store, rules)
    account_updates.refresh_name_pairs(
        store, create_df(spark, changes, "nickname_changes"), rules
    )
    refreshed_pairs = collect_row_counts(store.read(account_updates.NAME_PAIRS))
    account_updates.store_name_pairs(store, rules)
    assert (
        refreshed_pairs
        == collect_row_counts(store.read(account_updates.NAME_PAIRS))
        != {}
    )
