"""Check graph results against brute force with no, some or all duplicate groups treated as hot keys (``crowd_size``)."""

import random
from collections import Counter
from datetime import date, timedelta
from functools import partial
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from nearkin.operators.accounts import groups
from nearkin.operators.accounts.communities import (
    account_communities,
    build_sharing_graph,
)
from nearkin.operators.accounts.contacts import Contacts, recurring_contact_network
from nearkin.operators.graphs import cores, pagerank
from nearkin.operators.graphs import network as network_module
from nearkin.operators.graphs.communities import _best_moves
from nearkin.operators.graphs.components import connected_components
from nearkin.operators.graphs.cores import core_numbers
from nearkin.operators.graphs.weighted import WeightedGraph
from nearkin.plans.concurrency import run_concurrently
from nearkin.plans.frames import symmetrize_pairs
from nearkin.plans.scratch import materialize
from nearkin.queries import inputs
from nearkin.queries.accounts import account_core_numbers, sameday_account_pairs_daily
from tests import brute
from tests.helpers import create_article_df, assert_rows, get_final_plan, create_df
from tests.samples import flip_bits, utc_timestamp, generate_story_articles

DAY = date(2024, 2, 26)


def generate_ring_articles():
    """Generate story articles plus three account groups, two overlapping, whose members often post the same article."""
    rng = random.Random(5)
    articles = set(generate_story_articles(seed=5, n_accounts=70))
    for group in (range(9), range(7, 15), range(72, 78)):
        for offset in range(7):
            bits = rng.getrandbits(64)
            for member in rng.sample(group, rng.randint(2, 6)):
                variant = brute.to_signed(
                    flip_bits(rng, bits, rng.choice([0, 0, 0, 1]))
                )
                articles.add(
                    (
                        f"u{member:03}",
                        variant,
                        DAY + timedelta(offset + rng.choice([0, 0, 0, 0, 1])),
                    )
                )
    return sorted(articles)


ARTICLES = generate_ring_articles()
MATCHES = [pair for pair in brute.article_pairs(ARTICLES) if pair[0] != pair[3]]
GRAPH = brute.neighbours((pair[0], pair[3]) for pair in MATCHES)


@pytest.fixture(
    scope="module", params=[1000, 2, 0], ids=["no crowds", "some crowds", "only crowds"]
)
def contacts(request, spark):
    return Contacts(create_article_df(spark, ARTICLES), crowd_size=request.param)


@pytest.fixture(scope="module")
def network(contacts):
    return contacts.network()


@pytest.mark.parametrize("frontier_edges", [10**6, 0], ids=["all nodes", "frontier"])
def test_core_numbers(network, frontier_edges):
    expected = [
        (node, len(GRAPH[node]), core)
        for node, core in brute.core_numbers(GRAPH).items()
    ]
    assert_rows(core_numbers(network, frontier_edges), expected)


def test_core_numbers_on_generated_data(spark, data_dir):
    graph = brute.neighbours(
        sameday_account_pairs_daily(spark, data_dir)
        .select("account_a", "account_b")
        .collect()
    )
    expected = [
        (node, len(graph[node]), core)
        for node, core in brute.core_numbers(graph).items()
    ]
    assert_rows(account_core_numbers(spark, data_dir), expected)


def test_triangle_counts(network):
    expected = [
        (node, len(adj), sum(b in GRAPH[a] for a, b in combinations(adj, 2)))
        for node, adj in GRAPH.items()
    ]
    assert_rows(groups.ring_triangles(network).drop("closure"), expected)


def test_hops_to_nearest_confirmed_account(spark, contacts):
    verdicts = [
        ("u003", True),
        ("u012", False),
        ("u012", True),
        ("u012", None),
        ("u020", True),
        ("u020", False),
        ("idle", True),
    ]
    reviews = create_df(
        spark,
        [
            (n, account, utc_timestamp(DAY), verdict)
            for n, (account, verdict) in enumerate(verdicts)
        ],
        "account_reviews",
    )
    distances = {
        seed: brute.shortest_path_lengths(GRAPH, seed) for seed in ("u003", "u012")
    }
    expected = [
        (
            node,
            *min(
                (
                    (hops[node], seed)
                    for seed, hops in distances.items()
                    if node in hops
                ),
                default=(None, None),
            ),
        )
        for node in GRAPH
    ]
    assert_rows(groups.abuse_hops(contacts, reviews), expected)


@pytest.mark.parametrize("frontier_edges", [10**6, 0], ids=["all nodes", "frontier"])
def test_core_number_iterations_do_not_broadcast(spark, monkeypatch, frontier_edges):
    plans = []
    monkeypatch.setattr(
        cores,
        "materialize",
        lambda df: plans.append(get_final_plan(df)) or materialize(df),
    )
    edges = create_df(
        spark, [(1, 2), (2, 3), (1, 3), (3, 4), (4, 5)], "node_1 int, node_2 int"
    )
    result_df = core_numbers(
        network_module.Network(materialize(symmetrize_pairs(edges))), frontier_edges
    )
    assert_rows(result_df, [(1, 2, 2), (2, 2, 2), (3, 3, 2), (4, 2, 1), (5, 1, 1)])
    assert len(plans) > 2
    assert not [plan for plan in plans if "Broadcast" in plan]


def test_two_hop_reach(network):
    expected = [
        (node, len(adj), len(adj.union(*(GRAPH[neighbour] for neighbour in adj))))
        for node, adj in GRAPH.items()
    ]
    assert_rows(groups.account_reach(network), expected)


def test_account_rings(contacts):
    days_by_edge = Counter(
        edge
        for edge, _ in {
            (frozenset((p[0], p[3])), p[2]) for p in MATCHES if p[2] == p[5]
        }
    )
    graph = brute.neighbours(
        edge for edge, n_days in days_by_edge.items() if n_days >= 2
    )
    rings = {node: brute.shortest_path_lengths(graph, node) for node in graph}
    expected = [
        (node, min(ring), len(ring), sum(len(graph[member]) for member in ring) // 2)
        for node, ring in rings.items()
    ]
    assert len({row[1] for row in expected}) > 1
    assert_rows(
        groups.account_rings(recurring_contact_network(contacts, min_days=2)), expected
    )


def test_pagerank_iterations_shuffle_scores_not_edges(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    monkeypatch.setattr(
        pagerank,
        "materialize",
        lambda df: plans.append(get_final_plan(df)) or materialize(df),
    )
    edge_list = [(1, 2), (2, 3), (3, 1), (1, 3)]
    edges = create_df(spark, edge_list, "node_1 int, node_2 int").withColumn(
        "weight", lit(1)
    )
    scores = pagerank.pagerank(edges, iterations=2)
    assert dict(scores.collect()) == pytest.approx(
        brute.pagerank(edge_list, iterations=2), rel=1e-9
    )
    plan_above_scan, cached_scan, _ = (
        plans[-1].partition("SortMergeJoin")[2].partition("InMemoryTableScan")
    )
    assert cached_scan
    assert "Exchange" not in plan_above_scan


def test_counts_triangles_in_large_clique_without_enumerating_edges(spark):
    size = 100_000
    clique = spark.range(size).selectExpr(
        "'u' || id AS account_id", "77L AS simhash", f"DATE '{DAY}' AS dt"
    )
    result_df = (
        groups.ring_triangles(groups.sameday_contacts(clique).network())
        .groupBy("n_links", "n_triangles")
        .count()
    )
    assert_rows(result_df, [(size - 1, (size - 1) * (size - 2) // 2, size)])


def test_connected_components_with_long_chains_and_isolated_node(spark):
    edges = [(node, node + 1) for node in range(600) if node != 99] + [(-1, -1)]
    components = connected_components(create_df(spark, edges, "node_1 int, node_2 int"))
    component_stats = (
        components.groupBy("component").agg(F.min("node"), count("*")).drop("component")
    )
    assert_rows(component_stats, [(-1, 1), (0, 100), (100, 501)])


@pytest.fixture(scope="module")
def planted(spark):
    """Return articles for six planted communities, linked only by an aggregator that reposts one article from each."""
    rng = random.Random(8)
    articles = []
    for community in range(6):
        for offset in range(5):
            simhash = brute.to_signed(rng.getrandbits(64))
            articles += [
                (f"c{community}-{member}", simhash, DAY + timedelta(offset))
                for member in range(8)
            ]
        articles.append(("aggregator", simhash, DAY + timedelta(6)))
    return create_article_df(spark, articles)


def test_communities_on_generated_data_are_bounded_and_connected_with_high_modularity(
    spark, data_dir
):
    contacts = Contacts(inputs.articles(spark, data_dir))
    membership = {
        row.account_id: row.community_id
        for row in account_communities(contacts).collect()
    }
    matches = contacts.pairs.select("node_1", "node_2").collect()
    internal_edges = [
        (src, dst) for src, dst in matches if membership[src] == membership[dst]
    ]
    graph = brute.neighbours(internal_edges)
    sizes = Counter(membership.values())
    degrees = Counter(membership[account] for match in matches for account in match)
    assert max(sizes.values()) <= 50
    assert all(
        size == 1 or len(brute.shortest_path_lengths(graph, root)) == size
        for root, size in sizes.items()
    )
    assert (
        len(internal_edges) / len(matches)
        - sum((degree / (2 * len(matches))) ** 2 for degree in degrees.values())
        > 0.45
    )


def test_recovers_planted_communities(planted):
    results = (
        account_communities(Contacts(planted))
        .filter("account_id <> 'aggregator'")
        .collect()
    )
    assert len(results) == 48
    assert len({row.community_id for row in results}) == 6
    assert len({(row.account_id[:2], row.community_id) for row in results}) == 6
    assert min(row.cohesion for row in results) > 0.8


@pytest.mark.parametrize("crowd_size", [100, 4])
def test_communities_cover_all_accounts_and_respect_max_size(planted, crowd_size):
    results = account_communities(
        Contacts(planted, crowd_size=crowd_size), max_size=3
    ).collect()
    sizes = Counter(row.community_id for row in results)
    assert len({row.account_id for row in results}) == len(results) == 49
    assert all(row.community_size == sizes[row.community_id] for row in results)
    assert max(sizes.values()) == 3


def assert_valid_communities(results, articles):
    """Check each community's connectivity, attachment and cohesion against brute-force article matches."""
    matches = [
        (pair[0], pair[3])
        for pair in brute.article_pairs(articles)
        if pair[0] != pair[3]
    ]
    membership = {row.account_id: row.community_id for row in results}
    internal_edges = [
        (src, dst) for src, dst in matches if membership[src] == membership[dst]
    ]
    n_matches, n_internal = (
        Counter(account for edge in edges for account in edge)
        for edges in (matches, internal_edges)
    )
    assert membership.keys() == n_matches.keys()
    graph = brute.neighbours(internal_edges)
    for row in results:
        members = [
            account for account in membership if membership[account] == row.community_id
        ]
        assert len(members) == 1 or len(
            brute.shortest_path_lengths(graph, row.community_id)
        ) == len(members)
        assert row.attachment == pytest.approx(
            n_internal[row.account_id] / n_matches[row.account_id]
        )
        assert row.cohesion == pytest.approx(
            sum(n_internal[m] for m in members) / sum(n_matches[m] for m in members)
        )


def test_communities_are_valid_and_independent_of_hot_key_threshold(spark):
    def collect_communities(crowd_size):
        contacts = Contacts(create_article_df(spark, ARTICLES), crowd_size=crowd_size)
        return sorted(account_communities(contacts, max_size=12).collect())

    baseline, *others = run_concurrently(
        spark, [partial(collect_communities, crowd_size) for crowd_size in (100, 4, 1)]
    )
    assert others == [baseline, baseline]
    assert_valid_communities(baseline, ARTICLES)
    assert sum(row.community_size > 1 for row in baseline) > 0.8 * len(baseline)


def test_clique_forms_large_communities_without_enumerating_edges(spark):
    clique = [(f"sender{i:03}", 1, DAY) for i in range(101)]
    # Each peripheral article matches the clique, but no other peripheral article.
    periphery = [(f"fringe{i:02}", 1 | 7 << 3 * i + 1, DAY) for i in range(12)]
    contacts = Contacts(create_article_df(spark, clique + periphery))
    results = account_communities(contacts).collect()
    assert_valid_communities(results, clique + periphery)
    assert min(row.community_size for row in results) > 10
    assert build_sharing_graph(contacts, 50).edges.count() < 10 * len(results)


def test_high_degree_node_moves_to_neighbour_with_most_shared_pools(spark):
    edges = symmetrize_pairs(
        spark.range(1, 31).selectExpr("0L AS node_1", "id AS node_2", "2L AS weight")
    )
    members = spark.range(120).selectExpr(
        "explode(array(0L, 99L)) AS node", "id AS pool", "1L AS weight"
    )
    links = spark.range(120).selectExpr("id AS pool_1", "id AS pool_2")
    candidate_edges = edges.drop("weight").union(
        create_df(spark, [(0, 99)], "node_1 long, node_2 long")
    )
    graph = WeightedGraph.of(
        edges, network_module.Pools(members, links), candidate_edges
    )
    nodes = graph.strengths().selectExpr("*", "1L AS size", "node AS community")
    moves_per_seed = (
        _best_moves(graph, nodes, 360, 50, seed).filter("node = 0").first()
        for seed in range(9)
    )
    assert next(filter(None, moves_per_seed)).target == 99


def test_cohort_pair_generation_for_skewed_pool_is_balanced_across_partitions(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    partition_sizes, join = [], network_module.fan_out

    def fan_out_spy(*args):
        partition_sizes.extend(
            row["count"]
            for row in join(*args).groupBy(spark_partition_id()).count().collect()
        )
        return join(*args)

    monkeypatch.setattr(network_module, "fan_out", fan_out_spy)
    members = spark.range(2000).selectExpr(
        "id AS node", "explode(array(-1L, id)) AS pool", "1L AS weight"
    )
    cohorts = network_module.Pools(
        members, create_df(spark, [(-1, -1)], "pool_1 long, pool_2 long")
    ).as_cohorts()
    assert cohorts.edges.count() == 2000 * 1999
    assert len(partition_sizes) > 6 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )


def test_non_candidate_edges_to_singleton_communities_are_not_shuffled(spark):
    edges = symmetrize_pairs(
        spark.range(1, 31).selectExpr("0L AS node_1", "id AS node_2", "id AS weight")
    )
    graph = WeightedGraph.of(
        edges, None, create_df(spark, [(0, 7)], "node_1 long, node_2 long")
    )
    nodes = materialize(
        graph.strengths().selectExpr("*", "1L AS size", "node AS community")
    )
    moves_per_seed = [_best_moves(graph, nodes, 930, 50, seed) for seed in range(9)]
    assert (
        next(
            filter(None, (moves.filter("node = 0").first() for moves in moves_per_seed))
        ).target
        == 7
    )
    assert any(
        "scouted" in line and "L > 1)" in line
        for line in get_final_plan(moves_per_seed[0]).splitlines()
    )
