"""Tests for two-hop reach estimation with neighbourhood sampling. All graphs are synthetic."""

import random

from nearkin.operators.graphs import reach
from nearkin.operators.graphs.network import Network
from tests import brute
from tests.helpers import create_df


def test_nodes_with_same_hub_share_block_up_to_size_limit(spark, monkeypatch):
    monkeypatch.setattr(reach, "BLOCK_EDGES", 100)
    neighbourhoods_df = spark.range(2000).selectExpr(
        "id", "50L AS size", "if(id < 1000, id div 50, -1) AS hub"
    )
    block_by_node = dict(
        reach._blocks(neighbourhoods_df, 20).select("id", "block").collect()
    )
    assert all(
        block_by_node[node] == block_by_node[node - node % 50] for node in range(1000)
    )
    assert len({block_by_node[node] for node in range(1000, 2000)}) == 10


def test_sampled_reach_approximates_brute_force_across_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(reach, "BLOCK_EDGES", 2000)
    rng = random.Random(0)
    hub_edges = [
        (hub, node)
        for hub in range(8)
        for node in rng.sample(range(8, 5000), 300 * (hub + 1))
    ]
    graph = brute.neighbours(
        hub_edges + [tuple(rng.sample(range(5000), 2)) for _ in range(3000)]
    )
    edges_df = create_df(
        spark,
        [(src, dst) for src, neighbours in graph.items() for dst in neighbours],
        "node_1 long, node_2 long",
    )
    actual = reach.two_step_reach(Network(edges_df)).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (node, len(neighbours)) for node, neighbours in graph.items()
    )
    exact_reach = {
        src: len(neighbours.union(*(graph[dst] for dst in neighbours)))
        for src, neighbours in graph.items()
    }
    assert max(abs(row.est_reach / exact_reach[row.node] - 1) for row in actual) < 0.1
