"""Detect connected communities of bounded size.

There are three phases, based on the Louvain and Leiden methods (Blondel et al., 2008; Traag et al., 2019):

1. Nodes move in parallel to the neighbouring community with the highest modularity gain.
2. Communities disconnected by these moves are split into their connected components.
3. Whole communities merge into neighbours, which consolidates fragments and preserves connectivity.

Moves and merges select candidate communities through edges flagged ``scouted``, then score them using all edges.
The result therefore does not depend on which edges are explicit and which are implicit in pools.

Throughout, the nodes DataFrame holds each node's ``strength`` (its total edge weight), ``size`` and ``community``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)

from nearkin.functions.hashes import hashed_fraction
from nearkin.operators.graphs.components import connected_components
from nearkin.operators.graphs.weighted import WeightedGraph
from nearkin.plans.frames import as_side, is_ordered_pair, swap_sides
from nearkin.plans.scratch import materialize

# Fraction of nodes eligible to move in one pass. If all moved, two neighbours could swap communities indefinitely.
MOVE_FRACTION = 0.75


def bounded_communities(
    graph: WeightedGraph, max_size: int, move_passes: int = 5, merge_passes: int = 2
) -> DataFrame:
    """Materialize each ``node`` with its ``strength`` and a connected ``community`` of at most ``max_size`` nodes."""
    nodes = materialize(
        graph.strengths().selectExpr("*", "1L AS size", "xxhash64(node) AS community")
    )
    total_strength = nodes.agg(F.sum("strength")).first()[0] or 1
    for seed in range(move_passes):
        nodes = _apply_moves_within_capacity(
            nodes,
            _best_moves(graph, nodes, total_strength, max_size, seed),
            "node",
            max_size,
        )
    nodes = _split_disconnected_communities(graph, nodes)
    for _ in range(merge_passes):
        nodes = _apply_moves_within_capacity(
            nodes,
            _best_merges(graph, nodes, total_strength, max_size),
            "community",
            max_size,
        )
    return nodes.drop("size")


def _with_pooled_weight(
    candidates: DataFrame, source_column: str, graph: WeightedGraph, nodes: DataFrame
) -> DataFrame:
    """Add the pooled edge weight to the explicit ``weight`` between each ``source_column`` value and ``target``."""
    if not graph.pools:
        return candidates
    candidates = materialize(candidates)
    pooled = graph.pooled_weights(candidates, source_column, nodes).withColumnRenamed(
        "weight", "pooled"
    )
    return candidates.join(pooled, [source_column, "target"], "left").withColumn(
        "weight", expr("weight + coalesce(pooled, 0)")
    )


def _community_totals(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("community").agg(
        F.sum("strength").alias("strength"), F.sum("size").alias("size")
    )


def _best_moves(
    graph: WeightedGraph,
    nodes: DataFrame,
    total_strength: int,
    max_size: int,
    seed: int,
) -> DataFrame:
    """Return the best ``target`` with spare capacity for each sampled node that would gain modularity by moving."""
    targets = _community_totals(nodes).toDF("target", "target_strength", "target_size")
    neighbours = nodes.selectExpr("node AS node_2", "community AS target").join(
        targets, "target"
    )
    is_current_community = col("target") == col("community")
    other_members_strength = col("target_strength") - when(
        is_current_community, col("strength")
    ).otherwise(0)
    gain = col("weight") - col("strength") / total_strength * other_members_strength
    candidate_struct = struct(
        gain.alias("merit"),
        is_current_community.alias("stays"),
        "target",
        "target_size",
        "size",
    )
    candidates = (
        graph.edges.filter(hashed_fraction(lit(seed), "node_1") < MOVE_FRACTION)
        .join(neighbours, "node_2")
        # A node has only one edge to a singleton community, so that edge must be ``scouted`` for it to be a candidate.
        .filter("scouted OR target_size > 1 OR node_1 = node_2")
        .withColumnRenamed("node_1", "node")
        # This join partitions edges by node, so the weight sums and best-target selection need no extra shuffle.
        .join(nodes.hint("merge"), "node")
        .filter(is_current_community | (col("target_size") < max_size))
        .groupBy(*nodes.columns, *targets.columns)
        .agg(F.sum("weight").alias("weight"), bool_or("scouted").alias("scouted"))
        .filter(is_current_community | col("scouted"))
    )
    return (
        _with_pooled_weight(candidates, "node", graph, nodes)
        .filter(gain > 0)
        .groupBy("node")
        .agg(F.max(candidate_struct).alias("best"))
        .select("node", "best.*")
        .filter("NOT stays")
    )


def _split_disconnected_communities(
    graph: WeightedGraph, nodes: DataFrame
) -> DataFrame:
    """Split communities into connected components. Community ids break ties, so they depend only on member nodes."""
    components = connected_components(
        graph.spanning_edges(nodes).union(nodes.select("node", "node"))
    )
    assignments = components.select(
        "node",
        F.min(xxhash64("node"))
        .over(Window.partitionBy("component"))
        .alias("community"),
    )
    return materialize(nodes.drop("community").join(assignments, "node"))


def _best_merges(
    graph: WeightedGraph, nodes: DataFrame, total_strength: int, max_size: int
) -> DataFrame:
    """Return each community's best-scoring ``target`` of higher strength, if merging with it increases modularity.

    The score is the edge weight normalized by both strengths, so that hubs do not absorb everything.
    A community that is the target of another proposed merge does not move.
    """
    eligible_communities = _community_totals(nodes).filter(col("size") < max_size)
    endpoints = materialize(
        nodes.select("node", "community").join(eligible_communities, "community")
    )
    cross_community_edges = (
        graph.edges.filter("node_1 < node_2")
        .join(as_side(endpoints, 2), "node_2")
        .join(as_side(endpoints, 1), "node_1")
        .filter(f"community_1 <> community_2 AND size_1 + size_2 <= {max_size}")
    )
    score = col("weight") / sqrt("strength_1") / sqrt("strength_2")
    candidate_struct = expr(
        "struct(merit, target, size_2 AS target_size, size_1 AS size)"
    )
    candidates = (
        swap_sides(cross_community_edges, ~is_ordered_pair("strength", "community"))
        .groupBy(
            "community_1", "strength_1", "size_1", "community_2", "strength_2", "size_2"
        )
        .agg(F.sum("weight").alias("weight"), bool_or("scouted").alias("scouted"))
        .filter("scouted")
        .withColumnsRenamed({"community_1": "community", "community_2": "target"})
    )
    proposed_merges = materialize(
        _with_pooled_weight(candidates, "community", graph, nodes)
        .filter(col("weight") > col("strength_1") / total_strength * col("strength_2"))
        .withColumn("merit", score)
        .groupBy("community")
        .agg(F.max(candidate_struct).alias("best"))
        .select("community", "best.*")
    )
    return proposed_merges.join(
        proposed_merges.selectExpr("target AS community").distinct(),
        "community",
        "left_anti",
    )


def _apply_moves_within_capacity(
    nodes: DataFrame, proposed_moves: DataFrame, source_column: str, max_size: int
) -> DataFrame:
    """Apply the highest-scoring (``merit``) moves that fit in each target, ignoring capacity freed by outgoing moves."""
    target_window = Window.partitionBy("target").orderBy(desc("merit"), source_column)
    # Fewer than max_size moves can fit, and a constant rank limit lets Spark prune rows before the shuffle.
    top_moves = proposed_moves.withColumn(
        "place", row_number().over(target_window)
    ).filter(col("place") < max_size)
    cumulative_size = col("target_size") + F.sum("size").over(target_window)
    accepted_moves = (
        top_moves.withColumn("filled", cumulative_size)
        .filter(col("filled") <= max_size)
        .select(source_column, "target")
    )
    updated_nodes = nodes.join(accepted_moves, source_column, "left").withColumn(
        "community", coalesce("target", "community")
    )
    return materialize(updated_nodes.drop("target"))
