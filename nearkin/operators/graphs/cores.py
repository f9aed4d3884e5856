"""K-core decomposition: compute the core number of each node."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, least, lit

from nearkin.operators.graphs.network import Cohorts, Network, gather_neighbour_values
from nearkin.plans.scratch import materialize, pinned

FRONTIER_EDGES = 200_000


def core_numbers(
    network: Network, frontier_threshold: int = FRONTIER_EDGES
) -> DataFrame:
    """Return each node's ``degree`` and ``core``, the largest k for which the node is in the k-core.

    Estimates start at the degrees. Each iteration updates a node to the largest k such that k of its
    neighbours have an estimate of at least k. Estimates never increase and converge to the core numbers
    (Montresor, De Pellegrini and Miorandi, 2013). Neighbours are counted per value before the
    shuffle, so a hub's estimate comes from a small histogram rather than its whole neighbourhood.
    Broadcast joins are avoided because the driver would have to collect the table in every iteration.

    Args:
        frontier_threshold: Minimum number of explicit edges at which an iteration visits only the neighbours
            of nodes whose estimate just decreased. On smaller graphs, finding them costs more than it saves.
    """
    degrees = materialize(network.degrees())
    converge = (
        _converge_by_frontier
        if network.edges.count() >= frontier_threshold
        else _converge_all_nodes
    )
    cohorts = network.cohorts and Cohorts(
        network.cohorts.members.hint("merge"), network.cohorts.edges.hint("merge")
    )
    return degrees.join(
        converge(Network(network.edges, cohorts), degrees.toDF("node", "core")).hint(
            "merge"
        ),
        "node",
    )


def _converge_all_nodes(network: Network, cores: DataFrame) -> DataFrame:
    """Update every node until the sum of the core estimates stops decreasing."""
    previous_total = None
    while (total := cores.agg(F.sum("core")).first()[0] or 0) != previous_total:
        cores = materialize(_supported_cores(network, cores).toDF("node", "core"))
        previous_total = total
    return cores


def _converge_by_frontier(network: Network, cores: DataFrame) -> DataFrame:
    """Iterate to convergence, revisiting a node only when a neighbour's estimate drops below its own."""
    with pinned(network.edges, "node_1") as edges:
        network, frontier = Network(edges, network.cohorts), None
        # Edges are symmetric, so the same rows can be reused to join on the other endpoint.
        reversed_edges = edges.selectExpr("node_2 AS node_1", "node_1 AS node_2")
        while True:
            estimates = _supported_cores(network, cores, frontier).join(
                cores.hint("merge"), "node"
            )
            decreased = materialize(
                estimates.filter("supported < core").selectExpr(
                    "node", "supported AS value"
                )
            )
            if decreased.isEmpty():
                return cores
            updated = cores.join(decreased.hint("merge"), "node", "left")
            cores = materialize(
                updated.selectExpr("node", "coalesce(value, core) AS core")
            )
            min_values = (
                gather_neighbour_values(
                    reversed_edges, network.pools(), decreased, F.min
                )
                .groupBy("node")
                .agg(F.min("value").alias("value"))
            )
            frontier = materialize(
                min_values.join(cores.hint("merge"), "node")
                .filter("value < core")
                .select("node")
            )


def _supported_cores(
    network: Network, cores: DataFrame, frontier: DataFrame | None = None
) -> DataFrame:
    """Compute ``supported``, the h-index of the neighbours' estimates, for all nodes or only the frontier."""
    cores = cores.hint("merge")
    frontier = None if frontier is None else frontier.hint("merge")
    edges = (
        network.edges
        if frontier is None
        else network.edges.join(frontier.toDF("node_1"), "node_1", "left_semi")
    )
    counts = gather_neighbour_values(
        edges, network.pools(), cores.withColumn("value", lit(1)), F.sum, by=["core"]
    )
    if network.cohorts:
        clique_members = network.cohorts.members.join(
            network.cohorts.cliques(), "cohort", "left_semi"
        )
        counts = counts.unionByName(
            cores.join(clique_members, "node", "left_semi").withColumn("value", lit(-1))
        )
        counts = (
            counts if frontier is None else counts.join(frontier, "node", "left_semi")
        )
    histogram = counts.groupBy("node", "core").agg(F.sum("value").alias("n_neighbours"))
    running_count = F.sum("n_neighbours").over(
        Window.partitionBy("node").orderBy(desc("core"))
    )
    return (
        histogram.withColumn("k", least("core", running_count))
        .groupBy("node")
        .agg(F.max("k").alias("supported"))
    )
