"""Weighted PageRank."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit

from nearkin.operators.graphs.network import Pools
from nearkin.plans.frames import as_side, swap_sides, union_all
from nearkin.plans.scratch import materialize, pinned
from nearkin.plans.skew import join_aggregates


def pagerank(
    edges: DataFrame,
    pools: Pools | None = None,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return each node's ``score`` after ``iterations`` synchronous updates from a uniform distribution.

    Score flows from ``node_1`` to ``node_2``, and from ``pool_1`` to ``pool_2``, in proportion to
    ``weight``. The mass removed by damping and the score of dangling nodes teleport uniformly
    to all nodes.

    All uniform terms propagate identically, so one unit of mass per node is propagated once and the
    scores are a weighted sum of the steps. This avoids a global aggregation in every iteration.
    """
    nodes, flow = _normalize_transitions(_build_flow_graph(edges, pools), damping)
    steps = [nodes.withColumn("mass", lit(1.0))]
    with pinned(flow.edges, "node_1") as edges_by_source:
        flow = replace(flow, edges=edges_by_source)
        for _ in range(iterations):
            steps.append(materialize(flow.push(steps[-1])))
    masses = union_all(
        df.withColumn("step", lit(step)) for step, df in enumerate(steps)
    )
    totals = dict(masses.groupBy("step").sum("mass").collect())
    teleport_terms = _teleport_terms(
        [totals.get(step, 0.0) for step in range(len(steps))]
    )
    return masses.groupBy("node").agg(
        F.sum(col("mass") * get(lit(teleport_terms), "step")).alias("score")
    )


def _teleport_terms(totals: list[float]) -> list[float]:
    """Compute each iteration's per-node teleport term, latest first, from the total mass left after each step.

    Scores always sum to 1, so each iteration redistributes the mass that the earlier terms have lost.
    """
    n_nodes, *remaining_masses = totals
    terms: list[float] = []
    for _ in totals:
        retained_mass = sum(
            term * mass for term, mass in zip(terms, remaining_masses, strict=False)
        )
        terms.insert(0, (1.0 - retained_mass) / max(n_nodes, 1.0))
    return terms


@dataclass(frozen=True)
class _FlowGraph:
    """Explicit edges, plus implicit edges from ``senders`` through linked pools to the pools' members."""

    edges: DataFrame
    senders: DataFrame | None = None
    pools: Pools | None = None

    def push(self, masses: DataFrame) -> DataFrame:
        """Propagate each node's ``mass`` one step, multiplying it by the edge weights."""
        weighted_sum = F.sum(col("mass") * col("weight")).alias("mass")
        edge_masses = self.edges.join(
            masses.withColumnRenamed("node", "node_1"), "node_1"
        )
        incoming = [edge_masses.withColumnRenamed("node_2", "node")]
        if self.pools:
            outgoing = (
                self.senders.join(masses, "node")
                .groupBy(col("pool").alias("pool_1"))
                .agg(weighted_sum)
            )
            by_pool = outgoing.join(self.pools.links, "pool_1").groupBy(
                col("pool_2").alias("pool")
            )
            incoming.append(
                join_aggregates(
                    self.pools.members,
                    by_pool.agg(F.sum("mass").alias("mass")),
                    ["pool"],
                )
            )
        return union_all(incoming).groupBy("node").agg(weighted_sum)


def _build_flow_graph(edges: DataFrame, pools: Pools | None) -> _FlowGraph:
    """Build the flow graph, adding negative-weight edges to cancel the self-loops that pools imply."""
    if not pools:
        return _FlowGraph(materialize(edges))
    candidates = pools.links.join(as_side(pools.members, 1), "pool_1").withColumn(
        "node_2", col("node_1")
    )
    self_loops = candidates.join(as_side(pools.members, 2), ["pool_2", "node_2"])
    corrections = self_loops.groupBy("node_1", "node_2").agg(
        expr("-sum(weight_1 * weight_2) AS weight")
    )
    return _FlowGraph(materialize(edges.unionByName(corrections)), pools.members, pools)


def _out_weights(edges: DataFrame, pools: Pools | None) -> DataFrame:
    """Return ``node`` and ``weight`` rows that sum to each node's outgoing weight."""
    parts = [edges.selectExpr("node_1 AS node", "weight")]
    if pools:
        sizes = pools.members.groupBy(col("pool").alias("pool_2")).agg(
            F.sum("weight").alias("size")
        )
        by_pool = pools.links.join(sizes, "pool_2").groupBy(col("pool_1").alias("pool"))
        member_weights = join_aggregates(
            pools.members, by_pool.agg(F.sum("size").alias("reach")), ["pool"]
        )
        parts.append(member_weights.selectExpr("node", "weight * reach AS weight"))
    return union_all(parts)


def _normalize_transitions(
    flow: _FlowGraph, damping: float
) -> tuple[DataFrame, _FlowGraph]:
    """Return the non-isolated nodes and the graph with each node's outgoing weights scaled to sum to ``damping``."""
    swap_all = lit(True)
    reversed_pools = flow.pools and Pools(
        flow.pools.members, swap_sides(flow.pools.links, swap_all)
    )
    outgoing = _out_weights(flow.edges, flow.pools).withColumn("sent", col("weight"))
    incoming = _out_weights(swap_sides(flow.edges, swap_all), reversed_pools)
    totals = (
        union_all([outgoing, incoming])
        .groupBy("node")
        .agg(F.sum("sent").alias("sent"), F.sum("weight").alias("traffic"))
    )
    totals = materialize(totals.filter("traffic > 0").drop("traffic"))

    def normalize_weights(df: DataFrame, src_col: str) -> DataFrame:
        with_totals = df.join(
            totals.filter("sent > 0").withColumnRenamed("node", src_col), src_col
        )
        return materialize(
            with_totals.withColumn(
                "weight", damping * col("weight") / col("sent")
            ).drop("sent")
        )

    senders = flow.pools and normalize_weights(flow.senders, "node")
    return totals.select("node"), _FlowGraph(
        normalize_weights(flow.edges, "node_1"), senders, flow.pools
    )
