"""A weighted graph that computes exact weight sums without enumerating the edges of large, dense groups."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from nearkin.operators.graphs.network import EDGE, Pools
from nearkin.plans.frames import as_side, symmetrize_pairs, swap_sides, union_all
from nearkin.plans.scratch import materialize, pinned
from nearkin.plans.skew import join_aggregates, fan_out


@dataclass(frozen=True)
class WeightedGraph:
    """An undirected graph whose edge weights are the sum of explicit ``edges`` and those implied by ``pools``.

    Attributes:
        edges: Materialized, symmetric edges with an integer ``weight``. Pools also imply self-loops, so each
            pool member has an explicit self-loop that cancels them. Searches only traverse edges flagged
            ``scouted``; if a pool implies such an edge, it is repeated here with weight 0.
        pools: Pools with symmetric links, or None.
    """

    edges: DataFrame
    pools: Pools | None

    @classmethod
    def of(
        cls, edges: DataFrame, pools: Pools | None, candidate_pairs: DataFrame
    ) -> WeightedGraph:
        """Build a graph from symmetric weighted edges and pool links, flagging ``candidate_pairs`` as ``scouted``."""
        ordered_pairs = swap_sides(candidate_pairs, col("node_1") > col("node_2"))
        parts = [
            edges.filter("node_1 <= node_2"),
            ordered_pairs.selectExpr(*EDGE, "0L AS weight", "true AS scouted"),
        ]
        combined = union_all(
            [*parts, _self_loop_corrections(pools)] if pools else parts
        )
        edges = combined.groupBy(*EDGE).agg(
            F.sum("weight").alias("weight"), expr("count(scouted) > 0 AS scouted")
        )
        return cls(
            symmetrize_pairs(materialize(edges), unless=col("node_1") == col("node_2")),
            pools,
        )

    @contextmanager
    def held(self) -> Iterator[WeightedGraph]:
        """Yield the graph with its edges partitioned by ``node_2``, so joins on that key do not shuffle them."""
        with pinned(self.edges, "node_2") as edges:
            yield WeightedGraph(edges, self.pools)

    def strengths(self) -> DataFrame:
        """Return the ``strength`` (weighted degree) of each non-isolated ``node``."""
        parts = [self.edges.selectExpr("node_2 AS node", "weight")]
        if self.pools:
            members = self.pools.members.withColumn("community", lit(0))
            weights = join_aggregates(
                members,
                _pool_community_weights(self.pools, members),
                ["pool", "community"],
            )
            parts.append(weights.selectExpr("node", "weight * reach AS weight"))
        return (
            union_all(parts)
            .groupBy("node")
            .agg(F.sum("weight").alias("strength"))
            .filter("strength > 0")
        )

    def weights_inside(self, nodes: DataFrame) -> DataFrame:
        """Return the total intra-community edge weight as ``inside`` for each ``node`` that has such edges."""
        internal = with_communities(
            self.edges.filter("node_1 <= node_2"), nodes
        ).filter("community_1 = community_2")
        parts = [
            internal.selectExpr(
                "explode(array_distinct(array(node_1, node_2))) AS node", "weight"
            )
        ]
        if self.pools:
            parts.append(
                self.pooled_weights(
                    nodes.selectExpr("node", "community AS target"), "node", nodes
                )
            )
        return union_all(parts).groupBy("node").agg(F.sum("weight").alias("inside"))

    def pooled_weights(
        self, pairs: DataFrame, src_col: str, nodes: DataFrame
    ) -> DataFrame:
        """Return the ``weight`` that pools imply between each source and its ``target`` community.

        ``src_col`` is either ``node`` or ``community``. Weights are pre-aggregated by pool and community, so
        each pair costs one row per pool of the source. The cross product of a hub's pools and targets is
        salted across many tasks.
        """
        members = self._placed(nodes)
        weights = materialize(
            members.groupBy(src_col, "pool").agg(F.sum("weight").alias("weight"))
        )
        reach = _pool_community_weights(self.pools, members).withColumnRenamed(
            "community", "target"
        )
        joined = join_aggregates(
            fan_out(pairs.select(src_col, "target"), weights, [src_col]),
            reach,
            ["pool", "target"],
        )
        return joined.groupBy(src_col, "target").agg(
            expr("sum(weight * reach) AS weight")
        )

    def spanning_edges(self, nodes: DataFrame) -> DataFrame:
        """Return a subset of the graph's edges that preserves connectivity within each community."""
        internal = with_communities(self.edges.filter("node_1 < node_2"), nodes).filter(
            "community_1 = community_2"
        )
        if not self.pools:
            return internal.select(*EDGE)
        members = self._placed(nodes)
        min_nodes = members.groupBy(col("pool").alias("pool_2"), "community").agg(
            F.min("node").alias("node_2")
        )
        targets = join_aggregates(
            self.pools.links, min_nodes, ["pool_2"]
        ).withColumnRenamed("pool_1", "pool")
        return internal.select(*EDGE).union(
            members.join(targets, ["pool", "community"]).select("node", "node_2")
        )

    def _placed(self, nodes: DataFrame) -> DataFrame:
        return materialize(
            self.pools.members.join(nodes.select("node", "community"), "node")
        )


def with_communities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``community_1`` and ``community_2`` to each edge."""
    labels = nodes.select("node", "community")
    return edges.join(as_side(labels, 2), "node_2").join(as_side(labels, 1), "node_1")


def _pool_community_weights(pools: Pools, members: DataFrame) -> DataFrame:
    """Return the total edge weight from a unit-weight member of each ``pool`` to each ``community``."""
    totals = members.groupBy(col("pool").alias("pool_2"), "community").agg(
        F.sum("weight").alias("mass")
    )
    linked = join_aggregates(pools.links, totals, ["pool_2"])
    return linked.groupBy(col("pool_1").alias("pool"), "community").agg(
        F.sum("mass").alias("reach")
    )


def _self_loop_corrections(pools: Pools) -> DataFrame:
    singletons = pools.members.withColumn("community", col("node"))
    self_loops = singletons.join(
        _pool_community_weights(pools, singletons), ["pool", "community"], "left"
    )
    return self_loops.selectExpr(
        "node AS node_1", "node AS node_2", "-weight * coalesce(reach, 0) AS weight"
    )
