"""A graph representation that stores large cliques implicitly, without enumerating their edges."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, lit, struct, xxhash64

from nearkin.plans.frames import as_side, union_all
from nearkin.plans.scratch import materialize
from nearkin.plans.skew import join_aggregates, fan_out

EDGE = ["node_1", "node_2"]
COHORT_EDGE = ["cohort_1", "cohort_2"]
POOL_EDGE = ["pool_1", "pool_2"]


@dataclass(frozen=True)
class Pools:
    """Overlapping node sets whose links imply weighted all-to-all edges.

    Attributes:
        members: One row per ``node`` and ``pool`` it belongs to, with its ``weight`` in that pool.
        links: ``(pool_1, pool_2)`` connects every node in the first pool to every other node in the
            second. The edge weight is the product of the two nodes' weights.
    """

    members: DataFrame
    links: DataFrame

    def as_cohorts(self) -> Cohorts:
        """Convert to cohorts with the same edges, deduplicated and unweighted. Extra link columns are preserved.

        Nodes in exactly the same pools form a cohort. They are grouped by a 128-bit digest of their
        pools, which avoids collecting a list per node. The cost is quadratic in the number of
        cohorts per pool, regardless of how many nodes they contain.
        """
        digest = struct(*(bit_xor(xxhash64(lit(seed), "pool")) for seed in (1, 2)))
        node_digests = materialize(
            self.members.groupBy("node").agg(digest.alias("digest"))
        )
        cohorts = node_digests.groupBy("digest").agg(
            F.min("node").alias("cohort"), count("*").alias("size")
        )
        members = materialize(
            join_aggregates(node_digests, cohorts, ["digest"]).drop("digest")
        )
        lookup = materialize(
            self.members.join(members.filter("node = cohort"), "node").select(
                "pool", "cohort", "size"
            )
        )
        cohort_to_pool = (
            self.links.join(as_side(lookup, 1), "pool_1").drop("pool_1").distinct()
        )
        edges = (
            fan_out(cohort_to_pool, as_side(lookup, 2), ["pool_2"])
            .filter("cohort_1 <> cohort_2 OR size_1 > 1")
            .drop("pool_2", "size_1", "size_2")
        )
        return Cohorts(members, materialize(edges.distinct()))


@dataclass(frozen=True)
class Cohorts:
    """Disjoint node sets whose edges imply all-to-all edges between their members.

    Attributes:
        members: ``node``, its ``cohort`` (identified by a representative node) and the cohort's ``size``.
        edges: ``(cohort_1, cohort_2)`` connects every node in the first cohort to every node in the
            second. A cohort with a self-loop is a clique.
    """

    members: DataFrame
    edges: DataFrame

    def label_ends(self, edges: DataFrame) -> DataFrame:
        """Add ``cohort_1`` and ``cohort_2`` to node edges, with null for an endpoint that has no cohort."""
        labels = self.members.select("node", "cohort")
        return edges.join(as_side(labels, 1), "node_1", "left").join(
            as_side(labels, 2), "node_2", "left"
        )

    def sizes(self) -> DataFrame:
        """Return one row per ``cohort`` with its ``size``."""
        return self.members.filter("node = cohort").select("cohort", "size")

    def cliques(self) -> DataFrame:
        """Return the cohort self-loops, with the endpoints collapsed into one ``cohort`` column."""
        return (
            self.edges.filter("cohort_1 = cohort_2")
            .drop("cohort_2")
            .withColumnRenamed("cohort_1", "cohort")
        )


@dataclass(frozen=True)
class Network:
    """A graph of explicit edges plus optional cohort edges for large, densely connected groups.

    ``node_2`` is a neighbour of ``node_1``; an undirected network stores every edge in both directions.
    There are no duplicate edges within or across the two forms, and no node has a self-loop. Both forms
    may have the same extra columns, which distinguish parallel edges.
    """

    edges: DataFrame
    cohorts: Cohorts | None = None

    @classmethod
    def without_overlap(cls, edges: DataFrame, cohorts: Cohorts) -> Network:
        """Build a network, dropping the explicit edges that the cohorts already imply."""
        uncovered = cohorts.label_ends(edges).join(
            cohorts.edges, cohorts.edges.columns, "left_anti"
        )
        return cls(materialize(uncovered.select(*edges.columns)), cohorts)

    def degrees(self, by: Sequence[str] = ()) -> DataFrame:
        """Return the ``degree`` of each non-isolated node, grouped by the ``by`` columns."""
        parts = [self.edges.selectExpr("node_1 AS node", *by, "1L AS degree")]
        if self.cohorts:
            sizes = as_side(self.cohorts.sizes(), 2)
            cohort_degree = expr("sum(size_2 - int(cohort_1 = cohort_2)) AS degree")
            by_cohort = self.cohorts.edges.join(sizes, "cohort_2").groupBy(
                col("cohort_1").alias("cohort"), *by
            )
            parts.append(
                join_aggregates(
                    self.cohorts.members, by_cohort.agg(cohort_degree), ["cohort"]
                )
            )
        return (
            union_all(parts).groupBy("node", *by).agg(F.sum("degree").alias("degree"))
        )

    def pools(self) -> Pools | None:
        """Convert the cohorts to pools for :func:`gather_neighbour_values`."""
        if not self.cohorts:
            return None
        members = self.cohorts.members.selectExpr(
            "node", "cohort AS pool", "1L AS weight"
        )
        return Pools(
            members,
            self.cohorts.edges.selectExpr("cohort_1 AS pool_1", "cohort_2 AS pool_2"),
        )

    def spanning_edges(self) -> DataFrame:
        """Return explicit edges with the same connectivity as the full undirected network."""
        parts = [self.edges.filter("node_1 < node_2").select(*EDGE)]
        if self.cohorts:
            links = self.cohorts.edges.select(*COHORT_EDGE).toDF(*EDGE)
            star_edges = self.cohorts.members.select("cohort", "node").toDF(*EDGE)
            parts += [
                links,
                join_aggregates(
                    star_edges,
                    links.select("node_1").distinct(),
                    ["node_1"],
                    "left_semi",
                ),
            ]
        return union_all(parts)


def gather_neighbour_values(
    edges: DataFrame,
    pools: Pools | None,
    values: DataFrame,
    agg_fn: Callable[[str], Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``value`` rows of each node's neighbours for the caller to aggregate. Weights are ignored.

    Each pool's rows are pre-aggregated with ``agg_fn``, grouped by the ``by`` columns, before being
    propagated. As a result, a node in a self-linked pool also receives its own value.
    """
    joined = edges.join(values.withColumnRenamed("node", "node_2"), "node_2")
    messages = joined.selectExpr("node_1 AS node", *by, "value")
    if not pools:
        return messages
    agg_expr = agg_fn("value").alias("value")
    outgoing = (
        values.join(pools.members, "node")
        .groupBy(col("pool").alias("pool_2"), *by)
        .agg(agg_expr)
    )
    incoming = (
        pools.links.join(outgoing, "pool_2")
        .groupBy(col("pool_1").alias("pool"), *by)
        .agg(agg_expr)
    )
    return messages.unionByName(
        join_aggregates(pools.members, incoming, ["pool"]).select(*messages.columns)
    )
