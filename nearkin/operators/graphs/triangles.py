"""Count the triangles at each node of an undirected network.

Triangles are counted separately by how many of their edges are cohort edges. Each case yields rows of
``node`` and ``twice``, the number of ordered pairs of other vertices. Nodes in the same cohort are
interchangeable on cohort edges, so those counts are products of cohort sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id

from nearkin.operators.graphs.network import COHORT_EDGE, EDGE, Cohorts, Network
from nearkin.plans.frames import as_side, shuffle_partitions, union_all
from nearkin.plans.scratch import materialize
from nearkin.plans.skew import join_aggregates, fan_out


def triangle_counts(network: Network) -> DataFrame:
    """Return each node's ``degree`` and ``n_triangles``, the number of adjacent pairs among its neighbours."""
    degrees = materialize(network.degrees())
    parts = [_count_node_triangles(network.edges, degrees.withColumn("size", lit(1)))]
    if cohorts := network.cohorts:
        edges = materialize(cohorts.label_ends(network.edges))
        parts += [
            _triangles_with_one_cohort_edge(edges, cohorts),
            _triangles_with_two_cohort_edges(edges, cohorts),
        ]
        parts.append(_triangles_with_three_cohort_edges(cohorts))
    counts = (
        union_all(parts).groupBy("node").agg(expr("sum(twice) div 2 AS n_triangles"))
    )
    return degrees.join(counts, "node", "left").fillna(0)


def _count_node_triangles(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count triangles per node in an explicit graph where each ``node`` represents ``size`` nodes.

    Edges are oriented from lower to higher ``degree``, and each triangle is enumerated only from its
    lowest vertex. Hubs then have almost no outgoing edges, which avoids pairing up their neighbours.
    """
    numbered = materialize(nodes.withColumn("number", monotonically_increasing_id()))
    numbered_edges = edges.join(as_side(numbered, 1), "node_1").join(
        as_side(numbered, 2), "node_2"
    )
    oriented = numbered_edges.filter("(degree_1, number_1) < (degree_2, number_2)")
    oriented = materialize(
        oriented.select("number_1", "size_1", "number_2", "size_2", "degree_2")
    )
    out_edges = oriented.repartition(shuffle_partitions(edges), "number_1").hint(
        "merge"
    )
    triangles = (
        out_edges.toDF("a", "size_a", "b", "size_b", "degree_b")
        .join(out_edges.drop("size_1").toDF("a", "c", "size_c", "degree_c"), "a")
        .filter("degree_b < degree_c OR (degree_b = degree_c AND b < c)")
        .join(
            oriented.selectExpr("number_1 AS b", "number_2 AS c"),
            ["b", "c"],
            "left_semi",
        )
    )
    counts = triangles.selectExpr(
        "stack(3, a, size_b * size_c, b, size_a * size_c, c, size_a * size_b) AS (number, n)"
    )
    return (
        counts.groupBy("number")
        .agg(expr("2 * sum(n) AS twice"))
        .join(numbered, "number")
        .select("node", "twice")
    )


def _triangles_with_one_cohort_edge(edges: DataFrame, cohorts: Cohorts) -> DataFrame:
    """Count, per node, the triangles in which a cohort edge closes two explicit edges."""
    per_cohort = materialize(
        edges.filter("cohort_2 IS NOT NULL").groupBy("node_1", "cohort_2").count()
    )
    # For a node with ``n`` explicit neighbours in a cohort, count its other explicit neighbours adjacent to each.
    closed_wedges = materialize(
        fan_out(per_cohort.toDF("node", "cohort_1", "n"), cohorts.edges, ["cohort_1"])
        .join(per_cohort.toDF("node", "cohort_2", "n_2"), ["node", "cohort_2"])
        .groupBy("node", "cohort_1", "n")
        .agg(expr("sum(n_2 - int(cohort_1 = cohort_2)) AS n_closing"))
    )
    apex_counts = closed_wedges.selectExpr("node", "n * n_closing AS twice")
    endpoints = edges.join(
        closed_wedges.withColumnRenamed("node", "node_2"), ["node_2", "cohort_1"]
    )
    return apex_counts.unionByName(
        endpoints.selectExpr("node_1 AS node", "2 * n_closing AS twice")
    )


def _triangles_with_two_cohort_edges(edges: DataFrame, cohorts: Cohorts) -> DataFrame:
    """Count, per node, the triangles with an explicit base edge and cohort edges from both endpoints to the apex."""
    base_edges = edges.filter("cohort_1 IS NOT NULL AND cohort_2 IS NOT NULL")
    base_counts = base_edges.groupBy(*COHORT_EDGE).agg(count("*").alias("n_bases"))
    wedges = fan_out(
        base_counts,
        cohorts.edges.selectExpr("cohort_1", "cohort_2 AS cohort"),
        ["cohort_1"],
    )
    closing_edges = cohorts.edges.selectExpr("cohort_2", "cohort_1 AS cohort")
    triangles = wedges.join(closing_edges, ["cohort_2", "cohort"], "left_semi")
    per_base = (
        triangles.join(cohorts.sizes(), "cohort")
        .groupBy(*COHORT_EDGE)
        .agg(expr("2 * sum(size) AS twice"))
    )
    per_apex = triangles.groupBy("cohort").agg(F.sum("n_bases").alias("twice"))
    endpoint_counts = join_aggregates(base_edges, per_base, COHORT_EDGE).selectExpr(
        "node_1 AS node", "twice"
    )
    return endpoint_counts.unionByName(
        join_aggregates(cohorts.members, per_apex, ["cohort"]).select("node", "twice")
    )


def _triangles_with_three_cohort_edges(cohorts: Cohorts) -> DataFrame:
    """Count, per node, the triangles with no explicit edge. Their vertices span one, two or three cohorts."""
    sizes = materialize(
        cohorts.sizes().join(
            cohorts.cliques().withColumn("clique", lit(True)), "cohort", "left"
        )
    )
    cross_edges = cohorts.edges.filter("cohort_1 <> cohort_2")
    degrees = cross_edges.groupBy(col("cohort_1").alias("cohort")).agg(
        count("*").alias("degree")
    )
    nodes = sizes.join(degrees, "cohort").withColumnRenamed("cohort", "node")
    three_cohorts = _count_node_triangles(
        cross_edges.select(*COHORT_EDGE).toDF(*EDGE), nodes
    ).toDF("cohort", "twice")
    two_cohorts = (
        cross_edges.join(as_side(sizes.filter("clique"), 1), "cohort_1")
        .join(as_side(sizes, 2), "cohort_2")
        .selectExpr(
            "stack(2, cohort_1, 2 * (size_1 - 1) * size_2, cohort_2, size_1 * (size_1 - 1)) AS (cohort, twice)"
        )
    )
    one_cohort = sizes.filter("clique").selectExpr(
        "cohort", "(size - 1) * (size - 2) AS twice"
    )
    totals = (
        union_all([three_cohorts, two_cohorts, one_cohort])
        .groupBy("cohort")
        .agg(F.sum("twice").alias("twice"))
    )
    return join_aggregates(cohorts.members, totals, ["cohort"]).select("node", "twice")
