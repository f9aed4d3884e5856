"""Cluster related accounts and compute per-account graph metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from nearkin.operators.accounts.contacts import Contacts, recurring_contact_network
from nearkin.operators.graphs.components import connected_components
from nearkin.operators.graphs.cores import core_numbers
from nearkin.operators.graphs.network import EDGE, Network, Pools
from nearkin.operators.graphs.reach import hops_to_nearest_seed, two_step_reach
from nearkin.operators.graphs.triangles import triangle_counts
from nearkin.operators.names.matching import lookalike_accounts
from nearkin.plans.frames import symmetrize_pairs, union_all
from nearkin.plans.scratch import materialize
from nearkin.plans.skew import join_aggregates
from nearkin.rules import ARTICLE_RULES, ArticleRules

MIN_RING_DAYS = 3


def name_network(name_pairs: DataFrame) -> Network:
    """Build the network of accounts with look-alike nicknames."""
    links = (
        lookalike_accounts(name_pairs)
        .select("account_id_1", "account_id_2")
        .toDF(*EDGE)
    )
    return Network(materialize(symmetrize_pairs(links)))


def sameday_contacts(
    articles: DataFrame, rules: ArticleRules = ARTICLE_RULES
) -> Contacts:
    """Return the contacts between accounts that sent matching articles on the same day."""
    return Contacts(articles, rules.with_lookback(0))


def ring_network(
    articles: DataFrame,
    rules: ArticleRules = ARTICLE_RULES,
    min_days: int = MIN_RING_DAYS,
) -> Network:
    """Build the network of *ties*: account pairs with same-day matches on at least ``min_days`` distinct days."""
    return recurring_contact_network(sameday_contacts(articles, rules), min_days)


def _with_group(
    nodes: DataFrame, edges: DataFrame, prefix: str, *aggregates: Column
) -> DataFrame:
    """Add each node's ``<prefix>_id`` (its component's minimum node), ``<prefix>_size`` and any extra aggregates."""
    labelled = materialize(nodes.join(connected_components(edges), "node"))
    groups = labelled.groupBy("component").agg(
        F.min("node").alias(f"{prefix}_id"),
        count("*").alias(f"{prefix}_size"),
        *aggregates,
    )
    return join_aggregates(labelled, groups, ["component"]).withColumnRenamed(
        "node", "account_id"
    )


def name_clusters(names: Network) -> DataFrame:
    """Cluster accounts by connected component of the look-alike nickname network."""
    clusters = _with_group(names.degrees(), names.spanning_edges(), "cluster")
    return clusters.selectExpr(
        "account_id", "cluster_id", "cluster_size", "degree AS n_links"
    )


def account_rings(ties: Network) -> DataFrame:
    """Group accounts into rings, the connected components of ``ties``, and count each ring's edges."""
    rings = _with_group(
        ties.degrees(),
        ties.spanning_edges(),
        "ring",
        expr("sum(degree) div 2 AS ring_ties"),
    )
    return rings.select("account_id", "ring_id", "ring_size", "ring_ties")


def linked_account_groups(names: Network, ties: Network) -> DataFrame:
    """Group accounts likely run by one operator: those connected by look-alike names, ties, or both."""
    edges = materialize(
        union_all(
            network.spanning_edges().withColumn("by_name", lit(network is names))
            for network in (names, ties)
        )
    )
    nodes = (
        edges.selectExpr("explode(array(node_1, node_2)) AS node", "by_name")
        .groupBy("node")
        .agg(
            expr("bool_or(by_name) AS by_name"),
            expr("bool_or(NOT by_name) AS by_articles"),
        )
    )
    return _with_group(nodes, edges, "group").select(
        "account_id", "group_id", "group_size", "by_name", "by_articles"
    )


def account_core_numbers(network: Network) -> DataFrame:
    """Return each account's k-core number, which is high only inside a dense subgraph."""
    return core_numbers(network).selectExpr(
        "node AS account_id", "degree AS n_links", "int(core) AS core"
    )


def ring_triangles(network: Network) -> DataFrame:
    """Return each account's triangle count and local clustering coefficient (``closure``).

    The coefficient is near 1 in a densely connected ring and near 0 for an aggregator.
    """
    return triangle_counts(network).selectExpr(
        "node AS account_id",
        "degree AS n_links",
        "n_triangles",
        "try_divide(n_triangles, degree * (degree - 1) div 2) AS closure",
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each reviewed account's latest non-null ``abusive`` verdict and its timestamp."""
    latest = F.max(struct("reviewed_at", "review_id", "abusive")).alias("last")
    decided = reviews.filter("abusive IS NOT NULL")
    return (
        decided.groupBy("account_id")
        .agg(latest)
        .select("account_id", "last.abusive", "last.reviewed_at")
    )


def abuse_hops(contacts: Contacts, reviews: DataFrame) -> DataFrame:
    """Return each linked account's hop distance to the nearest account whose latest verdict is abusive."""
    seeds = (
        get_latest_verdicts(reviews).filter("abusive").selectExpr("account_id AS node")
    )
    edges = materialize(symmetrize_pairs(contacts.pairs.select(*EDGE)).distinct())
    pools = contacts.pools and Pools(
        contacts.pools.members, symmetrize_pairs(contacts.pools.links)
    )
    return hops_to_nearest_seed(edges, pools, seeds).toDF(
        "account_id", "hops", "nearest_id"
    )


def account_reach(network: Network) -> DataFrame:
    """Return each account's neighbour count and the estimated number of accounts within two hops."""
    return two_step_reach(network).toDF("account_id", "n_neighbours", "est_reach")
