"""Partition the network of accounts that share articles into communities small enough for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    pmod,
    xxhash64,
)

from nearkin.operators.accounts.contacts import Contacts
from nearkin.operators.articles.fingerprints import ARTICLE_KEY
from nearkin.operators.articles.matching import GROUP, linked_articles
from nearkin.operators.graphs.communities import bounded_communities
from nearkin.operators.graphs.network import EDGE, POOL_EDGE, Pools
from nearkin.operators.graphs.weighted import WeightedGraph
from nearkin.plans.frames import as_side, symmetrize_pairs, side_columns, swap_sides
from nearkin.plans.ordering import with_row_number
from nearkin.plans.scratch import materialize
from nearkin.plans.skew import DuplicateGroups

# Number of candidates sampled per sender from a subgroup, in addition to the subgroup's first member.
TEAM_MATES = 2


def build_sharing_graph(contacts: Contacts, subgroup_size: int) -> WeightedGraph:
    """Build the account graph with edges weighted by match count, including matches in large groups."""
    edges = symmetrize_pairs(contacts.pairs.selectExpr(*EDGE, "1L AS weight"))
    pools = contacts.pools
    if pools:
        pools = Pools(
            pools.members,
            materialize(symmetrize_pairs(pools.links.select(*POOL_EDGE)).distinct()),
        )
    return WeightedGraph.of(
        edges, pools, _candidate_account_pairs(contacts, subgroup_size)
    )


def _candidate_account_pairs(contacts: Contacts, subgroup_size: int) -> DataFrame:
    """Sample the matching accounts whose communities an account may join, using one rule for all group sizes.

    A group's senders are indexed in hash order and assigned round-robin to subgroups of at most ``subgroup_size``.
    For each link, a sender in the smaller group maps to a target index in the larger, or to its own index if the
    link is within the group. Its candidates are the first member of the target's subgroup and the ``TEAM_MATES``
    members after the target, wrapping around.
    """
    senders = linked_articles(contacts.copies.rows, contacts.links)
    numbered = with_row_number(
        senders, GROUP, [xxhash64(*ARTICLE_KEY), "account_id"], "seat"
    )
    indexed = DuplicateGroups(numbered.withColumn("seat", col("seat") - 1), GROUP)
    smaller_first = swap_sides(contacts.links, col("n_copies_1") > col("n_copies_2"))
    group_size = col("n_copies_2")
    offset = pmod(
        xxhash64("simhash_1", "dt_1").bitwiseXOR(xxhash64("simhash_2", "dt_2")),
        group_size,
    )
    target_index = (col("seat_1") + offset) % group_size
    n_subgroups = ceil(group_size / subgroup_size)
    first_index = target_index % n_subgroups
    modulus = ceil((group_size - first_index) / n_subgroups) * n_subgroups
    next_indices = [
        (target_index + step * n_subgroups) % modulus
        for step in range(1, TEAM_MATES + 1)
    ]
    candidates = indexed.expand(smaller_first, 1).withColumn(
        "seat_2", explode(array_distinct(array(first_index, *next_indices)))
    )
    pairs = candidates.join(as_side(indexed.rows, 2), side_columns([*GROUP, "seat"], 2))
    return pairs.selectExpr("account_id_1 AS node_1", "account_id_2 AS node_2").filter(
        "node_1 <> node_2"
    )


def account_communities(contacts: Contacts, max_size: int = 50) -> DataFrame:
    """Assign each account that shares an article to a connected community of at most ``max_size`` accounts.

    ``community_id`` is the community's minimum account ID. ``attachment`` is the share of the account's
    matches that are inside its community, and ``cohesion`` is the same share for the whole community. The
    ``crowd_size`` used to build ``contacts`` affects only the query plan, not the result.
    """
    with build_sharing_graph(contacts, max_size).held() as graph:
        nodes = bounded_communities(graph, max_size)
        accounts = materialize(
            nodes.join(graph.weights_inside(nodes), "node", "left").selectExpr(
                "node AS account_id",
                "community",
                "strength AS n_matches",
                "coalesce(inside, 0) AS n_inside",
            )
        )
    communities = accounts.groupBy("community").agg(
        F.min("account_id").alias("community_id"),
        count("*").alias("community_size"),
        expr("sum(n_inside) / sum(n_matches) AS cohesion"),
    )
    return accounts.join(communities, "community").selectExpr(
        "account_id",
        "community_id",
        "community_size",
        "n_inside / n_matches AS attachment",
        "cohesion",
    )
