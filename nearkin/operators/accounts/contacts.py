"""Find accounts that sent matching articles, without enumerating the pairs in large groups.

A *large group* is a duplicate group with more than ``crowd_size`` senders. They all match each other and the
senders of every linked group, so the number of pairs is quadratic in its size. Links involving a large group are
therefore stored between *pools* of accounts: the group's own senders form one pool, and the senders of its
linked small groups form one pool per day. Only links between small groups are expanded into account pairs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, greatest, least

from nearkin.operators.articles.fingerprints import ARTICLE_KEY
from nearkin.operators.articles.matching import group_articles, link_groups
from nearkin.operators.graphs.network import (
    COHORT_EDGE,
    EDGE,
    POOL_EDGE,
    Cohorts,
    Network,
    Pools,
)
from nearkin.plans.frames import symmetrize_pairs
from nearkin.plans.scratch import materialize
from nearkin.plans.skew import DuplicateGroups
from nearkin.rules import ARTICLE_RULES, ArticleRules

LARGE_GROUP_SIZE = 100


class Contacts:
    """Article matches represented as contacts between accounts.

    In ``pairs`` and in the pools' links, ``dt_1`` is the day of the later article and ``dt_2`` that
    of the earlier.

    Attributes:
        copies: The articles and their duplicate groups.
        links: The materialized links between the groups.
        pairs: The two distinct accounts, ``node_1`` and ``node_2``, of each match not involving a large group.
        pools: The matches that involve a large group, or None if there are none.
    """

    def __init__(
        self,
        articles: DataFrame,
        rules: ArticleRules = ARTICLE_RULES,
        crowd_size: int = LARGE_GROUP_SIZE,
    ) -> None:
        self.copies = group_articles(articles.select(*ARTICLE_KEY))
        self.links = materialize(link_groups(self.copies.groups, rules))
        has_large_group = greatest("n_copies_1", "n_copies_2") > crowd_size
        self.pairs = (
            self.copies.expand(self.links.filter(~has_large_group), 1, 2)
            .filter(
                "if(within, account_id_1 < account_id_2, account_id_1 <> account_id_2)"
            )
            .selectExpr(
                "account_id_1 AS node_1", "dt_1", "account_id_2 AS node_2", "dt_2"
            )
        )
        large_group_links = self.links.filter(has_large_group)
        self.pools = (
            None
            if large_group_links.isEmpty()
            else _build_pools(self.copies, large_group_links, crowd_size)
        )

    def network(
        self, labels: Mapping[str, Column] | None = None, where: Column | None = None
    ) -> Network:
        """Build the network with an edge in each direction between accounts that have a match.

        Both arguments are expressions over ``dt_1`` and ``dt_2``, the days of the two endpoints' articles.

        Args:
            labels: Columns to add; two accounts get one edge per distinct value.
            where: Filter applied to each direction of a match.
        """

        def build_distinct_edges(pairs: DataFrame, edge_cols: list[str]) -> DataFrame:
            if where is None and not labels:
                undirected = (
                    pairs.select(least(*edge_cols), greatest(*edge_cols))
                    .toDF(*edge_cols)
                    .distinct()
                )
                return materialize(
                    symmetrize_pairs(
                        undirected, unless=col(edge_cols[0]) == col(edge_cols[1])
                    )
                )
            directed = (
                symmetrize_pairs(pairs)
                if where is None
                else symmetrize_pairs(pairs).filter(where)
            )
            labelled = directed.select(
                *edge_cols,
                *(value.alias(name) for name, value in (labels or {}).items()),
            )
            return materialize(labelled.distinct())

        edges = build_distinct_edges(self.pairs, EDGE)
        if self.pools is None:
            return Network(edges)
        pools = Pools(
            self.pools.members, build_distinct_edges(self.pools.links, POOL_EDGE)
        )
        return Network.without_overlap(edges, pools.as_cohorts())


def _build_pools(copies: DuplicateGroups, links: DataFrame, crowd_size: int) -> Pools:
    """Build pools, keying a large group by its hash and day, and a small one by the linked large group and own day."""
    for side, other_side in ((1, 2), (2, 1)):
        large_key = f"xxhash64(simhash_{side}, dt_{side})"
        small_key = f"xxhash64(simhash_{other_side}, dt_{other_side}, dt_{side})"
        links = links.withColumn(
            f"pool_{side}",
            expr(f"if(n_copies_{side} > {crowd_size}, {large_key}, {small_key})"),
        )
    groups = materialize(
        symmetrize_pairs(links).select("simhash_1", "dt_1", "pool_1").distinct()
    )
    members = (
        copies.expand(groups, 1)
        .groupBy("account_id_1", "pool_1")
        .count()
        .toDF("node", "pool", "weight")
    )
    return Pools(
        materialize(members),
        materialize(links.select("pool_1", "dt_1", "pool_2", "dt_2").distinct()),
    )


def recurring_contact_network(contacts: Contacts, min_days: int) -> Network:
    """Build the network of accounts with same-day matches on at least ``min_days`` distinct days."""
    daily = contacts.network({"dt": col("dt_1")}, where=col("dt_1") == col("dt_2"))
    edge_days = daily.edges.groupBy(*EDGE).agg(count("*").alias("n_days"))
    if not daily.cohorts:
        return Network(
            materialize(edge_days.filter(col("n_days") >= min_days).select(*EDGE))
        )
    cohort_edge_days = materialize(
        daily.cohorts.edges.groupBy(*COHORT_EDGE).agg(count("*").alias("n_crowd_days"))
    )
    combined = daily.cohorts.label_ends(edge_days).join(
        cohort_edge_days, COHORT_EDGE, "left"
    )
    edges = combined.filter(f"n_days + coalesce(n_crowd_days, 0) >= {min_days}").select(
        *EDGE
    )
    cohort_edges = cohort_edge_days.filter(col("n_crowd_days") >= min_days).select(
        *COHORT_EDGE
    )
    return Network.without_overlap(edges, Cohorts(daily.cohorts.members, cohort_edges))
