"""Deduplicate a feed so that no two articles match, and map each suppressed article to a representative.

Articles in a duplicate group match each other and the same other articles, so only the group's first can be kept.
Selection therefore runs on groups, and its cost is independent of group size. An article without
a match skips selection: it is kept as its own representative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from nearkin.operators.articles.fingerprints import ARTICLE_KEY
from nearkin.operators.articles.matching import (
    GROUP,
    group_articles,
    link_groups,
    linked_articles,
)
from nearkin.operators.graphs.independent import greedy_independent_set
from nearkin.operators.graphs.network import EDGE
from nearkin.plans.frames import as_side, symmetrize_pairs, side_columns
from nearkin.plans.ordering import with_row_number
from nearkin.plans.scratch import materialize
from nearkin.plans.skew import join_aggregates, count_duplicates
from nearkin.rules import ARTICLE_RULES, ArticleRules

LEADER = "struct(first.account_id, simhash, dt)"


def deduplicate_feed(
    articles: DataFrame, rules: ArticleRules = ARTICLE_RULES
) -> DataFrame:
    """Mark whether each article is ``kept`` in the feed. Articles must be distinct and have a ``first_loaded_at``.

    Articles are ordered by day, arrival, account and hash. One is suppressed if it matches an earlier kept article
    from any account. Suppressed articles do not suppress others, so a copy of a copy can be kept. The ``shown_``
    columns identify the representative: the article itself if kept, otherwise the first kept article it matches.
    ``n_held`` counts the suppressed articles that an article represents, and is the only value later days can change.
    """
    copies = group_articles(articles.select(*ARTICLE_KEY, "first_loaded_at"))
    links = materialize(link_groups(copies.groups, rules))
    earliest = F.min(struct("first_loaded_at", "account_id"))
    linked = count_duplicates(
        linked_articles(copies.rows, links), GROUP, {"first": earliest}
    )
    representatives = linked.join(
        _suppressed_group_representatives(linked, links.filter("NOT within")),
        GROUP,
        "left",
    )
    groups = materialize(
        representatives.selectExpr(
            *GROUP, "n_copies", f"coalesce(shown, {LEADER}) AS shown"
        )
    )
    represented_counts = groups.groupBy("shown.simhash", "shown.dt").agg(
        F.sum("n_copies").alias("n_articles")
    )
    assigned = join_aggregates(
        copies.rows, groups.join(represented_counts, GROUP, "left"), GROUP, "left"
    )
    assigned = assigned.withColumn("shown", coalesce("shown", struct(*ARTICLE_KEY)))
    return assigned.withColumn("kept", struct(*ARTICLE_KEY) == col("shown")).selectExpr(
        *ARTICLE_KEY,
        "kept",
        *(f"shown.{column} AS shown_{column}" for column in ARTICLE_KEY),
        "if(kept, coalesce(n_articles, 1) - 1, 0) AS n_held",
    )


def _suppressed_group_representatives(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Return each fully suppressed group with its representative article in ``shown``."""
    nodes = materialize(with_row_number(groups, [], ["dt", "first", "simhash"], "node"))
    for side in (1, 2):
        links = links.join(
            as_side(nodes.select(*GROUP, "node"), side), side_columns(GROUP, side)
        )
    edges = materialize(links.select(*EDGE))
    edges_to_kept = symmetrize_pairs(edges).join(
        as_side(greedy_independent_set(edges), 2), "node_2"
    )
    earliest_kept = edges_to_kept.groupBy(col("node_1").alias("node")).agg(
        F.min("node_2").alias("node_2")
    )
    representatives = nodes.selectExpr("node AS node_2", f"{LEADER} AS shown")
    return (
        nodes.join(earliest_kept, "node")
        .join(representatives, "node_2")
        .select(*GROUP, "shown")
    )
