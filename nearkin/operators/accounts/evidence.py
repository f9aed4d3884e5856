"""Compute an account's point-in-time reposting metrics as of each review.

All counts are cumulative, so the history is matched once and converted into increment events (``gains``): the
timestamps at which an account's counts increase. Each review sums the events before its own timestamp, so more
reviews need no extra matching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    sha2,
    sort_array,
    struct,
)

from nearkin.operators.accounts.contacts import LARGE_GROUP_SIZE
from nearkin.operators.accounts.copying import RELATIONS
from nearkin.operators.articles.fingerprints import ARTICLE_KEY
from nearkin.operators.articles.matching import (
    GROUP,
    group_articles,
    link_groups,
    linked_articles,
    symmetrize_links,
)
from nearkin.plans.concurrency import run_concurrently
from nearkin.plans.frames import (
    as_side,
    symmetrize_pairs,
    unsuffixed_columns,
    side_columns,
    swap_sides,
    union_all,
)
from nearkin.plans.ordering import with_prior_totals
from nearkin.plans.scratch import materialize
from nearkin.plans.skew import join_aggregates, fan_out
from nearkin.rules import ARTICLE_RULES, ArticleRules

MOMENT = ["account_id", "instant"]
COUNTS = ["n_articles", *(f"n_{relation}" for relation in RELATIONS), "n_self"]
# An account's partners are counted in bulk for at most this many pools, each at least this fraction of its largest.
# This limits the number and size of pool sets. Other partners are enumerated, so neither limit affects the result.
WHOLESALE_POOLS = 100
WHOLESALE_SHARE = 1 / 16


def review_evidence(
    reviews: DataFrame,
    articles: DataFrame,
    rules: ArticleRules = ARTICLE_RULES,
    crowd_size: int = LARGE_GROUP_SIZE,
) -> DataFrame:
    """Add account metrics to each review, using only articles whose ``first_loaded_at`` is before ``reviewed_at``.

    The counts and ``originality`` are those of :func:`~nearkin.operators.accounts.copying.account_originality`,
    and ``n_partners`` counts the other accounts in its matches. A match counts once both sides are loaded. With no
    earlier article the counts are 0 and ``originality`` is null. ``crowd_size`` affects only the query plan.
    """
    review_times = materialize(
        reviews.selectExpr("account_id", "reviewed_at AS instant").distinct()
    )
    review_ranges = review_times.groupBy("account_id").agg(
        F.min("instant").alias("first"), F.max("instant").alias("last")
    )
    reviewed = materialize(review_ranges)
    copies = group_articles(
        articles.selectExpr(*ARTICLE_KEY, "first_loaded_at AS arrived").dropna()
    )
    links = materialize(link_groups(copies.groups, rules))
    smaller_first = swap_sides(
        links.filter("NOT within"), col("n_copies_1") > col("n_copies_2")
    )
    matched = group_articles(linked_articles(copies.rows, links))
    small_side_rows = materialize(matched.expand(smaller_first, 1))

    article_gains, (partner_gains, bulk_counts) = run_concurrently(
        reviews.sparkSession,
        [
            lambda: _article_evidence_events(
                copies.rows, matched.rows, links, small_side_rows, reviewed
            ),
            lambda: _count_partners(
                _pool_members(matched.rows, small_side_rows),
                review_times,
                reviewed,
                crowd_size,
            ),
        ],
    )
    gains = _by_review(union_all([article_gains, partner_gains]), reviewed)
    metrics = with_prior_totals(review_times, gains, ["account_id"], "instant")
    metrics = metrics.join(bulk_counts, MOMENT, "left").withColumnRenamed(
        "instant", "reviewed_at"
    )
    return reviews.join(metrics, ["account_id", "reviewed_at"], "left").selectExpr(
        *reviews.columns,
        *(f"coalesce({name}, 0) AS {name}" for name in COUNTS),
        "try_divide(n_articles - n_copied, n_articles) AS originality",
        "coalesce(n_partners, 0) + coalesce(n_in_crowds, 0) AS n_partners",
    )


def _article_evidence_events(
    articles: DataFrame,
    matched: DataFrame,
    links: DataFrame,
    small_side_rows: DataFrame,
    reviewed: DataFrame,
) -> DataFrame:
    """Emit an event when each article arrives and, for reviewed accounts, when each of its relations is first known.

    Keeping the two earliest matching accounts is enough, since at least one differs from the article's own account.
    """
    relation = expr(
        f"CASE {' '.join(f'WHEN {condition} THEN {name!r}' for name, condition in RELATIONS.items())} END"
    )
    senders = symmetrize_links(links).join(
        as_side(_earliest_two_per_key(matched, GROUP), 2), side_columns(GROUP, 2)
    )
    senders = senders.select(
        *unsuffixed_columns(GROUP, 1),
        relation.alias("relation"),
        *unsuffixed_columns(["account_id", "arrived"], 2),
    )
    # A group has at most two rows per link regardless of its size, so the next three steps can share one shuffle.
    senders = senders.repartition(*GROUP).groupBy(*GROUP, "relation", "account_id")
    senders = _earliest_two_per_key(
        senders.agg(F.min("arrived").alias("arrived")), [*GROUP, "relation"]
    )
    earliest_senders = senders.groupBy(*GROUP).agg(
        collect_list(struct("relation", "account_id", "arrived")).alias("firsts")
    )

    self_matches = small_side_rows.withColumn("account_id_2", col("account_id_1")).join(
        as_side(matched, 2), side_columns(ARTICLE_KEY, 2)
    )
    self_matches = (
        symmetrize_pairs(self_matches)
        .filter("dt_1 >= dt_2")
        .groupBy(*unsuffixed_columns(ARTICLE_KEY, 1))
    )
    self_repeats = self_matches.agg(
        F.min(greatest("arrived_1", "arrived_2")).alias("n_self")
    )

    known_at_exprs = [
        f"""array_min(transform(
            filter(firsts, other -> other.relation = '{name}' AND other.account_id <> account_id),
            other -> greatest(other.arrived, arrived))) AS n_{name}"""
        for name in RELATIONS
    ]
    event_times = (
        join_aggregates(
            matched.join(reviewed, "account_id").filter("arrived < last"),
            earliest_senders,
            GROUP,
            "left",
        )
        .join(self_repeats, ARTICLE_KEY, "left")
        .selectExpr("account_id", *known_at_exprs, "n_self")
        .withColumn("n_copied", least("n_borrowed", "n_sameday", "n_self"))
    )
    gains = event_times.unpivot(
        "account_id", event_times.columns[1:], "figure", "instant"
    ).dropna()
    gains = gains.selectExpr(
        *MOMENT,
        *(f"int(figure = '{name}') AS {name}" for name in event_times.columns[1:]),
    )
    return union_all(
        [
            articles.selectExpr("account_id", "arrived AS instant", "1 AS n_articles"),
            gains,
        ]
    )


def _by_review(gains: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Keep events before an account's last review. Those before its first get one timestamp, so they sum together."""
    relevant_gains = gains.join(reviewed, "account_id").filter("instant < last")
    clamped_time = expr("greatest(instant, timestamp_micros(unix_micros(first) - 1))")
    return relevant_gains.withColumn("instant", clamped_time).drop("first", "last")


def _earliest_two_per_key(senders: DataFrame, keys: list[str]) -> DataFrame:
    """Return the two earliest rows per key. Spark applies the limit per task before shuffling, so hot keys are safe."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy("arrived", "account_id")
    )
    return senders.withColumn("place", row_number).filter("place <= 2").drop("place")


def _pool_members(articles: DataFrame, small_side_rows: DataFrame) -> DataFrame:
    """Return the earliest arrival of each ``partner`` in each ``pool``.

    Each group has two pools: its own senders, and the senders of its smaller linked groups (``fringe``).
    """
    senders = articles.selectExpr(*ARTICLE_KEY, "arrived", "false AS fringe")
    linked_senders = small_side_rows.select(
        *unsuffixed_columns(GROUP, 2), *unsuffixed_columns(["account_id", "arrived"], 1)
    )
    memberships = senders.unionByName(linked_senders.withColumn("fringe", lit(True)))
    by_member = memberships.groupBy(
        struct(*GROUP, "fringe").alias("pool"), col("account_id").alias("partner")
    )
    return materialize(by_member.agg(F.min("arrived").alias("arrived")))


def _count_partners(
    members: DataFrame, review_times: DataFrame, reviewed: DataFrame, crowd_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_partners`` events outside bulk-counted pools, and ``n_in_crowds`` per review time with such pools.

    A group's senders match both of its pools, while its ``fringe`` members match only the senders. An enumerated
    partner is subtracted once it appears in one of the account's bulk-counted pools, to avoid double counting. The
    account itself is also subtracted. Rows that arrived at or after an account's ``last`` review affect none of its
    reviews, and are filtered out before partners are enumerated.
    """
    both_pools = "explode(array(pool, named_struct('simhash', pool.simhash, 'dt', pool.dt, 'fringe', NOT pool.fringe)))"
    candidates = members.selectExpr(
        "partner AS account_id",
        "arrived",
        "pool.fringe AS outside",
        f"{both_pools} AS pool",
    )
    candidates = (
        candidates.filter("NOT (outside AND pool.fringe)")
        .join(reviewed, "account_id")
        .filter("arrived < last")
    )
    account_pools = candidates.groupBy("account_id", "last", "pool").agg(
        F.min("arrived").alias("since")
    )
    account_pools = materialize(
        join_aggregates(
            account_pools,
            members.groupBy("pool").agg(count("*").alias("size")),
            ["pool"],
        )
    )

    by_size = Window.partitionBy("account_id").orderBy(desc("size"), "pool")
    ranked = account_pools.filter(col("size") > crowd_size).withColumn(
        "place", F.row_number().over(by_size)
    )
    ranked = ranked.filter(col("place") <= WHOLESALE_POOLS).withColumn(
        "largest", first("size").over(by_size)
    )
    bulk_pools = materialize(
        ranked.filter(f"size >= largest * {WHOLESALE_SHARE}").select(
            "account_id", "pool", "since"
        )
    )

    first_matched_at = F.min(greatest("since", "arrived"))
    pairs = fan_out(
        account_pools.join(bulk_pools, ["account_id", "pool"], "left_anti"),
        members,
        ["pool"],
    )
    pairs = pairs.filter("account_id <> partner AND arrived < last").groupBy(
        "account_id", "partner"
    )
    explicit_pairs = materialize(pairs.agg(first_matched_at.alias("instant")))
    self_pairs = bulk_pools.selectExpr("account_id", "account_id AS partner").distinct()
    overcounted = (
        union_all([explicit_pairs, self_pairs])
        .join(bulk_pools, "account_id")
        .join(members, ["pool", "partner"])
    )
    overcounted = overcounted.groupBy("account_id", "partner").agg(
        greatest(F.min("instant"), first_matched_at).alias("instant")
    )
    gains = explicit_pairs.selectExpr(*MOMENT, "1 AS n_partners").union(
        overcounted.selectExpr(*MOMENT, "-1")
    )
    return gains, _count_large_group_accounts(review_times, bulk_pools, members)


def _count_large_group_accounts(
    review_times: DataFrame, bulk_pools: DataFrame, members: DataFrame
) -> DataFrame:
    """Count distinct accounts in ``bulk_pools`` as of each review. Reviews with the same pools share one timeline."""
    pool_sets = (
        review_times.join(bulk_pools, "account_id")
        .filter("since < instant")
        .groupBy(*MOMENT)
    )
    pool_sets = pool_sets.agg(sort_array(collect_list("pool")).alias("pools"))
    pool_sets = materialize(
        pool_sets.withColumn("timeline", sha2(col("pools").cast("string"), 256))
    )
    timeline_members = fan_out(
        pool_sets.select("timeline", explode("pools").alias("pool")).distinct(),
        members,
        ["pool"],
    )
    arrivals = timeline_members.groupBy("timeline", "partner").agg(
        F.min("arrived").alias("instant")
    )
    gains = arrivals.selectExpr("timeline", "instant", "1 AS n_in_crowds")
    return with_prior_totals(
        pool_sets.drop("pools"), gains, ["timeline"], "instant"
    ).drop("timeline")
