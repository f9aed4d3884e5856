"""Match near-duplicate articles.

Two articles *match* if their dates are within the lookback, they share a band, and they differ in at
most ``max_distance`` bits. The search runs on *groups* of articles with the same hash and date, and
produces *links* between groups. Counts and graphs are built from links, so an article copied a
million times is expanded into pairs only when a caller explicitly requests them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence

from nearkin.functions.days import day_literal, get_window_days
from nearkin.functions.hashes import HASH_BITS
from nearkin.operators.articles.fingerprints import ARTICLE_KEY
from nearkin.operators.joins.hamming import HASH_LIMITS, hamming_join
from nearkin.plans.buckets import BucketLimits, LagBound
from nearkin.plans.frames import (
    as_side,
    symmetrize_pairs,
    is_ordered_pair,
    unsuffixed_columns,
    side_columns,
    swap_sides,
)
from nearkin.plans.scratch import materialize
from nearkin.plans.skew import DuplicateGroups, join_aggregates, with_self_links
from nearkin.rules import ARTICLE_RULES, ArticleRules

GROUP = ["simhash", "dt"]
ARTICLE_PAIR = [
    *side_columns(ARTICLE_KEY, 1),
    *side_columns(ARTICLE_KEY, 2),
    "distance",
]
ARTICLE_PAIR_SCHEMA = "account_id_1 string, simhash_1 bigint, dt_1 date, account_id_2 string, simhash_2 bigint, dt_2 date, distance int"

# History is matched in periods of at most this many lookback windows. Cost then grows linearly with its length,
# rather than quadratically, and only the last lookback window of a period is replicated into the next.
LOOKBACKS_PER_PERIOD = 8
# Shuffling and sorting one more row costs about as much as this many comparisons.
COMPARISONS_PER_ROW = 20
# Buckets are packed once they get this many groups per lookback window. A bucket then counts as skewed only at
# several times the typical size. The threshold is clamped to ignore random variation and to fit a bucket in memory.
PACKING_GROUPS = 1
CROWDED_MULTIPLE = 4
MIN_PACKED_ROWS, MAX_PACKED_ROWS = 2_000, 100_000


def group_articles(
    articles: DataFrame, summaries: Mapping[str, Column] | None = None
) -> DuplicateGroups:
    """Materialize the articles and group them by hash and date."""
    return DuplicateGroups(articles, GROUP, summaries)


def _period_index(length: int, offset_days: int = 0) -> Column:
    return expr(f"floor((unix_date(dt) + {offset_days}) / {length})")


def period_length(
    groups: DataFrame, rules: ArticleRules, density: float | None = None
) -> int:
    """Return the period length in days that minimizes the total cost of replication and out-of-window comparisons.

    With a lookback of b, a period of p days replicates a fraction b / p of the rows, and a bucket that gets d
    groups a day compares (d (p + b))^2 pairs per period. Denser buckets therefore need shorter periods.
    """
    lookback = rules.lookback_days
    optimal_days = math.sqrt(
        lookback**2
        + lookback * COMPARISONS_PER_ROW / (density or _bucket_density(groups, rules))
    )
    return min(round(optimal_days), LOOKBACKS_PER_PERIOD * lookback) + 1


def fresh_period_length(
    groups: DataFrame, rules: ArticleRules, density: float | None = None
) -> int:
    """Like :func:`period_length`, but only fresh groups are replicated, to every period within b days of their date.

    Each fresh group appears in 1 + 2 b / p periods and is compared with d (p + 2 b) groups per bucket.
    """
    optimal_days = math.sqrt(
        2
        * rules.lookback_days
        * COMPARISONS_PER_ROW
        / (density or _bucket_density(groups, rules))
    )
    return min(round(optimal_days), LOOKBACKS_PER_PERIOD * rules.lookback_days) + 1


def _bucket_density(groups: DataFrame, rules: ArticleRules) -> float:
    """Estimate the number of groups per bucket per day, weighting each day by its group count."""
    groups_per_day = (
        groups.groupBy("dt")
        .count()
        .selectExpr("sum(pow(count, 2)) / sum(count)")
        .first()[0]
        or 1
    )
    return groups_per_day / 2 ** (HASH_BITS / rules.bands)


def _plan_periods(
    groups: DataFrame,
    rules: ArticleRules,
    limits: BucketLimits,
    unpacked_length_fn: Callable[..., int],
) -> tuple[int, BucketLimits]:
    """Return the period length in days and the bucket limits for the join.

    Packed buckets make few comparisons outside the lookback, so they use long periods regardless of density.
    """
    density = _bucket_density(groups, rules)
    if density * (rules.lookback_days + 1) < PACKING_GROUPS:
        return unpacked_length_fn(groups, rules, density), limits
    length = LOOKBACKS_PER_PERIOD * rules.lookback_days + 1
    skew_threshold = round(CROWDED_MULTIPLE * density * (length + rules.lookback_days))
    return length, replace(
        limits, packed_rows=min(max(skew_threshold, MIN_PACKED_ROWS), MAX_PACKED_ROWS)
    )


def _placed(groups: DataFrame, length: int, rules: ArticleRules) -> DataFrame:
    """Assign each group to its own ``period`` (flagged ``at_home``) and any later period whose lookback covers it."""
    replicated = groups.withColumn(
        "period",
        explode(
            sequence(_period_index(length), _period_index(length, rules.lookback_days))
        ),
    )
    return replicated.withColumn("at_home", col("period") == _period_index(length))


def link_groups(
    groups: DataFrame,
    rules: ArticleRules = ARTICLE_RULES,
    limits: BucketLimits = HASH_LIMITS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Link every pair of matching groups across all dates.

    Each link appears once, with the later group as side 1 and ``n_copies`` for both sides. A group
    with multiple articles also has a self-link, flagged ``within``.

    Args:
        extra_columns: Columns to pass through for both sides. They are shuffled once per band, so keep them small.
    """
    groups = groups.select(*GROUP, "n_copies", *extra_columns)
    length, limits = (
        _plan_periods(groups, rules, limits, period_length)
        if rules.lookback_days
        else (1, limits)
    )
    replicated = _placed(groups, length, rules)
    # Skip pairs where both groups are replicas: they were already compared in their original period.
    cross_group_links = hamming_join(
        replicated,
        replicated,
        max_distance=rules.max_distance,
        bands=rules.bands,
        scope=["period"],
        lag=LagBound("dt", range(rules.lookback_days + 1)),
        condition=expr(
            "(dt_1 > dt_2 OR simhash_1 < simhash_2) AND (at_home_1 OR at_home_2)"
        ),
        limits=limits,
    )
    return with_self_links(cross_group_links, groups)


def link_fresh_groups(
    groups: DataFrame,
    rules: ArticleRules = ARTICLE_RULES,
    any_lag: bool = False,
    limits: BucketLimits = HASH_LIMITS,
) -> DataFrame:
    """Link each group flagged ``fresh`` to all its matches, earlier or later. Pairs of old groups are skipped.

    Each link appears once, with a fresh group as side 1. ``any_lag`` disables the lookback check, for
    callers that have already filtered the input to the articles to compare.
    """
    groups = groups.select(*GROUP, "fresh", "n_copies")
    left = groups.filter("fresh")
    right = groups
    scope = []
    lag = None
    condition = ~col("fresh_2") | is_ordered_pair(*GROUP)
    if not any_lag:
        length, limits = _plan_periods(groups, rules, limits, fresh_period_length)
        if limits.packed_rows:
            # A packed bucket already contains its fresh groups, so a self-join avoids shuffling them twice.
            left = right = _placed(groups, length, rules)
            condition &= expr("fresh_1 AND (at_home_1 OR at_home_2)")
        else:
            periods = sequence(
                _period_index(length, -rules.lookback_days),
                _period_index(length, rules.lookback_days),
            )
            left = left.withColumn("period", explode(periods))
            right = right.withColumn("period", _period_index(length))
        scope = ["period"]
        lag = LagBound("dt", range(-rules.lookback_days, rules.lookback_days + 1))
    cross_group_links = hamming_join(
        left,
        right,
        max_distance=rules.max_distance,
        bands=rules.bands,
        scope=scope,
        lag=lag,
        condition=condition,
        limits=limits,
    )
    return with_self_links(cross_group_links, groups.filter("fresh"))


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return each link in both directions, without duplicating self-links."""
    return symmetrize_pairs(links, unless=col("within"))


def mark_linked(articles: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``linked`` flag indicating whether each article has a match."""
    linked_groups = (
        symmetrize_links(links)
        .select(*unsuffixed_columns(GROUP, 1))
        .distinct()
        .withColumn("linked", lit(True))
    )
    return join_aggregates(articles, linked_groups, GROUP, "left").fillna(
        {"linked": False}
    )


def linked_articles(articles: DataFrame, links: DataFrame) -> DataFrame:
    """Materialize the articles that have a match, so later joins with the links can skip unmatched articles."""
    return materialize(mark_linked(articles, links).filter("linked").drop("linked"))


def with_summaries(links: DataFrame, groups: DataFrame, side: int) -> DataFrame:
    """Add one side's group summaries, which are excluded from the Hamming join to keep its rows narrow."""
    return links.join(as_side(groups.drop("n_copies"), side), side_columns(GROUP, side))


def orient_pairs(pairs: DataFrame) -> DataFrame:
    """Put the later article on side 1, breaking ties by the smaller ``(account_id, simhash)``."""
    same_day = col("dt_1") == col("dt_2")
    return swap_sides(
        pairs,
        (col("dt_1") < col("dt_2"))
        | (same_day & ~is_ordered_pair("account_id", "simhash")),
    )


def expand_pairs(duplicates: DuplicateGroups, links: DataFrame) -> DataFrame:
    """Expand group links into unique article pairs, with the later article as side 1."""
    return orient_pairs(
        duplicates.expand(links, 1, 2).filter(
            ~col("within") | is_ordered_pair("account_id")
        )
    )


def match_history(
    articles: DataFrame,
    rules: ArticleRules = ARTICLE_RULES,
    limits: BucketLimits = HASH_LIMITS,
) -> DataFrame:
    """Return all matches among distinct articles, equivalent to running the daily match for every date."""
    duplicates = group_articles(articles.select(*ARTICLE_KEY))
    return expand_pairs(
        duplicates, link_groups(duplicates.groups, rules, limits=limits)
    ).select(*ARTICLE_PAIR)


def match_new_articles(
    articles: DataFrame,
    rules: ArticleRules = ARTICLE_RULES,
    any_lag: bool = False,
    limits: BucketLimits = HASH_LIMITS,
) -> DataFrame:
    """Return all matches among distinct articles where at least one side is flagged ``fresh``."""
    duplicates = DuplicateGroups(
        articles.select(*ARTICLE_KEY, "fresh"), [*GROUP, "fresh"]
    )
    return expand_pairs(
        duplicates, link_fresh_groups(duplicates.groups, rules, any_lag, limits)
    ).select(*ARTICLE_PAIR)


def mark_run_day(
    articles: DataFrame, run_day: date | str, rules: ArticleRules = ARTICLE_RULES
) -> DataFrame:
    """Filter articles to the run's lookback window and flag those dated ``run_day`` as ``fresh``."""
    days = get_window_days(run_day, rules.lookback_days)
    window_articles = articles.filter(
        col("dt").between(day_literal(days[0]), day_literal(days[-1]))
    )
    return window_articles.withColumn("fresh", col("dt") == day_literal(run_day))


def match_day(
    articles: DataFrame,
    run_day: date | str,
    rules: ArticleRules = ARTICLE_RULES,
    limits: BucketLimits = HASH_LIMITS,
) -> DataFrame:
    """Match one day's articles against those from the same day and its lookback window."""
    return match_new_articles(
        mark_run_day(articles, run_day, rules), rules, any_lag=True, limits=limits
    )
