"""Daily and monthly repost metrics per account and per account pair.

A *repost* is an article that matches another from the same or an earlier day, from any account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, least, lit, unix_date, when

from nearkin.functions.days import format_month
from nearkin.operators.articles.fingerprints import ARTICLE_KEY
from nearkin.operators.articles.matching import (
    GROUP,
    group_articles,
    link_groups,
    symmetrize_links,
)
from nearkin.plans.frames import symmetrize_pairs, unsuffixed_columns
from nearkin.plans.skew import join_aggregates
from nearkin.rules import ARTICLE_RULES, ArticleRules


def repost_groups(links: DataFrame) -> DataFrame:
    """Return the distinct groups whose articles are reposts according to ``links``."""
    return (
        symmetrize_links(links)
        .filter("dt_1 >= dt_2")
        .select(*unsuffixed_columns(GROUP, 1))
        .distinct()
    )


def count_activity(articles: DataFrame, links: DataFrame) -> DataFrame:
    """Compute ``n_articles`` and ``n_repeats`` per day and account from the articles and their links."""
    flagged = join_aggregates(
        articles, repost_groups(links).withColumn("is_repeat", lit(True)), GROUP, "left"
    )
    by_day = flagged.groupBy("dt", "account_id")
    return by_day.agg(
        count("*").alias("n_articles"), count("is_repeat").alias("n_repeats")
    )


def daily_activity(
    articles: DataFrame, rules: ArticleRules = ARTICLE_RULES
) -> DataFrame:
    """Compute ``n_articles`` and ``n_repeats`` for each day and account with at least one article."""
    duplicates = group_articles(articles.select(*ARTICLE_KEY))
    return count_activity(duplicates.rows, link_groups(duplicates.groups, rules))


def repost_counts(activity: DataFrame) -> DataFrame:
    """Return ``n_repeats`` for each day and account with at least one repost."""
    return activity.filter("n_repeats > 0").select("dt", "account_id", "n_repeats")


def repost_articles(pairs: DataFrame) -> DataFrame:
    """Return the distinct articles that are reposts according to ``pairs``."""
    return (
        symmetrize_pairs(pairs)
        .filter("dt_1 >= dt_2")
        .select(*unsuffixed_columns(ARTICLE_KEY, 1))
        .distinct()
    )


def repost_counts_from_pairs(pairs: DataFrame) -> DataFrame:
    """Return the same counts as :func:`repost_counts`, using precomputed article pairs."""
    return (
        repost_articles(pairs)
        .groupBy("dt", "account_id")
        .agg(count("*").alias("n_repeats"))
    )


def account_pair_counts(pairs: DataFrame) -> DataFrame:
    """Count matches (``n_pairs``) for each pair of different accounts, by the date of the later article."""
    return (
        pairs.filter("account_id_1 <> account_id_2")
        .groupBy(
            col("dt_1").alias("dt"),
            least("account_id_1", "account_id_2").alias("account_a"),
            greatest("account_id_1", "account_id_2").alias("account_b"),
        )
        .agg(count("*").alias("n_pairs"))
    )


def aggregate_by_month(daily: DataFrame, value_column: str) -> DataFrame:
    """Sum a daily table's ``value_column``, grouping by calendar month and all remaining columns."""
    keys = [column for column in daily.columns if column not in ("dt", value_column)]
    return daily.groupBy(format_month("dt").alias("month"), *keys).agg(
        F.sum(value_column).alias(value_column)
    )


def rolling_repost_share(activity: DataFrame) -> DataFrame:
    """Compute each account's rolling 7-day repost share and its streak of consecutive days with a repost.

    The windows run over daily totals, so high-volume accounts do not skew the window partitions.
    """
    account_window = Window.partitionBy("account_id").orderBy("day")
    window_7d = account_window.rangeBetween(-6, 0)
    has_reposts = col("n_repeats") > 0
    continues_streak = (
        lag(when(has_reposts, col("day")))
        .over(account_window)
        .eqNullSafe(col("day") - 1)
    )
    rolling_totals = activity.withColumn("day", unix_date("dt")).withColumns(
        {
            "n_articles_7d": F.sum("n_articles").over(window_7d),
            "n_repeats_7d": F.sum("n_repeats").over(window_7d),
            "streak_start": when(~continues_streak, col("day")),
        }
    )
    return rolling_totals.select(
        "account_id",
        "dt",
        "n_articles_7d",
        "n_repeats_7d",
        (col("n_repeats_7d") / col("n_articles_7d")).alias("repeat_share"),
        when(has_reposts, col("day") - F.max("streak_start").over(account_window) + 1)
        .otherwise(0)
        .alias("streak_days"),
    )
