"""Account queries: reposts, copying between accounts, and account groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearkin.jobs.moderation import publish_review_evidence
from nearkin.operators.accounts import communities, copying, groups
from nearkin.operators.accounts.contacts import Contacts
from nearkin.operators.articles import repeats
from nearkin.operators.articles.matching import match_history
from nearkin.plans.concurrency import run_concurrently
from nearkin.queries import inputs
from nearkin.rules import ARTICLE_RULES
from nearkin.sources.catalog import read_table
from nearkin.sources.tables import write_partitioned


def _repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeats.repost_counts(
        repeats.daily_activity(inputs.articles(spark, data_dir))
    )


def _pair_counts(
    spark: SparkSession, data_dir: str, lookback_days: int = ARTICLE_RULES.lookback_days
) -> DataFrame:
    pairs = match_history(
        inputs.articles(spark, data_dir), ARTICLE_RULES.with_lookback(lookback_days)
    )
    return repeats.account_pair_counts(pairs)


def _publish_daily(daily_df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    return write_partitioned(
        daily_df,
        inputs.resolve_output_folder(daily_df.sparkSession, output_dir),
        f"{name}_daily",
        "dt",
    )


def _publish_monthly(
    daily_df: DataFrame, name: str, output_dir: str | None
) -> DataFrame:
    folder = inputs.resolve_output_folder(daily_df.sparkSession, output_dir)
    return write_partitioned(
        repeats.aggregate_by_month(daily_df, daily_df.columns[-1]),
        folder,
        f"{name}_monthly",
        "month",
    )


def repeat_counts_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily repost counts per account, partitioned by day."""
    return _publish_daily(_repeat_counts(spark, data_dir), "repeat_counts", output_dir)


def repeat_counts_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly repost counts per account, partitioned by month."""
    return _publish_monthly(
        _repeat_counts(spark, data_dir), "repeat_counts", output_dir
    )


def sameday_account_pairs_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily counts of same-day article matches per account pair, partitioned by day."""
    return _publish_daily(
        _pair_counts(spark, data_dir, lookback_days=0),
        "sameday_account_pairs",
        output_dir,
    )


def sameday_account_pairs_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly counts of same-day article matches per account pair, partitioned by month."""
    return _publish_monthly(
        _pair_counts(spark, data_dir, lookback_days=0),
        "sameday_account_pairs",
        output_dir,
    )


def account_pairs_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily counts of article matches at any lag per account pair, partitioned by day."""
    return _publish_daily(_pair_counts(spark, data_dir), "account_pairs", output_dir)


def account_pairs_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly counts of article matches at any lag per account pair, partitioned by month."""
    return _publish_monthly(_pair_counts(spark, data_dir), "account_pairs", output_dir)


def repeat_share_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's repost share over a rolling week and its streak of consecutive days with reposts."""
    return repeats.rolling_repost_share(
        repeats.daily_activity(inputs.articles(spark, data_dir))
    )


def account_originality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scorecard per sender: how often it copies, sends in sync with others, reposts and is copied."""
    return copying.account_originality(inputs.articles(spark, data_dir))


def account_review_evidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each account review to its point-in-time scorecard and publish the result for auditing."""
    folder = inputs.resolve_output_folder(spark, output_dir)
    reviews, deliveries = (
        read_table(spark, data_dir, table)
        for table in ("account_reviews", "fingerprints")
    )
    return publish_review_evidence(reviews, deliveries, folder)


def copy_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return copier-source account pairs with each source's share of the copier's output."""
    return copying.copy_flows(inputs.articles(spark, data_dir))


def top_copied_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 accounts per month by number of copiers."""
    return copying.top_copied_accounts(Contacts(inputs.articles(spark, data_dir)))


def source_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts as sources by propagating scores from copiers to the accounts they copy."""
    return copying.source_rank(Contacts(inputs.articles(spark, data_dir)))


def lookalike_copy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of accounts with similar nicknames that also share articles."""
    return copying.lookalike_copy_pairs(
        inputs.name_pairs(spark, data_dir), inputs.articles(spark, data_dir)
    )


def name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into connected components of the nickname similarity graph."""
    return groups.name_clusters(groups.name_network(inputs.name_pairs(spark, data_dir)))


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts that repeatedly send the same articles on the same day."""
    return groups.account_rings(groups.ring_network(inputs.articles(spark, data_dir)))


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that likely share an operator, based on nickname similarity and same-day matches."""
    name_graph, ring_graph = run_concurrently(
        spark,
        [
            lambda: groups.name_network(inputs.name_pairs(spark, data_dir)),
            lambda: groups.ring_network(inputs.articles(spark, data_dir)),
        ],
    )
    return groups.linked_account_groups(name_graph, ring_graph)


def account_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's k-core number in the same-day match graph."""
    return groups.account_core_numbers(
        groups.sameday_contacts(inputs.articles(spark, data_dir)).network()
    )


def ring_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's triangle count in the same-day match graph."""
    return groups.ring_triangles(
        groups.sameday_contacts(inputs.articles(spark, data_dir)).network()
    )


def abuse_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's hop distance to the nearest confirmed abuser in the same-day match graph."""
    contacts = groups.sameday_contacts(inputs.articles(spark, data_dir))
    return groups.abuse_hops(contacts, read_table(spark, data_dir, "account_reviews"))


def approx_account_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of accounts within two hops of each account in the shared-content graph."""
    return groups.account_reach(Contacts(inputs.articles(spark, data_dir)).network())


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share articles into densely connected communities of at most 50 accounts."""
    return communities.account_communities(Contacts(inputs.articles(spark, data_dir)))
