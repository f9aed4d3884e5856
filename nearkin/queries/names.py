"""Nickname queries: cleaning, blocking, matching and tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearkin.functions.names import block_key, has_stop_prefix, is_numeric, is_too_short
from nearkin.jobs.names import publish_top_blocks
from nearkin.operators import estimates
from nearkin.operators.names import diagnostics, matching, members
from nearkin.queries import inputs
from nearkin.rules import NAME_RULES
from nearkin.sources.catalog import read_table


def _read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def name_min_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trimmed account rows whose nickname meets the minimum length."""
    return members.trim_accounts(_read_accounts(spark, data_dir)).filter(
        ~is_too_short(col("nickname"))
    )


def name_stop_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trimmed account rows whose nickname does not start with a stop prefix."""
    return members.trim_accounts(_read_accounts(spark, data_dir)).filter(
        ~has_stop_prefix(col("nickname"))
    )


def name_not_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trimmed account rows whose nickname is neither a number nor a numeric email address."""
    return members.trim_accounts(_read_accounts(spark, data_dir)).filter(
        ~is_numeric(col("nickname"))
    )


def name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable account row with its normalized nickname."""
    return members.clean_accounts(_read_accounts(spark, data_dir)).select(
        "account_id", "nickname", "name"
    )


def name_block_key(
    spark: SparkSession, data_dir: str, prefix_len: int = NAME_RULES.prefix_len
) -> DataFrame:
    """Return each usable account row with its blocking key."""
    usable_df = members.usable_accounts(_read_accounts(spark, data_dir))
    return usable_df.withColumn("block_key", block_key(col("nickname"), prefix_len))


def name_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned nickname with its blocking key, block size and whether the block is compared."""
    return members.with_block_size(inputs.stored_members(spark, data_dir))


def name_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members of each prefix block."""
    return members.block_sizes(inputs.members(spark, data_dir))


def oversized_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of blocks at or above the size cap."""
    return members.oversized_members(inputs.stored_members(spark, data_dir))


def read_members_below_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of blocks below the size cap."""
    return members.capped_members(inputs.stored_members(spark, data_dir))


def similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs whose nicknames share a three-character prefix and are within edit distance 2."""
    return inputs.name_pairs(spark, data_dir)


def similar_names_oversized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar nickname pairs in the oversized blocks that the name job skips."""
    return matching.similar_names_oversized(inputs.stored_members(spark, data_dir))


def similar_names_unblocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all similar nickname pairs, regardless of prefix."""
    return matching.all_similar_names(
        members.clean_accounts(_read_accounts(spark, data_dir))
    )


def nearest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's three closest look-alike accounts by edit distance."""
    return matching.nearest_names(inputs.name_pairs(spark, data_dir))


def disguised_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts whose nicknames differ only in full-width forms, invisible spaces, marks and emoji."""
    return matching.disguised_name_groups(
        members.clean_accounts(_read_accounts(spark, data_dir))
    )


def protected_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose nickname is an exact or fuzzy match for a protected name."""
    cleaned_df = members.clean_accounts(_read_accounts(spark, data_dir))
    return matching.protected_name_matches(
        cleaned_df, read_table(spark, data_dir, "protected_names")
    )


def name_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the account rows removed by each nickname filter."""
    return diagnostics.filter_audit(_read_accounts(spark, data_dir))


def block_pair_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairwise comparisons within prefix blocks, with and without the size cap."""
    return diagnostics.block_pair_cost(inputs.members(spark, data_dir))


def top_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the 50 largest blocks and publish the ranking as a text file."""
    return publish_top_blocks(
        inputs.members(spark, data_dir),
        inputs.resolve_output_folder(spark, output_dir),
        inputs.RUN_ID,
    )


def members_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the members of each block by ascending name length."""
    return diagnostics.members_by_length(inputs.members(spark, data_dir))


def name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the match candidates for each member of a block below the size cap."""
    return diagnostics.candidate_counts(inputs.stored_members(spark, data_dir))


def name_pair_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates rejected by each guard, per member of a block below the size cap."""
    return diagnostics.guard_counts(inputs.stored_members(spark, data_dir))


def name_candidate_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate pairs by outcome: rejected by a guard, over the distance threshold, or matched."""
    return diagnostics.candidate_funnel(inputs.stored_members(spark, data_dir))


def block_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comparisons and skipped members across a grid of prefix lengths and size caps."""
    return diagnostics.block_setting_sweep(_read_accounts(spark, data_dir))


def stop_prefix_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest prefix shared by a majority of each oversized block's members."""
    return diagnostics.stop_prefix_candidates(inputs.stored_members(spark, data_dir))


def name_blocking_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall and count the similar pairs missed due to prefix blocking and the size cap."""
    return diagnostics.blocking_recall(inputs.stored_members(spark, data_dir))


def approx_heavy_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prefixes that occur in at least 0.5% of usable account rows, using a single-pass sketch."""
    return estimates.heavy_hitter_prefixes(_read_accounts(spark, data_dir))
