"""Reports for tuning the nickname filters, the prefix length and the block cap.

Candidate pairs are counted from group sizes without being enumerated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    length,
    lit,
    row_number,
    when,
)

from nearkin.functions.labels import first_matching_label
from nearkin.functions.names import (
    block_key,
    has_stop_prefix,
    is_numeric,
    is_too_short,
    normalize_nickname,
    build_pair_prefilters,
)
from nearkin.functions.text import common_prefix_length, is_missing
from nearkin.operators.names.matching import (
    link_names,
    similar_names,
    with_name_features,
)
from nearkin.operators.names.members import (
    MEMBER_COLUMNS,
    block_sizes,
    capped_members,
    oversized_blocks,
    oversized_members,
    trim_accounts,
    usable_accounts,
    with_block_size,
)
from nearkin.plans.frames import as_side, unsuffixed_columns, fill_missing_counts
from nearkin.plans.ordering import PAGE_ROWS, with_row_number
from nearkin.plans.scratch import materialize
from nearkin.plans.skew import join_aggregates, count_duplicates, pairs_per_link
from nearkin.rules import NAME_RULES, NameRules

NAME_FEATURES = ["length", "digits", "short"]


def _block_comparison_count() -> Column:
    return expr("block_size * (block_size - 1) div 2")


def filter_audit(accounts: DataFrame, rules: NameRules = NAME_RULES) -> DataFrame:
    """Count the rows and distinct nicknames that each filter removes, and those that are kept."""
    nickname = col("nickname")
    filters = {
        "no_id": is_missing(col("account_id")),
        "no_name": is_missing(nickname),
        "too_short": is_too_short(nickname, rules),
        "stop_prefix": has_stop_prefix(nickname, rules),
        "numeric": is_numeric(nickname, rules),
    }
    counts = (
        trim_accounts(accounts)
        .groupBy(first_matching_label(filters, "kept").alias("outcome"))
        .agg(
            count("*").alias("n_rows"), count_distinct("nickname").alias("n_nicknames")
        )
    )
    return fill_missing_counts(counts, outcome=[*filters, "kept"])


def block_pair_cost(members: DataFrame, rules: NameRules = NAME_RULES) -> DataFrame:
    """Return one row with the pairwise comparison counts for all blocks and for blocks below the cap."""
    totals = block_sizes(members).agg(
        F.sum("block_size").alias("n_members"),
        count("*").alias("n_blocks"),
        F.sum(_block_comparison_count()).alias("pair_cost"),
        F.sum(
            when(col("block_size") < rules.block_cap, _block_comparison_count())
        ).alias("compared_cost"),
    )
    return totals.fillna(0)


def top_blocks(
    members: DataFrame, rules: NameRules = NAME_RULES, top: int = 50
) -> DataFrame:
    """Rank the largest blocks, breaking ties by descending key. The unpartitioned window covers only ``top`` rows."""
    order = [desc("block_size"), desc("block_key")]
    largest = block_sizes(members).orderBy(*order).limit(top)
    return largest.withColumns(
        {
            "size_rank": row_number().over(Window.orderBy(*order)),
            "oversized": col("block_size") >= rules.block_cap,
        }
    )


def members_by_length(members: DataFrame) -> DataFrame:
    """Rank the members of each block by ascending name length."""
    with_length = members.withColumn("name_length", length("name"))
    return with_row_number(
        with_length, ["block_key"], ["name_length", "account_id", "name"], "length_rank"
    )


def candidate_counts(members: DataFrame, rules: NameRules = NAME_RULES) -> DataFrame:
    """Count the candidates for each member of a block below the cap; 0 for a single-member block."""
    eligible_members = with_block_size(members, rules).filter("compared")
    return eligible_members.select(
        *MEMBER_COLUMNS, (col("block_size") - 1).alias("n_candidates")
    )


def _guard_outcomes(eligible_members: DataFrame, rules: NameRules) -> DataFrame:
    """Return ``n_members`` and per-member candidate counts by prefilter outcome, for each block and feature group."""
    feature_groups = eligible_members.groupBy("block_key", *NAME_FEATURES).agg(
        count("*").alias("n_members")
    )
    is_same_group = expr(
        " AND ".join(f"{feature}_1 = {feature}_2" for feature in NAME_FEATURES)
    )
    prefilters = build_pair_prefilters(rules)
    return (
        as_side(feature_groups, 1)
        .join(as_side(feature_groups, 2), expr("block_key_1 = block_key_2"))
        .select(
            *unsuffixed_columns(feature_groups.columns, 1),
            first_matching_label(prefilters, "passed").alias("outcome"),
            (col("n_members_2") - is_same_group.cast("int")).alias("n_others"),
        )
        .groupBy(*feature_groups.columns)
        .agg(
            *(
                expr(f"sum(if(outcome = '{outcome}', n_others, 0)) AS n_{outcome}")
                for outcome in [*prefilters, "passed"]
            )
        )
    )


def guard_counts(members: DataFrame, rules: NameRules = NAME_RULES) -> DataFrame:
    """For each member of a block below the cap, count the candidates each prefilter rejects and those that pass."""
    eligible_members = materialize(
        with_name_features(capped_members(members, rules), rules).select(
            *MEMBER_COLUMNS, *NAME_FEATURES
        )
    )
    with_counts = eligible_members.join(
        _guard_outcomes(eligible_members, rules), ["block_key", *NAME_FEATURES]
    )
    return with_counts.drop(*NAME_FEATURES, "n_members")


def candidate_funnel(members: DataFrame, rules: NameRules = NAME_RULES) -> DataFrame:
    """Count the candidate pairs that each prefilter rejects, that exceed the maximum distance, and that match."""
    eligible_members = materialize(capped_members(members, rules))
    prefilters = list(build_pair_prefilters(rules))
    # Count every pair that passes the prefilters as too_far, then reclassify the matches.
    outcomes = _guard_outcomes(
        with_name_features(eligible_members, rules), rules
    ).unpivot(
        "n_members",
        [
            *(col(f"n_{prefilter}").alias(prefilter) for prefilter in prefilters),
            col("n_passed").alias("too_far"),
        ],
        "outcome",
        "n_others",
    )
    prefilter_counts = outcomes.groupBy("outcome").agg(
        expr("sum(n_members * n_others) div 2 AS n_pairs")
    )
    match_count = similar_names(eligible_members, rules).agg(count("*").alias("n"))
    adjustments = match_count.selectExpr(
        "stack(2, 'matched', n, 'too_far', -n) AS (outcome, n_pairs)"
    )
    counts = (
        prefilter_counts.unionByName(adjustments)
        .groupBy("outcome")
        .agg(F.sum("n_pairs").alias("n_pairs"))
    )
    return fill_missing_counts(counts, outcome=[*prefilters, "too_far", "matched"])


def block_setting_sweep(
    accounts: DataFrame,
    rules: NameRules = NAME_RULES,
    prefix_lens: Sequence[int] = (2, 3, 4),
    block_caps: Sequence[int] = (100, 400, 1600),
) -> DataFrame:
    """Count the blocks, skipped members and remaining comparisons for each prefix length and cap."""
    nickname = col("nickname")
    members = (
        usable_accounts(accounts, rules)
        .withColumn("name", normalize_nickname(nickname))
        .withColumn("prefix_len", explode(lit(list(prefix_lens))))
        .select(
            "prefix_len",
            block_key(nickname, col("prefix_len")).alias("block_key"),
            "account_id",
            "name",
        )
        .distinct()
    )
    is_oversized = col("block_size") >= col("block_cap")
    totals = (
        members.groupBy("prefix_len", "block_key")
        .agg(count("*").alias("block_size"))
        .withColumn("block_cap", explode(lit(list(block_caps))))
        .groupBy("prefix_len", "block_cap")
        .agg(
            count("*").alias("n_blocks"),
            count_if(is_oversized).alias("n_oversized"),
            F.sum(when(is_oversized, col("block_size"))).alias("n_skipped"),
            F.sum(when(~is_oversized, _block_comparison_count())).alias(
                "compared_cost"
            ),
        )
    )
    return fill_missing_counts(totals, prefix_len=prefix_lens, block_cap=block_caps)


def stop_prefix_candidates(
    members: DataFrame, rules: NameRules = NAME_RULES
) -> DataFrame:
    """For each oversized block, return the longest ``prefix`` shared by more than half of its names.

    Names with the same prefix are adjacent when sorted, so a majority prefix is also a prefix of
    the median name. It is enough to compute each member's common prefix length with that name.
    The median name is replicated per page to salt the join, so a huge block is not joined in one task.
    """
    ranked = with_row_number(
        oversized_members(members, rules),
        ["block_key"],
        ["name", "account_id"],
        "position",
    )
    medians = ranked.filter("position = block_size div 2 + 1").selectExpr(
        "block_key",
        "name AS middle",
        f"explode(sequence(0, block_size div {PAGE_ROWS})) AS page",
    )
    with_median = ranked.withColumn("page", expr(f"position div {PAGE_ROWS}")).join(
        medians, ["block_key", "page"]
    )
    block_columns = ["block_key", "block_size", "middle"]
    by_prefix_length = with_median.groupBy(
        *block_columns, common_prefix_length("name", "middle").alias("shared")
    )
    coverage_window = Window.partitionBy("block_key").orderBy(desc("shared"))
    return (
        by_prefix_length.count()
        .withColumn("n_covered", F.sum("count").over(coverage_window))
        .filter("2 * n_covered > block_size")
        .groupBy(*block_columns)
        .agg(F.max("shared").alias("shared"), F.min("n_covered").alias("n_covered"))
        .selectExpr(
            "block_key", "block_size", "left(middle, shared) AS prefix", "n_covered"
        )
    )


def blocking_recall(members: DataFrame, rules: NameRules = NAME_RULES) -> DataFrame:
    """Report recall per distance: the similar pairs found, missed due to the cap, and missed due to the prefix."""
    name_groups = count_duplicates(members, ["block_key", "name"])
    oversized = oversized_blocks(members, rules).select(
        col("block_key").alias("block_key_1"), "block_size"
    )
    links = join_aggregates(
        link_names(name_groups, ["name", "block_key"], rules),
        oversized,
        ["block_key_1"],
        "left",
    )
    miss_conditions = {
        "n_lost_prefix": expr("block_key_1 <> block_key_2"),
        "n_lost_cap": col("block_size").isNotNull(),
    }
    counts = (
        links.select(
            "distance",
            first_matching_label(miss_conditions, "n_found").alias("fate"),
            pairs_per_link().alias("n_pairs"),
        )
        .groupBy("distance")
        .pivot("fate", ["n_found", "n_lost_cap", "n_lost_prefix"])
        .sum("n_pairs")
    )
    report = fill_missing_counts(counts, distance=range(rules.max_distance + 1))
    return report.withColumn(
        "recall", expr("try_divide(n_found, n_found + n_lost_cap + n_lost_prefix)")
    )
