"""Fuzzy matching of nicknames.

Two names are *similar* if they are within ``max_distance`` edits, unless both are all digits or
both are short and alphanumeric. In a pair, side 1 is the smaller ``(account_id, name)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    levenshtein,
    lit,
    row_number,
    when,
)

from nearkin.functions.names import (
    is_usable,
    is_candidate_pair,
    build_name_features,
    normalize_nickname,
    passes_character_filter,
)
from nearkin.functions.text import skeleton, trim_blanks
from nearkin.operators.joins.edits import EDIT_LIMITS, edit_distance_join, screen_names
from nearkin.operators.names.members import (
    MEMBER_COLUMNS,
    capped_members,
    oversized_members,
)
from nearkin.plans.buckets import BucketLimits
from nearkin.plans.frames import (
    as_side,
    symmetrize_pairs,
    is_ordered_pair,
    unsuffixed_columns,
    swap_sides,
    with_columns_once,
)
from nearkin.plans.scratch import materialize
from nearkin.plans.skew import DuplicateGroups, join_aggregates, with_self_links
from nearkin.rules import NAME_RULES, NameRules

NAME_PAIR = ["account_id_1", "name_1", "account_id_2", "name_2", "distance"]

# Minimum number of names that enables bucket packing. Affects only the query plan, not the result.
PACKING_NAMES = 200_000


def with_name_features(rows: DataFrame, rules: NameRules = NAME_RULES) -> DataFrame:
    """Add the features of ``name`` used by the pair prefilters."""
    return with_columns_once(rows, build_name_features(col("name"), rules))


def match_within_blocks(
    left: DataFrame, right: DataFrame, condition: Column, rules: NameRules = NAME_RULES
) -> DataFrame:
    """Join rows that share a block, satisfy ``condition`` and have similar names. Both inputs need name features.

    ``right`` must contain only blocks below the cap, which bounds the comparisons for each left row.
    """
    distance = levenshtein("name_1", "name_2", rules.max_distance)
    same_block = col("block_key_1") == col("block_key_2")
    pairs = as_side(left, 1).join(
        as_side(right, 2), same_block & is_candidate_pair(rules) & condition
    )
    return with_columns_once(pairs, {"distance": distance}).filter("distance >= 0")


def similar_names(
    members: DataFrame, rules: NameRules = NAME_RULES, involving: str | None = None
) -> DataFrame:
    """Return the similar pairs of members within each block below the cap, with their ``block_key``.

    Args:
        involving: A boolean column. If given, only pairs with at least one flagged member are compared.
    """
    eligible_members = with_name_features(capped_members(members, rules), rules).hint(
        "merge"
    )
    is_ordered = is_ordered_pair("account_id", "name")
    if involving:
        dedup_condition = ~col(f"{involving}_2") | is_ordered
        pairs = swap_sides(
            match_within_blocks(
                eligible_members.filter(involving),
                eligible_members,
                dedup_condition,
                rules,
            ),
            ~is_ordered,
        )
    else:
        pairs = match_within_blocks(
            eligible_members, eligible_members, is_ordered, rules
        )
    return pairs.select(col("block_key_1").alias("block_key"), *NAME_PAIR)


def link_names(
    groups: DataFrame,
    keys: Sequence[str],
    rules: NameRules = NAME_RULES,
    scope: Sequence[str] = (),
    limits: BucketLimits = EDIT_LIMITS,
) -> DataFrame:
    """Link duplicate groups with similar names, adding a self-link (``within``) where a group's duplicates match.

    Probing generates several times as many rows per name as indexing, so each pair is probed from one side only.
    Short names are only indexed, and all-digit names, short or not, only probe. A large set of either kind
    therefore needs no comparisons within it. Among ``plain`` names, which are neither, the longer one probes.
    """
    features = build_name_features(col("name"), rules)
    character_filter = passes_character_filter(rules)
    if groups.count() >= PACKING_NAMES:
        # Packed tasks apply the character filter locally, so the characters column need not be shuffled.
        limits = replace(limits, packed_rows=limits.right_rows)
        character_filter = lit(True)
        del features["characters"]
    names = materialize(
        with_columns_once(groups, features).withColumn(
            "plain", expr("NOT (short OR digits)")
        )
    )
    longer_first = expr("length_1 > length_2") | (
        expr("length_1 = length_2") & is_ordered_pair(*keys)
    )
    is_probe_direction = when(col("short_2"), ~col("short_1")).otherwise(
        ~col("plain_1") | longer_first
    )
    cross_group_links = edit_distance_join(
        names.filter("plain OR digits"),
        names.filter("NOT digits"),
        max_distance=rules.max_distance,
        scope=scope,
        condition=character_filter & is_probe_direction,
        skip_longer=col("plain") & (col("length") >= rules.short_length),
        shared_opening=rules.prefix_len if "block_key" in scope else 0,
        limits=limits,
    )
    return with_self_links(
        cross_group_links, names.filter("plain").select(*groups.columns)
    )


def _uncapped_pairs(
    names: DataFrame, rules: NameRules, scope: Sequence[str], limits: BucketLimits
) -> DataFrame:
    """Return all similar pairs of distinct ``(account_id, name)`` rows that match on the ``scope`` columns."""
    duplicates = DuplicateGroups(names, [*scope, "name"])
    pairs = duplicates.expand(
        link_names(duplicates.groups, duplicates.keys, rules, scope, limits), 1, 2
    )
    unique_pairs = pairs.filter(~col("within") | is_ordered_pair("account_id"))
    ordered_pairs = swap_sides(unique_pairs, ~is_ordered_pair("account_id", "name"))
    return ordered_pairs.select(*unsuffixed_columns(scope, 1), *NAME_PAIR)


def all_similar_names(
    names: DataFrame, rules: NameRules = NAME_RULES, limits: BucketLimits = EDIT_LIMITS
) -> DataFrame:
    """Return all similar pairs of distinct ``(account_id, name)``, without prefix blocking or a block cap."""
    return _uncapped_pairs(
        names.select("account_id", "name").distinct(), rules, [], limits
    )


def similar_names_oversized(
    members: DataFrame, rules: NameRules = NAME_RULES
) -> DataFrame:
    """Return the similar pairs within oversized blocks: exactly those that :func:`similar_names` skips."""
    return _uncapped_pairs(
        oversized_members(members, rules).select(*MEMBER_COLUMNS),
        rules,
        ["block_key"],
        EDIT_LIMITS,
    )


def lookalike_accounts(pairs: DataFrame) -> DataFrame:
    """Aggregate name pairs to one row per pair of different accounts, with their minimum ``distance``."""
    cross_account_pairs = pairs.filter("account_id_1 <> account_id_2")
    return cross_account_pairs.groupBy("account_id_1", "account_id_2").agg(
        F.min("distance").alias("distance")
    )


def nearest_names(pairs: DataFrame, top: int = 3) -> DataFrame:
    """Rank each account's closest look-alike accounts and include its total number of look-alikes.

    Spark keeps only each task's ``top`` rows per account before the shuffle, so a hot key is never fully sorted.
    """
    lookalikes = symmetrize_pairs(lookalike_accounts(pairs)).selectExpr(
        "account_id_1 AS account_id", "account_id_2 AS other_account_id", "distance"
    )
    distance_window = Window.partitionBy("account_id").orderBy(
        "distance", "other_account_id"
    )
    ranked = lookalikes.withColumn("closeness_rank", row_number().over(distance_window))
    closest = ranked.filter(col("closeness_rank") <= top)
    totals = lookalikes.groupBy("account_id").agg(
        count("distance").alias("n_lookalikes")
    )
    return closest.join(totals, "account_id").select(
        "account_id", "closeness_rank", "other_account_id", "distance", "n_lookalikes"
    )


def disguised_name_groups(names: DataFrame) -> DataFrame:
    """Return names whose skeleton is shared by multiple accounts, with account and spelling counts per skeleton."""
    with_skeleton = (
        names.select("account_id", "name")
        .distinct()
        .withColumn("skeleton", skeleton("name"))
    )
    with_skeleton = materialize(with_skeleton.filter("skeleton <> ''"))
    skeleton_counts = with_skeleton.groupBy("skeleton").agg(
        count_distinct("account_id").alias("n_accounts"),
        count_distinct("name").alias("n_spellings"),
    )
    groups = join_aggregates(
        with_skeleton, skeleton_counts.filter("n_accounts > 1"), ["skeleton"]
    )
    return groups.select("account_id", "name", "skeleton", "n_accounts", "n_spellings")


def protected_name_matches(
    names: DataFrame, protected: DataFrame, rules: NameRules = NAME_RULES
) -> DataFrame:
    """Return names, from any block, that are equal or similar to a protected ``(name_id, nickname)`` entry."""
    nickname = trim_blanks("nickname")
    watchlist = protected.filter(is_usable(nickname, rules)).select(
        "name_id", normalize_nickname(nickname).alias("name")
    )
    matches = screen_names(
        with_name_features(watchlist, rules),
        with_name_features(names.select("account_id", "name"), rules),
        max_distance=rules.max_distance,
        condition=is_candidate_pair(rules) | (col("name_1") == col("name_2")),
    )
    return matches.selectExpr(
        "name_id_1 AS name_id",
        "account_id_2 AS account_id",
        "name_2 AS name",
        "name_1 AS protected_name",
        "distance",
    )
