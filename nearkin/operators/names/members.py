"""Clean nicknames and group them into prefix blocks.

A *member* is a distinct ``(block_key, account_id, name)``. A *block* is all members with the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from nearkin.functions.names import block_key, is_usable, normalize_nickname
from nearkin.functions.text import trim_blanks
from nearkin.plans.frames import with_columns_once
from nearkin.plans.skew import join_aggregates
from nearkin.rules import NAME_RULES, NameRules

MEMBER_COLUMNS = ["block_key", "account_id", "name"]


def trim_accounts(accounts: DataFrame) -> DataFrame:
    """Trim spaces and control characters from ``account_id`` and ``nickname``."""
    return with_columns_once(
        accounts, {column: trim_blanks(column) for column in ("account_id", "nickname")}
    )


def usable_accounts(accounts: DataFrame, rules: NameRules = NAME_RULES) -> DataFrame:
    """Return trimmed rows with a non-empty ID and a nickname that passes the filters. Duplicates are kept."""
    return trim_accounts(accounts).filter(
        (col("account_id") != "") & is_usable(col("nickname"), rules)
    )


def clean_accounts(accounts: DataFrame, rules: NameRules = NAME_RULES) -> DataFrame:
    """Return the usable rows with their ``block_key`` and normalized ``name``. Supports streaming DataFrames."""
    nickname = col("nickname")
    return usable_accounts(accounts, rules).withColumns(
        {
            "block_key": block_key(nickname, rules.prefix_len),
            "name": normalize_nickname(nickname),
        }
    )


def distinct_members(accounts: DataFrame, rules: NameRules = NAME_RULES) -> DataFrame:
    """Return the distinct members of a table of ``account_id`` and ``nickname``. One ID can have several."""
    return clean_accounts(accounts, rules).select(*MEMBER_COLUMNS).distinct()


def block_sizes(members: DataFrame) -> DataFrame:
    """Return one row per block with its ``block_size``."""
    return members.groupBy("block_key").agg(count("*").alias("block_size"))


def oversized_blocks(members: DataFrame, rules: NameRules = NAME_RULES) -> DataFrame:
    """Return the blocks at or above the block cap, with their ``block_size``."""
    return block_sizes(members).filter(col("block_size") >= rules.block_cap)


def oversized_members(members: DataFrame, rules: NameRules = NAME_RULES) -> DataFrame:
    """Return the members of oversized blocks, each with its ``block_size``."""
    return join_aggregates(members, oversized_blocks(members, rules), ["block_key"])


def capped_members(members: DataFrame, rules: NameRules = NAME_RULES) -> DataFrame:
    """Return the members of blocks below the cap. Oversized blocks are dropped entirely, not sampled."""
    return join_aggregates(
        members, oversized_blocks(members, rules), ["block_key"], "left_anti"
    )


def with_block_size(members: DataFrame, rules: NameRules = NAME_RULES) -> DataFrame:
    """Add each member's ``block_size`` and a ``compared`` flag that is true for blocks below the cap."""
    with_size = join_aggregates(members, block_sizes(members), ["block_key"])
    return with_size.withColumn("compared", col("block_size") < rules.block_cap)
